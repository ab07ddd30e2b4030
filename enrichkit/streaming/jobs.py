"""Streaming versions of the table-maintenance jobs.

Each ``start_*`` function runs a stream over the files under ``source`` until
everything available is processed, keeping its checkpoint and output under
``out``; calling it again with the same ``out`` resumes from the checkpoint,
as after a stop.  Each ``stream_*`` function takes ``(spark, base_dir)``,
runs the stream over the stored table into a fresh folder under the
session's checkpoint root, and returns the maintained table.

State: deduplication of record ids keeps every id seen, because a
redelivery may come at any time and late records must still count.  On a
cluster, use the RocksDB state store provider so that this state lives on
disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.dates import strict_date
from enrichkit.functions.flights import airport, disruption_kind, is_cancelled, is_disrupted
from enrichkit.operators import current as cur
from enrichkit.operators import geocode as geo
from enrichkit.operators import invoices as inv
from enrichkit.operators import weather as wx
from enrichkit.plans.flights import MARKET_TABLES
from enrichkit.plans.places import cep_lookup, daily_weather, enrich_requests
from enrichkit.session import run_folder, stored
from enrichkit.sources import read_stream, read_table
from enrichkit.sources.streams import stream_source
from enrichkit.streaming import upsert


def _current_versions(feed: DataFrame) -> DataFrame:
    """Streaming current flights: deduplicated ids, latest version and count per key."""
    versions = cur.keyed_versions(feed).dropDuplicates(["registro_id"])
    agg = versions.groupBy(*cur.KEY).agg(F.max(cur._latest_first()).alias("v"), F.count(F.lit(1)).alias("versions"))
    return agg.select(*cur.KEY, *[F.col("v." + c).alias(c) for c in cur.VERSION_COLUMNS], "versions")


def _quarantine_stream(feed: DataFrame, out: str, files_per_trigger: int | None) -> None:
    q = cur.quarantined_records(feed).writeStream.format("parquet").option("path", f"{out}/quarantine").outputMode("append")
    upsert.run_to_completion(q, f"{out}/_checkpoints/quarantine")


# -- current flights -----------------------------------------------------------

def start_flight_updates(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> None:
    """Upsert the current-flights table at ``out/current`` from a flight feed; quarantine to ``out/quarantine``."""
    feed = read_stream(spark, source, "flights_br", files_per_trigger)
    q = _current_versions(feed).writeStream.outputMode("update").foreachBatch(upsert.upsert_sink(f"{out}/current"))
    upsert.run_to_completion(q, f"{out}/_checkpoints/current")
    _quarantine_stream(read_stream(spark, source, "flights_br", files_per_trigger), out, files_per_trigger)


def current_table(spark: SparkSession, out: str) -> DataFrame:
    return upsert.read_table(spark, f"{out}/current", cur.KEY).select(*cur.CURRENT_COLUMNS)


def stream_flight_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Brazilian current-flights table maintained from the feed read as a stream."""
    out = run_folder(spark, "flight_updates")
    start_flight_updates(spark, stream_source(base_dir, "flights_br"), out)
    return current_table(spark, out)


# -- disruption alerts -----------------------------------------------------------

ALERT_COLUMNS = ["alert_registro_id", "first_disrupted_at", "kind"]


def start_disruption_alerts(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> None:
    """Append one alert per flight, at its first disrupted version, to ``out/alerts``.

    The earliest disrupted version per key is a streaming ``min``.  A late
    record that was registered earlier doesn't raise a second alert; what it
    changes goes to ``out/alert_corrections``, which :func:`alert_table` reads.
    """
    feed = read_stream(spark, source, "flights_br", files_per_trigger)
    first = F.struct(F.col("registrado_em").alias("_at"), F.col("registro_id").alias("_id"), disruption_kind().alias("kind"))
    alerts = (
        cur.keyed_versions(feed).where(is_disrupted())
        .groupBy(*cur.KEY).agg(F.min(first).alias("a"))
        .select(*cur.KEY, F.col("a._id").alias("alert_registro_id"), F.col("a._at").alias("first_disrupted_at"), F.col("a.kind").alias("kind"))
    )
    path = f"{out}/alerts"

    def append_new(batch: DataFrame, batch_id: int) -> None:
        earlier = upsert.read_table(batch.sparkSession, path, cur.KEY, before=batch_id)
        changed = stored(batch, "alert-changes")  # the stateful batch runs once
        upsert.write_batch(changed if earlier is None else changed.join(earlier, cur.KEY, "left_anti"), path, batch_id)
        moved = changed.limit(0) if earlier is None else changed.join(earlier, cur.KEY, "left_semi")
        upsert.write_batch(moved, f"{out}/alert_corrections", batch_id)

    q = alerts.writeStream.outputMode("update").foreachBatch(append_new)
    upsert.run_to_completion(q, f"{out}/_checkpoints/alerts")


def alert_table(spark: SparkSession, out: str) -> DataFrame:
    """One alert per flight with its corrections applied."""
    logs = [upsert.read_log(spark, f"{out}/{name}") for name in ("alerts", "alert_corrections")]
    return upsert.latest_per_key(logs[0].unionByName(logs[1]), cur.KEY).select(*cur.KEY, *ALERT_COLUMNS)


def stream_disruption_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per Brazilian flight at the first version showing a disruption."""
    out = run_folder(spark, "disruption_alerts")
    start_disruption_alerts(spark, stream_source(base_dir, "flights_br"), out)
    return alert_table(spark, out)


# -- customer notices -----------------------------------------------------------

NOTICE_KEY = ["request_id", "market", *cur.KEY]
_ALERT = ["market", *cur.KEY, "origin", "destination", *ALERT_COLUMNS]
_REQUEST = ["request_id", "opened_at", "request_origin", "request_destination", "travel_day"]


def start_customer_notices(spark: SparkSession, feeds: dict[str, str], requests: str, out: str, files_per_trigger: int | None = None) -> None:
    """Append a notice for each request and alert on its route and travel day to ``out/notices``.

    ``feeds`` has the source of each market's flight feed.  A micro-batch holds
    new requests and new or corrected alerts; each side is kept and matched
    with all of the other, so it doesn't matter which arrives first.  A pair is
    matched once: what was seen before is left out, and pairs of two new rows
    come from one of the two joins only.  So notices, which can be far more than
    requests and alerts, are written as they are found and never sorted by key.
    ``out/corrected`` lists the alerts whose earlier notices no longer hold.
    """
    versions = None
    for market, source in feeds.items():
        feed = cur.keyed_versions(read_stream(spark, source, "flights_br", files_per_trigger)).where(is_disrupted())
        feed = feed.withColumn("market", F.lit(market))
        versions = feed if versions is None else versions.unionByName(feed)
    first = F.struct(
        F.col("registrado_em").alias("first_disrupted_at"), F.col("registro_id").alias("alert_registro_id"), disruption_kind().alias("kind"),
        airport("sigla_icao_aeroporto_origem").alias("origin"), airport("sigla_icao_aeroporto_destino").alias("destination"),
    )
    alerts = versions.groupBy("market", *cur.KEY).agg(F.min(first).alias("a")).select("market", *cur.KEY, "a.*")
    asked = read_stream(spark, requests, "customer_requests", files_per_trigger).select(
        "request_id", "opened_at", airport("origin").alias("request_origin"), airport("destination").alias("request_destination"),
        strict_date("travel_day").alias("travel_day"),
    )

    def match(batch: DataFrame, batch_id: int) -> None:
        changed = stored(batch, "notice-changes")  # the stateful batch runs once
        alert_key = ["market", *cur.KEY]
        new_alerts = changed.where("market IS NOT NULL").select(*_ALERT)
        new_requests = changed.where("market IS NULL AND travel_day IS NOT NULL").select(*_REQUEST)
        new_requests = upsert.latest_per_key(new_requests.withColumn(upsert.BATCH, F.lit(batch_id)), ["request_id"])
        earlier_alerts = upsert.read_table(spark, f"{out}/alerts", alert_key, before=batch_id)
        earlier_requests = upsert.read_log(spark, f"{out}/requests", before=batch_id)
        if earlier_alerts is not None:
            new_alerts = new_alerts.subtract(earlier_alerts.select(*_ALERT))
            new_requests = new_requests.join(earlier_requests, "request_id", "left_anti")
        upsert.write_batch(new_alerts, f"{out}/alerts", batch_id)
        upsert.write_batch(new_requests, f"{out}/requests", batch_id)
        new_alerts = spark.read.parquet(upsert.batch_path(f"{out}/alerts", batch_id))
        new_requests = spark.read.parquet(upsert.batch_path(f"{out}/requests", batch_id))
        if earlier_alerts is None:
            notices = _notices(new_requests, new_alerts)
        else:
            corrected = new_alerts.join(earlier_alerts, alert_key, "left_semi").select(*alert_key)
            upsert.write_batch(corrected, f"{out}/corrected", batch_id)
            all_alerts = upsert.read_table(spark, f"{out}/alerts", alert_key, before=batch_id + 1)
            notices = _notices(earlier_requests, new_alerts).unionByName(_notices(new_requests, all_alerts))
        upsert.write_batch(notices, f"{out}/notices", batch_id)

    q = alerts.unionByName(asked, allowMissingColumns=True).writeStream.outputMode("update").foreachBatch(match)
    upsert.run_to_completion(q, f"{out}/_checkpoints/notices")


def _notices(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    on_route = (F.col("request_origin") == F.col("origin")) & (F.col("request_destination") == F.col("destination"))
    found = requests.join(alerts, on_route & (F.col("travel_day") == F.to_date("partida_prevista")))
    return found.select(*NOTICE_KEY, "kind", F.greatest("first_disrupted_at", "opened_at").alias("notice_at"))


def notice_table(spark: SparkSession, out: str) -> DataFrame:
    """One notice per request and flight; those from before their alert was corrected are left out."""
    notices, corrected = (upsert.read_log(spark, f"{out}/{name}") for name in ("notices", "corrected"))
    if corrected is not None:
        last = corrected.groupBy("market", *cur.KEY).agg(F.max(upsert.BATCH).alias("corrected_in"))
        same_flight = [notices[c] == last[c] for c in ("market", *cur.KEY)]
        notices = notices.join(last, [*same_flight, notices[upsert.BATCH] < last["corrected_in"]], "left_anti")
    return notices.select(*NOTICE_KEY, "kind", "notice_at")


def stream_customer_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tell customers that a flight on their route and travel day is disrupted, once both reports have arrived."""
    out = run_folder(spark, "customer_notices")
    feeds = {market: stream_source(base_dir, table) for market, table in MARKET_TABLES.items()}
    start_customer_notices(spark, feeds, stream_source(base_dir, "customer_requests"), out)
    return notice_table(spark, out)


# -- route counts -----------------------------------------------------------------

def _route_contribution(df: DataFrame, sign: int) -> DataFrame:
    s = F.lit(sign)
    return df.where(F.col("sigla_icao_aeroporto_destino").isNotNull()).select(
        airport("sigla_icao_aeroporto_origem").alias("origin"),
        airport("sigla_icao_aeroporto_destino").alias("destination"),
        s.alias("flights"),
        (is_disrupted().cast("int") * s).alias("disrupted"),
        (is_cancelled().cast("int") * s).alias("cancelled"),
    )


def start_route_disruption_counts(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> None:
    """Maintain per-route counts as count deltas: a new version adds itself and removes the version it replaces."""
    feed = read_stream(spark, source, "flights_br", files_per_trigger)
    current_path, delta_path = f"{out}/current", f"{out}/route_deltas"

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Write the new versions first and read them back, so the stateful
        # batch plan runs once.
        upsert.write_batch(batch, current_path, batch_id)
        spark_ = batch.sparkSession
        fresh = spark_.read.parquet(upsert.batch_path(current_path, batch_id))
        previous = upsert.read_table(spark_, current_path, cur.KEY, before=batch_id)
        deltas = _route_contribution(fresh, 1)
        if previous is not None:
            replaced = previous.join(fresh.select(*cur.KEY), cur.KEY, "left_semi")
            deltas = deltas.unionByName(_route_contribution(replaced, -1))
        summed = deltas.groupBy("origin", "destination").agg(*[F.sum(c).alias(c) for c in ["flights", "disrupted", "cancelled"]])
        upsert.write_batch(summed, delta_path, batch_id)

    q = _current_versions(feed).writeStream.outputMode("update").foreachBatch(apply)
    upsert.run_to_completion(q, f"{out}/_checkpoints/routes")


def route_counts(spark: SparkSession, out: str) -> DataFrame:
    deltas = upsert.read_log(spark, f"{out}/route_deltas")
    totals = deltas.groupBy("origin", "destination").agg(*[F.sum(c).cast("bigint").alias(c) for c in ["flights", "disrupted", "cancelled"]])
    return totals.where(F.col("flights") > 0).withColumn("disrupted_share", F.col("disrupted") / F.col("flights"))


def stream_route_disruption_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-route disruption counts kept current while the Brazilian feed streams in."""
    out = run_folder(spark, "route_counts")
    start_route_disruption_counts(spark, stream_source(base_dir, "flights_br"), out)
    return route_counts(spark, out)


# -- postal-code lookup -------------------------------------------------------------

def start_cep_lookup(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> None:
    """Upsert the CEP lookup at ``out/lookup`` from stored responses; invalid codes to ``out/quarantine``."""
    classified = geo.classify_cep_responses(read_stream(spark, source, "cep_fetches", files_per_trigger))
    lookup = (
        classified.where(F.col("code").isNotNull())
        .dropDuplicates(["fetch_id"])
        .groupBy(F.col("code").alias("cep"))
        .agg(F.max(geo.best_response()).alias("b"), F.count(F.lit(1)).alias("responses"))
        .select("cep", "b.latitude", "b.longitude", "b.outcome", "b.fetch_id", "responses")
    )
    q = lookup.writeStream.outputMode("update").foreachBatch(upsert.upsert_sink(f"{out}/lookup"))
    upsert.run_to_completion(q, f"{out}/_checkpoints/lookup")
    bad = geo.classify_cep_responses(read_stream(spark, source, "cep_fetches", files_per_trigger))
    qq = (
        bad.where(F.col("code").isNull()).dropDuplicates(["fetch_id"])
        .select("fetch_id", "cep", "fetched_at", "status", F.lit("invalid_code").alias("reason"))
        .writeStream.format("parquet").option("path", f"{out}/quarantine").outputMode("append")
    )
    upsert.run_to_completion(qq, f"{out}/_checkpoints/quarantine")


def stream_cep_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Brazilian postal-code lookup maintained as responses are stored."""
    out = run_folder(spark, "cep_lookup")
    start_cep_lookup(spark, stream_source(base_dir, "cep_fetches"), out)
    return upsert.read_table(spark, f"{out}/lookup", ["cep"]).select("cep", *geo.LOOKUP_COLUMNS)


# -- daily weather -------------------------------------------------------------------

WEATHER_KEY = ["service", "latitude", "longitude", "day"]


def start_weather_merge(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> None:
    """Upsert the daily weather table at ``out/daily``; an older response arriving late never wins."""
    positions = wx.response_positions(read_stream(spark, source, "weather_fetches", files_per_trigger))
    newest = F.struct("fetched_at", "fetch_id", "temperature_in_celsius", "precipitation_mm")
    daily = positions.groupBy(*WEATHER_KEY).agg(F.max(newest).alias("n")).select(
        *WEATHER_KEY, "n.temperature_in_celsius", "n.precipitation_mm",
        wx.rain_flag(F.col("n.precipitation_mm")).alias("precipitation"), "n.fetch_id",
    )
    q = daily.writeStream.outputMode("update").foreachBatch(upsert.upsert_sink(f"{out}/daily"))
    upsert.run_to_completion(q, f"{out}/_checkpoints/daily")


def stream_weather_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily weather table maintained as forecast and history responses are stored."""
    out = run_folder(spark, "weather_merge")
    start_weather_merge(spark, stream_source(base_dir, "weather_fetches"), out)
    return upsert.read_table(spark, f"{out}/daily", WEATHER_KEY).select(*wx.DAILY_COLUMNS)


# -- request enrichment -----------------------------------------------------------------

def start_request_enrichment(spark: SparkSession, source: str, lookup: DataFrame, daily: DataFrame, out: str, files_per_trigger: int | None = None) -> None:
    """Append enriched requests to ``out/enriched``; the file sink commits each batch once."""
    requests = read_stream(spark, source, "customer_requests", files_per_trigger)
    q = enrich_requests(requests, lookup, daily).writeStream.format("parquet").option("path", f"{out}/enriched").outputMode("append")
    upsert.run_to_completion(q, f"{out}/_checkpoints/enriched")


def stream_request_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer requests enriched as they arrive, against the stored lookup tables."""
    out = run_folder(spark, "request_enrichment")
    start_request_enrichment(spark, stream_source(base_dir, "customer_requests"), cep_lookup(spark, base_dir), daily_weather(spark, base_dir), out)
    return spark.read.parquet(f"{out}/enriched")


# -- invoice extraction -------------------------------------------------------------------

EXTRACT_VALUES = ["record_no", "reply_id", "nome", "cpf", "produtos"]


def start_invoice_extraction(spark: SparkSession, source: str, docs: DataFrame, out: str, files_per_trigger: int | None = None) -> None:
    """Upsert extracted rows by document at ``out/records`` as replies arrive.

    Each batch writes, for every document whose latest reply changed, a
    marker row plus the rows of that reply; a reader keeps a document's rows
    from its latest batch only, so a newer reply that does not parse removes
    the rows of an older one.
    """
    replies = read_stream(spark, source, "model_replies", files_per_trigger)
    latest = replies.groupBy("doc_id").agg(F.max(F.struct("answered_at", "reply_id", "answer")).alias("r")).select(
        "doc_id", "r.reply_id", "r.answer"
    )
    texts = docs.select("doc_id", "document")
    path = f"{out}/records"

    def apply(batch: DataFrame, batch_id: int) -> None:
        outcome, records = inv.parse_answer(F.col("answer"), F.col("_v"))
        parsed = inv.with_parsed_answer(batch.join(texts, "doc_id", "left")).select(
            "doc_id", "reply_id",
            F.when(~inv.has_document() | F.col("document").isNull(), "no_document").otherwise(outcome).alias("outcome"),
            records.alias("records"),
        )
        rows = inv.records_of(parsed).withColumn("marker", F.lit(False))
        markers = batch.select(
            "doc_id", *[F.lit(None).cast(t).alias(c) for c, t in [("record_no", "int"), ("reply_id", "bigint"), ("nome", "string"), ("cpf", "string"), ("produtos", "string")]],
            F.lit(True).alias("marker"),
        )
        upsert.write_batch(rows.unionByName(markers), path, batch_id)

    q = latest.writeStream.outputMode("update").foreachBatch(apply)
    upsert.run_to_completion(q, f"{out}/_checkpoints/records")


def extracted_table(spark: SparkSession, out: str) -> DataFrame:
    log = upsert.read_log(spark, f"{out}/records")
    newest = log.groupBy("doc_id").agg(F.max(upsert.BATCH).alias("_latest"))
    return (
        log.join(newest, "doc_id")
        .where((F.col(upsert.BATCH) == F.col("_latest")) & ~F.col("marker"))
        .select("doc_id", *EXTRACT_VALUES)
    )


def stream_invoice_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice fields extracted continuously as model replies arrive."""
    out = run_folder(spark, "invoice_extraction")
    start_invoice_extraction(spark, stream_source(base_dir, "model_replies"), read_table(spark, base_dir, "invoice_docs"), out)
    return extracted_table(spark, out)
