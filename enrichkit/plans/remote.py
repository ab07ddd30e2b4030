"""Jobs that call the services for what the stored responses lack.

Each job appends what it fetched to a folder of responses and reads that folder
before the next calls, so that a rerun asks only for what is missing.  Without a
folder, a fresh one in the session's shared one is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.codes import cep_norm, mx_code
from enrichkit.operators import calls, geocode, invoices, remote, weather
from enrichkit.session import run_folder, stored
from enrichkit.sources import SCHEMAS, read_table
from enrichkit.sources.tables import WEATHER_RESPONSES


def with_new_ids(rows: DataFrame, name: str, *known: DataFrame) -> DataFrame:
    """``rows`` with ids in column ``name`` that are greater than all in the tables ``known``."""
    last = max(t.agg(F.max(name)).first()[0] or 0 for t in known)
    return rows.withColumn(name, F.monotonically_increasing_id() + last + 1)


def _fetch_missing(spark: SparkSession, base_dir: str, store: str, table: str, missing, url: Column, transport: remote.Transport, partitions: int | None) -> DataFrame:
    """Append responses for the keys that ``missing`` finds to be lacking in ``table`` and in ``store``; returns all in ``store``."""
    path, schema = f"{store.rstrip('/')}/{table}", SCHEMAS[table]
    base, later = read_table(spark, base_dir, table), calls.read_appended(spark, path, schema)
    fetched = remote.fetch_responses(missing(base.unionByName(later)), url, transport, partitions)
    calls.append_by_task(with_new_ids(fetched, "fetch_id", base, later).select(*schema.names), path)
    return calls.read_appended(spark, path, schema)


def fetch_backlog_responses(spark: SparkSession, base_dir: str, transport: remote.Transport, store: str | None = None, partitions: int | None = None) -> DataFrame:
    """Fetch every CEP, Mexican code and forecast (place, day) that requests need and no stored response covers.

    One call per distinct key, spread over ``partitions`` tasks.  The responses are appended to
    ``cep_fetches``, ``mx_postal_fetches`` and ``weather_fetches`` in ``store``, in the form of these tables.
    Returns all responses in ``store``: service, key, fetch_id, url, fetched_at, status, body.
    """
    store, requests = store or run_folder(spark, "responses"), read_table(spark, base_dir, "customer_requests")
    cep = requests.select(cep_norm("cep").alias("cep")).where("cep IS NOT NULL")
    mx = requests.select(mx_code("postalcode").alias("postalcode")).where("postalcode IS NOT NULL")

    def places(responses: DataFrame) -> DataFrame:
        need, day = weather.weather_backlog(requests, weather.build_daily_weather(responses)), F.col("day").cast("string")
        return need.select(F.lit("forecast").alias("service"), (F.col("lat_e7") / 1e7).alias("latitude"), (F.col("lon_e7") / 1e7).alias("longitude"),
                           day.alias("start_date"), day.alias("end_date"))

    place = [F.col(c) for c in ("latitude", "longitude", "start_date", "end_date")]
    jobs = [
        ("cep", "cep_fetches", lambda r: geocode.fetch_backlog(cep, geocode.build_cep_lookup(r), "cep").select("cep"), remote.code_url(remote.CEP_URL, F.col("cep")), [F.col("cep")]),
        ("mx_postal", "mx_postal_fetches", lambda r: geocode.fetch_backlog(mx, geocode.build_mx_lookup(r), "postalcode").select("postalcode"),
         remote.code_url(remote.MX_POSTAL_URL, F.col("postalcode")), [F.col("postalcode")]),
        ("forecast", "weather_fetches", places, remote.weather_url(remote.FORECAST_URL, *place), place[:3]),
    ]
    found = []
    for service, table, missing, url, key in jobs:
        rows = _fetch_missing(spark, base_dir, store, table, missing, url, transport, partitions)
        if service == "forecast":
            rows = rows.where("service = 'forecast'")
        found.append(rows.select(F.lit(service).alias("service"), F.concat_ws(",", *key).alias("key"), "fetch_id", url.alias("url"), "fetched_at", "status", "body"))
    return found[0].unionByName(found[1]).unionByName(found[2])


def infer_invoice_answers(
    spark: SparkSession, base_dir: str, model: remote.Model, model_name: str = "caller-model", store: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Every stored invoice with the model's answer; each distinct text is sent once.

    Replies are appended to ``model_replies`` in ``store``, in the form of that table, one for each text;
    a text that has one is not sent again.  Returns ``doc_id``, ``reply_id``, ``model``, ``answered_at``, ``answer``.
    """
    path, schema = f"{store or run_folder(spark, 'replies')}/model_replies", SCHEMAS["model_replies"]
    docs = read_table(spark, base_dir, "invoice_docs").select("doc_id", "document")
    texts = docs.select("doc_id", F.when(invoices.has_document(), invoices.text_key()).alias("text_key"))
    # Another model's answers don't count.
    replies = lambda: calls.read_appended(spark, path, schema).where(F.col("model") == model_name).join(texts, "doc_id").drop("doc_id")
    missing = texts.where("text_key IS NOT NULL").join(replies().select("text_key"), "text_key", "left_anti")
    one_each = missing.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).join(docs, "doc_id").select("doc_id", "document")
    answers = remote.infer_answers(stored(one_each, "unanswered-texts"), model, model_name, partitions).withColumn("answered_at", F.current_timestamp())
    known = read_table(spark, base_dir, "model_replies"), calls.read_appended(spark, path, schema)
    calls.append_by_task(with_new_ids(answers, "reply_id", *known).select(*schema.names), path)
    return texts.join(replies(), "text_key", "left").select("doc_id", "reply_id", "model", "answered_at", "answer")


def missing_history(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The places and date ranges of ``requests`` whose first day no history response in ``responses`` covers."""
    found = weather.historical_weather(requests, weather.build_daily_weather(responses))
    # The day is only known for a valid range.
    missed = found.where("weather_status = 'miss' AND day IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    return missed.select("latitude", "longitude", F.col("range_start").alias("start_date"), F.col("range_end").alias("end_date")).distinct()


def fetch_history(requests: DataFrame, responses: DataFrame, transport: remote.Transport, partitions: int | None = None) -> DataFrame:
    """Call the history service once for each missing place and range; rows have the form of ``responses`` and new ids.

    The answers are written before they are returned, so that no later step calls the service again.
    """
    url = remote.weather_url(remote.HISTORY_URL, *map(F.col, ("latitude", "longitude", "start_date", "end_date")))
    fetched = remote.fetch_responses(missing_history(requests, responses), url, transport, partitions)
    fetched = with_new_ids(fetched.withColumn("service", F.lit("history")), "fetch_id", responses)
    return stored(fetched.select(*WEATHER_RESPONSES.names), "history-responses")


def fetch_history_weather(spark: SparkSession, base_dir: str, transport: remote.Transport, store: str | None = None) -> DataFrame:
    """Fetch the history weather that customer requests lack and append it to ``weather_fetches`` in ``store``; returns the new rows."""
    path = f"{store or run_folder(spark, 'responses')}/weather_fetches"
    known = read_table(spark, base_dir, "weather_fetches").unionByName(calls.read_appended(spark, path, WEATHER_RESPONSES))
    fetched = fetch_history(read_table(spark, base_dir, "customer_requests"), known, transport)
    calls.append_by_task(fetched, path)
    return fetched


def needed_codes(requests: DataFrame) -> DataFrame:
    """What ``requests`` need from each service, once: ``cep``, ``postalcode``, and ``forecast`` as ``lat_e7,lon_e7,day``."""
    nothing = requests.sparkSession.createDataFrame([], WEATHER_RESPONSES)
    codes = [
        requests.select(F.lit("cep").alias("service"), cep_norm("cep").alias("code")),
        requests.select(F.lit("postalcode").alias("service"), mx_code("postalcode").alias("code")),
        weather.weather_backlog(requests, weather.build_daily_weather(nothing)).select(F.lit("forecast").alias("service"), F.concat_ws(",", "lat_e7", "lon_e7", "day").alias("code")),
    ]
    return codes[0].union(codes[1]).union(codes[2]).where("code IS NOT NULL").distinct()


def http_client(transport: remote.Transport) -> calls.Client:
    """A client for :func:`fetch_within_budget` that asks the services themselves."""
    part = F.split("code", ",")
    degrees = lambda i: F.get(part, i).cast("double") / 1e7
    url = (
        F.when(F.col("service") == "cep", remote.code_url(remote.CEP_URL, F.col("code")))
        .when(F.col("service") == "postalcode", remote.code_url(remote.MX_POSTAL_URL, F.col("code")))
        .otherwise(remote.weather_url(remote.FORECAST_URL, degrees(0), degrees(1), F.get(part, 2), F.get(part, 2)))
    )
    return lambda wanted: remote.fetch_responses(wanted, url, transport)


def fetch_within_budget(spark: SparkSession, base_dir: str, client: calls.Client, store: str | None = None, wait_seconds: float = 1.0) -> DataFrame:
    """Fetch all that customer requests need, in runs of at most half as many calls to a service as it has codes.

    Failures are tried up to four times, after longer and longer waits.  Every response and the progress per code lie
    in ``store``; a stopped job goes on from there.  Returns the calls and the last response per service and code.
    """
    codes = needed_codes(read_table(spark, base_dir, "customer_requests"))
    return calls.call_until_ended(codes, client, store or run_folder(spark, "calls"), wait_seconds=wait_seconds).select("service", "code", "calls", "status", "body")
