"""Alerts for flights of which nothing is heard around their departure.

A flight is silent if neither a departure nor a cancellation was registered
within three hours after schedule.  What decides this is kept in the stream's
own state.  The greatest registration time of a market is its clock: once it
passes a flight's deadline, the flight is judged, whether or not it has a record
in that micro-batch.  Until then it stands in a table of waiting flights, which
every micro-batch writes anew; it holds what is announced, not the whole past.

Records may be read late, repeatedly and in any order: a flight is judged again
when one arrives, and an alert that no longer holds is withdrawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.flights import airline_code, airport, is_cancelled
from enrichkit.operators import current as cur
from enrichkit.operators.airports import by_code, instant
from enrichkit.plans.flights import MARKET_TABLES
from enrichkit.session import run_folder
from enrichkit.sources import read_stream, read_table
from enrichkit.sources.streams import stream_source
from enrichkit.streaming import upsert

KEY = ["market", *cur.KEY]
ALERT_COLUMNS = [*KEY, "deadline", "last_heard_at", "reported_at"]


def _deadline(zone: str | Column) -> Column:
    return instant("partida_prevista", zone) + F.expr("INTERVAL 3 HOURS")


def _flight_states(feed: DataFrame, airports: DataFrame) -> DataFrame:
    """Per flight its deadline, when it was last heard of by then, its first report and its newest record.

    The deadline depends on the time zone of the first record's origin, and a late
    record can change which is the first.  So the last record before the deadline is kept for each
    time zone of the airports.  Unusable records only move the clock; they share a key of NULLs.
    """
    zones = by_code(airports, "time_zone")
    names = {"UTC", *(r["time_zone"] for r in zones.select("time_zone").distinct().collect() if r["time_zone"])}
    at, keyed = F.col("registrado_em"), {"airline_code": airline_code(), "numero_voo": F.trim("numero_voo"), "partida_prevista": F.col("partida_prevista")}
    records = feed.select(
        "market", "registrado_em", "registro_id", airport("sigla_icao_aeroporto_origem").alias("code"),
        F.when(F.col("partida_real").isNotNull() | is_cancelled(), at).alias("report"),
        *[F.when(cur.is_usable(), column).alias(name) for name, column in keyed.items()],
    ).join(F.broadcast(zones), "code", "left")  # one row per airport
    heard = [part for z in sorted(names) for part in (F.lit(z), F.max(F.when(at <= _deadline(F.lit(z)), at)))]
    states = records.groupBy(*KEY).agg(
        F.min(F.struct("registrado_em", "registro_id", "time_zone")).alias("first"),
        F.create_map(*heard).alias("heard"), F.min("report").alias("reported_at"), F.max("registrado_em").alias("newest"),
    )
    zone = F.col("first.time_zone")
    return states.select(*KEY, _deadline(zone).alias("deadline"), F.col("heard")[zone].alias("last_heard_at"), "reported_at", "newest")


def start_silent_flights(spark: SparkSession, feeds: dict[str, str], airports: DataFrame, out: str, files_per_trigger: int | None = None) -> None:
    """Keep the alerts under ``out`` up to date; ``feeds`` has the source of each market's flight feed."""
    feed = None
    for market, source in feeds.items():
        records = read_stream(spark, source, "flights_br", files_per_trigger).withColumn("market", F.lit(market))
        feed = records if feed is None else feed.unionByName(records)

    def judge(batch: DataFrame, batch_id: int) -> None:
        def written(name: str, rows: DataFrame) -> DataFrame:
            upsert.write_batch(rows, f"{out}/{name}", batch_id)
            return batch.sparkSession.read.schema(rows.schema).parquet(upsert.batch_path(f"{out}/{name}", batch_id))

        changed = written("changed", batch)  # the stateful batch runs once
        clock, flights = changed.select("market", "newest"), changed.where("partida_prevista IS NOT NULL").withColumn("is_changed", F.lit(True))
        if batch_id:
            before = {name: batch.sparkSession.read.parquet(upsert.batch_path(f"{out}/{name}", batch_id - 1)) for name in ("clock", "waiting")}
            clock = clock.unionByName(before["clock"])
            flights = flights.unionByName(before["waiting"].join(changed, KEY, "left_anti").withColumn("is_changed", F.lit(False)))
        clock = written("clock", clock.groupBy("market").agg(F.max("newest").alias("newest")))
        flights = flights.drop("newest").join(F.broadcast(clock.withColumnRenamed("newest", "now")), "market")  # one row per market
        written("waiting", flights.where("deadline > now").select(*ALERT_COLUMNS, F.lit(None).cast("timestamp").alias("newest")))
        silent = F.expr("coalesce(deadline <= now AND last_heard_at IS NOT NULL AND (reported_at IS NULL OR reported_at > deadline), false)")
        # A late record can move a deadline by the hours between two time zones, so a flight that waits again may have an alert.
        again = F.col("is_changed") & F.expr("coalesce(deadline <= now + INTERVAL 26 HOURS, true)")
        written("alerts", flights.withColumn("silent", silent).where(F.col("silent") | again).select(*ALERT_COLUMNS, "silent"))

    q = _flight_states(feed, airports).writeStream.outputMode("update").foreachBatch(judge)
    upsert.run_to_completion(q, f"{out}/_checkpoints/silent")


def silent_flights(spark: SparkSession, out: str) -> DataFrame:
    """One alert per silent flight, without those withdrawn."""
    return upsert.read_table(spark, f"{out}/alerts", KEY).where("silent").select(*ALERT_COLUMNS)


def stream_silent_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """An alert for every announced flight without a reported departure or cancellation three hours after schedule."""
    out = run_folder(spark, "silent_flights")
    feeds = {market: stream_source(base_dir, table) for market, table in MARKET_TABLES.items()}
    start_silent_flights(spark, feeds, read_table(spark, base_dir, "airports"), out)
    return silent_flights(spark, out)
