"""Flight search and current-flights jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.dates import strict_bound
from enrichkit.functions.flights import is_cancelled
from enrichkit.operators import current as cur
from enrichkit.operators import flight_stats, flights
from enrichkit.session import run_folder, stored
from enrichkit.sources import read_table

MARKET_TABLES = {"br": "flights_br", "mx": "flights_mx"}


def flight_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored Mexican flight record, thirteen columns in fixed order."""
    return flights.flight_listing(read_table(spark, base_dir, "flights_mx"))


def disrupted_flights(
    spark: SparkSession, base_dir: str, start: str = "2024-01-01", end: str = "2024-01-31",
    origin: str = "SBGR", destination: str = "MMMX",
) -> DataFrame:
    """Disrupted Brazilian records on a route and date range (defaults: SBGR to MMMX, January 2024)."""
    return flights.disrupted_flights(read_table(spark, base_dir, "flights_br"), start, end, origin, destination)


def disrupted_flights_mx(
    spark: SparkSession, base_dir: str, start: str = "2024-02-01", end: str = "2024-02-29 23:59:59",
    origin: str = "mmun", destination: str = "%",
) -> DataFrame:
    """The same search on the Mexican table (defaults: from MMUN to anywhere, February 2024)."""
    return flights.disrupted_flights(read_table(spark, base_dir, "flights_mx"), start, end, origin, destination)


def disrupted_flights_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged Brazilian search answered over the stored records in one job."""
    searches = read_table(spark, base_dir, "flight_searches").where(F.col("market") == "br")
    return flights.disrupted_flights_batch(read_table(spark, base_dir, "flights_br"), searches)


def current_flights(spark: SparkSession, base_dir: str, market: str, columns: list[str] | None = None) -> DataFrame:
    """The current-flights table of one market, built from its whole feed.

    With ``columns`` only those stored columns are read and carried, for
    reports that need a few of them (see ``REPORT_COLUMNS``).
    """
    feed = read_table(spark, base_dir, MARKET_TABLES[market])
    return cur.current_flights(feed if columns is None else feed.select(*columns))


def current_flights_both(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current flights of both markets with a ``market`` column."""
    return current_flights(spark, base_dir, "br", columns).withColumn("market", F.lit("br")).unionByName(
        current_flights(spark, base_dir, "mx", columns).withColumn("market", F.lit("mx"))
    )


def ingest_flights_br(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current Brazilian flights: one row per flight, latest version, version count."""
    return current_flights(spark, base_dir, "br")


def ingest_flights_mx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current Mexican flights, same rules as the Brazilian feed."""
    return current_flights(spark, base_dir, "mx")


def _searches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_searches")


def answer_flight_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted logged search answered against the current flights of its market."""
    searches = _searches(spark, base_dir).withColumn("reason", flights.rejection_reason()).where(F.col("reason").isNull())
    results = []
    for market in MARKET_TABLES:
        valid = flights.valid_searches(searches.where(F.col("market") == market))
        feed = read_table(spark, base_dir, MARKET_TABLES[market])
        results.append(flights.search_flights(cur.current_flights(feed), valid, span_source=feed))
    return results[0].unionByName(results[1])


def search_answer_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted logged search: its result count, the newest flight record behind the answer and that record's age.

    Only records registered by the time of the search count.
    record_age_minutes is the time from the newest answering record's
    registration to the search; NULL when the search returned nothing.
    Only the registration time of answering flights is carried through the
    search join.
    """
    searches = _searches(spark, base_dir).withColumn("reason", flights.rejection_reason()).where(F.col("reason").isNull())
    results = []
    for market in MARKET_TABLES:
        valid = flights.valid_searches(searches.where(F.col("market") == market))
        feed = read_table(spark, base_dir, MARKET_TABLES[market]).select(*cur.REPORT_COLUMNS)
        results.append(
            flights.search_flights(cur.current_flights(feed), valid, output_columns=["registrado_em"], span_source=feed)
        )
    known = F.when(F.col("registrado_em") <= F.col("called_at"), F.col("registrado_em"))
    answers = results[0].unionByName(results[1]).join(searches.select("search_id", "called_at"), "search_id")
    per_search = answers.groupBy("search_id").agg(F.count(known).alias("results"), F.max(known).alias("newest_record_at"))
    age = (F.unix_micros("called_at") - F.unix_micros("newest_record_at")) / F.lit(60_000_000.0)
    return (
        flights.valid_searches(searches)
        .select("search_id", "market", "called_at")
        .join(per_search, "search_id", "left")
        .select(
            "search_id", "market", F.coalesce("results", F.lit(0)).cast("bigint").alias("results"),
            "newest_record_at", age.alias("record_age_minutes"),
        )
    )


def rejected_flight_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged searches that cannot be answered, with the reason."""
    return flights.rejected_searches(_searches(spark, base_dir))


def search_result_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logged search: accepted, inverted or rejected, and how many flights it returned."""
    searches = _searches(spark, base_dir)
    answers = answer_flight_searches(spark, base_dir)
    counts = answers.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("results"), F.count(F.when(is_cancelled(), 1)).alias("cancelled_results")
    )
    status = (
        F.when(flights.rejection_reason().isNotNull(), "rejected")
        .when(strict_bound("start_date") > strict_bound("end_date"), "inverted")
        .otherwise("accepted")
    )
    return searches.select("search_id", status.alias("status")).join(counts, "search_id", "left").select(
        "search_id",
        "status",
        F.coalesce("results", F.lit(0)).cast("bigint").alias("results"),
        F.coalesce("cancelled_results", F.lit(0)).cast("bigint").alias("cancelled_results"),
    )


def flight_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every Brazilian flight with its validity interval."""
    return cur.flight_history(read_table(spark, base_dir, "flights_br"))


def flight_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airline: how many Brazilian flights changed status between versions, and how often."""
    feed = read_table(spark, base_dir, "flights_br").select(*cur.REPORT_COLUMNS)
    return cur.status_changes(feed)


def late_flight_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brazilian feed records registered more than a day after scheduled arrival (UTC-3)."""
    return flight_stats.late_records(read_table(spark, base_dir, "flights_br"))


def flight_record_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored Brazilian rows breaking each basic data-quality rule."""
    return flight_stats.flight_record_quality(read_table(spark, base_dir, "flights_br"))


def export_disrupted_flights(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write disrupted current flights of both markets partitioned by market and day; return what was written.

    Dynamic partition overwrite replaces only the (market, day) partitions
    this run writes.  Rows are clustered by (market, day) with a rebalance,
    so each folder gets few files, while adaptive execution splits a day
    that holds far more rows than the others across several tasks.
    Without ``out_dir`` a fresh folder under the session's checkpoint root
    is used.
    """
    out = out_dir or run_folder(spark, "disrupted_flights_export")
    rows = stored(flight_stats.disrupted_for_export(current_flights_both(spark, base_dir, cur.REPORT_COLUMNS)), "export-rows")
    (
        rows.hint("rebalance", "market", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("market", "day")
        .parquet(out)
    )
    return rows.select(
        "market", F.col("day").cast("date").alias("day"), "airline_code", "numero_voo", "partida_prevista",
        "sigla_icao_aeroporto_origem", "sigla_icao_aeroporto_destino", "kind",
    )


def search_answers_as_of_call(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted logged search and flight: whether it was answered when the search was made, and whether it is now."""
    searches = _searches(spark, base_dir).where(flights.rejection_reason().isNull())
    answers = []
    for market, name in MARKET_TABLES.items():
        valid = flights.valid_searches(searches.where(F.col("market") == market))
        answers.append(flights.answers_as_of_call(read_table(spark, base_dir, name).select(*cur.REPORT_COLUMNS), valid))
    return answers[0].unionByName(answers[1])
