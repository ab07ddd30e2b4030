"""Aggregate reports over a current-flights table.

Every report aggregates first and ranks or windows afterwards, so that a
window never sees more than one row per group (route, airline, origin-day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.functions.flights import (
    airline_code,
    airport,
    disruption_kind,
    is_cancelled,
    is_disrupted,
    is_late_arrival,
    is_late_departure,
    minutes_between,
    wall_micros,
)
from enrichkit.operators.joins import with_grand_total


def _n(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def disruption_by_route(current: DataFrame) -> DataFrame:
    """Flights, disruptions and cancellations per directed route."""
    return (
        current.where(F.col("sigla_icao_aeroporto_destino").isNotNull())
        .groupBy(
            airport("sigla_icao_aeroporto_origem").alias("origin"),
            airport("sigla_icao_aeroporto_destino").alias("destination"),
        )
        .agg(F.count(F.lit(1)).alias("flights"), _n(is_disrupted()).alias("disrupted"), _n(is_cancelled()).alias("cancelled"))
        .withColumn("disrupted_share", F.col("disrupted") / F.col("flights"))
    )


def top_disrupted_routes(current: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` routes with the most disrupted flights, ties by origin then destination."""
    order = [F.col("disrupted").desc(), F.col("origin").asc(), F.col("destination").asc()]
    top = disruption_by_route(current).where(F.col("disrupted") > 0).orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "origin", "destination", "disrupted", "flights"
    )


def disruption_by_airline_month(current: DataFrame) -> DataFrame:
    """Monthly flights, disruptions and their kinds per airline (wall-clock months)."""
    return (
        current.groupBy(
            airline_code().alias("airline_code"),
            F.trunc(F.to_date("partida_prevista"), "month").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _n(is_disrupted()).alias("disrupted"),
            _n(is_cancelled()).alias("cancelled"),
            _n(is_late_departure()).alias("late_departures"),
            _n(is_late_arrival()).alias("late_arrivals"),
        )
        .withColumn("disrupted_share", F.col("disrupted") / F.col("flights"))
    )


def _delays(current: DataFrame, *carried: str) -> DataFrame:
    return current.where(F.col("partida_real").isNotNull() & F.col("partida_prevista").isNotNull()).select(
        *carried,
        airport("sigla_icao_aeroporto_origem").alias("origin"),
        minutes_between("partida_real", "partida_prevista").alias("delay"),
    )


def departure_delay_percentiles(current: DataFrame) -> DataFrame:
    """Exact nearest-rank delay percentiles per origin.

    ``percentile_disc`` returns the smallest value whose cumulative share
    reaches the fraction, which is the nearest-rank definition.  It keeps a
    count per distinct delay value, not every row, and merges partial
    results, so a busy origin does not need all its rows in one task.
    """
    def pct(p: float) -> F.Column:
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY delay)")

    return _delays(current).groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("delay").alias("mean_delay"),
        pct(0.5).alias("p50"),
        pct(0.9).alias("p90"),
        pct(0.99).alias("p99"),
        (_n(F.col("delay") > 120) / F.count(F.lit(1))).alias("share_over_two_hours"),
    )


def approx_delay_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delay percentiles per origin from a mergeable quantile sketch.

    ``percentile_approx`` returns observed values whose rank error is at
    most ``flights / accuracy``; 10,000 keeps it well inside 1% of flights.
    """
    return (
        _delays(current)
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("flights"), F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"))
        .select("origin", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def delay_summaries(current: DataFrame, size: int = 4096) -> DataFrame:
    """One quantile sketch of the departure delays per origin and wall-clock day, with its number of flights.

    Sketches merge, so percentiles of any span of days come from this table alone.  A sketch holds about ``size``
    delays however many flights it stands for.  At the default a merged rank is off by about 0.1% of the flights,
    and by nothing while a span has fewer flights than ``size``.
    """
    delays = _delays(current.withColumn("day", F.to_date("partida_prevista")), "day")
    return delays.groupBy("origin", "day").agg(F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_double("delay", size).alias("delays"))


def moving_delay_percentiles(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Delay percentiles per origin over the ``days`` calendar days that end with each day that has flights."""
    window = Window.partitionBy("origin").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    merged = summaries.select("origin", "day", F.sum("flights").over(window).alias("flights"), F.kll_merge_agg_double("delays").over(window).alias("delays"))
    percentiles = [F.kll_sketch_get_quantile_double("delays", F.lit(p)).alias(name) for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return merged.select("origin", "day", "flights", *percentiles)


def daily_disruptions(current: DataFrame) -> DataFrame:
    """Flights and disrupted flights per origin and wall-clock day."""
    return current.groupBy(
        airport("sigla_icao_aeroporto_origem").alias("origin"), F.to_date("partida_prevista").alias("day")
    ).agg(F.count(F.lit(1)).alias("flights"), _n(is_disrupted()).alias("disrupted"))


def daily_disruption_series(current: DataFrame) -> DataFrame:
    """Daily counts per origin with the disrupted sum over the trailing seven calendar days.

    The frame is a range over day numbers, so days without flights count as
    zero without being materialised.
    """
    w = Window.partitionBy("origin").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily_disruptions(current).withColumn("disrupted_7d", F.sum("disrupted").over(w))


def disruption_spike_days(current: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Origin-days whose disrupted count exceeds the origin's mean plus ``sigmas`` population deviations."""
    daily = daily_disruptions(current)
    stats = daily.groupBy("origin").agg(F.avg("disrupted").alias("mean"), F.stddev_pop("disrupted").alias("std"))
    return (
        daily.join(stats, "origin")
        .where(F.col("disrupted") > F.col("mean") + F.lit(sigmas) * F.col("std"))
        .select("origin", "day", "disrupted", "mean", "std")
    )


def airline_on_time_rank(current: DataFrame, minutes: int = 15) -> DataFrame:
    """Share of operated flights leaving within ``minutes`` of schedule, dense-ranked per airline."""
    operated = current.where(F.col("partida_real").isNotNull() & F.col("partida_prevista").isNotNull())
    on_time = F.col("partida_real") <= F.col("partida_prevista") + F.expr(f"INTERVAL {int(minutes)} MINUTES")
    per_airline = (
        operated.groupBy(airline_code().alias("airline_code"))
        .agg(F.count(F.lit(1)).alias("operated"), _n(on_time).alias("on_time"))
        .withColumn("on_time_share", F.col("on_time") / F.col("operated"))
    )
    # One row per airline reaches the ranking window.
    return per_airline.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("on_time_share").desc())))


def flight_delay_minutes(current: DataFrame) -> DataFrame:
    """Departure and arrival delay in minutes and the disruption kind of each flight."""
    dep = minutes_between("partida_real", "partida_prevista")
    arr = minutes_between("chegada_real", "chegada_prevista")
    kind = disruption_kind(none_value="none")
    return current.select(
        "airline_code", "numero_voo", "partida_prevista",
        dep.alias("departure_delay_min"), arr.alias("arrival_delay_min"),
        kind.alias("kind"), (kind != "none").alias("disrupted"),
    )


def cancellation_reasons(current: DataFrame) -> DataFrame:
    """Cancelled flights per stated reason (whole text, trimmed) and their share."""
    reason = F.trim("justificativa")
    per_reason = (
        current.where(is_cancelled())
        .groupBy(F.when(F.coalesce(F.length(reason), F.lit(0)) > 0, reason).otherwise("(none)").alias("reason"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    return with_grand_total(per_reason, "flights", "all_cancelled").select(
        "reason", "flights", (F.col("flights") / F.col("all_cancelled")).alias("share")
    )


def daily_market_disruptions(current_by_market: DataFrame) -> DataFrame:
    """Flights, disrupted and cancelled per (market, day) over tagged current flights."""
    return current_by_market.groupBy("market", F.to_date("partida_prevista").alias("day")).agg(
        F.count(F.lit(1)).alias("flights"), _n(is_disrupted()).alias("disrupted"), _n(is_cancelled()).alias("cancelled")
    )


def disrupted_for_export(current_by_market: DataFrame) -> DataFrame:
    """Disrupted current flights keyed for export, with their kind and day."""
    return current_by_market.where(is_disrupted()).select(
        "market",
        F.to_date("partida_prevista").alias("day"),
        "airline_code",
        "numero_voo",
        "partida_prevista",
        "sigla_icao_aeroporto_origem",
        "sigla_icao_aeroporto_destino",
        disruption_kind().alias("kind"),
    )


def late_records(feed: DataFrame, utc_offset_hours: int = -3, min_hours: float = 24.0) -> DataFrame:
    """Feed records registered more than ``min_hours`` after the flight's scheduled arrival.

    Scheduled times are wall clock at a fixed offset (UTC-3 by default, no
    daylight saving); ``registrado_em`` is an instant.
    """
    arrival_epoch_us = wall_micros("chegada_prevista") - F.lit(utc_offset_hours * 3_600_000_000)
    lateness = (F.unix_micros("registrado_em") - arrival_epoch_us).cast("double") / F.lit(3_600_000_000.0)
    return (
        feed.where(F.col("chegada_prevista").isNotNull() & (lateness > min_hours))
        .dropDuplicates(["registro_id"])
        .select("registro_id", airline_code().alias("airline_code"), "numero_voo", "partida_prevista", "registrado_em", lateness.alias("lateness_hours"))
    )


# The status values a clean feed uses, case and spaces significant.
KNOWN_STATUSES = ["REALIZADO", "CANCELADO", "NÃO INFORMADO"]


def flight_record_quality(feed: DataFrame) -> DataFrame:
    """Rows breaking each basic data-quality rule, one scan and one small aggregate."""
    def odd_code(c: str) -> F.Column:
        return F.col(c).isNotNull() & ~F.col(c).rlike(r"^[A-Z]{4}$")

    counts = feed.agg(
        _n(F.col("partida_prevista").isNull()).alias("null_scheduled_departure"),
        _n(F.col("sigla_icao_aeroporto_destino").isNull()).alias("null_destination"),
        _n(odd_code("sigla_icao_aeroporto_origem") | odd_code("sigla_icao_aeroporto_destino")).alias("odd_airport_code"),
        _n(F.col("situacao_voo").isNull() | ~F.col("situacao_voo").isin(*KNOWN_STATUSES)).alias("odd_status"),
        _n(F.col("chegada_real") < F.col("partida_real")).alias("arrival_before_departure"),
        (F.count(F.lit(1)) - F.count_distinct("registro_id")).alias("redelivered"),
    )
    rules = ["null_scheduled_departure", "null_destination", "odd_airport_code", "odd_status", "arrival_before_departure", "redelivered"]
    stack = "stack(6, " + ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in rules) + ") AS (rule, rows)"
    return counts.selectExpr(stack)
