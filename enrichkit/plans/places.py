"""Postal-code lookups, geocoding of customer requests and weather enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.codes import cep_norm, mx_code
from enrichkit.functions.dates import strict_date
from enrichkit.operators import geocode as geo
from enrichkit.operators import nearest
from enrichkit.operators import weather as wx
from enrichkit.sources import read_table


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_requests")


def cep_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.build_cep_lookup(read_table(spark, base_dir, "cep_fetches"))


def mx_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.build_mx_lookup(read_table(spark, base_dir, "mx_postal_fetches"))


def daily_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return wx.build_daily_weather(read_table(spark, base_dir, "weather_fetches"))


# -- lookup tables -----------------------------------------------------------

def build_cep_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One classified row per valid Brazilian CEP from its best stored response."""
    return cep_lookup(spark, base_dir)


def build_mx_postal_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One classified row per valid Mexican postal code from its best stored response."""
    return mx_lookup(spark, base_dir)


def cep_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.quarantined_codes(geo.classify_cep_responses(read_table(spark, base_dir, "cep_fetches")), "cep")


def mx_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.quarantined_codes(geo.classify_mx_responses(read_table(spark, base_dir, "mx_postal_fetches")), "postalcode")


def build_daily_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """One weather row per service, place and day from the newest stored response."""
    return daily_weather(spark, base_dir)


# -- geocoding ---------------------------------------------------------------

def geocode_cep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates per request CEP; unknown codes get central São Paulo, errors NULL."""
    out = geo.geocode_cep(_requests(spark, base_dir), cep_lookup(spark, base_dir), on_miss="default")
    return out.select("request_id", "cep_norm", "latitude", "longitude", "geo_status")


def geocode_cep_or_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates per request CEP, NULL for every failure."""
    out = geo.geocode_cep(_requests(spark, base_dir), cep_lookup(spark, base_dir), on_miss="null")
    return out.select("request_id", "cep_norm", "latitude", "longitude", "geo_status")


def geocode_postal_mx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates per request Mexican postal code; unknown codes get Mexico City."""
    out = geo.geocode_postal_mx(_requests(spark, base_dir), mx_lookup(spark, base_dir), on_miss="default")
    return out.select("request_id", "code", "latitude", "longitude", "geo_status")


def cep_fetch_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request CEPs without a hit or miss response, so that only those are fetched."""
    codes = _requests(spark, base_dir).select(cep_norm("cep").alias("cep")).where(F.col("cep").isNotNull())
    return geo.fetch_backlog(codes, cep_lookup(spark, base_dir), "cep")


def mx_postal_fetch_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request Mexican codes without a hit or miss response."""
    codes = _requests(spark, base_dir).select(mx_code("postalcode").alias("postalcode")).where(F.col("postalcode").isNotNull())
    return geo.fetch_backlog(codes, mx_lookup(spark, base_dir), "postalcode")


def cep_coordinate_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """CEPs whose successful responses disagree on coordinates."""
    return geo.coordinate_conflicts(geo.classify_cep_responses(read_table(spark, base_dir, "cep_fetches")))


def geocode_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes and responses per outcome for both postal services, quarantined codes included."""
    br = geo.outcome_summary(cep_lookup(spark, base_dir), cep_quarantine(spark, base_dir), "cep", "BR")
    mx = geo.outcome_summary(mx_lookup(spark, base_dir), mx_quarantine(spark, base_dir), "postalcode", "MX")
    return br.unionByName(mx)


def customer_request_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests breaking each validity rule, from one scan and one aggregate."""
    r = _requests(spark, base_dir)
    s, e = strict_date("range_start"), strict_date("range_end")

    def n(cond):
        return F.count(F.when(cond, 1))

    counts = r.agg(
        n(F.col("cep").isNull()).alias("null_cep"),
        n(F.col("cep").isNotNull() & cep_norm("cep").isNull()).alias("invalid_cep"),
        n(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("null_coordinates"),
        n(strict_date("travel_day").isNull()).alias("bad_travel_day"),
        n(s.isNotNull() & e.isNotNull() & (e < s)).alias("inverted_range"),
        n(F.col("country").isNull() | ~F.col("country").isin("BR", "MX")).alias("odd_country"),
    )
    rules = ["null_cep", "invalid_cep", "null_coordinates", "bad_travel_day", "inverted_range", "odd_country"]
    return counts.selectExpr("stack(6, " + ", ".join(f"'{x}', CAST({x} AS BIGINT)" for x in rules) + ") AS (rule, rows)")


def approx_distinct_ceps(spark: SparkSession, base_dir: str, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of distinct valid request CEPs (mergeable, fixed memory), and the exact row count."""
    codes = _requests(spark, base_dir).select(cep_norm("cep").alias("c")).where(F.col("c").isNotNull())
    return codes.agg(
        F.approx_count_distinct("c", rsd).cast("double").alias("distinct_ceps"), F.count(F.lit(1)).alias("rows")
    )


# -- weather -------------------------------------------------------------------

_WEATHER = ["temperature_in_celsius", "precipitation_mm", "precipitation", "weather_status"]


def forecast_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast weather for each request's own coordinates and travel day."""
    out = wx.forecast_weather(_requests(spark, base_dir), daily_weather(spark, base_dir))
    return out.select("request_id", "day", *_WEATHER)


def historical_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """History weather for the first day of each request's range."""
    out = wx.historical_weather(_requests(spark, base_dir), daily_weather(spark, base_dir))
    return out.select("request_id", "day", *_WEATHER)


def historical_weather_range_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """History weather over each request's whole range, beside the first-day-only lookup."""
    return wx.range_summary(_requests(spark, base_dir), daily_weather(spark, base_dir), "history")


def weather_by_postal_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geocode the Mexican postal code, then add forecast weather at that point."""
    placed = geo.geocode_postal_mx(_requests(spark, base_dir), mx_lookup(spark, base_dir), on_miss="default")
    out = wx.forecast_weather(placed, daily_weather(spark, base_dir))
    return out.select("request_id", "latitude", "longitude", "geo_status", "day", *_WEATHER)


def enrich_requests(requests: DataFrame, lookup: DataFrame, daily: DataFrame) -> DataFrame:
    """Geocode by CEP (default point for unknown codes) and add forecast weather at that point."""
    placed = geo.geocode_cep(requests, lookup, on_miss="default")
    out = wx.add_weather(placed, daily, "forecast", "latitude", "longitude", strict_date("travel_day"), "travel_day_date")
    return out.select(
        "request_id", "cep_norm", "latitude", "longitude", "geo_status",
        F.col("travel_day_date").alias("travel_day"), *_WEATHER,
    )


def enrich_customer_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with place (by CEP) and forecast weather, defaults marked as such."""
    return enrich_requests(_requests(spark, base_dir), cep_lookup(spark, base_dir), daily_weather(spark, base_dir))


def weather_fetch_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """(place, day) keys requests need that no stored forecast covers."""
    return wx.weather_backlog(_requests(spark, base_dir), daily_weather(spark, base_dir))


def weather_response_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored weather responses per service and kind, with the day rows they yield."""
    return wx.response_outcomes(read_table(spark, base_dir, "weather_fetches"))


def rain_summary_by_place(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days, rainy days, hottest day and total precipitation per service and place."""
    return wx.rain_summary(daily_weather(spark, base_dir))


def nearest_place_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forecast of the nearest place with stored weather for each request's travel day, and how far away that is."""
    return nearest.nearest_place_weather(_requests(spark, base_dir), daily_weather(spark, base_dir))


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far stored forecasts were from the weather that came, by how many days ahead they were fetched."""
    return wx.forecast_accuracy(read_table(spark, base_dir, "weather_fetches"))
