"""Daily weather from stored forecast and history responses.

A response body carries parallel daily arrays; element ``i`` belongs to the
day ``start_date + i``.  Decoding turns every usable position into one row
per (service, place, day); enrichment then left-joins rows to that table on
coordinates rounded to 1e-7 degree and the day, with no nearest-point search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.codes import coord_e7
from enrichkit.functions.dates import date_in_zone, strict_date
from enrichkit.functions.json import json_type, strict_json
from enrichkit.session import stored

# The made-up record returned when no weather is known, kept so that
# downstream consumers see the same values as the per-call tool; the
# weather_status column marks it as a default.
FALLBACK = (25.0, 4.3, "yes")

DAILY_COLUMNS = ["service", "latitude", "longitude", "day", "temperature_in_celsius", "precipitation_mm", "precipitation", "fetch_id"]


def rain_flag(mm: Column) -> Column:
    """'yes' when precipitation is above zero, else 'no' (negative values included)."""
    return F.when(mm > 0, "yes").otherwise("no")


def _daily_array(v: Column, name: str) -> Column:
    """``daily.<name>`` as ARRAY<DOUBLE> when it is a JSON array (non-numbers become NULL), else NULL."""
    items = F.try_variant_get(v, f"$.daily.{name}", "array<variant>")
    return F.transform(items, lambda e: F.try_variant_get(e, "$", "double"))


def response_positions(responses: DataFrame) -> DataFrame:
    """Every usable (response, day) position, before choosing between responses.

    A response counts when ``start_date`` is a real date and the body is a
    JSON object whose ``daily`` holds both arrays; HTTP status is not looked
    at.  A position is usable when its precipitation is not NULL and it lies
    within the temperature array, whose value may itself be NULL.
    """
    v = F.col("_v")
    precip = _daily_array(v, "precipitation_sum")
    temp = _daily_array(v, "temperature_2m_max")
    start = strict_date("start_date")
    usable = responses.withColumn("_v", strict_json(F.col("body"))).select(
        "fetch_id", "service", "latitude", "longitude", "fetched_at", start.alias("start"), precip.alias("p"), temp.alias("t"),
        (json_type(v) == "object").alias("is_object"),
    ).where(F.col("is_object") & F.col("start").isNotNull() & F.col("p").isNotNull() & F.col("t").isNotNull())
    exploded = usable.select("*", F.posexplode("p").alias("i", "precipitation_mm"))
    return exploded.where(F.col("precipitation_mm").isNotNull() & (F.col("i") < F.size("t"))).select(
        "fetch_id",
        "service",
        "latitude",
        "longitude",
        "fetched_at",
        F.date_add("start", F.col("i")).alias("day"),
        F.element_at("t", F.col("i") + 1).alias("temperature_in_celsius"),
        "precipitation_mm",
    )


def build_daily_weather(responses: DataFrame) -> DataFrame:
    """One row per (service, latitude, longitude, day) from the newest response.

    ``max`` over (fetched_at, fetch_id, values) picks the newest response and
    combines map-side, so a place asked for very often is reduced before the
    shuffle; repeated rows share a ``fetch_id`` and change nothing.
    """
    newest = F.struct("fetched_at", "fetch_id", "temperature_in_celsius", "precipitation_mm")
    return (
        response_positions(responses)
        .groupBy("service", "latitude", "longitude", "day")
        .agg(F.max(newest).alias("n"))
        .select(
            "service", "latitude", "longitude", "day",
            "n.temperature_in_celsius", "n.precipitation_mm",
            rain_flag(F.col("n.precipitation_mm")).alias("precipitation"),
            "n.fetch_id",
        )
    )


def daily_by_point(daily: DataFrame, service: str) -> DataFrame:
    """Rows of one service keyed on rounded coordinates and day, one row per key.

    Two stored coordinates that round to the same key would otherwise both
    match; the row from the greatest ``fetch_id`` is kept.
    """
    newest = F.struct("fetch_id", "temperature_in_celsius", "precipitation_mm", "precipitation")
    return (
        daily.where(F.col("service") == service)
        .groupBy(coord_e7("latitude").alias("_lat_e7"), coord_e7("longitude").alias("_lon_e7"), F.col("day").alias("_day"))
        .agg(F.max(newest).alias("_w"))
    )


def add_weather(df: DataFrame, daily: DataFrame, service: str, lat: str, lon: str, day: Column, day_name: str = "day") -> DataFrame:
    """Add ``day_name``, the three weather fields and ``weather_status`` to every row of ``df``.

    A row finds weather when its coordinates, rounded to 1e-7 degree, and its
    day equal a stored row's; otherwise, or with NULL coordinates or day, it
    gets the fallback record and status ``miss``.  The struct is replaced as
    a whole, so a stored NULL temperature stays NULL.
    """
    table = daily_by_point(daily, service)
    keyed = df.withColumn(day_name, day).withColumn("_k_lat", coord_e7(lat)).withColumn("_k_lon", coord_e7(lon))
    joined = keyed.join(
        stored(table, "daily-weather"),
        (F.col("_k_lat") == F.col("_lat_e7")) & (F.col("_k_lon") == F.col("_lon_e7")) & (F.col(day_name) == F.col("_day")),
        "left",
    )
    hit = F.col("_w").isNotNull()
    return (
        joined.withColumn("temperature_in_celsius", F.when(hit, F.col("_w.temperature_in_celsius")).otherwise(F.lit(FALLBACK[0])))
        .withColumn("precipitation_mm", F.when(hit, F.col("_w.precipitation_mm")).otherwise(F.lit(FALLBACK[1])))
        .withColumn("precipitation", F.when(hit, F.col("_w.precipitation")).otherwise(F.lit(FALLBACK[2])))
        .withColumn("weather_status", F.when(hit, "hit").otherwise("miss"))
        .drop("_k_lat", "_k_lon", "_lat_e7", "_lon_e7", "_day", "_w")
    )


def forecast_weather(df: DataFrame, daily: DataFrame, lat: str = "latitude", lon: str = "longitude", day_col: str = "travel_day") -> DataFrame:
    """Forecast weather for each row's coordinates and day (text read strictly as 'YYYY-MM-DD')."""
    return add_weather(df, daily, "forecast", lat, lon, strict_date(day_col))


def historical_weather(df: DataFrame, daily: DataFrame, lat: str = "latitude", lon: str = "longitude", start: str = "range_start", end: str = "range_end") -> DataFrame:
    """History weather for the first day of each row's range only; the range is not aggregated.

    A range with an invalid bound or an end before its start is a miss.
    """
    s, e = strict_date(start), strict_date(end)
    return add_weather(df, daily, "history", lat, lon, F.when(s.isNotNull() & e.isNotNull() & (e >= s), s))


def weather_backlog(requests: DataFrame, daily: DataFrame, lat: str = "latitude", lon: str = "longitude", day_col: str = "travel_day") -> DataFrame:
    """(lat_e7, lon_e7, day) keys that requests need but the forecast table lacks, with request counts."""
    need = (
        requests.select(coord_e7(lat).alias("lat_e7"), coord_e7(lon).alias("lon_e7"), strict_date(day_col).alias("day"))
        .where(F.col("lat_e7").isNotNull() & F.col("lon_e7").isNotNull() & F.col("day").isNotNull())
        .groupBy("lat_e7", "lon_e7", "day")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    have = daily_by_point(daily, "forecast").select(
        F.col("_lat_e7").alias("lat_e7"), F.col("_lon_e7").alias("lon_e7"), F.col("_day").alias("day")
    )
    return need.join(have, ["lat_e7", "lon_e7", "day"], "left_anti")


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Stored responses per (service, kind) and the day rows each kind yields."""
    once = responses.dropDuplicates(["fetch_id"])
    v = F.col("_v")
    arrays_ok = (
        (json_type(v) == "object")
        & _daily_array(v, "precipitation_sum").isNotNull()
        & _daily_array(v, "temperature_2m_max").isNotNull()
        & strict_date("start_date").isNotNull()
    )
    kind = (
        F.when(F.col("body").isNull(), "no_body")
        .when(v.isNull(), "not_json")
        .when(~arrays_ok, "no_daily")
        .otherwise("daily")
    )
    per_response = once.withColumn("_v", strict_json(F.col("body"))).select("fetch_id", "service", kind.alias("kind"))
    days = response_positions(once).groupBy("fetch_id").agg(F.count(F.lit(1)).alias("days"))
    return (
        per_response.join(days, "fetch_id", "left")
        .groupBy("service", "kind")
        .agg(F.count(F.lit(1)).alias("responses"), F.coalesce(F.sum("days"), F.lit(0)).cast("bigint").alias("days"))
    )


def rain_summary(daily: DataFrame) -> DataFrame:
    """Days, rainy days, hottest day and total precipitation per service and place."""
    return daily.groupBy("service", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("precipitation") == "yes", 1)).alias("rainy_days"),
        F.max("temperature_in_celsius").alias("max_temperature"),
        F.sum("precipitation_mm").alias("total_precipitation_mm"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def range_summary(df: DataFrame, daily: DataFrame, service: str = "history", lat: str = "latitude", lon: str = "longitude",
                  start: str = "range_start", end: str = "range_end") -> DataFrame:
    """Weather over each row's whole date range: range days, covered days, rainy days, hottest and total rain.

    A range is valid when both bounds are real dates and the end is not
    before the start; range_days counts its days (0 when invalid).  Covered
    days are those with a stored row at the row's rounded coordinates.  The
    range is expanded into days only within the span the stored rows cover,
    so an open-ended range stays bounded; each expanded day matches at most
    one stored row on (coordinates, day), and the result is aggregated back
    per row.  status is 'invalid_range', 'none', 'partial' or 'full'.
    """
    table = stored(daily_by_point(daily, service), "daily-weather")
    span = table.agg(F.min("_day").alias("lo"), F.max("_day").alias("hi")).first()
    s, e = strict_date(start), strict_date(end)
    valid = s.isNotNull() & e.isNotNull() & (e >= s)
    rows = df.select(
        "request_id",
        F.when(valid, F.datediff(e, s) + 1).otherwise(0).alias("range_days"),
        coord_e7(lat).alias("_k_lat"), coord_e7(lon).alias("_k_lon"),
        F.when(valid, s).alias("_s"), F.when(valid, e).alias("_e"),
    )
    if span is None or span["lo"] is None:
        days = rows.withColumn("_day", F.lit(None).cast("date"))
    else:
        lo = F.greatest(F.col("_s"), F.lit(span["lo"]))
        hi = F.least(F.col("_e"), F.lit(span["hi"]))
        # greatest and least skip NULLs, so the bounds themselves are tested.
        inside = (
            F.col("_s").isNotNull() & F.col("_k_lat").isNotNull() & F.col("_k_lon").isNotNull() & (lo <= hi)
        )
        days = rows.withColumn("_day", F.explode_outer(F.when(inside, F.sequence(lo, hi))))
    joined = days.join(
        table.withColumnRenamed("_day", "_day_t"),
        (F.col("_k_lat") == F.col("_lat_e7")) & (F.col("_k_lon") == F.col("_lon_e7")) & (F.col("_day") == F.col("_day_t")),
        "left",
    )
    summary = joined.groupBy("request_id", "range_days").agg(
        F.count("_w").alias("covered_days"),
        F.count(F.when(F.col("_w.precipitation") == "yes", 1)).alias("rainy_days"),
        F.max("_w.temperature_in_celsius").alias("max_temperature"),
        F.sum("_w.precipitation_mm").alias("total_precipitation_mm"),
    )
    status = (
        F.when(F.col("range_days") == 0, "invalid_range")
        .when(F.col("covered_days") == 0, "none")
        .when(F.col("covered_days") < F.col("range_days"), "partial")
        .otherwise("full")
    )
    return summary.select(
        "request_id", F.col("range_days").cast("int").alias("range_days"), "covered_days", "rainy_days",
        "max_temperature", "total_precipitation_mm", status.alias("status"),
    )


def forecast_accuracy(responses: DataFrame, zone: str = "America/Sao_Paulo") -> DataFrame:
    """Stored forecasts against the history weather of the same place and day, by days ahead.

    Every forecast ever fetched counts, not only the newest of a day.  Those for
    one place and day that say the same are counted together before the join,
    so a place asked for very often brings few rows to it.
    """
    days_ahead = F.datediff("day", date_in_zone("fetched_at", zone))
    forecasts = (
        response_positions(responses.where("service = 'forecast'").dropDuplicates(["fetch_id"]))
        .select(
            coord_e7("latitude").alias("_lat_e7"), coord_e7("longitude").alias("_lon_e7"), F.col("day").alias("_day"), days_ahead.alias("lead_days"),
            F.col("temperature_in_celsius").alias("forecast"), rain_flag(F.col("precipitation_mm")).alias("rain"),
        )
        .where("lead_days >= 0")
        .groupBy("_lat_e7", "_lon_e7", "_day", "lead_days", "forecast", "rain")
        .agg(F.count("*").alias("n"))
    )
    actual = daily_by_point(build_daily_weather(responses.where("service = 'history'")), "history")
    pairs = forecasts.join(actual, ["_lat_e7", "_lon_e7", "_day"])
    error = F.col("forecast") - F.col("_w.temperature_in_celsius")
    compared = F.sum(F.when(error.isNotNull(), F.col("n")))

    def outcome(forecast: str, actual: str) -> Column:
        return F.coalesce(F.sum(F.when((F.col("rain") == forecast) & (F.col("_w.precipitation") == actual), F.col("n"))), F.lit(0))

    return pairs.groupBy("lead_days").agg(
        F.sum("n").alias("forecasts"),
        (F.sum(error * F.col("n")) / compared).alias("mean_error"),
        (F.sum(F.abs(error) * F.col("n")) / compared).alias("mean_abs_error"),
        outcome("yes", "yes").alias("rain_hits"),
        outcome("yes", "no").alias("false_alarms"),
        outcome("no", "yes").alias("missed_rain"),
        outcome("no", "no").alias("dry_hits"),
    )
