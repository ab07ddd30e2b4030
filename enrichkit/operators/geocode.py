"""Postal-code geocoding from stored service responses.

Responses are decoded once into a lookup table with one classified row per
code, and rows to enrich are then left-joined to it.  The outcome of a
response is:

* ``hit``   status 200 and usable coordinates;
* ``miss``  the service answered that it does not know the code (another
            status, or an empty JSON answer: null, false, 0, "", {} or []);
* ``error`` anything else: no status (transport failure), a body that is not
            JSON, or JSON without usable coordinates.

When a code has several responses the best outcome wins (hit over miss over
error), then the latest ``fetched_at``, then the greatest ``fetch_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.codes import cep_norm, mx_code
from enrichkit.functions.json import field, is_falsy, json_type, number_or_decimal_text, strict_json
from enrichkit.session import stored

# Fallback points used when a code is unknown: central São Paulo for
# Brazilian CEPs and Mexico City for Mexican postal codes.
SAO_PAULO = (-23.5502784, -46.6342179)
MEXICO_CITY = (19.432608, -99.133209)

LOOKUP_COLUMNS = ["latitude", "longitude", "outcome", "fetch_id", "responses"]


def _outcome(miss_extra: bool) -> Column:
    """hit, miss or error from the staged columns of :func:`_with_outcome`."""
    outcome = (
        F.when(F.col("status").isNull(), "error")
        .when(F.col("status") != 200, "miss")
        .when(F.col("_v").isNull(), "error")
        .when(F.col("_falsy"), "miss")
    )
    if miss_extra:
        outcome = outcome.when(F.col("_miss"), "miss")
    hit = (F.col("_t") == "object") & F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    return outcome.when(hit, "hit").otherwise("error")


def classify_cep_responses(responses: DataFrame) -> DataFrame:
    """Each Brazilian response with ``code``, ``outcome`` and, for hits, coordinates."""
    v = F.col("_v")
    lat, lon = number_or_decimal_text(field(v, "lat")), number_or_decimal_text(field(v, "lng"))
    return _with_outcome(_parsed(responses).withColumn("code", cep_norm("cep")), lat, lon, None)


def classify_mx_responses(responses: DataFrame) -> DataFrame:
    """Each Mexican response with ``code``, ``outcome`` and the first place's coordinates.

    An object without ``places`` or with an empty list is a miss; ``places``
    set to null, or a first place without coordinates, is an error.
    """
    v = F.col("_v")
    places = field(v, "places")
    first = F.try_variant_get(v, "$.places[0]", "variant")
    lat, lon = number_or_decimal_text(field(first, "latitude")), number_or_decimal_text(field(first, "longitude"))
    no_places = (F.col("_t") == "object") & (
        places.isNull() | ((json_type(places) == "array") & (F.size(F.try_variant_get(places, "$", "array<variant>")) == 0))
    )
    return _with_outcome(_parsed(responses).withColumn("code", mx_code("postalcode")), lat, lon, no_places)


def _parsed(responses: DataFrame) -> DataFrame:
    # Parse each body once; every later test reads the parsed value.
    return responses.withColumn("_v", strict_json(F.col("body")))


def _with_outcome(df: DataFrame, lat: Column, lon: Column, miss_extra: Column | None) -> DataFrame:
    # Each input of the outcome is staged in its own column, so that the JSON
    # type, the emptiness test and the coordinates are computed once per row
    # even though the outcome's branches refer to them several times.
    staged = (
        df.withColumn("_t", json_type(F.col("_v")))
        .withColumn("_falsy", is_falsy(F.col("_v"), F.col("_t")))
        .withColumn("_lat", lat)
        .withColumn("_lon", lon)
    )
    if miss_extra is not None:
        staged = staged.withColumn("_miss", miss_extra)
    return (
        staged.withColumn("outcome", _outcome(miss_extra is not None))
        .withColumn("latitude", F.when(F.col("outcome") == "hit", F.col("_lat")))
        .withColumn("longitude", F.when(F.col("outcome") == "hit", F.col("_lon")))
        .drop("_t", "_falsy", "_lat", "_lon", "_miss", "_v")
    )


def best_response():
    """A struct ordered by (outcome rank, fetched_at, fetch_id) carrying the response's values."""
    rank = F.when(F.col("outcome") == "hit", 2).when(F.col("outcome") == "miss", 1).otherwise(0)
    return F.struct(rank.alias("r"), "fetched_at", "fetch_id", "latitude", "longitude", "outcome")


def build_lookup(classified: DataFrame, key_name: str) -> DataFrame:
    """One row per valid code from its best response.

    A single aggregation: ``max`` over (outcome rank, fetched_at, fetch_id,
    ...) combines map-side, so a code fetched very often is reduced before
    the shuffle.  ``responses`` counts distinct ``fetch_id`` values, so
    repeated rows count once.
    """
    best = best_response()
    return (
        classified.where(F.col("code").isNotNull())
        .groupBy(F.col("code").alias(key_name))
        .agg(F.max(best).alias("b"), F.count_distinct("fetch_id").alias("responses"))
        .select(key_name, "b.latitude", "b.longitude", "b.outcome", "b.fetch_id", "responses")
    )


def quarantined_codes(classified: DataFrame, raw_col: str) -> DataFrame:
    """Responses whose code is not valid, each ``fetch_id`` once, with a reason."""
    return (
        classified.where(F.col("code").isNull())
        .dropDuplicates(["fetch_id"])
        .select("fetch_id", raw_col, "fetched_at", "status", F.lit("invalid_code").alias("reason"))
    )


def build_cep_lookup(responses: DataFrame) -> DataFrame:
    """Brazilian lookup: cep, latitude, longitude, outcome, fetch_id, responses."""
    return build_lookup(classify_cep_responses(responses), "cep")


def build_mx_lookup(responses: DataFrame) -> DataFrame:
    """Mexican lookup: postalcode, latitude, longitude, outcome, fetch_id, responses."""
    return build_lookup(classify_mx_responses(responses), "postalcode")


def geocode(
    df: DataFrame,
    code: Column,
    code_name: str,
    lookup: DataFrame,
    lookup_key: str,
    default_point: tuple[float, float] | None,
    on_error: str = "null",
) -> DataFrame:
    """Add ``code_name``, ``latitude``, ``longitude`` and ``geo_status`` to every row of ``df``.

    ``code`` is the normalised code (NULL when invalid).  A hit gives the
    lookup's coordinates; a miss, a NULL code or an unknown code gives
    ``default_point`` (or NULLs when it is None) with status ``miss``; an
    error gives NULL coordinates, or fails the job when ``on_error`` is
    ``"raise"`` -- only for rows that use the code.  The lookup has one row
    per code, so no input row is multiplied; it is written out first, so
    Spark picks the join by its bytes.
    """
    if on_error not in ("null", "raise"):
        raise ValueError("on_error must be 'null' or 'raise'")
    table = lookup.select(
        F.col(lookup_key).alias("_code"),
        F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"),
        F.col("outcome").alias("_outcome"),
    )
    joined = df.withColumn(code_name, code).join(
        stored(table, "geocode-lookup"), F.col(code_name) == F.col("_code"), "left"
    )
    status = F.when(F.col("_outcome").isin("hit", "error"), F.col("_outcome")).otherwise("miss")
    if on_error == "raise":
        status = F.when(status == "error", F.raise_error(F.concat(F.lit("geocoding failed for code "), F.col(code_name)))).otherwise(status)
    d_lat = F.lit(default_point[0] if default_point else None).cast("double")
    d_lon = F.lit(default_point[1] if default_point else None).cast("double")
    return (
        joined.withColumn("geo_status", status)
        .withColumn("latitude", F.when(F.col("geo_status") == "hit", F.col("_lat")).when(F.col("geo_status") == "miss", d_lat))
        .withColumn("longitude", F.when(F.col("geo_status") == "hit", F.col("_lon")).when(F.col("geo_status") == "miss", d_lon))
        .drop("_code", "_lat", "_lon", "_outcome")
    )


def geocode_cep(df: DataFrame, lookup: DataFrame, cep_col: str = "cep", on_miss: str = "default", on_error: str = "null") -> DataFrame:
    """Add ``cep_norm`` and coordinates for a CEP column; misses get central São Paulo unless ``on_miss='null'``."""
    point = SAO_PAULO if on_miss == "default" else None
    return geocode(df, cep_norm(cep_col), "cep_norm", lookup, "cep", point, on_error)


def geocode_postal_mx(df: DataFrame, lookup: DataFrame, code_col: str = "postalcode", on_miss: str = "default", on_error: str = "null") -> DataFrame:
    """Add ``code`` and coordinates for a Mexican postal code; misses get Mexico City unless ``on_miss='null'``."""
    point = MEXICO_CITY if on_miss == "default" else None
    return geocode(df, mx_code(code_col), "code", lookup, "postalcode", point, on_error)


def fetch_backlog(codes: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Codes in use without a hit or miss: 'never_fetched' or 'only_errors', with request counts.

    ``codes`` has one column ``key`` of valid codes, one row per use.
    """
    used = codes.groupBy(key).agg(F.count(F.lit(1)).alias("requests"))
    return (
        used.join(lookup.select(key, "outcome"), key, "left")
        .where(F.col("outcome").isNull() | (F.col("outcome") == "error"))
        .select(key, F.when(F.col("outcome").isNull(), "never_fetched").otherwise("only_errors").alias("state"), "requests")
    )


def coordinate_conflicts(classified: DataFrame) -> DataFrame:
    """Codes whose hits disagree on coordinates, with the spread of their points."""
    hits = classified.where((F.col("outcome") == "hit") & F.col("code").isNotNull()).dropDuplicates(["fetch_id"])
    return (
        hits.groupBy(F.col("code").alias("cep"))
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct("latitude", "longitude").alias("points"),
            F.min("latitude").alias("lat_min"),
            F.max("latitude").alias("lat_max"),
            F.min("longitude").alias("lon_min"),
            F.max("longitude").alias("lon_max"),
        )
        .where(F.col("points") >= 2)
    )


def outcome_summary(lookup: DataFrame, quarantine: DataFrame, raw_col: str, country: str) -> DataFrame:
    """Codes and responses per lookup outcome, plus the quarantined codes."""
    decoded = lookup.groupBy("outcome").agg(F.count(F.lit(1)).alias("codes"), F.sum("responses").alias("responses"))
    invalid = quarantine.agg(
        F.count_distinct(raw_col).alias("codes"), F.count_distinct("fetch_id").alias("responses")
    ).select(F.lit("invalid_code").alias("outcome"), "codes", "responses")
    return (
        decoded.unionByName(invalid)
        .where(F.col("codes") > 0)
        .select(F.lit(country).alias("country"), "outcome", "codes", F.col("responses").cast("bigint").alias("responses"))
    )
