"""Current flights: one row per flight from a feed of versions.

A flight is (airline code, flight number, scheduled departure).  The feed
delivers several versions of a flight and sometimes the same record twice
(same ``registro_id``).  The current version is the one registered last, ties
broken by the greater ``registro_id``; it depends only on the set of records,
never on their order or on how they were split into files or runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.functions.flights import airline_code
from enrichkit.session import stored

KEY = ["airline_code", "numero_voo", "partida_prevista"]

# Stored columns carried from the kept version, in output order.
VERSION_COLUMNS = [
    "registro_id",
    "sigla_icao_empresa_aerea",
    "empresa_aerea",
    "sigla_icao_aeroporto_origem",
    "desc_aeroporto_origem",
    "partida_real",
    "sigla_icao_aeroporto_destino",
    "desc_aeroporto_destino",
    "chegada_prevista",
    "chegada_real",
    "situacao_voo",
    "justificativa",
    "registrado_em",
]

CURRENT_COLUMNS = KEY + VERSION_COLUMNS + ["versions"]

# The stored columns that reports over current flights read: what keying and
# choosing a version needs, plus route, status and times.  Selecting them
# before :func:`current_flights` lets the scan skip the descriptive texts.
REPORT_COLUMNS = [
    "registro_id", "sigla_icao_empresa_aerea", "numero_voo", "partida_prevista", "registrado_em",
    "sigla_icao_aeroporto_origem", "sigla_icao_aeroporto_destino", "partida_real", "chegada_prevista",
    "chegada_real", "situacao_voo",
]


# What a flight's history tells of each version.
HISTORY_COLUMNS = ("situacao_voo", "partida_real", "chegada_real")


def is_usable() -> Column:
    """A record can be keyed: it has a scheduled departure and a flight number."""
    return F.col("partida_prevista").isNotNull() & F.coalesce(F.length(F.trim("numero_voo")) > 0, F.lit(False))


def quarantine_reason() -> Column:
    return (
        F.when(F.col("partida_prevista").isNull(), "null_scheduled_departure")
        .when(F.coalesce(F.length(F.trim("numero_voo")), F.lit(0)) == 0, "empty_flight_number")
    )


def quarantined_records(feed: DataFrame) -> DataFrame:
    """Unusable records, each ``registro_id`` once, with the reason they were set aside."""
    return (
        feed.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["registro_id"])
    )


def keyed_versions(feed: DataFrame) -> DataFrame:
    """Usable records with the flight key columns added (repeats not yet removed)."""
    return (
        feed.where(is_usable())
        .withColumn("airline_code", airline_code())
        .withColumn("numero_voo", F.trim("numero_voo"))
    )


def _latest_first(columns: list[str] | None = None) -> Column:
    """A struct ordered by (registrado_em, registro_id) that carries the version's columns."""
    return F.struct(
        F.col("registrado_em").alias("_at"), F.col("registro_id").alias("_id"),
        *[F.col(c) for c in (VERSION_COLUMNS if columns is None else columns)],
    )


def current_flights(feed: DataFrame, unique_ids: bool = False) -> DataFrame:
    """One row per flight key: the latest version, plus the number of versions.

    A single aggregation: ``max`` over a struct led by (registrado_em,
    registro_id) picks the latest version and combines map-side, so a flight
    with very many versions is reduced before the shuffle; redelivered copies
    share a ``registro_id`` and are counted once by the distinct count.  That
    moves every record once more, which ``unique_ids`` saves for a feed
    without copies.

    Only the version columns present in ``feed`` are carried, so a caller
    that needs a few columns selects them first and the scan reads no more.
    """
    carried = [c for c in VERSION_COLUMNS if c in feed.columns]
    versions = F.count("registro_id") if unique_ids else F.count_distinct("registro_id")
    agg = keyed_versions(feed).groupBy(*KEY).agg(F.max(_latest_first(carried)).alias("v"), versions.alias("versions"))
    return agg.select(*KEY, *[F.col("v." + c).alias(c) for c in carried], "versions")


def merge_current(current: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Merge newly keyed, de-duplicated versions into a current-flights table.

    ``new_versions`` must hold only records whose ``registro_id`` is not yet
    counted (see :func:`flight_history` for keeping that set).  The version
    counts add up and the later of the two versions wins, so applying the
    batches of a feed in any order gives the table of the whole feed.
    """
    fresh = keyed_versions(new_versions).withColumn("versions", F.col("registro_id").isNotNull().cast("long"))
    both = current.select(*CURRENT_COLUMNS).unionByName(fresh.select(*CURRENT_COLUMNS))
    agg = both.groupBy(*KEY).agg(F.max(_latest_first()).alias("v"), F.sum("versions").alias("versions"))
    return agg.select(*KEY, *[F.col("v." + c).alias(c) for c in VERSION_COLUMNS], "versions")


def flight_history(feed: DataFrame, bucket_seconds: int = 3600, columns: tuple[str, ...] = HISTORY_COLUMNS, unique_ids: bool = False) -> DataFrame:
    """Every version of every flight with its validity interval and the stored ``columns``.

    Versions of a key are ordered by (registrado_em, registro_id); each is
    valid from its own registration until the next version's, the last one
    being current.  Redelivered records are removed first; the removal
    combines copies map-side, so a record delivered many times costs little.
    With ``unique_ids`` the feed has no copies and isn't searched for them.

    A window over the whole flight key would sort all versions of a flight
    in one task.  Instead the versions are split into buckets of
    ``bucket_seconds`` of registration time, which keeps their order:
    numbering and the next version are computed within each (key, bucket),
    and a table with one row per (key, bucket) -- its version count and its
    first registration -- supplies the versions of earlier buckets and the
    start of the next bucket.  A flight with very many versions is thereby
    spread over its buckets, and only the small bucket table is ordered per
    key.
    """
    width = int(bucket_seconds) * 1_000_000
    versions = keyed_versions(feed) if unique_ids else keyed_versions(feed).dropDuplicates(["registro_id"])
    versions = versions.withColumn("_bucket", F.floor(F.unix_micros("registrado_em") / F.lit(width)))
    in_bucket = Window.partitionBy(*KEY, "_bucket").orderBy("registrado_em", "registro_id")
    ranked = versions.select(
        *KEY,
        "_bucket",
        F.row_number().over(in_bucket).alias("_rn"),
        "registro_id",
        *columns,
        F.col("registrado_em").alias("valid_from"),
        F.lead("registrado_em").over(in_bucket).alias("_next_in_bucket"),
    )
    # The ranked rows feed both the bucket table and the final join; writing
    # them once to the shared folder keeps the deduplication and the
    # window from running twice.
    ranked = stored(ranked, "ranked-versions")
    buckets = ranked.groupBy(*KEY, "_bucket").agg(
        F.max("_rn").alias("_n"), F.min("valid_from").alias("_first")
    )
    by_bucket = Window.partitionBy(*KEY).orderBy("_bucket")
    buckets = buckets.select(
        *KEY,
        "_bucket",
        F.coalesce(F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(by_bucket).alias("_next_bucket_first"),
    )
    joined = ranked.join(buckets, [*KEY, "_bucket"])
    valid_to = F.coalesce(F.col("_next_in_bucket"), F.col("_next_bucket_first"))
    return joined.select(
        *KEY,
        (F.col("_before") + F.col("_rn")).cast("int").alias("version_no"),
        "registro_id",
        *columns,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def status_changes(feed: DataFrame) -> DataFrame:
    """Per airline: flights, versions, flights whose status ever changed, and status changes.

    A change is a pair of consecutive versions of a flight whose statuses,
    upper-cased and trimmed, differ (a NULL status differs from any text).
    Each version is paired with the one before it by an equi-join on the
    flight key and version number, so a flight with very many versions is
    spread over its version numbers instead of one window task.
    """
    status = F.upper(F.trim(F.col("situacao_voo")))
    history = flight_history(feed).select(*KEY, "version_no", status.alias("status"))
    before = history.select(*KEY, (F.col("version_no") + 1).alias("version_no"), F.col("status").alias("prev"))
    changed = (
        history.join(before, [*KEY, "version_no"])
        .where(~F.col("status").eqNullSafe(F.col("prev")))
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    per_flight = history.groupBy(*KEY).agg(F.count(F.lit(1)).alias("versions")).join(changed, KEY, "left")
    return per_flight.groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("versions").alias("versions"),
        F.count("changes").alias("flights_changed"),
        F.coalesce(F.sum("changes"), F.lit(0)).cast("bigint").alias("status_changes"),
    )
