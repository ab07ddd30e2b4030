"""A keyed table maintained from micro-batches, merged when read.

Without a transactional table format, an upsert is written as a log: each
micro-batch writes its changed rows to ``<path>/batch=<id>`` and a reader keeps,
per key, the row of the highest batch.  A micro-batch that is replayed after
a failure rewrites its own folder, so the table is the same whether or not a
batch ran twice; together with the streaming checkpoint this gives
exactly-once results across stops and restarts.  :func:`compact` rewrites the
merged table when the log grows long.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All logged rows with their ``batch`` column, optionally only batches before ``before``."""
    try:
        df = spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/{BATCH}=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df


def latest_per_key(log: DataFrame, key: list[str]) -> DataFrame:
    """The row of the highest batch for every key (one aggregation, combined map-side)."""
    value_cols = [c for c in log.columns if c not in key and c != BATCH]
    latest = F.struct(F.col(BATCH).alias("_b"), *[F.col(c) for c in value_cols])
    return log.groupBy(*key).agg(F.max(latest).alias("_v")).select(*key, *[F.col("_v." + c).alias(c) for c in value_cols])


def read_table(spark: SparkSession, path: str, key: list[str], before: int | None = None) -> DataFrame | None:
    """The merged table: the latest row per key."""
    log = read_log(spark, path, before)
    return None if log is None else latest_per_key(log, key)


def upsert_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's changed rows to the log at ``path``."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return sink


def compact(spark: SparkSession, path: str, key: list[str], out: str) -> None:
    """Write the merged table to ``out`` (a new folder; the log is left as it is)."""
    table = read_table(spark, path, key)
    if table is not None:
        table.write.mode("overwrite").parquet(out)


def run_to_completion(query_builder, checkpoint: str) -> None:
    """Start a stream that processes everything available, then stops; wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
