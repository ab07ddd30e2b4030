"""Session-level helpers: where jobs write intermediate tables, and how."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder for intermediate tables and streaming checkpoints.

    That is ``spark.checkpoint.dir``, or the warehouse where it is unset: both
    are on storage that the driver and all executors of a cluster share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder in the shared one for one run of job ``name``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a fresh shared folder and read it back.

    Later steps start from files that outlive any executor, nothing is
    computed twice, and Spark knows the table's bytes when it picks a join.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
