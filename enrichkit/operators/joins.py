"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_grand_total(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Attach the sum of ``col`` over all rows as column ``alias``.

    The total is a one-row aggregate; joining it by broadcast keeps ``df``
    partitioned as it is instead of pulling every row into one window task.
    """
    total = df.agg(F.sum(col).alias(alias))
    return df.join(F.broadcast(total), how="inner")
