"""Calls to services under a budget, with retries and progress kept in a table.

Every answer is written to the folder ``store`` as soon as its task ends, also if
the job fails later.  What is left to do follows from the codes and that table
alone, so a stopped run is simply started again and repeats no finished call.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichkit.session import stored

CALLS = "service string, code string, attempt int, status int, body string, fetched_at timestamp"

#: Takes calls (``service``, ``code``, ``attempt``) and returns them with ``status`` and ``body``.
Client = Callable[[DataFrame], DataFrame]


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet rows appended to ``path`` so far; none before the first ones."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_by_task(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to ``path``; a task's rows stay if another task fails."""
    rows.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)


def has_failed(status: Column) -> Column:
    """Whether a call is worth another try: no answer, too many requests, or a fault of the service."""
    return status.isNull() | (status == 429) | (status >= 500)


def progress(spark: SparkSession, store: str) -> DataFrame:
    """Per service and code: the number of ``calls``, and ``status``, ``body`` and time of the last."""
    last = F.max(F.struct("attempt", "fetched_at", "status", "body")).alias("l")
    rows = read_appended(spark, store, CALLS).groupBy("service", "code").agg(last)
    return rows.select("service", "code", F.col("l.attempt").alias("calls"), "l.status", "l.body", "l.fetched_at")


def _within_budget(calls: DataFrame, budget: dict[str, int]) -> DataFrame:
    """At most ``budget`` of the calls to each service, first tries first.

    The calls are dealt over tasks, and each task gets its part of the budget.
    """
    tasks = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(calls.withColumn("task", F.pmod(F.xxhash64("code"), F.lit(tasks)).cast("int")), "calls-due")
    sums = dealt.groupBy("service", "task").agg(F.count("*").alias("n"))
    up_to = Window.partitionBy("service").orderBy("task")  # one row a task
    share = F.least(F.element_at(F.create_map(*[F.lit(x) for pair in budget.items() for x in pair]), F.col("service")), F.sum("n").over(Window.partitionBy("service")))
    part = lambda n: F.floor(share * n / F.sum("n").over(Window.partitionBy("service")))
    until = F.sum("n").over(up_to)
    quotas = sums.select("service", "task", (part(until) - part(until - F.col("n"))).alias("quota"))
    place = F.row_number().over(Window.partitionBy("service", "task").orderBy("attempt", "code"))
    return dealt.withColumn("place", place).join(quotas, ["service", "task"]).where("place <= quota").select("service", "code", "attempt")


def call_once(codes: DataFrame, client: Client, store: str, budget: dict[str, int], tries: int = 4, wait_seconds: float = 1.0) -> float | None:
    """One run: call for the ``codes`` (``service``, ``code``) that are due, as far as the ``budget`` of each service goes.

    A failed code is due again after ``wait_seconds``, then twice as long, and so on.  Returns the seconds
    until more codes are due, 0 if some were left for want of budget, or None when all have ended.
    """
    known = progress(codes.sparkSession, store)
    left = codes.join(known, ["service", "code"], "left").where(F.col("calls").isNull() | has_failed(F.col("status")) & (F.col("calls") < tries))
    wait = F.coalesce(
        F.unix_micros("fetched_at") / 1e6 + wait_seconds * F.pow(F.lit(2.0), F.col("calls") - 1) - F.unix_micros(F.current_timestamp()) / 1e6, F.lit(0.0)
    )
    left = stored(left.select("service", "code", (F.coalesce("calls", F.lit(0)) + 1).alias("attempt"), wait.alias("wait")), "calls-left")
    soonest = left.agg(F.min("wait")).first()[0]
    if soonest is None or soonest > 0:
        return soonest
    answers = client(_within_budget(left.where("wait <= 0"), budget)).withColumn("fetched_at", F.current_timestamp())
    append_by_task(answers.select(*[c.split()[0] for c in CALLS.split(", ")]), store)
    return 0.0


def call_until_ended(codes: DataFrame, client: Client, store: str, share: float = 0.5, tries: int = 4, wait_seconds: float = 1.0) -> DataFrame:
    """Runs follow each other until every code has an answer or ``tries`` failures; returns the :func:`progress`.

    A run makes at most ``share`` times as many calls to a service as that has codes, rounded up.
    """
    codes = stored(codes.select("service", "code").distinct(), "codes")
    budget = {r["service"]: -int(-r["count"] * share // 1) for r in codes.groupBy("service").count().collect()}
    while (wait := call_once(codes, client, store, budget, tries, wait_seconds)) is not None:
        time.sleep(wait)
    return codes.join(progress(codes.sparkSession, store), ["service", "code"]).drop("fetched_at")
