"""Held-out accuracy of the flight models on made-up flights with a planted pattern.

The rows are made up for the test: one airline cancels a flight every
day and departures after noon leave an hour late.  A model that learns
from route, airline and time must find both on the held-out later days.
"""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from enrichkit.operators import current as cur
from enrichkit.operators import models
from enrichkit.sources.tables import SCHEMAS


def _made_up_flights(spark, days=30):
    reg = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows, rid = [], 0
    for day in range(days):
        base = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        for airline in ("AAA", "BBB", "CCC"):
            for hour in range(6, 22):
                rid += 1
                dep = base + dt.timedelta(hours=hour)
                cancelled = airline == "CCC" and hour % 2 == 0
                late = dt.timedelta(minutes=60 if hour >= 12 else 0) + dt.timedelta(minutes=rid % 5)
                rows.append((
                    rid, airline, "Airline", str(100 + hour), "SBGR", "o", dep,
                    None if cancelled else dep + late, "SBRJ", "d", dep + dt.timedelta(hours=1), None,
                    "CANCELADO" if cancelled else "REALIZADO", None, reg,
                ))
    return cur.current_flights(spark.createDataFrame(rows, SCHEMAS["flights_br"]))


def test_cancellation_model_ranks_held_out_flights(spark):
    current = _made_up_flights(spark)
    weather = spark.createDataFrame([("forecast", dt.date(2024, 1, 1), 0.0)], "service string, day date, precipitation_mm double")
    scored = models.cancellation_risk(current, weather)
    holdout = scored.where(F.col("split") == "holdout").select(
        F.col("cancelled").cast("double").alias("label"), F.col("cancel_probability").alias("rawPrediction")
    )
    assert holdout.count() > 0
    assert BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(holdout) > 0.75
    assert scored.count() == current.count()


def test_delay_model_beats_the_mean_on_held_out_days(spark):
    scored = models.delay_forecast(_made_up_flights(spark), min_leaf=20)
    train_mean = scored.where("split = 'train'").agg(F.avg("departure_delay_min")).first()[0]
    err = scored.where("split = 'holdout' AND departure_delay_min IS NOT NULL").agg(
        F.avg(F.abs(F.col("predicted_delay_min") - F.col("departure_delay_min"))).alias("model"),
        F.avg(F.abs(F.lit(train_mean) - F.col("departure_delay_min"))).alias("mean"),
    ).first()
    assert err.model < 0.5 * err.mean


def test_training_flights_are_dealt_out_by_their_number(spark):
    rows = spark.range(10_000).coalesce(1)
    parts = models.in_parts(rows, per_task=1000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(p["count"] for p in parts) == 10_000
    assert max(p["count"] for p in parts) <= 1000
