"""Model training and scoring jobs over current Brazilian flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichkit.operators import current as cur
from enrichkit.operators import models
from enrichkit.plans.flights import current_flights
from enrichkit.plans.places import daily_weather


def cancellation_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on earlier flights; score every flight's cancellation probability (route, airline, time, rain)."""
    return models.cancellation_risk(current_flights(spark, base_dir, "br", cur.REPORT_COLUMNS), daily_weather(spark, base_dir))


def delay_forecast_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on earlier flights; predict every flight's departure delay in minutes."""
    return models.delay_forecast(current_flights(spark, base_dir, "br", cur.REPORT_COLUMNS))
