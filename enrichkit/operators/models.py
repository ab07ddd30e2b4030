"""Flight models trained with Spark ML on current flights.

Both models train on the earlier part of the schedule and are scored on all
flights, so the later part serves as a held-out check.  Categorical inputs
(route ends, airline) are indexed and one-hot encoded; unseen categories map
to a reserved slot instead of failing the scoring run.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.flights import airport, is_cancelled, minutes_between
from enrichkit.session import stored

CATEGORICAL = ["origin", "destination", "airline_code"]

#: Training keeps every task's flights in memory, encoded, at about 900 bytes each.
FLIGHTS_PER_TASK = 50_000


def flight_features(current: DataFrame) -> DataFrame:
    """Route ends, airline, departure hour, weekday and month of each current flight."""
    dep = F.col("partida_prevista")
    return current.select(
        "airline_code",
        "numero_voo",
        "partida_prevista",
        airport("sigla_icao_aeroporto_origem").alias("origin"),
        F.coalesce(airport("sigla_icao_aeroporto_destino"), F.lit("?")).alias("destination"),
        F.hour(dep).cast("double").alias("hour"),
        F.dayofweek(dep).cast("double").alias("weekday"),
        F.month(dep).cast("double").alias("month"),
        F.to_date(dep).alias("day"),
        is_cancelled().cast("double").alias("cancelled"),
        minutes_between("partida_real", "partida_prevista").alias("departure_delay_min"),
    )


def daily_rain(daily_weather: DataFrame) -> DataFrame:
    """Mean forecast precipitation over all stored places per day: a coarse weather signal."""
    return daily_weather.where(F.col("service") == "forecast").groupBy("day").agg(F.avg("precipitation_mm").alias("rain_mm"))


def time_split(features: DataFrame, train_share: float = 2 / 3) -> DataFrame:
    """Mark flights 'train' before a cut-off day placed ``train_share`` into the schedule, else 'holdout'."""
    span = features.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span is None or span["lo"] is None:
        return features.withColumn("split", F.lit("train"))
    cut = span["lo"] + (span["hi"] - span["lo"]) * train_share
    return features.withColumn("split", F.when(F.col("day") < F.lit(cut), "train").otherwise("holdout"))


def _encoders(numeric: list[str]) -> list:
    idx = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[c + "_i" for c in CATEGORICAL], outputCols=[c + "_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[c + "_v" for c in CATEGORICAL] + numeric, outputCol="features", handleInvalid="keep")
    return idx + [ohe, vec]


def in_parts(rows: DataFrame, per_task: int = FLIGHTS_PER_TASK) -> DataFrame:
    """``rows`` dealt out evenly, about ``per_task`` to a task, however small their bytes were before encoding."""
    return rows.repartition(rows.count() // per_task + 1)


def _fit(train: DataFrame, numeric: list[str], estimator: Estimator) -> PipelineModel:
    """The encoders and the model that ``estimator`` learns from the encoded flights."""
    encoders = Pipeline(stages=_encoders(numeric)).fit(train)
    encoded = encoders.transform(in_parts(train)).select("features", estimator.getLabelCol())
    return PipelineModel([encoders, estimator.fit(encoded)])


def cancellation_risk(current: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Logistic-regression probability that each flight is cancelled."""
    features = time_split(stored(flight_features(current), "flight-features"))
    data = features.join(daily_rain(daily_weather), "day", "left").fillna({"rain_mm": 0.0})
    lr = LogisticRegression(featuresCol="features", labelCol="cancelled", maxIter=50, regParam=0.01)
    model = _fit(data.where(F.col("split") == "train"), ["hour", "weekday", "month", "rain_mm"], lr)
    scored = model.transform(data)
    return scored.select(
        "airline_code", "numero_voo", "partida_prevista", "split",
        F.col("cancelled").cast("boolean").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


def delay_forecast(current: DataFrame, min_leaf: int = 200) -> DataFrame:
    """Gradient-boosted-tree forecast of departure delay in minutes for each flight.

    Delays are heavy-tailed, so the trees are kept shallow, every leaf must
    hold at least ``min_leaf`` training flights and each step is damped: a
    split has to be backed by many flights before it moves a forecast, which
    keeps the model from fitting a handful of extreme delays.
    """
    data = time_split(stored(flight_features(current), "flight-features"))
    gbt = GBTRegressor(
        featuresCol="features", labelCol="departure_delay_min", maxIter=20, maxDepth=3, stepSize=0.1,
        minInstancesPerNode=min_leaf, subsamplingRate=1.0, seed=7,
    )
    train = data.where((F.col("split") == "train") & F.col("departure_delay_min").isNotNull())
    model = _fit(train, ["hour", "weekday", "month"], gbt)
    return model.transform(data).select(
        "airline_code", "numero_voo", "partida_prevista", "split", "departure_delay_min",
        F.col("prediction").alias("predicted_delay_min"),
    )
