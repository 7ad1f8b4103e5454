"""Predict trip duration from distance, zones and pickup hour.

Traffic and location have multiplicative effects on duration, so the model is linear in log minutes.
It therefore predicts a median, which suits an absolute error metric. Zones and hours not seen in
training have no effect on the prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import is_weekend
from farelake.layouts import PICKUP, ROUTE, TRIP_KEY
from farelake.operators.frames import all_not_null
from farelake.operators.trips import with_duration

MAX_MILES = 100
MIN_MINUTES, MAX_MINUTES = 1, 180
DEFAULT_MINUTES_PER_MILE = 5.0

# L2 regularization ensures a unique solution.
RIDGE_PENALTY = 1e-3

_CATEGORIES = ["hour", *ROUTE]
_DISTANCE_TERMS = ["short_range", "middle_range", "long_range"]


def plausible_trips(trips: DataFrame) -> DataFrame:
    """Return trips whose distance and ``trip_duration`` are valid for training and scoring."""
    miles = F.col("trip_distance")
    trips_with_duration = with_duration(
        trips.filter(all_not_null(TRIP_KEY) & (miles > 0) & (miles <= MAX_MILES))
    )
    return trips_with_duration.filter(
        F.col("trip_duration").between(MIN_MINUTES, MAX_MINUTES)
    )


def _with_features(trips: DataFrame) -> DataFrame:
    hour = F.hour(PICKUP) + 24 * is_weekend(F.col(PICKUP)).cast("int")
    distance_terms = (
        F.log1p(F.col("trip_distance") / scale).alias(name)
        for name, scale in zip(_DISTANCE_TERMS, (0.1, 1, 10))
    )
    return trips.select("*", hour.alias("hour"), *distance_terms)


def _clip_duration(minutes: Column) -> Column:
    return F.least(F.greatest(minutes, F.lit(MIN_MINUTES)), F.lit(MAX_MINUTES))


def train(trips: DataFrame, path: str) -> None:
    """Fit the model on non-empty output from :func:`plausible_trips` and save it to a new folder."""
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in _CATEGORIES] for suffix in ("slot", "vector")
    )
    stages = [
        # Each training category gets an index. Unseen values share the last, which the encoder drops.
        StringIndexer(
            inputCols=_CATEGORIES, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=True),
        VectorAssembler(
            inputCols=[*_DISTANCE_TERMS, *vector_cols], outputCol="features"
        ),
        LinearRegression(regParam=RIDGE_PENALTY),
    ]
    training_trips = _with_features(trips).withColumn("label", F.log("trip_duration"))
    Pipeline(stages=stages).fit(training_trips).save(path)


def predict(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_duration``, in minutes, using the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(_with_features(trips))
    minutes = _clip_duration(F.exp("prediction"))
    return scored.select(*trips.columns, minutes.alias("predicted_duration"))


def predict_baseline(trips: DataFrame) -> DataFrame:
    """Add ``predicted_duration`` at a fixed city pace, as a fallback when there is no training data."""
    minutes = F.col("trip_distance") * DEFAULT_MINUTES_PER_MILE
    return trips.withColumn("predicted_duration", _clip_duration(minutes))
