"""Impute the pickup borough of for-hire trips with a missing pickup ID.

Naive Bayes combines two features: trip duration paired with dropoff borough, and the dispatching
base. Training requires only counts, and feature hashing keeps the model size fixed regardless of
the cardinality of the manually entered base codes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.layouts import DROPOFF, PICKUP
from farelake.operators.frames import all_not_null
from farelake.operators.trips import duration_seconds
from farelake.operators.zones import filter_valid_zones, join_zones

NUM_HASH_FEATURES = 2**15
SMOOTHING = 0.5
_BANDS_PER_DOUBLING = 2


def with_unambiguous_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``actual_borough`` and ``dropoff_borough`` for zones that map to exactly one borough."""
    borough_lookup = (
        filter_valid_zones(zones)
        .groupBy("zone_id")
        .agg(F.when(F.min("borough") == F.max("borough"), F.min("borough")))
    )
    with_pickup_borough = join_zones(
        trips, borough_lookup.toDF("zone_id", "actual_borough"), "pulocationid"
    )
    return join_zones(
        with_pickup_borough,
        borough_lookup.toDF("zone_id", "dropoff_borough"),
        "dolocationid",
    )


def _feature_tokens() -> Column:
    duration_bin = F.floor(
        F.log2(F.greatest(duration_seconds(), F.lit(1))) * _BANDS_PER_DOUBLING
    )
    destination = F.coalesce("dropoff_borough", F.col("dolocationid").cast("string"))
    base = F.upper(F.trim("dispatching_base_num"))
    return F.array(
        F.concat_ws("/", F.lit("to"), destination, duration_bin),
        F.concat_ws("/", F.lit("base"), "table_name", base),
    )


def impute_boroughs(
    trips: DataFrame, zones: DataFrame, train_before: Column
) -> DataFrame:
    """Add ``predicted_borough`` to trips with a missing pickup ID and to held-out trips.

    The model is trained on trips with an unambiguous borough that started before ``train_before``.
    Later labelled trips have ``row_role`` set to ``test`` and can be used to measure accuracy. Trips
    without a pickup ID have it set to ``missing``.
    """
    valid_trips = trips.filter(all_not_null([PICKUP, DROPOFF, "dolocationid"]))
    features = with_unambiguous_boroughs(valid_trips, zones).withColumn(
        "clues", _feature_tokens()
    )
    has_label = F.col("actual_borough").isNotNull()
    before_cutoff = F.col(PICKUP) < train_before
    role = F.when(F.col("pulocationid").isNull(), "missing").when(
        has_label & ~before_cutoff, "test"
    )
    training_trips = features.filter(has_label & before_cutoff)
    scoring_trips = features.withColumn("row_role", role).filter(
        F.col("row_role").isNotNull()
    )

    if training_trips.isEmpty():
        return scoring_trips.withColumn("predicted_borough", F.lit(None).cast("string"))
    stages = [
        StringIndexer(
            inputCol="actual_borough", outputCol="label", handleInvalid="keep"
        ),
        HashingTF(
            inputCol="clues", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    model = Pipeline(stages=stages).fit(training_trips)
    borough = F.get(F.lit(model.stages[0].labels), F.col("prediction").cast("int"))
    return model.transform(scoring_trips).select(
        *scoring_trips.columns, borough.alias("predicted_borough")
    )
