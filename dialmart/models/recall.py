"""Predict, at the end of a call, the probability that the same number calls within 24 hours."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.calls.indicators import (
    LOOKUP_FLAGS,
    outage_calls,
    extract_step_attributes,
)
from dialmart.calls.records import get_exit_modules, routing_group, get_traceable_calls
from dialmart.calls.repeats import CALLED_AFTER, with_repeat_flags
from dialmart.functions.dates import DAY, WEEK
from dialmart.operators.joins import with_attributes
from dialmart.operators.rolling import count_recent_events
from dialmart.scratch import checkpoint, materialise
from dialmart.sizing import limit_task_size
from dialmart.sources.datasets import CallTables
from dialmart.sources.schemas import CALL_KEY

_LOOKBACK_WINDOWS = {"calls_last_day": DAY, "calls_last_fortnight": 2 * WEEK}
FEATURES = (
    "ivr_result",
    "vdn_aggregation",
    "exit_module",
    "masiva_lg",
    "identified",
    *_LOOKBACK_WINDOWS,
)

_CELLS_PER_TASK = 1_000_000
# Summation order varies between runs, so round scores well above the floating-point noise.
_SCORE_DIGITS = 6


def build_recall_features(tables: CallTables) -> DataFrame:
    """Build the `recalled` label and categorical features (no lookahead) per traceable call."""
    calls = with_repeat_flags(
        get_traceable_calls(tables.calls, "ivr_result", routing_group())
    )
    lookbacks = {"simultaneous": timedelta(0), **_LOOKBACK_WINDOWS}
    calls_with_counts = count_recent_events(
        calls, ["phone_number"], "start_date", "ivr_id", lookbacks
    )
    attributes = [
        get_exit_modules(tables.modules),
        outage_calls(tables.modules),
        extract_step_attributes(tables, identities=()),
    ]

    def bucketize_count(count_col: str) -> Column:
        return F.ceil(F.log2(F.col(count_col) - F.col("simultaneous") + 1))

    return (
        with_attributes(calls_with_counts, attributes, CALL_KEY)
        .withColumns({name: bucketize_count(name) for name in _LOOKBACK_WINDOWS})
        .withColumn("identified", F.greatest(*LOOKUP_FLAGS))
        .select(
            "ivr_id", "start_date", F.col(CALLED_AFTER).alias("recalled"), *FEATURES
        )
    )


def score_recalls(tables: CallTables, since: datetime) -> DataFrame:
    """Score calls from `since` onwards with a logistic regression trained on earlier calls.

    Training data ends a day before `since`, so that scored calls cannot leak into the labels. Calls
    with the same features and label are aggregated into one weighted row to keep iterations cheap.
    """
    with limit_task_size(*tables):
        features = materialise(build_recall_features(tables))
    weighted_samples = checkpoint(
        features.filter(F.col("start_date") < since - DAY)
        .groupBy(*FEATURES, "recalled")
        .count()
    )
    scoring_df = features.filter(F.col("start_date") >= since)
    num_samples = weighted_samples.count()
    if num_samples == 0:
        return scoring_df.select("ivr_id", "recalled", F.lit(0.5).alias("score"))

    hasher = FeatureHasher(
        numFeatures=2048,
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
    )
    training_df = weighted_samples.repartition(
        1 + num_samples // _CELLS_PER_TASK, *FEATURES
    )
    estimator = LogisticRegression(
        labelCol="recalled", weightCol="count", regParam=0.02, maxIter=20
    )
    model = estimator.fit(
        hasher.transform(training_df.sortWithinPartitions(*weighted_samples.columns))
    )
    score = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DIGITS).alias(
        "score"
    )
    return model.transform(hasher.transform(scoring_df)).select(
        "ivr_id", "recalled", score
    )
