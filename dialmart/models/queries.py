"""Run the models on a data directory. Predictive models train only on data before the cutoff."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from dialmart.models import anomalies, forecast, navigation, patterns, recall
from dialmart.sources.datasets import read_call_tables, read_calls, read_modules

PREDICT_SINCE = datetime(2024, 3, 25, tzinfo=timezone.utc)
FORECAST_START = datetime(2024, 4, 1, tzinfo=timezone.utc)


def menu_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each call result, given the module a caller has reached."""
    calls = read_calls(spark, data_dir)
    modules = read_modules(spark, data_dir)
    return navigation.compute_outcome_probabilities(calls, modules)


def next_module_prediction(
    spark: SparkSession, data_dir: str, since: datetime = PREDICT_SINCE
) -> DataFrame:
    """Predict each caller's next menu module, so that a shortcut can be offered."""
    calls = read_calls(spark, data_dir)
    modules = read_modules(spark, data_dir)
    return navigation.predict_next_modules(calls, modules, since)


def recall_prediction(
    spark: SparkSession, data_dir: str, since: datetime = PREDICT_SINCE
) -> DataFrame:
    """Predict, for each call, the probability that the same number calls again within 24 hours."""
    return recall.score_recalls(read_call_tables(spark, data_dir), since)


def call_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast one week of hourly call volume per routing group, for staffing."""
    return forecast.forecast_week(read_calls(spark, data_dir), start)


def journey_clusters(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Group calls into eight journey clusters by the modules they visited."""
    return patterns.cluster_journeys(read_modules(spark, data_dir), seed=seed)


def module_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the module combinations frequently associated with a call result."""
    return patterns.mine_association_rules(
        read_calls(spark, data_dir), read_modules(spark, data_dir)
    )


def unusual_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and the underlying counts for each phone number."""
    return anomalies.score_phones(read_call_tables(spark, data_dir))
