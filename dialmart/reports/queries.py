"""Entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dialmart.reports import callers, customers, estimates, menu, steps, traffic
from dialmart.scratch import materialise
from dialmart.sizing import limit_task_size
from dialmart.sources.datasets import (
    read_call_tables,
    read_calls,
    read_modules,
    read_steps,
)


def daily_call_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, outage, identified and repeat calls per day and routing group."""
    return traffic.compute_daily_indicators(read_call_tables(spark, data_dir))


def call_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call volume by routing group, segment, language and result, with all subtotals."""
    return traffic.build_volume_cube(read_calls(spark, data_dir))


def outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and number of affected callers for each mass outage."""
    return traffic.find_outage_periods(
        read_calls(spark, data_dir), read_modules(spark, data_dir)
    )


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent calls for phone line capacity planning."""
    return traffic.compute_daily_peak_concurrency(read_calls(spark, data_dir))


def module_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, hang-ups and exact duration percentiles per menu module."""
    return menu.compute_module_performance(read_modules(spark, data_dir))


def module_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between modules, including menu entries and exits."""
    return menu.count_module_transitions(read_modules(spark, data_dir))


def top_module_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common menu routes in each routing group."""
    return menu.find_top_routes(
        read_calls(spark, data_dir), read_modules(spark, data_dir)
    )


def recall_by_exit_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour recall (repeat call) rate per exit module and call result."""
    return menu.compute_recall_by_exit_module(
        read_calls(spark, data_dir), read_modules(spark, data_dir)
    )


def step_error_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent step failures in each module."""
    return steps.rank_errors(read_modules(spark, data_dir), read_steps(spark, data_dir))


def step_retry_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs of consecutive attempts at each step, and how many end in success."""
    attempts = read_steps(spark, data_dir)
    with limit_task_size(attempts):
        return materialise(steps.count_retry_runs(attempts))


def identification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls identified by phone lookup, and additional calls identified by document lookup."""
    return steps.build_identification_funnel(read_call_tables(spark, data_dir))


def caller_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each phone's calls into contact episodes to measure first-call resolution."""
    return callers.build_episodes(read_calls(spark, data_dir))


def rolling_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each call, count other calls from the same phone in the preceding hour, day and week."""
    return callers.compute_rolling_counts(read_calls(spark, data_dir))


def caller_weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of first-time callers."""
    return callers.build_weekly_cohorts(read_calls(spark, data_dir))


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls that violate the expectation of one customer identity per call."""
    return customers.find_identity_conflicts(read_call_tables(spark, data_dir))


def identity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls missing a billing account, filled with their phone's last known account."""
    return customers.backfill_accounts(
        read_calls(spark, data_dir), read_steps(spark, data_dir)
    )


def customer_repeat_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag repeat contacts within a week, keyed by document to cover hidden and changed numbers."""
    return customers.flag_repeat_contacts(read_call_tables(spark, data_dir))


def account_contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one contact profile per billing account."""
    return customers.build_account_profiles(read_call_tables(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve phones, documents and accounts into customer identity clusters."""
    return customers.cluster_identities(
        read_calls(spark, data_dir), read_steps(spark, data_dir)
    )


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct phones per day, per trailing week and to date."""
    return estimates.estimate_distinct_callers(read_calls(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail call durations per routing group and result."""
    return estimates.estimate_duration_quantiles(read_calls(spark, data_dir))


def approx_heavy_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which phones, such as switchboards, account for a significant share of calls."""
    return estimates.estimate_heavy_callers(read_calls(spark, data_dir))


def call_review_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Draw a reproducible 2% sample for quality review, stratified by routing group and result."""
    return estimates.draw_stratified_sample(read_calls(spark, data_dir), seed=seed)
