"""Test physical plan properties that determine whether a job scales to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from dialmart.academy import queries as academy
from dialmart.calls import queries as calls
from dialmart.calls.summary import summarise
from dialmart.functions.dates import day_id
from dialmart.operators.joins import (
    having_match,
    lacking_match,
    salted_left_join,
    with_children,
)
from dialmart.quality import queries as quality
from dialmart.reports import queries as reports
from dialmart.reports import sql as reports_sql
from dialmart.reports.menu import find_top_routes
from dialmart.sources.datasets import read_call_tables, read_calls
from dialmart.sources.partitioned import build_day_filter
from tests.support import assert_matches_sql, assert_same_rows, data_dir


def capture_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def summary(spark, folder):
    return summarise(read_call_tables(spark, folder))


@pytest.mark.parametrize(
    "query",
    [
        summary,
        academy.check_primary_key,
        academy.check_foreign_keys,
        academy.double_charges,
        quality.sequence_gaps,
        reports.module_transitions,
        reports.step_retry_runs,
        reports.customer_repeat_flags,
        reports.call_review_sample,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, capsys, query):
    plan = capture_plan(query(spark, data_dir("sf0.001")), capsys)
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_identity_lookups_push_down_filters_and_prune_columns(spark, capsys):
    plan = capture_plan(
        calls.call_customer_phone(spark, data_dir("sf0.001")), capsys, "formatted"
    )
    assert re.search(r"PushedFilters: .*Not\(In\(customer_phone", plan)
    assert "step_description_error" not in plan and "module_aggregation" not in plan


def test_rankings_apply_window_group_limit_before_shuffle(spark, capsys):
    plan = capture_plan(reports.step_error_ranking(spark, data_dir("sf0.001")), capsys)
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.fixture
def session(spark):
    """Return a session in which partitions of a few kilobytes exceed the skew threshold."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.mark.parametrize("join", [having_match, lacking_match, with_children])
def test_skewed_join_key_is_split_across_tasks(session, capsys, join):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = session.range(0, 9000, 1, 8).select(
        key, F.xxhash64("id").alias("value")
    )
    uniform_df = session.range(0, 9000, 2).toDF("key")

    joined_df = (
        join(uniform_df, skewed_df, ["key"])
        if join is with_children
        else join(skewed_df, uniform_df, ["key"])
    )
    joined_df.collect()
    assert "skew=true" in capture_plan(joined_df, capsys)


@pytest.mark.parametrize("more_keys", [0, 20])
def test_salted_join_matches_unsalted_join(spark, more_keys):
    keys = [float("nan"), None, *map(float, range(1, more_keys))]
    parents_df = spark.createDataFrame(
        [(k,) for k in (-0.0, 0.0, -7.0, *keys)], "key double"
    )
    children_df = spark.createDataFrame(
        [(k, n) for k in (0.0, -0.0, -9.0, *keys) for n in range(4)],
        "key double, n int",
    )
    hot_keys = children_df.select("key").distinct().collect()
    salted_df = salted_left_join(parents_df, children_df, ["key"], hot_keys, ["n"])
    unsalted_df = parents_df.join(children_df, "key", "left")
    compare_cols = F.col("key").cast("string"), "n"
    assert_same_rows(salted_df.select(*compare_cols), unsalted_df.select(*compare_cols))


def test_top_routes_match_sql_for_long_and_short_routes(spark):
    calls_df, modules_df, _ = read_call_tables(spark, data_dir("sf0.001"))
    ranked_df = find_top_routes(calls_df, modules_df, ordinary_length=30)
    assert_matches_sql(ranked_df, reports_sql.TOP_MODULE_ROUTES, data_dir("sf0.001"))


def test_day_filter_is_pushed_down_as_range_predicates(spark, capsys):
    days = [-999999, 20240229, 20240301, 20240310, 20240401]
    calls_df = read_calls(spark, data_dir("sf0.01"))
    filtered_df = calls_df.filter(build_day_filter("start_date", days, ranges=2))
    pushdown_pattern = (
        r"PushedFilters: .*GreaterThanOrEqual\(start_date.*IsNull\(start_date"
    )
    assert re.search(pushdown_pattern, capture_plan(filtered_df, capsys, "formatted"))
    assert_same_rows(filtered_df, calls_df.filter(day_id("start_date").isin(days)))
