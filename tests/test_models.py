"""Test models against brute-force results, or against simple baselines on held-out calls."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dialmart.calls.sql import (
    DISTINCT_CALLS,
    ROUTING_GROUP,
    TRACEABLE_CALLS,
    VISITS,
    count_others_in_window,
)
from dialmart.models import anomalies, forecast, patterns, queries, recall
from dialmart.reports.sql import START_HOUR
from dialmart.sources.datasets import read_call_tables, read_calls, read_modules
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    create_df,
    collect_rows,
    run_sql,
)

TRANSITIONS_SQL = f"""
    SELECT *, lead(module_name) OVER (PARTITION BY ivr_id ORDER BY module_sequece, module_name)
              AS next
    FROM ({VISITS}) JOIN ({DISTINCT_CALLS}) USING (ivr_id)
"""
IS_HELD_OUT = f"start_date >= TIMESTAMPTZ '{queries.PREDICT_SINCE}'"


def test_outcome_probabilities_satisfy_absorption_equations(spark, folder):
    sql = f"SELECT module_name, next, ivr_result FROM ({TRANSITIONS_SQL}) WHERE ivr_result IS NOT NULL"
    transitions = collect_rows(run_sql(sql, folder))
    probs = {
        row[:2]: row[2]
        for row in collect_rows(queries.menu_outcome_probabilities(spark, folder))
    }
    modules = {row[0] for row in transitions}
    results = {row[2] for row in transitions}
    assert set(probs) == {(module, result) for module in modules for result in results}
    for (module, result), probability in probs.items():
        outgoing = [row for row in transitions if row[0] == module]
        next_probs = [
            outcome == result if dst is None else probs[dst, result]
            for _, dst, outcome in outgoing
        ]
        assert probability == pytest.approx(np.mean(next_probs), abs=1e-12)


def test_association_rules_match_brute_force(spark, folder):
    sql = """
        SELECT ivr_id, ivr_result, module_name FROM ivr_calls LEFT JOIN ivr_modules USING (ivr_id)
        WHERE ivr_result IS NOT NULL
    """
    rows = collect_rows(run_sql(sql, folder))
    result_by_call = {call: result for call, result, _ in rows}
    total = len(result_by_call)
    result_counts = Counter(result_by_call.values())
    names = sorted({name for *_, name in rows if name is not None})
    calls_by_module = {
        name: {call for call, _, module in rows if module == name} for name in names
    }

    def mine_rules(itemset, calls, candidates):
        for i, name in enumerate(candidates):
            matched = calls & calls_by_module[name]
            if len(matched) * 100 >= total:
                for result, hits in Counter(
                    result_by_call[call] for call in matched
                ).items():
                    if hits * 100 >= total and hits * 2 >= len(matched):
                        confidence = hits / len(matched)
                        lift = confidence / (result_counts[result] / total)
                        yield ",".join([*itemset, name]), result, len(
                            matched
                        ), hits, confidence, lift
                yield from mine_rules([*itemset, name], matched, candidates[i + 1 :])

    expected = list(mine_rules([], set(result_by_call), names))
    assert_same_rows(queries.module_association_rules(spark, folder), expected)


def test_next_module_prediction_is_no_worse_than_mode_baseline(spark, folder):
    expected = collect_rows(
        run_sql(
            f"""
            WITH moves AS ({TRANSITIONS_SQL}), usual AS (
                SELECT module_name, mode([next])[1] AS guess FROM moves
                WHERE NOT {IS_HELD_OUT} GROUP BY module_name)
            SELECT ivr_id, module_sequece, module_name, next, guess
            FROM moves LEFT JOIN usual USING (module_name) WHERE {IS_HELD_OUT}
            """,
            folder,
        )
    )
    result = collect_rows(queries.next_module_prediction(spark, folder))
    assert Counter(row[:4] for row in result) == Counter(row[:4] for row in expected)
    if len(result) >= 5000:
        hits, baseline_hits = (
            sum(row[3] == row[4] for row in rows) for rows in (result, expected)
        )
        assert hits >= baseline_hits


def test_recall_prediction_meets_auc_threshold_on_held_out_calls(spark, folder):
    sql = f"""
        WITH calls AS ({TRACEABLE_CALLS})
        SELECT ivr_id, least({count_others_in_window("calls", "phone_number", 0, 1440)}, 1)
        FROM calls c WHERE {IS_HELD_OUT}
    """
    result = queries.recall_prediction(spark, folder).toArrow()
    assert_same_rows(result.drop_columns("score"), run_sql(sql, folder))
    scores = result.to_pandas()
    assert scores.score.between(0, 1).all()
    if len(scores) >= 1000:
        ranks = scores.score.rank()[scores.recalled == 1]
        auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(scores) - len(ranks))
        assert auc >= 0.7


def test_recall_features_do_not_leak_simultaneous_or_future_calls(spark, awkward_dir):
    tables = read_call_tables(spark, awkward_dir)
    phone_df = tables.calls.where(
        (F.col("phone_number") == "600") & (F.col("start_date") > at(days=3))
    )
    counts_df = phone_df.groupBy("start_date").agg(
        F.count_distinct("ivr_id").alias("n"), F.max("ivr_id")
    )
    start, _, ivr_id = counts_df.where("n > 1").orderBy("start_date").first()
    is_target = F.col("ivr_id") == ivr_id
    snapshot = tables._replace(
        calls=tables.calls.where(is_target | (F.col("start_date") < start))
    )
    full_df, as_of_df = (
        recall.build_recall_features(source).where(is_target)
        for source in (tables, snapshot)
    )
    assert_same_rows(full_df.drop("recalled"), as_of_df.drop("recalled"))


def test_forecast_outperforms_mean_baseline(spark, folder):
    sql = f"SELECT {ROUTING_GROUP}, {START_HOUR} FROM ({DISTINCT_CALLS}) WHERE start_date NOTNULL"
    calls = collect_rows(run_sql(sql, folder))
    start = queries.FORECAST_START
    hourly_counts = Counter(calls)
    prior_month_counts = Counter(
        group for group, hour in calls if start - timedelta(28) <= hour < start
    )

    result = collect_rows(queries.call_volume_forecast(spark, folder))
    assert len({row[:2] for row in result}) == len(result) == 672
    assert {row[1] for row in result} == {
        start + timedelta(hours=hour) for hour in range(168)
    }
    assert all(
        actual == hourly_counts[g, h] and 0 <= pred < math.inf
        for g, h, actual, pred in result
    )
    if sum(row[2] for row in result) >= 500:
        baseline_error = sum(
            abs(actual - prior_month_counts[group] / 672)
            for group, _, actual, _ in result
        )
        assert (
            sum(abs(actual - pred) for *_, actual, pred in result)
            <= 0.8 * baseline_error
        )


def test_forecast_does_not_leak_future_calls(spark):
    calls_df = read_calls(spark, data_dir("sf0.001"))
    start = queries.FORECAST_START
    history_df = calls_df.where(F.col("start_date") < start)
    full_df, as_of_df = (
        forecast.forecast_week(df, start) for df in (calls_df, history_df)
    )
    assert_same_rows(full_df.drop("actual_calls"), as_of_df.drop("actual_calls"))


def test_weeks_without_calls_lower_forecast(spark):
    def forecast_monday_morning(starts):
        rows = [{"ivr_id": n, "start_date": start} for n, start in enumerate(starts)]
        week_df = forecast.forecast_week(
            create_df(spark, "ivr_calls", rows), at(weeks=6)
        )
        return week_df.where(F.col("hour_start") == at(weeks=6, hours=10)).agg(
            F.max("forecast_calls")
        )

    busy = [at(weeks=week, hours=10) for week in range(2) for _ in range(100)]
    sparse = [at(weeks=week, days=3) for week in range(2, 6)]
    empty_pred, sparse_pred = (
        forecast_monday_morning(starts).first()[0] for starts in (busy, busy + sparse)
    )
    assert 0 < empty_pred < 25 and empty_pred == pytest.approx(sparse_pred, rel=0.25)


def test_each_module_name_has_unique_feature_index(spark):
    journeys_df = spark.range(5000).select(
        F.array(F.col("id").cast("string")).alias("journey")
    )
    vectors = [
        row.features for row in patterns.vectorize_journeys(journeys_df).collect()
    ]
    assert {vector.size for vector in vectors} == {5000}
    assert sorted(index for vector in vectors for index in vector.indices) == list(
        range(5000)
    )


def test_forecast_is_robust_to_outlier_date_and_volume_spike(spark):
    starts = [at(weeks=week, hours=10) for week in range(6) for _ in range(100)]
    starts += [at(weeks=4, hours=10)] * 900 + [at(weeks=-2000)]
    rows = [{"ivr_id": n, "start_date": start} for n, start in enumerate(starts)]
    calls_df = create_df(spark, "ivr_calls", rows)
    nonzero_df = forecast.forecast_week(calls_df, at(weeks=6)).where(
        "forecast_calls > 0.01"
    )
    assert collect_rows(nonzero_df) == [
        ("RESTO", at(weeks=6, hours=10), 0, pytest.approx(100, rel=0.05))
    ]


def forecast_from_history(spark, weekly_calls: list[int]) -> float:
    """Forecast the first hour of a week from that hour's call counts in the preceding weeks."""
    starts = [at(weeks=week) for week, n in enumerate(weekly_calls) for _ in range(n)]
    rows = [{"ivr_id": n, "start_date": start} for n, start in enumerate(starts)]
    week_df = forecast.forecast_week(
        create_df(spark, "ivr_calls", rows), at(weeks=len(weekly_calls))
    )
    return week_df.agg(F.max("forecast_calls")).first()[0]


@pytest.mark.parametrize("usual", [10, 2000])
def test_forecast_does_not_clip_moderate_increase_at_any_volume(spark, usual):
    counts = [usual] * 3 + [usual * 3 // 2]
    mean = np.average(counts, weights=[0.85**age for age in (3, 2, 1, 0)])
    assert forecast_from_history(spark, counts) == pytest.approx(mean)


def test_forecast_clips_count_just_above_spike_cap(spark):
    at_cap, above_cap = (
        forecast_from_history(spark, [100, 100, 100, last]) for last in (200, 201)
    )
    assert 130 < above_cap <= at_cap


def test_journey_clusters_are_compact_and_deterministic(spark):
    folder = data_dir("sf0.01")
    sql = "SELECT DISTINCT ivr_id, module_name FROM ivr_modules"
    visits = run_sql(sql, folder).to_pandas().dropna()
    vectors = pd.crosstab(visits.ivr_id, visits.module_name)

    result = queries.journey_clusters(spark, folder).toArrow()
    actual = result.to_pandas().set_index("ivr_id").sort_index()
    assert actual.modules.to_dict() == vectors.sum(axis=1).to_dict()
    assert set(actual.cluster) == set(range(8))
    assert (actual.cluster.groupby(vectors.apply(tuple, axis=1)).nunique() == 1).all()
    inertia = (
        ((vectors - vectors.groupby(actual.cluster).transform("mean")) ** 2).sum().sum()
    )
    assert inertia <= 0.7 * ((vectors - vectors.mean()) ** 2).sum().sum()
    assert_same_rows(
        patterns.cluster_journeys(read_modules(spark, folder).repartition(7)), result
    )


@pytest.mark.parametrize("calls", [0, 1, 3])
def test_cluster_journeys_handles_fewer_journeys_than_clusters(spark, calls):
    rows = [{"ivr_id": n, "module_name": "AB"[n % 2]} for n in range(calls)] + [
        {"ivr_id": 9}
    ]
    result = collect_rows(
        patterns.cluster_journeys(create_df(spark, "ivr_modules", rows * 2))
    )
    assert len(result) == calls and len({row[2] for row in result}) == min(calls, 2)


def test_injected_anomalies_are_flagged_with_expected_reasons(spark):
    # Synthetic anomalies: an autodialler and a caller trying many identity documents.
    calls = [
        {"ivr_id": n, "phone_number": "dialler", "start_date": at(hours=12, minutes=n)}
        for n in range(50)
    ]
    calls.append({"ivr_id": 99, "phone_number": "prober"})
    steps = [{"ivr_id": 99, "document_identification": f"guess-{n}"} for n in range(40)]
    tables = read_call_tables(spark, data_dir("sf0.01"))
    tables = tables._replace(
        calls=tables.calls.union(create_df(spark, "ivr_calls", calls * 2)),
        steps=tables.steps.union(create_df(spark, "ivr_steps", steps * 2)),
    )
    phones = (
        anomalies.score_phones(tables).toArrow().to_pandas().set_index("phone_number")
    )
    findings = phones[["calls", "documents", "is_unusual", "reason"]]
    assert list(findings.loc["dialler"]) == [50, 0, True, "burst_dialling"]
    assert list(findings.loc["prober"]) == [1, 40, True, "many_identities"]
    assert phones.index.is_unique and "UNKNOWN" not in phones.index
    assert phones.is_unusual.mean() < 0.01
