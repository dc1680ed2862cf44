"""Tests comparing sketches, samples and identity clusters with exact results."""

import math
from datetime import timedelta

from dialmart.calls.sql import DISTINCT_CALLS, KNOWN, ROUTING_GROUP, TRACEABLE_CALLS
from dialmart.reports import estimates, queries
from dialmart.sources.datasets import read_calls
from tests.support import (
    assert_same_rows,
    brute_force_clusters,
    data_dir,
    collect_rows,
    run_sql,
)


def query_grouped_values(sql, folder):
    """The sorted values of a query's last column, by its other columns."""
    groups = {}
    for *key, value in collect_rows(run_sql(sql, folder)):
        groups.setdefault(tuple(key), []).append(value)
    return {key: sorted(values) for key, values in groups.items()}


def test_distinct_callers_are_within_five_percent(spark, folder):
    phones_by_day = query_grouped_values(
        f"SELECT start_date::DATE, phone_number FROM ({TRACEABLE_CALLS})", folder
    )
    result = collect_rows(queries.approx_distinct_callers(spark, folder))
    assert {(day,): calls for day, calls, *_ in result} == {
        d: len(p) for d, p in phones_by_day.items()
    }
    for day, _, *approx_counts in result:
        for estimate, lookback_days in zip(approx_counts, (0, 6, 9999)):
            window_start = day - timedelta(lookback_days)
            exact = len(
                {
                    p
                    for (d,), phones in phones_by_day.items()
                    if window_start <= d <= day
                    for p in phones
                }
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    groups = query_grouped_values(
        f"""SELECT {ROUTING_GROUP}, ivr_result, total_duration FROM ({DISTINCT_CALLS})
            WHERE total_duration >= 0 AND isfinite(total_duration)""",
        folder,
    )
    result = collect_rows(queries.approx_duration_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in result} == {
        key: len(v) for key, v in groups.items()
    }
    for group, outcome, n, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for value, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            ranks = [
                i for i, v in enumerate(groups[group, outcome], start=1) if v == value
            ]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.005 * n + 1


def test_finds_all_heavy_callers_with_counts_within_error_bound(spark, folder):
    known_phone_sql = f"{DISTINCT_CALLS} WHERE phone_number {KNOWN}"
    sql = (
        f"SELECT phone_number, count(*) FROM ({known_phone_sql}) GROUP BY phone_number"
    )
    exact = dict(collect_rows(run_sql(sql, folder)))
    total = sum(exact.values())
    result = collect_rows(queries.approx_heavy_callers(spark, folder))
    assert {row[0] for row in result} >= {
        p for p, calls in exact.items() if calls >= 0.003 * total
    }
    for phone, estimate, total_calls in result:
        assert total_calls == total and exact[phone] >= 0.002 * total
        assert abs(estimate - exact[phone]) <= 0.001 * total


def test_sample_size_is_exact_for_each_stratum(spark, folder):
    strata = query_grouped_values(
        f"SELECT {ROUTING_GROUP}, ivr_result, ivr_id FROM ({DISTINCT_CALLS})", folder
    )
    result = collect_rows(queries.call_review_sample(spark, folder))
    assert len(result) == len({row[0] for row in result})
    assert len(result) == sum(math.ceil(len(ids) / 50) for ids in strata.values())
    for stratum, ids in strata.items():
        sample = [row for row in result if row[1:] == (*stratum, len(ids))]
        assert len(sample) == math.ceil(len(ids) / 50) and all(
            row[0] in ids for row in sample
        )


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    calls_df = read_calls(spark, data_dir("sf0.01"))
    sample = set(collect_rows(estimates.draw_stratified_sample(calls_df, one_in=10)))
    assert sample == set(
        collect_rows(
            estimates.draw_stratified_sample(calls_df.repartition(7), one_in=10)
        )
    )
    assert (
        len(
            sample
            & set(collect_rows(estimates.draw_stratified_sample(calls_df, 10, seed=1)))
        )
        < len(sample) / 4
    )
    (median,) = calls_df.approxQuantile("ivr_id", [0.5], 0.0)
    assert 0.42 < sum(row[0] <= median for row in sample) / len(sample) < 0.58


def test_identity_clusters_match_brute_force(spark, folder):
    identifiers_sql = """
        SELECT ivr_id, kind || ':' || value FROM (
            SELECT ivr_id, 'phone' AS kind, phone_number AS value FROM ivr_calls
            UNION SELECT ivr_id, 'phone', customer_phone FROM ivr_steps
            UNION SELECT ivr_id, 'document', document_identification FROM ivr_steps
            UNION SELECT ivr_id, 'account', billing_account_id FROM ivr_steps)
        WHERE ivr_id IS NOT NULL AND upper(trim(value, ' ')) NOT IN ('', 'UNKNOWN', 'DESCONOCIDO')
    """
    expected = brute_force_clusters(collect_rows(run_sql(identifiers_sql, folder)))
    assert_same_rows(queries.customer_identity_clusters(spark, folder), expected)
