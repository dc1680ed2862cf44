"""Test mix targets against iterative reallocation and budgets against brute-force subset sums."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialmart.llm.mixing import apply_mix, fit_budget, plan_mix
from dialmart.llm.queries import source_mix
from dialmart.scratch import checkpoint
from tests.llm.corpus import (
    create_corpus_df,
    document,
    make_edge_case_documents,
    generate_text,
    collect_records,
    split_words,
)
from tests.support import data_dir


def reference_targets(sizes: dict, weights: dict, budget_ratio: float) -> dict:
    targets, remaining = {}, budget_ratio * sum(sizes.values())
    while pending := [source for source in sizes if source not in targets]:
        rate = remaining / sum(weights[source] for source in pending)
        capped = {s: 2 * sizes[s] for s in pending if rate * weights[s] > 2 * sizes[s]}
        targets |= capped or {source: rate * weights[source] for source in pending}
        remaining -= sum(capped.values())
    return targets


def subset_sums(sizes: list[int]) -> set[int]:
    sums = {0}
    for size in sizes:
        sums |= {total + size for total in sums}
    return sums


def min_target_error(sizes: list[int], target: float) -> int:
    """Return the minimum absolute error from the target using full epochs plus any subset."""
    remainder = round(target) % (sum(sizes) or 1)
    return min(abs(total - remainder) for total in subset_sums(sizes))


@settings(deadline=None, database=None)
@given(
    sizes=st.lists(st.integers(0, 60), min_size=1, max_size=12), part=st.floats(0, 1)
)
def test_fit_budget_finds_closest_subset_sum(sizes, part):
    lengths, counts = np.array(sorted(Counter(sizes).items(), reverse=True)).T
    budget = int(part * sum(sizes))
    selected = fit_budget(lengths, counts, budget, reserve=1000, seed=0)
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(lengths @ selected - budget) == min(
        abs(s - budget) for s in subset_sums(sizes)
    )


def test_large_budget_is_met_exactly_with_uniform_sampling_rate():
    lengths = np.arange(30_000, 0, -1)
    counts = 10**9 // lengths
    budget = int(0.37 * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget, reserve=16_384, seed=0)
    assert lengths @ selected == budget
    assert selected / counts == pytest.approx(0.37, abs=0.001)


def test_plans_and_applies_mix_for_edge_case_documents(spark):
    rows = [*make_edge_case_documents(long_words=400), document(40, "", source="empty")]
    docs = create_corpus_df(spark, rows, clashing=True)
    plan_df = checkpoint(plan_mix(docs, (3, 1, 2), 1.5))
    plan = collect_records(plan_df)
    assert Counter((r["doc_id"], r["size"]) for r in plan) == Counter(
        (r["doc_id"], len(split_words(r["text"]))) for r in rows
    )

    sources = ["Zines", "books", "empty", "web", None]
    by_source = {
        source: [row for row in plan if row["source"] == source] for source in sources
    }
    sizes = {
        source: sum(row["size"] for row in by_source[source]) for source in sources
    }
    for source, target in reference_targets(
        sizes, dict(zip(sources, cycle((3, 1, 2)))), 1.5
    ).items():
        assert {row["source_size"] for row in by_source[source]} == {sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in by_source[source])
        copies = [row["copies"] for row in by_source[source] if row["size"]] or [0]
        assert max(copies) <= min(min(copies) + 1, 2)
        min_error = min_target_error([row["size"] for row in by_source[source]], target)
        assert (
            abs(sum(row["taken"] for row in by_source[source]) - round(target))
            == min_error
        )

    mixed_df = apply_mix(docs, plan_df)
    expected = Counter()
    for row in plan:
        expected[row["doc_id"], row["size"]] += row["copies"]
    assert mixed_df.columns == docs.columns
    assert (
        Counter(
            (r["doc_id"], len(split_words(r["text"])))
            for r in collect_records(mixed_df)
        )
        == +expected
    )


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark):
    rows = [document(n, generate_text(n, 10)) for n in range(300)]
    rows.append(document(300, generate_text(0, 200_000), source="unlisted"))

    def sample_doc_ids(rows: list[dict], seed: int) -> set[int]:
        plan_df = plan_mix(
            create_corpus_df(spark, rows), {"web": 1}, 1000 / 203_000, seed=seed
        )
        return {row["doc_id"] for row in collect_records(plan_df) if row["taken"]}

    sampled_ids = sample_doc_ids(rows, 1)
    assert len(sampled_ids) == 100 and 300 not in sampled_ids
    assert (
        sampled_ids
        == sample_doc_ids(random.Random(1).sample(rows, len(rows)), 1)
        != sample_doc_ids(rows, 2)
    )


def test_source_mix_minimises_target_error_per_source(spark):
    plan = source_mix(spark, data_dir("sf0.01")).toPandas()
    for (_, target), rows in plan.groupby(["source", "target"]):
        assert abs(rows.taken.sum() - round(target)) == min_target_error(
            rows["size"].tolist(), target
        )
    assert plan.groupby("source").target.max().sum() == pytest.approx(
        1.5 * plan["size"].sum()
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_corpus_df(spark, [])
    assert collect_records(apply_mix(docs, plan_mix(docs, (3, 1, 2)))) == []
