"""Test generic operators against brute-force results on data with a hot key."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dialmart.functions.dates import HOUR
from dialmart.operators.absorption import absorption_probabilities
from dialmart.operators.components import find_clusters
from dialmart.operators.dependencies import (
    compute_dependency_depths,
    compute_hops_to_null_target,
)
from dialmart.operators.ordered import (
    collapse_runs,
    with_neighbours,
    with_running_aggregates,
)
from dialmart.operators.proximity import flag_events_in_band, flag_nearby_events
from dialmart.operators.rolling import count_recent_events
from dialmart.scratch import Workspace
from tests.support import assert_same_rows, at, brute_force_clusters, collect_rows


def table(spark, names, rows):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=names.split())
    )


@pytest.fixture(scope="module")
def groups():
    """Return one list of (key, position, value) rows per key, sorted by position."""
    rng = random.Random(3)
    sizes = {"hot": 300, None: 40, "single": 1, "pair": 2, "small": 9}
    return [
        [
            (key, position, rng.choice([1, 1, 1, 2]))
            for position in sorted(rng.sample(range(400), n))
        ]
        for key, n in sizes.items()
    ]


@pytest.fixture(scope="module")
def sequences(spark, groups):
    return table(
        spark, "key position value", [row for group in groups for row in group]
    )


@pytest.mark.parametrize("slice_width", [None, 1, 2, 7, 1000])
def test_neighbours_span_slice_boundaries(sequences, groups, slice_width):
    slice_id = slice_width and F.floor(F.col("position") / slice_width)
    result = with_neighbours(
        sequences,
        ["key"],
        ["position"],
        {"before": "position"},
        {"after": "position"},
        slice_id,
    )
    expected = []
    for group in groups:
        positions = [None, *(position for _, position, _ in group), None]
        expected += [
            (*row, positions[i], positions[i + 2]) for i, row in enumerate(group)
        ]
    assert_same_rows(result, expected)


def test_running_aggregates_span_slice_boundaries(sequences, groups):
    position_if_two = F.when(F.col("value") == 2, F.col("position"))
    sums = {"sum": F.col("value")}
    maxima = {"max": position_if_two}
    expected = []
    for group in groups:
        for i, row in enumerate(group):
            matches = [position for _, position, value in group[:i] if value == 2]
            expected.append(
                (
                    *row,
                    sum(value for *_, value in group[:i]),
                    max(matches, default=None),
                )
            )
    assert_same_rows(
        with_running_aggregates(sequences, ["key"], ["position"], sums, maxima),
        expected,
    )


@pytest.mark.parametrize("slice_width", [1, 3, 20, 1000])
def test_collapsed_runs_span_slice_boundaries(sequences, groups, slice_width):
    slice_id = F.floor(F.col("position") / slice_width)
    runs = [
        list(run)
        for group in groups
        for _, run in groupby(group, key=lambda row: row[2])
    ]
    result = collapse_runs(sequences, ["key"], ["position"], "value", slice_id)
    assert_same_rows(result, [(*run[-1], len(run)) for run in runs])


@pytest.fixture(scope="module")
def events():
    """Return (id, key, time) events, dense at first and sparse later, with ties and nulls."""
    rng = random.Random(4)
    keys = ["hot"] * 6 + ["a", "b", None]
    times = [
        at(minutes=20 * int(rng.expovariate(0.02)), microseconds=n % 2)
        for n in range(300)
    ]
    return [(n, rng.choice(keys), time) for n, time in enumerate(times + [None] * 9)]


def count_other_events_in_window(events, event, lower, upper):
    event_id, key, time = event
    if None in event:
        return 0
    return sum(
        n != event_id and k == key and lower <= t - time <= upper
        for n, k, t in events
        if t
    )


@pytest.mark.parametrize("salts", [1, 2, 128])
def test_nearby_event_flags_match_brute_force(spark, events, salts):
    bands = [(-HOUR, timedelta(0)), (timedelta(0), HOUR)]
    expected = [
        (
            *e,
            *(min(count_other_events_in_window(events, e, *band), 1) for band in bands),
        )
        for e in events
    ]
    df = table(spark, "id key time", events)
    result = flag_nearby_events(
        df, ["key"], "time", "id", HOUR, ("before", "after"), salts
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("task_limit", [0, 100, 1000])
def test_recent_event_counts_match_brute_force_on_both_code_paths(
    spark, events, task_limit
):
    lookbacks = {"now": timedelta(0), "hour": HOUR, "shift": 8 * HOUR}
    expected = [
        (
            *e,
            *(
                count_other_events_in_window(events, e, -span, timedelta(0))
                for span in lookbacks.values()
            ),
        )
        for e in events
    ]
    df = table(spark, "id key time", events)
    assert_same_rows(
        count_recent_events(df, ["key"], "time", "id", lookbacks, task_limit), expected
    )


def test_find_clusters_connects_long_chain_across_small_chunks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    names = [f"n{n}" for n in random.Random(5).sample(range(900), 900)]
    members = [(n, name) for n in range(500) for name in names[n : n + 2]]
    members += [(1000, name) for name in names[600:890]] * 2
    members += [(2000 + n, name) for n, name in enumerate(names[890:])]
    result = find_clusters(
        table(session, "group name", members), "name", ["group"], batches_per_chunk=1
    )
    assert_same_rows(result, brute_force_clusters(members))


@pytest.fixture(scope="module")
def edges():
    """Return a 300-edge chain with a shortcut, a random graph, a cycle with a tail and a self-loop."""
    rng = random.Random(6)
    chain = [(n + 1, n) for n in range(300)] + [(200, 50)]
    random_edges = [
        (rng.randrange(400, 480), rng.randrange(395, 480)) for _ in range(110)
    ]
    return (
        chain
        + random_edges
        + [(500, 501), (501, 502), (502, 500), (503, 500), (503, 3), (600, 600)]
    )


def test_dependency_depths_match_topological_levels(spark, edges):
    targets = {
        node: {t for n, t in edges if n == node} for edge in edges for node in edge
    }
    depths, depth = {}, 0
    while ready := [
        n for n in targets if n not in depths and targets[n] <= depths.keys()
    ]:
        depths, depth = depths | dict.fromkeys(ready, depth), depth + 1
    expected = [(node, depths.get(node)) for node in targets if targets[node]]
    assert_same_rows(
        compute_dependency_depths(table(spark, "node target", edges)), expected
    )


def test_hop_counts_match_breadth_first_search(spark, edges):
    edges = [*edges, (0, None), (410, None), (455, None)]
    hops, frontier = {None: 0}, {None}
    while discovered := {
        n: hops[t] + 1 for n, t in edges if t in frontier and n not in hops
    }:
        hops, frontier = hops | discovered, discovered
    expected = [(node, hops.get(node)) for node in {node for node, _ in edges}]
    assert_same_rows(
        compute_hops_to_null_target(table(spark, "node target", edges)), expected
    )


def test_resolved_edges_are_not_rewritten(spark, monkeypatch):
    chain = [(n, target) for n in range(1, 9) for target in (n - 1, 100)]
    edges = [(0, None), *chain, (100, 101), (101, 100)]
    pending_counts = []
    save_parts = Workspace.save_parts

    def save_parts_spy(*args):
        parts = save_parts(*args)
        pending_counts.append(parts[0].count())
        return parts

    monkeypatch.setattr(Workspace, "save_parts", save_parts_spy)
    expected = [(n, n + 1) for n in range(9)] + [(100, None), (101, None)]
    assert_same_rows(
        compute_hops_to_null_target(table(spark, "node target", edges)), expected
    )
    assert (
        pending_counts == sorted(pending_counts, reverse=True)
        and pending_counts[-1] <= 3
    )


@pytest.mark.parametrize("minutes", [(0, 0), (-30, 0), (5, 40), (-90, -89), (-7, 600)])
def test_band_flags_match_brute_force_with_duplicate_ids(spark, minutes):
    rng = random.Random(7)
    band = tuple(timedelta(minutes=bound) for bound in minutes)
    epoch = at(days=-19786)
    minute = timedelta(minutes=1)
    events = [
        (
            rng.randrange(6),
            rng.choice("aaabcdefg"),
            epoch + rng.randrange(-400, 400) * minute,
        )
        for _ in range(300)
    ]
    events += [*events[:20], (None, *events[0][1:])]
    events += [(1, None, epoch), (2, None, epoch), (3, "a", None)]

    def expected_flag(event):
        others = (e for e in events if None not in e + event and e[0] != event[0])
        return int(
            any(
                e[1] == event[1] and band[0] <= e[2] - event[2] <= band[1]
                for e in others
            )
        )

    df = table(spark, "id key time", events)
    result = flag_events_in_band(df, ["key"], "time", "id", band, "is_near")
    assert_same_rows(result, [(*event, expected_flag(event)) for event in events])


@pytest.mark.parametrize(("states", "block_states"), [(20, 1000), (60, 1000), (60, 25)])
def test_absorption_probabilities_match_linear_solver(spark, states, block_states):
    rng = np.random.default_rng(states)
    transient = rng.integers(1, 9, (states, states))
    absorbing = rng.integers(1, 9, (states, 2)) * 3000
    transitions = [
        (str(a), str(b), None, int(weight))
        for (a, b), weight in np.ndenumerate(transient)
    ]
    transitions += [
        (str(a), None, str(b), int(weight))
        for (a, b), weight in np.ndenumerate(absorbing)
    ]
    solution = np.linalg.solve(
        np.diag(transient.sum(axis=1) + absorbing.sum(axis=1)) - transient, absorbing
    )

    df = table(spark, "state next_state outcome weight", transitions)
    actual = {
        row[:2]: row[2]
        for row in collect_rows(absorption_probabilities(df, block_states))
    }
    expected = {
        (str(a), str(b)): probability
        for (a, b), probability in np.ndenumerate(solution)
    }
    assert actual == pytest.approx(expected, abs=1e-10)


def test_absorption_probabilities_match_transition_matrix_power(spark):
    transitions = [("a", "a", None, 500), ("a", "b", None, 1), ("b", "a", None, 3)]
    transitions += [
        ("a", None, "won", 1),
        ("b", None, "lost", 2),
        ("c", None, "won", 7),
    ]
    states = ["a", "b", "c", "won", "lost"]
    totals = Counter()
    matrix = np.diag([0.0, 0.0, 0.0, 1.0, 1.0])
    for state, *_, weight in transitions:
        totals[state] += weight
    for state, next_state, outcome, weight in transitions:
        matrix[states.index(state), states.index(next_state or outcome)] = (
            weight / totals[state]
        )
    limit_matrix = np.linalg.matrix_power(matrix, 2**18)
    expected = {
        (states[i], states[j]): limit_matrix[i, j] for i in range(3) for j in (3, 4)
    }

    df = table(spark, "state next_state outcome weight", transitions)
    result = absorption_probabilities(df)
    assert {row[:2]: row[2] for row in collect_rows(result)} == pytest.approx(
        expected, abs=1e-10
    )
