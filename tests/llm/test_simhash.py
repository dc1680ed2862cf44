"""Test SimHash fingerprints against a Python reference and anchors against an all-pairs search."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from dialmart.llm.covering import CoveringCode
from dialmart.llm.queries import simhash_components
from dialmart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_pairs,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    create_corpus_df,
    document,
    lower_ascii,
    make_edge_case_documents,
    collect_records,
    split_words,
)
from tests.support import assert_same_rows, brute_force_clusters, data_dir


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows: list[dict]) -> list[tuple]:
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    edges = [
        (a, b)
        for a in set(fingerprints)
        for b in set(fingerprints)
        if (a ^ b).bit_count() <= 2
    ]
    cluster_ids = {fp: cluster_id for fp, cluster_id, _ in brute_force_clusters(edges)}

    def get_min_doc_id(fp: int) -> int | None:
        ids = (
            row["doc_id"]
            for row, other in zip(rows, fingerprints)
            if cluster_ids[other] == cluster_ids[fp]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (row["doc_id"], fp, get_min_doc_id(fp)) for row, fp in zip(rows, fingerprints)
    ]


def to_signed_int64(values) -> np.ndarray:
    return np.array(list(values), np.uint64).view(np.int64)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_anchors_cover_all_neighbours_within_hamming_distance(distance):
    code = CoveringCode(distance)
    rng = random.Random(distance)
    flip_masks = to_signed_int64(
        sum(1 << bit for bit in bits)
        for count in range(distance + 1)
        for bits in combinations(range(64), count)
    )
    centres = to_signed_int64([0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))])
    for centre, anchors in zip(centres, code.anchors(centres)):
        valid_anchors = anchors[anchors >= 0]
        assert len(set(valid_anchors)) == len(valid_anchors)
        assert np.isin(code.homes(centre ^ flip_masks), valid_anchors).all()


def test_near_duplicate_pairs_match_brute_force(spark):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(800):
        fingerprints.append(rng.choice(fingerprints) ^ 1 << rng.randrange(64))
    values = to_signed_int64(set(fingerprints)).tolist()
    actual_df = find_near_duplicate_pairs(
        spark.createDataFrame(pa.table({"fingerprint": values}))
    )
    pairs = combinations(sorted(values), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 2]
    assert sorted(tuple(sorted(pair)) for pair in actual_df.collect()) == expected


def test_handles_edge_case_documents(spark):
    long_text = make_edge_case_documents()[7]["text"]
    rows = [
        *make_edge_case_documents(),
        document(50, f"{long_text.upper()} more"),
        document(51, "a b c d"),
    ]
    docs = create_corpus_df(spark, rows, clashing=True)
    expected = reference_groups(rows)
    assert expected[-2][2] == 7
    assert_same_rows(
        cluster_by_simhash(docs).select("doc_id", "fingerprint", "component_id"),
        [
            (doc_id, to_signed_int64([fp]).item(), component_id)
            for doc_id, fp, component_id in expected
        ],
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [-5, 1, 4, 5, 6, 7, 9, 9, 51, 2**62, None]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_simhash_components_match_reference(spark):
    corpus_dir = data_dir("sf0.001")
    expected = reference_groups(
        collect_records(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert_same_rows(
        simhash_components(spark, corpus_dir),
        [
            (doc_id, f"{fp:016x}", component_id, doc_id == component_id)
            for doc_id, fp, component_id in expected
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_records(drop_near_duplicates(create_corpus_df(spark, []))) == []
