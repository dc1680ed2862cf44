"""Test suffix-array substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dialmart.llm import suffix_scan
from dialmart.llm.queries import repeated_passages
from dialmart.llm.substrings import (
    SuffixIndex,
    find_repeats,
    remove_repeats,
    strip_repeats,
)
from dialmart.scratch import Workspace
from tests.llm.corpus import (
    create_corpus_df,
    document,
    make_edge_case_documents,
    generate_text,
    collect_records,
)
from tests.support import assert_same_rows, data_dir


def brute_force_deduplicate(rows: list[dict], window_size: int) -> list[tuple]:
    """Return (doc_id, byte length, removed spans, retained bytes) for each row."""

    def sort_key(row: dict) -> float:
        return float("inf") if row["doc_id"] is None else row["doc_id"]

    seen_windows, results = set(), []
    for _, group in groupby(sorted(rows, key=sort_key), sort_key):
        windows = set()
        for row in group:
            data = (row["text"] or "").encode()
            duplicate_mask = bytearray(len(data))
            for start in range(len(data) - window_size + 1):
                windows.add(window := data[start : start + window_size])
                if window in seen_windows:
                    duplicate_mask[start : start + window_size] = b"x" * window_size
            spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
            retained = bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            )
            results.append((row["doc_id"], len(data), spans, retained))
        seen_windows |= windows
    return results


def assert_matches_brute_force(
    spark, rows: list[dict], window_size: int, **kwargs
) -> None:
    actual = [
        (
            r["doc_id"],
            r["n_bytes"],
            [(s["start"], s["end"]) for s in r["removed"]],
            r["kept"],
        )
        for r in collect_records(
            remove_repeats(
                create_corpus_df(spark, rows, clashing=True), window_size, **kwargs
            )
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_deduplicate(rows, window_size), key=repr
    )


def make_overlapping_documents(count: int) -> list[dict]:
    """Build documents containing excerpts of one source text, many close to 50 bytes long."""
    rng = random.Random(count)
    source = generate_text(0, 300, "bb")

    def sample_excerpt() -> str:
        return source[rng.randrange(len(source)) :][
            : rng.choice([30, 48, 49, 50, 51, 200])
        ]

    return [
        document(n, f"{generate_text(n, 9)}{sample_excerpt()}|{sample_excerpt()}")
        for n in range(count)
    ]


def test_handles_edge_case_documents(spark):
    long_text = make_edge_case_documents()[7]["text"]
    rows = make_edge_case_documents() + [
        document(30, long_text[130_900:131_300] + long_text[-50:]),
        document(31, "x" * 49),
        document(32, "x" * 49),
        document(33, "\0" * 400),
        document(34, "\0" * 50),
        document(35, "ab" * 300),
        document(36, "ba" * 40),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize(("size", "batches"), [(50, 5), (7, 1)])
def test_handles_shared_substrings_of_varying_length(spark, size, batches):
    assert_matches_brute_force(
        spark, make_overlapping_documents(150), size, batches=batches
    )


def test_handles_anchor_skew_in_only_one_batch(spark):
    boilerplate = "subscribe to our newsletter today"
    rows = [
        document(
            n, f"{generate_text(n % 70, 5)} {boilerplate} {generate_text(n % 50, 5)}"
        )
        for n in range(300)
    ]
    rows = [
        row if 100 <= n < 200 or n % 40 == 0 else document(n, "")
        for n, row in enumerate(rows)
    ]
    assert_matches_brute_force(spark, rows, 50, batches=3, crowd=4)


def test_scan_handles_small_batch_sizes(spark, monkeypatch):
    for name in ("_CONDENSED_AT_ONCE", "_SCANNED_AT_ONCE", "_ENTRIES_PER_BLOCK"):
        monkeypatch.setattr(suffix_scan, name, 6)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    assert_matches_brute_force(
        session, make_overlapping_documents(160), 50, batches=4, shards=5
    )


def test_index_merges_equal_size_levels_and_resumes_after_reload(spark, tmp_path):
    rows = make_overlapping_documents(60)
    batches = [
        create_corpus_df(spark, rows[start : start + 12]) for start in range(0, 60, 12)
    ]
    with Workspace(spark) as workspace:
        index, level_sizes = SuffixIndex(workspace), []
        for batch in batches[:4]:
            index.add(batch)
            level_sizes.append([level.documents for level in index.levels])
        assert level_sizes == [[12], [24], [24, 12], [48]]
        index.save(str(tmp_path / "index"))

    with Workspace(spark) as workspace:
        index = SuffixIndex.load(workspace, str(tmp_path / "index"))
        with pytest.raises(ValueError, match="ids up to 47"):
            index.add(batches[0])
        index.add(batches[4])
        actual = {
            (r.doc_id, pos)
            for r in index.repeats().collect()
            for pos in range(r.start, r.end)
        }
    last_batch = brute_force_deduplicate(rows, 50)[48:]
    assert actual == {
        (i, pos) for i, _, spans, _ in last_batch for s in spans for pos in range(*s)
    }


def test_unique_text_is_not_indexed(spark, monkeypatch):
    rng = random.Random(1)
    indexed_bytes = []
    original_scan = SuffixIndex._scan

    def spy_scan(index, texts_df, *levels):
        indexed_bytes.append(texts_df.agg(F.sum(F.octet_length("text"))).first()[0])
        return original_scan(index, texts_df, *levels)

    monkeypatch.setattr(SuffixIndex, "_scan", spy_scan)
    texts = [rng.randbytes(2000).hex() for _ in range(60)]
    rows = [
        document(n, text + texts[n - 1][n : n + 50]) for n, text in enumerate(texts)
    ]
    assert_matches_brute_force(spark, rows, 50, batches=1, parts=1)
    assert sum(indexed_bytes) < sum(map(len, texts)) / 10


def test_long_duplicate_is_returned_as_single_span(spark):
    text = random.Random(2).randbytes(2000).hex()
    repeats_df = find_repeats(
        create_corpus_df(spark, [document(1, text), document(2, text)]), 50, 2, 1
    )
    assert_same_rows(repeats_df.select("doc_id", "start", "end"), [(2, 0, len(text))])


def test_strip_repeats_leaves_no_partial_utf8_characters(spark):
    shared_text = generate_text(1, 20)
    rows = [
        document(1, f"{shared_text}é"),
        document(2, f"<{shared_text}è>"),
        document(3, None),
    ]
    docs = create_corpus_df(spark, rows)
    stripped_df = strip_repeats(docs, find_repeats(docs, batches=1))
    assert stripped_df.columns == docs.columns
    assert_same_rows(
        stripped_df.select("doc_id", "text"),
        [(1, f"{shared_text}é"), (2, "<>"), (3, None)],
    )


def test_repeated_passages_digests_match_brute_force(spark):
    corpus_dir = data_dir("sf0.001")
    rows = collect_records(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_deduplicate(rows, 50)
    ]
    assert_same_rows(repeated_passages(spark, corpus_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 50)
