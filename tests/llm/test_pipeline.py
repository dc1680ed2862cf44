"""Test each stage on edge-case documents and the end-to-end pipeline on injected bad records."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dialmart.llm.tokens import read_tokenizer
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    create_corpus_df,
    document,
    make_edge_case_documents,
    generate_text,
    collect_records,
    split_words,
)
from tests.support import assert_same_rows


def write_corpus_dir(path, rows: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), path / "documents.parquet"
    )
    return str(path)


@pytest.mark.parametrize(
    ("stage", "wordless_ids", "repeats"),
    [
        (corpus_pipeline.filter_languages, [], 2),
        (corpus_pipeline.drop_near_copies, [1], 1),
        (corpus_pipeline.cut_repeated_passages, [3], 2),
        (corpus_pipeline.mix_sources, [], 4),
    ],
)
def test_stage_preserves_schema_and_clean_documents(
    spark, stage, wordless_ids, repeats
):
    rows = make_edge_case_documents()
    docs = create_corpus_df(spark, rows, clashing=True)
    actual_df = stage(spark, docs, "")
    assert actual_df.dtypes == docs.dtypes
    actual = collect_records(actual_df)
    for clean_row in (rows[0], rows[7], rows[-1]):
        assert clean_row | dict.fromkeys(CONFLICTING_COLUMNS, "mine") in actual
    assert [
        row["doc_id"] for row in actual if not split_words(row["text"])
    ] == wordless_ids
    assert sum(row["text"] == rows[9]["text"] for row in actual) == repeats


def test_language_filter_drops_all_rows_of_unlabelled_corpus(spark):
    docs = create_corpus_df(spark, [document(1, generate_text(1, 80), lang=None)])
    assert collect_records(corpus_pipeline.filter_languages(spark, docs, "")) == []


def test_pack_sequences_includes_every_document(spark):
    rows = make_edge_case_documents()
    packed_df = corpus_pipeline.pack_sequences(
        spark, create_corpus_df(spark, rows, clashing=True), ""
    )
    assert_same_rows(
        packed_df.filter("start = 0").select("doc_id"), [(r["doc_id"],) for r in rows]
    )


def test_pipeline_removes_duplicates_and_invalid_documents(spark, tmp_path):
    texts = {n: generate_text(n, 150) for n in range(12)}
    passage = generate_text(99, 60)
    texts[3] += f" {passage}"
    injected_texts = {
        20: texts[1],
        21: texts[2].upper(),
        22: f"{generate_text(22, 150)}\n{passage}",
        23: "12345 !!!",
        24: None,
    }
    rows = [
        document(n, text, source=f"site{n % 2}")
        for n, text in (texts | injected_texts).items()
    ]
    pieces = collect_records(
        corpus_pipeline.run(spark, write_corpus_dir(tmp_path, rows))
    )

    tokenizer = Tokenizer.from_str(read_tokenizer())
    decoded = [
        (
            piece["doc_id"],
            tokenizer.decode(np.frombuffer(piece["token_ids"], "<u4")[:-1]),
        )
        for piece in pieces
    ]
    clean_texts = texts | {22: f"{generate_text(22, 150)}\n"}
    # site0 has three times the weight of site1, so it hits the upsampling cap of two copies.
    expected_site0 = [(n, text) for n, text in clean_texts.items() if n % 2 == 0] * 2
    assert sorted(pair for pair in decoded if pair[0] % 2 == 0) == sorted(
        expected_site0
    )
    actual_site1 = [pair for pair in decoded if pair[0] % 2]
    assert len(actual_site1) == len(set(actual_site1)) >= 4 and set(
        actual_site1
    ) <= set(clean_texts.items())


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_records(corpus_pipeline.run(spark, write_corpus_dir(tmp_path, [])))
        == []
    )
