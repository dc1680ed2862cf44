"""Test language proportions on synthetic mixed-language text and accuracy on held-out documents."""

import zlib

import pytest

from dialmart.llm.languages import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from dialmart.llm.queries import language_mixtures
from tests.llm.corpus import (
    SYLLABLES,
    create_corpus_df,
    document,
    make_edge_case_documents,
    generate_text,
    collect_records,
)
from tests.support import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        document(n, generate_text(n, 300, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 4)
    ]
    invalid_rows = [document(20, "12 + 34", "digits"), document(21, None, "none")]
    return train_language_model(
        create_corpus_df(spark, [*rows, *invalid_rows, document(22, "text", None)])
    )


def test_training_ignores_invalid_rows(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_identifies_language_proportions_in_mixed_text(spark, model):
    texts = {
        1: generate_text(50, 400, "bb"),
        2: f"{generate_text(51, 280, 'cc')} {generate_text(52, 120, 'aa')}",
        3: f"{generate_text(53, 80, 'bb')} {generate_text(54, 200, 'aa')} {generate_text(55, 120, 'cc')}",
        4: f"{generate_text(56, 200, 'aa')} den {generate_text(57, 200, 'aa')}",
    }
    docs = create_corpus_df(
        spark, [document(n, text, lang="misleading") for n, text in texts.items()]
    )
    actual = {
        row["doc_id"]: {entry["lang"]: entry["share"] for entry in row["languages"]}
        for row in collect_records(identify_languages(docs, model))
    }
    assert actual[1] == {"bb": 1}
    assert actual[2] == pytest.approx({"cc": 0.7, "aa": 0.3}, abs=0.02)
    assert actual[3] == pytest.approx({"aa": 0.5, "cc": 0.3, "bb": 0.2}, abs=0.02)
    assert actual[4] == {"aa": 1}
    assert_same_rows(
        filter_by_language_score(docs, model, 0.6).select("doc_id"), [(1,), (2,), (4,)]
    )


def test_handles_edge_case_documents(spark, model):
    rows = [
        *make_edge_case_documents(long_words=200_000),
        document(30, "12 € … 😀"),
        document(31, "中"),
    ]
    docs = create_corpus_df(spark, rows, clashing=True)
    actual = collect_records(identify_languages(docs, model))
    assert [row["doc_id"] for row in actual] == [row["doc_id"] for row in rows]
    for input_row, row in zip(rows, actual):
        if not any(map(str.isalpha, input_row["text"] or "")):
            assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])
        elif len(input_row["text"]) > 100:
            assert row["lang_pred"] == input_row["lang"] and row["score"] > 0.99
        else:
            assert row["lang_pred"] in model.languages and 0 < row["score"] <= 1

    filtered_df = filter_by_language_score(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.where("score = 'mine'").count() >= 9
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert collect_records(identify_languages(create_corpus_df(spark, []), model)) == []
    empty_model = train_language_model(create_corpus_df(spark, []))
    actual_df = identify_languages(
        create_corpus_df(spark, [document(1, "text")]), empty_model
    )
    assert_same_rows(actual_df.drop("languages"), [(1, "und", 0.0)])


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(ValueError, match="too large"):
        train_language_model(spark.range(300).selectExpr("id AS lang", "'a' AS text"))


def test_held_out_accuracy(spark):
    corpus_dir = data_dir("sf0.01")
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    actual = language_mixtures(spark, corpus_dir).join(docs, "doc_id").toPandas()
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in actual.doc_id
    ]
    assert (actual.lang == actual.lang_pred)[actual.held_out].mean() > 0.98
