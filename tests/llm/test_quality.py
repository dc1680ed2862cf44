"""Test text metrics against a Python reference and the label model against ground truth."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dialmart.llm.quality import fit_label_model, score_quality
from dialmart.llm.queries import quality_verdicts
from tests.llm.corpus import (
    create_corpus_df,
    document,
    make_edge_case_documents,
    generate_text,
    collect_records,
    split_words,
)
from tests.support import assert_same_rows, data_dir


def plain_measures(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_python_reference(spark):
    rows = make_edge_case_documents(long_words=200_000) + [
        document(20, "a a a a"),
        document(21, "a b c"),
        document(22, "a b c\n \n \na b c\r\na b c"),
        document(
            23, f"{generate_text(7, 15)} {generate_text(8, 30)} {generate_text(7, 15)}"
        ),
    ]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    scored_df = score_quality(create_corpus_df(spark, rows, clashing=True))
    assert_same_rows(scored_df.select(*columns), list(map(plain_measures, rows)))
    assert scored_df.where(
        "(base_failed AND kept) OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracy = np.array([0.97, 0.9, 0.85, 0.7, 0.55])
    labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = np.where(
        rng.random((len(labels), 5)) < accuracy, labels[:, None], -labels[:, None]
    )
    votes *= rng.random(votes.shape) < 0.8
    votes_df = spark.createDataFrame(
        pa.table({"votes": votes.tolist(), "truth": labels})
    )

    model = fit_label_model(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy, abs=0.03)

    model_correct = votes_df.where(
        (model.probability(votes_df.votes) > 0.5) == (votes_df.truth > 0)
    ).count()
    baseline_correct = ((votes >= 0).all(axis=1) == (labels > 0)).sum()
    assert model_correct > 0.94 * len(labels) > baseline_correct


def test_quality_predictions_match_held_out_labels(spark):
    corpus_dir = data_dir("sf0.01")
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet").selectExpr(
        "doc_id", "quality AS label"
    )
    scored_df = (
        quality_verdicts(spark, corpus_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    bad_pass_rate, good_pass_rate = scored_df.toPandas().groupby("label").kept.mean()
    assert bad_pass_rate < 0.05 and good_pass_rate > 0.99


def test_empty_input_returns_no_rows(spark):
    assert collect_records(score_quality(create_corpus_df(spark, []))) == []
