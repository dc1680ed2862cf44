"""Test context-tree and unigram scores against reference implementations."""

import math
import string
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from dialmart.llm.context_tree import byte_grams, subtree_key
from dialmart.llm.queries import language_model_scores
from dialmart.llm.scoring import score_documents
from dialmart.llm.units import count_units, partial_sums
from dialmart.scratch import materialise
from tests.llm.corpus import (
    create_corpus_df,
    document,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    collect_records,
    split_words,
)
from tests.support import data_dir


class ReferenceContextTree:
    """Reference implementation of the standard context-tree weighting (CTW) recursion.

    A bit's probability is the ratio of the root's weighted probabilities with and without that bit.
    """

    def __init__(self, texts: list[str], depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_kt = defaultdict(float)
        for text in texts:
            for prefix, context, bit in self.decisions(text):
                for length in range(depth + 1):
                    node = prefix, context[:length]
                    self.log_kt[node] += self.log_estimate(node, bit)
                    self.counts[node][bit] += 1
        self.log_children = defaultdict(float)
        self.log_weighted = defaultdict(float)
        for node in sorted(self.counts, key=lambda node: -len(node[1])):
            self.log_weighted[node] = self.weigh(
                node, self.log_kt[node], self.log_children[node]
            )
            if node[1]:
                self.log_children[node[0], node[1][:-1]] += self.log_weighted[node]

    def decisions(self, text: str):
        data = b"\xff" * self.depth + lower_ascii(text).encode() + b"\xff"
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for bit_index in range(8):
                yield bits[:bit_index], data[pos - self.depth : pos][::-1], int(
                    bits[bit_index]
                )

    def log_estimate(self, node, bit):
        return math.log((self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1))

    def weigh(self, node, log_kt, log_children):
        if len(node[1]) == self.depth:
            return log_kt
        high = max(log_kt, log_children)
        low = min(log_kt, log_children)
        return high + math.log((1 + math.exp(low - high)) / 2)

    def log10(self, text: str) -> float:
        total = 0.0
        for (prefix, context, bit), count in Counter(self.decisions(text)).items():
            delta = 0.0
            for length in reversed(range(self.depth + 1)):
                node = prefix, context[:length]
                log_kt = self.log_kt[node] + self.log_estimate(node, bit)
                new_log_weighted = self.weigh(
                    node, log_kt, self.log_children[node] + delta
                )
                delta = new_log_weighted - self.log_weighted[node]
            total += count * delta
        return total / math.log(10)


@pytest.mark.parametrize(("depth", "broadcast_units"), [(2, 0), (3, 1 << 18), (4, 40)])
def test_scores_match_reference(spark, depth, broadcast_units):
    rows = make_edge_case_documents(long_words=600)
    train_texts = [row["text"] for row in rows if row["source"] == "web"]
    tree = ReferenceContextTree(train_texts, depth)
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(lower_ascii(text)), None]
    )
    total = sum(counts.values())

    def build_expected_row(row: dict) -> tuple:
        tokens = [*split_words(lower_ascii(row["text"])), None]
        unigram_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        score = tree.log10(row["text"])
        bits_per_byte = -score * math.log2(10) / (len((row["text"] or "").encode()) + 1)
        n_known = sum(token in counts for token in tokens)
        return (
            row["doc_id"],
            len(tokens),
            n_known,
            total,
            unigram_score,
            score,
            bits_per_byte,
        )

    def sort_key(row: tuple) -> tuple:
        return str(row[0]), row[1]

    docs = create_corpus_df(spark, rows, clashing=True)
    actual = score_documents(
        docs, F.col("source") == "web", depth, broadcast_units
    ).collect()
    expected = sorted(map(build_expected_row, rows), key=sort_key)
    assert [tuple(row) for row in sorted(actual, key=sort_key)] == [
        pytest.approx(e) for e in expected
    ]


def test_untrained_model_scores_eight_bits_per_byte_on_long_text(spark):
    docs = create_corpus_df(
        spark, [document(1, generate_text(1, 250_000)), document(2, None)]
    )
    for row in collect_records(score_documents(docs, F.lit(False))):
        assert row["bits_per_byte"] == pytest.approx(8)
        assert row["n_known"] == row["train_tokens"] == row["base_score"] == 0
        assert row["n_tokens"] == {1: 250_001, 2: 1}[row["doc_id"]]


def test_common_word_suffix_does_not_skew_subtree_keys(spark):
    words = (
        "".join(letters) + "e" for letters in product(string.ascii_lowercase, repeat=3)
    )
    docs = create_corpus_df(spark, [document(1, " ".join(words))]).withColumn(
        "training", F.lit(True)
    )
    subtree_sizes_df = count_units(docs, byte_grams(4)).groupBy(subtree_key(4)).count()
    largest, total = subtree_sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert largest < total / 20


def test_rare_units_are_batched_for_shuffle(spark, monkeypatch):
    docs = create_corpus_df(
        spark, [document(n, generate_text(n, 5000)) for n in range(4)]
    )
    total_bytes = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    units_df = count_units(docs.withColumn("training", F.lit(True)), byte_grams(4))
    units_df = materialise(units_df.withColumn("one", F.lit(1.0)))
    mapped_dfs = []
    original_map_in_arrow = type(docs).mapInArrow

    def spy_map_in_arrow(df, *args):
        mapped_dfs.append(original_map_in_arrow(df, *args))
        return mapped_dfs[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    sums_df = partial_sums(docs, byte_grams(4), units_df, ["one"], broadcast_units=0)
    assert sum(row.one for row in sums_df.collect()) == total_bytes
    assert max(df.count() for df in mapped_dfs) < total_bytes / 20


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(score_documents(create_corpus_df(spark, []), F.lit(True))) == []
    )


def test_held_out_bits_per_byte_is_close_to_training(spark):
    scores = language_model_scores(spark, data_dir("sf0.001")).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % i) % 7 == 2 for i in scores.doc_id
    ]
    train_median, held_out_median = scores.groupby("held_out").bits_per_byte.median()
    assert train_median < held_out_median < 3
