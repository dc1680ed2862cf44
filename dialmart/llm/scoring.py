"""Score documents with a context-tree model and a unigram baseline."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.llm.context_tree import byte_grams, compute_context_probabilities
from dialmart.llm.texts import limit_arrow_batch_size, sanitize_text
from dialmart.llm.units import UnitSplitter, count_units, partial_sums
from dialmart.operators.joins import union_all
from dialmart.scratch import materialise


def score_documents(
    docs: DataFrame, training: Column, depth: int = 4, broadcast_units: int = 1 << 18
) -> DataFrame:
    """Train on the rows where `training` is true, then score the full text of every row.

    `score` is the log10 probability of the text, ASCII-lowercased and followed by an end marker,
    under context-tree weighting with `depth` bytes of context. `bits_per_byte` is the code length
    divided by the byte count, including the marker. `base_score` is the log10 probability of the
    `n_tokens` words plus an end token under a unigram model with add-one smoothing; `n_known` of
    those words occur among the `train_tokens`. `broadcast_units` caps the broadcast size and does
    not affect the result.

    Null or empty text is scored as just the end marker. Duplicate rows and rows with null ids each
    produce a row and each count in training. With no training data, every byte costs 8 bits. Other
    columns are ignored. Empty input returns an empty result.
    """
    texts = limit_arrow_batch_size(docs).select(
        "doc_id",
        sanitize_text().alias("text"),
        training.eqNullSafe(True).alias("training"),
    )
    ngram_splitter = byte_grams(depth)
    word_splitter = UnitSplitter("string", _tokenize)

    model = compute_context_probabilities(
        materialise(count_units(texts, ngram_splitter)), depth
    )
    model = model.withColumns({"score": F.col("log10"), "n_bytes": F.lit(1.0)})

    vocabulary = materialise(count_units(texts, word_splitter))
    train_count = F.col("trained")
    train_tokens, vocab_size = vocabulary.agg(
        F.zeroifnull(F.sum(train_count)), F.count_if(train_count > 0)
    ).first()
    word_metrics = {
        "n_tokens": F.lit(1.0),
        "n_known": (train_count > 0).cast("double"),
        "base_score": F.log10((train_count + 1) / (train_tokens + vocab_size + 1)),
    }
    unigrams = vocabulary.withColumns(word_metrics)

    partials = [
        partial_sums(
            texts, word_splitter, unigrams, list(word_metrics), broadcast_units
        ),
        partial_sums(
            texts, ngram_splitter, model, ["score", "n_bytes"], broadcast_units
        ).drop("rows"),
    ]
    row_count = F.sum("rows")
    row_metrics = (
        (F.sum(name) / row_count).alias(name)
        for name in (*word_metrics, "score", "n_bytes")
    )
    totals = (
        union_all(partials)
        .groupBy("doc_id", "text_hash")
        .agg(row_count.alias("rows"), *row_metrics)
    )
    return totals.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id",
        F.col("n_tokens").cast("bigint"),
        F.col("n_known").cast("bigint"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        (F.col("score") * -math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased tokens and per-text counts. Each text ends with an empty end token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    separator = pc.if_else(pc.equal(trimmed, empty), empty, space)
    tokens = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, empty, separator)
    )
    return tokens.flatten(), pc.list_value_length(tokens).to_numpy()
