"""Language identification that models every document as a mixture of languages.

Each language is a distribution over hashed byte n-grams, counted over all labelled text. A document
is split into segments of a few words, each assumed to be monolingual. Expectation-maximisation (EM)
estimates the document's language proportions from the segment likelihoods. A language is selected
only if it raises the log likelihood by more than a penalty (following Lui, Lau and Baldwin,
"Automatic detection and language identification of multilingual documents", 2014).

Training shuffles only counts. The model has a fixed size per language, so prediction is a plain
column expression with no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    encode,
    to_numpy_mask,
    concat_ranges,
)
from dialmart.llm.texts import (
    blocks,
    flatten_bytes,
    byte_ngrams,
    limit_arrow_batch_size,
    apply_text_udf,
    unique_column_name,
    sanitize_text,
)
from dialmart.scratch import checkpoint

UNDETERMINED = "und"
# With 2^17 buckets each language takes 0.5 MB, so this caps the model at 128 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_GRAM_BYTES = 3
_SEGMENT_WORDS = 4
# Smoothing weights for the pooled (all-language) and uniform distributions.
_POOLED_SHARE, _UNIFORM_SHARE = 0.02, 0.001
_MAX_STEPS, _TOLERANCE = 100, 1e-3
_SPACE = ord(" ")
_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their n-gram bucket log probabilities, one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def predict(
        self, spark: SparkSession, text: Column | str = "text", penalty: float = 8.0
    ) -> Column:
        """Return a struct column of `lang_pred`, `score` and `languages` for the full text.

        `languages` lists the selected languages by descending proportion, with ties broken by
        name. `score` is the expected share of the text in `lang_pred`, which is low for mixed
        texts and ambiguous short ones. Each language is penalised by `penalty` nats plus its BIC
        term. If the text has no letters or the model is empty, the result is `und` with score 0.
        """
        broadcast_model = spark.sparkContext.broadcast(
            (self.languages, self.log_probabilities)
        )
        return apply_text_udf(
            lambda texts: _predict(texts, *broadcast_model.value, penalty),
            _PREDICTION_SCHEMA,
            text,
        )


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train on `text` and `lang`, skipping rows where either is null or the text has no letters."""
    examples = (
        limit_arrow_batch_size(labelled_docs)
        .filter(F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    )
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, bucket int, grams bigint"
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(
        F.sum("grams").cast("float").alias("grams")
    )
    profiles = checkpoint(
        totals.groupBy("lang").agg(
            F.collect_list(F.struct("bucket", "grams")).alias("profile")
        )
    )
    if profiles.count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; the model would be too large"
        )

    profile_table = profiles.toArrow().sort_by("lang")
    frequencies = np.zeros((len(profile_table), 1 << _BUCKET_BITS), np.float32)
    for row, profile in zip(frequencies, profile_table["profile"]):
        buckets, counts = (field.to_numpy() for field in profile.values.flatten())
        row[buckets] = counts
        row /= row.sum()
    background = _POOLED_SHARE * frequencies.sum(axis=0) / max(len(profile_table), 1)
    background += _UNIFORM_SHARE / frequencies.shape[1]
    smoothed = (1 - _POOLED_SHARE - _UNIFORM_SHARE) * frequencies + background
    return LanguageModel(profile_table["lang"].to_pylist(), np.log(smoothed))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `languages` per row, predicted from `text` only.

    Null or empty text yields `und` with score 0. Long texts are not truncated. Duplicate rows and
    null ids are preserved. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    prediction = model.predict(docs.sparkSession).alias("found")
    return (
        limit_arrow_batch_size(docs)
        .select("doc_id", prediction)
        .select("doc_id", "found.*")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with a known language that scores at least `min_score`, preserving all columns."""
    score_col = unique_column_name(docs, "score")
    scored = limit_arrow_batch_size(docs).withColumn(
        score_col, model.predict(docs.sparkSession)["score"]
    )
    return scored.filter(F.col(score_col) >= max(min_score, np.finfo(float).tiny)).drop(
        score_col
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad texts with spaces, lowercase ASCII letters and collapse other ASCII runs to one space."""
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[:0x80] = _SPACE
    byte_map[list(string.ascii_letters.encode())] = list(
        2 * string.ascii_lowercase.encode()
    )

    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    data = byte_map.take(data)
    keep_mask = data != _SPACE
    keep_mask[1:] |= data[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _ngram_buckets(data: np.ndarray) -> np.ndarray:
    return (
        (byte_ngrams(data, _GRAM_BYTES) * GOLDEN_RATIO_64)
        >> np.uint64(64 - _BUCKET_BITS)
    ).view(np.int64)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return to_numpy_mask(pc.match_substring_regex(texts, r"\pL"))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(_has_letter(batch["text"]))
        label_ids, labels = encode(batch["lang"])
        for label_id, label in enumerate(labels):
            texts = batch["text"].filter(label_ids == label_id)
            counts = np.zeros(1 << _BUCKET_BITS, np.int64)
            for block in blocks(texts):
                data, offsets = _normalize_texts(texts[block])
                boundary_ngrams = offsets[1:-1, None] - np.arange(1, _GRAM_BYTES)
                counts += np.bincount(
                    np.delete(_ngram_buckets(data), boundary_ngrams), None, len(counts)
                )
            buckets = np.flatnonzero(counts).astype(np.int32)
            columns = {
                "lang": pa.repeat(label, len(buckets)),
                "bucket": buckets,
                "grams": counts[buckets],
            }
            yield pa.record_batch(columns)


def _predict(
    texts: pa.Array, languages: list[str], log_probabilities: np.ndarray, penalty: float
) -> pa.Array:
    labels = pa.array([*languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(labels)))
    score = np.zeros(len(texts))
    is_scorable = _has_letter(texts) & bool(languages)
    if is_scorable.any():
        likelihood, n_segments = _segment_likelihoods(
            texts.filter(is_scorable), log_probabilities
        )
        proportions = _select_languages(likelihood, n_segments, penalty)
        shares[is_scorable, :-1] = proportions.T
        score[is_scorable] = _expected_share(likelihood, n_segments, proportions)

    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    is_present = shares > 0
    components = pa.StructArray.from_arrays(
        [labels.take(order[is_present]), shares[is_present]], names=["lang", "share"]
    )
    mixtures = pa.ListArray.from_arrays(
        lengths_to_offsets(is_present.sum(axis=1)).astype(np.int32), components
    )
    lang_pred = labels.take(np.where(is_scorable, order[:, 0], len(languages)))
    return pa.StructArray.from_arrays(
        [lang_pred, score, mixtures], ["lang_pred", "score", "languages"]
    )


def _segment_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (languages, segments) likelihood matrix and the segment count of each text.

    Likelihoods are relative to each segment's most likely language.
    """
    data, offsets = _normalize_texts(texts)
    buckets = _ngram_buckets(data)
    word_boundaries = np.flatnonzero((data[:-1] == _SPACE) & (data[1:] != _SPACE))
    n_words = np.diff(np.searchsorted(word_boundaries, offsets))
    starts = word_boundaries[
        concat_ranges(np.zeros_like(n_words), n_words) % _SEGMENT_WORDS == 0
    ]
    boundary_ngrams = offsets[1:-1, None] - np.arange(1, _GRAM_BYTES)

    log_likelihood = np.empty((len(log_probabilities), len(starts)))
    for row, bucket_log_probs in zip(log_likelihood, log_probabilities):
        ngram_log_probs = bucket_log_probs.take(buckets)
        ngram_log_probs[boundary_ngrams] = 0
        # N-grams overlap, so divide by their length to count each byte only once.
        row[:] = np.add.reduceat(ngram_log_probs, starts) / _GRAM_BYTES
    return np.exp(np.maximum(log_likelihood - log_likelihood.max(axis=0), -500)), -(
        -n_words // _SEGMENT_WORDS
    )


def _select_languages(
    likelihood: np.ndarray, n_segments: np.ndarray, penalty: float
) -> np.ndarray:
    """Return (languages, texts) proportions for the subsets with the best penalised likelihood.

    The candidates are the top-k languages of the unrestricted mixture, for increasing k. That
    mixture's likelihood is an upper bound, so a text stops early once the penalty exceeds the
    possible gain.
    """
    all_allowed = np.ones((len(likelihood), len(n_segments)), bool)
    unrestricted, upper_bound = _fit_mixture(likelihood, n_segments, all_allowed)
    rank = np.argsort(np.argsort(-unrestricted, axis=0, kind="stable"), axis=0)
    language_cost = penalty + np.log(n_segments) / 2

    best_proportions = np.zeros_like(unrestricted)
    best_score = np.full(len(n_segments), -np.inf)
    for k in range(1, len(likelihood) + 1):
        is_active = upper_bound - k * language_cost > best_score
        if not is_active.any():
            break
        active_likelihood = likelihood.compress(
            np.repeat(is_active, n_segments), axis=1
        )
        proportions, score = _fit_mixture(
            active_likelihood, n_segments[is_active], rank[:, is_active] < k
        )
        score -= k * language_cost[is_active]
        is_better = score > best_score[is_active]
        improved = np.flatnonzero(is_active)[is_better]
        best_proportions[:, improved], best_score[improved] = (
            proportions[:, is_better],
            score[is_better],
        )
    return best_proportions


def _fit_mixture(
    likelihood: np.ndarray, n_segments: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return its proportions and log likelihood.

    Convergence is checked per text, so results do not depend on the other texts in the block.
    """
    proportions = allowed / allowed.sum(axis=0)
    active = np.arange(len(n_segments))
    active_likelihood = likelihood
    for _ in range(_MAX_STEPS):
        previous = proportions[:, active]
        proportions[:, active] = _mean_posterior(
            active_likelihood, n_segments[active], previous
        )
        unconverged = np.abs(proportions[:, active] - previous).max(axis=0) > _TOLERANCE
        if not unconverged.any():
            break
        active, active_likelihood = active[unconverged], active_likelihood.compress(
            np.repeat(unconverged, n_segments[active]), axis=1
        )
    marginal = (likelihood * np.repeat(proportions, n_segments, axis=1)).sum(axis=0)
    return proportions, np.add.reduceat(
        np.log(marginal), lengths_to_offsets(n_segments)[:-1]
    )


def _mean_posterior(
    likelihood: np.ndarray, n_segments: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    posterior = likelihood * np.repeat(prior, n_segments, axis=1)
    posterior /= posterior.sum(axis=0)
    return (
        np.add.reduceat(posterior, lengths_to_offsets(n_segments)[:-1], axis=1)
        / n_segments
    )


def _expected_share(
    likelihood: np.ndarray, n_segments: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    """Return the top language's mean posterior under a prior smoothed over all languages."""
    prior = proportions * (n_segments - 1) + 1 / len(proportions)
    shares = _mean_posterior(likelihood, n_segments, prior)
    return shares[proportions.argmax(axis=0), np.arange(len(n_segments))].clip(0, 1)
