"""Quality filtering by weak supervision.

Each rule labels a document good or bad, or abstains. Its accuracy on each class is estimated from
the agreement between rules, using expectation-maximisation (Dawid and Skene, 1979). A document's
votes then give its posterior probability of being good, which is used instead of requiring every
rule to pass. No labelled data is needed.

The texts are scanned once. Documents with the same votes are interchangeable, so Spark aggregates
the full corpus by vote pattern and the model is fitted on at most 3^rules counts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.llm.measures import text_measures
from dialmart.llm.texts import limit_arrow_batch_size
from dialmart.scratch import checkpoint

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
# Ratios are too noisy below this word count.
_MIN_WORDS_TO_VOTE = 20


@dataclass(frozen=True)
class Rule:
    """A labelling rule on a ratio of two measures: good within `good`, bad outside `tolerable`."""

    name: str
    numerator: str
    denominator: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return 1 (good), -1 (bad), or 0 (abstain) for a borderline ratio or a too-short text."""
        ratio = F.try_divide(self.numerator, self.denominator)
        return (
            F.when(ratio.isNull() | (F.col("n_words") < _MIN_WORDS_TO_VOTE), ABSTAIN)
            .when(ratio.between(*self.good), GOOD)
            .when(ratio.between(*self.tolerable), ABSTAIN)
            .otherwise(BAD)
        )


RULES = (
    Rule("word_length", "word_chars", "n_words", (3, 8), (2.5, 12)),
    Rule("symbols", "n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    Rule("letters", "n_letters", "word_chars", (0.9, 1), (0.8, 1)),
    Rule("plain_words", "n_plain_words", "n_words", (0.85, 1), (0.65, 1)),
    Rule("capitals", "n_capitals", "n_letters", (0, 0.15), (0, 0.5)),
    Rule("exclamations", "n_exclamations", "n_words", (0, 0.02), (0, 0.2)),
    Rule("top_word", "n_top_word", "n_words", (0, 0.15), (0, 0.3)),
    Rule("repeated_lines", "n_dup_lines", "n_lines", (0, 0.05), (0, 0.3)),
    Rule("repeated_line_text", "dup_line_chars", "word_chars", (0, 0.05), (0, 0.2)),
    Rule("repeated_phrases", "n_repeat_words", "n_words", (0, 0.15), (0, 0.35)),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior share of good documents and per-class rule accuracies, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return prior log odds of "good" and per-rule log likelihood ratios for good/bad votes."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior_log_odds, good_llrs, bad_llrs = self.evidence()
        log_odds = F.lit(prior_log_odds)
        for i, (good_llr, bad_llr) in enumerate(
            zip(good_llrs.tolist(), bad_llrs.tolist())
        ):
            log_odds += (
                F.when(votes[i] == GOOD, good_llr)
                .when(votes[i] == BAD, bad_llr)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    votes_df: DataFrame,
    n_rules: int,
    prior_accuracy: float = 0.8,
    prior_votes: float = 5.0,
) -> LabelModel:
    """Fit the label model on the `votes` array column of all rows.

    Each rule starts with `prior_votes` pseudo-counts at `prior_accuracy`. This prior identifies
    which class is the good one, and fully determines the accuracy of a rule that always abstains.
    """
    if n_rules > MAX_RULES:
        raise ValueError(
            f"at most {MAX_RULES} rules, so that the patterns of votes stay few"
        )
    patterns = votes_df.groupBy("votes").count().toArrow()
    votes = patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_rules)
    order = np.lexsort(votes.T)
    votes = votes[order]
    doc_counts = patterns["count"].to_numpy()[order]
    good_votes = votes == GOOD
    bad_votes = votes == BAD

    def estimate_accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        n_votes = weights @ (good_votes | bad_votes)
        return (weights @ is_correct + prior_accuracy * prior_votes) / (
            n_votes + prior_votes
        )

    p_good = np.where(bad_votes.any(axis=1), 0.0, 1.0)
    for _ in range(1000):
        good_weights = doc_counts * p_good
        bad_weights = doc_counts * (1 - p_good)
        good_share = float((good_weights.sum() + 1) / (doc_counts.sum() + 2))
        model = LabelModel(
            good_share,
            estimate_accuracy(good_weights, good_votes),
            estimate_accuracy(bad_weights, bad_votes),
        )
        prior_log_odds, good_llrs, bad_llrs = model.evidence()
        p_good, previous = (
            1
            / (
                1
                + np.exp(
                    -prior_log_odds - good_votes @ good_llrs - bad_votes @ bad_llrs
                )
            ),
            p_good,
        )
        if np.allclose(p_good, previous, rtol=0, atol=1e-9):
            break
    return model


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return `doc_id`, the text measures, `votes`, `quality`, `base_failed` and `kept` per row.

    `base_failed` flags texts with fewer than `min_words` words, or with more than
    `max_repeat_percent` of their words in repeated phrases. Other texts are kept if `quality`,
    the posterior probability of being good, is at least `min_probability`.

    Null or empty text has no words and fails. Long texts are not truncated. Duplicate rows and
    null ids are preserved and included in the model fit. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    measures_df = limit_arrow_batch_size(docs).select(
        "doc_id", text_measures().alias("found")
    )
    measures_df = checkpoint(measures_df.select("doc_id", "found.*"))
    votes_df = measures_df.withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    model = fit_label_model(votes_df, len(rules))

    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    quality = model.probability(F.col("votes"))
    scored = votes_df.withColumns({"quality": quality, "base_failed": failed})
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )
