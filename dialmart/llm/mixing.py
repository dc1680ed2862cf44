"""Mix sources to target weights, solving each source's budget as a subset-sum problem.

Each source is repeated for as many full passes as fit its target. For the remaining budget, its
documents are counted by exact length, a bounded knapsack decides how many of each length to sample,
and a seeded ordering selects them. The knapsack needs only the counts: a source of n words has
fewer than sqrt(2n) + 1 distinct lengths, regardless of its document count.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.llm.texts import (
    limit_arrow_batch_size,
    apply_text_udf,
    unique_column_name,
    split_words,
)
from dialmart.operators.joins import lookup_join
from dialmart.operators.ordered import with_running_aggregates
from dialmart.scratch import checkpoint

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    reserve: int = 16_384,
) -> DataFrame:
    """Build a sampling plan with one row per input row.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `copies`, `taken` (`copies` times
    `size`) and `text_hash`, which distinguishes rows with the same id. Sizes are word counts.

    A budget of `total_share` times the corpus size is allocated to the sources by weight. Each
    target is capped at `max_repeats` times its source's size, and the excess is redistributed.
    `weights` is either a mapping from source to weight (default 0), or a sequence assigned
    round-robin to the sources in code point order, nulls last. `reserve` is the number of words in
    each budget left to the knapsack. The result is deterministic for a given input and seed.

    Null is treated as its own source. Null or empty text has size 0 and is never sampled. Long
    texts are not truncated. Duplicate rows and null ids count as separate documents, and ties in
    length are broken by seed. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    size = apply_text_udf(_word_counts, "bigint").alias("size")
    doc_sizes = checkpoint(
        limit_arrow_batch_size(docs).select("doc_id", "source", size, _text_hash())
    )
    size_counts = checkpoint(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    sources = size_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    targets = compute_source_targets(
        _with_weights(sources, weights), total_share, max_repeats
    )

    def compute_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by([("size", "descending")])
        budget = round(source["target"][0].as_py())
        source_size = source["source_size"][0].as_py()
        passes, remainder = divmod(budget, source_size) if source_size else (0, 0)
        sizes = source["size"].to_numpy()
        doc_counts = source["documents"].to_numpy()
        extra = fit_budget(sizes, doc_counts, remainder, reserve, seed)
        return source.append_column(
            "passes", [np.full(len(source), passes)]
        ).append_column("extra", [extra])

    counts_with_targets = lookup_join(
        size_counts, targets, ["source"], "inner", nulls_match=True
    )
    quota_schema = f"{counts_with_targets.schema.toDDL()}, passes bigint, extra bigint"
    quotas = counts_with_targets.groupBy("source").applyInArrow(
        compute_quotas, quota_schema
    )

    hashed = doc_sizes.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
    group_keys = ["source", "size"]
    ranked = with_running_aggregates(
        hashed, group_keys, ["lot", "doc_id"], sums={"rank": F.lit(1)}
    )
    extra_copy = (F.col("rank") < F.col("extra")).cast("bigint")
    copies = F.when(F.col("size") > 0, F.col("passes") + extra_copy).otherwise(0)
    return lookup_join(ranked, quotas, group_keys, "inner", nulls_match=True).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
        "text_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` as many times as `plan` specifies, preserving all columns.

    Rows are deduplicated on id, source and text, and the retained row gets the sum of their copies.
    """
    key_col = unique_column_name(docs, "key")
    row_col = unique_column_name(docs, "row")
    copy_counts = plan.groupBy(
        F.struct("doc_id", "source", "text_hash").alias(key_col)
    ).agg(F.sum("copies").alias("copies"))
    deduplicated = docs.withColumn(
        key_col, F.struct("doc_id", "source", _text_hash())
    ).dropDuplicates([key_col])
    row_structs = deduplicated.select(
        key_col, F.struct("*").dropFields(key_col).alias(row_col)
    )
    sampled = row_structs.join(copy_counts.filter("copies > 0"), key_col)
    return sampled.select(row_col, F.explode(F.sequence(F.lit(1), "copies"))).select(
        f"{row_col}.*"
    )


def compute_source_targets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Compute (source, source_size, target) from (source, source_size, weight) without iterating.

    Sources reach their caps in order of cap-to-weight ratio. Assuming the first k are capped gives
    a candidate rate, in words per unit of weight, for the rest. The actual rate is the maximum.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_repeats)
    sources = checkpoint(sources)
    total_words, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()
    running_totals = with_running_aggregates(
        sources.filter(weight > 0).withColumn("room", cap / weight),
        [],
        ["room", "source"],
        sums={"capped_words": cap, "capped_weight": weight},
    )
    remaining_budget = total_share * (total_words or 0) - F.col("capped_words")
    rate = F.try_divide(remaining_budget, (total_weight or 0) - F.col("capped_weight"))
    words_per_weight = running_totals.agg(F.max(rate)).first()[0] or 0.0
    return sources.select(
        "source", size, F.least(cap, weight * words_per_weight).alias("target")
    )


def fit_budget(
    sizes: np.ndarray, doc_counts: np.ndarray, budget: int, reserve: int, seed: int
) -> np.ndarray:
    """Return the number of documents to sample per size, longest first, to best match `budget`.

    All but `reserve` words are allocated proportionally across sizes, preserving the source's
    length distribution. This limits the knapsack table to 2 * (`reserve` + max size) entries.
    """
    allocated = np.zeros(len(sizes), np.int64)
    total_words = int(sizes @ doc_counts)
    proportional_budget = max(budget - reserve, 0)
    carry = 0
    for index, (size, count) in enumerate(zip(sizes.tolist(), doc_counts.tolist())):
        if size:
            carry += proportional_budget * size * count
            allocated[index] = quota = min(count, carry // (size * total_words))
            carry -= quota * size * total_words
    return allocated + _solve_knapsack(
        sizes, doc_counts - allocated, budget - int(sizes @ allocated), seed
    )


def _solve_knapsack(
    sizes: np.ndarray, max_counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts, bounded by `max_counts`, whose total size is closest to `budget`.

    Ties resolve to the smaller total.
    """
    limit = 2 * budget
    reachable = np.zeros(limit + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(limit + 1, np.int32)

    items = [
        (index, count)
        for index in np.flatnonzero((sizes > 0) & (sizes <= limit))
        for count in _binary_split(min(max_counts[index], limit // sizes[index]))
    ]
    tie_breakers = np.random.default_rng(abs(seed)).random(len(sizes))
    items.sort(key=lambda item: (item[1], tie_breakers[item[0]]))
    for item_idx, (index, count) in enumerate(items):
        if reachable[budget]:
            break
        item_size = sizes[index] * count
        new_totals = (
            np.flatnonzero(reachable[:-item_size] & ~reachable[item_size:]) + item_size
        )
        reachable[new_totals], backpointers[new_totals] = True, item_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    counts = np.zeros(len(sizes), np.int64)
    while total:
        index, count = items[backpointers[total]]
        counts[index] += count
        total -= sizes[index] * count
    return counts


def _binary_split(count: int) -> list[int]:
    """Split `count` into 1, 2, 4, ... and a remainder, whose subset sums cover 0 to `count`."""
    parts = []
    while count:
        parts.append(min(1 << len(parts), count))
        count -= parts[-1]
    return parts


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = sources.sparkSession.createDataFrame(
            [(source, float(weight)) for source, weight in weights.items()],
            "source string, weight double",
        )
        return lookup_join(sources, weights_df, ["source"], nulls_match=True).fillna(
            {"weight": 0.0}
        )
    with_null_flag = sources.withColumn("unnamed", F.col("source").isNull())
    ranked = with_running_aggregates(
        with_null_flag, [], ["unnamed", "source"], sums={"rank": F.lit(1)}
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(F.col("rank") % len(weights)).cast("int")]
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _word_counts(texts: pa.Array) -> pa.Array:
    return pa.array(np.bincount(split_words(texts)[1], minlength=len(texts)))
