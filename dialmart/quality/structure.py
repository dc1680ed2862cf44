"""Referential integrity and consistency checks for calls, modules and steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.calls.records import (
    deduplicate_calls,
    get_module_visits,
    compute_route_sizes,
    build_routes,
)
from dialmart.functions.conditions import all_not_null
from dialmart.operators.joins import union_all
from dialmart.operators.ordered import position_block, with_neighbours
from dialmart.scratch import checkpoint
from dialmart.sources.datasets import CallTables
from dialmart.sources.schemas import MODULE_KEY, SOURCE_KEYS, SOURCE_SCHEMAS, STEP_KEY

# Sequence numbers up to this value fit in a BIGINT bitmask.
_MAX_BITMASK_SEQUENCE = 62


def find_orphans(tables: CallTables) -> DataFrame:
    """Count rows with no parent or no children, per issue and call id.

    The three tables are unioned and aggregated by module, then by call, so all five checks run in
    a single scan without a join.
    """
    calls = F.col("calls")
    modules = F.col("modules")
    steps = F.col("steps")
    combined = union_all(
        [
            tables.calls.select("ivr_id", F.lit(1).alias("calls")),
            tables.modules.select(*MODULE_KEY, F.lit(1).alias("modules")),
            tables.steps.select(*MODULE_KEY, F.lit(1).alias("steps")),
        ]
    )
    sums = [F.sum(name).alias(name) for name in ("calls", "modules", "steps")]

    def count_unmatched(row_count: Column, match_count: Column, *key: str) -> Column:
        return F.when(match_count.isNull() | ~all_not_null(*key), row_count)

    per_call = (
        combined.groupBy(*MODULE_KEY)
        .agg(*sums)
        .groupBy("ivr_id")
        .agg(
            *sums,
            F.sum(count_unmatched(modules, steps, *MODULE_KEY)).alias(
                "module_without_steps"
            ),
            F.sum(count_unmatched(steps, modules, *MODULE_KEY)).alias(
                "step_without_module"
            ),
        )
        .select(
            "ivr_id",
            count_unmatched(calls, modules, "ivr_id").alias("call_without_modules"),
            count_unmatched(modules, calls, "ivr_id").alias("module_without_call"),
            count_unmatched(steps, calls, "ivr_id").alias("step_without_call"),
            "module_without_steps",
            "step_without_module",
        )
    )
    issues = per_call.unpivot("ivr_id", None, "issue", "row_count").filter(
        all_not_null("row_count")
    )
    return issues.select("issue", "ivr_id", "row_count")


def find_duplicate_keys(tables: CallTables) -> DataFrame:
    """Find duplicate keys. `versions` counts distinct rows per key and is 1 for exact duplicates."""
    duplicates = union_all(
        df.filter(all_not_null(*SOURCE_KEYS[name]))
        .groupBy(*SOURCE_SCHEMAS[name].names)
        .count()
        .groupBy(*SOURCE_KEYS[name])
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("row_count") > 1)
        .withColumn("table_name", F.lit(name))
        for name, df in tables.by_name().items()
    )
    return duplicates.select("table_name", *STEP_KEY, "row_count", "versions")


def find_header_mismatches(calls: DataFrame, modules: DataFrame) -> DataFrame:
    """Find calls whose header module count or list does not match their module rows.

    The route string is only built when its length equals that of the header's list, so a call with
    millions of visits is flagged by the length check alone.
    """
    visits = get_module_visits(modules)
    header_route = F.coalesce("module_aggregation", F.lit("")).alias("listed")
    headers = checkpoint(
        deduplicate_calls(calls, "steps_module", header_route)
        .join(compute_route_sizes(visits), "ivr_id", "left")
        .fillna({"visits": 0})
    )
    candidate_ids = headers.filter(F.col("route_length") == F.length("listed")).select(
        "ivr_id"
    )
    route = F.when(F.col("visits") == 0, "").otherwise(F.col("route"))
    return (
        headers.join(build_routes(visits, candidate_ids, ","), "ivr_id", "left")
        .select(
            "ivr_id",
            "steps_module",
            "visits",
            F.col("steps_module").eqNullSafe(F.col("visits")).alias("count_agrees"),
            F.col("listed").eqNullSafe(route).alias("list_agrees"),
        )
        .filter("NOT (count_agrees AND list_agrees)")
    )


def find_sequence_gaps(modules: DataFrame, steps: DataFrame) -> DataFrame:
    """Find ranges of missing sequence numbers in each call's modules and each module's steps."""
    gaps = union_all(
        [_find_table_gaps(modules, "ivr_modules"), _find_table_gaps(steps, "ivr_steps")]
    )
    return gaps.select("table_name", *MODULE_KEY, "first_missing", "last_missing")


def _find_table_gaps(df: DataFrame, table: str) -> DataFrame:
    *parent_key, seq_column = key = SOURCE_KEYS[table]
    seq_numbers = df.filter(all_not_null(*key) & (F.col(seq_column) >= 1)).select(*key)
    candidates = _drop_complete_series(seq_numbers, parent_key, seq_column)
    with_previous = with_neighbours(
        candidates,
        parent_key,
        [seq_column],
        previous={"before": seq_column},
        slices=position_block(seq_column),
    )
    return with_previous.select(
        F.lit(table).alias("table_name"),
        *parent_key,
        (F.zeroifnull("before") + 1).alias("first_missing"),
        (F.col(seq_column) - 1).alias("last_missing"),
    ).filter("first_missing <= last_missing")


def _drop_complete_series(
    df: DataFrame, parent_key: list[str], seq_column: str
) -> DataFrame:
    """Return the distinct sequence numbers, excluding short sequences that have no gaps.

    Nearly all sequences are short and complete. Each is shuffled as one bitmask and never sorted.
    """
    fits_mask = F.col(seq_column) <= _MAX_BITMASK_SEQUENCE
    bit = F.expr(f"shiftleft(1L, int({seq_column}) - 1)")
    is_complete = (F.col("greatest") == F.bit_count("mask")).eqNullSafe(True)
    low_numbers = (
        df.groupBy(*parent_key)
        .agg(
            F.bit_or(F.when(fits_mask, bit)).alias("mask"),
            F.max(seq_column).alias("greatest"),
        )
        .filter(~is_complete)
        .withColumn(
            seq_column, F.explode(F.sequence(F.lit(1), F.lit(_MAX_BITMASK_SEQUENCE)))
        )
        .filter(F.col("mask").bitwiseAND(bit) != 0)
    )
    return df.filter(~fits_mask).distinct().union(low_numbers.select(*df.columns))
