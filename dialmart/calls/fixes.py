"""Apply call corrections, build version history and detect repeat flag changes.

A fix is either a full-row upsert or a deletion. Fixes are applied in (`fixed_at`, `fix_id`)
order, regardless of arrival order.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.calls.records import deduplicate_calls
from dialmart.calls.repeats import REPEAT_FLAGS, compute_repeat_flags
from dialmart.operators.joins import having_match, lacking_match, lookup_join, union_all
from dialmart.operators.ordered import with_neighbours, with_running_aggregates
from dialmart.operators.picks import latest_per_key
from dialmart.scratch import checkpoint
from dialmart.sources.schemas import (
    BIGINT,
    BOOLEAN,
    CALL_SCHEMA,
    CALL_KEY,
    TIMESTAMP,
    build_schema,
)

FIX_ORDER = ("fixed_at", "fix_id")
CALL_VALUE_COLUMNS = tuple(name for name in CALL_SCHEMA.names if name not in CALL_KEY)

# A call and its latest fix. Deleted calls are kept as tombstones so that a late-arriving older
# fix cannot restore them. `was_exported` is false for a call that exists only through a fix.
CORRECTED_CALL_SCHEMA = build_schema(
    CALL_SCHEMA,
    fixed_at=TIMESTAMP,
    fix_id=BIGINT,
    is_deleted=BOOLEAN,
    was_exported=BOOLEAN,
)


def calls_to_states(calls: DataFrame) -> DataFrame:
    """Convert exported calls to `CORRECTED_CALL_SCHEMA` rows that sort before any fix."""
    return calls.select(
        *CALL_SCHEMA.names,
        F.lit(None).cast(TIMESTAMP).alias("fixed_at"),
        F.lit(None).cast(BIGINT).alias("fix_id"),
        F.lit(False).alias("is_deleted"),
        F.lit(True).alias("was_exported"),
    )


def fixes_to_states(fixes: DataFrame) -> DataFrame:
    """Convert fixes to `CORRECTED_CALL_SCHEMA` rows."""
    return fixes.select(
        *CALL_SCHEMA.names,
        *FIX_ORDER,
        F.coalesce("is_deletion", F.lit(False)).alias("is_deleted"),
        F.lit(False).alias("was_exported"),
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per call, regardless of input order, batching or duplicates."""
    latest = states.groupBy("ivr_id").agg(
        F.max(F.struct(*FIX_ORDER, "is_deleted", *CALL_VALUE_COLUMNS)).alias("state"),
        F.max("was_exported").alias("was_exported"),
    )
    return latest.select("*", "state.*").select(*CORRECTED_CALL_SCHEMA.names)


def drop_deleted_calls(corrected_calls: DataFrame) -> DataFrame:
    """Return non-deleted calls with their `origin` and the `fix_id` that supplied their values."""
    origin = (
        F.when(F.col("fix_id").isNull(), "original")
        .when(F.col("was_exported"), "updated")
        .otherwise("inserted")
    )
    active_calls = corrected_calls.filter(~F.col("is_deleted"))
    return active_calls.select(*CALL_SCHEMA.names, origin.alias("origin"), "fix_id")


def get_calls_as_of(calls: DataFrame, fixes: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of calls from the exports and fixes at or before `as_of`."""
    exported_states = calls_to_states(calls.filter(F.col("exported_at") <= as_of))
    fix_states = fixes_to_states(fixes.filter(F.col("fixed_at") <= as_of))
    return drop_deleted_calls(
        get_latest_states(exported_states.unionByName(fix_states))
    )


def build_version_history(calls: DataFrame, fixes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every call, with each version valid until the next change.

    The exported row is version 1 and has a null `valid_from`. No-op fixes create no version;
    a deletion creates one with null values. Only calls with a fix are sorted.
    """
    exported_states = calls_to_states(deduplicate_calls(calls))
    state = F.when(~F.col("is_deleted"), F.struct(*CALL_VALUE_COLUMNS)).alias("state")
    states = union_all(
        [
            having_match(exported_states, fixes, CALL_KEY),
            fixes_to_states(fixes).distinct(),
        ]
    )

    with_previous_state = with_neighbours(
        checkpoint(states.select("ivr_id", *FIX_ORDER, state)),
        CALL_KEY,
        FIX_ORDER,
        previous={"state_before": "state"},
    )
    changes = with_previous_state.filter(
        ~F.col("state").eqNullSafe(F.col("state_before"))
    ).drop("state_before")
    intervals = with_neighbours(
        changes, CALL_KEY, FIX_ORDER, following={"valid_to": "fixed_at"}
    )
    versions = with_running_aggregates(
        intervals, CALL_KEY, FIX_ORDER, sums={"earlier": F.lit(1)}
    )

    uncorrected_calls = lacking_match(exported_states, fixes, CALL_KEY).select(
        "ivr_id", state
    )
    return union_all([versions, uncorrected_calls]).select(
        "ivr_id",
        (F.zeroifnull("earlier") + 1).alias("version"),
        "fix_id",
        F.col("fixed_at").alias("valid_from"),
        "valid_to",
        F.col("state").isNull().alias("is_deleted"),
        "state.*",
    )


def find_repeat_flag_changes(calls: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return old and new values of repeat flags changed by fixes, null where the call is absent.

    Only the old and new phone numbers of corrected calls are affected, so only those are compared.
    """
    event_columns = ("ivr_id", "phone_number", "start_date")
    calls = calls.select(*event_columns).distinct()
    states = fixes_to_states(fixes).select(*event_columns, *FIX_ORDER, "is_deleted")
    latest_fixes = latest_per_key(states, CALL_KEY, FIX_ORDER)
    versions = checkpoint(
        union_all(
            [
                having_match(calls, fixes, CALL_KEY).withColumn("is_old", F.lit(True)),
                latest_fixes.filter(~F.col("is_deleted")).select(
                    *event_columns, F.lit(False).alias("is_old")
                ),
            ]
        )
    )
    uncorrected_calls = lacking_match(
        having_match(calls, versions, ["phone_number"]), fixes, CALL_KEY
    )

    def compute_flags(alias: str, call_versions: DataFrame) -> DataFrame:
        flagged = compute_repeat_flags(
            uncorrected_calls.unionByName(call_versions.select(*event_columns))
        )
        return flagged.select("ivr_id", F.struct(*REPEAT_FLAGS).alias(alias))

    old = compute_flags("old", versions.filter("is_old"))
    new = compute_flags("new", versions.filter("NOT is_old"))
    flag_pairs = (
        F.struct(
            F.lit(name).alias("flag_name"),
            F.col("old")[name].alias("old_value"),
            F.col("new")[name].alias("new_value"),
        )
        for name in REPEAT_FLAGS
    )
    changed_flags = (
        old.join(new, "ivr_id", "full")
        .select("ivr_id", F.inline(F.array(*flag_pairs)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
    corrected_ids = fixes.select("ivr_id").distinct().withColumn("has_fix", F.lit(True))
    return lookup_join(changed_flags, corrected_ids, CALL_KEY).fillna(
        {"has_fix": False}
    )
