"""Base transformations of call and module records, shared by most jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.functions.conditions import all_not_null
from dialmart.functions.dates import DAY
from dialmart.functions.text import is_known
from dialmart.operators.joins import lookup_join
from dialmart.operators.ordered import position_block, with_neighbours
from dialmart.sources.partitioned import PartitionSpec, partition_by_id_range
from dialmart.sources.schemas import CALL_SCHEMA, CALL_KEY

# Routing groups for the dialled label: prefix matches, exact matches and the fallback.
GROUP_BY_PREFIX = {"ATC": "FRONT", "TECH": "TECH"}
GROUP_BY_LABEL = {"ABSORPTION": "ABSORPTION"}
OTHER_GROUP = "RESTO"
ROUTING_GROUPS = (*GROUP_BY_PREFIX.values(), *GROUP_BY_LABEL.values(), OTHER_GROUP)

# Call and module results that reports track separately.
HANGUP = "HANGUP"
TRANSFER = "TRANSFER"

VISIT_ORDER = ("module_sequece", "module_name")


def routing_group(label_column: str = "vdn_label") -> Column:
    """Map a dialled service label to its routing group, `vdn_aggregation`, which is never null."""
    label = F.col(label_column)
    return F.coalesce(
        *(
            F.when(label.startswith(prefix), group)
            for prefix, group in GROUP_BY_PREFIX.items()
        ),
        *(
            F.when(label == exact_label, group)
            for exact_label, group in GROUP_BY_LABEL.items()
        ),
        F.lit(OTHER_GROUP),
    ).alias("vdn_aggregation")


def call_id_layout(column: str = "ivr_id", span: timedelta = DAY) -> PartitionSpec:
    """Range-partition by call id. Most ids are epoch seconds, so a partition covers one `span`."""
    return partition_by_id_range(column, width=round(span.total_seconds()))


def deduplicate_calls(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per call with `ivr_id` and the given columns, or all call columns by default.

    Rows with the same id are duplicates, so columns can safely be pruned before deduplication.
    """
    return calls.select(
        *(("ivr_id", *columns) if columns else CALL_SCHEMA.names)
    ).distinct()


def is_traceable() -> Column:
    """Match calls with a known phone number and a start time, needed to order them per caller."""
    return is_known(F.col("phone_number")) & all_not_null("start_date")


def get_traceable_calls(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated traceable calls with phone number, start time and the given columns."""
    return deduplicate_calls(
        calls.filter(is_traceable()), "phone_number", "start_date", *columns
    )


def get_module_visits(modules: DataFrame) -> DataFrame:
    """Return distinct (call id, sequence number, module name) rows with no null values."""
    columns = (*CALL_KEY, *VISIT_ORDER)
    return modules.filter(all_not_null(*columns)).select(*columns).distinct()


def build_module_transitions(modules: DataFrame) -> DataFrame:
    """Return module visits with `previous_module` and `next_module`, null at call boundaries."""
    return with_neighbours(
        get_module_visits(modules),
        CALL_KEY,
        VISIT_ORDER,
        previous={"previous_module": "module_name"},
        following={"next_module": "module_name"},
        slices=position_block("module_sequece"),
    )


def get_exit_modules(modules: DataFrame) -> DataFrame:
    """Return the last visited module as `exit_module` for each `ivr_id` with a visit."""
    exit_module = F.max(F.struct(*VISIT_ORDER))["module_name"].alias("exit_module")
    return modules.filter(all_not_null(*VISIT_ORDER)).groupBy("ivr_id").agg(exit_module)


def compute_route_sizes(visits: DataFrame) -> DataFrame:
    """Compute each `ivr_id`'s visit count and the length of its `build_routes` route string."""
    return visits.groupBy("ivr_id").agg(
        F.count("*").alias("visits"),
        (F.sum(F.length("module_name") + 1) - 1).alias("route_length"),
    )


def build_routes(visits: DataFrame, calls: DataFrame, separator: str) -> DataFrame:
    """Build each call's `route` by joining its ordered module names with a one-character separator.

    `calls` must be deduplicated. Each route is collected in a single task and visits per call are
    unbounded, so filter the calls using `compute_route_sizes` first.
    """
    sorted_visits = F.sort_array(F.collect_list(F.struct(*VISIT_ORDER)))
    route = F.array_join(sorted_visits["module_name"], separator).alias("route")
    return (
        lookup_join(visits, calls, CALL_KEY, "inner").groupBy(*calls.columns).agg(route)
    )
