"""IVR menu reports: module performance, transitions, routes and recall rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialmart.calls.records import (
    HANGUP,
    deduplicate_calls,
    get_exit_modules,
    build_module_transitions,
    get_module_visits,
    compute_route_sizes,
    build_routes,
    routing_group,
    get_traceable_calls,
)
from dialmart.calls.repeats import CALLED_AFTER, with_repeat_flags
from dialmart.functions.numbers import ceil_div
from dialmart.operators.joins import lookup_join
from dialmart.operators.ordered import with_running_aggregates
from dialmart.operators.picks import top_per_group
from dialmart.scratch import checkpoint
from dialmart.sources.schemas import MODULE_SCHEMA


def compute_module_performance(modules: DataFrame) -> DataFrame:
    """Compute visits, calls, hang-ups and the mean, median and p95 duration per module name.

    The percentiles are exact. They are derived from a histogram of distinct durations, which
    avoids sorting individual visits.
    """
    keys = ["module_name"]
    seconds = F.when(F.col("module_duration") >= 0, F.col("module_duration")).alias(
        "seconds"
    )
    histogram = (
        modules.select(*MODULE_SCHEMA.names)
        .distinct()
        .groupBy(*keys, seconds)
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("module_result") == HANGUP).alias("hangups"),
        )
        .withColumn("timed", F.when(F.col("seconds").isNotNull(), F.col("visits")))
    )
    cumulative = with_running_aggregates(
        histogram, keys, ["seconds"], sums={"shorter": F.col("timed")}
    )
    totals = cumulative.groupBy(*keys).agg(F.sum("timed").alias("all_timed"))
    call_counts = modules.groupBy(*keys).agg(F.count_distinct("ivr_id").alias("calls"))

    def percentile(percent: int) -> Column:
        target_rank = ceil_div(F.col("all_timed") * percent, 100)
        return F.max(F.when(F.col("shorter") < target_rank, F.col("seconds")))

    total_seconds = F.sum(F.col("seconds").cast("double") * F.col("timed"))
    return (
        lookup_join(
            lookup_join(cumulative, totals, keys, nulls_match=True),
            call_counts,
            keys,
            nulls_match=True,
        )
        .groupBy(*keys)
        .agg(
            F.sum("visits").alias("visits"),
            F.max("calls").alias("calls"),
            F.sum("hangups").alias("hangups"),
            (total_seconds / F.sum("timed")).alias("mean_seconds"),
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
        )
    )


def count_module_transitions(modules: DataFrame) -> DataFrame:
    """Count transitions between modules, with null representing menu entry or exit."""

    def build_transition(source: str, target: str) -> Column:
        return F.struct(
            F.col(source).alias("from_module"), F.col(target).alias("to_module")
        )

    incoming = build_transition("previous_module", "module_name")
    outgoing = build_transition("module_name", "next_module")
    is_first = F.col("previous_module").isNull()
    transitions = F.when(is_first, F.array(incoming, outgoing)).otherwise(
        F.array(outgoing)
    )
    transition_counts = (
        build_module_transitions(modules)
        .select("ivr_id", F.inline(transitions))
        .groupBy("from_module", "to_module")
        .agg(F.count("*").alias("moves"), F.count_distinct("ivr_id").alias("calls"))
    )
    # The window partitions are small: one row per target module.
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_module"))
    return transition_counts.withColumn("share", F.col("moves") / total_outgoing)


def find_top_routes(
    calls: DataFrame, modules: DataFrame, top_n: int = 20, ordinary_length: int = 10_000
) -> DataFrame:
    """Return the `top_n` most common complete menu routes per routing group.

    Routes of up to `ordinary_length` characters are ranked first. A longer route is built only if
    enough calls share its exact length for it to reach the top N. This keeps the result exact
    while pruning very long routes that cannot rank, such as those of calls that never disconnect.
    """
    group_keys = ["vdn_aggregation"]
    visits = get_module_visits(modules)
    route_sizes = checkpoint(
        deduplicate_calls(calls, routing_group()).join(
            compute_route_sizes(visits), "ivr_id"
        )
    )
    is_long = F.col("route_length") > ordinary_length

    def count_routes(selected_calls: DataFrame) -> DataFrame:
        routes = build_routes(visits, selected_calls.select("ivr_id", *group_keys), ">")
        return routes.groupBy(*group_keys, "route").agg(F.count("*").alias("calls"))

    def rank_routes(route_counts: DataFrame) -> DataFrame:
        return top_per_group(
            route_counts, group_keys, [F.desc("calls"), "route"], top_n, "route_rank"
        )

    top_routes = checkpoint(rank_routes(count_routes(route_sizes.filter(~is_long))))
    cutoffs = top_routes.filter(F.col("route_rank") == top_n).select(
        *group_keys, "calls"
    )
    candidate_lengths = checkpoint(
        lookup_join(
            route_sizes.filter(is_long).groupBy(*group_keys, "route_length").count(),
            cutoffs,
            group_keys,
        )
        .filter(F.col("count") >= F.zeroifnull("calls"))
        .select(*group_keys, "route_length")
    )
    if not candidate_lengths.isEmpty():
        candidate_calls = lookup_join(
            route_sizes, candidate_lengths, candidate_lengths.columns, "left_semi"
        )
        top_routes = rank_routes(
            top_routes.drop("route_rank").unionByName(count_routes(candidate_calls))
        )

    share = (F.col("calls") / F.col("count")).alias("share")
    totals = route_sizes.groupBy(*group_keys).count()
    return top_routes.join(totals, group_keys).select(
        *group_keys, "route_rank", "route", "calls", share
    )


def compute_recall_by_exit_module(calls: DataFrame, modules: DataFrame) -> DataFrame:
    """Compute the 24-hour recall (repeat call) rate per exit module and call result."""
    return (
        with_repeat_flags(get_traceable_calls(calls, "ivr_result"))
        .join(get_exit_modules(modules), "ivr_id", "left")
        .groupBy("exit_module", "ivr_result")
        .agg(F.count("*").alias("calls"), F.sum(CALLED_AFTER).alias("recalled_calls"))
        .withColumn("recall_rate", F.col("recalled_calls") / F.col("calls"))
    )
