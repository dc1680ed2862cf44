"""Lag/lead, running aggregates and run-length encoding for groups too large for one task.

A plain window sorts each group in a single task. These operators split every group into
consecutive slices, process them in parallel, and pass only boundary rows or aggregates
between slices. `order_cols` must uniquely order the rows of a group; nulls sort first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dialmart.operators.joins import lookup_join
from dialmart.scratch import checkpoint

_SLICE_COLUMN = "_slice"
_POSITION_BITS = 14


def position_block(position_col: str) -> Column:
    """Return a slice id per 16,384 consecutive positions, for rows ordered by sequence number."""
    return F.shiftright(position_col, _POSITION_BITS)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    slices: Column | None = None,
) -> DataFrame:
    """Add lag and lead columns within each group.

    `previous` and `following` map new column names to existing ones. `slices` is a non-null
    number, non-decreasing along `order_cols`; if omitted, rows are sliced by range partitioning.
    """
    previous, following = previous or {}, following or {}
    sliced = (
        _assign_balanced_slices(df, keys, order_cols)
        if slices is None
        else df.withColumn(_SLICE_COLUMN, slices)
    )

    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_cols)
    local_neighbours = sliced.withColumns(
        {
            **_slice_boundary_flags(slice_window),
            **{
                name: F.lag(source).over(slice_window)
                for name, source in previous.items()
            },
            **{
                name: F.lead(source).over(slice_window)
                for name, source in following.items()
            },
        }
    )

    is_first = F.col("_opens")
    is_last = F.col("_closes")
    boundary_window = _cross_slice_window(keys, order_cols)
    lags = {
        name: F.when(is_first, F.lag(source).over(boundary_window)).otherwise(
            F.col(name)
        )
        for name, source in previous.items()
    }
    leads = {
        name: F.when(is_last, F.lead(source).over(boundary_window)).otherwise(
            F.col(name)
        )
        for name, source in following.items()
    }
    return (
        _group_boundary_rows(local_neighbours)
        .withColumns(lags | leads)
        .select(*df.columns, *lags, *leads)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the group's preceding rows, excluding the current row.

    With no preceding rows, a sum is 0 and a maximum is null. The maximum of a struct that begins
    with `order_cols` is the latest such struct, so this can also serve as an as-of join.
    """
    sums, maxima = sums or {}, maxima or {}
    exprs = {**sums, **maxima}
    agg_funcs = {name: F.sum if name in sums else F.max for name in exprs}
    # Range boundaries are sampled, so checkpoint to give both consumers below the same slices.
    sliced = checkpoint(_assign_balanced_slices(df, keys, order_cols))

    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_struct = F.struct(
        *(agg_funcs[name](name).over(preceding_slices).alias(name) for name in exprs)
    )
    prefix_aggs = (
        sliced.groupBy(*keys, _SLICE_COLUMN)
        .agg(*(agg_funcs[name](expr).alias(name) for name, expr in exprs.items()))
        .withColumns(
            {
                "_carried": prefix_struct,
                "_continues": F.row_number().over(group_window) > 1,
            }
        )
        .filter("_continues")
        .select(*keys, _SLICE_COLUMN, "_carried")
    )
    # Only one group can span a slice boundary, so at most one row per shuffle partition is broadcast.
    joined = lookup_join(
        sliced, F.broadcast(prefix_aggs), [*keys, _SLICE_COLUMN], nulls_match=True
    )

    preceding_rows = (
        Window.partitionBy(*keys, _SLICE_COLUMN)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_aggs = {}
    for name, expr in exprs.items():
        local = agg_funcs[name](expr).over(preceding_rows)
        prefix = F.col("_carried")[name]
        running_aggs[name] = (
            F.zeroifnull(local) + F.zeroifnull(prefix)
            if name in sums
            else F.greatest(local, prefix)
        )
    return joined.withColumns(running_aggs).drop(_SLICE_COLUMN, "_carried")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    slices: Column,
) -> DataFrame:
    """Return the last row and `run_length` of each run of consecutive equal `value_col` values."""

    def merge_runs(
        segments: DataFrame, window: WindowSpec, can_continue: Column
    ) -> DataFrame:
        continues_run = can_continue & (
            F.lead(value_col).over(window) == F.col(value_col)
        )
        run_exprs = {
            "_ends": ~continues_run.eqNullSafe(True),
            "_upto": F.sum("run_length").over(window),
        }
        run_length = F.col("_upto") - F.lag("_upto", default=0).over(window)
        return (
            segments.withColumns(run_exprs)
            .filter("_ends")
            .withColumn("run_length", run_length)
        )

    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_cols)
    unit_runs = df.withColumns({_SLICE_COLUMN: slices, "run_length": F.lit(1)})
    local_runs = merge_runs(unit_runs, slice_window, F.lit(True)).withColumns(
        _slice_boundary_flags(slice_window)
    )
    runs = merge_runs(
        _group_boundary_rows(local_runs),
        _cross_slice_window(keys, order_cols),
        F.col("_closes"),
    )
    return runs.select(*df.columns, "run_length")


def _slice_boundary_flags(slice_window: WindowSpec) -> dict[str, Column]:
    return {
        "_opens": F.lag(_SLICE_COLUMN).over(slice_window).isNull(),
        "_closes": F.lead(_SLICE_COLUMN).over(slice_window).isNull(),
    }


def _group_boundary_rows(df: DataFrame) -> DataFrame:
    """Group slice boundary rows under a null `_part`; interior rows use their slice id."""
    return df.withColumn(
        "_part", F.when(~F.col("_opens") & ~F.col("_closes"), F.col(_SLICE_COLUMN))
    )


def _cross_slice_window(keys: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_part").orderBy(*order_cols)


def _assign_balanced_slices(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range partition rows into slices of similar size, regardless of key or order value skew."""
    return df.repartitionByRange(*keys, *order_cols).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
