"""Column profiles and export delays for the delivered source tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialmart.calls.records import deduplicate_calls
from dialmart.functions.conditions import all_not_null
from dialmart.functions.dates import HOUR, micros
from dialmart.functions.numbers import floor_div
from dialmart.operators.joins import lookup_join, union_all
from dialmart.sources.datasets import CallTables


def compute_export_delays(tables: CallTables) -> DataFrame:
    """Return each table's row counts and cumulative share by hours from call end to export."""
    exports = union_all(
        df.select(F.lit(name).alias("table_name"), "ivr_id", "exported_at")
        for name, df in tables.by_name().items()
    )
    end_dates = deduplicate_calls(
        tables.calls.filter(all_not_null("end_date")), "end_date"
    )
    delay = floor_div(
        F.unix_micros("exported_at") - F.unix_micros("end_date"), micros(HOUR)
    )
    histogram = (
        lookup_join(
            exports.groupBy(*exports.columns).count(), end_dates, ["ivr_id"], "inner"
        )
        .groupBy("table_name", F.greatest(delay, F.lit(0)).alias("delay_hours"))
        .agg(F.sum("count").alias("row_count"))
    )
    # Window partitions stay small: one row per hour of delay.
    window = Window.partitionBy("table_name")
    share = F.sum("row_count").over(window.orderBy("delay_hours")) / F.sum(
        "row_count"
    ).over(window)
    return histogram.withColumn("cumulative_share", share)


def profile_columns(tables: CallTables) -> DataFrame:
    """Return the data type and exact row, null and distinct counts per table and column."""
    return union_all(
        _profile_columns_of_type(
            name,
            dtype,
            df.select(*(column for column, col_type in df.dtypes if col_type == dtype)),
        )
        for name, df in tables.by_name().items()
        for dtype in dict.fromkeys(dtype for _, dtype in df.dtypes)
    )


def _profile_columns_of_type(table: str, dtype: str, df: DataFrame) -> DataFrame:
    """Profile same-typed columns as (position, value) pairs, avoiding a full-width row per cell."""
    cells = df.select(F.posexplode(F.array(*df.columns)).alias("position", "value"))
    position = F.col("position")
    value = F.col("value")

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    profiles = (
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            count_where(position == index).alias("row_count"),
            count_where((position == index) & value.isNull()).alias("null_count"),
            F.count_if((position == index) & value.isNotNull()).alias("distinct_count"),
        )
        for index, name in enumerate(df.columns)
    )
    value_counts = cells.groupBy("position", "value").count()
    return value_counts.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )
