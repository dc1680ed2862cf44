"""Star schema for reporting tools: a fact table with one row per call, and four dimensions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.calls.records import deduplicate_calls, routing_group
from dialmart.functions.conditions import all_of
from dialmart.functions.dates import day_id, utc_date
from dialmart.functions.numbers import MISSING_INTEGER
from dialmart.operators.joins import lookup_join, union_all
from dialmart.operators.ordered import with_running_aggregates
from dialmart.session import run_concurrently
from dialmart.sources.warehouse import Table, Warehouse

FACT_TABLE = "fact_call"
# Each dimension is stored as `dim_<name>` with the surrogate key `<name>_key`.
DIMENSIONS = {
    "caller": ("phone_number",),
    "service": ("vdn_label",),
    "profile": ("customer_segment", "ivr_language"),
}
_DATE_COLUMNS = ("start_date", "end_date")
_MEASURES = ("ivr_result", "total_duration")


class DanglingKeyError(RuntimeError):
    """A foreign key in the fact table does not match exactly one dimension row."""


def build_star_schema(warehouse: Warehouse, calls: DataFrame) -> Table:
    """Overwrite the dimensions and facts, validate foreign keys, and return the fact table."""

    def write_table(name: str, df: DataFrame) -> Table:
        table = warehouse.table(name, df.schema)
        table.overwrite(df)
        return table

    def write_dimension(name: str) -> None:
        members = assign_surrogate_keys(calls, DIMENSIONS[name], f"{name}_key")
        write_table(
            f"dim_{name}",
            members.select("*", routing_group()) if name == "service" else members,
        )

    write_tasks = [partial(write_dimension, name) for name in DIMENSIONS]
    run_concurrently(
        warehouse.spark,
        [*write_tasks, partial(write_table, "dim_date", _build_date_dimension(calls))],
    )

    date_keys = {f"{name}_id": day_id(name) for name in _DATE_COLUMNS}
    natural_keys = (column for columns in DIMENSIONS.values() for column in columns)
    facts = deduplicate_calls(
        calls.withColumns(date_keys), *date_keys, *natural_keys, *_MEASURES
    )
    for name, columns in DIMENSIONS.items():
        facts = lookup_join(
            facts, warehouse.read(f"dim_{name}"), columns, nulls_match=True
        )
    surrogate_keys = (f"{name}_key" for name in DIMENSIONS)
    table = write_table(
        FACT_TABLE, facts.select("ivr_id", *date_keys, *surrogate_keys, *_MEASURES)
    )
    validate_foreign_keys(warehouse)
    return table


def assign_surrogate_keys(
    calls: DataFrame, columns: Sequence[str], key_column: str
) -> DataFrame:
    """Number the distinct values of `columns` from 1, ordered by first export time, then value.

    Later exports only append keys, so keys are stable across rebuilds. The all-null member gets
    -999999.
    """
    members = calls.groupBy(*columns).agg(
        F.min("exported_at").alias("first_exported_at")
    )
    all_null = all_of(map(F.isnull, columns))
    running_sums = {"earlier": (~all_null).cast("int")}
    ranked = with_running_aggregates(
        members, [], ["first_exported_at", *columns], sums=running_sums
    )
    surrogate_key = F.when(all_null, MISSING_INTEGER).otherwise(F.col("earlier") + 1)
    return ranked.select(surrogate_key.alias(key_column), *members.columns)


def validate_foreign_keys(warehouse: Warehouse) -> None:
    """Raise `DanglingKeyError` unless every foreign key matches exactly one dimension row."""
    foreign_keys = {f"{name}_id": ("dim_date", "date_id") for name in _DATE_COLUMNS}
    foreign_keys |= {
        f"{name}_key": (f"dim_{name}", f"{name}_key") for name in DIMENSIONS
    }
    fact_keys = (
        F.struct(F.lit(dimension).alias("dimension"), F.col(column).alias("key"))
        for column, (dimension, _) in foreign_keys.items()
    )
    dim_keys = (
        warehouse.read(table).selectExpr(
            f"'{table}' AS dimension", f"{key} AS key", "1 AS row"
        )
        for table, key in set(foreign_keys.values())
    )
    keys = union_all(
        [warehouse.read(FACT_TABLE).select(F.inline(F.array(*fact_keys))), *dim_keys]
    )
    violations = (
        keys.groupBy("dimension", "key")
        .agg(F.count("row").alias("rows"))
        .filter("rows != 1")
    )
    if violation := violations.first():
        raise DanglingKeyError(
            f"{violation.dimension} has {violation.rows} rows with key {violation.key}"
        )


def _build_date_dimension(calls: DataFrame) -> DataFrame:
    timestamps = calls.select(F.explode(F.array(*_DATE_COLUMNS)).alias("at"))
    dates = timestamps.select(
        day_id("at").alias("date_id"), utc_date("at").alias("date")
    ).distinct()
    date_parts = {
        "year": F.year,
        "quarter": F.quarter,
        "month": F.month,
        "iso_week": F.weekofyear,
    }
    dim_date = dates.withColumns(
        {name: extract("date") for name, extract in date_parts.items()}
    )
    return dim_date.withColumn("iso_weekday", F.weekday("date") + 1)
