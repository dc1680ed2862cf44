"""Validate staged rows against table constraints.

Each table is projected into a common, narrow *digest* with one row per staged row:

* `table_name`, `stage_id`, `key` and `key_omitted` identify the row;
* `faults` lists its value-level constraint violations;
* `claims` lists its primary key and unique column values;
* `links` lists its foreign key references.

All uniqueness checks then share one aggregation and all foreign key checks share one join,
regardless of the number of tables and constraints.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.constraints.declarations import (
    ALL_RULES,
    FOREIGN_KEY,
    PRIMARY_KEY,
    UNIQUE,
    VALUE_RULES,
    Tables,
    TableSpec,
    omitted_sql,
)
from dialmart.operators.joins import lookup_join, union_all

_VIOLATIONS_TYPE = "array<struct<rule: string, column_name: string, value: string>>"
_FOREIGN_KEYS_TYPE = "array<struct<column_name: string, parent: string, value: bigint>>"


def find_violations(staged: Tables, rules: Collection[str] = ALL_RULES) -> DataFrame:
    """Return one row per staged row and violated constraint of the given types.

    The columns are table_name, rule, column_name, stage_id, row_key and value. Every row with a
    duplicate key or unique value is reported, including the first occurrence.
    """
    return violations(digest(staged, rules), rules)


def digest(staged: Tables, rules: Collection[str] = ALL_RULES) -> DataFrame:
    """Build the digest of the staged tables for the given constraint types."""
    return union_all(
        df.selectExpr(
            f"'{spec.name}' AS table_name",
            "stage_id",
            f"{spec.key} AS key",
            f"{omitted_sql(spec.key)} AS key_omitted",
            f"concat({', '.join(['array()', *_value_violation_exprs(spec, rules)])})::{_VIOLATIONS_TYPE} AS faults",
            f"array({', '.join(_unique_key_exprs(spec, rules))})::{_VIOLATIONS_TYPE} AS claims",
            f"array({', '.join(_foreign_key_exprs(spec, rules))})::{_FOREIGN_KEYS_TYPE} AS links",
        )
        for spec, df in staged.items()
    )


def as_staged(stored: Tables) -> Tables:
    """Add the two staging columns to stored tables so that the same checks apply to them."""
    staging_exprs = ("NULL::bigint AS stage_id", "array()::array<string> AS omitted")
    return {spec: df.selectExpr("*", *staging_exprs) for spec, df in stored.items()}


def violations(
    digest_df: DataFrame,
    rules: Collection[str] = ALL_RULES,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return the constraint violations in a digest.

    Uniqueness checks and foreign key lookups also include the rows of the `stored` digest.
    """
    combined_df = digest_df if stored is None else digest_df.unionByName(stored)
    violation_dfs = []
    if any(rule in rules for rule in VALUE_RULES):
        violation_dfs.append(_explode_structs(digest_df, "faults"))
    if PRIMARY_KEY in rules or UNIQUE in rules:
        violation_dfs.append(_find_key_violations(digest_df, combined_df))
    if FOREIGN_KEY in rules:
        violation_dfs.append(_find_foreign_key_violations(digest_df, combined_df))
    return union_all(
        df.select(
            "table_name",
            "rule",
            "column_name",
            "stage_id",
            F.col("key").cast("string").alias("row_key"),
            F.col("value").cast("string"),
        )
        for df in violation_dfs
    )


def find_stored_key_conflicts(digest_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return (table_name, stage_id) for each key or unique value that is already in `stored`."""
    join_keys = ["table_name", "column_name", "value"]
    stored_keys_df = _explode_structs(stored, "claims").select(join_keys)
    conflicts_df = lookup_join(
        _explode_structs(digest_df, "claims"), stored_keys_df, join_keys, "left_semi"
    )
    return conflicts_df.select("table_name", "stage_id")


def with_first_violation(
    df: DataFrame, spec: TableSpec, parents: Tables, output_col: str
) -> DataFrame:
    """Add a column with the first constraint type that each staged row violates, or null.

    The order is decimal, check, not_null, length, foreign_key. Rows are not compared with each
    other, so primary key and unique constraints are not checked.
    """
    violation_exprs = [
        F.when(F.expr(field.fault_sql(rule)), rule)
        for rule in VALUE_RULES
        for field in spec.fields_with(rule)
    ]
    parent_keys = {
        parent.name: parent_df.select(parent.key).distinct()
        for parent, parent_df in parents.items()
    }
    joined_df = df
    for field in spec.fields_with(FOREIGN_KEY):
        match_col = f"_found_{field.name}"
        lookup_df = (
            parent_keys[field.parent]
            .toDF(field.name)
            .withColumn(match_col, F.lit(True))
        )
        joined_df = lookup_join(joined_df, lookup_df, [field.name])
        violation_exprs.append(
            F.when(
                F.col(field.name).isNotNull() & F.col(match_col).isNull(), FOREIGN_KEY
            )
        )
    return joined_df.select(*df.columns, F.coalesce(*violation_exprs).alias(output_col))


def _find_key_violations(digest_df: DataFrame, combined_df: DataFrame) -> DataFrame:
    join_keys = ["table_name", "column_name", "value"]
    values_df = _explode_structs(combined_df, "claims").filter(
        F.col("value").isNotNull()
    )
    duplicates_df = values_df.groupBy(*join_keys).count().filter(F.col("count") > 1)
    is_null_key = (
        (F.col("rule") == PRIMARY_KEY) & F.isnull("key") & ~F.col("key_omitted")
    )
    candidates_df = _explode_structs(digest_df, "claims").filter(
        F.isnotnull("value") | is_null_key
    )
    return lookup_join(candidates_df, duplicates_df, join_keys).filter(
        F.isnotnull("count") | is_null_key
    )


def _find_foreign_key_violations(
    digest_df: DataFrame, combined_df: DataFrame
) -> DataFrame:
    parent_keys_df = combined_df.select(
        F.col("table_name").alias("parent"), F.col("key").alias("value")
    )
    references_df = _explode_structs(digest_df, "links").filter(
        F.col("value").isNotNull()
    )
    orphans_df = lookup_join(
        references_df, parent_keys_df.distinct(), ["parent", "value"], "left_anti"
    )
    return orphans_df.withColumn("rule", F.lit(FOREIGN_KEY))


def _explode_structs(digest_df: DataFrame, column: str) -> DataFrame:
    return digest_df.select(
        "table_name", "stage_id", "key", "key_omitted", F.inline(column)
    )


def _value_violation_exprs(spec: TableSpec, rules: Collection[str]) -> Iterator[str]:
    """Yield one SQL array per value constraint, holding the violation or empty if there is none."""
    for rule, column in spec.rules:
        if rule in rules and rule in VALUE_RULES:
            is_violated = spec.field(column).fault_sql(rule)
            yield f"if({is_violated}, array({_violation_struct(rule, column, column)}), array())"


def _unique_key_exprs(spec: TableSpec, rules: Collection[str]) -> Iterator[str]:
    if PRIMARY_KEY in rules:
        yield _violation_struct(PRIMARY_KEY, spec.key, spec.key)
    if UNIQUE in rules:
        yield from (
            _violation_struct(UNIQUE, f.name, f.stored_sql)
            for f in spec.fields_with(UNIQUE)
        )


def _foreign_key_exprs(spec: TableSpec, rules: Collection[str]) -> Iterator[str]:
    if FOREIGN_KEY in rules:
        for field in spec.fields_with(FOREIGN_KEY):
            yield f"struct('{field.name}', '{field.parent}', {field.name} AS value)"


def _violation_struct(rule: str, column: str, value_sql: str) -> str:
    return f"struct('{rule}', '{column}', string({value_sql}) AS value)"
