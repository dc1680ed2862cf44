"""Parse raw call, module and step CSV lines into typed rows, rejecting invalid ones with a reason.

Validation is stricter than Spark's CSV reader, which tolerates stray quotes and accepts many
number and date formats. A field must either contain no quotes or commas, or be fully quoted with
inner quotes doubled. Empty fields are null, and whitespace is not trimmed.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from dialmart.operators.joins import lookup_join, union_all
from dialmart.operators.ordered import with_running_aggregates
from dialmart.scratch import materialise
from dialmart.sources.schemas import (
    BIGINT,
    DELIVERED_SCHEMAS,
    DOUBLE,
    SOURCE_SCHEMAS,
    STRING,
    TIMESTAMP,
    build_schema,
)

REJECTED_LINE_SCHEMA = build_schema(
    DELIVERED_SCHEMAS["ivr_file_lines"], reason=STRING, column_name=STRING
)

# Possessive quantifiers match a line of any length in one pass, without recursion.
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_VALUE_PATTERNS = {
    BIGINT: r"-?\d+",
    DOUBLE: r"-?\d+(\.\d+)?",
    TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
}


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read raw text files, keyed by source table, into the `ivr_file_lines` schema.

    Large files are read in parallel blocks. Only the per-block line counts are sorted; line
    numbers are derived from each line's offset in its block. `line_id` is sequential across files.
    """
    lines_df = materialise(
        union_all(
            spark.read.text(path).select(
                F.lit(table).alias("source_table"),
                F.col("_metadata.file_path").alias("file_name"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("place"),
                F.col("value").alias("line_text"),
            )
            for table, path in paths.items()
        )
    )
    file_keys = ["source_table", "file_name"]
    line_count = F.col("size")
    blocks_df = lines_df.groupBy(*file_keys, "block").agg(
        F.count("*").alias("size"), F.min("place").alias("first_place")
    )
    blocks_df = with_running_aggregates(
        blocks_df, file_keys, ["block"], sums={"earlier_in_file": line_count}
    )
    blocks_df = with_running_aggregates(
        blocks_df, [], [*file_keys, "block"], sums={"earlier": line_count}
    )
    block_line_no = F.col("place") - F.col("first_place") + 1
    return lookup_join(lines_df, materialise(blocks_df), [*file_keys, "block"]).select(
        (F.col("earlier") + block_line_no).alias("line_id"),
        *file_keys,
        (F.col("earlier_in_file") + block_line_no).alias("line_no"),
        "line_text",
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header lines and validate the rest, adding `fields`, `unfit_column` and `reason`."""
    # Spark would inline a projected expression into every downstream filter, reparsing the line
    # for each check. Wrapping it in a generator (explode) prevents this.
    parsed_df = lines_df.filter(F.col("line_no") != 1).withColumn(
        "fields", F.explode(F.array(_parse_fields(F.col("line_text"))))
    )

    def dispatch_by_table(build_expr: Callable[[StructType], Column | int]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("source_table") == table, build_expr(schema))
                for table, schema in SOURCE_SCHEMAS.items()
            )
        )

    reason = (
        F.when(~F.col("source_table").isin(*SOURCE_SCHEMAS), "unknown_table")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.size("fields") != dispatch_by_table(len), "field_count")
        .when(F.get("fields", 0) == "", "missing_id")
        .when(F.col("unfit_column").isNotNull(), "bad_value")
    )
    return parsed_df.withColumn(
        "unfit_column", dispatch_by_table(_first_invalid_column)
    ).withColumn("reason", reason)


def get_accepted_rows(validated_df: DataFrame, table: str) -> DataFrame:
    """Return the valid lines of one source table as `line_id` plus the table's typed columns."""
    accepted_df = validated_df.filter(
        (F.col("source_table") == table) & F.col("reason").isNull()
    )
    return accepted_df.select(
        "line_id",
        *(
            _cast_field(F.get("fields", index), column.dataType).alias(column.name)
            for index, column in enumerate(SOURCE_SCHEMAS[table])
        ),
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, each with the first `reason` that applies.

    The reasons are unknown_table, bad_quoting, field_count, missing_id and bad_value. For
    bad_value, `column_name` is the first column whose value is invalid for its type.
    """
    return (
        validated_df.filter(F.col("reason").isNotNull())
        .withColumn(
            "column_name", F.when(F.col("reason") == "bad_value", F.col("unfit_column"))
        )
        .select(*REJECTED_LINE_SCHEMA.names)
    )


def _parse_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, unquote)
    )


def _first_invalid_column(schema: StructType) -> Column:
    checks = []
    for index, column in enumerate(schema):
        if column.dataType in _VALUE_PATTERNS:
            text = F.get("fields", index)
            matches_pattern = text.rlike(rf"\A{_VALUE_PATTERNS[column.dataType]}\z")
            is_valid = matches_pattern & _cast_field(text, column.dataType).isNotNull()
            checks.append(F.when((text != "") & ~is_valid, column.name))
    return F.coalesce(*checks)


def _cast_field(text: Column, data_type: DataType) -> Column:
    normalised = F.concat(text, F.lit("Z")) if data_type == TIMESTAMP else text
    return F.when(text != "", normalised.try_cast(data_type))
