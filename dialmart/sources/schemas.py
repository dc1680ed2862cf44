"""Schemas of the IVR tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Inline a few rows in the query plan via Arrow. Passing a list would start Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


CALL_SCHEMA = build_schema(
    ivr_id=DOUBLE,
    phone_number=STRING,
    ivr_result=STRING,
    vdn_label=STRING,
    start_date=TIMESTAMP,
    end_date=TIMESTAMP,
    total_duration=DOUBLE,
    customer_segment=STRING,
    ivr_language=STRING,
    steps_module=BIGINT,
    module_aggregation=STRING,
)

# The misspelling `module_sequece` comes from the source platform.
MODULE_SCHEMA = build_schema(
    ivr_id=DOUBLE,
    module_sequece=BIGINT,
    module_name=STRING,
    module_duration=BIGINT,
    module_result=STRING,
)

STEP_SCHEMA = build_schema(
    ivr_id=DOUBLE,
    module_sequece=BIGINT,
    step_sequence=BIGINT,
    step_name=STRING,
    step_result=STRING,
    step_description_error=STRING,
    document_type=STRING,
    document_identification=STRING,
    customer_phone=STRING,
    billing_account_id=STRING,
)

CALL_KEY = ("ivr_id",)
MODULE_KEY = (*CALL_KEY, "module_sequece")
STEP_KEY = (*MODULE_KEY, "step_sequence")

# The three source tables and their natural keys. Key uniqueness is expected but not guaranteed.
SOURCE_SCHEMAS = {
    "ivr_calls": CALL_SCHEMA,
    "ivr_modules": MODULE_SCHEMA,
    "ivr_steps": STEP_SCHEMA,
}
SOURCE_KEYS = {"ivr_calls": CALL_KEY, "ivr_modules": MODULE_KEY, "ivr_steps": STEP_KEY}

# Schemas as delivered by the platform, which adds an export timestamp to each source row.
DELIVERED_SCHEMAS = {
    **{
        name: build_schema(schema, exported_at=TIMESTAMP)
        for name, schema in SOURCE_SCHEMAS.items()
    },
    "ivr_call_fixes": build_schema(
        build_schema(fix_id=BIGINT, fixed_at=TIMESTAMP, is_deletion=BOOLEAN),
        CALL_SCHEMA,
    ),
    "ivr_file_lines": build_schema(
        line_id=BIGINT,
        source_table=STRING,
        file_name=STRING,
        line_no=BIGINT,
        line_text=STRING,
    ),
}

DETAIL_SCHEMA = build_schema(
    calls_ivr_id=DOUBLE,
    calls_phone_number=STRING,
    calls_ivr_result=STRING,
    calls_vdn_label=STRING,
    calls_start_date=TIMESTAMP,
    calls_start_date_id=BIGINT,
    calls_end_date=TIMESTAMP,
    calls_end_date_id=BIGINT,
    calls_total_duration=DOUBLE,
    calls_customer_segment=STRING,
    calls_ivr_language=STRING,
    calls_steps_module=BIGINT,
    calls_module_aggregation=STRING,
    module_sequece=BIGINT,
    module_name=STRING,
    module_duration=BIGINT,
    module_result=STRING,
    step_sequence=BIGINT,
    step_name=STRING,
    step_result=STRING,
    step_description_error=STRING,
    document_type=STRING,
    document_identification=STRING,
    customer_phone=STRING,
    billing_account_id=STRING,
)

SUMMARY_SCHEMA = build_schema(
    ivr_id=STRING,
    phone_number=STRING,
    ivr_result=STRING,
    vdn_aggregation=STRING,
    start_date=TIMESTAMP,
    end_date=TIMESTAMP,
    total_duration=BIGINT,
    customer_segment=STRING,
    ivr_language=STRING,
    steps_module=BIGINT,
    module_aggregation=STRING,
    document_type=STRING,
    document_identification=STRING,
    customer_phone=STRING,
    billing_account_id=STRING,
    masiva_lg=BIGINT,
    info_by_phone_lg=BIGINT,
    info_by_dni_lg=BIGINT,
    repeated_phone_24H=BIGINT,
    cause_recall_phone_24H=BIGINT,
)
