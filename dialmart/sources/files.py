"""Lossless readers and writers for CSV and Parquet files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILE_FORMATS = ("csv", "parquet")

# RFC 4180 with a header. An unquoted empty field is null, and `""` is an empty string.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str,
    multi_line: bool = True,
) -> DataFrame:
    """Read files with an explicit schema, failing on malformed records or mismatched columns.

    CSV files may use LF or CRLF line endings; inside quoted fields, the file's line ending is
    normalised to LF. Files with multiline fields are not splittable, so each is read by a single
    task. If there are no such fields, disable `multi_line` to read large files in parallel.
    """
    _validate_file_format(file_format)
    if file_format == "parquet":
        missing_columns = set(schema.names) - set(spark.read.parquet(path).columns)
        if missing_columns:
            raise ValueError(f"{path} lacks the columns {sorted(missing_columns)}")
        return spark.read.schema(schema).parquet(path)
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=multi_line,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        # Use a random sentinel: the default nullValue would also turn empty strings into nulls.
        nullValue=uuid.uuid4().hex,
    )


def write_files(
    df: DataFrame, path: str, file_format: str, compression: str | None = None
) -> None:
    """Write `df` to a new directory in the format `read_files` expects, optionally compressed."""
    _validate_file_format(file_format)
    if file_format == "parquet":
        df.write.parquet(path, compression=compression)
    else:
        df.write.options(**_CSV_OPTIONS).csv(
            path,
            compression=compression,
            lineSep="\n",
            timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        )


def _validate_file_format(file_format: str) -> None:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the file format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
