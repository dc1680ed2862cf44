"""Table definitions and their constraints.

*Staged* rows have a `stage_id` that records arrival order, decimals as unparsed strings, and an
`omitted` array listing the columns that the source did not provide.

Constraints are written as SQL expressions, as they would be in DDL.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from dialmart.sources.schemas import BIGINT, STRING, build_schema

PRIMARY_KEY = "primary_key"
NOT_NULL = "not_null"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"
CHECK = "check"
LENGTH = "length"
DECIMAL = "decimal"

# Constraints that can be checked on a single value, in evaluation order.
VALUE_RULES = (DECIMAL, CHECK, NOT_NULL, LENGTH)
ALL_RULES = frozenset({PRIMARY_KEY, UNIQUE, FOREIGN_KEY, *VALUE_RULES})


def omitted_sql(column: str) -> str:
    """Return a SQL predicate testing whether the column was omitted rather than explicitly null."""
    return f"({column} IS NULL AND array_contains(omitted, '{column}') IS TRUE)"


def plain_number_sql(column: str) -> str:
    """Return a SQL predicate matching digits with an optional sign and fraction, after trimming."""
    return rf"(trim({column}) RLIKE r'\A[+-]?[0-9]+([.][0-9]+)?\z')"


@dataclass(frozen=True)
class Field:
    """Definition of a column other than the primary key.

    `parent` is the table that its foreign key references, `check` is a comparison such as "> 0",
    and `default` is a SQL literal.
    """

    name: str
    data_type: DataType = STRING
    max_length: int | None = None
    required: bool = False
    unique: bool = False
    parent: str | None = None
    check: str | None = None
    default: str | None = None

    @property
    def rules(self) -> list[str]:
        """The constraint types declared for this column."""
        declared = {
            NOT_NULL: self.required,
            UNIQUE: self.unique,
            FOREIGN_KEY: self.parent is not None,
            CHECK: self.check is not None,
            LENGTH: self.max_length is not None,
            DECIMAL: isinstance(self.data_type, DecimalType),
        }
        return [rule for rule, applies in declared.items() if applies]

    @property
    def stored_sql(self) -> str:
        """The SQL expression that converts a staged value to its stored form.

        Decimals are rounded half away from zero and become null if malformed or out of range.
        Strings that exceed the length limit only by trailing spaces are truncated. Omitted values
        take the default.
        """
        expr = self.name
        if DECIMAL in self.rules:
            cast_expr = f"try_cast(trim({expr}) AS {self.data_type.simpleString()})"
            expr = f"if({plain_number_sql(expr)}, {cast_expr}, NULL)"
        if LENGTH in self.rules:
            expr = (
                f"if({self.fault_sql(LENGTH)}, {expr}, left({expr}, {self.max_length}))"
            )
        if self.default is not None:
            expr = f"if({omitted_sql(self.name)}, {self.default}, {expr})"
        return expr

    def fault_sql(self, rule: str) -> str:
        """Return a SQL predicate for staged values that violate `rule`, one of `VALUE_RULES`."""
        if rule == DECIMAL:
            return f"{self.name} IS NOT NULL AND {self.stored_sql} IS NULL"
        if rule == CHECK:
            return f"NOT ({self.stored_sql} {self.check})"
        if rule == LENGTH:
            return f"length(rtrim({self.name})) > {self.max_length}"
        return f"{self.name} IS NULL"


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table with a serial primary key, `key`, followed by `fields`."""

    name: str
    key: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> StructType:
        """The schema of the stored table."""
        return build_schema(
            **{self.key: BIGINT}, **{f.name: f.data_type for f in self.fields}
        )

    @property
    def staged_schema(self) -> StructType:
        """The schema of staged rows."""
        staged_types = {
            f.name: STRING if DECIMAL in f.rules else f.data_type for f in self.fields
        }
        return build_schema(
            stage_id=BIGINT,
            **{self.key: BIGINT},
            **staged_types,
            omitted=ArrayType(STRING),
        )

    @property
    def rules(self) -> list[tuple[str, str]]:
        """All declared constraints, as (constraint type, column) pairs."""
        return [
            (PRIMARY_KEY, self.key),
            *((rule, f.name) for f in self.fields for rule in f.rules),
        ]

    def field(self, name: str) -> Field:
        """Look up a field by name."""
        return {f.name: f for f in self.fields}[name]

    def fields_with(self, rule: str) -> list[Field]:
        """Return the fields that declare the given constraint type."""
        return [field for field in self.fields if rule in field.rules]

    def with_stored_values(self, staged_df: DataFrame) -> DataFrame:
        """Convert every field to its stored form, leaving the primary key unchanged."""
        return staged_df.withColumns(
            {field.name: F.expr(field.stored_sql) for field in self.fields}
        )


# Tables that are validated or loaded together.
Tables = Mapping[TableSpec, DataFrame]
