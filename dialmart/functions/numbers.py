"""Column functions for null integer handling, rounding, money and number formatting."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Sentinel value the warehouse uses for a missing integer.
MISSING_INTEGER = -999999

_BIGINT_LIMIT = 2.0**63
# Any decimal with up to this many significant digits round-trips through a double.
_SAFE_DIGITS = 15


def clean_integer(value: Column) -> Column:
    """Cast the value to BIGINT, replacing null with -999999."""
    return F.coalesce(value.cast("bigint"), F.lit(MISSING_INTEGER))


def register_sql_functions(spark: SparkSession, database: str | None = None) -> None:
    """Register `clean_integer` as the SQL function `clean_integ`.

    The function is created in `database` if given, and is temporary otherwise. Spark inlines SQL
    functions, so it has no overhead compared with the column expression.
    """
    target = (
        f"FUNCTION `{database}`.clean_integ"
        if database
        else "TEMPORARY FUNCTION clean_integ"
    )
    spark.sql(
        f"CREATE OR REPLACE {target}(value BIGINT) RETURNS BIGINT "
        f"RETURN coalesce(value, {MISSING_INTEGER})"
    )


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("bigint")


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, using integers to avoid precision loss."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide integers and round towards positive infinity."""
    return -floor_div(-value, divisor)


def round_to_bigint(value: Column) -> Column:
    """Round a double half away from zero, returning null if it does not fit in a BIGINT."""
    in_range = (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT)
    return F.when(in_range, F.round(value).cast("bigint"))


def decimal_text(value: Column) -> Column:
    """Format a double as its shortest round-trip decimal, with no exponent or trailing `.0`."""
    # Bind the formatted string to a lambda argument so that it is evaluated only once.
    unsigned = F.transform(
        F.array(_format_shortest_double(F.abs(value))), _expand_scientific_notation
    )[0]
    return F.concat(F.when(value < 0, "-").otherwise(""), unsigned)


def _expand_scientific_notation(printed: Column) -> Column:
    zero, point = F.lit("0"), F.lit(".")
    mantissa = F.substring_index(printed, "E", 1)
    exponent = F.when(
        printed.contains("E"), F.substring_index(printed, "E", -1).cast("int")
    )
    exponent = exponent.otherwise(0)
    leading_zeros = F.repeat(zero, -exponent)
    trailing_zeros = F.repeat(zero, exponent)
    digits = F.concat(leading_zeros, F.replace(mantissa, point), trailing_zeros)
    integer_digits = F.length(F.substring_index(mantissa, ".", 1)) + F.greatest(
        exponent, F.lit(0)
    )
    return F.regexp_replace(
        F.overlay(digits, point, integer_digits + 1, 0), r"\.?0*$", ""
    )


def _format_shortest_double(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip.

    Java before 19 formats some doubles with extra digits, e.g. 2e23 as 1.9999999999999998E23.
    """
    formatted = value.cast("string")
    shortest = F.when(
        F.length(F.substring_index(formatted, "E", 1)) <= _SAFE_DIGITS + 1, formatted
    )
    for digits in (_SAFE_DIGITS, _SAFE_DIGITS + 1, _SAFE_DIGITS + 2):
        # Java rounds its decimal string rather than the exact double, so it may wrongly round up.
        rounded = F.format_string(f"%.{digits - 1}E", value)
        extra_digits_pattern = rf"(?<=\.\d{{{digits - 1}}})\d+"
        truncated = F.regexp_replace(
            F.format_string("%.17E", value), extra_digits_pattern, ""
        )
        for candidate in (rounded, truncated):
            shortest = shortest.when(candidate.try_cast("double") == value, candidate)
    return shortest
