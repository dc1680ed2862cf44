"""Edge case tests for column expressions."""

import random
import struct
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dialmart.constraints.declarations import Field
from dialmart.functions import dates, numbers, text
from tests.support import at, collect_rows


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return [result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))]


def make_storage_cast(**field_options):
    return lambda _: F.expr(Field("value", **field_options).stored_sql)


def assert_maps(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


def test_decimal_text_is_shortest_round_trip_representation(spark):
    rng = random.Random(1)
    values = [round(rng.uniform(1e6, 2e9), rng.randrange(7)) for _ in range(2000)]
    values += [
        0.0,
        42.0,
        1e7,
        1e-7,
        -1.5e-5,
        0.1 + 0.2,
        2e23,
        2.82879384806159e17,
        2.0**-44,
        1e300,
    ]
    values += [7.450669710842259e18]
    expected = [format(Decimal(repr(value)).normalize(), "f") for value in values]
    assert evaluate(spark, numbers.decimal_text, values) == expected


def test_large_ids_have_no_extra_significant_digits(spark):
    rng = random.Random(3)
    values = [10 ** rng.uniform(17, 19) for _ in range(5000)]
    digit_counts = [
        len(text.rstrip("0")) for text in evaluate(spark, numbers.decimal_text, values)
    ]
    assert digit_counts == [
        len(Decimal(repr(value)).as_tuple().digits) for value in values
    ]


def test_decimal_text_round_trips_random_doubles(spark):
    values = struct.unpack("2000d", random.Random(2).randbytes(16000))
    values = [value for value in values if value == value]
    formatted_values = evaluate(spark, numbers.decimal_text, values)
    assert [float(formatted) for formatted in formatted_values] == values
    assert not any("E" in formatted for formatted in formatted_values)


def test_rounds_half_away_from_zero_without_overflow(spark):
    cases = {2.5: 3, -2.5: -3, 0.49999999999999994: 0, -(2.0**63): -(2**63)}
    unrepresentable = dict.fromkeys([2.0**63, float("inf"), float("nan"), None])
    assert_maps(spark, numbers.round_to_bigint, cases | unrepresentable)


def test_decimals_are_rounded_exactly_and_parsed_strictly(spark):
    cases = {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        " +0012.3 ": Decimal("12.30"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "99999999.994": Decimal("99999999.99"),
    }
    invalid_cases = dict.fromkeys(
        ["99999999.995", "9" * 60, "1e3", "5.", ".5", "5\n", "", None]
    )
    assert_maps(
        spark, make_storage_cast(data_type=DecimalType(10, 2)), cases | invalid_cases
    )


def test_clean_integ_is_callable_from_sql(spark, warehouse):
    numbers.register_sql_functions(spark)
    numbers.register_sql_functions(spark, warehouse.database)
    persistent_fn = f"{warehouse.database}.clean_integ"
    row = spark.sql(
        f"SELECT clean_integ(NULL), clean_integ(0), {persistent_fn}({persistent_fn}(NULL))"
    ).first()
    assert tuple(row) == (-999999, 0, -999999)


def test_date_keys_use_utc_including_before_epoch(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    cases = {
        at(): 20240304,
        at(microseconds=-1): 20240303,
        before_epoch: 19691231,
        None: None,
    }
    assert_maps(spark, dates.date_id, cases)


def test_day_shift_is_24_hours_across_dst_transition(spark):
    assert_maps(
        spark, lambda ts: dates.shift_time(ts, dates.DAY), {at(days=6): at(days=7)}
    )


def test_truncates_only_excess_trailing_spaces(spark):
    cases = {
        "ab   ": "ab ",
        "😀😀😀 ": "😀😀😀",
        "abcd ": "abcd ",
        "abc\t": "abc\t",
        "a": "a",
    }
    assert_maps(spark, make_storage_cast(max_length=3), cases)


def test_looks_missing_ignores_only_spaces_and_ascii_case(spark):
    cases = {
        " unknown ": True,
        "": True,
        "UN\N{KELVIN SIGN}NOWN": False,
        "UNKNOWN\n": False,
    }
    assert_maps(spark, text.looks_missing, cases)
