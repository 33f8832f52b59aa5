"""Tests for column expressions. The malformed fields and CSV lines are synthetic."""

import csv
import hashlib
import random
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farehouse.functions import casts, cells, clock, csv_lines, keys
from farehouse.schemas import TRIP_SCHEMA
from farehouse.sources.tables import create_small_df
from tests.support import at, trip


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression for each given value of column ``x``."""

    def apply(expression, values, data_type="string"):
        column = F.expr(expression) if isinstance(expression, str) else expression
        df = create_small_df(spark, [(value,) for value in values], {"x": data_type})
        return [row[0] for row in df.select(column).collect()]

    return apply


@pytest.fixture
def assert_maps(evaluate):
    def check(expression, cases, data_type="string"):
        assert dict(zip(cases, evaluate(expression, cases, data_type))) == cases

    return check


def test_missing_tokens_require_exact_match(assert_maps):
    unchanged = {text: text for text in ["Y", "No", "n", "N ", "null", "NaN"]}
    assert_maps(
        cells.parse_string_sql("x"), dict.fromkeys(cells.MISSING_TOKENS) | unchanged
    )


def test_missing_tokens_are_configurable(assert_maps):
    assert_maps(
        cells.parse_string_sql("x", ["it's", "\\N"]),
        {"it's": None, "\\N": None, "N": "N"},
    )
    assert_maps(cells.parse_string_sql("x", []), {"": ""})


def test_parse_double_accepts_only_finite_decimal_strings(assert_maps):
    valid = {
        ".50": 0.5,
        "7.": 7.0,
        " 7.5e0 ": 7.5,
        "+3": 3.0,
        "-2E-1": -0.2,
        "1e300": 1e300,
    }
    invalid = [
        "1d",
        "2f",
        "NaN",
        "Infinity",
        "1e999",
        "12,50",
        "0x1p3",
        ".",
        "",
        "1\n",
        "\t1",
        "٣",
    ]
    assert_maps(
        cells.parse_double_sql("x"),
        valid | dict.fromkeys([*invalid, "9" * 50_000 + "x", None]),
    )


def test_parse_timestamp_requires_valid_value_and_exact_format(assert_maps):
    valid = {text: at(text) for text in ["2020-02-29 23:59:59", "2020-03-08 02:30:00"]}
    invalid = [
        "2020-02-30 10:15:00",
        "2020-01-01 24:00:00",
        "2020-01-01 10:15:60",
        "0000-01-01 00:00:00",
        "2020-01-01",
        "2020-1-01 10:15:00",
        "2020-01-01T10:15:00",
        "2020-01-01 10:15:00.5",
        " 2020-01-01 10:15:00",
    ]
    assert_maps(cells.parse_timestamp_sql("x"), valid | dict.fromkeys(invalid))


def test_parse_floored_number_returns_null_for_invalid_input(assert_maps):
    cases = {"7.0": 7, "-1.5": -2, "B01": None, "1e30": None, None: None}
    assert_maps(cells.parse_floored_number("x"), cases)


def test_base_numbers_are_normalised(assert_maps):
    cases = {" b001 ": "B001", "B": None, "BB1": None, "É1": None, "B1\n": None}
    assert_maps(cells.parse_base_number("x"), cases)


def test_floor_to_int_rounds_down_and_maps_null_to_zero(assert_maps):
    cases = {
        "1.0": 1,
        "2.7": 2,
        "-1.5": -2,
        "\t3 ": 3,
        "2.99999999999999999": 2,
        None: 0,
    }
    assert_maps(casts.floor_to_int_sql("x"), cases)
    assert_maps(
        casts.floor_to_int_sql("x", from_text=False),
        {1.5: 1, -0.5: -1, None: 0},
        "double",
    )


def test_amounts_round_half_up(evaluate):
    amounts = [0.1 + 0.2, 1.0000005, -1.0000005, float("nan"), None]
    expected = [Decimal("0.3"), Decimal("1.000001"), Decimal("-1.000001"), None, None]
    assert evaluate(casts.decimal_amount_sql("x"), amounts, "double") == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_amounts_match_spark_cast_and_cents_use_fast_path(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cents_sql = "(id - 25000) / 100"
    other_amounts_sql = "(rand(1) - 0.5) * pow(10, id % 18 - 6), (xxhash64(id) % 2e15) / 1e6, id / 2e6, -0e0"
    amounts_df = spark.range(50_000).selectExpr(
        f"posexplode(array({cents_sql}, {other_amounts_sql})) AS (kind, x)"
    )
    differs_from_cast = (
        f"NOT {casts.decimal_amount_sql('x')} <=> CAST(x AS {casts.AMOUNT_TYPE})"
    )
    uses_slow_path = f"kind = 0 AND NOT ({casts.fits_decimal_sql('x')})"
    assert amounts_df.filter(f"{differs_from_cast} OR {uses_slow_path}").isEmpty()


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("expression", "value", "kind"),
    [
        (casts.floor_to_int_sql("x"), "B00001", "string"),
        (casts.floor_to_int_sql("x"), "1d", "string"),
        (casts.floor_to_int_sql("x"), "3000000000", "string"),
        (casts.floor_to_int_sql("x", from_text=False), 3e9, "double"),
        (casts.decimal_amount_sql("x"), 1e12, "double"),
        (casts.decimal_amount_sql("x"), float("inf"), "double"),
    ],
)
def test_strict_casts_raise_on_malformed_or_out_of_range_values(
    configure, evaluate, ansi, expression, value, kind
):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException):
        evaluate(expression, [value], kind)


def test_payment_labels(assert_maps):
    cases = {1: "Credit card", 6: "Voided trip", 0: "Empty", 7: "Empty", None: "Empty"}
    assert_maps(casts.payment_label_sql("x"), cases, "int")


def test_format_number_omits_exponent_and_trailing_zeros(assert_maps):
    cases = {
        10.0: "10",
        0.0: "0",
        1e7: "10000000",
        0.0001: "0.0001",
        -2.5: "-2.5",
        None: None,
    }
    edge_cases = {-4e-7: "0", 5e-7: "0.000001", 1e40: "1" + "0" * 40}
    assert_maps(keys.format_number_sql("x"), cases | edge_cases, "double")


def collect_hashes(spark, expression, *trips):
    df = create_small_df(
        spark,
        [[record.get(name) for name in TRIP_SCHEMA] for record in trips],
        TRIP_SCHEMA,
    )
    return [row[0] for row in df.selectExpr(expression).collect()]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_fingerprint_concatenates_key_columns_without_separator(spark):
    trips = [
        trip(),
        trip(tip_amount=5.0),
        trip(pickup_location_id="45", dropoff_location_id="6"),
    ]
    expected = md5("12020-01-05 08:00:002020-01-05 08:10:00456102")
    assert collect_hashes(spark, keys.fingerprint_sql(), *trips, {}) == [
        expected
    ] * 3 + [md5("")]


def test_trip_id_hashes_vendor_as_string(spark):
    fractional_trip = trip("2020-01-01 00:10:00.50", vendorid="1.0")
    trips = [trip("2020-01-01 00:10:00"), fractional_trip, trip(None)]
    assert collect_hashes(spark, keys.trip_id_sql(), *trips) == [
        "fda3cd5f1d331c443e6a44f9656a2382",
        md5("1.0-2020-01-01 00:10:00.5"),
        md5(f"1-{keys.NULL_KEY_PLACEHOLDER}"),
    ]


def test_timestamp_ntz_helpers_ignore_daylight_saving(assert_maps):
    dst_gap_time = at("2020-03-08 02:30:00")
    micros_since_1am = clock.micros_between("TIMESTAMP_NTZ '2020-03-08 01:00:00'", "x")
    assert_maps(
        clock.month_start("x"),
        {dst_gap_time: at("2020-03-01"), None: None},
        "timestamp_ntz",
    )
    assert_maps(
        micros_since_1am,
        {at("2020-03-08 04:00:00"): 3 * clock.MICROS_PER_HOUR},
        "timestamp_ntz",
    )
    assert_maps(
        clock.from_micros("x"),
        {1_583_634_600 * clock.MICROS_PER_SECOND: dst_gap_time},
        "bigint",
    )


def test_time_buckets_have_equal_width_before_epoch(assert_maps):
    assert_maps(
        clock.time_bucket("x", 10),
        {-11: -2, -10: -1, -1: -1, 0: 0, 9: 0, 10: 1},
        "bigint",
    )


def test_split_csv_line_matches_csv_module(evaluate):
    rng = random.Random(1)
    fields = [
        "a",
        "",
        " é ",
        '"a,b"',
        '""',
        '"say ""hi"""',
        '5" disc',
        "back\\slash",
        '""""',
    ]
    lines = [",".join(rng.choices(fields, k=rng.randint(2, 6))) for _ in range(300)]
    lines += ['a,"open, end', '"closed"tail,b', 'a,"' + 'x"",' * 20_000 + '"']
    assert evaluate(csv_lines.split_csv_line("x"), lines) == [
        next(csv.reader([x])) for x in lines
    ]


def test_detects_unclosed_quotes(assert_maps):
    closed = ["a,b", '"a,b",c', '"""",""', ""]
    unclosed = ['"a,b', 'a,"b""', '5" disc', 'a",b,"c']
    cases = dict.fromkeys(closed, False) | dict.fromkeys(unclosed, True)
    assert_maps(csv_lines.has_unclosed_quote("x"), cases)
