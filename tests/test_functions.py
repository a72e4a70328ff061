"""Edge-case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from silverpay.functions.dates import (
    month_start,
    seconds_between,
    seconds_of_day,
    week_start_sunday,
)
from silverpay.functions.literals import literal_dataframe, timestamp_ntz_literal
from silverpay.functions.money import round_to_cents, total
from silverpay.functions.text import (
    content_hash,
    fingerprint,
    fold_case,
    has_text,
    to_hex,
)


def evaluate(spark, dtype, values, column):
    df = literal_dataframe(spark, {"text": "string"}, [(value,) for value in values])
    typed_df = df.selectExpr(f"CAST(text AS {dtype}) AS x")
    return [result for (result,) in typed_df.select(column).collect()]


def test_round_to_cents_rounds_half_away_from_zero(spark):
    actual = evaluate(
        spark, "decimal(19,4)", ["0.005", "-0.005", "2.6749", None], round_to_cents("x")
    )
    assert actual == [Decimal("0.01"), Decimal("-0.01"), Decimal("2.67"), None]


def test_round_to_cents_does_not_overflow_on_max_source_amount(spark):
    assert evaluate(
        spark, "decimal(19,4)", ["9" * 15 + ".9999"], round_to_cents("x")
    ) == [10**15]


def test_total_is_zero_when_no_rows_match(spark):
    assert evaluate(spark, "decimal(18,2)", [None, "4"], total("x", "x > 5")) == [0]


def test_seconds_of_day_rounds_to_nearest_second_and_wraps_at_midnight(spark):
    times = ["02:30:00.499999", "02:30:00.5", "23:59:59.997"]
    timestamps = [f"2024-03-10 {time}" for time in times]
    assert evaluate(spark, "timestamp_ntz", timestamps, seconds_of_day("x")) == [
        9000,
        9001,
        0,
    ]


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    elapsed_seconds = seconds_between("TIMESTAMP_NTZ '2024-03-10 01:00:00.5'", "x")
    assert evaluate(
        spark, "timestamp_ntz", ["2024-03-10 04:00:00"], elapsed_seconds
    ) == [3 * 3600 - 1]
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    assert evaluate(spark, "int", ["1"], timestamp_ntz_literal(dst_gap_ts)) == [
        dst_gap_ts
    ]


def test_truncates_to_month_start_and_sunday_week_start(spark):
    assert evaluate(
        spark, "timestamp_ntz", ["2024-02-29 23:59:59.997"], month_start("x")
    ) == [date(2024, 2, 1)]
    days = ["2024-03-03", "2024-03-09"]
    assert (
        evaluate(spark, "date", days, week_start_sunday("x")) == [date(2024, 3, 3)] * 2
    )


def test_has_text_treats_only_null_empty_and_spaces_as_blank(spark):
    texts = [None, "", "   ", "\t", "\n", "\u00a0", " x"]
    assert evaluate(spark, "string", texts, has_text("x")) == [False] * 3 + [True] * 4


def test_fold_case_preserves_non_ascii_characters(spark):
    assert evaluate(spark, "string", ["ÉtAGE İ"], fold_case("x")) == ["Étage İ"]


def test_content_hash_supports_utf8_and_utf16(spark):
    hashes = F.array(to_hex(content_hash("x")), to_hex(content_hash("x", "UTF-16LE")))
    assert evaluate(spark, "string", ["abc"], hashes) == [
        [
            "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad",
            "13e228567e8249fce53337f25d7970de3bd68ab2653424c7b8f9fd05e33caedf",
        ]
    ]


def test_fingerprint_distinguishes_column_positions_and_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = literal_dataframe(spark, {"x": "string", "y": "string"}, pairs)
    assert df.select(fingerprint(["x", "y"])).distinct().count() == len(pairs)
