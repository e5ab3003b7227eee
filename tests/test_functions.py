import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from skyledger.functions import clock, months
from skyledger.functions.logic import integer_divide
from skyledger.functions.text import count_words, json_string, statement_shape
from tests.odd_tables import ANCHOR_TIMESTAMPS
from tests.support import create_df, collect_rows

TIMESTAMPS = [
    anchor + timedelta(microseconds=offset)
    for anchor in ANCHOR_TIMESTAMPS
    for offset in (-1, 0, 900_000)
]


def evaluate(spark, expression, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(expression(col("value"))))]


@pytest.mark.parametrize(
    "expression, expected",
    [
        (clock.utc_text, lambda ts: f"{ts:%Y-%m-%d %H:%M:%S}"),
        (
            clock.iso_text,
            lambda ts: f"{ts:%Y-%m-%dT%H:%M:%S.%f}".rstrip("0").rstrip(".") + "+00:00",
        ),
        (clock.month_key, lambda ts: f"{ts:%Y_%m}"),
        (clock.night, lambda ts: (ts - timedelta(hours=12)).date()),
        (
            lambda ts: clock.floor_to(ts, clock.HOUR),
            lambda ts: ts.replace(minute=0, second=0, microsecond=0),
        ),
        (lambda ts: clock.parse_iso(clock.iso_text(ts)), lambda ts: ts),
    ],
)
def test_timestamp_functions_use_utc_regardless_of_session_time_zone(
    spark, expression, expected
):
    assert evaluate(spark, expression, [*TIMESTAMPS, None], "timestamp") == [
        *map(expected, TIMESTAMPS),
        None,
    ]


def test_parse_iso_accepts_only_complete_valid_timestamps(spark):
    invalid = [
        "2024-11-31T00:00:00Z",
        "2024-11-18T24:00:00Z",
        "2024-11-18T00:00:00",
        "2024-11-18 00:00:00Z",
        "2024",
        "",
    ]
    parsed = evaluate(spark, clock.parse_iso, ["2024-11-30T23:00:00.5-03:00", *invalid])
    assert parsed == [datetime(2024, 12, 1, 2, 0, 0, 500_000), *[None] * len(invalid)]


def test_month_arithmetic_crosses_year_boundaries():
    assert [
        months.add_months("2025_01", offset) for offset in (-13, -2, 0, 11, 12)
    ] == [
        "2023_12",
        "2024_11",
        "2025_01",
        "2025_12",
        "2026_01",
    ]
    assert (
        months.month_of("2024-11-30T23:00:00-03:00")
        == months.month_of(date(2024, 12, 31))
        == "2024_12"
    )
    with pytest.raises(ValueError):
        months.first_day("2024_13")


def test_json_string_uses_shortest_lowercase_escapes(spark):
    texts = [
        "",
        "plain",
        "[a]",
        "é😀/\x7f ",
        "\\u001F",
        "\\\x1f",
        '"]',
        "".join(map(chr, range(40))),
    ]
    assert evaluate(spark, json_string, [*texts, None]) == [
        *(json.dumps(t, ensure_ascii=False) for t in texts),
        None,
    ]


def test_count_words_matches_whole_words_with_ascii_only_case_folding(spark):
    texts = ["LOOP_loop,Lost", "looping 2loop", "éloopé", "loſt", ""]
    assert evaluate(spark, lambda text: count_words(text, ["loop", "lost"]), texts) == [
        3,
        0,
        1,
        0,
        0,
    ]


def test_statement_shape_normalizes_case_whitespace_and_digits(spark):
    assert evaluate(spark, statement_shape, ["\n SELECT  É\tFROM t10 LIMIT 2.5 "]) == [
        "select É from t? limit ?.?"
    ]


def test_integer_divide_is_exact_beyond_double_precision(spark):
    quotients = evaluate(
        spark,
        lambda divisor: integer_divide(lit(2**62 + 1), divisor),
        [1, -3, 0],
        "bigint",
    )
    assert quotients == [2**62 + 1, -((2**62 + 1) // 3), None]
