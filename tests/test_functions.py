from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, parse_json, variant_get
from pyspark.sql.types import DecimalType

from oddsmill import schemas
from oddsmill.functions import ids, metrics, times, values
from tests.helpers import create_df

MISSING = None
TOTALS = st.decimals(-(10**9), 10**9, places=4)

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def convert(spark, function, texts) -> list:
    """Parse each JSON string as a variant, apply `function`, and collect results in input order."""
    df = create_df(
        spark, "n int, text string", [{"n": n, "text": t} for n, t in enumerate(texts)]
    )
    return [
        row[0] for row in df.orderBy("n").select(function(parse_json("text"))).collect()
    ]


def assert_converts(spark, function, cases: dict) -> None:
    assert dict(zip(cases, convert(spark, function, cases))) == cases


def test_truthiness(spark):
    falsy = [MISSING, "null", "false", "0", "0.00", "-0.0", "0e5", '""', "[]", "{}"]
    truthy = ["true", "0.1", '"0"', '" "', '"null"', "[0]", '{"a":null}']
    cases = dict.fromkeys(falsy, False) | dict.fromkeys(truthy, True)
    assert_converts(spark, values.is_truthy, cases)


def test_detects_missing_values_and_empty_strings(spark):
    missing_or_empty = [MISSING, '""', '["a", ""]', '[null, ""]']
    present = [
        "null",
        '" "',
        "0",
        "false",
        "[]",
        "[null]",
        '[[""]]',
        '{"a": ""}',
        '"[\\"\\"]"',
    ]
    cases = dict.fromkeys(missing_or_empty, True) | dict.fromkeys(present, False)
    assert_converts(spark, values.is_lacking, cases)


def test_default_applies_only_to_missing_keys(spark):
    cases = {MISSING: "", "null": None, '" a "': " a ", "[1, true]": "[1,true]"}
    assert_converts(spark, values.default_if_missing, cases)


def test_string_containing_json_is_not_parsed(spark):
    cases = {"[]": None, '["Y"]': '["Y"]', '"[\\"Y\\"]"': '"[\\"Y\\"]"'}
    assert_converts(spark, values.json_or_null, cases)


def test_first_truthy_returns_fallback_even_if_falsy(spark):
    cases = {
        '["", "x"]': "x",
        '[null, ""]': "",
        '[""]': None,
        "[0, 0]": "0",
        '["a", "b"]': "a",
    }

    def get_first_truthy(pair):
        return values.first_truthy(
            *(variant_get(pair, f"$[{n}]", "variant") for n in (0, 1))
        )

    assert_converts(spark, get_first_truthy, cases)


def test_coerce_numeric_rounds_half_up_and_nulls_invalid_or_out_of_range_values(spark):
    invalid = ['"abc"', '""', '"NaN"', '"1d"', '"1,5"', "true", "[1]"]
    invalid += ['"1e-999999999"', "1e19", "1e400"]
    cases = {
        "1.005": Decimal("1.01"),
        '"-1.005"': Decimal("-1.01"),
        "1.5e3": Decimal(1500),
    }
    cases |= {"999999999999999999.994": Decimal("999999999999999999.99")}
    cases |= dict.fromkeys([*invalid, "999999999999999999.995"])
    assert_converts(
        spark, lambda v: values.coerce_numeric(v, DecimalType(20, 2)), cases
    )

    cases = {
        "2.5": 3,
        "-7.5": -8,
        '"3"': 3,
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
    }
    assert_converts(spark, lambda v: values.coerce_numeric(v, schemas.INT), cases)


@few_examples
@given(st.lists(st.decimals(-(10**15), 10**15, places=7), min_size=50), st.booleans())
def test_coerce_numeric_matches_python_decimal_rounding(spark, numbers, quoted):
    texts = [f'"{number:f}"' if quoted else f"{number:f}" for number in numbers]
    rounded = convert(
        spark, lambda v: values.coerce_numeric(v, DecimalType(20, 4)), texts
    )
    assert rounded == [
        number.quantize(Decimal("0.0001"), ROUND_HALF_UP) for number in numbers
    ]


def test_normalize_timestamp(spark):
    cases = {
        '"2024-01-02T03:04:05.1Z"': datetime(2024, 1, 2, 3, 4, 5, 100_000),
        '"2024-1-2t3:4:5z"': datetime(2024, 1, 2, 3, 4, 5),
        '"2024-1-2T3:4:5Z"': datetime(2024, 1, 2, 3, 4, 5),
        '"2024-1-2"': datetime(2024, 1, 2),
        "1700000000.5": datetime(2023, 11, 14, 22, 13, 20, 500_000),
        "0.0000005": datetime(1970, 1, 1, 0, 0, 0, 1),
        "-62135596800": datetime.min,
    }
    invalid = [
        "2024-01-02T03:04:05+00:00",
        "2024-01-02 03:04:05",
        "2024-01-02T03:04:05",
        "",
    ]
    invalid += [
        "2024-02-30",
        "0000-01-01",
        "2024-01-02T23:59:60Z",
        "2024",
        "1700000000",
    ]
    cases |= dict.fromkeys(
        [*map(json.dumps, invalid), "0", "true", "253402300800", MISSING]
    )
    assert_converts(spark, times.normalize_timestamp, cases)


@few_examples
@given(st.lists(st.datetimes(), min_size=50))
def test_timestamps_round_trip_through_iso_and_epoch_formats(spark, timestamps):
    timestamps = [ts for ts in timestamps if ts != times.EPOCH]
    iso = [f'"{ts.isoformat()}Z"' for ts in timestamps]
    micros = [(ts - times.EPOCH) // timedelta(microseconds=1) for ts in timestamps]
    epochs = [f"{Decimal(count).scaleb(-6):f}" for count in micros]
    assert convert(spark, times.normalize_timestamp, iso + epochs) == timestamps * 2


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    new_york_dst_gap = datetime(2026, 3, 8, 2, 30, 0, 7)
    tz_aware = datetime(2026, 3, 8, 2, 0, tzinfo=timezone(timedelta(hours=1)))
    row = (
        spark.range(1)
        .select(times.timestamp_ntz_literal(new_york_dst_gap).alias("time"))
        .select(
            times.time_bucket("time", "hour"),
            times.time_bucket("time", "day"),
            times.elapsed_micros(times.timestamp_ntz_literal(tz_aware), col("time")),
        )
        .first()
    )
    assert tuple(row) == (datetime(2026, 3, 8, 2), datetime(2026, 3, 8), 5_400_000_007)
    with pytest.raises(ValueError, match="unit"):
        times.time_bucket("time", "week")


@few_examples
@given(st.lists(st.tuples(TOTALS, st.integers(1, 10**9)), min_size=30))
def test_rounded_ratio_avoids_double_rounding(spark, pairs):
    pairs = [*pairs, (Decimal("4999.996"), 10**6), (Decimal("-0.01"), 2)]
    df = create_df(
        spark, "t decimal(30,4), n long", [{"t": t, "n": n} for t, n in pairs]
    )
    ratios = df.select("t", "n", metrics.rounded_ratio(col("t"), col("n")))
    for total, count, ratio in ratios.collect():
        hundredths = int(abs(Fraction(total)) * 100 / count + Fraction(1, 2))
        assert ratio == Decimal(hundredths).copy_sign(total) / 100


def test_quality_bands(spark):
    cases = {
        (0, 0): (None, None, False),
        (69_994, 100_000): (Decimal("69.99"), "red", True),
    }
    cases[69_995, 100_000] = (70, "yellow", True)
    cases[89_995, 100_000] = (90, "green", False)
    cases[1_190, 1_250] = (Decimal("95.2"), "green", False)
    percent = metrics.safe_percent(col("part"), col("whole"))
    df = create_df(
        spark, "part long, whole long", [{"part": p, "whole": w} for p, w in cases]
    )
    quality_columns = metrics.quality_band(percent), metrics.quality_alert(percent)
    result_df = df.select("*", percent, *quality_columns)
    assert {row[:2]: row[2:] for row in result_df.collect()} == cases


def test_message_ids_are_unique_and_within_max_length(spark):
    boundary_values = [-(2**63), -1, 0, 1, 2**63 - 1]
    rows = [
        {"topic": topic, "partition_id": partition, "msg_offset": offset}
        for topic in ("a", "b" * 200)
        for partition in boundary_values
        for offset in boundary_values
    ]
    rows += [
        {**rows[0], "page_id": page, "item_index": 2**31 - 1}
        for page in boundary_values
    ]
    messages_df = create_df(spark, schemas.MESSAGES, rows).withColumn(
        "doc_id", ids.message_id()
    )
    doc_ids = [row.doc_id for row in messages_df.collect()]
    assert len(set(doc_ids)) == len(rows)
    assert max(map(len, doc_ids)) <= schemas.MAX_STRING_LENGTHS["doc_id"]
    expected_lineage = messages_df.select(*schemas.LINEAGE_COLUMNS).collect()
    assert (
        messages_df.select(*ids.parse_origin_id("doc_id")).collect() == expected_lineage
    )


def test_generated_row_ids_are_unique_and_above_existing_ids(spark):
    df = spark.range(0, 500, numPartitions=7).union(
        spark.range(0, 500, numPartitions=3)
    )
    row_ids = [row[0] for row in df.select(ids.generate_row_id(after=41)).collect()]
    assert len(set(row_ids)) == 1000
    assert min(row_ids) == 42
