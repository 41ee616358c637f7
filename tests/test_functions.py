"""Tests for column expressions. The malformed lines and bytes here are synthetic."""

import csv
import math
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbflow.functions import csv_fields, times, wire
from curbflow.functions.amounts import exact_sum, hundredths
from curbflow.functions.values import (
    base_name,
    parse_leniently,
    parse_strictly,
    get_fast_path_pattern,
)
from curbflow.schemas import (
    BIGINT,
    DOUBLE,
    FLOAT,
    INT,
    SMALLINT,
    TEXT,
    TIMESTAMP_NTZ,
    ZONE_SCHEMA,
    columns,
)
from curbflow.streaming.feeds import parse_messages
from curbflow.streaming.publishing import parse_quoted, rows_to_messages
from tests.helpers import assert_rows, at

# Each Hypothesis example is a batch of values and triggers one Spark job.
batch_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def batches_of(strategy):
    return st.lists(strategy, min_size=60, max_size=120)


def evaluate(spark, expression, values, type_name="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {type_name}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            SMALLINT,
            {
                " -007 ": -7,
                "+32767": 32767,
                "32768": None,
                "1.0": None,
                "": None,
                "1\n": None,
            },
        ),
        (
            BIGINT,
            {
                "9223372036854775807": 2**63 - 1,
                "9223372036854775808": None,
                "1e3": None,
                "٣": None,
            },
        ),
        (
            FLOAT,
            {
                "5.": 5.0,
                ".5": 0.5,
                "1E2": 100.0,
                "1e39": None,
                "NaN": None,
                "1f": None,
                ".": None,
            },
        ),
        (
            DOUBLE,
            {"1e39": 1e39, "-1e999": None, "Infinity": None, "0x10": None, "\t1": None},
        ),
        (
            TIMESTAMP_NTZ,
            {
                " 2019-01-31 23:59:59": at("2019-01-31 23:59:59"),
                "2019-02-29 00:00:00": None,
            },
        ),
        (
            TIMESTAMP_NTZ,
            {
                "0000-01-01 00:00:00": None,
                "2019-01-01 24:00:00": None,
                "2019-01-01": None,
            },
        ),
        (
            ZONE_SCHEMA["zone"].dataType,
            {"\U0001f695" * 255: "\U0001f695" * 255, "x" * 255 + " ": None, "": ""},
        ),
    ],
)
def test_strict_parsing_accepts_only_valid_values(spark, data_type, expected):
    assert evaluate(spark, lambda text: parse_strictly(text, data_type), expected) == [
        *expected.values()
    ]


@pytest.mark.parametrize(
    "data_type", [SMALLINT, INT, BIGINT, FLOAT, DOUBLE, TIMESTAMP_NTZ], ids=str
)
def test_fast_path_pattern_matches_only_valid_values(spark, data_type):
    dates = [
        f"{year}-{m:02}-{d:02} 23:59:59"
        for year in (1900, 2020)
        for m in range(14)
        for d in range(33)
    ]
    numbers = [
        "".join(parts)
        for parts in product(["", "-", ".", "0", "9" * 4, "9" * 9, "9" * 30], repeat=4)
    ]
    df = spark.createDataFrame([(text,) for text in dates + numbers], "text string")
    fast_path_df = df.filter(df.text.rlike(f"^{get_fast_path_pattern(data_type)}$"))
    assert_rows(
        fast_path_df.agg(F.every(parse_strictly(df.text, data_type).isNotNull())),
        [(True,)],
    )


def test_lenient_integer_parsing_truncates_fraction(spark):
    expected = {
        "1.7": 1,
        "-1.7": -1,
        " 41.0 ": 41,
        "1.": None,
        ".5": None,
        "3000000000.0": None,
    }
    assert evaluate(spark, lambda text: parse_leniently(text, INT), expected) == [
        *expected.values()
    ]


def test_base_name_only_trims_spaces_and_uppercases(spark):
    expected = {" b1 ": "B1", "velló": "VELLÓ", "\tb": "\tB", "  ": None, None: None}
    assert evaluate(spark, base_name, expected) == [*expected.values()]


@batch_settings
@given(
    batches_of(
        st.floats() | st.integers(-(10**14), 10**14).map(lambda n: (10 * n + 5) / 1000)
    )
)
def test_hundredths_match_decimal_rounding(spark, amounts):
    def round_with_decimal(amount):
        if math.isfinite(amount) and abs(amount) < 1e12:
            return int((Decimal(repr(amount)) * 100).to_integral_value(ROUND_HALF_UP))
        return None

    assert evaluate(spark, hundredths, amounts, "double") == [
        *map(round_with_decimal, amounts)
    ]


def test_sums_are_exact_and_do_not_overflow(spark):
    df = spark.range(200_000).select(
        F.lit(0.1).cast("float").alias("small"), F.lit(9e11).alias("huge")
    )
    assert_rows(df.agg(exact_sum("small"), exact_sum("huge")), [(20_000.0, 1.8e17)])


def fields_by_csv_module(line):
    """Parse a line with the csv module, or return None if it is malformed.

    A line is well-formed if serializing its fields with their original quoting reproduces it.
    """
    try:
        fields = next(csv.reader([line], strict=True)) or [""]
    except csv.Error:
        return None
    remaining = line + ","
    for field in fields:
        is_quoted = remaining.startswith('"')
        if '"' in field and not is_quoted:
            return None
        remaining = remaining[len(field) + field.count('"') + (3 if is_quoted else 1) :]
    return fields


def fields_or_null(line):
    return F.when(csv_fields.is_well_formed(line), csv_fields.field_texts(line))


@batch_settings
@given(
    batches_of(
        st.lists(
            st.sampled_from(['"', '""', ",", '","', "a", " ", "$1", "\\", "\u2028"])
        ).map("".join)
    )
)
def test_field_splitting_matches_strict_csv_reader(spark, lines):
    assert evaluate(spark, fields_or_null, lines) == [*map(fields_by_csv_module, lines)]


def test_long_lines_are_parsed_without_truncation(spark):
    many_quotes = '"' + 'a""' * 200_000 + '"'
    many_fields = '"x",' * 200_000
    assert evaluate(
        spark, fields_or_null, [many_quotes, many_fields, many_fields + '"']
    ) == [
        ['a"' * 200_000],
        ["x"] * 200_000 + [""],
        None,
    ]


@batch_settings
@given(batches_of(st.binary(max_size=12)))
def test_invalid_bytes_become_replacement_characters(spark, values):
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, wire.message_text, values, "binary") == expected


def test_message_fields_map_to_columns_by_position(spark):
    expected = {
        b"x, 1, y": ("x", 1, "y"),
        b"x, , ": ("x", None, ""),
        b"x": ("x", None, None),
        b"x, 1, y, z": ("x", 1, "y"),
        b"x, one, y": ("x", None, "y"),
        b"x, 1.7, y": ("x", 1, "y"),
        b"x,1,y": ("x,1,y", None, None),
        b"Park, North, 1, y": ("Park", None, "1"),
        b"": ("", None, None),
        None: (None, None, None),
    }
    messages = spark.createDataFrame(
        [(value,) for value in expected], "msg_value binary"
    )
    assert_rows(
        parse_messages(messages, columns(msg_value=TEXT, n=INT, fields=TEXT)),
        expected.values(),
    )


@batch_settings
@given(batches_of(st.tuples(*[st.none() | st.text('a,", \r\né')] * 3)))
def test_quoted_messages_round_trip(spark, rows):
    schema = columns(a=TEXT, b=TEXT, c=TEXT)
    messages = rows_to_messages(
        spark.createDataFrame(rows, schema), "topic", quoted=True
    )
    assert_rows(parse_quoted(messages, schema).drop("value_text"), rows)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    before_gap, in_gap = (
        times.timestamp_literal(at(f"2019-03-10 {time}"))
        for time in ("01:30:00", "02:30:00.900")
    )
    result_df = spark.range(1).select(
        times.format_timestamp(in_gap),
        times.format_timestamp(times.start_of_hour(in_gap)),
        times.seconds_between(before_gap, in_gap),
        times.seconds_between(in_gap, before_gap),
    )
    assert_rows(
        result_df, [("2019-03-10 02:30:00", "2019-03-10 02:00:00", 3600, -3600)]
    )
