"""Column expressions on small hand-made rows, including malformed values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wattbook.functions import (
    clean_amount,
    completion_day,
    epoch_to_reading_text,
    epoch_to_text,
    fiscal_bounds,
    interval_start,
    numeric_code,
    reading_day,
    reading_hour,
    whole_units,
)
from wattbook.functions.digests import key_salt, salted_digest
from wattbook.operators.text import line_array, line_tokens


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_reading_day_reads_positions_and_rejects_impossible_dates(spark):
    got = one_col(spark, ["07/01/2015 00:15", "07/01/2015 00:15:00", "02/30/2017 01:00", "", None, "7/1/2015 1:00",
                          "12/31/2019"], reading_day)
    assert got == [dt.date(2015, 7, 1), dt.date(2015, 7, 1), None, None, None, None, dt.date(2019, 12, 31)]


def test_interval_start_and_hour(spark):
    got = one_col(spark, ["07/01/2015 13:45", "07/01/2015 24:00", "07/01/2015 1x:00"], interval_start)
    assert got == [dt.datetime(2015, 7, 1, 13, 45), None, None]
    assert one_col(spark, ["07/01/2015 23:00", "07/01/2015 24:00"], reading_hour) == [23, None]


def test_completion_day_two_and_four_digit_years(spark):
    got = one_col(spark, ["09/01/15", "09/01/2015", "11/16/15 0:00", "02/30/17", "", None, "ab/cd/ef"],
                  completion_day)
    assert got == [dt.date(2015, 9, 1), dt.date(2015, 9, 1), dt.date(2015, 11, 16), None, None, None, None]


def test_fiscal_bounds(spark):
    df = spark.createDataFrame([("2013-14",), ("2016-2017",), ("2013-2",), ("FY13",)], "v string")
    first, last = fiscal_bounds("v")
    got = [(r[0], r[1]) for r in df.select(first, last).collect()]
    assert got == [(dt.date(2013, 7, 1), dt.date(2014, 6, 1)), (dt.date(2016, 7, 1), dt.date(2017, 6, 1)),
                   (None, None), (None, None)]


def test_numeric_code_ignores_edge_spaces_and_leading_zeros(spark):
    assert one_col(spark, ["0101", " 101 ", "1O1", None, ""], numeric_code) == [101, 101, None, None, None]


def test_clean_amount_cuts_three_characters(spark):
    got = one_col(spark, ["US$1,234,567.89", "US$48,250", "$5,000", "US$ 12,000", "US$n/a", None],
                  lambda c: clean_amount(c))
    assert got == [Decimal("1234567.89"), Decimal("48250.00"), Decimal("0.00"), Decimal("12000.00"), None, None]


def test_whole_units_truncates_toward_zero(spark):
    got = one_col(spark, [Decimal("1200.90"), Decimal("-3.70"), None], whole_units, "decimal(18,2)")
    assert got == ["1200", "-3", None]


def test_epoch_text_in_utc(spark):
    assert one_col(spark, ["1419811200", "", "x", None, "1419811261"], epoch_to_text) == [
        "2014-12-29 00:00:00", None, None, None, "2014-12-29 00:01:01"]
    assert one_col(spark, ["1404086400"], epoch_to_reading_text) == ["06/30/2014 00:00"]


def test_lines_and_tokens_follow_single_space_splitting(spark):
    lines = one_col(spark, ["a\r\nb\rc\n", "", None, "x\n\n", "only"], line_array)
    assert lines == [["a", "b", "c"], [], None, ["x", ""], ["only"]]
    tokens = one_col(spark, ["a  b ", "", " ", " lead", "tab\tkept"], line_tokens)
    assert tokens == [["a", "", "b"], [""], [], ["", "lead"], ["tab\tkept"]]


def test_salted_digest_known_vector(spark):
    # The value and salt are made up for the test; the digest is the published check value.
    df = spark.createDataFrame([("example-token", "AbCd1234"), (None, "AbCd1234")], "v string, s string")
    got = [r[0] for r in df.select(salted_digest(F.col("v"), F.col("s"))).collect()]
    assert got == ["dc79bc5056381886fa8207aeddd78a8669721a262f7476ea8e293651baae6677AbCd1234", None]
    keys = spark.createDataFrame([(7,), (123456789,)], "k bigint")
    assert [r[0] for r in keys.select(key_salt(F.col("k"))).collect()] == ["00000007", "123456789"]
