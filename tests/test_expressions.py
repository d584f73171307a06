"""Column expressions: rounding, month boundaries, parsing, postal codes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from canteiro.functions import expressions as ex


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("value,places,expected", [
    (1.005, 2, 1.0),       # the double below 1.005 rounds down, as the scaled value does
    (2.5, 0, 3.0),
    (-2.5, 0, -3.0),        # half away from zero
    (0.125, 2, 0.13),
    (1.33335, 4, 1.3334),
    (-0.004, 2, 0.0),
])
def test_round_half_up(spark, value, places, expected):
    assert _one(spark, lambda c: ex.round_half_up(c, places), value, "double") == expected


@pytest.mark.parametrize("value,places,expected", [(2.5, 0, 2.0), (3.5, 0, 4.0), (0.125, 2, 0.12)])
def test_round_half_even(spark, value, places, expected):
    assert _one(spark, lambda c: ex.round_half_even(c, places), value, "double") == expected


def test_month_boundaries(spark):
    rows = [(dt.date(2024, 1, 31), dt.date(2024, 2, 1)), (dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
            (dt.date(2024, 3, 1), dt.date(2026, 3, 31)), (dt.date(2024, 5, 1), dt.date(2024, 4, 30)),
            (None, dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "a date, b date")
    got = [r.m for r in df.select(ex.month_boundaries("a", "b").alias("m")).collect()]
    assert got == [1, 0, 24, -1, None]


def test_parse_day_first_accepts_unpadded(spark):
    df = spark.createDataFrame([("1/2/2023",), ("31/12/2024",), (None,)], "s string")
    got = [r.d for r in df.select(ex.parse_day_first("s").alias("d")).collect()]
    assert got == [dt.date(2023, 2, 1), dt.date(2024, 12, 31), None]


@pytest.mark.parametrize("bad", ["31/02/2023", "2023-01-01"])
def test_parse_day_first_fails_on_bad_text(spark, bad):
    df = spark.createDataFrame([(bad,)], "s string")
    with pytest.raises(Exception):
        df.select(ex.parse_day_first("s")).collect()


def test_strict_day_first_gives_null(spark):
    df = spark.createDataFrame([("01/07/2023",), ("2023-01-01",), ("1/07/2023",)], "s string")
    got = [r.d for r in df.select(ex.try_parse_day_first_strict("s").alias("d")).collect()]
    assert got == [dt.date(2023, 7, 1), None, None]


def test_decimal_text(spark):
    df = spark.createDataFrame([("0,05",), ("-0.10",), (None,)], "s string")
    assert [r.v for r in df.select(ex.decimal_text("s").alias("v")).collect()] == [0.05, -0.1, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("1.234,56",)], "s string").select(ex.decimal_text("s")).collect()


def test_postal_code(spark):
    df = spark.createDataFrame([(1000, 42), (69000, 123456)], "p int, k long")
    assert [r.c for r in df.select(ex.postal_code("p", "k").alias("c")).collect()] == \
        ["01000-042", "69000-456"]


def test_unit_uniform_is_stable_and_in_range(spark):
    df = spark.range(10_000).select(ex.unit_uniform(7, "id", "x").alias("u"))
    first = [r.u for r in df.orderBy(F.rand(1)).collect()]
    again = [r.u for r in spark.range(10_000).repartition(13)
             .select(ex.unit_uniform(7, "id", "x").alias("u")).collect()]
    assert sorted(first) == sorted(again)
    assert 0.0 <= min(first) and max(first) < 1.0
    assert 0.45 < sum(first) / len(first) < 0.55
