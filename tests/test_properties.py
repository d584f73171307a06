"""Operators against brute-force Python versions on random small inputs.

The inputs are generated here (made up for the tests) with repeated keys,
ties, nulls and repeated rows.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
from pyspark.sql import functions as F

from canteiro.functions.expressions import round_half_up
from canteiro.operators import proposals as pr
from canteiro.operators import series as sr
from canteiro.schemas import SNAPSHOT_ROWS

RNG = random.Random(20250110)


def test_latest_per_key_matches_brute_force(spark):
    rows = []
    for _ in range(600):
        key = RNG.choice(["a", "b", "c", "d", None] + [f"k{i}" for i in range(40)])
        ts = RNG.choice([1, 2, 3, 3, None])
        val = RNG.choice([None, 1.5, 2.5, 7.0])
        tag = RNG.choice(["x", "y", None])
        rows.append((key, ts, val, tag))
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "k string, ts int, v double, tag string").repartition(5)
    got = {r.k: (r.ts, r.v, r.tag) for r in pr.latest_per_key(df, "k", "ts").collect()}

    def order(row):
        # newest landing first; ties settled by the greatest row, nulls lowest
        return tuple((v is not None, v if v is not None else 0) for v in (row[1], row[2], row[3]))
    want = {}
    for row in rows:
        if row[0] is None:
            continue
        if row[0] not in want or order(row) > order(want[row[0]]):
            want[row[0]] = row
    assert got == {k: (r[1], r[2], r[3]) for k, r in want.items()}


def _snapshot_rows(code: int, stamp: str, days: int, revise: float = 0.0):
    out = []
    for day in range(1, days + 1):
        if RNG.random() < 0.1:
            continue  # a date absent from this snapshot
        value = None if RNG.random() < 0.05 else round(RNG.uniform(0.01, 0.06) + revise, 4)
        text = None if value is None else (f"{value}".replace(".", ",") if day % 2 else f"{value}")
        date = dt.date(2023, 1, 1) + dt.timedelta(days=day)
        out.append((f"{date.day}/{date.month}/{date.year}", text, code, f"serie_{code}", "BACEN_SGS", stamp))
        if RNG.random() < 0.03:
            out.append(out[-1])  # a repeated row
    return out


def test_compounding_matches_brute_force(spark):
    rows = _snapshot_rows(11, "20250101_000000", 120)
    df = spark.createDataFrame(rows, SNAPSHOT_ROWS)
    ps = sr.normalize_series(df.withColumn("frequency", F.lit("daily")).drop("extraction_timestamp"))
    got = {r.reference_month: r.selic_monthly_accumulated_percent
           for r in sr.compound_monthly(ps).collect()}
    product = defaultdict(lambda: 1.0)
    seen = defaultdict(bool)
    for d, v, *_ in rows:
        day, month, year = map(int, d.split("/"))
        key = dt.date(year, month, 1)
        if v is not None:
            product[key] *= 1 + float(v.replace(",", ".")) / 100
            seen[key] = True
        else:
            seen[key] = seen[key] or False
    assert set(got) == set(seen)
    for month, value in got.items():
        if not seen[month]:
            assert value is None
        else:
            assert math.isclose(value, (product[month] - 1) * 100, rel_tol=1e-12, abs_tol=1e-15)


def test_revisions_match_brute_force(spark):
    older = _snapshot_rows(7, "20250101_000000", 60)
    newer = _snapshot_rows(7, "20250201_000000", 60, revise=0.001)
    oldest = _snapshot_rows(7, "20241201_000000", 60)
    df = spark.createDataFrame(oldest + older + newer, SNAPSHOT_ROWS)
    got = {(r.reference_date, r.change) for r in sr.snapshot_revisions(df).collect()}

    def values(rows):
        out = defaultdict(set)
        for d, v, *_ in rows:
            day, month, year = map(int, d.split("/"))
            out[dt.date(year, month, day)].add(None if v is None else float(v.replace(",", ".")))
        return out
    old, new = values(older), values(newer)
    want = set()
    for date in set(old) | set(new):
        if date not in old:
            want.add((date, "added"))
        elif date not in new:
            want.add((date, "removed"))
        elif old[date] != new[date]:
            want.add((date, "revised"))
    assert got == want


def test_rounding_matches_decimal_engine(spark):
    values = [RNG.choice([1, -1]) * RNG.uniform(0, 10 ** RNG.randint(0, 7)) for _ in range(3000)]
    values += [x / 1000 for x in range(-3000, 3000, 5)]  # many exact and near ties
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for places in (0, 1, 2, 4, 6):
        got = [r.r for r in df.select(round_half_up("v", places).alias("r")).collect()]
        con = duckdb.connect()
        want = [r[0] for r in con.execute(
            f"SELECT ROUND(v, {places}) FROM (SELECT unnest(?::DOUBLE[]) AS v)", [values]).fetchall()]
        mismatched = [(v, g, w) for v, g, w in zip(values, got, want) if g != w and not (g == 0 and w == 0)]
        assert not mismatched, mismatched[:5]


def test_scaled_half_up_agrees_with_exact_decimal_on_scaled_value(spark):
    values = [RNG.uniform(-1000, 1000) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(round_half_up("v", 2).alias("r")).collect()]
    for v, g in zip(values, got):
        exact = Decimal(v * 100.0).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        assert g == float(exact) / 100.0
