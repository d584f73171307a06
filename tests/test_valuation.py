"""Exact medians of large and small groups, and deviations worked out by hand."""

from __future__ import annotations

import random
import statistics

from canteiro.operators.valuation import exact_medians, valuation_outliers

PROPOSALS = ("id_proposta string, cidade_obra string, regiao_incc string, padrao_acabamento string, "
             "area_construida_m2 double, vgv double, custo_construcao double")


def test_medians_are_exact(spark):
    draw = random.Random(3)
    groups = {"one": [4.0], "two": [1.0, 2.0], "none": [None], "equal": [7.0] * 999, "halves": [1.0] * 500 + [2.0] * 500,
              "large": [draw.lognormvariate(0, 3) for _ in range(60_000)], "odd": [draw.gauss(0, 1) for _ in range(20_001)]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double").repartition(7)
    found = {r.g: (r["count"], r.median) for r in exact_medians(rows, ["g"], "v").collect()}
    assert found == {g: (len(v), statistics.median(v)) for g, v in groups.items() if g != "none"}


def test_deviations_by_hand(spark):
    cities = spark.createDataFrame([("Porto Lua", "SP", "Sudeste")], "cidade_obra string, uf_obra string, regiao_incc string")
    standards = spark.createDataFrame([("Alto",)], "padrao_acabamento string")
    rows = [("a", "Porto Lua", "Sudeste", "Alto", 10.0, 100.0, 50.0), ("b", " porto lua", None, "ALTO", 10.0, 200.0, 50.0),
            ("c", "Porto Lua", "Sul", "Alto ", 10.0, 600.0, 50.0), ("d", "Porto Lua", None, "Alto", 0.0, 600.0, 50.0),
            ("e", "Elsewhere", None, None, 1.0, 5.0, 5.0)]
    found = {r.id_proposta: tuple(r)[1:] for r in
             valuation_outliers(spark.createDataFrame(rows, PROPOSALS), cities, standards).collect()}
    # prices 10, 20 and 60: median 20, distances 10, 0 and 40; all costs are equal
    assert found == {"a": (10.0, 5.0, 3, -1.0, None), "b": (20.0, 5.0, 3, 0.0, None), "c": (60.0, 5.0, 3, 4.0, None),
                     "d": (None, None, 3, None, None), "e": (5.0, 5.0, 1, None, None)}
    empty = spark.createDataFrame([], PROPOSALS)
    assert valuation_outliers(empty, cities, standards).count() == 0
