"""Underwriting operators: weighted draws, sizing, costing and their laws."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from canteiro.operators import proposals as pr
from canteiro.operators import underwriting as uw
from canteiro.sources.tables import read_table


def _tables(spark, d):
    return [read_table(spark, d, n) for n in ("rascunhos", "cidades", "cenarios", "padroes")]


def _within_bound(counts: dict, weights: dict, n: int) -> bool:
    total = sum(weights.values())
    for label, w in weights.items():
        p = w / total
        if abs(counts.get(label, 0) - n * p) > 5 * math.sqrt(n * p * (1 - p)) + 1:
            return False
    return set(counts) <= set(weights)


def test_assignment_follows_weights(spark, mid_dir):
    drafts, cities, scenarios, _ = _tables(spark, mid_dir)
    assigned = uw.assign_city_and_scenario(drafts, cities, scenarios, seed=42)
    assert assigned.count() == drafts.count()
    filled_city = assigned.join(drafts.filter(F.col("cidade_obra").isNull()).select("id_rascunho"),
                                "id_rascunho")
    counts = {r.cidade_obra: r["count"] for r in filled_city.groupBy("cidade_obra").count().collect()}
    weights = {r.cidade_obra: r.peso for r in cities.collect()}
    assert _within_bound(counts, weights, filled_city.count())
    filled_scen = assigned.join(drafts.filter(F.col("cenario_viabilidade").isNull()).select("id_rascunho"),
                                "id_rascunho")
    counts = {r.cenario_viabilidade: r["count"]
              for r in filled_scen.groupBy("cenario_viabilidade").count().collect()}
    weights = {r.cenario_viabilidade: r.peso for r in scenarios.collect()}
    assert _within_bound(counts, weights, filled_scen.count())


def test_assignment_keeps_present_values_and_ignores_partitioning(spark, odd_dir):
    drafts, cities, scenarios, _ = _tables(spark, odd_dir)
    a = uw.assign_city_and_scenario(drafts.repartition(1), cities, scenarios, seed=7)
    b = uw.assign_city_and_scenario(drafts.repartition(9), cities, scenarios, seed=7)
    cols = ["id_rascunho", "cidade_obra", "cenario_viabilidade"]
    assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))
    kept = drafts.filter(F.col("cidade_obra").isNotNull()).select("id_rascunho", "cidade_obra")
    assert kept.exceptAll(a.select("id_rascunho", "cidade_obra")).count() == 0
    assert a.filter(F.col("cidade_obra").isNull() | F.col("cenario_viabilidade").isNull()).count() == 0
    other_seed = uw.assign_city_and_scenario(drafts, cities, scenarios, seed=8).select(cols)
    assert other_seed.exceptAll(a.select(cols)).count() > 0


def test_weight_bounds_cover_unit_interval(spark):
    cats = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 0.0)], "k string, w double")
    got = sorted(map(tuple, uw.weight_bounds(cats, "k", "w").collect()))
    assert got == [("a", 0.0, 0.25), ("b", 0.25, float("inf"))]


def test_sizing_by_hand(spark):
    drafts = spark.createDataFrame(
        [(1, 1000.0, 100.0, 4, 5000.0, "Alto"), (2, 250.0, 100.0, 4, 5000.0, "Alto"),
         (3, 9000.0, 50.0, 2, 3000.0, "Alto"), (4, None, 50.0, 2, 3000.0, "Alto"),
         (5, 1000.0, 80.0, 4, 5000.0, "Luxo"), (6, 1050.0, 100.0, 4, 5000.0, "Alto")],
        "id_rascunho long, area_construida_m2 double, area_unidade_m2 double, "
        "unidades_por_andar long, preco_m2 double, padrao_acabamento string")
    standards = spark.createDataFrame([("Alto", 30)], "padrao_acabamento string, teto_pavimentos int")
    got = sorted((r.id_rascunho, r.qtd_unidades, r.total_pavimentos, r.vgv)
                 for r in uw.size_projects(drafts, standards).collect())
    # 10 units -> 2.5 floors rounds to 2; 2.5 units -> 4 minimum; 180 units -> 90 floors capped at 30;
    # 10.5 units rounds half to even -> 10
    assert got == [(1, 10, 2, 5000000.0), (2, 4, 2, 2000000.0), (3, 180, 30, 27000000.0),
                   (6, 10, 2, 5000000.0)]


def test_underwritten_drafts_pass_identity_and_eligibility(spark, mid_dir):
    drafts, cities, scenarios, standards = _tables(spark, mid_dir)
    out = uw.underwrite_drafts(drafts, cities, scenarios, standards, seed=42)
    landed = uw.as_raw_landing(out)
    kpis = pr.credit_kpis(landed)
    assert pr.identity_violations(kpis).first()[0] == 0
    assert kpis.count() == out.filter(F.col("vgv") > 0).count()
    assert out.filter(F.col("cidade_obra").isNull() | F.col("cenario_viabilidade").isNull()).count() == 0


def test_location_by_hand(spark):
    drafts = spark.createDataFrame([(2007, "Recife"), (41, "recife"), (5, None)], "id_rascunho long, cidade_obra string")
    cities = spark.createDataFrame([("Recife", "PE", "Nordeste", 50010), ("Santos", "SP", "Sudeste", 11010)],
                                   "cidade_obra string, uf_obra string, regiao_incc string, cep_prefixo_min int")
    got = {r.id_rascunho: (r.uf_obra, r.regiao_incc, r.cep) for r in uw.enrich_location(drafts, cities).collect()}
    assert got == {2007: ("PE", "Nordeste", "50010-007"), 41: (None, None, None), 5: (None, None, None)}


def test_cost_waterfall_by_hand(spark):
    sized = spark.createDataFrame([(1001.0, 0.125, 0.5, 0.0625, 0.03125, 0.75), (200.0, 0.3, 0.7, 0.1, 0.1, 0.5)],
                                  "vgv double, pct_terreno double, pct_construcao double, pct_outras double, "
                                  "pct_imposto double, ltv double")
    got = [(r.custo_terreno, r.custo_construcao, r.outras_despesas, r.imposto_estimado, r.margem_inicial,
            r.valor_financiamento_pretendido) for r in uw.cost_waterfall(sized).orderBy("vgv").collect()]
    # 1001.00: land 125.125 rounds up to 125.13, financing 375.375 to 375.38; the margin is what the rounded costs leave
    assert got == [(60.0, 140.0, 20.0, 20.0, -40.0, 70.0), (125.13, 500.5, 62.56, 31.28, 281.53, 375.38)]


def test_schedule_by_hand(spark):
    drafts = spark.createDataFrame([(dt.date(2024, 2, 20), 10, 2), (dt.date(2023, 12, 31), 0, 12), (None, 3, 4)],
                                   "data_proposta date, dias_ate_inicio int, meses_planejados int")
    got = {(r.data_inicio_obra, r.data_conclusao_obra) for r in uw.project_schedule(drafts).collect()}
    # 2024 is a leap year: 20 February + 10 days is 1 March, + 60 days is 30 April
    assert got == {(dt.date(2024, 3, 1), dt.date(2024, 4, 30)), (dt.date(2023, 12, 31), dt.date(2024, 12, 25)),
                   (None, None)}
