"""Interest over the works, limits, unviability and 12-month rates by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from canteiro.operators import proposals as pr
from canteiro.operators import series as sr
from canteiro.operators.assessment import credit_assessment, portfolio_stress_test, unviability_score
from canteiro.plans.proposal_queries import processed_proposals
from fixtures import PROPOSALS, proposal_row, proposals_df

MACRO = "reference_month date, selic_monthly_accumulated_percent double, real_interest_proxy_percent double"


def works(start, end, **changes):
    dates = {"data_inicio_obra": dt.datetime.fromisoformat(start), "data_conclusao_obra": dt.datetime.fromisoformat(end)}
    return proposal_row(PROPOSALS[0], **dates, **changes)


def assessed(spark, rows, macro):
    named = [(f"w{i}", *r[1:]) for i, r in enumerate(rows)]
    found = credit_assessment(pr.processed_proposals(proposals_df(spark, named)), spark.createDataFrame(macro, MACRO))
    return found.orderBy("id_proposta").collect()


def test_interest_compounds_over_the_months_of_the_works(spark):
    month = lambda m: dt.date(2024, m, 1)
    # January has two values, March none; the real rate is known in February only
    macro = [(month(1), 1.0, None), (month(1), 3.0, None), (month(2), 1.0, 0.5), (month(4), 4.0, None)]
    rows = assessed(spark, [
        works("2024-01-31", "2024-05-01"),                     # 2, 1, 1 (from February), 4
        works("2023-11-30", "2024-02-29"),                     # 2 three times: nearest later
        works("2024-04-01", "2024-07-15"),                     # 4 three times: nearest earlier
        works("2024-02-01", "2024-02-28"),                     # no whole month
        works("2030-02-01", "2030-04-28", valor_financiamento_pretendido=None),
        works("2024-03-01", "2024-02-01", margem_inicial=None, custo_terreno=None)], macro)
    loan = 3_150_000.0
    expected = [1.02 * 1.01 * 1.01 * 1.04, 1.02 ** 3, 1.04 ** 3, 1.0, None, 1.0]
    real = [1.005 ** 4, 1.005 ** 3, 1.005 ** 3, 1.0, None, 1.0]
    for row, factor, real_factor in zip(rows, expected, real):
        assert row.juros_obra == (None if factor is None else pytest.approx(loan * (factor - 1)))
        assert row.juros_reais_obra == (None if factor is None else pytest.approx(loan * (real_factor - 1)))
    assert rows[0].margem_apos_juros == pytest.approx(2_500_000 - rows[0].juros_obra)
    assert (rows[0].custos_cobertos, rows[0].ltv_no_limite) == (True, True)
    assert rows[4].ltv_no_limite is rows[4].margem_apos_juros is rows[5].margem_apos_juros is rows[5].custos_cobertos is None


def test_interest_is_unknown_without_any_rate(spark):
    rows = assessed(spark, [works("2024-01-31", "2024-05-01"), works("2024-01-01", "2024-01-05")], [])
    assert [r.juros_obra for r in rows] == [None, 0.0]


@pytest.fixture(scope="module")
def scores(spark, mid_dir):
    processed = processed_proposals(spark, mid_dir).checkpoint()
    return processed, unviability_score(processed).join(processed, "id_proposta").checkpoint()


def test_scores_are_near_the_labels(scores):
    processed, scored = scores
    assert scored.count() == processed.count()
    rows = [(r.prob_inviavel, r.cenario_viabilidade == "Inviável") for r in scored.collect()
            if r.cenario_viabilidade in ("Viável", "Apertado", "Inviável")]
    assert all(0 <= p <= 1 for p, _ in rows)
    assert sum((p - y) ** 2 for p, y in rows) / len(rows) <= 0.03
    unviable, others = [p for p, y in rows if y], [p for p, y in rows if not y]
    above = sum((p > q) + (p == q) / 2 for p in unviable for q in others)
    assert above / len(unviable) / len(others) >= 0.95


def test_a_label_never_changes_its_own_score(spark, scores):
    processed, scored = scores
    one = scored.filter("cenario_viabilidade = 'Viável' and prob_inviavel < 0.01").orderBy("id_proposta").first()
    changed = processed.withColumn("cenario_viabilidade", F.when(F.col("id_proposta") == one.id_proposta, "Inviável")
                                   .otherwise(F.col("cenario_viabilidade")))
    again = unviability_score(changed).filter(F.col("id_proposta") == one.id_proposta).first()
    assert again.prob_inviavel == one.prob_inviavel


def test_scores_without_labels(spark):
    rows = [proposal_row(p, cenario_viabilidade=None, margem_inicial=None) for p in PROPOSALS]
    found = unviability_score(pr.processed_proposals(proposals_df(spark, rows)))
    assert [r.prob_inviavel for r in found.collect()] == [0.5] * 4


def test_twelve_months_need_every_month(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 10) for m in range(15)]
    rows = [(7, d, 1.0) for d in months]                       # whole
    rows += [(7, months[0], 1.0), (7, None, 50.0)]             # a repeat, no date
    rows += [(8, d, None if i == 1 else 2.0) for i, d in enumerate(months)]     # a gap in the second month
    rows += [(9, dt.date(2023, 1, 5), 10.0), (9, dt.date(2023, 1, 6), -10.0)]
    processed = spark.createDataFrame(rows, "series_code long, reference_date date, value double")
    found = {(r.series_code, r.reference_month): r for r in sr.rates_12_months(processed).collect()}
    assert len(found) == 15 + 14 + 1
    year = {code: [m for (c, m), r in sorted(found.items()) if c == code and r.accumulated_12m_percent is not None]
            for code in (7, 8, 9)}
    assert [str(m)[:7] for m in year[7]] == ["2023-12", "2024-01", "2024-02", "2024-03"]
    assert [str(m)[:7] for m in year[8]] == ["2024-02", "2024-03"] and not year[9]
    assert found[7, dt.date(2024, 1, 1)].accumulated_12m_percent == pytest.approx(100 * (1.01 ** 12 - 1))
    assert found[9, dt.date(2023, 1, 1)].monthly_percent == pytest.approx(-1.0)
    with pytest.raises(Exception, match="at or below -100%"):
        sr.rates_12_months(spark.createDataFrame([(1, months[0], -100.0)], processed.schema)).collect()


def test_stress_by_hand(spark):
    start, end = dt.datetime(2024, 1, 10), dt.datetime(2024, 3, 1)
    # financing of 100 over two months at 1%: interest 2.01, or 2.515625 at 1.25%
    rows = [("Sul", 1000.0, 900.0, 100.0, start, end), ("Sul", 1000.0, 400.0, 100.0, start, end), ("Sul", 1000.0, 400.0, None, start, end),
            (None, 1000.0, 1000.0, 100.0, start, start)]
    processed = spark.createDataFrame(rows, "regiao_incc string, vgv double, custo_construcao double, "
                                            "valor_financiamento_pretendido double, data_inicio_obra timestamp_ntz, "
                                            "data_conclusao_obra timestamp_ntz").withColumns(
        {c: F.lit(0.0) for c in ("custo_terreno", "outras_despesas", "imposto_estimado")})
    macro = spark.createDataFrame([(dt.date(2024, 1, 1), 1.0, 0.0)], "reference_month date, "
                                  "selic_monthly_accumulated_percent double, real_interest_proxy_percent double")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in portfolio_stress_test(processed, macro).collect()}
    assert len(found) == 2 * 18
    assert found["Sul", 0, 0, 0] == (2, 0, 0.0, pytest.approx((700 - 2 * 2.01) / 1e6))
    assert found["Sul", 10, 0, 25] == (2, 1, 1e-4, pytest.approx((500 - 2 * 2.515625) / 1e6))
    assert found[None, 0, 0, 25] == (1, 0, 0.0, 0.0)          # nothing left is no loss
    assert found[None, 5, 0, 0][:2] == (1, 1)
    for (region, fall, rise, points), measures in found.items():
        assert fall == 0 or measures[1] >= found[region, fall - 5, rise, points][1]
