"""Reference SQL for the assessment queries, in DuckDB's dialect."""

from __future__ import annotations

from canteiro.plans.proposal_sql import PROCESSED_PROPOSALS_SQL
from canteiro.plans.series_sql import MACRO_INDICATORS_SQL


def _rate(name: str) -> str:
    """The rate of a month, of the nearest earlier month that has one, else of the nearest later."""
    return (f"coalesce((SELECT avg({name}) FROM macro WHERE {name} IS NOT NULL AND reference_month = ("
            f"SELECT max(reference_month) FROM macro WHERE {name} IS NOT NULL AND reference_month <= month)), "
            f"(SELECT avg({name}) FROM macro WHERE {name} IS NOT NULL AND reference_month = ("
            f"SELECT min(reference_month) FROM macro WHERE {name} IS NOT NULL)))")


def _interest(rate: str) -> str:
    """Compound interest by logarithms. Adding 1 to a rate rounds it; a product would carry
    that over all months, so each logarithm is scaled by the rate over what was added."""
    share = f"({rate} / 100)"
    log = f"CASE WHEN 1 + {share} = 1 THEN {share} ELSE ln(1 + {share}) * ({share} / ((1 + {share}) - 1)) END"
    return f"valor_financiamento_pretendido * (exp(coalesce(sum({log}), 0)) - 1)"


# Every proposal joined with each month of its works.
_RATES_CTE = f"""
WITH processed AS ({PROCESSED_PROPOSALS_SQL}),
macro AS ({MACRO_INDICATORS_SQL}),
works AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(data_inicio_obra)), max(data_conclusao_obra),
                                       INTERVAL 1 MONTH)) AS DATE) AS month
    FROM processed
),
rates AS (SELECT month, {_rate('selic_monthly_accumulated_percent')} AS nominal,
                 {_rate('real_interest_proxy_percent')} AS real FROM works)"""

CREDIT_ASSESSMENT_SQL = f"""{_RATES_CTE}
SELECT id_proposta, indice_cobertura > 1 AS custos_cobertos, ltv_sobre_custo_construcao <= 0.8 AS ltv_no_limite,
       {_interest('nominal')} AS juros_obra, {_interest('real')} AS juros_reais_obra,
       margem_inicial - {_interest('nominal')} AS margem_apos_juros
FROM processed LEFT JOIN rates ON month >= date_trunc('month', data_inicio_obra)
    AND month < date_trunc('month', data_conclusao_obra)
GROUP BY id_proposta, indice_cobertura, ltv_sobre_custo_construcao, margem_inicial, valor_financiamento_pretendido"""

PORTFOLIO_STRESS_TEST_SQL = f"""{_RATES_CTE},
numbered AS (SELECT *, row_number() OVER () AS n FROM processed),
interest AS (
    SELECT n, points, {_interest('(nominal + points / 100.0)')} AS interest
    FROM numbered CROSS JOIN (VALUES (0), (25)) p(points)
    LEFT JOIN rates ON month >= date_trunc('month', data_inicio_obra) AND month < date_trunc('month', data_conclusao_obra)
    GROUP BY n, points, valor_financiamento_pretendido
),
stressed AS (
    SELECT regiao_incc, fall, rise, points, valor_financiamento_pretendido AS loan,
           vgv * (1 - fall / 100.0) - custo_terreno - custo_construcao * (1 + rise / 100.0)
           - outras_despesas - imposto_estimado - interest AS margin
    FROM numbered JOIN interest USING (n) CROSS JOIN (VALUES (0), (5), (10)) f(fall) CROSS JOIN (VALUES (0), (5), (10)) r(rise)
)
SELECT regiao_incc, fall AS queda_vgv_pct, rise AS alta_custo_pct, points AS alta_juros_pb, count(margin) AS qtd_avaliadas,
       count(*) FILTER (margin < -0.0005) AS qtd_negativas,
       coalesce(sum(loan) FILTER (margin < -0.0005), 0) / 1e6 AS financiamento_exposto_mm, sum(margin) / 1e6 AS margem_total_mm
FROM stressed GROUP BY 1, 2, 3, 4"""
