"""Reference SQL for the deterministic underwriting queries, in DuckDB's dialect.

The weighted assignment is random by design and has no SQL statement of its
result; its tests check the draw's distribution instead.
"""

from __future__ import annotations

ENRICH_LOCATION_SQL = """
SELECT d.id_rascunho, d.cidade_obra, c.uf_obra, c.regiao_incc,
       CASE WHEN c.cep_prefixo_min IS NOT NULL
            THEN printf('%05d-%03d', c.cep_prefixo_min, d.id_rascunho % 1000) END AS cep
FROM rascunhos d LEFT JOIN cidades c ON d.cidade_obra = c.cidade_obra"""

_SIZED_CTE = """
WITH units AS (
    SELECT d.*, p.teto_pavimentos,
           CAST(greatest(4, round_even(d.area_construida_m2 / d.area_unidade_m2, 0)) AS BIGINT)
               AS qtd_unidades
    FROM rascunhos d JOIN padroes p ON d.padrao_acabamento = p.padrao_acabamento
    WHERE d.area_construida_m2 IS NOT NULL
),
sized AS (
    SELECT *,
           CAST(least(teto_pavimentos,
                      greatest(2, round_even(qtd_unidades / unidades_por_andar, 0))) AS BIGINT)
               AS total_pavimentos,
           qtd_unidades * area_unidade_m2 * preco_m2 AS vgv
    FROM units
)"""

SIZE_PROJECTS_SQL = _SIZED_CTE + """
SELECT id_rascunho, qtd_unidades, total_pavimentos, vgv FROM sized"""

COST_WATERFALL_SQL = _SIZED_CTE + """,
costs AS (
    SELECT id_rascunho, vgv, ltv,
           ROUND(vgv * pct_terreno, 2) AS custo_terreno,
           ROUND(vgv * pct_construcao, 2) AS custo_construcao,
           ROUND(vgv * pct_outras, 2) AS outras_despesas,
           ROUND(vgv * pct_imposto, 2) AS imposto_estimado
    FROM sized
)
SELECT id_rascunho, vgv, custo_terreno, custo_construcao, outras_despesas, imposto_estimado,
       ROUND(vgv - (custo_terreno + custo_construcao + outras_despesas + imposto_estimado), 2)
           AS margem_inicial,
       ROUND(custo_construcao * ltv, 2) AS valor_financiamento_pretendido
FROM costs"""

PROJECT_SCHEDULE_SQL = """
SELECT id_rascunho,
       CAST(data_proposta + dias_ate_inicio AS DATE) AS data_inicio_obra,
       CAST(data_proposta + dias_ate_inicio + 30 * meses_planejados AS DATE) AS data_conclusao_obra
FROM rascunhos"""
