"""Reference SQL for the proposal-branch queries, in DuckDB's dialect.

Each constant states independently, over the landed tables registered as
views under their own names, what the matching query in
``proposal_queries`` returns. The tests run both and compare.
"""

from __future__ import annotations

# Typed columns of a raw proposal row, in processed order.
_TYPED_SELECT = """
    id_proposta, cep, cidade_obra, uf_obra, regiao_incc, padrao_acabamento,
    cenario_viabilidade, area_construida_m2,
    CAST(qtd_unidades AS INTEGER) AS qtd_unidades,
    CAST(total_pavimentos AS INTEGER) AS total_pavimentos,
    CAST(num_subsolos AS INTEGER) AS num_subsolos,
    CAST(data_proposta AS DATE) AS data_proposta,
    CAST(data_inicio_obra AS DATE) AS data_inicio_obra,
    CAST(data_conclusao_obra AS DATE) AS data_conclusao_obra,
    vgv, custo_terreno, custo_construcao, outras_despesas, imposto_estimado,
    valor_financiamento_pretendido, margem_inicial"""

_KPI_SELECT = """
    ROUND(custo_terreno + custo_construcao + outras_despesas + imposto_estimado, 2) AS custo_total,
    CAST(12 * (year(data_conclusao_obra) - year(data_inicio_obra))
         + month(data_conclusao_obra) - month(data_inicio_obra) AS BIGINT) AS prazo_obra_meses,
    ROUND(margem_inicial / NULLIF(vgv, 0), 4) AS margem_pct_vgv,
    ROUND(vgv / NULLIF(custo_terreno + custo_construcao + outras_despesas + imposto_estimado, 0), 4)
        AS indice_cobertura,
    ROUND(valor_financiamento_pretendido / NULLIF(custo_construcao, 0), 4)
        AS ltv_sobre_custo_construcao"""

_ELIGIBLE = "id_proposta IS NOT NULL AND vgv > 0 AND custo_construcao > 0"

def _mean4(col: str) -> str:
    """Exact mean of a 4-place rounded column: a sum of its scaled integers."""
    return (f"(CAST(sum(CAST(round({col} * 10000) AS BIGINT)) AS DOUBLE) "
            f"/ CAST(count({col}) AS DOUBLE) / 10000)")


def _money(col: str) -> str:
    """Exact sum of money, as a double."""
    return f"CAST(sum(CAST({col} AS DECIMAL(38, 6))) AS DOUBLE)"


def _money_mean(col: str) -> str:
    return f"({_money(col)} / CAST(count({col}) AS DOUBLE))"



# Newest landing per id; differing rows tied on landing time are settled by
# the greatest row, comparing columns in table order.
_NEWEST_FIRST = """ingested_at DESC, data_proposta DESC NULLS LAST, cep DESC NULLS LAST,
    cidade_obra DESC NULLS LAST, uf_obra DESC NULLS LAST, regiao_incc DESC NULLS LAST,
    padrao_acabamento DESC NULLS LAST, cenario_viabilidade DESC NULLS LAST,
    area_construida_m2 DESC NULLS LAST, qtd_unidades DESC NULLS LAST,
    total_pavimentos DESC NULLS LAST, num_subsolos DESC NULLS LAST,
    data_inicio_obra DESC NULLS LAST, data_conclusao_obra DESC NULLS LAST, vgv DESC NULLS LAST,
    custo_terreno DESC NULLS LAST, custo_construcao DESC NULLS LAST,
    outras_despesas DESC NULLS LAST, imposto_estimado DESC NULLS LAST,
    valor_financiamento_pretendido DESC NULLS LAST, margem_inicial DESC NULLS LAST"""

# Processed proposals: newest landing per id, eligible, typed, with indicators.
PROCESSED_PROPOSALS_CTE = f"""
WITH current_version AS (
    SELECT * FROM propostas_raw
    WHERE id_proposta IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_proposta ORDER BY {_NEWEST_FIRST}) = 1
),
p AS (
    SELECT {_TYPED_SELECT}, {_KPI_SELECT}
    FROM current_version
    WHERE {_ELIGIBLE}
)"""

PROCESSED_PROPOSALS_SQL = PROCESSED_PROPOSALS_CTE + "\nSELECT * FROM p"

# A landing read back: exactly the landed rows.
RAW_PROPOSALS_SQL = "SELECT * FROM propostas_raw"

TYPE_PROPOSALS_SQL = f"SELECT {_TYPED_SELECT} FROM propostas_raw"

ELIGIBLE_PROPOSALS_SQL = f"SELECT * FROM propostas_raw WHERE {_ELIGIBLE}"

REJECTED_PROPOSALS_SQL = """
SELECT *,
    CASE WHEN id_proposta IS NULL THEN 'missing_id'
         WHEN vgv IS NULL OR vgv <= 0 THEN 'vgv_not_positive'
         ELSE 'construction_cost_not_positive' END AS motivo
FROM propostas_raw
WHERE NOT coalesce(id_proposta IS NOT NULL AND vgv > 0 AND custo_construcao > 0, false)"""

CURRENT_PROPOSALS_SQL = f"""
SELECT * FROM propostas_raw
WHERE id_proposta IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_proposta ORDER BY {_NEWEST_FIRST}) = 1"""

CREDIT_KPIS_SQL = f"""
SELECT {_TYPED_SELECT}, {_KPI_SELECT}
FROM propostas_raw WHERE {_ELIGIBLE}"""

IDENTITY_VIOLATIONS_SQL = f"""
WITH k AS ({CREDIT_KPIS_SQL})
SELECT CAST(count(*) FILTER (WHERE abs(custo_total + margem_inicial - vgv) > 0.10) AS BIGINT)
    AS identity_violations
FROM k"""

IDENTITY_VIOLATION_ROWS_SQL = f"""
WITH k AS ({CREDIT_KPIS_SQL})
SELECT id_proposta, vgv, custo_total, margem_inicial,
       custo_total + margem_inicial - vgv AS diferenca
FROM k WHERE abs(custo_total + margem_inicial - vgv) > 0.10"""

PORTFOLIO_BY_SCENARIO_SQL = PROCESSED_PROPOSALS_CTE + f"""
SELECT
    cenario_viabilidade,
    count(*) AS qtd_propostas,
    ROUND(CAST(count(*) AS DOUBLE) * 100.0 / CAST(sum(count(*)) OVER () AS DOUBLE), 1) AS pct_carteira,
    ROUND({_money('vgv')} / 1e6, 2) AS vgv_total_mm,
    ROUND({_money_mean('vgv')} / 1e6, 2) AS vgv_medio_mm,
    ROUND({_money('custo_construcao')} / 1e6, 2) AS custo_construcao_total_mm,
    ROUND({_money('valor_financiamento_pretendido')} / 1e6, 2) AS financiamento_total_mm,
    ROUND({_mean4('margem_pct_vgv')} * 100, 2) AS margem_media_pct,
    ROUND(min(margem_pct_vgv) * 100, 2) AS margem_minima_pct,
    ROUND(max(margem_pct_vgv) * 100, 2) AS margem_maxima_pct,
    ROUND({_mean4('indice_cobertura')}, 3) AS cobertura_media,
    ROUND({_mean4('ltv_sobre_custo_construcao')} * 100, 1) AS ltv_medio_pct,
    ROUND(avg(prazo_obra_meses), 1) AS prazo_medio_meses
FROM p
GROUP BY cenario_viabilidade"""

PORTFOLIO_BY_REGION_SQL = PROCESSED_PROPOSALS_CTE + f"""
SELECT
    regiao_incc,
    count(*) AS qtd_propostas,
    count(DISTINCT uf_obra) AS qtd_ufs,
    count(DISTINCT cidade_obra) AS qtd_cidades,
    ROUND({_money('vgv')} / 1e6, 2) AS vgv_total_mm,
    ROUND({_money_mean('vgv')} / 1e6, 2) AS vgv_medio_mm,
    ROUND({_money('valor_financiamento_pretendido')} / 1e6, 2) AS financiamento_total_mm,
    ROUND({_mean4('margem_pct_vgv')} * 100, 2) AS margem_media_pct,
    ROUND({_mean4('indice_cobertura')}, 3) AS cobertura_media,
    ROUND({_mean4('ltv_sobre_custo_construcao')} * 100, 1) AS ltv_medio_pct,
    ROUND(avg(prazo_obra_meses), 1) AS prazo_medio_meses,
    CAST(count(*) FILTER (WHERE cenario_viabilidade = 'Inviável') AS BIGINT) AS qtd_inviaveis,
    CAST(count(*) FILTER (WHERE cenario_viabilidade = 'Apertado') AS BIGINT) AS qtd_apertados,
    CAST(count(*) FILTER (WHERE cenario_viabilidade = 'Viável') AS BIGINT) AS qtd_viaveis,
    ROUND(CAST(count(*) FILTER (WHERE cenario_viabilidade = 'Inviável') AS DOUBLE) * 100.0
          / CAST(count(*) AS DOUBLE), 1) AS pct_inviaveis
FROM p
GROUP BY regiao_incc"""

RISK_MATRIX_SQL = PROCESSED_PROPOSALS_CTE + f"""
SELECT
    padrao_acabamento,
    cenario_viabilidade,
    count(*) AS qtd_propostas,
    ROUND({_money('vgv')} / 1e6, 2) AS vgv_total_mm,
    ROUND({_money_mean('area_construida_m2')}, 0) AS area_media_m2,
    ROUND(avg(qtd_unidades), 0) AS unidades_medias,
    ROUND(avg(total_pavimentos), 1) AS pavimentos_medios,
    ROUND(avg(vgv / NULLIF(qtd_unidades, 0)) / 1e3, 1) AS ticket_medio_unidade_mil,
    ROUND({_mean4('margem_pct_vgv')} * 100, 2) AS margem_media_pct,
    ROUND({_mean4('indice_cobertura')}, 3) AS cobertura_media,
    ROUND({_mean4('ltv_sobre_custo_construcao')} * 100, 1) AS ltv_medio_pct,
    ROUND(avg(prazo_obra_meses), 1) AS prazo_medio_meses
FROM p
GROUP BY padrao_acabamento, cenario_viabilidade"""

_MONTHLY_CTE = PROCESSED_PROPOSALS_CTE + f""",
monthly AS (
    SELECT
        CAST(date_trunc('month', data_proposta) AS DATE) AS mes_proposta,
        count(*) AS qtd_propostas,
        ROUND({_money('vgv')} / 1e6, 2) AS vgv_total_mm,
        ROUND({_money('valor_financiamento_pretendido')} / 1e6, 2) AS financiamento_total_mm,
        ROUND({_mean4('margem_pct_vgv')} * 100, 2) AS margem_media_pct,
        ROUND({_mean4('indice_cobertura')}, 3) AS cobertura_media,
        CAST(count(*) FILTER (WHERE cenario_viabilidade = 'Viável') AS BIGINT) AS qtd_viaveis,
        CAST(count(*) FILTER (WHERE cenario_viabilidade = 'Apertado') AS BIGINT) AS qtd_apertados,
        CAST(count(*) FILTER (WHERE cenario_viabilidade = 'Inviável') AS BIGINT) AS qtd_inviaveis
    FROM p
    GROUP BY 1
)"""

MONTHLY_ORIGINATION_SQL = _MONTHLY_CTE + """
SELECT *,
    ROUND(sum(vgv_total_mm) OVER (ORDER BY mes_proposta ASC NULLS LAST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)
        AS vgv_acumulado_mm
FROM monthly"""

KPI_SUMMARY_SQL = PROCESSED_PROPOSALS_CTE + f"""
SELECT
    cenario_viabilidade,
    count(*) AS propostas,
    ROUND({_mean4('margem_pct_vgv')} * 100, 1) AS margem_media_pct,
    ROUND({_mean4('indice_cobertura')}, 3) AS cobertura_media,
    ROUND({_mean4('ltv_sobre_custo_construcao')} * 100, 1) AS ltv_medio_pct,
    ROUND(avg(prazo_obra_meses), 1) AS prazo_medio_meses
FROM p
GROUP BY cenario_viabilidade"""

DASHBOARD_SCENARIO_SPLIT_SQL = PROCESSED_PROPOSALS_CTE + """
SELECT cenario_viabilidade, count(*) AS qtd_propostas,
    ROUND(CAST(count(*) AS DOUBLE) * 100.0 / CAST(sum(count(*)) OVER () AS DOUBLE), 1) AS pct_carteira
FROM p GROUP BY cenario_viabilidade"""

DASHBOARD_VGV_BY_REGION_SQL = PROCESSED_PROPOSALS_CTE + f"""
SELECT regiao_incc, ROUND({_money('vgv')} / 1e6, 2) AS vgv_total_mm
FROM p GROUP BY regiao_incc"""

DASHBOARD_CUMULATIVE_VGV_SQL = _MONTHLY_CTE + """
SELECT mes_proposta,
    ROUND(sum(vgv_total_mm) OVER (ORDER BY mes_proposta ASC NULLS LAST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)
        AS vgv_acumulado_mm
FROM monthly"""

DASHBOARD_MARGIN_BY_SCENARIO_SQL = PROCESSED_PROPOSALS_CTE + f"""
SELECT cenario_viabilidade, ROUND({_mean4('margem_pct_vgv')} * 100, 2) AS margem_media_pct
FROM p GROUP BY cenario_viabilidade"""

SCENARIO_PROFILE_SQL = """
SELECT
    cenario_viabilidade,
    count(vgv) AS vgv_count,
    round_even(avg(vgv), 2) AS vgv_mean,
    round_even(min(vgv), 2) AS vgv_min,
    round_even(max(vgv), 2) AS vgv_max,
    count(margem_inicial) AS margem_inicial_count,
    round_even(avg(margem_inicial), 2) AS margem_inicial_mean,
    round_even(min(margem_inicial), 2) AS margem_inicial_min,
    round_even(max(margem_inicial), 2) AS margem_inicial_max
FROM propostas_raw
WHERE cenario_viabilidade IS NOT NULL
GROUP BY cenario_viabilidade"""

SCENARIO_COUNTS_SQL = """
SELECT cenario_viabilidade, count(*) AS qtd_propostas
FROM propostas_raw
WHERE cenario_viabilidade IS NOT NULL
GROUP BY cenario_viabilidade"""

PORTFOLIO_BY_CITY_SQL = PROCESSED_PROPOSALS_CTE + f""",
cities AS (
    SELECT regiao_incc, uf_obra, cidade_obra,
           count(*) AS qtd_propostas,
           sum(CAST(vgv AS DECIMAL(38, 6))) AS vgv_sum,
           ROUND({_money('valor_financiamento_pretendido')} / 1e6, 2) AS financiamento_total_mm,
           ROUND({_mean4('margem_pct_vgv')} * 100, 2) AS margem_media_pct,
           ROUND({_mean4('ltv_sobre_custo_construcao')} * 100, 1) AS ltv_medio_pct,
           CAST(count(*) FILTER (WHERE cenario_viabilidade = 'Inviável') AS BIGINT) AS qtd_inviaveis
    FROM p GROUP BY 1, 2, 3
)
SELECT regiao_incc, uf_obra, cidade_obra, qtd_propostas,
       ROUND(CAST(vgv_sum AS DOUBLE) / 1e6, 2) AS vgv_total_mm,
       ROUND(CAST(vgv_sum AS DOUBLE) * 100.0
             / CAST(sum(vgv_sum) OVER (PARTITION BY regiao_incc) AS DOUBLE), 1) AS pct_vgv_regiao,
       financiamento_total_mm, margem_media_pct, ltv_medio_pct, qtd_inviaveis,
       ROUND(CAST(qtd_inviaveis AS DOUBLE) * 100.0 / CAST(qtd_propostas AS DOUBLE), 1) AS pct_inviaveis
FROM cities"""

IDENTITY_GAP_PROFILE_SQL = PROCESSED_PROPOSALS_CTE + """
SELECT cenario_viabilidade, regiao_incc,
       count(*) AS qtd_propostas,
       count(*) FILTER (WHERE custo_total + margem_inicial - vgv IS NOT NULL) AS qtd_verificaveis,
       count(*) FILTER (WHERE abs(custo_total + margem_inicial - vgv) > 0.10) AS qtd_violacoes,
       ROUND(CAST(count(*) FILTER (WHERE abs(custo_total + margem_inicial - vgv) > 0.10) AS DOUBLE) * 100.0
             / NULLIF(CAST(count(*) FILTER (WHERE custo_total + margem_inicial - vgv IS NOT NULL) AS DOUBLE), 0),
             2) AS pct_violacoes,
       ROUND(max(abs(custo_total + margem_inicial - vgv)), 2) AS maior_diferenca,
       ROUND(CAST(sum(CAST(custo_total + margem_inicial - vgv AS DECIMAL(38, 6))) AS DOUBLE), 2)
           AS diferenca_liquida
FROM p GROUP BY 1, 2"""

_SERVED = f"""
WITH p AS ({PROCESSED_PROPOSALS_SQL})"""

# Rows of the processed proposals and of each portfolio table.
EXPORT_SERVING_TABLES_SQL = _SERVED + """
SELECT 'processed_empreendimentos' AS table_name, count(*) AS rows_written FROM p
UNION ALL SELECT 'analytics_carteira_cenario', count(*) FROM (SELECT DISTINCT cenario_viabilidade FROM p)
UNION ALL SELECT 'analytics_carteira_regiao', count(*) FROM (SELECT DISTINCT regiao_incc FROM p)
UNION ALL SELECT 'analytics_carteira_padrao', count(*)
    FROM (SELECT DISTINCT padrao_acabamento, cenario_viabilidade FROM p)
UNION ALL SELECT 'analytics_pipeline_mensal', count(*)
    FROM (SELECT DISTINCT date_trunc('month', data_proposta) FROM p)"""


def _served(table: str, sql: str, **groups: str) -> str:
    columns = ", ".join(f"{groups.get(c, 'NULL')} AS {c}" for c in (
        "cenario_viabilidade", "regiao_incc", "padrao_acabamento", "mes_proposta"))
    return (f"SELECT '{table}' AS table_name, {columns}, qtd_propostas, vgv_total_mm, margem_media_pct, "
            f"cobertura_media FROM ({sql})")


# The four portfolio tables under each other.
REBUILD_PORTFOLIO_TABLES_SQL = " UNION ALL ".join([
    _served("analytics_carteira_cenario", PORTFOLIO_BY_SCENARIO_SQL, cenario_viabilidade="cenario_viabilidade"),
    _served("analytics_carteira_regiao", PORTFOLIO_BY_REGION_SQL, regiao_incc="regiao_incc"),
    _served("analytics_carteira_padrao", RISK_MATRIX_SQL, padrao_acabamento="padrao_acabamento",
            cenario_viabilidade="cenario_viabilidade"),
    _served("analytics_pipeline_mensal", MONTHLY_ORIGINATION_SQL, mes_proposta="mes_proposta")])


_COMPARED = ["area_construida_m2", "cenario_viabilidade", "cep", "cidade_obra", "custo_construcao", "custo_terreno",
             "data_conclusao_obra", "data_inicio_obra", "data_proposta", "imposto_estimado", "margem_inicial",
             "num_subsolos", "outras_despesas", "padrao_acabamento", "qtd_unidades", "regiao_incc", "total_pavimentos",
             "uf_obra", "valor_financiamento_pretendido", "vgv"]

_CHANGES = ", ".join(f"CASE WHEN v.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)

# Every landing of an id, numbered in time and joined with its neighbours.
PROPOSAL_HISTORY_SQL = f"""
WITH landings AS (
    SELECT * FROM propostas_raw WHERE id_proposta IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_proposta, ingested_at ORDER BY {_NEWEST_FIRST}) = 1
),
versions AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY id_proposta ORDER BY ingested_at) AS INTEGER) AS versao
    FROM landings
)
SELECT v.id_proposta, v.versao, v.ingested_at AS valido_de, a.ingested_at AS valido_ate, v.cenario_viabilidade, v.vgv,
       v.valor_financiamento_pretendido, v.margem_inicial,
       CASE WHEN v.versao = 1 THEN [] ELSE list_filter([{_CHANGES}], lambda c: c IS NOT NULL) END AS colunas_alteradas
FROM versions v
LEFT JOIN versions b ON b.id_proposta = v.id_proposta AND b.versao = v.versao - 1
LEFT JOIN versions a ON a.id_proposta = v.id_proposta AND a.versao = v.versao + 1"""

# For every month, the newest landing of each id before the next month.
PORTFOLIO_POSITION_SQL = f"""
WITH months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(ingested_at)), max(ingested_at), INTERVAL 1 MONTH)) AS DATE)
           AS mes_posicao
    FROM propostas_raw WHERE id_proposta IS NOT NULL
),
known AS (
    SELECT * FROM months JOIN propostas_raw ON ingested_at < mes_posicao + INTERVAL 1 MONTH
    WHERE id_proposta IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mes_posicao, id_proposta ORDER BY {_NEWEST_FIRST}) = 1
)
SELECT mes_posicao, cenario_viabilidade, count(*) AS qtd_propostas, {_money('vgv')} / 1e6 AS vgv_total_mm,
       {_money('custo_construcao')} / 1e6 AS custo_construcao_total_mm,
       {_money('valor_financiamento_pretendido')} / 1e6 AS financiamento_total_mm
FROM known WHERE {_ELIGIBLE} GROUP BY 1, 2"""


def _key(text: str) -> str:
    return f"nfc_normalize(lower(nfc_normalize(trim({text}, ' \t\n\r'))))"


def _changed(column: str) -> str:
    return f"CAST(c.{column} IS DISTINCT FROM r.{column} AS INTEGER)"


# Rows are numbered, since some are repeated.
CONFORM_PROPOSALS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS n FROM propostas_raw),
c AS (
    SELECT r.* REPLACE (
        coalesce(m.cidade_obra, r.cidade_obra) AS cidade_obra, coalesce(m.uf_obra, r.uf_obra) AS uf_obra,
        coalesce(m.regiao_incc, r.regiao_incc) AS regiao_incc,
        coalesce(s.padrao_acabamento, r.padrao_acabamento) AS padrao_acabamento,
        coalesce(v.cenario_viabilidade, r.cenario_viabilidade) AS cenario_viabilidade,
        CASE WHEN regexp_full_match(cep, '[0-9]{{8}}') THEN cep[:5] || '-' || cep[6:] ELSE cep END AS cep)
    FROM r
    LEFT JOIN cidades m ON {_key('m.cidade_obra')} = {_key('r.cidade_obra')}
    LEFT JOIN padroes s ON {_key('s.padrao_acabamento')} = {_key('r.padrao_acabamento')}
    LEFT JOIN cenarios v ON {_key('v.cenario_viabilidade')} = {_key('r.cenario_viabilidade')}
)
SELECT c.* EXCLUDE (n), {" + ".join(map(_changed, ["cidade_obra", "uf_obra", "regiao_incc", "padrao_acabamento",
                                                     "cenario_viabilidade", "cep"]))} AS corrigidas
FROM c JOIN r ON c.n = r.n"""

VALUATION_OUTLIERS_SQL = f"""
WITH processed AS ({PROCESSED_PROPOSALS_SQL}),
priced AS (
    SELECT id_proposta, coalesce(m.regiao_incc, p.regiao_incc) AS region, coalesce(s.padrao_acabamento, p.padrao_acabamento) AS standard,
           CASE WHEN area_construida_m2 > 0 THEN vgv / area_construida_m2 END AS preco_m2,
           CASE WHEN area_construida_m2 > 0 THEN custo_construcao / area_construida_m2 END AS custo_m2
    FROM processed p
    LEFT JOIN cidades m ON {_key('m.cidade_obra')} = {_key('p.cidade_obra')}
    LEFT JOIN padroes s ON {_key('s.padrao_acabamento')} = {_key('p.padrao_acabamento')}
),
centred AS (
    SELECT *, count(preco_m2) OVER peers AS qtd_pares, preco_m2 - median(preco_m2) OVER peers AS price_off,
           custo_m2 - median(custo_m2) OVER peers AS cost_off
    FROM priced WINDOW peers AS (PARTITION BY region, standard)
)
SELECT id_proposta, preco_m2, custo_m2, qtd_pares, price_off / nullif(median(abs(price_off)) OVER peers, 0) AS desvio_preco,
       cost_off / nullif(median(abs(cost_off)) OVER peers, 0) AS desvio_custo
FROM centred WINDOW peers AS (PARTITION BY region, standard)"""
