"""Declared schemas of every landed table and of the processed outputs.

Inputs are always read with these schemas, never inferred, so a file whose
columns drift fails at the scan instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STRING = T.StringType()
DOUBLE = T.DoubleType()
LONG = T.LongType()
INT = T.IntegerType()
DATE = T.DateType()
TS = T.TimestampType()
TS_NTZ = T.TimestampNTZType()

# Landed proposal record (one row per landing of a proposal).
RAW_PROPOSALS = _schema(
    ("id_proposta", STRING),
    ("data_proposta", TS_NTZ),
    ("cep", STRING),
    ("cidade_obra", STRING),
    ("uf_obra", STRING),
    ("regiao_incc", STRING),
    ("padrao_acabamento", STRING),
    ("cenario_viabilidade", STRING),
    ("area_construida_m2", DOUBLE),
    ("qtd_unidades", LONG),
    ("total_pavimentos", LONG),
    ("num_subsolos", LONG),
    ("data_inicio_obra", TS_NTZ),
    ("data_conclusao_obra", TS_NTZ),
    ("vgv", DOUBLE),
    ("custo_terreno", DOUBLE),
    ("custo_construcao", DOUBLE),
    ("outras_despesas", DOUBLE),
    ("imposto_estimado", DOUBLE),
    ("valor_financiamento_pretendido", DOUBLE),
    ("margem_inicial", DOUBLE),
    ("ingested_at", TS),
)

# Typed proposal columns in processed order, with their processed types.
TYPED_PROPOSALS = _schema(
    ("id_proposta", STRING),
    ("cep", STRING),
    ("cidade_obra", STRING),
    ("uf_obra", STRING),
    ("regiao_incc", STRING),
    ("padrao_acabamento", STRING),
    ("cenario_viabilidade", STRING),
    ("area_construida_m2", DOUBLE),
    ("qtd_unidades", INT),
    ("total_pavimentos", INT),
    ("num_subsolos", INT),
    ("data_proposta", DATE),
    ("data_inicio_obra", DATE),
    ("data_conclusao_obra", DATE),
    ("vgv", DOUBLE),
    ("custo_terreno", DOUBLE),
    ("custo_construcao", DOUBLE),
    ("outras_despesas", DOUBLE),
    ("imposto_estimado", DOUBLE),
    ("valor_financiamento_pretendido", DOUBLE),
    ("margem_inicial", DOUBLE),
)

KPI_COLUMNS = [
    "custo_total",
    "prazo_obra_meses",
    "margem_pct_vgv",
    "indice_cobertura",
    "ltv_sobre_custo_construcao",
]

# City registry: state, region, postal prefix range and assignment weight.
CITIES = _schema(
    ("cidade_obra", STRING),
    ("uf_obra", STRING),
    ("regiao_incc", STRING),
    ("cep_prefixo_min", INT),
    ("cep_prefixo_max", INT),
    ("peso", DOUBLE),
)

# Finishing standards: price, unit size and floor ranges, cost ratios.
STANDARDS = _schema(
    ("padrao_acabamento", STRING),
    ("preco_m2_min", DOUBLE),
    ("preco_m2_max", DOUBLE),
    ("area_unidade_min", DOUBLE),
    ("area_unidade_max", DOUBLE),
    ("unidades_andar_min", INT),
    ("unidades_andar_max", INT),
    ("teto_pavimentos", INT),
    ("subsolos_min", INT),
    ("subsolos_max", INT),
    ("imposto_pct_min", DOUBLE),
    ("imposto_pct_max", DOUBLE),
    ("despesas_pct_min", DOUBLE),
    ("despesas_pct_max", DOUBLE),
    ("terreno_pct_min", DOUBLE),
    ("terreno_pct_max", DOUBLE),
)

# Viability scenarios: construction-cost band and assignment weight.
SCENARIOS = _schema(
    ("cenario_viabilidade", STRING),
    ("construcao_pct_min", DOUBLE),
    ("construcao_pct_max", DOUBLE),
    ("peso", INT),
)

# Days other than weekends on which no daily rate applies.
HOLIDAYS = _schema(
    ("data_feriado", DATE),
    ("nome", STRING),
)

# Underwriting drafts: the inputs of a proposal before sizing and costing.
DRAFTS = _schema(
    ("id_rascunho", LONG),
    ("data_proposta", DATE),
    ("cidade_obra", STRING),
    ("padrao_acabamento", STRING),
    ("cenario_viabilidade", STRING),
    ("area_construida_m2", DOUBLE),
    ("area_unidade_m2", DOUBLE),
    ("unidades_por_andar", LONG),
    ("preco_m2", DOUBLE),
    ("pct_terreno", DOUBLE),
    ("pct_construcao", DOUBLE),
    ("pct_outras", DOUBLE),
    ("pct_imposto", DOUBLE),
    ("ltv", DOUBLE),
    ("dias_ate_inicio", INT),
    ("meses_planejados", INT),
)

# Configured rate series.
SERIES_CATALOG = _schema(
    ("code", LONG),
    ("name", STRING),
    ("description", STRING),
    ("start_date", STRING),
    ("end_date", STRING),
    ("frequency", STRING),
)

# One landed payload file per row: the whole series as of its extraction.
PAYLOAD_FILES = _schema(
    ("caminho", STRING),
    ("series_code", LONG),
    ("extraction_timestamp", STRING),
    ("modificado_em", TS),
    ("payload", STRING),
)

# One observation per row of a landed snapshot.
SNAPSHOT_ROWS = _schema(
    ("data", STRING),
    ("valor", STRING),
    ("series_code", LONG),
    ("series_name", STRING),
    ("source", STRING),
    ("extraction_timestamp", STRING),
)

# Elements of a payload: JSON objects with text date and text value.
PAYLOAD_ELEMENTS = T.ArrayType(_schema(("data", STRING), ("valor", STRING)))

TABLES = {
    "propostas_raw": RAW_PROPOSALS,
    "cidades": CITIES,
    "feriados": HOLIDAYS,
    "padroes": STANDARDS,
    "cenarios": SCENARIOS,
    "rascunhos": DRAFTS,
    "series_catalogo": SERIES_CATALOG,
    "sgs_payloads": PAYLOAD_FILES,
    "sgs_snapshots": SNAPSHOT_ROWS,
}
