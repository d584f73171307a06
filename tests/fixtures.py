"""Small hand-built inputs with values worked out by hand.

Every name, id, city and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from canteiro.schemas import RAW_PROPOSALS, SERIES_CATALOG, SNAPSHOT_ROWS

K = 1000.0
_LAND = dt.datetime(2024, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

_CITY = {"São Paulo": ("SP", "Sudeste"), "Campinas": ("SP", "Sudeste"),
         "Recife": ("PE", "Nordeste"), "Rio de Janeiro": ("RJ", "Sudeste")}


def _d(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# id, city, standard, scenario, proposed, start, end, area, units, floors,
# then VGV, land, construction, other, tax, financing, margin in thousands of BRL.
PROPOSALS = [
    ("p1", "São Paulo", "Alto", "Viável", "2024-01-10", "2024-01-31", "2025-08-01", 2000, 20, 10,
     10000, 1500, 4500, 1000, 500, 3150, 2500),
    ("p2", "Campinas", "Médio", "Apertado", "2024-01-25", "2024-03-01", "2026-03-31", 4000, 50, 10,
     20000, 3000, 12000, 2000, 1000, 9600, 2000),
    ("p3", "Recife", "Econômico", "Inviável", "2024-03-05", "2024-05-15", "2026-11-14", 1500, 40, 5,
     5000, 600, 4000, 400, 250, 2400, -250),
    ("p4", "Rio de Janeiro", "Alto", "Viável", "2024-03-20", "2024-06-01", "2027-06-01", 6000, 50, 15,
     40000, 6000, 16000, 4000, 2400, 12000, 11600),
]


def proposal_row(spec, ingested_at=_LAND, **changes):
    (pid, city, std, scen, prop, start, end, area, units, floors,
     vgv, land, cons, other, tax, fin, margin) = spec
    uf, region = _CITY[city]
    row = {
        "id_proposta": pid, "data_proposta": _d(prop), "cep": "01000-001", "cidade_obra": city,
        "uf_obra": uf, "regiao_incc": region, "padrao_acabamento": std,
        "cenario_viabilidade": scen, "area_construida_m2": float(area), "qtd_unidades": units,
        "total_pavimentos": floors, "num_subsolos": 1, "data_inicio_obra": _d(start),
        "data_conclusao_obra": _d(end), "vgv": vgv * K, "custo_terreno": land * K,
        "custo_construcao": cons * K, "outras_despesas": other * K, "imposto_estimado": tax * K,
        "valor_financiamento_pretendido": fin * K, "margem_inicial": margin * K,
        "ingested_at": ingested_at,
    }
    row.update(changes)
    return tuple(row[f.name] for f in RAW_PROPOSALS.fields)


def proposals_df(spark, rows=None):
    rows = rows if rows is not None else [proposal_row(p) for p in PROPOSALS]
    return spark.createDataFrame(rows, RAW_PROPOSALS)


CATALOG = [
    (11, "selic_diaria", "Taxa Selic diaria", "01/01/2023", "31/12/2024", "daily"),
    (433, "ipca_mensal", "IPCA variacao mensal", "01/01/2023", "31/12/2024", "monthly"),
    (192, "incc_mensal", "INCC geral variacao mensal", "01/01/2023", "31/12/2024", "monthly"),
]

SERIES = {
    11: [("02/01/2023", "0.05"), ("03/01/2023", "0,05"), ("04/01/2023", "0.05"),
         ("01/02/2023", "0.04"), ("01/03/2023", "0.03")],
    433: [("01/01/2023", "0.50"), ("01/02/2023", "-0,10"), ("01/04/2023", "0.20")],
    192: [("01/01/2023", "0.46")],
}

STAMP = "20250110_120000"


def catalog_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else CATALOG, SERIES_CATALOG)


def snapshot_rows(series=None, stamp=STAMP):
    series = series if series is not None else SERIES
    names = {c[0]: c[1] for c in CATALOG}
    return [(d, v, code, names.get(code, f"serie_{code}"), "BACEN_SGS", stamp)
            for code, pairs in series.items() for d, v in pairs]


def snapshots_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else snapshot_rows(), SNAPSHOT_ROWS)
