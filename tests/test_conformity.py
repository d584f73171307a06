"""Registry spelling of landed labels, by hand."""

from __future__ import annotations

import unicodedata

from canteiro.operators.conformity import conform_proposals
from canteiro.schemas import CITIES, SCENARIOS, STANDARDS
from fixtures import PROPOSALS, proposal_row, proposals_df


def registries(spark):
    return (spark.createDataFrame([("São Paulo", "SP", "Sudeste", 1000, 5999, 1.0), ("Recife", "PE", "Nordeste", 50000, 52999, 1.0)],
                                  CITIES),
            spark.createDataFrame([("Médio", *[1.0] * 4, *[1] * 5, *[1.0] * 6)], STANDARDS),
            spark.createDataFrame([("Viável", 1.0, 1.0, 1), ("Inviável", 1.0, 1.0, 1)], SCENARIOS))


def test_labels_take_the_registry_spelling(spark):
    decomposed = unicodedata.normalize("NFD", "São Paulo")
    changes = [
        {"cidade_obra": f" {decomposed.upper()}\t", "uf_obra": None, "cep": "01000123"},       # city, state, code
        {"cidade_obra": "Sao Paulo", "cenario_viabilidade": "Viavel"},                              # an accent matters
        {"cenario_viabilidade": " viÁvel", "padrao_acabamento": "MÉDIO", "cep": "1000123"},
        {"cidade_obra": "recife", "uf_obra": "SP", "regiao_incc": "Sudeste"},
        {"cidade_obra": "Ｒecife", "cenario_viabilidade": "Vi­ável"},                           # other characters
        {"cenario_viabilidade": None, "cep": None, "id_proposta": None},
        {"cenario_viabilidade": None, "cep": None, "id_proposta": None},                            # a repeated row
    ]
    raw = proposals_df(spark, [proposal_row(PROPOSALS[0], vgv=float(i // 6 + i), **c) for i, c in enumerate(changes)])
    result = conform_proposals(raw, *registries(spark))
    assert result.columns == [*raw.columns, "corrigidas"]
    rows = [(r.cidade_obra, r.uf_obra, r.padrao_acabamento, r.cenario_viabilidade, r.cep, r.corrigidas)
            for r in result.orderBy("vgv").collect()]
    assert rows[:5] == [
        ("São Paulo", "SP", "Alto", "Viável", "01000-123", 3), ("Sao Paulo", "SP", "Alto", "Viavel", "01000-001", 0),
        ("São Paulo", "SP", "Médio", "Viável", "1000123", 2), ("Recife", "PE", "Alto", "Viável", "01000-001", 3),
        ("Ｒecife", "SP", "Alto", "Vi­ável", "01000-001", 0)]
    assert rows[5:] == [("São Paulo", "SP", "Alto", None, None, 0)] * 2
    again = conform_proposals(result.drop("corrigidas"), *registries(spark))
    assert again.filter("corrigidas > 0").isEmpty() and again.count() == len(changes)
