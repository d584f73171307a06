"""Proposal versions and past positions, worked out by hand."""

from __future__ import annotations

import datetime as dt

from canteiro.operators import portfolio as pf
from canteiro.operators import proposals as pr
from canteiro.operators.history import portfolio_position, proposal_history
from canteiro.plans import proposal_queries
from canteiro.sources.tables import read_table
from fixtures import PROPOSALS, proposal_row, proposals_df

P1, P2, P3, P4 = PROPOSALS


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def landings(spark):
    """One proposal revised twice (landing out of order), one made ineligible, one late."""
    return proposals_df(spark, [
        proposal_row(P1, at("2024-04-02"), vgv=9e6, cenario_viabilidade="Apertado"),
        proposal_row(P1, at("2024-01-31T23:59:59")),
        proposal_row(P1, at("2024-01-31T23:59:59")),
        proposal_row(P1, at("2024-04-20"), vgv=9e6, cenario_viabilidade="Apertado", cep=None),
        proposal_row(P2, at("2024-02-01"), valor_financiamento_pretendido=None),
        proposal_row(P2, at("2024-05-01"), vgv=0.0),
        proposal_row(P4, at("2024-06-10")),
        proposal_row(P3, at("2024-08-01"), id_proposta=None),
    ])


def test_versions_have_validity_and_changes(spark):
    rows = proposal_history(landings(spark)).orderBy("id_proposta", "versao").collect()
    utc = [(r.id_proposta, r.versao, r.valido_ate is None, r.vgv, r.cenario_viabilidade, r.colunas_alteradas) for r in rows]
    assert utc == [
        ("p1", 1, False, 10e6, "Viável", []),
        ("p1", 2, False, 9e6, "Apertado", ["cenario_viabilidade", "vgv"]),
        ("p1", 3, True, 9e6, "Apertado", ["cep"]),
        ("p2", 1, False, 20e6, "Apertado", []),
        ("p2", 2, True, 0.0, "Apertado", ["valor_financiamento_pretendido", "vgv"]),
        ("p4", 1, True, 40e6, "Viável", [])]
    assert all(a.valido_ate == b.valido_de for a, b in zip(rows, rows[1:]) if a.id_proposta == b.id_proposta)


def test_open_versions_are_the_current_proposals(spark, odd_dir):
    raw = read_table(spark, odd_dir, "propostas_raw")
    columns = ["id_proposta", "ingested_at", "vgv", "cenario_viabilidade", "margem_inicial"]
    open_versions = (proposal_history(raw).filter("valido_ate is null").withColumnRenamed("valido_de", "ingested_at")
                     .select(*columns))
    current = pr.current_proposals(raw).select(*columns)
    assert open_versions.exceptAll(current).isEmpty() and current.exceptAll(open_versions).isEmpty()


def test_each_month_knows_only_what_had_landed(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        found = {(str(r.mes_posicao)[:7], r.cenario_viabilidade): tuple(r)[2:] for r in portfolio_position(landings(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    p1, p1_revised, p2, p4 = (1, 10.0, 4.5, 3.15), (1, 9.0, 4.5, 3.15), (1, 20.0, 12.0, None), (1, 40.0, 16.0, 12.0)
    assert found == {
        ("2024-01", "Viável"): p1, ("2024-02", "Viável"): p1, ("2024-03", "Viável"): p1,
        ("2024-02", "Apertado"): p2, ("2024-03", "Apertado"): p2,
        ("2024-04", "Apertado"): (2, 29.0, 16.5, 3.15),
        ("2024-05", "Apertado"): p1_revised, ("2024-06", "Apertado"): p1_revised, ("2024-06", "Viável"): p4}


def test_last_position_is_the_portfolio(spark, odd_dir):
    rows = proposal_queries.portfolio_position(spark, odd_dir).collect()
    last = max(r.mes_posicao for r in rows)
    position = {r.cenario_viabilidade: (r.qtd_propostas, round(r.vgv_total_mm, 2)) for r in rows if r.mes_posicao == last}
    now = pf.portfolio_by_scenario(pr.processed_proposals(read_table(spark, odd_dir, "propostas_raw")))
    assert position == {r.cenario_viabilidade: (r.qtd_propostas, r.vgv_total_mm) for r in now.collect()}


def test_empty_landing(spark):
    nothing = landings(spark).limit(0)
    assert proposal_history(nothing).count() == portfolio_position(nothing).count() == 0
