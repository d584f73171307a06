"""Chart datasets over the hand-built proposals, with values worked out by hand."""

from __future__ import annotations

import pytest

from canteiro.operators import portfolio as pf
from canteiro.operators import proposals as pr
from fixtures import proposals_df


@pytest.fixture(scope="module")
def processed(spark):
    return pr.credit_kpis(proposals_df(spark))


def test_share_of_proposals_by_scenario(processed):
    rows = [tuple(r) for r in pf.dashboard_scenario_split(processed).collect()]
    assert rows[0] == ("Viável", 2, 50.0)
    assert sorted(rows[1:]) == [("Apertado", 1, 25.0), ("Inviável", 1, 25.0)]


def test_vgv_by_region(processed):
    assert [tuple(r) for r in pf.dashboard_vgv_by_region(processed).collect()] == [("Sudeste", 70.0), ("Nordeste", 5.0)]


def test_cumulative_vgv(processed):
    rows = [(r.mes_proposta.isoformat()[:10], r.vgv_acumulado_mm) for r in pf.dashboard_cumulative_vgv(processed).collect()]
    assert rows == [("2024-01-01", 30.0), ("2024-03-01", 75.0)]


def test_mean_margin_by_scenario(processed):
    rows = [tuple(r) for r in pf.dashboard_margin_by_scenario(processed).collect()]
    # the margins of the two viable proposals are 25 % and 29 % of their VGV
    assert rows == [("Viável", 27.0), ("Apertado", 10.0), ("Inviável", -5.0)]
