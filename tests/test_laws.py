"""Laws the reports obey on the tables with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from canteiro.operators import portfolio as pf
from canteiro.operators import proposals as pr
from canteiro.sources.tables import read_table


def test_city_shares_add_up_per_region(spark, odd_dir):
    processed = pr.processed_proposals(read_table(spark, odd_dir, "propostas_raw"))
    cities = pf.portfolio_by_city(processed)
    shares = cities.groupBy("regiao_incc").agg(F.sum("pct_vgv_regiao").alias("s"),
                                              F.count(F.lit(1)).alias("n")).collect()
    for r in shares:
        assert abs(r.s - 100.0) <= 0.05 * r.n + 1e-9  # each share is rounded to 0.1
    assert cities.agg(F.sum("qtd_propostas")).first()[0] == processed.count()


def test_identity_profile_agrees_with_the_gate(spark, odd_dir):
    processed = pr.processed_proposals(read_table(spark, odd_dir, "propostas_raw"))
    profile = pr.identity_gap_profile(processed)
    assert profile.agg(F.sum("qtd_violacoes")).first()[0] == \
        pr.identity_violations(processed).first().identity_violations
