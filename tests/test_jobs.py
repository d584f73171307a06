"""Publishing jobs, stores, export and streaming: gates, reruns, restarts."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from canteiro.operators import proposals as pr
from canteiro.plans import jobs
from canteiro.schemas import PAYLOAD_FILES, RAW_PROPOSALS
from canteiro.sources import proposal_store as ps
from canteiro.sources.tables import read_table
from canteiro.streaming import ingest
from fixtures import PROPOSALS, SERIES, catalog_df, proposal_row, proposals_df


def _land(spark, rows, folder):
    jobs.land_proposals(proposals_df(spark, rows), folder)
    return folder


def _same_rows(a, b):
    """Equal as multisets of rows (columns matched by name)."""
    cols = sorted(a.columns)
    assert cols == sorted(b.columns)

    def key(r):
        return tuple((v is None, str(v)) for v in r)
    return sorted(map(tuple, a.select(cols).collect()), key=key) == \
        sorted(map(tuple, b.select(cols).collect()), key=key)


def test_portfolio_job_publishes_and_reruns_identically(spark, scratch):
    raw = _land(spark, [proposal_row(p) for p in PROPOSALS], f"{scratch}/raw")
    wh = f"{scratch}/wh"
    summary = jobs.run_portfolio_job(spark, raw, wh)
    assert {r.cenario_viabilidade: r.propostas for r in summary.collect()} == \
        {"Viável": 2, "Apertado": 1, "Inviável": 1}
    first = {t: spark.table(t).drop("created_at").collect()
             for t in [jobs.PROCESSED_TABLE, *jobs.PORTFOLIO_TABLES]}
    assert "created_at" in spark.table("analytics_carteira_cenario").columns
    assert "created_at" not in spark.table(jobs.PROCESSED_TABLE).columns
    assert len(first[jobs.PROCESSED_TABLE]) == 4
    (folder,) = glob.glob(f"{wh}/{jobs.PROCESSED_TABLE}/*")
    copy = spark.read.parquet(folder)
    assert _same_rows(copy, spark.table(jobs.PROCESSED_TABLE))
    jobs.run_portfolio_job(spark, raw, wh)
    for t, rows in first.items():
        assert sorted(map(tuple, spark.table(t).drop("created_at").collect())) == sorted(map(tuple, rows))


def test_rejected_rows_are_quarantined(spark, scratch):
    rows = [proposal_row(p) for p in PROPOSALS] + [proposal_row(PROPOSALS[0], id_proposta=None),
                                                   proposal_row(PROPOSALS[1], vgv=0.0)]
    jobs.run_portfolio_job(spark, _land(spark, rows, f"{scratch}/raw"), f"{scratch}/wh")
    reasons = sorted(r.motivo for r in spark.table(jobs.REJECTED_TABLE).collect())
    assert reasons == ["missing_id", "vgv_not_positive"]


def test_underwritten_drafts_land_as_raw_proposals(spark, small_dir, scratch):
    from canteiro.plans import underwriting_queries as uq
    drafts = uq.underwrite_drafts(spark, small_dir)
    jobs.land_underwritten_drafts(drafts, f"{scratch}/landing")
    landed = jobs.read_raw_proposals(spark, f"{scratch}/landing")
    assert landed.count() == drafts.count()
    summary = jobs.run_portfolio_job(spark, f"{scratch}/landing", f"{scratch}/wh")
    assert sum(r.propostas for r in summary.collect()) == drafts.filter("vgv > 0").count()


def test_land_proposals_round_trip_and_order(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "propostas_raw")
    target = f"{scratch}/landing"
    jobs.land_proposals(raw, target)
    jobs.land_proposals(raw, target)  # overwrite, not append
    back = spark.read.schema(RAW_PROPOSALS).parquet(target)
    assert _same_rows(back, raw)
    dates = []
    for f in sorted(glob.glob(f"{target}/part-*.parquet")):
        dates += pq.read_table(f, columns=["data_proposta"]).column(0).to_pylist()
    present = [d for d in dates if d is not None]
    assert present == sorted(present)
    assert all(d is None for d in dates[len(present):])


def _batches_by_landing_time(raw, parts: int):
    cuts = raw.select(F.percentile_approx(F.col("ingested_at").cast("long"),
                                          [i / parts for i in range(1, parts)]).alias("q")).first().q
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("ingested_at").cast("long") > lo
        if hi is not None:
            cond &= F.col("ingested_at").cast("long") <= hi
        out.append(raw.filter(cond))
    return out


def test_upsert_laws(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "propostas_raw")
    expected = pr.processed_proposals(raw)
    split = ps.upsert_batches(spark, _batches_by_landing_time(raw, 3), f"{scratch}/s1")
    assert _same_rows(split, expected)
    # applying a batch again, or an old batch late, changes nothing
    batches = _batches_by_landing_time(raw, 3)
    ps.upsert_batch(spark, batches[2], f"{scratch}/s1")
    ps.upsert_batch(spark, batches[0], f"{scratch}/s1")
    assert _same_rows(ps.processed_view(spark, f"{scratch}/s1"), expected)


def test_upsert_gate_can_refuse_a_batch(spark, scratch):
    store = f"{scratch}/s"
    ps.upsert_batch(spark, proposals_df(spark), store, on_violation="fail")
    before = ps.processed_view(spark, store).collect()
    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    bad = proposals_df(spark, [proposal_row(PROPOSALS[0], ingested_at=late, margem_inicial=1.0)])
    with pytest.raises(ValueError, match="break"):
        ps.upsert_batch(spark, bad, store, on_violation="fail")
    assert sorted(map(tuple, ps.processed_view(spark, store).collect())) == sorted(map(tuple, before))
    ps.upsert_batch(spark, bad, store)  # recorded, then merged
    assert spark.read.parquet(f"{store}/identity_violations").count() == 1


def test_stream_survives_restart(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "propostas_raw")
    landing = f"{scratch}/landing"
    batches = _batches_by_landing_time(raw, 4)
    store, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    for i, b in enumerate(batches[:2]):
        b.write.parquet(f"{landing}/part{i}")
    src = f"{landing}/*"
    ingest.start_proposals_ingest(spark, src, store, ckpt, max_files=1, keep_monthly=True).awaitTermination()
    for i, b in enumerate(batches[2:], start=2):
        b.write.parquet(f"{landing}/part{i}")
    # restart from the same checkpoint: only the new files are read
    ingest.start_proposals_ingest(spark, src, store, ckpt, max_files=1, keep_monthly=True).awaitTermination()
    assert _same_rows(ps.processed_view(spark, store), pr.processed_proposals(raw))
    from canteiro.operators import portfolio as pf
    monthly = spark.read.parquet(ingest.monthly_table_path(store))
    assert _same_rows(monthly, pf.monthly_origination(pr.processed_proposals(raw)))


def _payload_rows(series=None, stamp="20250110_120000", minute=0):
    series = series if series is not None else SERIES
    out = []
    for code, pairs in series.items():
        text = json.dumps([{"data": d, "valor": v} for d, v in pairs])
        out.append((f"landing/sgs/{code}/sgs_{code}_{stamp}.json", code, stamp,
                    dt.datetime(2025, 1, 10, 12, minute, tzinfo=dt.timezone.utc), text))
    return out


def test_macro_job_reports_then_fails(spark, scratch):
    files = f"{scratch}/payloads"
    catalog = f"{scratch}/catalog"
    dup = {**SERIES, 433: SERIES[433] + [("01/01/2023", "0.50")]}
    spark.createDataFrame(_payload_rows(dup), PAYLOAD_FILES).write.parquet(files)
    catalog_df(spark).write.parquet(catalog)
    with pytest.raises(ValueError, match="has_no_duplicates"):
        jobs.run_macro_rates_job(spark, files, catalog, f"{scratch}/store", f"{scratch}/wh")
    failed = {r.name for r in spark.table(jobs.QUALITY_TABLE).collect() if r.status == "FAIL"}
    assert failed == {"processed_bacen_series_has_no_duplicates",
                      "analytics_macro_indicators_has_no_duplicate_months"}


def test_command_line_jobs(spark, small_dir, scratch):
    from canteiro.__main__ import main
    assert main(["land-drafts", small_dir, f"{scratch}/landing"]) == 0
    assert main(["portfolio", f"{scratch}/landing", f"{scratch}/wh"]) == 0
    assert main(["rebuild-portfolio", f"{scratch}/wh"]) == 0
    url = f"jdbc:derby:memory:cli{uuid.uuid4().hex};create=true"
    assert main(["export", url, "--driver", "org.apache.derby.jdbc.EmbeddedDriver"]) == 0
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    assert spark.read.jdbc(url, '"public".processed_empreendimentos', properties=props).count() == \
        spark.table(jobs.PROCESSED_TABLE).count()


def test_violations_can_be_recorded_instead(spark, scratch):
    rows = [proposal_row(PROPOSALS[0], margem_inicial=1.0)] + [proposal_row(p) for p in PROPOSALS[1:]]
    jobs.run_portfolio_job(spark, _land(spark, rows, f"{scratch}/raw"), f"{scratch}/wh", on_violation="record")
    assert [r.id_proposta for r in spark.table(jobs.VIOLATIONS_TABLE).collect()] == ["p1"]
    assert spark.table(jobs.PROCESSED_TABLE).count() == 4


def test_runs_over_published_tables_need_them(spark, scratch):
    for name in (jobs.PROCESSED_TABLE, jobs.PROCESSED_SERIES_TABLE, jobs.MACRO_TABLE):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    with pytest.raises(ValueError, match=jobs.PROCESSED_TABLE):
        jobs.rebuild_portfolio_tables(spark, scratch)
    with pytest.raises(ValueError, match=f"{jobs.PROCESSED_SERIES_TABLE}, {jobs.MACRO_TABLE}"):
        jobs.validate_published_rates(spark, catalog_df(spark), scratch)


def test_small_batches_append_little_and_move_no_stored_rows(spark, scratch):
    store = f"{scratch}/store"
    ps.upsert_batch(spark, proposals_df(spark), store)
    late = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
    batch = proposals_df(spark, [proposal_row(PROPOSALS[0], ingested_at=late, cep="01000-999", margem_inicial=1.0)])
    for appended in (1, 0):
        assert ps.upsert_batch(spark, batch, store)["versions_appended"] == appended
    assert spark.read.parquet(f"{store}/identity_violations").count() == 1
    assert spark.read.parquet(f"{store}/versions").count() == len(PROPOSALS) + 1
    current = ps.read_versions(spark, store)
    assert current.count() == len(PROPOSALS) and current.filter("cep = '01000-999'").count() == 1
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and f"SelectedBucketsCount: {ps.BUCKETS} out of {ps.BUCKETS}" in plan
