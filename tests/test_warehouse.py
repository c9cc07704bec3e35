"""The build's checks on the tables it writes, and their layout."""

import os

import pytest

from ledgerline.plans import facts, warehouse
from ledgerline.plans.checks import Check
from ledgerline.sources import buckets
from ledgerline.sources.tables import RawTables


@pytest.fixture(scope="module")
def tables(spark):
    return RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).all()


def test_bad_row_in_a_built_table_blocks_the_swap(spark, tables, workdir):
    models, out = ["dim_stores", "scan_facts", "sku_scan_totals"], os.path.join(workdir, "tables")
    built = warehouse.nightly_warehouse_build(spark, tables, out, (), models).collect()
    assert {r.status for r in built if r.step == "model"} == {"published"}
    assert {(r.name, r.rows, r.status) for r in built if r.step == "check"} >= {("scan_facts_key", 0, "pass"), ("sku_scan_totals_stores", 0, "pass")}
    before = {m: sorted(os.listdir(os.path.join(out, m))) for m in models}
    sold = tables["scan_data"].filter("units_sold < 0").select("sku", "store_id", "week_ending").distinct().count()
    strict = (Check("units_not_negative", "scan_facts", "bounds", ("units_sold",), (0, 10 ** 9)), Check("has_sku", "sku_scan_totals", "not_null", ("sku",)))
    blocked = {r.name: (r.rows, r.status) for r in warehouse.nightly_warehouse_build(spark, tables, out, (), models, model_checks=strict).collect()}
    assert 0 < blocked["units_not_negative"][0] <= sold and blocked["units_not_negative"][1] == "fail" and blocked["has_sku"] == (0, "pass")
    assert {blocked[m][1] for m in models} == {"blocked"}
    assert {m: sorted(os.listdir(os.path.join(out, m))) for m in models} == before
    with pytest.raises(ValueError, match="single rows"):
        warehouse.nightly_warehouse_build(spark, tables, out, (), models, model_checks=(Check("u", "scan_facts", "unique", ("sku",)),))


def test_facts_in_buckets_join_without_a_shuffle(spark, tables, workdir):
    layout = (warehouse.LAYOUT, 4)
    scans, log = os.path.join(workdir, "scans"), os.path.join(workdir, "log")
    buckets.write_bucketed(tables["scan_data"], scans, *layout)
    buckets.write_bucketed(tables["distribution_log"], log, *layout)
    assert len([f for f in os.listdir(scans) if f.endswith(".parquet")]) <= 4
    read = [buckets.read_bucketed(spark, p, *layout) for p in (log, scans)]
    got = facts.distribution_facts(read[0], tables["stores"], read[1])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(sku" not in plan and "hashpartitioning(store_id" not in plan, plan
    raw = facts.distribution_facts(tables["distribution_log"], tables["stores"], tables["scan_data"])
    assert "hashpartitioning(sku" in raw._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(repr, got.collect())) == sorted(map(repr, raw.collect()))


def test_buckets_follow_the_number_of_scans(spark, tables, workdir, monkeypatch):
    n = tables["scan_data"].count()
    monkeypatch.setattr(warehouse, "MIN_BUCKETS", 2)
    for per_bucket, files in ((n, 2), (n // 5, 5)):
        monkeypatch.setattr(warehouse, "SCANS_PER_BUCKET", per_bucket)
        out = os.path.join(workdir, f"tables-{files}")
        warehouse.nightly_warehouse_build(spark, tables, out, (), ["scan_facts", "distribution_facts"])
        assert len([f for f in os.listdir(os.path.join(out, "scan_facts")) if f.endswith(".parquet")]) == files
        want = facts.distribution_facts(tables["distribution_log"], tables["stores"], tables["scan_data"])
        assert sorted(map(repr, spark.read.parquet(os.path.join(out, "distribution_facts")).collect())) == sorted(map(repr, want.collect()))
