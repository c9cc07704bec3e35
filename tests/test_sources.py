"""Sources, sinks and streams: exact round trips, resume semantics and restarts."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.sources import copy as copying
from ledgerline.sources import delimited, folders
from ledgerline.sources.staging import order_lines
from ledgerline.streaming import feeds

TS = dt.datetime


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_delimited_round_trip_keeps_text_byte_for_byte(spark, workdir):
    # Made-up rows with awkward text: tabs, newlines, backslashes, blanks and padding.
    schema = "id string, note string, amount decimal(10,2), day date, flag boolean"
    rows = [("a", "tab\there", Decimal("1.50"), dt.date(2024, 1, 2), True),
            ("b", "line\nbreak \\N and \\t", None, None, None),
            ("c", "", Decimal("-0.01"), dt.date(2024, 2, 29), False),
            ("d", "  padded  ", Decimal("0.00"), dt.date(2024, 3, 1), True),
            ("d", "  padded  ", Decimal("0.00"), dt.date(2024, 3, 1), True)]
    df = spark.createDataFrame(rows, schema).repartition(2)
    delimited.write_delimited(df, f"{workdir}/t")
    report = delimited.load_delimited(spark, {"t": f"{workdir}/t"}, {"t": df.schema}, f"{workdir}/out").first()
    assert (report.rows_read, report.rows_loaded, report.rows_rejected, report.loaded) == (5, 5, 0, True)
    assert _rows(spark.read.parquet(f"{workdir}/out/t")) == sorted(rows)


def test_delimited_rejects_whole_file_on_a_bad_field(spark, workdir):
    os.makedirs(f"{workdir}/bad")
    with open(f"{workdir}/bad/part-0.txt", "w") as fh:
        fh.write("id\tamount\nx\t1.00\ny\tnot-a-number\n")
    with open(f"{workdir}/bad/part-1.txt", "w") as fh:
        fh.write("id\tamount\nz\t2.00\textra\n")
    schema = spark.createDataFrame([], "id string, amount decimal(10,2), missing int").schema
    r = delimited.load_delimited(spark, {"bad": f"{workdir}/bad"}, {"bad": schema}, f"{workdir}/out").first()
    assert (r.rows_read, r.rows_loaded, r.rows_rejected, r.loaded) == (3, 0, 3, False)
    assert not os.path.exists(f"{workdir}/out/bad")


def test_copy_resume_and_reconcile(spark, workdir):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([("u",)], "y string")
    first = {r.table_name: r for r in copying.copy_tables(spark, {"a": a, "b": b}, workdir).collect()}
    assert first["a"].status == "copied" and first["a"].target_rows == 3
    again = {r.table_name: r.status for r in copying.copy_tables(spark, {"a": a, "b": b}, workdir, resume=True).collect()}
    assert again == {"a": "skipped", "b": "skipped"}
    broken = spark.read.parquet(f"{workdir}/a").withColumn("x", F.assert_true(F.lit(False)))
    res = {r.table_name: r for r in copying.copy_tables(spark, {"a": broken, "b": b}, workdir).collect()}
    assert res["a"].status == "failed" and res["b"].status == "copied"
    assert spark.read.parquet(f"{workdir}/a").count() == 3
    kept = [d for d in os.listdir(workdir) if d.startswith("_replaced-")]
    assert [os.listdir(f"{workdir}/{d}") for d in kept] == [["b"]]
    target = {"a": spark.read.parquet(f"{workdir}/a"), "c": b}
    rec = {r.table_name: (r.source_rows, r.target_rows, r.mismatch)
           for r in copying.reconcile_row_counts({"a": a, "b": b}, target).collect()}
    assert rec == {"a": (3, 3, False), "b": (1, None, True), "c": (None, 1, True), "ALL": (4, 4, True)}


def test_a_failed_swap_puts_every_table_back(spark, workdir):
    def write(name, value):
        spark.createDataFrame([(value,)], "x int").write.parquet(f"{workdir}/{name}")
    for name, value in (("a", 1), ("b", 2), ("new/a", 10)):
        write(name, value)
    moves = [(f"{workdir}/new/{t}", f"{workdir}/{t}") for t in ("a", "b")]      # new/b was never written
    with pytest.raises(Exception):
        folders.swap_in(spark, moves, f"{workdir}/old")
    assert [spark.read.parquet(f"{workdir}/{t}").first().x for t in ("a", "b", "new/a")] == [1, 2, 10]
    write("new/b", 20)
    folders.swap_in(spark, moves, f"{workdir}/old")
    assert [spark.read.parquet(f"{workdir}/{t}").first().x for t in ("a", "b", "old/a", "old/b")] == [10, 20, 1, 2]


def test_order_lines_flatten_without_dropping(spark, sf001):
    po = spark.read.parquet(f"{sf001}/purchase_orders.parquet")
    total = po.select(F.sum(F.size("lines"))).first()[0]
    assert order_lines(po).count() == total


EVENTS = ("event_id string, event_type string, order_id string, occurred_at timestamp_ntz, "
          "received_at timestamp_ntz, amount decimal(10,2), processing_fee decimal(10,2), platform_fee decimal(10,2)")


def test_event_streams_survive_restart_without_duplicates(spark, workdir):
    src, sink, ckpt = f"{workdir}/src", f"{workdir}/sink", f"{workdir}/ckpt"
    e1 = [("e1", "order_created", "o1", TS(2024, 1, 1, 10, 5), TS(2024, 1, 1, 10, 6), Decimal("10"), None, None),
          ("e2", "payment_captured", "o1", TS(2024, 1, 1, 10, 7), TS(2024, 1, 1, 10, 8), Decimal("10"),
           Decimal("0.30"), Decimal("0.10"))]
    # The second file redelivers e2 and brings a late refund for the first hour.
    e2 = [e1[1], ("e3", "refund_issued", "o1", TS(2024, 1, 1, 10, 50), TS(2024, 1, 3), Decimal("4"), None, None)]
    spark.createDataFrame(e1, EVENTS).coalesce(1).write.parquet(f"{src}/f1")
    feeds.run_event_intake(spark, f"{src}/*", f"{sink}/intake", f"{ckpt}/intake")
    feeds.run_web_revenue(spark, f"{src}/*", f"{sink}/rev", f"{ckpt}/rev")
    spark.createDataFrame(e2, EVENTS).coalesce(1).write.parquet(f"{src}/f2")
    for _ in range(2):  # a restart with nothing new must change nothing
        feeds.run_event_intake(spark, f"{src}/*", f"{sink}/intake", f"{ckpt}/intake")
        feeds.run_web_revenue(spark, f"{src}/*", f"{sink}/rev", f"{ckpt}/rev")
    log = {r.event_id: r.n_deliveries for r in feeds.event_intake_result(spark, f"{sink}/intake").collect()}
    assert log == {"e1": 1, "e2": 2, "e3": 1}
    hour = feeds.web_revenue_result(spark, f"{sink}/rev").collect()
    assert len(hour) == 1
    h = hour[0]
    assert (h.orders, h.gross, h.fees, h.refunds, h.net) == (1, Decimal("10.00"), Decimal("0.40"), Decimal("4.00"),
                                                             Decimal("5.60"))


def test_scan_stream_restatement_replaces_earlier_version(spark, workdir):
    schema = ("sku string, store_id string, week_ending date, units_sold int, dollars_sold decimal(10,2), "
              "received_at timestamp_ntz")
    w = dt.date(2024, 1, 6)
    b1 = [("A", "S1", w, 5, Decimal("10"), TS(2024, 1, 8)), ("A", "S2", w, 1, Decimal("2"), TS(2024, 1, 8))]
    b2 = [("A", "S1", w, 7, Decimal("14"), TS(2024, 2, 1)), b1[1]]
    src = f"{workdir}/scans"
    spark.createDataFrame(b1, schema).coalesce(1).write.parquet(f"{src}/f1")
    feeds.run_scan_totals(spark, f"{src}/*", f"{workdir}/sink", f"{workdir}/ckpt")
    spark.createDataFrame(b2, schema).coalesce(1).write.parquet(f"{src}/f2")
    feeds.run_scan_totals(spark, f"{src}/*", f"{workdir}/sink", f"{workdir}/ckpt")
    r = feeds.scan_totals_result(spark, f"{workdir}/sink").first()
    assert (r.sku, r.units, r.dollars) == ("A", 8, Decimal("16.00"))


def test_guarded_delete_writes_kept_rows_or_refuses(spark, workdir):
    from ledgerline.sources.maintenance import guarded_scan_delete
    as_of = dt.date(2024, 6, 29)
    stores = spark.createDataFrame([("S1", "R1"), ("S2", "R1"), ("S3", "R2"), ("S4", "R3")],
                                   "store_id string, retailer_id string")
    weeks = [as_of - dt.timedelta(days=7 * i) for i in range(10)]
    rows = [(s, w, Decimal("100.00")) for s in ("S1", "S2", "S3") for w in weeks]
    rows += [("S1", as_of - dt.timedelta(days=400), Decimal("999.00")), ("S3", weeks[0], None)]
    scans = spark.createDataFrame(rows, "store_id string, week_ending date, dollars_sold decimal(10,2)")
    # S1 loses its last week: 100 of R1's 2,000 of recent revenue, 5%.
    cutoffs = spark.createDataFrame([("S1", weeks[1])], "store_id string, cutoff date")
    out = os.path.join(workdir, "kept")
    impact = {r.retailer_id: r for r in guarded_scan_delete(scans, cutoffs, stores, out, as_of, 0.06).collect()}
    assert impact["R1"].lost == Decimal("100.00") and impact["R1"].revenue == Decimal("2000.00")
    assert impact["R3"].revenue == 0 and impact["R3"].share == 0.0 and not impact["R1"].refused
    kept = spark.read.parquet(out)
    assert kept.count() == len(rows) - 1
    assert kept.filter("store_id = 'S1' AND week_ending > DATE '2024-06-22'").count() == 0
    refused_out = os.path.join(workdir, "refused")
    impact = guarded_scan_delete(scans, cutoffs, stores, refused_out, as_of, 0.04).collect()
    assert all(r.refused for r in impact) and not os.path.exists(refused_out)


def test_nightly_build_publishes_only_behind_a_passing_gate(spark, workdir):
    from ledgerline.plans import checks, facts, warehouse
    from ledgerline.sources.tables import RawTables
    tables = RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).all()
    passing = (checks.Check("stores_id_not_null", "stores", "not_null", ("store_id",)),)
    failing = passing + (checks.Check("shipments_carrier_not_null", "shipments", "not_null", ("carrier",)),)
    models = ["scan_facts", "dim_stores", "sku_scan_totals"]
    blocked = warehouse.nightly_warehouse_build(spark, tables, os.path.join(workdir, "a"), failing, models).collect()
    assert [r.status for r in blocked if r.step == "model"] == ["blocked"] * 3
    assert not os.path.exists(os.path.join(workdir, "a"))
    out = os.path.join(workdir, "b")
    built = warehouse.nightly_warehouse_build(spark, tables, out, passing, models, parallelism=3).collect()
    published = [(r.name, r.rows) for r in built if r.step == "model"]
    assert [n for n, _ in published] == models
    assert dict(published)["scan_facts"] == facts.scan_facts(tables["scan_data"]).count()
    assert spark.read.parquet(os.path.join(out, "dim_stores")).count() == dict(published)["dim_stores"]
    # A model that fails leaves every published table as it was.
    broken = dict(tables, stores=tables["stores"].withColumn("store_id", F.raise_error(F.lit("broken")).cast("string")))
    before = sorted(os.listdir(os.path.join(out, "scan_facts")))
    with pytest.raises(Exception, match="broken"):
        warehouse.nightly_warehouse_build(spark, broken, out, (), models)
    assert sorted(os.listdir(os.path.join(out, "scan_facts"))) == before


def test_partitioned_scan_merge_rewrites_only_touched_months(spark, workdir):
    from ledgerline.sources import maintenance
    schema = ("sku string, store_id string, week_ending date, units_sold int, dollars_sold decimal(10,2), "
              "received_at timestamp_ntz")
    jan, mar = dt.date(2024, 1, 6), dt.date(2024, 3, 2)
    first = [("A", "S1", jan, 5, Decimal("10.00"), TS(2024, 1, 8)), ("A", "S1", mar, 7, None, TS(2024, 3, 4)),
             ("B", "S1", mar, -1, Decimal("2.00"), TS(2024, 3, 4))]
    # A restatement of March, an older version arriving late, and an exact repeat.
    second = [("A", "S1", mar, 8, Decimal("16.00"), TS(2024, 3, 9)), ("B", "S1", mar, 3, None, TS(2024, 3, 1)),
              ("B", "S1", mar, -1, Decimal("2.00"), TS(2024, 3, 4))]
    table = os.path.join(workdir, "table")
    maintenance.apply_scan_batch(spark, table, spark.createDataFrame(first, schema), os.path.join(workdir, "s0"))
    jan_dir = [d for d in os.listdir(os.path.join(table, "current")) if d.startswith("week_month=2024-01")][0]
    jan_files = sorted(os.listdir(os.path.join(table, "current", jan_dir)))
    for i in (1, 2):
        maintenance.apply_scan_batch(spark, table, spark.createDataFrame(second, schema), os.path.join(workdir, f"s{i}"))
    got = _rows(maintenance.read_current_scans(spark, table))
    assert got == [("A", "S1", jan, 5, Decimal("10.00"), TS(2024, 1, 8), 1),
                   ("A", "S1", mar, 8, Decimal("16.00"), TS(2024, 3, 9), 2),
                   ("B", "S1", mar, -1, Decimal("2.00"), TS(2024, 3, 4), 2)]
    assert sorted(os.listdir(os.path.join(table, "current", jan_dir))) == jan_files
    at_once = os.path.join(workdir, "at-once")
    maintenance.apply_scan_batch(spark, at_once, spark.createDataFrame(first + second, schema), os.path.join(workdir, "s3"))
    assert _rows(maintenance.read_current_scans(spark, at_once)) == got


def test_scan_merge_writes_merged_months_once(spark, workdir):
    from ledgerline.sources import maintenance
    schema = ("sku string, store_id string, week_ending date, units_sold int, dollars_sold decimal(10,2), "
              "received_at timestamp_ntz")
    jan, mar = dt.date(2024, 1, 6), dt.date(2024, 3, 2)
    table = os.path.join(workdir, "table")
    batches = [[], [("A", "S1", jan, 5, None, TS(2024, 1, 8)), ("A", "S1", mar, 7, None, TS(2024, 3, 4))],
               [("A", "S1", mar, 8, None, TS(2024, 3, 9)), (None, "S1", None, 1, None, TS(2024, 3, 9))], []]
    for i, batch in enumerate(batches):
        maintenance.apply_scan_batch(spark, table, spark.createDataFrame(batch, schema), os.path.join(workdir, f"s{i}"))
    assert {tuple(r) for r in maintenance.read_current_scans(spark, table).collect()} == {
        ("A", "S1", jan, 5, None, TS(2024, 1, 8), 1), ("A", "S1", mar, 8, None, TS(2024, 3, 9), 2),
        (None, "S1", None, 1, None, TS(2024, 3, 9), 1)}
    # The files merged in staging are the table's files now, and the month they replace is kept beside them.
    staged = os.path.join(workdir, "s2")
    assert [d for d in os.listdir(os.path.join(staged, "merged")) if d.startswith("week_month=")] == []
    assert os.listdir(os.path.join(staged, "merged-replaced")) == ["week_month=2024-03-01"]


def test_scan_merge_resumes_after_a_stop_at_each_write(spark, workdir, monkeypatch):
    from ledgerline.sources import maintenance
    schema = ("sku string, store_id string, week_ending date, units_sold int, dollars_sold decimal(10,2), "
              "received_at timestamp_ntz")
    jan, mar = dt.date(2024, 1, 6), dt.date(2024, 3, 2)
    first = spark.createDataFrame([("A", "S1", jan, 5, None, TS(2024, 1, 8)), ("A", "S1", mar, 7, None, TS(2024, 3, 4)),
                                   ("A", "S1", None, 2, None, TS(2024, 3, 4))], schema)
    second = spark.createDataFrame([("A", "S1", mar, 8, None, TS(2024, 3, 9)), ("B", "S1", jan, 1, None, TS(2024, 3, 9)),
                                    ("B", "S1", None, 3, None, TS(2024, 3, 9))], schema)
    want = None
    replace = maintenance._replace_months
    for stop in ("never", "before replacing", "while replacing", "before marking"):
        table, staging = os.path.join(workdir, stop, "table"), os.path.join(workdir, stop, "s2")
        maintenance.apply_scan_batch(spark, table, first, os.path.join(workdir, stop, "s1"))

        def stopped(rows, path):
            if stop == "while replacing":       # one month is gone, its new rows not there yet
                month = next(d for d in os.listdir(path) if d.startswith("week_month=2024-01"))
                os.rename(os.path.join(path, month), os.path.join(workdir, "lost-month"))
            if stop == "before marking":
                replace(rows, path)
            raise RuntimeError("stopped")
        if stop != "never":
            monkeypatch.setattr(maintenance, "_replace_months", stopped)
            with pytest.raises(RuntimeError):
                maintenance.apply_scan_batch(spark, table, second, staging)
            monkeypatch.setattr(maintenance, "_replace_months", replace)
        for _ in range(2):
            maintenance.apply_scan_batch(spark, table, second, staging)
        got = sorted(map(repr, maintenance.read_current_scans(spark, table).collect()))
        want = want or got
        assert got == want and len(got) == 5
