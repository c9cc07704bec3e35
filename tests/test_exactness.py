"""Edge rows with results worked out by hand.  All rows are made up."""

import datetime as dt
import random
import time

from pyspark.sql import functions as F

from ledgerline.functions.text import norm_key
from ledgerline.plans import analyses, evidence, metrics
from ledgerline.sources import delimited


def test_extract_keeps_rows_like_the_header_and_control_characters(spark, workdir):
    rows = [("a", "b"), ("x\u0001", "back\\slash\\t"), ("a", "b"), ("\t", "\\\\n\n"), (None, "")]
    frame = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    delimited.write_delimited(frame, f"{workdir}/good")
    with open(f"{workdir}/short", "w") as f:
        f.write("a\tb\n1\t2\n3\n")
    report = {r.table_name: r for r in delimited.load_delimited(spark, {"good": f"{workdir}/good", "short": f"{workdir}/short"}, {"good": frame.schema, "short": frame.schema}, f"{workdir}/out").collect()}
    assert (report["good"].rows_read, report["good"].loaded) == (5, True)
    assert (report["short"].rows_rejected, report["short"].loaded) == (2, False)
    key = lambda r: tuple(x or "" for x in r)
    assert sorted(map(tuple, spark.read.parquet(f"{workdir}/out/good").collect()), key=key) == sorted(rows, key=key)


def test_term_search_matches_whole_paths_and_folds_case(spark):
    docs = spark.createDataFrame([("d1", "xsrc1", "CONFIDENTIAL"), ("d1", "src1", "confidential"), ("d2", "s", "ok\npaſſword")], "doc_id string, source string, text string")
    hits = analyses.retired_term_scan(docs, [("confidential", "src1*/*"), ("password", None)]).collect()
    assert sorted((r.doc_id, r.line_number, r.term) for r in hits) == [("d1", 1, "confidential"), ("d2", 2, "password")]


def test_keys_lose_all_white_space_at_their_ends(spark):
    assert spark.range(1).select(norm_key(F.lit("\t A b \n"))).first()[0] == "a b"


def test_cases_are_rounded_once_per_period(spark):
    orders = ("order_id string, partner_id string, po_date date, total_units int, "
              "lines array<struct<sku: string, units_ordered: int, unit_price: decimal(8,2), line_total: decimal(10,2)>>")
    po = spark.createDataFrame([(str(d), "RT001", dt.date(2024, 1, d), n, [("S", n, None, None)]) for d, n in ((1, 1), (2, 1), (3, 4))], orders)
    scans = spark.createDataFrame([], "sku string, store_id string, week_ending date, units_sold int, received_at timestamp, dollars_sold decimal(10,2)")
    events = spark.createDataFrame([], "event_id string, event_type string, order_id string, occurred_at timestamp")
    periods = spark.createDataFrame([("p", dt.date(2024, 1, 1), dt.date(2024, 12, 31))], "period string, start_date date, end_date date")
    out = metrics.volume_metrics(scans, po, spark.createDataFrame([("S", 12)], "sku string, case_pack_qty int"), events, periods)
    assert {r.basis: int(r.value) for r in out.collect()}["b2b_cases"] == 1


def test_forecast_takes_the_season_once(spark):
    first = dt.date(2022, 1, 1)
    weeks = [first + dt.timedelta(weeks=k) for k in range(157)]
    weeks = [w for w in weeks if w <= dt.date(2024, 12, 28)]
    rows = [("S", "1", w, 20 if 40 <= w.isocalendar()[1] <= 52 else 10, dt.datetime(2025, 1, 1)) for w in weeks]
    scans = spark.createDataFrame(rows, "sku string, store_id string, week_ending date, units_sold int, received_at timestamp")
    assert [round(r.forecast_units, 1) for r in analyses.demand_forecast(scans).orderBy("step").collect()] == [10.0] * 4


def test_small_and_large_months_share_one_count(spark):
    keys = spark.range(100_000).select(F.lit("large").alias("month"), "id").unionByName(spark.range(150).select(F.lit("small").alias("month"), "id"))
    got = {r.month: r.id for r in analyses._distinct_estimate(keys, "month", "id").collect()}
    assert got["small"] == 150 and abs(got["large"] - 100_000) < 3_000


def test_evidence_factors(spark):
    day = dt.date(2024, 1, 1)
    later = lambda n: day + dt.timedelta(days=n)
    cases = [  # order, stated tier, filing day, channel's partner
        ("good", "strong", 10, "RT001"), ("late_notice", "strong", 10, "RT001"), ("late_notice", "moderate", 10, "RT001"), ("no_notice", "moderate", 10, "RT001"),
        ("no_notice", "strong", 10, "DS001"), ("no_delivery", "moderate", 10, "DS001"), ("good", "moderate", 61, "RT001"), ("good", "strong", 31, "RT001"),
        ("good", "strong", 0, "RT001"), ("unshipped", "weak", 10, "RT001"), ("no_notice", "strong", 61, "RT001"), ("no_notice", "unknown", 61, "RT001"), ("good", "strong", None, "RT001")]
    disputes = spark.createDataFrame([(f"{i:02}", f"d{i}", None if n is None else later(n), q, "won", None, None, 1.0, dt.datetime(2024, 5, 1)) for i, (_, q, n, _) in enumerate(cases)] +
                                     [("99", "gone", later(5), "weak", "won", None, None, 1.0, dt.datetime(2024, 5, 1))],
                                     "dispute_id string, deduction_id string, filed_date date, evidence_quality string, outcome string, recovered_amount decimal(10,2), closed_date date, labor_hours double, updated_at timestamp")
    deductions = spark.createDataFrame([(f"d{i}", p, o, day) for i, (o, _, _, p) in enumerate(cases)], "deduction_id string, partner_id string, order_id string, deduction_date date")
    shipments = spark.createDataFrame([("good", day, True, False), ("good", day, None, None), ("late_notice", day, True, True), ("late_notice", day, True, False), ("no_notice", day, False, None), ("no_delivery", None, None, None)],
                                      "order_id string, delivery_date date, asn_sent boolean, asn_sent_late boolean")
    partners = spark.createDataFrame([("RT001", "R", "retailer"), ("DS001", "D", "distributor")], "partner_id string, partner_name string, channel_type string")
    got = sorted((int(r.dispute_id), r.reason) for r in evidence.dispute_evidence_check(disputes, deductions, shipments, partners).collect())
    assert got == [(1, "asn"), (3, "asn"), (5, "pod"), (6, "filing"), (7, "filing"), (8, "filed_early"), (9, "missing_link"), (10, "asn"), (10, "filing"), (12, "filed_early"), (99, "missing_link")]


def test_many_terms_cost_about_as_much_as_few(spark):
    rng = random.Random(1)
    words = list(dict.fromkeys("".join(rng.choices("abcdefgh", k=7)) for _ in range(20_000)))
    docs = spark.createDataFrame([(i, "s", "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(40))) for i in range(400)], "doc_id int, source string, text string").cache()
    few, many = [(w, None) for w in words[:10]], [(w, None) for w in words[:10_000]]
    seconds = []
    for terms in (few, few, many):
        start = time.perf_counter()
        found = analyses.retired_term_scan(docs, terms).collect()
        seconds.append(time.perf_counter() - start)
    searched = set(words[:10_000])
    expected = {(r.doc_id, n, w) for r in docs.collect() for n, line in enumerate(r.text.split("\n"), 1) for w in searched.intersection(line.split())}
    assert {(r.doc_id, r.line_number, r.term) for r in found} == expected and len(found) == len(expected)
    assert seconds[2] < 5 * seconds[1] + 2
