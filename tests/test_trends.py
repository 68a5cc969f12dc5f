"""Restated revenue, returning customers, low stock, identities, constraints and quality
reports against plain Python."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from test_bruteforce import amount, na
from test_history import in_order

from siftwell.operators.buckets import BucketTable
from siftwell.plans import constraints, identities, intake, order_cleaning, orders, quality_reports, reports, warehouse

BOTH = pytest.mark.parametrize("which", ["sf0.001", "odd"])


def month(d):
    return f"{d.year:04}-{d.month:02}"


def months(first, last):
    y, m = map(int, first.split("-"))
    while f"{y:04}-{m:02}" <= last:
        yield f"{y:04}-{m:02}"
        y, m = (y, m + 1) if m < 12 else (y + 1, 1)


@BOTH
def test_customer_identities(spark, data_root, which):
    d = os.path.join(data_root, which)
    person, last = {}, {}
    for n, rows in enumerate(in_order(spark, d, "customers").values()):
        for r in rows:
            if r.outcome != "rejected":
                a, b = (person.setdefault(k, {k}) for k in ((0, r.t_customer_id), (1, r.t_email)))
                if a is not b:
                    a |= b
                    person.update(dict.fromkeys(b, a))
                last[r.t_email] = (n, r.line_no)
    expected = set()
    for email in last:
        own = person[1, email]
        ids, emails = sorted(v for k, v in own if k == 0), [v for k, v in own if k == 1]
        expected.add((email, ids[0], len(ids), len(emails), email == max(emails, key=last.get)))
    found = [tuple(r) for r in identities.customer_identities(spark, d).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_constraints(spark, odd_dir, tmp_path):
    store, expected = str(tmp_path / "store"), []
    for dataset, table in (("orders", "order_feed"), ("products", "product_feed"), ("inventory", "inventory_feed")):
        for r in spark.read.parquet(f"{odd_dir}/{table}.parquet").collect():
            bad = [c for c in constraints.NOT_NEGATIVE[dataset] if (amount(r[c]) or 0) < 0]
            if dataset == "orders" and not na(r.status) and r.status.strip().lower() not in constraints.STATUSES:
                bad.append("status")
            expected += [(dataset, r.file_name, r.arrived_at, r.line_no, c, r[c]) for c in bad]
    found = [tuple(r) for r in constraints.target_constraint_rejects(spark, odd_dir, store).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and found
    target = constraints.constrained_load(spark, odd_dir, "products", store)
    assert target.where("cost < 0 or price < 0").isEmpty() and not target.isEmpty()
    assert not spark.read.parquet(f"{store}/quarantine/products").where("exists(violations, v -> v.rule_code = 'CHECK_cost')").isEmpty()


def test_quality_reports(spark, odd_dir, tmp_path):
    store = str(tmp_path / "store")
    quality_reports.orders_quality_report(spark, odd_dir, store)
    found = {(r.file_name, r.arrived_at): r for r in quality_reports.orders_quality_report(spark, odd_dir, store).collect()}
    accepted = {tuple(r)[:2] for r in intake.accepted_deliveries(spark, odd_dir, "orders").collect()}
    assert set(found) == accepted
    scores, funnel, cleaned = ({tuple(r)[:2]: r for r in q(spark, odd_dir).collect()} for q in (orders.delivery_quality_score, warehouse.delivery_run_summary, order_cleaning.cleaning_metrics))
    fired = defaultdict(lambda: defaultdict(int))
    for r in orders.order_violations(spark, odd_dir).collect():
        fired[r.file_name, r.arrived_at][r.rule_code] += 1
    for k, r in found.items():
        assert (r.quality_score, r.grade) == ((scores[k].overall, scores[k].grade) if k in scores else (None, None))
        assert tuple(r)[2:6] == (tuple(funnel[k])[2:6] if k in funnel else (0, 0, 0, 0))
        assert (r.cells_changed, r.rows_modified) == ((cleaned[k].cells_changed, cleaned[k].rows_modified) if k in cleaned else (0, 0))
        assert [tuple(v) for v in r.violations] == sorted(fired[k].items())
    register = BucketTable(spark, f"{store}/report_register", []).read().collect()
    assert {(r.file_name, r.arrived_at) for r in register} == accepted and len(register) == len(accepted)
    one = spark.read.csv(register[0].path, header=True).collect()
    assert len(one) == 1 and one[0].file_name == register[0].file_name


def test_second_report_loads_nothing(spark, small_dir, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    total = reports.daily_revenue(spark, small_dir, store).agg(F.sum("revenue")).first()[0]

    def load(*args):
        raise AssertionError("loaded again")

    monkeypatch.setattr(warehouse, "_load", load)
    assert reports.monthly_revenue(spark, small_dir, store).agg(F.sum("revenue")).first()[0] == total


def test_cut_utf16_heads(spark):
    text = "a;b;😀c"  # made up for the test: heads cut anywhere, and a lone half of a pair
    cases = [(mark + text.encode(code)[:n], text[: n // 2]) for mark, code in ((b"\xff\xfe", "utf-16-le"), (b"\xfe\xff", "utf-16-be")) for n in range(17)]
    cases = [(head, text[:4] if 8 < len(head) - 2 < 12 else text[:5] + "c" * (len(head) == 16) if len(head) - 2 >= 12 else t) for head, t in cases]
    cases.append((b"\xff\xfea\x00\x3d\xd8;\x00", "a;"))
    df = spark.createDataFrame([(bytearray(h), t) for h, t in cases], "head binary, text string")
    for r in df.select("*", intake.decoded_head(F.col("head"), F.lit("utf-16")).alias("found")).collect():
        assert r.found == r.text, bytes(r.head)
