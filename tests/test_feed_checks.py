"""Checks over all feeds, cleaning without validation and order item reports,
recomputed in plain Python."""

import os
from collections import Counter

import pandas as pd
import pytest
from test_bruteforce import WS, amount, date, integer_text, na

from siftwell.operators.kinds import KINDS, fits
from siftwell.operators.rules import apply_rules
from siftwell.plans import feed_checks, order_cleaning, payments
from siftwell.sources.tables import FEED_COLUMNS, FEED_TABLE


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def rows(data_dir, name):
    table = pd.read_parquet(os.path.join(data_dir, f"{name}.parquet")).astype(object)
    return table.where(table.notna(), None).to_dict("records")


def key(value):
    return None if na(value) else value.strip(WS).upper()


def place(r):
    return r["file_name"], pd.Timestamp(r["arrived_at"]).to_pydatetime(), r["line_no"]


def test_orphans(spark, data_dir):
    feeds = {d: rows(data_dir, t) for d, t in (("orders", "order_feed"), ("customers", "customer_feed"), ("products", "product_feed"), ("inventory", "inventory_feed"), ("payments", "payment_feed"))}
    expected = Counter()
    for dataset, column, target in feed_checks.REFERENCES:
        known = {key(r[column]) for r in feeds[target]}
        expected.update((dataset, *place(r), column, r[column]) for r in feeds[dataset] if not na(r[column]) and key(r[column]) not in known)
    found = Counter(tuple(r)[:6] for r in feed_checks.orphan_records(spark, data_dir).collect())
    assert found == expected and expected
    summary = {(r.file_name, r.arrived_at): r.orphans for r in payments.payment_orphan_summary(spark, data_dir).collect()}
    per_delivery = Counter()
    for r, n in found.items():
        if r[0] == "payments":
            per_delivery[r[1:3]] += n
    assert per_delivery == summary


def test_column_types(spark, data_dir):
    readable = {
        "date": lambda v: date(v) is not None, "amount": lambda v: amount(v) is not None, "integer": integer_text,
        "boolean": lambda v: v.strip(WS).lower() in ("true", "false", "1", "0", "yes", "no"),
    }
    expected = {}
    for dataset, types in feed_checks.COLUMN_TYPES.items():
        for r in rows(data_dir, f"{dataset.removesuffix('s')}_feed"):
            for column, kind in types.items():
                n = expected.setdefault((dataset, *place(r)[:2], column), [0, 0])
                n[0] += not na(r[column])
                n[1] += not na(r[column]) and not readable[kind](r[column])
    found = {tuple(r)[:4]: tuple(r)[4:] for r in feed_checks.schema_type_report(spark, data_dir).collect()}
    assert found == {k: (n, bad, 0 < bad < n) for k, (n, bad) in expected.items()}


def test_business_rules_agree_with_their_lines(spark, data_dir):
    report = feed_checks.business_rule_report(spark, data_dir).collect()
    by_rule = Counter()
    for r in report:
        by_rule[r.rule_code] += r.violations
    assert len({tuple(r)[:4] for r in report}) == len(report)
    products, inventory, customers = (rows(data_dir, f"{t}_feed") for t in ("product", "inventory", "customer"))
    assert by_rule["CUST_003"] == sum(na(r["first_name"]) for r in customers)
    assert by_rule["CUST_006"] == sum(not na(r["created_date"]) and date(r["created_date"]) is None for r in customers)
    assert by_rule["PROD_002"] == sum(amount(r["price"]) is not None and amount(r["price"]) <= 0 for r in products)
    assert by_rule["INV_004"] == sum((amount(r["quantity"]) or 0) < 0 for r in inventory)
    suppliers = Counter(r.rule_code for r in feed_checks.supplier_rule_violations(spark, data_dir).collect())
    assert suppliers == Counter({k: n for k, n in by_rule.items() if k.startswith("SUP_")})


def test_cleaning_preview(spark, data_dir):
    expected, seen, other = Counter(), set(), set()
    for r in sorted(rows(data_dir, "order_feed"), key=place):
        missing = [c for c in ("order_id", "customer_id", "order_date", "order_total") if na(r[c])]
        expected.update((*place(r), c, r[c], None, "dropped") for c in missing)
        if not missing and (*place(r)[:2], r["order_id"]) in seen:
            expected[(*place(r), "order_id", r["order_id"], None, "duplicate")] += 1
        elif not missing:
            seen.add((*place(r)[:2], r["order_id"]))
            other.add(place(r))
    found = order_cleaning.cleaning_preview(spark, data_dir).collect()
    assert Counter(tuple(r) for r in found if r.effect != "changed") == expected
    changed = [r for r in found if r.effect == "changed"]
    assert changed and all(tuple(r)[:3] in other and r.before != r.after for r in changed)
    cleaned = {tuple(r)[:3]: r for r in order_cleaning.orders_clean(spark, data_dir).collect()}
    assert all(cleaned[tuple(r)[:3]][r.column_name] == r.after for r in changed if tuple(r)[:3] in cleaned)


def test_payments_clean(spark, data_dir, tmp_path):
    required = ["payment_id", "order_id", "amount", "payment_method", "payment_date"]
    expected, rejects = {}, Counter()
    for r in sorted(rows(data_dir, "payment_feed"), key=place):
        missing = tuple(c for c in required if na(r[c]))
        if missing:
            rejects[(*place(r), missing)] += 1
        elif (k := (*place(r)[:2], r["payment_id"])) not in expected:
            invoice = "MISSING" if na(r["invoice_date"]) else str(date(r["invoice_date"]) or r["invoice_date"])
            currency = "USD" if na(r["currency"]) else r["currency"].strip(WS).upper()
            expected[k] = (*place(r), r["payment_id"].strip(WS), str(date(r["payment_date"]) or r["payment_date"]), invoice, currency)
    found = payments.payments_clean(spark, data_dir, str(tmp_path / "store")).collect()
    assert Counter((r.file_name, r.arrived_at, r.line_no, r.payment_id, r.payment_date, r.invoice_date, r.currency) for r in found) == Counter(expected.values())
    written = spark.read.parquet(str(tmp_path / "store" / "rejects")).collect()
    assert Counter((r.file_name, r.arrived_at, r.line_no, tuple(r.missing_columns)) for r in written) == rejects


def test_kinds_of_values(spark):
    # Made-up values, with the kinds that each one is.
    values = {
        "7": {"boolean": False, "integer": True, "decimal": True, "phone": False}, " Yes": {"boolean": True, "integer": False},
        "1.5e3": {"float": True, "decimal": False}, "$1,200.50": {"currency": True, "float": False},
        "2026-02-28 10:00:00": {"datetime": True, "date": True}, "2026-02-30": {"date": False, "datetime": False},
        "123E4567-e89b-12d3-a456-426614174000": {"uuid": True}, "123e4567e89b12d3a456426614174000": {"uuid": False},
        "a@example.com": {"email": True, "url": False}, "https://example.com/a": {"url": True}, "ftp://example.com": {"url": False},
        "12345-6789": {"postal_code": True, "phone": True}, "1234": {"postal_code": False}, "+1 (555) 010-0000": {"phone": True}, "": {"string": True, "integer": False},
    }
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v string").select("v", *[fits("v", k).alias(k) for k in KINDS])
    for r in df.collect():
        if r.v is None:
            assert not any(r[k] for k in KINDS)
        else:
            assert {k: r[k] for k in values[r.v]} == values[r.v], r.v


def test_declared_types_are_rules(spark):
    df = spark.createDataFrame([("https://example.com", "1"), ("example", "x"), (None, "N/A")], "site string, n string")
    rules = [*feed_checks.type_rules({"n": "integer"}), *feed_checks.type_rules({"site": "url"}, "FMT_005", "warning")]
    found = [[(v.rule_code, v.severity, v.field) for v in r.violations] for r in apply_rules(df, rules).collect()]
    assert found == [[], [("DT_001", "error", "n"), ("FMT_005", "warning", "site")], []]


def test_inferred_column_types(spark, data_dir):
    found = {(r.dataset, r.column_name): r for r in feed_checks.inferred_column_types(spark, data_dir).collect()}
    assert set(found) == {(d, c) for d, columns in FEED_COLUMNS.items() for c in columns}
    declared = {"date": {"date", "datetime"}, "amount": {"integer", "decimal", "currency"}, "integer": {"boolean", "integer"}, "boolean": {"boolean"}}
    for dataset, types in feed_checks.COLUMN_TYPES.items():
        feed = rows(data_dir, FEED_TABLE[dataset])
        for column, kind in types.items():
            r = found[(dataset, column)]
            given = [x[column] for x in feed if not na(x[column])]
            assert r.filled == len(given) and r.fitting.string == len(given)
            assert r.fitting.date == sum(date(v) is not None for v in given)
            assert r.kind in declared[kind] and r.misfits == r.filled - r.fitting[r.kind] <= 0.2 * r.filled
    assert found[("customers", "first_name")].kind == "string"
