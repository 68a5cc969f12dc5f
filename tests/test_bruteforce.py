"""The orders rules and quality score recomputed row by row in plain Python
(datetime.strptime, re) and compared with the Spark queries."""

import datetime
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from siftwell.plans import orders

TOKENS = {"", "NULL", "null", "None", "none", "N/A", "n/a", "NA", "na"}
WS = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"
FORMATS = [
    "%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d", "%d.%m.%Y", "%m-%d-%Y", "%Y%m%d",
    "%d %b %Y", "%d %B %Y", "%b %d, %Y", "%B %d, %Y", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S",
]
STATUSES = {"pending", "processing", "shipped", "delivered", "cancelled", "refunded"}
COLS = ["order_id", "customer_id", "order_date", "order_total", "status", "product_id", "quantity", "shipping_address", "notes"]


def na(v):
    return v is None or v.strip(WS) in TOKENS


def amount(v):
    if v is None:
        return None
    s = re.sub("[$£€¥₹₩₺₽," + re.escape(WS) + "]", "", v)
    return float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None


def date(v):
    if v is None:
        return None
    for f in FORMATS:
        try:
            return datetime.datetime.strptime(v.strip(WS), f).date()
        except ValueError:
            pass
    return None


def integer_text(v):
    s = re.sub("[$£€¥₹₩₺₽," + re.escape(WS) + "]", "", v or "")
    return re.fullmatch(r"[+-]?([0-9]+(\.0*)?|\.0+)", s) is not None


def brute(feed: pd.DataFrame):
    feed = feed.sort_values(["file_name", "arrived_at", "line_no"], kind="stable")
    seen_key, seen_row = set(), set()
    out = []
    for r in feed.itertuples(index=False):
        d = (r.file_name, r.arrived_at)
        vals = tuple(getattr(r, c) for c in COLS)
        errs, warns = set(), set()
        t, q = amount(r.order_total), amount(r.quantity)
        if na(r.order_id):
            errs.add("ORD_001")
        if na(r.customer_id):
            errs.add("ORD_004")
        if t is not None and t <= 0:
            errs.add("ORD_002")
        if date(r.order_date) is None:
            errs.add("ORD_003")
        if not na(r.status) and r.status.strip(WS).lower() not in STATUSES:
            errs.add("ORD_005")
        if q is not None and q < 0:
            warns.add("ORD_006")
        if t is not None and t >= 1_000_000:
            warns.add("ORD_007")
        if not na(r.order_id):
            if (d, r.order_id) in seen_key:
                errs.add("DUP_002")
            seen_key.add((d, r.order_id))
        if (d, vals) in seen_row:
            warns.add("DUP_001")
        seen_row.add((d, vals))
        outcome = "rejected" if errs else "warning" if warns else "valid"
        tf = sum(1 for c, ok in (("order_date", date(r.order_date) is not None), ("order_total", amount(r.order_total) is not None),
                                 ("quantity", integer_text(r.quantity))) if not na(getattr(r, c)) and not ok)
        out.append((r.file_name, r.arrived_at.to_pydatetime(), r.line_no, outcome, len(errs), len(warns),
                    sum(not na(v) for v in vals), tf, "DUP_001" in warns, date(r.order_date) is None))
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_line_status_and_scores_match_brute_force(spark, data_root, which):
    d = os.path.join(data_root, which)
    feed = pd.read_parquet(os.path.join(d, "order_feed.parquet"))
    rows = brute(feed)
    got = sorted(tuple(r) for r in orders.order_line_status(spark, d).collect())
    assert got == sorted(r[:6] for r in rows)

    per = defaultdict(list)
    for r in rows:
        per[(r[0], r[1])].append(r)
    scores = {(s.file_name, s.arrived_at): s for s in orders.delivery_quality_score(spark, d).collect()}
    assert set(scores) == set(per)
    for k, rs in per.items():
        n = len(rs)
        comp = 100 * sum(r[6] for r in rs) / (9 * n)
        val = 100 * (n - sum(r[4] > 0 for r in rs)) / n
        cons = 100 - 100 * min(sum(r[7] for r in rs), n) / n
        uniq = 100 - 100 * sum(r[8] for r in rs) / n
        time_ = 100 - 100 * sum(r[9] for r in rs) / n
        overall = 0.30 * comp + 0.35 * val + 0.15 * cons + 0.10 * uniq + 0.05 * 100 + 0.05 * time_
        s = scores[k]
        assert abs(s.completeness - comp) < 1e-9 and abs(s.validity - val) < 1e-9
        assert abs(s.consistency - cons) < 1e-9 and abs(s.uniqueness - uniq) < 1e-9 and abs(s.timeliness - time_) < 1e-9
        assert abs(s.overall - overall) <= 0.005 + 1e-9


def _accepted(spark, d, ds):
    from siftwell.plans.intake import accepted_deliveries

    return {(r.file_name, r.arrived_at) for r in accepted_deliveries(spark, d, ds).collect()}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_orders_full_run_matches_brute_force(spark, data_root, which):
    from decimal import ROUND_HALF_UP, Decimal

    from siftwell.plans import warehouse

    d = os.path.join(data_root, which)
    acc = _accepted(spark, d, "orders")
    feed = pd.read_parquet(os.path.join(d, "order_feed.parquet"))
    feed = feed[[(r.file_name, r.arrived_at.to_pydatetime()) in acc for r in feed.itertuples()]]
    feed = feed.sort_values(["arrived_at", "file_name", "line_no"], kind="stable")
    seen, target = set(), {}
    for r in feed.itertuples(index=False):
        dkey = (r.file_name, r.arrived_at)
        dup = not na(r.order_id) and (dkey, r.order_id) in seen
        if not na(r.order_id):
            seen.add((dkey, r.order_id))
        t = amount(r.order_total)
        dt = date(r.order_date)
        st = None if r.status is None else r.status.strip(WS).lower()
        if na(r.order_id) or na(r.customer_id) or t is None or t <= 0 or dt is None or st not in STATUSES or dup:
            continue
        total = Decimal(re.sub("[$£€¥₹₩₺₽," + re.escape(WS) + "]", "", r.order_total)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        qs = re.sub("[$£€¥₹₩₺₽," + re.escape(WS) + "]", "", r.quantity or "")
        qty = 1 if na(r.quantity) else (int(Decimal(qs)) if integer_text(r.quantity) else None)
        band = "micro" if total <= 50 else "small" if total <= 200 else "medium" if total <= 500 else "large" if total <= 1000 else "enterprise"
        target[r.order_id.strip(WS).upper()] = (
            r.customer_id.strip(WS), dt, total, st, "MISSING" if na(r.product_id) else r.product_id.strip(WS), qty,
            total >= 1000, band, r.file_name,
        )
    got = {r.order_id: tuple(r)[1:] for r in warehouse.orders_full_run(spark, d).collect()}
    assert got == target


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_amount_outlier_clip_matches_numpy(spark, data_root, which):
    import numpy as np

    from siftwell.plans import payments

    d = os.path.join(data_root, which)
    feed = pd.read_parquet(os.path.join(d, "payment_feed.parquet"))
    xs = [amount(v) for v in feed.amount]
    vals = np.array([x for x in xs if x is not None])
    q1, q3 = np.percentile(vals, [25, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    clipped = [None if x is None else round(min(max(x, lo), hi), 4) for x in xs]
    p5, p95 = np.percentile([c for c in clipped if c is not None], [5, 95])
    expected = sorted(((x, c, None if c is None else round(min(max(c, p5), p95), 4)) for x, c in zip(xs, clipped)), key=repr)
    got = sorted(((r.amount, r.clipped, r.winsorized) for r in payments.amount_outlier_clip(spark, d).collect()), key=repr)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            assert (a is None and b is None) or abs(a - b) < 1e-6


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_encoding_and_delimiter_match_python(spark, data_root, which):
    from siftwell.plans import intake

    d = os.path.join(data_root, which)
    fa = pd.read_parquet(os.path.join(d, "file_arrivals.parquet"))
    expected = {}
    for r in fa.itertuples(index=False):
        head = r.head_bytes
        if not r.file_name.lower().endswith(".csv") or head is None or len(head) == 0:
            continue
        head = bytes(head)
        if head.startswith(b"\xef\xbb\xbf"):
            enc, text = "utf-8-sig", head[3:].decode("utf-8", errors="replace")
        elif head.startswith(b"\xff\xfe") or head.startswith(b"\xfe\xff"):
            enc, text = "utf-16", head[: len(head) // 2 * 2].decode("utf-16", errors="replace")
        else:
            try:
                enc, text = "utf-8", head.decode("utf-8")
            except UnicodeDecodeError:
                enc, text = "latin-1", head.decode("latin-1")
        first = re.split("[\r\n]", text.lstrip("﻿"), maxsplit=1)[0]
        counts = [first.count(c) for c in [",", "\t", ";", "|"]]
        delim = [",", "\t", ";", "|"][counts.index(max(counts))] if max(counts) > 0 else ","
        expected[(r.file_name, r.arrived_at.to_pydatetime())] = (enc, delim, len(first.split(delim)))
    enc = {(r.file_name, r.arrived_at): r.encoding for r in intake.encoding_detect(spark, d).collect()}
    dl = {(r.file_name, r.arrived_at): (r.delimiter, r.header_fields) for r in intake.delimiter_sniff(spark, d).collect()}
    assert {k: (enc[k], *dl[k]) for k in enc} == expected


EMAIL_PII = re.compile(r"[A-Za-z0-9._%+-]+@([A-Za-z0-9.-]+\.[A-Za-z]{2,})")
CARD_PII = re.compile(r"\b\d{4}[\s-]?\d{4}[\s-]?\d{4}[\s-]?\d{4}\b", re.ASCII)
PHONE_PII = re.compile(r"\b(\+?\d{1,3}[\s.-]?)?\(?\d{3}\)?[\s.-]?\d{3}[\s.-]?\d{4}\b", re.ASCII)


def mask(v):
    if v is None:
        return None
    v = EMAIL_PII.sub(lambda m: "***@" + m.group(1), v)
    v = CARD_PII.sub("***", v)
    return PHONE_PII.sub("***", v)


def title_runs(v):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), v)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_pii_mask_and_names_match_python(spark, data_root, which):
    from siftwell.plans import customers, order_cleaning

    d = os.path.join(data_root, which)
    feed = pd.read_parquet(os.path.join(d, "order_feed.parquet"))
    exp = sorted(((mask(a), mask(b)) for a, b in zip(feed.notes, feed.shipping_address)), key=repr)
    got = sorted(((r.notes, r.shipping_address) for r in order_cleaning.notes_pii_mask(spark, d).collect()), key=repr)
    assert got == exp

    cf = pd.read_parquet(os.path.join(d, "customer_feed.parquet"))

    def norm(v):
        if na(v):
            return None
        v = re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]", "", v).strip(WS)
        return title_runs(re.sub(" {2,}", " ", v))

    exp = sorted(((norm(r.first_name), norm(r.last_name), norm(r.city), None if r.email is None else r.email.strip(WS).lower())
                  for r in cf.itertuples()), key=repr)
    got = sorted(((r.first_name, r.last_name, r.city, r.email) for r in customers.name_normalize(spark, d).collect()), key=repr)
    assert got == exp


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_payment_and_customer_merges_match_python(spark, data_root, which):
    from siftwell.plans import warehouse

    d = os.path.join(data_root, which)
    acc = _accepted(spark, d, "payments")
    pf = pd.read_parquet(os.path.join(d, "payment_feed.parquet"))
    pf = pf[[(r.file_name, r.arrived_at.to_pydatetime()) in acc for r in pf.itertuples()]].sort_values(["arrived_at", "file_name", "line_no"], kind="stable")
    methods = {"credit_card", "debit_card", "bank_transfer", "cash", "cheque", "paypal", "stripe"}
    states = {"completed", "pending", "failed", "refunded", "cancelled"}
    seen, first, status = set(), {}, {}
    for r in pf.itertuples(index=False):
        dkey = (r.file_name, r.arrived_at)
        dup = not na(r.payment_id) and (dkey, r.payment_id) in seen
        if not na(r.payment_id):
            seen.add((dkey, r.payment_id))
        a = amount(r.amount)
        m = None if r.payment_method is None else r.payment_method.strip(WS).lower()
        s = None if r.transaction_status is None else r.transaction_status.strip(WS).lower()
        if na(r.payment_id) or na(r.order_id) or a is None or a <= 0 or date(r.payment_date) is None or m not in methods or s not in states or dup:
            continue
        k = r.payment_id.strip(WS).upper()
        first.setdefault(k, (r.order_id.strip(WS).upper(), date(r.payment_date), m))
        status[k] = s
    got = {r.payment_id: (r.order_id, r.payment_date, r.payment_method, r.transaction_status) for r in warehouse.payments_full_run(spark, d).collect()}
    assert got == {k: (*first[k], status[k]) for k in first}

    acc = _accepted(spark, d, "customers")
    cf = pd.read_parquet(os.path.join(d, "customer_feed.parquet"))
    cf = cf[[(r.file_name, r.arrived_at.to_pydatetime()) in acc for r in cf.itertuples()]].sort_values(["arrived_at", "file_name", "line_no"], kind="stable")
    email_re = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
    seen, created, last = set(), {}, {}
    for r in cf.itertuples(index=False):
        dkey = (r.file_name, r.arrived_at)
        dup = not na(r.customer_id) and (dkey, r.customer_id) in seen
        if not na(r.customer_id):
            seen.add((dkey, r.customer_id))
        if na(r.customer_id) or na(r.first_name) or na(r.last_name) or r.email is None or not email_re.fullmatch(r.email.strip(WS)) or dup:
            continue
        e = r.email.strip(WS).lower()
        created.setdefault(e, date(r.created_date))
        last[e] = (r.customer_id.strip(WS).upper(), "UNKNOWN" if na(r.country) else r.country.strip(WS).upper())
    got = {r.email: (r.customer_id, r.country, r.created_date) for r in warehouse.customers_full_run(spark, d).collect()}
    assert got == {e: (*last[e], created[e]) for e in last}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_daily_customer_estimates_within_bounds(spark, data_root, which):
    from siftwell.plans import order_profile

    d = os.path.join(data_root, which)
    feed = pd.read_parquet(os.path.join(d, "order_feed.parquet"))
    exact = defaultdict(set)
    lines = Counter()
    for r in feed.itertuples(index=False):
        day = date(r.order_date)
        if day is not None and not na(r.customer_id):
            exact[day].add(r.customer_id.strip(WS).upper())
            lines[day] += 1
    got = {r.order_date: (r.customers, r.lines) for r in order_profile.approx_daily_customers(spark, d).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        est, n = got[day]
        assert n == lines[day]
        assert est == len(ids) if len(ids) < 100 else abs(est - len(ids)) <= 0.05 * len(ids)


DECLARED = {
    "orders": COLS,
    "customers": ["customer_id", "first_name", "last_name", "email", "phone", "country", "city", "created_date", "customer_segment"],
    "products": ["product_id", "product_name", "category", "price", "cost", "sku", "brand", "is_active"],
    "inventory": ["inventory_id", "product_id", "warehouse_id", "quantity", "reorder_point", "unit_cost", "last_updated"],
    "suppliers": ["supplier_id", "supplier_name", "contact_email", "contact_phone", "country", "payment_terms", "is_active"],
    "payments": ["payment_id", "order_id", "amount", "payment_method", "payment_date", "invoice_date", "transaction_status", "currency"],
}
KEYWORDS = [("order", "orders"), ("customer", "customers"), ("product", "products"), ("inventory", "inventory"),
            ("supplier", "suppliers"), ("payment", "payments")]


def header_key(h):
    h = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", h.strip(WS))
    return re.sub(r"[ .\-]", "_", h).lower()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_type_resolution_and_header_checks_match_python(spark, data_root, which):
    from siftwell.plans import intake

    d = os.path.join(data_root, which)
    fa = pd.read_parquet(os.path.join(d, "file_arrivals.parquet"))
    expected, checks = {}, {}
    for r in fa.itertuples(index=False):
        stem = os.path.splitext(r.file_name.lower())[0]
        by_name = next((ds for kw, ds in KEYWORDS if kw in stem), None)
        best, by_header = None, None
        if r.header is not None:
            names = {header_key(h) for h in r.header}
            scores = [(len(names & set(DECLARED[ds])) / len(names | set(DECLARED[ds])), ds) for _, ds in KEYWORDS]
            best = max(s for s, _ in scores)
            by_header = next((ds for s, ds in scores if s == best), None) if best >= 0.5 else None
        ds = by_name or by_header
        key = (r.file_name, r.arrived_at.to_pydatetime())
        expected[key] = (ds, "name" if by_name else "header" if by_header else None, best)
        if r.header is not None and ds is not None:
            names = {header_key(h) for h in r.header}
            low = [h.strip(WS).lower() for h in r.header]
            req = {"orders": COLS[:5], "customers": DECLARED["customers"][:4], "products": DECLARED["products"][:4],
                   "inventory": DECLARED["inventory"][:4], "suppliers": DECLARED["suppliers"][:3],
                   "payments": ["payment_id", "order_id", "amount", "payment_method", "payment_date", "transaction_status"]}[ds]
            checks[key] = (sorted(set(req) - names), sorted(names - set(DECLARED[ds])), sorted({x for x in low if low.count(x) > 1}))
    got = {(r.file_name, r.arrived_at): (r.dataset_type, r.resolved_by, r.best_score) for r in intake.file_type_resolution(spark, d).collect()}
    assert got.keys() == expected.keys()
    for k, (ds, how, best) in expected.items():
        g = got[k]
        assert g[:2] == (ds, how) and ((g[2] is None and best is None) or abs(g[2] - best) < 1e-12), k
    got = {(r.file_name, r.arrived_at): (r.missing_required, r.unexpected, r.duplicate_names) for r in intake.header_checks(spark, d).collect()}
    assert got == checks


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_products_full_run_matches_python(spark, data_root, which):
    from decimal import ROUND_HALF_UP, Decimal

    from siftwell.plans import warehouse

    d = os.path.join(data_root, which)
    acc = _accepted(spark, d, "products")
    pf = pd.read_parquet(os.path.join(d, "product_feed.parquet"))
    pf = pf[[(r.file_name, r.arrived_at.to_pydatetime()) in acc for r in pf.itertuples()]].sort_values(["arrived_at", "file_name", "line_no"], kind="stable")

    def dec(v):
        s = re.sub("[$£€¥₹₩₺₽," + re.escape(WS) + "]", "", v or "")
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
            return None
        x = Decimal(s).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return x if abs(x) < Decimal("1e10") else None

    def active(v):
        if na(v):
            return True
        t = v.strip(WS).lower()
        return True if t in ("true", "1", "yes", "y") else False if t in ("false", "0", "no", "n") else None

    seen, target = set(), {}
    for r in pf.itertuples(index=False):
        dkey = (r.file_name, r.arrived_at)
        dup = not na(r.product_id) and (dkey, r.product_id) in seen
        if not na(r.product_id):
            seen.add((dkey, r.product_id))
        a = amount(r.price)
        if na(r.product_id) or na(r.product_name) or na(r.category) or a is None or a <= 0 or dup:
            continue
        price = dec(r.price)
        cost = dec(r.cost) or Decimal("0.0000")
        pct = round(float(100 * (price - cost) / price), 4) if price else None
        tier = "low" if pct < 10 else "medium" if pct < 25 else "high" if pct < 50 else "premium"
        target[r.product_id.strip(WS).upper()] = (
            title_runs(r.product_name.strip(WS)), title_runs(r.category.strip(WS)), price, cost,
            "UNKNOWN" if na(r.brand) else title_runs(r.brand.strip(WS)), active(r.is_active), price - cost, tier,
        )
    got = {r.product_id: (r.product_name, r.category, r.price, r.cost, r.brand, r.is_active, r.margin, r.margin_tier)
           for r in warehouse.products_full_run(spark, d).collect()}
    assert got == target


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_inventory_full_run_matches_python(spark, data_root, which):
    from siftwell.plans import warehouse

    d = os.path.join(data_root, which)
    acc = _accepted(spark, d, "inventory")
    inv = pd.read_parquet(os.path.join(d, "inventory_feed.parquet"))
    inv = inv[[(r.file_name, r.arrived_at.to_pydatetime()) in acc for r in inv.itertuples()]].sort_values(["arrived_at", "file_name", "line_no"], kind="stable")

    def int_text(v, default):
        if na(v):
            return default
        s = re.sub("[$£€¥₹₩₺₽," + re.escape(WS) + "]", "", v)
        return int(float(s)) if integer_text(v) else None

    seen, best = set(), {}
    for r in inv.itertuples(index=False):
        dkey = (r.file_name, r.arrived_at)
        dup = not na(r.inventory_id) and (dkey, r.inventory_id) in seen
        if not na(r.inventory_id):
            seen.add((dkey, r.inventory_id))
        q = amount(r.quantity)
        if na(r.inventory_id) or na(r.product_id) or na(r.warehouse_id) or (q is not None and q < 0) or dup:
            continue
        updated = date(r.last_updated)
        if updated is None:
            continue
        key = (r.product_id.strip(WS).upper(), r.warehouse_id.strip(WS).upper())
        if key not in best or updated >= best[key][0]:
            qty, rop = int_text(r.quantity, 0), int_text(r.reorder_point, 10)
            risk = ("normal" if qty is None or rop is None else "critical" if qty == 0 else "low" if qty <= rop
                    else "excess" if qty > 5 * rop else "normal")
            best[key] = (updated, r.inventory_id.strip(WS), qty, rop, risk)
    got = {(r.product_id, r.warehouse_id): (r.last_updated, r.inventory_id, r.quantity, r.reorder_point, r.inventory_risk)
           for r in warehouse.inventory_full_run(spark, d).collect()}
    assert got == best


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_suppliers_full_run_matches_python(spark, data_root, which):
    from siftwell.plans import warehouse

    d = os.path.join(data_root, which)
    acc = _accepted(spark, d, "suppliers")
    sf = pd.read_parquet(os.path.join(d, "supplier_feed.parquet"))
    sf = sf[[(r.file_name, r.arrived_at.to_pydatetime()) in acc for r in sf.itertuples()]].sort_values(["arrived_at", "file_name", "line_no"], kind="stable")
    email_re = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")

    def active(v):
        if na(v):
            return True
        t = v.strip(WS).lower()
        return True if t in ("true", "1", "yes", "y") else False if t in ("false", "0", "no", "n") else None

    seen, target = set(), {}
    for r in sf.itertuples(index=False):
        dkey = (r.file_name, r.arrived_at)
        dup = not na(r.supplier_id) and (dkey, r.supplier_id) in seen
        if not na(r.supplier_id):
            seen.add((dkey, r.supplier_id))
        email = None if r.contact_email is None else r.contact_email.strip(WS)
        if na(r.supplier_id) or na(r.supplier_name) or email is None or not email_re.fullmatch(email) or dup:
            continue
        target[r.supplier_id.strip(WS).upper()] = (
            title_runs(r.supplier_name.strip(WS)), email.lower(),
            "MISSING" if na(r.contact_phone) else r.contact_phone.strip(WS),
            "UNKNOWN" if na(r.country) else r.country.strip(WS).upper(),
            "net_30" if na(r.payment_terms) else r.payment_terms.strip(WS).lower(), active(r.is_active),
        )
    got = {r.supplier_id: tuple(r)[1:] for r in warehouse.suppliers_full_run(spark, d).collect()}
    assert got == target
