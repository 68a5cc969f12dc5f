"""Streaming jobs on folders of files written by the test (made-up events)."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from siftwell.plans.payments import PAYMENT_METHODS, TRANSACTION_STATUSES
from siftwell.streaming import jobs

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)
SCHEMA = "request_id string, requested_at timestamp_ntz, path string, user_id string"


def _events():
    # Made-up API requests: a burst of 75 for u1 within 30 s, a few for u2,
    # and a late file that adds 10 earlier requests for u1.
    first = [(f"a{i}", T0 + datetime.timedelta(seconds=i * 0.4), "/orders", "u1") for i in range(75)]
    second = [(f"b{i}", T0 + datetime.timedelta(seconds=100 + i), "/orders", "u2") for i in range(5)]
    second += [(f"c{i}", T0 + datetime.timedelta(seconds=200), "/login", "u1") for i in range(3)]
    late = [(f"d{i}", T0 - datetime.timedelta(seconds=20 - i), "/orders", "u1") for i in range(10)]
    return [first, second, late]


def brute_windows(rows, limit=60):
    counts = Counter()
    for _, ts, _, user in rows:
        epoch = int((ts - datetime.datetime(1970, 1, 1)).total_seconds() // 10 * 10)
        for start in range(epoch - 50, epoch + 1, 10):
            counts[(user, start)] += 1
    return {(u, datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=s)): n for (u, s), n in counts.items() if n > limit}


def test_rate_windows_stream_counts_late_rows(spark, tmp_path):
    src = tmp_path / "events"
    src.mkdir()
    files = _events()
    for i, part in enumerate(files):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"tmp{i}"))
        for f in (tmp_path / f"tmp{i}").glob("*.parquet"):
            f.rename(src / f"{i:03d}.parquet")
    out = jobs.api_rate_windows_stream(spark, str(src), str(tmp_path / "out"), files_per_trigger=1, schema=spark.createDataFrame([], SCHEMA).schema)
    got = {(r.user_id, r.window_start): r.requests for r in out.collect()}
    assert got == brute_windows([r for part in files for r in part])
    assert got and all(u == "u1" for u, _ in got)


def test_quarantine_stream_restart_adds_nothing(spark, tmp_path):
    src = tmp_path / "orders"
    src.mkdir()
    # Made-up order lines.
    rows = [("f1.csv", 1, T0, "ORD-1", "C1", "2026-01-02", "10", "pending", "P1", "1", "addr", None),
            ("f1.csv", 2, T0, None, "C1", "bad", "0", "lost", "P1", "-1", "addr", None)]
    schema = ("file_name string, line_no bigint, arrived_at timestamp_ntz, order_id string, customer_id string, order_date string, "
              "order_total string, status string, product_id string, quantity string, shipping_address string, notes string")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "tmp"))
    for f in (tmp_path / "tmp").glob("*.parquet"):
        f.rename(src / "000.parquet")
    out_dir = str(tmp_path / "out")
    first = jobs.order_quarantine_stream(spark, str(src), out_dir).collect()
    again = jobs.order_quarantine_stream(spark, str(src), out_dir).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    got = {r.line_no: (r.outcome, r.rule_codes) for r in first}
    assert got == {1: ("valid", []), 2: ("rejected", ["ORD_001", "ORD_002", "ORD_003", "ORD_005", "ORD_006"])}


def _deliver(spark, folder, name, rows, schema):
    folder.mkdir(exist_ok=True)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder.parent / f"tmp-{folder.name}-{name}"))
    for f in (folder.parent / f"tmp-{folder.name}-{name}").glob("*.parquet"):
        f.rename(folder / f"{name}.parquet")


def test_payments_wait_for_their_order(spark, tmp_path):
    # Made-up deliveries: p1's order is known before it, p2's comes in a later run, p3's never.
    day = [T0 + datetime.timedelta(days=i, milliseconds=900 * (i % 2)) for i in range(5)]
    payment = "file_name string, arrived_at timestamp_ntz, line_no bigint, payment_id string, order_id string"
    order = "file_name string, arrived_at timestamp_ntz, line_no bigint, order_id string"
    payments, orders = tmp_path / "payments", tmp_path / "orders"
    first = [("p.csv", day[1], 1, "p1", " ord-1"), ("p.csv", day[1], 2, "p2", "ORD-2"), ("p.csv", day[1], 2, "p2", "ORD-2"),
             ("p.csv", day[1], 3, "p3", "ORD-3"), ("p.csv", day[1], 4, "p4", "N/A"), ("p.csv", day[1], 5, None, "ORD-2")]
    _deliver(spark, payments, "0", first, payment)
    _deliver(spark, orders, "0", [("o.csv", day[0], 1, "ORD-1"), ("o.csv", day[0], 2, None)], order)

    def run():
        rows = jobs.payment_hold_stream(spark, str(payments), str(orders), str(tmp_path / "out")).collect()
        assert len({(r.file_name, r.arrived_at, r.line_no) for r in rows}) == len(rows)
        return {(r.file_name, r.line_no): (r.payment_id, r.order_id, r.state, r.released_at, r.wait_seconds) for r in rows}

    held = ("held", None, None)
    expected = {("p.csv", 1): ("p1", "ORD-1", "released", day[1], 0), ("p.csv", 2): ("p2", "ORD-2", *held),
                ("p.csv", 3): ("p3", "ORD-3", *held), ("p.csv", 5): (None, "ORD-2", *held)}
    assert run() == expected

    _deliver(spark, orders, "1", [("o.csv", day[2], 1, "ord-2 "), ("o.csv", day[2], 2, "ORD-1")], order)
    _deliver(spark, orders, "2", [("o.csv", day[4], 1, "ORD-2")], order)
    _deliver(spark, payments, "1", [("q.csv", day[3], 1, "p1", "ORD-1")], payment)
    expected[("p.csv", 2)] = ("p2", "ORD-2", "released", day[2], 86399)
    expected[("p.csv", 5)] = (None, "ORD-2", "released", day[2], 86399)
    expected[("q.csv", 1)] = ("p1", "ORD-1", "released", day[3], 0)
    assert run() == expected
    assert run() == expected
    written = spark.read.parquet(str(tmp_path / "out" / "released"))
    assert written.count() == 4


def _micro_batches(out):
    return len(list((out / "_checkpoint" / "commits").glob("[0-9]*")))


def _order_backlog(spark, folder):
    """20 small deliveries (made up) with an order line each; the last line is late."""
    schema = ("file_name string, line_no bigint, arrived_at timestamp_ntz, order_id string, customer_id string, order_date string, "
              "order_total string, status string, quantity string")
    days = [T0 + datetime.timedelta(days=i) for i in range(20)]
    for i, day in enumerate(days):
        line = ("o.csv", 1, day, f"ORD-{i % 5}", "C1", "2026-01-01" if i == 19 else f"{day:%Y-%m-%d}", "0" if i == 3 else "5", "pending", "1")
        _deliver(spark, folder, f"{i:03d}", [line], schema)
    return days


def test_late_lines_of_a_backlog_take_one_micro_batch(spark, tmp_path):
    days = _order_backlog(spark, tmp_path / "orders")
    late = jobs.late_order_lines(spark, str(tmp_path / "orders"), str(tmp_path / "out")).collect()
    assert [(r.arrived_at, r.watermark, r.days_late) for r in late] == [(days[19], datetime.date(2026, 3, 12), 70)]
    assert _micro_batches(tmp_path / "out") == 1


def test_first_lines_of_a_backlog_take_one_micro_batch(spark, tmp_path):
    days = _order_backlog(spark, tmp_path / "orders")
    first = jobs.order_dedup_stream(spark, str(tmp_path / "orders"), str(tmp_path / "out")).collect()
    assert {(r.order_id, r.arrived_at) for r in first} == {(f"ORD-{i}", days[i]) for i in range(5)}
    assert _micro_batches(tmp_path / "out") == 1


def test_quarantine_of_a_backlog_takes_one_micro_batch(spark, tmp_path):
    days = _order_backlog(spark, tmp_path / "orders")
    lines = jobs.order_quarantine_stream(spark, str(tmp_path / "orders"), str(tmp_path / "out")).collect()
    assert {r.arrived_at: r.outcome for r in lines} == {day: "rejected" if i == 3 else "valid" for i, day in enumerate(days)}
    assert _micro_batches(tmp_path / "out") == 1


def test_upserts_of_a_backlog_take_one_micro_batch(spark, tmp_path):
    # Made-up payments: p1 is delivered in ten files, with another status in the last.
    schema = ("file_name string, line_no bigint, arrived_at timestamp_ntz, payment_id string, order_id string, amount string, payment_method string, "
              "payment_date string, invoice_date string, transaction_status string, currency string")
    days = [T0 + datetime.timedelta(days=i) for i in range(10)]
    for i, day in enumerate(days):
        line = ("p.csv", 1, day, "p1", "ORD-1", str(i + 1), PAYMENT_METHODS[0], "2026-03-01", "2026-02-01", TRANSACTION_STATUSES[i == 9], "USD")
        _deliver(spark, tmp_path / "payments", f"{i:03d}", [line], schema)
    accepted = spark.createDataFrame([("p.csv", day) for day in days], "file_name string, arrived_at timestamp_ntz")
    known = spark.createDataFrame([("ORD-1",)], "order_id string")
    rows = jobs.payment_upsert_stream(spark, str(tmp_path / "payments"), str(tmp_path / "out"), accepted, known).collect()
    assert [(r.payment_id, int(r.amount), r.transaction_status, r.has_order) for r in rows] == [("P1", 1, TRANSACTION_STATUSES[1], True)]
    assert _micro_batches(tmp_path / "out") == 1


def test_held_payments_of_a_backlog_take_one_micro_batch(spark, tmp_path):
    # Made-up deliveries: the order of all payments comes three times, first on the third day.
    days = [T0 + datetime.timedelta(days=i) for i in range(5)]
    for i, day in enumerate(days):
        _deliver(spark, tmp_path / "payments", f"{i}", [("p.csv", day, 1, f"p{i}", "ORD-1")],
                 "file_name string, arrived_at timestamp_ntz, line_no bigint, payment_id string, order_id string")
        _deliver(spark, tmp_path / "orders", f"{i}", [("o.csv", day, 1, "ORD-1" if i > 1 else "ORD-2")],
                 "file_name string, arrived_at timestamp_ntz, line_no bigint, order_id string")
    rows = jobs.payment_hold_stream(spark, str(tmp_path / "payments"), str(tmp_path / "orders"), str(tmp_path / "out")).collect()
    assert {r.payment_id: r.released_at for r in rows} == {f"p{i}": days[max(i, 2)] for i in range(5)}
    assert _micro_batches(tmp_path / "out") == 1


def test_watched_files_of_a_backlog_take_one_micro_batch(spark, tmp_path):
    # Made-up listing of 20 files; the last has the content of the first.
    days = [T0 + datetime.timedelta(days=i) for i in range(20)]
    schema = "file_name string, arrived_at timestamp_ntz, size_bytes bigint, source string, header array<string>, members array<string>"
    for i, day in enumerate(days):
        _deliver(spark, tmp_path / "listing", f"{i:03d}", [(f"orders_{i}.csv", day, 10, "sftp", ["order_id"], None)], schema)
    content = [("orders", f"orders_{i}.csv", day, 1, i % 19, i % 19) for i, day in enumerate(days)]
    signatures = spark.createDataFrame(content, "dataset string, file_name string, arrived_at timestamp_ntz, lines bigint, h1 bigint, h2 bigint")
    rows = jobs.watch_folder_stream(spark, str(tmp_path / "listing"), str(tmp_path / "out"), signatures).collect()
    assert {r.arrived_at: r.status for r in rows} == {day: "duplicate" if i == 19 else "accepted" for i, day in enumerate(days)}
    assert _micro_batches(tmp_path / "out") == 1
