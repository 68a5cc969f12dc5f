"""Reading delivered files written by the test (made-up content)."""

import io
import zipfile

from siftwell.operators.cleaners import map_aliases, percent_value, replace_by_rules, unknown_category
from siftwell.sources.files import file_fingerprints, list_files, read_deliveries

COLUMNS = ["order_id", "order_total", "status"]


def _write(folder):
    folder.mkdir()
    # Made-up delivery files: a BOM + semicolon CSV, a latin-1 CSV, a zip with a hidden entry.
    (folder / "orders_a.csv").write_bytes("﻿OrderId;Order Total;STATUS\nORD-1; $12.50 ;Pending\nORD-2;N/A;shipped\n".encode("utf-8"))
    (folder / "orders_b.csv").write_bytes("order_id,order_total,status\nORD-3,7,Annulé\n".encode("latin-1"))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("orders_c.csv", "order_id|order_total|status\nORD-4|1,000|delivered\n")
        zf.writestr("__MACOSX/._orders_c.csv", "junk")
    (folder / "orders_c.zip").write_bytes(buf.getvalue())
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a.csv", "x\n1\n")
        zf.writestr("b.csv", "x\n2\n")
    (folder / "orders_d.zip").write_bytes(buf.getvalue())


def test_read_deliveries(spark, tmp_path):
    folder = tmp_path / "in"
    _write(folder)
    rows = {(r.file_name, r.line_no): r for r in read_deliveries(spark, str(folder), COLUMNS).collect()}
    assert rows[("orders_a.csv", 1)].order_total == "$12.50 " and rows[("orders_a.csv", 1)].status == "Pending"
    assert rows[("orders_a.csv", 2)].order_total is None
    assert rows[("orders_b.csv", 1)].status == "Annulé"
    assert rows[("orders_c.zip", 1)].order_total == "1,000"
    assert rows[("orders_d.zip", None)].error == "several_data_files"
    listed = {r.file_name: r.size_bytes for r in list_files(spark, str(folder)).collect()}
    assert listed["orders_b.csv"] == (folder / "orders_b.csv").stat().st_size
    assert len({r.sha256 for r in file_fingerprints(spark, str(folder)).collect()}) == 4


def test_odd_files(spark, tmp_path):
    folder = tmp_path / "in [1]"
    folder.mkdir()
    # Made-up files: a multi-byte character across the sniffed part's end, UTF-16, quoted line
    # feeds and quotes, repeated headers, blank lines, and files that can't be read.
    long = "order_id,status\n" + "".join(f"ORD-{i},é\n" for i in range(9000))
    (folder / "long.csv").write_bytes(b"\n" + long.encode())
    (folder / "wide.csv").write_bytes("order_id\tstatus\nORD-1\tžluť\n".encode("utf-16"))
    (folder / "quoted {a}.csv").write_text('Order Id,status,status\r\n"ORD ""1""\nb", "x, y",z\r\n\r\nORD-2\r\nORD-3,n/a,q,more\r\n', newline="")
    (folder / "empty.csv").write_bytes(b"")
    (folder / "header.csv").write_text("order_id,status\n")
    (folder / "book.xlsx").write_bytes(b"PK")
    (folder / "broken.zip").write_bytes(b"PK")
    with zipfile.ZipFile(folder / "long.zip", "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("a/long.csv", long * 20)
    with zipfile.ZipFile(folder / "latin.zip", "w") as zf:
        zf.writestr("l.CSV", "order_id,status\nORD-1,é".encode("latin-1"))
    data = bytearray((folder / "latin.zip").read_bytes())
    data[data.index(b"PK\x01\x02") + 8] |= 1  # marked as encrypted
    (folder / "locked.zip").write_bytes(data)

    df = read_deliveries(spark, str(tmp_path), ["order_id", "status", "order_total"])
    rows = {}
    for r in df.collect():
        assert (r.file_name, r.line_no) not in rows
        rows[(r.file_name, r.line_no)] = (r.order_id, r.status, r.order_total, r.error)
    assert {k[0]: v[3] for k, v in rows.items() if v[3]} == {
        "empty.csv": "empty", "book.xlsx": "unsupported_format", "broken.zip": "bad_archive", "locked.zip": "encrypted_archive"}
    for i in range(9000):
        assert rows[("long.csv", i + 1)] == (f"ORD-{i}", "é", None, None)
    lines = (long * 20).split("\n")[1:-1]
    assert [",".join(rows[("long.zip", i + 1)][:2]) for i in range(len(lines))] == lines
    assert rows[("latin.zip", 1)] == ("ORD-1", "é", None, None)
    assert rows[("wide.csv", 1)] == ("ORD-1", "žluť", None, None)
    assert [rows[("quoted {a}.csv", i)][:2] for i in (1, 2, 3)] == [('ORD "1"\nb', "x, y"), ("ORD-2", None), ("ORD-3", None)]
    assert len(rows) == 9000 + len(lines) + 1 + 1 + 3 + 4


def test_no_files(spark, tmp_path):
    assert read_deliveries(spark, str(tmp_path), COLUMNS).count() == 0


def test_cleaners(spark):
    df = spark.createDataFrame([(" Credit Card ", "45%", "shipped"), ("cc", "3.5", "weird"), (None, None, None)], "m string, p string, s string")
    out = df.select(
        map_aliases("m", {"credit card": "credit_card", "cc": "credit_card"}).alias("m"),
        percent_value("p").alias("p"),
        unknown_category("s", ["shipped", "pending"]).alias("s"),
        replace_by_rules("s", [(["SHIPPED"], "sent")]).alias("r"),
    ).collect()
    assert [tuple(r) for r in out] == [("credit_card", 45.0, "shipped", "sent"), ("credit_card", 3.5, "unknown", "weird"), (None, None, None, None)]
