"""Parsers checked against brute-force Python versions of the same definitions."""

import datetime
import re
import unicodedata

from pyspark.sql import functions as F

from siftwell.functions.parse import amount, integer_value, is_valid_email, is_valid_phone, readable_date
from siftwell.functions.text import canonical, is_na, letter_title, snake_case, utrim
from siftwell.operators.cleaning import CellCleaner, changed_cells

STRPTIME = [
    "%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d", "%d.%m.%Y", "%m-%d-%Y", "%Y%m%d",
    "%d %b %Y", "%d %B %Y", "%b %d, %Y", "%B %d, %Y", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S",
]


def ref_date(v):
    if v is None:
        return None
    v = v.strip()
    for f in STRPTIME:
        try:
            return datetime.datetime.strptime(v, f).date()
        except ValueError:
            pass
    return None


def ref_amount(v):
    if v is None:
        return None
    s = re.sub(r"[$£€¥₹₩₺₽,\s]", "", v)
    return float(s) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", s, re.ASCII) else None


WHITE = ["", " ", "\t", "\n", "\u00a0", "\u3000 "]

DATES = [
    "2025-01-05", " 2025-1-5 ", "01/02/2025", "13/02/2025", "02/13/2025", "31/02/2026", "2025-13-01",
    "05-01-2025", "01.02.2025", "20250105", "5 jan 2025", "5 JANUARY 2025", "Jan 5, 2025", "January 05, 2025",
    "2025-01-05T10:11:12", "2025-01-05T10:11:12Z", "2025-01-05 10:11:12", "2025-01-05T25:11:12", "yesterday",
    "1899-12-31", "0000-01-01", "", "   ", None, "2025/01/05", "2025/01/05 10:11:12", "29/02/2024", "29/02/2025",
    "Sept 5, 2025", "5  May  2025",
]

AMOUNTS = ["12", " 1,234.50 ", "$45", "€ 3.", ".5", "-7.25", "+3", "1.234,50", "1e400", "NaN", "45 USD", "", None, "£1,000,000"]


def test_readable_date_matches_strptime(spark):
    df = spark.createDataFrame([(v,) for v in DATES], "v string")
    got = {r.v: r.d for r in df.select("v", readable_date("v").alias("d")).collect()}
    for v in DATES:
        assert got[v] == ref_date(v), v


def test_amount_matches_python_rule(spark):
    df = spark.createDataFrame([(v,) for v in AMOUNTS], "v string")
    got = {r.v: r.a for r in df.select("v", amount("v").alias("a")).collect()}
    for v in AMOUNTS:
        assert got[v] == ref_amount(v), v


def test_integer_text(spark):
    vals = ["3", " 3", "3.0", "3.5", ".0", "-2", "x", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r.v: r.i for r in df.select("v", integer_value("v").alias("i")).collect()}
    assert got == {"3": 3, " 3": 3, "3.0": 3, "3.5": None, ".0": 0, "-2": -2, "x": None, None: None}


def test_na_trim_and_canonical(spark):
    vals = [" ord-0012\t", "　NA ", "n/a", "None", " ", None, "x"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = {r.v: (r.na, r.c, r.t) for r in df.select("v", is_na("v").alias("na"), canonical("v").alias("c"), utrim("v").alias("t")).collect()}
    assert rows[" ord-0012\t"] == (False, "ORD-0012", "ord-0012")
    assert rows["　NA "][0] is True
    assert all(rows[v][0] for v in ["n/a", "None", " ", None])
    assert rows["x"] == (False, "X", "x")


def test_letter_title_and_snake_case(spark):
    # Made-up names and headers for the test.
    df = spark.createDataFrame([("o'neil mc-donald", " OrderTotal "), ("ÉLODIE d'arc", "Order ID"), ("3rd", "unit.cost-usd")], "n string, h string")
    out = [(r.t, r.s) for r in df.select(letter_title("n").alias("t"), snake_case("h").alias("s")).collect()]
    assert out == [("O'Neil Mc-Donald", "order_total"), ("Élodie D'Arc", "order_id"), ("3Rd", "unit_cost_usd")]


def test_email_and_phone(spark):
    # Made-up contact values for the test.
    vals = [("a.b@example.com", "+1 (555) 123-4567"), ("bad@", "12-34"), (" x@y.io ", "555.123.4567.8901234")]
    df = spark.createDataFrame(vals, "e string, p string")
    out = [(r.e, r.p) for r in df.select(is_valid_email("e").alias("e"), is_valid_phone("p").alias("p")).collect()]
    assert out == [(True, True), (False, False), (True, False)]


def test_nfkc_python():
    assert unicodedata.normalize("NFKC", "Ｔａｎａｋａ") == "Tanaka"


def test_dates_and_changes_are_compiled(spark):
    """Spark interprets lambda functions row by row, and all that they are applied to."""
    rows = spark.createDataFrame([("2025-01-05", " a ")], "order_date string, notes string")
    cleaner = CellCleaner("notes", utrim("notes"), F.lit("string_trimmed"))
    for df in (rows.select(readable_date("order_date")), rows.select(changed_cells([cleaner]))):
        assert "lambda" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_white_space_and_na_tokens_at_both_ends(spark):
    values = [a + core + b for a in WHITE for core in ["", "NA", "none", "N", "nope", "é", "x y", "~"] for b in WHITE]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", utrim("v").alias("t"), is_na("v").alias("na"))
    assert [(r.t, r.na) for r in rows.collect()] == [(v.strip(), v.strip() in ["", "NA", "none"]) for v in values]
