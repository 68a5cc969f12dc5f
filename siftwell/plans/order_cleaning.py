"""Orders cleaning and transformation: cleaned text values with a cell-level
change log, per-delivery cleaning metrics, derived business fields, content
fingerprints, personal-data masking and transformation lineage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.parse import amount, amount_text, integer_value, readable_date
from siftwell.functions.pii import mask_pii
from siftwell.functions.text import is_na, remove_ws, utrim
from siftwell.operators.cleaning import CellCleaner, changed_cells, clean, cleaning_actions, cleaning_summary
from siftwell.operators.duplicates import flag_key_repeats
from siftwell.plans.orders import ORDER_COLUMNS, validate_orders
from siftwell.sources.tables import DELIVERY, ROW_ID, read_feed

REFERENCE_DATE = "2027-01-01"
ACTIVE_STATUSES = ["pending", "processing", "confirmed", "shipped"]


def _trimmed(c: str, na_value: str | None = None, na_kind: str = "null_flagged") -> CellCleaner:
    raw = F.col(c)
    if na_value is None:
        return CellCleaner(c, F.when(~is_na(raw), utrim(raw)).otherwise(raw), F.lit("string_trimmed"))
    value = F.when(is_na(raw), F.lit(na_value)).otherwise(utrim(raw))
    return CellCleaner(c, value, F.when(is_na(raw), na_kind).otherwise("string_trimmed"))


def order_cleaners(date: Column | None = None, total: Column | None = None) -> list[CellCleaner]:
    """The orders cleaning rules, applied to rows that passed validation. ``date`` is the
    parsed order date and ``total`` the stripped total, if there are any already."""
    oid = F.col("order_id")
    oid_t = utrim(oid)
    status = F.col("status")
    st_t = utrim(status)
    date_iso = (readable_date("order_date") if date is None else date).cast("string")
    qty = F.col("quantity")
    return [
        CellCleaner("order_id", F.upper(oid_t),
                    F.when(F.upper(oid_t) != oid_t, "case_normalized").otherwise("string_trimmed")),
        _trimmed("customer_id"),
        CellCleaner("order_date", F.coalesce(date_iso, F.col("order_date")), F.lit("date_standardized")),
        CellCleaner("order_total", amount_text("order_total") if total is None else total, F.lit("numeric_cleaned")),
        CellCleaner("status", F.when(is_na(status), F.lit("unknown")).otherwise(F.lower(st_t)),
                    F.when(is_na(status), "null_flagged").when(F.lower(st_t) != st_t, "case_normalized").otherwise("string_trimmed")),
        _trimmed("product_id", "MISSING"),
        CellCleaner("quantity", F.when(is_na(qty), F.lit("1")).otherwise(remove_ws(qty)),
                    F.when(is_na(qty), "null_filled").otherwise("numeric_cleaned")),
        _trimmed("shipping_address", "MISSING"),
        _trimmed("notes", "", "null_filled"),
    ]


def accepted_order_rows(feed: DataFrame) -> DataFrame:
    """Order lines not rejected by the orders rules (valid and warning lines), with the
    parsed order date in ``_date``."""
    return validate_orders(feed).where(F.col("outcome") != "rejected").select(*ROW_ID, *ORDER_COLUMNS, "_date")


def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text values of every non-rejected order line."""
    rows = accepted_order_rows(read_feed(spark, data_dir, "orders"))
    return clean(rows, order_cleaners(F.col("_date"))).select(*ROW_ID, *ORDER_COLUMNS)


def order_cleaning_log(feed: DataFrame) -> DataFrame:
    return cleaning_actions(accepted_order_rows(feed), order_cleaners(F.col("_date")), ROW_ID)


def orders_cleaning_actions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Cell-level cleaning log, appended to the cleaning log table under ``store``."""
    from siftwell.operators.sinks import append_table, work_dir

    log = order_cleaning_log(read_feed(spark, data_dir, "orders"))
    root = store or work_dir(spark, "orders_cleaning")
    return append_table(spark, log, f"{root}/cleaning_log")


def cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: rows in, changed cells, modified rows, share modified."""
    feed = read_feed(spark, data_dir, "orders")
    rows = accepted_order_rows(feed)
    acts = cleaning_actions(rows, order_cleaners(F.col("_date")), ROW_ID)
    return cleaning_summary(rows, acts, DELIVERY, "line_no")


def cleaning_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning would do to every delivered order line, with nothing written.

    A line that lacks a key value would be dropped (one row per missing column), a
    repeat of an earlier order_id of its delivery would be removed as a duplicate,
    and any other line has one row per cell that would change."""
    feed = read_feed(spark, data_dir, "orders")

    def effect(column: str, name: str) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.col(column).alias("before"), F.lit(None).cast("string").alias("after"), F.lit(name).alias("effect"))

    required = ["order_id", "customer_id", "order_date", "order_total"]
    missing = F.filter(F.array(*[F.when(is_na(c), effect(c, "dropped")) for c in required]), lambda e: e.isNotNull())
    rows = feed.withColumn("_missing", missing).withColumn("_key", F.when(F.size("_missing") == 0, F.col("order_id")))
    rows = flag_key_repeats(rows, "_key", DELIVERY, ["line_no"], "_repeat", "_first")
    changes = F.transform(changed_cells(order_cleaners()), lambda a: F.struct(a.column_name, a.before, a.after, F.lit("changed").alias("effect")))
    effects = F.when(F.size("_missing") > 0, F.col("_missing")).when(F.col("_repeat"), F.array(effect("order_id", "duplicate"))).otherwise(changes)
    return rows.select(*ROW_ID, F.explode(effects).alias("_e")).select(*ROW_ID, "_e.*")


# ----------------------------------------------------------- derived fields


def value_band(t: Column) -> Column:
    """micro (<= 50), small (<= 200), medium (<= 500), large (<= 1000), enterprise."""
    return (
        F.when(t.isNull(), F.lit(None))
        .when(t <= 50, "micro").when(t <= 200, "small").when(t <= 500, "medium").when(t <= 1000, "large")
        .otherwise("enterprise")
    )


def order_derived_fields(spark: SparkSession, data_dir: str, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """Order age, year, month, value band, average unit price and activity flags."""
    feed = read_feed(spark, data_dir, "orders")
    d = readable_date("order_date")
    t = amount("order_total")
    q = integer_value("quantity")
    s = F.lower(utrim("status"))
    return feed.select(
        *ROW_ID,
        F.datediff(F.lit(reference_date).cast("date"), d).alias("order_age_days"),
        F.year(d).alias("order_year"),
        F.month(d).alias("order_month"),
        F.coalesce(t >= 1000, F.lit(False)).alias("is_high_value"),
        F.coalesce(t >= 500, F.lit(False)).alias("is_high_value_order"),
        value_band(t).alias("order_value_band"),
        F.when(q != 0, F.round(t / q, 4)).alias("avg_unit_price"),
        F.coalesce(s.isin(ACTIVE_STATUSES) & ~is_na("status"), F.lit(False)).alias("is_active_order"),
    )


def fingerprint(columns: list[str]) -> Column:
    """SHA-256 (hex) of the values joined by '|', nulls written as ``None``."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("None")) for c in columns]), 256)


def line_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable content fingerprint of every order line."""
    feed = read_feed(spark, data_dir, "orders")
    return feed.select(*ROW_ID, fingerprint(ORDER_COLUMNS).alias("fingerprint"))


def notes_pii_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order notes and addresses with email local parts, card and phone numbers masked."""
    feed = read_feed(spark, data_dir, "orders")
    return feed.select(*ROW_ID, mask_pii(F.col("notes")).alias("notes"), mask_pii(F.col("shipping_address")).alias("shipping_address"))


# ------------------------------------------------------ transformation steps


@dataclass(frozen=True)
class DerivedColumn:
    name: str
    value: Column
    sources: tuple[str, ...]


def order_transform_steps(reference_date: str = REFERENCE_DATE) -> list[tuple[str, str, list[DerivedColumn]]]:
    """The orders transformation as ordered (step, action, columns) on cleaned text."""
    d = F.to_date("order_date")
    t = F.col("order_total")
    ref = F.lit(reference_date).cast("date")
    return [
        ("standardize", "renamed", [DerivedColumn("order_status", F.col("status"), ("status",))]),
        ("type_cast", "cast", [
            DerivedColumn("order_date", readable_date("order_date"), ("order_date",)),
            DerivedColumn("order_total", amount("order_total").cast("decimal(14,4)"), ("order_total",)),
            DerivedColumn("quantity", integer_value("quantity"), ("quantity",)),
        ]),
        ("date_features", "added", [
            DerivedColumn("order_date_year", F.year(d), ("order_date",)),
            DerivedColumn("order_date_month", F.month(d), ("order_date",)),
            DerivedColumn("order_date_quarter", F.quarter(d), ("order_date",)),
            DerivedColumn("order_date_week", F.weekofyear(d), ("order_date",)),
            DerivedColumn("order_date_day_of_week", F.date_format(d, "EEEE"), ("order_date",)),
            DerivedColumn("order_date_is_weekend", F.dayofweek(d).isin(1, 7), ("order_date",)),
            DerivedColumn("order_date_age_days", F.datediff(ref, d), ("order_date",)),
        ]),
        ("business_rules", "added", [
            DerivedColumn("is_high_value", t >= 1000, ("order_total",)),
            DerivedColumn("order_value_band", value_band(t), ("order_total",)),
            DerivedColumn("avg_unit_price", F.when(F.col("quantity") != 0, F.round(t / F.col("quantity"), 4)), ("order_total", "quantity")),
        ]),
        ("feature_engineering", "added", [
            DerivedColumn("is_high_value_order", t >= 500, ("order_total",)),
            DerivedColumn("is_active_order", F.col("order_status").isin(ACTIVE_STATUSES), ("order_status",)),
        ]),
    ]


def transform_orders(cleaned: DataFrame, reference_date: str = REFERENCE_DATE) -> DataFrame:
    df = cleaned
    for _, _, cols in order_transform_steps(reference_date):
        df = df.withColumns({c.name: c.value for c in cols})
    return df


def transformation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transformation step of the orders run: each column added, cast or
    renamed, its source columns and the number of rows given a value."""
    feed = read_feed(spark, data_dir, "orders")
    cleaned = clean(accepted_order_rows(feed), order_cleaners())
    steps = order_transform_steps()
    out = transform_orders(cleaned)
    names = [c.name for _, _, cols in steps for c in cols]
    counts = out.agg(*[F.count(F.col(n)).alias(f"_{i}") for i, n in enumerate(names)], F.count(F.lit(1)).alias("_rows"))
    recs = []
    i = 0
    for order, (step, action, cols) in enumerate(steps, start=1):
        for c in cols:
            recs.append(F.struct(
                F.lit(order).alias("step_order"), F.lit(step).alias("step"), F.lit(action).alias("action"),
                F.lit(c.name).alias("column_name"), F.array(*[F.lit(s) for s in c.sources]).alias("source_columns"),
                F.col(f"_{i}").cast("bigint").alias("rows_affected"), F.col("_rows").cast("bigint").alias("rows_in"),
            ))
            i += 1
    return counts.select(F.explode(F.array(*recs)).alias("r")).select("r.*")


# DuckDB statement of what line_fingerprint returns.
LINE_FINGERPRINT_SQL = """
SELECT file_name, arrived_at, line_no,
       sha256(concat_ws('|', coalesce(order_id, 'None'), coalesce(customer_id, 'None'), coalesce(order_date, 'None'),
                        coalesce(order_total, 'None'), coalesce(status, 'None'), coalesce(product_id, 'None'),
                        coalesce(quantity, 'None'), coalesce(shipping_address, 'None'), coalesce(notes, 'None'))) AS fingerprint
FROM order_feed
"""
