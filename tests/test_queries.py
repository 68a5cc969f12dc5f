"""Queries over the small tables and the odd tables (nulls, repeated rows,
repeated keys): invariants, and the SQL statements kept beside the queries."""

import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from siftwell.plans import customers, intake, order_cleaning, order_profile, orders, payments, runs, stock, warehouse
from siftwell.sources.tables import read_table

SQL_CHECKS = [
    ("stage_duration_stats", runs.stage_duration_stats, runs.STAGE_DURATION_STATS_SQL),
    ("latest_stage_per_run", runs.latest_stage_per_run, runs.LATEST_STAGE_PER_RUN_SQL),
    ("run_metrics", runs.run_metrics, runs.RUN_METRICS_SQL),
    ("run_kpis", runs.run_kpis, runs.RUN_KPIS_SQL),
    ("line_fingerprint", order_cleaning.line_fingerprint, order_cleaning.LINE_FINGERPRINT_SQL),
    ("duplicate_key_lines", orders.duplicate_key_lines, orders.DUPLICATE_KEY_LINES_SQL),
    ("exact_duplicate_lines", orders.exact_duplicate_lines, orders.EXACT_DUPLICATE_LINES_SQL),
    ("required_field_violations", orders.required_field_violations, orders.REQUIRED_FIELD_VIOLATIONS_SQL),
    ("stock_pair_duplicates", stock.stock_pair_duplicates, stock.STOCK_PAIR_DUPLICATES_SQL),
    ("header_standardize", intake.header_standardize, intake.HEADER_STANDARDIZE_SQL),
    ("archive_member_check", intake.archive_member_check, intake.ARCHIVE_MEMBER_CHECK_SQL),
    ("delivery_metadata", intake.delivery_metadata, intake.DELIVERY_METADATA_SQL),
    ("customer_region_enrich", customers.customer_region_enrich, customers.CUSTOMER_REGION_ENRICH_SQL),
    ("currency_symbol_enrich", payments.currency_symbol_enrich, payments.CURRENCY_SYMBOL_ENRICH_SQL),
    ("payment_method_categories", payments.payment_method_categories, payments.PAYMENT_METHOD_CATEGORIES_SQL),
    ("amount_clean", payments.amount_clean, payments.AMOUNT_CLEAN_SQL),
    ("text_column_profile", order_profile.text_column_profile, order_profile.TEXT_COLUMN_PROFILE_SQL),
    ("top_values", order_profile.top_values, order_profile.TOP_VALUES_SQL),
    ("rare_values", payments.rare_values, payments.RARE_VALUES_SQL),
    ("target_check_rejects", payments.target_check_rejects, payments.TARGET_CHECK_REJECTS_SQL),
    ("payment_orphan_summary", payments.payment_orphan_summary, payments.PAYMENT_ORPHAN_SUMMARY_SQL),
    ("empty_lines", customers.empty_lines, customers.EMPTY_LINES_SQL),
    ("country_forward_fill", customers.country_forward_fill, customers.COUNTRY_FORWARD_FILL_SQL),
    ("customer_dedup_policies", customers.customer_dedup_policies, customers.CUSTOMER_DEDUP_POLICIES_SQL),
    ("status_category_check", orders.status_category_check, orders.STATUS_CATEGORY_CHECK_SQL),
    ("column_null_rates", orders.column_null_rates, orders.COLUMN_NULL_RATES_SQL),
]


def duck(data_dir, sql):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or (not isinstance(v, (list, tuple, dict)) and not hasattr(v, "__len__") and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(pdf):
    return sorted((tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False)), key=repr)


@pytest.mark.parametrize("name,fn,sql", SQL_CHECKS, ids=[c[0] for c in SQL_CHECKS])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, which, name, fn, sql):
    d = os.path.join(data_root, which)
    got = fn(spark, d).toPandas()
    exp = duck(d, sql)
    assert list(got.columns) == list(exp.columns)
    assert rows_of(got) == rows_of(exp)


def test_line_status_partitions_every_line(spark, odd_dir):
    st = orders.order_line_status(spark, odd_dir)
    feed = read_table(spark, odd_dir, "order_feed")
    assert st.count() == feed.count()
    counts = {r.outcome: r["count"] for r in st.groupBy("outcome").count().collect()}
    assert set(counts) <= {"valid", "warning", "rejected"}
    cleaned = order_cleaning.orders_clean(spark, odd_dir).count()
    assert cleaned == counts.get("valid", 0) + counts.get("warning", 0)


def test_cleaning_log_agrees_with_cleaned_values(spark, odd_dir):
    acts = order_cleaning.orders_cleaning_actions(spark, odd_dir)
    cleaned = order_cleaning.orders_clean(spark, odd_dir)
    k = ["file_name", "arrived_at", "line_no"]
    sample = acts.where(F.col("column_name") == "status").join(cleaned.select(*k, "status").dropDuplicates(k), k)
    assert sample.where(F.col("after") != F.col("status")).count() == 0
    assert acts.where(F.col("before").eqNullSafe(F.col("after"))).count() == 0


def test_scores_within_bounds(spark, odd_dir):
    s = orders.delivery_quality_score(spark, odd_dir)
    dims = ["completeness", "validity", "consistency", "uniqueness", "integrity", "timeliness", "overall"]
    assert s.where(" OR ".join(f"{d} < 0 OR {d} > 100" for d in dims)).count() == 0


def test_gate_one_row_per_delivery(spark, odd_dir):
    g = intake.gate_outcomes(spark, odd_dir)
    fa = read_table(spark, odd_dir, "file_arrivals")
    assert g.count() == fa.count()
    assert g.where("status = 'rejected' AND reason IS NULL").count() == 0


def test_full_run_rerun_loads_nothing_twice(spark, small_dir, tmp_path):
    store = str(tmp_path / "wh")
    first = warehouse.run_load(spark, small_dir, warehouse.ORDERS, store, max_deliveries=1)
    second = warehouse.run_load(spark, small_dir, warehouse.ORDERS, store)
    third = warehouse.run_load(spark, small_dir, warehouse.ORDERS, store)
    single = warehouse.run_load(spark, small_dir, warehouse.ORDERS, str(tmp_path / "once"))
    ledger = third.ledger
    assert ledger.count() == ledger.select("file_name", "arrived_at").distinct().count()
    assert second.target.exceptAll(single.target).count() == 0 and single.target.exceptAll(third.target).count() == 0
    assert first.target.count() <= single.target.count()


def test_target_keys_unique(spark, small_dir):
    for ds, keys in [("customers", ["email"]), ("inventory", ["product_id", "warehouse_id"]), ("payments", ["payment_id"])]:
        t = warehouse.run_load(spark, small_dir, warehouse.LOADS[ds]).target
        assert t.count() == t.select(*keys).distinct().count(), ds


def test_full_run_side_outputs_and_watermark(spark, small_dir, tmp_path):
    store = str(tmp_path / "wh")
    warehouse.run_load(spark, small_dir, warehouse.ORDERS, store)
    scores = spark.read.parquet(f"{store}/data_quality_scores")
    assert scores.count() == scores.select("file_name", "arrived_at").distinct().count() > 0
    assert spark.read.parquet(f"{store}/cleaning_log").count() > 0
    inv = str(tmp_path / "inv")
    warehouse.run_load(spark, small_dir, warehouse.INVENTORY, inv, max_deliveries=1)
    resumed = warehouse.run_load(spark, small_dir, warehouse.INVENTORY, inv).target
    single = warehouse.run_load(spark, small_dir, warehouse.INVENTORY, str(tmp_path / "single")).target
    assert resumed.exceptAll(single).count() == single.exceptAll(resumed).count() == 0 < single.count()
    mark = spark.read.parquet(f"{inv}/watermarks").agg(F.max("watermark")).first()[0]
    assert mark == single.agg(F.max("last_updated")).first()[0]
