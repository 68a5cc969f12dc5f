"""Profiles of the order feed: per-column text profile, numeric profile of
totals and quantities, top values, per-delivery statistical flags, and the
approximate quantile / distinct-count summaries meant for the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.parse import amount, readable_date
from siftwell.functions.sql_text import na_sql, trim_sql
from siftwell.functions.text import canonical, is_na
from siftwell.operators import profile
from siftwell.plans.orders import ORDER_COLUMNS
from siftwell.sources.tables import DELIVERY, read_feed

NUMERIC_COLUMNS = ["order_total", "quantity"]
MONTHLY_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values, duplicates, padding and mixed case of every order column."""
    return profile.text_profile(read_feed(spark, data_dir, "orders"), ORDER_COLUMNS)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent raw values of every order column."""
    counts = profile.value_counts(read_feed(spark, data_dir, "orders"), ORDER_COLUMNS)
    return profile.top_values(counts, 10)


def _numeric_long(feed: DataFrame, keep: list[str]) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), amount(c).alias("x")) for c in NUMERIC_COLUMNS]))
    return feed.select(*keep, cells.alias("_c")).select(*keep, "_c.column_name", "_c.x")


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, mean, quantiles, spread, skew and outliers of order_total and quantity."""
    long = _numeric_long(read_feed(spark, data_dir, "orders"), [])
    return profile.numeric_stats(long, ["column_name"], large_groups=True).select(
        "column_name", "n", "min", "max", "mean", "median", "q1", "q3", "iqr", "std", "skew", "outliers"
    )


def delivery_stat_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery and numeric column: STAT_001 outliers, STAT_002 |skew| > 3,
    STAT_003 zero variance."""
    long = _numeric_long(read_feed(spark, data_dir, "orders"), DELIVERY)
    st = profile.numeric_stats(long, DELIVERY + ["column_name"])
    flags = F.array(
        F.when(F.col("outliers") > 0, F.struct(F.lit("STAT_001").alias("rule_code"), F.col("outliers").cast("double").alias("measure"))),
        F.when((F.col("n") >= 3) & (F.abs(F.col("skew")) > 3), F.struct(F.lit("STAT_002").alias("rule_code"), F.col("skew").alias("measure"))),
        F.when((F.col("n") > 1) & (F.col("std") == 0), F.struct(F.lit("STAT_003").alias("rule_code"), F.col("std").alias("measure"))),
    )
    return st.select(*DELIVERY, "column_name", F.explode(F.filter(flags, lambda f: f.isNotNull())).alias("_f")).select(
        *DELIVERY, "column_name", "_f.rule_code", F.lit("warning").alias("severity"), "_f.measure"
    )


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles (1 % rank error bound) of order totals per order month."""
    feed = read_feed(spark, data_dir, "orders")
    d = readable_date("order_date")
    t = amount("order_total")
    base = feed.select(F.date_format(d, "yyyy-MM").alias("month"), t.alias("x")).where(F.col("month").isNotNull())
    return profile.approx_quantiles(base, ["month"], "x", MONTHLY_PROBS, accuracy=10000)


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per order date from mergeable HLL sketches,
    with the exact number of lines."""
    feed = read_feed(spark, data_dir, "orders")
    d = readable_date("order_date")
    base = feed.where(~is_na("customer_id")).select(d.alias("order_date"), canonical("customer_id").alias("c")).where(
        F.col("order_date").isNotNull()
    )
    daily = base.groupBy("order_date").agg(profile.sketch_distinct(F.col("c")).alias("sketch"), F.count(F.lit(1)).alias("lines"))
    return daily.select("order_date", F.hll_sketch_estimate("sketch").cast("bigint").alias("customers"), "lines")


def _cells_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM {table}" for c in columns)


# DuckDB statement of what text_column_profile returns.
TEXT_COLUMN_PROFILE_SQL = f"""
WITH vc AS (
  SELECT column_name, value, count(*) AS n, {na_sql('value')} AS na
  FROM ({_cells_sql('order_feed', ORDER_COLUMNS)}) GROUP BY ALL
)
SELECT column_name, sum(n) AS total, sum(CASE WHEN na THEN n ELSE 0 END) AS nulls,
       round(100.0 * sum(CASE WHEN na THEN n ELSE 0 END) / sum(n), 2) AS null_pct,
       count(*) FILTER (WHERE NOT na) AS "distinct",
       sum(n) - sum(CASE WHEN na THEN n ELSE 0 END) - count(*) FILTER (WHERE NOT na) AS duplicates,
       sum(CASE WHEN NOT na AND {trim_sql('value')} <> value THEN n ELSE 0 END) AS padded,
       coalesce(bool_or(NOT na AND regexp_matches(value, '\\p{{L}}') AND NOT regexp_matches(value, '\\p{{Lu}}')), false)
         AND coalesce(bool_or(NOT na AND regexp_matches(value, '\\p{{Lu}}')), false) AS mixed_case
FROM vc GROUP BY column_name
"""

# DuckDB statement of what top_values returns.
TOP_VALUES_SQL = f"""
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS rank FROM (
    SELECT column_name, value, count(*) AS count FROM ({_cells_sql('order_feed', ORDER_COLUMNS)})
    WHERE NOT {na_sql('value')} GROUP BY ALL
  )
) WHERE rank <= 10
"""
