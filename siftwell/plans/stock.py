"""Product and inventory feed operators: statistic-based cost fills, stock
quantity interpolation along each record's snapshot history, and duplicate
(product, warehouse) pairs per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.parse import amount
from siftwell.functions.sql_text import na_sql
from siftwell.functions.text import canonical, is_na
from siftwell.operators.fill import column_statistics, interpolate_linear
from siftwell.sources.tables import ARRIVAL_ORDER, DELIVERY, ROW_ID, read_feed


def cost_fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing costs filled with the column mean, median and mode (three alternatives)."""
    feed = read_feed(spark, data_dir, "products")
    x = feed.select(*ROW_ID, amount("cost").alias("cost"))
    stats = column_statistics(x, "cost")
    out = x.crossJoin(F.broadcast(stats))
    return out.select(
        *ROW_ID, "cost",
        F.coalesce("cost", "mean").alias("cost_mean"),
        F.coalesce("cost", "median").alias("cost_median"),
        F.coalesce("cost", "mode").alias("cost_mode"),
    )


def stock_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing quantities interpolated along each canonical inventory_id's
    history in arrival order (copies of a row count once)."""
    feed = read_feed(spark, data_dir, "inventory").dropDuplicates(ROW_ID)
    df = feed.where(~is_na("inventory_id")).select(
        canonical("inventory_id").alias("inventory_id"), *ROW_ID, amount("quantity").alias("quantity")
    )
    out = interpolate_linear(df, "quantity", ["inventory_id"], ARRIVAL_ORDER, "quantity_filled", 4)
    return out.select("inventory_id", *ROW_ID, "quantity", "quantity_filled")


def stock_pair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inventory delivery, surplus lines sharing a raw (product, warehouse) pair."""
    feed = read_feed(spark, data_dir, "inventory").where(~is_na("product_id") & ~is_na("warehouse_id"))
    pairs = feed.groupBy(*DELIVERY, "product_id", "warehouse_id").agg(F.count(F.lit(1)).alias("n"))
    per = pairs.groupBy(*DELIVERY).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("pairs"))
    return per.where(F.col("rows") > F.col("pairs")).select(
        *DELIVERY, F.col("rows").cast("bigint"), (F.col("rows") - F.col("pairs")).cast("bigint").alias("duplicates"),
        F.lit("DUP_003").alias("rule_code"), F.lit("error").alias("severity"),
    )


# DuckDB statement of what stock_pair_duplicates returns.
STOCK_PAIR_DUPLICATES_SQL = f"""
SELECT file_name, arrived_at, sum(n) AS rows, sum(n) - count(*) AS duplicates, 'DUP_003' AS rule_code, 'error' AS severity
FROM (
  SELECT file_name, arrived_at, product_id, warehouse_id, count(*) AS n
  FROM inventory_feed
  WHERE NOT {na_sql('product_id')} AND NOT {na_sql('warehouse_id')}
  GROUP BY ALL
) GROUP BY file_name, arrived_at
HAVING sum(n) > count(*)
"""
