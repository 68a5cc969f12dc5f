"""Reports over the loaded warehouse targets: revenue by day, month, category,
status and payment method, order balances and nested payments, customer and
stock summaries, searches and top lists, and referential checks.

The report functions take target DataFrames; the ``(spark, data_dir)`` query
functions load the targets they need with a full run first. Give several reports the same
``store``, and only the first has anything to load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.operators.ordering import global_rank, page
from siftwell.plans.customers import region_of
from siftwell.plans.warehouse import (
    customers_full_run, inventory_full_run, orders_full_run, payments_full_run, products_full_run,
)

REVENUE = "decimal(24,4)"


def revenue_by(orders: DataFrame, *keys) -> DataFrame:
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").cast(REVENUE).alias("revenue")
    )


def daily_revenue_of(orders: DataFrame) -> DataFrame:
    r = revenue_by(orders.where(F.col("order_date").isNotNull() & F.col("order_total").isNotNull()), "order_date")
    return r.withColumn("avg_order_value", F.round(F.col("revenue").cast("double") / F.col("orders"), 2))


def daily_revenue(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return daily_revenue_of(orders_full_run(spark, data_dir, store))


def monthly_revenue(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    o = orders_full_run(spark, data_dir, store).where(F.col("order_date").isNotNull())
    r = revenue_by(o, F.date_format("order_date", "yyyy-MM").alias("month"))
    return r.withColumn("avg_order_value", F.round(F.col("revenue").cast("double") / F.col("orders"), 2))


def category_revenue(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    o = orders_full_run(spark, data_dir, store)
    p = products_full_run(spark, data_dir, store).select("product_id", "category")
    j = o.join(p, "product_id", "left").withColumn("category", F.coalesce("category", F.lit("UNKNOWN")))
    r = revenue_by(j, "category")
    total = F.sum("revenue").over(Window.partitionBy())
    return r.withColumn("revenue_share", F.round(100.0 * F.col("revenue").cast("double") / total.cast("double"), 2))


def status_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    o = orders_full_run(spark, data_dir, store)
    c = o.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    return c.withColumn("pct", F.round(100.0 * F.col("orders") / F.sum("orders").over(Window.partitionBy()), 2))


def net_daily_revenue(spark: SparkSession, data_dir: str, date_from: str = "2026-01-01", date_to: str = "2026-06-30", store: str | None = None) -> DataFrame:
    o = orders_full_run(spark, data_dir, store).where(
        F.col("order_date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
        & ~F.col("order_status").isin("cancelled", "refunded")
    )
    return revenue_by(o, "order_date")


def revenue_by_payment_method(spark: SparkSession, data_dir: str, date_from: str = "2026-01-01", date_to: str = "2026-06-30", status: str = "completed", store: str | None = None) -> DataFrame:
    p = payments_full_run(spark, data_dir, store).where(
        F.col("payment_date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date")) & (F.col("transaction_status") == status)
    )
    return p.groupBy("payment_method").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(REVENUE).alias("amount"))


def collected_per_order(payments: DataFrame) -> DataFrame:
    done = payments.where(F.col("transaction_status") == "completed")
    return done.groupBy("order_id").agg(F.sum("amount").cast(REVENUE).alias("collected"), F.count(F.lit(1)).alias("payments"))


def order_collected_totals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    o = orders_full_run(spark, data_dir, store).select("order_id", "order_total")
    c = collected_per_order(payments_full_run(spark, data_dir, store))
    j = o.join(c, "order_id", "left")
    collected = F.coalesce("collected", F.lit(0).cast(REVENUE))
    return j.select(
        "order_id", "order_total", collected.alias("collected"),
        (F.col("order_total") - collected).cast(REVENUE).alias("balance"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
    )


def order_payments_nested(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    o = orders_full_run(spark, data_dir, store).select("order_id", "customer_id", "order_total")
    p = payments_full_run(spark, data_dir, store)
    item = F.struct("payment_date", "payment_id", "amount", "transaction_status")
    per = p.groupBy("order_id").agg(F.sort_array(F.collect_list(item)).alias("_p"))
    j = o.join(per, "order_id", "left")
    arr = F.transform(F.coalesce("_p", F.array().cast(per.schema["_p"].dataType)), lambda x: F.struct(
        x.payment_id.alias("payment_id"), x.amount.alias("amount"), x.payment_date.alias("payment_date"),
        x.transaction_status.alias("transaction_status")))
    return j.select("order_id", "customer_id", "order_total", arr.alias("payments"))


def customer_counts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    c = customers_full_run(spark, data_dir, store)
    by_country = c.groupBy(F.col("country").alias("value")).agg(F.count(F.lit(1)).alias("customers")).withColumn("dimension", F.lit("country"))
    by_seg = c.groupBy(F.col("customer_segment").alias("value")).agg(F.count(F.lit(1)).alias("customers")).withColumn("dimension", F.lit("segment"))
    return by_country.unionByName(by_seg).select("dimension", "value", "customers")


def stock_value_totals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    inv = inventory_full_run(spark, data_dir, store)
    return inv.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("stock_value").cast("decimal(28,4)").alias("stock_value"),
        F.sum(F.when(F.col("is_low_stock"), 1).otherwise(0)).cast("bigint").alias("low_stock_items"),
    )


def low_stock_items(spark: SparkSession, data_dir: str, warehouse_id: str | None = None, store: str | None = None) -> DataFrame:
    inv = inventory_full_run(spark, data_dir, store).where(F.col("quantity") <= F.col("reorder_point"))
    if warehouse_id is not None:
        inv = inv.where(F.col("warehouse_id") == warehouse_id)
    return inv.select(
        "product_id", "warehouse_id", "quantity", "reorder_point",
        (F.col("reorder_point") - F.col("quantity")).alias("shortfall"), "inventory_risk",
    )


def customer_search(spark: SparkSession, data_dir: str, query: str = "ka", country: str = "DE", page_no: int = 1, size: int = 20, store: str | None = None) -> DataFrame:
    c = customers_full_run(spark, data_dir, store)
    q = query.lower()
    hit = (F.lower("first_name").contains(q) | F.lower("last_name").contains(q) | F.lower("email").contains(q)) & (F.col("country") == country)
    m = c.where(hit).select("email", "first_name", "last_name")
    total = m.agg(F.count(F.lit(1)).alias("total"))
    p = page(m, ["last_name", "first_name", "email"], page_no, size)
    return p.crossJoin(total).select("position", "email", "first_name", "last_name", "total")


def orders_in_date_range(spark: SparkSession, data_dir: str, date_from: str = "2026-03-01", date_to: str = "2026-03-31", status: str = "delivered", store: str | None = None) -> DataFrame:
    o = orders_full_run(spark, data_dir, store).where(
        F.col("order_date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date")) & (F.col("order_status") == status)
    ).select("order_id", "customer_id", "order_date", "order_total")
    return global_rank(o, [F.col("order_date").desc(), F.col("order_id").asc()], "rank")


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10, store: str | None = None) -> DataFrame:
    r = revenue_by(orders_full_run(spark, data_dir, store), "customer_id")
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    top = r.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select("rank", "customer_id", "orders", "revenue")


def customer_order_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    cust = customers_full_run(spark, data_dir, store).select("email", "customer_id", "country")
    orders = orders_full_run(spark, data_dir, store).select("order_id", "customer_id", "order_total", "order_date")
    paid = collected_per_order(payments_full_run(spark, data_dir, store)).select("order_id", "collected")
    per_order = orders.join(paid, "order_id", "left")
    per_cust = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast(REVENUE).alias("revenue"),
        F.sum("collected").cast(REVENUE).alias("collected"),
        F.max("order_date").alias("last_order_date"),
    )
    j = cust.join(per_cust, "customer_id", "left")
    zero = F.lit(0).cast(REVENUE)
    return j.select(
        "email", "customer_id", region_of(F.col("country")).alias("region"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", zero).alias("revenue"), F.coalesce("collected", zero).alias("collected"),
        "last_order_date",
    )


def order_reference_check(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    orders = orders_full_run(spark, data_dir, store).select("customer_id", "product_id")
    custs = customers_full_run(spark, data_dir, store).select("customer_id").distinct().withColumn("_c", F.lit(True))
    prods = products_full_run(spark, data_dir, store).select("product_id").distinct().withColumn("_p", F.lit(True))
    j = orders.join(custs, "customer_id", "left").join(prods, "product_id", "left")
    agg = j.agg(
        F.count("customer_id").alias("c_checked"),
        F.sum(F.when(F.col("customer_id").isNotNull() & F.col("_c").isNull(), 1).otherwise(0)).alias("c_orphans"),
        F.sum(F.when(F.col("product_id").isNotNull() & (F.col("product_id") != "MISSING"), 1).otherwise(0)).alias("p_checked"),
        F.sum(F.when(F.col("product_id").isNotNull() & (F.col("product_id") != "MISSING") & F.col("_p").isNull(), 1).otherwise(0)).alias("p_orphans"),
    )
    rows = F.array(
        F.struct(F.lit("customer_id").alias("reference"), F.col("c_checked").alias("checked"), F.col("c_orphans").alias("orphans")),
        F.struct(F.lit("product_id").alias("reference"), F.col("p_checked").alias("checked"), F.col("p_orphans").alias("orphans")),
    )
    out = agg.select(F.explode(rows).alias("r")).select(
        "r.reference", F.col("r.checked").cast("bigint").alias("checked"), F.coalesce("r.orphans", F.lit(0)).cast("bigint").alias("orphans")
    )
    pct = F.round(F.try_divide(100.0 * F.col("orphans"), F.col("checked")), 2)
    return out.select("reference", "checked", "orphans", pct.alias("orphan_pct"), F.when(pct > 5, "error").otherwise("warning").alias("severity"))


def inventory_risk_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stock records per warehouse and inventory risk band, with units and value."""
    inv = inventory_full_run(spark, data_dir, store)
    return inv.groupBy("warehouse_id", "inventory_risk").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("stock_value").cast("decimal(28,4)").alias("stock_value"),
    )
