"""Targets that remember: every version of a customer's details, which catalogues listed a
product, and orders whose files were delivered again.

Each job keeps its table under ``store`` and changes it by the deliveries that it hasn't
seen. Every step replaces whole keys, and the ledger entry comes last, so a run that was
stopped can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.functions.text import canonical, is_na, utrim
from siftwell.operators.buckets import BucketTable, DeliveryRuns, replacing
from siftwell.operators.ordering import global_rank
from siftwell.operators.sinks import Ledger, compiled_methods, merge_by_key, stored, work_dir
from siftwell.plans.intake import accepted_deliveries, content_signatures, gate_table, land_accepted
from siftwell.plans.warehouse import CUSTOMERS, META, ORDERS, PRODUCTS, load_rows, run_load, validate_for_load
from siftwell.sources.tables import DELIVERY, FEED_COLUMNS, ROW_ID, read_feed

DETAILS = ["email", "country", "city", "customer_segment"]


# ------------------------------------------------------------ customer versions


def customer_details(rows: DataFrame) -> DataFrame:
    """Details and place in arrival order of the customer lines that aren't rejected."""
    def text(c: str, default: str | None, case=lambda v: v) -> Column:
        return F.when(is_na(c), F.lit(default)).otherwise(case(utrim(c))).alias(c)

    ok = validate_for_load(rows, CUSTOMERS).where("outcome <> 'rejected'")
    return ok.select(
        canonical("customer_id").alias("customer_id"), F.lower(utrim("email")).alias("email"), text("country", "UNKNOWN", F.upper), text("city", None),
        text("customer_segment", "standard", F.lower), F.col("arrived_at").alias("valid_from"), F.col("file_name").alias("_file_name"), F.col("line_no").alias("_line_no"),
    )


def versions(rows: DataFrame) -> DataFrame:
    """Versions of each customer: a row whose details differ from those before it begins one.

    ``rows`` may hold versions found earlier, which stand for the rows they began with. A
    customer has few rows in a delivery, so a window per customer stays small."""
    details = F.struct(*DETAILS)
    by_customer = Window.partitionBy("customer_id").orderBy("valid_from", "_file_name", "_line_no")
    first = F.row_number().over(by_customer) == 1
    starts = rows.withColumn("_new", first | ~details.eqNullSafe(F.lag(details).over(by_customer))).where("_new")
    until = F.lead("valid_from").over(by_customer)
    return starts.select(
        "customer_id", F.row_number().over(by_customer).alias("version_no"), *DETAILS, "valid_from", until.alias("valid_to"),
        F.lead("customer_id").over(by_customer).isNull().alias("is_current"), "_file_name", "_line_no",
    )


def customer_history(spark: SparkSession, data_dir: str, store: str | None = None, max_deliveries: int | None = None) -> DataFrame:
    """Every version of each customer's details, and when it was valid."""
    root = store or work_dir(spark, "customer_history")
    table = BucketTable(spark, f"{root}/targets/customer_history", ["customer_id"])
    done = Ledger(spark, f"{root}/customer_history_ledger", "file_name string, arrived_at timestamp_ntz")
    feed = read_feed(spark, data_dir, "customers")
    accepted = accepted_deliveries(spark, data_dir, "customers")
    for run in DeliveryRuns(spark, f"{root}/customer_history_runs", "customer_history").all(accepted, done.read, max_deliveries):
        new = customer_details(feed.join(run.deliveries, DELIVERY, "left_semi"))
        table.rewrite(new, lambda known, new=new: versions(new if known is None else known.select(*new.columns).unionByName(new)))
        done.record(run.deliveries)
    return table.read(versions(customer_details(feed)).schema).drop("_file_name", "_line_no")


# ------------------------------------------------------------ catalogues


def _listings(known: DataFrame | None, listed: DataFrame, catalogues: DataFrame) -> DataFrame:
    """When each product was listed, after the ``listed`` ones (product_id, no, arrived_at) of
    some numbered ``catalogues`` in addition to those ``known``."""
    new = listed.select("product_id", "no", F.col("arrived_at").alias("last_listed"), F.col("arrived_at").alias("first_listed"), F.lit(0).cast("long").alias("times_restored"), F.lit(None).cast("timestamp_ntz").alias("deleted_at"), F.lit(False).alias("_known"))
    rows = new if known is None else known.drop("is_deleted").withColumn("_known", F.lit(True)).unionByName(new)
    # A stopped run may have counted some of these catalogues: their numbers are known.
    known_no = F.max(F.when(F.col("_known"), F.col("no"))).over(Window.partitionBy("product_id"))
    rows = rows.withColumn("_last", known_no).where("_known or _last is null or no > _last")
    missed = F.col("no") - F.lag("no").over(Window.partitionBy("product_id").orderBy("no")) > 1
    rows = rows.withColumn("_restored", F.when(missed, 1).otherwise(0))
    products = rows.groupBy("product_id").agg(
        F.max("no").alias("no"), F.max("last_listed").alias("last_listed"), F.min("first_listed").alias("first_listed"),
        (F.max("times_restored") + F.sum("_restored")).alias("times_restored"), F.max_by("deleted_at", "no").alias("deleted_at"),
    )
    after = catalogues.select((F.col("no") - 1).alias("no"), F.col("arrived_at").alias("_missed_at"))
    latest = catalogues.agg(F.max("no").alias("_latest"))
    products = products.join(after, "no", "left").withColumn("deleted_at", F.coalesce("deleted_at", "_missed_at"))
    return products.crossJoin(F.broadcast(latest)).withColumn("is_deleted", F.col("no") < F.col("_latest")).drop("_latest", "_missed_at")


def product_catalogue_sync(spark: SparkSession, data_dir: str, store: str | None = None, max_deliveries: int | None = None) -> DataFrame:
    """The loaded products with when catalogues listed them. Every accepted products
    delivery is a full catalogue; a product that the last one lacks is marked deleted."""
    root = store or work_dir(spark, "product_catalogue")
    loaded = run_load(spark, data_dir, PRODUCTS, root, max_deliveries).target.select("product_id", "product_name", "category", "price")
    table = BucketTable(spark, f"{root}/targets/product_listings", ["product_id"])
    done = Ledger(spark, f"{root}/catalogue_ledger", "file_name string, arrived_at timestamp_ntz")
    feed = read_feed(spark, data_dir, "products").where(~is_na("product_id")).select(*DELIVERY, canonical("product_id").alias("product_id"))
    accepted = accepted_deliveries(spark, data_dir, "products")
    for run in DeliveryRuns(spark, f"{root}/catalogue_runs", "catalogue").all(accepted, done.read, max_deliveries):
        before = done.read().count()
        catalogues = global_rank(run.deliveries, ["arrived_at", "file_name"], "no").withColumn("no", F.col("no") + before)
        listed = feed.join(catalogues, DELIVERY).select("product_id", "no", "arrived_at").distinct()
        keys = listed.select("product_id")
        known = table.read()
        touched = keys if known is None else keys.union(known.select("product_id"))  # any product may be missing now
        table.rewrite(touched, lambda known, listed=listed, catalogues=catalogues: _listings(known, listed, catalogues))
        done.record(run.deliveries)
    listings = table.read()
    if listings is None:
        listings = _listings(None, *[spark.createDataFrame([], s) for s in ("product_id string, no long, arrived_at timestamp_ntz", "no long, arrived_at timestamp_ntz")])
    return loaded.join(listings, "product_id").select(*loaded.columns, "first_listed", "last_listed", "is_deleted", "deleted_at", "times_restored")


def current_products(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The products that the last catalogue lists, for reports."""
    return product_catalogue_sync(spark, data_dir, store).where("not is_deleted").select("product_id", "product_name", "category", "price")


# ------------------------------------------------------------ files delivered again


def counted_deliveries(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Of the accepted and duplicate deliveries with equal content, the last one."""
    passed = gate_table(spark, data_dir).where((F.col("dataset_type") == dataset) & F.col("status").isin("accepted", "duplicate")).select(*DELIVERY)
    content = ["lines", "h1", "h2"]
    found = passed.join(content_signatures(spark, data_dir, [dataset]).drop("dataset"), DELIVERY, "left").fillna(0, content)
    return found.groupBy(*content).agg(F.max(F.struct("arrived_at", "file_name")).alias("last")).select("last.file_name", "last.arrived_at")


def orders_reprocess(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The orders target with files that were delivered again loaded anew: the new copy
    counts, and what the old one put into the target is taken back.

    Only orders that a new or replaced delivery names are rebuilt, from all lines about
    them in the landing area."""
    root = store or work_dir(spark, "orders_reprocess")
    target = BucketTable(spark, f"{root}/targets/orders", ["order_id"])
    ledger = BucketTable(spark, f"{root}/load_ledger", DELIVERY, 1)
    passed = gate_table(spark, data_dir).where(F.col("status").isin("accepted", "duplicate")).withColumn("status", F.lit("accepted"))
    land_accepted(spark, data_dir, passed, f"{root}/landing", datasets=["orders"])
    feed = read_feed(spark, data_dir, "orders")
    landed = spark.read.schema(feed.schema).parquet(f"{root}/landing/dataset=orders").withColumn("_copy", F.lit(1))

    counted = counted_deliveries(spark, data_dir, "orders").withColumn("state", F.lit("loaded"))
    known = ledger.read(counted.schema)
    changed = counted.join(known.where("state = 'loaded'"), DELIVERY, "left_anti")
    replaced = known.where("state = 'loaded'").join(counted, DELIVERY, "left_anti").withColumn("state", F.lit("replaced"))
    path = work_dir(spark, "changed-deliveries")
    changed.unionByName(replaced).write.parquet(path)
    changed = spark.read.schema(counted.schema).parquet(path)

    def orders_of(rows: DataFrame) -> DataFrame:
        validated = validate_for_load(rows, ORDERS)
        dated = load_rows(validated, ORDERS).withColumn("created_at", F.col("_arrived_at"))
        return merge_by_key(dated, ["order_id"], META, ["created_at"])

    if not changed.isEmpty():
        with compiled_methods(spark):
            named = landed.join(changed, DELIVERY, "left_semi").where(~is_na("order_id")).select(canonical("order_id").alias("order_id")).distinct()
            about = landed.join(counted, DELIVERY, "left_semi").withColumn("_key", canonical("order_id")).join(named.toDF("_key"), "_key", "left_semi").drop("_key")
            target.rewrite(named, replacing(named, ["order_id"], orders_of(about)))

            new = stored(validate_for_load(landed.join(changed.where("state = 'loaded'"), DELIVERY, "left_semi"), ORDERS), "validated-orders")
            rejected = new.where("outcome = 'rejected'").select(*ROW_ID, *FEED_COLUMNS["orders"], "violations")
            sides = {"quarantine/orders": rejected, "data_quality_scores": ORDERS.extras(new)["data_quality_scores"]}
            for name, rows in sides.items():
                BucketTable(spark, f"{root}/{name}", DELIVERY).rewrite(changed, replacing(changed, DELIVERY, rows))
        ledger.rewrite(changed, replacing(changed, DELIVERY, changed))

    out = target.read(orders_of(landed).schema)
    return out.select(
        "order_id", "customer_id", "order_date", "order_total", "order_status", "delivery_file", "created_at", F.col("_arrived_at").alias("updated_at")
    )
