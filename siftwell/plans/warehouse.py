"""Full runs: validate, quarantine, clean, transform and load every accepted
delivery of a dataset into its warehouse target.

Each dataset is described by a :class:`DatasetLoad`: rejection and warning
rules, the projection from raw text to target columns, the target key and the
merge policy. :func:`run_load` executes one run:

1. accepted deliveries of the dataset not yet in the load ledger (optionally
   only the first ``max_deliveries`` of them, in arrival order);
2. one fused rule pass (plus the in-delivery key-repeat window);
3. the side tables: rejected lines with their violations, the report of what
   each delivery inserted and updated, and others that the dataset asks for;
4. the rest projected to target columns and merged into the target's buckets
   that hold their keys (last row in arrival order wins, creation fields kept);
5. the ledger entries.

A rerun skips ledgered deliveries. After a stop, the run is taken up with the
deliveries it had; side tables that it has written stay as they are, and the
merge is idempotent, so nothing is loaded or reported twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.functions.parse import (
    AMOUNT_RE, amount, amount_decimal, amount_text, integer_value, is_valid_email, parse_boolean, readable_date,
)
from siftwell.functions.text import canonical, is_na, letter_title, lower_trim, utrim
from siftwell.operators.duplicates import flag_key_repeats, flag_repeats
from siftwell.operators.rules import Rule, apply_rules, with_outcome
from siftwell.operators.buckets import BucketTable, DeliveryRuns, Run, RunTable
from siftwell.operators.cleaning import cleaning_actions
from siftwell.operators.sinks import Ledger, compiled_methods, merge_by_key, work_dir
from siftwell.plans.intake import accepted_deliveries
from siftwell.plans.order_cleaning import order_cleaners, value_band
from siftwell.plans.orders import ORDER_COLUMNS, ORDER_STATUSES, delivery_scores
from siftwell.plans.payments import PAYMENT_METHODS, TRANSACTION_STATUSES
from siftwell.sources.tables import DELIVERY, FEED_COLUMNS, ROW_ID, read_feed

LEDGER_SCHEMA = "dataset string, file_name string, arrived_at timestamp_ntz, rows_loaded bigint"
REPORT_SCHEMA = "file_name string, arrived_at timestamp_ntz, dataset string, rows_read long, rows_rejected long, keys_inserted long, keys_updated long"
FIGURES_SCHEMA = "dataset string, deliveries long, rows_in long, rows_rejected long, rows_loadable long, rows_out long"
META = ["_arrived_at", "_file_name", "_line_no", "_copy"]
PREMIUM_SEGMENTS = ["gold", "platinum", "vip"]


def _titled(c: str) -> Column:
    return letter_title(utrim(c))


def _text_or(c: str, default: str, how: Callable[[Column], Column] = utrim) -> Column:
    return F.when(is_na(c), F.lit(default)).otherwise(how(F.col(c)))


@dataclass
class DatasetLoad:
    dataset: str
    raw_key: str
    rejects: Callable[[], list[Rule]]
    project: Callable[[], dict[str, Column]]
    keys: list[str]
    columns: list[str]
    warnings: Callable[[], list[Rule]] = lambda: []
    first_cols: list[str] = field(default_factory=list)
    order: list[str] = field(default_factory=lambda: META)
    loadable: Callable[[], Column] | None = None
    finish: Callable[[DataFrame, SparkSession, str], DataFrame] | None = None
    # Values parsed once before the rules and kept in the stage table, so the
    # rules and the target projection read them instead of parsing again.
    parsed: Callable[[], dict[str, Column]] = lambda: {}
    # Incremental loads: only rows whose value here is above the stored
    # watermark are loaded; the new maximum is stored after each load.
    watermark: str | None = None
    # Whether validated rows also tell, in ``_dup_row``, if they equal an earlier line of the delivery.
    row_repeats: bool = False
    # Further side tables of a run by name, from its validated rows.
    extras: Callable[[DataFrame], dict[str, DataFrame]] = lambda rows: {}


# ------------------------------------------------------------ the datasets


def _amount_of(text: str) -> Column:
    """Double value of already stripped amount text (see ``amount_text``)."""
    return F.when(F.col(text).rlike(AMOUNT_RE), F.col(text).try_cast("double"))


def _decimal_of(text: str, precision: int, scale: int) -> Column:
    return F.when(F.col(text).rlike(AMOUNT_RE), F.col(text).try_cast(f"decimal({precision},{scale})"))


def _order_parsed() -> dict[str, Column]:
    total = amount_text("order_total")
    value = F.when(total.rlike(AMOUNT_RE), total.try_cast("decimal(14,4)"))
    return {"_date": readable_date("order_date"), "_total_text": total, "_total": value}


def _order_rejects() -> list[Rule]:
    # The text is read again only where the decimal doesn't tell: it may be rounded or out of range.
    t = _amount_of("_total_text")
    not_positive = F.when(F.col("_total") > 0, F.lit(False)).otherwise(F.coalesce(t, F.lit(0.0)) <= 0)
    s = lower_trim("status")
    return [
        Rule("ORD_001", "error", "order_id", is_na("order_id")),
        Rule("ORD_004", "error", "customer_id", is_na("customer_id")),
        Rule("ORD_002", "error", "order_total", not_positive),
        Rule("ORD_003", "error", "order_date", F.col("_date").isNull()),
        Rule("ORD_005", "error", "status", ~F.coalesce(s.isin(ORDER_STATUSES), F.lit(False))),
    ]


def _order_warnings() -> list[Rule]:
    return [
        Rule("ORD_006", "warning", "quantity", F.when(F.col("quantity").contains("-"), amount("quantity") < 0)),
        Rule("ORD_007", "warning", "order_total", F.when(F.col("_total") < 999_999, F.lit(False)).otherwise(_amount_of("_total_text") >= 1_000_000)),
    ]


def _order_project() -> dict[str, Column]:
    total = F.col("_total")
    return {
        "order_id": canonical("order_id"),
        "customer_id": utrim("customer_id"),
        "order_date": F.col("_date"),
        "order_total": total,
        "order_status": lower_trim("status"),
        "product_id": _text_or("product_id", "MISSING"),
        "quantity": F.when(is_na("quantity"), F.lit(1).cast("bigint")).otherwise(integer_value("quantity")),
        "is_high_value": total >= 1000,
        "order_value_band": value_band(total),
        "delivery_file": F.col("file_name"),
    }


def _order_extras(validated: DataFrame) -> dict[str, DataFrame]:
    """Quality score per delivery and the cell-level cleaning log of the run."""
    kept = validated.where(F.col("outcome") != "rejected").select(*ROW_ID, *ORDER_COLUMNS, "_date", "_total_text")
    repeats = [F.col("_dup_key").alias("dup_key"), F.col("_dup_row").alias("dup_row")]
    return {
        # Loads reject all that the scores count as an error, and more.
        "data_quality_scores": delivery_scores(validated.select(*ROW_ID, *ORDER_COLUMNS, "_date", "outcome", *repeats), F.col("outcome") == "rejected"),
        "cleaning_log": cleaning_actions(kept, order_cleaners(F.col("_date"), F.col("_total_text")), ROW_ID),
    }


ORDERS = DatasetLoad(
    dataset="orders", raw_key="order_id", rejects=_order_rejects, warnings=_order_warnings, project=_order_project,
    keys=["order_id"], parsed=_order_parsed, row_repeats=True, extras=_order_extras,
    columns=["order_id", "customer_id", "order_date", "order_total", "order_status", "product_id", "quantity",
             "is_high_value", "order_value_band", "delivery_file"],
)


def _customer_rejects() -> list[Rule]:
    return [
        Rule("CUS_001", "error", "customer_id", is_na("customer_id")),
        Rule("CUS_002", "error", "first_name", is_na("first_name")),
        Rule("CUS_003", "error", "last_name", is_na("last_name")),
        Rule("FMT_003", "error", "email", ~is_valid_email("email")),
    ]


def _customer_project() -> dict[str, Column]:
    seg = _text_or("customer_segment", "standard", lambda c: F.lower(utrim(c)))
    return {
        "email": F.lower(utrim("email")),
        "customer_id": canonical("customer_id"),
        "first_name": _titled("first_name"),
        "last_name": _titled("last_name"),
        "phone": _text_or("phone", "MISSING"),
        "country": _text_or("country", "UNKNOWN", lambda c: F.upper(utrim(c))),
        "customer_segment": seg,
        "created_date": readable_date("created_date"),
        "is_premium": seg.isin(PREMIUM_SEGMENTS),
    }


CUSTOMERS = DatasetLoad(
    dataset="customers", raw_key="customer_id", rejects=_customer_rejects, project=_customer_project,
    keys=["email"], first_cols=["created_date"],
    columns=["email", "customer_id", "first_name", "last_name", "phone", "country", "customer_segment", "created_date", "is_premium"],
)


def margin_tier(pct: Column) -> Column:
    return F.when(pct < 10, "low").when(pct < 25, "medium").when(pct < 50, "high").otherwise("premium")


def _product_rejects() -> list[Rule]:
    return [
        Rule("PRD_001", "error", "product_id", is_na("product_id")),
        Rule("PRD_002", "error", "product_name", is_na("product_name")),
        Rule("PRD_003", "error", "category", is_na("category")),
        Rule("PRD_004", "error", "price", F.coalesce(amount("price"), F.lit(0.0)) <= 0),
    ]


def _product_project() -> dict[str, Column]:
    price = amount_decimal("price", 14, 4)
    cost = F.coalesce(amount_decimal("cost", 14, 4), F.lit(0).cast("decimal(14,4)"))
    margin = (price - cost).cast("decimal(14,4)")
    pct = F.round(F.try_divide(100.0 * (price - cost).cast("double"), price.cast("double")), 4)
    return {
        "product_id": canonical("product_id"),
        "product_name": _titled("product_name"),
        "category": _titled("category"),
        "price": price,
        "cost": cost,
        "brand": _text_or("brand", "UNKNOWN", lambda c: letter_title(utrim(c))),
        "is_active": parse_boolean("is_active", True),
        "margin": margin,
        "margin_pct": pct,
        "margin_tier": margin_tier(pct),
    }


PRODUCTS = DatasetLoad(
    dataset="products", raw_key="product_id", rejects=_product_rejects, project=_product_project,
    keys=["product_id"],
    columns=["product_id", "product_name", "category", "price", "cost", "brand", "is_active", "margin", "margin_pct", "margin_tier"],
)


def inventory_risk(q: Column, rop: Column) -> Column:
    return F.when(q == 0, "critical").when(q <= rop, "low").when(q > 5 * rop, "excess").otherwise("normal")


def _inventory_rejects() -> list[Rule]:
    return [
        Rule("INV_001", "error", "inventory_id", is_na("inventory_id")),
        Rule("INV_002", "error", "product_id", is_na("product_id")),
        Rule("INV_003", "error", "warehouse_id", is_na("warehouse_id")),
        Rule("INV_004", "error", "quantity", amount("quantity") < 0),
    ]


def _inventory_project() -> dict[str, Column]:
    q = F.when(is_na("quantity"), F.lit(0).cast("bigint")).otherwise(integer_value("quantity"))
    rop = F.when(is_na("reorder_point"), F.lit(10).cast("bigint")).otherwise(integer_value("reorder_point"))
    cost = F.when(is_na("unit_cost"), F.lit(0).cast("decimal(12,4)")).otherwise(amount_decimal("unit_cost", 12, 4))
    return {
        "product_id": canonical("product_id"),
        "warehouse_id": canonical("warehouse_id"),
        "inventory_id": utrim("inventory_id"),
        "quantity": q,
        "reorder_point": rop,
        "unit_cost": cost,
        "last_updated": F.col("_updated"),
        "stock_value": (q.cast("decimal(20,0)") * cost).cast("decimal(18,4)"),
        "is_low_stock": q <= rop,
        "inventory_risk": inventory_risk(q, rop),
    }


INVENTORY = DatasetLoad(
    dataset="inventory", raw_key="inventory_id", rejects=_inventory_rejects, project=_inventory_project,
    keys=["product_id", "warehouse_id"], order=["last_updated"] + META,
    parsed=lambda: {"_updated": readable_date("last_updated")},
    loadable=lambda: F.col("_updated").isNotNull(),
    watermark="_updated",
    columns=["product_id", "warehouse_id", "inventory_id", "quantity", "reorder_point", "unit_cost", "last_updated",
             "stock_value", "is_low_stock", "inventory_risk"],
)


def payment_risk(days: Column) -> Column:
    return (
        F.when(days < 0, "early").when(days <= 30, "on_time").when(days <= 60, "late").when(days <= 90, "very_late")
        .otherwise("overdue")
    )


def _payment_rejects() -> list[Rule]:
    m = lower_trim("payment_method")
    s = lower_trim("transaction_status")
    return [
        Rule("PAY_001", "error", "payment_id", is_na("payment_id")),
        Rule("PAY_002", "error", "order_id", is_na("order_id")),
        Rule("PAY_003", "error", "amount", F.coalesce(_amount_of("_amount_text"), F.lit(0.0)) <= 0),
        Rule("PAY_005", "error", "payment_date", F.col("_paid").isNull()),
        Rule("PAY_004", "error", "payment_method", ~F.coalesce(m.isin(PAYMENT_METHODS), F.lit(False))),
        Rule("PAY_006", "error", "transaction_status", ~F.coalesce(s.isin(TRANSACTION_STATUSES), F.lit(False))),
    ]


def _payment_project() -> dict[str, Column]:
    return {
        "payment_id": canonical("payment_id"),
        "order_id": canonical("order_id"),
        "amount": _decimal_of("_amount_text", 14, 4),
        "payment_method": lower_trim("payment_method"),
        "payment_date": F.col("_paid"),
        "invoice_date": readable_date("invoice_date"),
        "transaction_status": lower_trim("transaction_status"),
        "currency": _text_or("currency", "USD", lambda c: F.upper(utrim(c))),
    }


def _payment_finish(target: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    known = read_feed(spark, data_dir, "orders").where(~is_na("order_id")).select(canonical("order_id").alias("order_id")).distinct()
    days = F.datediff("payment_date", "invoice_date")
    t = target.withColumn("days_to_payment", days.cast("int")).withColumn("payment_risk", payment_risk(F.col("days_to_payment")))
    return t.join(known.withColumn("has_order", F.lit(True)), "order_id", "left").fillna(False, ["has_order"])


PAYMENTS = DatasetLoad(
    dataset="payments", raw_key="payment_id", rejects=_payment_rejects, project=_payment_project,
    keys=["payment_id"],
    parsed=lambda: {"_paid": readable_date("payment_date"), "_amount_text": amount_text("amount")},
    first_cols=["order_id", "amount", "payment_method", "payment_date", "invoice_date", "currency"],
    finish=_payment_finish,
    columns=["payment_id", "order_id", "amount", "payment_method", "payment_date", "invoice_date", "transaction_status",
             "currency", "days_to_payment", "payment_risk", "has_order"],
)


def _supplier_rejects() -> list[Rule]:
    return [
        Rule("SUP_001", "error", "supplier_id", is_na("supplier_id")),
        Rule("SUP_002", "error", "supplier_name", is_na("supplier_name")),
        Rule("FMT_003", "error", "contact_email", ~is_valid_email("contact_email")),
    ]


def _supplier_project() -> dict[str, Column]:
    return {
        "supplier_id": canonical("supplier_id"),
        "supplier_name": _titled("supplier_name"),
        "contact_email": F.lower(utrim("contact_email")),
        "contact_phone": _text_or("contact_phone", "MISSING"),
        "country": _text_or("country", "UNKNOWN", lambda c: F.upper(utrim(c))),
        "payment_terms": _text_or("payment_terms", "net_30", lambda c: F.lower(utrim(c))),
        "is_active": parse_boolean("is_active", True),
    }


SUPPLIERS = DatasetLoad(
    dataset="suppliers", raw_key="supplier_id", rejects=_supplier_rejects, project=_supplier_project,
    keys=["supplier_id"],
    columns=["supplier_id", "supplier_name", "contact_email", "contact_phone", "country", "payment_terms", "is_active"],
)

LOADS = {d.dataset: d for d in (ORDERS, CUSTOMERS, PRODUCTS, INVENTORY, PAYMENTS, SUPPLIERS)}


# ------------------------------------------------------------ execution


def validate_for_load(rows: DataFrame, spec: DatasetLoad) -> DataFrame:
    """Rows with ``violations``, ``errors``, ``warnings`` and ``outcome``."""
    df = rows.withColumns(spec.parsed())
    if spec.row_repeats:
        df = flag_repeats(df, spec.raw_key, FEED_COLUMNS[spec.dataset], DELIVERY, ["line_no"], "_dup_key", "_dup_row")
    else:
        df = flag_key_repeats(df, spec.raw_key, DELIVERY, ["line_no"], "_dup_key", "_dup_first")
    rules = spec.rejects() + [Rule("DUP_002", "error", spec.raw_key, F.col("_dup_key"))] + spec.warnings()
    return with_outcome(apply_rules(df, rules))


def is_loadable(spec: DatasetLoad) -> Column:
    kept = F.col("outcome") != "rejected"
    return kept if spec.loadable is None else kept & spec.loadable()


def load_rows(validated: DataFrame, spec: DatasetLoad) -> DataFrame:
    """Non-rejected rows projected to target columns plus arrival metadata."""
    ok = validated.where(is_loadable(spec))
    proj = spec.project()
    base = [c for c in spec.columns if c in proj]
    return ok.select(
        *[proj[c].alias(c) for c in base],
        F.col("arrived_at").alias("_arrived_at"), F.col("file_name").alias("_file_name"),
        F.col("line_no").alias("_line_no"), F.col("_copy"),
    )


def _stored_watermark(spark: SparkSession, path: str, dataset: str):
    marks = Ledger(spark, path, "dataset string, watermark date").read()
    return marks.where(F.col("dataset") == dataset).agg(F.max("watermark")).first()[0]


@dataclass
class LoadResult:
    target: DataFrame
    ledger: DataFrame
    store: str


def keys_per_delivery(new_rows: DataFrame, current: DataFrame | None, spec: DatasetLoad) -> DataFrame:
    """Per delivery, how many distinct keys it brings that no earlier delivery nor the
    ``current`` target has (``keys_inserted``), and how many that are held already
    (``keys_updated``). Where the newest date wins, an older one updates nothing.

    A key is compared once for each delivery that brings it, in one window per key."""
    by_date = spec.order[0] not in META
    date = (F.max(spec.order[0]) if by_date else F.lit(None).cast("date")).alias("_date")
    brought = new_rows.groupBy(*spec.keys, "_arrived_at", "_file_name").agg(date)
    if current is not None:
        held = current.join(brought.select(*spec.keys).distinct(), spec.keys, "left_semi")
        none = [F.lit(None).cast(brought.schema[c].dataType).alias(c) for c in ("_arrived_at", "_file_name")]
        brought = held.select(*spec.keys, *none, (F.col(spec.order[0]) if by_date else F.lit(None).cast("date")).alias("_date")).unionByName(brought)
    by_key = Window.partitionBy(*spec.keys).orderBy(F.col("_arrived_at").asc_nulls_first(), "_file_name")
    seen = brought.select(
        F.col("_file_name").alias("file_name"), F.col("_arrived_at").alias("arrived_at"), F.row_number().over(by_key).alias("n"), "_date",
        F.max("_date").over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("stored"),
    )
    updated = (F.col("n") > 1) & (F.col("_date") >= F.col("stored") if by_date else F.lit(True))
    return seen.where("file_name is not null").groupBy(*DELIVERY).agg(
        F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).alias("keys_inserted"), F.sum(F.when(updated, 1).otherwise(0)).alias("keys_updated")
    )


def load_report(run: Run, validated: DataFrame, keys: DataFrame, dataset: str) -> DataFrame:
    """What each delivery of a run brought; zeros for those without rows."""
    rows = validated.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("rows_read"), F.sum(F.when(F.col("outcome") == "rejected", 1).otherwise(0)).alias("rows_rejected")
    )
    counts = ["rows_read", "rows_rejected", "keys_inserted", "keys_updated"]
    out = run.deliveries.join(rows, DELIVERY, "left").join(keys, DELIVERY, "left")
    return out.select(*DELIVERY, F.lit(dataset).alias("dataset"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def _load(spark: SparkSession, data_dir: str, spec: DatasetLoad, root: str, target: BucketTable, run: Run, last: bool) -> None:
    """Load the deliveries of one run; ``last`` if no others are waiting."""
    rows = read_feed(spark, data_dir, spec.dataset).join(run.deliveries, DELIVERY, "left_semi")
    # Identical copies of a line tie in the merge order; either may win.
    validated = validate_for_load(rows.withColumn("_copy", F.lit(1)), spec)
    read, stage = Observation(), f"{root}/stage/{spec.dataset}/{run.id}-{uuid.uuid4().hex[:4]}"
    counted = {"rows_in": F.lit(True), "rows_rejected": F.col("outcome") == "rejected", "rows_loadable": is_loadable(spec)}
    validated.observe(read, *[F.count_if(c).alias(name) for name, c in counted.items()]).write.parquet(stage)
    validated = spark.read.schema(validated.schema).parquet(stage)

    marks = f"{root}/watermarks"
    newer = validated
    if spec.watermark is not None:
        stored = _stored_watermark(spark, marks, spec.dataset)
        if stored is not None:
            newer = validated.where(F.col(spec.watermark) > F.lit(stored))
    new_rows = load_rows(newer, spec)
    reports = RunTable(spark, f"{root}/load_reports")

    def write_side_tables() -> None:
        keys = keys_per_delivery(new_rows, target.read(), spec)
        reports.add(run.id, load_report(run, validated, keys, spec.dataset))
        rejected = validated.where(F.col("outcome") == "rejected").select(*ROW_ID, *FEED_COLUMNS[spec.dataset], "violations")
        for name, table in {f"quarantine/{spec.dataset}": rejected, **spec.extras(validated)}.items():
            RunTable(spark, f"{root}/{name}").add(run.id, table)

    def merged(current: DataFrame | None) -> DataFrame:
        return merge_by_key(new_rows if current is None else current.unionByName(new_rows), spec.keys, spec.order, spec.first_cols)

    # Both read only the stage, so they run side by side. The report compares with the
    # target as it was, so the change becomes visible after it.
    with ThreadPoolExecutor(max_workers=1) as pool:
        side = pool.submit(write_side_tables)
        change = target.prepare(new_rows, merged)
        side.result()
    target.commit(change)

    if spec.watermark is not None:
        reached = f"{root}/watermarks_reached/{spec.dataset}"
        newer.where(F.col("outcome") != "rejected").agg(F.max(spec.watermark).alias("watermark")).write.mode("append").parquet(reached)
        if last:  # while deliveries wait, the watermark would drop their older rows
            latest = spark.read.parquet(reached).agg(F.max("watermark").alias("watermark")).where("watermark is not null")
            latest.select(F.lit(spec.dataset).alias("dataset"), "watermark").write.mode("append").parquet(marks)

    entries = reports.read(REPORT_SCHEMA).join(run.deliveries, DELIVERY, "left_semi")
    figures = [read.get[name] for name in counted]
    figures = spark.createDataFrame([(spec.dataset, run.deliveries.count(), *figures, change.rows_after - change.rows_before)], FIGURES_SCHEMA)
    RunTable(spark, f"{root}/run_figures").add(run.id, figures.coalesce(1))
    Ledger(spark, f"{root}/load_ledger", LEDGER_SCHEMA).record(
        entries.select("dataset", *DELIVERY, (F.col("rows_read") - F.col("rows_rejected")).alias("rows_loaded")).coalesce(1)
    )


def run_load(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetLoad,
    store: str | None = None,
    max_deliveries: int | None = None,
) -> LoadResult:
    """Load the accepted deliveries that the targets under ``store`` don't hold yet (the
    first ``max_deliveries`` of them). When there are none, the stored target is read."""
    root = store or work_dir(spark, f"{spec.dataset}_run")
    ledger = Ledger(spark, f"{root}/load_ledger", LEDGER_SCHEMA)
    target = BucketTable(spark, f"{root}/targets/{spec.dataset}", spec.keys)
    accepted = accepted_deliveries(spark, data_dir, spec.dataset)
    runs = DeliveryRuns(spark, f"{root}/load_runs", spec.dataset)
    for run in runs.all(accepted, ledger.read, max_deliveries):
        left = accepted.join(ledger.read(), DELIVERY, "left_anti").join(run.deliveries, DELIVERY, "left_anti")
        with compiled_methods(spark):
            _load(spark, data_dir, spec, root, target, run, spec.watermark is None or left.isEmpty())

    rows = validate_for_load(read_feed(spark, data_dir, spec.dataset).withColumn("_copy", F.lit(1)), spec)
    out = target.read(load_rows(rows, spec).schema)
    if spec.finish is not None:
        out = spec.finish(out, spark, data_dir)
    return LoadResult(out.select(*spec.columns), ledger.read(), root)


def full_run(dataset: str) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
        return run_load(spark, data_dir, LOADS[dataset], store).target

    run.__name__ = f"{dataset}_full_run"
    run.__doc__ = f"Validate, clean, transform and upsert every accepted {dataset} delivery; returns the {dataset} target."
    return run


orders_full_run = full_run("orders")
customers_full_run = full_run("customers")
products_full_run = full_run("products")
inventory_full_run = full_run("inventory")
payments_full_run = full_run("payments")
suppliers_full_run = full_run("suppliers")


def load_ledger(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run the orders load twice: first stopping after half of the pending
    deliveries, then again over everything; the ledger holds each delivery once."""
    root = store or work_dir(spark, "orders_ledger")
    n = accepted_deliveries(spark, data_dir, "orders").count()
    run_load(spark, data_dir, ORDERS, root, max_deliveries=max(n // 2, 1))
    return run_load(spark, data_dir, ORDERS, root).ledger


def delivery_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record funnel per accepted orders delivery: read, rejected, warned, valid, distinct orders."""
    acc = accepted_deliveries(spark, data_dir, "orders").select(*DELIVERY)
    rows = read_feed(spark, data_dir, "orders").join(acc, DELIVERY, "left_semi")
    v = validate_for_load(rows, ORDERS)
    warned = (F.col("outcome") == "warning") | ((F.col("outcome") == "valid") & F.col("_dup_row"))
    return v.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.sum(F.when(F.col("outcome") == "rejected", 1).otherwise(0)).cast("bigint").alias("rows_rejected"),
        F.sum(F.when(warned, 1).otherwise(0)).cast("bigint").alias("rows_warned"),
        F.sum(F.when((F.col("outcome") == "valid") & ~F.col("_dup_row"), 1).otherwise(0)).cast("bigint").alias("rows_valid"),
        F.count_distinct(F.when(F.col("outcome") != "rejected", canonical("order_id"))).alias("distinct_orders"),
    )
