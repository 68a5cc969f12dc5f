"""Streaming jobs over arriving files.

Each job takes the folder its input arrives in and a folder for its outputs
(sinks, checkpoint, ledgers), runs until caught up, and returns its final
output as a batch DataFrame. Restarting a job with the same output folder
resumes from the checkpoint; replayed batches change nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from siftwell.functions.parse import amount, readable_date
from siftwell.functions.text import canonical, is_na, lower_trim
from siftwell.operators.rules import Rule, apply_rules, with_outcome
from siftwell.plans.orders import ORDER_STATUSES
from siftwell.operators.sinks import materialize, merge_by_key, path_exists, stored
from siftwell.plans.intake import MAX_FILE_BYTES, ALLOWED_EXTENSIONS, _member_checks, extension, resolve_types
from siftwell.plans.warehouse import PAYMENTS, load_rows, payment_risk, validate_for_load
from siftwell.sources.tables import ARRIVAL_ORDER, DELIVERY, ROW_ID
from siftwell.streaming.common import BatchLedger, file_stream, read_or_empty, run_until_caught_up

def order_line_rules():
    """Single-line order rules of the stream (a total that is not an amount > 0 is rejected)."""
    t = amount("order_total")
    s = lower_trim("status")
    return [
        Rule("ORD_001", "error", "order_id", is_na("order_id")),
        Rule("ORD_002", "error", "order_total", F.coalesce(t, F.lit(0.0)) <= 0),
        Rule("ORD_003", "error", "order_date", readable_date("order_date").isNull()),
        Rule("ORD_004", "error", "customer_id", is_na("customer_id")),
        Rule("ORD_005", "error", "status", ~F.coalesce(s.isin(ORDER_STATUSES), F.lit(False))),
        Rule("ORD_006", "warning", "quantity", amount("quantity") < 0),
        Rule("ORD_007", "warning", "order_total", t >= 1_000_000),
    ]


def order_quarantine_stream(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int | None = None, schema: StructType | None = None
) -> DataFrame:
    """Route each arriving order line to the clean sink (valid, warning) or the
    quarantine sink (rejected, with its rule codes)."""
    schema = schema or spark.read.parquet(source_dir).schema
    stream = file_stream(spark, source_dir, schema, files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        v = with_outcome(apply_rules(batch, order_line_rules()))
        v = v.withColumn("rule_codes", F.array_sort(F.array_distinct(F.transform("violations", lambda x: x.rule_code))))
        # Stored, as the rules would else run again for each sink.
        v = stored(v.drop("violations", "errors", "warnings"), "judged-lines")
        v.where(F.col("outcome") != "rejected").write.mode("overwrite").parquet(f"{out_dir}/clean/batch={batch_id}")
        v.where(F.col("outcome") == "rejected").write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    run_until_caught_up(stream, process, f"{out_dir}/_checkpoint")
    cols = [*ROW_ID, "outcome", "rule_codes"]
    clean = read_or_empty(spark, f"{out_dir}/clean", _out_schema(spark))
    quarantine = read_or_empty(spark, f"{out_dir}/quarantine", _out_schema(spark))
    return clean.select(*cols).unionByName(quarantine.select(*cols))


def _out_schema(spark: SparkSession):
    from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

    return StructType([
        StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("arrived_at", TimestampNTZType()),
        StructField("outcome", StringType()), StructField("rule_codes", ArrayType(StringType())),
    ])


def order_dedup_stream(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int | None = None, schema: StructType | None = None
) -> DataFrame:
    """Keep the first line per (canonical order_id, normalised status); later
    repeats, replays and re-delivered files add nothing."""
    schema = schema or spark.read.parquet(source_dir).schema
    stream = file_stream(spark, source_dir, schema, files_per_trigger)
    target = f"{out_dir}/first_lines"
    ledger = BatchLedger(spark, f"{out_dir}/_batches")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(~is_na("order_id")).select(
            canonical("order_id").alias("order_id"), lower_trim("status").alias("status"), *ROW_ID
        )
        firsts = rows.groupBy("order_id", "status").agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("_f")).select(
            "order_id", "status", "_f.file_name", "_f.arrived_at", "_f.line_no"
        )
        try:
            seen = spark.read.parquet(target).select("order_id", "status")
            firsts = firsts.join(seen, [firsts.order_id.eqNullSafe(seen.order_id), firsts.status.eqNullSafe(seen.status)], "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
        firsts.write.mode("append").parquet(target)

    run_until_caught_up(stream, process, f"{out_dir}/_checkpoint", ledger)
    firsts = read_or_empty(spark, target, "order_id string, status string, file_name string, arrived_at timestamp_ntz, line_no bigint")
    return firsts.select("order_id", "status", "file_name", "arrived_at", "line_no")


def late_order_lines(
    spark: SparkSession, source_dir: str, out_dir: str, allowed_days: int = 7, files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Send order lines dated before their delivery's watermark (greatest order
    date of earlier deliveries minus ``allowed_days``) to the late-data sink. No order
    is placed after its file arrived, so later dates don't move the watermark.
    A micro-batch may hold several deliveries; each is judged against the
    deliveries that arrived before it."""
    schema = schema or spark.read.parquet(source_dir).schema
    stream = file_stream(spark, source_dir, schema, files_per_trigger)
    marks = f"{out_dir}/_max_order_date"
    ledger = BatchLedger(spark, f"{out_dir}/_batches")

    def process(batch: DataFrame, batch_id: int) -> None:
        try:
            # A batch that runs again after a stop must not see its own dates.
            stored = spark.read.parquet(marks).where(F.col("batch") < batch_id).agg(F.max("max_date")).first()[0]
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            stored = None
        rows = batch.withColumn("_d", readable_date("order_date"))
        per = rows.groupBy(*DELIVERY).agg(F.max(F.when(F.col("_d") <= F.to_date("arrived_at"), F.col("_d"))).alias("_dmax"))
        earlier = Window.orderBy("arrived_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
        per = per.withColumn("_prev", F.max("_dmax").over(earlier))
        prev = F.greatest(F.col("_prev"), F.lit(stored).cast("date")) if stored is not None else F.col("_prev")
        per = per.withColumn("watermark", F.date_sub(prev, allowed_days))
        late = rows.join(per.select(*DELIVERY, "watermark"), DELIVERY).where(F.col("_d") < F.col("watermark"))
        late.select(
            *ROW_ID, "order_id", F.col("_d").alias("order_date"), "watermark",
            F.datediff("watermark", "_d").cast("int").alias("days_late"),
        ).write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}")
        per.agg(F.max("_dmax").alias("max_date")).write.mode("overwrite").parquet(f"{marks}/batch={batch_id}")

    run_until_caught_up(stream, process, f"{out_dir}/_checkpoint", ledger)
    late = read_or_empty(
        spark, f"{out_dir}/late",
        "file_name string, line_no bigint, arrived_at timestamp_ntz, order_id string, order_date date, watermark date, days_late int",
    )
    return late.select("file_name", "arrived_at", "line_no", "order_id", "order_date", "watermark", "days_late")


def api_rate_windows_stream(
    spark: SparkSession, source_dir: str, out_dir: str, limit: int = 60, watermark: str | None = None, files_per_trigger: int = 8,
    schema: StructType | None = None,
) -> DataFrame:
    """Per-user API request counts in 60 s windows sliding every 10 s, kept in
    Spark's state store (no watermark by default, so late rows still count).
    Each micro-batch appends the windows it updated to a delta log under its
    batch id; the current count of a window is its row from the latest batch."""
    schema = schema or spark.read.parquet(source_dir).schema
    ev = file_stream(spark, source_dir, schema, files_per_trigger)
    if watermark:
        ev = ev.withWatermark("requested_at", watermark)
    counts = ev.groupBy("user_id", F.window("requested_at", "60 seconds", "10 seconds").alias("w")).agg(F.count(F.lit(1)).alias("requests"))
    deltas = f"{out_dir}/window_count_deltas"

    def process(batch: DataFrame, batch_id: int) -> None:
        upd = batch.select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests")
        upd.write.mode("overwrite").parquet(f"{deltas}/batch={batch_id}")

    run_until_caught_up(counts, process, f"{out_dir}/_checkpoint", output_mode="update")
    log = read_or_empty(spark, deltas, "user_id string, window_start timestamp_ntz, window_end timestamp_ntz, requests bigint, batch bigint")
    current = merge_by_key(log, ["user_id", "window_start"], ["batch"])
    return current.where(F.col("requests") > limit).select("user_id", "window_start", "window_end", "requests")


def payment_upsert_stream(
    spark: SparkSession, source_dir: str, out_dir: str, accepted: DataFrame, known_orders: DataFrame, files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Merge micro-batches of payment lines from accepted deliveries into the
    payments target (later lines change only the status).

    A micro-batch costs its own size, not the target's: it appends its
    per-key merge (first values, last status) to a delta log under its batch
    id, and the target is the same merge over the log, in arrival order."""
    schema = schema or spark.read.parquet(source_dir).schema
    stream = file_stream(spark, source_dir, schema, files_per_trigger)
    deltas = f"{out_dir}/targets/payments_deltas"
    ledger = BatchLedger(spark, f"{out_dir}/_batches")
    # Static lookups are written once per start, not recomputed in every micro-batch.
    acc = materialize(spark, accepted.select(*DELIVERY), f"{out_dir}/_accepted/{uuid.uuid4().hex}")
    known_orders = materialize(spark, known_orders.select("order_id").distinct(), f"{out_dir}/_known_orders/{uuid.uuid4().hex}")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(acc, DELIVERY, "left_semi")
        rows = rows.withColumn("_copy", F.lit(1))
        new = load_rows(validate_for_load(rows, PAYMENTS), PAYMENTS)
        delta = merge_by_key(new, PAYMENTS.keys, PAYMENTS.order, PAYMENTS.first_cols)
        # The delta keeps both ends of its rows' arrival order, so merging
        # deltas gives the same first values and last status as merging rows.
        first_meta = new.groupBy(*PAYMENTS.keys).agg(F.min(F.struct(*PAYMENTS.order)).alias("_first_at"))
        delta.join(first_meta, PAYMENTS.keys).write.mode("overwrite").parquet(f"{deltas}/batch={batch_id}")

    run_until_caught_up(stream, process, f"{out_dir}/_checkpoint", ledger)
    try:
        log = spark.read.parquet(deltas).drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        log = None
    final = None
    if log is not None:
        cols = [c for c in log.columns if c not in ("_first_at",)]
        firsts = log.groupBy(*PAYMENTS.keys).agg(
            F.min_by(F.struct(*PAYMENTS.first_cols), F.col("_first_at")).alias("_f"),
            F.max_by(F.struct(*[c for c in cols if c not in PAYMENTS.keys and c not in PAYMENTS.first_cols]), F.struct(*PAYMENTS.order)).alias("_l"),
        )
        final = firsts.select(*PAYMENTS.keys, "_f.*", "_l.*")
    if final is None:
        return spark.createDataFrame([], "payment_id string, order_id string, amount decimal(14,4), payment_method string, "
                                     "payment_date date, invoice_date date, transaction_status string, currency string, "
                                     "days_to_payment int, payment_risk string, has_order boolean")
    days = F.datediff("payment_date", "invoice_date")
    out = final.withColumn("days_to_payment", days.cast("int")).withColumn("payment_risk", payment_risk(F.col("days_to_payment")))
    out = out.join(known_orders.select("order_id").distinct().withColumn("has_order", F.lit(True)), "order_id", "left").fillna(False, ["has_order"])
    return out.select(*PAYMENTS.columns)


def payment_hold_stream(
    spark: SparkSession, payment_dir: str, order_dir: str, out_dir: str, payment_schema: StructType | None = None,
    order_schema: StructType | None = None,
) -> DataFrame:
    """Hold back payments until an order line with their order_id has arrived.

    Both folders are read as one stream. After each micro-batch, the payments still held
    and the orders known so far lie in files under ``out_dir``, so either may wait for the
    other for any time and across restarts, and memory doesn't grow with them. An order is
    known from its earliest line. Released payments are written once, under their batch.
    Returns all payments that name an order, released or held; lines stored twice count once."""
    payment_schema = payment_schema or spark.read.parquet(payment_dir).schema
    order_schema = order_schema or spark.read.parquet(order_dir).schema

    def naming_an_order(lines: DataFrame) -> DataFrame:
        return lines.where(~is_na("order_id")).select(*ROW_ID, "payment_id", canonical("order_id").alias("order_id"))

    payments = naming_an_order(file_stream(spark, payment_dir, payment_schema)).withColumn("is_order", F.lit(False))
    orders = naming_an_order(file_stream(spark, order_dir, order_schema).withColumn("payment_id", F.lit(None).cast("string")))
    lines = payments.unionByName(orders.withColumn("is_order", F.lit(True)))
    waiting = payments.drop("is_order").schema
    known, held = f"{out_dir}/known_orders", f"{out_dir}/held"

    def process(batch: DataFrame, batch_id: int) -> None:
        # Everything is read from earlier batches, so one that runs again after a stop gives the same.
        named = batch.where("is_order").groupBy("order_id").agg(F.min("arrived_at").alias("known_at"))
        named.write.mode("overwrite").parquet(f"{known}/batch={batch_id}")
        # Copies of a line come in one file, and so in one batch.
        now = batch.where("not is_order").drop("is_order").dropDuplicates(ROW_ID)
        if path_exists(spark, before := f"{held}/batch={batch_id - 1}"):
            now = now.unionByName(spark.read.schema(waiting).parquet(before))
        since = spark.read.parquet(known).where(F.col("batch") <= batch_id).groupBy("order_id").agg(F.min("known_at").alias("known_at"))
        judged = stored(now.join(since, "order_id", "left"), "judged-payments")
        judged.where("known_at is null").select(*waiting.names).write.mode("overwrite").parquet(f"{held}/batch={batch_id}")
        released = judged.where("known_at is not null").withColumn("released_at", F.greatest("arrived_at", "known_at"))
        released.select(*waiting.names, "released_at").write.mode("overwrite").parquet(f"{out_dir}/released/batch={batch_id}")

    run_until_caught_up(lines, process, f"{out_dir}/_checkpoint")
    done = read_or_empty(spark, f"{out_dir}/released", StructType([*waiting, StructField("released_at", TimestampNTZType())])).select(*ROW_ID, "released_at")
    arrived = naming_an_order(spark.read.schema(payment_schema).parquet(payment_dir)).dropDuplicates(ROW_ID)
    waited = F.expr("CAST(CAST(released_at - arrived_at AS INTERVAL SECOND) AS BIGINT)")
    return arrived.join(done, ROW_ID, "left").select(
        *ROW_ID, "payment_id", "order_id", F.when(F.col("released_at").isNull(), "held").otherwise("released").alias("state"),
        "released_at", waited.alias("wait_seconds"),
    )


def watch_folder_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    signatures: DataFrame,
    land: Callable[[DataFrame, str], None] | None = None,
    files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Gate newly listed deliveries as they arrive: checks, dataset type, and
    duplicate content against earlier passing deliveries (kept in a state
    table); ``land(outcomes, landing_dir)`` writes the accepted files' lines."""
    schema = schema or spark.read.parquet(source_dir).schema
    stream = file_stream(spark, source_dir, schema, files_per_trigger)
    signatures = materialize(spark, signatures, f"{out_dir}/_content_signatures/{uuid.uuid4().hex}")
    outcomes = f"{out_dir}/ingestion_events"
    passed = f"{out_dir}/_passed_content"
    ledger = BatchLedger(spark, f"{out_dir}/_batches")

    def process(batch: DataFrame, batch_id: int) -> None:
        fa = resolve_types(batch)
        name = F.col("file_name")
        ext = extension(name)
        _, n_data, _ = _member_checks(F.col("members"))
        reason = (
            F.when(name.startswith("."), "hidden")
            .when(ext.isNull() | ~ext.isin(ALLOWED_EXTENSIONS), "unsupported_extension")
            .when(F.col("size_bytes") == 0, "empty")
            .when(F.col("size_bytes") > MAX_FILE_BYTES, "too_large")
            .when((ext == "zip") & (n_data != 1), "bad_archive")
            .when(F.col("header").isNull(), "unreadable")
            .when(F.col("dataset_type").isNull(), "unknown_type")
        )
        checked = fa.select(*DELIVERY, "dataset_type", reason.alias("reason"))
        content = checked.where(F.col("reason").isNull()).join(signatures.drop("dataset"), DELIVERY, "left").select(
            *DELIVERY, F.col("dataset_type").alias("dataset"), F.coalesce("lines", F.lit(0)).alias("lines"),
            F.coalesce("h1", F.lit(0)).cast("decimal(30,0)").alias("h1"), F.coalesce("h2", F.lit(0)).cast("decimal(30,0)").alias("h2"),
        )
        try:
            earlier = spark.read.parquet(passed).where(F.col("batch") < batch_id).drop("batch")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            earlier = None
        pool = content if earlier is None else earlier.unionByName(content)
        first = F.min(F.struct("arrived_at", "file_name")).over(Window.partitionBy("dataset", "lines", "h1", "h2"))
        judged = pool.withColumn("_first", first).join(content.select(*DELIVERY), DELIVERY, "left_semi")
        dup = judged.where((F.col("_first.file_name") != F.col("file_name")) | (F.col("_first.arrived_at") != F.col("arrived_at"))).select(
            *DELIVERY, F.lit(True).alias("_dup")
        )
        out = checked.join(dup, DELIVERY, "left").select(
            *DELIVERY, "dataset_type",
            F.when(F.col("reason").isNotNull(), "rejected").when(F.col("_dup"), "duplicate").otherwise("accepted").alias("status"),
            "reason",
        )
        out.write.mode("overwrite").parquet(f"{outcomes}/batch={batch_id}")
        if land is not None:
            land(spark.read.parquet(f"{outcomes}/batch={batch_id}"), f"{out_dir}/landing/batch={batch_id}")
        content.write.mode("overwrite").parquet(f"{passed}/batch={batch_id}")

    run_until_caught_up(stream, process, f"{out_dir}/_checkpoint", ledger)
    out = read_or_empty(spark, outcomes, "file_name string, arrived_at timestamp_ntz, dataset_type string, status string, reason string")
    return out.select(*DELIVERY, "dataset_type", "status", "reason")

