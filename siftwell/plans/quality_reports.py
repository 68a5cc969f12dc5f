"""One data quality report per loaded orders delivery, exported as CSV and registered."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.operators.buckets import BucketTable, replacing
from siftwell.operators.cleaning import cleaning_actions, cleaning_summary
from siftwell.operators.rules import explode_violations
from siftwell.operators.sinks import stored, work_dir
from siftwell.plans.intake import accepted_deliveries
from siftwell.plans.order_cleaning import order_cleaners
from siftwell.plans.orders import ORDER_COLUMNS, delivery_scores, validate_orders
from siftwell.plans.warehouse import delivery_run_summary
from siftwell.sources.tables import DELIVERY, ROW_ID, read_feed

COUNTS = ["rows_read", "rows_rejected", "rows_warned", "rows_valid", "cells_changed", "rows_modified"]
REPORT_TYPE = "orders_quality"


def quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel, score, violations by rule and cleaning figures of each accepted orders delivery."""
    accepted = accepted_deliveries(spark, data_dir, "orders").select(*DELIVERY)
    feed = read_feed(spark, data_dir, "orders").join(accepted, DELIVERY, "left_semi")
    validated = stored(validate_orders(feed), "validated-orders")  # all parts but the funnel read it
    fired = explode_violations(validated, DELIVERY).groupBy(*DELIVERY, "rule_code").agg(F.count(F.lit(1)).alias("rows"))
    violations = fired.groupBy(*DELIVERY).agg(F.sort_array(F.collect_list(F.struct("rule_code", "rows"))).alias("violations"))  # one entry per rule
    kept = validated.where("outcome <> 'rejected'").select(*ROW_ID, *ORDER_COLUMNS, "_date")
    parts = [
        delivery_run_summary(spark, data_dir),
        delivery_scores(validated.select(*ROW_ID, *ORDER_COLUMNS, "_date", "dup_key", "dup_row")).select(*DELIVERY, F.col("overall").alias("quality_score"), "grade"),
        violations,
        cleaning_summary(kept, cleaning_actions(kept, order_cleaners(F.col("_date")), ROW_ID), DELIVERY, "line_no"),
    ]
    out = accepted
    for part in parts:
        out = out.join(part, DELIVERY, "left")
    none = F.array().cast(violations.schema["violations"].dataType)
    return out.fillna(0, COUNTS).select(*DELIVERY, *COUNTS[:4], "quality_score", "grade", F.coalesce("violations", none).alias("violations"), *COUNTS[4:])


def orders_quality_report(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write the reports as one CSV file each, and enter them in the register of reports
    under ``store``. A rerun puts its reports in the place of the earlier ones there."""
    root = store or work_dir(spark, "quality_reports")
    reports = stored(quality_reports(spark, data_dir), "quality-reports")
    folder = f"{root}/{REPORT_TYPE}/{uuid.uuid4().hex[:12]}"
    named = reports.withColumn("report", F.sha2(F.concat_ws("\n", *DELIVERY), 256))
    named.withColumn("violations", F.to_json("violations")).repartition("report").write.partitionBy("report").csv(folder, header=True)
    entries = named.select(
        F.lit(REPORT_TYPE).alias("report_type"), *DELIVERY, F.concat(F.lit(f"{folder}/report="), "report").alias("path"), F.current_timestamp().alias("created_at")
    )
    register = BucketTable(spark, f"{root}/report_register", ["report_type", *DELIVERY], 1)
    register.rewrite(entries, replacing(entries, register.keys, entries))
    return reports
