"""CHECK constraints of the orders, products and inventory targets."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.parse import amount
from siftwell.functions.text import lower_trim
from siftwell.operators.rules import Rule, apply_rules, explode_violations
from siftwell.operators.sinks import work_dir
from siftwell.plans.warehouse import LOADS, run_load
from siftwell.sources.tables import ROW_ID, read_feed

STATUSES = ["pending", "processing", "confirmed", "shipped", "delivered", "cancelled", "refunded", "on_hold"]
NOT_NEGATIVE = {"orders": ["order_total"], "products": ["price", "cost"], "inventory": ["quantity", "reorder_point", "unit_cost"]}


def constraints(dataset: str) -> list[Rule]:
    """Fires for figures below zero and unknown statuses; missing and unreadable values break nothing."""
    rules = [Rule(f"CHECK_{c}", "error", c, amount(c) < 0) for c in NOT_NEGATIVE[dataset]]
    if dataset == "orders":
        rules.append(Rule("CHECK_status", "error", "status", ~lower_trim("status").isin(STATUSES)))
    return rules


def constrained_load(spark: SparkSession, data_dir: str, dataset: str, store: str) -> DataFrame:
    """Load a dataset with its constraints among the rules, so that lines which break one are
    quarantined instead of loaded; returns the target."""
    spec = LOADS[dataset]
    return run_load(spark, data_dir, replace(spec, rejects=lambda: [*spec.rejects(), *constraints(dataset)]), store).target


def target_constraint_rejects(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the three targets without the lines that break a constraint, and list those
    lines with each value that does, over everything delivered."""
    root = store or work_dir(spark, "constrained")
    found = []
    for dataset, figures in NOT_NEGATIVE.items():
        constrained_load(spark, data_dir, dataset, root)
        fields = [*figures, "status"] if dataset == "orders" else figures
        broken = explode_violations(apply_rules(read_feed(spark, data_dir, dataset), constraints(dataset)), ROW_ID + fields)
        value = F.coalesce(*[F.when(F.col("field") == f, F.col(f)) for f in fields])
        found.append(broken.select(F.lit(dataset).alias("dataset"), *ROW_ID, F.col("field").alias("column_name"), value.alias("value")))
    return reduce(DataFrame.unionByName, found)
