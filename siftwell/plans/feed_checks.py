"""Checks that cover all six feeds: configured business rules, declared column
types, and references to records that were never delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.parse import is_amount, is_integer_text, readable_date
from siftwell.functions.text import canonical, is_na, lower_trim
from siftwell.operators.business_rules import compile_rules
from siftwell.operators.kinds import KINDS, fits
from siftwell.operators.rules import Rule, apply_rules, explode_violations
from siftwell.plans.orders import order_row_rules
from siftwell.plans.payments import payment_rules
from siftwell.sources.tables import DATASETS, DELIVERY, FEED_COLUMNS, ROW_ID, read_feed


def _rule(code: str, field: str, kind: str, severity: str = "error", **options) -> dict:
    return {"code": code, "field": field, "rule": kind, "severity": severity, **options}


#: Business rules by dataset, in the form that ``compile_rules`` takes.
RULE_SETTINGS = {
    "customers": [
        _rule("CUST_001", "customer_id", "required"),
        _rule("CUST_002", "email", "valid_email"),
        _rule("CUST_003", "first_name", "required"),
        _rule("CUST_004", "last_name", "required"),
        _rule("CUST_005", "phone", "valid_phone", "warning"),
        _rule("CUST_006", "created_date", "valid_date", "warning"),
    ],
    "products": [
        _rule("PROD_001", "product_id", "required"),
        _rule("PROD_002", "price", "greater_than", value=0),
        _rule("PROD_003", "product_name", "required"),
        _rule("PROD_004", "category", "required"),
        _rule("PROD_005", "cost", "greater_than_or_equal", "warning", value=0),
    ],
    "inventory": [
        _rule("INV_001", "inventory_id", "required"),
        _rule("INV_002", "product_id", "required"),
        _rule("INV_003", "warehouse_id", "required"),
        _rule("INV_004", "quantity", "greater_than_or_equal", value=0),
        _rule("INV_005", "unit_cost", "greater_than_or_equal", "warning", value=0),
    ],
    "suppliers": [
        _rule("SUP_001", "supplier_id", "required"),
        _rule("SUP_002", "supplier_name", "required"),
        _rule("SUP_003", "contact_email", "valid_email"),
        _rule("SUP_004", "contact_phone", "valid_phone", "warning"),
    ],
}

#: Columns that hold ids of another dataset: (dataset, column, dataset referred to).
REFERENCES = [
    ("orders", "customer_id", "customers"),
    ("orders", "product_id", "products"),
    ("inventory", "product_id", "products"),
    ("payments", "order_id", "orders"),
]

#: Declared types of the columns that are not plain text.
COLUMN_TYPES = {
    "orders": {"order_date": "date", "order_total": "amount", "quantity": "integer"},
    "customers": {"created_date": "date"},
    "products": {"price": "amount", "cost": "amount", "is_active": "boolean"},
    "inventory": {"quantity": "integer", "reorder_point": "integer", "unit_cost": "amount", "last_updated": "date"},
    "payments": {"amount": "amount", "payment_date": "date", "invoice_date": "date"},
    "suppliers": {"is_active": "boolean"},
}


def dataset_rules(dataset: str) -> list[Rule]:
    """The business rules of one line of a dataset."""
    if dataset == "orders":
        return order_row_rules()
    return payment_rules() if dataset == "payments" else compile_rules(RULE_SETTINGS[dataset])


def supplier_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per supplier line and business rule that it breaks, with the value at fault."""
    columns = FEED_COLUMNS["suppliers"]
    found = explode_violations(apply_rules(read_feed(spark, data_dir, "suppliers"), dataset_rules("suppliers")), ROW_ID + columns)
    value = F.coalesce(*[F.when(F.col("field") == c, F.col(c)) for c in columns])
    return found.select(*ROW_ID, "rule_code", "severity", "field", value.alias("value"))


def business_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that break each business rule, per dataset, delivery and rule."""

    def report(dataset: str) -> DataFrame:
        found = explode_violations(apply_rules(read_feed(spark, data_dir, dataset), dataset_rules(dataset)), DELIVERY)
        counts = found.groupBy(*DELIVERY, "rule_code", "severity").agg(F.count(F.lit(1)).alias("violations"))
        return counts.select(F.lit(dataset).alias("dataset"), "*")

    return reduce(DataFrame.unionByName, map(report, DATASETS))


def _readable(column: str, kind: str) -> Column:
    if kind == "date":
        return readable_date(column).isNotNull()
    if kind == "boolean":
        return lower_trim(column).isin("true", "false", "1", "0", "yes", "no")
    return is_integer_text(column) if kind == "integer" else is_amount(column)


def schema_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery and typed column: values given, those that can't be read as the
    declared type, and whether the column mixes both sorts. One pass over each feed."""

    def report(dataset: str) -> DataFrame:
        types = COLUMN_TYPES[dataset]
        counts = [
            F.struct(F.lit(c).alias("column_name"), F.count_if(~is_na(c)).alias("filled"), F.count_if(~is_na(c) & ~_readable(c, kind)).alias("invalid"))
            for c, kind in types.items()
        ]
        rows = read_feed(spark, data_dir, dataset).groupBy(*DELIVERY).agg(F.array(*counts).alias("columns"))
        return rows.select(F.lit(dataset).alias("dataset"), *DELIVERY, F.inline("columns"))

    found = reduce(DataFrame.unionByName, map(report, DATASETS))
    return found.withColumn("mixed", F.col("invalid").between(1, F.col("filled") - 1))


def type_rules(types: dict[str, str], code: str = "DT_001", severity: str = "error") -> list[Rule]:
    """One rule per column of ``types``: its values, where given, are of the declared kind
    (see ``operators.kinds``)."""
    return [Rule(code, severity, c, ~is_na(c) & ~fits(c, kind)) for c, kind in types.items()]


def inferred_column_types(spark: SparkSession, data_dir: str, share: float = 0.8) -> DataFrame:
    """For every column of the six feeds, the narrowest type that at least ``share`` of its
    values fit, to declare the types of a feed from what is delivered.

    Returns dataset, column_name, filled (values that aren't NA), kind (null without values),
    misfits (values that don't fit it) and fitting (the number of values that fit each type).
    Each feed is read once, and what is shuffled is a row of counts per task and column."""

    def report(dataset: str) -> DataFrame:
        cells = read_feed(spark, data_dir, dataset).select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in FEED_COLUMNS[dataset]])).alias("cell")
        ).select("cell.*")
        given = ~is_na("value")
        counts = cells.groupBy("column_name").agg(
            F.count_if(given).alias("filled"), F.struct(*[F.count_if(given & fits("value", k)).alias(k) for k in KINDS]).alias("fitting")
        )
        return counts.select(F.lit(dataset).alias("dataset"), "*")

    found = reduce(DataFrame.unionByName, map(report, DATASETS))
    enough = F.greatest(F.col("filled") * share, F.lit(1))
    first = F.coalesce(*[F.when(F.col("fitting")[k] >= enough, F.struct(F.lit(k).alias("kind"), F.col("fitting")[k].alias("n"))) for k in KINDS])
    return found.withColumn("_first", first).select(
        "dataset", "column_name", "filled", "_first.kind", (F.col("filled") - F.col("_first.n")).alias("misfits"), "fitting"
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that names a customer, product or order which no delivery holds.

    Lines without an id are left out before the join, and the ids referred to are
    distinct, so a frequent id is a plain skewed join side that Spark can split."""

    def orphans(dataset: str, column: str, target: str) -> DataFrame:
        known = read_feed(spark, data_dir, target).select(canonical(column).alias("_id")).where("_id is not null").distinct()
        rows = read_feed(spark, data_dir, dataset).where(~is_na(column)).select(*ROW_ID, F.col(column).alias("value"), canonical(column).alias("_id"))
        return rows.join(known, "_id", "left_anti").select(
            F.lit(dataset).alias("dataset"), *ROW_ID, F.lit(column).alias("column_name"), "value",
            F.lit("REF_001").alias("rule_code"), F.lit("error").alias("severity"),
        )

    return reduce(DataFrame.unionByName, [orphans(*r) for r in REFERENCES])
