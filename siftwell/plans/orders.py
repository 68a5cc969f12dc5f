"""Orders validation: the orders rule set, line outcomes, duplicate reports,
rule statistics, the persisted violation report and per-delivery quality scores.

Rules (code, severity, fires when):

* ORD_001 error   order_id NA
* ORD_004 error   customer_id NA
* ORD_002 error   order_total an amount <= 0 (with ``strict`` also when not an amount)
* ORD_003 error   order_date not a readable date
* ORD_005 error   status not NA and, trimmed and lower-cased, outside ORDER_STATUSES
* ORD_006 warning quantity an amount < 0
* ORD_007 warning order_total an amount >= 1,000,000
* DUP_002 error   raw order_id repeats an earlier line's of the same delivery
* DUP_001 warning line equals an earlier line of the delivery in all value columns
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.functions.parse import amount, amount_decimal, integer_value, is_amount, is_integer_text, readable_date
from siftwell.functions.sql_text import na_sql, trim_sql
from siftwell.functions.text import NA_TOKENS, is_na, lower_trim, utrim
from siftwell.operators.duplicates import flag_key_repeats, flag_repeats, flag_row_repeats
from siftwell.operators.rules import Rule, any_fires, apply_rules, explode_violations, with_outcome
from siftwell.operators.score import floor_zero, grade, overall, PASS_SCORE
from siftwell.sources.tables import DELIVERY, FEED_COLUMNS, ROW_ID, read_feed

ORDER_COLUMNS = FEED_COLUMNS["orders"]
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled", "refunded"]
HIGH_TOTAL = 1_000_000
REQUIRED_FIELDS = ["order_id", "customer_id", "order_date", "order_total", "status"]


def order_row_rules(strict: bool = False, date: Column | None = None) -> list[Rule]:
    """Single-line rules of orders. ``strict`` makes ORD_002 also fire on a
    total that is not an amount (the load gate); otherwise non-amounts pass.
    ``date`` is the parsed order date, if there is one already."""
    date = readable_date("order_date") if date is None else date
    total = amount("order_total")
    qty = amount("quantity")
    status = lower_trim("status")
    total_bad = (total <= 0) if not strict else (F.coalesce(total, F.lit(0.0)) <= 0)
    return [
        Rule("ORD_001", "error", "order_id", is_na("order_id")),
        Rule("ORD_002", "error", "order_total", total_bad),
        Rule("ORD_003", "error", "order_date", date.isNull()),
        Rule("ORD_004", "error", "customer_id", is_na("customer_id")),
        Rule("ORD_005", "error", "status", status.isNotNull() & ~status.isin(ORDER_STATUSES)),
        Rule("ORD_006", "warning", "quantity", qty < 0),
        Rule("ORD_007", "warning", "order_total", total >= HIGH_TOTAL),
    ]


def with_duplicate_flags(feed: DataFrame, full_row: bool = True) -> DataFrame:
    """Add ``dup_key``/``dup_key_first`` (DUP_002) and ``dup_row``/``dup_row_first`` (DUP_001)."""
    df = flag_key_repeats(feed, "order_id", DELIVERY, ["line_no"], "dup_key", "dup_key_first")
    if full_row:
        df = flag_row_repeats(df, ORDER_COLUMNS, DELIVERY, ["line_no"], "dup_row", "dup_row_first")
    return df


def _prepared(feed: DataFrame, full_row: bool = True) -> DataFrame:
    """Feed rows with the order date in ``_date`` and duplicate flags, as far as they lack them."""
    if "_date" not in feed.columns:
        feed = feed.withColumn("_date", readable_date("order_date"))
    if not full_row:
        return with_duplicate_flags(feed, full_row=False)
    if {"dup_key", "dup_row"} <= set(feed.columns):
        return feed
    return flag_repeats(feed, "order_id", ORDER_COLUMNS, DELIVERY, ["line_no"], "dup_key", "dup_row")


def validate_orders(feed: DataFrame, strict: bool = False, full_row: bool = True) -> DataFrame:
    """Feed rows with duplicate flags, the ``violations`` array, the line outcome and the
    order date in ``_date``. Dates and flags that the feed has already are taken from there."""
    df = _prepared(feed, full_row)
    rules = order_row_rules(strict, F.col("_date")) + [Rule("DUP_002", "error", "order_id", F.col("dup_key"))]
    if full_row:
        rules.append(Rule("DUP_001", "warning", None, F.col("dup_row")))
    return with_outcome(apply_rules(df, rules))


# ---------------------------------------------------------------- queries


def order_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome (valid / warning / rejected) of every order line with the number
    of distinct error and warning codes firing."""
    v = validate_orders(read_feed(spark, data_dir, "orders"))
    return v.select(*ROW_ID, "outcome", "errors", "warnings")


def duplicate_key_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose raw order_id repeats an earlier line's within the delivery."""
    df = with_duplicate_flags(read_feed(spark, data_dir, "orders"), full_row=False)
    return df.where("dup_key").select(
        *ROW_ID, "order_id", F.col("dup_key_first").alias("first_line_no"),
        F.lit("DUP_002").alias("rule_code"), F.lit("error").alias("severity"),
    )


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines equal in every value column to an earlier line of the delivery."""
    feed = read_feed(spark, data_dir, "orders")
    df = flag_row_repeats(feed, ORDER_COLUMNS, DELIVERY, ["line_no"], "dup_row", "dup_row_first")
    return df.where("dup_row").select(
        *ROW_ID, F.col("dup_row_first").alias("first_line_no"),
        F.lit("DUP_001").alias("rule_code"), F.lit("warning").alias("severity"),
    )


def order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (order line, firing rule)."""
    v = validate_orders(read_feed(spark, data_dir, "orders"))
    return explode_violations(v, ROW_ID)


def rule_execution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: violations and distinct deliveries with a violation."""
    ex = order_violations(spark, data_dir)
    return ex.groupBy("rule_code", "severity").agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_distinct(*DELIVERY).alias("deliveries"),
    )


def violations_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations and affected rows per severity; always error, warning, info."""
    v = validate_orders(read_feed(spark, data_dir, "orders"))

    def n(sev: str):
        return F.size(F.filter("violations", lambda x: x.severity == sev))

    agg = v.agg(
        *[F.sum(n(s)).alias(f"v_{s}") for s in ("error", "warning", "info")],
        *[F.sum(F.when(n(s) > 0, 1).otherwise(0)).alias(f"r_{s}") for s in ("error", "warning", "info")],
    )
    return agg.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(s).alias("severity"),
                         F.coalesce(F.col(f"v_{s}"), F.lit(0)).cast("bigint").alias("violations"),
                         F.coalesce(F.col(f"r_{s}"), F.lit(0)).cast("bigint").alias("rows_affected"))
                for s in ("error", "warning", "info")
            ])
        ).alias("s")
    ).select("s.*")


def violation_report_frame(feed: DataFrame, per_rule: int = 100, total: int = 1000, max_value: int = 1000) -> DataFrame:
    """Row-level error violations for storage: first ``per_rule`` per rule by
    arrival order, then the first ``total`` overall; values cut to ``max_value``."""
    v = validate_orders(feed, full_row=False)
    ex = explode_violations(v, ROW_ID + ORDER_COLUMNS).where(F.col("severity") == "error")
    value = F.coalesce(*[F.when(F.col("field") == c, F.col(c)) for c in ORDER_COLUMNS])
    ex = ex.select(*ROW_ID, "rule_code", "field", F.substring(value, 1, max_value).alias("actual_value"))
    w = Window.partitionBy("rule_code").orderBy("arrived_at", "file_name", "line_no")
    capped = ex.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_rule).drop("_rn")
    return capped.orderBy("arrived_at", "file_name", "line_no", "rule_code").limit(total)


def violation_report(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The persisted violation report; appended to the violations table under ``store``."""
    from siftwell.operators.sinks import append_table, work_dir

    report = violation_report_frame(read_feed(spark, data_dir, "orders"))
    root = store or work_dir(spark, "violation_report")
    return append_table(spark, report, f"{root}/validation_failures")


def delivery_scores(feed: DataFrame, suspect: Column | None = None) -> DataFrame:
    """Quality score of each order delivery (see :mod:`siftwell.operators.score`). Only lines
    that are ``suspect``, if that is given, can break an error rule or have an unreadable total."""
    v = _prepared(feed)
    suspect = F.lit(True) if suspect is None else suspect
    failed = F.when(suspect, any_fires(order_row_rules(date=F.col("_date")), "error") | F.col("dup_key"))
    non_na = sum((~is_na(c)).cast("int") for c in ORDER_COLUMNS)
    type_fail = (
        F.when(F.col("_date").isNull(), (~is_na("order_date")).cast("int")).otherwise(0)
        + F.when(suspect, (~is_na("order_total") & ~is_amount("order_total")).cast("int")).otherwise(0)
        + (~is_na("quantity") & ~is_integer_text("quantity")).cast("int")
    )
    per = v.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(non_na).alias("non_na"),
        F.sum(F.when(failed, 1).otherwise(0)).alias("err_rows"),
        F.sum(type_fail).alias("t"),
        F.sum(F.col("dup_row").cast("int")).alias("dup_rows"),
        F.sum(F.col("_date").isNull().cast("int")).alias("late_rows"),
    )
    n = F.col("n").cast("double")
    dims = {
        "completeness": floor_zero(100.0 * F.col("non_na") / (9 * n)),
        "validity": floor_zero(100.0 * (n - F.col("err_rows")) / n),
        "consistency": floor_zero(100.0 - 100.0 * F.least(F.col("t"), F.col("n")) / n),
        "uniqueness": floor_zero(100.0 - 100.0 * F.col("dup_rows") / n),
        "integrity": F.lit(100.0),
        "timeliness": floor_zero(100.0 - 100.0 * F.col("late_rows") / n),
    }
    scored = per.select(*DELIVERY, *[c.alias(k) for k, c in dims.items()])
    scored = scored.withColumn("overall", overall())
    return scored.withColumn("grade", grade(F.col("overall"))).withColumn("passed", F.col("overall") >= PASS_SCORE)


def delivery_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_scores(read_feed(spark, data_dir, "orders"))


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (order line, required field) that is NA or blank."""
    feed = read_feed(spark, data_dir, "orders")
    rules = [Rule("MV_001", "error", c, is_na(c)) for c in REQUIRED_FIELDS]
    ex = explode_violations(apply_rules(feed, rules), ROW_ID)
    return ex.select(*ROW_ID, "field", "rule_code", "severity")


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order values that do not parse as their declared type, with a per-delivery
    flag telling whether the column also holds values that do parse."""
    feed = read_feed(spark, data_dir, "orders")
    parses = {
        "order_date": readable_date("order_date").isNotNull(),
        "order_total": is_amount("order_total"),
        "quantity": is_integer_text("quantity"),
    }
    cells = feed.select(
        *ROW_ID,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                     (~is_na(c)).alias("present"), ok.alias("ok"))
            for c, ok in parses.items()
        ])).alias("x"),
    ).select(*ROW_ID, "x.*").where("present")
    w = Window.partitionBy(*DELIVERY, "column_name")
    return (
        cells.withColumn("mixed", F.max(F.col("ok").cast("int")).over(w) == 1)
        .where(~F.col("ok"))
        .select(*ROW_ID, "column_name", "value", F.lit("DT_001").alias("rule_code"), "mixed")
    )


def is_null_token(c: str):
    """Null as a file reader sees it: null, empty, or an NA token after
    trimming; a value of only white space is text, not null."""
    col = F.col(c)
    return col.isNull() | (col == "") | utrim(col).isin(NA_TOKENS)


def null_rates(feed: DataFrame, columns: list[str], threshold_pct: float = 50.0) -> DataFrame:
    """(delivery, column) pairs whose null share exceeds ``threshold_pct``:
    MV_003 when wholly null, else MV_002. One aggregation per delivery."""
    per = feed.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(is_null_token(c).cast("long")).alias(c) for c in columns],
    )
    long = per.select(
        *DELIVERY, "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])).alias("x"),
    ).select(*DELIVERY, "x.column_name", "rows", "x.nulls")
    long = long.withColumn("null_pct", F.round(100.0 * F.col("nulls") / F.col("rows"), 2))
    return long.where(F.col("null_pct") > threshold_pct).withColumn(
        "rule_code", F.when(F.col("nulls") == F.col("rows"), "MV_003").otherwise("MV_002")
    )


def column_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order delivery, column) pairs whose null share exceeds 50 %."""
    return null_rates(read_feed(spark, data_dir, "orders"), ORDER_COLUMNS)


def customer_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer delivery, column) pairs whose null share exceeds 50 %."""
    return null_rates(read_feed(spark, data_dir, "customers"), FEED_COLUMNS["customers"])


def status_category_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown status values (CAT_001), case variants (CAT_002) and rare allowed values (CAT_003)."""
    feed = read_feed(spark, data_dir, "orders").where(~is_na("status"))
    spell = feed.groupBy(lower_trim("status").alias("v"), F.col("status").alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    per_v = spell.groupBy("v").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("spellings"))
    total = F.sum("count").over(Window.partitionBy())
    per_v = per_v.withColumn("pct", F.round(100.0 * F.col("count") / total, 2))
    allowed = F.col("v").isin(ORDER_STATUSES)
    cat1 = per_v.where(~allowed).select(F.lit("CAT_001").alias("rule_code"), F.col("v").alias("value"), "count", "pct")
    cat2 = per_v.where(F.col("spellings") > 1).select(
        F.lit("CAT_002").alias("rule_code"), F.col("v").alias("value"), F.col("spellings").alias("count"), F.lit(None).cast("double").alias("pct")
    )
    cat3 = per_v.where(allowed & (F.col("pct") < 1)).select(F.lit("CAT_003").alias("rule_code"), F.col("v").alias("value"), "count", "pct")
    return cat1.unionByName(cat2).unionByName(cat3)


def order_type_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order values (date, decimal(14,4), bigint) with failures per line."""
    feed = read_feed(spark, data_dir, "orders")
    d = readable_date("order_date")
    t = amount_decimal("order_total", 14, 4)
    q = integer_value("quantity")
    fails = sum((~is_na(c) & v.isNull()).cast("int") for c, v in (("order_date", d), ("order_total", t), ("quantity", q)))
    return feed.select(*ROW_ID, d.alias("order_date"), t.alias("order_total"), q.alias("quantity"), fails.cast("int").alias("failures"))


_VALUES = ", ".join(ORDER_COLUMNS)

# DuckDB statement of what duplicate_key_lines returns.
DUPLICATE_KEY_LINES_SQL = f"""
SELECT file_name, arrived_at, line_no, order_id, first_line_no, 'DUP_002' AS rule_code, 'error' AS severity
FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, arrived_at, order_id ORDER BY line_no) AS rn,
         min(line_no) OVER (PARTITION BY file_name, arrived_at, order_id) AS first_line_no
  FROM order_feed WHERE NOT {na_sql('order_id')}
) WHERE rn > 1
"""

# DuckDB statement of what exact_duplicate_lines returns.
EXACT_DUPLICATE_LINES_SQL = f"""
SELECT file_name, arrived_at, line_no, first_line_no, 'DUP_001' AS rule_code, 'warning' AS severity
FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, arrived_at, {_VALUES} ORDER BY line_no) AS rn,
         min(line_no) OVER (PARTITION BY file_name, arrived_at, {_VALUES}) AS first_line_no
  FROM order_feed
) WHERE rn > 1
"""

# DuckDB statement of what required_field_violations returns.
REQUIRED_FIELD_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, arrived_at, line_no, '{c}' AS field, 'MV_001' AS rule_code, 'error' AS severity "
    f"FROM order_feed WHERE {na_sql(c)}"
    for c in REQUIRED_FIELDS
)

_STATUS_LIST_SQL = ", ".join(f"'{v}'" for v in ORDER_STATUSES)

# DuckDB statement of what status_category_check returns.
STATUS_CATEGORY_CHECK_SQL = f"""
WITH s AS (SELECT lower({trim_sql('status')}) AS v, status AS raw FROM order_feed WHERE NOT {na_sql('status')}),
pv AS (SELECT v, count(*) AS cnt, count(DISTINCT raw) AS spellings FROM s GROUP BY v),
t AS (SELECT *, 100.0 * cnt / sum(cnt) OVER () AS pct FROM pv)
SELECT 'CAT_001' AS rule_code, v AS value, cnt AS count, round(pct, 2) AS pct FROM t WHERE v NOT IN ({_STATUS_LIST_SQL})
UNION ALL SELECT 'CAT_002', v, spellings, NULL FROM t WHERE spellings > 1
UNION ALL SELECT 'CAT_003', v, cnt, round(pct, 2) FROM t WHERE v IN ({_STATUS_LIST_SQL}) AND pct < 1
"""



def _nullish_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR {trim_sql(c)} IN (" + ", ".join(f"'{t}'" for t in NA_TOKENS) + "))"


# DuckDB statement of what column_null_rates returns.
COLUMN_NULL_RATES_SQL = f"""
WITH per AS (
  SELECT file_name, arrived_at, count(*) AS rows,
         {", ".join(f"sum(CASE WHEN {_nullish_sql(c)} THEN 1 ELSE 0 END) AS {c}" for c in ORDER_COLUMNS)}
  FROM order_feed GROUP BY file_name, arrived_at
), long AS (
  {" UNION ALL ".join(f"SELECT file_name, arrived_at, '{c}' AS column_name, rows, {c} AS nulls FROM per" for c in ORDER_COLUMNS)}
)
SELECT file_name, arrived_at, column_name, rows, nulls, round(100.0 * nulls / rows, 2) AS null_pct,
       CASE WHEN nulls = rows THEN 'MV_003' ELSE 'MV_002' END AS rule_code
FROM long WHERE 100.0 * nulls / rows > 50
"""
