"""Payment feed cleaning, rules and enrichment: amount parsing, outlier
clipping, date standardisation and features, method categories, currency
symbols, customer lookup, target CHECK constraints, business rules, orphan
rates and rare category spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.lookups import CURRENCY_SYMBOL, lookup
from siftwell.functions.parse import amount, amount_text, readable_date
from siftwell.functions.sql_text import amount_sql, canonical_sql, na_sql, trim_sql
from siftwell.functions.text import canonical, is_na, lower_trim, utrim
from siftwell.operators import profile
from siftwell.operators.duplicates import flag_key_repeats
from siftwell.operators.rules import Rule, apply_rules, explode_violations
from siftwell.operators.sinks import append_table, materialize, work_dir
from siftwell.sources.tables import ARRIVAL_ORDER, DELIVERY, ROW_ID, read_feed

PAYMENT_METHODS = ["credit_card", "debit_card", "bank_transfer", "cash", "cheque", "paypal", "stripe"]
TRANSACTION_STATUSES = ["completed", "pending", "failed", "refunded", "cancelled"]
# Values allowed by the payments target table's CHECK constraints.
TARGET_METHODS = PAYMENT_METHODS + ["apple_pay", "google_pay", "store_credit"]
TARGET_STATUSES = ["pending", "authorized", "captured", "settled", "failed", "cancelled", "refunded", "disputed"]
REFERENCE_DATE = "2027-01-01"
DATE_MIN, DATE_MAX = "1900-01-01", "2100-12-31"


def amount_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed amount and the cleaned value: negatives to zero, rounded half-even to cents."""
    feed = read_feed(spark, data_dir, "payments")
    a = amount("amount")
    # Spark's greatest skips nulls; an unparsed amount stays null.
    clean = F.when(a.isNotNull(), F.bround(F.greatest(a, F.lit(0.0)), 2))
    return feed.select(*ROW_ID, F.col("amount").alias("raw"), a.alias("parsed"), clean.alias("clean"))


def clip(x, lo, hi, digits: int = 4):
    """x limited to [lo, hi] and rounded; null stays null (greatest/least skip nulls)."""
    return F.when(x.isNotNull(), F.round(F.least(F.greatest(x, lo), hi), digits))


def _pair(row) -> tuple[float | None, float | None]:
    """The two quantiles of a one-row result; (None, None) when there were no values."""
    return (row["q"][0], row["q"][1]) if row is not None and len(row["q"] or []) == 2 else (None, None)


def amount_outlier_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts clipped to the IQR fences, then winsorized to the 5th/95th percentiles.

    Each pair of quantiles is one bounded row, brought to the driver and used
    as literals, so the clipping is a plain projection."""
    feed = read_feed(spark, data_dir, "payments")
    x = materialize(spark, feed.select(*ROW_ID, amount("amount").alias("amount")), work_dir(spark, "amount_clip"))
    q1, q3 = _pair(profile.ranked_quantiles(x, [], "amount", [0.25, 0.75]).first())
    lo, hi = (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) if q1 is not None else (None, None)
    clipped = x.withColumn("clipped", clip(F.col("amount"), F.lit(lo).cast("double"), F.lit(hi).cast("double")))
    p5, p95 = _pair(profile.ranked_quantiles(clipped, [], "clipped", [0.05, 0.95]).first())
    out = clipped.withColumn("winsorized", clip(F.col("clipped"), F.lit(p5).cast("double"), F.lit(p95).cast("double")))
    return out.select(*ROW_ID, "amount", "clipped", "winsorized")


def payment_date_standardize(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """ISO payment dates (unreadable kept as given); impossible dates are
    dropped and written to the rejects output with a reason."""
    feed = read_feed(spark, data_dir, "payments")
    d = readable_date("payment_date")
    impossible = (d < F.lit(DATE_MIN).cast("date")) | (d > F.lit(DATE_MAX).cast("date"))
    df = feed.select(*ROW_ID, "payment_date", d.alias("_d"), F.coalesce(impossible, F.lit(False)).alias("_drop"))
    rejects = df.where("_drop").select(*ROW_ID, "payment_date", F.lit("impossible_date").alias("reason"))
    append_table(spark, rejects, f"{store or work_dir(spark, 'payment_dates')}/rejects")
    iso = F.coalesce(F.date_format("_d", "yyyy-MM-dd"), F.col("payment_date"))
    return df.where(~F.col("_drop")).select(
        *ROW_ID, iso.alias("payment_date"), (~iso.eqNullSafe(F.col("payment_date"))).alias("changed")
    )


def payments_clean(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """All payment lines as cleaned text, without validation.

    Lines that lack a required value are written to ``rejects`` under ``store`` with the
    names of the missing columns. Of lines of a delivery with the same payment_id the
    first one stays."""
    required = ["payment_id", "order_id", "amount", "payment_method", "payment_date"]
    missing = F.filter(F.array(*[F.when(is_na(c), F.lit(c)) for c in required]), lambda c: c.isNotNull())
    feed = read_feed(spark, data_dir, "payments").withColumn("missing_columns", missing)
    append_table(spark, feed.where(F.size("missing_columns") > 0), f"{store or work_dir(spark, 'payments_clean')}/rejects")

    def iso(c: str):
        return F.coalesce(F.date_format(readable_date(c), "yyyy-MM-dd"), F.col(c))

    def text_or(c: str, default: str, value):
        return F.when(is_na(c), default).otherwise(value).alias(c)

    rows = flag_key_repeats(feed.where(F.size("missing_columns") == 0), "payment_id", DELIVERY, ["line_no"], "_repeat", "_first")
    return rows.where("not _repeat").select(
        *ROW_ID, utrim("payment_id").alias("payment_id"), utrim("order_id").alias("order_id"), amount_text("amount").alias("amount"),
        lower_trim("payment_method").alias("payment_method"), iso("payment_date").alias("payment_date"),
        text_or("invoice_date", "MISSING", iso("invoice_date")), text_or("transaction_status", "pending", lower_trim("transaction_status")),
        text_or("currency", "USD", F.upper(utrim("currency"))),
    )


def method_category(col: str = "payment_method"):
    v = F.regexp_replace(lower_trim(col), "[ \\-]", "_")
    return v, F.when(is_na(col), F.lit(None)).when(v.isin(PAYMENT_METHODS), v).otherwise("unknown")


def payment_method_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir, "payments")
    v, method = method_category()
    return feed.select(*ROW_ID, F.col("payment_method").alias("raw"), method.alias("method"), F.coalesce(v.isin(PAYMENT_METHODS), F.lit(False)).alias("known"))


def date_features(d, reference_date: str = REFERENCE_DATE) -> list:
    return [
        F.year(d).alias("year"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("iso_week"), F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.datediff(F.lit(reference_date).cast("date"), d).alias("age_days"),
    ]


def payment_date_features(spark: SparkSession, data_dir: str, reference_date: str = REFERENCE_DATE) -> DataFrame:
    feed = read_feed(spark, data_dir, "payments")
    df = feed.select(*ROW_ID, readable_date("payment_date").alias("payment_date")).where(F.col("payment_date").isNotNull())
    return df.select(*ROW_ID, "payment_date", *date_features(F.col("payment_date"), reference_date))


def currency_symbol_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir, "payments")
    c = canonical("currency")
    return feed.select(*ROW_ID, c.alias("currency"), F.coalesce(lookup(c, CURRENCY_SYMBOL), F.lit("")).alias("symbol"))


def order_customer_lookup(orders: DataFrame) -> DataFrame:
    """Per canonical order_id, the trimmed customer_id of its last line in arrival order."""
    rows = orders.where(~is_na("order_id") & ~is_na("customer_id")).select(
        canonical("order_id").alias("order_id"), utrim("customer_id").alias("customer_id"), *ARRIVAL_ORDER
    )
    ordering = F.struct(*ARRIVAL_ORDER)
    return rows.groupBy("order_id").agg(F.max_by("customer_id", ordering).alias("customer_id"))


def payment_customer_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    pay = read_feed(spark, data_dir, "payments")
    look = order_customer_lookup(read_feed(spark, data_dir, "orders"))
    p = pay.select(*ROW_ID, "payment_id", canonical("order_id").alias("order_id"))
    return p.join(look, "order_id", "left").select(*ROW_ID, "payment_id", "order_id", "customer_id")


def target_check_rules() -> list[Rule]:
    """CHECK constraints of the payments target (trimmed, lower-cased text;
    a missing value breaks nothing)."""
    a = amount("amount")
    m = lower_trim("payment_method")
    s = lower_trim("transaction_status")
    return [
        Rule("amount_positive", "error", "amount", a.isNotNull() & (a <= 0)),
        Rule("method", "error", "payment_method", m.isNotNull() & ~m.isin(TARGET_METHODS)),
        Rule("status", "error", "transaction_status", s.isNotNull() & ~s.isin(TARGET_STATUSES)),
    ]


def target_check_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows breaking the payments target's CHECK constraints, one row per broken constraint."""
    feed = read_feed(spark, data_dir, "payments")
    ex = explode_violations(apply_rules(feed, target_check_rules()), ROW_ID + ["amount", "payment_method", "transaction_status"])
    value = F.when(F.col("field") == "amount", F.col("amount")).when(F.col("field") == "payment_method", F.col("payment_method")).otherwise(F.col("transaction_status"))
    return ex.select(*ROW_ID, F.col("rule_code").alias("constraint_name"), value.alias("value"))


def payment_rules() -> list[Rule]:
    a = amount("amount")
    m = lower_trim("payment_method")
    s = lower_trim("transaction_status")
    return [
        Rule("PAY_001", "error", "payment_id", is_na("payment_id")),
        Rule("PAY_002", "error", "order_id", is_na("order_id")),
        Rule("PAY_003", "error", "amount", a <= 0),
        Rule("PAY_004", "error", "payment_method", m.isNotNull() & ~m.isin(PAYMENT_METHODS)),
        Rule("PAY_005", "error", "payment_date", ~is_na("payment_date") & readable_date("payment_date").isNull()),
        Rule("PAY_006", "error", "transaction_status", s.isNotNull() & ~s.isin(TRANSACTION_STATUSES)),
    ]


def payment_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir, "payments")
    fields = ["payment_id", "order_id", "amount", "payment_method", "payment_date", "transaction_status"]
    ex = explode_violations(apply_rules(feed, payment_rules()), ROW_ID + fields)
    value = F.coalesce(*[F.when(F.col("field") == f, F.col(f)) for f in fields])
    return ex.select(*ROW_ID, "rule_code", "field", value.alias("value"))


def payment_orphan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment delivery, the share of payments naming an order absent from the order feed."""
    pay = read_feed(spark, data_dir, "payments").where(~is_na("order_id")).select(*DELIVERY, canonical("order_id").alias("order_id"))
    known = read_feed(spark, data_dir, "orders").where(~is_na("order_id")).select(canonical("order_id").alias("order_id")).distinct()
    flagged = pay.join(known.withColumn("_known", F.lit(True)), "order_id", "left")
    per = flagged.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("checked"), F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).cast("bigint").alias("orphans")
    )
    pct = F.round(100.0 * F.col("orphans") / F.col("checked"), 2)
    return per.where(F.col("orphans") > 0).select(
        *DELIVERY, "checked", "orphans", pct.alias("orphan_pct"), F.lit("REF_002").alias("rule_code"),
        F.when(pct > 5, "error").otherwise("warning").alias("severity"),
    )


def rare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of payment categories seen in under 1 % of non-NA rows."""
    feed = read_feed(spark, data_dir, "payments")
    counts = profile.value_counts(feed, ["payment_method", "transaction_status", "currency"])
    return profile.rare_values(counts, 1.0)



# DuckDB statement of what currency_symbol_enrich returns.
CURRENCY_SYMBOL_ENRICH_SQL = f"""
SELECT file_name, arrived_at, line_no, {canonical_sql('currency')} AS currency,
       CASE {canonical_sql('currency')} {' '.join(f"WHEN '{k}' THEN '{v}'" for k, v in CURRENCY_SYMBOL.items())} ELSE '' END AS symbol
FROM payment_feed
"""

_METHOD_SQL = f"regexp_replace(lower({trim_sql('payment_method')}), '[ \\-]', '_', 'g')"
_METHODS_SQL = ", ".join(f"'{m}'" for m in PAYMENT_METHODS)

# DuckDB statement of what payment_method_categories returns.
PAYMENT_METHOD_CATEGORIES_SQL = f"""
SELECT file_name, arrived_at, line_no, payment_method AS raw,
       CASE WHEN {na_sql('payment_method')} THEN NULL WHEN {_METHOD_SQL} IN ({_METHODS_SQL}) THEN {_METHOD_SQL} ELSE 'unknown' END AS method,
       coalesce(NOT {na_sql('payment_method')} AND {_METHOD_SQL} IN ({_METHODS_SQL}), false) AS known
FROM payment_feed
"""

# DuckDB statement of what amount_clean returns.
AMOUNT_CLEAN_SQL = f"""
SELECT file_name, arrived_at, line_no, amount AS raw, {amount_sql('amount')} AS parsed,
       round_even(CASE WHEN {amount_sql('amount')} < 0 THEN 0.0 ELSE {amount_sql('amount')} END, 2) AS clean
FROM payment_feed
"""

# DuckDB statement of what rare_values returns.
RARE_VALUES_SQL = f"""
WITH vc AS (
  SELECT column_name, value, count(*) AS count FROM (
    SELECT 'payment_method' AS column_name, payment_method AS value FROM payment_feed
    UNION ALL SELECT 'transaction_status', transaction_status FROM payment_feed
    UNION ALL SELECT 'currency', currency FROM payment_feed
  ) WHERE NOT {na_sql('value')} GROUP BY ALL
), t AS (SELECT *, sum(count) OVER (PARTITION BY column_name) AS n FROM vc)
SELECT column_name, value, count, round(100.0 * count / n, 4) AS pct FROM t WHERE count < greatest(1, 0.01 * n)
"""

_M_SQL = f"lower({trim_sql('payment_method')})"
_S_SQL = f"lower({trim_sql('transaction_status')})"

# DuckDB statement of what target_check_rejects returns.
TARGET_CHECK_REJECTS_SQL = f"""
SELECT file_name, arrived_at, line_no, 'amount_positive' AS constraint_name, amount AS value FROM payment_feed WHERE {amount_sql('amount')} <= 0
UNION ALL
SELECT file_name, arrived_at, line_no, 'method', payment_method FROM payment_feed
WHERE NOT {na_sql('payment_method')} AND {_M_SQL} NOT IN ({", ".join(f"'{m}'" for m in TARGET_METHODS)})
UNION ALL
SELECT file_name, arrived_at, line_no, 'status', transaction_status FROM payment_feed
WHERE NOT {na_sql('transaction_status')} AND {_S_SQL} NOT IN ({", ".join(f"'{m}'" for m in TARGET_STATUSES)})
"""

# DuckDB statement of what payment_orphan_summary returns.
PAYMENT_ORPHAN_SUMMARY_SQL = f"""
WITH known AS (SELECT DISTINCT {canonical_sql('order_id')} AS k FROM order_feed WHERE NOT {na_sql('order_id')}),
p AS (
  SELECT file_name, arrived_at, count(*) AS checked, count(*) FILTER (WHERE known.k IS NULL) AS orphans
  FROM payment_feed LEFT JOIN known ON {canonical_sql('order_id')} = known.k
  WHERE NOT {na_sql('order_id')} GROUP BY file_name, arrived_at
)
SELECT file_name, arrived_at, checked, orphans, round(100.0 * orphans / checked, 2) AS orphan_pct, 'REF_002' AS rule_code,
       CASE WHEN 100.0 * orphans / checked > 5 THEN 'error' ELSE 'warning' END AS severity
FROM p WHERE orphans > 0
"""
