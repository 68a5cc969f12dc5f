"""Customer feed checks and cleaning: forward/backward fill of countries,
deduplication policies, name normalisation, Unicode folding, empty lines,
contact-format findings, region enrichment and profile fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.lookups import COUNTRY_REGION, lookup
from siftwell.functions.parse import PHONE_FORMAT_RE, is_valid_email, readable_date
from siftwell.functions.sql_text import canonical_sql, na_sql
from siftwell.functions.text import (
    CONTROL_CHARS_NO_DEL, WS, canonical, collapse_spaces, is_na, letter_title, lower_trim, na_null,
    remove_control, utrim,
)
from siftwell.functions.unicode import ascii_fold, nfkc, slugify
from siftwell.operators.duplicates import dedup_policies, with_copy_index
from siftwell.operators.fill import fill_backward, fill_forward
from siftwell.operators.rules import Rule, apply_rules, explode_violations
from siftwell.sources.tables import ARRIVAL_ORDER, DELIVERY, FEED_COLUMNS, ROW_ID, read_feed

CUSTOMER_COLUMNS = FEED_COLUMNS["customers"]
PREMIUM_SEGMENTS = ["gold", "platinum", "vip"]
REFERENCE_DATE = "2027-01-01"


def country_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing countries filled from earlier (ffill) and later (bfill) lines of the delivery."""
    feed = read_feed(spark, data_dir, "customers")
    v = na_null("country")
    df = feed.select(*ROW_ID, "country", v.alias("_v"))
    df = fill_forward(df, "_v", DELIVERY, ["line_no"], "ffill")
    df = fill_backward(df, "_v", DELIVERY, ["line_no"], "bfill")
    return df.select(*ROW_ID, "country", "ffill", "bfill")


def customer_dedup_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines survive keep-first, keep-last and drop-all deduplication on the canonical id."""
    feed = with_copy_index(read_feed(spark, data_dir, "customers"))
    df = feed.withColumn("customer_id", canonical("customer_id"))
    out = dedup_policies(df, "customer_id", ARRIVAL_ORDER + ["_copy"])
    return out.select(*ROW_ID, "customer_id", "keep_first", "keep_last", "keep_none")


def normalize_name(col: str):
    """Control characters removed, trimmed, spaces collapsed, letter-run title case; null when NA."""
    c = F.col(col)
    return F.when(~is_na(c), letter_title(collapse_spaces(utrim(remove_control(c)))))


def name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir, "customers")
    return feed.select(
        *ROW_ID,
        normalize_name("first_name").alias("first_name"),
        normalize_name("last_name").alias("last_name"),
        normalize_name("city").alias("city"),
        F.lower(utrim("email")).alias("email"),
    )


def unicode_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """NFKC form, ASCII fold and URL slug of each distinct last name."""
    feed = read_feed(spark, data_dir, "customers")
    names = feed.where(~is_na("last_name")).select("last_name").distinct()
    out = names.select("last_name", nfkc("last_name").alias("nfkc"), ascii_fold("last_name").alias("ascii"))
    return out.withColumn("slug", slugify(F.col("ascii")))


def empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer lines whose every value column is empty (NA)."""
    feed = read_feed(spark, data_dir, "customers")
    all_na = F.lit(True)
    for c in CUSTOMER_COLUMNS:
        all_na = all_na & is_na(c)
    return feed.where(all_na).select(*ROW_ID, F.lit("MV_004").alias("rule_code"))


def format_rules(padded: list[str], emails: list[str], phones: list[str], values: list[str]) -> list[Rule]:
    """Format checks on non-NA values: FMT_001/FMT_002 leading/trailing white
    space, FMT_003 bad email (error), FMT_004 bad phone, FMT_007 control characters."""
    rules = []
    for c in padded:
        rules.append(Rule("FMT_001", "warning", c, ~is_na(c) & F.col(c).rlike(f"^{WS}")))
        rules.append(Rule("FMT_002", "warning", c, ~is_na(c) & F.col(c).rlike(f"{WS}$")))
    for c in emails:
        rules.append(Rule("FMT_003", "error", c, ~is_na(c) & ~is_valid_email(c)))
    for c in phones:
        rules.append(Rule("FMT_004", "warning", c, ~is_na(c) & ~utrim(c).rlike(PHONE_FORMAT_RE)))
    for c in values:
        rules.append(Rule("FMT_007", "warning", c, ~is_na(c) & F.col(c).rlike(CONTROL_CHARS_NO_DEL)))
    return rules


def contact_rules() -> list[Rule]:
    return format_rules(["first_name", "last_name", "email", "city"], ["email"], ["phone"], CUSTOMER_COLUMNS)


def contact_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad emails and phones, padded text and control characters in customer lines."""
    feed = read_feed(spark, data_dir, "customers")
    ex = explode_violations(apply_rules(feed, contact_rules()), ROW_ID)
    return ex.select(*ROW_ID, F.col("field").alias("column_name"), "rule_code", "severity")


def region_of(country) -> F.Column:
    c = canonical(country)
    return F.coalesce(lookup(c, COUNTRY_REGION), F.lit("Unknown"))


def customer_region_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir, "customers")
    return feed.select(*ROW_ID, canonical("country").alias("country"), region_of("country").alias("region"))


def customer_profile_fields(spark: SparkSession, data_dir: str, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """Full name, whole years since creation (-1 when unknown) and premium flag."""
    feed = read_feed(spark, data_dir, "customers")
    fn = F.when(~is_na("first_name"), utrim("first_name"))
    ln = F.when(~is_na("last_name"), utrim("last_name"))
    created = readable_date("created_date")
    age = F.floor(F.datediff(F.lit(reference_date).cast("date"), created) / 365.25)
    return feed.select(
        *ROW_ID,
        F.concat_ws(" ", fn, ln).alias("_fn"),
        F.coalesce(age, F.lit(-1)).cast("int").alias("customer_age"),
        F.coalesce(lower_trim("customer_segment").isin(PREMIUM_SEGMENTS), F.lit(False)).alias("is_premium"),
        fn.alias("_f"), ln.alias("_l"),
    ).select(
        *ROW_ID,
        F.when(F.col("_f").isNull() & F.col("_l").isNull(), F.lit(None)).otherwise(F.col("_fn")).alias("full_name"),
        "customer_age", "is_premium",
    )


# DuckDB statement of what customer_region_enrich returns.
CUSTOMER_REGION_ENRICH_SQL = f"""
SELECT file_name, arrived_at, line_no, {canonical_sql('country')} AS country,
       CASE {canonical_sql('country')} {' '.join(f"WHEN '{k}' THEN '{v}'" for k, v in COUNTRY_REGION.items())} ELSE 'Unknown' END AS region
FROM customer_feed
"""

_CUSTOMER_NA_ALL = " AND ".join(na_sql(c) for c in CUSTOMER_COLUMNS)

# DuckDB statement of what empty_lines returns.
EMPTY_LINES_SQL = f"""
SELECT file_name, arrived_at, line_no, 'MV_004' AS rule_code FROM customer_feed WHERE {_CUSTOMER_NA_ALL}
"""

# DuckDB statement of what country_forward_fill returns.
COUNTRY_FORWARD_FILL_SQL = f"""
SELECT file_name, arrived_at, line_no, country,
       last_value(v IGNORE NULLS) OVER (PARTITION BY file_name, arrived_at ORDER BY line_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ffill,
       first_value(v IGNORE NULLS) OVER (PARTITION BY file_name, arrived_at ORDER BY line_no
                                         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bfill
FROM (SELECT *, CASE WHEN {na_sql('country')} THEN NULL ELSE country END AS v FROM customer_feed)
"""

# DuckDB statement of what customer_dedup_policies returns.
CUSTOMER_DEDUP_POLICIES_SQL = f"""
SELECT file_name, arrived_at, line_no, k AS customer_id,
       row_number() OVER (PARTITION BY k ORDER BY arrived_at, file_name, line_no, copy) = 1 AS keep_first,
       row_number() OVER (PARTITION BY k ORDER BY arrived_at DESC, file_name DESC, line_no DESC, copy DESC) = 1 AS keep_last,
       count(*) OVER (PARTITION BY k) = 1 AS keep_none
FROM (
  SELECT *, {canonical_sql('customer_id')} AS k,
         row_number() OVER (PARTITION BY file_name, arrived_at, line_no) AS copy
  FROM customer_feed
)
"""


def supplier_contact_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format problems in supplier lines: padded names and emails, bad contact
    emails and phones, control characters."""
    feed = read_feed(spark, data_dir, "suppliers")
    rules = format_rules(["supplier_name", "contact_email"], ["contact_email"], ["contact_phone"], FEED_COLUMNS["suppliers"])
    ex = explode_violations(apply_rules(feed, rules), ROW_ID)
    return ex.select(*ROW_ID, F.col("field").alias("column_name"), "rule_code", "severity")
