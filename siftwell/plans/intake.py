"""File intake: resolve each delivery's dataset, sniff encoding and delimiter,
check archives and headers, detect re-delivered content, and gate every
delivered file as accepted, rejected or duplicate.

Deliveries are rows of ``file_arrivals`` (name, arrival time, size, header,
archive members, first bytes); their data lines are the feed rows with the
same ``(file_name, arrived_at)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.functions.sniff import decoded_head, sniff_delimiter, text_encoding
from siftwell.functions.sql_text import trim_sql
from siftwell.functions.text import header_key, snake_case, utrim
from siftwell.operators.sinks import work_dir
from siftwell.sources.tables import DATASETS, DELIVERY, FEED_COLUMNS, FEED_TABLE, NAME_KEYWORDS, read_feed, read_table

MAX_FILE_BYTES = 524_288_000
ALLOWED_EXTENSIONS = ["csv", "xls", "xlsx", "zip"]
DATA_MEMBER_EXTENSIONS = (".csv", ".xls", ".xlsx")

# Columns a delivery of each dataset must carry.
REQUIRED_COLUMNS = {
    "orders": ["order_id", "customer_id", "order_date", "order_total", "status"],
    "customers": ["customer_id", "first_name", "last_name", "email"],
    "products": ["product_id", "product_name", "category", "price"],
    "inventory": ["inventory_id", "product_id", "warehouse_id", "quantity"],
    "payments": ["payment_id", "order_id", "amount", "payment_method", "payment_date", "transaction_status"],
    "suppliers": ["supplier_id", "supplier_name", "contact_email"],
}


def file_stem(name: Column) -> Column:
    """Lower-cased file name without its last extension (a leading dot is not one)."""
    return F.regexp_replace(F.lower(name), "(?<=.)\\.[^.]*$", "")


def extension(name: Column) -> Column:
    """Lower-cased text after the last '.', null when there is none."""
    return F.when(name.contains("."), F.lower(F.regexp_extract(name, "\\.([^.]*)$", 1)))


def type_by_name(name: Column) -> Column:
    stem = file_stem(name)
    out = F.lit(None).cast("string")
    for kw, ds in reversed(NAME_KEYWORDS):
        out = F.when(stem.contains(kw), F.lit(ds)).otherwise(out)
    return out


def header_scores(header: Column) -> tuple[Column, Column]:
    """(best dataset by Jaccard similarity of normalised header names with the
    declared columns when >= 0.5, highest score)."""
    names = F.array_distinct(F.transform(header, header_key))
    scores = []
    for ds in DATASETS:
        declared = F.array(*[F.lit(c) for c in FEED_COLUMNS[ds]])
        inter = F.size(F.array_intersect(names, declared))
        union = F.size(F.array_union(names, declared))
        scores.append(F.when(header.isNotNull(), inter / union))
    best = F.greatest(*scores)
    by_header = F.lit(None).cast("string")
    for ds, sc in reversed(list(zip(DATASETS, scores))):
        by_header = F.when((sc == best) & (best >= 0.5), F.lit(ds)).otherwise(by_header)
    return by_header, best


def resolve_types(arrivals: DataFrame) -> DataFrame:
    by_name = type_by_name(F.col("file_name"))
    by_header, best = header_scores(F.col("header"))
    return arrivals.select(
        "*",
        F.coalesce(by_name, by_header).alias("dataset_type"),
        F.when(by_name.isNotNull(), "name").when(by_header.isNotNull(), "header").alias("resolved_by"),
        best.alias("best_score"),
    )


def file_type_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset type of each delivery from its file name, else from its header."""
    return resolve_types(read_table(spark, data_dir, "file_arrivals")).select(*DELIVERY, "dataset_type", "resolved_by", "best_score")


def header_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw header name of every delivery with its snake_case form."""
    fa = read_table(spark, data_dir, "file_arrivals").where(F.col("header").isNotNull())
    ex = fa.select(*DELIVERY, F.posexplode("header").alias("p", "raw"))
    return ex.select(*DELIVERY, (F.col("p") + 1).cast("int").alias("position"), "raw", snake_case(F.col("raw")).alias("snake"))


def _csv_heads(arrivals: DataFrame) -> DataFrame:
    csv = arrivals.where(F.lower("file_name").endswith(".csv") & F.col("head_bytes").isNotNull() & (F.length("head_bytes") > 0))
    return csv.withColumn("encoding", text_encoding(F.col("head_bytes")))


def encoding_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text encoding of each delivered csv file from its byte-order mark and bytes."""
    return _csv_heads(read_table(spark, data_dir, "file_arrivals")).select(*DELIVERY, "encoding")


def delimiter_sniff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field delimiter and header field count of each delivered csv file."""
    heads = _csv_heads(read_table(spark, data_dir, "file_arrivals"))
    text = decoded_head(F.col("head_bytes"), F.col("encoding"))
    first = F.regexp_extract(text, "^([^\\r\\n]*)", 1)
    delim, fields = sniff_delimiter(first)
    return heads.select(*DELIVERY, delim.alias("delimiter"), fields.alias("header_fields"))


def _member_checks(members: Column) -> tuple[Column, Column, Column]:
    """(members_total, data_members, the single data member or null)."""

    def last_part(m: Column) -> Column:
        return F.element_at(F.split(m, "/"), -1)

    def is_data(m: Column) -> Column:
        return reduce(lambda a, b: a | b, [F.lower(m).endswith(e) for e in DATA_MEMBER_EXTENSIONS])

    visible = F.filter(members, lambda m: ~last_part(m).startswith(".") & ~m.startswith("__MACOSX/") & ~m.contains("/__MACOSX/"))
    data = F.filter(visible, is_data)
    total = F.coalesce(F.size(members), F.lit(0))
    n = F.coalesce(F.size(data), F.lit(0))
    return total.cast("int"), n.cast("int"), F.when(n == 1, F.element_at(data, 1))


def archive_member_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zip delivery must hold exactly one data file; names the member to read."""
    fa = read_table(spark, data_dir, "file_arrivals").where(F.lower("file_name").endswith(".zip"))
    total, n, member = _member_checks(F.col("members"))
    status = F.when(n == 1, "ok").when(n == 0, "no_data_file").otherwise("several_data_files")
    return fa.select(*DELIVERY, total.alias("members_total"), n.alias("data_members"), member.alias("member"), status.alias("status"))


def header_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required, unexpected and case-duplicate header names per delivery."""
    fa = resolve_types(read_table(spark, data_dir, "file_arrivals")).where(F.col("header").isNotNull() & F.col("dataset_type").isNotNull())
    names = F.array_distinct(F.transform("header", header_key))
    ds = F.col("dataset_type")
    required = reduce(lambda acc, d: F.when(ds == d, F.array(*[F.lit(c) for c in REQUIRED_COLUMNS[d]])).otherwise(acc), DATASETS, F.array().cast("array<string>"))
    declared = reduce(lambda acc, d: F.when(ds == d, F.array(*[F.lit(c) for c in FEED_COLUMNS[d]])).otherwise(acc), DATASETS, F.array().cast("array<string>"))
    low = F.transform("header", lambda h: F.lower(utrim(h)))
    dups = F.array_distinct(F.filter(low, lambda x: F.size(F.filter(low, lambda y: y == x)) > 1))
    return fa.select(
        *DELIVERY, "dataset_type",
        F.array_sort(F.array_except(required, names)).alias("missing_required"),
        F.array_sort(F.array_except(names, declared)).alias("unexpected"),
        F.array_sort(dups).alias("duplicate_names"),
    )


# ------------------------------------------------------------ duplicates


def content_signatures(spark: SparkSession, data_dir: str, datasets: list[str] = DATASETS) -> DataFrame:
    """Per feed delivery: number of distinct lines and an order-sensitive
    128-bit content signature (two independent 64-bit hash sums over
    ``(line_no, values)``; nulls hash distinctly from any text). Copies of a
    stored row count once.

    Lines are hashed where they are read; only (delivery, line, hashes) rows
    of all six feeds are shuffled, once to drop copies and once per delivery.
    """
    parts = []
    for ds in datasets:
        vals = [F.col("line_no")] + [F.coalesce(F.col(c), F.lit("\u0000null")) for c in FEED_COLUMNS[ds]]
        parts.append(read_feed(spark, data_dir, ds).select(
            F.lit(ds).alias("dataset"), *DELIVERY, "line_no",
            F.xxhash64(*vals).alias("h1"), F.xxhash64(F.lit("second"), *vals).alias("h2"),
        ))
    lines = reduce(DataFrame.unionByName, parts).dropDuplicates(["dataset", *DELIVERY, "line_no"])

    def total(h: str) -> Column:
        """The sum of a hash. Its halves are summed as numbers of 64 bits, which wouldn't hold the
        sum of whole ones; to add decimals takes several times longer."""
        high, low = F.sum(F.shiftright(h, 32)), F.sum(F.col(h).bitwiseAND(0xFFFFFFFF))
        return (high.cast("decimal(19,0)") * F.lit(1 << 32).cast("decimal(10,0)") + low.cast("decimal(19,0)")).cast("decimal(30,0)").alias(h)

    return lines.groupBy("dataset", *DELIVERY).agg(F.count(F.lit(1)).alias("lines"), total("h1"), total("h2"))


def earliest_same_content(sigs: DataFrame) -> DataFrame:
    """For each delivery, the earliest delivery (arrived_at, then file_name)
    of the same dataset with the same content."""
    first = F.min(F.struct("arrived_at", "file_name")).over(Window.partitionBy("dataset", "lines", "h1", "h2"))
    return sigs.withColumn("_first", first).select(
        "dataset", *DELIVERY, F.col("_first.file_name").alias("first_file_name"), F.col("_first.arrived_at").alias("first_arrived_at")
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose lines repeat an earlier delivery of the same feed."""
    e = earliest_same_content(content_signatures(spark, data_dir))
    feeds = F.create_map(*[F.lit(x) for ds in DATASETS for x in (ds, FEED_TABLE[ds].removesuffix("_feed"))])
    return e.withColumn("dataset", feeds[F.col("dataset")]).where((F.col("first_file_name") != F.col("file_name")) | (F.col("first_arrived_at") != F.col("arrived_at")))


def delivery_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: size, extension, data and raw line counts, header width."""
    fa = read_table(spark, data_dir, "file_arrivals")
    counts = reduce(DataFrame.unionByName, [read_feed(spark, data_dir, ds).select(*DELIVERY) for ds in DATASETS])
    counts = counts.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("data_rows"))
    j = fa.join(counts, DELIVERY, "left")
    rows = F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint")
    return j.select(
        *DELIVERY, "size_bytes", extension(F.col("file_name")).alias("extension"), rows.alias("data_rows"),
        F.when(F.col("header").isNotNull(), rows + 1).otherwise(rows).alias("raw_rows"),
        F.size("header").cast("int").alias("header_columns"),
    )


# ------------------------------------------------------------------ gate


def gate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status (accepted / rejected / duplicate), reason and dataset of every delivery."""
    fa = resolve_types(read_table(spark, data_dir, "file_arrivals"))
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
    checked = fa.select(*DELIVERY, "dataset_type", "size_bytes", "source", reason.alias("reason"))
    passing = checked.where(F.col("reason").isNull())
    sigs = content_signatures(spark, data_dir)
    # A passing delivery with no feed lines has empty content.
    content = passing.join(sigs.drop("dataset"), DELIVERY, "left").select(
        *DELIVERY, F.col("dataset_type").alias("dataset"),
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("h1", F.lit(0)).alias("h1"), F.coalesce("h2", F.lit(0)).alias("h2"),
    )
    first = earliest_same_content(content)
    dup = first.where((F.col("first_file_name") != F.col("file_name")) | (F.col("first_arrived_at") != F.col("arrived_at"))).select(
        *DELIVERY, F.lit(True).alias("_dup")
    )
    out = checked.join(dup, DELIVERY, "left")
    status = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("_dup"), "duplicate").otherwise("accepted")
    return out.select(*DELIVERY, "dataset_type", status.alias("status"), "reason", "size_bytes", "source")


_GATE_TABLES: dict[tuple, str] = {}


def gate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate's outcome table for ``data_dir``, written once for the deliveries
    listed now and then read by every load; when more have arrived, it is made anew."""
    listed = read_table(spark, data_dir, "file_arrivals").agg(F.count(F.lit(1)), F.sum(F.xxhash64(*DELIVERY).cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, data_dir, *listed)
    if key not in _GATE_TABLES:
        path = f"{work_dir(spark, 'gate')}/ingestion_events"
        gate_outcomes(spark, data_dir).write.parquet(path)
        _GATE_TABLES[key] = path
    return spark.read.parquet(_GATE_TABLES[key])


def _not_in(rows: DataFrame, path: str) -> DataFrame:
    """The rows whose delivery isn't in the table at ``path``, which may not exist yet."""
    try:
        known = rows.sparkSession.read.parquet(path).select(*DELIVERY).distinct()
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return rows  # nothing was written yet
    return rows.join(known, DELIVERY, "left_anti")


def accepted_deliveries(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    g = gate_table(spark, data_dir).where(F.col("status") == "accepted")
    if dataset:
        g = g.where(F.col("dataset_type") == dataset)
    return g.select(*DELIVERY, "dataset_type")


def land_accepted(spark: SparkSession, data_dir: str, outcomes: DataFrame, landing: str, mode: str = "append", datasets: list[str] = DATASETS) -> None:
    """Write the lines of accepted deliveries, all values as text, under
    ``landing/dataset=.../arrival_date=...``. Deliveries that have landed are
    passed over (``mode="overwrite"`` replaces the folder of a batch instead)."""
    acc = outcomes.where(F.col("status") == "accepted").select(*DELIVERY, "dataset_type")
    for ds in datasets:
        rows = read_feed(spark, data_dir, ds).join(acc.where(F.col("dataset_type") == ds).drop("dataset_type"), DELIVERY, "left_semi")
        if mode == "append":
            rows = _not_in(rows, f"{landing}/dataset={ds}")
        rows = rows.withColumn("arrival_date", F.to_date("arrived_at"))
        rows.write.mode(mode).partitionBy("arrival_date").parquet(f"{landing}/dataset={ds}")


def file_intake_gate(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Gate every delivered file, record the outcome of those not yet in ``store``
    and land the accepted files' lines; returns the outcome table."""
    root = store or work_dir(spark, "intake")
    events = f"{root}/ingestion_events"
    _not_in(gate_table(spark, data_dir), events).write.mode("append").parquet(events)
    written = spark.read.parquet(events)
    land_accepted(spark, data_dir, written, f"{root}/landing")
    return written.select(*DELIVERY, "dataset_type", "status", "reason")


def ingest_daily_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    g = gate_table(spark, data_dir)
    return g.groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("bigint").alias(s) for s in ("accepted", "rejected", "duplicate")],
    )


def ingestion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    g = gate_table(spark, data_dir)
    return g.groupBy("dataset_type", "status").agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"))


def ingestion_event_page(spark: SparkSession, data_dir: str, dataset_type: str = "orders", status: str = "rejected", page_no: int = 2, size: int = 20) -> DataFrame:
    """A page of deliveries of one dataset and status, newest first, with the
    number of that dataset's deliveries regardless of status."""
    from siftwell.operators.ordering import page

    g = gate_table(spark, data_dir).where(F.col("dataset_type") == dataset_type)
    total = g.agg(F.count(F.lit(1)).alias("total"))
    rows = g.where(F.col("status") == status).select(*DELIVERY, "reason")
    p = page(rows, [F.col("arrived_at").desc(), F.col("file_name").asc()], page_no, size)
    return p.crossJoin(total).select("file_name", "arrived_at", "reason", "position", "total")


def _snake_sql(c: str) -> str:
    s = trim_sql(c)
    s = f"regexp_replace({s}, '([a-z0-9])([A-Z])', '\\1_\\2', 'g')"
    s = f"regexp_replace({s}, '[ .\\-]', '_', 'g')"
    s = f"regexp_replace({s}, '[^\\p{{L}}\\p{{Nd}}_]', '', 'g')"
    s = f"regexp_replace(lower({s}), '_+', '_', 'g')"
    return f"regexp_replace({s}, '^_+|_+$', '', 'g')"


# DuckDB statement of what header_standardize returns.
HEADER_STANDARDIZE_SQL = f"""
SELECT file_name, arrived_at, CAST(position AS INTEGER) AS position, raw, {_snake_sql('raw')} AS snake
FROM (
  SELECT file_name, arrived_at, generate_subscripts(header, 1) AS position, unnest(header) AS raw
  FROM file_arrivals WHERE header IS NOT NULL
)
"""

# DuckDB statement of what archive_member_check returns.
ARCHIVE_MEMBER_CHECK_SQL = """
SELECT file_name, arrived_at, CAST(coalesce(len(members), 0) AS INTEGER) AS members_total,
       CAST(coalesce(len(data), 0) AS INTEGER) AS data_members,
       CASE WHEN len(data) = 1 THEN data[1] END AS member,
       CASE WHEN coalesce(len(data), 0) = 1 THEN 'ok' WHEN coalesce(len(data), 0) = 0 THEN 'no_data_file' ELSE 'several_data_files' END AS status
FROM (
  SELECT *, list_filter(members, lambda m: NOT starts_with(string_split(m, '/')[-1], '.')
                                  AND NOT starts_with(m, '__MACOSX/') AND NOT contains(m, '/__MACOSX/')
                                  AND (ends_with(lower(m), '.csv') OR ends_with(lower(m), '.xls') OR ends_with(lower(m), '.xlsx'))) AS data
  FROM file_arrivals WHERE ends_with(lower(file_name), '.zip')
)
"""

# DuckDB statement of what delivery_metadata returns.
DELIVERY_METADATA_SQL = """
WITH lines AS (
  SELECT file_name, arrived_at FROM order_feed UNION ALL SELECT file_name, arrived_at FROM customer_feed
  UNION ALL SELECT file_name, arrived_at FROM product_feed UNION ALL SELECT file_name, arrived_at FROM inventory_feed
  UNION ALL SELECT file_name, arrived_at FROM supplier_feed UNION ALL SELECT file_name, arrived_at FROM payment_feed
), counts AS (SELECT file_name, arrived_at, count(*) AS n FROM lines GROUP BY ALL)
SELECT f.file_name, f.arrived_at, f.size_bytes,
       CASE WHEN contains(f.file_name, '.') THEN lower(regexp_extract(f.file_name, '\\.([^.]*)$', 1)) END AS extension,
       coalesce(c.n, 0) AS data_rows,
       coalesce(c.n, 0) + CASE WHEN f.header IS NOT NULL THEN 1 ELSE 0 END AS raw_rows,
       CAST(len(f.header) AS INTEGER) AS header_columns
FROM file_arrivals f LEFT JOIN counts c ON f.file_name = c.file_name AND f.arrived_at = c.arrived_at
"""
