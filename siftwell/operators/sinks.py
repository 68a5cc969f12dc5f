"""Sinks and load strategies on plain parquet.

* :func:`work_dir` — a fresh folder for one run under the cluster's shared
  ``spark.checkpoint.dir``.
* :class:`VersionedTable` — a table whose every change is written as a new
  version folder; a small ``_versions`` log names the current one, so a reader
  never sees a half-written table and nothing is overwritten while being read.
* :func:`merge_by_key` — the upsert merge: per key the last row by an order
  column list, with optional columns kept from the first row.
* :func:`insert_ignore` — per key the first row only.
* :class:`Ledger` — append-only record of loaded units (deliveries, batches),
  used to skip work on rerun or restart.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; when the session has
    none, a local session gets a private temporary folder, and a cluster an error."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="siftwell-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/siftwell/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def append_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back: cuts lineage so that several outputs
    reuse one computation and a lost executor never recomputes the whole plan."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read
    back: the lineage ends there, and no lost executor takes the rows along."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Have Spark split what it generates for wide projections while rows are written.

    The JVM never compiles a method of more than 8,000 bytes, and by default Spark
    makes longer ones of many rules or columns, which then run several times slower."""
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


class VersionedTable:
    """A parquet table committed as numbered versions.

    Each commit writes a new, uniquely named folder and then appends one row
    (version, path) to the ``_versions`` log; readers take the highest logged
    version. A commit that dies half-way leaves an unlogged folder that no
    reader sees, and the retry writes a fresh one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = f"{self.path}/_versions"

    def _latest(self):
        try:
            return self.spark.read.parquet(self.log).orderBy(F.col("version").desc()).select("version", "path").first()
        except Exception as exc:  # no log yet: an empty table
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def current_version(self) -> int:
        row = self._latest()
        return int(row["version"]) if row else 0

    def read(self) -> DataFrame | None:
        row = self._latest()
        return self.spark.read.parquet(row["path"]) if row else None

    def commit(self, df: DataFrame, **meta: str) -> DataFrame:
        """Write ``df`` as the next version, then record it in the log."""
        v = self.current_version() + 1
        path = f"{self.path}/v{v:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.range(1).select(
            F.lit(v).alias("version"),
            F.lit(path).alias("path"),
            F.current_timestamp().alias("committed_at"),
            F.lit(meta.get("note", "")).alias("note"),
        )
        entry.write.mode("append").parquet(self.log)
        return self.spark.read.parquet(path)


def merge_by_key(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    first_cols: list[str] | None = None,
) -> DataFrame:
    """Upsert merge of a stream of rows (existing target rows and new ones):
    per key the values of the last row by ``order``; ``first_cols`` keep the
    values of the first row of the key (creation fields, immutable columns).

    An aggregation with ``max_by``/``min_by``: partial aggregation runs before
    the shuffle, so one hot key costs one row per map task. It sorts the rows by key, so
    a hash of the keys comes first: two numbers compare faster than two texts.
    """
    first_cols = first_cols or []
    last_cols = [c for c in rows.columns if c not in keys and c not in first_cols]
    ordering = F.struct(*[F.col(c) for c in order])
    aggs: list[Column] = [F.max_by(F.struct(*last_cols), ordering).alias("_last")]
    if first_cols:
        aggs.append(F.min_by(F.struct(*first_cols), ordering).alias("_first"))
    out = rows.withColumn("_hash", F.xxhash64(*keys)).groupBy("_hash", *keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_last.{c}") for c in last_cols]
    cols += [F.col(f"_first.{c}") for c in first_cols]
    return out.select(*cols).select(*rows.columns)


def insert_ignore(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Insert-ignore: per key the first row by ``order`` is kept."""
    ordering = F.struct(*[F.col(c) for c in order])
    others = [c for c in rows.columns if c not in keys]
    out = rows.groupBy(*keys).agg(F.min_by(F.struct(*others), ordering).alias("_r"))
    return out.select(*keys, *[F.col(f"_r.{c}") for c in others]).select(*rows.columns)


class Ledger:
    """Append-only ledger of successfully loaded units, keyed by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        if path_exists(self.spark, self.path):
            return self.spark.read.schema(self.schema).parquet(self.path)
        return self.spark.createDataFrame([], self.schema)

    def record(self, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(self.path)

    def pending(self, units: DataFrame, keys: list[str]) -> DataFrame:
        """The units not yet in the ledger."""
        return units.join(self.read().select(*keys), keys, "left_anti")
