"""Tables that are changed in parts, and runs that can be taken up again.

* :class:`BucketTable` — a keyed table dealt into buckets by key hash. A change rewrites
  the buckets that hold its keys and leaves all others as they are.
* :class:`RunTable` — a table to which every run of a job adds its rows once.
* :class:`DeliveryRuns` — which deliveries each run takes. The list is written before the
  run starts, so a run that was stopped is taken up with the same deliveries.

Files are only ever added. A small log names those that count, so readers never see half
a change, and a stopped one leaves nothing behind that anybody reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell.operators.sinks import Ledger
from siftwell.sources.tables import DELIVERY

BUCKETS = 16


@dataclass
class Change:
    """A written but not yet visible change of a :class:`BucketTable`."""

    version: int
    folder: str
    buckets: list[int]
    filled: list[int]
    rows_before: int
    rows_after: int


class BucketTable:
    """A parquet table with one folder per bucket of keys.

    The number of ``buckets`` is fixed by the first change. A bucket is written by one
    task, so choose as many as keep a bucket's share of the table within its memory.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys
        self.log = Ledger(spark, f"{self.path}/_buckets", "version long, buckets int, bucket int, folder string")
        self.buckets = self.log.read().agg(F.max("buckets")).first()[0] or buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def folders(self) -> dict[int, tuple[int, str | None]]:
        """Version and folder of each bucket that has been written; no folder if it is empty."""
        latest = self.log.read().groupBy("bucket").agg(F.max_by(F.struct("version", "folder"), "version").alias("now"))
        return {r.bucket: (r.now.version, r.now.folder) for r in latest.collect()}

    def read(self, schema: StructType | None = None, only: list[int] | None = None) -> DataFrame | None:
        """The current rows (of the buckets ``only``). Without any, an empty table of the
        ``schema``, or None."""
        paths = [folder for bucket, (_, folder) in sorted(self.folders().items()) if folder and (only is None or bucket in only)]
        if paths:
            return self.spark.read.parquet(*paths) if schema is None else self.spark.read.schema(schema).parquet(*paths)
        return None if schema is None else self.spark.createDataFrame([], schema)

    def prepare(self, touched: DataFrame, change: Callable[[DataFrame | None], DataFrame]) -> Change:
        """Write the buckets that hold keys of ``touched`` anew. ``change`` gets their
        current rows, or None if there are none, and returns all rows they are to have."""
        found = self.folders()
        buckets, current = list(range(self.buckets)), None
        if found:
            buckets = sorted(r[0] for r in touched.select(self.bucket()).distinct().collect())  # at most the table's buckets
            current = self.read(only=buckets)
        version = max((v for v, _ in found.values()), default=0) + 1
        folder = f"{self.path}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        written = Observation()
        filled = F.array_join(F.collect_set(F.col("_bucket").cast("string")), " ").alias("filled")
        rows = change(current).withColumn("_bucket", self.bucket()).repartition("_bucket")
        rows.observe(written, F.count(F.lit(1)).alias("rows"), filled).write.partitionBy("_bucket").parquet(folder)
        before = current.count() if current is not None else 0  # from the files' footers
        return Change(version, folder, buckets, [int(b) for b in written.get["filled"].split()], before, written.get["rows"])

    def commit(self, change: Change) -> None:
        """Make a prepared change the current state."""
        rows = [(change.version, self.buckets, b, f"{change.folder}/_bucket={b}" if b in change.filled else None) for b in change.buckets]
        self.log.record(self.spark.createDataFrame(rows, self.log.schema).coalesce(1))

    def rewrite(self, touched: DataFrame, change: Callable[[DataFrame | None], DataFrame]) -> Change:
        """:meth:`prepare` and :meth:`commit` in one."""
        done = self.prepare(touched, change)
        self.commit(done)
        return done


def replacing(gone: DataFrame, keys: list[str], new: DataFrame) -> Callable[[DataFrame | None], DataFrame]:
    """A change that puts ``new`` rows in the place of those with keys in ``gone``."""
    return lambda current: new if current is None else current.join(gone, keys, "left_anti").unionByName(new)


class RunTable:
    """A parquet table with one folder ``run=...`` for each run that has added rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log = Ledger(spark, f"{self.path}/_runs", "run string, folder string")

    def add(self, run: str, rows: DataFrame) -> None:
        """Add the rows of a run, unless it has done so before."""
        if self.log.read().where(F.col("run") == run).isEmpty():
            folder = f"{self.path}/run={run}-{uuid.uuid4().hex[:4]}"
            rows.write.parquet(folder)
            self.log.record(self.spark.createDataFrame([(run, folder)], self.log.schema).coalesce(1))

    def read(self, schema: StructType | str) -> DataFrame:
        paths = [r.folder for r in self.log.read().select("folder").collect()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


@dataclass
class Run:
    id: str
    deliveries: DataFrame
    resumed: bool


class DeliveryRuns:
    """The runs of one job over deliveries."""

    def __init__(self, spark: SparkSession, path: str, job: str):
        self.spark, self.job = spark, job
        self.started = Ledger(spark, path, "job string, run string, file_name string, arrived_at timestamp_ntz")

    def begin(self, deliveries: DataFrame, done: DataFrame, at_most: int | None = None) -> Run | None:
        """The next run: one that was stopped, or else the first ``at_most`` of the
        ``deliveries`` that aren't ``done``. None if all are."""
        own = self.started.read().where(F.col("job") == self.job)
        stopped = own.join(done, DELIVERY, "left_anti").agg(F.min("run")).first()[0]
        run = stopped or uuid.uuid4().hex[:12]
        if stopped is None:
            pending = deliveries.select(*DELIVERY).join(done, DELIVERY, "left_anti")
            if at_most is not None:
                pending = pending.orderBy("arrived_at", "file_name").limit(at_most)
            if pending.isEmpty():
                return None
            self.started.record(pending.select(F.lit(self.job).alias("job"), F.lit(run).alias("run"), *DELIVERY).coalesce(1))
        taken = self.started.read().where((F.col("job") == self.job) & (F.col("run") == run)).select(*DELIVERY)
        return Run(run, taken, stopped is not None)

    def all(self, deliveries: DataFrame, done: Callable[[], DataFrame], at_most: int | None = None) -> Iterator[Run]:
        """The runs to do now: any that was stopped, and then one over what is left. With
        ``at_most``, one run only. The caller adds each to its ledger, read by ``done``."""
        while run := self.begin(deliveries, done().select(*DELIVERY), at_most):
            yield run
            if at_most is not None or not run.resumed:
                return
