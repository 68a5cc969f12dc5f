"""Exact deduplication against a persistent index of text digests.

The index is a parquet table bucketed and sorted by digest. New documents are
reduced to one candidate per digest, a sort-merge anti-join against the index
finds the digests it doesn't hold, and those are appended. The index side of
that join is never shuffled again, however large the index has grown.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.common import ROW, WHITE_SPACE, read_documents, rows_in, with_row_key
from siftwell.operators.graph import join_groups
from siftwell.operators.sinks import stored, work_dir

COLUMNS = "digest BINARY, keep_file BIGINT, keep_pos BIGINT, keep_id BIGINT"


def text_digest(text: Column) -> Column:
    """SHA-256 in hex of the text without white space; a null text counts as empty."""
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return F.sha2(F.coalesce(text, F.lit("")), 256)


class DigestIndex:
    """The digests of all texts seen so far, each with the row that was kept.

    ``path`` is a folder that all executors share. A new session opens the same
    index by the same path and number of ``buckets`` (default: the session's number
    of shuffle partitions when the index was made, which the caller keeps).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({COLUMNS}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, candidates: DataFrame) -> None:
        """Append the candidates (one row per digest) whose digest is new."""
        known = self.read().select("digest").hint("merge")
        new = candidates.select("digest", "keep_file", "keep_pos", "keep_id").join(known, "digest", "left_anti")
        stored(new, "new-digests").repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def close(self) -> None:
        """Take the table out of the session's catalogue; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for each row of ``docs`` (doc_id, text) whether it stays, and add the
    new texts to ``index``.

    Of equal texts the one in the index stays, else the one with the most code
    points, then the smallest doc_id; a null doc_id comes last, and the row's place
    in its file settles what is still equal, so exactly one of repeated rows stays.
    Adding the same files again changes neither the index nor the decisions.
    Returns the row key, ``doc_id, keep_id, group_size`` (equal texts in ``docs``),
    ``kept`` and ``text_sha256``; one row per row of ``docs``, none for an empty table.
    """
    digests = stored(
        with_row_key(docs).select(
            *ROW,
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(text_digest(F.col("text"))).alias("digest"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
        ),
        "digests",
    )
    best = F.min_by(F.struct(*ROW, "doc_id"), F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", *ROW))
    groups = stored(digests.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")), "digest-groups")
    index.add(groups.select("digest", F.col("best._file").alias("keep_file"), F.col("best._pos").alias("keep_pos"), F.col("best.doc_id").alias("keep_id")))
    groups = groups.select("digest", "group_size").join(index.read().hint("merge"), "digest")
    return join_groups(digests, stored(groups, "kept-digests"), ["digest"], "group_size", digests.count()).select(
        *ROW,
        "doc_id",
        "keep_id",
        "group_size",
        ((F.col("_file") == F.col("keep_file")) & (F.col("_pos") == F.col("keep_pos"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    docs = with_row_key(docs)
    index = DigestIndex(docs.sparkSession, work_dir(docs.sparkSession, "digest-index"))
    found = deduplicate(docs, index)
    index.close()
    return rows_in(docs, found.where("kept"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the equal texts stays."""
    index = DigestIndex(spark, work_dir(spark, "digest-index"))
    found = deduplicate(read_documents(spark, data_dir), index)
    index.close()
    return found.drop(*ROW)
