"""Assigning rows to shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone, so there is no
table to keep. A key visits a fixed, increasing series of shard numbers and stays at
the last one that exists; appending a shard moves only the keys whose next visit is
that shard, the fraction it has to take over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.common import ROW, numbered, read_documents, with_row_key

SHARDS = 40
ROW_BYTES = 16  # stored with each text


def jumps(key: Column, shards: int) -> Column:
    """Struct of the last shard below ``shards`` that the key visits, and the next one.

    From shard ``b`` the key jumps to ``floor((b + 1) / u)`` with ``u`` uniform in
    (0, 1], drawn from the hash of the key and ``b``. A null key is a key like others."""

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11)
        further = F.floor((state["next"] + 1) / ((draw + 1) / F.lit(float(2**53)))).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), further.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)


def assign(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, and ``grown_shard``: where the row goes with one more shard."""
    # An array of one binds the result, which would else be computed for each use.
    state = F.explode(F.array(jumps(F.col(key), shards))).alias("_jump")
    grown = F.when(F.col("_jump.next") == shards, F.lit(shards)).otherwise(F.col("_jump.shard"))
    return rows.select("*", state).withColumns({"shard": F.col("_jump.shard").cast("int"), "grown_shard": grown.cast("int")}).drop("_jump")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place of every document (doc_id, text).

    ``slot`` numbers the rows of a shard from 0 without gaps, repeated rows included.
    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as empty. Rows with
    a null doc_id share one shard. An empty table gives no rows."""
    text = F.coalesce("text", F.lit(""))
    rows = with_row_key(docs).select(
        *ROW,
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return numbered(assign(rows, "doc_id", shards), ["shard"], "slot")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs``, all columns, as one folder ``shard=N`` per shard. Rows are dealt by
    shard and document, so a large shard is written by several tasks."""
    assign(docs, "doc_id", shards).drop("grown_shard").repartition("shard", F.pmod(F.xxhash64("doc_id"), F.lit(16))).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 40 shards by key."""
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return shard_documents(read_documents(spark, data_dir)).select(*columns)
