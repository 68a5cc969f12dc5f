"""Benchmark decontamination: find test items hidden in training documents.

An item is a few dozen words and a document may be thousands, so their Jaccard
similarity says little; what counts is the share of the item's word shingles that
the document contains. Items are partitioned by size. From each, as many MinHash
values are kept as its size class needs: a document that contains at least the
threshold share of the item's shingles then holds one of them for certain. A join
on these values gives the candidates, and each is verified on the shingles
themselves.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.common import ROW, read_documents, rows_in, with_row_key
from siftwell.operators.sinks import stored

WORDS = 5
THRESHOLD = 0.8
NOT_IN_WORDS = r"[^\p{L}\p{M}\p{N}]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NOT_IN_WORDS), "")


def _windows(items: Column, make) -> Column:
    """``make`` of each run of ``WORDS`` items; fewer items are one run, none give none."""
    last = F.greatest(F.size(items) - WORDS, F.lit(0))
    return F.when(F.size(items) == 0, F.array()).otherwise(F.transform(F.sequence(F.lit(0), last), lambda i: make(items, i)))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, though ``use`` reads it many times."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column) -> Column:
    """64-bit hashes of the text's shingles, repeats included."""
    hashes = F.transform(_words(text), lambda w: F.xxhash64(w))
    return _bound(hashes, lambda h: _windows(h, lambda h, i: F.xxhash64(*[F.get(h, i + k) for k in range(WORDS)])))


def shingles(text: Column) -> Column:
    """The text's distinct shingles: runs of five words, lower-cased and joined by a
    space, where a word is a run of letters, marks and digits."""
    return F.array_distinct(_bound(_words(text), lambda w: _windows(w, lambda w, i: F.array_join(F.slice(w, i + 1, WORDS), " "))))


def _sketch_length(size: Column, threshold: float) -> Column:
    """MinHash values needed for items of this size, by the largest size in its class
    (classes double). Any document holding ``threshold`` of ``n`` shingles misses
    fewer than this many."""
    length = F.lit(None).cast("int")
    for power in range(31, 0, -1):
        largest = 2**power - 1
        length = F.when(size <= largest, largest - ceil(threshold * largest) + 1).otherwise(length)
    return length


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of a document (doc_id, text) and an item (item_id, text) of whose shingles
    the document contains at least the share ``threshold``.

    Returns the document's row key, ``doc_id, item_id, item_shingles, shared`` and
    ``containment``; repeated items count once. Texts without words, null ones
    included, match nothing. An item of fewer than five words is a single shingle
    and matches only a document that consists of just these words.
    """
    docs = with_row_key(docs).select(*ROW, F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text").distinct().select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text")
    items = items.select("item", "item_id", F.array_distinct(shingle_hashes(F.col("text"))).alias("hashes"), shingles(F.col("text")).alias("shingles"))
    items = stored(items.where("size(shingles) > 0").withColumn("item_shingles", F.size("shingles")), "items")

    smallest = F.slice(F.sort_array("hashes"), 1, _sketch_length(F.size("hashes"), threshold))
    sketches = items.select("item", F.explode(smallest).alias("hash"))
    hashes = docs.select(*ROW, F.explode(shingle_hashes(F.col("text"))).alias("hash"))
    candidates = stored(hashes.join(sketches, "hash").select(*ROW, "item").distinct(), "candidates")

    texts = docs.join(candidates.select(*ROW).distinct(), ROW, "left_semi")
    parts = texts.select(*ROW, "doc_id", F.explode(shingles(F.col("text"))).alias("shingle"))
    wanted = items.select("item", "item_id", "item_shingles", F.explode("shingles").alias("shingle"))
    shared = parts.join(wanted, "shingle").join(candidates, [*ROW, "item"], "left_semi")
    found = shared.groupBy(*ROW, "doc_id", "item", "item_id", "item_shingles").agg(F.count(F.lit(1)).alias("shared"))
    found = found.withColumn("containment", F.col("shared") / F.col("item_shingles"))
    return found.where(F.col("shared") >= F.ceil(threshold * F.col("item_shingles"))).drop("item")


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item."""
    docs = with_row_key(docs)
    return rows_in(docs, contaminated(docs, items), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contaminated(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark")).drop(*ROW)
