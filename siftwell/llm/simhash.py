"""SimHash near-duplicate detection.

Each text becomes a 64-bit fingerprint, the bitwise majority of its word shingles'
hashes. Fingerprints are cut into blocks; two that differ in few bits have most
blocks in common, so they meet in a join on blocks and the Hamming distance is
checked there. Documents are grouped by the links between their fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.common import ROW, read_documents, rows_in, with_row_key
from siftwell.operators.graph import components, join_groups
from siftwell.operators.sinks import stored

SEED = 42
PAIRS_UP_TO = 64  # members of a block whose pairs are compared one by one


def fingerprint(text: bytes | None, words: int) -> int:
    """The fingerprint of a UTF-8 text, as a signed 64-bit integer. Words are split at
    ASCII white space after lower-casing A-Z. A text with fewer words than a shingle
    is one shingle; one without words (or null) has fingerprint 0."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words)), strict=False) if len(tokens) > words else (tokens,)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), dtype="<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """Row key, doc_id and fingerprint ``fp`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = pa.array([fingerprint(t.as_py(), words) for t in batch.column(3)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], fps], ["_file", "_pos", "doc_id", "fp"])

    rows = with_row_key(docs).select(*ROW, F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "_file long, _pos long, doc_id long, fp long")


def close_fingerprints(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``fp``; fingerprints at most
    ``max_bits`` apart are always connected through links, and only those are linked.

    With ``max_bits + 2`` blocks, such a pair agrees on at least two of them, so the
    join is on every choice of two blocks. In a choice shared by more than
    ``PAIRS_UP_TO`` fingerprints the pairs aren't listed. There each fingerprint is
    posted under every value reached by flipping up to half of ``max_bits`` bits
    (rounded up) outside the two blocks: close ones share such a value, and each is
    linked to the smallest holder that is close enough. For an odd ``max_bits`` a
    few holders of a value can be one bit too far, so all its pairs are checked.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [sum(((1 << int(e - s)) - 1) << int(s) for s, e in blocks) for blocks in combinations(list(zip(edges, edges[1:], strict=False)), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col("fp").bitwiseAND(F.lit(m)).alias("v")) for i, m in enumerate(signed)]))
    posted = stored(fps.select("fp", keys.alias("k")).select("fp", "k.c", "k.v"), "blocks")
    sizes = posted.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(join_groups(posted, sizes, ["c", "v"], "n", posted.count()), "shared-blocks")

    few = shared.where(F.col("n") <= PAIRS_UP_TO)
    pairs = few.alias("x").join(few.alias("y"), ["c", "v"]).where("x.fp < y.fp").select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))

    many = shared.where(F.col("n") > PAIRS_UP_TO)
    flips = [0]
    for n in range(1, (max_bits + 1) // 2 + 1):
        flips += [sum(1 << b for b in bits) for bits in combinations(range(64), n)]
    flips = F.array(*[F.lit(f - (1 << 64) if f >> 63 else f) for f in flips])
    shared_bits = F.element_at(F.array(*[F.lit(m) for m in signed]), F.col("c") + 1)
    near = many.select("c", "v", "fp", F.explode(F.filter(flips, lambda f: f.bitwiseAND(shared_bits) == 0)).alias("flip"))
    near = near.select("c", "v", "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    # A value has one holder for each choice of flipped bits at most.
    held = near.groupBy("c", "v", "value").agg(F.sort_array(F.collect_set("fp")).alias("fps")).where("size(fps) > 1")
    if max_bits % 2:
        held = held.select(F.posexplode("fps").alias("i", "a"), "fps").select("a", F.explode(F.expr("slice(fps, i + 2, size(fps))")).alias("b"))
    else:
        held = held.select(F.col("fps")[0].alias("a"), F.explode("fps").alias("b"))
    return pairs.union(held).where("a <> b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked through steps of at
    most ``max_bits`` differing bits.

    Returns for every row its key, ``doc_id``, ``fp`` and ``component_id``: the
    smallest doc_id in its group. Null and empty texts have fingerprint 0 and are
    linked like any other; null ids are passed over unless a group has no other.
    """
    rows = stored(fingerprints(docs, words), "fingerprints")
    fps = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    roots = components(close_fingerprints(fps.select("fp"), max_bits), "fingerprint-links")
    members = fps.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    members = stored(members, "members")
    # A group's fingerprints can be many, but each group gives one row per task here.
    groups = members.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("n_fps"))
    labelled = join_groups(members, groups, ["root"], "n_fps", fps.count()).select("fp", "component_id", "n")
    return join_groups(rows, stored(labelled, "labelled-fingerprints"), ["fp"], "n", rows.count()).drop("n")


def without_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest
    doc_id (its place in the files decides between repeated or null ids)."""
    docs = with_row_key(docs)
    rows = near_duplicates(docs, words, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *ROW)
    # A null component_id is shared by all groups that have only null ids: tell them apart by fingerprint.
    alone = F.when(F.col("component_id").isNull(), F.col("fp"))
    first = rows.groupBy("component_id", alone.alias("alone")).agg(F.min_by(F.struct(*ROW), order).alias("row"))
    return rows_in(docs, first.select("row.*"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    rows = near_duplicates(read_documents(spark, data_dir))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
