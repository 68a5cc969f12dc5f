"""Helpers shared by the corpus operators: stable row identities, numbering without
gaps, and reading documents."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.operators.sinks import stored

ROW = ["_file", "_pos"]
WHITE_SPACE = " \t\n\x0b\x0c\r"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_pos``, which identify a row by the parquet file and the
    position that hold it. They stay the same in every run over the same files, so
    rows with a null or repeated id can be told apart. Rows that don't come
    straight from files are stored first."""
    keys = [F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos")]
    df = df.drop(*ROW)
    try:
        return df.select("*", *keys)
    except AnalysisException:
        return stored(df, "rows").select("*", *keys)


def rows_in(docs: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose row key is among ``keys`` (``left_anti``: is not)."""
    return docs.join(keys.select(*ROW), ROW, how).drop(*ROW)


def numbered(df: DataFrame, by: list[str], into: str, rows_per_task: int = 200_000) -> DataFrame:
    """Number the rows of each ``by`` group from 0 without gaps in column ``into``.

    ``df`` has a row key. A group of any size is dealt into blocks by the hash of
    that key; rows are numbered within their block, and a block starts where the
    ones before it end, so no task holds a whole large group.
    """
    largest = df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    blocks = -(-largest // rows_per_task) or 1
    df = df.withColumn("_block", F.pmod(F.xxhash64(*ROW), F.lit(blocks)).cast("int"))
    sizes = df.groupBy(*by, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = "sum(_n) OVER (PARTITION BY {} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    starts = sizes.select(*by, "_block", F.coalesce(F.expr(before.format(", ".join(by))), F.lit(0)).alias("_start"))
    place = "row_number() OVER (PARTITION BY {}, _block ORDER BY _file, _pos)"
    out = df.join(starts, [*by, "_block"]).withColumn(into, F.col("_start") + F.expr(place.format(", ".join(by))) - 1)
    return out.drop("_block", "_start")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
