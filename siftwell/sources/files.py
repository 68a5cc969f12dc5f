"""Reading delivered files from a folder: listing with sizes and times, content
fingerprints, and the rows of CSV files and of ZIP archives that hold one.

Spark's CSV reader parses the files, each record once and in bounded memory. It takes
one encoding, delimiter and list of columns per call, so files are first grouped by
these; there are as many groups as senders have layouts. Archives are unpacked by a
Spark job into the shared checkpoint folder and then read like any other file.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.sniff import decoded_head, sniff_delimiter, text_encoding
from siftwell.functions.text import is_na
from siftwell.operators.sinks import stored, work_dir

# Ship the unpacking code by value so executors need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DATA_EXTENSIONS = (".csv", ".xls", ".xlsx")
CHARSETS = {"utf-8": "UTF-8", "utf-8-sig": "UTF-8", "utf-16": "UTF-16", "latin-1": "ISO-8859-1"}
HEAD_BYTES = 65_536
PIECE = 1 << 20


def _contents(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    df = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    return df.select("*", F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("_metadata.file_path").alias("_file"))


def _without_bytes(files: DataFrame) -> DataFrame:
    """Names of the files that have no content; Spark lists them but makes no rows of them."""
    paths = [f.replace(":///", ":/", 1) for f in files.inputFiles()]  # as in the column
    listed = files.sparkSession.createDataFrame([(f, unquote(f.split("/")[-1])) for f in paths], "_file string, file_name string")
    return listed.join(files.select("_file"), "_file", "left_anti").select("file_name")


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """One row per file with content: file_name, path, size_bytes, modified_at (content not read)."""
    return _contents(spark, folder, glob).select(
        "file_name", "path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"),
    )


def file_fingerprints(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """SHA-256 of each file's bytes, for duplicate-file detection."""
    return _contents(spark, folder, glob).select("file_name", "path", F.sha2("content", 256).alias("sha256"))


def snake_name(name: str) -> str:
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^\w]", "", re.sub(r"[ .\-]", "_", s)).lower()
    return re.sub(r"_+", "_", s).strip("_")


def _data_member(archive: zipfile.ZipFile) -> tuple[zipfile.ZipInfo | None, str | None]:
    """The single data file of an archive, or what is wrong with it."""
    members = [
        m for m in archive.infolist()
        if not m.filename.split("/")[-1].startswith(".") and "__MACOSX" not in m.filename.split("/")
        and m.filename.lower().endswith(DATA_EXTENSIONS)
    ]
    if len(members) != 1:
        return None, "several_data_files" if members else "no_data_file"
    if members[0].flag_bits & 1:
        return None, "encrypted_archive"
    return members[0], None if members[0].filename.lower().endswith(".csv") else "unsupported_format"


def _member_encoding(member: io.BufferedIOBase) -> str:
    """Encoding of a whole member. Reading to its end also verifies its checksum."""
    piece = member.read(PIECE)
    marked = "utf-8-sig" if piece.startswith(codecs.BOM_UTF8) else "utf-16" if piece[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE) else None
    decoder, valid = codecs.getincrementaldecoder("utf-8")(), True
    while piece or valid:
        try:
            if valid:
                decoder.decode(piece, final=not piece)
        except UnicodeDecodeError:
            valid = False
        if not piece:
            break
        piece = member.read(PIECE)
    return marked or ("utf-8" if valid else "latin-1")


def _pieces(text: io.TextIOBase) -> Iterator[str]:
    """The text in pieces that end before a line feed."""
    rest = ""
    while piece := text.read(PIECE):
        whole, cut, last = piece.rpartition("\n")
        if cut:
            yield rest + whole
            rest = last
        else:
            rest += last
    if rest:
        yield rest


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def row(path: str, part: int, text: str | None, error: str | None) -> pd.DataFrame:
        return pd.DataFrame({"path": [path], "part": [part], "text": [text], "error": [error]})

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    member, error = _data_member(archive)
                    if error:
                        yield row(path, 0, None, error)
                        continue
                    with archive.open(member) as data:
                        encoding = _member_encoding(data)
                    with archive.open(member) as data:
                        for part, text in enumerate(_pieces(io.TextIOWrapper(data, encoding, errors="replace", newline=""))):
                            yield row(path, part, text, None)
                    if member.file_size == 0:
                        yield row(path, 0, None, "empty")
            except (zipfile.BadZipFile, NotImplementedError, EOFError, zipfile.zlib.error):
                yield row(path, 0, None, "bad_archive")


def _unpacked(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The archives' data files as UTF-8 files (like ``_contents``, with the archive's
    name), and the archives that can't be read."""
    spark = archives.sparkSession
    pieces = stored(archives.select("path", "content").mapInPandas(_unpack, "path string, part int, text string, error string"), "archives")
    pieces = pieces.withColumn("archive", F.sha2("path", 256)).withColumn("file_name", F.element_at(F.split("path", "/"), -1))
    folder = work_dir(spark, "unpacked")
    texts = pieces.where(F.col("text").isNotNull()).repartition("archive").sortWithinPartitions("archive", "part")
    texts.select("archive", "text").write.option("maxRecordsPerFile", 0).partitionBy("archive").text(folder)
    names = pieces.where(F.col("part") == 0).select("archive", "file_name")
    files = _contents(spark, folder, "*.txt").drop("file_name")
    files = files.withColumn("archive", F.regexp_extract("path", "/archive=([0-9a-f]+)/", 1)).join(names, "archive")
    return files, pieces.where(F.col("error").isNotNull()).select("file_name", "error")


def read_deliveries(spark: SparkSession, folder: str, columns: list[str], glob: str = "*") -> DataFrame:
    """Rows of every CSV file, and ZIP archive with one CSV file, under ``folder``.

    Returns file_name, line_no (from 1, blank lines and the header not counted), the value
    ``columns`` as text and error. Headers are matched in snake_case; of equal ones the
    first counts, and absent columns are null, as are NA tokens. Spaces after a delimiter
    are skipped. A file that can't be read gives one row with its ``error``: bad_archive,
    encrypted_archive, no_data_file, several_data_files, unsupported_format (such as Excel
    files) or empty. A file of over 2 GB ends the job, as Spark can't load its content.

    The rows are written once to the shared checkpoint folder and read from there.
    """
    given = _contents(spark, folder, glob)
    kind = F.lower(F.regexp_extract("file_name", "\\.([^.]*)$", 1))
    files, bad_archives = _unpacked(given.where(kind == "zip"))
    encoding = text_encoding(F.col("content"))
    text = decoded_head(F.substring("content", 1, HEAD_BYTES), encoding)
    header = F.regexp_extract(text, "^[\\r\\n]*([^\\r\\n]*)", 1)
    heads = given.where(kind == "csv").unionByName(files.drop("archive")).select(
        "file_name", "path", "_file", encoding.alias("encoding"), header.alias("header"), sniff_delimiter(header)[0].alias("delimiter")
    )
    heads = stored(heads, "heads")

    tables = []
    layouts = heads.where(F.col("header") != "").groupBy("encoding", "delimiter", "header").agg(F.collect_list("path").alias("paths"))
    for layout in layouts.collect():  # names of files only, which Spark lists on the driver too
        names = [snake_name(n) for n in next(csv.reader([layout.header], delimiter=layout.delimiter, skipinitialspace=True))]
        rows = spark.read.csv(
            [re.sub(r"([\[\]{}*?\\])", r"\\\1", p) for p in layout.paths],
            schema=", ".join(f"_c{i} string" for i in range(len(names))), header=True, multiLine=True, sep=layout.delimiter,
            encoding=CHARSETS[layout.encoding], escape='"', ignoreLeadingWhiteSpace=True,
        )
        values = {c: F.col(f"_c{names.index(c)}") if c in names else F.lit(None).cast("string") for c in columns}
        tables.append(rows.select(F.col("_metadata.file_path").alias("_file"), *[F.when(~is_na(v), v).alias(c) for c, v in values.items()]))

    unread = given.where(~kind.isin("csv", "zip")).select("file_name", F.lit("unsupported_format").alias("error"))
    empty = heads.where(F.col("header") == "").select("file_name").unionByName(_without_bytes(given))
    unread = unread.unionByName(bad_archives).unionByName(empty.withColumn("error", F.lit("empty")))
    unread = unread.select("file_name", F.lit(None).cast("long").alias("line_no"), *[F.lit(None).cast("string").alias(c) for c in columns], "error")
    if not tables:
        return unread
    # A file is read by one task, so ids grow along its records; storing them fixes them.
    numbered = stored(reduce(DataFrame.unionByName, tables).withColumn("_id", F.monotonically_increasing_id()), "deliveries")
    starts = numbered.groupBy("_file").agg(F.min("_id").alias("_start")).join(heads.select("_file", "file_name"), "_file")
    lines = numbered.join(starts, "_file").select("file_name", (F.col("_id") - F.col("_start") + 1).alias("line_no"), *columns, F.lit(None).cast("string").alias("error"))
    return lines.unionByName(unread)
