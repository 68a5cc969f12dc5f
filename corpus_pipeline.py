"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps; the
last one returns the pieces of the training sequences. Between stages the documents
are written and read again, so a stage can be rerun alone.
"""

from pyspark.sql import DataFrame, SparkSession

from siftwell.llm.common import read_documents
from siftwell.llm.decontaminate import without_contaminated
from siftwell.llm.exact_dedup import without_copies
from siftwell.llm.language_id import with_known_language
from siftwell.llm.packing import pack, vocabulary_text
from siftwell.llm.simhash import without_near_duplicates
from siftwell.operators.sinks import materialize, work_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return with_known_language(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of those with equal texts."""
    return without_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs, words=3, max_bits=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_contaminated(docs, read_documents(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into sequences."""
    return pack(docs, vocabulary_text())


STAGES = [
    ("language", identify_language),
    ("copies", remove_copies),
    ("near copies", remove_near_copies),
    ("benchmark", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), work_dir(spark, f"stage-{name.replace(' ', '-')}"))
    return docs
