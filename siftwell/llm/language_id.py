"""Language identification by fusing several kinds of evidence.

The letters of a text give likelihoods under one trigram model per language. A web
page adds the language its markup declares and the country suffix of its address,
and every row adds what is usual for its host. How far each of these can be
trusted is counted on the corpus itself. Bayes' rule joins them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.common import ROW, read_documents, rows_in, with_row_key
from siftwell.operators.graph import join_groups
from siftwell.operators.sinks import stored

BINS = 1 << 14
NONE = "und"  # no known language
#: Overlapping trigrams repeat much of each other's evidence: a text counts as this many independent ones at most.
TEXT_WEIGHT = 50
#: Rows of a wider group that a host's or domain's own counts are smoothed with.
PRIOR_ROWS = 20
UNIFORM_SHARE = 0.5
LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))
#: Scripts, styles, comments, tags and entities. What is never closed runs to the end of the page, as in
#: browsers, so no part of a page is searched twice.
MARKUP = r"(?is)<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^>]*+(?:>|\z)|&#?+\w++;"


def trigram_counts(text: bytes | None) -> np.ndarray:
    """Counts of the hashed byte trigrams of a lower-cased UTF-8 text, letters only."""
    letters = b" ".join((text or b"").translate(LETTERS).split())
    if not letters:
        return np.zeros(BINS, np.int64)
    a = np.frombuffer(b" %b " % letters, np.uint8).astype(np.uint32)
    return np.bincount((((a[:-2] << 16) | (a[1:-1] << 8) | a[2:]) * np.uint32(2654435761)) >> 18, minlength=BINS)


class TextModel:
    """Log-probabilities of trigrams for each language, and a uniform one for none.
    Each language keeps a share for trigrams it never showed, so that a few unknown
    names don't rule it out."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = [*sorted(counts), NONE]
        seen = [UNIFORM_SHARE * counts[x] / max(counts[x].sum(), 1) + (1 - UNIFORM_SHARE) / BINS for x in sorted(counts)]
        self.weights = np.log(np.array([*seen, np.full(BINS, 1 / BINS)])).astype(np.float32)

    def log_likelihoods(self, text: bytes | None) -> np.ndarray:
        counts = trigram_counts(text)
        n = counts.sum()
        return self.weights @ counts.astype(np.float32) * (min(n, TEXT_WEIGHT) / n) if n else np.zeros(len(self.languages))


def train(docs: DataFrame) -> TextModel:
    """Count the trigrams of all rows (text, lang) that name a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = defaultdict(lambda: np.zeros(BINS, np.int64))
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                total[lang.as_py()] += trigram_counts(text.as_py())
        for lang, counts in total.items():
            bins = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bins), pa.string()), pa.array(bins), pa.array(counts[bins])], ["lang", "bin", "n"])

    rows = docs.where("lang is not null").select(F.lower("text").cast("binary").alias("text"), "lang")
    sums = rows.mapInArrow(run, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    counts = defaultdict(lambda: np.zeros(BINS, np.int64))
    for lang, n_bin, n in sums.toPandas().itertuples(index=False):  # languages x BINS rows at most
        counts[lang][n_bin] = n
    return TextModel(counts)


def evidence_of_pages(pages: DataFrame) -> DataFrame:
    """Text, host, domain, declared language and country suffix of web pages (url, html)."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return with_row_key(pages).select(
        *ROW,
        "page_id",
        F.regexp_replace("html", MARKUP, " ").alias("text"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1), F.lit("")).alias("domain"),
        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1)), F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract(host, r"\.([a-z]{2})$", 1), F.lit("")).alias("suffix"),
    )


def evidence_of_documents(docs: DataFrame) -> DataFrame:
    """Plain documents (doc_id, text, source) have a text, and their source as host."""
    none = [F.lit(None).cast("string").alias(c) for c in ("domain", "declared", "suffix")]
    return with_row_key(docs).select(*ROW, F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("source").alias("host"), *none)


def _log_share(counts: Column, prior: Column, weight: float = PRIOR_ROWS) -> Column:
    """Logarithms of the shares ``counts`` / total, smoothed with the shares ``prior``."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, prior, lambda n, p: F.log((n + weight * F.exp(p)) / (total + weight)))


def identify(rows: DataFrame, model: TextModel, min_confidence: float = 0.5) -> DataFrame:
    """Give each row of evidence its language.

    Evidence that a row lacks (null) has no say. A text without letters is decided by
    the rest, but never accepted. Returns the row's key and ids with ``lang`` (``und``:
    none known), ``confidence`` (posterior probability) and ``accepted``: a known
    language with at least ``min_confidence``.
    """
    languages, ids = model.languages, [c for c in rows.columns if c not in ("text", "host", "domain", "declared", "suffix")]
    columns = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.log_likelihoods(t.as_py()).tolist() for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), scores], [*columns, "scores"])

    lowered = rows.withColumn("text", F.lower("text").cast("binary"))
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    scored = stored(lowered.mapInArrow(run, f"{types}, scores array<double>"), "text-scores")
    has_text = F.exists("scores", lambda s: s != 0)

    # How often each language, judged by text alone, comes with each value of the other evidence.
    best = F.array_position(F.col("scores"), F.array_max("scores"))
    counts = F.array(*[F.count(F.when(has_text & (best == i + 1), 1)).cast("double") for i in range(len(languages))]).alias("counts")
    n = F.count(F.lit(1)).alias("n")
    even = F.array(*[F.lit(-float(np.log(len(languages))))] * len(languages))
    overall = F.array(*[F.lit(float(x)) for x in scored.agg(counts).select(_log_share(F.col("counts"), even, 1.0)).first()[0]])
    total = scored.count()

    domains = scored.where("domain is not null").groupBy("domain").agg(counts, n).select("domain", _log_share(F.col("counts"), overall).alias("domain_prior"), "n")
    scored = join_groups(scored, domains, ["domain"], "n", total, "left").drop("n").withColumn("domain_prior", F.coalesce("domain_prior", overall))
    hosts = scored.where("host is not null").groupBy("host").agg(counts, F.first("domain_prior").alias("p"), n).select("host", _log_share(F.col("counts"), F.col("p")).alias("host_prior"), "n")
    scored = join_groups(scored, hosts, ["host"], "n", total, "left").drop("n")
    posterior = F.zip_with("scores", F.coalesce("host_prior", "domain_prior"), lambda a, b: a + b)

    for column in ("declared", "suffix"):  # two or three letters: a few thousand values at most
        given = scored.where(F.col(column).isNotNull()).groupBy(column).agg(counts)
        shares = given.select(column, F.zip_with(_log_share(F.col("counts"), overall, 1.0), overall, lambda a, b: a - b).alias(f"{column}_says"))
        scored = scored.join(F.broadcast(shares), column, "left")
        posterior = F.zip_with(posterior, F.coalesce(f"{column}_says", F.array_repeat(F.lit(0.0), len(languages))), lambda a, b: a + b)

    scored = scored.withColumn("posterior", posterior).withColumn("top", F.array_max("posterior"))
    lang = F.element_at(F.array(*map(F.lit, languages)), F.array_position("posterior", F.col("top")).cast("int"))
    mass = F.aggregate(F.transform("posterior", lambda p: F.exp(p - F.col("top"))), F.lit(0.0), lambda a, b: a + b)
    out = scored.select(*ids, lang.alias("lang"), (1 / mass).alias("confidence"), has_text.alias("has_text"))
    return out.withColumn("accepted", F.col("has_text") & (F.col("lang") != NONE) & (F.col("confidence") >= min_confidence)).drop("has_text")


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is in no known language. The models are
    trained on the rows' own ``lang`` labels."""
    docs = with_row_key(docs)
    return rows_in(docs, identify(evidence_of_documents(docs), train(docs)).where("accepted"))


def document_and_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document (doc_id) and every web page (page_id)."""
    docs = read_documents(spark, data_dir)
    pages = evidence_of_pages(read_documents(spark, data_dir, "pages"))
    rows = evidence_of_documents(docs).unionByName(pages, allowMissingColumns=True)
    return identify(rows, train(docs)).drop(*ROW)
