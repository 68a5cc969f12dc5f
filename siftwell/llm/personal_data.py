"""Finding and sanitising personal data.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Words around
them can give the same person away, so the corpus is asked how much each word
reveals: the pointwise mutual information of a word and a value, as a share of all
the information the value carries. Words above the thresholds are personal data as
well, wherever they stand; they are generalised or removed with the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.common import ROW, read_documents, with_row_key
from siftwell.operators.graph import components, join_groups
from siftwell.operators.sinks import stored

#: Kinds in the order in which spans with the same start are listed. Possessive quantifiers and the conditions on
#: the first character change no match; they keep the search linear on endless runs of digits or letters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD = r"[\p{L}\p{M}]{3,}+"
GENERALISE, REMOVE = 0.8, 0.95  # share of a value's information that a word reveals
CHANCE = 0.3  # of n documents, a share may be found by chance with probability n ** -CHANCE
BANDS = 16  # pairs of smallest hashes by which copies of a text find each other


def matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Every leftmost, non-overlapping match of each pattern in ``text``, with ``start``
    and ``end`` in code points. The matches and the gaps between them add up to the text,
    which gives the positions."""
    text = F.col("text")
    both = [
        F.struct(F.lit(i).alias("rank"), F.lit(kind).alias("kind"), F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("found"), F.split(text, p, -1).alias("gaps"))
        for i, (kind, p) in enumerate(patterns.items())
    ]
    rows = docs.where("text is not null").select(*ROW, F.explode(F.array(*both)).alias("m")).where("size(m.found) > 0")
    rows = rows.select(*ROW, "m.rank", "m.kind", "m.gaps", F.posexplode("m.found").alias("i", "value"))
    rows = rows.select(*ROW, "rank", "kind", "i", "value", F.char_length(F.get("gaps", F.col("i"))).alias("gap"))
    end = F.expr("sum(gap + char_length(value)) OVER (PARTITION BY _file, _pos, rank ORDER BY i)")
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.char_length("value")).drop("gap", "i")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit is doubled."""
    number = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.try_cast("int") * (1 + i % 2))
    return F.aggregate(number, F.lit(0), lambda a, n: a + F.coalesce(n - F.when(n > 9, 9).otherwise(0), F.lit(0))) % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a match of its pattern is a possible value of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.char_length(digits)
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    return (
        F.when(kind == "ip", F.forall(parts, lambda p: (F.char_length(p) < 3) | ((F.char_length(p) == 3) & (p <= "255"))))
        .when(kind == "card", count.between(12, 19) & _luhn(digits))
        .when(kind == "phone", count.between(9, 15))
        .otherwise(True)
    )


def words_of(docs: DataFrame, *keep: str) -> DataFrame:
    """Row key, columns to ``keep`` and ``word`` for every distinct word of a text, in lower case, that stands
    outside e-mail addresses."""
    text = F.when(F.contains("text", F.lit("@")), F.regexp_replace("text", PATTERNS["email"], " ")).otherwise(F.col("text"))
    return docs.select(*ROW, *keep, F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))).alias("word"))


def copies(docs: DataFrame) -> DataFrame:
    """Row key and common ``origin`` of the documents that are copies of each other, edited
    or not: at least half of their runs of three words agree, as far as sketches tell. A
    sketch holds the smallest hashes of a text's runs under ``2 * BANDS`` orders."""
    docs = docs.withColumn("id", F.xxhash64(*ROW))
    texts = stored(docs.select("id", F.split(F.lower("text"), r"\s+").alias("words")), "split-texts")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1)))
    runs = texts.select("id", F.explode(F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, 3)))).alias("run"))
    least = [F.min(F.xxhash64("run", F.lit(i))) for i in range(2 * BANDS)]
    sketches = stored(runs.groupBy("id").agg(F.array(*least).alias("sketch")), "sketches")
    bands = F.array(*[F.xxhash64(F.lit(i), F.get("sketch", F.lit(2 * i)), F.get("sketch", F.lit(2 * i + 1))) for i in range(BANDS)])
    rows = sketches.select("id", "sketch", F.explode(bands).alias("band"))
    first = rows.groupBy("band").agg(F.min(F.struct("id", "sketch")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    both = join_groups(rows, stored(first, "sketch-bands"), ["band"], "n", sketches.count() * BANDS)
    equal = F.size(F.filter(F.zip_with("sketch", "first.sketch", lambda x, y: x == y), lambda same: same))
    links = both.where((equal >= BANDS) & (F.col("id") != F.col("first.id"))).select(F.col("id").alias("a"), F.col("first.id").alias("b"))
    roots = components(links, "copies").toDF("id", "origin")
    return stored(docs.select(*ROW, "id").join(roots, "id").drop("id"), "copied-documents")


def revealing_words(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Words that give a protected value away, and whether they are to be ``removed``.

    The share of a value's information that a word reveals is
    log(P(value | word) / P(value)) / log(1 / P(value)), with probabilities counted over
    all documents, and copies counted once: 1 for a word that never stands in a text
    without the value. A word counts if a share below the threshold would hardly ever
    give the counts found (Chernoff's bound). Two documents can be enough for that; one
    never is, as every rare word stands in some document."""
    total = docs.count() + 1
    chance = CHANCE * F.log(F.lit(total))

    def reveals(share: float, together: Column, with_word: Column) -> Column:
        p = F.pow(F.col("with_value") / total, F.lit(1 - share))
        apart = with_word - together
        surprise = together * F.log(together / (with_word * p)) + F.when(apart > 0, apart * F.log(apart / (with_word * (1 - p)))).otherwise(0)
        return (together > with_word * p) & (surprise >= chance)

    held = stored(values.select(F.lower("value").alias("value"), *ROW).distinct(), "value-documents")
    repeated = stored(held.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-values")
    if repeated.isEmpty():
        return repeated.selectExpr("value AS word", "true AS removed").limit(0)
    held = stored(join_groups(held, repeated, ["value"], "n", held.count()).drop("n"), "repeated-value-documents")
    holders = docs.join(held.select(*ROW).distinct(), ROW, "left_semi")
    copied = copies(holders)
    held = held.join(copied, ROW, "left").withColumn("origin", F.coalesce("origin", F.xxhash64(*ROW)))
    of_value = held.select("value", "origin").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("with_value"))
    # A word is never more telling than if it stood nowhere else.
    of_value = stored(of_value.where(reveals(GENERALISE, F.col("with_value"), F.col("with_value"))), "values-to-judge")
    together = words_of(holders).join(held.join(of_value, "value", "left_semi"), ROW).select("value", "word", "origin").distinct()
    pairs = together.groupBy("value", "word").agg(F.count(F.lit(1)).alias("together")).join(of_value, "value")
    pairs = stored(pairs.where(reveals(GENERALISE, F.col("together"), F.col("together"))), "related-words")
    if pairs.isEmpty():
        return pairs.selectExpr("word", "true AS removed")
    frequency = words_of(docs.join(copied, ROW, "left"), "origin").groupBy("word", "origin").agg(F.count(F.lit(1)).alias("n"))
    frequency = frequency.groupBy("word").agg(F.sum(F.when(F.col("origin").isNull(), F.col("n")).otherwise(1)).alias("with_word"))
    judged = pairs.join(frequency, "word").where(reveals(GENERALISE, F.col("together"), F.col("with_word")))
    return judged.groupBy("word").agg(F.bool_or(reveals(REMOVE, F.col("together"), F.col("with_word"))).alias("removed"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in documents (text): row key, ``kind`` (one of the patterns'
    or ``term``), ``rank`` (order of kinds), ``value``, ``start``, ``end`` (code points, end
    exclusive) and ``removed`` for terms to leave out rather than generalise. Null and
    empty texts have none."""
    docs = with_row_key(docs)
    found = matches(docs, PATTERNS)
    values = stored(found.where(is_valid(F.col("kind"), F.col("value"))), "personal-values")
    words = stored(revealing_words(docs, values), "revealing-words")
    spans = values.select(*ROW, "rank", "kind", "value", "start", "end", F.lit(False).alias("removed"))
    if words.isEmpty():
        return spans
    holders = stored(words_of(docs).join(words, "word", "left_semi").select(*ROW).distinct(), "revealing-texts")
    terms = matches(docs.join(holders, ROW, "left_semi"), {"term": WORD}).withColumn("word", F.lower("value")).join(words, "word")
    return spans.unionByName(terms.select(*ROW, F.lit(len(PATTERNS)).alias("rank"), "kind", "value", "start", "end", "removed"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[email]``, and
    the most revealing terms removed; where spans overlap, the first one counts."""
    docs = with_row_key(docs)
    previous = F.expr("max(end) OVER (PARTITION BY _file, _pos ORDER BY start, rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    spans = personal_data(docs).withColumn("previous", F.coalesce(previous, F.lit(0))).where("start >= previous")
    spans = spans.groupBy(*ROW).agg(F.sort_array(F.collect_list(F.struct("start", "end", "previous", "kind", "removed"))).alias("spans"))
    label = lambda s: F.when(s["removed"], "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    part = lambda s: F.concat(F.substring("text", s["previous"].cast("int") + 1, (s["start"] - s["previous"]).cast("int")), label(s))
    rest = F.expr("substring(text, int(element_at(spans, -1).end) + 1)")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.concat(F.array_join(F.transform("spans", part), ""), rest))
    return docs.join(spans, ROW, "left").withColumn("text", text).drop("spans", *ROW)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many values of each kind it holds, and where."""
    docs = with_row_key(read_documents(spark, data_dir))
    name = F.concat_ws(":", "kind", "start", "end")
    listed = F.sort_array(F.collect_list(F.struct("start", "rank", "end", name.alias("name"), "kind")))
    found = personal_data(docs).groupBy(*ROW).agg(listed.alias("spans"))
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    joined = lambda own: F.array_join(F.transform(own, lambda s: s["name"]), ",")
    of_kind = lambda kind: F.filter(spans, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in PATTERNS]
    base = F.filter(spans, lambda s: s["rank"] < len(PATTERNS))
    rows = docs.select(*ROW, "doc_id").join(found, ROW, "left")
    return rows.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"))
