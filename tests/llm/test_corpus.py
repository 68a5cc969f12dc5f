"""Each corpus operator on small made-up texts, against brute force, an exact round
trip or held-out labels. Rows include nulls, repeats, empty and very long texts."""

import hashlib
import json
import os
import random
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from siftwell.llm import common, decontaminate, exact_dedup, language_id, language_model, line_dedup, packing, personal_data, quality, sharding, simhash
from siftwell.operators.graph import components
from siftwell.operators.sinks import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _file string, score string"


def words(rng, n, pool=400):
    return " ".join(f"w{rng.randrange(pool)}x" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """(doc_id, text) rows, made up for the test."""
    rng = random.Random(5)
    rows = [(i, words(rng, rng.choice([1, 3, 12, 60]))) for i in range(60)]
    rows += [(100 + i, rows[7][1]) for i in range(20)] + [(7, rows[7][1]), (7, rows[7][1])]
    rows += [(None, "no id"), (None, "no id"), (200, None), (201, ""), (202, " \n\t"), (203, "x" * 50_000), (204, words(rng, 6000))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "src0", 1, "clash", "clash") for i, t in texts]
    return stored(spark.createDataFrame(rows, SCHEMA), "test-docs")


@pytest.fixture(scope="module")
def no_docs(spark):
    return stored(spark.createDataFrame([], SCHEMA), "test-docs")


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_dedup(spark, docs, no_docs, texts):
    index = exact_dedup.DigestIndex(spark, exact_dedup.work_dir(spark, "index"), 4)
    first = exact_dedup.deduplicate(docs, index).collect()
    assert len(first) == len(texts)
    groups = {}
    for i, t in texts:
        groups.setdefault(hashlib.sha256(squeezed(t).encode()).hexdigest(), []).append((-len(t or ""), i is None, i))
    for row in first:
        group = groups[row.text_sha256]
        assert (row.keep_id, row.group_size) == (min(group)[2], len(group))
    assert sum(r.kept for r in first) == len(groups)
    again = exact_dedup.deduplicate(docs, index).collect()
    assert sorted(map(str, again)) == sorted(map(str, first)) and index.read().count() == len(groups)
    kept = exact_dedup.without_copies(docs)
    assert kept.count() == len(groups) and set(kept.columns) == set(docs.columns) - {"_file"}
    assert exact_dedup.deduplicate(no_docs, index).count() == 0


def test_known_digests_stay_out(spark, docs):
    index = exact_dedup.DigestIndex(spark, exact_dedup.work_dir(spark, "index"), 4)
    exact_dedup.deduplicate(docs.where("doc_id < 30"), index).count()
    later = exact_dedup.deduplicate(stored(docs.where("doc_id between 100 and 150"), "later"), index)
    assert later.where("kept").count() == 0 and {r.keep_id for r in later.collect()} == {7}


def fingerprint(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if not found:
        return 0
    runs = [found[i : i + n] for i in range(max(len(found) - n + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(nodes, 2):
        if linked(a, b):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_simhash(docs, no_docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    fps = sorted({fingerprint(t, 3) for _, t in texts})
    roots = groups_of(fps, lambda a, b: (a ^ b).bit_count() <= 2)
    smallest = {}
    for i, t in texts:
        root = roots[fingerprint(t, 3)]
        smallest[root] = min((x for x in (smallest.get(root), i) if x is not None), default=None)
    by_id = {i: (fingerprint(t, 3), smallest[roots[fingerprint(t, 3)]]) for i, t in texts}
    assert all((r.fp & (2**64 - 1), r.component_id) == by_id[r.doc_id] for r in rows)
    assert simhash.without_near_duplicates(docs).count() == len(smallest)
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("pairs_up_to", [2, 64])
def test_close_fingerprints_connect_all(spark, monkeypatch, max_bits, pairs_up_to):
    """With and without blocks that are too common to list their pairs."""
    monkeypatch.setattr(simhash, "PAIRS_UP_TO", pairs_up_to)
    rng = random.Random(max_bits)
    base = [rng.getrandbits(64) for _ in range(3)]
    fps = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (2**64 - 1) for b in base for _ in range(40)})
    signed = {f: f - (1 << 64) if f >> 63 else f for f in fps}
    links = simhash.close_fingerprints(spark.createDataFrame([(f,) for f in signed.values()], "fp long"), max_bits)
    found = {(r.node, r.root) for r in components(links, "test").collect()}
    expected = groups_of(sorted(signed.values()), lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits)
    in_links = {n for pair in expected.items() if pair[0] != pair[1] for n in pair}
    assert found == {(n, r) for n, r in expected.items() if n in in_links}


def test_decontamination(spark, docs, no_docs):
    rng = random.Random(9)
    item, short = words(rng, 30), "only three words"
    changed = item.split()
    changed[0] = "other"
    half = " ".join(item.split()[:15])
    rows = [(1, f"{words(rng, 3000)} {item.upper()} {words(rng, 50)}"), (2, ", ".join(changed)), (3, half + words(rng, 40)), (4, short), (5, "before " + short), (6, None)]
    items = spark.createDataFrame([(0, item), (0, item), (1, short), (2, None), (3, "")], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.shared) for r in found} == {(1, 0, 26), (2, 0, 25), (4, 1, 1)}
    assert decontaminate.without_contaminated(docs, items).count() == docs.count()
    assert decontaminate.contaminated(no_docs, items).count() == 0


def test_language_model(spark, docs, no_docs, texts):
    held_out = F.col("doc_id") % 10 == 3
    rows = language_model.score_documents(docs, held_out).collect()
    assert len(rows) == len(texts)
    train = [t for i, x in texts if i is None or i % 10 != 3 for t in [*(x or "").lower().split(), ""]]
    counts = {t: train.count(t) for t in set(train)}
    by_id = dict(texts)
    for r in rows:
        own = [*(by_id[r.doc_id] or "").lower().split(), ""]
        base = sum(np.log10((counts.get(t, 0) + 0.1) / (len(train) + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), len(train))
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score_documents(no_docs, held_out).count() == 0


def test_language_model_is_normalised_and_learns():
    rng = np.random.default_rng(0)
    symbols = np.tile([5, 9, 700], 40_000)
    symbols[rng.random(len(symbols)) < 0.1] = 3
    counts = np.bincount(symbols, minlength=language_model.SYMBOLS).astype(float)
    near, far = language_model.contexts(symbols, np.array([len(symbols) - 1]))
    model = language_model.Model.untrained(counts)
    trainer = language_model.Trainer(model, counts, 0)
    for start in range(0, len(symbols), language_model.BATCH):
        own = slice(start, start + language_model.BATCH)
        trainer.learn(near[own], far[own], symbols[own])
    a, b, norm = model.log_probabilities()
    assert np.exp(a[5] + b[700] - norm[5, 700]).sum() == pytest.approx(1, abs=1e-3)
    assert (a[5] + b[700] - norm[5, 700])[9] > np.log(0.6) > np.log(counts[9] / counts.sum())


# The people, addresses and numbers below are made up for the test.
PERSONAL = [
    (1, "write to a.b@mail.example.org or é x_y@c.de, not a@b"),
    (2, "host 10.0.0.255 and 300.1.1.1, card 4111 1111 1111 1111, no card 4111 1111 1111 1112"),
    (3, "call +1 (415) 555-0100 or +12"),
    (4, None),
    (5, ""),
    (6, "9" * 30_000 + " a@" + "b." * 20_000 + "c"),
]


def test_personal_data(spark, no_docs):
    rows = spark.createDataFrame(PERSONAL, "doc_id long, text string")
    keyed = common.with_row_key(stored(rows, "personal"))
    found = personal_data.personal_data(keyed).join(keyed.select("_file", "_pos", "doc_id"), common.ROW)
    spans = {(r.doc_id, r.kind, r.start, r.end) for r in found.collect()}
    values = [(1, "email", "a.b@mail.example.org"), (1, "email", "x_y@c.de"), (2, "ip", "10.0.0.255"), (2, "card", "4111 1111 1111 1111"), (3, "phone", "+1 (415) 555-0100")]
    values.append((6, "email", PERSONAL[5][1].split()[1]))
    text = dict(PERSONAL)
    assert spans == {(i, kind, text[i].index(v), text[i].index(v) + len(v)) for i, kind, v in values}
    clean = {r.doc_id: r.text for r in personal_data.sanitise(rows).collect()}
    assert clean[3] == "call [phone] or +12" and clean[4] is None and clean[5] == ""
    assert clean[1] == "write to [email] or é [email], not a@b"
    assert personal_data.personal_data(no_docs).count() == 0


def test_words_that_reveal_a_value(spark):
    rng = random.Random(3)
    rows = [(i, f"{words(rng, 9)} yours zorblat {' '.join(chr(97 + rng.randrange(26)) * 4 for _ in range(8))} zed@mail.example.org {words(rng, 9)}") for i in range(60)]
    common_words = " ".join(chr(97 + i) * 4 for i in range(26))
    rows += [(100 + i, f"yours truly and {common_words}") for i in range(900)] + [(2000, "so says Zorblat")]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    terms = found.where("kind = 'term'")
    assert {r.value.lower() for r in terms.select("value").distinct().collect()} == {"zorblat"} and terms.count() == 61
    clean = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string"))
    assert "orblat" not in clean.where("doc_id = 2000").first().text


def letters(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def terms_of(spark, rows):
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    return {r.value.lower() for r in found.where("kind = 'term'").collect()}


def test_signature_reveals_a_value(spark):
    """Every word of a signature is found, however many there are. The person is made up."""
    rng = random.Random(12)
    signature = "Quorla Vintrep senior surveyor Brastic Holdings Nurwick harbour office"
    rows = [(i, f"{letters(rng, 40)} {signature} quorla@mail.example.org") for i in range(12)]
    rows += [(100 + i, letters(rng, 40)) for i in range(300)]
    assert terms_of(spark, rows) == set(signature.lower().split())


def test_rare_values_are_judged_over_whole_texts(spark):
    """Two documents are enough, at any distance; edited copies are one. The people are made up."""
    rng = random.Random(13)
    rows = [(i, f"Zemblor {letters(rng, 60)} zem@mail.example.org {letters(rng, 5)}") for i in range(2)]
    copied = letters(rng, 80).split()
    for i in range(6):
        copied[rng.randrange(80)] = letters(rng, 1)
        rows.append((10 + i, f"{' '.join(copied)} other@mail.example.org"))
    rows += [(20, f"{letters(rng, 50)} once@mail.example.org")] + [(100 + i, letters(rng, 40)) for i in range(300)]
    assert terms_of(spark, rows) == {"zemblor"}


def test_line_dedup(spark, docs, no_docs, monkeypatch):
    rng = random.Random(4)
    line = "the quick brown fox jumps over the lazy dog"
    near = [line[:p] + rng.choice(["", "é", "zz", line[p] + "q"]) + line[p + 1 :] for p in range(0, len(line), 2)]
    rows = [(i, f"own line number {i * 7919} of this document\n{x}\n\nshort\n") for i, x in enumerate([line, line, *near])] + [(None, line), (99, None)]
    distinct = sorted({x.strip() for _, t in rows for x in (t or "").split("\n")} - {""})
    expected = groups_of(distinct, lambda a, b: line_dedup.within(a, b, min(len(a), len(b), 100) // 20))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for pairs_up_to in (64, 2):
        monkeypatch.setattr(line_dedup, "PAIRS_UP_TO", pairs_up_to)
        found = line_dedup.line_classes(table)
        assert found.select("class_id").distinct().count() == len(set(expected.values())) == found.where("kept").count()
    left = line_dedup.without_repeated_lines(table)
    assert left.where("doc_id = 1").first().text == "own line number 7919 of this document\n\n"
    assert line_dedup.line_classes(no_docs).count() == 0 and line_dedup.line_classes(docs).count() > 0


@pytest.mark.parametrize("pairs_up_to", [2, 1000])
def test_lines_several_edits_apart_are_linked(spark, monkeypatch, pairs_up_to):
    """All pairs within one edit per 20 characters, up to five, and no others."""
    monkeypatch.setattr(line_dedup, "PAIRS_UP_TO", pairs_up_to)
    monkeypatch.setattr(line_dedup, "BLOCK", 3)
    rng = random.Random(6)
    lines = set()
    for size in (15, 22, 39, 41, 62, 81, 99, 103, 124, 127, 300):
        base = "".join(rng.choices("abcdefgh é", k=size))
        for _ in range(30):
            line = list(base)
            for _ in range(rng.randrange(5)):
                p = rng.randrange(len(line))
                line[p : p + rng.randrange(2)] = rng.choice(["", "x", "yz"])
            lines.add("".join(line))
    lines = sorted(lines)
    expected = groups_of(range(len(lines)), lambda i, j: line_dedup.within(lines[i], lines[j], min(len(lines[i]), len(lines[j]), 100) // 20))
    found = line_dedup.connected_lines(spark.createDataFrame(list(enumerate(lines)), "id long, line string")).collect()
    roots = {n: n for n in expected} | {r.node: r.root for r in found}
    assert roots == expected and 11 < len(set(roots.values())) < len(lines) - 100


@pytest.mark.parametrize("pairs_up_to", [2, 1000])
def test_classes_of_lines_that_begin_alike(spark, monkeypatch, pairs_up_to):
    """Chains of single edits in a large group, most of whose lines are further apart."""
    monkeypatch.setattr(line_dedup, "PAIRS_UP_TO", pairs_up_to)
    rng = random.Random(15)
    head = "all of these lines begin alike "
    lines = sorted({head + "".join(rng.choices("abc", k=8)) for _ in range(250)})
    found = line_dedup.line_classes(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), 1).collect()
    expected = groups_of(range(len(lines)), lambda i, j: line_dedup.within(lines[i], lines[j], 1))
    assert {r.doc_id: r.first_doc_id for r in found} == expected
    sizes = list(expected.values())
    assert all(r.class_texts == sizes.count(expected[r.doc_id]) for r in found) and len(set(sizes)) > 5


def test_edit_distance_band():
    def distance(a, b):
        row = range(len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(rng.choices("ab", k=rng.randrange(8))) for _ in range(2))
        assert all(line_dedup.within(a, b, k) == (distance(a, b) <= k) for k in range(4))


def test_sharding(docs, no_docs, texts):
    rows = sharding.shard_documents(docs, 5).collect()
    assert len(rows) == len(texts)
    by_id = dict(texts)
    for r in rows:
        text = (by_id[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text)) and r.grown_shard in (r.shard, 5)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    grown = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 6).collect()}
    assert all(grown[r.doc_id] == r.grown_shard for r in rows)
    assert sharding.shard_documents(no_docs).count() == 0


def test_shards_are_even(spark):
    rows = sharding.assign(spark.range(40_000).withColumnRenamed("id", "doc_id"), "doc_id", 8).groupBy("shard").count().collect()
    assert len(rows) == 8 and all(4600 < r["count"] < 5400 for r in rows)


def test_quality_on_held_out_documents(spark, no_docs):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(400):
        good, junk = words(rng, 150), " ".join(w.upper() + "!!" for w in words(rng, 70).split())
        rows.append((i, good if i % 2 else f"{good} {junk}"))
        labels.append((i, i % 2))
    rows, labels = [*rows, (1000, None), (1001, "")], [*labels, (None, 1), (5000, None)]
    table, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    found = quality.classify(table, marks, F.col("doc_id") % 4 >= 2).collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == r.doc_id % 2 for r in held_out) / len(held_out) > 0.95
    assert quality.classify(no_docs, marks, F.lit(False)).count() == 0


def test_quality_by_words_alone(spark):
    """Both kinds of documents have words of the same letters and lengths, and one id stands in many rows."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.sample("abcdefgh", 6)) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(vocabulary[i % 2 :: 2], k=150))) for i in range(400)] + [(1, f"copy {n}") for n in range(500)]
    table, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    held_out = [r for r in quality.classify(table, marks, F.col("doc_id") % 4 >= 2).collect() if r.held_out]
    assert sum(r.predicted == r.doc_id % 2 for r in held_out) / len(held_out) > 0.95
    assert quality.labelled_sample(table, marks).count() == 400


def test_language_id(spark, no_docs):
    rng = random.Random(2)
    syllables = {"aa": ["the", "ing", "wh", "er"], "bb": ["ció", "que", "ado", "ez"]}  # two invented languages
    say = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, say(x, 20), x, "s") for i, x in enumerate(["aa", "bb"] * 30)] + [(90, None, "aa", "s"), (91, "12 34", None, None), (92, "ჯჰჵ" * 40, None, "s")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "docs")
    model = language_id.train(docs)
    found = {r.doc_id: r for r in language_id.identify(language_id.evidence_of_documents(docs), model).collect()}
    assert all(found[i].lang == rows[i][2] and found[i].accepted for i in range(60))
    assert not any(found[i].accepted for i in (90, 91, 92))
    page = '<html lang="{}"><script>var x = "the";</script><p>{}</p></html>'
    pages = [(i, f"http://h{i % 3}.example.com/{i}", page.format(x, say(x, 9))) for i, x in enumerate(["aa", "bb"] * 20)]
    pages += [(50, "http://h1.example.com/x", page.format("bb", "")), (51, None, None)]
    evidence = language_id.evidence_of_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.page_id: r for r in language_id.identify(evidence, model).collect()}
    assert all(found[i].lang == ["aa", "bb"][i % 2] for i in range(40))
    assert found[50].lang == "bb" and not found[50].accepted and len(found) == 42
    assert language_id.with_known_language(no_docs).count() == 0


def test_broken_markup_takes_no_time(spark):
    """Pages of 5 MB that close nothing; what follows an open script is part of it."""
    pages = [(i, "http://a.example.com", start + part * (5_000_000 // len(part))) for i, part in enumerate(["<script>", "<", "<a ", "<!--", "<html ", "&a"]) for start in ["word "]]
    pages += [(10, None, "a <b>c</b> &amp; d < e <script>no</script> f <style>no"), (11, None, "<HTML class='x' lang='de'>g")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    started = time.monotonic()
    found = {r.page_id: r for r in language_id.evidence_of_pages(rows).collect()}
    assert time.monotonic() - started < 30
    assert found[0].text.split() == ["word"] and found[10].text.split() == ["a", "c", "d", "<", "e", "f"] and found[11].declared == "de"


@pytest.fixture(scope="module")
def vocabulary():
    return packing.vocabulary_text()


def test_packing(docs, no_docs, texts, vocabulary):
    rows = packing.pack(docs, vocabulary, 64).collect()
    tokenizer = packing.Tokenizer.from_str(vocabulary)
    expected = []
    for i, t in texts:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids), 64), len(ids)]
        expected += [(str(i), k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 64
    best_fit = packing.best_fit(np.bincount([r.length for r in rows], minlength=65))
    assert len(sequences) <= sum(n for _, n in best_fit)
    assert packing.pack(no_docs, vocabulary).count() == 0


def test_encoding_word_by_word(vocabulary):
    encoder, plain = packing.Encoder(vocabulary), packing.Tokenizer.from_str(vocabulary)
    assert plain.encode("<|endoftext|>", add_special_tokens=False).ids == [50256]
    for text in ["<|endoftext|>", "a <|endoftext|>\nb<|endoftext|><|endoftext|> c  d", "", " ", "  a", "a ", "a  b", "\n\n a\n b\n", "it's  we'll\t\tgo", " \xa0x", "<|endoftext|> a", "a　 b", "\x1c a\x1d b", "don't\nstop 12.5 é"]:
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert json.loads(vocabulary) and os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("lengths", [[1500] * 50, [1025, 1024, 513, 512, 511] * 40, list(range(1, 2049, 3)), [2048], []])
def test_plan_places_every_piece(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=2049)
    sequences = packing.plan(counts)
    placed = np.zeros(2049, int)
    for combo, copies in sequences:
        assert sum(combo) <= 2048 and copies > 0
        np.add.at(placed, list(combo), copies)
    assert (placed == counts).all()
    assert sum(n for _, n in sequences) <= sum(n for _, n in packing.best_fit(counts))


def test_plan_keeps_the_programs_solution_on_a_tie():
    counts = np.bincount(np.arange(1, 2049, 3), minlength=2049)
    used = sorted(packing.configurations(counts).items(), key=lambda x: (-sum(x[0]), -x[1]))
    plain, found = packing._rounded(counts, used, -1), packing.plan(counts)
    assert sum(n for _, n in found) == sum(n for _, n in plain) and found != plain
