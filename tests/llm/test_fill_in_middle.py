"""Rearranged texts against a plain rebuild from the rules, and the way back."""

import hashlib
import re

import pytest

from siftwell.llm import fill_in_middle


def expected(doc_id, text, percent):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("percent", "at_once"), [(100, 1 << 20), (60, 1 << 20), (100, 1000)])
def test_parts_and_round_trip(odd_docs, monkeypatch, percent, at_once):
    monkeypatch.setattr(fill_in_middle, "BYTES_AT_ONCE", at_once)
    found = fill_in_middle.with_middle_last(odd_docs, percent)
    rows = found.select("doc_id", "text", "filled", fill_in_middle.restored(found["filled"]).alias("back")).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert tuple(r.filled) == expected(r.doc_id, r.text, percent)
        assert r.back == (r.text or "")
    assert {r.filled.form for r in rows} == {"plain", "psm", "spm"}


def test_stretches_of_bytes(monkeypatch):
    """Moving a few bytes at a time gives the same texts."""
    import pyarrow as pa

    monkeypatch.setattr(fill_in_middle, "BYTES_AT_ONCE", 5)
    texts = pa.array(["", "one\ntwo\nthree", "\n\n", "é\nü", "", "last <P", "> x"])
    cuts = [pa.array(x, pa.int64()) for x in ([0, 2, 1, 2, 5, 9, 4], [3, 1, 2, 1, 5, 8, 7])]
    for turned in ([True] * 7, [False] * 7):
        out = fill_in_middle.rearrange(texts, *cuts, pa.array([True] * 7), pa.array(turned))
        assert fill_in_middle.restore(out.field("output"), out.field("form")).to_pylist() == texts.to_pylist()
        assert out.field("form").to_pylist().count("plain") == 2


def test_empty_table_and_training_texts(odd_docs):
    assert fill_in_middle.for_training(odd_docs.limit(0)).count() == 0
    half = fill_in_middle.for_training(odd_docs, 50)
    assert half.columns == [c for c in odd_docs.columns if c != "filled"]
    assert 0 < half.where("text like '%<M>%'").count() < odd_docs.count()
