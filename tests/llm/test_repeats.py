"""Removal of repeated words and bytes, and near-duplicate groups, against brute force."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from encore.llm.jaccard import Similar, one_of_each, similar_documents
from encore.llm.substrings import SuffixAutomaton, remove_repeated_words
from encore.llm.suffixes import remove_repeated_bytes
from encore.llm.tables import stored
from tests.llm.rows import documents, frame


def expected(symbols, window, join):
    docs = [(i, symbols(t)) for i, t, *_ in documents()]
    first: dict = {}
    for i, s in docs:
        for k in range(len(s) - window + 1):
            if i is not None:
                first[tuple(s[k : k + window])] = min(i, first.get(tuple(s[k : k + window]), i))
    out = Counter()
    for i, s in docs:
        gone = set()
        for k in range(len(s) - window + 1):
            if i is not None and first[tuple(s[k : k + window])] < i:
                gone.update(range(k, k + window))
        spans = sum(k - 1 not in gone for k in gone)
        out[i, len(s), len(gone), spans, join([x for k, x in enumerate(s) if k not in gone])] += 1
    return out


def test_repeated_words(spark):
    got = Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in remove_repeated_words(frame(spark)).collect())
    want = expected(lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or ""), 13, " ".join)
    assert got == Counter((i, n, gone, kept) for i, n, gone, _, kept in want.elements())


def test_repeated_bytes(spark):
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(frame(spark)).collect())
    assert got == expected(lambda t: (t or "").encode(), 50, bytes)


def test_automaton_knows_only_earlier_documents():
    automaton = SuffixAutomaton()
    automaton.add(list("abcabd"), 1)
    automaton.add(list("bcab"), 2)
    assert list(automaton.matches(list("xabcabx"), 2)) == [0, 1, 2, 3, 4, 5, 0]
    assert list(automaton.matches(list("abc"), 1)) == [0, 0, 0]


@pytest.mark.parametrize(("similar", "block"), [(Similar(3, 90), 1024), (Similar(5, 80), 2), (Similar(1, 50), 3)])
def test_similar_documents(spark, monkeypatch, similar, block):
    monkeypatch.setattr("encore.llm.jaccard.BLOCK_DOCS", block)
    sets = {}
    for i, t, *_ in documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        grams = {tuple(words[k : k + similar.n]) for k in range(len(words) - similar.n + 1)} or ({tuple(words)} if words else set())
        if i is not None:
            sets[i] = grams
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= similar.percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(frame(spark), similar).collect() if r.doc_id is not None}
    assert got == {(i, len(sets[i]), component[i]) for i in sets}
    kept = [r.doc_id for r in one_of_each(frame(spark), similar).collect()]
    assert sorted(i for i in kept if i is not None) == sorted(set(component.values())) and kept.count(None) == 2


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert [f(empty).count() for f in (remove_repeated_words, remove_repeated_bytes, similar_documents)] == [0, 0, 0]


def test_stored_tables_leave_nothing_shuffled_behind(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in str(files.getAllFiles().mkString("\n")).split("\n") if "shuffle_" in f}
    before = shuffled()
    counts = stored(frame(spark).groupBy("doc_id").count(), "counts")
    assert shuffled() <= before
    assert counts.count() == 20


def test_passages_are_settled_before_texts_are_shuffled(spark):
    for remove in (remove_repeated_words, remove_repeated_bytes):
        assert "Window" not in remove(frame(spark))._jdf.queryExecution().optimizedPlan().toString()
