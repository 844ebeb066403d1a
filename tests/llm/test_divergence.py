"""The divergence report against its SQL, and skybands against plain counting."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pyarrow as pa

from encore.llm.divergence import SOURCE_DIVERGENCE_SQL, dominated, source_divergence
from tests.llm.rows import documents, prose

SCHEMA = "doc_id long, text string, lang string, source string, term string, n string"


def rows() -> list[tuple]:
    """Made-up documents of uneven sources; two columns have names that are used inside."""
    r = random.Random(3)
    out = [(i, t, lang, r.choice("aab"), "t", "n") for i, t, lang, *_ in documents()]
    out += [(100 + i, prose(i % 40, r.choice([3, 30, 300])), r.choice(["en", "de", None]), r.choice(["a", "a", "a", "b", "c", None]), None, None) for i in range(150)]
    return [*out, (300, None, "fr", "a", None, None), (301, "123 -", "fr", "b", None, None), (302, "ÀB,c", "fr", "b", None, None)]


def test_divergence_equals_sql(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(4)
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    want = con.execute(SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, source_divergence(docs).collect())) == sorted(want)
    assert {(w[0], w[2]) for w in want} >= {("en", "term"), ("fr", "pair"), ("", "pair")}


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_dominated_terms():
    r = np.random.default_rng(1)
    n, low, term = r.integers(0, 40, 3000), r.integers(0, 40, 3000), r.permutation(3000)
    order = np.lexsort([term, low, -n])
    n, low, term = n[order], low[order], term[order]
    got = dominated(pa.table({"lang_n": low, "term": [f"{t:05}é" for t in term]}), 7)
    want = [((n >= n[i]) & (low <= low[i]) & (term < term[i])).sum() >= 7 for i in range(3000)]
    assert got.tolist() == want
