"""How the words of each source differ from those of the other sources in its language.

Each group, the documents of one language and source, gets a divergence from every other
source of the language, and a list of the terms that it uses more than the language does.
Only terms that can be on the list are compared exactly: of any two terms, one dominates
the other if it is at least as frequent in the group, at most as frequent in the language,
and comes first in UTF-8 order. Each partition keeps the terms that fewer than ``TOP``
others dominate, its skyband; the lists are ranked from the merged skybands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.llm.tables import stored
from encore.llm.texts import flat, slices

#: Documents of a language that a term must occur in.
MIN_DOCS = 3
#: Terms listed for each group.
TOP = 200
#: Probabilities are whole multiples of one over this.
SCALE = 1_000_000_000

#: Text that is counted at a time.
_PART_BYTES = 8 << 20
#: Terms compared with the skyband at a time.
_BLOCK = 512
#: Small letters for A to Z; 0 for bytes that are in no term. All of a non-ASCII character counts.
_TERM_BYTES = np.zeros(256, np.uint8)
_TERM_BYTES[97:123] = _TERM_BYTES[65:91] = np.arange(97, 123)
_TERM_BYTES[128:] = np.arange(128, 256)

#: The same report in SQL.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT g.lang, g.source, k.term, count(w.doc) AS n, any_value(k.n) AS lang_n
    FROM groups g JOIN kept k USING (lang) LEFT JOIN words w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term
    GROUP BY g.lang, g.source, k.term
), chances AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // (sum(n) OVER g + count(*) OVER g) AS p,
           1 + 1000000000::HUGEINT * (lang_n + 1) // (sum(lang_n) OVER g + count(*) OVER g) AS lang_p
    FROM counts WINDOW g AS (PARTITION BY lang, source)
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(sum((p.p - q.p) * (p.p - q.p) // q.p), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN chances p ON p.lang = a.lang AND p.source = a.source
    LEFT JOIN chances q ON q.lang = b.lang AND q.source = b.source AND q.term = p.term
    WHERE p.term IS NULL OR q.term IS NOT NULL
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, value FROM pairs
    UNION ALL
    SELECT lang, source, 'term', term, (p - lang_p) * (p - lang_p) // lang_p FROM chances WHERE n > 0 AND p > lang_p
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""


def _counted(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences ``n`` and documents ``docs`` of each term in each group of ``rows``."""
    data, ends = flat(rows.column("text"))
    data = _TERM_BYTES[data]
    inside = np.r_[False, data > 0, False]
    starts, stops = np.flatnonzero(inside[1:-1] & ~inside[:-2]), np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    touching = np.unique(ends[1:-1][inside[ends[1:-1]] & inside[ends[1:-1] + 1]])  # texts without anything between their terms
    starts, stops = np.sort(np.r_[starts, touching]), np.sort(np.r_[stops, touching])
    offsets = np.r_[0, np.cumsum(stops - starts)]
    letters = pa.py_buffer(data[data > 0])
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), letters).dictionary_encode()
    doc = np.searchsorted(ends, starts, "right") - 1
    group = pa.StructArray.from_arrays([rows.column("lang"), rows.column("source")], ["lang", "source"])
    key = pc.binary_join_element_wise(rows.column("lang"), rows.column("source"), "\0").dictionary_encode().indices.to_numpy(zero_copy_only=False)
    size = len(terms.dictionary)
    in_doc, n = np.unique(doc * size + terms.indices.to_numpy(), return_counts=True)
    doc, term = np.divmod(in_doc, max(size, 1))
    _, first, at, docs = np.unique(key[doc].astype(np.int64) * size + term, return_index=True, return_inverse=True, return_counts=True)
    lang, source = group.take(pa.array(doc[first])).flatten()
    n = np.bincount(at, weights=n, minlength=len(first)).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [lang, source, terms.dictionary.take(pa.array(term[first])).cast(pa.string()), pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"]
    )


def group_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``n``, how often each group has each term, and ``lang_n``, how often its language has
    it, for terms in at least ``min_docs`` documents of the language. ``first`` marks one
    row for each term of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, limit=_PART_BYTES)):
            yield _counted(part)

    counts = _named(docs).where("text is not null").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"docs": F.sum("docs").over(term), "lang_n": F.sum("n").over(term), "first": F.min("source").over(term) == F.col("source")})
    return counts.where(F.col("docs") >= min_docs).drop("docs")


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")


def _chance(n: Column | int, total: str, kept: str = "kept") -> Column:
    """Share of a term with ``n`` of ``total`` occurrences, in whole parts of ``SCALE``.
    Where no terms are kept this is never used, but must not fail."""
    n = F.lit(n).cast("decimal(19,0)")
    return F.call_function("div", (n + 1) * F.lit(SCALE).cast("decimal(10,0)"), F.greatest(F.col(total) + F.col(kept), F.lit(1)).cast("decimal(19,0)")) + 1


def _excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def dominated(terms: pa.Table, k: int) -> np.ndarray:
    """Whether at least ``k`` others dominate each of ``terms``, which are in descending
    order of ``n``, then in ascending order of ``lang_n`` and ``term``."""
    low = terms["lang_n"].to_numpy()
    order = pc.rank(terms["term"], tiebreaker="dense").to_numpy().astype(np.int64)
    out = np.zeros(len(low), bool)
    band = np.zeros(0, np.int64)  # all that dominate a term include k of these, if there are k

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (low[a][None, :] <= low[b][:, None]) & (order[a][None, :] < order[b][:, None])

    for start in range(0, len(low), _BLOCK):
        block = np.arange(start, min(start + _BLOCK, len(low)))
        count = over(band, block).sum(axis=1) + np.tril(over(block, block), -1).sum(axis=1)
        out[block] = count >= k
        band = np.r_[band, block[count < k]]
    return out


def skybands(terms: DataFrame, k: int = TOP) -> DataFrame:
    """For each partition and group, the terms that fewer than ``k`` others dominate."""
    by = [("n", "descending"), ("lang_n", "ascending"), ("term", "ascending")]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = None  # of the last group so far
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            key = pc.binary_join_element_wise(rows["lang"], rows["source"], "\0").combine_chunks()
            cuts = [0, *(np.flatnonzero(pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)) + 1), len(rows)] if len(rows) else []
            for start, stop in zip(cuts, cuts[1:], strict=False):
                group = rows.slice(start, stop - start)
                if band is not None and (band["lang"][0], band["source"][0]) == (group["lang"][0], group["source"][0]):
                    group = pa.concat_tables([band, group])
                elif band is not None:
                    yield from band.to_batches()
                group = group.sort_by(by)
                band = group.filter(~dominated(group, k))
        if band is not None:
            yield from band.to_batches()

    return terms.sortWithinPartitions("lang", "source").mapInArrow(keep, terms.schema)


def source_divergence(docs: DataFrame, top: int = TOP, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: for each group its
    divergence from every other source of the language (part ``pair``), and its ``top``
    terms that are more frequent than in the whole language (part ``term``).

    Terms are runs of letters, all non-ASCII characters included; A to Z count as small
    letters. With p and q the chances of a term, smoothed by one occurrence, the value is
    (p - q)^2 / q in whole numbers, summed over all terms of the language for a pair. Null
    texts are empty, null languages and sources are ''. Each row counts as a document,
    repeated ones too. A group without terms is compared like any other.
    """
    terms = stored(group_terms(docs, min_docs), "group-terms")
    found = terms.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.count("*").alias("own"), F.sum(F.col("first").cast("long")).alias("kept"))
    groups = _named(docs).select("lang", "source").distinct().join(found, ["lang", "source"], "left").na.fill(0)
    langs = groups.groupBy("lang").agg(F.sum("size").alias("lang_size"), F.sum("kept").alias("kept"))
    groups = stored(groups.drop("kept").join(langs, "lang"), "groups").withColumn("none", _chance(0, "size"))
    terms = terms.drop("first").join(groups, ["lang", "source"]).withColumn("p", _chance(F.col("n"), "size"))

    more = terms.withColumn("q", _chance(F.col("lang_n"), "lang_size")).where("p > q")
    listed = skybands(more.select("lang", "source", "term", "n", "lang_n", "p", "q"), top)
    listed = listed.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _excess(F.col("p"), F.col("q")).alias("value"))
    both = listed.union(_pairs(terms, groups))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return both.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of each group from the other sources of its language.

    Terms that one of the two groups lacks have the same chance there, ``none``. So they are
    summed by how often the other group has them, and only terms of both are joined.
    """
    other = groups.select("lang", *(F.col(c).alias(f"other_{c}") for c in ("source", "none", "own")))
    pairs = groups.join(other, "lang").where("source <> other_source")
    p, none, q, other_none = (F.col(c) for c in ("p", "none", "q", "other_none"))
    ends = ["lang", "source", "other_source"]
    absent = pairs.select(*ends, F.when(F.col("kept") > 0, _excess(none, other_none) * (F.col("kept") - F.col("own") - F.col("other_own"))).otherwise(0).alias("value"))
    often = terms.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("terms"))
    alone = often.join(other, "lang").where("source <> other_source")
    here = alone.select(*ends, (_excess(p, other_none) * F.col("terms")).alias("value"))
    there = alone.select("lang", F.col("other_source").alias("source"), F.col("source").alias("other_source"), (_excess(other_none, p) * F.col("terms")).alias("value"))
    left = terms.select("lang", "term", "source", "none", "p")
    right = terms.select("lang", "term", F.col("source").alias("other_source"), F.col("none").alias("other_none"), F.col("p").alias("q"))
    shared = left.join(right, ["lang", "term"]).where("source <> other_source")
    change = _excess(p, q) - _excess(p, other_none) - _excess(none, q) + _excess(none, other_none)
    shared = shared.groupBy(*ends).agg(F.sum(change).alias("value"))
    value = absent.union(here).union(there).union(shared).groupBy(*ends).agg(F.sum("value").alias("value"))
    return value.select("lang", "source", F.lit("pair").alias("part"), F.col("other_source").alias("item"), "value")


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source's divergence from the others, and the terms that set it apart."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
