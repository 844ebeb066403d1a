"""Near-duplicate documents by an exact Jaccard join of their word n-grams.

All n-grams have one global order, that of their hashes, which is cut into fragments.
Two similar sets differ in few n-grams, so with more fragments than differences one
fragment has to be equal in both. Documents meet by the contents of their fragments;
within the clusters that this forms, the overlaps of each fragment are counted
separately and summed for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.llm.tables import components, stored
from encore.llm.texts import BYTE_VALUES, RollingHash, flat, mixed, slices, words

#: An n-gram is 52 bits of its hash, below the number of its text within a part.
_BITS, _ROWS = 52, 1 << 12
#: Most documents and n-grams of a cluster that are compared in one piece.
BLOCK_DOCS, BLOCK_NGRAMS = 1024, 1 << 21
#: n-grams whose overlaps are counted at a time.
_FRAGMENT = 1024

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass(frozen=True)
class Similar:
    """Sets are similar if ``100 * common >= percent * all`` of their ``n``-word n-grams."""

    n: int = 5
    percent: int = 80

    def sets(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-grams of each text in order, and their bounds. A text of fewer
        words has all of them as its one n-gram; a text without words has none."""
        data = _FOLD[data]
        starts, stops, ends = words(data, ends)
        hashes = RollingHash(RollingHash(BYTE_VALUES[data]).of(starts, stops))
        count = np.diff(ends)
        grams = np.where(count >= self.n, count - self.n + 1, np.minimum(count, 1))
        text = np.repeat(np.arange(len(count)), grams)
        first = ends[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(grams) - grams, grams)
        values = hashes.of(first, np.minimum(first + self.n, ends[1:][text]))
        keys = np.unique(text.astype(np.uint64) << np.uint64(_BITS) | values >> np.uint64(64 - _BITS))
        return keys & np.uint64((1 << _BITS) - 1), np.searchsorted(keys, np.arange(len(count) + 1, dtype=np.uint64) << np.uint64(_BITS))

    def classes(self, largest: int) -> tuple[np.ndarray, np.ndarray]:
        """Size classes up to ``largest``: the least size of each, and the most n-grams by
        which similar sets differ whose smaller one is in it. The larger one is in the
        same class or the next."""
        low, differ = [0, 1], [0, 0]
        while low[-1] <= largest:
            high = low[-1] * 100 // self.percent
            both = high + high * 100 // self.percent
            differ[-1] = both * (100 - self.percent) // (100 + self.percent)
            low.append(high + 1)
            differ.append(0)
        return np.array(low), np.array(differ)

    def signatures(self, grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and signature for each fragment of each set, as the smaller and as the
        larger one of a pair. Sets that differ little have a signature in common."""
        size = np.diff(bounds)
        low, differ = self.classes(int(size.max(initial=0)))
        # fragments in common at least: enough that they are hardly ever all empty
        common = 2 + differ * (100 - self.percent) // 160
        own = np.searchsorted(low, size, "right") - 1
        text = np.repeat(np.arange(len(size)), size)
        out: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for role in (own, own - 1):
            pieces = np.where((role > 0) & (differ[role] > 0), differ[role] + common[role], 0)
            use = pieces[text] > 0
            t, g = text[use], grams[use]
            if not len(t):
                continue
            # the fragment's number: the n-gram's share of the whole range
            piece = ((g >> np.uint64(_BITS - 32)) * pieces[t].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.r_[True, (t[1:] != t[:-1]) | (piece[1:] != piece[:-1])])
            content = np.add.reduceat(mixed(g), first)
            t, piece = t[first], piece[first]
            # sets with so many empty fragments that only these might be in common
            filled = np.bincount(t, minlength=len(size))
            for k in np.flatnonzero((pieces > 0) & (pieces - filled >= common[role])):
                empty = np.setdiff1d(np.arange(pieces[k]), piece[t == k])
                t, piece, content = np.r_[t, np.full(len(empty), k)], np.r_[piece, empty], np.r_[content, np.zeros(len(empty), np.uint64)]
            out.append((t, mixed(content + mixed((role[t] << 32 | piece).astype(np.uint64) + np.uint64(1)))))
        return np.concatenate([t for t, _ in out]), np.concatenate([s for _, s in out])

    def linked(self, sets: list[np.ndarray]) -> np.ndarray:
        """Number of the first set that each set is linked with by any path."""
        size = np.array([len(s) for s in sets])
        values, at = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), size)
        common = np.flatnonzero(np.bincount(at, minlength=len(values)) > 1)
        number = np.full(len(values), -1)
        number[common] = np.arange(len(common))
        row, at = row[number[at] >= 0], number[at][number[at] >= 0]
        order = np.argsort(at, kind="stable")
        row, at = row[order], at[order]
        overlap = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, len(common), _FRAGMENT):
            a, b = np.searchsorted(at, [start, start + _FRAGMENT])
            members, short = np.unique(row[a:b], return_inverse=True)
            fragment = np.zeros((len(members), min(_FRAGMENT, len(common) - start)), np.float32)
            fragment[short, at[a:b] - start] = 1
            overlap[np.ix_(members, members)] += fragment @ fragment.T
        similar = 100 * overlap >= self.percent * (size[:, None] + size - overlap)
        root = np.full(len(sets), -1)
        for k in range(len(sets)):
            if root[k] < 0:
                new = np.array([k])
                while len(new):
                    root[new] = k
                    new = np.flatnonzero(similar[new].any(axis=0) & (root < 0))
        return root


def _sizes(docs: DataFrame, similar: Similar) -> DataFrame:
    """``doc_id``, ``size`` and ``same`` (equal for equal sets) of each text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, rows=_ROWS)):
            grams, bounds = similar.sets(*flat(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(_same(grams, bounds).view(np.int64))],
                ["doc_id", "size", "same"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, size long, same long")


def _same(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.r_[np.uint64(0), np.cumsum(mixed(grams))]
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _signatures(docs: DataFrame, similar: Similar) -> DataFrame:
    """``same`` and each ``signature`` of the texts. Of equal sets that are read together
    only one has them."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, rows=_ROWS)):
            grams, bounds = similar.sets(*flat(part.column("text")))
            same = _same(grams, bounds)
            first = np.zeros(len(part), bool)
            first[np.unique(same, return_index=True)[1]] = True
            text, signature = similar.signatures(grams, bounds)
            text, signature = text[first[text]], signature[first[text]]
            yield pa.RecordBatch.from_arrays([pa.array(same[text].view(np.int64)), pa.array(signature.view(np.int64))], ["same", "signature"])

    return docs.where("doc_id is not null").select("text").mapInArrow(sign, "same long, signature long")


def _compared(docs: DataFrame, clusters: DataFrame, similar: Similar) -> DataFrame:
    """Links ``a``, ``b`` between similar documents of a cluster, enough to connect each
    group. Large clusters are cut into blocks, and each pair of blocks is compared."""
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_NGRAMS)).cast("int").alias("blocks")
    # similar sets are of the same size class or of neighbouring ones, so a large cluster falls into parts
    low = F.array(*(F.lit(int(x)).cast("long") for x in similar.classes(1 << 40)[0]))
    own = F.size(F.filter(low, lambda x: x <= F.col("size")))
    parts = F.when(F.col("blocks") > 1, F.array(own, own - 1)).otherwise(F.array(F.lit(0)))
    clusters = clusters.join(clusters.groupBy("cluster").agg(blocks), "cluster").select(
        "doc_id", "size", F.explode(parts).alias("part"), "cluster"
    ).select("doc_id", "size", F.xxhash64("cluster", "part").alias("cluster"))
    clusters = clusters.join(clusters.groupBy("cluster").agg(blocks), "cluster").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    clusters = clusters.select("doc_id", "cluster", "blocks", "own")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, rows=_ROWS)):
            grams, bounds = similar.sets(*flat(part.column("text")))
            content = [grams[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "cluster", "blocks", "own")), pa.array(content, pa.binary())],
                ["doc_id", "cluster", "blocks", "own", "ngrams"],
            )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("cluster", "low", "high", "doc_id", "ngrams")), strict=True))
        for _, group in groupby(rows, key=lambda row: row[:3]):
            ids, content = zip(*(row[3:] for row in group), strict=True)
            ids = np.array(ids)
            root = similar.linked([np.frombuffer(c, np.uint64) for c in content])
            other = root != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[root[other]])], ["a", "b"])

    pair = F.transform(
        F.expr("filter(sequence(0, blocks - 1), x -> x <> own or blocks = 1)"),
        lambda x: F.struct(F.least("own", x).alias("low"), F.greatest("own", x).alias("high")),
    )
    return (
        docs.select("doc_id", "text").join(clusters, "doc_id")
        .mapInArrow(sets, "doc_id long, cluster long, blocks int, own int, ngrams binary")
        .select("cluster", F.explode(pair).alias("pair"), "doc_id", "ngrams")
        .select("cluster", "pair.*", "doc_id", "ngrams")
        .repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "doc_id")
        .mapInArrow(link, "a long, b long")
    )


def similar_documents(docs: DataFrame, similar: Similar = Similar()) -> DataFrame:
    """One row for each of ``docs``: ``doc_id``, ``n_shingles`` (distinct n-grams) and
    ``component_id``, the smallest ``doc_id`` that links of similar sets lead to, itself
    included.

    Small and capital ASCII letters are equal. Texts without words are linked with
    nothing. Rows that share an id count as one document; one without an id has a null
    component and links with nothing.
    """
    sketches = stored(_sizes(docs, similar), "sketches")
    # documents with equal sets are one: the first of them
    firsts = sketches.where("size > 0").groupBy("same", "size").agg(F.min("doc_id").alias("first"))
    met = (
        _signatures(docs, similar)
        .withColumn("least", F.min("same").over(Window.partitionBy("signature")))
        .where("same <> least").select(F.col("same").alias("a"), F.col("least").alias("b"))
    )
    clusters = components(met)
    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("same", "cluster")
    clusters = firsts.where("first is not null").join(clusters, "same").select(F.col("first").alias("doc_id"), "size", "cluster")
    groups = components(_compared(docs, clusters, similar))
    firsts = firsts.join(groups, firsts["first"] == groups["node"], "left").select("same", "size", F.coalesce("component", "first").alias("component_id"))
    return sketches.join(firsts, ["same", "size"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame, similar: Similar = Similar()) -> DataFrame:
    """The first document of each group of similar ones, and all that have no such link.

    Of rows that share an id one stays. Rows without an id all stay.
    """
    copies = similar_documents(docs, similar).where("component_id < doc_id").select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti")
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).union(left.where("doc_id is null")).select(*docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), Similar(n=3, percent=90))
