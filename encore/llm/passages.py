"""Passages that also occur in an earlier document, found without comparing documents.

A text is a sequence of symbols: words or bytes. In each window of symbols the stretch
of ``gram`` symbols with the least hash is the window's anchor. Neighbouring windows
mostly share an anchor and form one passage, and equal windows of any two documents
have equal anchors, so documents only have to meet by anchor:

1. ``repeated_passages`` sends a few bytes for each passage to its anchor. A passage that
   an earlier document has as a whole is copied. One whose anchor occurs in another
   passage may share some windows with it.
2. The caller's index decides for those few which of their windows occur earlier.
3. ``without_repeats`` brings both answers back to the documents' windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.llm.tables import stored
from encore.llm.texts import RollingHash, flat, mixed, slices


@dataclass
class Sequence:
    """The symbols of a run of texts: their bytes, and the bounds of texts in symbols."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    values: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class Windows:
    """What a text is made of, and how long a repeated stretch has to be."""

    symbols: Callable[[np.ndarray, np.ndarray], Sequence]
    window: int
    gram: int


@dataclass
class Passages:
    """Runs of windows with one anchor. ``first`` is the first window's first symbol."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray

    @classmethod
    def of(cls, seq: Sequence, kind: Windows) -> Passages:
        n = len(seq.values) - kind.window + 1
        if n < 1:
            none = np.zeros(0, np.int64)
            return cls(none, none, none, none, none.astype(np.int32))
        hashes = RollingHash(seq.values)
        grams = hashes.every(kind.gram)
        bits = np.uint64(len(grams).bit_length())
        least = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)  # of equal hashes the first
        span, reach = kind.window - kind.gram + 1, 1
        while reach < span:
            step = min(reach, span - reach)
            least = np.minimum(least[: len(least) - step], least[step:])
            reach += step
        place = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
        text = np.repeat(np.arange(len(seq.ends) - 1), np.diff(seq.ends))[:n]
        inside = np.arange(n) + kind.window <= seq.ends[1:][text]
        new = np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])]
        first = np.flatnonzero(new & inside)
        whole = np.cumsum(np.r_[0, inside])
        last = np.r_[np.flatnonzero(new)[1:], n][np.searchsorted(np.flatnonzero(new), first)]
        windows = whole[last] - whole[first]
        content = hashes.of(first, first + windows + kind.window - 1)
        return cls(text[first], first, windows, grams[place[first]].view(np.int64), (content >> np.uint64(32)).astype(np.uint32).view(np.int32))

    def ids(self) -> np.ndarray:
        """One number for anchor and content, as ``repeated_passages`` makes it."""
        return self.anchor ^ (self.content.astype(np.int64) << 32)


def sequences(batches: Iterator[pa.RecordBatch], kind: Windows) -> Iterator[tuple[pa.RecordBatch, Sequence]]:
    """The batches in small parts, each with its symbols."""
    for part in (part for batch in batches for part in slices(batch, limit=1 << 19)):
        yield part, kind.symbols(*flat(part.column("text")))


def _within(text: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """One number for a passage of one text among those of a part."""
    return mixed(ids.view(np.uint64) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def keyed(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``text``: the one form in which documents are shuffled, so
    that Spark shuffles them once. Only rows without an id have the key that is no id."""
    return docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"), "doc_id", "text")


def repeated_passages(docs: DataFrame, kind: Windows) -> DataFrame:
    """By ``key``: ``repeats``, the passages that an earlier document has as well
    (``copied``) or may share windows with (not ``copied``)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, seq in sequences(batches, kind):
            found = Passages.of(seq, kind)
            once = np.unique(_within(found.text, found.ids()), return_index=True)[1]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(found.text[once])), pa.array(found.anchor[once]), pa.array(found.content[once])],
                ["doc_id", "anchor", "content"],
            )

    same, near = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    passage = F.col("anchor").bitwiseXOR(F.shiftleft(F.col("content").cast("long"), 32))
    return (
        docs.where("doc_id is not null").select("doc_id", "text")
        .mapInArrow(sketch, "doc_id long, anchor long, content int")
        .withColumn("first", F.min("doc_id").over(same))
        .withColumns({"low": F.min("content").over(near), "high": F.max("content").over(near)})
        .where("doc_id > first or low < high")
        .groupBy(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"))
        .agg(F.collect_list(F.struct(passage.alias("passage"), (F.col("doc_id") > F.col("first")).alias("copied"))).alias("repeats"))
    )


def _listed(column: pa.Array, field: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, passage and field of the structures in a column of lists."""
    rows, flat_ = pc.list_parent_indices(column), pc.list_flatten(column)
    return rows.to_numpy(), flat_.field("passage").to_numpy(), flat_.field(field).to_numpy(zero_copy_only=False)


def _lookup(found: Passages, column: pa.Array, field: str, default: int) -> np.ndarray:
    """The field of each passage found, or the default."""
    rows, ids, values = _listed(column, field)
    out = np.full(len(found.text), default, np.int64)
    if len(rows) and len(out):
        keys = _within(rows, ids)
        order = np.argsort(keys)
        own = _within(found.text, found.ids())
        at = np.minimum(np.searchsorted(keys, own, sorter=order), len(keys) - 1)
        hit = keys[order][at] == own
        out[hit] = values[order][at[hit]]
    return out


def shared_contents(docs: DataFrame, repeated: DataFrame, kind: Windows) -> DataFrame:
    """``key``, ``anchor``, ``passage`` and ``content`` (bytes) of the passages whose
    windows have to be looked up one by one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, seq in sequences(batches, kind):
            found = Passages.of(seq, kind)
            keep = np.flatnonzero(_lookup(found, part.column("repeats"), "copied", 1) == 0)
            keep = keep[np.unique(_within(found.text[keep], found.ids()[keep]), return_index=True)[1]]
            start = seq.starts[found.first[keep]]
            stop = seq.stops[found.first[keep] + found.windows[keep] + kind.window - 2]
            content = [seq.data[a:b].tobytes() for a, b in zip(start, stop, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(found.text[keep])), pa.array(found.anchor[keep]), pa.array(found.ids()[keep]), pa.array(content, pa.binary())],
                ["key", "anchor", "passage", "content"],
            )

    some = F.exists("repeats", lambda r: ~r["copied"])
    return keyed(docs).join(repeated, "key").where(some).mapInArrow(cut, "key long, anchor long, passage long, content binary")


def without_repeats(docs: DataFrame, kind: Windows, index: Callable[[DataFrame], DataFrame], cut: Callable, schema: str) -> DataFrame:
    """Apply ``cut(texts, sequence, removed)`` to all texts, ``removed`` marking the symbols
    of windows that also start in an earlier document.

    ``index`` maps the output of ``shared_contents`` to ``key``, ``passage`` and ``windows``,
    whose bit i is set if the passage's i-th window occurs in a document of a lower key.
    """
    repeated = stored(repeated_passages(docs, kind), "repeated-passages")  # far smaller than what is shuffled for it
    shared = index(shared_contents(docs, repeated, kind)).groupBy("key").agg(F.collect_list(F.struct("passage", "windows")).alias("shared"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, seq in sequences(batches, kind):
            found = Passages.of(seq, kind)
            copied = _lookup(found, part.column("repeats"), "copied", 0) == 1
            change = np.zeros(len(seq.values) + 1, np.int64)
            np.add.at(change, found.first[copied], 1)
            np.add.at(change, (found.first + found.windows + kind.window - 1)[copied], -1)
            windows = np.where(copied, 0, _lookup(found, part.column("shared"), "windows", 0))
            for i in range(kind.window - kind.gram + 1):
                start = found.first[(windows >> i & 1) == 1] + i
                np.add.at(change, start, 1)
                np.add.at(change, start + kind.window, -1)
            yield cut(part, seq, np.cumsum(change[:-1]) > 0)

    return keyed(docs).join(repeated, "key", "left").join(shared, "key", "left").mapInArrow(apply, schema)
