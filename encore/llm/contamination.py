"""Benchmark decontamination: find benchmark items in documents, small edits included.

By the q-gram lemma, a passage within ``e`` edits of an item shares at least
``length + 1 - Q - Q * e`` of the item's q-grams with it, on neighbouring diagonals (place
in the document minus place in the item). Shared q-grams are therefore counted in
overlapping bands of diagonals, and only regions that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.texts import flat, mixed, slices

Q = 12
#: Edits that a passage may have for each byte of the item, and still count as that item.
EDIT_RATE = 0.05
#: Bytes of benchmark text that each pass over the documents looks for.
SHARD_BYTES = 16 << 20
_TABLE_BITS = 22

#: Capital ASCII letters count as small ones, any white space as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def _grams(folded: np.ndarray) -> np.ndarray:
    """Hash of the ``Q`` bytes that start at each place."""
    n = max(0, len(folded) - Q + 1)
    folded = np.ascontiguousarray(folded)
    first = np.ndarray((n,), "<u8", folded, strides=(1,)) if n else np.zeros(0, np.uint64)
    rest = np.ndarray((n,), "<u4", folded, 8, strides=(1,)) if n else np.zeros(0, np.uint32)
    x = first * np.uint64(0x9E3779B97F4A7C15) + rest * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ x >> np.uint64(32)


@dataclass
class Items:
    """Benchmark items, with their q-grams sorted by hash."""

    ids: np.ndarray
    texts: list[np.ndarray]
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Items:
        folded = [_FOLD[np.frombuffer((t or "").encode(), np.uint8)] for t in texts]
        grams = [_grams(t) for t in folded]
        item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
        place = np.concatenate([np.zeros(0, int), *(np.arange(len(g)) for g in grams)])
        grams = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(grams, kind="stable")
        return cls(np.array(ids, object), folded, grams[order], item[order], place[order])

    def table(self) -> np.ndarray:
        """Which values of a gram's leading bits occur at all."""
        out = np.zeros(1 << _TABLE_BITS, bool)
        out[self.grams >> np.uint64(64 - _TABLE_BITS)] = True
        return out

    def search(self, data: np.ndarray, ends: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, item number, start, stop and edits of each passage found."""
        folded = _FOLD[data]
        grams = _grams(folded)
        at = np.flatnonzero(table[grams >> np.uint64(64 - _TABLE_BITS)])
        text = np.searchsorted(ends, at, "right") - 1
        inside = at + Q <= ends[text + 1]
        at, text = at[inside], text[inside]
        low, high = np.searchsorted(self.grams, grams[at]), np.searchsorted(self.grams, grams[at], "right")
        times = high - low
        match = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        if not len(match):
            return
        item, text = self.item[match], np.repeat(text, times)
        diagonal = np.repeat(at, times) - self.place[match]
        length = np.array([len(t) for t in self.texts])[item]
        budget = (length * EDIT_RATE).astype(int)
        band = diagonal // (budget + 1)
        order = np.lexsort((diagonal, item, text))
        text, item, band, diagonal, need = (x[order] for x in (text, item, band, diagonal, length + 1 - Q - Q * budget))
        first = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(band) != 0)])
        count = np.diff(np.r_[first, len(text)])
        text, item, band, need = text[first], item[first], band[first], need[first]
        paired = np.r_[(text[1:] == text[:-1]) & (item[1:] == item[:-1]) & (band[1:] == band[:-1] + 1), False]
        both = count + np.where(paired, np.r_[count[1:], 0], 0)
        seen: tuple = ()
        for k in np.flatnonzero(both >= np.maximum(1, need)):
            budget = int(len(self.texts[item[k]]) * EDIT_RATE)
            start = max(ends[text[k]], band[k] * (budget + 1) - budget)
            stop = min(ends[text[k] + 1], (band[k] + 2) * (budget + 1) + len(self.texts[item[k]]) + budget)
            found = aligned(self.texts[item[k]], folded[start:stop], budget)
            if found and (text[k], item[k], start + found[1]) != seen:  # two bands can show one passage
                seen = (text[k], item[k], start + found[1])
                yield int(text[k]), int(item[k]), int(start + found[0]), int(start + found[1]), found[2]


def aligned(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Start, stop and edits of the part of ``region`` nearest to the whole item, if
    within ``budget``. The region is little longer than the item, so its width is the band."""
    exact = region.tobytes().find(item.tobytes())
    if exact >= 0:
        return exact, exact + len(item), 0
    slack = len(region) - len(item) + budget
    width = np.arange(max(0, slack) + budget + 1) - budget  # place in region minus place in item
    far = 1 << 30
    cost = np.where((width >= 0) & (width <= len(region)), 0, far)
    start = width.copy()
    padded = np.r_[np.zeros(budget, int) - 1, region, np.zeros(len(item) + slack + budget, int) - 1]
    for i, byte in enumerate(item):
        swap = cost + (padded[i : i + len(width)] != byte)
        drop = np.r_[cost[1:], far] + 1
        best = np.where(drop < swap, np.r_[start[1:], 0], start)
        cost = np.minimum(swap, drop)
        place = width + i + 1
        cost = np.where((place >= 0) & (place <= len(region)), cost, far)
        chain = cost - np.arange(len(cost))  # bytes that only the region has
        low = np.minimum.accumulate(chain)
        origin = np.maximum.accumulate(np.where(chain == low, np.arange(len(cost)), 0))
        cost, start = low + np.arange(len(cost)), best[origin]
        if cost.min() > budget:
            return None
    k = int(cost.argmin())
    return int(start[k]), int(width[k] + len(item)), int(cost[k])


def _shards(benchmark: DataFrame) -> Iterator[Items]:
    """Items in runs of at most ``SHARD_BYTES`` (or one item), read one after another."""
    ids, texts, size = [], [], 0
    for row in benchmark.where(F.octet_length("text") >= Q).select("item_id", "text").toLocalIterator():
        if ids and size + 4 * len(row["text"]) > SHARD_BYTES:
            yield Items.of(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"].encode())
    if ids:
        yield Items.of(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each passage of ``docs`` that is a benchmark item within ``EDIT_RATE``:
    ``doc_id``, ``item_id``, ``start`` and ``stop`` in characters, and ``edits`` in bytes.

    Case and the kind of white space don't matter. Null and empty texts hold no passage,
    items under ``Q`` bytes are not looked for, repeated rows are reported as often.
    """
    schema = "doc_id long, item_id long, start long, stop long, edits long"
    out = docs.sparkSession.createDataFrame([], schema)
    for items in _shards(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            table = items.table()
            for part in (part for batch in batches for part in slices(batch)):
                data, ends = flat(part.column("text"))
                ids = part.column("doc_id")
                rows = [
                    (ids[t].as_py(), items.ids[i], _characters(data[ends[t] : a]), _characters(data[ends[t] : b]), edits)
                    for t, i, a, b, edits in items.search(data, ends, table)
                ]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "start", "stop", "edits"])

        out = out.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return out


def _characters(utf8: np.ndarray) -> int:
    return int(np.count_nonzero((utf8 & 0xC0) != 0x80))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose ``text`` holds no benchmark item; see ``find_leaks``."""
    for items in _shards(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            table = items.table()
            for part in (part for batch in batches for part in slices(batch)):
                clean = np.ones(len(part), bool)
                clean[[t for t, *_ in items.search(*flat(part.column("text")), table)]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that are benchmark items."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
