"""Substring de-duplication by bytes, with a logarithmic family of suffix arrays.

Passages that may share strings of ``WINDOW`` bytes meet at one shard, in the order of
their documents, and are indexed batch by batch. A new batch gets a suffix array, which
is merge-scanned against the existing levels for long matches. Then it becomes a level
itself, and levels of about equal size are merged, so that there are never more than a
logarithm of the batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.passages import Sequence, Windows, without_repeats
from encore.llm.texts import BYTE_VALUES, flat, slices

WINDOW, GRAM = 50, 18
#: Bytes of passages that get one suffix array.
BATCH_BYTES = 4 << 20

#: NumPy ignores zero bytes at the end of a string, so that each suffix gets a last byte.
_SUFFIX = np.dtype(f"S{WINDOW + 1}")


class SuffixLevels:
    """Suffixes of the batches so far, by their first ``WINDOW`` bytes, each with the
    lowest document that has it."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, data: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Index the suffixes of ``data`` at ``starts``; which of them does a lower document have?"""
        if not len(starts):
            return np.zeros(0, bool)
        text = np.ones((len(starts), WINDOW + 1), np.uint8)
        text[:, :WINDOW] = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[starts]
        suffixes = text.view(_SUFFIX)[:, 0]
        order = np.argsort(suffixes, kind="stable")
        array, own = _lowest(suffixes[order], docs[order])
        group = np.empty(len(starts), np.int64)
        group[order] = np.cumsum(np.r_[0, suffixes[order][1:] != suffixes[order][:-1]])
        before = own.copy()
        for level, lowest in self.levels:
            at = np.minimum(np.searchsorted(level, array), len(level) - 1)
            before = np.where(level[at] == array, np.minimum(before, lowest[at]), before)
        self._push(array, own)
        return before[group] < docs

    def _push(self, array: np.ndarray, docs: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) < 2 * len(array):
            level, lowest = self.levels.pop()
            array, docs = np.concatenate([level, array]), np.concatenate([lowest, docs])
            order = np.argsort(array, kind="stable")  # merges two sorted runs
            array, docs = _lowest(array[order], docs[order])
        self.levels.append((array, docs))


def _lowest(array: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One entry for each run of equal suffixes, with its lowest document."""
    first = np.flatnonzero(np.r_[True, array[1:] != array[:-1]])
    return array[first], np.minimum.reduceat(docs, first)


def _bytes(data: np.ndarray, ends: np.ndarray) -> Sequence:
    places = np.arange(len(data) + 1)
    return Sequence(data, places[:-1], places[1:], BYTE_VALUES[data], ends)


def _index(contents: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = SuffixLevels()
        for batch in (part for whole in batches for part in slices(whole, "content", BATCH_BYTES)):
            data, ends = flat(batch.column("content"))
            windows = np.maximum(0, np.diff(ends) - WINDOW + 1)
            passage = np.repeat(np.arange(len(batch)), windows)
            place = np.arange(len(passage)) - np.repeat(np.cumsum(windows) - windows, windows)
            earlier = levels.add(data, ends[passage] + place, batch.column("key").to_numpy()[passage])
            found = np.zeros(len(batch), np.int64)
            np.bitwise_or.at(found, passage[earlier], np.int64(1) << place[earlier])
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("passage"), pa.array(found)], ["key", "passage", "windows"])

    return contents.repartition("anchor").sortWithinPartitions("key").mapInArrow(scan, "key long, passage long, windows long").where("windows <> 0")


def _cut(part: pa.RecordBatch, seq: Sequence, removed: np.ndarray) -> pa.RecordBatch:
    ends = seq.ends
    gone = np.r_[0, np.cumsum(removed)]
    starts = removed & ~np.r_[False, removed[:-1]]
    inner = ends[1:-1][ends[1:-1] < len(removed)]
    starts[inner] |= removed[inner]  # a run ends with its document
    spans = np.r_[0, np.cumsum(starts)]
    left = seq.data[~removed]
    stay = ends - gone[ends]
    kept = [left[a:b].tobytes() for a, b in zip(stay, stay[1:], strict=False)]
    counts = [np.diff(x).astype(np.int64) for x in (ends, gone[ends], spans[ends])]
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), *map(pa.array, counts), pa.array(kept, pa.binary())],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
    )


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove each byte in a string of ``WINDOW`` bytes that also starts in a document with a
    lower ``doc_id``. Strings are judged on the input, not on what is left.

    Returns one row for each of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept``, the other bytes on end. A cut can fall within a
    character, so ``kept`` is binary. Null text has no bytes. Rows without an id stay whole
    and don't count as earlier; of rows that share an id none is earlier.
    """
    return without_repeats(
        docs, Windows(_bytes, WINDOW, GRAM), _index, _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document earlier documents have, and a digest of the rest."""
    out = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
