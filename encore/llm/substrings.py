"""Substring de-duplication by words, with suffix automata of earlier documents' passages.

Passages that may share windows of ``WINDOW`` words meet at one shard, in the order of
their documents. The shard's suffix automaton holds the earlier ones; each further
passage is streamed through it for its matching statistics, the length of the longest
earlier text that ends at each word, and then added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.passages import Sequence, Windows, without_repeats
from encore.llm.texts import BYTE_VALUES, RollingHash, words

WINDOW, GRAM = 13, 6


class SuffixAutomaton:
    """All substrings of the word sequences added so far, and which document had each first.

    Sequences are added in ascending order of their documents.
    """

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.first = [-(1 << 63)]

    def _state(self, following: dict[bytes, int], link: int, length: int, first: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def add(self, sequence: list[bytes], doc: int) -> None:
        last = 0
        for word in sequence:
            last = self._extend(last, word, doc)

    def _extend(self, last: int, word: bytes, doc: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, p = self._state({}, 0, self.length[last] + 1, doc), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][word]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, word, q)
        return new

    def _split(self, p: int, word: bytes, q: int) -> int:
        """Give the shorter strings of state ``q`` a state of their own."""
        copy = self._state(dict(self.next[q]), self.link[q], self.length[p] + 1, self.first[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def matches(self, sequence: list[bytes], doc: int) -> Iterator[int]:
        """For each word, the length of the longest text up to it that a document before ``doc`` has."""
        state = length = 0
        for word in sequence:
            while state >= 0:
                following = self.next[state].get(word)
                if following is not None and self.first[following] < doc:
                    state, length = following, length + 1
                    break
                state = self.link[state]
                length = self.length[state] if state >= 0 else 0
            else:
                state = length = 0
            yield length


def _words(data: np.ndarray, ends: np.ndarray) -> Sequence:
    starts, stops, bounds = words(data, ends)
    return Sequence(data, starts, stops, RollingHash(BYTE_VALUES[data]).of(starts, stops), bounds)


def _index(contents: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton = None, SuffixAutomaton()
        for batch in batches:
            found = []
            for key, anchor, content in zip(*(batch.column(c).to_pylist() for c in ("key", "anchor", "content")), strict=True):
                if anchor != shard:
                    shard, automaton = anchor, SuffixAutomaton()
                sequence = content.split()
                lengths = list(automaton.matches(sequence, key))[WINDOW - 1 :]
                found.append(sum(1 << i for i, n in enumerate(lengths) if n >= WINDOW))
                automaton.add(sequence, key)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("passage"), pa.array(found, pa.int64())], ["key", "passage", "windows"])

    return contents.repartition("anchor").sortWithinPartitions("anchor", "key").mapInArrow(scan, "key long, passage long, windows long").where("windows <> 0")


def _cut(part: pa.RecordBatch, seq: Sequence, removed: np.ndarray) -> pa.RecordBatch:
    """Join the words that stay by single spaces."""
    rows = len(part)
    text = np.repeat(np.arange(rows), np.diff(seq.ends))
    kept = ~removed
    size = (seq.stops - seq.starts + 1)[kept]
    ends = np.r_[0, np.cumsum(np.bincount(text[kept], size, rows).astype(np.int64))]
    take = np.repeat(seq.starts[kept] - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
    joined = np.r_[seq.data, np.uint8(32)][take]
    joined[np.cumsum(size) - 1] = 32
    texts = [joined[a : max(a, b - 1)].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
    counts = [np.diff(seq.ends), np.bincount(text[removed], minlength=rows)]
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in counts), pa.array(texts, pa.binary()).cast(pa.string())],
        ["doc_id", "n_words", "n_removed", "kept"],
    )


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Remove each word in a run of ``WINDOW`` words that also starts in a document with a
    lower ``doc_id``. Runs are judged on the input, not on what is left.

    Returns one row for each of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``,
    the words left, joined by single spaces. Null text has no words. Rows without an id
    stay whole and don't count as earlier; of rows that share an id none is earlier.
    """
    return without_repeats(
        docs, Windows(_words, WINDOW, GRAM), _index, _cut, "doc_id long, n_words long, n_removed long, kept string"
    )


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier documents have, and a digest of the rest."""
    out = remove_repeated_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
