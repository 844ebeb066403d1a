"""Language identification by prediction by partial matching (PPM) over bytes.

Each language has a tree of byte contexts of up to ``ORDER`` bytes with counts of what
followed. A byte that a context has not seen costs that context's escape probability
and is then coded by the next shorter one, down to a uniform code. The language whose
frozen statistics give a text the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.texts import flat, slices

ORDER = 3
#: Documents of each language that the statistics are learned from, about.
TRAIN_DOCS = 2000
UNKNOWN = "und"

#: Capital ASCII letters count as small ones.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _grams(data: np.ndarray, order: int) -> np.ndarray:
    """For each byte, itself below the ``order`` bytes before it, as one number.
    The first ``order`` entries lack their context."""
    x = _FOLD[data].astype(np.uint32)
    out = x.copy()
    for k in range(1, order + 1):
        out[k:] |= x[:-k] << np.uint32(8 * k)
    return out


def _after(ends: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k-th byte of each text that is long enough."""
    return ends[:-1][np.diff(ends) > k] + k


@dataclass
class Languages:
    """Code lengths in bits under every language, for each context and next byte."""

    names: list[str]
    keys: list[np.ndarray]  #: by order: the byte strings seen in any language, sorted
    costs: list[np.ndarray]  #: by order: bits of the last byte after the others, a column a language
    contexts: list[np.ndarray]  #: by order: the contexts seen, sorted
    escapes: list[np.ndarray]  #: by order: bits of an escape, 0 where a language lacks the context

    @classmethod
    def of(cls, names: list[str], counts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Languages:
        """From, for each order, parallel arrays of string, language number and count."""
        out = cls(names, [], [], [], [])
        for order, (grams, language, count) in enumerate(counts):
            keys, at = np.unique(grams, return_inverse=True)
            seen = np.zeros((len(keys), len(names)))
            seen[at, language] = count
            contexts, own = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(names)))
            np.add.at(total, own, seen)
            np.add.at(kinds, own, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                known = np.log2((total + kinds)[own] / seen)
            shorter = out.bits(order - 1, keys & np.uint32((1 << 8 * order) - 1)) if order else 8.0
            out.keys.append(keys)
            out.contexts.append(contexts)
            out.escapes.append(escape.astype(np.float32))
            out.costs.append(np.where(seen > 0, known, escape[own] + shorter).astype(np.float32))
        return out

    def bits(self, order: int, grams: np.ndarray) -> np.ndarray:
        """Code lengths of the last bytes of ``grams`` after their contexts, a column a language."""
        if order < 0:
            return np.full((len(grams), len(self.names)), 8, np.float32)
        at = np.minimum(np.searchsorted(self.keys[order], grams), len(self.keys[order]) - 1)
        out = self.costs[order][at]
        new = np.flatnonzero(self.keys[order][at] != grams)
        if len(new):
            known = self.contexts[order]
            above = grams[new] >> np.uint32(8)
            c = np.minimum(np.searchsorted(known, above), len(known) - 1)
            escape = np.where((known[c] == above)[:, None], self.escapes[order][c], 0)
            out[new] = escape + self.bits(order - 1, grams[new] & np.uint32((1 << 8 * order) - 1))
        return out

    def slots(self, size: int = 1 << 20) -> np.ndarray:
        """Row of the longest strings by a hash of them. One that shares its slot may be
        missing: the caller compares the string found and else looks it up."""
        out = np.zeros(size, np.int32)
        out[_slot(self.keys[ORDER], size)] = np.arange(len(self.keys[ORDER]), dtype=np.int32)
        return out

    def texts(self, data: np.ndarray, ends: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Code length of each text in bits, a column a language."""
        total = np.zeros((len(ends) - 1, len(self.names)))
        full = np.flatnonzero(np.diff(ends) > ORDER)
        if len(full):
            grams = _grams(data, ORDER)
            at = slots[_slot(grams, len(slots))]
            costs = self.costs[ORDER][at]
            other = np.flatnonzero(self.keys[ORDER][at] != grams)
            costs[other] = self.bits(ORDER, grams[other])
            for k in range(ORDER):  # these have a shorter context, which is added below
                costs[_after(ends, k)] = 0
            total[full] = np.add.reduceat(costs, ends[full], axis=0, dtype=np.float64)
            # a text too short to be in ``full`` adds to the one before it
        for k in range(ORDER):
            own = np.flatnonzero(np.diff(ends) > k)
            bits = self.bits(k, _grams(data, k)[ends[own] + k])
            total[own] += bits
        return total


def _slot(grams: np.ndarray, size: int) -> np.ndarray:
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - (size - 1).bit_length())


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", docs: int = TRAIN_DOCS) -> Languages:
    """Learn from rows with a text and a language, about ``docs`` of each language, chosen
    by a hash of the text. What is gathered on the driver is bounded by that sample."""
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return Languages([], [], [], [], [])
    share = F.create_map(*(F.lit(x) for k in names for x in (k, min(1.0, docs / sizes[k]))))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            langs = np.array(batch.column("lang").to_pylist())
            for name in np.unique(langs):
                data, ends = flat(batch.column("text").filter(pa.array(langs == name)))
                for order in range(ORDER + 1):
                    grams = _grams(data, order)
                    short = [_after(ends, k) for k in range(order)]
                    grams = np.delete(grams, np.concatenate(short)) if short else grams
                    keys, n = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([str(name)] * len(keys)), pa.array(np.full(len(keys), order, np.int32)), pa.array(keys.astype(np.int64)), pa.array(n.astype(np.int64))],
                        ["lang", "length", "gram", "n"],
                    )

    counts = (
        sample.mapInArrow(count, "lang string, length int, gram long, n long")
        .groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    number = counts["lang"].map({k: i for i, k in enumerate(names)}).to_numpy()
    by_order = []
    for order in range(ORDER + 1):
        own = (counts["length"] == order).to_numpy()
        by_order.append((counts["gram"].to_numpy()[own].astype(np.uint32), number[own], counts["n"].to_numpy()[own]))
    if not len(by_order[ORDER][0]):  # only tiny texts: nothing to tell languages by
        return Languages([], [], [], [], [])
    return Languages.of(names, by_order)


def identify(df: DataFrame, model: Languages, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, replacing columns of these names.

    ``score`` is the language's share of the probability that all languages give the
    whole text. A null text, or one without a letter, is ``und`` with score 0, as is
    every text if the model has learned nothing.
    """
    df = df.drop("lang_pred", "score")
    schema = T.StructType([*df.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = model.slots() if model.names else None
        for batch in batches:
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for part in slices(batch, text):
                if slots is None:
                    continue
                bits = model.texts(*flat(part.column(text)), slots)
                best.append(bits.argmin(axis=1))
                score.append(1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1))
            names = pa.array(model.names, pa.string()).take(pa.array(np.concatenate(best))) if slots is not None else pa.nulls(len(batch), pa.string())
            scores = pa.array(np.concatenate(score)) if slots is not None else pa.nulls(len(batch), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, names, scores], [*batch.schema.names, "lang_pred", "score"])

    known = F.coalesce(F.col(text).rlike(r"\p{L}") & F.col("lang_pred").isNotNull(), F.lit(False))
    return df.mapInArrow(predict, schema).withColumns(
        {"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(known, F.col("score")).otherwise(0.0)}
    )


def held_out_languages(spark, data_dir: str) -> DataFrame:
    """Predict every document's language from those of three quarters of the documents;
    the rest, marked ``held_out``, shows how well that works on new texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = train(docs.where(fold != 2))
    docs = docs.select("doc_id", "text", F.coalesce(fold == 2, F.lit(False)).alias("held_out"))
    return identify(docs, model).select("doc_id", "held_out", "lang_pred", "score")
