"""Document fingerprints: quartile digests of hashed byte triplets.

A digest holds, for each of ``BUCKETS`` buckets, the quartile of that bucket's count
among all of the text's buckets, and the text's length on a logarithmic scale. Texts
that share much of their content agree in most quartiles. The work is one pass over
the text and the digest's size does not depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.texts import flat, mixed, slices

BUCKETS = 1024
#: A longer text in length classes of this ratio adds one to the length field.
LENGTH_RATIO = 1.1
#: Most that one bucket and the length field add to a difference.
FAR_BUCKET, FAR_LENGTH = 3, 32


def digests(column: pa.Array) -> list[str]:
    """Hexadecimal digests: two digits of length class, then two bits a bucket. A null
    or empty text, or one under three bytes, has all of its buckets in the lowest quartile."""
    data, ends = flat(column)
    n, counts = len(column), np.zeros((len(column), BUCKETS), np.int64)
    if len(data) > 2:
        x = data.astype(np.uint32)
        triplets = x[:-2] | x[1:-1] << 8 | x[2:] << 16
        bucket = (triplets * np.uint32(0x9E3779B1)) >> np.uint32(32 - (BUCKETS - 1).bit_length())
        row = np.repeat(np.arange(n), np.diff(ends))[:-2]
        inside = np.arange(len(triplets)) + 3 <= ends[1:][row]
        counts += np.bincount(row[inside] * BUCKETS + bucket[inside], minlength=n * BUCKETS).reshape(n, BUCKETS)
    ranked = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4], axis=1)
    codes = sum((counts > ranked[:, [k * BUCKETS // 4]]).astype(np.uint8) for k in (1, 2, 3))
    packed = codes[:, ::4] << 6 | codes[:, 1::4] << 4 | codes[:, 2::4] << 2 | codes[:, 3::4]
    length = np.minimum(255, np.log1p(np.diff(ends)) / np.log(LENGTH_RATIO)).astype(np.uint8)
    return [bytes(r).hex() for r in np.column_stack([length, packed])]


def with_digests(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a digest column for each text column: ``columns`` maps text to new name.

    An existing column of the new name is replaced. Equal texts have equal digests.
    """
    df = df.drop(*columns.values())
    schema = T.StructType([*df.schema.fields, *(T.StructField(c, T.StringType()) for c in columns.values())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {
                new: pa.array([d for part in slices(batch.select([old]), old) for d in digests(part.column(old))], pa.string())
                for old, new in columns.items()
            }
            yield pa.RecordBatch.from_arrays([*batch.columns, *made.values()], [*batch.schema.names, *made])

    return df.mapInArrow(add, schema)


def _codes(digest: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digest)), np.uint8).reshape(len(digest), 1 + BUCKETS // 4)
    return raw[:, 0].astype(int), raw[:, 1:]


#: Difference of two quartile codes, summed over the four codes of a byte.
_PAIRS = np.abs(np.arange(4)[:, None] - np.arange(4))
_BYTES = np.arange(256)
_APART = sum(_PAIRS[(_BYTES[:, None] >> s) & 3, (_BYTES >> s) & 3] for s in (0, 2, 4, 6)).astype(np.uint8)


@F.pandas_udf(T.DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    out = pd.Series(np.nan, a.index, dtype=float)
    known = a.notna() & b.notna()
    if known.any():
        (la, qa), (lb, qb) = _codes(a[known]), _codes(b[known])
        apart = _APART[qa, qb].sum(axis=1, dtype=np.int64) + np.minimum(np.abs(la - lb), FAR_LENGTH)
        # Unrelated texts differ by about as much as independent quartiles do: 1.25 a bucket.
        out[known] = np.maximum(0.0, 1 - apart / (1.25 * BUCKETS + FAR_LENGTH))
    return out.where(known, None)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two digests are: 1 for equal ones, down to 0. Null if either is null."""
    return _likeness(a, b)
