"""Approximate aggregates with bounded memory.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), quantiles
its Greenwald-Khanna summary (``percentile_approx``), both partial-aggregated on
the map side. Heavy hitters are found by its frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.schema import USER


def approx_distinct(df: DataFrame, keys: list[str], col: str, name: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct ``col`` per key plus the exact row count ``plays``."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(col, rsd).cast("long").alias(name), F.count(F.lit(1)).alias("plays")
    )


def approx_quantiles(df: DataFrame, keys: list[str], col: Column, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``col`` per key; each value is one of the inputs and
    its rank is off by at most ``n / accuracy``."""
    return df.groupBy(*keys).agg(
        F.count(col).alias("_n"), F.percentile_approx(col, qs, accuracy).alias("_q")
    )


def heavy_hitters(df: DataFrame, items: list[str], support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Items holding at least ``support`` of all rows, with their counts.

    A frequent-items sketch of bounded size finds the candidates, at most
    ``1 / (support - error)`` of them, and only these are counted.
    """
    most = int(1 / (support - error)) + 1
    tracked = 1 << math.ceil(math.log2(4 / error))
    item = F.xxhash64(*items)
    total, found = df.select(item.alias("item")).agg(F.count("*"), F.expr(f"approx_top_k(item, {most}, {tracked})")).first()
    candidates = [r["item"] for r in found or []]
    counts = df.where(item.isin(candidates)).groupBy(*items).agg(F.count("*").alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(support) * total)


def with_draw(table: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``_u``, a uniform draw for each row of a table of Parquet files. It depends on the
    seed, the file's name and the row's place in it, not on how Spark splits the files."""
    bits = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return table.withColumn("_u", F.shiftrightunsigned(bits, 11) / F.lit(float(1 << 53)))


def sample_with_floor(tagged: DataFrame, key: str, fraction: float, columns: list[str]) -> DataFrame:
    """Rows of ``tagged`` (with draw ``_u``) kept by the draw, plus each key's
    smallest-draw row when the key kept none."""
    kept = tagged.where(F.col("_u") < fraction)
    floor = (
        tagged.groupBy(key)
        .agg(F.min("_u").alias("_u"))
        .where(F.col("_u") >= fraction)
    )
    extra = tagged.join(floor, on=[key, "_u"], how="left_semi")
    return kept.select(*columns).unionByName(extra.select(*columns))
