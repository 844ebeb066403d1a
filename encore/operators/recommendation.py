"""Items that users don't know yet, ranked by what all users take to.

Play counts, on a logarithmic scale, are reduced to a few factors that explain most of them:
a truncated singular value decomposition by subspace iteration, in which each step is a join
and a sum over the counts. The weakest factor is taken for noise, and the others count by how
far they exceed it. So where users hardly differ in taste, the ranking
is close to what is popular, and the more they differ the more personal it gets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore import workspace

FACTORS, ROUNDS = 6, 4
#: A factor counts if its variance is more than this many times that of the weakest.
NOISE = 2.5
#: Users and items that one task scores with each other.
USER_BLOCK, ITEM_BLOCK = 2048, 1 << 16


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = workspace.run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _carried(counts: DataFrame, vectors: DataFrame, over: str, to: str, k: int) -> DataFrame:
    """For each ``to``, the sum of the vectors of its ``over``, weighted by the counts."""
    sums = [F.sum(F.col("weight") * F.col("vector")[j]) for j in range(k)]
    return counts.join(vectors, over).groupBy(to).agg(F.array(*sums).alias("vector"))


def _products(vectors: DataFrame, k: int) -> np.ndarray:
    """Sums over all vectors of the products of each two components: k x k numbers."""
    v = F.col("vector")
    row = vectors.agg(*(F.sum(v[i] * v[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(k))).first()
    return np.array([x or 0.0 for x in row], float).reshape(k, k)


def _turned(vector: Column, by: np.ndarray) -> Column:
    k = by.shape[0]
    return F.array(*(sum((vector[i] * float(by[i, j]) for i in range(1, k)), vector[0] * float(by[0, j])) for j in range(by.shape[1])))


def taste_factors(counts: DataFrame, user: str, item: str, factors: int = FACTORS, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """A ``vector`` for each user and each item, whose product is the expected logarithm of
    the count, from ``counts`` with columns ``user``, ``item`` and ``weight``."""
    start = F.array(F.lit(1.0), *(F.pmod(F.xxhash64(item, F.lit(j)), F.lit(2001)) / 1000.0 - 1.0 for j in range(1, factors)))
    items = counts.select(item).distinct().withColumn("vector", start)
    for _ in range(rounds):
        raw = _stored(_carried(counts, _carried(counts, items, item, user, factors), user, item, factors), "item-factors")
        size, axes = np.linalg.eigh(_products(raw, factors))
        usable = size > 1e-12 * max(size.max(), 1e-300)  # with few users or items there are fewer factors
        items = raw.withColumn("vector", _turned(F.col("vector"), axes * np.where(usable, 1 / np.sqrt(np.where(usable, size, 1.0)), 0.0)))
    users = _stored(_carried(counts, items, item, user, factors), "user-factors")
    size, axes = np.linalg.eigh(_products(users, factors))
    size = np.maximum(size, 0)
    noise = NOISE * size.min() if factors > 1 else 0.0
    counted = axes * np.where(size > noise, 1 - noise / np.where(size > noise, size, 1.0), 0.0)
    return users.withColumn("vector", _turned(F.col("vector"), counted)), items.withColumn("vector", _turned(F.col("vector"), axes))


def unheard_items(plays: DataFrame, user: str, item: str, top: int = 10) -> DataFrame:
    """``rank``, ``item`` and ``score`` of the ``top`` items for every user of ``plays`` among
    those that the user has no play of. Plays without an item only make their user known."""
    counts = plays.where(F.col(item).isNotNull() & F.col(user).isNotNull()).groupBy(user, item).agg(F.log1p(F.count("*")).alias("weight"))
    counts = _stored(counts, "counts")
    tastes, items = taste_factors(counts, user, item)
    everyone = plays.where(F.col(user).isNotNull()).select(user).distinct()
    none = F.array(*[F.lit(0.0)] * FACTORS)
    tastes = _stored(everyone.join(tastes, user, "left").withColumn("vector", F.coalesce("vector", none)), "tastes")
    items = _stored(items, "items")
    user_blocks, item_blocks = -(-tastes.count() // USER_BLOCK), -(-items.count() // ITEM_BLOCK)
    if not user_blocks or not item_blocks:
        return tastes.select(user, F.lit(0).alias("rank"), F.lit(None).cast(plays.schema[item].dataType).alias(item), F.lit(0.0).alias("score")).limit(0)

    def block(column: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    heard = counts.groupBy(user, block(item, item_blocks).alias("_items")).agg(F.collect_list(item).alias("_heard"))
    left = tastes.select(user, "vector", block(user, user_blocks).alias("_users"), every(item_blocks).alias("_items")).join(heard, [user, "_items"], "left")
    right = items.select(item, "vector", block(item, item_blocks).alias("_items"), every(user_blocks).alias("_users"))
    schema = f"`{user}` {dict(plays.dtypes)[user]}, `{item}` {dict(plays.dtypes)[item]}, score double"

    def best(users: pa.Table, items: pa.Table) -> pa.Table:
        names = items.column(item).to_numpy(zero_copy_only=False)
        order = np.argsort(names, kind="stable")
        names = names[order]
        vectors = np.stack(items.column("vector").to_numpy(zero_copy_only=False))[order] if len(names) else np.zeros((0, FACTORS))
        out: list[tuple] = []
        for who, taste, known in zip(*(users.column(c).to_pylist() for c in (user, "vector", "_heard")), strict=True):
            score = vectors @ np.array(taste)
            score[np.searchsorted(names, np.array(known or [], names.dtype))] = -np.inf
            first = np.argsort(-score, kind="stable")[:top]
            out += [(who, names[k], score[k]) for k in first if score[k] > -np.inf]
        columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 3, (users.schema.field(user).type, items.schema.field(item).type, pa.float64()), strict=True)]
        return pa.table(columns, [user, item, "score"])

    keys = ["_users", "_items"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(best, schema)
    rank = F.row_number().over(Window.partitionBy(user).orderBy(F.desc("score"), item))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select(user, "rank", item, "score")
