"""Intermediate tables in the shared folder, and connected components made with them."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.workspace import run_dir


#: Whether Spark deletes what a query has shuffled as soon as it ends. Otherwise that stays on the
#: executors' disks until the driver happens to collect garbage.
_SHORT_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders written by this process.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str, instead_of: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps neither
    repeat its work nor depend on the executors that did it. What was shuffled for it is deleted.

    ``instead_of`` is a table that this function returned before and that nothing reads any
    more. Its folder is removed once the new one is complete.
    """
    path = run_dir(df.sparkSession, name)
    before = df.sparkSession.conf.get(_SHORT_SHUFFLES, "false")
    df.sparkSession.conf.set(_SHORT_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        df.sparkSession.conf.set(_SHORT_SHUFFLES, before)
    if instead_of is not None and (old := _FOLDERS.pop(instead_of, None)):
        folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[out] = path
    return out


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with by any path, from
    links of columns ``a`` and ``b``. The smallest nodes themselves are not listed.

    Each round points every node's larger neighbours, then its smaller ones, to the
    smallest of them. Rounds grow with the logarithm of the nodes, and no node's
    neighbours are gathered in one place.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = table = None
    while True:
        links = table = stored(links, "links", instead_of=table)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("b", "least").union(least)
        links = small.toDF("a", "b").where("a <> b").distinct()
