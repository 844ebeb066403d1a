"""Groups of near-copies among vectors, found with small-world graphs.

The vectors are dealt to shards by their id, and each shard gets a navigable graph. Every
vector is looked up in every shard. In each search, the beam is widened until an audit finds
that it misses few of the links that a full comparison of some queries gives. What is found
is verified in double precision, and linked vectors form groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.graphs import MOST_LINKS, Graph, level_sizes
from encore.llm.tables import components, stored

#: Cosine of linked vectors.
SIMILARITY = 0.9
#: Vectors of a shard, and queries that one task looks up in it. Both are held in memory, and
#: each vector is sent to as many tasks as there are shards: larger ones suit larger tables.
SHARD, QUERIES = 1 << 15, 1 << 14
#: The beam to begin with, and the share of links that an audit must find.
WIDTH, RECALL = 16, 0.98
#: Queries of an audit.
AUDITED = 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _matrix(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return _unit(values.reshape(rows.num_rows, -1))


def _graph(rows: pa.Table) -> pa.Table:
    """The rows of a shard, in random order, each with its links on every level it is on."""
    order = np.random.default_rng(rows.num_rows).permutation(rows.num_rows)
    rows = rows.sort_by("node").take(order)
    links: list[list[int]] = [[] for _ in range(rows.num_rows)]
    for level in Graph(_matrix(rows)).levels:
        for own, more in zip(links, level.tolist(), strict=False):
            own.extend(more)
    place = pa.array(np.arange(rows.num_rows, dtype=np.int32))
    return rows.select(["shard", "node", "copies", "embedding"]).append_column("place", place).append_column("links", pa.array(links, pa.list_(pa.int32())))


def _levels(links: pa.ChunkedArray) -> list[np.ndarray]:
    """The levels of the graph whose rows have these links."""
    flat, bounds = links.combine_chunks().flatten().to_numpy(), np.r_[0, np.cumsum(links.combine_chunks().value_lengths().to_numpy())]
    return [flat[bounds[:size, None] + k * MOST_LINKS + np.arange(MOST_LINKS)] for k, size in enumerate(level_sizes(len(links)))]


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each one's group, after ``a`` and ``b`` are linked too."""
    while len(a):
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _search(graph: pa.Table, queries: pa.Table, least: float) -> pa.Table:
    """Of the links between ``queries`` and a shard's vectors: ``n_links`` of each query, and
    for every linked vector the smallest that it is linked with by any path, ``root``."""
    schema = pa.schema([("node", pa.int64()), ("n_links", pa.int64()), ("root", pa.int64())])
    if not graph.num_rows or not queries.num_rows:
        return schema.empty_table()
    graph = graph.sort_by("place")
    points, asked = _matrix(graph), _matrix(queries)
    index, short, near = Graph(points, _levels(graph["links"])), asked.astype(np.float32), least - 1e-5
    audit = short[:: -(-len(short) // AUDITED)]
    known, width = int((audit @ index.points.T >= near).sum()), WIDTH
    while width < len(points) and len(index.within(audit, near, width)[0]) < RECALL * known:
        width *= 2
    nodes, numbers = np.unique(np.r_[graph["node"].to_numpy(), queries["node"].to_numpy()], return_inverse=True)
    here, there = numbers[: len(points)], numbers[len(points) :]
    root, n_links, linked = np.arange(len(nodes)), np.zeros(len(nodes), np.int64), np.zeros(len(nodes), bool)
    for start in range(0, len(asked), AUDITED):
        a, b = index.within(short[start : start + AUDITED], near, width)
        a += start
        pairs = [(a[k : k + (1 << 17)], b[k : k + (1 << 17)]) for k in range(0, len(a), 1 << 17)]
        for a, b in pairs:
            alike = (np.einsum("ij,ij->i", asked[a], points[b]) >= least) & (there[a] != here[b])
            a, b = a[alike], b[alike]
            n_links += np.bincount(there[a], weights=graph["copies"].to_numpy()[b], minlength=len(nodes)).astype(np.int64)
            linked[there[a]] = linked[here[b]] = True
            root = _joined(root, there[a], here[b])
    return pa.table([nodes[linked], n_links[linked], nodes[root[linked]]], schema=schema)


def _usable(x: Column) -> Column:
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return finite & F.exists(x, lambda v: v != 0)


def near_copies_of_vectors(rows: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row for each of ``rows``: ``vec_id``, ``n_links`` (other vectors with a cosine of
    at least ``least``), ``component_id`` (the smallest ``vec_id`` that links lead to, itself
    included) and ``kept``, whether that is its own.

    Vectors that are null, empty, zero or hold a null or a non-finite component are linked
    with nothing, and so are those of another length than most. Of rows that share an id the
    smallest vector counts for all. A row without an id is kept, with a null component.
    """
    found = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).withColumn("size", F.size("embedding"))
    usual = found.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    out = rows.select("vec_id")
    if usual is None:
        return out.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    vectors = stored(found.where(F.col("size") == usual["size"]).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    # equal vectors are one node, however many there are
    unique = stored(vectors.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "unique-vectors")
    n = unique.count()
    shards, parts = -(-n // SHARD), -(-n // QUERIES)
    dealt = unique.select("node", "copies", "embedding", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"))
    kind = dict(unique.dtypes)["embedding"]
    graphs = dealt.repartition(3 * shards, "shard").groupBy("shard").applyInArrow(_graph, f"shard int, node long, copies long, embedding {kind}, place int, links array<int>")
    graphs = stored(graphs, "graphs")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    part = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(parts)).cast("int").alias("part")
    asked = unique.select("node", "embedding", part, every(shards).alias("shard"))
    tasks = 3 * shards * parts

    def search(graph: pa.Table, queries: pa.Table) -> pa.Table:
        return _search(graph, queries, least)

    left, right = (x.repartition(tasks, "shard", "part").groupBy("shard", "part") for x in (graphs.withColumn("part", every(parts)), asked))
    links = stored(left.cogroup(right).applyInArrow(search, "node long, n_links long, root long"), "vector-links")
    groups = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    # a link that was only found from the other end counts too
    linked = links.groupBy("node").agg(F.greatest(F.sum("n_links"), F.lit(1)).alias("n_links")).join(groups, "node", "left")
    nodes = unique.join(linked, "node", "left").where("n_links is not null or copies > 1")
    nodes = nodes.select("embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    found = vectors.join(nodes, "embedding").select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return out.join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among the vectors of ``embeddings``."""
    return near_copies_of_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
