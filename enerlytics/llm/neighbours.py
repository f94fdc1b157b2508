"""Approximate nearest neighbours with NN-descent and greedy graph search.

Equal vectors are one node. Nodes are dealt at random into shards of bounded size, and each shard gets a neighbour graph of its
own. It starts from exact neighbours within small blocks of vectors that lie close on random projections. Each round then brings
together the neighbours of every node, in both directions, and compares them with each other: neighbours of neighbours are likely
neighbours. Rounds go on until few edges change. Queries walk the graph of every shard greedily: the nearest nodes found so far
are opened, and their neighbours compared, until nothing nearer turns up. A sample of the queries is also compared with all
vectors; while the walks miss too many of its neighbours, they are widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enerlytics.llm.rows import read, written

#: Neighbours kept of each node, and nodes of both directions that meet in a round.
NEIGHBOURS = 20
MEETING = 30
#: Share of new edges in a round from which on the graph counts as settled.
SETTLED = 0.01
#: Random projections that the graph starts from, and vectors per block.
PROJECTIONS = 4
BLOCK = 256
#: Nodes of a full shard. Fewer nodes make smaller shards, so that several tasks share them.
SHARD = 20_000
SMALL_SHARD, FEW_SHARDS = 2_000, 24
#: Nodes that a query holds on to in each shard at first, and nodes opened in each step.
HELD = 200
OPENED = 50
#: Share of the true neighbours that must be found, and queries that it is measured on.
RECALL = 0.9
SAMPLE = 100


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def best(pairs: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest different partners (b) of each node (a); equal distances go to the smaller node."""
    pairs = pairs.groupBy("a", "b").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("a").orderBy("distance", "b")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).drop("place")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(edges: np.ndarray, keep: int) -> np.ndarray:
    """The ``keep`` nearest different partners of each node; an edge that was there before does not count as new."""
    edges = edges[np.lexsort((edges["new"], edges["b"], edges["a"]))]
    edges = edges[np.append(True, (np.diff(edges["a"]) != 0) | (np.diff(edges["b"]) != 0))[: len(edges)]]
    edges = edges[np.lexsort((edges["distance"], edges["a"]))]
    return edges[np.arange(len(edges)) - np.searchsorted(edges["a"], edges["a"]) < keep]


def as_edges(a: np.ndarray, b: np.ndarray, distance: np.ndarray, new: np.ndarray | bool = True) -> np.ndarray:
    edges = np.empty(len(a), [("a", np.int32), ("b", np.int32), ("distance", np.float32), ("new", bool)])
    edges["a"], edges["b"], edges["distance"], edges["new"] = a, b, distance, new
    return edges


def squares_within(groups: np.ndarray) -> np.ndarray:
    """Squared distances between the vectors of each group."""
    square = (groups * groups).sum(axis=2)
    return np.maximum(square[:, :, None] + square[:, None, :] - 2 * groups @ groups.transpose(0, 2, 1), 0)


def first_graph(vectors: np.ndarray) -> np.ndarray:
    """Neighbours within blocks of vectors that are close on a random projection, for several projections."""
    found = [as_edges(*np.zeros((3, 0)))]
    for direction in np.random.default_rng(13).normal(size=(PROJECTIONS, vectors.shape[1])).astype(np.float32):
        for block in np.array_split(np.argsort(vectors @ direction), max(1, len(vectors) // BLOCK)):
            distance = squares_within(vectors[block][None])[0]
            np.fill_diagonal(distance, np.inf)
            keep = min(NEIGHBOURS, len(block) - 1)
            if keep > 0:
                near = np.argpartition(distance, keep - 1, axis=1)[:, :keep]
                found.append(as_edges(np.repeat(block, keep), block[near].ravel(), np.take_along_axis(distance, near, 1).ravel()))
    return nearest(np.concatenate(found), NEIGHBOURS)


def meetings(graph: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each node's nearest neighbours in both directions, -1 where there are fewer, and which of these edges are new."""
    both = nearest(np.concatenate([graph, as_edges(graph["b"], graph["a"], graph["distance"], graph["new"])]), MEETING)
    place = np.arange(len(both)) - np.searchsorted(both["a"], both["a"])
    met, new = np.full((n, MEETING), -1, np.int32), np.zeros((n, MEETING), bool)
    met[both["a"], place], new[both["a"], place] = both["b"], both["new"]
    return met, new


def descend(graph: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One round: all neighbours of a node, in both directions, are compared unless they met there before."""
    met, new = meetings(graph, len(vectors))
    # Only what is nearer than a node's last neighbour can replace it.
    last = np.full(len(vectors), np.inf, np.float32)
    full = np.flatnonzero(np.bincount(graph["a"], minlength=len(vectors)) == NEIGHBOURS)
    last[full] = graph["distance"][np.searchsorted(graph["a"], full, "right") - 1]
    graph["new"] = False
    found = [graph]
    for some in np.array_split(np.arange(len(vectors)), -(-len(vectors) // 500)):
        some = some[new[some].any(axis=1)]
        at, fresh = met[some], new[some]
        distance = squares_within(vectors[at])
        wanted = (fresh[:, :, None] | fresh[:, None, :]) & (at[:, :, None] >= 0) & (at[:, None, :] >= 0) & (at[:, :, None] != at[:, None, :])
        group, a, b = np.nonzero(wanted & (distance < last[at][:, :, None]))
        found.append(nearest(as_edges(at[group, a], at[group, b], distance[group, a, b]), NEIGHBOURS))
    return nearest(np.concatenate(found), NEIGHBOURS)


def shard_graph(shard: pa.Table) -> pa.Table:
    """The nodes of a shard with the places of their neighbours, after as many rounds as it takes until few edges are new."""
    vectors = matrix(shard["vector"]).astype(np.float32)
    graph = first_graph(vectors)
    while graph["new"].sum() > SETTLED * len(graph):
        graph = descend(graph, vectors)
    near = meetings(graph, len(vectors))[0]
    return shard.append_column("near", pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), MEETING).cast(pa.list_(pa.int32())))


def walk(wanted: np.ndarray, vectors: np.ndarray, near: np.ndarray, held: int) -> np.ndarray:
    """Places of up to ``held`` nodes near ``wanted``, nearest first. The walk begins at that many nodes, spread over all."""
    places = np.unique(np.linspace(0, len(vectors) - 1, min(held, len(vectors))).astype(int))
    distance, opened, seen = ((vectors[places] - wanted) ** 2).sum(axis=1), np.zeros(len(places), bool), np.zeros(len(vectors) + 1, bool)
    seen[places] = seen[-1] = True  # the last one stands for a missing neighbour
    while True:
        order = np.argsort(distance, kind="stable")[:held]
        places, distance, opened = places[order], distance[order], opened[order]
        now = np.flatnonzero(~opened)[:OPENED]
        if not len(now):
            return places
        opened[now] = True
        fresh = near[places[now]].ravel()
        fresh = np.unique(fresh[~seen[fresh]])
        seen[fresh] = True
        places, opened = np.append(places, fresh), np.append(opened, np.zeros(len(fresh), bool))
        distance = np.append(distance, ((vectors[fresh] - wanted) ** 2).sum(axis=1))


def true_neighbours(queries: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """(query, node): the ``k`` nearest other nodes of a sample of the queries, compared with all nodes."""
    sample = [(r["query"], r["node"], np.array(r["vector"], float)) for r in queries.orderBy(F.xxhash64("query"), "query").limit(SAMPLE).collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1)).astype(float)
            for query, own, wanted in sample:
                distance = ((vectors - wanted) ** 2).sum(axis=1)
                near = np.lexsort((ids, distance))[: k + 1]
                near = near[ids[near] != own][:k]
                yield pa.record_batch({"a": np.full(len(near), query), "b": ids[near], "distance": distance[near]})

    found = nodes.select("node", "vector").mapInArrow(run, "a long, b long, distance double")
    return best(found, k).select(F.col("a").alias("query"), F.col("b").alias("node"))


def search(queries: DataFrame, graph: DataFrame, nodes: DataFrame, shards: int, k: int) -> DataFrame:
    """(query, node, distance): the nearest nodes found for each query (query, node, vector), its own included.

    Every query walks every shard. While the walks miss too many of the ``k`` true neighbours, they hold twice as many nodes.
    Once that is every node, none is missed.
    """
    truth, held = written(true_neighbours(queries, nodes, k), "sample"), HELD
    wanted = RECALL * truth.count()
    asked = queries.select("query", "vector", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def found_by(held: int) -> DataFrame:
        def run(shard: pa.Table, asked: pa.Table) -> pa.Table:
            found = {"query": [np.zeros(0, np.int64)], "node": [np.zeros(0, np.int64)], "distance": [np.zeros(0)]}
            if len(shard) and len(asked):
                exact, ids, near = matrix(shard["vector"]), shard["node"].to_numpy(), matrix(shard["near"])
                vectors = exact.astype(np.float32)
                for query, vector in zip(asked["query"].to_numpy(), matrix(asked["vector"])):
                    # Some more than needed, as the walk measures in single precision.
                    places = walk(vector.astype(np.float32), vectors, near, held)[: 2 * k + 1]
                    found["query"].append(np.full(len(places), query))
                    found["node"].append(ids[places])
                    found["distance"].append(np.sqrt(((exact[places].astype(float) - vector.astype(float)) ** 2).sum(axis=1)))
            return pa.table({name: np.concatenate(parts) for name, parts in found.items()})

        sides = [side.repartition(4 * shards, "shard").groupBy("shard") for side in (graph, asked)]
        return written(sides[0].cogroup(sides[1]).applyInArrow(run, "query long, node long, distance double"), "walk")

    while True:
        found = found_by(held)
        if truth.join(found, ["query", "node"], "left_semi").count() >= wanted:
            return found
        held *= 2


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the ``k`` nearest other rows of each asked row.

    ``vectors`` has vec_id and embedding. Null, zero and non-finite vectors take no part. Equal distances go to the smaller
    vec_id. Equal vectors are searched once and come back as single rows. All vectors must have one length.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"))
    first = Window.partitionBy("vector").orderBy("vec_id")
    least = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    nodes = written(least.groupBy("vector").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("members")), "vectors")
    n = nodes.count()
    shards = max(1, min(FEW_SHARDS, n // SMALL_SHARD), -(-n // SHARD))
    dealt = nodes.select(F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"), "node", "vector").repartition(4 * shards, "shard")
    schema = T.StructType([*dealt.schema.fields, T.StructField("near", T.ArrayType(T.IntegerType()))])
    graph = written(dealt.groupBy("shard").applyInArrow(shard_graph, schema), "graph")
    queries = rows.where(asked).join(nodes, "vector").select(F.col("vec_id").alias("query"), "node", "vector")
    found = search(queries, graph, nodes, shards, k).join(nodes.select("node", F.explode("members").alias("vec_id")), "node").where("vec_id != query")
    order = Window.partitionBy("query").orderBy("distance", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", "vec_id", F.col("distance").alias("score"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector of ``embeddings``."""
    return nearest_neighbours(read(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)
