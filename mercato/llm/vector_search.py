"""Approximate nearest neighbours with hierarchical navigable small-world graphs.

Vectors are dealt into shards of a few thousand. Each shard is one graph with
layers of random height, stored as flat neighbour arrays. Blocks of queries
walk each shard's graph together, layer by layer, always expanding the
closest vectors found so far; what they meet is measured exactly on the
original vectors, and the shards' results are merged.

Scale: shards have a fixed size, and a search task holds a few of them while
the queries stream past, so building and searching take bounded memory. The
number of shards grows with the table. Equal vectors are one node of
their shard, so a very common vector does not crowd the graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stored

PART_SHARDS = 8


@dataclass
class Graph:
    """``layers[h]`` lists each node's neighbours at height ``h`` (-1: none); the last node of the top layer is the entry."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    entry: int


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of each ``a[i]`` to all ``b[i]``."""
    return np.maximum((a * a).sum(-1)[:, None] + (b * b).sum(-1) - 2 * (b @ a[:, :, None])[:, :, 0], 0)


def walk(vectors: np.ndarray, layer: np.ndarray, queries: np.ndarray, start: np.ndarray, keep: int, at_once: int = 4):
    """The ``keep`` closest nodes (and their squared distances) each query meets from its ``start`` nodes."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column stands for "no neighbour"
    seen[:, -1] = True
    found = np.full((len(queries), keep), -1)
    far = np.full((len(queries), keep), np.inf, np.float32)
    width = min(keep, start.shape[1])
    found[:, :width] = start[:, :width]
    far[:, :width] = np.where(start[:, :width] >= 0, squared(queries, vectors[start[:, :width]]), np.inf)
    seen[rows, found] = True
    opened = found < 0
    while not opened.all():
        next_up = np.argsort(np.where(opened, np.inf, far), 1)[:, :at_once]
        nodes = np.where(np.take_along_axis(opened, next_up, 1), -1, np.take_along_axis(found, next_up, 1))
        np.put_along_axis(opened, next_up, True, 1)
        near = np.where(nodes[:, :, None] >= 0, layer[nodes], -1).reshape(len(queries), -1)
        near = np.where(seen[rows, near], -1, near)
        near = np.sort(near, 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        seen[rows, near] = True
        distance = np.where(near >= 0, squared(queries, vectors[near]), np.inf)
        everything, all_far = np.concatenate([found, near], 1), np.concatenate([far, distance], 1)
        order = np.argsort(all_far, 1, kind="stable")[:, :keep]
        found, far = np.take_along_axis(everything, order, 1), np.take_along_axis(all_far, order, 1)
        opened = np.take_along_axis(np.concatenate([opened, near < 0], 1), order, 1) | ~np.isfinite(far)
    return np.where(np.isfinite(far), found, -1), far


def choose(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, far: np.ndarray, most: int) -> np.ndarray:
    """``most`` neighbours of each node: first those closer to it than to any chosen before, then the closest others."""
    spots = vectors[near]
    norm = (spots * spots).sum(-1)
    between = norm[:, :, None] + norm[:, None] - 2 * (spots @ spots.transpose(0, 2, 1))
    taken = np.zeros(near.shape, bool)
    for j in range(near.shape[1]):
        blocked = (taken & (between[:, j] < far[:, j, None])).any(1)
        taken[:, j] = (near[:, j] >= 0) & ~blocked
    order = np.argsort(np.where(near < 0, 2, np.where(taken, 0, 1)), 1, kind="stable")[:, :most]
    best = np.take_along_axis(near, order, 1)
    return np.pad(best, ((0, 0), (0, most - best.shape[1])), constant_values=-1)


def connect(vectors: np.ndarray, layer: np.ndarray, nodes: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
    """Give ``nodes`` neighbours among ``near``, and let those neighbours choose anew with the nodes among them."""
    most = layer.shape[1]
    layer[nodes] = choose(vectors, nodes, near, far, most)
    source, target = np.repeat(nodes, most), layer[nodes].ravel()
    source, target = source[target >= 0], target[target >= 0]
    changed = np.unique(target)
    kept = layer[changed]
    pairs = np.r_[np.c_[target, source], np.c_[np.repeat(changed, most), kept.ravel()][kept.ravel() >= 0]]
    pairs = np.unique(pairs, axis=0)
    distance = ((vectors[pairs[:, 0]] - vectors[pairs[:, 1]]) ** 2).sum(1)
    order = np.lexsort((distance, pairs[:, 0]))
    pairs, distance = pairs[order], distance[order]
    first = np.searchsorted(pairs[:, 0], changed)
    place = np.arange(len(pairs)) - np.repeat(first, np.diff(np.r_[first, len(pairs)]))
    row, close = np.searchsorted(changed, pairs[:, 0]), place < 3 * most
    near, far = np.full((len(changed), 3 * most), -1), np.full((len(changed), 3 * most), np.inf, np.float32)
    near[row[close], place[close]], far[row[close], place[close]] = pairs[close, 1], distance[close]
    layer[changed] = choose(vectors, changed, near, far, most)


def build(vectors: np.ndarray, neighbours: int = 12, keep: int = 48, seed: int = 1) -> Graph:
    """Insert the vectors in growing batches, each searching the graph built so far."""
    n = len(vectors)
    height = np.minimum(np.random.default_rng(seed).exponential(1 / math.log(neighbours), n).astype(int), 6)
    order = np.argsort(-height, kind="stable")  # upper layers first: every layer is whole before the one below
    layers = [np.full((n, neighbours * (2 if h == 0 else 1)), -1) for h in range(height.max() + 1)]
    graph, done = Graph(vectors, layers, int(order[0])), 1
    while done < n:
        batch = order[done : done + min(max(done, 8), 512)]
        batch = batch[height[batch] == height[batch[0]]]
        start = np.full((len(batch), 1), graph.entry)
        for h in range(len(layers) - 1, -1, -1):
            if h > height[batch[0]]:
                start, _ = walk(vectors, layers[h], vectors[batch], start, 4)
                continue
            near, far = walk(vectors, layers[h], vectors[batch], start, keep)
            if done < keep:  # a small graph also needs links within the batch
                near = np.tile(order[: done + len(batch)], (len(batch), 1))
                far = np.where(near == batch[:, None], np.inf, squared(vectors[batch], vectors[near]))
                by_distance = np.argsort(far, 1)
                near, far = np.take_along_axis(near, by_distance, 1), np.take_along_axis(far, by_distance, 1).astype(np.float32)
                near[~np.isfinite(far)] = -1
            connect(vectors, layers[h], batch, near, far)
            start = near[:, :8]
        done += len(batch)
    return graph


def search(graph: Graph, queries: np.ndarray, keep: int) -> np.ndarray:
    """The ``keep`` closest nodes each query meets (-1: fewer were met)."""
    start = np.full((len(queries), 1), graph.entry)
    for layer in graph.layers[:0:-1]:
        start, _ = walk(graph.vectors, layer, queries, start, 8)
    return walk(graph.vectors, graph.layers[0], queries, start, keep)[0]


INDEX = "dimension int, shard int, ids array<long>, nodes array<int>, vectors binary, layers array<binary>, widths array<int>, entry int"


def build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One index row for a shard: ids by node, the nodes' vectors and each layer's flat neighbour array."""
    rows = rows.sort_values("vec_id", ignore_index=True)
    distinct, node = np.unique(np.stack(rows["vector"].to_numpy()), axis=0, return_inverse=True)
    centred = (distinct - distinct.mean(0)).astype(np.float32)
    graph = build(centred)
    order = np.argsort(node.ravel(), kind="stable")
    return pd.DataFrame(
        {
            "dimension": [rows["dimension"][0]], "shard": [rows["shard"][0]], "ids": [rows["vec_id"].to_numpy()[order]],
            "nodes": [node.ravel()[order].astype(np.int32)], "vectors": [distinct.tobytes()],
            "layers": [[layer.astype(np.int32).tobytes() for layer in graph.layers]],
            "widths": [[layer.shape[1] for layer in graph.layers]], "entry": [graph.entry],
        }
    )


@dataclass
class Shard:
    """A shard of the index, ready to be searched: node ``n`` has the ids from ``first[n]`` up to ``first[n + 1]``."""

    graph: Graph
    vectors: np.ndarray
    centre: np.ndarray
    ids: np.ndarray
    first: np.ndarray


def open_shard(row: pd.Series) -> Shard:
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["dimension"])
    layers = [np.frombuffer(x, np.int32).reshape(-1, w) for x, w in zip(row["layers"], row["widths"], strict=True)]
    centre = vectors.mean(0)
    first = np.searchsorted(np.asarray(row["nodes"]), np.arange(len(vectors) + 1))
    return Shard(Graph((vectors - centre).astype(np.float32), layers, int(row["entry"])), vectors, centre, np.asarray(row["ids"]), first)


def closest(found: pd.DataFrame, k: int) -> pd.DataFrame:
    return found.sort_values(["query_id", "score", "vec_id"]).groupby("query_id").head(k)


def search_shard(shard: Shard, query_ids: np.ndarray, queries: np.ndarray, k: int, keep: int) -> pd.DataFrame:
    """The ``k`` nearest of one shard for one block of queries."""
    met = search(shard.graph, (queries - shard.centre).astype(np.float32), keep)
    query, place = np.nonzero(met >= 0)
    node = met[query, place]
    score = np.sqrt(((queries[query] - shard.vectors[node]) ** 2).sum(1))
    copies = np.minimum(np.diff(shard.first)[node], k + 1)  # equal vectors tie, and the smaller ids come first
    at = np.repeat(shard.first[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    found = pd.DataFrame({"query_id": np.repeat(query_ids[query], copies), "vec_id": shard.ids[at], "score": np.repeat(score, copies)})
    return closest(found[found["query_id"] != found["vec_id"]], k)


def search_parts(batches: Iterator[pd.DataFrame], k: int, keep: int, query_block: int) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest of each part of the index for each query. A part's shards come first, then its queries, whose ``vectors`` are NULL."""
    part, shards = None, []
    for batch in batches:
        for here, rows in batch.groupby(["dimension", "part"]):
            if here != part:
                part, shards = here, []
            is_shard = rows["vectors"].notna()
            shards += [open_shard(row) for _, row in rows[is_shard].iterrows()]
            asked = rows[~is_shard]
            for start in range(0, len(asked) if shards else 0, query_block):
                block = asked.iloc[start : start + query_block]
                ids, queries = block["query_id"].to_numpy(), np.stack(block["query"].to_numpy())
                yield closest(pd.concat([search_shard(s, ids, queries, k, keep) for s in shards]), k)


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 10, shard_size: int = 4096, keep: int = 128, query_block: int = 512
) -> DataFrame:
    """The ``k`` nearest other vectors of each query, among all rows of ``vectors`` (``vec_id``, ``embedding``).

    ``is_query`` is a SQL condition that picks the queries. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance in double precision; ties go to the smaller ``vec_id``. Vectors
    that are NULL, empty, zero or hold NULL or non-finite values take no part;
    vectors of different length are never neighbours; a ``vec_id`` that
    repeats is found once for each different vector; an empty table gives an
    empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"), F.expr(is_query).alias("is_query")).where(usable)
    rows = rows.withColumn("dimension", F.size("vector"))
    shards = max(1, math.ceil(rows.count() / shard_size))
    placed = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    placed = placed.drop("is_query").repartition(4 * shards, "dimension", "shard")  # so that few tasks build two
    index = stored(placed.groupBy("dimension", "shard").applyInPandas(build_shard, INDEX), "vector-index")

    # A task opens the shards of one part once, and all queries stream past them.
    part_size = min(PART_SHARDS, math.ceil(shards / 64))
    parts = math.ceil(shards / part_size)
    index = index.withColumns({"part": F.floor(F.col("shard") / part_size).cast("int"), "query_id": F.lit(0).cast("long")})
    queries = rows.where("is_query").select("dimension", F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    queries = queries.withColumns({"part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), "shard": F.lit(shards)})
    together = index.unionByName(queries, allowMissingColumns=True).repartition(parts, "part").sortWithinPartitions("dimension", "part", "shard")
    found = together.mapInPandas(lambda batches: search_parts(batches, k, keep, query_block), "query_id long, vec_id long, score double")
    found = found.dropDuplicates(["query_id", "vec_id", "score"])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
