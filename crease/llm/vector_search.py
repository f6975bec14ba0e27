"""Approximate nearest neighbours by one navigable small-world graph per shard.

Vectors are dealt to shards of a fixed size. Each shard links its vectors in
levels, each level a random sixteenth of the one below, and keeps the links as
flat arrays in one row. A search enters at the top, follows the links towards
the query level by level with a growing beam, and the shards' best are merged.

Nearness is the inner product, so both direction and length matter. Each vector
is linked to those near it in direction, which lead a search around, and to those
with the largest inner products with it, which lead from short vectors to long ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from crease.llm.storage import stored

SHARD_VECTORS = 8192
QUERY_BLOCK = 256


@dataclass(frozen=True)
class Shape:
    """Links per vector, candidates they are chosen from, and the width of the search."""

    links: int = 16
    candidates: int = 40
    beam: int = 80
    upper_beam: int = 8
    seed: int = 3


def usable(vector: str) -> Column:
    """Neither null nor zero, and every component a finite number."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def directions(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row at length 1, and the lengths; very large and very small components are kept apart."""
    largest = np.abs(points).max(axis=1, keepdims=True)
    points = points / largest
    lengths = np.linalg.norm(points, axis=1, keepdims=True)
    return points / lengths, lengths * largest


def scaled(points: np.ndarray) -> np.ndarray:
    """In single precision, with the longest at length 1 and none so short that its square is lost."""
    units, lengths = directions(points)
    return (units * np.maximum(lengths / lengths.max(), 1e-12)).astype(np.float32)


def _levels(n: int, seed: int) -> np.ndarray:
    """Highest level of each vector."""
    return (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(16)).astype(np.int64)


def _links(points: np.ndarray, shape: Shape) -> np.ndarray:
    """Neighbours of each point, padded with -1.

    First those near it in direction, spread to all sides, and those that chose
    it so; then those with the largest inner products.
    """
    n = len(points)
    if n < 2:
        return np.full((n, 1), -1, np.int32)
    k = min(shape.candidates, n - 1)
    lengths = np.linalg.norm(points, axis=1)
    points = points / lengths[:, None]
    near, closeness = np.empty((n, k), np.int64), np.empty((n, k), np.float32)
    strong = np.empty((n, min(shape.links, n - 1)), np.int32)
    for start in range(0, n, 512):
        dots = points[start:start + 512] @ points.T
        rows = np.arange(len(dots))
        dots[rows, rows + start] = -np.inf
        best = np.argpartition(dots, n - k, axis=1)[:, n - k:]
        values = np.take_along_axis(dots, best, 1)
        order = np.argsort(-values, axis=1)
        near[start:start + 512] = np.take_along_axis(best, order, 1)
        closeness[start:start + 512] = np.take_along_axis(values, order, 1)
        strong[start:start + 512] = np.argpartition(dots * lengths, n - strong.shape[1], axis=1)[:, n - strong.shape[1]:]
    # A candidate is linked unless a chosen one is nearer to it than the point itself is.
    taken = np.zeros((n, k), bool)
    for start in range(0, n, 512):
        own = near[start:start + 512]
        vectors = points[own]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = taken[start:start + 512]
        for j in range(k):
            hidden = (chosen & (between[:, j] > closeness[start:start + 512, j:j + 1])).any(axis=1)
            chosen[:, j] = ~hidden & (chosen.sum(axis=1) < shape.links)
    at, j = np.nonzero(taken)
    source, target = np.concatenate([at, near[at, j]]), np.concatenate([near[at, j], at])
    dots = np.tile(closeness[at, j], 2)
    pairs, first = np.unique(source * n + target, return_index=True)
    source, target, dots = pairs // n, pairs % n, dots[first]
    order = np.lexsort((-dots, source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    fits = place < 2 * shape.links
    out = np.full((n, 2 * shape.links), -1, np.int32)
    out[source[fits], place[fits]] = target[fits]
    return np.hstack([out, strong])


def _search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int):
    """The best points that links lead to from ``entries``, and their products; all queries step together."""
    q, n = len(queries), len(points)
    rows = np.arange(q)[:, None]
    seen = np.zeros((q, n + 1), bool)
    seen[:, n] = True  # where padding leads
    seen[rows, entries] = True
    ids = np.where(entries < 0, n, entries)
    scores = np.where(ids < n, np.einsum("qed,qd->qe", points[np.minimum(ids, n - 1)], queries), -np.inf)
    done = ids == n
    while not done.all():
        ahead = np.argsort(np.where(done, np.inf, -scores), axis=1)[:, :4]
        ready = ~np.take_along_axis(done, ahead, 1)
        done[rows, ahead] = True
        new = links[np.minimum(np.take_along_axis(ids, ahead, 1), n - 1)]
        new = np.where(ready[:, :, None], new, -1).reshape(q, -1)
        new = np.sort(np.where(new < 0, n, new), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = n
        new = np.where(seen[rows, new], n, new)
        seen[rows, new] = True
        found = np.einsum("qed,qd->qe", points[np.minimum(new, n - 1)], queries)
        ids, done = np.hstack([ids, new]), np.hstack([done, new == n])
        scores = np.hstack([scores, np.where(new < n, found, -np.inf)])
        if ids.shape[1] > beam:
            best = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
            ids, scores, done = (np.take_along_axis(x, best, 1) for x in (ids, scores, done))
    return ids, scores


def build_index(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", shape: Shape = Shape()) -> DataFrame:
    """One row per shard: its distinct vectors, whose they are, and the links of each level.

    Vectors of different lengths are in different shards. Equal vectors in a
    shard are one point that lists all their ids.
    """
    shards = vectors.count() // SHARD_VECTORS + 1
    rows = vectors.where(usable(vector)).select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        F.size(vector).alias("width"), F.pmod(F.xxhash64(id_column), F.lit(shards)).cast("int").alias("shard"))

    def link(table: pa.Table) -> pa.Table:
        width = table["width"][0].as_py()
        ids = table["vec_id"].to_numpy()
        values = pa.concat_arrays(table["vector"].chunks).flatten().to_numpy().reshape(-1, width)
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order]
        points, whose = np.unique(values, axis=0, return_inverse=True)
        members = np.argsort(whose.ravel(), kind="stable")
        graph = scaled(points)
        top, levels, kept = _levels(len(points), shape.seed), [], []
        for level in range(int(top.max()) + 1):
            some = np.flatnonzero(top >= level)
            kept.append(some.astype(np.int32).tobytes())
            levels.append(_links(graph[some], shape).tobytes())
        return pa.table({
            "width": [width], "shard": [table["shard"][0].as_py()], "points": [points.tobytes()],
            "vec_ids": [ids[members].tobytes()], "counts": [np.bincount(whose.ravel()).tobytes()],
            "levels": [kept], "links": [levels]})

    return rows.groupBy("width", "shard").applyInArrow(
        link, "width long, shard long, points binary, vec_ids binary, counts binary, levels array<binary>, links array<binary>")


class Shard:
    """A shard's row as arrays."""

    def __init__(self, row: dict, shape: Shape):
        self.shape = shape
        self.points = np.frombuffer(row["points"]).reshape(-1, row["width"])
        self.single = scaled(self.points)
        self.vec_ids, self.counts = np.frombuffer(row["vec_ids"], np.int64), np.frombuffer(row["counts"], np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.levels = [np.frombuffer(x, np.int32) for x in row["levels"]]
        self.links = [np.frombuffer(x, np.int32).reshape(len(level), -1) for x, level in zip(row["links"], self.levels)]

    def nearest(self, queries: np.ndarray) -> np.ndarray:
        """Points near each query, -1 for none."""
        entry = np.zeros((len(queries), 1), np.int64)
        queries = directions(queries)[0].astype(np.float32)
        for level in range(len(self.levels) - 1, -1, -1):
            some = self.levels[level]
            beam = self.shape.upper_beam if level else self.shape.beam
            found, scores = _search(self.single[some], self.links[level], queries, entry, beam)
            found = np.where(np.isfinite(scores), some[np.minimum(found, len(some) - 1)], -1)
            entry = np.searchsorted(self.levels[level - 1], found) if level else found
            if level:
                entry = np.where(found < 0, -1, entry)
        return entry


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, id_column: str = "vec_id",
                    vector: str = "embedding", shape: Shape = Shape()) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query, itself excluded.

    Columns: query_id, rank from 1, vec_id and score, in double precision on
    the vectors as given; ties go to the smaller vec_id. With fewer candidates,
    all that are found. Null, zero and non-finite vectors take no part, as
    query or as candidate, and neither do rows without an id; only vectors of a
    query's length are compared. An empty table gives an empty result.
    """
    vectors = vectors.where(F.col(id_column).isNotNull())
    index = stored(build_index(vectors, id_column, vector, shape), "vector-index")
    shards = vectors.count() // SHARD_VECTORS + 1
    blocks = queries.count() // QUERY_BLOCK + 1
    asked = (queries.where(usable(vector) & F.col(id_column).isNotNull())
             .select(F.col(id_column).cast("long").alias("query_id"), F.col(vector).cast("array<double>").alias("query"),
                     F.size(vector).cast("long").alias("query_width"),
                     F.pmod(F.xxhash64(id_column), F.lit(blocks)).alias("block"))
             .groupBy("query_width", "block").agg(F.collect_list(F.struct("query_id", "query")).alias("queries"))
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("query_shard")))

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                shard = Shard(row, shape)
                ids = np.array([x["query_id"] for x in row["queries"]])
                wanted = np.array([x["query"] for x in row["queries"]])
                found = shard.nearest(wanted)
                out = []
                for query_id, query, near in zip(ids.tolist(), wanted, found):
                    near = near[near >= 0]
                    # Of equal vectors the k smallest ids and the query's own are enough.
                    counts = np.minimum(shard.counts[near], k + 1)
                    places = np.repeat(shard.firsts[near] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                    vec_ids, scores = shard.vec_ids[places], np.repeat(shard.points[near] @ query, counts)
                    other = vec_ids != query_id
                    vec_ids, scores = vec_ids[other], scores[other]
                    best = np.lexsort((vec_ids, -scores))[:k]
                    out.append(pa.table({"query_id": np.full(len(best), query_id), "vec_id": vec_ids[best], "score": scores[best]}))
                yield from pa.concat_tables(out).combine_chunks().to_batches()

    found = (asked.join(index, (F.col("query_width") == F.col("width")) & (F.col("query_shard") == F.col("shard")))
             .drop("query_width", "query_shard").mapInArrow(search, "query_id long, vec_id long, score double"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id", "score"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "one"))
            .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "one.vec_id", "one.score"))
