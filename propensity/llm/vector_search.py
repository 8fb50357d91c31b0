"""Approximate nearest neighbours on robust-pruned directed graphs.

The vectors lie in shards.  In each shard, greedy searches propose neighbours
for every vector, and a relaxed distance rule keeps a few diverse edges.  A
query then walks each shard's graph with a beam, and the best of all shards
are its answer.  Vectors get one more component, so that the nearest by
distance is the one with the largest inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.llm.common import stored


class PrunedGraph:
    """A directed graph over one shard's vectors with bounded out-degree."""

    def __init__(self, points: np.ndarray, degree: int = 32, beam: int = 64, relax: float = 1.2, seed: int = 7,
                 edges: np.ndarray | None = None):
        """Link the points, or take the ``edges`` that a graph over the same points had."""
        self.points = points.astype(np.float32)
        self.norms = (self.points ** 2).sum(axis=1)
        n = len(points)
        self.degree, self.relax = min(degree, max(1, n - 1)), relax
        draw = np.random.default_rng(seed)
        self.edges = np.full((n, self.degree), -1, dtype=np.int32) if edges is None else edges
        order = draw.permutation(n)
        self.entry = int(order[0])
        if edges is not None:
            return
        # ever larger batches join the graph; a second round refines the early ones
        for refining in (False, True):
            done = 0
            while done < n:
                batch = order[done:done + max(64, min(done, 2048))]
                if not (done or refining):
                    near = np.broadcast_to(batch, (len(batch), len(batch)))
                else:
                    near = self.search(self.points[batch], beam)[0]
                    near = np.concatenate([near, self.edges[batch]], axis=1)
                self._link(batch, near)
                done += len(batch)

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distance of each query to its line of nodes, less the query's own norm; -1 is infinitely far."""
        far = self.norms[nodes] - 2 * np.einsum("qd,qnd->qn", queries, self.points[nodes])
        return np.where(nodes < 0, np.inf, far)

    def _prune(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Out-edges for each node: the nearest candidate stays, and drops those that it is much nearer to than the node."""
        near = np.where(near == nodes[:, None], -1, near)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        own = self.norms[nodes][:, None]
        far = self._distances(self.points[nodes], near) + own
        order = np.argsort(far, axis=1)[:, :3 * self.degree]
        near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
        vectors = self.points[near]
        kept = np.full((len(nodes), self.degree), -1, dtype=np.int32)
        count, lines = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
        alive = near >= 0
        for _ in range(self.degree):
            pick = alive.argmax(axis=1)
            live = alive[lines, pick]
            if not live.any():
                break
            rows = lines[live]
            pick = pick[live]
            kept[rows, count[rows]] = near[rows, pick]
            count[rows] += 1
            chosen = vectors[rows, pick]
            between = (self.norms[near[rows]] + self.norms[near[rows, pick]][:, None]
                       - 2 * np.einsum("qd,qnd->qn", chosen, vectors[rows]))
            alive[rows] &= self.relax ** 2 * between > far[rows]
            alive[rows, pick] = False
        return kept

    def _link(self, batch: np.ndarray, near: np.ndarray) -> None:
        self.edges[batch] = self._prune(batch, near)
        # each new edge is offered in the other direction too
        source = np.repeat(batch, self.degree)
        target = self.edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        for low in range(0, len(nodes), 1024):
            some, start, count = (x[low:low + 1024] for x in (nodes, first, counts))
            width = int(count.max())
            place = start[:, None] + np.arange(width)
            offers = np.where(np.arange(width) < count[:, None], source[np.minimum(place, len(source) - 1)], -1)
            self.edges[some] = self._prune(some, np.concatenate([self.edges[some], offers], axis=1))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search for all queries at once: nodes found, nearest first (-1: none), and their distances."""
        queries = queries.astype(np.float32)
        found = np.full((len(queries), beam), -1, dtype=np.int32)
        found[:, 0] = self.entry
        far = self._distances(queries, found)
        open_ = found >= 0
        seen = np.zeros((len(queries), len(self.points)), dtype=bool)
        seen[:, self.entry] = True
        active = np.arange(len(queries))
        while len(active):
            pick = np.argmax(open_[active], axis=1)
            open_[active, pick] = False
            step = self.edges[found[active, pick]]
            step = np.where((step >= 0) & ~seen[active[:, None], step], step, -1)
            line, place = np.nonzero(step >= 0)
            seen[active[line], step[line, place]] = True
            nodes = np.concatenate([found[active], step], axis=1)
            dist = np.concatenate([far[active], self._distances(queries[active], step)], axis=1)
            fresh = np.concatenate([open_[active], step >= 0], axis=1)
            order = np.argpartition(dist, beam - 1, axis=1)[:, :beam]
            order = np.take_along_axis(order, np.argsort(np.take_along_axis(dist, order, 1), axis=1, kind="stable"), 1)
            found[active], far[active] = np.take_along_axis(nodes, order, 1), np.take_along_axis(dist, order, 1)
            open_[active] = np.take_along_axis(fresh, order, 1)
            active = active[open_[active].any(axis=1)]
        return found, far


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a last component that brings all to one length."""
    return np.hstack([vectors, np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))[:, None]])


def _different(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points that differ in single precision, and which of them each point is.

    Pruning would leave all but one of several equal points without an edge to them.
    """
    points = np.ascontiguousarray(points.astype(np.float32) + 0)  # -0 becomes 0
    _, first, node = np.unique(points.view(f"V{points.shape[1] * 4}").ravel(), return_index=True, return_inverse=True)
    return points[first], node


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, one of them not zero."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(wide, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = 8_192, query_rows: int = 8_192,
            degree: int = 32, beam: int = 128, seed: int = 7, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors by inner product that the search finds.

    Queries are the rows for which ``is_query`` holds; candidates are all rows
    but the query's own.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score`` (the inner product in double precision); ties go to the
    smaller id.  Vectors that are null, zero or hold a null or non-finite
    component take no part, nor do rows without an id.  All vectors must have
    one length.  Shards hold about ``shard_rows`` rows, so the work grows with
    queries times shards, each query touching a small part of a shard.  A task
    holds one shard and about ``query_rows`` queries at a time.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
                  .select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          is_query.alias("asks")), "vectors")
    wide = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total, queries, longest = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.sqrt(F.max(wide))).first()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-queries // query_rows))
    # of equal vectors, no query can return more than the first k besides itself
    same = Window.partitionBy("vector").orderBy("vec_id")
    points = (rows.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1)
              .select("vec_id", "vector", F.pmod(F.xxhash64("vector", F.lit(seed)), F.lit(shards)).alias("shard")))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    asked = (rows.where("asks").select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks)).alias("block"))
             .withColumn("shard", each(shards)))

    def link(points: pd.DataFrame) -> pd.DataFrame:
        """One shard's vectors with their nodes; the first of each node has its edges."""
        points = points.sort_values("vec_id")
        different, node = _different(_lifted(np.stack(points["vector"].to_numpy()), longest))
        edges = np.full(len(points), None, dtype=object)
        for place, line in zip(np.unique(node, return_index=True)[1], PrunedGraph(different, degree).edges):
            edges[place] = line
        return points.assign(node=node, edges=edges)

    def answer(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """Each query's best vectors in one shard, scored in double precision."""
        if points.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        points = points.sort_values("node", kind="stable")
        original, ids = np.stack(points["vector"].to_numpy()), points["vec_id"].to_numpy()
        count = np.bincount(points["node"])
        start = np.cumsum(count) - count
        graph = PrunedGraph(_lifted(original[start], longest), edges=np.stack(points["edges"].dropna().to_numpy()))
        out = []
        for low in range(0, len(asked), 512):
            part = asked.iloc[low:low + 512]
            queries = np.stack(part["vector"].to_numpy())
            found, _ = graph.search(np.hstack([queries, np.zeros((len(queries), 1))]), max(beam, 2 * k))
            line, place = np.nonzero(found >= 0)
            hit = found[line, place]
            # a node stands for all vectors that are equal to it
            times = count[hit]
            line = np.repeat(line, times)
            hit = np.repeat(start[hit] - np.cumsum(times) + times, times) + np.arange(len(line))
            score = np.concatenate([np.einsum("nd,nd->n", queries[line[i:i + 65_536]], original[hit[i:i + 65_536]])
                                    for i in range(0, len(line), 65_536)])
            best = pd.DataFrame({"query_id": part["vec_id"].to_numpy()[line], "vec_id": ids[hit], "score": score})
            best = best[best["query_id"] != best["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            out.append(best.groupby("query_id").head(k))
        return pd.concat(out)

    graphs = stored(points.groupBy("shard").applyInPandas(link, "vec_id long, vector array<double>, shard long, node int, edges array<int>"), "graphs")
    found = (graphs.withColumn("block", each(blocks)).groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInPandas(answer, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
