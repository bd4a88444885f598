"""Approximate nearest neighbours by inner product, over sharded graphs.

Each shard holds a directed graph over its vectors.  Greedy searches propose
neighbours for a new vector; of those, an edge is kept only if no kept one is
much nearer to its end, so that edges lead in diverse directions.  A query
follows the graph of every shard, keeping a beam of the best vectors seen.
Vectors may have any lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.llm.staging import written

SHARD_ROWS = 8192
#: Queries searched by one task.
QUERY_ROWS = 16384
#: Edges of a node, beam while building and while searching.
DEGREE, BUILD_BEAM, SEARCH_BEAM = 32, 64, 160
HALF = DEGREE // 2
#: How much nearer a kept neighbour must be for an edge to be dropped.
RELAX = 1.2
#: Nodes of the beam expanded in one step.
WIDTH = 4


def insertion_order(vectors: np.ndarray) -> np.ndarray:
    """Long vectors first, since most searches lead to them; equally long ones at random."""
    order = np.random.default_rng(0).permutation(len(vectors))
    return order[np.argsort(-_lengths(vectors)[order], kind="stable")]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Lengths in units of the largest component of all vectors."""
    return np.linalg.norm(vectors / np.abs(vectors).max(), axis=1)


class Graph:
    """The first half of a node's edges leads to vectors of nearly its direction,
    the other half to those with the largest inner products.  The former connect
    all vectors, the latter lead to the long ones, which are near to many queries."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        lengths = _lengths(vectors)
        points = vectors / np.abs(vectors).max() / lengths.max(initial=1e-300)
        directions = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        none = np.zeros((1, vectors.shape[1]))
        self.points = np.concatenate([points, none]).astype(np.float32)
        self.none = len(vectors)
        if edges is None:
            self.edges = np.full((self.none + 1, DEGREE), self.none, np.int32)
            directions = np.concatenate([directions, none]).astype(np.float32)
            self.build([(slice(0, HALF), directions, RELAX), (slice(HALF, DEGREE), self.points, 1.0)])
        else:
            self.edges = edges

    def build(self, halves: list[tuple[slice, np.ndarray, float]]) -> None:
        done = min(self.none, 2 * DEGREE)
        pool = np.broadcast_to(np.arange(done), (done, done))
        for half, points, relax in halves:
            self.edges[:done, half] = self.prune(np.arange(done), pool, points, relax)
        while done < self.none:
            new = np.arange(done, min(self.none, done + min(512, done)))
            pools = []
            for _, points, _ in halves:
                found, _ = self.search(points[new], BUILD_BEAM, points)
                among = points[new] @ points[new].T
                pools.append(np.concatenate([found, new[np.argsort(-among, axis=1)[:, :HALF]]], axis=1))
            for (half, points, relax), pool in zip(halves, pools):
                self.edges[new, half] = self.prune(new, pool, points, relax)
                self.link_back(new, half, points, relax)
            done = new[-1] + 1

    def link_back(self, new: np.ndarray, half: slice, points: np.ndarray, relax: float) -> None:
        ends, starts = self.edges[new, half].ravel(), np.repeat(new, HALF)
        starts, ends = starts[ends < self.none], ends[ends < self.none]
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], starts[order]
        nodes, first, counts = np.unique(ends, return_index=True, return_counts=True)
        pool = np.full((len(nodes), counts.max(initial=0)), self.none)
        pool[np.repeat(np.arange(len(nodes)), counts), np.arange(len(ends)) - np.repeat(first, counts)] = starts
        # Nodes with about as many new edges together, so that pools stay narrow.
        order = np.argsort(counts, kind="stable")
        for begin in range(0, len(nodes), 256):
            part = order[begin : begin + 256]
            wide = pool[part, : counts[part[-1]]]
            known = self.edges[nodes[part], half]
            self.edges[nodes[part], half] = self.prune(nodes[part], np.concatenate([known, wide], axis=1), points, relax)

    def prune(self, nodes: np.ndarray, pool: np.ndarray, points: np.ndarray, relax: float) -> np.ndarray:
        """Up to HALF diverse neighbours for each node, out of its pool."""
        pool = np.sort(pool, axis=1)
        open_ = (pool != self.none) & (pool != nodes[:, None])
        open_[:, 1:] &= pool[:, 1:] != pool[:, :-1]
        found = points[pool]
        distance = 1 - np.einsum("ncd,nd->nc", found, points[nodes])
        kept = np.full((len(nodes), HALF), self.none, np.int32)
        rows = np.arange(len(nodes))
        for k in range(HALF):
            pick = np.where(open_, distance, np.inf).argmin(axis=1)
            there = open_[rows, pick]
            if not there.any():
                break
            kept[there, k] = pool[rows, pick][there]
            between = 1 - np.einsum("ncd,nd->nc", found, found[rows, pick])
            open_ &= ~(relax**2 * between <= distance) | ~there[:, None]
            open_[rows, pick] = False
        return kept

    def search(self, queries: np.ndarray, beam: int, points: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes found for each query, best first, with inner products."""
        points = self.points if points is None else points
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, self.none + 1), bool)
        seen[:, self.none] = True
        nodes = np.full((n, beam), self.none)
        likeness = np.full((n, beam), -np.inf, np.float32)
        fresh = np.zeros((n, beam), bool)
        nodes[:, 0], seen[:, 0], fresh[:, 0] = 0, True, True
        likeness[:, 0] = queries @ points[0]
        while fresh.any():
            order = np.argsort(~fresh, axis=1, kind="stable")[:, :WIDTH]
            expand = np.where(fresh[rows, order], nodes[rows, order], self.none)
            fresh[rows, order] = False
            near = np.sort(self.edges[expand].reshape(n, -1), axis=1)
            new = ~seen[rows, near]
            new[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[rows, near] = True
            scores = np.where(new, np.einsum("ncd,nd->nc", points[near], queries), -np.inf)
            likeness = np.concatenate([likeness, scores], axis=1)
            best = np.argsort(-likeness, axis=1, kind="stable")[:, :beam]
            nodes = np.concatenate([nodes, near], axis=1)[rows, best]
            fresh = np.concatenate([fresh, new], axis=1)[rows, best]
            likeness = likeness[rows, best]
        return np.where(np.isfinite(likeness), nodes, self.none), likeness


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest found for each row of
    ``queries(vec_id, embedding)`` among ``vectors``, a query's own id left out.

    The score is the inner product in double precision; ties go to the smaller
    id.  Vectors that are null, zero, or hold null or non-finite components take
    no part, nor do those of another length than most.  Of rows that share an id,
    each is listed by itself; queries that share one get one list of ``k`` rows.
    """
    usable = F.expr(
        """coalesce(size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))
            and exists(embedding, x -> x <> 0), false)"""
    )
    vectors = vectors.where(usable & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    length, rows = (lengths[0].length, lengths[0]["count"]) if lengths else (0, 0)
    shards = -(-rows // SHARD_ROWS) or 1
    same = F.size("embedding") == length

    def build(rows: pa.Table) -> pa.Table:
        ids, found = rows.column("vec_id").to_numpy(), _matrix(rows.column("embedding"))
        distinct, which = np.unique(found, axis=0, return_inverse=True)
        distinct = distinct.astype(np.float64)
        order = insertion_order(distinct)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        graph = Graph(distinct[order])
        cells = [ids.astype(np.int64), place[which.ravel()].astype(np.int64), distinct[order], graph.edges]
        return pa.table({"shard": rows.column("shard")[:1]} | {f"c{i}": pa.array([c.tobytes()], pa.binary()) for i, c in enumerate(cells)})

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    graphs = written(
        vectors.where(same).withColumn("shard", shard).groupBy("shard").applyInArrow(
            build, "shard long, c0 binary, c1 binary, c2 binary, c3 binary"
        ),
        "neighbours",
    )

    def search(asked: pa.Table, index: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(index):
            ids, which, points, edges = (
                np.frombuffer(index.column(f"c{i}")[0].as_py(), kind) for i, kind in enumerate((np.int64, np.int64, np.float64, np.int32))
            )
            points = points.reshape(-1, length)
            graph = Graph(points, edges.reshape(-1, DEGREE))
            order = np.lexsort((ids, which))
            ids, first = ids[order], np.searchsorted(which[order], np.arange(len(points) + 1))
            query_ids, wanted = asked.column("vec_id").to_numpy(), _matrix(asked.column("embedding")).astype(np.float64)
            for begin in range(0, len(wanted), 256):
                part = wanted[begin : begin + 256]
                scaled = (part / np.abs(part).max(axis=1, keepdims=True)).astype(np.float32)
                found, _ = graph.search(scaled, max(SEARCH_BEAM, 2 * k))
                for query, vector, nodes in zip(query_ids[begin : begin + 256], part, found):
                    nodes = nodes[nodes < graph.none]
                    scores = points[nodes] @ vector
                    best = nodes[np.argsort(-scores, kind="stable")[: k + 1]]
                    # Equal vectors share a node; the smallest ids are enough.
                    several = [ids[first[m] : min(first[m + 1], first[m] + k + 1)] for m in best]
                    members = np.concatenate(several)
                    scores = np.repeat(points[best] @ vector, [len(s) for s in several])
                    scores, members = scores[members != query], members[members != query]
                    top = np.lexsort((members, -scores))[:k]
                    out["query_id"].append(np.full(len(top), query))
                    out["vec_id"].append(members[top])
                    out["score"].append(scores[top])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.zeros(0, kind), *out[name]]) for name, kind in kinds.items()})

    queries = written(queries.where(usable & same & F.col("vec_id").isNotNull()).select("vec_id", "embedding"), "neighbours")
    parts = -(-queries.count() // QUERY_ROWS) or 1
    asked = queries.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    index = graphs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = asked.withColumns({"shard": F.col("shard").cast("long")}).groupBy("shard", "part").cogroup(
        index.withColumn("part", F.col("part").cast("long")).groupBy("shard", "part")
    ).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
