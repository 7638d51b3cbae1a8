"""Approximate nearest neighbours by inner product, over learned partitions.

The neighbour graph of a bounded sample is cut into partitions of equal size that
keep neighbours together. A small classifier then learns to name a vector's
partition. Every row is stored in its most probable partition; a query visits the
most probable ones, and all vectors there are ranked by their exact product. How
many it visits is measured: the fewest that reach the wanted recall on sampled
vectors that the classifier has not seen. Clustered vectors need few partitions,
vectors without structure need most of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstar.llm.common import map_rows, stage

BLOCK = "part int, ids array<long>, vectors binary"


class Router(NamedTuple):
    """Scores of partitions for vectors: a hidden layer, then one output per partition."""

    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.maximum(vectors / norms @ self.inner + self.inner_bias, 0) @ self.outer + self.outer_bias


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """The ``degree`` nearest others of every vector, by blocks."""
    out = []
    for k in range(0, len(vectors), 256):
        near = vectors[k : k + 256] @ vectors.T
        near[np.arange(len(near)), np.arange(k, k + len(near))] = -np.inf
        out.append(np.argpartition(-near, degree - 1, axis=1)[:, :degree])
    return np.concatenate(out)


def cut_graph(graph: np.ndarray, parts: int, sweeps: int = 30) -> np.ndarray:
    """A part for every node: equal sizes, and as many neighbours as possible in the node's own part.

    Parts first grow from one node each along edges, then every sweep gives each
    node the part that most of its neighbours have, best gains first, while there
    is room.
    """
    nodes, degree = graph.shape
    room = -(-nodes // parts)
    rng = np.random.default_rng(1)
    sources, targets = np.repeat(np.arange(nodes), degree), graph.ravel()
    sources, targets = np.concatenate([sources, targets]), np.concatenate([targets, sources])
    part = np.full(nodes, -1)
    part[rng.choice(nodes, parts, replace=False)] = np.arange(parts)
    for _ in range(sweeps):
        votes = np.zeros((nodes, parts), np.float32)
        seen = part[targets] >= 0
        np.add.at(votes, (sources[seen], part[targets[seen]]), 1)
        votes += rng.random(votes.shape, np.float32) * 0.01
        best = np.argsort(-votes, axis=1)[:, :8]
        top = votes[np.arange(nodes), best[:, 0]]
        free = np.full(parts, room)
        new = np.full(nodes, -1)
        for node in np.argsort(-(top - votes.mean(1)), kind="stable"):
            for choice in best[node]:
                if free[choice] and votes[node, choice] >= 1:
                    new[node], free[choice] = choice, free[choice] - 1
                    break
        part = new
    left = np.flatnonzero(part < 0)
    part[left] = np.repeat(np.arange(parts), room - np.bincount(part[part >= 0], minlength=parts))[: len(left)]
    return part


def fit_router(vectors: np.ndarray, part: np.ndarray, parts: int, hidden: int = 128, epochs: int = 40) -> Router:
    """The classifier, trained with Adam on small batches."""
    rng = np.random.default_rng(2)
    width = vectors.shape[1]
    inputs = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    weights = [rng.normal(0, 1, (width, hidden)) * np.sqrt(2 / width) * 3, np.zeros(hidden), rng.normal(0, np.sqrt(1 / hidden), (hidden, parts)), np.zeros(parts)]
    means, squares, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        order = rng.permutation(len(inputs))
        for k in range(0, len(order), 256):
            some = order[k : k + 256]
            x = inputs[some]
            active = np.maximum(x @ weights[0] + weights[1], 0)
            scores = active @ weights[2] + weights[3]
            error = np.exp(scores - scores.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(some)), part[some]] -= 1
            error /= len(some)
            back = (error @ weights[2].T) * (active > 0)
            step += 1
            for n, slope in enumerate((x.T @ back, back.sum(0), active.T @ error, error.sum(0))):
                means[n] = 0.9 * means[n] + 0.1 * slope
                squares[n] = 0.999 * squares[n] + 0.001 * slope**2
                weights[n] = weights[n] - 0.003 * (means[n] / (1 - 0.9**step)) / (np.sqrt(squares[n] / (1 - 0.999**step)) + 1e-8)
    return Router(*weights)


def visits_needed(router: Router, unseen: np.ndarray, k: int, recall: float) -> int:
    """The fewest partitions to visit so that unseen vectors find this share of their ``k`` nearest among themselves."""
    order = np.argsort(-router.scores(unseen), axis=1, kind="stable")
    near = neighbour_graph(unseen, min(k, len(unseen) - 1))
    place = np.argsort(order, axis=1)[np.arange(len(unseen))[:, None], order[near, 0]]
    reached = np.cumsum(np.bincount(place.ravel(), minlength=order.shape[1])) / place.size
    return int(np.searchsorted(reached, recall)) + 1


def fit(vectors: DataFrame, k: int, parts: int, recall: float, sample: int = 10_000) -> tuple[Router, int] | None:
    """A router and the partitions to visit, from ``sample`` rows at most, chosen by the hash of vec_id; None without rows."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").collect()
    if not rows:
        return None
    some = np.array([row.embedding for row in rows])
    seen, unseen = np.split(some, [-(-len(some) * 4 // 5)])
    parts = min(parts, len(seen) // 128)
    if parts < 2:
        return fit_router(seen, np.zeros(len(seen), np.int64), 1, epochs=1), 1
    router = fit_router(seen, cut_graph(neighbour_graph(seen, 16), parts), parts)
    return router, min(parts, visits_needed(router, unseen, k, recall))


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that take part: no NULL or non-finite component, not zero; repeats once."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & sound).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).distinct()


def _blocks(vectors: DataFrame, router: Router, visits: int, rows: int) -> DataFrame:
    """Vectors by partition, in blocks of at most ``rows``; each goes to its ``visits`` most probable partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column(0).to_numpy()
                values = batch.column(1).flatten().to_numpy().reshape(len(ids), -1)
                chosen = np.argsort(-router.scores(values), axis=1, kind="stable")[:, :visits]
                for part in np.unique(chosen):
                    own = np.flatnonzero((chosen == part).any(1))
                    for k in range(0, len(own), rows):
                        yield {"part": [part], "ids": [ids[own[k : k + rows]]], "vectors": [values[own[k : k + rows]].tobytes()]}

    return map_rows(vectors, run, BLOCK)


def _rank(pairs: DataFrame, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for query_ids, queries, ids, vectors in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                query_ids, ids = np.array(query_ids), np.array(ids)
                one, other = np.frombuffer(queries).reshape(len(query_ids), -1), np.frombuffer(vectors).reshape(len(ids), -1)
                near = one @ other.T
                near[query_ids[:, None] == ids] = -np.inf
                least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(one), -np.inf)
                # Rounding may differ between places of a matrix product, so close ones are summed again, each alike.
                q, c = np.nonzero((near >= least[:, None] - 1e-9 * np.abs(least[:, None])) & (near > -np.inf) if len(ids) > k else near > -np.inf)
                exact = (one[q] * other[c]).sum(1)
                order = np.lexsort((ids[c], -exact, q))
                q, c, exact = q[order], c[order], exact[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                top = place < k
                yield {"query_id": query_ids[q[top]], "vec_id": ids[c[top]], "score": exact[top]}

    return map_rows(pairs, run, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, parts: int = 32, recall: float = 0.93) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found with the largest inner product.

    Both tables have vec_id and embedding; a query's own vec_id is no answer to
    it. Rank counts from 1, ties go to the smaller vec_id, and ``score`` is the
    product in double precision. NULL, zero and unsound vectors take no part. A
    query that finds fewer than ``k`` in its partitions is asked everywhere.
    """
    vectors, queries = stage(usable(vectors), "vectors"), stage(usable(queries), "query_vectors")
    fitted = fit(vectors, k, parts, recall)
    if fitted is None:
        return _rank(vectors.sparkSession.createDataFrame([], "a array<long>, b binary, c array<long>, d binary"), k).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    router, visits = fitted
    stored = stage(_blocks(vectors, router, 1, 4096), "vector_blocks")

    def search(asked: DataFrame, visits: int) -> DataFrame:
        wanted = _blocks(asked, router, visits, 512).withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})
        pairs = wanted.join(stored, "part").select("query_ids", "queries", "ids", "vectors")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return _rank(pairs, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    found = stage(search(queries, visits), "neighbours")
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select("query_id")
    short = queries.join(full, queries.vec_id == full.query_id, "left_anti")
    everywhere = search(short, len(router.outer_bias))
    return found.join(full, "query_id").unionByName(everywhere).select("query_id", "rank", "vec_id", "score")
