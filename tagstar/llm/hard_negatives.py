"""Hard negatives for training on labelled vectors: near an anchor, but of another label.

Every vector is stored with the mean and the deviation of each of its segments. For
two segments of a length, the product of the means, times the length, lies within
the product of the deviations of their inner product. Summed over the segments this
bounds a score without its components. Anchors meet all rows in blocks: pairs whose
bounds miss the wanted range go, those left are bounded again by segments half as
long, and what passes the shortest ones is scored exactly. The range narrows as
better rows are found. Nothing is lost, so the results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstar.llm.common import finite, map_rows, stage

#: Components of the shortest segments, and how many lengths there are, each twice the one before.
SHORTEST, LEVELS = 4, 3
#: Scores must be whole numbers that a double holds exactly.
LARGEST = 1 << 53
#: Rounding may move a bound; scores are whole, so half a unit is never too much.
SLACK = 0.5

BLOCK = "slice int, first_label long, last_label long, ids binary, labels binary, vectors binary, means binary, deviations binary, limits binary"


class Segments(NamedTuple):
    """Means and deviations of the segments of some vectors, one row a vector."""

    means: np.ndarray
    deviations: np.ndarray
    length: int

    def merged(self) -> Segments:
        """The same for segments twice as long."""
        one, other = self.means[:, ::2], self.means[:, 1::2]
        squares = self.deviations[:, ::2] ** 2 + self.deviations[:, 1::2] ** 2 + self.length * (one - other) ** 2 / 2
        return Segments((one + other) / 2, np.sqrt(squares), 2 * self.length)


def summarize(vectors: np.ndarray) -> Segments:
    """The shortest segments of vectors, filled up with zeros to whole longest ones."""
    missing = -vectors.shape[1] % (SHORTEST << (LEVELS - 1))
    cut = np.pad(vectors, ((0, 0), (0, missing))).reshape(len(vectors), -1, SHORTEST)
    means = cut.mean(2)
    return Segments(means, np.sqrt(((cut - means[..., None]) ** 2).sum(2)), SHORTEST)


def products(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of row ``i[k]`` of ``x`` and row ``j[k]`` of ``y``; as one matrix product where most pairs are wanted."""
    if 8 * len(i) > len(x) * len(y):
        return (x @ y.T)[i, j]
    return np.einsum("kc,kc->k", x[i], y[j])


class Block(NamedTuple):
    """Some vectors with their summaries; anchors also have (least, most) of every range of scores they look for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    segments: Segments
    limits: np.ndarray

    @classmethod
    def read(cls, ids: bytes, labels: bytes, vectors: bytes, means: bytes, deviations: bytes, limits: bytes) -> Block:
        n = len(ids) // 8
        matrix = lambda data, kind: np.frombuffer(data, kind).reshape(n, -1)
        summary = Segments(matrix(means, "<f8"), matrix(deviations, "<f8"), SHORTEST)
        return cls(np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8"), matrix(vectors, "<i4").astype(np.float64), summary, matrix(limits, "<i8").astype(np.float64).reshape(n, -1, 2))


def scores_in_range(anchors: Block, rows: Block, wanted: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Exact scores of the ``wanted`` pairs between ``least`` and ``most`` of the anchor; minus infinity elsewhere."""
    levels = [(anchors.segments, rows.segments)]
    for _ in range(LEVELS - 1):
        levels.append(tuple(side.merged() for side in levels[-1]))
    i, j = np.nonzero(wanted & (least <= most)[:, None])
    for own, other in reversed(levels):
        centre = own.length * products(own.means, other.means, i, j)
        spread = products(own.deviations, other.deviations, i, j) + SLACK + 1e-12 * np.abs(centre)
        possible = (centre + spread >= least[i]) & (centre - spread <= most[i])
        i, j = i[possible], j[possible]
    found = np.full(wanted.shape, -np.inf)
    found[i, j] = products(anchors.vectors, rows.vectors, i, j)
    return found


class Best:
    """The best rows found so far for each range of each anchor of one block."""

    def __init__(self, anchors: Block, k: int) -> None:
        self.anchors, self.k = anchors, k
        self.least, self.most = anchors.limits[..., 0].copy(), anchors.limits[..., 1]
        self.group, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, rows: Block, same_label: bool) -> None:
        wanted = (self.anchors.labels[:, None] == rows.labels) == same_label
        wanted &= self.anchors.ids[:, None] != rows.ids
        open_ranges = self.least <= self.most
        least = np.where(open_ranges, self.least, np.inf).min(1)
        most = np.where(open_ranges, self.most, -np.inf).max(1)
        scores = scores_in_range(self.anchors, rows, wanted, least, most)
        new = [(self.group, self.ids, self.scores)]
        for n in range(self.least.shape[1]):
            own = np.where((scores >= self.least[:, n, None]) & (scores <= self.most[:, n, None]), scores, -np.inf)
            floor = np.partition(own, -self.k, axis=1)[:, -self.k, None] if own.shape[1] > self.k else -np.inf
            i, j = np.nonzero((own >= floor) & (own > -np.inf))
            new.append((i * self.least.shape[1] + n, rows.ids[j], own[i, j]))
        group, ids, scores = (np.concatenate(columns) for columns in zip(*new, strict=True))
        order = np.lexsort((ids, -scores, group))
        group, ids, scores = group[order], ids[order], scores[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        top, last = place < self.k, place == self.k - 1
        # A range that is full takes nothing below its last row any more; equal scores may still have a smaller id.
        self.least.reshape(-1)[group[last]] = scores[last]
        self.group, self.ids, self.scores = group[top], ids[top], scores[top]

    def found(self) -> dict:
        anchor, number = np.divmod(self.group, self.least.shape[1])
        return {"anchor_id": self.anchors.ids[anchor], "range": number, "vec_id": self.ids, "score": self.scores.astype(np.int64)}


def _blocks(rows: DataFrame, slices: int, size: int) -> DataFrame:
    """``rows`` (vec_id, label, vector, limits) by label, in blocks of at most ``size``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for k in range(0, batch.num_rows, size):
                part = batch.slice(k, size)
                n = part.num_rows
                ids, labels = (part.column(c).to_numpy().astype("<i8") for c in (0, 1))
                widths = np.diff(part.column(2).offsets.to_numpy())
                vectors = part.column(2).flatten().to_numpy()
                if (widths != widths[0]).any() or len(vectors) and int(np.abs(vectors).max()) ** 2 * int(widths[0]) >= LARGEST:
                    raise ValueError("vectors must have one length and scores below 2^53")
                vectors = vectors.reshape(n, -1)
                summary = summarize(vectors.astype(np.float64))
                columns = (ids, labels, vectors.astype("<i4"), summary.means, summary.deviations, part.column(3).flatten().to_numpy().astype("<i8"))
                names = ("ids", "labels", "vectors", "means", "deviations", "limits")
                yield {"slice": [part.column(4)[0].as_py()], "first_label": [labels.min()], "last_label": [labels.max()],
                       **{name: [column.tobytes()] for name, column in zip(names, columns, strict=True)}}

    dealt = rows.repartitionByRange(slices, "label", "vec_id").sortWithinPartitions("label", "vec_id")
    return map_rows(dealt.select("vec_id", "label", "vector", "limits", F.pmod(F.spark_partition_id(), F.lit(slices)).alias("slice")), run, BLOCK)


def _search(anchors: DataFrame, stored: DataFrame, slices: int, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, range, vec_id, score): the ``k`` best rows of every range, for all anchors and from each slice of the rows."""
    names = ("ids", "labels", "vectors", "means", "deviations", "limits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        best = None
        for batch in batches:
            for row in range(batch.num_rows):
                values = [column[row].as_py() for column in batch.columns]
                own, other = values[: len(names)], Block.read(*values[len(names) :])
                # The join gives all rows for one block of anchors, then those for the next.
                if best is None or best.anchors.ids.tobytes() != own[0]:
                    if best:
                        yield best.found()
                    best = Best(Block.read(*own), k)
                best.add(other, same_label)
        if best:
            yield best.found()

    asked = anchors.select(*(F.col(name).alias(f"a_{name}") for name in anchors.columns)).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    if same_label:
        meet = (F.col("a_first_label") <= F.col("last_label")) & (F.col("a_last_label") >= F.col("first_label"))
    else:
        meet = (F.col("a_first_label") != F.col("last_label")) | (F.col("a_last_label") != F.col("first_label"))
    pairs = asked.join(stored.hint("merge"), "slice").where(meet)
    return map_rows(pairs.select(*(f"a_{name}" for name in names), *names), run, "anchor_id long, range int, vec_id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256, block: int = 4096
) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label (a whole number) and embedding; ``is_anchor`` picks
    the anchors. A score is the inner product of the components times ``scale``,
    rounded down. An anchor's ``positives`` are the best other rows of its label;
    for each, its negatives are the best rows of other labels that score from
    ``least_percent`` to ``most_percent`` of the positive. Higher scores come first,
    ties go to the smaller vec_id, and rank counts from 1. Rows with a NULL vec_id or
    label, or a vector that is NULL, empty or has a NULL or non-finite component,
    take no part; repeated rows count once. An anchor without positives, or a
    positive without negatives, gives no row.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding")
    rows = vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("anchor"))
    rows = stage(rows.distinct(), "labelled_vectors")
    # Each slice of the rows keeps its own best, so there are few of them, and they grow in number only with very many rows.
    slices = 16 + (rows.count() >> 20)
    limits = lambda *values: F.array(*(F.lit(value).cast("long") for value in values))
    stored = stage(_blocks(rows.select("vec_id", "label", "vector", limits().cast("array<long>").alias("limits")), slices, block), "vector_blocks")
    anchors = rows.where("anchor").select("vec_id", "label", "vector")

    asked = stage(_blocks(anchors.withColumn("limits", limits(-LARGEST, LARGEST)), slices, block // 16), "anchor_blocks")
    near = stage(_top(_search(asked, stored, slices, positives, True), positives), "positives")

    score = F.col("score")
    # Rounded inwards: the least whole score at or above one share, the most at or below the other.
    ranges = near.select("anchor_id", "rank", (-F.floor(-score * least_percent / 100)).alias("least"), F.floor(score * most_percent / 100).alias("most"))
    by_rank = F.transform(F.sort_array(F.collect_list(F.struct("rank", "least", "most"))), lambda x: F.array(x["least"], x["most"]))
    none = F.array_repeat(limits(1, 0), positives)
    ranges = ranges.groupBy("anchor_id").agg(F.flatten(F.slice(F.concat(by_rank, none), 1, positives)).alias("limits"))
    asked = stage(_blocks(anchors.join(ranges, anchors.vec_id == ranges.anchor_id).drop("anchor_id"), slices, block // 16), "ranged_anchor_blocks")
    found = _top(_search(asked, stored, slices, negatives, False), negatives)

    chosen = near.select("anchor_id", (F.col("rank") - 1).alias("range"), F.col("vec_id").alias("positive_id"), score.alias("positive_score"))
    return found.join(chosen, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
