"""Best-fit packing of documents into training sequences, in rounds over partitions.

Every task packs its own items best-fit, largest first, and emits the bins that
are nearly full. The underfull bins become the items of the next round, dealt
over fewer tasks, until one task has held all that was left. A task holds about
``items_per_task`` items in any round, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.llm.common import map_rows, stage

BINS = "size long, items array<long>, lengths array<long>"


def cut_documents(tokens: DataFrame, capacity: int) -> DataFrame:
    """(item, doc_id, piece, start, length, ids): documents in pieces of at most ``capacity`` ids.

    Only longer documents are cut; all their pieces but the first are full.
    Documents without any id give no piece. ``ids`` are little-endian unsigned
    32-bit numbers; ``item`` tells pieces apart even where doc_id repeats, and is
    only stable once the result has been written.
    """
    n = F.expr("octet_length(ids) div 4")
    sized = tokens.select("doc_id", "ids", n.alias("n")).where("n > 0").withColumn("pieces", F.expr(f"(n + {capacity} - 1) div {capacity}"))
    pieces = sized.select("*", F.explode(F.expr("sequence(0, pieces - 1)")).alias("k")).withColumn("first", F.expr(f"n - {capacity} * (pieces - 1)"))
    placed = pieces.withColumn("start", F.expr(f"if(k = 0, 0, first + {capacity} * (k - 1))")).withColumn("length", F.expr(f"if(k = 0, first, {capacity})"))
    return placed.select(
        F.monotonically_increasing_id().alias("item"), "doc_id", F.col("k").cast("int").alias("piece"), F.col("start").cast("long").alias("start"),
        F.col("length").cast("long").alias("length"), F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"),
    )


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``sizes`` by bin: largest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        size = sizes[k]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(k)
        else:
            room, chosen = capacity, len(bins)
            bins.append([k])
        if left := room - size:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins


def _round(bins: DataFrame, capacity: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = [row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True)]
        packed = best_fit([size for size, _, _ in rows], capacity)
        for k in range(0, len(packed), 10_000):
            some = packed[k : k + 10_000]
            yield {
                "size": [sum(rows[i][0] for i in own) for own in some],
                "items": [[item for i in own for item in rows[i][1]] for own in some],
                "lengths": [[length for i in own for length in rows[i][2]] for own in some],
            }

    return map_rows(bins, run, BINS)


def pack(items: DataFrame, capacity: int, slack: int = 2, items_per_task: int = 200_000) -> DataFrame:
    """(item, sequence_id, offset) for items of 1 to ``capacity`` ids, given (item, length).

    ``item`` must be unique. A bin with at most ``slack`` free places is emitted
    at once, others go on to the next round. Rounds end when a single task has
    packed everything that was left, or when mixing the bins anew no longer
    merges one in a thousand (then hardly any two of them fit together).
    """
    left = items.select(F.col("length").alias("size"), F.array("item").alias("items"), F.array("length").alias("lengths"))
    done = []
    before = None
    while True:
        packed = stage(_round(left, capacity), "packing_round")
        done.append(packed.where(F.col("size") >= capacity - slack))
        left = packed.where(F.col("size") < capacity - slack)
        count = left.count()
        alone = before is not None and before <= items_per_task
        if count == 0 or alone or (before is not None and count > 0.999 * before):
            done.append(left)
            break
        before = count
        left = left.repartition(-(-count // items_per_task))
    bins = reduce(DataFrame.unionByName, done).select(F.array_min("items").alias("sequence_id"), "items", "lengths")
    offset = F.expr("aggregate(slice(lengths, 1, place), 0L, (a, b) -> a + b)")
    return bins.select("sequence_id", "lengths", F.posexplode("items").alias("place", "item")).select("item", "sequence_id", offset.alias("offset"))


def pack_documents(tokens: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents with their place: cut_documents' columns, sequence_id and offset.

    Every id of the input lies in exactly one sequence; sequences have no gaps.
    """
    pieces = stage(cut_documents(tokens, capacity), "pieces")
    places = pack(pieces.select("item", "length"), capacity)
    return pieces.join(places.hint("merge"), "item").drop("item")
