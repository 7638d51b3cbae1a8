"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

A folder written here holds two Parquet tables:

* ``vocabulary`` (rank, id): ids by falling corpus frequency, so that the most
  frequent 256 ids take one byte each and the next 65,280 two;
* ``blocks``: runs of whole documents in ascending doc_id order. ``control`` has
  a byte for every four ids, two bits each for their number of bytes less one;
  ``data`` has the bytes of the ranks, lowest first. ``shard`` numbers the files
  in document order and ``start`` counts the ids before the block in its shard.

The control bytes stand apart from the data, so a block is decoded with one
table lookup for all lengths and one gather for all ranks, without a loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstar.llm.common import map_rows, small_batches

#: Bytes of each of the four ids that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = extra
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    each = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.sum(1, dtype=np.uint8).tobytes(), each[np.arange(4) <= extra[:, None]].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack_ranks`` packed."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data + bytes(3), np.uint8)
    ranks = raw[starts].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        ranks |= np.where(lengths > k, raw[starts + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return ranks


def _frequencies(tokens: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(0, np.int64)
        for batch in small_batches(batches, 500):  # a count has a place for every id, too many to fill for each document
            own = np.bincount(np.frombuffer(b"".join(filter(None, batch.column(0).to_pylist())), "<u4"))
            if len(own) > len(counts):
                own, counts = counts, own
            counts[: len(own)] += own
        seen = np.flatnonzero(counts)
        yield {"id": seen, "n": counts[seen]}

    return map_rows(tokens.select("ids"), run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(tokens: DataFrame, path: str, shard_bytes: int = 32 << 20, block_ids: int = 1 << 18) -> None:
    """Write (doc_id, ids) in ascending doc_id order to a new folder ``path``.

    ``ids`` are little-endian unsigned 32-bit numbers. The work is dealt by
    ranges of doc_id, about ``shard_bytes`` of ids to a file. The ranking comes
    from all ids and has a row per distinct id, so its size is bounded by the
    vocabulary, not by the corpus. Rows with equal doc_id stay side by side;
    NULL ids count as none; an empty table gives an empty folder of tables.
    """
    spark = tokens.sparkSession
    ranked = [row.id for row in _frequencies(tokens).orderBy(F.desc("n"), "id").select("id").collect()]
    spark.createDataFrame([(k, i) for k, i in enumerate(ranked)], "rank long, id long").coalesce(1).write.parquet(f"{path}/vocabulary")
    rank_of = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank_of[np.array(ranked, np.int64)] = np.arange(len(ranked), dtype=np.uint32)
    total = tokens.agg(F.sum(F.length("ids"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        start = block = 0
        held: list[tuple[int | None, bytes]] = []
        held_bytes = 0

        def coded(shard: int) -> dict:
            ids = np.frombuffer(b"".join(value for _, value in held), "<u4")
            control, data = pack_ranks(rank_of[ids])
            return {"shard": [shard], "block": [block], "start": [start], "n_ids": [len(ids)], "doc_ids": [[doc_id for doc_id, _ in held]],
                    "lengths": [[len(value) // 4 for _, value in held]], "control": [control], "data": [data]}

        for batch in batches:
            for doc_id, ids, shard in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                held.append((doc_id, ids or b""))
                held_bytes += len(held[-1][1])
                if held_bytes >= 4 * block_ids:
                    yield coded(shard)
                    start, block, held, held_bytes = start + held_bytes // 4, block + 1, [], 0
        if held:
            yield coded(shard)

    ordered = tokens.select("doc_id", "ids").repartitionByRange(total // shard_bytes + 1, "doc_id").sortWithinPartitions("doc_id")
    map_rows(
        ordered.withColumn("shard", F.spark_partition_id()), run,
        "shard int, block int, start long, n_ids long, doc_ids array<long>, lengths array<long>, control binary, data binary",
    ).write.option("compression", "zstd").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in a folder of token files.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    ranked = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").select("id").collect()
    id_of = np.array([row.id for row in ranked], "<u4")
    blocks = spark.read.parquet(f"{path}/blocks")
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, n_ids, doc_ids, lengths, control, data = (batch.column(k)[row].as_py() for k in range(6))
                ids = id_of[unpack_ranks(control, data, n_ids)] if n_ids else id_of[:0]
                ends = np.cumsum(np.array(lengths, np.int64))
                starts = ends - lengths
                yield {"doc_id": doc_ids, "start": starts + first, "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]}

    # One row per file: small enough for every executor at any corpus size.
    placed = blocks.join(F.broadcast(firsts), "shard")
    return map_rows(
        placed.select((F.col("start") + F.col("first")).alias("first"), "n_ids", "doc_ids", "lengths", "control", "data"),
        run, "doc_id long, start long, ids binary",
    )
