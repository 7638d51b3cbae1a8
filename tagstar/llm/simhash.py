"""Near-duplicate groups from SimHash fingerprints and an index of positional bytes.

A fingerprint has eight bytes. Two that differ in at most three bits agree in at
least five bytes at the same positions, so the index lists fingerprints under
every choice of five positional bytes (56 keys each), and every pair found under
a key has reached that count. The pairs are then verified by their differing
bits. Under one key only three bytes can differ, which bounds a list to 2**24
fingerprints whatever the corpus holds; equal fingerprints are merged first.
Each list links its members as trees, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstar.llm.common import map_rows, stage, whole_groups
from tagstar.operators.clusters import connected_components

#: Masks of the 56 choices of five of the eight bytes.
FIVE_BYTES = np.array([sum(0xFF << 8 * k for k in chosen) for chosen in combinations(range(8), 5)], np.uint64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits, each set where over half the hashes of the word shingles have it; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist(), strict=True)], "<u8")
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        counts += np.unpackbits(hashes[k : k + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of every document, A-Z lower-cased, words parted by ASCII white space.

    Shorter texts are one shingle; texts that are NULL or without words get 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {"doc_id": batch.column(0), "fingerprint": [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]}

    return map_rows(docs.select("doc_id", F.col("text").cast("binary")), run, "doc_id long, fingerprint long")


def _near(prints: np.ndarray, one: np.uint64, bits: int) -> np.ndarray:
    return np.bitwise_count(prints ^ one) <= bits


def _tree(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Edges that connect what is linked among distinct fingerprints, one fewer than each group's size."""
    edges = []
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _near(rest, one, bits)
            if near.any():
                found, rest = rest[near], rest[~near]
                edges += [(int(one), int(x)) for x in found]
                reached += list(found)
    return edges


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges (a, b) between distinct fingerprints that differ in at most ``max_bits`` (3 or fewer) bits.

    Not every pair has an edge, but every linked pair is connected by edges.
    """
    if max_bits > 3:
        raise ValueError("five shared bytes are only certain for at most three differing bits")

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        choice = np.arange(len(FIVE_BYTES), dtype=np.uint64)
        for batch in batches:
            for k in range(0, batch.num_rows, 20_000):
                own = batch.column(0).slice(k, 20_000).to_numpy().view(np.uint64)
                masked = own[:, None] & FIVE_BYTES
                # The bytes left out are zero, so the choice's number tells keys of different choices apart.
                keys = (masked * np.uint64(0x9E3779B97F4A7C15)) ^ (choice << np.uint64(1))
                yield {"key": keys.ravel().view(np.int64), "fingerprint": np.repeat(own, len(FIVE_BYTES)).view(np.int64)}

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for keys, own in whole_groups(batches):
            own = own.view(np.uint64)
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(first, len(keys)))
            two = first[sizes == 2]
            two = two[np.bitwise_count(own[two] ^ own[two + 1]) <= max_bits]
            edges = np.array([edge for a, n in zip(first[sizes > 2], sizes[sizes > 2], strict=True) for edge in _tree(own[a : a + n], max_bits)], np.uint64).reshape(-1, 2)
            yield {"a": np.concatenate([own[two], edges[:, 0]]).view(np.int64), "b": np.concatenate([own[two + 1], edges[:, 1]]).view(np.int64)}

    index = map_rows(prints.select("fingerprint"), postings, "key long, fingerprint long")
    return map_rows(index.repartition("key").sortWithinPartitions("key"), link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id reachable over links, the document's
    own included. Rows with a NULL doc_id are left out; repeated rows stay.
    """
    prints = stage(fingerprints(docs.where("doc_id is not null"), shingle_words), "fingerprints")
    firsts = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint_firsts")
    groups = connected_components(links(firsts, max_bits)).withColumnRenamed("node", "fingerprint")
    smallest = groups.join(firsts, "fingerprint").groupBy("component").agg(F.min("first_id").alias("smallest"))
    linked = groups.join(smallest, "component").select("fingerprint", "smallest")
    labels = firsts.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first_id").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: each group keeps the one with the smallest doc_id.

    Of rows with equal doc_id one stays. Rows without a doc_id all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    rows = docs.where("doc_id is not null").select("doc_id", F.struct(*docs.columns).alias("row"))
    kept = rows.join(firsts.hint("merge"), F.col("doc_id") == F.col("_first")).withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")))
    return kept.where("copy = 1").select("row.*").unionByName(docs.where("doc_id is null"))
