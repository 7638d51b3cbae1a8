"""Short codes for vectors: every part of a vector is named by the nearest entry of a codebook.

Codebooks are learned by Lloyd's rounds over all vectors: assign every part to its
nearest entry, then move each entry to the mean of its parts. A round keeps every
part's entry and its exact distance. Where that entry stayed in place, the others
that stayed can't have become nearer, so only entries that moved are compared with
the kept distance; where it moved, all are compared. All numbers are integers, so
results do not depend on how the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.llm.common import finite, map_rows
from tagstar.session import drop_own_table, fresh_dir

#: Parts of larger components could have distances beyond 64 bits.
LARGEST = 1 << 28


def to_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Every component times ``scale``, rounded down."""
    found = np.floor(vectors.astype(np.float64) * scale)
    if found.size and np.abs(found).max() >= LARGEST:
        raise ValueError(f"components must lie within {LARGEST // scale}")
    return found.astype(np.int64)


def nearest_entries(values: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each row of ``values``, and its squared distance; ties go to the lower index.

    ``near`` and ``distance`` hold for the codebook before the entries in ``moved`` changed.
    """

    def least(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        apart = ((values[rows, None] - book[None, entries]) ** 2).sum(2)
        best = apart.argmin(1)
        return entries[best], apart[np.arange(len(rows)), best]

    near, distance = near.copy(), distance.copy()
    changed = np.flatnonzero(moved)
    rescanned, settled = np.flatnonzero(moved[near]), np.flatnonzero(~moved[near])
    if len(settled) and len(changed):
        entry, apart = least(settled, changed)
        better = (apart < distance[settled]) | ((apart == distance[settled]) & (entry < near[settled]))
        near[settled[better]], distance[settled[better]] = entry[better], apart[better]
    if len(rescanned):
        near[rescanned], distance[rescanned] = least(rescanned, np.arange(len(book)))
    return near, distance


def _matrix(column: pa.Array, kind: str, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1)


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` with the nearest entries and distances of their parts; the first row of a batch has the sums of all its parts by entry."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            values = _matrix(batch.column(2), "<i4", n).reshape(n, parts, width).astype(np.int64)
            near, distances = _matrix(batch.column(3), "u1", n).astype(np.int64), _matrix(batch.column(4), "<i8", n)
            found = [nearest_entries(values[:, p], books[p], moved[p], near[:, p], distances[:, p]) for p in range(parts)]
            near, distances = (np.stack(columns, 1) for columns in zip(*found, strict=True))
            sums = np.zeros((parts, entries, width + 1), np.int64)
            for p in range(parts):
                np.add.at(sums[p], near[:, p], np.concatenate([values[:, p], np.ones((n, 1), np.int64)], 1))
            yield {
                "vec_id": batch.column(0), "label": batch.column(1), "values": batch.column(2),
                "codes": [row.tobytes() for row in near.astype("u1")], "distances": [row.tobytes() for row in distances],
                "error": distances.sum(1), "sums": [sums.ravel(), *[None] * (n - 1)],
            }

    kind = rows.schema["label"].dataType.simpleString()
    return map_rows(rows, run, f"vec_id long, label {kind}, values binary, codes binary, distances binary, error long, sums array<long>")


def _integer_rows(vectors: DataFrame, width: int, parts: int, scale: int) -> DataFrame:
    """(vec_id, label, values, codes, distances) before the first round, which compares all entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            column = batch.column(2)
            if (np.diff(column.offsets.to_numpy()) != width).any():
                raise ValueError(f"vectors must all have {width} components")
            values = to_integers(column.flatten().to_numpy().reshape(-1, width), scale).astype("<i4")
            yield {"vec_id": batch.column(0), "label": batch.column(1), "values": [row.tobytes() for row in values]}

    kind = vectors.schema["label"].dataType.simpleString()
    rows = map_rows(vectors, run, f"vec_id long, label {kind}, values binary")
    empty = lambda size: F.lit(bytes(size * parts))
    return rows.select("*", empty(1).alias("codes"), empty(8).alias("distances"))


def _moved_to_means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry at the mean of its parts, rounded down; one without parts stays."""
    totals = assigned.where("sums IS NOT NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    sums = np.zeros(books[..., 0].size * (books.shape[2] + 1), np.int64)
    sums[[row.pos for row in totals]] = [row.total for row in totals]
    sums = sums.reshape(*books.shape[:2], -1)
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to (parts x entries x components).

    ``vectors`` has vec_id, label and embedding; the table returned has vec_id,
    label, codes (an entry's index a byte, in part order) and error, the squared
    distance between the vector's integers and their entries. Codebooks start as
    the parts of the ``entries`` vectors with the smallest vec_id. Vectors that are
    NULL, empty or hold a NULL or non-finite component take no part; repeated rows
    count each time; without vectors both results are empty. Vectors of different
    lengths, or that ``parts`` doesn't divide, stop the job.
    """
    spark = vectors.sparkSession
    kept = vectors.where(finite("embedding")).select("vec_id", "label", "embedding")
    first = [row.embedding for row in kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()]
    width = len(first[0]) if first else 0
    if width % parts or any(len(vector) != width for vector in first):
        raise ValueError(f"vectors must have one length that {parts} divides")
    books = to_integers(np.array(first), scale).reshape(len(first), parts, -1).transpose(1, 0, 2) if first else np.zeros((parts, 0, 0), np.int64)
    rows, path = _integer_rows(kept, width, parts, scale), None
    moved = np.ones(books.shape[:2], bool)
    for number in range(rounds + 1):
        before, path = path, fresh_dir(spark, "vector_codes")
        _assigned(rows, books, moved).write.option("compression", "zstd").parquet(path)
        rows = spark.read.parquet(path)
        if before:
            drop_own_table(spark, before)
        if number == rounds or not first:
            break
        new = _moved_to_means(rows, books)
        moved = (new != books).any(2)
        books = new
        if not moved.any():
            break
        rows = rows.select("vec_id", "label", "values", "codes", "distances")
    return rows.select("vec_id", "label", "codes", "error"), books


def decode_vectors(coded: DataFrame, books: np.ndarray, scale: int = 4096) -> DataFrame:
    """(vec_id, embedding): the codebook entries that the codes of :func:`encode_vectors` name, in the vectors' own scale."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            codes = _matrix(batch.column(1), "u1", batch.num_rows) if batch.num_rows else np.zeros((0, len(books)), np.uint8)
            values = books[np.arange(len(books)), codes].reshape(len(codes), -1) / scale
            yield {"vec_id": batch.column(0), "embedding": list(values)}

    return map_rows(coded.select("vec_id", "codes"), run, "vec_id long, embedding array<double>")
