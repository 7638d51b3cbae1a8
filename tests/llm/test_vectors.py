"""Vector codes and hard negatives against plain versions, over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagstar.llm import hard_negatives, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, score string, codes string"


@pytest.fixture(scope="module")
def rows():
    """Three hundred vectors around ten centres: many exact copies, unsound ones, NULL labels and columns with clashing names."""
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (10, 24))
    values = centres[np.arange(300) % 10] + rng.normal(0, 0.05, (300, 24))
    values[40:120] = values[3]
    found = [(k, [float(x) for x in np.float32(value)], None if k % 50 == 9 else k % 4, "extra", "extra") for k, value in enumerate(values)]
    unsound = [None, [], [float("nan")] * 24, [float("inf")] + [0.0] * 23, [None] + [0.0] * 23]
    return found + [(300 + k, value, 1, None, None) for k, value in enumerate(unsound)]


def _sound(rows):
    return [row for row in rows if row[1] and all(x is not None and np.isfinite(x) for x in row[1])]


def _plain_codes(rows, parts, entries, rounds, scale):
    rows = sorted(_sound(rows), key=lambda row: row[0])
    values = np.floor(np.array([row[1] for row in rows]) * scale).astype(int).reshape(len(rows), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()

    def assign():
        apart = ((values[:, :, None] - books[None]) ** 2).sum(3)
        return apart.argmin(2), apart.min(2).sum(1)

    for _ in range(rounds):
        near, _ = assign()
        for part in range(parts):
            for entry in range(books.shape[1]):
                own = near[:, part] == entry
                if own.any():
                    books[part, entry] = values[own, part].sum(0) // own.sum()
    near, error = assign()
    return {row[0]: (bytes(codes.astype("u1")), int(e)) for row, codes, e in zip(rows, near, error, strict=True)}, books


@pytest.mark.parametrize(("entries", "rounds"), [(16, 6), (5, 1), (16, 0), (250, 3)])
def test_codes_equal_full_rescans(spark, rows, entries, rounds):
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), 4, entries, rounds, 1000)
    want, want_books = _plain_codes(rows, 4, entries, rounds, 1000)
    assert {row.vec_id: (bytes(row.codes), row.error) for row in coded.collect()} == want
    assert (books == want_books).all()


def test_decoded_vectors_lie_as_far_off_as_the_error_says(spark, rows):
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS), 4, scale=1000)
    back = {row.vec_id: row.embedding for row in vector_codes.decode_vectors(coded, books, 1000).collect()}
    given = {row[0]: np.floor(np.array(row[1]) * 1000) for row in _sound(rows)}
    assert {row.vec_id: row.error for row in coded.collect()} == {k: round(((np.array(back[k]) * 1000 - v) ** 2).sum()) for k, v in given.items()}


def test_codes_of_nothing_and_of_uneven_vectors(spark):
    coded, books = vector_codes.encode_vectors(spark.createDataFrame([(1, None, 1, "", "")], VECTORS))
    assert coded.collect() == [] and books.size == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes.encode_vectors(spark.createDataFrame([(1, [1.0] * 8, 1, "", ""), (2, [1.0] * 16, 1, "", "")], VECTORS))


def _plain_negatives(rows):
    rows = [row for row in _sound(rows) if row[2] is not None]
    ids, labels = np.array([row[0] for row in rows]), np.array([row[2] for row in rows])
    values = np.floor(np.array([row[1] for row in rows]) * 256).astype(int)
    for a in np.flatnonzero(ids % 10 == 0):
        scores = values @ values[a]
        order = [k for k in np.lexsort((ids, -scores)) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            near = [k for k in order if labels[k] != labels[a] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            for rank, k in enumerate(near[:10], 1):
                yield tuple(map(int, (ids[a], ids[p], rank, ids[k], scores[p], scores[k])))


@pytest.mark.parametrize("block", [16, 4096])
def test_negatives_equal_a_full_comparison(spark, rows, block):
    repeated = spark.createDataFrame(rows + rows[:30], VECTORS).repartition(4)
    got = [tuple(row) for row in hard_negatives.mine(repeated, F.col("vec_id") % 10 == 0, block=block).collect()]
    want = list(_plain_negatives(rows))
    assert len(want) > 100 and sorted(got) == sorted(want)


def test_no_negatives_without_rows_or_positives(spark, rows):
    anchor = F.col("vec_id") == 0
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS), anchor).collect() == []
    assert hard_negatives.mine(spark.createDataFrame([rows[0], rows[1]], VECTORS), anchor).collect() == []


def test_segment_bounds_hold_and_exclude_pairs():
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(0, 100, (60, 1)) + rng.normal(0, 5, (60, 40)))
    exact = values @ values.T
    segments = hard_negatives.summarize(values)
    for _ in range(hard_negatives.LEVELS):
        centre = segments.length * segments.means @ segments.means.T
        spread = segments.deviations @ segments.deviations.T
        assert (np.abs(exact - centre) <= spread + hard_negatives.SLACK).all()
        assert (centre + spread < np.sort(exact, 1)[:, -5:-4]).mean() > 0.5
        segments = segments.merged()
