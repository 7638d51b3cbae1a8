"""Mixing sources: targets against a plain version, whole words taken, and shares that hold along the mix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagstar.llm import mixing

DOCS = "doc_id long, text string, source string, size string, slot int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one source with most rows, a tiny one, one without words, NULLs, repeated rows and clashing column names."""
    sizes = [(k, 1 + k * k % 37, "big") for k in range(900)] + [(1000 + k, 5 + k % 9, "mid") for k in range(150)]
    sizes += [(2000, 3, "tiny"), (2001, 4000, "long"), (2002, 0, "none"), (2003, 12, None), (2003, 12, None), (2004, 2, ""), (None, 8, "mid")]
    found = [(doc_id, " ".join(["w"] * size), source, "extra", 1) for doc_id, size, source in sizes]
    return [*found, (2005, None, "mid", None, None), (2006, "\x0b \t\n", "big", None, None)]


def _plain_targets(sizes, weights, most):
    total, capped = sum(sizes.values()), set()
    while True:
        level = (total - sum(most * sizes[s] for s in capped)) / sum(weights[s] for s in sizes if s not in capped)
        above = {s for s in sizes if s not in capped and weights[s] * level > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in capped else weights[s] * level for s in sizes}
        capped |= above


def test_sources_give_their_targets(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    counted = mixing.count_words(docs)
    sources = mixing.with_targets(mixing.cycle_weights(mixing.source_sizes(counted), (1, 2, 3)), 3)
    found = {row.source_key: row for row in sources.collect()}
    order = ["=", "=big", "=long", "=mid", "=none", "=tiny", "~"]
    assert {key: row.weight for key, row in found.items()} == {key: k % 3 + 1 for k, key in enumerate(order)}
    want = _plain_targets({key: row.source_size for key, row in found.items()}, {key: row.weight for key, row in found.items()}, 3)
    assert {key: row.target for key, row in found.items()} == pytest.approx(want)

    read = mixing.mix(counted, sources, block_words=16)
    words = {row.source_key: row.n for row in read.groupBy("source_key").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("n")).collect()}
    assert words == {key: int(target + 1e-9) for key, target in want.items() if target >= 1}
    # Every word of a document is read as often as its source is begun, the last time perhaps not.
    turns = {key: want[key] / found[key].source_size for key in words}
    sizes = {row.row: row["size"] for row in counted.collect()}
    times = {}
    for row in read.collect():
        assert 0 <= row.first_word < row.end_word <= sizes[row.row]
        for word in range(row.first_word, row.end_word):
            times[row.source_key, row.row, word] = times.get((row.source_key, row.row, word), 0) + 1
    assert all(turns[key] - 1 <= n <= turns[key] + 1 for (key, _, _), n in times.items())
    assert max(times.values()) <= 3


def test_shares_hold_along_the_mix(spark):
    needs = spark.createDataFrame([("a", 700), ("b", 250), ("c", 49), ("d", 1)], "source_key string, slots long")
    found = mixing.schedule(needs).orderBy("slot", "source_key").collect()
    assert len(found) == 1000
    for key, slots in (("a", 700), ("b", 250), ("c", 49), ("d", 1)):
        own = [row.place for row in found if row.source_key == key]
        assert own == list(range(slots))
        for k in range(0, 1000, 100):
            assert abs(sum(row.source_key == key for row in found[k : k + 100]) - slots / 10) <= 3


def test_order_does_not_depend_on_partitions(spark, rows):
    def run(parts):
        counted = mixing.count_words(spark.createDataFrame(rows, DOCS).repartition(parts))
        sources = mixing.with_targets(mixing.cycle_weights(mixing.source_sizes(counted), (3, 1)), 2)
        return sorted(map(str, mixing.mix(counted, sources, 64).drop("row").collect()))

    assert run(2) == run(5)


def test_mix_of_nothing(spark):
    for docs in ([], [(1, None, "a", "", 1)]):
        counted = mixing.count_words(spark.createDataFrame(docs, DOCS))
        sources = mixing.with_targets(mixing.cycle_weights(mixing.source_sizes(counted), (1, 2)), 3)
        assert mixing.mix(counted, sources).collect() == []
        assert [row.target for row in sources.collect()] == [0.0] * len(docs)
