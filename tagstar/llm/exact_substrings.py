"""Removal of long byte strings that occur more than once in the corpus.

Suffixes are put into buckets by a short q-gram, and buckets are refined by the
bucket identifiers of later offsets: the name of 2h bytes at a place follows
from the names of h bytes there and h bytes later, and every depth reuses the
one before, until names stand for strings of the full length.

A corpus has a suffix per byte, so only those that can matter are refined. In
every string of full length one q-gram, the least by its hash, is the string's
anchor; equal strings have equal anchors at equal places. Strings whose anchor
occurs once are unique. Neighbouring strings with one anchor form a segment;
segments that are equal as a whole are settled by counting, and one copy of each
remaining segment goes to its anchor's bucket for the refinement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstar.llm.common import map_rows, small_batches, stage, whole_groups

GRAM = 32
#: Places fit into so many bits of a 64-bit word, beside the hash; longer texts are read in parts.
PLACE_BITS = 20


def _finer(names: np.ndarray, offset: int, later: np.ndarray | None = None) -> np.ndarray:
    """Names of longer strings: each from the name at a place and the name ``offset`` bytes later."""
    later = (names if later is None else later)[offset:]
    n = min(len(names), len(later))
    first, second = names[:n], later[:n]
    out = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    out += (second ^ (second >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return out


def names(text: np.ndarray, length: int) -> np.ndarray:
    """64-bit bucket identifiers of every string of ``length`` bytes, by place."""
    return longer_names((text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), length)


def longer_names(level: np.ndarray, length: int) -> np.ndarray:
    """Names of every ``length`` neighbours, from the names of single places."""
    depth, found, reach = 1, None, 0
    while True:
        if length & depth:
            found, reach = (level, depth) if found is None else (_finer(found, reach, level), reach + depth)
        if 2 * depth > length:
            return found
        level, depth = _finer(level, depth), 2 * depth


def least_places(names_: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` neighbours (of at most 2**PLACE_BITS names), the place of the least name, the first of equals."""
    mask = np.uint64((1 << PLACE_BITS) - 1)
    least = (names_ & ~mask) | np.arange(len(names_), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    return (least & mask).astype(np.int64)


def segments(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor name, first string's place, number of strings) of the segments of a text."""
    whole = np.frombuffer(text, np.uint8)
    most = 1 << PLACE_BITS
    for begin in range(0, len(text) - length + 1, most - length + 1):
        part = whole[begin : begin + most]
        grams = names(part, GRAM)
        grams ^= grams >> np.uint64(32)
        places = least_places(grams, length - GRAM + 1)
        first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        yield grams[places[first]], first + begin, np.diff(np.append(first, len(places)))


def _segments(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                out: list[list] = [[], [], [], [], [], []]
                for doc_id, text_hash, value in zip(*(batch.column(c).slice(k, 500) for c in range(3)), strict=True):
                    text = value.as_py()
                    for anchor, first, count in segments(text, length) if len(text) >= length else ():
                        ends = (first + count + length - 1).tolist()
                        equal = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), ends, strict=True)], np.uint64)
                        columns = (np.full(len(first), doc_id.as_py()), np.full(len(first), text_hash.as_py()), anchor.view(np.int64), equal.view(np.int64), first, count)
                        for column, values in zip(out, columns, strict=True):
                            column.append(values)
                if out[0]:
                    yield dict(zip(("doc", "text_hash", "anchor", "segment", "first", "strings"), map(np.concatenate, out), strict=True))

    return map_rows(docs.select("doc", "text_hash", "bytes"), run, "doc long, text_hash long, anchor long, segment long, first int, strings int")


def _cut(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted segments, from one pass over the documents that hold them."""
    places = wanted.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("anchor", "first", "strings", "crowded")).alias("places"))
    each = docs.join(places.hint("merge"), ["doc", "text_hash"]).select("doc", "text_hash", "bytes", F.explode("places").alias("x"))
    text = F.substring("bytes", F.col("x.first") + 1, F.col("x.strings") + (length - 1))
    return each.select("x.anchor", "doc", "text_hash", "x.first", "x.strings", "x.crowded", text.alias("bytes"))


def _string_names(texts: np.ndarray, strings: np.ndarray, length: int) -> np.ndarray:
    """Names of all full-length strings of segments, one segment after the other."""
    sizes = strings + (length - 1)
    out = []
    begin = 0
    for end in [*np.flatnonzero(np.diff(np.cumsum(sizes) >> 20)) + 1, len(texts)]:
        starts = np.cumsum(sizes[begin:end]) - sizes[begin:end]
        all_names = names(np.frombuffer(b"".join(texts[begin:end]), np.uint8), length)
        counts = strings[begin:end]
        out.append(all_names[np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())])
        begin = end
    return np.concatenate(out)


def _refined(cut: DataFrame, length: int) -> DataFrame:
    """(doc, text_hash, start, end) covered by strings that occur twice in a bucket, bucket by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for anchor, doc, text_hash, first, strings, texts in whole_groups(small_batches(batches, 2000)):
            named = _string_names(texts, strings.astype(np.int64), length) ^ (np.repeat(anchor, strings).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
            order = np.argsort(named)
            same = named[order[1:]] == named[order[:-1]]
            twice = np.zeros(len(named), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            found = np.flatnonzero(twice)
            if not len(found):
                continue
            ends = np.cumsum(strings)
            owner = np.searchsorted(ends, found, side="right")
            hit, at = np.unique(owner, return_index=True)
            last = np.append(at[1:], len(found)) - 1
            begin = first[hit] - (ends - strings)[hit]
            yield {"doc": doc[hit], "text_hash": text_hash[hit], "start": begin + found[at], "end": begin + found[last] + length}

    ordered = cut.select("anchor", "doc", "text_hash", "first", "strings", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return map_rows(ordered, run, SPAN)


def _counted(cut: DataFrame, length: int) -> DataFrame:
    """The same for buckets of any size: Spark counts the strings by name, wherever they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in small_batches(batches, 2000):
            anchor, doc, text_hash, first, strings, texts = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            places = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
            repeated = {"anchor": anchor, "doc": doc, "text_hash": text_hash, "first": first}
            yield {k: np.repeat(v, strings) for k, v in repeated.items()} | {"name": _string_names(texts, strings.astype(np.int64), length).view(np.int64), "place": places}

    each = map_rows(cut.select("anchor", "doc", "text_hash", "first", "strings", "bytes"), run, "anchor long, doc long, text_hash long, first int, name long, place long")
    each = stage(each, "string_names")
    twice = each.groupBy("anchor", "name").count().where("count > 1").select("anchor", "name")
    covered = each.join(twice, ["anchor", "name"]).groupBy("doc", "text_hash", "anchor", "first").agg(F.min("place").alias("a"), F.max("place").alias("b"))
    return covered.select("doc", "text_hash", (F.col("first") + F.col("a")).alias("start"), (F.col("first") + F.col("b") + length).alias("end"))


SPAN = "doc long, text_hash long, start long, end long"


def repeated_spans(docs: DataFrame, length: int, crowd: int = 20_000) -> DataFrame:
    """(doc, text_hash, start, end): bytes covered by strings of ``length`` that start in two places.

    Needs columns doc, text_hash and bytes. Spans of a document may overlap. A
    bucket with over ``crowd`` different segments is counted by Spark over many
    tasks instead of being refined in one; both ways are exact.
    """
    found = stage(_segments(docs, length), "segments")
    shared = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("segment").alias("a"), F.max("segment").alias("b")).where("n > 1")
    shared = shared.select("anchor", (F.col("a") != F.col("b")).alias("mixed"), (F.col("n") > crowd).alias("crowded"))
    # Written first, so that the join reads both sides from shuffles and Spark can split a crowded anchor.
    found = stage(found.join(stage(shared, "shared_anchors").hint("merge"), "anchor"), "shared_segments")
    place = F.struct("doc", "text_hash", "first", "strings", "mixed", "crowded")
    copies = stage(found.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), F.min(place).alias("x")), "segment_copies")
    whole = found.join(copies.where("copies > 1").select("anchor", "segment").hint("merge"), ["anchor", "segment"])
    whole = whole.select("doc", "text_hash", F.col("first").cast("long").alias("start"), (F.col("first").cast("long") + F.col("strings") + (length - 1)).alias("end"))
    cut = stage(_cut(docs, copies.select("anchor", "x.*").where("mixed"), length), "segment_texts")
    return whole.unionByName(_refined(cut.where("not crowded"), length)).unionByName(_counted(cut.where("crowded"), length))


def without_spans(text: Column, spans: Column) -> Column:
    """(kept, n_spans): ``text`` without the spans, and how many separate runs they form."""
    start = F.struct(F.lit(b"").alias("kept"), F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("n_spans"))

    def step(a: Column, x: Column) -> Column:
        begin = F.greatest(a["at"], F.lit(0))
        gap = F.substring(text, (begin + 1).cast("int"), F.greatest(x["start"] - begin, F.lit(0)).cast("int"))
        return F.struct(F.concat(a["kept"], gap).alias("kept"), F.greatest(a["at"], x["end"]).alias("at"), (a["n_spans"] + (x["start"] > a["at"]).cast("long")).alias("n_spans"))

    def finish(a: Column) -> Column:
        rest = F.substring(text, (a["at"] + 1).cast("int"), F.length(text))
        return F.struct(F.concat(a["kept"], rest).alias("kept"), a["n_spans"].alias("n_spans"))

    whole = F.struct(text.alias("kept"), F.lit(0).cast("long").alias("n_spans"))
    return F.when(F.size(F.coalesce(spans, F.array())) > 0, F.aggregate(F.array_sort(spans), start, step, finish)).otherwise(whole)


def remove_repeats(docs: DataFrame, length: int = 400, crowd: int = 20_000) -> DataFrame:
    """(doc_id, bytes, kept, n_spans): every text as UTF-8 bytes, and what is left of it.

    Each byte covered by a string of ``length`` bytes that also starts anywhere
    else, the same document included, is removed; strings are judged on the input.
    So all copies of a passage go, and ``kept`` need not be valid UTF-8. A NULL
    text is empty. Rows that repeat entirely are copies of each other. ``crowd`` is
    that of ``repeated_spans``.
    """
    raw = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc"), F.xxhash64("text").alias("text_hash"), raw.alias("bytes"))
    spans = repeated_spans(keyed.drop("doc_id"), length, crowd).groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = keyed.join(spans.hint("merge"), ["doc", "text_hash"], "left")
    return joined.select("doc_id", "bytes", without_spans(F.col("bytes"), F.col("spans")).alias("x")).select("doc_id", "bytes", "x.*")
