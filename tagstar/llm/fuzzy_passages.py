"""Passages that documents share, small edits included.

Seeds are runs of five words, chosen by content, so that equal passages have equal
seeds: every run with a low hash, which an edit elsewhere cannot change, and the one
with the least hash where neighbours have none. Every seed is matched with its first
holder in the corpus only, never with all of them, so a passage in a third of
all documents gives one match a seed and document. A passage made of frequent lines
has seeds with different first holders; there, runs of neighbouring seeds are matched
with their own first holders, which have the lines in the same order. The matches of two documents
are chained in order, with costs for gaps, through a Fenwick tree; then the words
under each chain are aligned, and the stretches that are at least 80 % equal are
the passages.

Gaps and compared regions are counted in words, so long words and scripts with few
spaces are treated alike. Places in results are byte offsets in the UTF-8 text.
Letters A to Z count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstar.llm.common import map_rows, passing_tables, per_process, small_batches, stage, whole_groups
from tagstar.llm.exact_substrings import PLACE_BITS, least_places, longer_names, without_spans
from tagstar.session import materialize

SEED_WORDS = 5
#: One seed at least is chosen among so many neighbours; any equal run of SEED_WORDS + SPACING - 1 words has one in common.
SPACING = 16
#: Runs with a hash below this, a quarter of all, are seeds whatever their neighbours are.
LOW = np.uint64(1 << 62)
#: Seeds that begin within so many words of each other are matched as runs; the longest leaves room for the first seed of a short passage.
RUN_WORDS = (12, 24, 40)
#: Words around a chain that are aligned as well: more than lie between two seeds.
MARGIN = 60
#: A chain ends where the next match lies more words further on than this in either text.
MOST_GAP = 60
#: What a match gains, and what each word between two matches costs in either text.
MATCH_GAIN = 50.0
GAP_COST = 0.5
#: What a differing word costs at most against an equal one; stretches that gain are then at least 80 % equal.
DIFFERENCE = 4

#: (first in a, end in a, first in b, end in b) of words that are equal in both.
Block = tuple[int, int, int, int]


def word_edges(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text, given as bytes, begin and end."""
    white = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], white, [True]]).view(np.int8)))
    return edges[::2], edges[1::2]


class WordNames:
    """64-bit names of a text's words, computed for all words at once."""

    def __init__(self) -> None:
        self.values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        base = 0x9E3779B97F4A7C15
        self.powers = np.cumprod(np.full(size, base, np.uint64))
        self.inverse = np.cumprod(np.full(size, pow(base, -1, 1 << 64), np.uint64))

    def __call__(self, text: bytes) -> np.ndarray:
        """Names of the words: polynomials in their bytes, moved to place zero."""
        if len(text) > len(self.powers):
            self._grow(2 * len(text))
        raw = np.frombuffer(text.lower(), np.uint8)
        starts, ends = word_edges(raw)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[raw] * self.powers[: len(raw)])])
        found = (sums[ends] - sums[starts]) * self.inverse[starts]
        return found ^ (found >> np.uint64(32))


def seeds(text: bytes, words: WordNames) -> tuple[np.ndarray, np.ndarray]:
    """(name, number of its first word) of the seeds of a text."""
    names = words(text)
    if len(names) < SEED_WORDS:
        return names[:0], np.zeros(0, np.int64)
    grams = longer_names(names, SEED_WORDS)
    grams ^= grams >> np.uint64(32)
    span = min(SPACING, len(grams))
    most = 1 << PLACE_BITS
    least = [least_places(grams[k : k + most], span) + k for k in range(0, len(grams) - span + 1, most - span + 1)]
    places = np.unique(np.concatenate([np.flatnonzero(grams < LOW), *least]))
    return grams[places], places


def chains(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(first x, last x, first y, last y) of chains of two or more matches that ascend in both texts.

    A match gains MATCH_GAIN and pays for the distance from the one before.
    The cost is a sum over both texts, so the best predecessor is a prefix maximum
    over y, which a Fenwick tree keeps while x ascends.
    """
    if len(x) < 2:
        return []
    order = np.lexsort((-y, x))
    ranks = (np.searchsorted(np.unique(y), y) + 1)[order].tolist()
    xs, ys = x[order].tolist(), y[order].tolist()
    size = max(ranks)
    tree: list[tuple[float, int]] = [(0.0, -1)] * (size + 1)
    score, before = [0.0] * len(xs), [-1] * len(xs)
    for i, rank in enumerate(ranks):
        best, k = (0.0, -1), rank - 1
        while k:
            best, k = max(best, tree[k]), k & (k - 1)
        cost = GAP_COST * (xs[i] + ys[i])
        j = best[1]
        if j >= 0 and best[0] > cost and xs[i] - xs[j] <= MOST_GAP and ys[i] - ys[j] <= MOST_GAP:
            score[i], before[i] = MATCH_GAIN + best[0] - cost, j
        else:
            score[i] = MATCH_GAIN
        entry, k = (score[i] + cost, i), rank
        while k <= size:
            if entry > tree[k]:
                tree[k] = entry
            k += k & -k
    used = [False] * len(xs)
    found = []
    for i in sorted(range(len(xs)), key=score.__getitem__, reverse=True):
        last, first, count = i, i, 0
        while i >= 0 and not used[i]:
            used[i], first, count, i = True, i, count + 1, before[i]
        if count > 1:
            found.append((xs[first], xs[last], ys[first], ys[last]))
    return found


def aligned(a: list[bytes], b: list[bytes], look: int = 25) -> Iterator[Block]:
    """Stretches of equal words, in order.

    After a difference the two go on at the nearest place where two words in a
    row are equal again, at most ``look`` words further on in either. Single
    words between two replaced ones count where they are equal.
    """
    a_pairs, b_pairs = list(pairwise(a)), list(pairwise(b))
    i = j = 0
    while i < len(a) and j < len(b):
        begin = i
        while a[i : i + 16] == b[j : j + 16] and i + 16 <= len(a) and j + 16 <= len(b):
            i, j = i + 16, j + 16
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        if i > begin:
            yield begin, i, j - (i - begin), j
        nearest, skip = 2 * look + 1, (look, look)
        ahead = b_pairs[j : j + look + 1]
        own = a_pairs[i : i + look + 1]
        if not set(ahead).isdisjoint(own):
            for step, pair in enumerate(own):
                if step >= nearest:
                    break
                if pair in ahead and step + ahead.index(pair) < nearest:
                    nearest, skip = step + ahead.index(pair), (step, ahead.index(pair))
        for k in range(1, min(*skip, len(a) - i, len(b) - j)):
            if a[i + k] == b[j + k]:
                yield i + k, i + k + 1, j + k, j + k + 1
        i, j = i + skip[0], j + skip[1]


def stretches(blocks: list[Block], difference: int) -> Iterator[list[Block]]:
    """``blocks`` in stretches that gain most when a differing word costs ``difference``.

    A stretch ends where it has lost all it gained, or 25 differing words' worth.
    """
    first = 0
    while first < len(blocks):
        gain = best = 0
        end = first + 1
        for k in range(first, len(blocks)):
            a0, a1, b0, b1 = blocks[k]
            if k > first:
                gain -= difference * max(a0 - blocks[k - 1][1], b0 - blocks[k - 1][3])
                if gain <= 0 or best - gain > 25 * difference:
                    break
            gain += a1 - a0
            if gain >= best:
                best, end = gain, k + 1
        yield blocks[first:end]
        first = end


def passages(blocks: list[Block], cost: int = 1) -> Iterator[tuple[int, int, int, int, int]]:
    """(first in a, end in a, first in b, end in b, equal words) of stretches at least 80 % equal.

    Edits may lie densely near an end as long as the whole is equal enough. A
    stretch that is not is parted anew, with a higher cost for differing words.
    """
    for part in stretches(blocks, cost):
        (a0, _, b0, _), (_, a1, _, b1) = part[0], part[-1]
        equal = sum(end - first for first, end, _, _ in part)
        if 5 * equal >= 4 * max(a1 - a0, b1 - b0):
            yield a0, a1, b0, b1, equal
        elif cost < DIFFERENCE:
            yield from passages(part, 2 * cost)


def compare(a: bytes, b: bytes, i: int, j: int, least_words: int = 1) -> Iterator[tuple[int, int, int, int, int]]:
    """(start in a, end in a, start in b, end in b, equal words) of the passages around and after two equal seeds.

    Passages have ``least_words`` equal words or more. The seeds begin with word ``i`` of ``a`` and word ``j`` of ``b``.
    """
    a_words, b_words = a.lower().split(), b.lower().split()
    before = [(i - i1, i - i0, j - j1, j - j0) for i0, i1, j0, j1 in aligned(a_words[:i][::-1], b_words[:j][::-1])]
    after = [(i + i0, i + i1, j + j0, j + j1) for i0, i1, j0, j1 in aligned(a_words[i:], b_words[j:])]
    found = [passage for passage in passages(before[::-1] + after) if passage[4] >= least_words]
    if found:
        (a_starts, a_ends), (b_starts, b_ends) = (word_edges(np.frombuffer(text, np.uint8)) for text in (a, b))
        for i0, i1, j0, j1, equal in found:
            yield int(a_starts[i0]), int(a_ends[i1 - 1]), int(b_starts[j0]), int(b_ends[j1 - 1]), equal


def _seed_table(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        words = per_process(("word names",), WordNames)
        for batch in small_batches(batches, 1000):
            found = [seeds(text.as_py(), words) for text in batch.column(2)]
            counts = [len(places) for _, places in found]
            doc, text_hash = (np.repeat(batch.column(k).to_numpy(), counts) for k in range(2))
            yield {"seed": np.concatenate([names for names, _ in found]).view(np.int64), "doc": doc, "text_hash": text_hash, "start": np.concatenate([places for _, places in found])}

    return map_rows(docs.select("doc", "text_hash", "bytes"), run, "seed long, doc long, text_hash long, start int")


def seed_runs(group: np.ndarray, seed: np.ndarray, start: np.ndarray, source: np.ndarray, source_start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, place of the first seed, place of the last) of runs of seeds whose first holders differ.

    Seeds are ordered by ``group`` (the text) and ``start``, each with a number
    for its first holder and its place there. At most one run a length of
    RUN_WORDS begins at a seed. A run that one text holds as a whole needs no
    name: its seeds lead there already.
    """
    mixed = seed.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed)])
    parted = np.cumsum(np.concatenate([[False], (source[1:] != source[:-1]) | (np.diff(source_start) != np.diff(start))]))
    places = group * (1 << 32) + start
    firsts = before = np.arange(len(seed))
    found = []
    for words in RUN_WORDS:
        lasts = np.searchsorted(places, places + words, "right") - 1
        own = np.flatnonzero((lasts > before) & (parted[lasts] > parted[firsts]))
        found.append((sums[lasts[own] + 1] - sums[own], own, lasts[own]))
        before = lasts
    return tuple(np.concatenate(columns) for columns in zip(*found, strict=True))


def _run_table(linked: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for columns in whole_groups(batches):
            doc, text_hash, start = columns[:3]
            new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (text_hash[1:] != text_hash[:-1])])
            once = new | np.concatenate([[True], start[1:] != start[:-1]])
            doc, text_hash, start, seed, source, source_hash, source_start = (column[once] for column in columns)
            names, firsts, lasts = seed_runs(np.cumsum(new)[once], seed, start.astype(np.int64), source ^ source_hash, source_start.astype(np.int64))
            yield {"run": names.view(np.int64), "doc": doc[firsts], "text_hash": text_hash[firsts], "start": start[firsts], "last": start[lasts]}

    ordered = linked.repartition("doc", "text_hash").sortWithinPartitions("doc", "text_hash", "start")
    columns = ("doc", "text_hash", "start", "seed", "source", "source_hash", "source_start")
    return map_rows(ordered.select(*columns), run, "run long, doc long, text_hash long, start int, last int")


def _with_first_holder(found: DataFrame, key: str, places: list[str], name: str) -> DataFrame:
    """Rows of ``found`` whose ``key`` occurs again, with the first holder's source, source_hash and ``places``."""
    firsts = found.groupBy(key).agg(F.min(F.struct("doc", "text_hash", *places)).alias("x"), F.count("*").alias("n")).where("n > 1")
    firsts = firsts.select(key, F.col("x.doc").alias("source"), F.col("x.text_hash").alias("source_hash"), *(F.col(f"x.{place}").alias(f"source_{place}") for place in places))
    # Written first, so that the join reads both sides from shuffles and Spark can split a frequent key.
    return found.join(stage(firsts, name).hint("merge"), key)


def _match_table(found: DataFrame) -> DataFrame:
    """Places of seeds, each with the same seed's place in another text: its first holder, or that of a run around it."""
    linked = stage(_with_first_holder(found, "seed", ["start"], "first_holders"), "linked_seeds")
    runs = _with_first_holder(stage(_run_table(linked), "seed_runs"), "run", ["start", "last"], "first_run_holders")
    ends = F.explode(F.array(F.struct("start", "source_start"), F.struct(F.col("last").alias("start"), F.col("source_last").alias("source_start"))))
    names = ("doc", "text_hash", "source", "source_hash")
    both = linked.select(*names, "start", "source_start").unionByName(runs.select(*names, ends.alias("end")).select(*names, "end.*"))
    return both.where("doc != source or text_hash != source_hash")


def _chain_table(matches: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for columns in whole_groups(batches):
            doc, text_hash, source, source_hash, start, source_start = columns
            changed = np.zeros(len(doc), bool)
            changed[0] = True
            for column in (doc, text_hash, source, source_hash):
                changed[1:] |= column[1:] != column[:-1]
            firsts = np.flatnonzero(changed)
            ends = np.append(firsts[1:], len(doc))
            rows = [(a, *chain) for a, b in zip(firsts, ends, strict=True) if b - a > 1 for chain in chains(start[a:b], source_start[a:b])]
            found = np.array(rows, np.int64).reshape(-1, 5)
            at = found[:, 0]
            yield {"doc": doc[at], "text_hash": text_hash[at], "source": source[at], "source_hash": source_hash[at],
                   "a0": found[:, 1], "a1": found[:, 2], "b0": found[:, 3], "b1": found[:, 4]}

    ordered = matches.repartition("doc", "text_hash").sortWithinPartitions("doc", "text_hash", "source", "source_hash")
    schema = "doc long, text_hash long, source long, source_hash long, a0 long, a1 long, b0 long, b1 long"
    return map_rows(ordered.select("doc", "text_hash", "source", "source_hash", "start", "source_start"), run, schema)


def _region_table(docs: DataFrame) -> DataFrame:
    """The texts of ``regions`` (first word, end), and the byte offset ``at`` where each begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in small_batches(batches, 200):
            out = {name: [] for name in ("doc", "text_hash", "first", "last", "at", "part")}
            for doc, text_hash, text, regions in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                starts, ends = word_edges(np.frombuffer(text, np.uint8))
                for region in regions:
                    first, last = region["first"], region["last"]
                    at = int(starts[first])
                    part = text[at : int(ends[min(last, len(ends)) - 1])]
                    for name, value in zip(out, (doc, text_hash, first, last, at, part), strict=True):
                        out[name].append(value)
            yield out

    found = map_rows(docs.select("doc", "text_hash", "bytes", "regions"), run, "doc long, text_hash long, first long, last long, at long, part binary")
    return found.select("doc", "text_hash", F.struct("first", "last").alias("region"), "at", "part")


def _aligned_table(pairs: DataFrame, least_words: int) -> DataFrame:
    names = ("doc", "text_hash", "source", "start", "end", "source_start", "source_end", "n_equal")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in small_batches(batches, 2000):
            rows = [
                (doc, text_hash, source, a_at + a0, a_at + a1, b_at + b0, b_at + b1, equal)
                for doc, text_hash, source, a_at, b_at, a_seed, b_seed, a, b in zip(*(column.to_pylist() for column in batch.columns), strict=True)
                for a0, a1, b0, b1, equal in compare(a, b, a_seed, b_seed, least_words)
            ]
            yield dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)) if rows else {name: [] for name in names}

    return map_rows(pairs, run, ", ".join(f"{name} long" for name in names))


def _key_columns() -> list[Column]:
    """doc, text_hash and bytes: the text, and what tells rows of equal doc_id apart."""
    raw = F.coalesce("text", F.lit("")).cast("binary")
    return [F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc"), F.xxhash64("text").alias("text_hash"), raw.alias("bytes")]


def shared_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Passages of documents that an earlier document (by doc_id) has too, at least 80 % equal.

    One row per passage: doc (the doc_id, 0 for NULL), text_hash, start, end,
    source (the other document's doc_id), source_start, source_end and n_equal,
    the number of equal words, at least ``least_words``. The first holder of a
    passage is only named as a source. NULL and empty texts have none, repeated
    rows count once, and other columns are not read.
    """
    with passing_tables(docs.sparkSession):
        return materialize(_passages(docs.select(*_key_columns()), least_words), "shared_passages")


def _passages(docs: DataFrame, least_words: int) -> DataFrame:
    found = stage(_seed_table(docs), "seeds")
    chained = stage(_chain_table(_match_table(found)), "chains")
    region = lambda first, last: F.struct(F.greatest(F.col(first) - MARGIN, F.lit(0)).alias("first"), (F.col(last) + SEED_WORDS + MARGIN).alias("last"))
    chained = chained.select("doc", "text_hash", "source", "source_hash", "a0", "b0", region("a0", "a1").alias("a"), region("b0", "b1").alias("b"))

    # Texts are read once for both ends of every chain; a source's regions count once however many chains need them.
    regions = chained.select("doc", "text_hash", F.col("a").alias("region")).unionByName(
        chained.select(F.col("source").alias("doc"), F.col("source_hash").alias("text_hash"), F.col("b").alias("region"))
    )
    wanted = regions.groupBy("doc", "text_hash").agg(F.collect_set("region").alias("regions"))
    parts = stage(_region_table(docs.join(wanted.hint("merge"), ["doc", "text_hash"])), "regions")
    own = parts.select("doc", "text_hash", F.col("region").alias("a"), F.col("at").alias("a_at"), F.col("part").alias("a_text"))
    other = parts.select(F.col("doc").alias("source"), F.col("text_hash").alias("source_hash"), F.col("region").alias("b"), F.col("at").alias("b_at"), F.col("part").alias("b_text"))
    pairs = chained.join(own.hint("merge"), ["doc", "text_hash", "a"]).join(other.hint("merge"), ["source", "source_hash", "b"])
    seed = lambda place, side: F.col(place) - F.col(f"{side}.first")
    pairs = pairs.select("doc", "text_hash", "source", "a_at", "b_at", seed("a0", "a").alias("a_seed"), seed("b0", "b").alias("b_seed"), "a_text", "b_text")
    return _aligned_table(pairs, least_words).distinct()


def without_shared_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` with every passage removed that an earlier document has too; its first holder keeps it.

    All rows and columns stay, texts without such a passage are untouched, and a
    text that is shared as a whole becomes empty.
    """
    names = docs.columns
    with_keys = docs.select(F.struct(*names).alias("row"), *_key_columns())
    spans = shared_passages(docs, least_words).groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = with_keys.join(spans.hint("merge"), ["doc", "text_hash"], "left")
    kept = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(without_spans(F.col("bytes"), F.col("spans"))["kept"].cast("string"))
    return joined.select(*(kept.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in names))
