"""Sampled SentencePiece segmentations, reproducible and lossless.

A text has many segmentations into pieces. Forward filtering sums the weights of
all ways to reach each place of a word; backward sampling then draws one piece
after the other from the end, so that every segmentation comes up with its own
probability. The draws are seeded by the row's key: the same row always gives the
same pieces, on any executor and after any retry.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagstar.llm.common import map_rows, per_process, small_batches

UNIT = re.compile(r"\n| *[^ \n]+| +")
#: Longer words, and words with characters spelled in several byte pieces, are sampled one by one.
LONG = 40


class PieceTable:
    """Looks up many strings at once by a 64-bit hash, in two tables without collisions."""

    BITS = 20

    def __init__(self, hashes: np.ndarray):
        self.keys = np.zeros((2, 1 << self.BITS), np.uint64)
        self.rows = np.full((2, 1 << self.BITS), -1, np.int32)
        for multiplier in range(3, 1000, 2):
            self.keys[:], self.rows[:] = 0, -1
            self.multipliers = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F * multiplier % (1 << 64)))
            left = np.arange(len(hashes))
            for table in range(2):
                slots = self._slots(hashes[left], table)
                _, first = np.unique(slots, return_index=True)
                self.keys[table, slots[first]], self.rows[table, slots[first]] = hashes[left[first]], left[first]
                left = np.delete(left, first)
            if not len(left):
                return
        raise ValueError("the pieces do not fit the table")

    def _slots(self, hashes: np.ndarray, table: int) -> np.ndarray:
        return ((hashes * self.multipliers[table]) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, -1 where there is none."""
        one, other = self._slots(hashes, 0), self._slots(hashes, 1)
        second = np.where(self.keys[1, other] == hashes, self.rows[1, other], -1)
        return np.where(self.keys[0, one] == hashes, self.rows[0, one], second)


def _draw(key: np.ndarray, word: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Random 32-bit numbers that depend on the row's key and the place in its text only."""
    x = key + word * np.uint64(0x9E3779B97F4A7C15) + end * np.uint64(0xD1342543DE82EF95)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) >> np.uint64(32)


class PieceSampler:
    """Samples segmentations with one SentencePiece model that has byte pieces."""

    def __init__(self, path: str, sharpness: float = 1.0):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        usual = [k for k in range(size) if not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k) or model.is_byte(k))]
        spelled = {k: model.id_to_piece(k).replace("▁", " ") for k in usual}
        if any("\n" in text or " " in text.lstrip(" ") for text in spelled.values()):
            raise ValueError("pieces must not cross the start of a word")
        self.spelling = [b""] * size
        for k, text in spelled.items():
            self.spelling[k] = text.encode()
        # Merge scores are ranks, so a piece weighs as its rank in a Zipf distribution.
        usual.sort(key=lambda k: (-model.get_score(k), k))
        self.pieces = {spelled[k]: (k, rank**-sharpness) for rank, k in enumerate(usual, 1)}
        self.byte_ids = {int(model.id_to_piece(k)[1:-1], 16): k for k in range(size) if model.is_byte(k)}
        self.byte_weight = float(len(usual) + 1) ** -sharpness
        for value, k in self.byte_ids.items():
            self.spelling[k] = bytes([value])
            if value < 128:
                self.pieces.setdefault(chr(value), (k, self.byte_weight))
        self.longest = max(map(len, self.pieces))
        texts = list(self.pieces)
        self.ids, self.weights = (np.array([self.pieces[text][k] for text in texts]) for k in range(2))
        self.table = PieceTable(np.array([self._hash(text) for text in texts], np.uint64))
        self.single = {text for text in texts if len(text) == 1}

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for char in text:
            value = (value * 0x100000001B3 + ord(char) + 1) % (1 << 64)
        return value

    def _lattices(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward filtering of many short words: (limit, start, id) of every way to end a piece at every place.

        Limits hold the word's number and the place above 32 bits of cumulated
        probability, in ascending order, so one search draws a piece.
        """
        width = max(map(len, words))
        codes = np.frombuffer("".join([word.ljust(width, "\0") for word in words]).encode("utf-32-le"), "<u4").reshape(len(words), width).astype(np.uint64)
        most = min(width, self.longest)
        found = np.full((most, len(words), width), -1, np.int32)
        hashes = np.zeros_like(codes)
        for n in range(most):
            hashes = hashes[:, : width - n] * np.uint64(0x100000001B3) + codes[:, n:] + np.uint64(1)
            found[n, :, : width - n] = self.table.find(hashes)
        weights = np.where(found >= 0, self.weights[found], 0.0)
        reach = np.zeros((len(words), width + 1))
        reach[:, 0] = 1
        ways = np.zeros((len(words), width, most))
        for end in range(1, width + 1):
            for n in range(min(end, most)):
                ways[:, end - 1, n] = reach[:, end - 1 - n] * weights[n, :, end - 1 - n]
            reach[:, end] = ways[:, end - 1].sum(1)
        limits = np.cumsum(ways, axis=2)
        word, place, n = np.nonzero(ways)
        share = limits[word, place, n] / limits[word, place, -1]
        last = np.append((word[1:] != word[:-1]) | (place[1:] != place[:-1]), True)
        scaled = np.where(last, 1 << 32, np.minimum((share * (1 << 32)).astype(np.int64), (1 << 32) - 1))
        start = place - n
        return ((word * (LONG + 1) + place + 1) << 32) + scaled, start, self.ids[found[n, word, start]]

    def _long(self, word: str, key: np.uint64, number: int) -> list[int]:
        """The same for one word of any length and any characters."""
        reach, ways = [1.0], [[]]
        for end in range(1, len(word) + 1):
            own = [(reach[start] * piece[1], start, [piece[0]]) for start in range(max(0, end - self.longest), end) if (piece := self.pieces.get(word[start:end]))]
            if word[end - 1] not in self.single:
                spelled = [self.byte_ids[value] for value in word[end - 1].encode()]
                own.append((reach[end - 1] * self.byte_weight ** len(spelled), end - 1, spelled))
            ways.append(own)
            reach.append(sum(weight for weight, _, _ in own))
            if reach[-1] < 1e-100:  # only the ratios of the last places matter
                first = max(0, end + 1 - self.longest)
                reach[first:] = [value * 1e100 for value in reach[first:]]
        ends = np.arange(len(word) + 1, dtype=np.uint64)
        draws = (_draw(np.full(1, key), np.full(1, number, np.uint64), ends) / float(1 << 32)).tolist()
        end, chosen = len(word), []
        while end:
            rest = draws[end] * sum(weight for weight, _, _ in ways[end])
            for weight, start, spelled in ways[end]:
                rest -= weight
                if rest < 0:
                    break
            end = start
            chosen.append(spelled)
        return [k for spelled in reversed(chosen) for k in spelled]

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Piece ids of one segmentation of every text, drawn by backward sampling seeded with its key."""
        units = [UNIT.findall(" " + text) for text in texts]
        counts = np.array(list(map(len, units)))
        numbers: dict[str, int] = {}
        index = np.array([numbers.setdefault(unit, len(numbers)) for own in units for unit in own])
        row = np.repeat(np.arange(len(texts)), counts)
        place = (np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.uint64)
        keys = keys.astype(np.int64).view(np.uint64)

        words = list(numbers)
        lengths = np.array(list(map(len, words)))
        short = np.array([len(word) <= LONG and self.single.issuperset(word) for word in words])
        order: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        by_length = np.flatnonzero(short)[np.argsort(lengths[short], kind="stable")]
        group_of = np.full(len(words), -1)
        for group, k in enumerate(range(0, len(by_length), 4096)):
            group_of[by_length[k : k + 4096]] = group
        groups = np.argsort(group_of[index], kind="stable")
        bounds = np.searchsorted(group_of[index][groups], np.arange(-1, len(by_length) // 4096 + 2))
        for at in groups[: bounds[1]]:
            own = np.array(self._long(words[index[at]], keys[row[at]], int(place[at])))
            order.append((at << 24) + np.arange(len(own)))
            ids.append(own)
        number = np.zeros(len(words), np.int64)
        for group, k in enumerate(range(0, len(by_length), 4096)):
            own = by_length[k : k + 4096]
            number[own] = np.arange(len(own))
            limits, starts, found = self._lattices([words[w] for w in own])
            at = groups[bounds[group + 1] : bounds[group + 2]]
            end = lengths[index[at]]
            while len(at):
                draw = _draw(keys[row[at]], place[at], end.astype(np.uint64)).astype(np.int64)
                chosen = np.searchsorted(limits, ((number[index[at]] * (LONG + 1) + end) << 32) + draw, side="right")
                order.append((at << 24) + end)
                ids.append(found[chosen])
                end = starts[chosen]
                at, end = at[end > 0], end[end > 0]
        order_, ids_ = np.concatenate(order), np.concatenate(ids)
        sequence = np.argsort(order_)
        ends = np.searchsorted(order_[sequence], np.cumsum(counts) << 24)
        return np.split(ids_[sequence].astype("<u4"), ends[:-1])

    def decode(self, ids: list[int]) -> str:
        """The text that the ids were sampled from."""
        return b"".join([self.spelling[k] for k in ids])[1:].decode()


def _sampler(model_file: str, sharpness: float) -> PieceSampler:
    return per_process(("pieces", model_file, sharpness), lambda: PieceSampler(model_file, sharpness))


def encode_pieces(docs: DataFrame, model_file: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """(doc_id, ids): one sampled segmentation of every text, as little-endian unsigned 32-bit piece ids.

    The sample depends on ``seed``, doc_id and the text alone, so repeated rows
    get equal pieces. A higher ``sharpness`` prefers frequent pieces more. A NULL
    or empty text gives the single piece of the leading space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sampler = _sampler(model_file, sharpness)
        for batch in small_batches(batches, 1000):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            yield {"doc_id": batch.column(0), "ids": [ids.tobytes() for ids in sampler.sample(texts, batch.column(2).to_numpy())]}

    return map_rows(docs.select("doc_id", "text", F.xxhash64(F.lit(seed), "doc_id")), run, "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, text): the texts again, exactly; a NULL text comes back empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sampler = _sampler(model_file, 1.0)
        for batch in small_batches(batches, 1000):
            texts = [sampler.decode(np.frombuffer(ids.as_py(), "<u4").tolist()) for ids in batch.column(1)]
            yield {"doc_id": batch.column(0), "ids": batch.column(1), "text": texts}

    return map_rows(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, text string")
