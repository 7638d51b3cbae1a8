"""Token ids of whole texts, exact and fast, by remembering words.

The two supported kinds of tokenizer never build a token across a word start,
so a text's ids are the ids of its words in order. Corpora repeat their words,
and a remembered word costs a dictionary lookup instead of a merge loop. Texts
that hold special-token strings, control separators or runs of white space, and
every text of any other kind of tokenizer, go through the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tagstar.llm.common import map_rows, per_process

ENDING = ".,;:!?"
#: White space to Python's ``split`` but not to the tokenizers.
ODD_SPACE = "\x1c\x1d\x1e\x1f"
#: The last letter of the Latin blocks.
LAST_LATIN = "\u024f"
#: Byte-level vocabularies spell a byte as its Latin-1 character where that is visible, else as the next one from U+0100.
HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = {byte: 0x100 + k for k, byte in enumerate(HIDDEN_BYTES)}


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with one tokenizer file."""

    def __init__(self, path: str, most_words: int = 600_000):
        """``most_words`` bounds the memory for remembered words; it never changes a result."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the unit of parallelism
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.most_words = most_words
        #: None for a unit that cannot be encoded apart from its text.
        self.known: dict[str, bytes | None] = {}
        spec = json.loads(self.tokenizer.to_str())
        self.special = [token["content"] for token in spec["added_tokens"]]
        text = json.dumps([spec.get("normalizer"), spec.get("pre_tokenizer"), spec["model"].get("end_of_word_suffix")])
        self.drops_space = "</w>" in text and '"Lowercase"' in text and '"Removed"' in text
        self.keeps_space = (spec.get("normalizer") is None and (spec.get("pre_tokenizer") or {}).get("use_regex") is True
                            and not spec["pre_tokenizer"]["add_prefix_space"])
        vocabulary = self.tokenizer.get_vocab()
        if self.drops_space:
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        elif self.keeps_space:
            self.newline = vocabulary["Ċ"]

    def _whole(self, text: str) -> bytes:
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, "<u4").tobytes()

    def _units(self, text: str) -> list[str] | None:
        """The words of a text, each with its leading space where that belongs to its tokens."""
        if self.drops_space:
            return None if any(mark in text for mark in ODD_SPACE) else text.split()
        if not self.keeps_space or text[0] == " ":
            return None
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def _bound(self, units: set[str]) -> set[str]:
        """The units whose tokens may depend on the text around them."""
        marks = [*self.special, *ODD_SPACE]
        everything = "\n".join(units)
        present = [mark for mark in marks if mark in everything]
        bound = {unit for unit in units if not unit[:2].strip()}
        return bound | {unit for unit in units if any(mark in unit for mark in present)} if present else bound

    def _parts(self, unit: str) -> list[str]:
        """Shorter units with the same ids in order, likelier to be known; [unit] when there are none."""
        head, newline, tail = unit.partition("\n")
        if newline and head.strip() and tail and not head[-1].isspace() and not tail[0].isspace():
            return [*self._parts(head), "\n", *self._parts(tail)]
        core = unit.rstrip(ENDING)
        if core != unit and core and core[-1].lower().isalnum():
            return [*self._parts(core), unit[len(core):]]
        return [unit.lower()] if self.drops_space and unit.isascii() else [unit]

    def _learn(self, units: set[str]) -> None:
        known = self.known
        bound = self._bound(units)
        known.update(dict.fromkeys(bound))
        plain, parts = set(), {}
        for unit in units - bound:
            if unit.lstrip(" ").isalpha():
                plain.add(unit)
            else:
                parts[unit] = self._parts(unit)
        others = {part for some in parts.values() for part in some if part not in known}
        plain.update(part for part in others if part.lstrip(" ").isalpha())
        distant = []
        for word in plain:
            prepared = self._prepared(word)
            if prepared is None:
                distant.append(word)
            else:
                ids = [token.id for token in self.merges.tokenize(prepared)]
                known[word] = struct.pack(f"<{len(ids)}I", *ids)
        for k in range(0, len(distant), 500):
            self._learn_plain(distant[k : k + 500])
        for part in others | set(distant):
            if part not in known:
                known[part] = self._whole(part)
        for unit, some in parts.items():
            known[unit] = b"".join([known[part] for part in some])

    def _prepared(self, word: str) -> str | None:
        """A word of Latin letters, maybe after a space, as the merges expect it; None for other scripts.

        Normalization leaves these letters as they are, so only case and the
        spelling of bytes as characters are left to do.
        """
        if self.drops_space:
            word = word.lower()
        if word.isascii():
            return word.replace(" ", "Ġ")
        if max(word) > LAST_LATIN or not word.lstrip(" ").isalpha():
            return None
        return word.encode().decode("latin-1").translate(BYTE_LETTERS)

    def _learn_plain(self, words: list[str]) -> None:
        """Words of letters only, in one call: their ids are parted at word ends or line breaks."""
        [encoding] = self.tokenizer.encode_batch_fast(["\n".join(words)], add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        if self.drops_space:
            ends = np.flatnonzero(self.last[ids]) + 1
            found = np.split(ids, ends[:-1])
        else:
            ends = np.flatnonzero(ids == self.newline)
            found = [part[k > 0 :] for k, part in enumerate(np.split(ids, ends))]
        if len(found) == len(words):
            self.known.update((word, part.tobytes()) for word, part in zip(words, found, strict=True))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text, without special tokens of the tokenizer's own; None is an empty text."""
        for text in texts:
            units = self._units(text) if text else []
            if units is None:
                yield self._whole(text)
                continue
            if len(self.known) > self.most_words:  # frequent words were met first
                self.known = dict(islice(self.known.items(), self.most_words // 3))
            if missing := set(units).difference(self.known):
                self._learn(missing)
            found = list(map(self.known.__getitem__, units))
            yield self._whole(text) if None in found else b"".join(found)


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(doc_id, ids): each document's token ids as little-endian unsigned 32-bit numbers.

    ``end_id`` closes every document. A NULL text counts as empty, so it gives
    the end id alone; repeated rows stay; columns besides doc_id and text are
    not read.
    """
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = per_process(("words", tokenizer_file), lambda: WordEncoder(tokenizer_file))
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):  # a part at a time, to hold few texts twice
                part = batch.slice(k, 1000)
                yield {"doc_id": part.column(0), "ids": [ids + end for ids in encoder.encode(part.column(1).to_pylist())]}

    return map_rows(docs.select("doc_id", "text"), run, "doc_id long, ids binary")
