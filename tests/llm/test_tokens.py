"""Token ids, token files, packing and piece sampling against plain versions and round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from tagstar.llm import packing, pieces, token_files
from tagstar.llm.common import stage
from tagstar.llm.words import WordEncoder, encode_documents
from tagstar.session import fresh_dir

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=FILES)
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return WordEncoder(path, most_words=50), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.sampled_from(" \n\t.,'!sSaAbZé \x1c　Σ3日İ"), st.characters(codec="utf-8")), max_size=60))
def test_words_give_the_ids_of_the_whole_text(both, text):
    fast, whole = both
    assert np.frombuffer(next(fast.encode([text])), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_give_back_all_ids_in_order(spark, documents, tokenizer_dir):
    tokens = stage(encode_documents(documents, os.path.join(tokenizer_dir, FILES[0]), end_id=2), "tokens")
    path = fresh_dir(spark, "files")
    token_files.write_token_files(tokens, path, shard_bytes=2000, block_ids=100)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    given_rows = sorted((row.doc_id, bytes(row.ids)) for row in tokens.collect())
    assert [(row.doc_id, bytes(row.ids)) for row in rows] == given_rows
    assert [row.start for row in rows] == [sum(len(ids) // 4 for _, ids in given_rows[:k]) for k in range(len(given_rows))]
    empty = fresh_dir(spark, "files")
    token_files.write_token_files(tokens.limit(0), empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_numbers_of_any_size_survive_packing():
    numbers = np.random.default_rng(0).integers(0, 1 << 32, 1001).astype(np.uint32) >> np.random.default_rng(1).integers(0, 32, 1001).astype(np.uint32)
    assert (token_files.unpack_ranks(*token_files.pack_ranks(numbers), len(numbers)) == numbers).all()


def test_sequences_hold_every_id_once_without_gaps(documents, tokenizer_dir):
    tokens = stage(encode_documents(documents, os.path.join(tokenizer_dir, FILES[1]), end_id=0), "tokens")
    rows = packing.pack_documents(tokens, capacity=300).collect()
    texts = {row.doc_id: bytes(row.ids) for row in tokens.collect()}
    assert all(texts[row.doc_id][4 * row.start :][: 4 * row.length] == bytes(row.ids) for row in rows)
    assert sum(row.length for row in rows) * 4 == sum(len(row.ids) for row in tokens.collect())
    assert all(row.length == 300 for row in rows if row.piece)
    place: dict[int, int] = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == place.get(row.sequence_id, 0)
        place[row.sequence_id] = row.offset + row.length
    assert max(place.values()) <= 300 and len(place) <= sum(place.values()) / 300 + 2
    assert packing.pack_documents(tokens.limit(0)).count() == 0


def test_pipeline_ends_with_the_ids_of_every_text(spark, documents, tokenizer_dir):
    rows = corpus_pipeline.pack_sequences(spark, documents.where("doc_id != 9"), "").orderBy("doc_id", "piece").collect()
    ids: dict[int, bytes] = {}
    for row in rows:
        ids[row.doc_id] = ids.get(row.doc_id, b"") + bytes(row.ids)
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, FILES[1]))
    for row in documents.where("doc_id != 9").collect():
        *own, end = np.frombuffer(ids[row.doc_id], "<u4").tolist()
        assert end == 0 and own == tokenizer.encode(row.text or "", add_special_tokens=False).ids
    assert {"sequence_id", "offset"} <= set(rows[0].asDict())


def test_sampled_pieces_decode_and_repeat(documents, tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rows = pieces.decode_pieces(pieces.encode_pieces(documents, model), model).collect()
    again = {(row.doc_id, bytes(row.ids)) for row in pieces.encode_pieces(documents.repartition(5), model).collect()}
    texts = {row.doc_id: row.text or "" for row in documents.collect()}
    assert len(rows) == documents.count() and all(row.text == texts[row.doc_id] for row in rows)
    assert {(row.doc_id, bytes(row.ids)) for row in rows} == again
