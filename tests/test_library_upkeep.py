"""Genre forms, album artists, incremental rescans and folder loads on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os
from tagstar.operators.genres import ID3_GENRES, genre_canonical_forms
from tagstar.schema import AUDIO_FILE_SCHEMA
from tagstar.sources.documents import broken_documents, read_documents
from tests.test_ingest import T24, mpeg, tag


def test_genre_forms(spark):
    assert len(ID3_GENRES) == 192 and len({g.lower() for g in ID3_GENRES}) == 192
    texts = ["Rock", "Rock", "rock ", "(17)", "17", "(017)", "(192)", " (8)", "Été", "ÉTÉ", " ", "", None, "(17"]
    got = {r.genre: (r.canonical, r.rows, r.canonical_rows)
           for r in genre_canonical_forms(spark.createDataFrame([(t,) for t in texts], "genre string")).collect()}
    assert got == {
        "Rock": ("Rock", 2, 5), "rock ": ("Rock", 1, 5), "(17)": ("Rock", 1, 5), "17": ("Rock", 1, 5),
        "(017)": ("(017)", 1, 1), "(192)": ("(192)", 1, 1), " (8)": ("Jazz", 1, 1), "(17": ("(17", 1, 1),
        "Été": ("ÉTÉ", 1, 2), "ÉTÉ": ("ÉTÉ", 1, 2),
    }


def _files(spark, files, day=1):
    rows = [(p, dt.datetime(2025, 1, day), len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, AUDIO_FILE_SCHEMA)


def _song(artist, album_artist=None, album="Mix"):
    frames = [T24("TALB", album), T24("TPE1", artist), T24("TRCK", "/2"), T24("TDRC", "1999-04")]
    return tag(frames + ([T24("TPE2", album_artist)] if album_artist is not None else []), 4) + mpeg(10)


def test_broken_documents_are_listed_not_read(spark, tmp_path):
    (tmp_path / "docs.json").write_text('{"artist":"Ash","albums":[]}\n{"artist":"Bir\n\n{"albums":null}\n')
    path = str(tmp_path / "docs.json")
    assert [tuple(r) for r in read_documents(spark, path).collect()] == [("Ash", []), (None, None)]
    assert read_documents(spark, path).count() == 2
    assert [r.line for r in broken_documents(spark, path).collect()] == ['{"artist":"Bir']
