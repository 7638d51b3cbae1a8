"""Audio ingest on small audio files built byte by byte in the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tagstar.operators import audio as A
from tagstar.schema import AUDIO_FILE_SCHEMA


def syncsafe(n: int) -> bytes:
    return bytes([(n >> 21) & 0x7F, (n >> 14) & 0x7F, (n >> 7) & 0x7F, n & 0x7F])


def frame(fid: str, text: str, version: int, enc: int = 3) -> bytes:
    codec = {0: "latin-1", 1: "utf-16", 2: "utf-16-be", 3: "utf-8"}[enc]
    body = bytes([enc]) + text.encode(codec)
    size = syncsafe(len(body)) if version == 4 else len(body).to_bytes(4, "big")
    return fid.encode() + size + b"\x00\x00" + body


def tag(frames: list[bytes], version: int, padding: int = 8) -> bytes:
    body = b"".join(frames) + b"\x00" * padding
    return b"ID3" + bytes([version, 0, 0]) + syncsafe(len(body)) + body


def mpeg(frames: int | None, rate_index: int = 0, marker: bytes = b"Xing") -> bytes:
    """One MPEG-1 Layer III frame (128 kbit/s) with a Xing/Info header at byte 36."""
    header = bytes([0xFF, 0xFB, 0x90 | (rate_index << 2), 0x64])
    flags = 1 if frames is not None else 0
    return header + b"\x00" * 32 + marker + flags.to_bytes(4, "big") + (frames or 0).to_bytes(4, "big") + b"\x00" * 64


def T24(fid: str, text: str, enc: int = 3) -> bytes:
    return frame(fid, text, 4, enc)


def T23(fid: str, text: str, enc: int = 0) -> bytes:
    return frame(fid, text, 3, enc)


FILES = {
    # v2.4, UTF-8, every frame; track and year need cutting.
    "/m/a.mp3": tag([T24("TALB", "One"), T24("TPE1", "Ash"), T24("TCON", "Rock"), T24("TIT2", "Intro"),
                     T24("TRCK", "02/09"), T24("TDRC", "1999-04-01"), T24("TLEN", "218000")], 4) + mpeg(10),
    # Upper-case extension in a sub-folder; v2.3 Latin-1, no length tag: duration from the Xing count.
    "/m/sub/B.MP3": tag([T23("TALB", "Été"), T23("TPE1", "Élan"), T23("TIT2", "Say \"hi\""),
                         T23("TRCK", "/9"), T23("TYER", "2001")], 3) + mpeg(100),
    # Not an audio extension: ignored.
    "/m/c.txt": b"hello",
    # MPEG audio without a tag.
    "/m/d.mp3": mpeg(10),
    # Two artists in one UTF-16 frame, malformed track, length tag 0 kept.
    "/m/e.mp3": tag([T23("TPE1", "First\x00Second", 1), T23("TRCK", "A1"), T23("TLEN", "0")], 3) + mpeg(None),
    # Tag without length and audio that is not an MPEG frame.
    "/m/f.mp3": tag([T24("TIT2", "Broken")], 4) + b"\x00" * 80,
    # Non-ASCII path, UTF-16BE title, no genre frame, Info header at 48 kHz.
    "/m/é.mp3": tag([T24("TIT2", "Titre", 2), T24("TPE1", "Zoë")], 4) + mpeg(50, rate_index=1, marker=b"Info"),
    "/m/empty.mp3": b"",
    "/m/g.flac": b"fLaC" + b"\x00" * 40,
    # ID3v2.2 is not read.
    "/m/h.m4a": b"ID3\x02\x00\x00" + syncsafe(10) + b"\x00" * 60,
    # Empty length tag and a Xing header without a frame count.
    "/m/i.mp3": tag([T24("TLEN", "")], 4) + mpeg(None),
    # Tag size runs past the end of the file.
    "/m/j.mp3": b"ID3\x04\x00\x00" + syncsafe(5000) + T24("TIT2", "Cut")[:9],
}


@pytest.fixture(scope="module")
def files(spark):
    when = dt.datetime(2025, 1, 1)
    rows = [(p, when, len(c), bytearray(c)) for p, c in FILES.items()]
    return spark.createDataFrame(rows, AUDIO_FILE_SCHEMA)


def test_selects_audio_files_in_any_case(files):
    got = {r.path: r.extension for r in A.scan_audio_files(files).collect()}
    assert "/m/c.txt" not in got
    assert got["/m/sub/B.MP3"] == "mp3" and got["/m/g.flac"] == "flac" and got["/m/empty.mp3"] == "mp3"
    assert len(got) == len(FILES) - 1
