"""Reports over the files under the library roots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.functions.columns import file_extension
from tagstar.operators.ingest import select_audio_files


def scan_audio_files(files: DataFrame) -> DataFrame:
    """path, lower-cased extension and length of every audio file, empty files included."""
    return select_audio_files(files).select("path", file_extension("path").alias("extension"), "length")


def audio_format_breakdown(files: DataFrame) -> DataFrame:
    """Files, bytes and empty files per lower-cased extension ('' when there is none)."""
    return files.groupBy(file_extension("path", "").alias("extension")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.count_if(F.col("length") == 0).cast("bigint").alias("empty_files"),
    )


def duplicate_audio_content(files: DataFrame) -> DataFrame:
    """Sets of two or more byte-identical non-empty files.

    Files are grouped by size and two independent digests of the content (MD5
    and SHA-256), computed where the bytes are read; only digests and paths are
    shuffled, never the content.
    """
    digests = files.where(F.col("length") > 0).select(
        "path",
        F.length("content").cast("bigint").alias("bytes"),
        F.md5("content").alias("content_md5"),
        F.sha2("content", 256).alias("content_sha256"),
    )
    return (
        digests.groupBy("content_md5", "content_sha256", "bytes")
        .agg(F.count(F.lit(1)).alias("files"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("files") >= 2)
        .select("content_md5", "files", "bytes", "paths")
    )


def reconcile(audio_paths: DataFrame, catalog_paths: DataFrame) -> DataFrame:
    """Paths on exactly one side: 'missing_file' (only catalogued) or 'unscanned_file' (only on disk).

    Both sides are tagged and folded by path in one aggregation instead of a
    full outer join.
    """
    sides = audio_paths.select(F.col("path"), F.lit(1).alias("side")).unionByName(
        catalog_paths.select(F.col("path"), F.lit(2).alias("side"))
    )
    folded = sides.where(F.col("path").isNotNull()).groupBy("path").agg(F.bit_or("side").alias("sides"))
    return folded.where(F.col("sides") != 3).select(
        "path",
        F.when(F.col("sides") == 2, F.lit("missing_file")).otherwise(F.lit("unscanned_file")).alias("status"),
    )


def album_artist_mismatch(parsed: DataFrame) -> DataFrame:
    """Albums whose files lie under two or more artist folders: compilations filed per song.

    ``parsed`` is the output of :func:`tagstar.operators.ingest.read_audio_tags`. An
    album is its album artist (the artist of the song where that is absent) and name;
    the artist folder is the third path segment from the end. Files are folded to
    one row per (album, folder, song artist) before they are collected.
    """
    segments = F.split("path", "/")
    folder = F.when(F.size(segments) >= 3, F.element_at(segments, -3))
    files = parsed.where(F.col("version").isNotNull()).select(
        F.coalesce("album_artist", "artist").alias("album_artist"), "album", folder.alias("folder"), "artist"
    )
    named = files.where(F.col("album_artist").isNotNull() & F.col("album").isNotNull() & (F.col("folder") != F.lit("")))
    folded = named.groupBy("album_artist", "album", "folder", "artist").agg(F.count(F.lit(1)).alias("n"))
    return (
        folded.groupBy("album_artist", "album")
        .agg(
            F.sort_array(F.collect_set("folder")).alias("artist_folders"),
            F.sum("n").alias("files"),
            F.size(F.collect_set("artist")).cast("bigint").alias("song_artists"),
        )
        .where(F.size("artist_folders") >= 2)
    )
