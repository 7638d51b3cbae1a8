"""Flat rows to nested per-artist documents and back.

Nesting runs in two aggregations: songs per (artist, album, year), then album
entries per artist. Arrays are sorted inside each group by their fields in order,
NULLs first, so the documents do not depend on partitioning. The album level is
computed in parallel; only the final array of one artist is built in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.functions.columns import format_duration

TRACK_FIELDS = ["track", "title", "filename", "genre", "length"]


def nest_albums(flat: DataFrame, songs_field: str = "tracks") -> DataFrame:
    """One row per distinct (artist, album, year), NULLs included, with its sorted songs."""
    track = F.struct(*[F.col(c) for c in TRACK_FIELDS])
    return flat.groupBy("artist", "album", "year").agg(F.sort_array(F.collect_list(track)).alias(songs_field))


def nest_artists(albums: DataFrame, songs_field: str = "tracks") -> DataFrame:
    """One document per distinct artist, NULL included, with its sorted album entries."""
    entry = F.struct("album", "year", songs_field)
    return albums.groupBy("artist").agg(F.sort_array(F.collect_list(entry)).alias("albums"))


def nest_documents(flat: DataFrame, songs_field: str = "tracks") -> DataFrame:
    """Flat rows (with labels) to nested artist documents."""
    return nest_artists(nest_albums(flat, songs_field), songs_field)


def unnest_documents(docs: DataFrame, songs_field: str = "songs") -> DataFrame:
    """One flat row per track entry of each album entry of each document.

    NULL or empty arrays give no row; values are unchanged; documents with a NULL
    artist are kept.
    """
    albums = docs.select("artist", F.inline("albums"))
    songs = albums.select("artist", "album", "year", F.inline(songs_field))
    return songs.select("album", "artist", "genre", "title", "track", "year", "length", "filename")


def nested_album_summary(flat: DataFrame) -> DataFrame:
    """Songs and formatted total time per (artist, album, year) of flat rows from documents.

    Only rows with both artist and album take part; an album with two years is
    two rows. The total time sums the non-NULL lengths and is NULL when all are.
    """
    return (
        flat.where(F.col("artist").isNotNull() & F.col("album").isNotNull())
        .groupBy("artist", "album", "year")
        .agg(F.count(F.lit(1)).alias("nbr_tracks"), F.sum("length").alias("__ms"))
        .select("artist", "album", "year", "nbr_tracks", format_duration("__ms").alias("total_time"))
    )
