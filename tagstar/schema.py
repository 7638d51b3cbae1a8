"""Column names and declared schemas shared by every part of the library."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven tag columns in the order the scraper writes them, then the path.
TAG_COLUMNS = ["album", "artist", "genre", "title", "track", "year", "length"]
FLAT_COLUMNS = TAG_COLUMNS + ["filename"]

# Columns typed as numbers once the catalogue is loaded.
INT_COLUMNS = {"track": "int", "year": "int", "length": "bigint"}

# Flat catalogue with typed numbers.
FLAT_SCHEMA = T.StructType(
    [
        T.StructField("album", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("track", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("length", T.LongType()),
        T.StructField("filename", T.StringType()),
    ]
)

# Flat catalogue as a delimited reader returns it: every tag is text.
TEXT_FLAT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FLAT_COLUMNS])

# Star schema column lists.
FACT_COLUMNS = ["title", "track", "year", "length", "filename", "album_id", "artist_id", "genre_id"]


def _track_struct() -> T.StructType:
    return T.StructType(
        [
            T.StructField("track", T.IntegerType()),
            T.StructField("title", T.StringType()),
            T.StructField("filename", T.StringType()),
            T.StructField("genre", T.StringType()),
            T.StructField("length", T.LongType()),
        ]
    )


def document_schema(songs_field: str = "tracks") -> T.StructType:
    """Nested per-artist document: artist, albums[{album, year, <songs_field>[...]}]."""
    album = T.StructType(
        [
            T.StructField("album", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField(songs_field, T.ArrayType(_track_struct())),
        ]
    )
    return T.StructType(
        [
            T.StructField("artist", T.StringType()),
            T.StructField("albums", T.ArrayType(album)),
        ]
    )


# Documents written by this library's export use ``tracks``; the earlier export
# that ships as ``artist_docs`` names the inner array ``songs``.
EXPORT_DOCUMENT_SCHEMA = document_schema("tracks")
ARCHIVE_DOCUMENT_SCHEMA = document_schema("songs")

# Files under the library roots as a binary file listing returns them.
AUDIO_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# One scrape row and one rescan row.
TAG_ROW_SCHEMA = T.StructType(
    [T.StructField("scanned_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in FLAT_COLUMNS]
)
RESCAN_SCHEMA = T.StructType(
    [T.StructField("scanned_at", T.TimestampType()), T.StructField("change", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in FLAT_COLUMNS]
)
