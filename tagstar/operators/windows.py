"""Per-album positions and running times.

Only fact rows with a track number and an album key take part. The album total
("track/total", where total is the album's *sum* of track numbers) and the
running time (cumulative length in track order, equal track numbers sharing one
total) are computed on a pre-aggregate of one row per (album, track number),
then joined back on (album_id, track). The window therefore sorts one row per
distinct track number rather than every row of an album, and a very large album
spreads over the join by track number instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstar.functions.columns import format_duration


def album_songs(fact: DataFrame) -> DataFrame:
    """Fact rows that have both a track number and an album key."""
    return fact.where(F.col("track").isNotNull() & F.col("album_id").isNotNull())


def album_track_totals(rows: DataFrame, total: str = "sum") -> DataFrame:
    """Per (album_id, track): the album total and the running length.

    ``track_total`` is the album's sum of track numbers (``total="sum"``, so 15
    songs give 120) or its number of songs (``total="count"``). ``running_ms``
    sums the non-NULL lengths of all rows of the album whose track is at most
    this one; it is NULL when all of them are NULL.
    """
    if total not in ("sum", "count"):
        raise ValueError("total is 'sum' or 'count'")
    per_track = rows.groupBy("album_id", "track").agg(
        F.sum("length").alias("__len"),
        (F.sum("track") if total == "sum" else F.count(F.lit(1))).alias("__numbers"),
    )
    album = Window.partitionBy("album_id")
    upto = album.orderBy("track").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_track.select(
        "album_id",
        "track",
        F.sum("__numbers").over(album).alias("track_total"),
        F.sum("__len").over(upto).alias("running_ms"),
    )


def _with_totals(fact: DataFrame, total: str = "sum") -> DataFrame:
    rows = album_songs(fact)
    return rows.join(album_track_totals(rows, total), ["album_id", "track"], "inner")


def track_position(fact: DataFrame, total: str = "sum") -> DataFrame:
    """filename, album_id, track and ``fmt_track`` = 'track/total'."""
    return _with_totals(fact, total).select(
        "filename", "album_id", "track",
        F.concat(F.col("track").cast("string"), F.lit("/"), F.col("track_total").cast("string")).alias("fmt_track"),
    )


def running_time(fact: DataFrame) -> DataFrame:
    """filename, album_id, track, length and ``running_ms`` in track order within the album."""
    return _with_totals(fact).select("filename", "album_id", "track", "length", F.col("running_ms").cast("bigint"))


def album_listing(fact: DataFrame, ordered: bool = True, total: str = "sum") -> DataFrame:
    """album_id, title, fmt_track, fmt_length and fmt_running_time, by album and track."""
    out = _with_totals(fact, total).select(
        "album_id",
        "title",
        F.concat(F.col("track").cast("string"), F.lit("/"), F.col("track_total").cast("string")).alias("fmt_track"),
        format_duration("length").alias("fmt_length"),
        format_duration("running_ms").alias("fmt_running_time"),
        "track",
    )
    if ordered:
        out = out.orderBy("album_id", "track")
    return out.drop("track")


def format_durations(df: DataFrame) -> DataFrame:
    """filename, length and ``fmt_length`` as MM:SS for every row."""
    return df.select("filename", "length", format_duration("length").alias("fmt_length"))
