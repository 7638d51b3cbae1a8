"""Catalogue statistics and album reports.

Every report returns a whole DataFrame; only the preview limits rows. Counts run
as partial aggregations before the shuffle, so a huge album or a hot artist
("Various Artists") adds one row per task, not per track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstar.operators.normalize import DIMENSIONS


def catalog_stats(df: DataFrame) -> DataFrame:
    """One row: total_rows, distinct non-NULL artists, distinct (album, artist) with both set."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("artist").alias("artists"),
        F.count_distinct("album", "artist").alias("albums"),
    )


def count_by_album(fact: DataFrame) -> DataFrame:
    """Fact rows per (artist_id, album_id); NULL keys form groups of their own."""
    return fact.groupBy("artist_id", "album_id").agg(F.count(F.lit(1)).alias("track_count"))


def largest_albums(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Albums by number of songs with artist and album names, largest first.

    Groups are those of :func:`count_by_album`. A key is the hash of its labels,
    so grouping by the labels gives the same groups without hashing; an album
    whose artist is NULL has no key and shows a NULL name.
    """
    album = F.when(F.col("artist").isNotNull(), F.col("album")).alias("album")
    out = df.groupBy("artist", album).agg(F.count(F.lit(1)).alias("track_count"))
    if ordered:
        out = out.orderBy(F.desc("track_count"), F.asc_nulls_first("artist"), F.asc_nulls_first("album"))
    return out


def album_size_histogram(counts: DataFrame, ordered: bool = True) -> DataFrame:
    """How many (artist_id, album_id) groups have each track count.

    ``counts`` is the output of :func:`count_by_album`.
    """
    out = counts.groupBy("track_count").agg(F.count(F.lit(1)).alias("number_of_albums"))
    if ordered:
        out = out.orderBy(F.desc("number_of_albums"), F.asc("track_count"))
    return out


def preview_tables(star: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """First ``k`` rows of each dimension and of the fact, ordered by label, NULLs first.

    Ties break by id; the fact's label is the title and its id the filename.
    Each top-k is a bounded ``TakeOrderedAndProject``; the four results are stacked
    as (table_name, position, label, id).
    """
    parts = []
    sources = {name: (label, key) for name, (key, label) in DIMENSIONS.items()}
    sources["tracks"] = ("title", "filename")
    for name, (label, key) in sources.items():
        top = (
            star[name]
            .select(F.col(label).alias("label"), F.col(key).alias("id"))
            .orderBy(F.asc_nulls_first("label"), F.asc_nulls_first("id"))
            .limit(k)
        )
        ranked = top.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(F.asc_nulls_first("label"), F.asc_nulls_first("id"))),
        )
        parts.append(ranked.select(F.lit(name).alias("table_name"), F.col("position").cast("int"), "label", "id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_albums_per_artist(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` albums with the most rows for each non-NULL artist.

    Ties break by album text. The rank filter lets Spark keep a partial top-k per
    artist before the shuffle, so an artist with very many albums sends only
    ``k`` rows per task.
    """
    counts = (
        df.where(F.col("artist").isNotNull() & F.col("album").isNotNull())
        .groupBy("artist", "album")
        .agg(F.count(F.lit(1)).alias("track_count"))
    )
    w = Window.partitionBy("artist").orderBy(F.desc("track_count"), F.asc("album"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("artist", F.col("rank").cast("int"), "album", "track_count")
    )
