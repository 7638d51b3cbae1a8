"""Reports that point at tags needing cleanup.

Each report folds rows to one row per distinct (group, value) before collecting
values into arrays, so an array holds distinct values (years, genres, track
numbers, spellings) rather than one entry per row, and a hot group is reduced
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tagstar.functions.columns import digits_to_number
from tagstar.session import materialize

# Unicode white space at either end of a text.
_OUTER_WHITESPACE = "(?U)^\\s+|\\s+$"


def strip_whitespace(c: str | Column) -> Column:
    """Text with leading and trailing Unicode white space removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _OUTER_WHITESPACE, "")


def _albums(df: DataFrame) -> DataFrame:
    return df.where(F.col("artist").isNotNull() & F.col("album").isNotNull())


def album_value_conflicts(df: DataFrame, column: str, out_name: str) -> DataFrame:
    """Albums (artist, album) whose rows hold two or more distinct non-NULL values of ``column``."""
    distinct_values = _albums(df).where(F.col(column).isNotNull()).select("artist", "album", column).distinct()
    return (
        distinct_values.groupBy("artist", "album")
        .agg(F.sort_array(F.collect_list(column)).alias(out_name))
        .where(F.size(out_name) >= 2)
    )


def album_year_conflicts(df: DataFrame) -> DataFrame:
    """Albums whose songs carry more than one year: artist, album, years ascending."""
    return album_value_conflicts(df, "year", "years")


def album_genre_conflicts(df: DataFrame) -> DataFrame:
    """Albums whose songs carry more than one genre text: artist, album, genres by code point."""
    return album_value_conflicts(df, "genre", "genres")


def track_number_gaps(df: DataFrame, low: int = 1, high: int = 1000) -> DataFrame:
    """Albums with missing or repeated track numbers among numbers ``low``..``high``.

    ``missing`` lists numbers from 1 to the largest track that no row has;
    ``repeated`` lists numbers found on two or more distinct filenames. Rows are
    first folded to one per (album, track number), bounded by ``high``.
    """
    in_range = _albums(df).where(F.col("track").between(low, high))
    per_track = in_range.groupBy("artist", "album", "track").agg(F.count_distinct("filename").alias("files"))
    per_album = per_track.groupBy("artist", "album").agg(
        F.max("track").alias("max_track"),
        F.collect_list("track").alias("numbers"),
        F.sort_array(F.collect_list(F.when(F.col("files") >= 2, F.col("track")))).alias("repeated"),
    )
    missing = F.array_except(F.sequence(F.lit(1), F.col("max_track")), F.col("numbers"))
    return (
        per_album.select(
            "artist", "album", F.col("max_track").cast("int"), missing.alias("missing"), "repeated"
        )
        .where((F.size("missing") > 0) | (F.size("repeated") > 0))
    )


def duplicate_recordings(df: DataFrame) -> DataFrame:
    """Songs by one artist stored as several files, ignoring case and outer white space.

    Keys are artist and title with outer white space removed and lower-cased by
    Unicode rules; inner spaces and accents still count.
    """
    keyed = df.where(F.col("artist").isNotNull() & F.col("title").isNotNull()).select(
        F.lower(strip_whitespace("artist")).alias("artist_key"),
        F.lower(strip_whitespace("title")).alias("title_key"),
        "filename",
    )
    return (
        keyed.groupBy("artist_key", "title_key")
        .agg(F.count_distinct("filename").alias("files"))
        .where(F.col("files") >= 2)
    )


@pandas_udf(StringType())
def normalize_name(names):
    """NFC, full case folding, outer white space removed, inner runs made one space."""
    import unicodedata

    return names.map(
        lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).casefold().split())
    )


def artist_name_variants(df: DataFrame) -> DataFrame:
    """Artist names that differ only in case, Unicode form or spacing.

    Rows are first counted per distinct artist text, so the normalisation runs
    once per spelling, not once per row.
    """
    spellings = df.where(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("rows"))
    normed = spellings.withColumn("norm_name", normalize_name("artist"))
    return (
        normed.groupBy("norm_name")
        .agg(F.sort_array(F.collect_list("artist")).alias("spellings"), F.sum("rows").cast("bigint").alias("rows"))
        .where(F.size("spellings") >= 2)
    )


DRIFT_COLUMNS = ["artist", "album", "year", "track", "title", "genre", "length"]


def document_catalog_drift(doc_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Files whose tags in the document export differ from the current scrape.

    Per non-NULL filename the sets of distinct tag tuples of both sides are
    compared. Both sides are tagged and folded by (filename, tuple) in one
    aggregation; only the tuples of files present on both sides that differ are
    then folded by (filename, column, value) for the per-column comparison. No
    pairs of rows are ever formed.
    """
    cols = DRIFT_COLUMNS
    sides = doc_rows.select("filename", *cols, F.lit(1).alias("side")).unionByName(
        catalog.select("filename", *cols, F.lit(2).alias("side"))
    ).where(F.col("filename").isNotNull())
    tuples = sides.groupBy("filename", *cols).agg(F.bit_or("side").alias("sides"))
    per_file = tuples.groupBy("filename").agg(
        F.bit_or("sides").alias("present"),
        F.count_if(F.col("sides") != 3).alias("unmatched"),
    ).where(F.col("unmatched") > 0)
    # Only tuples of files that differ are expanded per column.
    differing = tuples.join(per_file.where(F.col("present") == 3).select("filename"), "filename", "left_semi")
    values = differing.select(
        "filename",
        "sides",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
        ),
    )
    per_value = values.groupBy("filename", "column", "value").agg(F.bit_or("sides").alias("sides"))
    changed = (
        per_value.where(F.col("sides") != 3)
        .groupBy("filename")
        .agg(F.collect_set("column").alias("cols"))
    )
    ordered = F.filter(F.array(*[F.lit(c) for c in cols]), lambda x: F.array_contains(F.col("cols"), x))
    status = (
        F.when(F.col("present") == 1, F.lit("only_documents"))
        .when(F.col("present") == 2, F.lit("only_catalogue"))
        .otherwise(F.lit("changed"))
    )
    return per_file.join(changed, "filename", "left").select(
        "filename",
        status.alias("status"),
        F.when(
            F.col("present") == 3, F.coalesce(ordered, F.array().cast("array<string>"))
        ).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def suggest_missing_years(rows: DataFrame) -> DataFrame:
    """A year for album rows whose year tag is missing or invalid, where the album's valid years agree.

    ``rows`` holds the tags as text; a year is valid when it is digits from 1920 to
    10000. Returns one row per distinct (filename, artist, album, current_year)
    with ``suggested_year``. The agreed years are written first, one row per album,
    so that Spark can split the rows of a huge album in the join.
    """
    number = digits_to_number("year")
    valid = F.when(number.between(1920, 10000), number)
    albums = _albums(rows)
    years = albums.where(valid.isNotNull()).groupBy("artist", "album").agg(F.min(valid).alias("low"), F.max(valid).alias("high"))
    agreed = materialize(
        years.where(F.col("low") == F.col("high")).select("artist", "album", F.col("low").alias("suggested_year")), "album_years"
    )
    open_rows = albums.where(valid.isNull()).select("filename", "artist", "album", F.col("year").alias("current_year"))
    return (
        open_rows.join(agreed, ["artist", "album"])
        .select("filename", "artist", "album", "current_year", "suggested_year")
        .distinct()
    )
