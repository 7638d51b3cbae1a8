"""Tag-cleanup jobs over ``tag_rows`` (and ``artist_docs`` for drift)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstar.operators import cleanup as K
from tagstar.operators import genres
from tagstar.operators.nested import unnest_documents
from tagstar.plans.catalog import CATALOG_SQL
from tagstar.sources.catalog import drop_header_rows, load_catalog, read_table


def _conflict_sql(column: str, out: str) -> str:
    return "WITH " + CATALOG_SQL + f"""
SELECT artist, album, list_sort(list(DISTINCT {column})) AS {out} FROM catalog
WHERE artist IS NOT NULL AND album IS NOT NULL AND {column} IS NOT NULL
GROUP BY artist, album HAVING count(DISTINCT {column}) >= 2"""


ALBUM_YEAR_CONFLICTS_SQL = _conflict_sql("year", "years")
ALBUM_GENRE_CONFLICTS_SQL = _conflict_sql("genre", "genres")


def album_year_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Albums whose songs carry more than one year."""
    return K.album_year_conflicts(load_catalog(spark, root))


def album_genre_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Albums whose songs carry more than one genre text."""
    return K.album_genre_conflicts(load_catalog(spark, root))


TRACK_NUMBER_GAPS_SQL = "WITH " + CATALOG_SQL + """,
t AS (SELECT artist, album, track, count(DISTINCT filename) AS files FROM catalog
      WHERE artist IS NOT NULL AND album IS NOT NULL AND track BETWEEN 1 AND 1000 GROUP BY 1, 2, 3),
a AS (SELECT artist, album, max(track) AS max_track, list(track) AS numbers,
        coalesce(list_sort(list(track) FILTER (WHERE files >= 2)), []) AS repeated
      FROM t GROUP BY 1, 2),
m AS (SELECT *, CAST(list_filter(range(1, max_track + 1), lambda x: NOT list_contains(numbers, x)) AS INTEGER[]) AS missing
      FROM a)
SELECT artist, album, max_track, missing, CAST(repeated AS INTEGER[]) AS repeated FROM m
WHERE len(missing) > 0 OR len(repeated) > 0"""


def track_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Albums with missing or repeated track numbers."""
    return K.track_number_gaps(load_catalog(spark, root))


DUPLICATE_RECORDINGS_SQL = f"""
WITH k AS (
  SELECT lower(regexp_replace(artist, '^\\s+|\\s+$', '', 'g')) AS artist_key,
         lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS title_key, filename
  FROM tag_rows
  WHERE artist IS NOT NULL AND title IS NOT NULL AND NOT coalesce(album = 'album' AND artist = 'artist'
    AND genre = 'genre' AND title = 'title' AND track = 'track' AND year = 'year' AND length = 'length'
    AND filename = 'filename', false)
)
SELECT artist_key, title_key, CAST(count(DISTINCT filename) AS BIGINT) AS files FROM k
GROUP BY 1, 2 HAVING count(DISTINCT filename) >= 2"""


def duplicate_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Songs by one artist stored as several files, ignoring case and outer spaces."""
    return K.duplicate_recordings(drop_header_rows(read_table(spark, root, "tag_rows")))


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Artist spellings that differ only in case, Unicode form or spacing."""
    return K.artist_name_variants(drop_header_rows(read_table(spark, root, "tag_rows")))


def document_catalog_drift(spark: SparkSession, root: str) -> DataFrame:
    """Files whose tags in the earlier document export differ from the current scrape."""
    docs = unnest_documents(read_table(spark, root, "artist_docs"), "songs")
    return K.document_catalog_drift(docs, load_catalog(spark, root))


SUGGEST_MISSING_YEARS_SQL = """
WITH r AS (
  SELECT filename, artist, album, year, CASE WHEN regexp_full_match(trim(year, ' '), '[0-9]+')
      AND TRY_CAST(trim(year, ' ') AS INTEGER) BETWEEN 1920 AND 10000 THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS valid
  FROM tag_rows
  WHERE artist IS NOT NULL AND album IS NOT NULL AND NOT coalesce(album = 'album' AND artist = 'artist'
    AND genre = 'genre' AND title = 'title' AND track = 'track' AND year = 'year' AND length = 'length'
    AND filename = 'filename', false)
),
a AS (SELECT artist, album, min(valid) AS suggested_year FROM r GROUP BY 1, 2 HAVING count(DISTINCT valid) = 1)
SELECT DISTINCT r.filename, r.artist, r.album, r.year AS current_year, a.suggested_year
FROM r JOIN a ON a.artist = r.artist AND a.album = r.album WHERE r.valid IS NULL"""


def suggest_missing_years(spark: SparkSession, root: str) -> DataFrame:
    """A year for album files without a valid one, where the rest of the album agrees."""
    return K.suggest_missing_years(drop_header_rows(read_table(spark, root, "tag_rows")))


def genre_canonical_forms(spark: SparkSession, root: str) -> DataFrame:
    """Every genre spelling with its canonical genre and the rows of both."""
    return genres.genre_canonical_forms(drop_header_rows(read_table(spark, root, "tag_rows")))
