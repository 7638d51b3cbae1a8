"""Change-history jobs over ``tag_rows`` and ``tag_rescans``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tagstar.operators import history as H
from tagstar.session import fresh_dir
from tagstar.sources.catalog import drop_header_rows, read_table

# Moment at which catalog_as_of reconstructs the catalogue by default.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

_HEADER = """NOT coalesce(album = 'album' AND artist = 'artist' AND genre = 'genre' AND title = 'title'
    AND track = 'track' AND year = 'year' AND length = 'length' AND filename = 'filename', false)"""

_TAGS = ["album", "artist", "genre", "title", "track", "year", "length"]
_TAG_ORDER_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _TAGS)

# Scrape rows and rescans as one event log; at one instant a delete wins, else
# the greatest tags.
EVENTS_SQL = f"""
events AS (
  SELECT filename, scanned_at, false AS is_delete, {", ".join(_TAGS)} FROM tag_rows WHERE {_HEADER}
  UNION ALL
  SELECT filename, scanned_at, coalesce(change = 'delete', false),
    {", ".join(f"CASE WHEN coalesce(change = 'delete', false) THEN NULL ELSE {c} END" for c in _TAGS)}
  FROM tag_rescans
),
resolved AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY filename, scanned_at ORDER BY is_delete DESC, {_TAG_ORDER_DESC}) AS rn
    FROM events) WHERE rn = 1
)"""


def _latest_sql(where: str = "") -> str:
    return "WITH " + EVENTS_SQL + f"""
SELECT filename, scanned_at, {", ".join(_TAGS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY filename ORDER BY scanned_at DESC) AS rn FROM resolved {where}
) WHERE rn = 1 AND NOT is_delete"""


def _events(spark: SparkSession, root: str) -> DataFrame:
    return H.change_events(read_table(spark, root, "tag_rows"), read_table(spark, root, "tag_rescans"))


MERGE_RESCANS_SQL = _latest_sql()


def merge_rescans(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the scrape and rescans under ``root`` into the current catalogue table.

    The table keeps the deciding event per file, deletes included, so changes
    merged earlier stay unless a later event replaces them, and merging the same
    rows again changes nothing. A run appends only its own rows, and one aggregation
    over the table settles which count. Returns the files present.
    """
    table_dir = table_dir or fresh_dir(spark, "current_catalog")
    H.latest_state(_events(spark, root)).write.mode("append").parquet(table_dir)
    return H.present_files(H.latest_state(spark.read.parquet(table_dir)))


CATALOG_AS_OF_SQL = _latest_sql("WHERE scanned_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'")


def catalog_as_of(spark: SparkSession, root: str, moment: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The catalogue as it stood at ``moment`` (default 2025-07-01 00:00 UTC)."""
    return H.catalog_as_of(_events(spark, root), moment)


_ORDERED_SQL = "WITH " + EVENTS_SQL + f""",
ordered AS (
  SELECT *, row_number() OVER w AS rn, lag(is_delete) OVER w AS p_is_delete,
    {", ".join(f"lag({c}) OVER w AS p_{c}" for c in _TAGS)}
  FROM resolved WINDOW w AS (PARTITION BY filename ORDER BY scanned_at)
)"""

_DIFFERS = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in _TAGS)

TAG_HISTORY_SQL = _ORDERED_SQL + f""",
flags AS (SELECT *, (NOT is_delete AND (rn = 1 OR p_is_delete OR {_DIFFERS})) AS opens FROM ordered),
b AS (SELECT *, lead(scanned_at) OVER (PARTITION BY filename ORDER BY scanned_at) AS valid_to
      FROM flags WHERE opens OR is_delete)
SELECT filename, scanned_at AS valid_from, valid_to, {", ".join(_TAGS)} FROM b WHERE opens"""


def tag_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each file's tags with valid_from and valid_to."""
    return H.tag_history(_events(spark, root))


CHANGED_TAG_FIELDS_SQL = _ORDERED_SQL + f"""
SELECT filename, scanned_at, changed_columns FROM (
  SELECT filename, scanned_at,
    list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in _TAGS)}], lambda x: x IS NOT NULL)
      AS changed_columns
  FROM ordered WHERE rn > 1 AND NOT p_is_delete AND NOT is_delete
) WHERE len(changed_columns) > 0"""


def changed_tag_fields(spark: SparkSession, root: str) -> DataFrame:
    """For each rescan that changed an existing file, the tag fields that changed."""
    return H.changed_tag_fields(_events(spark, root))


ARTIST_RENAMES_SQL = _ORDERED_SQL + """
SELECT p_artist AS old_artist, artist AS new_artist,
  CAST(count(DISTINCT filename) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS changes
FROM ordered
WHERE rn > 1 AND NOT p_is_delete AND NOT is_delete
  AND artist IS NOT NULL AND p_artist IS NOT NULL AND artist <> p_artist
GROUP BY p_artist, artist"""


def artist_renames(spark: SparkSession, root: str) -> DataFrame:
    """How often one artist name replaced another on the same file across rescans."""
    return H.artist_renames(_events(spark, root))


RESCAN_ACTIVITY_BY_MONTH_SQL = """
SELECT strftime(timezone('UTC', scanned_at), '%Y-%m') AS month, change,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT filename) AS BIGINT) AS files
FROM (SELECT DISTINCT * FROM tag_rescans) GROUP BY 1, 2"""


def rescan_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rescan changes per calendar month and kind."""
    return H.rescan_activity_by_month(read_table(spark, root, "tag_rescans"))


CONFLICTING_FILENAME_ROWS_SQL = f"""
WITH v AS (
  SELECT filename, count(*) AS n FROM tag_rows WHERE {_HEADER}
  GROUP BY filename, {", ".join(_TAGS)}
)
SELECT filename, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY filename HAVING count(*) >= 2"""


def conflicting_filename_rows(spark: SparkSession, root: str) -> DataFrame:
    """Paths reported more than once in one scrape with different tags."""
    return H.conflicting_filename_rows(drop_header_rows(read_table(spark, root, "tag_rows")))


LIBRARY_SIZE_BY_MONTH_SQL = "WITH " + EVENTS_SQL + """,
span AS (SELECT date_trunc('month', timezone('UTC', min(scanned_at))) AS low, date_trunc('month', timezone('UTC', max(scanned_at))) AS high FROM events),
months AS (SELECT unnest(generate_series(low, high, INTERVAL 1 MONTH)) AS m FROM span),
state AS (
  SELECT m, filename, arg_max(is_delete, scanned_at) AS gone,
    arg_max(coalesce(CASE WHEN regexp_full_match(trim(length, ' '), '[0-9]+') THEN TRY_CAST(trim(length, ' ') AS BIGINT) END, 0), scanned_at) AS ms
  FROM months JOIN resolved ON timezone('UTC', scanned_at) < m + INTERVAL 1 MONTH GROUP BY m, filename)
SELECT strftime(m, '%Y-%m') AS month, CAST(count(*) FILTER (WHERE NOT gone) AS BIGINT) AS files,
  CAST(coalesce(sum(ms) FILTER (WHERE NOT gone), 0) AS BIGINT) AS total_ms
FROM state GROUP BY m"""


def library_size_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Files present and total playing time at the end of each month."""
    return H.library_size_by_month(_events(spark, root))
