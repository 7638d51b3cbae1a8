"""Catalogue jobs over a folder of tables: star, reports, quality rules, album windows.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
``tag_rows`` parquet table, and returns a DataFrame. Beside each job is SQL that
states the same result over tables registered under their names; the tests run
it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstar.operators import normalize as N
from tagstar.operators import quality as Q
from tagstar.operators import reports as R
from tagstar.operators import windows as W
from tagstar.session import fresh_dir
from tagstar.sources.catalog import drop_header_rows, load_catalog, read_table

# Typed catalogue rows: header lines dropped, numbers typed when their trimmed
# text is ASCII digits only.
CATALOG_SQL = """
catalog AS (
  SELECT album, artist, genre, title,
    CASE WHEN regexp_full_match(trim(track, ' '), '[0-9]+') THEN TRY_CAST(trim(track, ' ') AS INTEGER) END AS track,
    CASE WHEN regexp_full_match(trim(year, ' '), '[0-9]+') THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(trim(length, ' '), '[0-9]+') THEN TRY_CAST(trim(length, ' ') AS BIGINT) END AS length,
    filename
  FROM tag_rows
  WHERE NOT coalesce(album = 'album' AND artist = 'artist' AND genre = 'genre' AND title = 'title'
    AND track = 'track' AND year = 'year' AND length = 'length' AND filename = 'filename', false)
)"""

# The track fact with hashed keys, keeping the labels for reports that need them.
FACT_SQL = CATALOG_SQL + """,
fact AS (
  SELECT title, track, year, length, filename,
    md5(artist || chr(31) || album) AS album_id, md5(artist) AS artist_id, md5(genre) AS genre_id,
    album, artist, genre
  FROM catalog
)"""


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return load_catalog(spark, root)


def _fact(spark: SparkSession, root: str, carry: list[str] | None = None) -> DataFrame:
    cat = _catalog(spark, root)
    keyed = N.with_keys(cat)
    return keyed.select(*N.build_fact(cat).columns, *(carry or []))


# --- keys and the star -------------------------------------------------------

SURROGATE_KEYS_SQL = "WITH " + FACT_SQL + "\nSELECT filename, artist_id, album_id, genre_id FROM fact"


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Hashed artist, album and genre keys for every catalogue row."""
    return N.surrogate_keys(_catalog(spark, root))


BLANK_KEY_FLAGS_SQL = "WITH " + CATALOG_SQL + """
SELECT filename,
  coalesce(trim(artist, ' ') = '', false) AS blank_artist,
  coalesce(trim(artist, ' ') = '', false) OR coalesce(trim(album, ' ') = '', false) AS blank_album,
  coalesce(trim(genre, ' ') = '', false) AS blank_genre
FROM catalog"""


def blank_key_flags(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose key text is empty after trimming spaces."""
    return N.blank_key_flags(_catalog(spark, root))


ARTIST_DIMENSION_SQL = "WITH " + CATALOG_SQL + """
SELECT DISTINCT md5(artist) AS artist_id, artist FROM catalog WHERE artist IS NOT NULL"""


def artist_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One hashed key per distinct artist name."""
    return N.artist_dimension(_catalog(spark, root))


ALBUM_DIMENSION_SQL = "WITH " + CATALOG_SQL + """
SELECT DISTINCT md5(artist || chr(31) || album) AS album_id, album FROM catalog
WHERE artist IS NOT NULL AND album IS NOT NULL"""


def album_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One key per distinct (artist, album)."""
    return N.album_dimension(_catalog(spark, root))


GENRE_DIMENSION_SQL = "WITH " + CATALOG_SQL + """
SELECT DISTINCT md5(genre) AS genre_id, genre FROM catalog WHERE genre IS NOT NULL"""


def genre_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One hashed key per distinct genre text."""
    return N.genre_dimension(_catalog(spark, root))


ENCODE_ARTIST_BY_HASH_SQL = "WITH " + FACT_SQL + """
SELECT album, genre, title, track, year, length, filename, artist_id FROM fact"""


def encode_artist_by_hash(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows with artist replaced by its dimension key, joined through the hash."""
    cat = _catalog(spark, root)
    return N.encode_by_hash(cat, "artist", N.artist_dimension(cat)).select(
        "album", "genre", "title", "track", "year", "length", "filename", "artist_id"
    )


ENCODE_GENRE_BY_VALUE_SQL = "WITH " + FACT_SQL + """
SELECT album, artist, title, track, year, length, filename, genre_id FROM fact"""


def encode_genre_by_value(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows with genre replaced by its dimension key, joined on the label text."""
    cat = _catalog(spark, root)
    return N.encode_by_value(cat, "genre", N.genre_dimension(cat)).select(
        "album", "artist", "title", "track", "year", "length", "filename", "genre_id"
    )


BUILD_TRACK_FACT_SQL = "WITH " + FACT_SQL + """
SELECT title, track, year, length, filename, album_id, artist_id, genre_id FROM fact"""


def build_track_fact(spark: SparkSession, root: str) -> DataFrame:
    """The track fact: labels replaced by hashed keys in one projection."""
    return N.build_fact(_catalog(spark, root))


def normalize_catalog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the star (artists, albums, genres, tracks) as parquet tables; return the fact.

    ``out_dir`` defaults to a fresh folder under the session's checkpoint folder.
    The returned fact is read back from the written table.
    """
    out_dir = out_dir or fresh_dir(spark, "star")
    star = N.normalize_catalog(_catalog(spark, root))
    for name, df in star.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/tracks")


NORMALIZE_CATALOG_SQL = BUILD_TRACK_FACT_SQL

DENORMALIZE_ARTIST_SQL = "WITH " + FACT_SQL + """
SELECT title, track, year, length, filename, album_id, artist FROM fact"""


def denormalize_artist(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with the artist key replaced by the artist name from the dimension."""
    cat = _catalog(spark, root)
    fact = N.build_fact(cat).drop("genre_id")
    return N.denormalize(fact, N.artist_dimension(cat)).select(
        "title", "track", "year", "length", "filename", "album_id", "artist"
    )


FLATTEN_STAR_SQL = "WITH " + CATALOG_SQL + """
SELECT title, track, year, length, filename,
  CASE WHEN artist IS NOT NULL THEN album END AS album, artist, genre
FROM catalog"""


def flatten_star(spark: SparkSession, root: str) -> DataFrame:
    """Album, artist and genre labels restored on every fact row through the dimensions."""
    return N.flatten_star(N.normalize_catalog(_catalog(spark, root)))


# --- quality rules -----------------------------------------------------------

VALIDATE_CATALOG_SQL = "WITH " + FACT_SQL + """
SELECT filename, 'R1' AS rule, 'track' AS "column", CAST(track AS VARCHAR) AS value FROM fact WHERE track < 1 OR track > 1000
UNION ALL SELECT filename, 'R2', 'year', CAST(year AS VARCHAR) FROM fact WHERE year < 1920 OR year > 10000
UNION ALL SELECT filename, 'R3', 'genre_id', genre_id FROM fact WHERE genre_id IS NULL
UNION ALL SELECT filename, 'R4', 'title', title FROM fact WHERE title IS NULL
UNION ALL SELECT filename, 'R5', 'artist_id', artist_id FROM fact WHERE artist_id IS NULL
UNION ALL SELECT filename, 'R6', 'track', CAST(track AS VARCHAR) FROM fact WHERE track IS NULL AND album_id IS NOT NULL
UNION ALL SELECT filename, 'R7', 'track', CAST(track AS VARCHAR) FROM fact WHERE track IS NOT NULL AND album_id IS NULL
UNION ALL SELECT filename, 'R8', 'year', CAST(year AS VARCHAR) FROM fact WHERE year IS NULL AND album_id IS NOT NULL"""


def validate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the eight rules, in one scan of the fact."""
    return Q.validate_catalog(_fact(spark, root))


def _check_sql(column: str, where: str) -> str:
    return "WITH " + FACT_SQL + f"\nSELECT filename, {column} FROM fact WHERE {where}"


CHECK_TRACK_RANGE_SQL = _check_sql("track", "track < 1 OR track > 1000")
CHECK_YEAR_RANGE_SQL = _check_sql("year", "year < 1920 OR year > 10000")
CHECK_MISSING_GENRE_SQL = _check_sql("genre_id", "genre_id IS NULL")
CHECK_MISSING_TITLE_SQL = _check_sql("title", "title IS NULL")
CHECK_MISSING_ARTIST_SQL = _check_sql("artist_id", "artist_id IS NULL")
CHECK_ALBUM_TRACK_MISSING_SQL = _check_sql("track", "track IS NULL AND album_id IS NOT NULL")
CHECK_TRACK_WITHOUT_ALBUM_SQL = _check_sql("track", "track IS NOT NULL AND album_id IS NULL")
CHECK_ALBUM_YEAR_MISSING_SQL = _check_sql("year", "year IS NULL AND album_id IS NOT NULL")


def check_track_range(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose track lies outside 1 to 1000, in filename order."""
    return Q.check_range(_fact(spark, root), "track", 1, 1000, ordered=False)


def check_year_range(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose year lies outside 1920 to 10000, in filename order."""
    return Q.check_range(_fact(spark, root), "year", 1920, 10000, ordered=False)


def check_missing_genre(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows without a genre key."""
    return Q.check_not_null(_fact(spark, root), "genre_id", ordered=False)


def check_missing_title(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows without a title."""
    return Q.check_not_null(_fact(spark, root), "title", ordered=False)


def check_missing_artist(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows without an artist key."""
    return Q.check_not_null(_fact(spark, root), "artist_id", ordered=False)


def check_album_track_missing(spark: SparkSession, root: str) -> DataFrame:
    """Album songs without a track number."""
    return Q.check_required_if(_fact(spark, root), "track", "album_id", ordered=False)


def check_track_without_album(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a track number but no album key."""
    return Q.check_forbidden_unless(_fact(spark, root), "track", "album_id", ordered=False)


def check_album_year_missing(spark: SparkSession, root: str) -> DataFrame:
    """Album songs without a year."""
    return Q.check_required_if(_fact(spark, root), "year", "album_id", ordered=False)


def _violations_cte() -> str:
    body = VALIDATE_CATALOG_SQL[len("WITH " + FACT_SQL):]
    return "WITH " + FACT_SQL + ",\nv AS (" + body + "\n)"


VIOLATION_COUNTS_BY_RULE_SQL = _violations_cte() + """
SELECT r.rule, CAST(count(v.filename) AS BIGINT) AS violations, CAST(count(DISTINCT v.filename) AS BIGINT) AS files
FROM (VALUES ('R1'), ('R2'), ('R3'), ('R4'), ('R5'), ('R6'), ('R7'), ('R8')) AS r(rule)
LEFT JOIN v ON v.rule = r.rule
GROUP BY r.rule"""


def violation_counts_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Violations and distinct offending files for each of the eight rules."""
    return Q.violation_counts_by_rule(_fact(spark, root))


VIOLATIONS_BY_ARTIST_SQL = _violations_cte().replace(
    "SELECT filename, 'R1' AS rule", "SELECT filename, artist, 'R1' AS rule"
).replace("UNION ALL SELECT filename, ", "UNION ALL SELECT filename, artist, ") + """
SELECT artist, rule, CAST(count(*) AS BIGINT) AS violations FROM v GROUP BY artist, rule"""


def violations_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """Violations per artist and rule, to show which artists need the most cleanup."""
    return Q.violations_by_artist(_fact(spark, root, carry=["artist"]))


DIRTY_FILES_SQL = _violations_cte() + """
SELECT filename, list_sort(list(DISTINCT rule)) AS rules FROM v GROUP BY filename"""


def dirty_files(spark: SparkSession, root: str) -> DataFrame:
    """Each file that needs tag editing, with the sorted rules it breaks."""
    return Q.dirty_files(_fact(spark, root))


_TAG_COLUMNS = ["album", "artist", "genre", "title", "track", "year", "length"]
_NUMBER_COLUMNS = ("track", "year", "length")


def _completeness_sql(c: str) -> str:
    malformed = (
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match(trim({c}, ' '), '[0-9]+'))"
        if c in _NUMBER_COLUMNS else "0"
    )
    return (
        f"SELECT '{c}' AS \"column\", CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing, "
        f"CAST(count(*) FILTER (WHERE trim({c}, ' ') = '') AS BIGINT) AS blank, "
        f"CAST({malformed} AS BIGINT) AS malformed FROM raw"
    )


# Raw scrape rows without header lines, counted per tag column.
TAG_COMPLETENESS_SQL = """WITH raw AS (
  SELECT * FROM tag_rows
  WHERE NOT coalesce(album = 'album' AND artist = 'artist' AND genre = 'genre' AND title = 'title'
    AND track = 'track' AND year = 'year' AND length = 'length' AND filename = 'filename', false)
)
""" + "\nUNION ALL ".join(_completeness_sql(c) for c in _TAG_COLUMNS)


def tag_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per tag column: rows, and how many are missing, blank or malformed numbers."""
    return Q.tag_completeness(drop_header_rows(read_table(spark, root, "tag_rows")))


# --- reports -----------------------------------------------------------------

CATALOG_STATS_SQL = "WITH " + CATALOG_SQL + """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(DISTINCT artist) AS BIGINT) AS artists,
  CAST(count(DISTINCT {'album': album, 'artist': artist}) FILTER (WHERE album IS NOT NULL AND artist IS NOT NULL) AS BIGINT) AS albums
FROM catalog"""


def catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct artists and distinct albums of the catalogue."""
    return R.catalog_stats(_catalog(spark, root))


COUNT_BY_ALBUM_SQL = "WITH " + FACT_SQL + """
SELECT artist_id, album_id, CAST(count(*) AS BIGINT) AS track_count FROM fact GROUP BY artist_id, album_id"""


def count_by_album(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per (artist_id, album_id), NULL keys included."""
    return R.count_by_album(N.build_fact(_catalog(spark, root)))


LARGEST_ALBUMS_SQL = "WITH " + FACT_SQL + """
SELECT any_value(artist) AS artist, any_value(CASE WHEN artist IS NOT NULL THEN album END) AS album,
  CAST(count(*) AS BIGINT) AS track_count
FROM fact GROUP BY artist_id, album_id
ORDER BY track_count DESC, artist NULLS FIRST, album NULLS FIRST"""


def largest_albums(spark: SparkSession, root: str) -> DataFrame:
    """Albums by number of songs, largest first, with artist and album names."""
    return R.largest_albums(_catalog(spark, root))


ALBUM_SIZE_HISTOGRAM_SQL = "WITH " + FACT_SQL + """,
c AS (SELECT count(*) AS track_count FROM fact GROUP BY artist_id, album_id)
SELECT CAST(track_count AS BIGINT) AS track_count, CAST(count(*) AS BIGINT) AS number_of_albums
FROM c GROUP BY track_count ORDER BY number_of_albums DESC, track_count"""


def album_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many albums have each number of songs."""
    return R.album_size_histogram(R.count_by_album(N.build_fact(_catalog(spark, root))))


PREVIEW_TABLES_SQL = "WITH " + FACT_SQL + """,
d AS (
  SELECT 'artists' AS table_name, artist AS label, artist_id AS id FROM (SELECT DISTINCT artist, artist_id FROM fact WHERE artist_id IS NOT NULL)
  UNION ALL SELECT 'albums', album, album_id FROM (SELECT DISTINCT album, album_id FROM fact WHERE album_id IS NOT NULL)
  UNION ALL SELECT 'genres', genre, genre_id FROM (SELECT DISTINCT genre, genre_id FROM fact WHERE genre_id IS NOT NULL)
  UNION ALL SELECT 'tracks', title, filename FROM fact
)
SELECT table_name, CAST(position AS INTEGER) AS position, label, id FROM (
  SELECT table_name, label, id,
    row_number() OVER (PARTITION BY table_name ORDER BY label NULLS FIRST, id NULLS FIRST) AS position
  FROM d) WHERE position <= 5"""


def preview_tables(spark: SparkSession, root: str) -> DataFrame:
    """First five rows of each dimension and of the fact, ordered by label."""
    return R.preview_tables(N.normalize_catalog(_catalog(spark, root)))


TOP_ALBUMS_PER_ARTIST_SQL = "WITH " + CATALOG_SQL + """,
c AS (SELECT artist, album, count(*) AS track_count FROM catalog
      WHERE artist IS NOT NULL AND album IS NOT NULL GROUP BY artist, album)
SELECT artist, CAST(rank AS INTEGER) AS rank, album, CAST(track_count AS BIGINT) AS track_count FROM (
  SELECT *, row_number() OVER (PARTITION BY artist ORDER BY track_count DESC, album) AS rank FROM c)
WHERE rank <= 3"""


def top_albums_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """The three largest albums of each artist."""
    return R.top_albums_per_artist(_catalog(spark, root))


# --- album windows -----------------------------------------------------------

_FMT = "CASE WHEN {x} IS NOT NULL THEN printf('%02d:%02d', {x} // 60000, ({x} // 1000) % 60) END"

FORMAT_DURATIONS_SQL = "WITH " + CATALOG_SQL + f"""
SELECT filename, length, {_FMT.format(x='length')} AS fmt_length FROM catalog"""


def format_durations(spark: SparkSession, root: str) -> DataFrame:
    """Every track length formatted as minutes and seconds."""
    return W.format_durations(_catalog(spark, root))


_ALBUM_ROWS = "WITH " + FACT_SQL + """,
a AS (
  SELECT *, sum(track) OVER (PARTITION BY album_id) AS total,
    sum(length) OVER (PARTITION BY album_id ORDER BY track RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM fact WHERE track IS NOT NULL AND album_id IS NOT NULL
)"""

TRACK_POSITION_SQL = _ALBUM_ROWS + """
SELECT filename, album_id, track, CAST(track AS VARCHAR) || '/' || CAST(total AS VARCHAR) AS fmt_track FROM a"""

RUNNING_TIME_SQL = _ALBUM_ROWS + """
SELECT filename, album_id, track, length, CAST(running AS BIGINT) AS running_ms FROM a"""

ALBUM_LISTING_SQL = _ALBUM_ROWS + f"""
SELECT album_id, title, CAST(track AS VARCHAR) || '/' || CAST(total AS VARCHAR) AS fmt_track,
  {_FMT.format(x='length')} AS fmt_length, {_FMT.format(x='running')} AS fmt_running_time
FROM a ORDER BY album_id, track"""


def track_position(spark: SparkSession, root: str) -> DataFrame:
    """'track/total' for each album track, total being the sum of the album's track numbers."""
    return W.track_position(N.build_fact(_catalog(spark, root)))


def running_time(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative running time of each album track in track order."""
    return W.running_time(N.build_fact(_catalog(spark, root)))


def album_listing(spark: SparkSession, root: str) -> DataFrame:
    """Album songs with position, formatted length and formatted running time."""
    return W.album_listing(N.build_fact(_catalog(spark, root)))
