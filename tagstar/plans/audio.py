"""Jobs over ``audio_files``: listing, tag ingest, rejects, duplicates, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.operators import audio as A
from tagstar.operators import history as H
from tagstar.operators import ingest as I
from tagstar.operators.normalize import normalize_catalog
from tagstar.operators.quality import validate_catalog
from tagstar.schema import TAG_COLUMNS
from tagstar.session import fresh_dir, materialize
from tagstar.sources.audio import list_audio_files, paths_below, read_file_heads
from tagstar.sources.catalog import drop_header_rows, read_table, type_numbers
from tagstar.sources.delimited import write_delimited

_EXT = "lower(regexp_extract(path, '\\.([^./]*)$', 1))"
_HAS_EXT = "regexp_matches(path, '\\.[^./]*$')"

SCAN_AUDIO_FILES_SQL = f"""
SELECT path, {_EXT} AS extension, length FROM audio_files
WHERE {_HAS_EXT} AND {_EXT} IN ('mp3', 'flac', 'm4a')"""


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "audio_files")


def scan_audio_files(spark: SparkSession, root: str) -> DataFrame:
    """Audio files by extension, in any letter case."""
    return A.scan_audio_files(_files(spark, root))


AUDIO_FORMAT_BREAKDOWN_SQL = f"""
SELECT CASE WHEN {_HAS_EXT} THEN {_EXT} ELSE '' END AS extension,
  CAST(count(*) AS BIGINT) AS files, CAST(sum(length) AS BIGINT) AS bytes,
  CAST(count(*) FILTER (WHERE length = 0) AS BIGINT) AS empty_files
FROM audio_files GROUP BY 1"""


def audio_format_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per extension under the library roots."""
    return A.audio_format_breakdown(_files(spark, root))


FLAG_FILENAMES_SQL = f"""
SELECT path, regexp_matches(path, '[^\\x00-\\x7F]') AS non_ascii_path FROM audio_files
WHERE {_HAS_EXT} AND {_EXT} IN ('mp3', 'flac', 'm4a')"""


def flag_filenames(spark: SparkSession, root: str) -> DataFrame:
    """Audio paths a Latin-1 re-decoding would change, with a warning logged for each."""
    return I.warn_flagged(I.flag_filenames(_files(spark, root)))


def extract_tags(spark: SparkSession, root: str) -> DataFrame:
    """The seven ID3 frame texts and audio duration of each tagged audio file."""
    return I.extract_tags(I.read_audio_tags(_files(spark, root)))


def clean_tags(spark: SparkSession, root: str) -> DataFrame:
    """Track and year of each tagged audio file, cut and typed."""
    return I.clean_tags(I.read_audio_tags(_files(spark, root)))


def fill_length(spark: SparkSession, root: str) -> DataFrame:
    """Length tag, else audio duration, of each tagged audio file."""
    return I.fill_length(I.read_audio_tags(_files(spark, root)))


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Audio files the tag ingest leaves out, with the reason."""
    return I.ingest_rejects(I.read_audio_tags(_files(spark, root)))


def ingest_audio_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Audio files to flat catalogue rows, as the tag scraper does.

    Frames are read once into a parquet table under ``out_dir``; from it the job
    writes the accepted rows as tab-delimited text with a header per file
    (``catalog/``) and the rejects with path and reason (``rejects/``). Returns
    the accepted rows with the non-ASCII path flag.
    """
    out_dir = out_dir or fresh_dir(spark, "ingest")
    I.read_audio_tags(_files(spark, root)).write.mode("errorifexists").parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    accepted = I.accepted_rows(parsed)
    write_delimited(accepted.drop("non_ascii_path"), f"{out_dir}/catalog")
    I.ingest_rejects(parsed).write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    return accepted


DUPLICATE_AUDIO_CONTENT_SQL = """
SELECT md5(content) AS content_md5, CAST(count(*) AS BIGINT) AS files, CAST(any_value(octet_length(content)) AS BIGINT) AS bytes,
  list_sort(list(path)) AS paths
FROM audio_files WHERE length > 0 GROUP BY md5(content) HAVING count(*) >= 2"""


def duplicate_audio_content(spark: SparkSession, root: str) -> DataFrame:
    """Byte-identical files stored under different paths."""
    return A.duplicate_audio_content(_files(spark, root))


AUDIO_CATALOG_RECONCILE_SQL = f"""
WITH a AS (SELECT DISTINCT path FROM audio_files WHERE {_HAS_EXT} AND {_EXT} IN ('mp3', 'flac', 'm4a')),
c AS (SELECT DISTINCT filename AS path FROM tag_rows
      WHERE filename IS NOT NULL AND NOT coalesce(album = 'album' AND artist = 'artist' AND genre = 'genre'
        AND title = 'title' AND track = 'track' AND year = 'year' AND length = 'length' AND filename = 'filename', false))
SELECT coalesce(a.path, c.path) AS path, CASE WHEN a.path IS NULL THEN 'missing_file' ELSE 'unscanned_file' END AS status
FROM a FULL OUTER JOIN c ON a.path = c.path WHERE a.path IS NULL OR c.path IS NULL"""


def audio_catalog_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue paths without a file and audio files never scanned."""
    audio = I.select_audio_files(_files(spark, root)).select("path")
    catalog = drop_header_rows(read_table(spark, root, "tag_rows")).select(F.col("filename").alias("path"))
    return A.reconcile(audio, catalog)


def incremental_rescan(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Changes that bring the catalogue up to date with the library, from changed files only.

    Writes ``changes/`` and ``rejects/`` (path and reason) under ``out_dir`` and
    returns the changes: an upsert per new or modified file, a delete per file gone.
    """
    files = _files(spark, root)
    found = materialize(I.changed_files(files, drop_header_rows(read_table(spark, root, "tag_rows"))), "changed_files")
    return _write_changes(I.read_changed_tags(files, found), found, out_dir)


def rescan_folder(spark: SparkSession, library: str, tag_rows: DataFrame, out_dir: str | None = None) -> DataFrame:
    """:func:`incremental_rescan` of the audio files in the folder ``library`` against the scrape rows ``tag_rows``.

    Files are listed by path and time; only new and modified ones are opened, and
    read no further than their tags. The filenames of ``tag_rows`` begin below ``library``.
    The listing skips empty files, so one that was scanned before counts as gone.
    """
    files = paths_below(list_audio_files(spark, library), library)
    found = materialize(I.changed_files(files, drop_header_rows(tag_rows)), "changed_files")
    changed = found.where(F.col("change") == F.lit("upsert"))
    return _write_changes(I.read_audio_tags(read_file_heads(changed, library)), found, out_dir)


def _write_changes(parsed: DataFrame, found: DataFrame, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or fresh_dir(found.sparkSession, "incremental_rescan")
    changes, rejects = I.rescan_changes(materialize(parsed, "changed_tags"), found)
    changes.write.mode("errorifexists").parquet(f"{out_dir}/changes")
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    return found.sparkSession.read.parquet(f"{out_dir}/changes")


def refresh_library(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Bring the whole catalogue up to date with the library, parsing tags of changed files only.

    A file not modified since its last scan keeps that scan's tags; new and modified
    ones are read, and files gone from the library leave the catalogue. Writes
    ``catalog/``, the star's four tables, ``violations/`` of the quality rules and
    ``rejects/`` (path and reason) under ``out_dir``, and returns the catalogue.
    """
    out_dir = out_dir or fresh_dir(spark, "library")
    files, scrape = _files(spark, root), read_table(spark, root, "tag_rows")
    found = materialize(I.changed_files(files, drop_header_rows(scrape)), "changed_files")
    parsed = materialize(I.read_changed_tags(files, found), "changed_tags")
    changes, rejects = I.rescan_changes(parsed, found)

    scanned = H.latest_state(H.change_events(scrape))
    kept = scanned.join(found.select(F.col("path").alias("filename")), "filename", "left_anti")
    columns = ["filename", *TAG_COLUMNS]
    rows = kept.select(*columns).unionByName(changes.where(F.col("change") == F.lit("upsert")).select(*columns))
    type_numbers(rows).write.mode("errorifexists").parquet(f"{out_dir}/catalog")
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects")

    catalog = spark.read.parquet(f"{out_dir}/catalog")
    for name, table in normalize_catalog(catalog).items():
        table.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    fact = normalize_catalog(catalog)["tracks"]
    validate_catalog(fact).write.mode("errorifexists").parquet(f"{out_dir}/violations")
    return catalog


def album_artist_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Albums whose files lie under several artist folders."""
    return A.album_artist_mismatch(I.read_audio_tags(read_table(spark, root, "album_files")))


RESCAN_LATENCY_SQL = """
SELECT DISTINCT r.filename, r.scanned_at, a.modification_time,
  CAST((epoch_us(r.scanned_at) - epoch_us(a.modification_time)) // 1000 AS BIGINT) AS delay_ms
FROM tag_rescans r JOIN audio_files a ON a.path = r.filename
WHERE r.change = 'upsert' AND a.modification_time <= r.scanned_at"""


def rescan_latency(spark: SparkSession, root: str) -> DataFrame:
    """Delay between a file's modification and each rescan that reported it."""
    return H.rescan_latency(read_table(spark, root, "tag_rescans"), _files(spark, root))
