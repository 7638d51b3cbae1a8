"""Jobs that look for unknown faults in the catalogue, and how much of it is scanned."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tagstar.operators import approx, discovery
from tagstar.schema import TAG_COLUMNS
from tagstar.session import fresh_dir
from tagstar.sources.catalog import drop_header_rows, read_table


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return drop_header_rows(read_table(spark, root, "tag_rows"))


def misspelt_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artist names that are probably typing errors of another, more frequent name."""
    return discovery.misspelt_artists(_rows(spark, root))


def _dependency_sql(determinants: tuple[str, ...], dependent: str) -> str:
    keys = ", ".join(determinants)
    present = " AND ".join(f"{tag} IS NOT NULL" for tag in (*determinants, dependent))
    return f"""SELECT '{'+'.join(determinants)}' AS determinants, '{dependent}' AS dependent,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(coalesce(sum(n) - sum(most), 0) AS BIGINT) AS exceptions
FROM (SELECT sum(n) AS n, max(n) AS most FROM (SELECT {keys}, {dependent}, count(*) AS n FROM r WHERE {present} GROUP BY ALL) GROUP BY {keys})"""


TAG_DEPENDENCIES_SQL = """
WITH r AS MATERIALIZED (SELECT * FROM tag_rows WHERE NOT coalesce(album = 'album' AND artist = 'artist' AND genre = 'genre'
  AND title = 'title' AND track = 'track' AND year = 'year' AND length = 'length' AND filename = 'filename', false))
""" + "\nUNION ALL ".join(
    _dependency_sql(determinants, dependent)
    for size in (1, 2) for determinants in combinations(sorted(TAG_COLUMNS), size) for dependent in TAG_COLUMNS if dependent not in determinants
)


def tag_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """How nearly every choice of one or two tags determines another, to find new quality checks."""
    return discovery.tag_dependencies(_rows(spark, root))


def rolling_scan_coverage(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Different files scanned in the 30 days up to each day, from a stored summary per day.

    The summaries go to a parquet table under ``out_dir``; any other range of days can be
    answered from it with :func:`tagstar.operators.approx.files_scanned_between`.
    """
    out_dir = out_dir or fresh_dir(spark, "daily_scans")
    events = _rows(spark, root).select("filename", "scanned_at").unionByName(read_table(spark, root, "tag_rescans").select("filename", "scanned_at"))
    approx.daily_scan_summaries(events).write.mode("errorifexists").parquet(out_dir)
    return approx.rolling_scan_coverage(spark.read.parquet(out_dir))
