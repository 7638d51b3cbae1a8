"""Sketch-based estimates, graph clusters and genre suggestions over the scrape and rescans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.operators import approx as AP
from tagstar.operators import clusters as CL
from tagstar.operators import genre_model as G
from tagstar.session import fresh_dir
from tagstar.sources.catalog import drop_header_rows, load_catalog, read_table


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return drop_header_rows(read_table(spark, root, "tag_rows"))


def approx_catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows with estimated distinct artists and albums."""
    return AP.approx_catalog_stats(_rows(spark, root))


def approx_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """The twenty artists with the most rows, counted with a bounded-memory sketch."""
    return AP.approx_top_artists(_rows(spark, root))


def approx_distinct_files_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct files per month across the scrape and its rescans."""
    events = _rows(spark, root).select("filename", "scanned_at").unionByName(
        read_table(spark, root, "tag_rescans").select("filename", "scanned_at")
    )
    return AP.approx_distinct_files_by_month(events)


def artist_rename_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Artist names linked through files that carried one and later another, transitively."""
    scrape = _rows(spark, root).select("filename", "artist")
    rescans = read_table(spark, root, "tag_rescans").where(F.col("change") == "upsert").select("filename", "artist")
    return CL.artist_rename_clusters(scrape.unionByName(rescans))


def duplicate_file_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Files that are probably the same song, linked through shared tags transitively."""
    return CL.duplicate_file_clusters(load_catalog(spark, root))


def predict_missing_genre(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Suggested genres for files with a missing or blank genre, written beside the catalogue.

    The predictions go to a parquet table under ``out_dir``; the returned
    DataFrame is read back from it.
    """
    out_dir = out_dir or fresh_dir(spark, "genre_predictions")
    G.predict_missing_genre(load_catalog(spark, root)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def genre_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the genre suggestions (rows whose MD5 of filename ends in '0')."""
    return G.holdout_accuracy(load_catalog(spark, root))
