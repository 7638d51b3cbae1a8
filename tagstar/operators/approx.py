"""Cheap estimates with bounded memory, all as mergeable partial aggregates.

Distinct counts use the HyperLogLog sketch of Apache DataSketches
(``hll_sketch_agg``); heavy hitters use the frequent-items sketch behind
``approx_top_k``. Each task keeps a sketch of
fixed size and the sketches merge after the shuffle, so neither memory nor the
shuffle grows with the number of rows or distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstar.functions.columns import utc_month

# log2 of the number of HLL buckets: 2^14 buckets give a relative standard
# error of about 0.8%, so estimates stay well inside a 5% bound.
HLL_LG_K = 14
# Items tracked by the frequent-items sketch; its a-priori error is about
# 3.5 / (next power of two) of the row count, here about 0.02%.
TOP_K_TRACKED = 10_000


def approx_distinct(c: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of a string, binary or integer column."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_catalog_stats(rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact row count with estimated distinct artists and distinct (album, artist) pairs.

    A pair enters the sketch as a 64-bit hash of both texts; the sketch hashes
    its input to 64 bits anyway, so this adds no error of its own.
    """
    pair = F.when(F.col("album").isNotNull() & F.col("artist").isNotNull(), F.xxhash64("album", "artist"))
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        approx_distinct(F.col("artist"), lg_k).alias("artists"),
        approx_distinct(pair, lg_k).alias("albums"),
    )


def approx_top_artists(rows: DataFrame, k: int = 20, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The ``k`` artists with the most rows, with estimated counts, from a frequent-items sketch."""
    top = rows.where(F.col("artist").isNotNull()).agg(
        F.expr(f"approx_top_k(artist, {int(k)}, {int(tracked)})").alias("top")
    )
    return top.select(F.inline("top")).select(F.col("item").alias("artist"), F.col("count").cast("bigint").alias("est_rows"))


def approx_distinct_files_by_month(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC month: exact rows and estimated distinct filenames of (filename, scanned_at) events."""
    return events.groupBy(utc_month("scanned_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        approx_distinct(F.col("filename"), lg_k).alias("files"),
    )


def daily_scan_summaries(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row per UTC day: exact rows, and a sketch of the filenames scanned that day.

    Days are complete on their own, so new ones can be appended to a table of them.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("scanned_at") / 86_400_000_000).cast("int"))
    return events.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("filename", lg_k).alias("files_sketch"))


def files_scanned_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """One row: the estimated distinct files scanned from day ``first`` to ``last``, from daily summaries alone."""
    days = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("files_sketch")), F.lit(0)).cast("double").alias("files"))


def rolling_scan_coverage(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per day with scans: its rows, and the estimated distinct files of the ``days`` calendar days up to it.

    Every summary goes to the days that it counts for, and sketches merge before the
    shuffle, so the work depends on the number of days and not on that of scans.
    """
    until = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1)))
    merged = summaries.select(until.alias("day"), "files_sketch").groupBy("day").agg(F.hll_union_agg("files_sketch").alias("merged"))
    return summaries.select("day", "rows").join(merged, "day").select("day", "rows", F.hll_sketch_estimate("merged").cast("double").alias("files"))
