"""Typing errors, tag dependencies and scan coverage against plain versions."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagstar.operators import approx, discovery
from tagstar.plans import discovery as D
from tagstar.schema import FLAT_COLUMNS
from tests.oracle import diff, duckdb_rows, same_multiset, spark_rows


def _one_slip_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        places = [k for k in range(len(a)) if a[k] != b[k]]
        swap = len(places) == 2 and places[1] == places[0] + 1 and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]]
        return len(places) == 1 or swap
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _plain_pairs(artists) -> set:
    rows = Counter(unicodedata.normalize("NFC", name).lower().strip(" ") for name in artists if name is not None)
    names = [name for name in rows if len(name) >= 5]
    return {(a, b, rows[a], rows[b]) for a in names for b in names if rows[a] < rows[b] and _one_slip_apart(a, b)}


def test_misspelt_names_equal_a_full_comparison(spark, sf0001):
    """Made-up names: swaps, accents in both Unicode forms, repeated letters, other scripts, short and equally frequent ones."""
    names = {"Aurora": 5, "aurroa": 1, "AURORA ": 2, "Aurorra": 3, "Aurra": 1, "Auror": 1, "Eléna": 2, "Eléna": 2, "Elena": 1, "Elenna": 1,
             "aaaaa": 1, "aaaaaa": 2, "aaaaaaa": 3, "かなかなか": 2, "かなかなが": 1, "abcd": 1, "abce": 9, "tie one": 2, "tie one!": 2, "": 3, "    ": 1, "\U0001f3b5song": 2, "\U0001f3b6song": 1}
    artists = [name for name, n in names.items() for _ in range(n)] + [None]
    found = discovery.misspelt_artists(spark.createDataFrame([(name,) for name in artists], "artist string"))
    want = _plain_pairs(artists)
    assert {tuple(row) for row in found.collect()} == want and len(want) > 8 and found.count() == len(want)
    table = [row.artist for row in D._rows(spark, sf0001).select("artist").collect()]
    assert {tuple(row) for row in D.misspelt_artists(spark, sf0001).collect()} == _plain_pairs(table)


def test_dependencies_equal_the_statement(spark, sf0001):
    got, want = spark_rows(D.tag_dependencies(spark, sf0001)), duckdb_rows(sf0001, D.TAG_DEPENDENCIES_SQL)
    assert len(got) == 147 and same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize("share, bucket_rows", [(0.05, 100), (0.01, 10_000), (0.9, 10)])
def test_dependencies_are_the_same_however_rows_are_dealt(spark, sf0001, share, bucket_rows):
    got = spark_rows(discovery.tag_dependencies(D._rows(spark, sf0001), share=share, bucket_rows=bucket_rows))
    want = duckdb_rows(sf0001, D.TAG_DEPENDENCIES_SQL)
    assert same_multiset(got, want), diff(got, want)


def test_rows_are_dealt_once_a_rare_value(spark):
    """Not once for each of the 56 sets of two or three tags."""
    values = spark.range(100).select(*(F.when(F.col("id") >= k, F.col("id").cast("string").cast("binary")).alias(f"v{k}") for k in range(7)), F.lit(0b11).alias("frequent"))
    dealt = discovery._dealt(values, 7, buckets=3)
    assert {row.lead: row["count"] for row in dealt.groupBy("lead").count().collect()} == {k: 100 - k for k in range(2, 7)}


def test_planted_dependency_and_its_exceptions(spark):
    rows = [(f"album{k % 7}", f"artist{k % 7 // 2}", None, str(k), str(k % 3), "1999" if k else "2000", None, f"/{k}") for k in range(70)]
    found = {(row.determinants, row.dependent): (row.rows, row.exceptions) for row in discovery.tag_dependencies(spark.createDataFrame(rows, FLAT_COLUMNS_DDL)).collect()}
    assert found["album", "artist"] == (70, 0) and found["album", "year"] == (70, 1)
    assert found["album+track", "artist"] == (70, 0) and found["genre", "artist"] == (0, 0)
    assert {value for value in discovery.tag_dependencies(spark.createDataFrame([], FLAT_COLUMNS_DDL)).select("rows").distinct().collect()} == {(0,)}


FLAT_COLUMNS_DDL = ", ".join(f"{name} string" for name in FLAT_COLUMNS)


def test_coverage_lies_near_exact_counts(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/tag_rows.parquet").where("filename != 'filename'").select("filename", "scanned_at")
    events = rows.union(spark.read.parquet(f"{sf001}/tag_rescans.parquet").select("filename", "scanned_at")).collect()
    by_day = {}
    for row in events:
        by_day.setdefault(row.scanned_at.astimezone(dt.timezone.utc).date() if row.scanned_at.tzinfo else row.scanned_at.date(), []).append(row.filename)
    found = D.rolling_scan_coverage(spark, sf001).collect()
    assert {row.day: row.rows for row in found} == {day: len(files) for day, files in by_day.items()}
    for row in found:
        exact = len({name for k in range(30) for name in by_day.get(row.day - dt.timedelta(k), ())})
        assert row.files == pytest.approx(exact, rel=0.05)


def test_any_range_of_days_from_summaries(spark):
    """Made-up scans around midnight and across a gap."""
    events = [("a", dt.datetime(2024, 1, 1, 23, 59)), ("a", dt.datetime(2024, 1, 2)), ("b", dt.datetime(2024, 1, 2, 1)), ("c", dt.datetime(2024, 2, 5))]
    days = approx.daily_scan_summaries(spark.createDataFrame(events, "filename string, scanned_at timestamp"))
    count = lambda first, last: round(approx.files_scanned_between(days, first, last).first().files)
    assert [count("2024-01-01", "2024-01-01"), count("2024-01-01", "2024-01-02"), count("2024-01-02", "2024-02-05"), count("2025-01-01", "2025-01-02")] == [1, 2, 3, 0]
    assert [(str(row.day), row.rows, round(row.files)) for row in approx.rolling_scan_coverage(days).orderBy("day").collect()] == [("2024-01-01", 1, 1), ("2024-01-02", 2, 2), ("2024-02-05", 1, 1)]
    assert approx.rolling_scan_coverage(days.where(F.lit(False))).collect() == []
