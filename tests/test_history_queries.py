"""Change-history jobs against SQL statements of their results."""

from __future__ import annotations

import datetime as dt

import pytest

from tagstar.plans import history as H
from tagstar.schema import RESCAN_SCHEMA, TAG_ROW_SCHEMA
from tests.oracle import diff, duckdb_rows, same_multiset, spark_rows

CASES = [
    (H.merge_rescans, H.MERGE_RESCANS_SQL),
    (H.catalog_as_of, H.CATALOG_AS_OF_SQL),
    (H.tag_history, H.TAG_HISTORY_SQL),
    (H.changed_tag_fields, H.CHANGED_TAG_FIELDS_SQL),
    (H.artist_renames, H.ARTIST_RENAMES_SQL),
    (H.rescan_activity_by_month, H.RESCAN_ACTIVITY_BY_MONTH_SQL),
    (H.conflicting_filename_rows, H.CONFLICTING_FILENAME_ROWS_SQL),
    (H.library_size_by_month, H.LIBRARY_SIZE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    got = spark_rows(job(spark, root))
    want = duckdb_rows(root, sql)
    assert same_multiset(got, want), diff(got, want)


def test_merge_is_idempotent_and_incremental(spark, sf001):
    """Applying the rescans on top of an already merged state changes nothing."""
    from tagstar.operators import history as ops
    from tagstar.sources.catalog import read_table

    rows = read_table(spark, sf001, "tag_rows")
    rescans = read_table(spark, sf001, "tag_rescans")
    once = ops.latest_state(ops.change_events(rows, rescans))
    twice = ops.latest_state(once.unionByName(ops.rescan_events(rescans)))
    assert same_multiset(spark_rows(once), spark_rows(twice))
    # Scrape first, rescans as a later batch: same result as all at once.
    staged = ops.latest_state(ops.latest_state(ops.change_events(rows)).unionByName(ops.rescan_events(rescans)))
    assert same_multiset(spark_rows(staged), spark_rows(once))


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    """Months and moments are UTC whatever zone the session renders timestamps in."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for job, sql in ((H.rescan_activity_by_month, H.RESCAN_ACTIVITY_BY_MONTH_SQL), (H.catalog_as_of, H.CATALOG_AS_OF_SQL)):
            got = spark_rows(job(spark, sf001))
            want = duckdb_rows(sf001, sql)
            assert same_multiset(got, want), diff(got, want)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_merge_keeps_earlier_changes(spark, tmp_path):
    """A second batch is merged into the existing table; merging it again changes nothing."""
    def day(d):
        return dt.datetime(2025, 3, d)

    def folder(name, rows, rescans):
        root = tmp_path / name
        spark.createDataFrame(rows, TAG_ROW_SCHEMA).write.parquet(f"{root}/tag_rows.parquet")
        spark.createDataFrame(rescans, RESCAN_SCHEMA).write.parquet(f"{root}/tag_rescans.parquet")
        return str(root)

    # Made-up files: the first folder renames a and deletes b, the second adds c and reports b late.
    tags = ["Pop", "One", "1", "2000", "1000"]
    first = folder("first", [(day(1), "A", "Ash", *tags, "/m/a.mp3"), (day(1), "B", "Birch", *tags, "/m/b.mp3")],
                   [(day(4), "upsert", "A", "The Ash", *tags, "/m/a.mp3"), (day(5), "delete", *[None] * 7, "/m/b.mp3")])
    second = folder("second", [(day(2), "C", "Cedar", *tags, "/m/c.mp3")], [(day(3), "upsert", "B", "Birch", *tags, "/m/b.mp3")])
    table = str(tmp_path / "table")
    for root in (first, second, second):
        got = H.merge_rescans(spark, root, table)
        if root == second:
            assert sorted((r.filename, r.artist) for r in got.collect()) == [("/m/a.mp3", "The Ash"), ("/m/c.mp3", "Cedar")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_files_of_any_number_of_events_have_the_same_versions(spark, monkeypatch):
    """Made-up events of files with one to nine events over days: one shuffle, and the same rows in groups and in slices."""
    from tagstar.operators import history as ops

    start = dt.datetime(2025, 1, 1)
    rows = [
        (f"/m/{f}.mp3", start + dt.timedelta(hours=7 * e, minutes=f), (e + f) % 5 == 4, *[None if (e + f) % 5 == 4 else f"{c}{e // 2}" for c in ops.TAG_COLUMNS])
        for f in range(9) for e in range(f + 1)
    ]
    events = spark.createDataFrame(rows + rows[:7], "filename string, scanned_at timestamp, is_delete boolean, " + ", ".join(f"{c} string" for c in ops.TAG_COLUMNS))
    grouped = [ops.tag_history(events), ops.changed_tag_fields(events)]
    assert _plan(grouped[0]).count("Exchange hashpartitioning") == 1
    want = [spark_rows(df) for df in grouped]
    for limit in (3, 0):
        monkeypatch.setattr(ops, "FEW_EVENTS", limit)
        for df, rows in zip((ops.tag_history(events), ops.changed_tag_fields(events)), want):
            assert rows and same_multiset(spark_rows(df), rows)
