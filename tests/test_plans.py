"""Shapes of physical plans that the design relies on at scale."""

from __future__ import annotations

import re

import pytest

from tagstar.plans import catalog, cleanup, estimates, history


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_columns(plan: str) -> list[set[str]]:
    return [{re.sub(r"#\d+L?$", "", c) for c in cols.split(",")} for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(catalog.artist_dimension(spark, sf001))
    scans = _scanned_columns(plan)
    # The main scan reads the artist and the filename used by the header test;
    # only the scan for rows named like the header reads every column, behind a
    # pushed-down equality that row-group statistics can skip.
    assert {"artist", "filename"} in scans
    assert "EqualTo(filename,filename)" in plan


def test_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = _plan(catalog.count_by_album(spark, sf001))
    assert "partial_count" in plan


def test_top_albums_limit_before_the_shuffle(spark, sf001):
    plan = _plan(catalog.top_albums_per_artist(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_event_is_one_partial_aggregation(spark, sf001):
    from tagstar.operators import history as ops
    from tagstar.sources.catalog import read_table

    events = ops.change_events(read_table(spark, sf001, "tag_rows"), read_table(spark, sf001, "tag_rescans"))
    plan = _plan(ops.merge_rescans(events))
    assert "Window" not in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan


@pytest.mark.parametrize(
    "job",
    [catalog.validate_catalog, catalog.album_listing, history.tag_history, cleanup.track_number_gaps,
     estimates.approx_catalog_stats],
)
def test_no_python_in_plain_jobs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize(
    "job",
    [catalog.flatten_star, catalog.album_listing, cleanup.document_catalog_drift, history.tag_history,
     estimates.predict_missing_genre],
)
def test_no_cartesian_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
