"""The twelve-row edge table: ties, key collisions, NULLs, blanks, bounds and odd text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagstar.operators import normalize as N
from tagstar.operators import quality as Q
from tagstar.operators import reports as R
from tagstar.operators import windows as W
from tagstar.operators.nested import nest_albums, nest_documents, nested_album_summary, unnest_documents
from tagstar.schema import FLAT_SCHEMA
from tests.oracle import same_multiset, spark_rows

# Made-up catalogue rows, one per corner case.
EDGE_ROWS = [
    ("One", "Ash", "Rock", "Intro", 1, 1999, 218000, "f01"),
    ("One", "Ash", "Rock", "Second", 2, 1999, 201000, "f02"),
    ("One", "Ash", "Rock", "Alt take", 2, 1999, 179999, "f03"),
    ("One", "Ash", "Jazz", "Tenth", 10, 2001, 6000000, "f04"),
    ("One", "Birch", "Rock", "Namesake", 1, 1920, 59999, "f05"),
    ("C", "AB", "Pop", "Left", 1000, 10000, 1000, "f06"),
    ("BC", "A", "Pop", "Right", 1001, 10001, 2000, "f07"),
    ("Orphan", None, "Pop", "No artist", 3, 2000, 3000, "f08"),
    (None, "Ash", None, "Single", None, None, 4000, "f09"),
    ("One", "Birch", " ", None, None, None, 5000, "f10"),
    ("Two", "Birch", "Rock", "No length", 0, 1919, None, "f11"),
    ("Été", "Élan", "Rock", 'Say "hi"', 1, 2010, 60000, "f12"),
]


@pytest.fixture(scope="module")
def flat(spark):
    return spark.createDataFrame(EDGE_ROWS, FLAT_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def star(flat):
    return N.normalize_catalog(flat)


def test_stats(flat):
    assert tuple(R.catalog_stats(flat).first()) == (12, 5, 6)


def test_dimensions(flat, star):
    assert (star["artists"].count(), star["albums"].count(), star["genres"].count()) == (5, 6, 4)
    # Without a separator ('AB', 'C') and ('A', 'BC') share a key.
    assert N.build_dimension(flat, "album", ["artist", "album"], sep="").select("album_id").distinct().count() == 5


def test_fact_keeps_rows_and_has_no_join(spark, star):
    assert star["tracks"].count() == 12
    fact = N.build_fact(spark.createDataFrame(EDGE_ROWS, FLAT_SCHEMA))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_encoders_agree_with_projection(flat, star):
    by_hash = N.encode_by_hash(flat, "artist", star["artists"]).select("filename", "artist_id")
    by_value = N.encode_by_value(flat, "genre", star["genres"]).select("filename", "genre_id")
    fact = star["tracks"]
    assert sorted(by_hash.collect()) == sorted(fact.select("filename", "artist_id").collect())
    assert sorted(by_value.collect()) == sorted(fact.select("filename", "genre_id").collect())


def test_largest_albums_and_histogram(flat, star):
    rows = [tuple(r) for r in R.largest_albums(flat).collect()]
    assert len(rows) == 8
    assert rows[0] == ("Ash", "One", 4) and rows[1] == ("Birch", "One", 2)
    assert ("Ash", None, 1) in rows and (None, None, 1) in rows
    hist = [tuple(r) for r in R.album_size_histogram(R.count_by_album(star["tracks"])).collect()]
    assert hist == [(1, 6), (2, 1), (4, 1)]


def test_violations(star):
    got = {}
    for r in Q.validate_catalog(star["tracks"]).collect():
        got.setdefault(r.rule, []).append(r.filename)
    assert {k: sorted(v) for k, v in got.items()} == {
        "R1": ["f07", "f11"], "R2": ["f07", "f11"], "R3": ["f09"], "R4": ["f10"],
        "R5": ["f08"], "R6": ["f10"], "R7": ["f08"], "R8": ["f10"],
    }
    counts = {r.rule: (r.violations, r.files) for r in Q.violation_counts_by_rule(star["tracks"]).collect()}
    assert counts["R1"] == (2, 2) and len(counts) == 8


def test_album_listing(star):
    rows = W.album_listing(star["tracks"]).collect()
    assert len(rows) == 9
    by_title = {r.title: (r.fmt_track, r.fmt_length, r.fmt_running_time) for r in rows}
    assert by_title["Intro"] == ("1/15", "03:38", "03:38")
    assert by_title["Second"] == ("2/15", "03:21", "09:58")
    assert by_title["Alt take"] == ("2/15", "02:59", "09:58")
    assert by_title["Tenth"] == ("10/15", "100:00", "109:58")
    assert by_title["No length"] == ("0/0", None, None)


def test_position_can_count_songs(star):
    by_title = {r.title: r.fmt_track for r in W.album_listing(star["tracks"], total="count").collect()}
    assert by_title["Intro"] == "1/4" and by_title["Tenth"] == "10/4"


def test_documented_album_example(spark):
    """Fifteen songs numbered 1 to 15 give '1/120', and times accumulate."""
    lengths = [218000, 201000, 179000] + [100000] * 12
    rows = [("Album", "Artist", "Soul", f"T{i}", i, 1970, lengths[i - 1], f"g{i:02d}") for i in range(1, 16)]
    fact = N.build_fact(spark.createDataFrame(rows, FLAT_SCHEMA))
    top = W.album_listing(fact).limit(3).collect()
    assert [(r.fmt_track, r.fmt_length, r.fmt_running_time) for r in top] == [
        ("1/120", "03:38", "03:38"), ("2/120", "03:21", "06:59"), ("3/120", "02:59", "09:58")
    ]


def test_nesting_round_trip(flat, star):
    labelled = N.flatten_star(star)
    docs = nest_documents(labelled)
    assert nest_albums(labelled).count() == 10 and docs.count() == 6
    back = unnest_documents(docs, "tracks")
    cols = ["album", "artist", "genre", "title", "track", "year", "length", "filename"]
    assert same_multiset(spark_rows(back.select(cols)), spark_rows(labelled.select(cols)))
    # Arrays are sorted inside the documents, whatever the partitioning.
    again = nest_documents(labelled.repartition(7, "filename"))
    assert same_multiset(spark_rows(docs), spark_rows(again))


def test_nested_summary(flat):
    rows = {(r.artist, r.album, r.year): (r.nbr_tracks, r.total_time) for r in nested_album_summary(flat).collect()}
    assert len(rows) == 8
    assert rows[("Ash", "One", 1999)] == (3, "09:58")
    assert rows[("Ash", "One", 2001)] == (1, "100:00")
    assert rows[("Birch", "Two", 1919)] == (1, None)


def test_blank_keys(flat):
    flags = {r.filename: (r.blank_artist, r.blank_album, r.blank_genre) for r in N.blank_key_flags(flat).collect()}
    assert flags["f10"] == (False, False, True)
    assert flags["f08"] == (False, False, False)
    fact = N.build_fact(flat, blank_as_null=True)
    assert fact.where(F.col("filename") == "f10").first().genre_id is None
