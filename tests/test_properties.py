"""Properties over generated catalogue rows, with Hypothesis."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagstar.operators import history as H
from tagstar.operators import normalize as N
from tagstar.operators import reports as R
from tagstar.operators.nested import nest_documents, unnest_documents
from tagstar.schema import FLAT_COLUMNS, FLAT_SCHEMA, RESCAN_SCHEMA, TAG_ROW_SCHEMA
from tests.oracle import same_multiset, spark_rows

# Small alphabets so that labels repeat and collide; made-up values.
labels = st.one_of(st.none(), st.sampled_from(["", " ", "A", "AB", "BC", "C", "Été", "a", "A "]))
numbers = st.one_of(st.none(), st.integers(min_value=0, max_value=1002))
rows = st.lists(
    st.tuples(labels, labels, labels, labels, numbers, numbers, st.one_of(st.none(), st.integers(0, 10**7)),
              st.sampled_from([f"/m/{i}.mp3" for i in range(12)])),
    min_size=0,
    max_size=25,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows)
def test_fact_equals_three_hash_encodings(spark, data):
    flat = spark.createDataFrame(data, FLAT_SCHEMA)
    star = N.normalize_catalog(flat)
    fact = star["tracks"]
    assert fact.count() == len(data)
    for name, (key, _) in N.DIMENSIONS.items():
        assert star[name].select(key).distinct().count() == star[name].count()
    enc = N.encode_by_hash(flat, "album", star["albums"], ["artist", "album"])
    enc = N.encode_by_hash(enc, "artist", star["artists"])
    enc = N.encode_by_hash(enc, "genre", star["genres"])
    cols = ["title", "track", "year", "length", "filename", "album_id", "artist_id", "genre_id"]
    assert same_multiset(spark_rows(enc.select(cols)), spark_rows(fact.select(cols)))


@SETTINGS
@given(data=rows)
def test_unnest_undoes_nesting(spark, data):
    flat = N.restore_labels(spark.createDataFrame(data, FLAT_SCHEMA))
    back = unnest_documents(nest_documents(flat), "tracks")
    assert same_multiset(spark_rows(back.select(FLAT_COLUMNS)), spark_rows(flat.select(FLAT_COLUMNS)))


@SETTINGS
@given(data=rows)
def test_reports_do_not_depend_on_partitioning(spark, data):
    one = spark.createDataFrame(data, FLAT_SCHEMA).coalesce(1)
    many = spark.createDataFrame(data, FLAT_SCHEMA).repartition(5)
    for report in (R.largest_albums, R.catalog_stats, R.top_albums_per_artist):
        assert same_multiset(spark_rows(report(one)), spark_rows(report(many)))


changes = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["upsert", "delete"]), labels, labels, st.sampled_from([f"/m/{i}.mp3" for i in range(4)])),
    max_size=15,
)


@SETTINGS
@given(scrape=changes, rescans=changes)
def test_incremental_merge_equals_one_shot(spark, scrape, rescans):
    def day(d):
        return dt.datetime(2025, 1, d)

    rows_df = spark.createDataFrame(
        [(day(d), a, b, None, None, None, None, None, f) for d, _, a, b, f in scrape], TAG_ROW_SCHEMA
    )
    resc_df = spark.createDataFrame(
        [(day(d), c, a if c == "upsert" else None, b if c == "upsert" else None, None, None, None, None, None, f)
         for d, c, a, b, f in rescans],
        RESCAN_SCHEMA,
    )
    once = H.merge_rescans(H.change_events(rows_df, resc_df))
    staged_state = H.latest_state(H.latest_state(H.change_events(rows_df)).unionByName(H.rescan_events(resc_df)))
    assert same_multiset(spark_rows(once), spark_rows(H.present_files(staged_state)))


minutes = st.lists(st.tuples(st.sampled_from(["/m/a", "/m/b", "/m/c"]), st.integers(0, 300)), max_size=30, unique=True)


@SETTINGS
@given(data=minutes)
def test_neighbours_match_a_plain_window(spark, data):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    start = dt.datetime(2025, 3, 1)
    df = spark.createDataFrame(
        [(f, start + dt.timedelta(minutes=m), m) for f, m in data], "filename string, scanned_at timestamp, m int"
    )
    w = Window.partitionBy("filename").orderBy("scanned_at")
    for direction, shift in (("prev", F.lag), ("next", F.lead)):
        got = H.with_neighbour(df, F.struct("m"), "n", direction).select("filename", "m", F.col("n.m").alias("n"))
        want = df.select("filename", "m", shift("m").over(w).alias("n"))
        assert same_multiset(spark_rows(got), spark_rows(want))
