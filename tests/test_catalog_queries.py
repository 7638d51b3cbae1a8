"""Catalogue jobs against SQL statements of their results, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tagstar.plans import catalog as C
from tests.oracle import diff, duckdb_rows, same_multiset, spark_rows

CASES = [
    (C.surrogate_keys, C.SURROGATE_KEYS_SQL),
    (C.blank_key_flags, C.BLANK_KEY_FLAGS_SQL),
    (C.artist_dimension, C.ARTIST_DIMENSION_SQL),
    (C.album_dimension, C.ALBUM_DIMENSION_SQL),
    (C.genre_dimension, C.GENRE_DIMENSION_SQL),
    (C.encode_artist_by_hash, C.ENCODE_ARTIST_BY_HASH_SQL),
    (C.encode_genre_by_value, C.ENCODE_GENRE_BY_VALUE_SQL),
    (C.build_track_fact, C.BUILD_TRACK_FACT_SQL),
    (C.normalize_catalog, C.NORMALIZE_CATALOG_SQL),
    (C.denormalize_artist, C.DENORMALIZE_ARTIST_SQL),
    (C.flatten_star, C.FLATTEN_STAR_SQL),
    (C.validate_catalog, C.VALIDATE_CATALOG_SQL),
    (C.check_track_range, C.CHECK_TRACK_RANGE_SQL),
    (C.check_year_range, C.CHECK_YEAR_RANGE_SQL),
    (C.check_missing_genre, C.CHECK_MISSING_GENRE_SQL),
    (C.check_missing_title, C.CHECK_MISSING_TITLE_SQL),
    (C.check_missing_artist, C.CHECK_MISSING_ARTIST_SQL),
    (C.check_album_track_missing, C.CHECK_ALBUM_TRACK_MISSING_SQL),
    (C.check_track_without_album, C.CHECK_TRACK_WITHOUT_ALBUM_SQL),
    (C.check_album_year_missing, C.CHECK_ALBUM_YEAR_MISSING_SQL),
    (C.violation_counts_by_rule, C.VIOLATION_COUNTS_BY_RULE_SQL),
    (C.violations_by_artist, C.VIOLATIONS_BY_ARTIST_SQL),
    (C.dirty_files, C.DIRTY_FILES_SQL),
    (C.tag_completeness, C.TAG_COMPLETENESS_SQL),
    (C.catalog_stats, C.CATALOG_STATS_SQL),
    (C.count_by_album, C.COUNT_BY_ALBUM_SQL),
    (C.largest_albums, C.LARGEST_ALBUMS_SQL),
    (C.album_size_histogram, C.ALBUM_SIZE_HISTOGRAM_SQL),
    (C.preview_tables, C.PREVIEW_TABLES_SQL),
    (C.top_albums_per_artist, C.TOP_ALBUMS_PER_ARTIST_SQL),
    (C.format_durations, C.FORMAT_DURATIONS_SQL),
    (C.track_position, C.TRACK_POSITION_SQL),
    (C.running_time, C.RUNNING_TIME_SQL),
    (C.album_listing, C.ALBUM_LISTING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    got = spark_rows(job(spark, root))
    want = duckdb_rows(root, sql)
    assert same_multiset(got, want), diff(got, want)
