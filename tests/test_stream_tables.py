"""The current catalogue under replayed batches and late rows, and under repeated merges."""

from __future__ import annotations

import datetime as dt

from tagstar.operators import history as H
from tagstar.plans import history
from tagstar.schema import RESCAN_SCHEMA, TAG_ROW_SCHEMA
from tagstar.session import fresh_dir
from tests.oracle import same_multiset, spark_rows


def _t(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day)


def test_late_rows_and_repeated_merges(spark, tmp_path):
    # Made-up scrape rows and changes for two files.
    scrape = [(_t(1), "A", "Ash", "Rock", "One", "1", "1999", "1000", "/m/a.mp3"), (_t(1), "B", "Birch", "Pop", "Two", "2", "2000", "2000", "/m/b.mp3")]
    delete_b = (_t(5), "delete", None, None, None, None, None, None, None, "/m/b.mp3")
    late_b = (_t(3), "upsert", "B", "Birch", "Jazz", "Two", "2", "2000", "2000", "/m/b.mp3")
    new_a = (_t(4), "upsert", "A", "ASH", "Rock", "One", "1", "1999", "1000", "/m/a.mp3")
    table = fresh_dir(spark, "merge_table")
    spark.createDataFrame(scrape, TAG_ROW_SCHEMA).write.parquet(f"{tmp_path}/tag_rows.parquet")
    for changes in ([delete_b], [late_b], [new_a], [new_a]):  # the last one merged twice
        spark.createDataFrame(changes, RESCAN_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/tag_rescans.parquet")
        rows = spark_rows(history.merge_rescans(spark, str(tmp_path), table))
    assert [(r[0], r[3]) for r in rows] == [("/m/a.mp3", "ASH")]  # the late upsert of b stays deleted
    events = H.change_events(spark.createDataFrame(scrape, TAG_ROW_SCHEMA), spark.createDataFrame([delete_b, late_b, new_a], RESCAN_SCHEMA))
    assert same_multiset(rows, spark_rows(H.merge_rescans(events)))
