"""Made-up inputs that loaders must survive: very long fields, padded digits, hot keys."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from tagstar.functions.columns import digits_to_number
from tagstar.operators.audio import duplicate_audio_content
from tagstar.session import checkpoint_root, fresh_dir
from tagstar.sources.delimited import parse_scrape_lines, scan_delimited, split_delimited


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_long_quoted_fields_load(spark):
    long, quotes = "x" * 1_000_000, '""' * 100_000
    rows = [("s", 1, f'"{long}"' + "\t" * 7), ("s", 2, f'a\t"{quotes}"' + "\t" * 6), ("s", 3, "a\t" * 7 + "b\r\r"), ("s", 4, "a\t" * 8 + "b"), ("s", 5, '"open' + "\t" * 7)]
    good, bad = parse_scrape_lines(spark.createDataFrame(rows, "source string, line_no long, line string"))
    found = {row.line_no: row for row in good.collect()}
    assert sorted(found) == [1, 2, 3]
    assert found[1].album == long and found[2].artist == '"' * 100_000 and found[3].filename == "b\r"
    assert {row.line_no: row.reason for row in bad.collect()} == {4: "field_count", 5: "unclosed_quote"}


def test_only_digits_are_numbers(spark):
    df = spark.createDataFrame([("12\n",), (" 7",), ("07",), ("9" * 30,)], "t string")
    assert [tuple(row) for row in df.select(digits_to_number("t"), digits_to_number("t", trim=False)).collect()] == [(None, None), (7, None), (7, 7), (None, None)]


def test_text_is_read_once_and_content_is_never_shuffled(spark):
    folder = fresh_dir(spark, "texts")
    os.makedirs(folder)
    with open(f"{folder}/a.tsv", "w") as file:
        file.write("album\tartist\tgenre\ttitle\ttrack\tyear\tlength\tfilename\n" * 2 + "a\t" * 7 + "f\n")
    flat = scan_delimited(spark, folder)
    assert [row.filename for row in flat.collect()] == ["f"] and plan(flat).count("FileScan") == 1
    files = spark.createDataFrame([("a", 2, b"xy"), ("b", 2, b"xy"), ("c", 2, b"zz")], "path string, length long, content binary")
    found = duplicate_audio_content(files)
    assert [row.paths for row in found.collect()] == [["a", "b"]] and "left_semi" not in plan(found).lower() and "Join" not in plan(found)


def test_records_with_a_wrong_number_of_fields_are_never_lost(spark):
    folder = fresh_dir(spark, "uneven")
    os.makedirs(folder)
    # Made-up records: a good one, one with a ninth field and one that lacks the last.
    with open(f"{folder}/a.tsv", "w") as file:
        file.write("album\tartist\tgenre\ttitle\ttrack\tyear\tlength\tfilename\n" + "a\t" * 7 + "f\n" + "b\t" * 8 + "g\n" + "c\t" * 6 + "h\n")
    rows, quarantine = split_delimited(spark, folder)
    assert [(row.album, row.filename) for row in rows.collect()] == [("a", "f")] and rows.select("filename").count() == 1
    assert sorted(row.malformed for row in quarantine.collect()) == ["b\t" * 8 + "g", "c\t" * 6 + "h"] and quarantine.count() == 2
    with pytest.raises(Exception, match="wrong number of fields"):
        scan_delimited(spark, folder).select("filename").collect()


def test_tables_go_to_the_warehouse_without_a_checkpoint_folder():
    """On any master: the session below only holds settings."""
    held = {"spark.sql.warehouse.dir": "store:/warehouse"}
    conf = SimpleNamespace(get=lambda key, default=None: held.get(key, default), set=held.__setitem__)
    used = []
    context = SimpleNamespace(master="spark://host", getCheckpointDir=lambda: None, setCheckpointDir=used.append)
    root = checkpoint_root(SimpleNamespace(conf=conf, sparkContext=context))
    assert root.startswith("store:/warehouse/") and used == [root] and held["spark.checkpoint.dir"] == root
