"""Delimited text: write/read round trips and parsing of raw scrape lines."""

from __future__ import annotations

import csv
import glob
import io
import os

import pytest

from tagstar.schema import FLAT_COLUMNS, FLAT_SCHEMA
from tagstar.session import fresh_dir
from tagstar.sources.delimited import HEADER_LINE, parse_scrape_lines, scan_delimited, write_delimited
from tests.oracle import same_multiset, spark_rows

# Made-up catalogue rows with the awkward values a scrape can hold.
ODD_ROWS = [
    ("One", "Ash", "Rock", "Intro", 1, 1999, 218000, "/m/a.mp3"),
    ("Tab\there", " lead", "trail ", 'Say "hi"', None, None, None, "/m/b.mp3"),
    ("", "Élan", None, "line\nbreak", 0, 1919, 0, "/m/c.mp3"),
    ("CR\rhere", "かな", "(17)", "a,b", 1001, 10001, 6000000, "/m/é.mp3"),
    (None, None, None, None, None, None, None, "/m/d.mp3"),
]


def test_write_then_read_round_trip(spark):
    df = spark.createDataFrame(ODD_ROWS, FLAT_SCHEMA).repartition(3)
    path = fresh_dir(spark, "tsv_test")
    write_delimited(df, path)
    files = glob.glob(os.path.join(path, "part-*"))
    assert files
    parsed = []
    for f in files:
        with open(f, newline="", encoding="utf-8") as fh:
            text = fh.read()
        if not text:
            continue
        assert text.split("\n", 1)[0] == HEADER_LINE
        body = io.StringIO(text[len(HEADER_LINE) + 1:], newline="")
        parsed.extend(csv.reader(body, delimiter="\t", quotechar='"', doublequote=True))
    def as_text(row):
        return tuple("" if v is None else str(v) for v in row)
    # Python's csv module reads both NULL and "" as empty text.
    want = sorted(as_text(r) for r in ODD_ROWS)
    got = sorted(tuple(r) for r in parsed)
    assert got == want
    back = scan_delimited(spark, path, multi_line=True)
    assert same_multiset(spark_rows(back.select(*FLAT_COLUMNS)), ODD_ROWS)


def test_minimal_quoting(spark):
    df = spark.createDataFrame(ODD_ROWS[:2], FLAT_SCHEMA).coalesce(1)
    path = fresh_dir(spark, "tsv_quote")
    write_delimited(df, path, num_files=1)
    (f,) = [p for p in glob.glob(os.path.join(path, "part-*"))]
    with open(f, encoding="utf-8") as fh:
        lines = fh.read().split("\n")
    assert lines[1] == "One\tAsh\tRock\tIntro\t1\t1999\t218000\t/m/a.mp3"
    assert lines[2] == '"Tab\there"\t lead\ttrail \t"Say ""hi"""\t\t\t\t/m/b.mp3'


def plain_parse(line: str):
    """Character-by-character parser of one scrape line: eight fields or None."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                break
            if line[j] != "\t":
                return None
            i = j + 1
        else:
            j = line.find("\t", i)
            if j < 0:
                fields.append(line[i:] or None)
                break
            fields.append(line[i:j] or None)
            i = j + 1
    return fields if len(fields) == 8 else None


def _number(text, bits):
    if text is None:
        return None
    t = text.strip(" ")
    if not (t.isascii() and t.isdigit()):
        return None
    v = int(t)
    return v if v < 2 ** (bits - 1) else None


def plain_load(lines):
    good, bad = [], []
    for source, line_no, line in lines:
        if line.endswith("\r"):
            line = line[:-1]
        if line == "" or line == HEADER_LINE:
            continue
        f = plain_parse(line)
        if f is None:
            bad.append((source, line_no))
            continue
        good.append((source, line_no, f[0], f[1], f[2], f[3], _number(f[4], 32), _number(f[5], 32), _number(f[6], 64), f[7]))
    return good, bad


# Made-up scrape lines covering quoting faults.
CRAFTED = [
    HEADER_LINE,
    HEADER_LINE + "\r",
    "",
    'A\t"B\tC"\tRock\t"Say ""x"""\t 7\t1999\t218000\t/m/a.mp3\r',
    'A\tB\t\t\t\t\t\t/m/b.mp3',
    'A\t"unclosed\tRock\tT\t1\t1999\t1\t/m/c.mp3',
    'too\tfew',
    'A\tB\tC\tD\t1\t2\t3\t/m/d.mp3\textra',
    'A\t""\tC\tx"y\t99999999999\t1999-01\t99999999999\t/m/e.mp3',
    '"A"junk\tB\tC\tD\t1\t2\t3\t/m/f.mp3',
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scrape_lines_match_plain_parser(spark, request, folder):
    from tagstar.sources.catalog import read_table

    lines = read_table(spark, request.getfixturevalue(folder), "scrape_lines")
    crafted = spark.createDataFrame([("crafted", i + 1, l) for i, l in enumerate(CRAFTED)], lines.schema)
    both = lines.unionByName(crafted)
    rows, quarantine = parse_scrape_lines(both)
    want_good, want_bad = plain_load([tuple(r) for r in both.collect()])
    assert same_multiset(spark_rows(rows), want_good)
    assert sorted(tuple(r) for r in quarantine.select("source", "line_no").collect()) == sorted(want_bad)
    reasons = {r.line_no: r.reason for r in quarantine.where("source = 'crafted'").collect()}
    assert reasons[6] == "unclosed_quote" and reasons[7] == "field_count"


def test_line_expression_matches_written_files(spark):
    from tagstar.sources.delimited import delimited_line

    df = spark.createDataFrame(ODD_ROWS, FLAT_SCHEMA).coalesce(1)
    path = fresh_dir(spark, "tsv_lines")
    write_delimited(df, path, num_files=1)
    (f,) = glob.glob(os.path.join(path, "part-*"))
    with open(f, encoding="utf-8", newline="") as fh:
        text = fh.read()
    formed = [r.line for r in df.select(delimited_line(FLAT_COLUMNS).alias("line")).collect()]
    assert text == HEADER_LINE + "\n" + "".join(line + "\n" for line in formed)


@pytest.mark.parametrize("part_bytes", [64, 700, 1 << 20])
def test_large_file_with_line_breaks_is_read_in_parts(spark, part_bytes):
    """Made-up records with line breaks, quotes and long fields: the same rows wherever the file is divided."""
    titles = ["plain", "two\nlines", 'a "quoted"\nword', "\n", '"\n"', "long\n" * 60, "tab\tand\n\nblank line", None]
    rows = [(f"album{k}", "Ash", None, titles[k % 8], k, 1999, k * 1000, f"/m/{k}.mp3") for k in range(200)]
    path = fresh_dir(spark, "large_tsv")
    write_delimited(spark.createDataFrame(rows, FLAT_SCHEMA), path, num_files=1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        parts = spark.read.text(path).rdd.getNumPartitions()
        found = scan_delimited(spark, path, multi_line=True)
        assert same_multiset(spark_rows(found), rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert parts > 10 or part_bytes > 64


@pytest.mark.parametrize("bits", [0, 2])
def test_records_reach_over_ranges_of_few_lines(spark, monkeypatch, bits):
    """Made-up records of up to 61 lines in ranges of one or four lines."""
    from tagstar.sources import delimited

    monkeypatch.setattr(delimited, "RANGE_BITS", bits)
    titles = ["plain", "two\nlines", 'a "quoted"\nword', "\n\n", "long\n" * 60, None]
    rows = [(f"album{k}", "Ash", None, titles[k % 6], k, 1999, k * 1000, f"/m/{k}.mp3") for k in range(60)]
    path = fresh_dir(spark, "ranges_tsv")
    write_delimited(spark.createDataFrame(rows, FLAT_SCHEMA), path, num_files=2)
    assert same_multiset(spark_rows(scan_delimited(spark, path, multi_line=True)), rows)
