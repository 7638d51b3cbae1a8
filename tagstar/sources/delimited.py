"""Tab-delimited catalogue text: one dialect for reading and writing.

The dialect: tab between fields, a header line per file, a field holding a tab,
a double quote, CR or LF enclosed in double quotes with inner quotes doubled, an
empty field for NULL and ``""`` for empty text, white space kept as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstar.functions.columns import digits_to_number
from tagstar.schema import FLAT_COLUMNS, INT_COLUMNS
from tagstar.session import materialize
from tagstar.sources.catalog import drop_header_rows, type_numbers

HEADER_LINE = "\t".join(FLAT_COLUMNS)

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# An empty text is written as "" and an empty field stands for NULL. Spark's
# reader would return NULL for both, so a quoted empty field is read as U+0000
# (which tag text never holds) and turned back into empty text.
_WRITE = {**_DIALECT, "emptyValue": '""'}
_EMPTY_MARK = "\u0000"
_READ = {**_DIALECT, "emptyValue": _EMPTY_MARK}


def write_delimited(
    df: DataFrame, path: str, sep: str = "\t", num_files: int | None = None, mode: str = "errorifexists"
) -> None:
    """Write rows as delimited text with one header per file, in parallel.

    ``num_files`` coalesces to that many files (1 gives a single file); by
    default each partition writes its own.
    """
    out = df.coalesce(num_files) if num_files else df
    out.write.mode(mode).options(**_WRITE).option("sep", sep).csv(path)


def delimited_field(c: str | Column) -> Column:
    """One value as the dialect writes it: NULL empty, empty text as "", quoted when needed."""
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return (
        F.when(text.isNull(), F.lit(""))
        .when(text == F.lit(""), F.lit('""'))
        .when(text.rlike('[\\t"\\r\\n]'), quoted)
        .otherwise(text)
    )


def delimited_line(columns: list[str], sep: str = "\t") -> Column:
    """A whole record as one line of the dialect."""
    return F.concat_ws(sep, *[delimited_field(c) for c in columns])


# Ranges of a delimited file hold at most 2 to this power lines.
RANGE_BITS = 13


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, record) of every record of delimited files, where quoted fields may hold line breaks.

    Spark deals a large file to many tasks by byte ranges, each with the lines that
    begin there; each is cut further into ranges of a few thousand lines, so that the
    memory of a task does not grow with the file. A line break ends a record when the
    quotes before it are even in number, so the quotes of each range are counted first,
    and their running sum over the ranges tells every range whether it begins inside a field. Lines of one record
    are then joined, also across ranges. Blank lines between records are left out. A
    quote that is never closed makes one record of all that follows in its file.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    lines = text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), "value", odd.alias("odd"),
    )
    lines = lines.withColumn("part", F.struct("start", F.shiftright("line", RANGE_BITS).alias("range"))).drop("start")
    within = Window.partitionBy("file", "part").orderBy("line")
    lines = lines.withColumn("inside", F.sum("odd").over(within) - F.col("odd"))
    # Records begun so far, if the range begins between records and if it begins inside a field.
    counts = {name: F.count_if(F.col("inside") % 2 == parity).over(within) for parity, name in enumerate(("outer", "inner"))}
    # Written once, so that all later steps see the same ranges.
    lines = materialize(lines.withColumns(counts), "delimited_lines")

    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("file", "part").agg(F.sum("odd").alias("odd"), F.max("outer").alias("outer"), F.max("inner").alias("inner"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("before") == 0, F.col("outer")).otherwise(F.col("inner"))
    last = F.max(F.when(begun > 0, F.struct("part", begun.alias("number")))).over(earlier)
    # One row for thousands of lines, so the lines stay where they are.
    marked = lines.join(F.broadcast(ranges.select("file", "part", "before", last.alias("open"))), ["file", "part"])

    alone = ((F.col("inside") + F.col("before")) % 2 == 0) & (F.col("odd") == 0)
    whole = marked.where(alone & (F.col("value") != F.lit(""))).select("file", F.col("value").alias("record"))
    own = F.when(begun > 0, F.struct("part", begun.alias("number"))).otherwise(F.col("open"))
    pieces = F.sort_array(F.collect_list(F.struct("part", "line", "value")))
    joined = marked.where(~alone).groupBy("file", own.alias("key")).agg(F.array_join(F.transform(pieces, lambda x: x["value"]), "\n").alias("record"))
    return whole.unionByName(joined.select("file", "record"))


def _read_records(spark: SparkSession, path: str, sep: str, multi_line: bool) -> DataFrame:
    """Text columns named by the header, and ``malformed``: the whole record where its fields don't match the header."""
    reader = spark.read.options(**_READ).option("sep", sep).option("multiLine", str(multi_line).lower())
    header = reader.csv(path).schema
    schema = header.add("malformed", "string")
    if multi_line:
        options = {**_READ, "sep": sep, "columnNameOfCorruptRecord": "malformed"}
        columns = ", ".join(f"`{name}` string" for name in schema.names)
        # As a generator, so that a record is parsed once, with all of its fields, whatever is selected.
        return read_records(spark, path).select(F.inline(F.array(F.from_csv("record", columns, options))))
    # With columns pruned, the parser would not count the fields of a record.
    whole = reader.option("columnPruning", "false").option("columnNameOfCorruptRecord", "malformed")
    return whole.schema(schema).csv(path)


def _flat_rows(records: DataFrame, typed: bool) -> DataFrame:
    text = [F.col(c).cast("string") for c in FLAT_COLUMNS]
    flat = drop_header_rows(
        records.select(*[F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c).alias(n) for c, n in zip(text, FLAT_COLUMNS)]),
        one_scan=True,
    )
    return type_numbers(flat) if typed else flat


def scan_delimited(
    spark: SparkSession, path: str, sep: str = "\t", multi_line: bool = False, typed: bool = True
) -> DataFrame:
    """Read well-formed delimited catalogue files into the flat schema.

    Columns are bound by header name, not position; every value is read as text
    (no inference pass), repeated header lines are dropped, and numbers are typed
    when their trimmed text is ASCII digits. ``multi_line`` allows quoted values
    with line breaks; large files are still read by many tasks (see :func:`read_records`). A record with
    more or fewer fields than the header fails the job; :func:`split_delimited`
    sets such records aside.
    """
    records = _read_records(spark, path, sep, multi_line)
    refused = F.raise_error(F.concat(F.lit("wrong number of fields: "), F.col("malformed"))).cast("boolean")
    return _flat_rows(records.where(F.when(F.col("malformed").isNull(), F.lit(True)).otherwise(refused)), typed)


def split_delimited(
    spark: SparkSession, path: str, sep: str = "\t", multi_line: bool = False, typed: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Rows as :func:`scan_delimited` reads them, and a quarantine of the records with a wrong number of fields.

    The quarantine has one column, ``malformed``, with each whole record.
    """
    records = _read_records(spark, path, sep, multi_line)
    rows = _flat_rows(records.where("malformed IS NULL"), typed)
    # Spark does not read the malformed records alone, so the test names another column too.
    return rows, records.where(f"concat(malformed, coalesce({FLAT_COLUMNS[0]}, '')) IS NOT NULL").select("malformed")


# One field of a scrape line: quoted (inner quotes doubled), unquoted (not
# starting with a quote, no tab), or empty. The possessive quantifiers keep the
# pattern from recursing, so fields of any length match.
_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^\\t"][^\\t]*+|'
_LINE_PATTERN = f"^(?:{_FIELD})(?:\\t(?:{_FIELD})){{{len(FLAT_COLUMNS) - 1}}}\\z"
_FIELD_PATTERN = f"({_FIELD})(?:\\t|\\z)"


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - F.lit(2)), '""', '"')
    return F.when(field == F.lit(""), F.lit(None).cast("string")).when(field.startswith('"'), inner).otherwise(field)


def parse_scrape_lines(lines: DataFrame, carry: tuple[str, ...] = ("source", "line_no")) -> tuple[DataFrame, DataFrame]:
    """Split raw scrape lines (``line`` and the ``carry`` columns) into typed rows and a quarantine.

    One trailing carriage return is removed; blank lines and header lines are
    skipped. A line that does not split into exactly eight fields, or holds an
    unclosed quote, goes to the quarantine with its carried columns. All
    parsing is built-in regular expressions, so it stays in the JVM.
    """
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    prepared = lines.select(*carry, line.alias("text"))
    content = prepared.where((F.col("text") != F.lit("")) & (F.col("text") != F.lit(HEADER_LINE)))
    valid = F.col("text").rlike(_LINE_PATTERN)
    fields = F.slice(F.regexp_extract_all(F.col("text"), F.lit(_FIELD_PATTERN), 1), 1, len(FLAT_COLUMNS))
    good = content.where(valid).select(*carry, fields.alias("f"))
    typed = []
    for i, name in enumerate(FLAT_COLUMNS):
        value = _unquote(F.col("f")[i])
        typed.append((digits_to_number(value, INT_COLUMNS[name]) if name in INT_COLUMNS else value).alias(name))
    rows = good.select(*carry, *typed)
    unclosed = F.size(F.split(F.col("text"), '"')) % 2 == 0
    quarantine = content.where(~valid).select(
        *carry,
        F.col("text").alias("line"),
        F.when(unclosed, F.lit("unclosed_quote")).otherwise(F.lit("field_count")).alias("reason"),
    )
    return rows, quarantine


def read_scrape_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file, line) of every line of the text files under ``folder``; only a line feed ends a line."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
