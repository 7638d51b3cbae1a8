"""Find what nobody wrote a rule for yet: names that look like typing errors, and tags that nearly decide another."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tagstar.schema import TAG_COLUMNS
from tagstar.session import materialize


@pandas_udf(StringType())
def plain_name(names):
    """Composed Unicode form, lower case by Unicode rules, no outer spaces."""
    import unicodedata

    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower().strip(" "))


def _without_one(name: Column) -> Column:
    """The name and every text that is left of it without one character."""
    cut = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), cut))


def _close(a: Column, b: Column) -> Column:
    """Whether one insertion, deletion, replacement or swap of neighbours turns ``a`` into ``b``."""
    swapped = lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))
    )
    return (F.levenshtein(a, b) <= 1) | ((F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: swapped(i) == b))


def misspelt_artists(rows: DataFrame, least_length: int = 5) -> DataFrame:
    """Pairs of artist names one slip apart, the rarer as ``name``, with the rows of both.

    Two such names always share a text that is left when at most one character of
    each is taken out. Names meet only on those texts, so no name is compared with
    all others. Names with equally many rows give no pair, since neither is likelier;
    names shorter than ``least_length`` take no part.
    """
    spellings = rows.where(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("rows"))
    names = spellings.select(plain_name("artist").alias("name"), "rows").groupBy("name").agg(F.sum("rows").alias("rows"))
    names = materialize(names.where(F.length("name") >= least_length), "artist_names")
    rare = names.select("name", "rows", F.explode(_without_one(F.col("name"))).alias("rest"))
    likely = rare.withColumnsRenamed({"name": "likely_name", "rows": "likely_rows"})
    pairs = rare.join(likely, "rest").where(F.col("rows") < F.col("likely_rows")).where(_close(F.col("name"), F.col("likely_name")))
    return pairs.select("name", "likely_name", "rows", "likely_rows").distinct()


def _choices(tags: int) -> list[tuple[tuple[int, ...], int]]:
    """(determinants, dependent) of every choice of one or two tags and another one, by place."""
    return [(x, c) for size in (1, 2) for x in combinations(range(tags), size) for c in range(tags) if c not in x]


def _tally(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every different ``group``: itself, its rows, and the rows of its most frequent ``value``."""
    width = int(value.max(initial=0)) + 1
    pairs = np.sort(group * width + value)
    runs = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts, owners = np.diff(runs, append=len(pairs)), pairs[runs] // width
    first = np.flatnonzero(np.diff(owners, prepend=-1))
    if not len(first):
        return owners, counts, counts
    return owners[first], np.add.reduceat(counts, first), np.maximum.reduceat(counts, first)


_FOUND = "choice int, a binary, b binary, rows bigint, most bigint"


def _count_bucket(tags: int):
    """A function for applyInArrow that counts all rows which share the rare values of one tag.

    Choices with that tag among the determinants are complete there, so only their sums
    leave the task. Where it is the dependent and all determinants are frequent values, each
    group of determinants is returned with the rows of its most frequent dependent.
    """

    def count(key, table):
        lead = key[0].as_py()
        columns = [table.column(f"v{k}").combine_chunks().dictionary_encode() for k in range(tags)]
        codes = [column.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) for column in columns]
        flags = table.column("frequent").to_numpy()
        frequent = [flags >> k & 1 == 1 for k in range(tags)]
        out: list[list] = [[], [], [], [], []]

        def add(*values) -> None:
            for column, part in zip(out, values, strict=True):
                column.extend(part)

        groups = {}
        for x in {x for x, _ in _choices(tags)}:
            # Two rare determinants are counted with the first of them.
            kept = np.logical_and.reduce([(codes[k] >= 0) & (frequent[k] | (lead < k)) if lead in x else frequent[k] for k in x if k != lead] or [codes[lead] >= 0])
            at = np.flatnonzero(kept)
            joint = codes[x[0]][at] if len(x) == 1 else codes[x[0]][at] * len(table) + codes[x[1]][at]
            groups[x] = at, *np.unique(joint, return_index=True, return_inverse=True)[1:]
        for number, (x, dependent) in enumerate(_choices(tags)):
            if lead not in (*x, dependent):
                continue
            at, first, group = groups[x]
            present = codes[dependent][at] >= 0
            owners, rows, most = _tally(group[present], codes[dependent][at[present]])
            if lead in x:
                add([number], [None], [None], [int(rows.sum())], [int(most.sum())])
            else:
                places = pa.array(at[first[owners]])
                values = [table.column(f"v{k}").take(places).to_pylist() for k in x]
                add([number] * len(owners), values[0], values[1] if len(x) == 2 else [None] * len(owners), rows.tolist(), most.tolist())
        schema = pa.schema([("choice", pa.int32()), ("a", pa.binary()), ("b", pa.binary()), ("rows", pa.int64()), ("most", pa.int64())])
        return pa.table([pa.array(column, field.type) for column, field in zip(out, schema, strict=True)], schema=schema)

    return count


def _is_frequent(tag: int) -> Column:
    return F.col("frequent").bitwiseAND(1 << tag) != 0


def _dealt(values: DataFrame, tags: int, buckets: int) -> DataFrame:
    """Every row once for each rare value it holds, with the tag (``lead``) and the value's bucket."""
    place = lambda k: F.struct(F.lit(k).alias("lead"), F.pmod(F.xxhash64(f"v{k}"), F.lit(buckets)).alias("bucket"))
    leads = [F.when(F.col(f"v{k}").isNotNull() & ~_is_frequent(k), place(k)) for k in range(tags)]
    return values.select("*", F.explode(F.array_compact(F.array(*leads))).alias("x")).select("x.*", *values.columns)


def tag_dependencies(rows: DataFrame, tags: list[str] = TAG_COLUMNS, share: float = 0.001, bucket_rows: int = 100_000) -> DataFrame:
    """How nearly every choice of one or two tags determines another: determinants, dependent, rows and exceptions.

    ``exceptions`` is the least number of rows to leave out so that the rule holds:
    all rows of a determinant but those with its most frequent dependent. Rows that share
    a rare value of a tag are brought together once and counted there for all choices with
    that tag, in buckets of about ``bucket_rows``. Values that over ``share`` of the rows hold are
    frequent: they would fill a bucket alone, but have few combinations, which are counted
    where the rows are. Texts of 16 bytes or more stand as their MD5.
    """
    tags = sorted(tags)
    choices = _choices(len(tags))
    # Holds every value above the share, and perhaps some below it, which does no harm.
    top = rows.freqItems(tags, share).first()
    often = [F.coalesce(F.col(tag).isin([v for v in top[k] or [] if v is not None]), F.lit(False)) for k, tag in enumerate(tags)]
    short = lambda tag: F.when(F.octet_length(tag) < 16, F.col(tag).cast("binary")).otherwise(F.unhex(F.md5(tag)))
    flags = sum((flag.cast("int") * (1 << k) for k, flag in enumerate(often)), F.lit(0))
    values = rows.select(*(short(tag).alias(f"v{k}") for k, tag in enumerate(tags)), flags.alias("frequent"))
    dealt = _dealt(values, len(tags), rows.count() // bucket_rows + 1)
    rare = dealt.groupBy("lead", "bucket").applyInArrow(_count_bucket(len(tags)), _FOUND)

    sets = [*combinations(range(len(tags)), 2), *combinations(range(len(tags)), 3)]
    every = lambda chosen: F.array(*(F.col(f"v{k}") for k in chosen))
    members = [F.when(reduce(and_, map(_is_frequent, chosen)), F.struct(F.lit(n).alias("set"), every(chosen).alias("values"))) for n, chosen in enumerate(sets)]
    counted = values.select(F.explode(F.array_compact(F.array(*members))).alias("x")).groupBy("x.set", "x.values").agg(F.count(F.lit(1)).alias("n"))
    roles = [(n, number, *([*map(chosen.index, x), None][:2])) for n, chosen in enumerate(sets) for number, (x, c) in enumerate(choices) if {*x, c} == {*chosen}]
    roles = F.broadcast(rows.sparkSession.createDataFrame(roles, "set int, choice int, p int, q int"))
    place = lambda p: F.get("values", F.col(p))
    frequent = counted.join(roles, "set").select("choice", place("p").alias("a"), place("q").alias("b"), F.col("n").alias("rows"), F.col("n").alias("most"))

    most = F.when(F.col("a").isNull(), F.sum("most")).otherwise(F.max("most")).alias("most")
    groups = rare.unionByName(frequent).groupBy("choice", "a", "b").agg(F.sum("rows").alias("rows"), most)
    found = groups.groupBy("choice").agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") - F.col("most")).alias("exceptions"))
    named = [(number, "+".join(tags[k] for k in x), tags[c]) for number, (x, c) in enumerate(choices)]
    names = rows.sparkSession.createDataFrame(named, "choice int, determinants string, dependent string")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return names.join(found, "choice", "left").select("determinants", "dependent", count("rows"), count("exceptions"))
