"""Tag-quality rules over the track fact.

The rules only report; no row is dropped or changed. :func:`validate_catalog`
applies all eight in one scan by building, per row, the array of rules it breaks
and expanding it, instead of eight separate queries over the source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstar.schema import INT_COLUMNS, TAG_COLUMNS


@dataclass(frozen=True)
class Rule:
    name: str
    column: str
    kind: str  # range, not_null, required_if, forbidden_unless
    low: int | None = None
    high: int | None = None
    other: str | None = None

    def broken(self) -> Column:
        c = F.col(self.column)
        if self.kind == "range":
            return (c < F.lit(self.low)) | (c > F.lit(self.high))
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "required_if":
            return c.isNull() & F.col(self.other).isNotNull()
        if self.kind == "forbidden_unless":
            return c.isNotNull() & F.col(self.other).isNull()
        raise ValueError(self.kind)


# The eight rules: track and year ranges, required keys and title, and the
# album/track/year dependencies.
RULES = [
    Rule("R1", "track", "range", low=1, high=1000),
    Rule("R2", "year", "range", low=1920, high=10000),
    Rule("R3", "genre_id", "not_null"),
    Rule("R4", "title", "not_null"),
    Rule("R5", "artist_id", "not_null"),
    Rule("R6", "track", "required_if", other="album_id"),
    Rule("R7", "track", "forbidden_unless", other="album_id"),
    Rule("R8", "year", "required_if", other="album_id"),
]
RULE_NAMES = [r.name for r in RULES]


def _listing(df: DataFrame, column: str, cond: Column, ordered: bool) -> DataFrame:
    out = df.where(F.coalesce(cond, F.lit(False))).select("filename", column)
    return out.orderBy("filename") if ordered else out


def check_range(df: DataFrame, column: str, low: int, high: int, ordered: bool = True) -> DataFrame:
    """(filename, column) rows whose value lies outside [low, high]; NULL passes."""
    return _listing(df, column, Rule("", column, "range", low=low, high=high).broken(), ordered)


def check_not_null(df: DataFrame, column: str, ordered: bool = True) -> DataFrame:
    """(filename, column) rows where the column is NULL."""
    return _listing(df, column, F.col(column).isNull(), ordered)


def check_required_if(df: DataFrame, column: str, other: str, ordered: bool = True) -> DataFrame:
    """(filename, column) rows where the column is NULL while ``other`` is set."""
    return _listing(df, column, Rule("", column, "required_if", other=other).broken(), ordered)


def check_forbidden_unless(df: DataFrame, column: str, other: str, ordered: bool = True) -> DataFrame:
    """(filename, column) rows where the column is set while ``other`` is NULL."""
    return _listing(df, column, Rule("", column, "forbidden_unless", other=other).broken(), ordered)


def broken_rules(rules: list[Rule] = RULES) -> Column:
    """Per row, the array of (rule, column, value) structs of the rules it breaks."""
    entries = [
        F.when(
            F.coalesce(r.broken(), F.lit(False)),
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.column).alias("column"),
                F.col(r.column).cast("string").alias("value"),
            ),
        )
        for r in rules
    ]
    return F.array_compact(F.array(*entries))


def validate_catalog(fact: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per (fact row, broken rule): filename, rule, column, value as text.

    ``carry`` names extra fact columns to keep beside filename. One scan, no
    shuffle; repeated fact rows repeat their violations.
    """
    carry = carry or []
    return fact.select("filename", *carry, F.inline(broken_rules()))


def violation_counts_by_rule(fact: DataFrame) -> DataFrame:
    """For each of the eight rules, violations (rows) and distinct offending files.

    Only violating rows are shuffled: they are folded per (rule, filename) and
    then per rule. The eight rule names are stacked in as zero counts, so every
    rule appears even with no violation.
    """
    per_file = (
        validate_catalog(fact)
        .groupBy("rule", "filename")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counted = per_file.groupBy("rule").agg(
        F.sum("n").cast("bigint").alias("violations"), F.count(F.lit(1)).alias("files")
    )
    names = F.array(*[F.lit(n) for n in RULE_NAMES])
    every_rule = fact.sparkSession.range(len(RULE_NAMES)).select(
        F.element_at(names, (F.col("id") + 1).cast("int")).alias("rule"),
        F.lit(0).cast("bigint").alias("violations"),
        F.lit(0).cast("bigint").alias("files"),
    )
    return counted.unionByName(every_rule).groupBy("rule").agg(
        F.sum("violations").cast("bigint").alias("violations"), F.sum("files").cast("bigint").alias("files")
    )


def violations_by_artist(fact_with_artist: DataFrame) -> DataFrame:
    """Violations per (artist, rule); the artist is the exact label, NULL a group of its own."""
    return (
        validate_catalog(fact_with_artist, carry=["artist"])
        .groupBy("artist", "rule")
        .agg(F.count(F.lit(1)).alias("violations"))
    )


def dirty_files(fact: DataFrame) -> DataFrame:
    """Each filename with at least one violation and the sorted names of the rules it breaks."""
    return (
        validate_catalog(fact)
        .groupBy("filename")
        .agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    )


def tag_completeness(rows: DataFrame) -> DataFrame:
    """Per tag column of raw scrape rows: rows, missing (NULL), blank and malformed counts.

    ``blank`` counts text that is empty after trimming spaces; ``malformed``
    counts number columns (track, year, length) whose text is present but not
    ASCII digits once trimmed, so typing turns it into NULL. One scan and one
    global aggregation, then the counts are stacked one row per column.
    """
    def flags(c: str) -> list[Column]:
        text = F.col(c)
        bad = (
            text.isNotNull() & ~F.trim(text).rlike(r"\A[0-9]+\z") if c in INT_COLUMNS else F.lit(False)
        )
        return [
            F.count_if(text.isNull()).alias(f"{c}__missing"),
            F.count_if(F.coalesce(F.trim(text) == F.lit(""), F.lit(False))).alias(f"{c}__blank"),
            F.count_if(bad).alias(f"{c}__malformed"),
        ]

    totals = rows.agg(F.count(F.lit(1)).alias("rows"), *[f for c in TAG_COLUMNS for f in flags(c)])
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col("rows").alias("rows"),
                    F.col(f"{c}__missing").cast("bigint").alias("missing"),
                    F.col(f"{c}__blank").cast("bigint").alias("blank"),
                    F.col(f"{c}__malformed").cast("bigint").alias("malformed"),
                )
                for c in TAG_COLUMNS
            ]
        )
    )
    return totals.select(stacked)
