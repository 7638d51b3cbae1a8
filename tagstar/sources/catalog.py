"""The flat catalogue: one row per audio file per scrape, typed once at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.functions.columns import all_equal_own_names, digits_to_number
from tagstar.schema import FLAT_COLUMNS, INT_COLUMNS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def drop_header_rows(df: DataFrame, one_scan: bool = False) -> DataFrame:
    """Remove repeated header lines: rows whose eight flat columns hold their own names.

    A header row has ``filename = 'filename'``, so the test is split: rows with
    any other filename pass after reading only the columns the query needs,
    and only rows with that filename (an equality pushed to the parquet scan,
    where row-group statistics skip nearly everything) are checked on all eight
    columns. A query over two columns thus reads three, not eight. Sources
    without such statistics (text, databases) would be read twice; ``one_scan``
    tests all their rows in one pass.
    """
    if one_scan:
        return df.where(~all_equal_own_names(FLAT_COLUMNS))
    plain = df.where(F.col("filename").isNull() | (F.col("filename") != F.lit("filename")))
    suspects = df.where(F.col("filename") == F.lit("filename")).where(~all_equal_own_names(FLAT_COLUMNS))
    return plain.unionByName(suspects)


def type_numbers(df: DataFrame) -> DataFrame:
    """Type track and year as int and length as bigint; malformed text becomes NULL."""
    return df.withColumns({c: digits_to_number(c, t) for c, t in INT_COLUMNS.items()})


def catalog_rows(tag_rows: DataFrame, keep: list[str] | None = None, one_scan: bool = False) -> DataFrame:
    """Typed flat catalogue from scrape rows: headers dropped, repeats kept.

    ``keep`` names extra columns (such as ``scanned_at``) to carry along after
    the eight flat columns; ``one_scan`` is that of :func:`drop_header_rows`.
    """
    extra = [c for c in (keep or []) if c not in FLAT_COLUMNS]
    rows = drop_header_rows(tag_rows, one_scan)
    typed = [digits_to_number(c, INT_COLUMNS[c]).alias(c) if c in INT_COLUMNS else F.col(c) for c in FLAT_COLUMNS]
    return rows.select(*typed, *extra)


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Typed flat catalogue from the ``tag_rows`` table under ``root``."""
    return catalog_rows(read_table(spark, root, "tag_rows"))
