"""Nested per-artist documents as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tagstar.schema import EXPORT_DOCUMENT_SCHEMA


def write_documents(docs: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write one JSON document per line, in parallel; fields whose value is NULL are left out.

    Fails, leaving the path unchanged, when it already exists. ``num_files``
    coalesces to that many files (1 gives a single file).
    """
    out = docs.coalesce(num_files) if num_files else docs
    out.write.mode("errorifexists").option("ignoreNullFields", "true").json(path)


def read_documents(spark: SparkSession, path: str, schema: StructType = EXPORT_DOCUMENT_SCHEMA) -> DataFrame:
    """Read JSON Lines documents with a declared schema: no inference pass, no widening.

    Field names, order and types come from ``schema``; a missing field is NULL,
    and NULL and empty arrays stay apart. Lines that are no such document give no
    row; :func:`broken_documents` lists them.
    """
    return spark.read.schema(schema).option("mode", "DROPMALFORMED").json(path)


def broken_documents(spark: SparkSession, path: str, schema: StructType = EXPORT_DOCUMENT_SCHEMA) -> DataFrame:
    """(file, line) of every non-blank line that is no valid JSON document of ``schema``."""
    mark = "_broken"
    parsed = F.from_json("line", StructType([*schema, StructField(mark, StringType())]), {"columnNameOfCorruptRecord": mark})
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    return lines.where((F.trim("line") != F.lit("")) & parsed[mark].isNotNull())
