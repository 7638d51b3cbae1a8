"""Run the chosen catalogue reports over one flat source, in fixed order.

Reports: ``stats``, ``show``, ``validations``, ``extended-stats``,
``windowed-aggs`` and ``generate-json``, always in that order. With none
chosen, all but ``generate-json`` run. Unknown names are rejected.

Reports are lazy DataFrames over one typed source. With ``persist`` set the
source is cached so that running every report reads the input once; the cache
then belongs to the caller, who releases it with ``unpersist()`` on the source
once the reports are written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.operators import normalize as N
from tagstar.operators import quality as Q
from tagstar.operators import reports as R
from tagstar.operators import windows as W
from tagstar.operators.nested import nest_documents
from tagstar.session import fresh_dir, materialize
from tagstar.sources.catalog import load_catalog
from tagstar.sources.documents import read_documents, write_documents

REPORT_ORDER = ["stats", "show", "validations", "extended-stats", "windowed-aggs", "generate-json"]
DEFAULT_REPORTS = [r for r in REPORT_ORDER if r != "generate-json"]


def choose_reports(requested: Iterable[str] | None) -> list[str]:
    """The reports to run, in fixed order; none requested means the defaults."""
    requested = list(requested or [])
    unknown = sorted(set(requested) - set(REPORT_ORDER))
    if unknown:
        raise ValueError(f"unknown reports: {', '.join(unknown)}; known: {', '.join(REPORT_ORDER)}")
    if not requested:
        return list(DEFAULT_REPORTS)
    return [r for r in REPORT_ORDER if r in requested]


def catalog_reports(
    flat: DataFrame, requested: Iterable[str] | None = None, json_path: str | None = None, persist: bool = False,
    ordered: bool = True,
) -> dict[str, DataFrame]:
    """Named report DataFrames over one typed flat catalogue, in run order.

    ``generate-json`` writes the nested documents to ``json_path`` (which must not
    exist) and yields the documents as a report. ``ordered`` sorts the listings.
    """
    chosen = choose_reports(requested)
    source = flat.persist(StorageLevel.MEMORY_AND_DISK) if persist else flat
    star = N.normalize_catalog(source)
    out: dict[str, DataFrame] = {}
    for name in chosen:
        if name == "stats":
            out["stats"] = R.catalog_stats(source)
        elif name == "show":
            out["show"] = R.preview_tables(star)
        elif name == "validations":
            out["validations"] = Q.validate_catalog(star["tracks"])
        elif name == "extended-stats":
            out["largest_albums"] = R.largest_albums(source, ordered)
            out["album_size_histogram"] = R.album_size_histogram(R.count_by_album(star["tracks"]), ordered)
        elif name == "windowed-aggs":
            out["album_listing"] = W.album_listing(star["tracks"], ordered)
        elif name == "generate-json":
            if json_path is None:
                raise ValueError("generate-json needs json_path")
            docs = nest_documents(N.flatten_star(star))
            write_documents(docs, json_path)
            out["documents"] = read_documents(docs.sparkSession, json_path)
    return out


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports as one DataFrame of (report, row_json), each row as JSON text."""
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"))
        for name, df in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_catalog_reports(
    spark: SparkSession, root: str, requested: Iterable[str] | None = None, json_path: str | None = None
) -> DataFrame:
    """The chosen reports over the catalogue under ``root``, stacked as (report, row_json).

    The typed catalogue is written once and every report reads it from there.
    """
    chosen = choose_reports(requested)
    if "generate-json" in chosen and json_path is None:
        json_path = fresh_dir(spark, "reports_json")
    source = materialize(load_catalog(spark, root), "report_source")
    return stack_reports(catalog_reports(source, chosen, json_path, ordered=False))
