"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.session import drop_own_table, fresh_dir


def per_process(key: tuple, make: Callable[[], Any]) -> Any:
    """One object per Python worker, kept across tasks until another is asked for.

    Functions shipped to executors by value get fresh module globals in every
    task, so the object lives in a module of its own that the worker keeps. Only
    the latest one is kept: workers outlive their jobs, and what an earlier job
    remembered would take the memory of the next.
    """
    store = sys.modules.setdefault("tagstar_worker_objects", types.ModuleType("tagstar_worker_objects"))
    if getattr(store, "key", None) != key:
        store.key = store.value = None
        store.value = make()
        store.key = key
    return store.value


#: Tables written inside each open :func:`passing_tables`.
_passing: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stage` writes inside, once the work that reads them is done."""
    _passing.append([])
    try:
        yield
    finally:
        for path in _passing.pop():
            drop_own_table(spark, path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as compressed Parquet in the checkpoint folder and read it back.

    Later steps read the table, so work lost with an executor resumes from it.
    """
    path = fresh_dir(df.sparkSession, name)
    if _passing:
        _passing[-1].append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict[str, Any]]], schema: str) -> DataFrame:
    """``mapInArrow`` for functions that yield plain column dictionaries."""
    fields = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            arrays = [
                column if isinstance(column, pa.Array) else pa.array(column, type=field.type)
                for field, column in ((f, columns[f.name]) for f in arrow)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, fields)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for work that needs much memory a row."""
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of numbers sorted by the first, in parts that never split a run of equal keys."""
    held: list[np.ndarray] = []
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)] if held else columns
        if len(columns[0]):
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if cut:
                yield [column[:cut] for column in columns]
            held = [column[cut:] for column in columns]
    if held:
        yield held


def finite(vector: str) -> Column:
    """Whether an array of numbers has a component, and none that is NULL, NaN or infinite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
