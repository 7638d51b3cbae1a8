"""Change history of the catalogue: the scrape and its rescans as one event log.

Every scrape row is an upsert of its file at ``scanned_at``; each rescan row is an
upsert or a delete. Arrival order never matters: events apply by their
``scanned_at``. Exact repeats count once.

Conflicts are settled by one ordering, expressed as a struct so that a single
``max`` aggregation picks the winner: later ``scanned_at`` first, then a delete
over an upsert, then the upsert whose tags, compared as text in column order with
NULL lowest, are greatest. ``max`` runs as a partial aggregation before the
shuffle, so a file reported very many times sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstar.functions.columns import digits_to_number, null_safe_differs, utc_month
from tagstar.schema import TAG_COLUMNS
from tagstar.session import materialize
from tagstar.sources.catalog import drop_header_rows

EVENT_COLUMNS = ["filename", "scanned_at", "is_delete"] + TAG_COLUMNS


def change_events(tag_rows: DataFrame, tag_rescans: DataFrame | None = None) -> DataFrame:
    """Scrape rows (headers dropped) as upserts, plus rescans, as (filename, scanned_at, is_delete, tags)."""
    upserts = drop_header_rows(tag_rows).select(
        "filename", "scanned_at", F.lit(False).alias("is_delete"), *TAG_COLUMNS
    )
    if tag_rescans is None:
        return upserts
    return upserts.unionByName(rescan_events(tag_rescans))


def rescan_events(tag_rescans: DataFrame) -> DataFrame:
    """Rescan rows as events; a delete carries no tags."""
    is_delete = F.coalesce(F.col("change") == F.lit("delete"), F.lit(False))
    return tag_rescans.select(
        "filename",
        "scanned_at",
        is_delete.alias("is_delete"),
        *[F.when(~is_delete, F.col(c)).alias(c) for c in TAG_COLUMNS],
    )


def _winner(prefix: list[str]) -> Column:
    return F.max(F.struct(*prefix, "is_delete", *TAG_COLUMNS)).alias("w")


def resolve_instants(events: DataFrame) -> DataFrame:
    """One event per (filename, scanned_at): a delete, else the greatest upsert."""
    return (
        events.groupBy("filename", "scanned_at")
        .agg(_winner([]))
        .select("filename", "scanned_at", "w.is_delete", *[F.col(f"w.{c}") for c in TAG_COLUMNS])
    )


def latest_state(events: DataFrame) -> DataFrame:
    """Per filename the deciding event, deletes included as tombstones.

    Keeping tombstones lets later batches apply without a late upsert
    resurrecting a file deleted after it.
    """
    return (
        events.groupBy("filename")
        .agg(_winner(["scanned_at"]))
        .select("filename", "w.scanned_at", "w.is_delete", *[F.col(f"w.{c}") for c in TAG_COLUMNS])
    )


def present_files(state: DataFrame) -> DataFrame:
    """Files still present: the state without tombstones, as (filename, scanned_at, tags)."""
    return state.where(~F.col("is_delete")).select("filename", "scanned_at", *TAG_COLUMNS)


def merge_rescans(events: DataFrame) -> DataFrame:
    """The current catalogue: per filename the latest event wins; deletes remove the file."""
    return present_files(latest_state(events))


def catalog_as_of(events: DataFrame, moment) -> DataFrame:
    """The catalogue as it stood at ``moment``: only events at or before it count.

    The time filter sits below the aggregation and reaches the parquet scan.
    """
    return merge_rescans(events.where(F.col("scanned_at") <= F.lit(moment).cast("timestamp")))


# Width of the time slices that split one file's events over several tasks.
SLICE_MICROS = 3_600_000_000


def with_neighbour(df: DataFrame, value: Column, name: str, direction: str = "prev") -> DataFrame:
    """Add ``name``: ``value`` of the previous (or next) event of the same file by scanned_at.

    Events must be unique per (filename, scanned_at). A plain window over a file
    would put every event of a file in one task; here windows run within
    (file, hour) slices, and the neighbour across a slice edge comes from a small
    table of each slice's last (or first) event, ordered per file by slice. That
    table has one row per non-empty slice, so a file with a huge share of the
    events spreads over many tasks.
    """
    shift = F.lag if direction == "prev" else F.lead
    sliced = df.withColumn("__slice", F.floor(F.unix_micros(F.col("scanned_at")) / F.lit(SLICE_MICROS)))
    inside = Window.partitionBy("filename", "__slice").orderBy("scanned_at")
    with_inside = sliced.withColumn("__inside", shift(value).over(inside))
    keyed = F.struct(F.col("scanned_at").alias("t"), value.alias("v"))
    edge = (F.max(keyed) if direction == "prev" else F.min(keyed)).alias("__edge")
    slices = sliced.groupBy("filename", "__slice").agg(edge)
    across = shift(F.col("__edge.v")).over(Window.partitionBy("filename").orderBy("__slice"))
    slices = slices.select("filename", "__slice", across.alias("__across"))
    joined = with_inside.join(slices, ["filename", "__slice"], "left")
    return joined.withColumn(name, F.coalesce("__inside", "__across")).drop("__slice", "__inside", "__across")


# Files with more events than this are ordered in time slices, others in one group each.
FEW_EVENTS = 10_000


def _per_file(events: DataFrame, grouped: Callable[[DataFrame], DataFrame], sliced: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``grouped`` of the files with few events, brought together by one shuffle, and ``sliced`` of the others.

    Files are counted by a hash of their names; two that share one may only be sliced needlessly.
    """
    name = F.xxhash64("filename")
    counts = events.groupBy(name.alias("crowded")).agg(F.count(F.lit(1)).alias("n"), F.bool_or(F.col("filename").isNull()).alias("unnamed"))
    crowded = materialize(counts.where((F.col("n") > FEW_EVENTS) | F.col("unnamed")).select("crowded"), "crowded_files")
    if crowded.isEmpty():
        return grouped(events.repartition("filename"))
    is_crowded = name == F.col("crowded")
    few = events.join(F.broadcast(crowded), is_crowded, "left_anti").repartition("filename")
    return grouped(few).unionByName(sliced(events.join(F.broadcast(crowded), is_crowded, "left_semi")))


def _state() -> Column:
    return F.struct("is_delete", *TAG_COLUMNS)


def _grouped_with_previous(events: DataFrame) -> DataFrame:
    """Resolved events with the previous event of the same file beside each, for files that lie together."""
    in_order = Window.partitionBy("filename").orderBy("scanned_at")
    return resolve_instants(events).withColumn("prev", F.lag(_state()).over(in_order))


def _sliced_with_previous(events: DataFrame) -> DataFrame:
    """The same for files of any number of events, which are written once."""
    return with_neighbour(materialize(resolve_instants(events), "resolved_events"), _state(), "prev", "prev")


def _tags_differ(prefix_a: str, prefix_b: str) -> list[tuple[str, Column]]:
    return [(c, null_safe_differs(f"{prefix_a}{c}", f"{prefix_b}{c}")) for c in TAG_COLUMNS]


def tag_history(events: DataFrame) -> DataFrame:
    """Every version of each file's tags with its validity interval.

    An upsert opens a version when its tags differ from the state just before it
    (none at the start or after a delete). A version ends at the next event that
    opens a version or deletes the file; the current version has a NULL end.
    """
    return _per_file(events, _grouped_versions, _sliced_versions)


def _version_bounds(ev: DataFrame) -> DataFrame:
    """Events that open a version (``opens``) or delete the file."""
    changed = None
    for _, diff in _tags_differ("", "prev."):
        changed = diff if changed is None else changed | diff
    opens = ~F.col("is_delete") & (F.col("prev").isNull() | F.col("prev.is_delete") | changed)
    return ev.withColumn("opens", opens).where(F.col("opens") | F.col("is_delete")).drop("prev")


def _grouped_versions(events: DataFrame) -> DataFrame:
    in_order = Window.partitionBy("filename").orderBy("scanned_at")
    bounds = _version_bounds(_grouped_with_previous(events))
    return _versions(bounds.withColumn("next", F.lead(F.struct("scanned_at")).over(in_order)))


def _sliced_versions(events: DataFrame) -> DataFrame:
    bounds = materialize(_version_bounds(_sliced_with_previous(events)), "version_bounds")
    return _versions(with_neighbour(bounds, F.struct("scanned_at"), "next", "next"))


def _versions(ends: DataFrame) -> DataFrame:
    return ends.where(F.col("opens")).select(
        "filename", F.col("scanned_at").alias("valid_from"), F.col("next.scanned_at").alias("valid_to"), *TAG_COLUMNS
    )


def _upsert_pairs(events: DataFrame) -> DataFrame:
    """Upserts that directly follow an upsert of the same file, with that previous upsert."""
    ev = _per_file(events, _grouped_with_previous, _sliced_with_previous)
    return ev.where(~F.col("is_delete") & F.col("prev").isNotNull() & ~F.col("prev.is_delete"))


def changed_tag_fields(events: DataFrame) -> DataFrame:
    """For each upsert that changed an existing file, the names of the changed tag fields."""
    pairs = _upsert_pairs(events)
    names = F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in _tags_differ("", "prev.")]))
    return (
        pairs.select("filename", "scanned_at", names.alias("changed_columns"))
        .where(F.size("changed_columns") > 0)
    )


def artist_renames(events: DataFrame) -> DataFrame:
    """How often one artist name replaced another on the same file.

    ``files`` counts distinct filenames with that change, ``changes`` the transitions.
    """
    pairs = _upsert_pairs(events).where(
        F.col("artist").isNotNull() & F.col("prev.artist").isNotNull() & (F.col("artist") != F.col("prev.artist"))
    )
    return pairs.groupBy(F.col("prev.artist").alias("old_artist"), F.col("artist").alias("new_artist")).agg(
        F.count_distinct("filename").alias("files"),
        F.count(F.lit(1)).alias("changes"),
    )


def rescan_activity_by_month(tag_rescans: DataFrame) -> DataFrame:
    """Distinct rescan rows and distinct files per UTC calendar month and kind of change."""
    distinct_rows = tag_rescans.dropDuplicates()
    per_file = distinct_rows.groupBy(utc_month("scanned_at").alias("month"), "change", "filename").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_file.groupBy("month", "change").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("files"),
    )


def conflicting_filename_rows(rows: DataFrame) -> DataFrame:
    """Paths reported more than once in one scrape with different tags.

    ``versions`` counts distinct tag tuples (NULL equal to NULL), ``rows`` all rows.
    Folding to one row per (filename, tags) first keeps a hot filename cheap.
    """
    per_version = rows.groupBy("filename", *TAG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("filename")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def library_size_by_month(events: DataFrame) -> DataFrame:
    """Files present and their total playing time at the end of every UTC month.

    Each file's last event of a month gives its state at the month's end; only the
    difference from its state before counts, so the running totals go over one row
    per month. Months without events repeat the totals before them.
    """
    monthly = events.withColumn("month", utc_month("scanned_at")).groupBy("filename", "month").agg(_winner(["scanned_at"]))
    present = F.when(F.col("w.is_delete"), F.lit(0)).otherwise(F.lit(1))
    playing = F.when(~F.col("w.is_delete"), F.coalesce(digits_to_number("w.length", "bigint"), F.lit(0))).otherwise(F.lit(0))
    state = monthly.select("filename", "month", present.alias("files"), playing.cast("bigint").alias("ms"))
    before = Window.partitionBy("filename").orderBy("month")
    steps = state.select("month", *[(F.col(c) - F.lag(c, 1, 0).over(before)).alias(c) for c in ("files", "ms")])
    per_month = steps.groupBy("month").agg(F.sum("files").alias("files"), F.sum("ms").alias("ms"))
    first_day = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    span = per_month.agg(F.min(first_day).alias("low"), F.max(first_day).alias("high"))
    months = span.select(F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("day")).select(
        F.date_format("day", "yyyy-MM").alias("month")
    )
    up_to = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.join(per_month, "month", "left").select(
        "month", *[F.coalesce(F.sum(c).over(up_to), F.lit(0)).cast("bigint").alias(n) for c, n in (("files", "files"), ("ms", "total_ms"))]
    )


def rescan_latency(tag_rescans: DataFrame, files: DataFrame) -> DataFrame:
    """Per rescan of an existing file, the milliseconds from its modification to the scan.

    Repeated reports of one (filename, scanned_at) count once; a scan before the
    modification, or a delete, reports none.
    """
    scans = tag_rescans.where(F.col("change") == F.lit("upsert")).select("filename", "scanned_at").distinct()
    times = files.select(F.col("path").alias("filename"), "modification_time")
    micros = F.unix_micros("scanned_at") - F.unix_micros("modification_time")
    return (
        scans.join(times, "filename")
        .where(F.col("modification_time") <= F.col("scanned_at"))
        .select("filename", "scanned_at", "modification_time", F.floor(micros / F.lit(1000)).cast("bigint").alias("delay_ms"))
    )
