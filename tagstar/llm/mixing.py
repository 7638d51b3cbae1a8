"""Mix sources to target weights: which words of which documents are read, and in what order.

The mix is a row of slots, each filled with a block of equally many words of one
source. Slot after slot, the golden ratio steps around a circle on which every source
has an arc as long as its share; the arc that is hit names the slot's source. So every
stretch of the mix, not only the whole, has the sources close to their shares. A
source's n-th slot takes the n-th block of its documents, laid end to end in a shuffled
order and begun anew where they are used up. Everything runs as built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstar.llm.common import stage

#: The golden ratio's fractional part, times 2^32.
GOLDEN_STEP = 2654435769
#: Arcs are looked up by equal sections of the circle.
SECTIONS = 4096
#: Rows whose running totals are added up in one task.
RUN = 4096


def with_total_before(rows: DataFrame, value: Column, group: list[str], chunk: Column, order: list[str]) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the group's earlier rows.

    ``chunk`` must ascend with ``order``. Only a chunk's rows meet in one task, then
    the chunks' totals, so a group may hold most of the table.
    """
    rows = rows.withColumns({"_chunk": chunk, "_value": value})
    keys = [*group, "_chunk"]
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys).agg(F.sum("_value").alias("_total")).withColumn("_earlier", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0))).join(totals, keys)
    return summed.withColumn("before", F.col("_earlier") + F.col("_within")).drop("_chunk", "_value", "_within", "_earlier")


def count_words(docs: DataFrame) -> DataFrame:
    """(row, doc_id, source, source_key, size): the words of every document; ``row`` tells repeated rows apart.

    Words are parted by ASCII white space; a NULL text has none. ``source_key`` is
    never NULL, and sorts as the source does.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("~"))
    return stage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", key.alias("source_key"), size.alias("size")), "word_counts")


def source_sizes(counted: DataFrame) -> DataFrame:
    """(source_key, source_size) of the documents that :func:`count_words` returns."""
    return stage(counted.groupBy("source_key").agg(F.sum("size").alias("source_size")), "source_sizes")


def cycle_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sources`` with a column weight: ``weights`` in turn, by code points of the source, NULL last."""
    ordered = stage(sources.orderBy("source_key").withColumn("place", F.monotonically_increasing_id()), "ordered_sources")
    # The upper bits of a place are the number of its sorted part.
    ranked = with_total_before(ordered.withColumn("all", F.lit(0)), F.lit(1), ["all"], F.shiftright("place", 33), ["place"])
    weight = F.array(*(F.lit(float(w)) for w in weights))[(F.col("before") % len(weights)).cast("int")]
    return ranked.select("source_key", "source_size", weight.alias("weight"))


def with_targets(sources: DataFrame, most_repeats: float) -> DataFrame:
    """``sources`` with a column target: the words each is to give, all sizes together shared by weight.

    No source gives more than ``most_repeats`` times its size; what is left over is
    shared by weight among the others until none is above.
    """
    limit = F.col("source_size") * float(most_repeats)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level > limit if capped >= 0 else F.lit(False)
        row = sources.agg(F.count_if(full).alias("full"), F.sum(F.when(full, limit)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        if row.full == capped or not row.weights:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * level))
        capped, level = row.full, (total - (row.given or 0.0)) / row.weights


def schedule(sources: DataFrame) -> DataFrame:
    """(slot, source_key, place): the sources' slots in the order of the mix; ``place`` counts a source's own from 0.

    ``sources`` has source_key and slots, the number each is to have. The golden
    ratio's steps give every source its number to within a few; slots beyond it are
    left empty, missing ones follow at the end.
    """
    arcs = with_total_before(sources.where("slots > 0").withColumn("all", F.lit(0)), F.col("slots"), ["all"], F.pmod(F.xxhash64("source_key"), F.lit(64)), ["source_key"])
    arcs = stage(arcs.select("source_key", "slots", "before"), "arcs")
    total = arcs.agg(F.sum("slots")).first()[0] or 0
    section = lambda at: F.floor(at * SECTIONS / F.lit(max(total, 1))).cast("int")
    first, end = F.col("before"), F.col("before") + F.col("slots")
    by_section = arcs.select("source_key", "slots", first.alias("first"), end.alias("end"), F.explode(F.sequence(section(first), section(end))).alias("section"))
    # Whole numbers below 2^63 throughout; the steps begin anew after 2^31 slots.
    point = F.pmod(F.pmod("id", F.lit(1 << 31)) * GOLDEN_STEP, F.lit(1 << 32)) / F.lit(float(1 << 32)) * F.lit(float(total))
    points = arcs.sparkSession.range(total).select(F.col("id").alias("slot"), point.alias("point")).withColumn("section", section(F.col("point")))
    hit = points.join(stage(by_section, "arc_sections"), "section").where("point >= first AND point < end").select("slot", "source_key", "slots")
    hit = with_total_before(hit, F.lit(1), ["source_key"], F.floor(F.col("slot") / RUN), ["slot"]).withColumnRenamed("before", "place")
    hit = stage(hit, "slots")
    given = hit.groupBy("source_key").agg(F.count("*").alias("given"))
    short = arcs.join(given, "source_key", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < slots")
    rest = short.select("source_key", "given", F.explode(F.sequence("given", F.col("slots") - 1)).alias("place"))
    return hit.where("place < slots").select("slot", "source_key", "place").unionByName(
        rest.select((F.lit(total) + F.col("place") - F.col("given")).alias("slot"), "source_key", "place")
    )


def mix(counted: DataFrame, sources: DataFrame, block_words: int = 1024, seed: int = 1) -> DataFrame:
    """The mix: (slot, source_key, row, doc_id, first_word, end_word), read by slot, source_key and first_word.

    ``counted`` comes from :func:`count_words`, ``sources`` from :func:`with_targets`.
    Every source gives its target to the word: a document is read as often as its
    source is begun, the last time perhaps in part. Documents without words don't
    occur. The order depends on ``seed`` and the rows alone.
    """
    needs = sources.withColumn("need", F.floor("target")).select("source_key", "source_size", "need", F.ceil(F.col("need") / block_words).alias("slots"))
    needs = stage(needs, "source_needs")
    slots = schedule(needs)

    chunks = counted.count() // RUN + 1
    shuffled = counted.where("size > 0").withColumn("mixed", F.xxhash64(F.lit(seed), "doc_id"))
    laid = with_total_before(shuffled, F.col("size"), ["source_key"], F.pmod("mixed", F.lit(chunks)), ["mixed", "doc_id", "size", "row"])
    laid = laid.join(needs.select("source_key", "source_size", "need"), "source_key").where("before < need")
    turns = F.sequence(F.lit(0).cast("long"), F.floor((F.col("need") - 1 - F.col("before")) / F.col("source_size")))
    read = laid.withColumn("turn", F.explode(turns)).withColumn("begin", F.col("turn") * F.col("source_size") + F.col("before"))
    read = read.withColumn("end", F.least(F.col("begin") + F.col("size"), "need"))
    places = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))
    pieces = read.select("source_key", "row", "doc_id", "begin", "end", F.explode(places).alias("place"))
    edge = F.col("place") * block_words
    return pieces.join(slots, ["source_key", "place"]).select(
        "slot", "source_key", "row", "doc_id",
        (F.greatest("begin", edge) - F.col("begin")).alias("first_word"), (F.least("end", edge + block_words) - F.col("begin")).alias("end_word"),
    )
