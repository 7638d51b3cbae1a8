"""Quality rules with thresholds learned from the corpus, per language and source.

Every document is measured once. A mergeable quantile sketch of each measure per
(lang, source) gives that group's usual range, and a document is rejected where
it lies far outside. So a rule that would hit one language's normal prose, such
as a fixed word length, adapts to it. Everything runs as built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstar.llm.common import stage

WHITE = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Measure: the least distance above the upper quartile that counts as unusual.
#: Groups whose documents are all alike would otherwise reject tiny differences.
MARGINS = {"word_length": 2.0, "symbol_share": 0.05, "dup_line_share": 0.3, "repeat_share": 0.2}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of eight words that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        def flagged(pairs: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(pairs, k)["h"] == x["h"], F.lit(False))
            places = F.transform(F.filter(pairs, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])
            start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
            step = lambda a, i: F.struct((a["total"] + F.least(F.lit(WINDOW), i - a["last"])).alias("total"), i.alias("last"))
            return F.aggregate(F.sort_array(places), start, step, lambda a: a["total"])

        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_with(pairs, flagged))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) < WINDOW, 0).otherwise(_with(_with(hashed, windows), covered)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but text, with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_lines.

    Words are parted by ASCII white space; a NULL text has none.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.trim(F.regexp_replace(text, WHITE, " "))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measures(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), _repeated_words(words).alias("n_repeat_words"))

    found = F.when(plain == "", F.struct(F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_repeat_words"))).otherwise(
        _with(F.split(plain, " "), measures)
    )
    return docs.select(
        *(F.col(name) for name in docs.columns if name != "text"),
        found.alias("_found"),
        F.length(F.regexp_replace(text, WHITE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        (F.regexp_count(text, F.lit("\n")) + 1).alias("n_lines"),
    ).select("*", "_found.*").drop("_found")


def _shares(measured: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return measured.withColumns({
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.col("n_lines"),
        "repeat_share": F.col("n_repeat_words") / words,
    })


def thresholds(measured: DataFrame, spread: float) -> DataFrame:
    """Per (lang, source): the largest usual value of each measure, as max_<measure>, and min_word_length."""
    sketches = measured.groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(name).alias(name) for name in MARGINS))

    def fence(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(spread * (high - low), F.lit(MARGINS[name]))

    low, high = (F.kll_sketch_get_quantile_double("word_length", F.lit(q)) for q in (0.25, 0.75))
    least = low - F.greatest(spread * (high - low), F.lit(MARGINS["word_length"]))
    return sketches.select("lang", "source", *(fence(name).alias(f"max_{name}") for name in MARGINS), least.alias("min_word_length"))


def _judged(docs: DataFrame, row: Column, spread: float) -> DataFrame:
    """``row`` for every document, its measures, base_failed, unusual and kept."""
    measured = stage(_shares(measure(docs.select(row.alias("row"), "text", "lang", "source"))), "measures")
    limits = stage(thresholds(measured.where("n_words > 0"), spread), "thresholds")
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    unusual = F.coalesce(
        *(F.when(F.col(name) > F.col(f"max_{name}"), name) for name in MARGINS),
        F.when(F.col("word_length") < F.col("min_word_length"), "word_length"),
    )
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = measured.join(limits, same, "left").withColumns({"base_failed": base, "unusual": unusual})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("unusual").isNull())


def judge(docs: DataFrame, spread: float = 6.0) -> DataFrame:
    """One row per document: doc_id, the measures, base_failed, kept and unusual.

    ``base_failed`` marks fewer than 20 words or over 30 % of words in repeated
    windows. ``unusual`` names the first measure that lies outside its group's
    range, by ``spread`` times the distance of the quartiles, NULL when all are
    usual. ``kept`` is true when neither holds. NULL languages and sources are
    groups of their own; repeated rows stay.
    """
    return _judged(docs, F.struct("doc_id"), spread).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "unusual", *MARGINS
    )


def keep_good(docs: DataFrame, spread: float = 6.0) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    return _judged(docs, F.struct(*docs.columns), spread).where("kept").select("row.*")
