"""Secrets in texts: known shapes, and strings that pass a battery of randomness tests.

Known shapes are assignments to password-like names, access keys and long
hexadecimal numbers. Other long tokens are tested against the hypothesis that
they are ordinary written strings (words, names, counters) in their encoding:

* uniformity: chi-squared over the alphabet, as the number of equal pairs of
  characters, which is far lower in a random string than in a written one;
* runs: random strings change between upper case, lower case and digits often;
* serial correlation: sequences such as ``abcdef...`` are uniform, not random.

The p-values are combined, and a token is reported when it stays below the limit
of a Benjamini-Hochberg procedure within its encoding and class of length, so
short tokens need stronger evidence than long ones do, and the share of false
reports is held at ``false_share``. Tokens without a digit, mostly ordinary names,
are ranked apart, so they do not raise the evidence that others need. Everything runs as built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstar.llm.common import stage

#: Kinds in their order of report.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: A long token. Possessive, so that no text makes it backtrack.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"

#: Encoding: its pattern, alphabet, and the share of equal pairs in written strings of it.
ENCODINGS = {
    "hex": (r"^[0-9a-fA-F]+$", "0123456789abcdef", 0.14),
    "base36": (r"^([A-Z0-9]+|[a-z0-9]+)$", "0123456789abcdefghijklmnopqrstuvwxyz", 0.075),
    "base64": (r".", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=", 0.065),
}
#: How often neighbouring characters of a written string differ in their class.
WRITTEN_CHANGES = 0.15
SPAN = "array<struct<start:int,kind:int,end:int>>"
#: Texts are read in pieces of about 16,000 characters, so that the work grows with the text and not with its square.
#: A piece ends before a character that no match holds, or before a single space that isn't part of an assignment.
PIECE = r"""(?s).{16000}.*?(?:(?=[^A-Za-z0-9+/_.=:"'\x20-])|(?<=[^\x20:="'])(?=\x20[^\x20:="']))|.+"""


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, pattern: str, kind: str, worth: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end) in code points; ``worth`` drops matches afterwards."""
    number = F.lit(KINDS.index(kind))

    def placed(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPAN})").alias("spans"))

        def step(a: Column, x: Column) -> Column:
            begin = a["at"] + F.length(x["gap"])
            end = begin + F.coalesce(F.length(x["found"]), F.lit(0))
            span = F.array(F.struct(begin.alias("start"), number.alias("kind"), end.alias("end")))
            fits = x["found"].isNotNull() & (worth(x["found"]) if worth else F.lit(True))
            return F.struct(end.alias("at"), F.when(fits, F.concat(a["spans"], span)).otherwise(a["spans"]).alias("spans"))

        return F.aggregate(parts, start, step, lambda a: a["spans"])

    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(pattern), _with(parts, placed)).otherwise(F.expr(f"cast(array() as {SPAN})"))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of ``spans``, so that all other places stay."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(a: Column, x: Column) -> Column:
        gap = F.substring(text, a["at"] + 1, F.greatest(x["start"] - a["at"], F.lit(0)))
        blank = F.repeat(F.lit(" "), F.greatest(x["end"] - F.greatest(a["at"], x["start"]), F.lit(0)))
        return F.struct(F.concat(a["out"], gap, blank).alias("out"), F.greatest(a["at"], x["end"]).alias("at"))

    rest = lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def _pieces(text: Column) -> Column:
    """Array of (text, at): the pieces of a text in order, and where each begins."""

    def placed(pieces: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("all"))
        step = lambda a, x: F.struct((a["at"] + F.length(x)).alias("at"), F.concat(a["all"], F.array(a["at"])).alias("all"))
        return F.arrays_zip(pieces.alias("text"), F.aggregate(pieces, start, step, lambda a: a["all"]).alias("at"))

    return _with(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), placed)


def _moved(span: Column, by: Column) -> Column:
    return F.struct((span["start"] + by).alias("start"), span["kind"].alias("kind"), (span["end"] + by).alias("end"))


def _tail(z: Column) -> Column:
    """Upper tail of the standard normal distribution, within a few percent of its value."""
    upper = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z >= 0, upper).otherwise(1 - upper)


def written_p(token: Column) -> Column:
    """(encoding, p): the chance that a written string looks as random as ``token``; p is 1 if it is a sequence."""

    def battery(name: str) -> Column:
        _, alphabet, equal_share = ENCODINGS[name]
        folded = token if name == "base64" else F.lower(token)

        def tests(values: Column) -> Column:
            n = F.size(values).cast("double")
            counts = F.transform(F.array_distinct(values), lambda v: F.size(F.filter(values, lambda x: x == v)))
            equal_pairs = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * (c - 1) / 2)
            expected = n * (n - 1) / 2 * equal_share
            uniform = _tail((expected - equal_pairs - 0.5) / F.sqrt(expected))
            neighbours = F.arrays_zip(F.slice(values, 1, F.size(values) - 1).alias("a"), F.slice(values, 2, F.size(values)).alias("b"))
            mean = F.aggregate(values, F.lit(0.0), lambda a, v: a + v) / n
            spread = F.aggregate(values, F.lit(0.0), lambda a, v: a + (v - mean) * (v - mean))
            together = F.aggregate(neighbours, F.lit(0.0), lambda a, x: a + (x["a"] - mean) * (x["b"] - mean))
            serial = F.when(spread > 0, F.abs(together / spread) * F.sqrt(n)).otherwise(F.lit(99.0))
            return F.struct(uniform.alias("uniform"), serial.alias("serial"))

        classes = F.regexp_count(token, F.lit(r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")).cast("double") - 1
        pairs = F.length(token).cast("double") - 1
        runs = _tail((classes - 0.5 - pairs * WRITTEN_CHANGES) / F.sqrt(pairs * WRITTEN_CHANGES * (1 - WRITTEN_CHANGES)))
        values = F.transform(F.filter(F.split(folded, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c))

        def combined(found: Column) -> Column:
            half = -F.log(F.greatest(found["uniform"], F.lit(1e-300))) - F.log(F.greatest(runs, F.lit(1e-300)))
            p = F.when(found["serial"] > 3.3, 1.0).otherwise(F.exp(-half) * (1 + half))
            return F.struct(F.when(token.rlike("[0-9]"), name).otherwise(f"{name} without digits").alias("encoding"), p.alias("p"))

        return _with(_with(values, tests), combined)

    chosen = [F.when(token.rlike(ENCODINGS[name][0]), battery(name)) for name in ENCODINGS]
    return F.coalesce(*chosen)


def _length_class(length: Column) -> Column:
    return F.floor(2 * F.log2(length.cast("double"))).cast("int")


def _bin(p: Column) -> Column:
    """Tenths of a decimal digit of evidence: 0 for p = 1, 3,000 at most."""
    return F.least(F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-300)))), F.lit(3000)).cast("int")


def _limits(candidates: DataFrame, false_share: float) -> dict[tuple[str, int], int]:
    """Per (encoding, length class), the least bin of evidence that is reported.

    Counts per bin replace the ranking of all p-values, so nothing is sorted
    globally. The classes number a few dozen for any corpus.
    """
    counts = candidates.groupBy("encoding", "length_class", "bin").agg(F.count("*").alias("n"))
    group = Window.partitionBy("encoding", "length_class")
    ranked = counts.withColumns({"rank": F.sum("n").over(group.orderBy(F.desc("bin"))), "total": F.sum("n").over(group)})
    passing = ranked.where(F.pow(F.lit(10.0), -F.col("bin") / 10) <= false_share * F.col("rank") / F.col("total"))
    rows = passing.groupBy("encoding", "length_class").agg(F.min("bin").alias("bin")).collect()
    return {(row.encoding, row.length_class): row.bin for row in rows}


def find_secrets(docs: DataFrame, keep: list[str], false_share: float = 0.001) -> DataFrame:
    """The columns ``keep`` of every row, with ``base`` and ``spans``.

    Both are arrays of (start, kind, end) in code points, end exclusive, ordered
    by start and kind; kind counts through KINDS. ``base`` holds the known shapes
    and ``spans`` also the random strings outside them. A NULL or empty text has
    none; columns besides ``text`` are only carried.
    """
    value = lambda found: F.length(F.regexp_extract(found, ASSIGN, 2)) >= 6

    def scanned(piece: Column) -> Column:
        text, at = piece["text"], piece["at"]
        base = F.array_sort(F.concat(_spans(text, ASSIGN, "assign", value), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex")))
        test = lambda x: F.struct(_moved(x, at).alias("span"), written_p(F.substring(text, x["start"] + 1, x["end"] - x["start"])).alias("test"))
        # What a token holds before and after a known shape is tested on its own.
        tested = lambda known: F.transform(_spans(_blanked(text, known), CANDIDATE, "random"), test)
        return _with(base, lambda known: F.struct(F.transform(known, lambda x: _moved(x, at)).alias("base"), tested(known).alias("tested")))

    kept = [F.col(name).alias(f"_{k}") for k, name in enumerate(keep)]
    found = docs.select(*kept, F.transform(_pieces(F.coalesce("text", F.lit(""))), scanned).alias("_found"))
    found = found.select(*(f"_{k}" for k in range(len(keep))), F.flatten("_found.base").alias("_base"), F.flatten("_found.tested").alias("_tested"))
    found = stage(found, "secret_candidates")

    each = found.select(F.explode("_tested").alias("x")).select("x.span", "x.test.*")
    limits = _limits(each.select("encoding", _length_class(F.col("span.end") - F.col("span.start")).alias("length_class"), _bin(F.col("p")).alias("bin")), false_share)

    def reported(x: Column) -> Column:
        length_class, strength = _length_class(x["span"]["end"] - x["span"]["start"]), _bin(x["test"]["p"])
        passes = [(x["test"]["encoding"] == name) & (length_class == size) & (strength >= least) for (name, size), least in sorted(limits.items())]
        return F.array_contains(F.array(*passes), True) if passes else F.lit(False)

    random = F.transform(F.filter("_tested", reported), lambda x: x["span"])
    return found.select(*(F.col(f"_{k}").alias(name) for k, name in enumerate(keep)), F.col("_base").alias("base"), F.array_sort(F.concat("_base", random)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span that :func:`find_secrets` found, overlapping ones as one, replaced by ``mark``; other text stays as it is."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def redacted(piece: Column) -> Column:
        part, begin = piece["text"], piece["at"]
        own = F.transform(F.filter(spans, lambda x: (x["start"] >= begin) & (x["start"] < begin + F.length(part))), lambda x: _moved(x, -begin))

        def step(a: Column, x: Column) -> Column:
            gap = F.concat(F.substring(part, a["at"] + 1, x["start"] - a["at"]), F.lit(mark))
            return F.struct(F.concat(a["out"], F.when(x["start"] >= a["at"], gap).otherwise("")).alias("out"), F.greatest(a["at"], x["end"]).alias("at"))

        return F.aggregate(own, start, step, lambda a: F.concat(a["out"], F.substring(part, a["at"] + 1, F.length(part))))

    return F.when(F.size(spans) > 0, F.array_join(F.transform(_pieces(text), redacted), "")).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a mark in place of every secret; all rows, columns and other text stay."""
    names = docs.columns
    found = find_secrets(docs.select(F.struct(*names).alias("row"), "text"), keep=["row"])
    return found.select(*((redact(F.col("row.text"), F.col("spans")) if name == "text" else F.col("row")[name]).alias(name) for name in names))
