"""Finding credentials in texts: by their form, and by how random they look.

Three patterns find assigned passwords and tokens, access-key ids and long
hexadecimal strings. Other unbroken strings are judged by a battery of tests.
The encoding (hexadecimal, base32 or base64) is inferred from the characters,
which become numbers. A string is reported if it passes for random and not for
text. It passes for random in a chi-squared test of how evenly the alphabet is
used, a runs test and a serial-correlation test. Its p-value as text is the
chance that ordinary text of its length uses the alphabet as evenly and has as
many groups of digits, so short strings need stronger evidence. A
false-discovery threshold over all strings of the corpus with the same encoding
and about the same length decides which p-values are too small for text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and its smallest length. Kinds
# stand in the order in which spans with the same start are listed.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Encodings from the narrowest on: pattern, alphabet, and how much more often
# than by chance two characters of ordinary text in it are equal.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef", 0.9),
    (r"^[0-9A-F]+$", "0123456789ABCDEF", 0.9),
    (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.1),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 3.2),
)
BINS_PER_DECADE = 20
DIGITS_EVERY = 40                # characters of ordinary text without spaces per group of digits
SPAN = "array<struct<start:int,kind_order:int,end:int,kind:string>>"


def pattern_spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """All leftmost non-overlapping matches as spans in code points. The text
    between matches gives their positions. Matches whose group is shorter than
    ``least`` take up their place in the text but are left out."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), counted.alias("counted"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("kind_order"),
                                end.alias("end"), F.lit(kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.length(part["counted"]) >= least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    empty = F.array().cast(SPAN)
    return F.when(text.rlike(pattern), F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])
    ).otherwise(empty)


def upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, within 1 %."""
    half = F.lit(0.5) * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z >= 0, half).otherwise(1 - half)


def with_randomness(strings: DataFrame, column: str) -> DataFrame:
    """Add ``p_text``, the chance that ordinary text of the string's length uses
    its alphabet as evenly and has as many groups of digits, ``p_random``, the
    smallest p-value of the uniformity, runs and serial-correlation tests under
    randomness, corrected for three, and ``class``, the encoding and the power
    of two below the length."""
    string = F.regexp_replace(F.translate(column, "-_", "+/"), "=+$", "")
    encoding = F.coalesce(*[F.when(string.rlike(pattern), F.struct(F.lit(alphabet).alias("alphabet"),
                                                                  F.lit(excess).alias("excess")))
                            for pattern, alphabet, excess in ENCODINGS])
    size, n, half = F.length("_encoding.alphabet"), F.size("_values"), F.length("_encoding.alphabet") / 2

    def total(values: Column, term) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda sum_, v: sum_ + term(v))

    pairs = F.zip_with(F.slice("_values", 1, n - 1), F.slice("_values", 2, n - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    counts = F.transform(F.array_distinct("_values"), lambda v: F.size(F.filter("_values", lambda w: w == v)))
    sums = {  # each takes one pass over the string, and later formulas use only these
        "_squares": total(counts, lambda c: c * c),
        "_high": total(F.col("_values"), lambda v: (v >= half).cast("double")),
        "_turns": total(pairs, lambda p: ((p["a"] >= half) != (p["b"] >= half)).cast("double")),
        "_sum": total(F.col("_values"), lambda v: v),
        "_power": total(F.col("_values"), lambda v: v * v),
        "_products": total(pairs, lambda p: p["a"] * p["b"]),
    }
    even = size / n * F.col("_squares") - n
    text_even = (size - 1) + n * F.col("_encoding.excess")
    spread = F.sqrt(2 * (size - 1) + 4 * n * F.col("_encoding.excess"))
    expected = 1 + 2 * F.col("_high") * (n - F.col("_high")) / n
    runs_spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
    mean = F.col("_sum") / n
    ends = F.get("_values", F.lit(0)) + F.get("_values", n - 1)
    together = F.col("_products") - mean * (2 * F.col("_sum") - ends) + (n - 1) * mean * mean
    serial = together / F.greatest(F.col("_power") - n * mean * mean, F.lit(1e-9))
    uneven = (even - (size - 1)) / F.sqrt(2 * (size - 1))
    # Chernoff's bound for so many groups, if they are Poisson distributed
    groups, usual = F.regexp_count(string, F.lit("[0-9]+")), n / F.lit(DIGITS_EVERY)
    digits = F.when(groups > usual, F.exp(groups - usual + groups * F.log(usual / groups))).otherwise(1.0)
    largest = F.greatest(uneven, F.abs((1 + F.col("_turns") - expected) / runs_spread), F.abs(serial) * F.sqrt(n))
    return (strings.withColumn("_encoding", encoding)
            .withColumn("_values", F.transform(F.split(string, ""), lambda c: F.instr("_encoding.alphabet", c) - 1))
            .withColumns(sums)
            .withColumn("p_text", digits * upper_tail((text_even - even) / spread))
            .withColumn("p_random", F.least(F.lit(1.0), 6 * upper_tail(largest)))
            .withColumn("class", F.concat_ws(":", "_encoding.alphabet", F.floor(F.log2(n))))
            .drop("_encoding", "_values", *sums))


def discovery_thresholds(p_values: DataFrame, column: str, rate: float) -> DataFrame:
    """Per ``class`` the largest p with at most ``rate`` false discoveries
    expected below it (``threshold``), by Benjamini and Hochberg's rule.

    P-values are counted in narrow bins and taken at their bin's upper edge,
    which errs towards fewer discoveries.
    """
    level = F.least(F.floor(-F.log10(F.greatest(column, F.lit(1e-30))) * BINS_PER_DECADE), F.lit(600))
    bins = p_values.groupBy("class", level.alias("bin")).count()
    every = Window.partitionBy("class")
    p = F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_DECADE)
    smaller = F.sum("count").over(every.orderBy(F.desc("bin")))
    return (bins.select("class", p.alias("p"), smaller.alias("smaller"), F.sum("count").over(every).alias("tested"))
            .filter(F.col("p") * F.col("tested") <= rate * F.col("smaller"))
            .groupBy("class").agg(F.max("p").alias("threshold")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_discoveries: float = 0.01, randomness: float = 0.001) -> DataFrame:
    """One row per document: its id and ``secrets``, an array of spans
    (``start``, ``kind_order``, ``end``, ``kind``) sorted by start, then kind.

    Positions are code points, ends exclusive. Strings found by the tests have
    kind ``random`` and never overlap a pattern's span; at most a share
    ``false_discoveries`` of them is expected to be ordinary text, and those
    with a ``p_random`` under ``randomness`` are dropped. Null and empty texts
    have no secrets; texts are scanned whole; repeated rows are kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    by_pattern = F.concat(*[pattern_spans(text, kind, order, *rule)
                            for order, (kind, *rule) in enumerate(PATTERNS)])
    others = F.arrays_zip(pattern_spans(text, "random", len(PATTERNS), CANDIDATE, 0, 20).alias("span"),
                          F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("string"))
    scanned = (docs.select(F.col(id_col), by_pattern.alias("_known"), others.alias("_others"))
               .select(F.expr("uuid()").alias("_row"), id_col, "_known", F.filter("_others", lambda s: ~F.exists(
                   "_known", lambda k: (k["start"] < s["span"]["end"]) & (s["span"]["start"] < k["end"]))).alias("_others"))
               .checkpoint())
    tested = with_randomness(scanned.select("_row", F.explode("_others").alias("_other"))
                             .select("_row", "_other.*"), "string").checkpoint()
    thresholds = discovery_thresholds(tested, "p_text", false_discoveries)  # one row per encoding and length class
    random = (tested.join(F.broadcast(thresholds), "class")
              .filter((F.col("p_text") <= F.col("threshold")) & (F.col("p_random") >= randomness))
              .groupBy("_row").agg(F.collect_list("span").alias("_random")))
    return scanned.join(random, "_row", "left").select(
        id_col, F.array_sort(F.concat("_known", F.coalesce("_random", F.array().cast(SPAN)))).alias("secrets"))
