"""Finding benchmark questions in documents, re-parameterised copies included.

Names, numbers and units become typed placeholders, so "Ana buys 3 kg" and
"Rui buys 7 kg" share a template. Windows of template words are hash-joined
with those of the benchmark. A document that holds enough of an item's windows
is then checked slot by slot: along the alignment that matches most windows, each
value of the item must always stand for the same value in the document, as it
does when a question was re-parameterised and does not when two texts merely
share a template. Items shorter than a window are one window of their own
length, and must have kept their values.

A capital letter that opens a sentence or line may begin a name or any other
word, so texts are compared in two readings: with these words as they stand,
and with each of them as a placeholder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Units of measure and money that follow a number.
UNITS = ("km", "cm", "mm", "m", "kg", "mg", "g", "lb", "oz", "ml", "l", "s", "min", "h",
         "miles", "feet", "inches", "metres", "meters", "litres", "liters", "grams", "kilograms",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "dollars", "euros", "pounds", "cents", "percent")
# Private-use characters that mark a word as a placeholder.
NAME, NUMBER, UNIT, LAST = "\ue000", "\ue001", "\ue002", "\ue003"
# Marks a capitalised word that opens a sentence or line.
OPENING = "\ue004"
BROADCAST_WINDOWS = 2_000_000


def typed(text: Column) -> Column:
    """A text in lower case in which a name (capital letter inside a sentence),
    number, unit or opening word starts with the character of its type. In a
    run of words in capitals only the first is an opening word."""
    inside = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll}\p{N},;:] .)", NAME + "$0")
    named = F.regexp_replace(inside, rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}{NAME}].)(?<!\p{{Lu}} .)", OPENING + "$0")
    numbered = F.regexp_replace(named, r"[0-9](?<![\p{L}\p{N}.,].)", NUMBER + "$0")
    united = F.regexp_replace(numbered, rf"([0-9] ?)({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"$1 {UNIT}$2")
    return F.lower(F.when(text.rlike("[0-9]"), united).otherwise(named))


def marked_words(text: Column) -> Column:
    """The typed words of a text, opening words still marked."""
    word = rf"[\p{{L}}{NAME}{UNIT}{OPENING}][\p{{L}}\p{{N}}]*|{NUMBER}[0-9]+(?:[.,][0-9]+)*+|\p{{N}}[\p{{L}}\p{{N}}]*"
    return F.regexp_extract_all(typed(text), F.lit(word), F.lit(0))


def read_twice(texts: DataFrame, key: str) -> DataFrame:
    """One row per text and reading: the key, ``_reading`` (0 with opening words
    as they stand, 1 with them as names) and the typed ``_words``."""
    def opening(as_name: Column) -> Column:
        """The words with the mark of opening words removed or turned into that of names."""
        return F.transform("_marked", lambda w: F.when(~w.startswith(OPENING), w).otherwise(
            F.concat(as_name, F.substring(w, 2, 1 << 30))))

    return (texts.select(key, marked_words(F.col("_text")).alias("_marked"))
            .select(key, F.posexplode(F.array(opening(F.lit("")), opening(F.lit(NAME)))).alias("_reading", "_words")))


def template_windows(texts: DataFrame, keys: list[str], words: Column, sizes: list[int], position: str) -> DataFrame:
    """One row per run of as many successive words as one of ``sizes``: the keys, the position
    of the first word and the run as text ``_run``, with only the type of placeholders.

    A pattern takes the runs from the joined words, which is several times
    faster than a function of each position.
    """
    template = F.concat(F.regexp_replace(F.array_join(words, " "), f"([{NAME}-{LAST}])[^ ]*+", "$1"), F.lit(" "))
    runs = [F.regexp_extract_all("_template", F.lit(rf"\G(?=({'[^ ]++ ' * size}))[^ ]++ "), F.lit(1)) for size in sizes]
    texts = texts.select(*keys, template.alias("_template"))
    if len(sizes) > 1:
        texts = texts.select(*keys, F.explode(F.array(*runs)).alias("_runs"))
        return texts.select(*keys, F.posexplode("_runs").alias(position, "_run"))
    return texts.select(*keys, F.posexplode(runs[0]).alias(position, "_run"))


def wanted_windows(items: DataFrame, size: int) -> DataFrame:
    """The windows of the items of this ``_size``: ``_template``, a hash of the
    words, and ``window``, one of the words and their reading."""
    return (template_windows(items.filter(F.col("_size") == size), ["_item", "_size"], F.col("_words"), [size], "_item_at")
            .select("_item", "_size", "_item_at", F.xxhash64("_run").alias("_template"))
            .withColumn("window", F.xxhash64("_item.reading", "_template")))


def matching_windows(texts: DataFrame, templates: DataFrame, sizes: list[int]) -> DataFrame:
    """The windows of each ``_doc`` whose ``_template`` is among ``templates``.

    Both readings share the runs without an opening word, so these are hashed
    and looked up once and become two windows only when they match.
    """
    runs = template_windows(texts, ["_doc"], marked_words(F.col("_text")), sizes, "_doc_at")
    opens = F.contains("_run", F.lit(OPENING))
    standing, named = F.translate("_run", OPENING, ""), F.regexp_replace("_run", f"{OPENING}[^ ]*+", NAME)
    hashed = runs.select("_doc", "_doc_at", opens.alias("_opens"), F.posexplode(
        F.when(opens, F.array(F.xxhash64(standing), F.xxhash64(named))).otherwise(F.array(F.xxhash64("_run")))
    ).alias("_reading", "_template"))
    readings = F.when(F.col("_opens"), F.array("_reading")).otherwise(F.array(F.lit(0), F.lit(1)))
    return (hashed.join(templates, "_template", "left_semi")
            .select("_doc", "_doc_at", "_template", F.explode(readings).alias("_reading"))
            .select("_doc", "_doc_at", F.xxhash64("_reading", "_template").alias("window")))


def slots(read: DataFrame, keys: list[str], position: str, value: str) -> DataFrame:
    """One row per placeholder: the keys, its word position and its value."""
    return (read.select(*keys, F.posexplode("_words").alias(position, value))
            .filter(F.col(value).between(NAME, LAST)))


def telling_windows(wanted: DataFrame, coverage: float) -> DataFrame:
    """The ``_item`` and ``window`` pairs that suffice to find every candidate.

    A text that holds a share ``coverage`` of an item's n windows misses at most
    n minus that many, so it holds one of any larger set. Taking the windows
    that fewest items share keeps phrases common to many questions from
    pairing every text that uses them with every such question.
    """
    distinct = wanted.select("_item", "window").distinct()
    shared = distinct.groupBy("window").agg(F.count(F.lit(1)).alias("_items"))
    item = Window.partitionBy("_item")
    rank = F.row_number().over(item.orderBy("_items", "window"))
    total = F.count(F.lit(1)).over(item)
    return (distinct.join(shared, "window").select("_item", "window", rank.alias("_rank"), total.alias("_total"))
            .filter(F.col("_rank") <= F.col("_total") - F.ceil(F.col("_total") * coverage - 1e-9) + 1)
            .select("_item", "window"))


def document_key(id_col: str, text_col: str) -> Column:
    """A key that is never null: the id, and for documents without one a hash of the text."""
    return F.struct(F.col(id_col).alias("id"), F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).alias("text"))


def leaks_by_key(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = 5,
               coverage: float = 0.8, consistency: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it contains: both ids,
    ``coverage`` (share of the item's distinct template windows found),
    ``slots`` (item values compared), ``changed`` (those with another value in
    the document) and ``consistent`` (share that map to one value only).

    A pair is returned from the given ``coverage`` and ``consistency`` on; an
    item without placeholders is consistent. Null or empty texts match nothing.
    Documents are read whole, whatever their length. Repeated rows give one
    result per id; documents without an id are told apart by their text. Of the
    two readings the one that covers more counts. An item with fewer other words
    than a window has is not read with its opening words as placeholders: what
    is left of it would fit any text.
    """
    texts = docs.select(document_key(id_col, text_col).alias("_doc"), F.col(text_col).alias("_text"))
    plain = F.size(F.filter("_words", lambda w: ~w.between(NAME, LAST)))
    items = (read_twice(benchmark.select(F.col(item_col).alias("_item"), F.col(item_text_col).alias("_text")), "_item")
             .filter((F.size("_words") > 0) & ((F.col("_reading") == 0) | (plain >= window)))
             .withColumn("_size", F.least(F.size("_words"), F.lit(window)))
             .withColumn("_item", F.struct(F.col("_item").alias("id"), F.col("_reading").alias("reading"))))
    lengths = sorted(row["_size"] for row in items.select("_size").distinct().collect()) or [window]
    wanted = reduce(DataFrame.unionByName, [wanted_windows(items, size) for size in lengths]).checkpoint()
    small = F.broadcast if wanted.count() <= BROADCAST_WINDOWS else (lambda table: table)
    sizes = wanted.groupBy("_item", "_size").agg(F.count_distinct("window").alias("_windows"))
    hits = matching_windows(texts, small(wanted.select("_template").distinct()), lengths).checkpoint()
    candidates = (hits.join(small(telling_windows(wanted, coverage)), "window")
                  .select("_doc", "_item").distinct())
    found = (hits.join(candidates, "_doc").join(small(wanted.drop("_size", "_template")), ["_item", "window"])
             .withColumn("_shift", F.col("_doc_at") - F.col("_item_at")).checkpoint())
    covered = (found.groupBy("_doc", "_item").agg(F.count_distinct("window").alias("_found"))
               .join(small(sizes), "_item")
               .withColumn("coverage", F.col("_found") / F.col("_windows"))
               .filter(F.col("coverage") >= coverage).select("_doc", "_item", "_size", "coverage").checkpoint())

    pair = Window.partitionBy("_doc", "_item")
    alignments = (found.join(covered, ["_doc", "_item"], "left_semi").groupBy("_doc", "_item", "_shift")
                  .agg(F.count(F.lit(1)).alias("_matched"), F.collect_list("_item_at").alias("_starts"))
                  .withColumn("_most", F.max("_matched").over(pair)).filter(F.col("_matched") == F.col("_most"))
                  .join(covered.select("_doc", "_item", "_size"), ["_doc", "_item"])
                  .select("_doc", "_item", "_shift", F.array_distinct(F.flatten(F.transform(
                      "_starts", lambda at: F.sequence(at, at + F.col("_size") - 1)))).alias("_places")))
    aligned = (alignments.select("_doc", "_item", "_shift", F.explode("_places").alias("_at"))
               .join(slots(items, ["_item"], "_at", "_asked"), ["_item", "_at"])
               .withColumn("_doc_at", F.col("_at") + F.col("_shift")))
    held = read_twice(texts.join(covered.select("_doc").distinct(), "_doc", "left_semi"), "_doc")
    filled = slots(held.filter("_reading = 1"), ["_doc"], "_doc_at", "_given")
    best = F.max(F.struct("consistent", (-F.col("changed")).alias("kept"), "slots"))
    values = (aligned.join(filled, ["_doc", "_doc_at"])
              .groupBy("_doc", "_item", "_shift", "_asked")
              .agg(F.count_distinct("_given").alias("_meanings"),
                   F.bool_or(F.col("_given") != F.col("_asked")).alias("_changed"))
              .groupBy("_doc", "_item", "_shift")
              .agg(F.count(F.lit(1)).alias("slots"), F.count_if("_changed").alias("changed"),
                   F.avg((F.col("_meanings") == 1).cast("double")).alias("consistent"))
              .groupBy("_doc", "_item").agg(best.alias("_best"))
              .select("_doc", "_item", "_best.slots", (-F.col("_best.kept")).alias("changed"), "_best.consistent"))
    return (covered.join(values, ["_doc", "_item"], "left")
            .fillna({"slots": 0, "changed": 0, "consistent": 1.0})
            .filter((F.col("consistent") >= consistency) & ((F.col("_size") == window) | (F.col("changed") == 0)))
            .groupBy("_doc", F.col("_item.id").alias("_id"))
            .agg(F.max(F.struct("coverage", -F.col("_item.reading"), "slots", "changed", "consistent")).alias("_best"))
            .select("_doc", F.col("_doc.id").alias(id_col), F.col("_id").alias(item_col),
                    *[F.col(f"_best.{name}") for name in ("coverage", "slots", "changed", "consistent")]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The benchmark items in each document (see ``leaks_by_key``)."""
    return leaks_by_key(docs, benchmark, id_col, **options).drop("_doc")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item."""
    leaked = leaks_by_key(docs, benchmark, id_col, text_col, **options).select("_doc").distinct()
    return docs.join(leaked, document_key(id_col, text_col) == leaked["_doc"], "left_anti")
