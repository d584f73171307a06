"""How filters interact: what each removes in every order, and its fair share.

A set of filters (a coalition) removes the documents that fail any of them.
With the removals of every coalition tabulated, all orders follow: a filter at
some step removes the difference between the coalition up to it and the one
before it. A filter's fair share (Shapley value) is its mean removal over all
orders. It is also the exact solution of a least-squares problem: additive
shares that come nearest to the removals of all coalitions, under the Shapley
kernel's weights, and add up to the removal of all filters together. Its
normal equations are solved in rational numbers, so shares have no rounding.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """The solutions of linear equations, one per column of ``right``."""
    rows = [a + b for a, b in zip(matrix, right)]
    for at in range(len(rows)):
        pivot = next(r for r in range(at, len(rows)) if rows[r][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for r in range(len(rows)):
            if r != at and rows[r][at]:
                rows[r] = [x - rows[r][at] * y for x, y in zip(rows[r], rows[at])]
    return [row[len(matrix):] for row in rows]


def share_weights(filters: int) -> list[list[int]]:
    """Per filter, the weight of every coalition's removal in its share over all orders.

    The shares are linear in the removals, so the constrained normal equations
    are solved once, with every coalition's removal as an unknown: the columns
    of the right side. Coalition ``c`` holds filter ``i`` if it has bit ``i``.
    """
    everyone = (1 << filters) - 1
    kernel = [Fraction(filters - 1, comb(filters, c.bit_count()) * c.bit_count() * (filters - c.bit_count()))
              if 0 < c < everyone else Fraction(0) for c in range(everyone + 1)]
    inside = [[c >> i & 1 for c in range(everyone + 1)] for i in range(filters)]
    matrix = [[sum((k * a * b for k, a, b in zip(kernel, inside[i], inside[j])), Fraction(0)) for j in range(filters)]
              + [Fraction(1)] for i in range(filters)]
    right = [[k * a for k, a in zip(kernel, inside[i])] for i in range(filters)]
    matrix.append([Fraction(1)] * filters + [Fraction(0)])
    right.append([Fraction(int(c == everyone)) for c in range(everyone + 1)])
    return [[int(factorial(filters) * x) for x in row] for row in solve(matrix, right)[:filters]]


def count_repeats(docs: DataFrame, same: str, id_col: str, keep: list[str]) -> DataFrame:
    """Documents as counts by the columns ``keep`` and by ``repeats``.

    Of the rows that are equal in ``same``, the one with the smallest id (null
    ids last) is the first, and the others repeat it. Returns ``keep``,
    ``repeats`` and ``n``. Copies that agree in ``keep`` are counted before they
    are shuffled, so any number of them stays small, and no row has to be
    joined with its first copy: first rows are taken off the count of repeats.
    """
    copies = docs.groupBy(same, *keep).agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("id"))
    first = (copies.groupBy(same).agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", *keep)).alias("first"))
             .select(*[F.col("first")[c].alias(c) for c in keep], F.explode(F.array(
                 F.struct(F.lit(False).alias("repeats"), F.lit(1).alias("n")),
                 F.struct(F.lit(True).alias("repeats"), F.lit(-1).alias("n")))).alias("counted")))
    every = copies.select(*keep, F.lit(True).alias("repeats"), "n").unionByName(
        first.select(*keep, "counted.repeats", F.col("counted.n").cast("long").alias("n")))
    return every.groupBy(*keep, "repeats").agg(F.sum("n").alias("n"))


def audit_filters(docs: DataFrame, filters: dict[str, Column], part: Column, marks: dict[str, Column] | None = None,
                  count: Column | None = None) -> DataFrame:
    """What every filter removes at every step of every order, for each ``part``.

    ``filters`` names each filter with the condition that fails it (null:
    passes); names are single letters. ``marks`` are further counts of removed
    documents, such as good ones; ``count`` is the number of documents that a
    row stands for. Returns per part, order and step: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fails the step's filter, removed
    earlier), ``unique_fails`` (fails that filter only), ``<mark>_lost``, and
    ``shapley``: the filter's removals summed over all orders. Steps that
    remove nothing are listed too; without documents there are no parts.
    """
    names, n = list(filters), F.lit(1) if count is None else count
    everyone, marks = (1 << len(names)) - 1, marks or {}
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    counts = {"all": n, **{m: F.when(has, n).otherwise(0) for m, has in marks.items()}}
    table = docs.groupBy(part.alias("part"), failed.alias("failed")).agg(
        *[F.sum(c).alias(m) for m, c in counts.items()])
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    removals = (table.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everyone))))
                .groupBy("part", "coalition")
                .agg(*[F.sum(F.when(hit, F.col(m)).otherwise(0)).alias(m) for m in counts], F.sum("all").alias("documents"))
                .groupBy("part")
                .agg(F.max("documents").alias("documents"),
                     *[F.array_sort(F.collect_list(F.struct("coalition", m)))[m].alias(m) for m in counts]))

    shares = F.array(*[sum((F.lit(w) * F.get("all", F.lit(c)) for c, w in enumerate(row) if w), F.lit(0))
                       for row in share_weights(len(names))])
    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    steps = (removals.withColumn("shares", shares).withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
             .withColumn("index", F.instr(F.lit("".join(names)), F.substring("filter_order", F.col("step"), F.lit(1))) - 1)
             .withColumn("own", F.get(F.array(*[F.lit(1 << i) for i in range(len(names))]), F.col("index")))
             .withColumn("upto", sum((F.when(F.instr(F.col("filter_order"), name) <= F.col("step"), 1 << i).otherwise(0)
                                      for i, name in enumerate(names)), F.lit(0))))

    def removed(what: str, coalition: Column) -> Column:
        return F.get(F.col(what), coalition)

    upto, before, own = F.col("upto"), F.col("upto") - F.col("own"), F.col("own")
    here = removed("all", upto) - removed("all", before)
    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - removed("all", upto)).alias("kept"),
        here.alias("removed"), (removed("all", own) - here).alias("redundant"),
        (removed("all", F.lit(everyone)) - removed("all", F.lit(everyone) - own)).alias("unique_fails"),
        *[(removed(m, upto) - removed(m, before)).alias(f"{m}_lost") for m in marks],
        F.get("shares", F.col("index")).alias("shapley"))
