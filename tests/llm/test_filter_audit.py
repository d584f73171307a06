"""The filter audit against removing documents one order at a time."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from canteiro.llm import queries
from canteiro.llm.filter_audit import audit_filters, count_repeats, share_weights

DOCS = "doc_id long, text string, lang string, part string, n int"


def expected(docs, names):
    """``docs``: (part, failed filters, good, toxic)."""
    rows = []
    for part in {d[0] for d in docs}:
        here, totals = [d for d in docs if d[0] == part], defaultdict(int)
        steps = []
        for order in permutations(names):
            left = here
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                totals[name] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone),
                              sum(name in d[1] for d in here) - len(gone), sum(d[1] == {name} for d in here),
                              sum(d[2] for d in gone), sum(d[3] for d in gone), name))
        rows += [(*s[:-1], totals[s[-1]]) for s in steps]
    return sorted(rows)


def test_every_order_of_filters(spark, monkeypatch):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long, long + " #", "short text", "AAAA BBBB", None, "", "same same " * 80, long.upper(), long + " x",
             "same same " * 80, "\t " + long + "\n", None]
    langs = ["en", "de", "en", None, "", "en", "en", "de", "en", "en", "de", "en", None]
    docs = [(i, t, lang, "clash", 7) for i, (t, lang) in enumerate(zip(texts, langs))]
    labels = [(0, 1, 0), (1, 1, 1), (2, 1, None), (4, 0, 1), (7, None, 1), (7, None, 1), (99, 1, 1)]
    tables = {"documents": spark.createDataFrame(docs, DOCS),
              "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int")}
    monkeypatch.setattr(queries, "read", lambda spark, data_dir, name: tables[name])
    marks, failed, seen = {l[0]: (l[1] == 1, l[2] == 1) for l in labels}, [], set()
    for doc_id, text, lang, *_ in docs:
        text = text or ""
        words = text.replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        fails = {name for name, fail in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": text in seen}.items() if fail}
        seen.add(text)
        failed.append((lang or "", fails, *marks.get(doc_id, (False, False))))
    found = queries.filter_interactions(spark, "")
    assert sorted(tuple(r) for r in found.collect()) == expected(failed, "ABCDE")
    tables["documents"] = tables["documents"].limit(0)
    assert queries.filter_interactions(spark, "").count() == 0


def test_weights_are_those_of_the_mean_over_orders():
    weights = share_weights(3)
    for i, row in enumerate(weights):
        assert len(row) == 8 and all(isinstance(w, int) for w in row)
        for coalition in range(8):
            after = sum(1 for order in permutations(range(3)) for at in range(3)
                        if order[at] == i and sum(1 << j for j in order[:at + 1]) == coalition)
            before = sum(1 for order in permutations(range(3)) for at in range(3)
                         if order[at] == i and sum(1 << j for j in order[:at]) == coalition)
            assert row[coalition] == after - before or coalition == 0


def test_repeats_with_null_and_equal_ids(spark):
    docs = spark.createDataFrame([(None, "a", 1), (5, "a", 2), (7, "a", 1), (7, "a", 1), (3, "b", 1), (3, "b", 1),
                                  (None, None, 1)], "doc_id long, same string, kind int")
    counts = {(r.kind, r.repeats): r.n for r in count_repeats(docs, "same", "doc_id", ["kind"]).collect()}
    assert counts == {(2, False): 1, (2, True): 0, (1, False): 2, (1, True): 4}


def test_null_conditions_pass(spark):
    docs = spark.createDataFrame([(True, None), (None, True), (None, None)], "a boolean, b boolean")
    rows = audit_filters(docs, {"A": F.col("a"), "B": F.col("b")}, F.lit("all")).collect()
    assert {(r.filter_order, r.step): (r.kept, r.removed, r.shapley) for r in rows} == {
        ("AB", 1): (2, 1, 2), ("AB", 2): (1, 1, 2), ("BA", 1): (2, 1, 2), ("BA", 2): (1, 1, 2)}
