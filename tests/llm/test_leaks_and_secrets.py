"""Benchmark leaks against brute force, and recall of made-up random keys."""

from __future__ import annotations

import random
import string

import pytest

from canteiro.llm import decontamination, secret_scan

ITEMS = "item_id long, text string"


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def found(docs, benchmark, **options):
    return {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, benchmark, **options).collect()}


def covered_and_consistent(doc, item, size=5):
    """Coverage and consistency in texts of lower-case words and numbers only."""
    doc, item = doc.split(), item.split()
    size = min(size, len(item))
    shape = lambda words: tuple("0" if w[0].isdigit() else w for w in words)
    windows = lambda words: [shape(words[i:i + size]) for i in range(len(words) - size + 1)]
    here, wanted = windows(doc), windows(item)
    hits = [(d - i, i) for i, w in enumerate(wanted) for d, v in enumerate(here) if v == w]
    shifts = {s: {i for t, i in hits if t == s} for s, _ in hits}
    most = max(map(len, shifts.values()), default=0)
    best = 0.0
    for shift, starts in shifts.items():
        if len(starts) == most:
            meanings = {}
            for at in {i + k for i in starts for k in range(size)}:
                if item[at][0].isdigit():
                    meanings.setdefault(item[at], set()).add(doc[at + shift])
            best = max(best, sum(len(m) == 1 for m in meanings.values()) / len(meanings) if meanings else 1.0)
    return len({wanted[i] for _, i in hits}) / len(set(wanted)), best


def test_leaks_match_brute_force(spark):
    draw = random.Random(5)
    word = lambda: str(draw.randint(10, 99)) if draw.random() < 0.3 else draw.choice("oak elm fir ash yew box bay".split())
    items = [" ".join(word() for _ in range(draw.randint(8, 25))) for _ in range(40)]
    docs = [" ".join(word() for _ in range(60)) for _ in range(40)]
    for item in items:
        numbers = {str(n): str(draw.randint(10, 99)) for n in range(10, 100)}
        for change in (lambda w: w, lambda w: numbers.get(w, w), lambda w: w if draw.random() < 0.95 else "ivy"):
            docs.append("then " * draw.randint(0, 4) + " ".join(map(change, item.split())) + " and so on")
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items)
                if all(share >= 0.8 for share in covered_and_consistent(doc, item))}
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEMS)
    assert set(found(texts(spark, docs), benchmark)) == expected and len(expected) >= 80


def test_copies_of_repetitive_and_short_items(spark):
    repetitive = " ".join(f"a train with {n} cars and {n * 7} seats leaves at {n + 5} today." for n in range(2, 14))
    benchmark = spark.createDataFrame([(1, repetitive), (2, "Who wrote Hamlet?"), (3, "...")], ITEMS)
    leaks = found(texts(spark, ["so: " + repetitive + " the end", "He asked: who wrote Hamlet? Nobody knew.",
                                "He asked: who wrote Macbeth? Nobody knew.", "a train with 3 cars"]), benchmark)
    assert set(leaks) == {(0, 1), (1, 2)} and leaks[0, 1].consistent == 1 and leaks[0, 1].changed == 0


def test_documents_without_an_id(spark):
    item = "how many of the 12 apples are left if you eat 5 of them today"
    docs = spark.createDataFrame([(None, "asked: " + item), (None, "nothing to see here"), (1, item), (2, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], ITEMS)
    assert set(found(docs, benchmark)) == {(None, 1), (1, 1)}
    assert {r.text for r in decontamination.drop_leaks(docs, benchmark).collect()} == {"nothing to see here", None}


def test_a_million_numbers_in_a_row(spark):
    docs = texts(spark, [",".join(map(str, range(1_000_000))), "1." * 300_000])
    assert not found(docs, spark.createDataFrame([(1, "add 1, 2 and 3 to the 7 that you have")], ITEMS))


BASE64 = string.ascii_letters + string.digits + "+/"


@pytest.mark.parametrize("alphabet, length", [("0123456789ABCDEF", 40), ("0123456789ABCDEF", 32),
                                              (string.ascii_uppercase + "234567", 32), (BASE64, 40)])
def test_random_keys_are_found_among_ordinary_strings(spark, alphabet, length):
    """The keys are random characters made up here."""
    draw = random.Random(length)
    words = ("internal service manager account billing customer report archive monthly summary project handler "
             "request response builder factory window document gateway session profile").split()

    def ordinary():
        some = [draw.choice(words) for _ in range(draw.randint(3, 6))]
        return draw.choice([" ".join(some).title().replace(" ", ""), "_".join(some), "/".join(some),
                            "".join(some).upper(), f"{'-'.join(some)}-{draw.randint(1, 99999)}"])

    keys = ["".join(draw.choice(alphabet) for _ in range(length)) for _ in range(100)]
    docs = texts(spark, [f"see {k} here" for k in keys] + [f"see {ordinary()} here" for _ in range(2000)])
    hits = [r.doc_id for r in secret_scan.find_secrets(docs).collect() if r.secrets]
    assert sum(i < 100 for i in hits) >= 90
    assert sum(i >= 100 for i in hits) <= 20


def test_a_megabyte_without_spaces(spark):
    draw = random.Random(1)
    text = "x " + "".join(draw.choices(BASE64, k=1_000_000))
    (row,) = secret_scan.find_secrets(texts(spark, [text])).collect()
    assert [(s.start, s.end, s.kind) for s in row.secrets] == [(2, 1_000_002, "random")]
