"""Training samples and archives: copies change no model, addresses are whole."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from canteiro.llm import html_extraction, language_id, toxicity, warc
from canteiro.session import new_work_dir

WORDS = {"en": "the house and garden were quiet after rain with birds singing over there".split(),
         "pt": "a casa e o jardim ficaram quietos depois da chuva com aves cantando sobre ali".split()}


def corpus(spark):
    draw = random.Random(2)
    rows = [(lang, " ".join(draw.choices(WORDS[lang] + (["dreadful"] if i % 4 == 0 else []), k=30)), int(i % 4 == 0))
            for lang in WORDS for i in range(300)]
    docs = spark.createDataFrame([(lang, text, int("dreadful" in text)) for lang, text, _ in rows],
                                 "lang string, text string, toxic int").coalesce(2)
    copies = spark.range(10_000).select(F.lit("en").alias("lang"), F.lit(rows[0][1]).alias("text"),
                                        F.lit(int("dreadful" in rows[0][1])).alias("toxic"))
    return docs, docs.unionByName(copies)


def test_copies_change_no_dictionary(spark):
    docs, repeated = corpus(spark)
    dictionaries = language_id.fit_dictionaries(docs, documents=50, size=2000)
    assert dictionaries == language_id.fit_dictionaries(repeated, documents=50, size=2000)
    assert all(len(d) > 1500 for d in dictionaries.values())


def test_short_texts_keep_their_language(spark):
    docs, _ = corpus(spark)
    short = spark.createDataFrame([("garden", "en"), ("jardim", "pt"), ("the birds", "en"), ("as aves", "pt")],
                                  "text string, lang string")
    found = language_id.identify_language(short, language_id.fit_dictionaries(docs, documents=200)).collect()
    assert all(r.lang_pred == r.lang and not r.lang_rejected for r in found)


def test_copies_do_not_change_toxicity(spark):
    docs, repeated = corpus(spark)
    asked = docs.select("text").distinct().orderBy("text")
    scores = [[r.score for r in toxicity.score_toxicity(asked, toxicity.fit_toxicity(d, documents=400)).collect()]
              for d in (docs, repeated)]
    assert all(abs(a - b) < 0.02 for a, b in zip(*scores))
    nulls = docs.limit(2).unionByName(spark.range(5000).select(
        F.lit("en").alias("lang"), F.lit(None).cast("string").alias("text"), F.lit(0).alias("toxic")))
    assert toxicity.score_toxicity(nulls.limit(1), toxicity.fit_toxicity(nulls)).count() == 1


def test_labels_of_their_own_table_move_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, None), (4, "x"), (4, "y"), (None, "z"), (6, "no label")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 0), (4, 1), (5, 1), (None, 1), (6, None)], "doc_id long, toxic int")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        apart = toxicity.sample_texts(docs, labels, "text", "toxic", "doc_id", 100)
        assert "BroadcastHashJoin" in apart._jdf.queryExecution().executedPlan().toString()
        joined = toxicity.sample_texts(docs.join(labels, "doc_id"), None, "text", "toxic", "doc_id", 100)
        found = [sorted((r.text, r.label) for r in sample.collect()) for sample in (apart, joined)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert found[0] == found[1] == [("", 0), ("a b", 1), ("x", 1), ("y", 1)]


def test_archives_have_whole_addresses(spark):
    folder = new_work_dir(spark, "warc").removeprefix("file://")
    assert folder.startswith("/")
    pages = spark.createDataFrame([(1, "http://a.example", "<p>x</p>"), (2, None, None)], "page_id long, url string, html string")
    archives = warc.write_warc(pages, folder)
    assert all(r.archive.startswith(f"file://{folder}/") for r in archives.collect())
    assert {r.record_id for r in warc.read_warc(archives).collect()} == {"<urn:page:1>", "<urn:page:2>"}


@pytest.mark.parametrize("body", ["comments-open", "has-sidebar comments-open", "single footer-fixed with-menu"])
@pytest.mark.parametrize("wrapper", ["div", "article"])
def test_names_of_the_whole_page_hide_no_article(spark, body, wrapper):
    """The page is made up here; its body carries class words as blogs write them."""
    article = ["The old bridge was closed on Monday, after engineers found cracks in two of its pillars.",
               "Repairs will take about six weeks, the city said, and buses will use the northern road until then."]
    html = (f'<html class="no-sidebar"><head><title>News</title></head><body class="{body}"><nav><a href="/">Home</a> <a href="/n">News</a></nav>'
            f'<{wrapper}>{"".join(f"<p>{p}</p>" for p in article)}</{wrapper}>'
            '<footer><p>Contact</p></footer></body></html>')
    pages = spark.createDataFrame([(1, None, html)], "page_id long, url string, html string")
    (row,) = html_extraction.extract_main_text(pages, html_extraction.fit_extractor()).collect()
    assert row.text == "\n".join(article)
