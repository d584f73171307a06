"""The corpus operators applied to the tables of a data folder.

Every query reads its whole table ``<folder>/<name>.parquet`` and returns one
row per document, page or piece, with digests in place of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.llm import (ann_forest, decontamination, exact_dedup, filter_audit, hard_negatives, html_extraction,
                          language_id, packing, secret_scan, sharding, simhash, toxicity, warc)
from canteiro.session import new_work_dir
from canteiro.sources.tables import table_path

SHARDS = 40


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 1024 tokens."""
    pieces = packing.tokenize_pieces(read(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the credentials in every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return secret_scan.find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        number("random"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one of its equal copies that is kept."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives in the shared work folder and read back."""
    archives = warc.write_warc(read(spark, data_dir, "pages"), new_work_dir(spark, "warc"))

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"urn:page:(-?\d+)", 1).try_cast("long")

    return warc.read_warc(archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", (fold(5) == 0).alias("held_out"))
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.filter(~F.col("held_out")), labels=labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", (fold(4) == 2).alias("held_out"))
    dictionaries = language_id.fit_dictionaries(docs.filter(~F.col("held_out")))
    return language_id.identify_language(docs, dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = html_extraction.extract_main_text(read(spark, data_dir, "pages"), html_extraction.fit_extractor())
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more is added."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    docs = read(spark, data_dir, "documents").select(
        "doc_id", size.cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    grown = sharding.rendezvous_shard(F.col("doc_id"), dict.fromkeys(range(SHARDS + 1), 1.0))
    return sharding.shard_records(docs, dict.fromkeys(range(SHARDS), 1.0)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order.

    A: under 100 words. B: under 80 distinct words in 100. C: over 10 capitals
    (A-Z) in 100 characters. D: has one of ``#$%&*|``. E: repeats a text.
    """
    white = " \t\n\x0b\f\r"
    words = F.when(F.col("trimmed") != "", F.split("trimmed", f"[{white}]+")).otherwise(F.array().cast("array<string>"))
    docs = (read(spark, data_dir, "documents")
            .select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("trimmed", F.btrim("text", F.lit(white))).withColumn("words", words)
            .select("doc_id", "part", F.sha2("text", 256).alias("digest"),
                    (F.size("words") < 100).alias("short"),
                    (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("repetitive"),
                    (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 10 * F.length("text")).alias("loud"),
                    F.col("text").rlike("[#$%&*|]").alias("marked")))
    labels = (read(spark, data_dir, "labels").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    labelled = docs.join(labels, "doc_id", "left").fillna(False, ["good", "toxic"])
    counts = filter_audit.count_repeats(labelled, "digest", "doc_id", [
        "part", "short", "repetitive", "loud", "marked", "good", "toxic"])
    return filter_audit.audit_filters(
        counts, {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("loud"), "D": F.col("marked"),
                 "E": F.col("repeats")}, F.col("part"), {"good": F.col("good"), "toxic": F.col("toxic")}, F.col("n"))


def label_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector.

    Every seventh vector gets the next label, so that some labels are wrong, as
    they are in mined data.
    """
    rows = read(spark, data_dir, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives.mine_hard_negatives(rows, rows.filter(F.col("vec_id") % 100 == 0))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    rows = read(spark, data_dir, "embeddings")
    return ann_forest.nearest_neighbours(rows, rows.filter(F.col("vec_id") % 20 == 0)).withColumnRenamed("id", "vec_id")
