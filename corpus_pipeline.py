"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteiro.llm import decontamination, exact_dedup, language_id, packing, simhash
from canteiro.llm.queries import read
from canteiro.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language compression can tell."""
    dictionaries = language_id.fit_dictionaries(docs)
    return (language_id.identify_language(docs, dictionaries).filter("not lang_rejected")
            .select(*docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with nearly equal SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle=3, most_bits=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, placed in sequences of 1024 tokens."""
    return packing.pack_pieces(packing.tokenize_pieces(docs).checkpoint())


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, each result written and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
