"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single words; a factorization machine also learns a
weight for every pair of terms, as the product of short vectors, so that an
insult next to the mention of a group can count for more than both alone.
Terms are words and word beginnings, hashed to 64 bits. The terms most
strongly associated with the label become features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGINNINGS = (4, 5)              # letters
LEAST_DOCUMENTS = 3              # labelled documents a feature must occur in


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed terms in ascending order, with their weights and factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, features: np.ndarray) -> float:
        factors = self.factors[features]
        pairs = 0.5 * ((factors.sum(0) ** 2).sum() - (factors**2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[features].sum() + pairs, -500, 500))))


def hashed_terms(text: Column) -> Column:
    """Hashes of a text's distinct words and of their beginnings."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))
    return F.flatten(F.transform(F.array_distinct(words), lambda word: F.array(
        F.xxhash64(word), *[F.xxhash64(F.lit(n), F.substring(word, 1, n)) for n in BEGINNINGS])))


def present(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions in ``terms`` (ascending) of those that occur in ``hashes``."""
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.unique(at[terms[at] == hashes])


def associated_terms(labelled: DataFrame, features: int) -> np.ndarray:
    """The ``features`` terms with the largest chi-squared statistic between
    their presence in a document and its label."""
    total = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).first()
    if not total.n:
        return np.array([], np.int64)
    counted = (labelled.select("label", F.explode(F.array_distinct("terms")).alias("term"))
               .groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("label").alias("toxic"))
               .filter(F.col("n") >= LEAST_DOCUMENTS))
    expected = F.col("n") * total.toxic / total.n
    strength = F.try_divide(F.pow(F.col("toxic") - expected, 2), expected * (1 - F.col("n") / (total.n + 1)))
    best = counted.orderBy(strength.desc_nulls_last(), "term").limit(features).select("term").toPandas()
    return np.sort(best["term"].to_numpy(np.int64))


def sample_texts(docs: DataFrame, labels: DataFrame | None, text_col: str, label_col: str, id_col: str,
                 documents: int) -> DataFrame:
    """About ``documents`` distinct texts of ``docs``, each once with its greatest label.

    With ``labels`` the choice is made on ids, hashes and labels alone, so that
    only the chosen texts are moved.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    label, digest = F.col(label_col).cast("double").alias("label"), F.xxhash64(text).alias("digest")
    if labels is None:
        known = docs.filter(F.col(label_col).isNotNull()).select(label, text.alias("text"), digest)
        kept = F.any_value("text").alias("text")
    else:
        known = docs.select(id_col, digest).join(
            labels.filter(F.col(label_col).isNotNull()).select(id_col, label), id_col)
        kept = F.min(id_col).alias(id_col)
    texts = known.agg(F.approx_count_distinct("digest")).first()[0]
    chosen = (known.filter(F.pmod("digest", F.lit(max(1, texts))) < documents)
              .groupBy("digest").agg(F.max("label").alias("label"), kept))
    if labels is None:
        return chosen
    return (docs.select(id_col, text.alias("text"), digest).join(F.broadcast(chosen), [id_col, "digest"])
            .dropDuplicates(["digest"]))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 documents: int = 20_000, features: int = 1024, factors: int = 4,
                 iterations: int = 100, labels: DataFrame | None = None, id_col: str = "doc_id") -> ToxicityModel:
    """Learn from labelled texts; ``label_col`` holds 1 for toxic, 0 for not.
    It is a column of ``labelled`` or, if given, of ``labels``, which has the
    same ``id_col``.

    The sample is bounded: about ``documents`` distinct texts, chosen by a hash
    of the text; a text counts once, however often it is repeated, and as toxic
    if any of its labels says so. Null labels are left out and null texts count as empty. If all
    labels are equal, the model gives every text the same score; without any
    labelled row, one near 0.
    """
    sample = (sample_texts(labelled, labels, text_col, label_col, id_col, documents)
              .select("label", hashed_terms(F.col("text")).alias("terms")).checkpoint())
    terms = associated_terms(sample, features)
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0) or not len(terms):
        odds = np.log((share + 1e-3) / (1 - share + 1e-3))
        return ToxicityModel(np.array([0]), odds, np.zeros(1), np.zeros((1, factors)))

    @F.udf(VectorUDT())
    def vector(hashes):
        found = present(terms, np.array(hashes, np.int64))
        return Vectors.sparse(len(terms), found, np.ones(len(found)))

    model = FMClassifier(factorSize=factors, maxIter=iterations, stepSize=0.1, regParam=1e-4, seed=1).fit(
        sample.select("label", vector("terms").alias("features")).checkpoint())
    return ToxicityModel(terms, model.intercept, model.linear.toArray(), model.factors.toArray())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1. Null, empty and unknown texts get
    the model's base score; whole texts are read; repeated rows are scored
    alike; a column named ``score`` is replaced."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            hashes, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
            yield pa.array([model.score(present(model.terms, hashes[a:b])) for a, b in zip(ends, ends[1:])],
                           pa.float64())

    return docs.drop("score").withColumn("score", F.arrow_udf(score, "double")(hashed_terms(F.col(text_col))))
