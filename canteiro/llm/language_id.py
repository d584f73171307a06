"""Language identification by compression.

Text compresses best with a dictionary of its own language. A few kilobytes
of sample text per language become raw-content Zstandard dictionaries; each
document is compressed in blocks with every one of them, and the language with
the smallest total wins. Sizes are whole bytes, so the two best totals often
lie close together, above all for a few words. Then a finer measure decides,
the share of the text that stands in each of the two dictionaries, and the
document is rejected if that is too close as well, unless it is too short to
tell.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
BLOCK = 2048                     # bytes; small blocks keep the dictionary in play
LEVEL = 6
SHORT = 256                      # bytes; a tie of shorter texts says little
PIECE = 4                        # bytes that are looked up in a dictionary; compression starts matches there


def fit_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     documents: int = 400, size: int = 32 * 1024) -> dict[str, bytes]:
    """Sample text per language, at most ``size`` bytes each.

    The sample is bounded: ``documents`` texts per language, chosen by a hash
    of the text, each giving an equal share from its middle. Rows with a null
    language or a text without letters are left out; repeated texts count
    once, however many there are. If nothing is left to learn from, there are
    no dictionaries.
    """
    share = size // documents
    middle = F.greatest(F.lit(1), ((F.length(text_col) - share) / 2).cast("int"))
    parts = (labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
             .select(F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("rank"),
                     F.substring(F.col(text_col), middle, F.lit(share)).alias("part")))
    # about twice as many texts as needed remain before the repeats leave and the rest are ranked
    texts = parts.groupBy("lang").agg(F.approx_count_distinct("rank").alias("texts"))  # one row per language
    few = (parts.join(F.broadcast(texts), "lang").filter(F.pmod("rank", "texts") < 2 * documents)
           .dropDuplicates(["lang", "rank"]))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("rank"))
    sample = (few.withColumn("place", place).filter(F.col("place") <= documents)
              .groupBy("lang").agg(F.array_sort(F.collect_set(F.struct("rank", "part"))).alias("parts"))).collect()
    return {row.lang: " ".join(part.part for part in row.parts).encode()[:size] for row in sample}


def identify_language(docs: DataFrame, dictionaries: Mapping[str, bytes], text_col: str = "text",
                      least_margin: float = 0.001) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_rejected``.

    ``score`` is the margin: how much smaller the best language's compressed
    size is than the runner-up's, as a share of the latter (1 if only one
    language is known). Under ``least_margin``, the language that holds more of
    the text's pieces wins, and the score is the difference of their shares;
    if that too is under ``least_margin``, the document keeps its best guess
    but is rejected, except texts shorter than ``SHORT``. Full ties go to the alphabetically first language. A null text, or one without a letter, is ``und`` with score 0 and rejected.
    Without dictionaries every text is ``und``, and none is rejected.
    Whole texts are compressed. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "lang_rejected")
    languages = sorted(dictionaries)
    result = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def pieces(data: bytes) -> Iterator[bytes]:
        return (data[at:at + PIECE] for at in range(max(1, len(data) - PIECE + 1)))

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors, known = [], [frozenset(pieces(dictionaries[language])) for language in languages]
        for language in languages:
            content = zstandard.ZstdCompressionDict(dictionaries[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False).compress)
        for texts in batches:
            found, scores = [], []
            for text in texts.to_pylist():
                if not compressors or not any(map(str.isalpha, text or "")):
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                data = text.encode()
                blocks = [data[at:at + BLOCK] for at in range(0, len(data), BLOCK)]
                sizes = np.array([sum(len(compress(block)) for block in blocks) for compress in compressors])
                best, *others = np.argsort(sizes, kind="stable")[:2].tolist()
                score = 1 - sizes[best] / sizes[others[0]] if others else 1.0
                if score < least_margin:
                    held = np.mean([[piece in known[best], piece in known[others[0]]] for piece in pieces(data)], axis=0)
                    best, score = (best if held[0] >= held[1] else others[0]), abs(held[0] - held[1])
                found.append(languages[best])
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang_pred", "score"])

    guess = F.arrow_udf(identify, result)
    close = (F.col("_guess.score") < least_margin) & (F.octet_length(text_col) >= SHORT)
    doubtful = (F.col("_guess.lang_pred") == UNDETERMINED) | F.coalesce(close, F.lit(False))
    return (docs.withColumn("_guess", guess(F.col(text_col)))
            .select(*docs.columns, "_guess.lang_pred", "_guess.score",
                    (doubtful & F.lit(bool(languages))).alias("lang_rejected")))
