"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents are tokenized once, cut only where one is longer than a sequence,
and the pieces are placed by the sum-of-squares rule: of the open sequences
(and a new one) a piece could go to, take the place after which the sum over
all residual gaps of (open sequences with that gap)^2 is smallest. The rule
keeps the gaps varied, so that later pieces find an exact fit.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How byte-level BPE vocabularies split a text before merging bytes.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space that is not the last of several white-space characters.
SPACE_INSIDE_GAP = re.compile(r" \s| \Z")
REMEMBERED_PARTS = 500_000


def byte_of_symbol() -> dict[str, int]:
    """The printable symbol that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class WordIds(dict):
    """Token ids of what follows a space up to the next one, remembered.

    Byte-level BPE merges only inside a word and a space belongs to the word
    after it, so a text can be cut before every single space, and frequent
    parts are looked up instead of merged anew. New parts are merged by
    ``tiktoken`` over the vocabulary that ``tokenizers`` reads from the file,
    which gives the same ids several times faster. Texts with a special token
    are left to ``tokenizers``. Ids are little-endian uint32 bytes.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        symbols = byte_of_symbol()
        ranks = {bytes(symbols[c] for c in token): i
                 for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
                 if token not in self.special}
        self.merge = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary

    def __missing__(self, part: str) -> bytes:
        ids = array("I", self.merge(" " + part)).tobytes()
        if len(self) < REMEMBERED_PARTS:
            self[part] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if SPACE_INSIDE_GAP.search(text):
            return array("I", self.merge(text)).tobytes()
        first, *parts = text.split(" ")
        return array("I", self.merge(first)).tobytes() + b"".join(map(self.__getitem__, parts))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """One per Python worker, kept between tasks."""
    return WordIds(tokenizer_file)


def cut_points(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences from the end,
    the remainder first."""
    first = (length - 1) % capacity + 1
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def tokenize_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    tokenizer_file: str | None = None, end_id: int = 2,
                    capacity: int = 1024) -> DataFrame:
    """One row per piece of every document: id, ``piece`` (from 0), ``start``
    (ids of the document before it), ``length`` and ``ids`` (the token ids as
    little-endian unsigned 32-bit integers).

    A document's ids end with ``end_id``; a null or empty text is that id
    alone. Only a document longer than ``capacity`` is cut. Repeated ids and
    texts are tokenized row by row. ``tokenizer_file`` defaults to
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR`` and must hold a byte-level BPE
    vocabulary.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType())])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                source, piece, start, length, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1)):
                    encoded = words.of_text(text.as_py() or "") + end
                    for number, (begin, n) in enumerate(cut_points(len(encoded) // 4, capacity)):
                        source.append(row)
                        piece.append(number)
                        start.append(begin)
                        length.append(n)
                        ids.append(encoded[4 * begin:4 * (begin + n)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(source, pa.int32())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary())],
                    names=[id_col, "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).mapInArrow(
        tokenize, schema)


class SumOfSquaresPacker:
    """Places lengths one by one; returns (sequence, offset) of each."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open = np.zeros(capacity + 1, np.int64)         # open sequences per gap
        self.at_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        # Moving a sequence from gap g to g - length changes the sum of squares
        # by 2 * (open[g - length] - open[g]) + 2; a closed one (gap 0) drops out.
        gaps = self.open[length:]
        change = 2 * (self.open[:self.capacity + 1 - length] - gaps) + 2
        change[0] = 1 - 2 * gaps[0]
        change[gaps == 0] = np.iinfo(np.int64).max
        new = 2 * self.open[self.capacity - length] + 1 if length < self.capacity else 0
        change[-1] = new                                      # a new sequence
        gap = int(change.argmin()) + length
        if gap == self.capacity:
            sequence = self.sequences
            self.sequences += 1
        else:
            sequence = self.at_gap[gap].pop()
            self.open[gap] -= 1
        if gap > length:
            self.at_gap[gap - length].append(sequence)
            self.open[gap - length] += 1
        return sequence, self.capacity - gap


def pack_pieces(pieces: DataFrame, length_col: str = "length", capacity: int = 1024,
                rows_per_task: int = 100_000) -> DataFrame:
    """Give every row a ``sequence_id`` and its ``offset`` in that sequence.

    Rows are spread evenly over ``count / rows_per_task`` tasks and each task
    packs its own, longest first within a batch, so only each task's last open
    sequences stay part-filled. All other columns pass through. Lengths must
    lie in 1..``capacity``; anything else, null included, fails the job. An
    empty table gives an empty table.
    """
    tasks = max(1, -(-pieces.count() // rows_per_task))
    schema = T.StructType(pieces.schema.fields + [
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    column = pieces.columns.index(length_col)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        first = TaskContext.get().partitionId() << 40
        packer = SumOfSquaresPacker(capacity)
        for batch in batches:
            lengths = np.array(batch.column(column).to_pylist(), dtype=np.float64)
            if not ((lengths >= 1) & (lengths <= capacity)).all():
                raise ValueError(f"{length_col} must lie in 1..{capacity}")
            placed = np.empty((len(lengths), 2), np.int64)
            for row in np.argsort(-lengths, kind="stable").tolist():
                placed[row] = packer.place(int(lengths[row]))
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(placed[:, 0] + first), pa.array(placed[:, 1])],
                names=batch.schema.names + ["sequence_id", "offset"])

    return pieces.repartition(tasks).mapInArrow(pack, schema)


def training_sequences(packed: DataFrame) -> DataFrame:
    """Join packed pieces into one row per sequence: ``sequence_id``, ``ids``
    and ``length``. A sequence's pieces are bounded by its capacity."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(ordered, F.lit(b""), lambda whole, piece: F.concat(whole, piece["ids"])).alias("ids"),
        F.sum("length").alias("length"))
