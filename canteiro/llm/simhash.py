"""SimHash near-duplicates, searched with vantage-point trees.

A fingerprint sums up a text's word shingles in 64 bits; near copies differ
in few of them. Two fingerprints within ``r`` bits are within ``r // 2`` bits
on their left or on their right half, so each half has a tree of its own,
searched with the small radius. An inner node holds a vantage point and a
distance: fingerprints nearer to the point go to one branch, the others to the
second. By the triangle inequality a search visits only the branches that its
radius reaches. The tree's leaves are shards: each fingerprint lives in one
and visits the others that it overlaps, and a shard's task searches further
with a tree of its own. Full 64-bit distances decide every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteiro.llm.components import connected_components

SEED = 42
HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))
SAMPLE = 65_536                  # fingerprints, about, that place the vantage points of few shards
SHARD = 20_000                   # fingerprints a shard should hold
MOST_SHARDS = 32_768             # of each half; beyond, shards grow
SAMPLE_PER_SHARD = 32
LEAF = 256                       # fingerprints compared directly inside a shard
HASHES_AT_ONCE = 65_536


def fingerprint(text: str, shingle: int) -> int:
    """Each bit is 1 if set in over half of the hashes of the text's shingles.

    Words are split at ASCII white space, with A-Z in lower case; repeated
    shingles count each time. A text with fewer words is one shingle, and one
    without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if count > 1 else iter([b" ".join(words)])
    ones = np.zeros(64, np.int64)
    for at in range(0, count, HASHES_AT_ONCE):
        size = min(HASHES_AT_ONCE, count - at)
        hashes = np.fromiter((xxh64_intdigest(next(shingles), SEED) for _ in range(size)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed long. Null texts
    count as empty; texts of any length are read whole."""

    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = np.fromiter((fingerprint(text.as_py() or "", shingle) for text in texts), np.uint64, len(texts))
            yield pa.array(prints.view(np.int64))

    return docs.withColumn("fingerprint", F.arrow_udf(of_texts, "long")(F.col(text_col)))


def build_tree(sample: np.ndarray, half: np.uint64, leaves: int) -> list[tuple[np.uint64, int]]:
    """(vantage point, distance) of every inner node of a balanced tree, in
    breadth-first order. ``leaves`` is a power of two. Of some candidates, the
    vantage point with the fewest sampled fingerprints near its boundary wins."""
    nodes, members = [], [sample]
    while len(nodes) < leaves - 1:
        group = members[len(nodes)]
        best = (np.inf, np.uint64(0), 0)
        for point in group[:: max(1, len(group) // 8)][:8]:
            distances = np.bitwise_count((group ^ point) & half)
            border = int(np.median(distances))
            near = np.mean(np.abs(distances - border + 0.5) < 1) + abs(np.mean(distances < border) - 0.5)
            best = min(best, (near, point, border), key=lambda x: x[0])
        _, point, border = best
        nodes.append((point, border))
        inside = np.bitwise_count((group ^ point) & half) < border
        members += [group[inside], group[~inside]]
    return nodes


def route(prints: np.ndarray, nodes: list[tuple[np.uint64, int]], half: np.uint64,
          radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per leaf: its number, the positions of the fingerprints that reach it
    within ``radius``, and whether each lives there."""
    stack = [(0, np.arange(len(prints)), np.ones(len(prints), bool))]
    while stack:
        node, rows, home = stack.pop()
        if not len(rows):
            continue
        if node >= len(nodes):
            yield node - len(nodes), rows, home
            continue
        point, border = nodes[node]
        distances = np.bitwise_count((prints[rows] ^ point) & half).astype(np.int16)
        inside, outside = distances - radius < border, distances + radius >= border
        stack.append((2 * node + 1, rows[inside], home[inside] & (distances[inside] < border)))
        stack.append((2 * node + 2, rows[outside], home[outside] & (distances[outside] >= border)))


def near_pairs(prints: np.ndarray, home: np.ndarray, half: np.uint64, radius: int,
               most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked fingerprints in one shard, block by block: those
    that live in a leaf of the shard's own tree against all that reach it."""
    depth = max(0, int(np.log2(max(1, len(prints) / LEAF))))
    nodes = build_tree(prints[:: max(1, len(prints) // 4096)], half, 2**depth)
    for _, rows, own in route(prints, nodes, half, radius):
        owners = rows[own & home[rows]]
        for at in range(0, len(owners), 512):
            block = owners[at:at + 512]
            first, second = np.nonzero(np.bitwise_count(prints[block][:, None] ^ prints[rows][None, :]) <= most_bits)
            yield block[first], rows[second]


def spanning_links(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` positions, the smallest one that ``pairs`` connect
    it with. Pairs are merged block by block and never held together."""
    root = np.arange(count)
    for a, b in pairs:
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            open_ = low < high
            if not open_.any():
                break
            np.minimum.at(root, high[open_], low[open_])
            while not np.array_equal(root, root[root]):
                root = root[root]
    return root


def fingerprint_links(prints: DataFrame, most_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between the distinct longs in ``prints.fingerprint``
    that join exactly those connected by steps of ``most_bits`` or fewer.

    Per shard and half, every fingerprint links to one representative of its
    local group, so links grow with fingerprints and not with pairs. Vantage
    points come from a bounded sample; all fingerprints are placed and searched.
    """
    spark = prints.sparkSession
    count = prints.count()
    leaves = 1 << max(0, min(MOST_SHARDS, -(-count // SHARD)) - 1).bit_length()
    chosen = F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, count))) < max(SAMPLE, SAMPLE_PER_SHARD * leaves)
    sampled = prints.filter(chosen).select("fingerprint")
    sample = np.sort(sampled.toPandas()["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    trees = spark.sparkContext.broadcast([build_tree(sample, half, leaves) if len(sample) else [] for half in HALVES])
    radius = most_bits // 2

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for side, half in enumerate(HALVES):
                for leaf, rows, home in route(values, trees.value[side], half, radius):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), leaf * 2 + side)), pa.array(values[rows].view(np.int64)),
                         pa.array(home)], names=["shard", "fingerprint", "home"])

    def search(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        values = np.sort(np.rec.fromarrays([shard["fingerprint"].to_numpy(), shard["home"].to_numpy()],
                                           names="fingerprint,home"), order="fingerprint")
        found = np.ascontiguousarray(values.fingerprint)
        pairs = near_pairs(found.view(np.uint64), values.home, HALVES[key[0].as_py() % 2], radius, most_bits)
        root = spanning_links(len(found), pairs)
        linked = np.flatnonzero(root != np.arange(len(found)))
        return pa.table({"a": found[linked], "b": found[root[linked]]})

    placed = prints.select("fingerprint").mapInArrow(place, "shard long, fingerprint long, home boolean")
    return placed.repartition(2 * leaves, "shard").groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over fingerprints that differ
    in ``most_bits`` bits or fewer.

    Equal fingerprints are searched once, whatever the number of copies. Null
    texts count as empty; all empty texts share fingerprint zero, which links
    like any other. Repeated rows are kept. An empty table stays empty. A null
    id is never a component's id unless the component has no other.
    """
    marked = with_fingerprint(docs.select(F.col(id_col), F.col(text_col)), text_col, shingle) \
        .select(id_col, "fingerprint").checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min(id_col).alias("_least")).checkpoint()
    reached = connected_components(fingerprint_links(groups, most_bits))
    merged = (reached.join(groups, reached["node"] == groups["fingerprint"])
              .select("fingerprint", "component", "_least").checkpoint())
    least = merged.groupBy("component").agg(F.min("_least").alias("component_id"))
    labels = (groups.join(merged.join(least, "component").select("fingerprint", "component_id"), "fingerprint", "left")
              .select("fingerprint", F.coalesce("component_id", "_least").alias("component_id")))
    return marked.join(labels, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, that of its
    smallest id. Rows with a null id are kept; rows that repeat an id stay
    together."""
    kept = (near_duplicates(docs, id_col, **options).filter(F.col(id_col) == F.col("component_id"))
            .select(F.col(id_col).alias("_kept")).distinct())
    return docs.filter(F.col(id_col).isNull()).unionByName(
        docs.join(kept, docs[id_col] == kept["_kept"], "left_semi"))
