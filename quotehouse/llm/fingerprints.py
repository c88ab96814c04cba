"""Near-duplicate documents by 64-bit fingerprints whose bits are votes of the text's shingles.

Texts that share most of their shingles have fingerprints that differ in few bits. A pair with up to
4 differing bits shares at least 4 of its 8 bytes, so an index of bytes by position finds it: its
posting lists are kept for triples of positions, one of which any 4 shared bytes cover. Within a list
the shared bytes of each pair are counted, and only pairs with enough of them are compared in full.

Tasks return links that join groups, never all pairs. A list too long for one task is dealt into
blocks; once links have joined most of its members, only pairs across its groups are left to compare.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from quotehouse.llm.components import connected_components, joining_links
from quotehouse.llm.text_batches import by_node, map_texts
from quotehouse.session import new_run_folder

SEED = 42
BYTES = 8
FAR = 4  # differing bits that the index finds at most
LIST_SIZE = 4096
HOT = 1000  # a fingerprint with more than this fraction of all documents is joined apart from the others
STEP = 1 << 16

# Triples of byte positions within one of three classes, or two of one class and one of the next.
TRIPLES = [t for t in combinations(range(BYTES), 3) if sorted((p - t[0]) % 3 for p in t) in ([0, 0, 0], [0, 0, 1], [0, 2, 2])]


def fingerprint(text: bytes, words: int) -> int:
    """The fingerprint of a whole text: a bit is set if it is in over half of the shingles' hashes.

    A-Z count as a-z. Repeated shingles count each time; a text of fewer words has one of all its
    words, and a text without words has fingerprint 0.
    """
    body = b" ".join(text.lower().split())
    if not body:
        return 0
    starts = np.concatenate([[0], np.flatnonzero(np.frombuffer(body, np.uint8) == 0x20) + 1, [len(body) + 1]])
    words = min(words, len(starts) - 1)
    total, votes = len(starts) - words, np.zeros(64, np.int64)
    for at in range(0, total, STEP):
        first, last = starts[at : min(at + STEP, total)].tolist(), (starts[at + words : at + words + STEP] - 1).tolist()
        hashes = np.array([xxh64_intdigest(body[a:b], SEED) for a, b in zip(first, last)], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def near(one: np.uint64, others: np.ndarray, distance: int) -> np.ndarray:
    """Which fingerprints share enough bytes with the first, by position, and then differ in few bits."""
    differing = one ^ others
    found = np.flatnonzero((differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1) >= BYTES - distance)
    return found[np.bitwise_count(differing[found]) <= distance]


def _links(rows: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) that join what is linked within the lists of (node, id, print, component)."""

    def make(node: pa.RecordBatch) -> pa.RecordBatch:
        ids = node.column("id").to_numpy()
        prints = node.column("print").to_numpy().view(np.uint64)
        found = joining_links(node.column("component").to_numpy(), lambda one, others: others[near(prints[one], prints[others], distance)])
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ids[ends[:, 0]]), pa.array(ids[ends[:, 1]])], names=["a", "b"])

    return by_node(rows.select("node", "id", "print", "component"), make, "a long, b long")


def _lists(distinct: DataFrame) -> DataFrame:
    """(node, id, print) for each posting list that a fingerprint is in."""
    masks = [sum(0xFF << (8 * p) for p in triple) for triple in TRIPLES]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    nodes = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)])
    return distinct.select(F.explode(nodes).alias("node"), "id", "print")


def _blocks(long: DataFrame) -> DataFrame:
    """Long lists dealt into blocks, with some members in all blocks of their list."""
    blocks = F.ceil(F.col("size") / LIST_SIZE).cast("int")
    shared = F.pmod(F.xxhash64("id", F.lit("shared")), F.col("size")) < LIST_SIZE // 10
    places = F.when(shared, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), blocks).cast("int")))
    placed = long.select("node", "id", "print", F.explode(places).alias("block"))
    return placed.select(F.xxhash64("node", "block").alias("node"), "id", "print", F.col("id").alias("component"))


def _across_groups(long: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of blocks in which members of a long list meet those of its other groups.

    A list that is one group by now is dropped. Members of its largest group meet only the others.
    """
    named = long.join(groups.hint("merge"), "id", "left").select("node", "id", "print", F.coalesce("component", "id").alias("component"))
    counts = named.groupBy("node", "component").agg(F.count("*").alias("n")).groupBy("node")
    counts = counts.agg(F.sum("n").alias("size"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("main"))
    half = LIST_SIZE / 2
    rest, main = F.ceil((F.col("size") - F.col("most")) / half).cast("int"), F.ceil(F.col("most") / half).cast("int")
    is_main = F.col("component") == F.col("main")
    own = F.when(is_main, rest + F.pmod(F.xxhash64("id"), main)).otherwise(F.pmod(F.xxhash64("id"), rest)).cast("int")
    others = F.sequence(F.lit(0), F.when(is_main, rest).otherwise(rest + main) - 1)
    pairs = F.transform(others, lambda other: F.xxhash64("node", F.least(own, other), F.greatest(own, other)))
    return named.join(counts.where("most < size"), "node").select(F.explode(pairs).alias("node"), "id", "print", "component")


def near_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: key, fingerprint (64 bits), component (the smallest key reachable over links).

    Documents are linked if their fingerprints differ in at most ``distance`` bits, 4 at most. Null
    texts count as empty; texts without words have fingerprint 0 and are linked like all others.
    Keys are whole numbers; repeated rows are kept and linked with each other. Other columns are
    left out. An empty table gives an empty result.
    """
    if not 0 <= distance <= FAR:
        raise ValueError(f"fingerprints are compared up to {FAR} differing bits, not {distance}")
    spark = docs.sparkSession
    folder = new_run_folder(spark, "fingerprints")

    def make(texts: pa.Array, _: pa.RecordBatch) -> list:
        found = [fingerprint(t, words) for t in texts.cast(pa.large_binary()).to_pylist()]
        return [pa.array(np.array(found, np.uint64).view(np.int64))]

    named = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    map_texts(named, "text", T.StructType([T.StructField("print", T.LongType())]), make).write.parquet(f"{folder}/prints")
    rows = spark.read.parquet(f"{folder}/prints")
    rows.groupBy("print").agg(F.min("id").alias("id"), F.count("*").alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    lists = _lists(distinct)
    sizes = lists.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    lists.join(sizes.hint("merge"), "node").write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    short = lists.where(F.col("size") <= LIST_SIZE).select("node", "id", "print", F.col("id").alias("component"))
    long = lists.where(F.col("size") > LIST_SIZE)
    groups = connected_components(_links(short.union(_blocks(long)), distance))
    if not long.isEmpty():
        more = _links(_across_groups(long, groups), distance)
        groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    return _named(rows, distinct.join(groups.hint("merge"), "id", "left").select("print", "copies", F.coalesce("component", "id").alias("component")), key)


def _named(rows: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Give each document the component of its fingerprint, however many documents share one.

    Fingerprints with over a thousandth of all documents are fewer than a thousand: those are broadcast.
    """
    many = F.col("copies") > rows.count() / HOT
    hot = F.broadcast(components.where(many).select("print", "component"))
    others = rows.join(hot, "print", "left_anti").join(components.where(~many).select("print", "component").hint("merge"), "print")
    out = rows.join(hot, "print").unionByName(others)
    return out.select(F.col("id").alias(key), F.col("print").alias("fingerprint"), "component")
