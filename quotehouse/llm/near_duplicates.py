"""Near-duplicate documents by a chosen-path set similarity join.

A document's set holds its distinct word shingles. Equal sets fall into one class, and classes are
joined: independent trees branch them again and again by selected minwise tokens, so similar sets
tend to stay in one node while others part. Nodes small enough are compared exhaustively on
sketches, and every link is confirmed on the full sets. Tasks return links that join groups, never
all pairs of a group.

Nodes that stay large are crowds. Samples of a crowd are compared first, which joins the members of
a large group of near copies. What is left are pairs across the groups of a crowd; all of them are
looked at, while a crowd that is one group by then needs no more work.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.llm.components import Near, connected_components, joining_links
from quotehouse.llm.text_batches import by_node, hashed_words, map_texts, mix
from quotehouse.session import new_run_folder

TOKENS = 128
NODE_SIZE = 1000
LEVELS = 2  # branchings before a large node counts as a crowd
FORKS = 3  # ways that a crowd branches at once, so that similar sets hardly ever part in all of them
FORK_LEVELS = 4
COPIES = 12  # crowds whose rows need no more copies than this are compared in blocks at once
FILTER_WORDS = 1 << 20  # 64-bit words of the filter that keeps rows without a use out of shuffles
MARKS = 1 << 20  # places of the table in which a set's shingles are marked

_A = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_B = mix(np.arange(1001, TOKENS + 1001, dtype=np.uint64)).astype(np.uint32)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text (A-Z count as a-z).

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    hashes, ends = hashed_words(texts)
    seeds = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled += hashes[k : k + len(rolled)] * seeds[k]
    rolled = mix(rolled)
    sets, start = [], 0
    for end in ends.tolist():
        if end - start >= words:
            sets.append(np.unique(rolled[start : end - words + 1]))
        elif end > start:
            sets.append(mix(np.sum(hashes[start:end] * seeds[: end - start], keepdims=True) + np.uint64(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
        start = end
    return sets


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``TOKENS`` permutations of the set."""
    least = np.full(TOKENS, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 4096):
        np.minimum(least, ((values[i : i + 4096, None] ^ _B) * _A).min(axis=0), out=least)
    return least


def sketches(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per document: id, n_shingles, set_id (equal for equal sets, null without words), tokens, brief."""
    fields = [("n_shingles", T.LongType()), ("set_id", T.BinaryType()), ("tokens", T.BinaryType()), ("brief", T.BinaryType())]

    def make(texts: pa.Array, _: pa.RecordBatch) -> list:
        sets = shingle_sets(texts, words)
        tokens = [_sketch(s) if len(s) else None for s in sets]
        return [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.array([None if t is None else t.tobytes() for t in tokens], pa.binary()),
            pa.array([None if t is None else (t >> np.uint32(8)).astype(np.uint8).tobytes() for t in tokens], pa.binary()),
        ]

    return map_texts(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "text", T.StructType([T.StructField(*f) for f in fields]), make)


def _mostly_wanted(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows whose id is in ``wanted``, and a few others: a filter to put before a join.

    Every wanted id sets one bit of a table that holds ``FILTER_WORDS`` words at most, so it can be
    broadcast at any size of the input.
    """
    word = F.pmod(F.xxhash64("id"), F.lit(FILTER_WORDS))
    bit = F.pmod(F.xxhash64("id", F.lit("bit")), F.lit(64)).cast("int")
    bits = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    return rows.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.getbit("_bits", bit) == 1).drop("_word", "_bits")


def _branch(node: Column, tokens: Column) -> Column:
    """The child that a set goes to: its minwise token at the place that the node selects."""
    place = F.pmod(F.xxhash64(node, F.lit("place")), F.lit(TOKENS)).cast("int")
    return F.xxhash64(node, tokens.substr(4 * place + 1, F.lit(4)))


def _leaves(classes: DataFrame, rows: DataFrame, trees: int, folder: str) -> tuple[DataFrame, DataFrame | None]:
    """(tree, node, id) of the nodes to compare, from all trees, and (node, id) of the crowds.

    ``rows`` holds the tokens of all documents. Of a crowd, blocks are compared that share some
    members, the hubs; a hub has tree -1 in the blocks of others.
    """
    spark = classes.sparkSession
    roots = F.posexplode(F.transform(F.sequence(F.lit(1), F.lit(trees)), lambda t: _branch(F.xxhash64(t), F.col("tokens"))))
    level, leaves = classes.select("id", roots.alias("tree", "node")), None
    for depth in range(LEVELS):
        if depth:
            tokens = _mostly_wanted(rows.select("id", "tokens"), large).dropDuplicates(["id"]).hint("merge")
            level = large.select("tree", "node", "id").join(tokens, "id").select("id", "tree", _branch(F.col("node"), F.col("tokens")).alias("node"))
        sizes = level.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        level.join(sizes, "node").write.parquet(f"{folder}/level={depth}")
        level = spark.read.parquet(f"{folder}/level={depth}")
        small, large = level.where(F.col("size") <= NODE_SIZE), level.where(F.col("size") > NODE_SIZE)
        small = small.select("tree", "node", "id")
        leaves = small if leaves is None else leaves.union(small)
        if large.isEmpty():
            return leaves, None
    # A power of two, so that most members share their block in every tree and are compared once.
    blocks = F.pow(F.lit(2), F.ceil(F.log2(F.col("size") / NODE_SIZE))).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    hub = F.pmod(F.xxhash64("id", F.lit("hub")), F.col("size")) < max(1, NODE_SIZE // 10)
    places = F.when(hub, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))
    placed = large.select("tree", "node", "id", own.alias("own"), F.explode(places).alias("block"))
    placed = placed.select(F.when(F.col("block") == F.col("own"), F.col("tree")).otherwise(-1).alias("tree"), F.xxhash64("node", "block").alias("node"), "id")
    return leaves.union(placed), large.select("node", "id")


def _across_groups(crowds: DataFrame, rows: DataFrame, folder: str) -> DataFrame | None:
    """(node, id, component) of nodes in which members of a crowd meet those of its other groups.

    ``crowds`` has the same columns. Nodes of one group are dropped at every level. The others are
    compared in blocks, those of the largest group only with those of the rest; if that takes many
    copies, the node branches first.
    """
    spark = crowds.sparkSession
    level, leaves = crowds, None
    for depth in range(FORK_LEVELS + 1):
        groups = level.groupBy("node", "component").agg(F.count("*").alias("n"))
        sizes = groups.groupBy("node").agg(F.sum("n").alias("size"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("main"))
        # Few rows: a crowd has over NODE_SIZE members, and only its branches may have less.
        level.join(F.broadcast(sizes.where("most < size")), "node").write.parquet(f"{folder}/crowds={depth}")
        level = spark.read.parquet(f"{folder}/crowds={depth}")
        rest, half = F.col("size") - F.col("most"), NODE_SIZE / 2
        first, last = F.ceil(rest / half).cast("int"), F.ceil(F.col("most") / half).cast("int")  # blocks of the rest, then of the largest group
        copies = (F.col("most") * first + rest * (first + last)) / F.col("size")
        whole = F.col("size") <= NODE_SIZE
        ready = whole | (copies <= COPIES) | F.lit(depth == FORK_LEVELS)
        is_main = F.col("component") == F.col("main")
        own = F.when(is_main, first + F.pmod(F.xxhash64("id"), last)).otherwise(F.pmod(F.xxhash64("id"), first)).cast("int")
        others = F.sequence(F.lit(0), F.when(is_main, first).otherwise(first + last) - 1)
        pairs = F.transform(others, lambda other: F.xxhash64("node", F.least(own, other), F.greatest(own, other)))
        found = level.where(ready).select(F.explode(F.when(whole, F.array("node")).otherwise(pairs)).alias("node"), "id", "component")
        leaves = found if leaves is None else leaves.union(found)
        large = level.where(~ready)
        if large.isEmpty():
            break
        tokens = _mostly_wanted(rows.select("id", "tokens"), large).dropDuplicates(["id"]).hint("merge")
        forks = F.array(*[_branch(F.xxhash64("node", F.lit(fork)), F.col("tokens")) for fork in range(FORKS)])
        level = large.select("node", "id", "component").join(tokens, "id").select(F.explode(forks).alias("node"), "id", "component")
    return None if leaves.isEmpty() else leaves


def _likely(node: pa.RecordBatch, low: float) -> Near:
    """Finds the rows of a node whose sketches agree enough with that of one row.

    A pair that also shares the leaf of an earlier tree is left to that one.
    """
    marks = np.frombuffer(b"".join(node.column("brief").to_pylist()), np.uint8).reshape(-1, TOKENS)
    met = np.stack(node.column("leaves").to_numpy(zero_copy_only=False))[:, : max(0, node.column("tree").to_numpy().max())]

    def near(one: int, others: np.ndarray) -> np.ndarray:
        share = (np.count_nonzero(marks[others] == marks[one], axis=1) / TOKENS - 1 / 256) / (1 - 1 / 256)
        found = others[share >= low]
        return found[~((met[found] == met[one]) & (met[one] != 0)).any(axis=1)] if len(found) else found

    return near


def _linked(sets: np.ndarray, percent: int) -> Near:
    """Finds the sets that share at least ``percent`` of their union with one set.

    Marks in a table give the number of common shingles or a little more. Few pairs without a link
    get past that, so hardly any sets are merged in vain.
    """
    sizes = np.array([len(s) for s in sets])
    slots = [s & (MARKS - 1) for s in sets]
    table = np.zeros(MARKS, bool)

    def enough(common: int | np.ndarray, total: int | np.ndarray) -> bool | np.ndarray:
        return 100 * common >= percent * (total - common)

    def confirmed(one: int, other: int) -> bool:
        total = int(sizes[one] + sizes[other])
        if not enough(np.count_nonzero(table[slots[other]]), total):
            return False
        return enough(total - len(np.unique(np.concatenate([sets[one], sets[other]]))), total)

    def near(one: int, others: np.ndarray) -> np.ndarray:
        others = others[enough(np.minimum(sizes[others], sizes[one]), sizes[others] + sizes[one])]
        table[slots[one]] = True
        found = [other for other in others.tolist() if confirmed(one, other)]
        table[slots[one]] = False
        return np.array(found, np.int64)

    return near


def _candidates(rows: DataFrame, low: float) -> DataFrame:
    """(node, id) of the classes that have a likely partner in another group of the node."""

    def make(node: pa.RecordBatch) -> pa.RecordBatch:
        near, groups = _likely(node, low), node.column("component").to_numpy()
        some = np.zeros(len(groups), bool)
        for i in range(len(groups) - 1):
            found = near(i, i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i]))
            if len(found):
                some[i] = some[found] = True
        return node.select(["node", "id"]).take(pa.array(np.flatnonzero(some)))

    return by_node(rows, make, "node long, id long")


def _links(rows: DataFrame, low: float, percent: int) -> DataFrame:
    """Pairs (a, b) that join the groups of a node, by links confirmed on full sets."""

    def make(node: pa.RecordBatch) -> pa.RecordBatch:
        likely, linked = _likely(node, low), _linked(node.column("set").to_numpy(zero_copy_only=False), percent)
        found = joining_links(node.column("component").to_numpy(), lambda one, others: linked(one, likely(one, others)))
        ids, ends = node.column("id").to_numpy(), np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ids[ends[:, 0]]), pa.array(ids[ends[:, 1]])], names=["a", "b"])

    return by_node(rows, make, "a long, b long")


def _full_sets(docs: DataFrame, wanted: DataFrame, key: str, text: str, words: int) -> DataFrame:
    def make(texts: pa.Array, _: pa.RecordBatch) -> list:
        return [pa.array([s.view(np.int64) for s in shingle_sets(texts, words)], pa.list_(pa.int64()))]

    # The wanted ids grow with the corpus: one plan for all sizes, without a broadcast of them.
    texts = _mostly_wanted(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), wanted)
    texts = texts.join(wanted.hint("merge"), "id").dropDuplicates(["id"])
    return map_texts(texts, "text", T.StructType([T.StructField("set", T.ArrayType(T.LongType()))]), make)


def trees_for(recall: float, similarity: float) -> int:
    """Trees after which a pair at the similarity has met in a leaf with probability ``recall``.

    The pair has to stay together in all levels, and then in one fork at least of each level of a crowd.
    """
    parted = 0.0
    for _ in range(FORK_LEVELS):
        parted = (1 - similarity * (1 - parted)) ** FORKS
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**LEVELS * (1 - parted)))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, recall: float = 0.999999) -> DataFrame:
    """One row per document: key, n_shingles, component (the smallest key reachable over links).

    Two documents are linked if their sets share at least ``percent`` of their union. Null and empty
    texts have no shingles and no links. Keys are whole numbers, one to a document; of repeated
    rows with one key, any gives the set.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-duplicates")
    sketches(docs, key, text, words).write.parquet(f"{folder}/sketches")
    rows = spark.read.parquet(f"{folder}/sketches")
    members = rows.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("class"))
    classes = rows.join(members.select(F.col("class").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    similarity = percent / 100
    spread = math.sqrt(similarity * (1 - similarity) / TOKENS)
    low = similarity - 4.5 * spread
    trees = trees_for(recall, similarity)
    briefs = rows.select("id", "brief").dropDuplicates(["id"])

    def linked(marked: DataFrame, name: str) -> DataFrame:
        _candidates(marked, low).write.parquet(f"{folder}/{name}/candidates")
        candidates = spark.read.parquet(f"{folder}/{name}/candidates")
        sets = _full_sets(docs, candidates.select("id").distinct(), key, text, words)
        return _links(marked.join(candidates, ["node", "id"]).join(sets, "id"), low, percent)

    leaves, crowds = _leaves(classes, rows, trees, f"{folder}/levels")
    own = F.map_from_entries(F.collect_list(F.when(F.col("tree") >= 0, F.struct("tree", "node"))))
    met = leaves.groupBy("id").agg(own.alias("own"))
    met = met.select("id", F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.coalesce(F.try_element_at("own", t), F.lit(0))).alias("leaves"))
    marked = leaves.withColumn("component", F.col("id")).join(met.join(briefs, "id"), "id")
    groups = connected_components(linked(marked, "nodes"))
    if crowds is not None:
        named = crowds.join(groups, "id", "left").select("node", "id", F.coalesce("component", "id").alias("component"))
        across = _across_groups(named, rows, f"{folder}/levels")
        if across is not None:
            none = F.array().cast("array<bigint>")
            marked = across.select(F.lit(0).alias("tree"), "node", "id", "component", none.alias("leaves")).join(briefs, "id")
            more = linked(marked, "crowds")
            groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    of_class = members.join(groups.withColumnRenamed("id", "class"), "class", "left").select("set_id", F.coalesce("component", "class").alias("component"))
    out = rows.select("id", "n_shingles", "set_id").join(of_class, "set_id", "left")
    return out.select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component"))
