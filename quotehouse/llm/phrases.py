"""Phrase mining: word sequences that occur far more often together than their parts would apart.

Phrases are counted in tries: a shallow trie over word ids whose leaves are tables keyed by hash, which
burst into smaller ones as they grow. When a task's trie is full, its largest tables leave it as sorted
runs, and Spark merges the runs of all tasks by the phrases' prefix.

A phrase can't be frequent unless its parts are, so lengths are counted one after the other and only
where both shorter parts are frequent. A bit table of fixed size tells which those are: it can be sent
to every task at any size of the corpus, and what it lets through in excess is merely counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotehouse.llm.text_batches import hashed_words, mix, ragged_take, slices
from quotehouse.session import new_run_folder

LONGEST = 4
UNKNOWN = "und"
SCALE = 2_000_000
BURST = 100_000  # phrases in a table before it bursts
FAN = 16
ROOM = 600_000  # phrases in a task's trie before tables are spilled
FILTER_WORDS = 1 << 19  # 64-bit words of the bit table of frequent phrases
SHARES = 64  # parts that each language is ranked in before its best phrases are merged

# A-Z count as a-z, a tab is a space, and . , ; : ! ? and line breaks end a piece.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_SEEDS = mix(np.arange(1, LONGEST + 1, dtype=np.uint64)) | np.uint64(1)


def _merged(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    """All rows, each phrase once with the sum of its times."""
    both = pa.concat_batches(rows)
    _, first, place = np.unique(both["key"].to_numpy(), return_index=True, return_inverse=True)
    times = np.bincount(place, both["times"].to_numpy(), len(first)).astype(np.int64)
    return both.take(pa.array(first)).set_column(0, "times", pa.array(times))


class PhraseTrie:
    """A node of the trie: a table of counted phrases, or the nodes below that it has burst into.

    Tables have the columns times, key, lang, phrase and the ids of the phrase's words (w0, w1, ...);
    a node at depth d bursts by the last digit of word d.
    """

    def __init__(self, length: int, depth: int = 0) -> None:
        self.length, self.depth = length, depth
        self.tables: list[pa.RecordBatch] = []
        self.below: list[PhraseTrie] = []
        self.size = self.distinct = 0

    def add(self, rows: pa.RecordBatch) -> None:
        self.size += len(rows)
        if self.below:
            self.size += self._deal(rows)
            return
        self.tables.append(rows)
        if self.size > max(BURST, 2 * self.distinct):
            self.tables = [_merged(self.tables)]
            self.size = self.distinct = len(self.tables[0])
            if self.distinct > BURST and self.depth < self.length:
                self.below = [PhraseTrie(self.length, self.depth + 1) for _ in range(FAN)]
                self._deal(self.tables.pop())

    def _deal(self, rows: pa.RecordBatch) -> int:
        """Hand rows down; returns by how much the nodes below grew less than that by merging."""
        before = sum(node.size for node in self.below)
        digits = rows[f"w{self.depth}"].to_numpy() % FAN
        order = np.argsort(digits, kind="stable")
        ends = np.searchsorted(digits[order], np.arange(FAN + 1))
        for node, a, b in zip(self.below, ends, ends[1:]):
            if b > a:
                node.add(rows.take(pa.array(order[a:b])))
        return sum(node.size for node in self.below) - before - len(rows)

    def _leaves(self) -> list[PhraseTrie]:
        return [leaf for node in self.below for leaf in node._leaves()] if self.below else [self] if self.tables else []

    def spill(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Take out the largest tables as sorted runs until at most ``keep`` phrases are left."""
        left = self.size
        for leaf in sorted(self._leaves(), key=lambda leaf: leaf.size, reverse=True):
            if left <= keep:
                break
            left -= leaf.size
            run = pa.Table.from_batches([_merged(leaf.tables)]).select(["lang", "phrase", "times"])
            yield from run.sort_by([("lang", "ascending"), ("phrase", "ascending")]).to_batches(max_chunksize=20_000)
            leaf.tables, leaf.size, leaf.distinct = [], 0, 0
        self._measure()

    def _measure(self) -> int:
        if self.below:
            self.size = sum(node._measure() for node in self.below)
        return self.size


def _phrase_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words."""
    total = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        total += hashes[k : k + len(total)] * _SEEDS[k]
    return mix(total)


@dataclass
class _Words:
    """All words of some texts in order: where they lie in the body, their hashes, pieces and texts."""

    body: bytes
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Words:
        parts = texts.cast(pa.large_binary()).to_pylist()
        body = b"\n".join([*parts, b""]).translate(_PLAIN)
        data = np.frombuffer(body, np.uint8)
        edges = np.flatnonzero(np.diff((data != 0x20) & (data != 0x0A), prepend=False))  # a body ends in a line break
        starts, stops = edges[::2], edges[1::2]
        hashes, _ = hashed_words(pa.array([body], pa.large_binary()).cast(pa.large_string()), lower=False)
        ends = np.cumsum([len(part) + 1 for part in parts])
        return cls(body, starts, stops, hashes, np.cumsum(data == 0x0A)[starts], np.searchsorted(ends, starts, "right"))

    def text(self, places: np.ndarray) -> pa.Array:
        flat, ends = ragged_take(np.frombuffer(self.body, np.uint8), self.starts, self.stops - self.starts, places)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])


def _count(docs: DataFrame, length: int, frequent: np.ndarray | None) -> DataFrame:
    """(lang, phrase, times) of all phrases of one length whose two shorter parts may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(length)
        for batch in batches:
            for part, texts in slices(batch, "text"):
                words = _Words.of(texts)
                places = np.flatnonzero(words.pieces[length - 1 :] == words.pieces[: max(0, len(words.pieces) - length + 1)])
                if frequent is not None:
                    known = _marked(frequent, _phrase_hashes(words.hashes, length - 1))
                    places = places[known[places] & known[places + 1]]
                langs = part.column("lang").dictionary_encode()
                seeds = np.array([xxh64_intdigest(name) for name in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
                keys = mix(_phrase_hashes(words.hashes, length)[places] + seeds[words.rows[places]])
                keys, first, times = np.unique(keys, return_index=True, return_counts=True)
                first = places[first]
                phrase = pc.binary_join_element_wise(*[words.text(first + k) for k in range(length)], " ")
                columns = {"times": times, "key": keys, "lang": part.column("lang").take(pa.array(words.rows[first])), "phrase": phrase}
                trie.add(pa.RecordBatch.from_pydict(columns | {f"w{k}": words.hashes[first + k] for k in range(length)}))
                if trie.size > ROOM:
                    yield from trie.spill(ROOM // 2)
        yield from trie.spill(0)

    # Each prefix is merged in one partition; its runs hold a phrase once for each task and spill.
    runs = docs.mapInArrow(run, "lang string, phrase string, times long")
    prefix = F.substring_index("phrase", " ", max(1, length - 1))
    return runs.select("lang", prefix.alias("prefix"), "phrase", "times").repartition("lang", "prefix").groupBy("lang", "prefix", "phrase").agg(F.sum("times").alias("times")).drop("prefix")


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word = bits[(hashes >> np.uint64(6)) % np.uint64(len(bits))]
    return (word >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bit_table(phrases: DataFrame, length: int) -> np.ndarray:
    """A table of ``FILTER_WORDS`` words in which every phrase has set a bit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch, "phrase"):
                # Phrases are runs of ``length`` words, one after the other.
                hashes = _phrase_hashes(_Words.of(texts).hashes, length)[::length]
                bits = np.uint64(1) << (hashes & np.uint64(63))
                place = (hashes >> np.uint64(6)) % np.uint64(FILTER_WORDS)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (place, bits)], names=["place", "bits"])

    found = phrases.select("phrase").mapInArrow(run, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(FILTER_WORDS, np.uint64)
    table[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _weakest_cut(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add l, r and score of the cut that scores lowest; of equal ones the earliest."""
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    score = F.expr(f"cast({SCALE} as decimal(20,0)) * a div (cast(l as decimal(20,0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _absorbed(candidates: DataFrame, percent: int) -> DataFrame:
    """(lang, phrase) that mostly occur inside one longer candidate."""
    spans = [(start, length) for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)]
    inside = F.array(*[F.when((F.size("words") > length) & (F.size("words") >= start + length - 1), _part(start, length)) for start, length in spans])
    longer = candidates.select("lang", F.explode(F.array_compact(inside)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    share = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * percent
    return candidates.join(longer, ["lang", "phrase"]).where(share).select("lang", "phrase")


def mine_phrases(docs: DataFrame, text: str = "text", language: str = "lang", least: int = 30, inside: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of 2 to 4 words of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the
    language; the score is a / (l + r) in units of one in 2,000,000. Phrases that occur fewer than
    ``least`` times are left out, as are those that occur inside one longer phrase in at least
    ``inside`` percent of their places. Words are lower-case runs between white space, and phrases
    don't cross punctuation or lines; within a task, 64-bit hashes tell phrases apart. Null texts count as empty and null languages as ``und``. Repeated
    rows count each time. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "phrases")
    rows = docs.select(F.coalesce(F.col(language).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    frequent, levels = None, []
    for length in range(1, LONGEST + 1):
        counts = _count(rows, length, frequent)  # rare words are kept, as all words of a language are counted
        (counts if length == 1 else counts.where(F.col("times") >= least)).write.parquet(f"{folder}/length={length}")
        counted = spark.read.parquet(f"{folder}/length={length}")
        levels.append(counted.where(F.col("times") >= least))
        if length < LONGEST:
            frequent = _bit_table(levels[-1], length)
    totals = spark.read.parquet(f"{folder}/length=1").groupBy("lang").agg(F.sum("times").alias("n"))
    phrases = reduce(DataFrame.union, levels)
    candidates = reduce(DataFrame.union, levels[1:]).select("lang", "phrase", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))
    scored = _weakest_cut(candidates, phrases).join(_absorbed(candidates, inside), ["lang", "phrase"], "left_anti")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    top = scored.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
    top = top.where(F.col("rank") <= best).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
