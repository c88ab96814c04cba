"""Token ids in files: fixed-size blocks as byte planes, each compressed with zstandard.

A token table is a folder of Parquet files, so any store that Spark writes can hold it and lost
tasks are written anew. Each row is one chunk of whole documents in key order:

* ``part``, ``chunk``: place in the table; parts and the chunks in them follow the key order
* ``before``, ``n_ids``: ids in the part's earlier chunks, and in this one
* ``keys``, ``lengths``: the chunk's index, the documents in it and their numbers of ids
* ``planes``: for each block of ``BLOCK_IDS`` ids, four zstandard frames: the lowest bytes of all
  its ids, then the second, third and highest bytes
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotehouse.llm.text_batches import SLICE_BYTES, ragged_take, slices

BLOCK_IDS = 1 << 16
KNOWN_WORDS = 400_000

# Letters that Unicode normalisation leaves alone and whose lower case needs no context.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_LATIN_AND_STOP = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?])")

CHUNK_SCHEMA = "part int, chunk int, before long, n_ids long, keys array<long>, lengths array<long>, planes array<binary>"


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


class WordTable:
    """Ids of the white-space separated words met so far; forgets all at ``KNOWN_WORDS``.

    The tokenizer must drop white space and treat the words around it apart.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}
        probe = "Tëst the wörd, tables don't mix."
        if self._whole([probe])[0] != b"".join(self.ids(probe.split())):
            raise ValueError("this tokenizer doesn't treat words apart, in lower case")

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, np.uint32).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> bytes:
        word = word.lower()
        if (found := self.known.get(word)) is None:
            spelt = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            found = self.known[word] = np.array([t.id for t in self.tokenizer.model.tokenize(spelt)], np.uint32).tobytes()
        return found

    def ids(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        known = self.known
        rest = []
        for word in [word for word in words if word not in known]:
            if _LATIN.fullmatch(word):
                known[word] = self._letters(word)
            elif m := _LATIN_AND_STOP.fullmatch(word):
                known[word] = self._letters(m[1]) + self._stop(m[2])
            else:
                rest.append(word)
        if rest:
            known.update(zip(rest, self._whole(rest)))
        return [known[word] for word in words]

    def _stop(self, mark: str) -> bytes:
        if mark not in self.known:
            self.known[mark] = self._whole([mark])[0]
        return self.known[mark]


@lru_cache(maxsize=1)
def _table(definition: str) -> WordTable:
    """One table for all tasks of a worker process."""
    return WordTable(definition)


def encode_texts(texts: pa.Array, definition: str) -> list[bytes]:
    """Ids of whole texts, packed as little-endian unsigned 32-bit integers.

    ``definition`` is the content of a tokenizer's JSON file. Ids equal the library's own without
    special tokens.
    """
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    parts = _table(definition).ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    flat = np.frombuffer(b"".join(parts), np.uint32)
    out, ends = ragged_take(flat, np.cumsum(lengths) - lengths, lengths, coded.indices.to_numpy())
    stops = np.concatenate([[0], ends])[np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))] * 4
    packed = out.tobytes()
    return [packed[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]


def pack(ids: np.ndarray) -> list[bytes]:
    """Byte planes of each block of ids, compressed."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[i : i + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), BLOCK_IDS))
    return [squeeze(block[:, k].tobytes()) for block in blocks for k in range(4)]


def unpack(planes: list[bytes]) -> bytes:
    """The packed ids that ``pack`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    blocks = (np.stack([np.frombuffer(expand(p), np.uint8) for p in planes[i : i + 4]], axis=1) for i in range(0, len(planes), 4))
    return b"".join(block.tobytes() for block in blocks)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts, each closed by ``end_id``, and write them to ``path`` in ascending key order.

    Keys are whole numbers; null keys come first, equal keys in the order of their texts. An empty
    or null text holds the end id alone.
    """
    end = np.array([end_id], np.uint32).tobytes()
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")).repartitionByRange("key")
    ordered = ordered.sortWithinPartitions("key", "text").withColumn("part", F.spark_partition_id())

    def run(batches):
        chunk, before, held, size = 0, 0, [], 0
        names = ["part", "chunk", "before", "n_ids", "keys", "lengths", "planes"]

        def row():
            ids = np.frombuffer(b"".join(x for _, x in held), np.uint32)
            values = ([part], [chunk], [before], [len(ids)], [[k for k, _ in held]], [[len(x) // 4 for _, x in held]], [pack(ids)])
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()))
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=names)

        for rows, texts in (found for batch in batches for found in slices(batch, "text", 2 * SLICE_BYTES)):
            part = rows.column("part")[0].as_py()
            for key_value, ids in zip(rows.column("key").to_pylist(), encode_texts(texts, definition)):
                held.append((key_value, ids + end))
                size += len(ids) // 4 + 1
                if size >= 4 * BLOCK_IDS:
                    yield row()
                    chunk, before, held, size = chunk + 1, before + size, [], 0
        if held:
            yield row()

    ordered.mapInArrow(run, CHUNK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document its key, ``start`` (ids of all documents before it), ``n_tokens`` and packed ids."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    # Chunks are read in place: each holds its offset in its part, and there is one part to a file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))

    def run(batches):
        for batch in batches:
            for part, before, keys, lengths, planes in zip(*(batch.column(c).to_pylist() for c in ("part", "before", "keys", "lengths", "planes"))):
                packed = unpack(planes)
                stops = np.cumsum(lengths)
                begins = stops - lengths
                columns = [np.full(len(keys), part, np.int32), pa.array(keys, pa.int64()), before + begins, np.array(lengths)]
                ids = [packed[4 * a : 4 * b] for a, b in zip(begins.tolist(), stops.tolist())]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(ids, pa.binary())], names=["part", "key", "begin", "n_tokens", "ids"])

    docs = chunks.select("part", "before", "keys", "lengths", "planes").mapInArrow(run, "part int, key long, begin long, n_tokens long, ids binary")
    return docs.join(F.broadcast(parts), "part").select("key", (F.col("first") + F.col("begin")).alias("start"), "n_tokens", "ids")
