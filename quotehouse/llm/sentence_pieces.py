"""SentencePiece encoding and decoding with a table of distinct chunks.

No piece of such a model reaches across the start of a space-marked word. A text therefore splits
into marked words that can be segmented apart, and each distinct word needs it only once: every
task keeps a table of the words it has met, looks each word of a text up and joins the ids by
position. Texts are never shuffled.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from quotehouse.llm.text_batches import SLICE_BYTES, map_texts, ragged_take

MARK = "▁"
KNOWN_WORDS = 300_000
JOINED_WORDS = 64
_IRREGULAR = "^ | $|  "


@lru_cache(maxsize=2)
def _processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


class ChunkTable:
    """Distinct marked words and their ids; forgets all once it holds ``KNOWN_WORDS``."""

    def __init__(self, model: bytes):
        self.processor = _processor(model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("this model has pieces that reach across words")
        self.begins = np.array([piece.startswith(MARK) for piece in pieces])
        self.lone_mark = np.array([self.processor.piece_to_id(MARK)], np.uint32).tobytes()
        self.known: dict[str, bytes] = {"": self.lone_mark}

    def ids(self, words: list[str]) -> list[bytes]:
        """Packed ids of words that each follow one space; an empty word is that space alone."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": self.lone_mark}
        new = [word for word in words if word not in self.known]
        plain = [word for word in new if " " not in word]
        for start in range(0, len(plain), JOINED_WORDS):  # each piece with the mark begins a word
            some = plain[start : start + JOINED_WORDS]
            ids = np.array(self.processor.encode(" ".join(some)), np.uint32)
            packed = ids.tobytes()
            cuts = [*(np.flatnonzero(self.begins[ids]) * 4).tolist(), len(packed)]
            self.known.update(zip(some, map(packed.__getitem__, map(slice, cuts, cuts[1:]))))
        for word in new:
            if word not in self.known:
                self.known[word] = np.array(self.processor.encode(word), np.uint32).tobytes()
        return [self.known[word] for word in words]


@lru_cache(maxsize=1)
def _table(model: bytes) -> ChunkTable:
    """One table for all tasks of a worker process."""
    return ChunkTable(model)


def _encode(table: ChunkTable, chunks: pa.Array) -> list[bytes]:
    """Packed ids of texts given as lists of chunks."""
    coded = chunks.flatten().dictionary_encode()
    parts = table.ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    flat = np.frombuffer(b"".join(parts), np.uint32)
    ids, ends = ragged_take(flat, np.cumsum(lengths) - lengths, lengths, coded.indices.to_numpy())
    text_ends = np.cumsum(pc.list_value_length(chunks).to_numpy(zero_copy_only=False))
    stops = np.concatenate([[0], ends])[text_ends] * 4
    packed = ids.tobytes()
    return [packed[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]


def encode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids", ends: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Replace each text by its ids, packed as little-endian unsigned 32-bit integers.

    ``model`` is the content of a SentencePiece model file. Ids equal the library's own; with
    ``ends`` they include the begin and end ids. Null texts count as empty. Other columns stay,
    or those in ``keep``; one named like ``ids`` is replaced.
    """

    def make(texts: pa.Array, _: pa.RecordBatch) -> list:
        table = _table(model)
        texts = pc.replace_substring(texts, MARK, " ")  # the model reads both as its mark
        begin, end = (np.array([i], np.uint32).tobytes() if ends else b"" for i in (table.processor.bos_id(), table.processor.eos_id()))
        odd = pc.match_substring_regex(texts, _IRREGULAR).to_numpy(zero_copy_only=False)
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        out = np.full(len(texts), b"", object)
        regular = ~odd & ~empty
        if regular.any():
            out[regular] = _encode(table, pc.split_pattern(texts.filter(pa.array(regular)), " "))
        if odd.any():  # runs of spaces belong to the word after them
            runs = [re.findall(" ( *[^ ]*)", " " + x) for x in texts.filter(pa.array(odd)).to_pylist()]
            out[odd] = _encode(table, pa.array(runs, pa.large_list(pa.large_string())))
        return [pa.array([begin + x + end for x in out], pa.binary())]

    return map_texts(docs, text, T.StructType([T.StructField(ids, T.BinaryType())]), make, keep, 2 * SLICE_BYTES)


def decode(rows: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that the library decodes from packed ids (null ids: an empty text)."""
    schema = T.StructType([f for f in rows.schema.fields if f.name.lower() != text.lower()] + [T.StructField(text, T.StringType())])
    kept = schema.names[:-1]

    def run(batches):
        processor = _processor(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [processor.decode(np.frombuffer(x or b"", np.uint32).tolist()) for x in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(run, schema)
