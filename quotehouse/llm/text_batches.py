"""Text columns in Arrow batches: bounded slices, hashed words, distinct chunks, ragged gathers, rows by node."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of a batch of about ``size`` bytes of text each, with their texts (null: empty).

    A single longer text stays whole, so memory follows the longest text, not the batch.
    """
    texts = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + size, "right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def map_texts(
    rows: DataFrame,
    text: str,
    added: T.StructType,
    make: Callable[[pa.Array, pa.RecordBatch], list],
    keep: list[str] | None = None,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``make(texts, rows)`` returns, slice by slice, and drop the text.

    ``keep`` names the other columns to keep (all by default). A kept column whose name is also
    added is replaced.
    """
    new = {name.lower() for name in added.names}
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() not in new and c != text]
    alias = "__text"
    source = rows.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(alias))
    schema = T.StructType([source.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, alias, size):
                columns = [part.column(i) for i in range(len(kept))] + make(texts, part)
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)


def by_node(rows: DataFrame, make: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``make`` to the rows of each node, of which a task holds one batch at a time."""

    def made(node):
        found = make(node)
        return [found] if found.num_rows else []

    def run(batches):
        rest = None
        for batch in batches:
            rest = batch if rest is None else pa.concat_batches([rest, batch])
            nodes = rest.column("node").to_numpy()
            cuts = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:]):
                yield from made(rest.slice(a, b - a))
            rest = rest.slice(cuts[-1])
        if rest is not None and rest.num_rows:
            yield from made(rest)

    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(run, schema)


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``flat[starts[p]:starts[p] + lengths[p]]`` over all picks; also where each ends."""
    sizes = lengths[picks]
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return flat[:0], ends
    return flat[np.arange(ends[-1]) + np.repeat(starts[picks] - (ends - sizes), sizes)], ends


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, 2 * SLICE_BYTES)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _powers, _inverses


def hashed_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, and the number of words up to each text's end.

    Words are runs of bytes other than ASCII white space; A-Z count as a-z if ``lower``. A word's
    hash is a polynomial over its bytes, taken from running sums, so no loop over words is needed.
    """
    texts = texts.cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)).astype(np.int64)
    total = int(ends[-1]) if len(ends) else 0
    if not total:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[0] + total]
    space = _SPACES[data]
    first = np.ones(total, bool)
    first[1:] = space[:-1]
    first[ends[:-1][ends[:-1] < total]] = True
    starts = np.flatnonzero(first & ~space)
    last = np.ones(total, bool)
    last[:-1] = first[1:] | space[1:]
    stops = np.flatnonzero(last & ~space) + 1
    powers, inverses = _tables(total + 1)
    values = _LOWER[data] if lower else data.astype(np.uint64)
    sums = np.zeros(total + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * powers[:total], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverses[starts]), np.searchsorted(starts, ends)
