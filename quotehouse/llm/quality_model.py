"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

A document is a sparse vector x: a weight for each hashed word, one for each structure statistic and
one for each metadata value. Its logit is w0 + sum w_j x_j + sum of all pairwise interactions
<v_i, v_j> x_i x_j, which the identity sum_f ((sum_j v_jf x_j)^2 - sum_j v_jf^2 x_j^2) / 2 gives in
time linear in the number of weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.llm.sampling import bounded_sample
from quotehouse.llm.text_batches import hashed_words, map_texts, mix

WORD_BITS = 15
META_SLOTS = 256
RANK = 8

# Character groups whose shares of a text are structure statistics.
_GROUPS = {"upper": "[^A-ZÀ-ÖØ-Þ]", "digits": "[^0-9]", "stops": "[^.,;:!?]", "symbols": "[^#*$%&|<>@^~_=+/\\\\{}\\[\\]]", "lines": "[^\n]"}
STATISTICS = (*_GROUPS, "distinct", "repeats", "word_length", "length")
SIZE = (1 << WORD_BITS) + len(STATISTICS) + META_SLOTS


@dataclass
class Vectors:
    """Sparse rows: ``slots`` and ``weights`` of row i end at ``ends[i]``."""

    slots: np.ndarray
    weights: np.ndarray
    ends: np.ndarray


def vectors(texts: pa.Array, metadata: list[pa.Array] = ()) -> Vectors:
    """Features of whole texts: word weights have length 1 in all, statistics lie in 0 to 1."""
    n = len(texts)
    hashes, ends = hashed_words(texts)
    counts = np.diff(ends, prepend=0)
    rows = np.repeat(np.arange(n), counts)
    keys, times = np.unique(rows << WORD_BITS | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    word_rows, slots = keys >> WORD_BITS, keys & ((1 << WORD_BITS) - 1)
    weights = np.sqrt(times / np.maximum(counts, 1)[word_rows])

    chars = np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)
    stats = [pc.utf8_length(pc.replace_substring_regex(texts, f"{other}+", "")).to_numpy(zero_copy_only=False) / chars for other in _GROUPS.values()]
    same = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) > 1:
        same[2:] = np.cumsum((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
    some = np.maximum(counts, 1)
    stats += [np.bincount(word_rows, minlength=n) / some, np.diff(same[ends], prepend=0) / some]
    stats += [np.minimum(chars / some / 20, 1), np.log1p(chars) / 20]
    at = 1 << WORD_BITS
    all_rows = [word_rows, *([np.arange(n)] * (len(stats) + len(metadata)))]
    all_slots = [slots, *(np.full(n, at + k) for k in range(len(stats)))]
    all_weights = [weights, *stats]
    for k, column in enumerate(metadata):
        codes = column.cast(pa.string()).dictionary_encode(null_encoding="encode")
        values = np.array([int(mix(np.array([sum((b + 1) * 257**i for i, b in enumerate((v or "?").encode())) % 2**63 + k], np.uint64))[0]) % META_SLOTS for v in codes.dictionary.to_pylist()], np.int64)
        all_slots.append(at + len(stats) + values[codes.indices.to_numpy()])
        all_weights.append(np.full(n, 0.3))
    row = np.concatenate(all_rows)
    order = np.argsort(row, kind="stable")
    return Vectors(np.concatenate(all_slots)[order].astype(np.int32), np.concatenate(all_weights)[order].astype(np.float32), np.cumsum(np.bincount(row, minlength=n)))


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def logits(self, x: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Logit of each row, and its factor sums."""
        begins = np.concatenate([[0], x.ends[:-1]]).astype(np.int64)
        scaled = self.factors[x.slots] * x.weights[:, None]
        sums = np.add.reduceat(scaled, begins)
        squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), begins)
        return self.bias + np.add.reduceat(self.linear[x.slots] * x.weights, begins) + ((sums**2).sum(1) - squares) / 2, sums

    def scores(self, x: Vectors) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x)[0].astype(float), -30, 30)))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 12, rate: float = 0.1, shrink: float = 1e-5) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss; both labels weigh alike in all."""
    chance = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(SIZE, np.float32), chance.normal(0, 0.05, (SIZE, RANK)).astype(np.float32))
    if not len(rows):
        return model
    share = labels.mean()
    importance = np.where(labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    seen_linear, seen_factors, seen_bias = np.full(SIZE, 1e-6, np.float32), np.full((SIZE, RANK), 1e-6, np.float32), 1e-6
    for _ in range(passes):
        for some in np.array_split(chance.permutation(len(rows)), max(1, len(rows) // 64)):
            sizes = np.array([len(rows[i][0]) for i in some])
            x = Vectors(np.concatenate([rows[i][0] for i in some]), np.concatenate([rows[i][1] for i in some]), np.cumsum(sizes))
            logits, sums = model.logits(x)
            error = ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[some]) * importance[some] / len(some)).astype(np.float32)
            each = np.repeat(error, sizes) * x.weights
            slots, place = np.unique(x.slots, return_inverse=True)
            by_factor = each[:, None] * (np.repeat(sums, sizes, axis=0) - model.factors[x.slots] * x.weights[:, None])
            steps = np.stack([np.bincount(place, column, len(slots)) for column in (each, *by_factor.T)], axis=1).astype(np.float32)
            linear, factors = steps[:, 0] + shrink * model.linear[slots], steps[:, 1:] + shrink * model.factors[slots]
            seen_linear[slots] += linear**2
            seen_factors[slots] += factors**2
            seen_bias += float(error.sum()) ** 2
            model.linear[slots] -= rate * linear / np.sqrt(seen_linear[slots])
            model.factors[slots] -= rate * factors / np.sqrt(seen_factors[slots])
            model.bias -= rate * float(error.sum()) / np.sqrt(seen_bias)
    return model


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", metadata: list[str] = (), per_label: int = 3000) -> FactorisationMachine:
    """Fit on about ``per_label`` labelled documents of either label (0 and 1) at most.

    The sample's sparse vectors come to the driver; its bound is ``per_label``. Rows without a
    label or key take no part. With no labelled rows, every score is near 0.5.
    """
    sample = F.broadcast(bounded_sample(labels, key, label, per_label))
    rows = docs.withColumn("key", F.col(key)).join(sample, "key").select("label", F.col(text).alias("text"), *[F.col(c).alias(f"m{i}") for i, c in enumerate(metadata)])
    fields = [T.StructField("slots", T.BinaryType()), T.StructField("weights", T.BinaryType())]

    def make(texts: pa.Array, part: pa.RecordBatch) -> list:
        x = vectors(texts, [part.column(f"m{i}") for i in range(len(metadata))])
        begins = [0, *x.ends[:-1].tolist()]
        return [pa.array([column[a:b].tobytes() for a, b in zip(begins, x.ends.tolist())], pa.binary()) for column in (x.slots, x.weights)]

    got = map_texts(rows, "text", T.StructType(fields), make, ["label", *(f"m{i}" for i in range(len(metadata)))]).select("label", "slots", "weights").toArrow()
    found = sorted(zip(*(got.column(c).to_pylist() for c in ("slots", "weights", "label"))))  # in one order, whatever the partitions
    return train([(np.frombuffer(s, np.int32), np.frombuffer(w, np.float32)) for s, w, _ in found], np.array([y for _, _, y in found], float))


def score(docs: DataFrame, model: FactorisationMachine, text: str = "text", metadata: list[str] = (), out: str = "score", keep: list[str] | None = None) -> DataFrame:
    """Replace each whole text by its score from 0 to 1; null texts count as empty."""
    kept = [c for c in (docs.columns if keep is None else keep) if c != text and c.lower() != out.lower()]
    named = docs.select(*kept, F.col(text).alias("__words"), *[F.col(c).alias(f"__m{i}") for i, c in enumerate(metadata)])

    def make(texts: pa.Array, part: pa.RecordBatch) -> list:
        return [pa.array(model.scores(vectors(texts, [part.column(f"__m{i}") for i in range(len(metadata))])), pa.float64())]

    return map_texts(named, "__words", T.StructType([T.StructField(out, T.DoubleType())]), make).select(*kept, out)
