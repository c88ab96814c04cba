"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter n-gram is the product of its letters'
vectors, each rotated by its place; a text is the sum of its n-grams, and a language the sum of its
texts, each of length 1. A text gets the language whose prototype is nearest by cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.llm.text_batches import map_texts

DIMENSIONS = 1024
GRAM = 3
CODE_POINTS = 0x110000
GAP = 0  # stands for all between two words
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _alphabetic() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(CODE_POINTS)])


@lru_cache(maxsize=20_000)
def _letter_vector(point: int) -> np.ndarray:
    return np.random.default_rng([11, point]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def _gram_vectors(grams: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Vectors of n-grams, whose letters are digits to the base of the number of ``letters``."""
    base = len(letters)
    vectors = np.stack([_letter_vector(point) for point in letters.tolist()])
    bound = np.ones((len(grams), DIMENSIONS), np.int8)
    for place in range(GRAM):
        bound *= np.roll(vectors, place, axis=1)[grams // base ** (GRAM - 1 - place) % base]
    return bound.astype(np.float32)


def gram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, n-gram, times) of the whole texts in lower case, by row, and the letters in them.

    N-grams lie around a letter. The first of the letters is the gap between words.
    """
    parts = [text.lower() for text in texts.to_pylist()]
    points = np.frombuffer("\n".join(parts).encode("utf-32-le"), np.uint32)
    rows = np.repeat(np.arange(len(parts)), [len(part) + 1 for part in parts])[: len(points)]
    present = np.zeros(CODE_POINTS, bool)
    present[points] = True
    letters = np.concatenate([[GAP], np.flatnonzero(present & _alphabetic())])
    places = np.zeros(CODE_POINTS, np.int32)
    places[letters] = np.arange(len(letters))
    codes = places[points]
    used = codes > 0
    used[1:] |= codes[:-1] > 0  # one gap between words
    codes, rows = codes[used].astype(np.int64), rows[used]
    padded = np.concatenate([[0], codes, [0] * (GRAM - 2)])
    base = len(letters)
    keys = sum(padded[i : i + len(codes)] * base ** (GRAM - 1 - i) for i in range(GRAM))
    pairs = np.sort((rows * base**GRAM + keys)[codes > 0])
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)])
    return pairs[first] // base**GRAM, pairs[first] % base**GRAM, np.diff(first, append=len(pairs)), letters


def text_vectors(texts: pa.Array) -> np.ndarray:
    """A vector of length 1 for each text; zeros where it has no letter."""
    rows, grams, times, letters = gram_counts(texts)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row in range(len(texts)):
        a, b = np.searchsorted(rows, [row, row + 1])
        out[row] = times[a:b].astype(np.float32) @ _gram_vectors(grams[a:b], letters)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class Profiles:
    """Languages and their prototypes of length 1."""

    languages: list[str]
    prototypes: np.ndarray

    def cosines(self, texts: pa.Array) -> np.ndarray:
        """Cosine of each text with each prototype; 0 without a letter.

        A text's product with a prototype is the sum of its n-grams' products, so n-grams are
        compared once for all texts. Vectors of different n-grams are nearly orthogonal, which
        gives the text's length.
        """
        rows, grams, times, letters = gram_counts(texts)
        distinct, place = np.unique(grams, return_inverse=True)
        near = np.concatenate([_gram_vectors(part, letters) @ self.prototypes.T for part in np.array_split(distinct, len(distinct) // 4096 + 1)])
        dots = np.stack([np.bincount(rows, times * column[place], len(texts)) for column in near.T], axis=1)
        lengths = np.sqrt(DIMENSIONS * np.bincount(rows, times.astype(float) ** 2, len(texts)))
        return np.clip(dots / np.maximum(lengths, 1e-9)[:, None], 0, 1)


def _labelled(docs: DataFrame, text: str, language: str) -> DataFrame:
    return docs.select(F.col(language).alias("label"), F.col(text).alias("text")).where("label is not null")


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> Profiles:
    """Prototypes from all documents that have a language.

    Texts have their length as in :meth:`Profiles.cosines`, so n-grams are weighed before their vectors
    are made. Sums are made in Spark; one vector for each language comes to the driver.
    """
    rows = _labelled(docs, text, language)

    def make(texts: pa.Array, part: pa.RecordBatch) -> list:
        text_rows, grams, times, letters = gram_counts(texts)
        lengths = np.sqrt(DIMENSIONS * np.bincount(text_rows, times.astype(float) ** 2, len(texts)))
        # Whole numbers, so sums don't depend on their order.
        weights = np.rint(1e9 * times / lengths[text_rows])
        labels = np.array(part.column("label").to_pylist())
        _, first, label = np.unique(labels, return_index=True, return_inverse=True)
        distinct, place = np.unique(grams, return_inverse=True)
        table = np.bincount(label[text_rows] * len(distinct) + place, weights, len(first) * len(distinct)).reshape(len(first), -1)
        sums = np.zeros((len(first), DIMENSIONS))
        for at in range(0, len(distinct), 4096):
            sums += table[:, at : at + 4096] @ _gram_vectors(distinct[at : at + 4096], letters).astype(float)
        # The first text of each language carries the sum of all its texts here.
        vectors = dict(zip(first.tolist(), sums.astype(np.int64).tolist()))
        return [pa.array([vectors.get(i) for i in range(len(texts))], pa.list_(pa.int64()))]

    found = map_texts(rows, "text", T.StructType([T.StructField("vector", T.ArrayType(T.LongType()))]), make, ["label"])
    sums = found.select("label", F.posexplode("vector").alias("at", "x")).groupBy("label", "at").agg(F.sum("x").alias("x")).collect()
    languages = sorted({row.label for row in sums})
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for row in sums:
        prototypes[languages.index(row.label), row.at] = row.x
    lengths = np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return Profiles(languages, (prototypes / lengths).astype(np.float32))


def identify(docs: DataFrame, profiles: Profiles, text: str = "text", out: str = "lang_pred", score: str = "score", keep: list[str] | None = None) -> DataFrame:
    """Replace each whole text by its language and the cosine with that prototype (0 to 1).

    Null texts and texts without a letter get ``und`` and 0; so do all texts if nothing was learned.
    """

    def make(texts: pa.Array, _: pa.RecordBatch) -> list:
        if not profiles.languages:
            return [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array([0.0] * len(texts))]
        cosines = profiles.cosines(texts)
        lettered = np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()])
        best = cosines.argmax(axis=1)
        names = [profiles.languages[i] if ok else UNKNOWN for i, ok in zip(best.tolist(), lettered.tolist())]
        return [pa.array(names, pa.string()), pa.array(np.where(lettered, cosines.max(axis=1), 0.0), pa.float64())]

    return map_texts(docs, text, T.StructType([T.StructField(out, T.StringType()), T.StructField(score, T.DoubleType())]), make, keep)


def typical_likeness(docs: DataFrame, profiles: Profiles, text: str = "text", language: str = "lang") -> dict[str, float]:
    """Median cosine, to 4 places, of all of a language's labelled texts with its own prototype."""
    named = identify(_labelled(docs, text, language), profiles, "text", "found", "likeness", ["label"])
    # Rounded values are few, however many texts there are, and the median counts equal ones together.
    medians = named.where("found = label").groupBy("label").agg(F.median(F.round("likeness", 4)).alias("median"))
    return {row.label: row["median"] for row in medians.collect()}
