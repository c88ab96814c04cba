"""Fingerprints, phrases and whitening against brute force on small tables, made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from text_builders import documents, prose, words_of
from xxhash import xxh64_intdigest

from quotehouse.llm import fingerprints, phrases, queries, whitening


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values, linked):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if group[i] != group[j] and linked(values[i], values[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("list_size", [4096, 6])  # small lists are dealt into blocks
def test_fingerprints_against_all_pairs(spark, monkeypatch, list_size):
    monkeypatch.setattr(fingerprints, "LIST_SIZE", list_size)
    chance, words = random.Random(3), words_of("abcdefgh", 300)
    texts = [None, "", " \n", "one", "One", "É é İ", "three  short\twords", "a " * 70_000]
    for _ in range(6):  # long texts of which each changes a word of the one before
        text = prose(chance, words, 400).split()
        for _ in range(12):
            texts.append(" ".join(text))
            text[chance.randrange(len(text))] = chance.choice(words)
    texts += texts[8:20] * 3
    prints = [plain_fingerprint(text) for text in texts]
    group = components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    got = {r.doc_id: r for r in fingerprints.near_fingerprints(documents(spark, texts)).collect()}
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component for i in range(len(texts))] == group
    assert 8 < len(set(group)) < len(set(prints))
    assert fingerprints.near_fingerprints(documents(spark, [])).count() == 0


def test_every_four_shared_bytes_meet_in_a_list(spark):
    # One bit differs in each of four bytes, in all 70 ways to choose them.
    ones = np.array([sum(1 << (8 * p + 3) for p in range(8) if chosen >> p & 1) for chosen in range(256) if chosen.bit_count() == 4], np.uint64)
    rows = spark.createDataFrame([(i, int(x)) for i, x in enumerate([0, *ones.view(np.int64)])], "id long, print long")
    lists = defaultdict(set)
    for row in fingerprints._lists(rows).collect():
        lists[row.node].add(row.id)
    assert set().union(*[members for members in lists.values() if 0 in members]) == set(range(71))


def plain_phrases(texts, langs, least, inside, best):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in zip(texts, langs):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    rows = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        parts = {(p[i:j]) for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * frequent[p] >= inside * count[p[i:j]]}
        found = []
        for phrase, a in frequent.items():
            if phrase not in parts:
                score, _, left, right = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            rows.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return rows


@pytest.mark.parametrize("room", [10**6, 50])  # little room: tables burst and are spilled
def test_phrases_against_plain_counts(spark, monkeypatch, room):
    monkeypatch.setattr(phrases, "ROOM", room)
    monkeypatch.setattr(phrases, "BURST", min(room, 100_000) // 5)
    chance, words = random.Random(8), ["New", "new", "york", "stock", "é", "字", "don't", "a.b", "x", ",", "\n", "\t", "  ", "!"]
    texts = [prose(chance, words, chance.randrange(60)) + " new york stock exchange" for _ in range(90)] + [None, "", "one", "a " * 3000]
    texts += texts[:5]
    langs = [chance.choice(["en", "de", "und", None]) for _ in texts]
    got = phrases.mine_phrases(documents(spark, texts, langs).repartition(3), least=5, best=40).collect()
    want = plain_phrases(texts, langs, 5, 80, 40)
    assert len(got) == len(want) > 60 and {tuple(row) for row in got} == want
    assert phrases.mine_phrases(documents(spark, [])).count() == 0


def test_whitening_against_a_dense_solution(spark, workdir):
    chance = np.random.default_rng(5)
    spread = chance.standard_normal((300, 12)) * np.linspace(0.9, 0.1, 12) + 0.5
    rows = [(i, [float(x) for x in row], i) for i, row in enumerate(spread.astype(np.float32))]
    rows += [(400 + i, rows[0][1], i) for i in range(50)]  # copies don't count
    rows += [(500, None, 0), (501, [None] * 12, 0), (502, [float("nan")] * 12, 0), (503, [float("inf")] * 12, 0), (504, [1.0], 0), (505, [], 0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").write.parquet(f"{workdir}/embeddings.parquet")
    got = {(r.vec_id, r.component): r for r in queries.whitened_vectors(spark, workdir).collect()}
    assert {i for i, _ in got} == {*range(300), *range(400, 450)} and len(got) == 4 * 350

    x = np.array([[int(np.floor(256 * float(v))) for v in row[1]] for row in rows[:350]])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for c in range(4):
        want = (x - sums / n) @ axes[:, -1 - c] / np.sqrt(values[-1 - c])
        found = np.array([got[row[0], c + 1].whitened for row in rows[:350]])
        assert np.abs(found * np.sign(found @ want) - want).max() < 1e-9
        assert got[0, c + 1].explained == pytest.approx(values[-1 - c] / values.sum())
    assert all(got[row[0], 1].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for row, v in zip(rows, x))
    assert got[0, 1].n == n == 300 and got[0, 1].identity_error < 1e-9


def test_whitening_without_variance(spark):
    def made(rows):
        return whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>"))

    assert made([]).count() == made([(1, [1, 2])]).count() == made([(1, [1, 2]), (2, [1, 2])]).count() == made([(1, []), (2, None)]).count() == 0
    line = made([(i, [i, 2 * i, 5]) for i in range(9)])
    assert {r.component for r in line.collect()} == {1} and line.agg(F.round(F.sum(F.col("whitened") ** 2), 6)).first()[0] == 9


def test_leading_eigenpairs_of_many_columns():
    chance = np.random.default_rng(1)
    parts = chance.standard_normal((2000, 300)) * np.arange(1, 301) ** -0.5
    matrix = parts.T @ parts
    calls = []

    def product(columns):
        calls.append(columns.shape[1])
        return matrix @ columns

    values, axes = whitening.leading_eigenpairs(product, 300, 4, np.trace(matrix))
    assert np.abs(matrix @ axes - axes * values).max() < 1e-13 * np.trace(matrix)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[:-5:-1]) and len(calls) < 60
