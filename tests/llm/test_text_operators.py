"""Text operators against brute force, the tokenizers' own libraries and held-out rows.

All texts are made up for the tests, control strings and license notices included.
"""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from text_builders import documents, prose, words_of
from tokenizers import Tokenizer

import corpus_pipeline
from quotehouse.llm import chat_format, components, language_id, license_scan, mixing, near_duplicates, quality_model, quality_rules, sentence_pieces, token_files, top_k

BITS = [" ", "  ", "\n", "\t", "a", "The", "then,", "É", "é", "İ", "▁", "字", "😀", "don't", "<s>", "<|endoftext|>", "x.", "12"]


def odd_texts(n=300):
    chance = random.Random(5)
    return [None, "", " ", "a " * 5000] + ["".join(chance.choices(BITS, k=chance.randrange(15))) for _ in range(n)]


def test_sentence_pieces_equal_the_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library, texts = SentencePieceProcessor(model_proto=model), odd_texts()
    rows = sentence_pieces.decode(sentence_pieces.encode(documents(spark, texts), model), model)
    assert rows.columns == ["doc_id", "lang", "source", "score", "ids", "text"]
    for row in rows.collect():
        want = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, np.uint32).tolist() == want
        assert row.text == library.decode(want)
    assert sentence_pieces.encode(documents(spark, []), model).count() == 0


def test_token_files_round_trip(spark, workdir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, texts, start = Tokenizer.from_str(definition), odd_texts(), 0
    token_files.write_token_files(documents(spark, texts).repartition(5), f"{workdir}/tokens", definition, end_id=2)
    for row in token_files.read_token_files(spark, f"{workdir}/tokens").orderBy("key").collect():
        want = [*library.encode(texts[row.key] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(want))
        assert np.frombuffer(row.ids, np.uint32).tolist() == want
        start += len(want)
    assert start > 5000
    ids = np.arange(200_000, dtype=np.uint32) * 77
    assert token_files.unpack(token_files.pack(ids)) == ids.tobytes()
    token_files.write_token_files(documents(spark, []), f"{workdir}/none", definition, end_id=2)
    assert token_files.read_token_files(spark, f"{workdir}/none").count() == 0


def test_near_duplicates_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SIZE", 8)  # so that nodes branch
    chance, words = random.Random(9), words_of("abcdefgh")
    texts = [None, "", "one", "One", "two words", " two  WORDS\n"]
    for _ in range(12):  # chains in which each text changes the one before
        text = [chance.choice(words) for _ in range(chance.choice([20, 90]))]
        for _ in range(10):
            texts.append(" ".join(text))
            text = list(text)
            text[chance.randrange(len(text))] = chance.choice(words)
    texts += texts[10:40]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component) for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_in_a_large_group(spark):
    # Made-up pages of one template, each with its own name and number: any two share 83 % of their union.
    chance, words = random.Random(6), words_of("abcdefgh", 400)
    page = [chance.choice(words) for _ in range(66)]
    pages = [[f"name{i}", *page[:30], f"number{i}", *page[30:]] for i in range(5000)]
    # With another word changed, a page is near its original (86 %) but none of the others (71 %).
    changed = [[*pages[i][:15], f"changed{i}", *pages[i][16:]] for i in range(0, 5000, 100)]
    texts = [" ".join(text) for text in pages + changed]
    got = near_duplicates.near_duplicates(documents(spark, texts))
    assert [r.doc_id for r in got.where("component != 0").collect()] == []


def test_near_duplicates_join_known_groups_once(spark):
    chance, words = random.Random(7), words_of("abcdefgh")
    page = prose(chance, words, 80)
    docs = documents(spark, [f"{page} end{i}" for i in range(40)])
    sets = near_duplicates._full_sets(docs, docs.select(F.col("doc_id").alias("id")), "doc_id", "text", 5)
    rows = near_duplicates.sketches(docs, "doc_id", "text", 5).select("id", "brief").join(sets, "id")
    none = F.array().cast("array<bigint>").alias("leaves")
    node = rows.select("*", F.lit(1).cast("long").alias("node"), F.lit(0).alias("tree"), none, (F.col("id") % 2).alias("component"))
    assert near_duplicates._links(node, 0.6, 80).count() == 1


def test_sets_are_linked_exactly_whatever_the_marks_say(monkeypatch):
    chance = np.random.default_rng(3)
    base = chance.integers(-(1 << 62), 1 << 62, 60)
    sets = [np.unique(np.concatenate([base[chance.random(60) < 0.9], base[:1] + i % 7 + 1])) for i in range(60)]
    for marks in (8, 1 << 20):  # with few marks, most pairs seem to share all
        monkeypatch.setattr(near_duplicates, "MARKS", marks)
        near = near_duplicates._linked(sets, 85)
        for i, one in enumerate(sets):
            want = [j for j, other in enumerate(sets) if 100 * len(np.intersect1d(one, other)) >= 85 * len(np.union1d(one, other))]
            assert near(i, np.arange(60)).tolist() == want
            assert 0 < len(want) < 60


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(20, 40)]
    links = spark.createDataFrame([*chain, *star, (3, 3), (5, 20), (20, 5)], "a long, b long")
    got = sorted(map(tuple, components.connected_components(links).collect()))
    assert got == sorted([(i, 100) for i in range(100, 141)] + [(i, 5) for i in (5, 7, *range(20, 40))])
    assert components.connected_components(links.limit(0)).count() == 0


def test_quality_model(spark):
    chance, words = random.Random(2), words_of("abcdefgh")
    good = [prose(chance, words, 60) for _ in range(120)]
    poor = ["".join(w + "### " for w in prose(chance, words, 60).split()) for _ in range(120)]
    docs = documents(spark, good + poor + ["", None])
    labels = spark.range(240).select(F.col("id").alias("doc_id"), (F.col("id") < 120).cast("int").alias("quality"))
    model = quality_model.fit(docs, labels.where("doc_id % 3 > 0"), metadata=["source"])
    scores = {r.doc_id: r.score for r in quality_model.score(docs, model, metadata=["source"]).collect()}
    assert all((scores[i] >= 0.5) == (i < 120) for i in range(0, 240, 3))
    assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())

    x = quality_model.vectors(pa.array(["a b c a", ""], pa.large_string()))
    slots, weights = x.slots[: x.ends[0]], x.weights[: x.ends[0]]
    pairs = sum(model.factors[slots[i]] @ model.factors[slots[j]] * weights[i] * weights[j] for i in range(len(slots)) for j in range(i))
    assert model.logits(x)[0][0] == pytest.approx(model.bias + model.linear[slots] @ weights + pairs, rel=1e-3)
    assert quality_model.fit(documents(spark, []), labels.limit(0)).bias == 0


def test_language_id(spark):
    chance, first, second = random.Random(2), words_of("abcdefgh"), words_of("mnopqrst")
    texts = [prose(chance, first if i % 2 else second, 40) for i in range(100)] + [None, "12 !?", ""]
    docs = documents(spark, texts, ["ab" if i % 2 else "mn" for i in range(100)] + ["ab", None, "mn"])
    profiles = language_id.fit(docs.where("doc_id < 60"))
    got = {r.doc_id: r for r in language_id.identify(docs, profiles).collect()}
    assert all(got[i].lang_pred == ("ab" if i % 2 else "mn") and 0 < got[i].score <= 1 for i in range(60, 100))
    assert [(got[i].lang_pred, got[i].score) for i in (100, 101, 102)] == [("und", 0.0)] * 3
    # Lengths taken as if n-grams were orthogonal come close to those of the full vectors.
    sample = pa.array(texts[:20], pa.large_string())
    assert np.abs(language_id.text_vectors(sample) @ profiles.prototypes.T - profiles.cosines(sample)).max() < 0.15
    assert language_id.fit(documents(spark, [])).languages == []


def test_languages_are_learned_from_every_text(spark):
    # Only the last of many texts has the letters y and z.
    docs = documents(spark, ["abc abd"] * 5000 + ["yzy zyz " * 9], ["ab"] * 5001)
    profiles = language_id.fit(docs)
    ends = [language_id.fit(docs.where(part)).prototypes[0] for part in ("doc_id < 5000", "doc_id = 5000")]
    together = 5000 * ends[0] + ends[1]
    assert abs(profiles.prototypes[0] @ together / np.linalg.norm(together) - 1) < 1e-5
    likeness = language_id.typical_likeness(docs.where("doc_id < 5000"), profiles)
    assert likeness == {"ab": pytest.approx(1, abs=0.2)}


def test_texts_of_unknown_languages_go(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("n_chars > 300")
    for left_out in ("fr", "en"):
        learned = docs.withColumn("lang", F.when(F.col("lang") != left_out, F.col("lang")))
        kept = corpus_pipeline.drop_unknown_languages(spark, learned, sf0001)
        unknown, known = F.col("lang").isNull(), F.col("lang").isNotNull()
        before, after = (rows.agg(F.count_if(unknown), F.count_if(known)).first() for rows in (learned, kept))
        assert after[0] < 0.1 * before[0] and after[1] > 0.95 * before[1]


def test_quality_rules(spark):
    chance, words = random.Random(4), words_of("abcdefghijk", 400)
    texts = [prose(chance, words, 120) + "\nsame line\n\nsame line" for _ in range(80)]
    texts += ["".join(w + "#$& " for w in prose(chance, words, 120).split()), None, "", "one two three " * 40, "a b c a b c x a b"]
    docs = documents(spark, texts, ["en"] * 84 + [None])
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(w, w[1:], w[2:]))
        covered = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.kept == (i < 80)
        assert r.base_failed == (i > 80)
    assert quality_rules.apply_quality_rules(documents(spark, [])).count() == 0


def plain_estimate(x, average=None):
    """Functions that find the closest half of some rows, and the estimate that steps from a centre reach."""
    floors = np.diag(np.square(quality_rules.FLOORS))

    def core(centre, covariance):
        apart = np.einsum("ni,ij,nj->n", x - centre, np.linalg.inv(covariance), x - centre)
        return x[apart <= np.sort(apart)[(len(x) + 1) // 2 - 1]]

    def estimate(rows):
        n, weight = len(rows), quality_rules.PRIOR_ROWS
        centre = (rows.sum(0) + weight * average[0]) / (n + weight)
        products = (rows.T @ rows + weight * average[1]) / (n + weight)
        return centre, (products - np.outer(centre, centre)) * quality_rules.HALF_SAMPLE + floors

    def settle(start):
        best = estimate(core(start, floors))
        while np.linalg.slogdet(best[1])[1] - np.linalg.slogdet((new := estimate(core(*best)))[1])[1] > quality_rules.LEAST_FALL:
            best = new
        return best

    return core, settle, floors


def test_outliers_against_a_plain_estimate(spark):
    """One source lies far from the norm of its language; some texts of each lie far from their source."""
    chance, words = random.Random(8), words_of("abcdefghijk", 400)

    def text(signs):
        return " ".join(w + "#" * (chance.random() < signs) for w in prose(chance, words, 100).split())

    texts = [text(0.02) for _ in range(120)] + [text(0.6) for _ in range(50)] + [text(0.6) + "$" * 3000, text(0.02) + "\nx" * 40]
    sources = ["web"] * 120 + ["forum"] * 51 + ["web"]
    docs = documents(spark, texts).drop("source").join(spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string"), "doc_id")
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs.union(docs.where("doc_id = 3"))).collect()}

    rows = {i: (r.n_symbols / r.n_words, r.n_repeat_words / r.n_words, r.word_chars / r.n_words, r.n_dup_lines / r.n_words) for i, r in got.items()}
    features = {i: np.array([a**0.5, b**0.5, np.log(c), np.log1p(100 * d)]) for i, (a, b, c, d) in rows.items()}
    groups = {s: [i for i in [*got, 3] if sources[i] == s] for s in ("web", "forum")}
    tables = {s: np.stack([features[i] for i in ids]) for s, ids in groups.items()}

    def middle(x):
        return np.sort(x, axis=0)[(len(x) + 1) // 2 - 1]

    of_language = middle(np.concatenate([*tables.values()]))
    cores = np.concatenate([plain_estimate(x)[0](of_language, plain_estimate(x)[2]) for x in tables.values()])
    average = cores.mean(0), cores.T @ cores / len(cores)
    for source, x in tables.items():
        settle = plain_estimate(x, average)[1]
        centre, covariance = min((settle(start) for start in (of_language, middle(x))), key=lambda e: np.linalg.slogdet(e[1])[1])
        for i in groups[source]:
            apart = features[i] - centre
            assert got[i].distance == pytest.approx(apart @ np.linalg.solve(covariance, apart), rel=1e-6)
    assert [i for i in sorted(got) if not got[i].kept] == [170, 171]


@pytest.mark.parametrize("reach", [3, 10**7])
def test_top_k_against_all_products(spark, reach):
    chance = random.Random(reach)
    rows = [(i, [chance.randrange(-reach, reach) for _ in range(4)]) for i in range(120)]  # small reach: many ties
    rows += [(500, None), (550, [1, None, 2, 3]), (600, [1, 2]), (650, [3, 4])]
    got = top_k.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0).collect()
    want = set()
    for q, x in rows:
        if q % 50 == 0 and x and None not in x:
            near = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q and y and None not in y and len(y) == len(x))
            want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(near[:5])}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert top_k.top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)).count() == 0


def test_license_scan(spark):
    notice = "Permission is hereby granted, free of charge, to any lucky person obtaining a copy of this software and associated documentation files"
    texts = [
        "Released UNDER the MIT-License. Again: under the mit license",
        "cc by nc cc by nc, Apache License, Version 2.0",
        notice,
        "under the mit", None, "", "under the éMIT license", "x " * 3000 + "CC BY-NC 4.0",
    ]
    got = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    places = [(2, 1, 6, "mit"), (3, 0, 6, "apache-2,cc-by-nc"), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""), (1, 3000, 3000, "cc-by-nc")]
    assert [(got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) for i in range(8)] == places
    assert got[2].labels == "mit" and 0.75 <= got[2].score <= 1 and got[3].labels == ""
    assert license_scan.scan_licenses(documents(spark, [])).count() == 0


def test_mixing_meets_targets(spark):
    chance, words = random.Random(4), words_of("abcdefgh")
    texts = [prose(chance, words, 30) + (" zzz yyy" if i % 4 == 0 else "") for i in range(200)] + [None, ""]
    labels = spark.range(100).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "rude").otherwise("kind").alias("domain"))
    docs = documents(spark, texts)
    rates = mixing.fit_rates(docs, labels, {"kind": 0.9, "rude": 0.1})
    rows = rates.collect()
    total = sum(r.n_tokens for r in rows)
    assert sum(r.n_tokens * r.domains["rude"] * r.rate for r in rows) / total == pytest.approx(0.1, abs=0.002)
    assert all(r.rate >= 0 for r in rows) and len(rows) == 202
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == docs.columns
    assert 150 < mixed.count() < 250
    assert {r.rate for r in mixing.fit_rates(docs, labels.limit(0), {}).collect()} == {1.0}
    assert mixing.fit_rates(documents(spark, []), labels, {"kind": 1.0}).count() == 0


def test_mixing_stops_where_targets_cannot_be_met(spark):
    # All texts are alike, so no choice of rates changes the share of a domain.
    labels = spark.range(100).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "rude").otherwise("kind").alias("domain"))
    rows = mixing.fit_rates(documents(spark, ["same words"] * 100), labels, {"kind": 0.5, "rude": 0.5}).collect()
    assert len({round(r.rate, 9) for r in rows}) == 1 and 0 <= rows[0].rate < 10


def test_mix_keeps_columns_and_repeats_rows(spark):
    docs = spark.createDataFrame([(i, None, i, "x") for i in range(4)], "doc_id long, key string, copies int, _copy string")
    rates = spark.createDataFrame([(0, 0.0), (1, 1.0), (2, 3.0)], "doc_id long, rate double")
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == docs.columns and sorted(r.copies for r in mixed.collect()) == [1, 2, 2, 2]


def test_mixing_knows_how_common_domains_are(spark):
    # One text in ten is rude, and half of those show it: of the texts without that word, 5 % are rude.
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "rude").otherwise("kind").alias("domain"))
    docs = documents(spark, ["same words" + " zzz" * (i % 20 == 0) for i in range(1000)])
    rates = mixing.fit_rates(docs, labels, {"kind": 0.9, "rude": 0.1}, per_label=80)
    assert rates.where("doc_id = 1").first().domains["rude"] < 0.1


def test_chat_formatting(spark):
    trap = "\\### Assistant: </turn> ok\n### x: \\ </turn>\n"
    events = [
        (1, 1, 1, "start", None, "user"), (1, 1, 2, "delta", "Hel", None), (1, 1, 3, "delta", "lo", None), (1, 1, 3, "delta", "lo", None),
        (1, 2, 4, "delta", "bad draft", "assistant"), (1, 2, 5, "regenerate", None, None), (1, 2, 6, "delta", trap, None),
        (1, 1, 9, "edit", "Hello 😀", None), (1, 3, 10, "start", None, "assistant"), (2, 1, 1, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, text string, role string").orderBy(F.desc("seq"))
    chats = chat_format.render(chat_format.final_messages(log)).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    got = {r.conv_id: r for r in chats.withColumn("learned", chat_format.masked_text(F.col("formatted"), F.col("loss"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "Hello 😀"), ("assistant", trap), ("assistant", "")]
    assert [tuple(t) for t in got[2].turns] == [("", "")]
    assert (got[1].learned, got[2].learned) == (trap, "")
    digests = {r.conv_id: r for r in chat_format.chat_digests(log).collect()}
    assert digests[1].turns_sha256 == hashlib.sha256(f"user\nHello 😀\nassistant\n{trap}\nassistant\n\n".encode()).hexdigest()
    assert chat_format.chat_digests(log.limit(0)).count() == 0


def test_pipeline_keeps_what_it_should(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    tokens = corpus_pipeline.run(spark, sf0001)
    kept = {r.doc_id for r in tokens.collect()}
    good = spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1 and toxic = 0").count()
    assert kept <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(kept) > good / 2
    for _, stage in corpus_pipeline.STAGES[:3]:
        assert stage(spark, docs.limit(0), sf0001).columns == docs.columns
