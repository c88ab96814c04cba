"""The operators applied to a folder of tables, whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm import (
    fingerprints,
    language_id,
    license_scan,
    mixing,
    near_duplicates,
    phrases,
    quality_model,
    quality_rules,
    sentence_pieces,
    token_files,
    top_k,
    whitening,
)
from quotehouse.session import new_run_folder

DOMAIN_TARGETS = {"clean": 0.97, "poor": 0.02, "toxic": 0.01}


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _part(parts: int) -> Column:
    """A document's fold, from its number alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labelled_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain): poor, toxic or clean by the labelled quality and toxicity."""
    domain = F.when(F.col("quality") == 0, "poor").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should appear for clean, poor and toxic text to meet their shares."""
    return mixing.fit_rates(_read(spark, folder, "documents"), labelled_domains(_read(spark, folder, "labels")), DOMAIN_TARGETS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of the labels is held out to measure accuracy."""
    docs, held_out = _read(spark, folder, "documents"), _part(3) == 1
    model = quality_model.fit(docs, _read(spark, folder, "labels").where(~held_out))
    scored = quality_model.score(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    ids = sentence_pieces.encode(_read(spark, folder, "documents"), model, keep=["doc_id"])
    decoded = sentence_pieces.decode(ids, model)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-equal texts that each document belongs to, and the one that would stay."""
    found = near_duplicates.near_duplicates(_read(spark, folder, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold is held out to measure accuracy."""
    docs, held_out = _read(spark, folder, "documents"), _part(5) == 0
    profiles = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, profiles, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    found = quality_rules.apply_quality_rules(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def _whole_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Finite vectors as whole numbers, in units of 1/256."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = _read(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & finite)
    return vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, of every fiftieth vector."""
    return top_k.top_k(_whole_vectors(spark, folder), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place along the four leading components of all vectors, each with variance 1."""
    return whitening.whiten(_whole_vectors(spark, folder)).withColumn("deviation", F.col("deviation").cast("long"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(_read(spark, folder, "documents"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to token files, read them back and give each document's place and checksum."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = f"{new_run_folder(spark, 'token-files')}/tokens"
    token_files.write_token_files(_read(spark, folder, "documents"), path, definition, end_id=2)
    return token_files.read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of texts with nearly the same one."""
    found = fingerprints.near_fingerprints(_read(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language."""
    return phrases.mine_phrases(_read(spark, folder, "documents"))
