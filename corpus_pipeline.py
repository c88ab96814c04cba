"""From raw documents to token ids: rules, language, near duplicates, mixture, SentencePiece.

Each stage takes (spark, docs, folder of tables) and works on all that its predecessor kept. ``run``
writes each result as Parquet and reads it again, so a lost executor never costs earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm import language_id, mixing, near_duplicates, quality_rules, sentence_pieces
from quotehouse.llm.queries import DOMAIN_TARGETS, labelled_domains, tokenizer_file
from quotehouse.session import new_run_folder

# A text is in a language if it is at least this much as like it as that language's texts usually are.
LEAST_LIKENESS = 0.5


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rejected = quality_rules.apply_quality_rules(docs).where("not kept")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus is labelled with."""
    profiles = language_id.fit(docs)
    named = language_id.identify(docs.withColumn("_body", F.col("text")), profiles, "_body", "_language", "_likeness")
    known = F.lit(False)
    for language, likeness in language_id.typical_likeness(docs, profiles).items():
        known |= (F.col("_language") == language) & (F.col("_likeness") >= LEAST_LIKENESS * likeness)
    return named.where(known).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest number, of each group of near-equal texts."""
    rejected = near_duplicates.near_duplicates(docs).where("doc_id != component")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target shares of clean, poor and toxic text ask for."""
    labels = labelled_domains(spark.read.parquet(f"{folder}/labels.parquet"))
    return mixing.mix(docs, mixing.fit_rates(docs, labels, DOMAIN_TARGETS))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (packed 32-bit integers), with its language and source."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        encoded = sentence_pieces.encode(docs, file.read(), keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("language identification", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing to target weights", mix_domains),
    ("SentencePiece ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
