"""License notices in texts by diagonal voting, on built-in functions alone.

All rolling word three-grams of a text are matched with those of known notices. A match at word i of
the text and word j of a notice votes for diagonal i - j; an exact phrase fills its diagonal, and a
notice with small edits fills neighbouring ones, which are merged before its span is judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotehouse.session import new_run_folder

GRAM = 3
SLACK = 3
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Exact phrases and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Wordings of notices, found with small edits too.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "licensed under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "creative-commons",
}


def _words(text: Column) -> Column:
    """Lower-case words. Only the Kelvin sign has an ASCII letter as its lower case; it stays apart."""
    return F.array_remove(F.split(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ"))), WORD_GAP), "")


def _grams(words: str) -> Column:
    """Hashes of all rolling three-grams of a column of words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - GRAM + 1, F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, GRAM))))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(template, label, exact, length, tpos, h) for every three-gram of the templates."""
    known = [(text, label, exact) for group, exact in ((phrases, True), (notices, False)) for text, label in group.items()]
    if any(len(text.split()) < GRAM for text, _, _ in known):
        raise ValueError(f"templates need {GRAM} words")
    rows = [F.struct(F.lit(i).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(exact).alias("exact")) for i, (text, label, exact) in enumerate(known)]
    table = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", _words(F.col("text")))
    return table.select("template", "label", "exact", F.size("words").alias("length"), F.posexplode(_grams("words")).alias("tpos", "h"))


def scan_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, share: float = 0.75
) -> DataFrame:
    """One row per document: key, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of exact phrases, first_word and last_word are the smallest and
    largest of them (null without any). ``labels`` adds those of notices of which at least ``share``
    is there; ``score`` is the largest such share, 1 for a phrase. Null and empty texts have no
    words. Keys must not be null; repeated rows of a key are scanned as often and give one row each.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "license-scan")
    templates = _templates(spark, phrases, notices)
    wanted = F.array(*[F.lit(row.h) for row in templates.select("h").distinct().collect()])  # bounded by the templates

    words = docs.select(F.col(key).alias("id"), _words(F.col(text)).alias("words")).withColumn("grams", _grams("words"))
    placed = F.transform("grams", lambda h, i: F.struct(h.alias("h"), i.alias("pos")))
    hits = F.when(F.arrays_overlap("grams", wanted), F.filter(placed, lambda x: F.array_contains(wanted, x.h)))
    words.select("id", F.size("words").cast("long").alias("n_words"), hits.alias("hits")).write.parquet(f"{folder}/hits")
    rows = spark.read.parquet(f"{folder}/hits")

    votes = rows.where("hits is not null").select("id", F.inline("hits")).distinct().join(F.broadcast(templates), "h")
    diagonals = votes.groupBy("id", "template", "label", "exact", "length", (F.col("pos") - F.col("tpos")).alias("diagonal")).agg(F.collect_set("tpos").alias("matched"))
    full = F.size("matched") == F.col("length") - GRAM + 1
    places = diagonals.where(F.col("exact") & full).select("id", "label", F.lit(True).alias("base"), F.col("diagonal").cast("long").alias("place"), F.lit(1.0).alias("share"))

    along = Window.partitionBy("id", "template").orderBy("diagonal")
    near = diagonals.where("not exact").withColumn("new", F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SLACK, F.lit(True)).cast("int"))
    near = near.withColumn("span", F.sum("new").over(along)).groupBy("id", "template", "label", "length", "span").agg(F.flatten(F.collect_list("matched")).alias("matched"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("matched", lambda t: F.sequence(t, t + GRAM - 1)))))
    spans = near.withColumn("share", covered / F.col("length")).where(F.col("share") >= share)
    spans = spans.select("id", "label", F.lit(False).alias("base"), F.lit(None).cast("long").alias("place"), "share")

    labels = places.union(spans).groupBy("id").agg(
        F.count("place").alias("n_base"),
        F.min("place").alias("first_word"),
        F.max("place").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    out = rows.select("id", "n_words").join(labels, "id", "left").na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    return out.withColumnRenamed("id", key)
