"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

For each language and source, a minimum covariance determinant estimate finds the centre and spread
of the half of documents that lie closest together: concentration steps from two starts, repeated
until no determinant falls any further. Documents whose squared Mahalanobis distance from the better
estimate passes a chi-square limit are rejected. All of it runs on built-in functions: texts are read
once, and the steps aggregate a narrow table.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.session import new_run_folder

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

FEATURES = ("symbols", "repeats", "word_length", "dup_lines")
# Spread added to each feature, so that a corpus without any symbols doesn't condemn the first one.
FLOORS = (0.1, 0.15, 0.1, 0.4)
OUTLIER_LIMIT = 33.4  # chi-square with four degrees of freedom, exceeded once in a million
HALF_SAMPLE = 2.11  # covariance of four normal features against that of their closest half
LEAST_FALL = 1e-3  # of a determinant's logarithm, for another step
PRIOR_ROWS = 30.0
GROUP = ["_lang", "_source"]
CENTRE = [f"s{i}" for i in range(len(FEATURES))]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    Words are parted by ASCII white space. Null and empty texts have zeros. Columns of these names
    are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn("_words", F.array_remove(F.split(body, WORD_GAP), "")).withColumn("_lines", lines)
    docs = docs.withColumn(
        "_windows",  # hashes of all three-word windows
        F.transform(
            F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)),
        ),
    )
    placed = F.sort_array(F.transform("_windows", lambda value, i: F.struct(value.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    found = F.filter("_placed", lambda x, i: (x.h == F.get("_placed", i - 1).h) | (x.h == F.get("_placed", i + 1).h))
    covered = F.aggregate(
        F.sort_array(F.transform(found, lambda x: x.i)),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda seen, i: F.struct((seen["n"] + F.least(i - seen["last"], F.lit(3))).alias("n"), i.alias("last")),
        lambda seen: seen["n"],
    )
    return docs.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.when(F.col("_placed").isNull(), 0).otherwise(covered).cast("long"),
        }
    ).drop("_words", "_lines", "_windows", "_placed")


def _features() -> dict[str, Column]:
    """Transformed statistics that are near normal in prose and don't grow with a text's length."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "word_length": F.log(F.greatest(F.col("word_chars") / words, F.lit(1.0))),
        "dup_lines": F.log1p(100 * F.col("n_dup_lines") / words),
    }


def _stored(table: DataFrame, path: str) -> DataFrame:
    """Write a small table in few files, so that Spark sees how small it is and broadcasts it.

    Rows of one large source then stay where they are, instead of meeting in one task.
    """
    table.repartition(4).write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _starts(rows: DataFrame) -> DataFrame:
    """First estimates of every group: around the medians of its language, and around its own."""

    def medians(*keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.percentile_approx(c, 0.5, 2000).alias(f"s{i}") for i, c in enumerate(FEATURES)])

    of_language = rows.select(*GROUP).distinct().join(medians("_lang"), "_lang").withColumn("start", F.lit(0))
    scales = {f"k{i}{j}": F.lit(1 / FLOORS[i] if i == j else 0.0) for i in range(len(FEATURES)) for j in range(i + 1)}
    return of_language.unionByName(medians(*GROUP).withColumn("start", F.lit(1))).withColumns(scales)


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from each estimate of the row's group."""
    out = rows.join(estimates, GROUP)
    apart = [F.col(name) - F.col(f"s{i}") for i, name in enumerate(FEATURES)]
    scaled = [sum(F.col(f"k{i}{j}") * apart[j] for j in range(i + 1)) for i in range(len(FEATURES))]
    out = out.withColumn("distance", sum(value * value for value in scaled))
    return out.drop(*[c for c in out.columns if c[0] in "sk" and c[1:].isdigit()])


def _core_moments(rows: DataFrame, estimates: DataFrame, path: str) -> DataFrame:
    """Number, sums and sums of products of the half of each group that lies closest to an estimate."""
    keys = [*GROUP, "start"]
    cuts = _distances(rows, estimates).groupBy(*keys).agg(F.percentile_approx("distance", 0.5, 2000).alias("cut"))
    core = _distances(rows, _stored(estimates.join(cuts, keys), path)).where("distance <= cut")
    sums = {"n": F.count("*").cast("double")}
    for i, a in enumerate(FEATURES):
        sums[f"s{i}"] = F.sum(a)
        sums |= {f"s{i}{j}": F.sum(F.col(a) * F.col(FEATURES[j])) for j in range(i + 1)}
    return core.groupBy(*keys).agg(*[value.alias(name) for name, value in sums.items()])


def _language_means(moments: DataFrame) -> DataFrame:
    """Moments of one average core row of each language."""
    names = [c for c in moments.columns if c not in (*GROUP, "start")]
    return moments.where("start = 0").groupBy("_lang").agg(*[(F.sum(c) / F.sum("n")).alias(f"w_{c}") for c in names])


def _estimates(moments: DataFrame, average: DataFrame) -> DataFrame:
    """Centre s, inverse k of the covariance's Cholesky factor and ``log_det``, the logarithm of its determinant.

    Every group also counts ``PRIOR_ROWS`` average core rows of its language, so that small groups
    have an estimate too.
    """
    names = [c for c in moments.columns if c not in (*GROUP, "start")]
    total = F.col("n") + PRIOR_ROWS
    out = moments.join(average, "_lang")
    out = out.select(*GROUP, "start", *[((F.col(c) + PRIOR_ROWS * F.col(f"w_{c}")) / total).alias(c) for c in names])
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            value = (F.col(f"s{i}{j}") - F.col(f"s{i}") * F.col(f"s{j}")) * HALF_SAMPLE + (FLOORS[i] ** 2 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l{j}{j}"))
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            value = F.lit(1.0) if i == j else -sum(F.col(f"l{i}{k}") * F.col(f"k{k}{j}") for k in range(j, i))
            out = out.withColumn(f"k{i}{j}", value / F.col(f"l{i}{i}"))
    log_det = -2 * sum(F.log(f"k{i}{i}") for i in range(len(FEATURES)))
    return out.withColumn("log_det", log_det).select(*GROUP, "start", *[c for c in out.columns if c in CENTRE or c[0] == "k"], "log_det")


def _smallest_determinants(rows: DataFrame, folder: str) -> DataFrame:
    """Per group the estimate with the smallest determinant that concentration steps reach.

    A group takes part in further steps as long as its determinant falls by more than ``LEAST_FALL``.
    """
    spark, keys = rows.sparkSession, [*GROUP, "start"]
    moments = _stored(_core_moments(rows, _stored(_starts(rows), f"{folder}/starts"), f"{folder}/cuts-0"), f"{folder}/moments")
    average = _stored(_language_means(moments), f"{folder}/average")
    found = _estimates(moments, average).withColumn("before", F.lit(float("inf")))
    for step in count():
        found = _stored(found, f"{folder}/estimates/step={step}")
        moving = found.where(F.col("before") - F.col("log_det") > LEAST_FALL)
        if moving.isEmpty():
            break
        before = moving.select(*keys, F.col("log_det").alias("before"))
        found = _estimates(_core_moments(rows, moving.drop("before", "log_det"), f"{folder}/cuts-{step + 1}"), average).join(before, keys)
    every = spark.read.parquet(f"{folder}/estimates").drop("before")
    values = [c for c in every.columns if c not in (*keys, "step", "log_det")]
    best = every.groupBy(*GROUP).agg(F.min(F.struct("log_det", "start", "step", *values)).alias("best"))
    return _stored(best.select(*GROUP, *[F.col(f"best.{c}").alias(c) for c in values]), f"{folder}/best")


def apply_quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """One row per document: key, the text statistics, base_failed, distance and kept.

    ``base_failed``: fewer than 50 words, or over half of them in repeated three-word windows. Only
    documents that pass take part in the estimates; ``distance`` is null for the others. Null
    languages and sources are groups of their own. Repeated rows are judged alike.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "quality-rules")
    blank = F.lit("\0none")
    named = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.coalesce(language, blank).alias("_lang"), F.coalesce(source, blank).alias("_source"))
    judged = text_statistics(named, "_text").drop("_text").withColumns(_features())
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged.withColumn("base_failed", failed).write.parquet(f"{folder}/statistics")
    judged = spark.read.parquet(f"{folder}/statistics")

    rows = judged.where("not base_failed").select(*GROUP, *FEATURES)
    estimates = _smallest_determinants(rows, folder)
    passed = _distances(judged.where("not base_failed"), estimates)
    every = passed.unionByName(judged.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    kept = F.coalesce(F.col("distance") <= OUTLIER_LIMIT, F.lit(False))
    return every.select(F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", kept.alias("kept"))
