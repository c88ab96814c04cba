"""Mixing documents to target weights of domains that only some of them are labelled with.

A classifier learned from the labelled table gives every document soft membership in each domain.
Nonnegative rates for all documents are then fitted by projected gradient steps, so that the
expected tokens of each domain meet its target share. All of it runs on built-in functions; a step
aggregates a narrow table and brings one number for each domain to the driver.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.sampling import bounded_sample
from quotehouse.session import new_run_folder

VOCABULARY = 60
SHRINK = 20.0
LIFT = 5.0  # marks that tell domains apart; words that are just more common would count too often
CLOSE = 2e-4
LEAST_GAIN = 0.99  # a step has to bring the shares closer to the targets by this factor
SHORTEST = 1e-3
_log = logging.getLogger(__name__)

WORD_GAP = r"[^\p{L}\p{N}]+"
SYMBOLS = r"[#*$%&|<>!]+"


def _marks(text: Column) -> dict[str, Column]:
    """Tokens of a whole text: its words in lower case, and a mark for how many symbols it has."""
    body = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.lower(body), WORD_GAP), "")
    share = (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))) / F.greatest(F.length(body), F.lit(1))
    return {"words": words, "symbols": F.concat(F.lit("#"), F.least(F.floor(share * 20), F.lit(9)).cast("string"))}


def _learn(marked: DataFrame) -> tuple[list[tuple[str, list[float]]], list[str]]:
    """The most telling marks with their probabilities by domain (smoothed counts), and the domains."""
    domains = {row.label: row["count"] for row in marked.groupBy("label").count().collect()}
    names = sorted(domains)
    if not names:
        return [], []
    found = marked.select("label", F.explode(F.array_distinct(F.concat("words", F.array("symbols")))).alias("mark"))
    counts = found.groupBy("mark").agg(*[F.count_if(F.col("label") == F.lit(name)).alias(f"n{i}") for i, name in enumerate(names)])
    # Chances of seeing the mark, drawn to its mean so that rare marks tell little.
    seen = [F.col(f"n{i}") / domains[name] for i, name in enumerate(names)]
    mean = sum(seen) / len(names)
    chance = [(F.col(f"n{i}") + SHRINK * mean + 1e-3) / (domains[name] + SHRINK + 2e-3) for i, name in enumerate(names)]
    # How much a mark tells about the domain: the spread of its probabilities.
    average = sum(chance) / len(names)
    tells = sum(p * F.log(p / average) + (1 - p) * F.log((1 - p) / (1 - average)) for p in chance)
    best = counts.select("mark", F.array(*chance).alias("p"), tells.alias("tells")).where(F.greatest(*chance, F.lit(0.0)) >= LIFT * F.least(*chance, F.lit(1.0))).orderBy(F.desc("tells"), "mark").limit(VOCABULARY).collect()
    # Where no mark tells domains apart, one that no text has stands in.
    return [(row.mark, [float(x) for x in row.p]) for row in best] or [("", [0.5] * len(names))], names


def _priors(keys: DataFrame, labels: DataFrame, names: list[str]) -> dict[str, float]:
    """Log share of each domain among all labelled documents; a bounded sample would level them."""
    found = keys.join(labels.dropna().hint("merge"), "key").groupBy("label").count().collect()
    counts = {row.label: row["count"] for row in found if row.label in names}
    return {name: float(np.log(counts[name] / sum(counts.values()))) for name in names}


def fit_rates(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float], key: str = "doc_id", text: str = "text", label: str = "domain", per_label: int = 3000
) -> DataFrame:
    """One row per document: key, n_tokens (words), domains (posterior of each) and rate.

    ``labels`` has (key, label) for some documents. How common a domain is comes from all of them,
    what its words are from about ``per_label`` rows of each label. ``targets`` gives the wanted share of
    tokens by domain, scaled to 1; domains without a target share what is theirs. Rates start at 1, keep the number of tokens, and are
    the least-squares solution if the targets can't be met. Null and empty texts have no tokens and
    keep rate 1. Without labelled rows every rate is 1.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "mixing")
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = F.broadcast(bounded_sample(labels, key, label, per_label))
    named.join(sample, "key").select("label", *[c.alias(n) for n, c in _marks(F.col("text")).items()]).write.parquet(f"{folder}/sample")
    telling, names = _learn(spark.read.parquet(f"{folder}/sample"))
    if not names:
        return docs.select(key, F.size(_marks(F.col(text))["words"]).cast("long").alias("n_tokens"), F.expr("map()").cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"))

    priors = _priors(named.select("key"), labels.select(F.col(key).alias("key"), F.col(label).alias("label")), names)

    # Presence of the telling marks, each with its evidence for and against every domain.
    vocabulary = F.array(*[F.lit(mark) for mark, _ in telling])
    marked = named.select("key", *[c.alias(n) for n, c in _marks(F.col("text")).items()])
    found = F.array_intersect(F.concat("words", F.array("symbols")), vocabulary)
    marked.select("key", F.size("words").cast("long").alias("n_tokens"), found.alias("marks")).write.parquet(f"{folder}/marks")
    rows = spark.read.parquet(f"{folder}/marks")
    base = [priors[name] + sum(float(np.log(1 - ps[i])) for _, ps in telling) for i, name in enumerate(names)]
    scored = rows.select("key", "n_tokens", *[(_evidence(telling, i) + base[i]).alias(f"e{i}") for i in range(len(names))])
    top = F.greatest(*[F.col(f"e{i}") for i in range(len(names))], F.lit(-1e300))
    parts = [F.exp(F.col(f"e{i}") - top) for i in range(len(names))]
    scored.select("key", "n_tokens", *[(part / sum(parts)).alias(f"p{i}") for i, part in enumerate(parts)]).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    steps = _project(members, [targets.get(name) for name in names])
    rate = F.when(F.col("n_tokens") > 0, _rate(steps)).otherwise(1.0)
    domains = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*[F.col(f"p{i}") for i in range(len(names))]))
    return members.select(F.col("key").alias(key), "n_tokens", domains.alias("domains"), rate.alias("rate"))


def _evidence(telling: list[tuple[str, list[float]]], domain: int) -> Column:
    """What a document's ``marks`` say for a domain, summed within its row."""
    weights = F.create_map(*[F.lit(x) for mark, ps in telling for x in (mark, float(np.log(ps[domain] / (1 - ps[domain]))))])
    return F.aggregate("marks", F.lit(0.0), lambda total, mark: total + F.element_at(weights, mark))


def _rate(steps: list[np.ndarray]) -> Column:
    """The rate after all steps: each moves it along the memberships and stops it at 0."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(0.0), rate - sum(F.col(f"p{i}") * float(g) for i, g in enumerate(step)))
    return rate


def _project(members: DataFrame, targets: list[float | None]) -> list[np.ndarray]:
    """Gradient steps that bring the domains' expected shares of tokens to the targets.

    Distances weigh by the inverse of the memberships' second moments over the documents that still
    have a rate, which makes a step of length 1 right for any corpus. A step that brings the shares no
    closer is tried again shorter; where none does, the targets can't be met, which is logged.
    """
    ids = range(len(targets))
    shares = [F.sum(F.col("n_tokens") * F.col("rate") * F.col(f"p{i}")) for i in ids]
    moments = [F.sum(F.when(F.col("rate") > 0, F.col("n_tokens") * F.col(f"p{i}") * F.col(f"p{j}"))) for i in ids for j in ids]

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found = np.array([float(x or 0) for x in members.withColumn("rate", _rate(steps)).agg(*shares, *moments).first()])
        return found[: len(targets)], found[len(targets) :].reshape(len(targets), -1)

    now, weights = totals([])
    total = now.sum()
    if not total:
        return []
    wanted = np.array([now[i] / total if target is None else target for i, target in enumerate(targets)], float)
    wanted *= total / wanted.sum()
    steps: list[np.ndarray] = []
    length = 1.0
    while np.abs(now - wanted).max() >= CLOSE * total:
        step = length * np.linalg.pinv(weights, rcond=1e-6) @ (now - wanted)
        then, then_weights = totals([*steps, step])
        if np.linalg.norm(then - wanted) < LEAST_GAIN * np.linalg.norm(now - wanted):
            steps.append(step)
            now, weights, length = then, then_weights, min(1.0, 2 * length)
        elif length > SHORTEST:
            length /= 4
        else:
            _log.warning("targets can't be met: shares %s instead of %s", (now / total).round(4), (wanted / total).round(4))
            break
    return steps


def mix(docs: DataFrame, rates: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each document as often as its rate says; a hash of the key settles the fraction."""
    place = F.pmod(F.xxhash64(F.col(key), F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("rate") + place).cast("int")
    # Rates are as many as documents: one plan for all sizes, without a broadcast.
    counts = rates.select(F.col(key).alias("key"), copies.alias("copies")).where("copies > 0").dropDuplicates(["key"]).hint("merge")
    chosen = docs.select(F.struct("*").alias("row")).join(counts, F.col(f"row.{key}") == F.col("key"))
    return chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
