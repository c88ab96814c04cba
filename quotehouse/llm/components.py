"""Connected components of a table of links, and the links that join groups within one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.session import checkpoint_root

Near = Callable[[int, np.ndarray], np.ndarray]  # of one member and others: those of the others that are linked with it


def joining_links(groups: np.ndarray, near: Near) -> list[tuple[int, int]]:
    """Pairs (i, j) that join all groups with near members; each member meets only those not yet reached.

    All that can be reached from a member is tied to that one, so that no chains are left to follow.
    """
    left, links = np.arange(len(groups)), []
    while len(left):
        first = int(left[0])
        reached = groups[left] == groups[first]
        queue, left = left[reached].tolist(), left[~reached]
        while queue and len(left):
            hits = near(queue.pop(), left)
            if len(hits):
                _, one_each = np.unique(groups[hits], return_index=True)
                links += [(first, other) for other in hits[one_each].tolist()]
                reached = np.isin(groups[left], groups[hits])
                queue += left[reached].tolist()
                left = left[~reached]
    return links


def _only_stars(pairs: DataFrame) -> bool:
    """Whether each u has one v, which is no u itself."""
    ends = F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("up")), F.struct(F.col("v").alias("id"), F.lit(0).alias("up")))
    ids = pairs.select(F.inline(ends)).groupBy("id").agg((F.sum("up") > F.min("up")).alias("open"))
    return not ids.agg(F.max("open")).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b): the smallest id that it is linked with.

    Each pass ties all larger neighbours of an id to its smallest neighbour, then all smaller ones,
    until only stars are left; the number of passes grows with the logarithm of the longest chain.
    Links stay in tables; one flag a pass comes to the driver. Joins merge, as each of them would
    otherwise broadcast a table that grows with the links from the driver.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    while True:
        both = pairs.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low.hint("merge"), "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        pairs = small.distinct().checkpoint()
        if _only_stars(pairs):
            break
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).union(pairs.select("v", "v").distinct())
