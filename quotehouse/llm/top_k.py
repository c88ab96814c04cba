"""Exact top-k search by tiled matrix products.

Queries and candidates are dealt into blocks. Each pair of a query block and a candidate shard is
one tile: a matrix product that keeps the best candidates of every query. The short lists are then
merged in a tree, so no task ever holds more than one tile or a few lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_QUERIES = 4096
SHARD_ROWS = 16384
FAN_IN = 16
EXACT_FLOAT = 1 << 53


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row, ties to the left, in order."""
    width = scores.shape[1]
    if np.abs(scores).max(initial=0) < (1 << 62) // max(width, 1):  # score and column in one number
        ranked = scores * width + (width - 1 - np.arange(width))
        chosen = np.argpartition(-ranked, min(k, width) - 1, axis=1)[:, :k]
        return np.take_along_axis(chosen, np.argsort(-np.take_along_axis(ranked, chosen, 1), axis=1), 1)
    return np.stack([np.lexsort((np.arange(width), -row))[:k] for row in scores])


def _product(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products, by floating point where its numbers are large enough."""
    reach = int(np.abs(queries).max(initial=0)) * int(np.abs(rows).max(initial=0)) * queries.shape[1]
    if reach >= EXACT_FLOAT:
        return queries @ rows.T
    kind = np.float32 if reach < 1 << 24 else np.float64
    return (queries.astype(kind) @ rows.T.astype(kind)).astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, key, score): the k rows with the largest inner product for each query.

    ``vector`` holds whole numbers whose products fit 64 bits. Every row but the query's own is a
    candidate; ties go to the smaller key, fewer candidates give fewer rows. Null vectors and those
    with null components take no part, and vectors meet only those of their own length. A key stands
    for one vector: of repeated rows, one counts.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<long>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull())).dropDuplicates(["id"]).withColumn("width", F.size("v"))
    count, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-asked // BLOCK_QUERIES))
    shards = max(2 * cores, -(-count // SHARD_ROWS))

    def dealt(number: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    queries = rows.where("asks").select("width", dealt(blocks).alias("block"), every(shards).alias("shard"), "id", "v", "asks")
    candidates = rows.select("width", every(blocks).alias("block"), dealt(shards).alias("shard"), "id", "v", F.lit(False).alias("asks"))

    def tile(rows: pa.Table) -> pa.Table:
        left, right = rows.filter(rows["asks"]), rows.filter(pc.invert(rows["asks"]))
        names = ["query_id", "shard", "id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64())], names=names)
        right = right.sort_by("id")
        (ids, asked), (others, stored) = ((t["id"].to_numpy(), np.stack(t["v"].to_numpy())) for t in (left, right))
        found = []
        for start in range(0, len(ids), 256):
            scores = _product(asked[start : start + 256], stored)
            best = _best(scores, k + 1)  # one more, as the query itself may be among them
            for query, columns, values in zip(ids[start : start + 256], best, np.take_along_axis(scores, best, 1)):
                other = others[columns] != query
                found.append((np.full(len(columns), query)[other][:k], others[columns][other][:k], values[other][:k]))
        query, near, score = (np.concatenate(x) for x in zip(*found))
        return pa.table([query, np.full(len(query), right["shard"][0].as_py(), np.int32), near, score], names=names)

    lists = queries.union(candidates).groupBy("width", "block", "shard").applyInArrow(tile, "query_id long, shard int, id long, score long")
    entry = F.struct((-F.col("score")).alias("order"), F.col("id"))
    while True:
        lists = lists.groupBy("query_id", (F.floor(F.col("shard") / FAN_IN)).cast("int").alias("shard"))
        lists = lists.agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("best"))
        shards = -(-shards // FAN_IN)
        if shards == 1:
            break
        lists = lists.select("query_id", "shard", F.inline("best")).select("query_id", "shard", "id", (-F.col("order")).alias("score"))
    ranked = lists.select("query_id", F.posexplode("best").alias("place", "x"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("x.id").alias(key), (-F.col("x.order")).alias("score"))
