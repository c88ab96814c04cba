"""The raw landing zone: one JSON object per symbol and snapshot date.

A landing table holds every write of an object (``landing_id``, ``object_key``, ``snapshot_date``,
``landed_at``, ``body``). The same key can land several times (scheduler retries, intraday
re-pulls, late backfills); the *current* object of a key is its latest landing.

Objects are also stored as files partitioned by snapshot date and groups of symbols
(``{root}/snapshot_date=S/symbol_group=G/``), so the number of files grows with the snapshots and not
with the symbols. A rerun of a snapshot replaces only the symbols it supplies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.functions.calendar import to_date_value
from quotehouse.functions.payload import symbol_from_key
from quotehouse.sources import files

SYMBOL_GROUPS = 4
STORED_SCHEMA = "symbol string, body string, snapshot_date date, symbol_group int"


class MissingInputError(RuntimeError):
    """An input a job needs (a snapshot's files, a staged folder) does not exist."""


def current_objects(landings: DataFrame) -> DataFrame:
    """The current landing of every object key: latest ``landed_at``, ties to the larger id.

    The winner is chosen by an aggregate over the narrow key columns only, which combines
    map-side, so a key landed millions of times never gathers in one task; the bodies are then
    kept by a semi join on the unique landing id, shuffling each body once.
    """
    winners = (
        landings.select("object_key", "landed_at", "landing_id")
        .groupBy("object_key")
        .agg(F.max(F.struct("landed_at", "landing_id")).alias("w"))
        .select("object_key", F.col("w.landing_id").alias("landing_id"))
    )
    return landings.join(winners, ["object_key", "landing_id"], "left_semi")


def with_symbol(objects: DataFrame) -> DataFrame:
    return objects.withColumn("symbol", symbol_from_key("object_key"))


def snapshot_landings(landings: DataFrame, snapshot_date: dt.date | str) -> DataFrame:
    """Landings of one snapshot date (pushed down to the scan)."""
    return landings.where(F.col("snapshot_date") == F.lit(to_date_value(snapshot_date)))


def read_raw_snapshot(landings: DataFrame, snapshot_date: dt.date | str) -> DataFrame:
    """Every current object stored under one snapshot date, with its symbol, body as landed.

    Raises :class:`MissingInputError` when the snapshot holds no object.
    """
    objects = with_symbol(current_objects(snapshot_landings(landings, snapshot_date)))
    out = objects.select("object_key", "symbol", "snapshot_date", "body")
    if out.isEmpty():
        raise MissingInputError(f"no raw objects stored for snapshot {snapshot_date}")
    return out


def land_raw_payloads(
    spark: SparkSession, payloads: DataFrame, root: str, snapshot_date: dt.date | str
) -> DataFrame:
    """Store payloads (columns ``symbol``, ``body``) under ``root`` by snapshot date and symbol.

    Only the symbols present in ``payloads`` are replaced; other symbols already stored for the
    date stay. Bodies are written byte for byte as text. Returns what the store now holds for the
    snapshot.
    """
    day = to_date_value(snapshot_date)
    land_snapshots(spark, payloads.select(F.lit(day).alias("snapshot_date"), "symbol", "body"), root)
    return read_landed(spark, root, day)


def land_snapshots(spark: SparkSession, payloads: DataFrame, root: str) -> None:
    """Store payloads (``snapshot_date``, ``symbol``, ``body``) of any number of snapshots.

    What the store holds of the same snapshots under other symbols is written again with them.
    """
    rows = payloads.select("symbol", "body", "snapshot_date", F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_GROUPS)).cast("int").alias("symbol_group"))
    if files.list_names(spark, root):
        stored = spark.read.schema(STORED_SCHEMA).parquet(root).join(payloads.select("snapshot_date").distinct(), "snapshot_date", "left_semi")
        rows = rows.unionByName(stored.join(payloads.select("snapshot_date", "symbol"), ["snapshot_date", "symbol"], "left_anti"))
    with _dynamic_overwrite(spark):
        (
            rows.hint("rebalance", "snapshot_date", "symbol_group")
            .write.mode("overwrite")
            .partitionBy("snapshot_date", "symbol_group")
            .option("compression", "zstd")
            .parquet(root)
        )


def replace_snapshots(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Write rows by ``snapshot_date``, replacing what the store has of those snapshots; read all back."""
    with _dynamic_overwrite(spark):
        rows.write.mode("overwrite").partitionBy("snapshot_date").parquet(root)
    return spark.read.schema(rows.schema).parquet(root).select(*rows.columns)


def read_landed(spark: SparkSession, root: str, snapshot_date: dt.date | str) -> DataFrame:
    """Objects stored by :func:`land_raw_payloads` for one snapshot date."""
    day = to_date_value(snapshot_date)
    folder = f"{root.rstrip('/')}/snapshot_date={day.isoformat()}"
    if not files.exists(spark, folder):
        raise MissingInputError(f"nothing landed for snapshot {day} under {root}")
    return spark.read.schema(STORED_SCHEMA).option("basePath", root).parquet(folder).select("snapshot_date", "symbol", "body")


class _dynamic_overwrite:
    """Run a write with dynamic partition overwrite, restoring the session setting after."""

    KEY = "spark.sql.sources.partitionOverwriteMode"

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self):
        self.before = self.spark.conf.get(self.KEY, "static")
        self.spark.conf.set(self.KEY, "dynamic")

    def __exit__(self, *exc):
        self.spark.conf.set(self.KEY, self.before)
        return False
