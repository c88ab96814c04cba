"""Streaming ingestion of newly landed price payloads.

The landing zone is read with Spark's file stream source: files are taken oldest first, each
file once, and progress is kept in the query's checkpoint. Every micro-batch is processed by
``foreachBatch`` as an ordinary DataFrame:

* the first landing of each object key (earliest ``landed_at``, then smaller ``landing_id``)
  counts; keys already seen by an earlier batch are dropped by an anti join against a table of
  seen keys, which lives next to the outputs rather than in executor memory;
* outputs of batch ``n`` are published once under the stream's own id and ``n``; a batch replayed
  after a restart finds its outputs and publishes nothing twice, while a stream with a new
  checkpoint has a new id and loads whatever is new.

Two jobs use this: fact ingestion (clean, resolve, insert only new fact keys) and running
acceptance counts per snapshot day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.functions.payload import symbol_from_key
from quotehouse.operators import loading
from quotehouse.operators.cleaning import first_bar_per_day, valid_bars, with_measures
from quotehouse.operators.ingest import classify_payloads, parse_price_bars
from quotehouse.sources import files
from quotehouse.sources.warehouse import FACTS, Warehouse

LANDING_SCHEMA = "landing_id bigint, object_key string, snapshot_date date, landed_at timestamp, body string"


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landing records from Parquet files arriving under ``path``, oldest file first."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def first_landings(batch: DataFrame) -> DataFrame:
    """Within one batch, the first landing of each object key (earliest time, then smaller id).

    The choice is an aggregate on the narrow key columns, combined map-side, then a semi join on
    the unique landing id.
    """
    firsts = (
        batch.select("object_key", "landed_at", "landing_id")
        .groupBy("object_key")
        .agg(F.min(F.struct("landed_at", "landing_id")).alias("f"))
        .select("object_key", F.col("f.landing_id").alias("landing_id"))
    )
    return batch.join(firsts.hint("shuffle_hash"), ["object_key", "landing_id"], "left_semi")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream that a checkpoint belongs to, made with the checkpoint."""
    path = f"{checkpoint.rstrip('/')}/quotehouse-stream-id"
    if not files.exists(spark, path):
        files.write_text(spark, path, uuid.uuid4().hex)
    return files.read_text(spark, path).strip()


class SeenKeys:
    """Object keys taken by earlier batches, one published folder per stream and epoch."""

    def __init__(self, spark: SparkSession, root: str, stream: str = "stream"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stream = stream
        files.mkdirs(spark, self.root)

    def label(self, epoch: int) -> str:
        return f"{self.stream}-{epoch:012d}"

    def _folder(self, epoch: int) -> str:
        return f"{self.root}/batch={self.label(epoch)}"

    def before(self, epoch: int, days: list[dt.date]) -> DataFrame | None:
        """Keys of earlier epochs that belong to some snapshot days; folders of other days are not read."""
        names = [n for n in files.list_names(self.spark, self.root) if n.startswith("batch=")]
        own = f"batch={self.stream}-"
        earlier = [f"{self.root}/{n}" for n in names if not n.startswith(own) or int(n.removeprefix(own)) < epoch]
        if not earlier:
            return None
        reader = self.spark.read.schema("object_key string, snapshot_date date").option("basePath", self.root)
        return reader.parquet(*earlier).where(F.col("snapshot_date").isin(days)).select("object_key")

    def published(self, epoch: int) -> bool:
        return files.exists(self.spark, self._folder(epoch))

    def publish(self, epoch: int, keys: DataFrame, staging: str) -> None:
        if self.published(epoch):
            return
        tmp = f"{staging}/seen-{self.label(epoch)}"
        keys.select("object_key", "snapshot_date").write.mode("overwrite").partitionBy("snapshot_date").parquet(tmp)
        files.publish(self.spark, tmp, self._folder(epoch))


def new_first_landings(batch: DataFrame, seen: SeenKeys, epoch: int) -> DataFrame:
    """First landings of keys no earlier batch has taken.

    Seen keys are read only for the snapshot days present in the batch, so a batch costs the same
    however long the stream has run. The days come to the driver; a batch has few.
    """
    firsts = first_landings(batch)
    days = [row.snapshot_date for row in batch.select("snapshot_date").distinct().collect()]
    earlier = seen.before(epoch, days)
    return firsts if earlier is None else firsts.join(earlier, "object_key", "left_anti")


def ingest_batch(warehouse: Warehouse, seen: SeenKeys, batch: DataFrame, epoch: int, loaded_at: dt.datetime | None = None) -> None:
    """Clean one micro-batch of landings and append its new fact keys, insert-only.

    Among valid bars for one symbol and date the bar of the earliest landed file wins; a bar is
    appended when its key is in the calendar and the company dimension and no stored fact (or
    earlier batch) holds it. The batch is validated before its single commit.
    """
    label = f"stream-{seen.label(epoch)}"
    spark = warehouse.spark
    staging = warehouse.path("_staging", label)
    fresh = new_first_landings(batch, seen, epoch)
    fresh_path = f"{staging}/landings"
    fresh.write.mode("overwrite").parquet(fresh_path)
    landed = spark.read.parquet(fresh_path).withColumn("symbol", symbol_from_key("object_key"))
    if not warehouse.batch(FACTS, label):
        parsed = parse_price_bars(landed.select("object_key", "symbol", "snapshot_date", "body"))
        order = landed.select("object_key", "landed_at", "landing_id")
        bars = with_measures(valid_bars(parsed)).join(order, "object_key")
        clean = first_bar_per_day(bars, ("landed_at", "landing_id"))
        keyed = loading.resolve_keys(clean, warehouse.companies())
        facts = warehouse.facts()
        new = loading.without_stored_keys(keyed, facts)
        _, staged = warehouse.stage(new, label)
        loading.raise_on_problems(loading.batch_problems(staged, facts), f"stream batch {epoch}")
        rows = loading.to_fact_rows(staged, loaded_at or dt.datetime.now(dt.timezone.utc))
        warehouse.commit(FACTS, loading.with_free_ids(rows, facts), label, sort_by=("date_id", "company_id"))
    seen.publish(epoch, landed, staging)


def start_fact_ingestion(
    landings: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True
):
    """Start the fact ingestion stream over a landing stream; returns the StreamingQuery."""
    seen = SeenKeys(warehouse.spark, warehouse.path("_stream", "fact_ingest_seen"), stream_id(warehouse.spark, checkpoint))
    writer = landings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: ingest_batch(warehouse, seen, df, int(epoch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def acceptance_batch(spark: SparkSession, out_root: str, seen: SeenKeys, batch: DataFrame, epoch: int) -> None:
    """Count one micro-batch's new first landings per snapshot day: received and accepted."""
    final = f"{out_root}/batch={seen.label(epoch)}"
    staging = f"{out_root}/_staging/{seen.label(epoch)}"
    fresh = new_first_landings(batch, seen, epoch)
    fresh_path = f"{staging}/landings"
    fresh.select("object_key", "snapshot_date", "body").write.mode("overwrite").parquet(fresh_path)
    landed = spark.read.parquet(fresh_path)
    if not files.exists(spark, final):
        counts = classify_payloads(landed).groupBy("snapshot_date").agg(
            F.count(F.lit(1)).alias("received"), F.count_if("accepted").alias("accepted")
        )
        tmp = f"{staging}/counts"
        counts.write.mode("overwrite").parquet(tmp)
        files.publish(spark, tmp, final)
    seen.publish(epoch, landed, staging)


def start_acceptance_counts(landings: DataFrame, out_root: str, checkpoint: str, available_now: bool = True):
    """Start the running acceptance counts stream; results accumulate under ``out_root``."""
    spark = landings.sparkSession
    files.mkdirs(spark, out_root)
    seen = SeenKeys(spark, f"{out_root}/_seen", stream_id(spark, checkpoint))
    writer = landings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: acceptance_batch(spark, out_root, seen, df, int(epoch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def acceptance_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The running counts so far: per snapshot day, received, accepted and rejected payloads."""
    names = [n for n in files.list_names(spark, out_root) if n.startswith("batch=")]
    schema = "snapshot_date date, received bigint, accepted bigint"
    if not names:
        parts = spark.createDataFrame([], schema)
    else:
        parts = spark.read.schema(schema).parquet(*[f"{out_root}/{n}" for n in names])
    return (
        parts.groupBy("snapshot_date")
        .agg(F.sum("received").alias("received"), F.sum("accepted").alias("accepted"))
        .select(
            "snapshot_date",
            F.col("received").cast("bigint"),
            F.col("accepted").cast("bigint"),
            (F.col("received") - F.col("accepted")).cast("bigint").alias("rejected"),
        )
    )
