"""A live quote board: every symbol's newest close and its change, kept while price files land.

A board holds each symbol's two latest trading days, each with the bar of its latest landing. Days only
ever get newer, so an older day never comes back, and the board is the same for any order of arrival.
Each micro-batch writes the whole board to a folder of its own number and starts from the newest
finished one before it, so a batch that is repeated after a restart gives the same board again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotehouse.operators.cleaning import valid_bars
from quotehouse.operators.ingest import parse_price_bars
from quotehouse.sources import files
from quotehouse.sources.landing import with_symbol

BOARD_SCHEMA = "symbol string, sale_date date, landed_at timestamp, landing_id bigint, close_price double, volume bigint"
DAYS = 2


def latest_days(bars: DataFrame) -> DataFrame:
    """The two latest days of each symbol, each with the bar that landed last."""
    bar = F.max(F.struct("landed_at", "landing_id", "close_price", "volume")).alias("bar")
    days = bars.groupBy("symbol", "sale_date").agg(bar).select("symbol", "sale_date", "bar.*")
    place = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("sale_date")))
    return days.withColumn("place", place).where(F.col("place") <= DAYS).drop("place")


def stored_board(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest finished board, or that before a batch; without rows if there is none."""
    for name in reversed(files.list_names(spark, root)):
        if (before is None or int(name) < before) and files.exists(spark, f"{root}/{name}/_SUCCESS"):
            return spark.read.schema(BOARD_SCHEMA).parquet(f"{root}/{name}")
    return spark.createDataFrame([], BOARD_SCHEMA)


def update_board(root: str, landings: DataFrame, epoch: int) -> None:
    """Take one batch of landings into the board; every landing counts, also repeated ones."""
    bars = valid_bars(parse_price_bars(with_symbol(landings), keep=("landed_at", "landing_id")))
    columns = [c.split()[0] for c in BOARD_SCHEMA.split(", ")]
    known = stored_board(landings.sparkSession, root, epoch)
    latest_days(known.unionByName(bars.select(*columns))).write.mode("overwrite").parquet(f"{root}/{epoch:012d}")


def start_quote_board(landings: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Keep the board below ``root`` up to date with a stream of landings; returns the StreamingQuery."""
    writer = landings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, epoch: update_board(root, batch, int(epoch)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def quotes(spark: SparkSession, root: str) -> DataFrame:
    """One row per symbol: newest close and volume, when they landed, and the change from the day before."""
    day = F.struct("sale_date", "close_price", "volume", "landed_at")
    board = stored_board(spark, root).groupBy("symbol").agg(F.max(day).alias("now"), F.min(day).alias("before"))
    previous = F.when(F.col("before.sale_date") < F.col("now.sale_date"), F.col("before.close_price"))
    return board.select(
        "symbol", F.col("now.sale_date").alias("quote_date"), F.col("now.close_price").alias("close_price"), F.col("now.volume").alias("volume"),
        previous.alias("previous_close"), (100 * (F.col("now.close_price") - previous) / previous).alias("change_pct"), F.col("now.landed_at").alias("updated_at"),
    )
