"""Cleaning parsed daily bars into one trusted bar per symbol and trading date.

Order matters and follows the staging rules: weekdays only, required fields present, required
fields positive, derived measures, then one bar per symbol and date. Filters run before the
choice of a bar, so an invalid first copy never hides a valid later one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.calendar import is_weekday
from quotehouse.functions.numeric import cents_half_even
from quotehouse.operators.ingest import current_payloads, parse_price_bars
from quotehouse.sources.landing import snapshot_landings

BAR_COLUMNS = (
    "symbol",
    "sale_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "price_change",
    "daily_range",
)
MEASURES = ("open_price", "high_price", "low_price", "close_price", "volume")


def is_valid_bar() -> Column:
    """Whether a parsed bar has no reject reason and passes the quality filters.

    Weekdays only; open, close and volume present and above zero. High and low may be missing or
    inverted. NaN prices were already read as NULL by the parser.
    """
    return (
        F.col("reject_reason").isNull()
        & is_weekday("sale_date")
        & (F.col("open_price") > 0)
        & (F.col("close_price") > 0)
        & (F.col("volume") > 0)
    )


def valid_bars(parsed: DataFrame) -> DataFrame:
    """Parsed bars that are valid."""
    return parsed.where(is_valid_bar())


def with_measures(bars: DataFrame) -> DataFrame:
    """Add ``price_change`` (close minus open) and ``daily_range`` (high minus low), each rounded
    to cents with ties to even on the doubles; the range is NULL when high or low is missing."""
    return bars.withColumn(
        "price_change", cents_half_even(F.col("close_price") - F.col("open_price"))
    ).withColumn("daily_range", cents_half_even(F.col("high_price") - F.col("low_price")))


def first_bar_per_day(bars: DataFrame, order_cols: tuple[str, ...] = ("snapshot_date", "object_key")) -> DataFrame:
    """One bar per symbol and sale date: the one first in ``order_cols`` wins.

    A ``min`` over a struct led by the ordering columns is an aggregate, so candidates combine
    map-side before the shuffle on (symbol, sale_date); a hot symbol spreads over its dates.
    """
    payload = [c for c in BAR_COLUMNS if c not in ("symbol", "sale_date")]
    best = bars.groupBy("symbol", "sale_date").agg(
        F.min(F.struct(*order_cols, *payload)).alias("b")
    )
    return best.select("symbol", "sale_date", *[F.col("b")[c].alias(c) for c in payload])


def clean_bars(parsed: DataFrame) -> DataFrame:
    """Cleaned, deduplicated bars from parsed bars: the earliest snapshot's bar wins."""
    return first_bar_per_day(with_measures(valid_bars(parsed)))


def clean_prices(landings: DataFrame, snapshot_date: dt.date | str | None = None) -> DataFrame:
    """Clean bars of every current object (or of one snapshot's objects)."""
    return clean_bars(parse_price_bars(current_payloads(landings, snapshot_date)))


def cleaning_counts(landings: DataFrame, snapshot_date: dt.date | str) -> DataFrame:
    """Files, parsed bars and clean bars of one snapshot's transformation, as one row.

    Bodies are parsed once: a symbol and day with any valid bar gives one clean bar.
    """
    parsed = parse_price_bars(current_payloads(landings, snapshot_date)).where(F.col("reject_reason").isNull())
    days = parsed.groupBy("symbol", "sale_date").agg(F.count("*").alias("parsed"), F.max(is_valid_bar()).alias("clean"))
    bars = days.agg(F.coalesce(F.sum("parsed"), F.lit(0)).alias("parsed_bars"), F.count_if("clean").alias("clean_bars"))
    files = snapshot_landings(landings, snapshot_date).agg(F.count_distinct("object_key").alias("files"))
    return files.join(F.broadcast(bars)).select("files", "parsed_bars", "clean_bars")  # one row each


def bar_revisions(landings: DataFrame) -> DataFrame:
    """Symbol-days whose valid bars differ between snapshots (the source revised them).

    A version is the tuple of the five values with NULL equal to NULL; its count is exact.
    """
    bars = valid_bars(parse_price_bars(current_payloads(landings)))
    return (
        bars.groupBy("symbol", "sale_date")
        .agg(
            F.count_distinct(F.struct(*MEASURES)).alias("versions"),
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
            F.min("close_price").alias("min_close"),
            F.max("close_price").alias("max_close"),
        )
        .where(F.col("versions") > 1)
        .select(
            "symbol",
            "sale_date",
            F.col("versions").cast("int").alias("versions"),
            "first_snapshot",
            "last_snapshot",
            "min_close",
            "max_close",
        )
    )
