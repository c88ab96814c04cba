"""From clean bars to fact rows: watermark, key lookups, validation and the load audit.

The default load is strict, like the daily job it rebuilds: the watermark is the latest
calendar day already loaded for any company, and only bars dated after it are appended. The
``missing_keys`` mode instead appends every bar whose (date_id, company_id) is not yet stored,
which fills late and missed days while still ignoring revisions of stored days.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.calendar import (
    CALENDAR_DAYS,
    date_id_in_calendar,
    date_id_of,
    date_in_calendar,
    date_of,
)
from quotehouse.functions.numeric import fits_money, to_money
from quotehouse.operators.dimensions import number_rows

WATERMARK = "watermark"
MISSING_KEYS = "missing_keys"
MONEY_INPUTS = ("open_price", "high_price", "low_price", "close_price", "price_change", "daily_range")
# price_id = date_id * 2^32 + company_id, where no stored fact has it: unique per fact key and stable across reruns.
PRICE_ID_SHIFT = 1 << 32

UNKNOWN_SYMBOL = "unknown_symbol"
DATE_OUTSIDE_CALENDAR = "date_outside_calendar"


class LoadValidationError(RuntimeError):
    """A batch breaks a key, reference or value rule; nothing was written."""


def watermark_of(facts: DataFrame) -> dt.date | None:
    """The latest calendar day among facts, collected as one scalar (None when empty)."""
    m = facts.where(date_id_in_calendar("date_id")).agg(F.max("date_id")).first()[0]
    return None if m is None else dt.date(2019, 12, 31) + dt.timedelta(days=int(m))


def after_watermark(bars: DataFrame, mark: dt.date | None) -> DataFrame:
    """Bars dated strictly after ``mark``; all bars when there is no mark."""
    return bars if mark is None else bars.where(F.col("sale_date") > F.lit(mark))


def resolve_keys(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Bars whose date is a calendar day and whose symbol is a known company (exact match),
    with ``date_id`` and ``company_id``. Unresolved bars drop."""
    return (
        bars.where(date_in_calendar("sale_date"))
        .join(companies.select("symbol", "company_id"), "symbol")
        .withColumn("date_id", date_id_of("sale_date"))
    )


def without_stored_keys(keyed: DataFrame, facts: DataFrame) -> DataFrame:
    """Keyed bars whose (date_id, company_id) no stored fact holds."""
    stored = facts.select("date_id", "company_id")
    return keyed.join(stored, ["date_id", "company_id"], "left_anti")


def price_id(date_id: Column | str, company_id: Column | str) -> Column:
    d = F.col(date_id) if isinstance(date_id, str) else date_id
    c = F.col(company_id) if isinstance(company_id, str) else company_id
    return d.cast("bigint") * F.lit(PRICE_ID_SHIFT) + c.cast("bigint")


def load_counts(bars: DataFrame, companies: DataFrame, mark: dt.date | None) -> DataFrame:
    """What an incremental load of these bars would do, as one row; nothing is validated.

    Repeated bars count as often as they are there, so a faulty batch can be audited too.
    """
    known = companies.select("symbol").distinct().withColumn("known", F.lit(True))
    after = F.lit(True) if mark is None else F.col("sale_date") > F.lit(mark)
    loads = after & F.col("known").isNotNull() & date_in_calendar("sale_date")
    counted = bars.select("symbol", "sale_date").join(known, "symbol", "left").agg(
        F.count(F.lit(1)).alias("rows_available"),
        F.count_if(after).alias("rows_after_watermark"),
        F.count_if(loads).alias("rows_loaded"),
        F.max(F.when(loads, F.col("sale_date"))).alias("latest_loaded_date"),
    )
    return counted.select(
        "rows_available",
        F.lit(mark).cast("date").alias("watermark"),
        "rows_after_watermark",
        F.lit(CALENDAR_DAYS).cast("bigint").alias("calendar_rows"),
        F.lit(companies.count()).cast("bigint").alias("company_rows"),
        (F.col("rows_after_watermark") - F.col("rows_loaded")).alias("rows_unresolved"),
        "rows_loaded",
        "latest_loaded_date",
    )


def to_fact_rows(keyed: DataFrame, loaded_at: dt.datetime, *extra: str) -> DataFrame:
    """Fact rows in warehouse types; doubles become DECIMAL(10,2) half away from zero.

    Values that do not fit are left NULL here; :func:`batch_problems` reports them first.
    ``extra`` columns are passed through after the fact columns.
    """
    money = {c: F.when(fits_money(c), to_money(c)) for c in MONEY_INPUTS}
    return keyed.select(
        price_id("date_id", "company_id").alias("price_id"),
        F.col("date_id").cast("int").alias("date_id"),
        F.col("company_id").cast("bigint").alias("company_id"),
        money["open_price"].alias("open_price"),
        money["high_price"].alias("high_price"),
        money["low_price"].alias("low_price"),
        money["close_price"].alias("close_price"),
        F.col("volume").cast("bigint").alias("volume"),
        money["price_change"].alias("price_change"),
        money["daily_range"].alias("daily_range"),
        F.lit(loaded_at.replace(tzinfo=None)).cast("timestamp_ntz").alias("loaded_at"),
        *extra,
    )


def with_free_ids(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """New fact rows, each with a ``price_id`` that no stored fact has.

    Rows keep the id made from their key. If a stored fact of another key has it, or the company id is
    too large to be part of it, the row gets the next number above all ids. ``rows`` is read repeatedly.
    """
    stored = facts.select("price_id").where(F.col("price_id") >= PRICE_ID_SHIFT)
    fits = F.col("company_id").between(0, PRICE_ID_SHIFT - 1)
    free = rows.where(fits).join(stored, "price_id", "left_anti")
    others = rows.where(~fits).unionByName(rows.where(fits).join(stored, "price_id", "left_semi"))
    if others.isEmpty():
        return rows
    last = max(stored.agg(F.max("price_id")).first()[0] or 0, (CALENDAR_DAYS + 1) * PRICE_ID_SHIFT)
    numbered = number_rows(others.withColumn("_key", F.struct("date_id", "company_id")), "_key", "price_id", last + 1)
    return free.select(*rows.columns).unionByName(numbered.select(*rows.columns))


def batch_problems(keyed: DataFrame, facts: DataFrame) -> dict[str, int]:
    """Count rule violations of a keyed batch against the stored facts, in two actions.

    * ``misfit``: a price or measure that is infinite, NaN or too large for DECIMAL(10,2);
    * ``duplicate_key``: rows sharing (date_id, company_id) within the batch;
    * ``stored_key``: batch keys already held by a stored fact.

    The stored facts are read only within the batch's day range (a pushed-down filter).
    """
    all_fit = functools.reduce(lambda a, b: a & b, [fits_money(c) for c in MONEY_INPUTS])
    stats = keyed.agg(
        F.count_if(~all_fit).alias("misfit"),
        (F.count(F.lit(1)) - F.count_distinct("date_id", "company_id")).alias("duplicate_key"),
        F.min("date_id").alias("lo"),
        F.max("date_id").alias("hi"),
    ).first()
    out = {k: int(stats[k] or 0) for k in ("misfit", "duplicate_key")}
    nearby = facts.where(F.col("date_id").between(int(stats["lo"] or 0), int(stats["hi"] or 0))).select("date_id", "company_id")
    out["stored_key"] = 0 if stats["lo"] is None else keyed.join(nearby, ["date_id", "company_id"], "left_semi").count()
    return out


def raise_on_problems(problems: dict[str, int], what: str) -> None:
    broken = {k: v for k, v in problems.items() if v}
    if broken:
        raise LoadValidationError(f"{what} not written; violations: {broken}")


def lookup_failures(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Clean bars that can not become facts: unknown symbol first, else a day outside the calendar."""
    known = companies.select("symbol").distinct().withColumn("_known", F.lit(True))
    return (
        bars.join(known, "symbol", "left")
        .select(
            "symbol",
            "sale_date",
            F.when(F.col("_known").isNull(), F.lit(UNKNOWN_SYMBOL))
            .when(~date_in_calendar("sale_date"), F.lit(DATE_OUTSIDE_CALENDAR))
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def rebuild_facts(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Fact rows (without row id and load time) for every resolvable clean bar, ignoring the
    watermark and stored facts. A value that DECIMAL(10,2) can't hold ends the job with its key."""
    keyed = resolve_keys(bars, companies)
    fault = F.concat(F.lit("a price does not fit the warehouse: "), F.col("symbol"), F.lit(" "), F.col("sale_date").cast("string"))
    keyed = keyed.withColumns({c: F.when(fits_money(c), F.col(c)).otherwise(F.raise_error(fault)) for c in MONEY_INPUTS})
    rows = to_fact_rows(keyed, dt.datetime(1970, 1, 1))
    return rows.drop("price_id", "loaded_at")


def watermark_discards(bars: DataFrame, companies: DataFrame, facts: DataFrame, mark: dt.date | None) -> DataFrame:
    """Resolvable bars on or before the watermark that the strict load never stores as landed.

    ``late``: no stored fact has the bar's key. ``revised``: stored facts exist but none equals
    the bar's rounded prices and volume (NULL equal to NULL). Bars equal to a stored row drop; a
    price too large for the warehouse equals none.
    """
    if mark is None:
        return bars.limit(0).select("symbol", "sale_date", F.lit(None).cast("string").alias("status"), "close_price")
    keyed = resolve_keys(bars.where(F.col("sale_date") <= F.lit(mark)), companies)
    prices = ("open_price", "high_price", "low_price", "close_price")
    landed = keyed.select(
        "symbol",
        "sale_date",
        "date_id",
        "company_id",
        "close_price",
        *[F.when(fits_money(c), to_money(c)).alias(f"_b_{c}") for c in prices],
        functools.reduce(lambda a, b: a & b, [fits_money(c) for c in prices]).alias("_fits"),
        F.col("volume").alias("_b_volume"),
    )
    stored = facts.where(F.col("date_id") <= (mark - dt.date(2019, 12, 31)).days).select(
        "date_id",
        "company_id",
        "open_price",
        "high_price",
        "low_price",
        F.col("close_price").alias("s_close"),
        "volume",
        F.lit(True).alias("_stored"),
    )
    same = (
        F.col("_fits")
        & F.col("_b_open_price").eqNullSafe(F.col("open_price"))
        & F.col("_b_high_price").eqNullSafe(F.col("high_price"))
        & F.col("_b_low_price").eqNullSafe(F.col("low_price"))
        & F.col("_b_close_price").eqNullSafe(F.col("s_close"))
        & F.col("_b_volume").eqNullSafe(F.col("volume"))
    )
    # Grouping on the join keys first reuses the join's partitioning: no second shuffle.
    per_bar = (
        landed.join(stored, ["date_id", "company_id"], "left")
        .groupBy("date_id", "company_id", "symbol", "sale_date", "close_price")
        .agg(F.count("_stored").alias("stored_rows"), F.count_if(same).alias("equal_rows"))
    )
    return per_bar.where(F.col("equal_rows") == 0).select(
        "symbol",
        "sale_date",
        F.when(F.col("stored_rows") == 0, F.lit("late")).otherwise(F.lit("revised")).alias("status"),
        "close_price",
    )
