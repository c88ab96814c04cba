"""The calendar and company dimensions.

Both are insert-only: a reload adds only absent keys and never changes an existing row, so a
setup job can be repeated safely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotehouse.functions.calendar import CALENDAR_END, CALENDAR_START, date_id_of
from quotehouse.operators.integrity import COMPANY_LENGTH_LIMITS
from quotehouse.operators.profiles import project_company_profiles

NUMBER_GROUPS = 1024
COMPANY_COLUMNS = ("company_id", "symbol", "company_name", "sector", "industry", "exchange", "country", "currency")


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` with nine calendar attributes.

    Month and weekday names are padded to nine characters, ``day_of_week`` counts Monday as 1
    and ``is_weekend`` marks Saturday and Sunday. The day range is generated by ``sequence``;
    its size is fixed by the two dates, not by any data.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    iso_dow = F.weekday("date") + 1
    return days.select(
        date_id_of("date").alias("date_id"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.rpad(F.date_format("date", "MMMM"), 9, " ").alias("month_name"),
        F.quarter("date").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter_name"),
        iso_dow.alias("day_of_week"),
        F.rpad(F.date_format("date", "EEEE"), 9, " ").alias("day_of_week_name"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    )


def missing_days(calendar: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Calendar days absent from an existing calendar table (all of them when there is none)."""
    if existing is None:
        return calendar
    return calendar.join(existing.select("date"), "date", "left_anti").select(*calendar.columns)


def first_profile_per_symbol(profiles: DataFrame) -> DataFrame:
    """Each accepted symbol's earliest fetch (fetched_at, then the smaller profile id)."""
    projected = project_company_profiles(profiles)
    attrs = [c for c in COMPANY_COLUMNS if c not in ("company_id", "symbol")]
    best = projected.groupBy("symbol").agg(F.min(F.struct("fetched_at", "profile_id", *attrs)).alias("p"))
    return best.select("symbol", *[F.col("p")[a].alias(a) for a in attrs])


def number_rows(rows: DataFrame, key: str, number: str, first: int) -> DataFrame:
    """Add ``number``: ``first``, ``first + 1`` and so on, over rows with distinct keys.

    Rows are numbered within groups by a hash of the key, and a group starts where the one before
    it ends. Only the group sizes, ``NUMBER_GROUPS`` at most, pass through one task.
    """
    rows = rows.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(NUMBER_GROUPS)))
    sizes = rows.groupBy("_group").count()
    starts = sizes.select("_group", (F.sum("count").over(Window.orderBy("_group")) - F.col("count")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(key)) - 1
    numbered = rows.withColumn("_place", place).join(F.broadcast(starts), "_group")
    return numbered.withColumn(number, (F.lit(first) + F.col("_start") + F.col("_place")).cast("bigint")).drop("_group", "_start", "_place")


def new_companies(profiles: DataFrame, existing: DataFrame) -> DataFrame:
    """Companies from accepted overviews whose symbol the dimension lacks, with fresh ids.

    Symbols compare exactly. New ids continue after the largest existing id.
    """
    candidates = first_profile_per_symbol(profiles).join(
        existing.select("symbol"), "symbol", "left_anti"
    )
    base = existing.agg(F.max("company_id")).first()[0] or 0
    return number_rows(candidates, "symbol", "company_id", base + 1).select(*COMPANY_COLUMNS)


def company_violations(rows: DataFrame) -> DataFrame:
    """Rows breaking the dimension's NOT NULL symbol or a text length limit, with the rule."""
    checks = [F.when(F.col("symbol").isNull(), F.lit("symbol not_null"))]
    for column, limit in COMPANY_LENGTH_LIMITS:
        checks.append(F.when(F.char_length(column) > limit, F.lit(f"{column} max_length {limit}")))
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return rows.select("*", broken.alias("violations")).where(F.size("violations") > 0)
