"""Warehouse reports and dashboard datasets.

Every report reads the fact table joined to the company dimension. A fact's calendar day is
``2019-12-31 + date_id``; reports that need the day keep only calendar days (2020-01-01 to
2030-12-31) and compute year, month and quarter from the day itself, so no report joins the
calendar table. Repeated fact rows count as they are.

Means and sums are exact decimal arithmetic, rounded half away from zero, then exposed as
doubles. Descending sorts put NULL first; ties fall back to the symbol (or sector, or date).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.calendar import (
    CALENDAR_DAYS,
    date_id_in_calendar,
    date_id_of,
    date_of,
    to_date_value,
)
from quotehouse.functions.numeric import exact_mean, exact_sum, volume_millions

DEFAULT_AS_OF = dt.date(2024, 3, 15)


def _date_id(day: dt.date) -> int:
    return (day - dt.date(2019, 12, 31)).days


def fact_days(facts: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Facts of calendar days (optionally between ``first`` and ``last``) with their ``date``.

    The range is a plain filter on ``date_id``, so Parquet statistics can skip row groups.
    """
    lo = 1 if first is None else max(1, _date_id(first))
    hi = CALENDAR_DAYS if last is None else min(CALENDAR_DAYS, _date_id(last))
    return facts.where(F.col("date_id").between(lo, hi)).withColumn("date", date_of("date_id"))


def star(facts: DataFrame, companies: DataFrame, *company_cols: str, first=None, last=None) -> DataFrame:
    """Calendar-day facts with the chosen company attributes; unmatched facts drop."""
    return fact_days(facts, first, last).join(companies.select("company_id", *company_cols), "company_id")


def _month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    first = as_of.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def _as_double(c: Column, name: str) -> Column:
    return c.cast("double").alias(name)


def best_performers_month(facts: DataFrame, companies: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Companies ranked by their total same-day price change over the month of ``as_of``."""
    first, last = _month_bounds(to_date_value(as_of))
    rows = star(facts, companies, "symbol", "company_name", "sector", first=first, last=last)
    return (
        rows.groupBy("symbol", "company_name", "sector")
        .agg(
            _as_double(exact_mean("price_change", 2), "avg_daily_change"),
            _as_double(exact_sum("price_change", 2), "total_month_change"),
        )
        .orderBy(F.desc_nulls_first("total_month_change"), F.asc("symbol"))
    )


def monthly_performance_history(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """The monthly best-performer figures for every month with facts, per company."""
    rows = star(facts, companies, "symbol", "company_name", "sector")
    return (
        rows.groupBy(
            F.year("date").alias("year"), F.month("date").alias("month"), "symbol", "company_name", "sector"
        )
        .agg(
            _as_double(exact_mean("price_change", 2), "avg_daily_change"),
            _as_double(exact_sum("price_change", 2), "total_month_change"),
        )
        .orderBy("year", "month", F.desc_nulls_first("total_month_change"), "symbol")
    )


def most_volatile(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies ranked by mean daily range over all facts (no calendar filter), with the largest."""
    rows = facts.join(companies.select("company_id", "symbol", "sector"), "company_id")
    return (
        rows.groupBy("symbol", "sector")
        .agg(
            _as_double(exact_mean("daily_range", 2), "avg_daily_range"),
            _as_double(F.max("daily_range"), "max_single_day_range"),
        )
        .orderBy(F.desc_nulls_first("avg_daily_range"), F.asc("symbol"))
    )


def dashboard_volatility(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """The dashboard's volatility table: :func:`most_volatile` with its maximum renamed."""
    return most_volatile(facts, companies).withColumnRenamed("max_single_day_range", "max_daily_range")


def _sector_figures(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        _as_double(exact_mean("price_change", 4), "avg_daily_price_change"),
        _as_double(volume_millions("volume"), "total_volume_millions"),
    )


def sector_performance_year(facts: DataFrame, companies: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sectors over the calendar year of ``as_of``: exact mean price change (4 places) and
    volume in millions (2 places). A NULL sector is its own group."""
    year = to_date_value(as_of).year
    rows = star(
        facts, companies, "sector", first=dt.date(year, 1, 1), last=dt.date(year, 12, 31)
    )
    return _sector_figures(rows, "sector").orderBy(
        F.desc_nulls_first("avg_daily_price_change"), F.asc_nulls_first("sector")
    )


def dashboard_sector_performance(facts: DataFrame, companies: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dashboard's sector chart: :func:`sector_performance_year` with its mean renamed."""
    return sector_performance_year(facts, companies, as_of).withColumnRenamed(
        "avg_daily_price_change", "avg_daily_change"
    )


def sector_performance_history(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """The yearly sector figures for every year with facts."""
    rows = star(facts, companies, "sector").withColumn("year", F.year("date"))
    return _sector_figures(rows, "year", "sector").orderBy(
        "year", F.desc_nulls_first("avg_daily_price_change"), F.asc_nulls_first("sector")
    )


def quarterly_volume(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Volume in millions per calendar year, quarter and symbol."""
    rows = star(facts, companies, "symbol").select(
        F.year("date").alias("year"), F.quarter("date").alias("quarter"), "symbol", "volume"
    )
    return (
        rows.groupBy("year", "quarter", "symbol")
        .agg(_as_double(volume_millions("volume"), "total_volume_millions"))
        .orderBy("year", "quarter", "symbol")
        .select(
            "year",
            F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("quarter_name"),
            "symbol",
            "total_volume_millions",
        )
    )


def top_closes(facts: DataFrame, companies: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest closes ever loaded (NULL closes first), ties by symbol then date.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one task, so only
    ``k`` rows per partition move.
    """
    rows = star(facts, companies, "symbol", "company_name")
    return (
        rows.orderBy(F.desc_nulls_first("close_price"), F.asc("symbol"), F.asc("date"))
        .limit(k)
        .select("symbol", "company_name", "date", "close_price")
    )


def company_directory(companies: DataFrame) -> DataFrame:
    """Every company of the dimension, sorted by symbol."""
    return companies.select("symbol", "company_name", "sector").orderBy("symbol")


def default_symbols(companies: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` company symbols in code-point order, with their position."""
    first = companies.select("symbol").orderBy("symbol").limit(n)
    return first.select(
        "symbol",
        F.row_number().over(_single_order()).cast("int").alias("position"),
    ).orderBy("position")


def _single_order():
    from pyspark.sql import Window

    # Ranks at most ``n`` rows left by a top-n limit, so one ordered partition is fine.
    return Window.orderBy("symbol")


def default_symbol_list(companies: DataFrame, n: int = 5) -> list[str]:
    """The default choice as a Python list (at most ``n`` values reach the driver)."""
    return [r["symbol"] for r in default_symbols(companies, n).collect()]


def price_history(facts: DataFrame, companies: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Every calendar-day fact of the chosen symbols, by date then symbol; an empty choice is empty."""
    chosen = companies.where(F.col("symbol").isin(list(symbols))) if symbols else companies.limit(0)
    rows = fact_days(facts).join(chosen.select("company_id", "symbol"), "company_id")
    return rows.select(
        "date", "symbol", "close_price", "volume", "price_change", "daily_range"
    ).orderBy("date", "symbol")


def selection_kpis(facts: DataFrame, companies: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """How many symbols were chosen, how many price-history rows they have, and the latest day."""
    history = price_history(facts, companies, symbols)
    return history.agg(
        F.lit(len(set(symbols))).cast("int").alias("symbols_selected"),
        F.count(F.lit(1)).alias("rows_loaded"),
        F.max("date").alias("latest_trading_day"),
    )


def fact_coverage_by_company(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company with calendar-day facts: rows loaded, first and latest trading day."""
    rows = star(facts, companies, "symbol")
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.min("date").alias("first_trading_day"),
        F.max("date").alias("latest_trading_day"),
    ).orderBy("symbol")


def high_water_mark(facts: DataFrame) -> DataFrame:
    """The latest calendar day among facts, as one row; NULL when no fact is in the calendar."""
    return (
        facts.where(date_id_in_calendar("date_id"))
        .agg(F.max("date_id").alias("m"))
        .select(date_of("m").alias("last_date"))
    )


def approx_range_quantiles_by_sector(
    facts: DataFrame, companies: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 95th percentile of daily range per sector over all facts.

    ``percentile_approx`` keeps a mergeable sketch per group, so a dominant sector is combined
    map-side; its rank error is at most ``n / accuracy``. The row count is exact.
    """
    rows = facts.where(F.col("daily_range").isNotNull()).join(
        companies.select("company_id", "sector"), "company_id"
    )
    q = F.percentile_approx(F.col("daily_range").cast("double"), [0.5, 0.95], accuracy)
    return (
        rows.groupBy("sector")
        .agg(F.count(F.lit(1)).alias("ranges"), q.alias("q"))
        .select(
            "sector",
            "ranges",
            F.col("q")[0].alias("p50_range"),
            F.col("q")[1].alias("p95_range"),
        )
        .orderBy(F.asc_nulls_first("sector"))
    )


def missing_trading_days(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Weekdays without a fact between each company's first and last fact day.

    Days are first made distinct per company, so a company contributes at most one row per day
    however many copies it has; each gap between consecutive days is then expanded alone.
    """
    from pyspark.sql import Window

    days = facts.select("company_id", "date_id").distinct()
    w = Window.partitionBy("company_id").orderBy("date_id")
    gaps = (
        days.withColumn("prev", F.lag("date_id").over(w))
        .where(F.col("date_id") - F.col("prev") > 1)
        .select(
            "company_id",
            F.explode(
                F.sequence(date_of(F.col("prev") + 1), date_of(F.col("date_id") - 1))
            ).alias("date"),
        )
        .where(F.weekday("date") < 5)
    )
    names = companies.select("company_id", "symbol")
    return gaps.join(names, "company_id", "left").select("company_id", "symbol", "date")


def companies_without_prices(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies of the dimension with no fact row at all."""
    loaded = facts.select("company_id").distinct()
    return companies.join(loaded, "company_id", "left_anti").select(
        "company_id", "symbol", "company_name"
    )


def analysis_reports(facts: DataFrame, companies: DataFrame, as_of=DEFAULT_AS_OF, k: int = 5) -> dict[str, DataFrame]:
    """The five fixed warehouse reports, keyed by name."""
    return {
        "best_performers_month": best_performers_month(facts, companies, as_of),
        "most_volatile": most_volatile(facts, companies),
        "sector_performance_year": sector_performance_year(facts, companies, as_of),
        "quarterly_volume": quarterly_volume(facts, companies),
        "top_closes": top_closes(facts, companies, k),
    }


def dashboard_datasets(
    facts: DataFrame, companies: DataFrame, symbols: Sequence[str] | None = None, as_of=DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """Every dataset of the dashboard page for one symbol choice (default: the first five)."""
    chosen = default_symbol_list(companies) if symbols is None else list(symbols)
    return {
        "company_directory": company_directory(companies),
        "default_symbols": default_symbols(companies),
        "price_history": price_history(facts, companies, chosen),
        "selection_kpis": selection_kpis(facts, companies, chosen),
        "dashboard_sector_performance": dashboard_sector_performance(facts, companies, as_of),
        "dashboard_volatility": dashboard_volatility(facts, companies),
    }


# -- expected rows as DuckDB SQL, for the reports -------------------------------------------
# Each statement reads views named after the input tables (price_facts, company_dim) and states
# the report's rows exactly; tests compare the DataFrame results with them. Exact means are
# written with integer arithmetic because DuckDB divides decimals as doubles.


def _duck_mean(x: str, places: int) -> str:
    """Exact mean of a 2-place decimal column rounded half away from zero, as DuckDB SQL."""
    scale = 10 ** places
    return (
        f"CAST(sign(sum({x})) * ((2 * CAST(abs(sum({x})) * {scale} AS HUGEINT) + count({x})) "
        f"// (2 * count({x}))) / {scale} AS DOUBLE)"
    )


def price_trends(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Closing prices per company and day with the change from the day before and moving averages.

    Of several rows for one company and day, that with the smallest id counts. Sums are exact
    decimals; a company's own history is the largest group that a task orders.
    """
    once = facts.where(date_id_in_calendar("date_id") & F.col("close_price").isNotNull()).groupBy("company_id", "date_id")
    closes = once.agg(F.min_by("close_price", "price_id").alias("close_price")).join(companies.select("company_id", "symbol"), "company_id")
    order = Window.partitionBy("company_id").orderBy("date_id")

    def average(days: int):
        recent = order.rowsBetween(1 - days, 0)
        return F.sum("close_price").over(recent).cast("double") / F.count(F.lit(1)).over(recent)

    trends = closes.withColumns({"previous_close": F.lag("close_price").over(order), "average_20": average(20), "average_50": average(50)})
    change = (100 * (F.col("close_price") - F.col("previous_close"))).cast("double")
    before = F.nullif(F.col("previous_close").cast("double"), F.lit(0.0))
    return trends.select("company_id", "symbol", date_of("date_id").alias("date"), "close_price", "previous_close", F.try_divide(change, before).alias("change_pct"), "average_20", "average_50")



_DUCK_MILLIONS = "CAST(round(CAST(sum(f.volume) AS DECIMAL(38,0)) / 1000000, 2) AS DOUBLE)"
_DUCK_STAR = (
    "FROM price_facts f JOIN company_dim c ON f.company_id = c.company_id "
    "WHERE f.date_id BETWEEN 1 AND 4018"
)
_DUCK_DAY = "(DATE '2019-12-31' + f.date_id)"

BEST_PERFORMERS_MONTH_SQL = f"""
SELECT c.symbol, c.company_name, c.sector,
       {_duck_mean('f.price_change', 2)} AS avg_daily_change,
       CAST(sum(f.price_change) AS DOUBLE) AS total_month_change
{_DUCK_STAR} AND {_DUCK_DAY} BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
GROUP BY c.symbol, c.company_name, c.sector
ORDER BY total_month_change DESC NULLS FIRST, c.symbol
"""

MOST_VOLATILE_SQL = f"""
SELECT c.symbol, c.sector,
       {_duck_mean('f.daily_range', 2)} AS avg_daily_range,
       CAST(max(f.daily_range) AS DOUBLE) AS max_single_day_range
FROM price_facts f JOIN company_dim c ON f.company_id = c.company_id
GROUP BY c.symbol, c.sector
ORDER BY avg_daily_range DESC NULLS FIRST, c.symbol
"""

SECTOR_PERFORMANCE_YEAR_SQL = f"""
SELECT c.sector,
       {_duck_mean('f.price_change', 4)} AS avg_daily_price_change,
       {_DUCK_MILLIONS} AS total_volume_millions
{_DUCK_STAR} AND year({_DUCK_DAY}) = 2024
GROUP BY c.sector
ORDER BY avg_daily_price_change DESC NULLS FIRST, c.sector NULLS FIRST
"""

QUARTERLY_VOLUME_SQL = f"""
SELECT CAST(year({_DUCK_DAY}) AS INTEGER) AS year,
       'Q' || CAST(quarter({_DUCK_DAY}) AS VARCHAR) AS quarter_name,
       c.symbol,
       {_DUCK_MILLIONS} AS total_volume_millions
{_DUCK_STAR}
GROUP BY year({_DUCK_DAY}), quarter({_DUCK_DAY}), c.symbol
ORDER BY year, quarter({_DUCK_DAY}), c.symbol
"""

TOP_CLOSES_SQL = f"""
SELECT c.symbol, c.company_name, {_DUCK_DAY} AS date, f.close_price
{_DUCK_STAR}
ORDER BY f.close_price DESC NULLS FIRST, c.symbol, date
LIMIT 5
"""

COMPANY_DIRECTORY_SQL = "SELECT symbol, company_name, sector FROM company_dim ORDER BY symbol"

DEFAULT_SYMBOLS_SQL = """
SELECT symbol, CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS position
FROM company_dim ORDER BY symbol LIMIT 5
"""

HIGH_WATER_MARK_SQL = """
SELECT DATE '2019-12-31' + max(date_id) AS last_date FROM price_facts WHERE date_id BETWEEN 1 AND 4018
"""

FACT_COVERAGE_BY_COMPANY_SQL = f"""
SELECT c.symbol, count(*) AS rows_loaded, min({_DUCK_DAY}) AS first_trading_day,
       max({_DUCK_DAY}) AS latest_trading_day
{_DUCK_STAR}
GROUP BY c.symbol ORDER BY c.symbol
"""

COMPANIES_WITHOUT_PRICES_SQL = """
SELECT company_id, symbol, company_name FROM company_dim c
WHERE NOT EXISTS (SELECT 1 FROM price_facts f WHERE f.company_id = c.company_id)
"""

MONTHLY_PERFORMANCE_HISTORY_SQL = f"""
SELECT CAST(year({_DUCK_DAY}) AS INTEGER) AS year, CAST(month({_DUCK_DAY}) AS INTEGER) AS month,
       c.symbol, c.company_name, c.sector,
       {_duck_mean('f.price_change', 2)} AS avg_daily_change,
       CAST(sum(f.price_change) AS DOUBLE) AS total_month_change
{_DUCK_STAR}
GROUP BY year({_DUCK_DAY}), month({_DUCK_DAY}), c.symbol, c.company_name, c.sector
"""

SECTOR_PERFORMANCE_HISTORY_SQL = f"""
SELECT CAST(year({_DUCK_DAY}) AS INTEGER) AS year, c.sector,
       {_duck_mean('f.price_change', 4)} AS avg_daily_price_change,
       {_DUCK_MILLIONS} AS total_volume_millions
{_DUCK_STAR}
GROUP BY year({_DUCK_DAY}), c.sector
"""
