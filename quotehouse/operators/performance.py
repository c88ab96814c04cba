"""Price reports over each company's whole history: overview, period bars, risk and correlation.

They read the facts of calendar days. Of several rows for one company and day, that with the smallest
id counts; facts of companies that the dimension lacks are left out. A company has at most one row for
each of the calendar's days, so its history is a group of bounded size.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.calendar import CALENDAR_DAYS, date_of
from quotehouse.operators.reports import DEFAULT_AS_OF, fact_days

TRADING_DAYS = 252
BLOCK = 128  # companies in a block of the correlation matrix


def _daily(facts: DataFrame, companies: DataFrame, *columns: str) -> DataFrame:
    """company_id, date_id, symbol and the columns, once for each company and day."""
    chosen = [F.min_by(c, "price_id").alias(c) for c in columns]
    return facts.groupBy("company_id", "date_id").agg(*chosen).join(companies.select("company_id", "symbol"), "company_id")


def _percent(now: Column, base: Column) -> Column:
    return (100 * (now - base)).cast("double") / base.cast("double")


def market_overview(facts: DataFrame, companies: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each company's last close up to a day, its changes over usual periods and its yearly range.

    A change compares with the latest close on or before the period's start and is null without one.
    """
    priced = fact_days(facts, last=as_of).where("close_price > 0")
    last = priced.groupBy("company_id").agg(F.max(date_of("date_id")).alias("last_date"))
    days = _daily(priced, companies, "close_price", "high_price", "low_price").join(last, "company_id").withColumn("date", date_of("date_id"))

    end = F.col("last_date")
    starts = {
        "week": F.date_sub(end, 7),
        "month": F.add_months(end, -1),
        "quarter": F.add_months(end, -3),
        "year": F.add_months(end, -12),
        "ytd": F.make_date(F.year(end) - 1, F.lit(12), F.lit(31)),
    }
    bases = [F.max_by("close_price", F.when(F.col("date") <= start, F.col("date"))).alias(name) for name, start in starts.items()]
    recent = F.col("date") > starts["year"]
    found = days.groupBy("company_id", "symbol", "last_date").agg(
        F.max_by("close_price", "date").alias("last_close"),
        *bases,
        F.max(F.when(recent, F.col("high_price"))).alias("year_high"),
        F.min(F.when(recent, F.col("low_price"))).alias("year_low"),
    )
    changes = [_percent(F.col("last_close"), F.col(name)).alias(f"change_{name}") for name in starts]
    return found.select("company_id", "symbol", "last_date", "last_close", *changes, "year_high", "year_low")


def period_bars(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Weekly, monthly, quarterly and yearly bars of every company; weeks start on Monday."""
    days = _daily(fact_days(facts), companies, "open_price", "high_price", "low_price", "close_price", "volume").withColumn("date", date_of("date_id"))
    periods = [F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in ("week", "month", "quarter", "year")]
    rows = days.select("*", F.inline(F.array(*periods)))
    return rows.groupBy("company_id", "symbol", "period", "period_start").agg(
        F.min_by("open_price", F.when(F.col("open_price").isNotNull(), F.col("date"))).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", F.when(F.col("close_price").isNotNull(), F.col("date"))).alias("close_price"),
        F.sum(F.col("volume").cast("decimal(28,0)")).alias("volume"),
        F.count("*").cast("int").alias("trading_days"),
    )


def daily_returns(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """company_id, symbol, date_id, close_price and day_return: the close over that of the row before, minus 1."""
    closes = _daily(fact_days(facts).where("close_price > 0"), companies, "close_price")
    before = F.lag("close_price").over(Window.partitionBy("company_id").orderBy("date_id"))
    return closes.withColumn("day_return", F.col("close_price").cast("double") / before.cast("double") - 1)


def risk_profile(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Yearly volatility of each company's returns, and its deepest fall from a peak.

    The fall's dates are null where no close lies below an earlier one.
    """
    order = Window.partitionBy("company_id").orderBy("date_id")
    days = daily_returns(facts, companies).withColumn("peak", F.max(F.struct("close_price", "date_id")).over(order))
    days = days.withColumn("drawdown", F.col("close_price").cast("double") / F.col("peak.close_price").cast("double") - 1)
    found = days.groupBy("company_id", "symbol").agg(
        F.count("day_return").cast("int").alias("return_days"),
        (F.stddev_samp("day_return") * F.sqrt(F.lit(TRADING_DAYS))).alias("volatility"),
        F.min(F.struct("drawdown", "date_id", "peak")).alias("worst"),
    )
    # Same partitions as above, so this join needs no further shuffle.
    later = days.select("company_id", "date_id", "close_price").join(found.select("company_id", "worst"), "company_id")
    later = later.where((F.col("date_id") > F.col("worst.date_id")) & (F.col("close_price") >= F.col("worst.peak.close_price")))
    recovered = later.groupBy("company_id").agg(F.min("date_id").alias("recovered"))

    def when_fallen(date_id: str) -> Column:
        return F.when(F.col("worst.drawdown") < 0, date_of(date_id))

    return found.join(recovered, "company_id", "left").select(
        "company_id", "symbol", "return_days", "volatility", F.col("worst.drawdown").alias("max_drawdown"),
        when_fallen("worst.peak.date_id").alias("peak_date"), when_fallen("worst.date_id").alias("trough_date"), when_fallen("recovered").alias("recovered_date"),
    )


def _correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and Pearson correlation of each row of one block with each of the other.

    Days without a return are NaN. The correlation is NaN where either side's returns are all equal.
    """
    a_known, b_known = (~np.isnan(x) * 1.0 for x in (left, right))
    a, b = np.nan_to_num(left), np.nan_to_num(right)
    shared = a_known @ b_known.T
    n = np.maximum(shared, 1)
    a_sum, b_sum = a @ b_known.T, a_known @ b.T
    a_spread, b_spread = (a * a) @ b_known.T - a_sum**2 / n, a_known @ (b * b).T - b_sum**2 / n
    with np.errstate(all="ignore"):
        found = (a @ b.T - a_sum * b_sum / n) / np.sqrt(a_spread * b_spread)
        # Where sums leave little of a spread, it is taken anew from the returns themselves.
        unsure = (a_spread < 1e-6 * ((a * a) @ b_known.T)) | (b_spread < 1e-6 * (a_known @ (b * b).T)) | ~np.isfinite(found)
        for i, j in zip(*np.nonzero(unsure & (shared > 1))):
            both = ~np.isnan(left[i]) & ~np.isnan(right[j])
            x, y = left[i][both], right[j][both]
            level = (x == x[0]).all() or (y == y[0]).all()
            x, y = x - x.mean(), y - y.mean()
            found[i, j] = np.nan if level else x @ y / np.sqrt((x @ x) * (y @ y))
    return shared.astype(np.int32), np.clip(found, -1, 1)


def return_correlations(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Correlation of daily returns for every pair of companies with at least two shared days.

    Companies are dealt into blocks, and each pair of blocks is a matrix product: a task holds the
    returns of two blocks, and no row is made for a pair's single days.
    """
    returns = daily_returns(facts, companies).where("day_return is not null")
    series = returns.groupBy("company_id", "symbol").agg(F.collect_list(F.struct("date_id", "day_return")).alias("days"))
    blocks = -(-companies.count() // BLOCK)
    own = F.pmod(F.xxhash64("company_id"), F.lit(max(1, blocks))).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))).alias("other")
    dealt = series.select("company_id", "symbol", F.col("days.date_id").alias("at"), F.col("days.day_return").alias("returns"), own.alias("own"), others)
    tiles = dealt.withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))

    def tile(rows: pa.Table) -> pa.Table:
        table = np.full((rows.num_rows, CALENDAR_DAYS + 1), np.nan)
        for i, (at, found) in enumerate(zip(rows["at"].to_pylist(), rows["returns"].to_pylist())):
            table[i, at] = found
        ids, names, block = rows["company_id"].to_numpy(), np.array(rows["symbol"].to_pylist(), object), rows["own"].to_numpy()
        left, right = np.flatnonzero(block == rows["first"][0].as_py()), np.flatnonzero(block == rows["second"][0].as_py())
        shared, found = _correlations(table[left], table[right])
        pairs = shared > 1
        if rows["first"][0] == rows["second"][0]:
            pairs &= ids[left][:, None] < ids[right]
        i, j = np.nonzero(pairs)
        a, b = left[i], right[j]
        a, b = np.where(ids[a] < ids[b], a, b), np.where(ids[a] < ids[b], b, a)
        columns = [ids[a], ids[b], names[a], names[b], shared[i, j], pa.array(found[i, j], from_pandas=True)]
        return pa.table(columns, names=["company_a", "company_b", "symbol_a", "symbol_b", "shared_days", "correlation"])

    out = "company_a long, company_b long, symbol_a string, symbol_b string, shared_days int, correlation double"
    return tiles.drop("other").groupBy("first", "second").applyInArrow(tile, out)
