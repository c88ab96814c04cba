"""Reports over whole price histories against plain Python over the same tables."""

import calendar
import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from quotehouse.plans import datasets

ANCHOR = dt.date(2019, 12, 31)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def histories(spark, folder, priced=True):
    """{company_id: [(date, row), ...]} in date order, each day once."""
    known = {r.company_id for r in spark.read.parquet(f"{folder}/company_dim.parquet").collect()}
    days = defaultdict(dict)
    for r in sorted(spark.read.parquet(f"{folder}/price_facts.parquet").collect(), key=lambda r: -r.price_id):
        if r.company_id in known and 1 <= r.date_id <= 4018 and not (priced and (r.close_price is None or r.close_price <= 0)):
            days[r.company_id][ANCHOR + dt.timedelta(r.date_id)] = r
    return {company: sorted(found.items()) for company, found in days.items()}


def months_before(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def returns_of(days):
    return {day: float(row.close_price) / float(before.close_price) - 1 for (_, before), (day, row) in zip(days, days[1:])}


def test_market_overview(spark, folder):
    as_of = dt.date(2024, 2, 29)
    got = {r.company_id: r for r in datasets.market_overview(spark, folder, as_of).collect()}
    want = {company: [x for x in days if x[0] <= as_of] for company, days in histories(spark, folder).items()}
    assert set(got) == {company for company, days in want.items() if days}
    for company, row in got.items():
        days = want[company]
        last = days[-1][0]
        starts = [last - dt.timedelta(7), *[months_before(last, n) for n in (1, 3, 12)], dt.date(last.year - 1, 12, 31)]
        bases = [[float(r.close_price) for day, r in days if day <= start][-1:] for start in starts]
        changes = [100 * (float(row.last_close) - base[0]) / base[0] if base else None for base in bases]
        assert (row.last_date, row.last_close) == (last, days[-1][1].close_price)
        assert [row.change_week, row.change_month, row.change_quarter, row.change_year, row.change_ytd] == [x if x is None else pytest.approx(x) for x in changes]
        year = [r for day, r in days if day > starts[3]]
        assert row.year_high == max((r.high_price for r in year if r.high_price is not None), default=None)
        assert row.year_low == min((r.low_price for r in year if r.low_price is not None), default=None)


def test_period_bars(spark, folder):
    starts = {
        "week": lambda d: d - dt.timedelta(d.weekday()), "month": lambda d: d.replace(day=1),
        "quarter": lambda d: dt.date(d.year, (d.month - 1) // 3 * 3 + 1, 1), "year": lambda d: dt.date(d.year, 1, 1),
    }
    want = defaultdict(list)
    for company, days in histories(spark, folder, priced=False).items():
        for day, row in days:
            for period, start in starts.items():
                want[company, period, start(day)].append(row)
    got = {(r.company_id, r.period, r.period_start): r for r in datasets.period_bars(spark, folder).collect()}
    assert set(got) == set(want)
    for key, rows in want.items():
        values = {c: [r[c] for r in rows if r[c] is not None] for c in ("open_price", "high_price", "low_price", "close_price", "volume")}
        opened, closed = values["open_price"][:1], values["close_price"][-1:]
        expected = (opened[0] if opened else None, max(values["high_price"], default=None), min(values["low_price"], default=None), closed[0] if closed else None)
        r = got[key]
        assert (r.open_price, r.high_price, r.low_price, r.close_price) == expected
        assert (r.volume, r.trading_days) == (sum(values["volume"]) if values["volume"] else None, len(rows))


def test_risk_profile(spark, folder):
    got = {r.company_id: r for r in datasets.risk_profile(spark, folder).collect()}
    want = histories(spark, folder)
    assert set(got) == set(want)
    for company, days in want.items():
        row, returns = got[company], list(returns_of(days).values())
        assert row.return_days == len(returns)
        assert row.volatility == (pytest.approx(statistics.stdev(returns) * math.sqrt(252)) if len(returns) > 1 else None)
        worst, peak = (0.0, None, None, None), None
        for day, r in days:
            if peak is None or r.close_price >= peak[0]:
                peak = (r.close_price, day)
            drawdown = float(r.close_price) / float(peak[0]) - 1
            if drawdown < worst[0]:
                worst = (drawdown, peak[1], day, peak[0])
        recovered = [day for day, r in days if worst[2] and day > worst[2] and r.close_price >= worst[3]]
        assert row.max_drawdown == pytest.approx(worst[0])
        assert (row.peak_date, row.trough_date, row.recovered_date) == (*worst[1:3], recovered[0] if recovered else None)


def test_return_correlations(spark, folder, monkeypatch):
    from quotehouse.operators import performance

    monkeypatch.setattr(performance, "BLOCK", 7)
    returns = {company: returns_of(days) for company, days in histories(spark, folder).items()}
    rows = datasets.return_correlations(spark, folder).collect()
    got = {(r.company_a, r.company_b): r for r in rows}
    want = {(a, b): returns[a].keys() & returns[b].keys() for a in returns for b in returns if a < b}
    want = {pair: shared for pair, shared in want.items() if len(shared) > 1}
    assert len(rows) == len(got) and set(got) == set(want)
    for (a, b), shared in want.items():
        x, y = ([returns[company][day] for day in shared] for company in (a, b))
        level = len(set(x)) == 1 or len(set(y)) == 1
        assert got[a, b].shared_days == len(shared)
        assert got[a, b].correlation == (None if level else pytest.approx(statistics.correlation(x, y), abs=1e-9))
