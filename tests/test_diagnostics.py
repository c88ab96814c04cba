"""Diagnoses of the landing zone and stacked reports against plain Python over the same tables."""

import datetime as dt
import json
import statistics
from collections import defaultdict

import pytest

from quotehouse.plans import datasets

DAY = dt.date(2024, 4, 1)


@pytest.fixture(scope="module")
def bars(spark, sf0001):
    return datasets.parse_price_bars(spark, sf0001).where("reject_reason is null").collect()


def valid(r):
    return r.sale_date.weekday() < 5 and all(x is not None and x > 0 for x in (r.open_price, r.close_price, r.volume))


def test_cleaning_counts(spark, sf0001, bars):
    keys = {r.object_key for r in spark.read.parquet(f"{sf0001}/price_payloads.parquet").collect() if r.snapshot_date == DAY}
    found = [r for r in bars if r.snapshot_date == DAY]
    clean = {(r.symbol, r.sale_date) for r in found if valid(r)}
    assert tuple(datasets.cleaning_counts(spark, sf0001).first()) == (len(keys), len(found), len(clean))
    assert tuple(datasets.cleaning_counts(spark, sf0001, dt.date(2020, 1, 1)).first()) == (0, 0, 0)


def test_bar_revisions(spark, sf0001, bars):
    versions = defaultdict(list)
    for r in filter(valid, bars):
        versions[r.symbol, r.sale_date].append(((r.open_price, r.high_price, r.low_price, r.close_price, r.volume), r.snapshot_date))
    want = set()
    for key, found in versions.items():
        values, days = {v for v, _ in found}, [d for _, d in found]
        if len(values) > 1:
            closes = [v[3] for v in values]
            want.add((*key, len(values), min(days), max(days), min(closes), max(closes)))
    assert {tuple(r) for r in datasets.bar_revisions(spark, sf0001).collect()} == want != set()


def test_missing_and_counted_symbols(spark, sf0001):
    accepted = defaultdict(set)
    for r in datasets.accept_price_payloads(spark, sf0001).collect():
        accepted[r.snapshot_date] |= {r.symbol} if r.accepted else set()
    tracked = {r.symbol for r in spark.read.parquet(f"{sf0001}/tracked_symbols.parquet").collect()}
    missing = {(r.snapshot_date, r.symbol) for r in datasets.missing_snapshot_symbols(spark, sf0001).collect()}
    assert missing == {(day, symbol) for day, found in accepted.items() for symbol in tracked - found}
    for r in datasets.approx_symbols_per_snapshot(spark, sf0001).collect():
        assert r[1] == pytest.approx(len(accepted[r.snapshot_date]), rel=0.1)


def test_stacked_reports_keep_order_and_nulls(spark, sf0001):
    rows = defaultdict(list)
    stacked = datasets.analysis_reports(spark, sf0001).collect() + datasets.dashboard_refresh(spark, sf0001).collect()
    for r in sorted(stacked, key=lambda r: r.place):
        rows[r.report].append(json.loads(r.row))
    for report in ("best_performers_month", "most_volatile", "quarterly_volume", "top_closes", "dashboard_volatility", "dashboard_sector_performance"):
        want = [json.loads(x) for x in getattr(datasets, report)(spark, sf0001).selectExpr("to_json(struct(*), map('ignoreNullFields', 'false'))").toPandas().iloc[:, 0]]
        assert rows[report] == want and want


def test_dashboard_volatility(spark, sf0001):
    symbols = {r.company_id: r.symbol for r in spark.read.parquet(f"{sf0001}/company_dim.parquet").collect()}
    ranges = defaultdict(list)
    for r in spark.read.parquet(f"{sf0001}/price_facts.parquet").collect():
        if r.company_id in symbols and r.daily_range is not None:
            ranges[symbols[r.company_id]].append(float(r.daily_range))
    for r in datasets.dashboard_volatility(spark, sf0001).collect():
        if ranges[r.symbol]:
            assert r.avg_daily_range == pytest.approx(statistics.mean(ranges[r.symbol]), abs=0.0051)
