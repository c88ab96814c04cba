"""Landed payloads, failed lookups and the dashboard's figures against plain Python."""

import datetime as dt
import glob
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from quotehouse.operators import loading
from quotehouse.plans import datasets
from quotehouse.sources import landing

FIRST, LAST = dt.date(2020, 1, 1), dt.date(2030, 12, 31)


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def calendar_facts(spark, folder):
    """Facts of known companies and calendar days as (date, company, fact)."""
    companies = {c.company_id: c for c in table(spark, folder, "company_dim")}
    days = [(dt.date(2019, 12, 31) + dt.timedelta(days=f.date_id), f) for f in table(spark, folder, "price_facts")]
    return [(day, companies[f.company_id], f) for day, f in days if f.company_id in companies and FIRST <= day <= LAST]


def test_landing_again_replaces_only_the_symbols_supplied(spark, workdir):
    def land(rows, day="2024-04-01"):
        stored = landing.land_raw_payloads(spark, spark.createDataFrame(rows, "symbol string, body string"), f"{workdir}/raw", day)
        return {(r.symbol, r.body) for r in stored.collect()}

    assert land([("NA", "{}"), ("1E5", " old\n")]) == {("NA", "{}"), ("1E5", " old\n")}
    assert land([("NA", "other day")], "2024-04-02") == {("NA", "other day")}
    assert land([("1E5", "new"), ("X.L", "é")]) == {("NA", "{}"), ("1E5", "new"), ("X.L", "é")}
    assert {r.body for r in landing.read_landed(spark, f"{workdir}/raw", "2024-04-02").collect()} == {"other day"}


def test_landing_many_symbols_makes_few_folders(spark, workdir):
    rows = spark.range(400).select(F.lit(FIRST).alias("snapshot_date"), F.concat(F.lit("S"), "id").alias("symbol"), F.lit("{}").alias("body"))
    landing.land_snapshots(spark, rows, f"{workdir}/raw")
    landing.land_snapshots(spark, rows.limit(1).withColumn("body", F.lit("new")), f"{workdir}/raw")
    assert sorted(r.body for r in landing.read_landed(spark, f"{workdir}/raw", FIRST).collect()) == ["new", *["{}"] * 399]
    assert len(glob.glob(f"{workdir}/raw/*/*/")) <= landing.SYMBOL_GROUPS


def test_lookup_failures(spark):
    bars = [("AB", FIRST), ("AB", LAST), ("AB", FIRST - dt.timedelta(days=1)), ("ab", FIRST), ("ZZ", LAST + dt.timedelta(days=1)), (None, FIRST)]
    companies = spark.createDataFrame([("AB", 1), ("CD", 2)], "symbol string, company_id long")
    found = loading.lookup_failures(spark.createDataFrame(bars, "symbol string, sale_date date"), companies)
    assert {tuple(r) for r in found.collect()} == {
        (*bars[2], "date_outside_calendar"),
        (*bars[3], "unknown_symbol"),
        (*bars[4], "unknown_symbol"),
        (*bars[5], "unknown_symbol"),
    }


def test_price_history_and_its_figures(spark, sf0001):
    facts = calendar_facts(spark, sf0001)
    symbols = sorted({company.symbol for _, company, _ in facts})[1:4]
    chosen = [(day, c.symbol, f.close_price, f.volume, f.price_change, f.daily_range) for day, c, f in facts if c.symbol in symbols]
    got = [tuple(r) for r in datasets.price_history(spark, sf0001, symbols).collect()]
    assert [r[:2] for r in got] == sorted(r[:2] for r in chosen)
    assert sorted(got, key=str) == sorted(chosen, key=str)
    assert tuple(datasets.selection_kpis(spark, sf0001, symbols).first()) == (3, len(chosen), max(r[0] for r in chosen))
    assert datasets.price_history(spark, sf0001, []).count() == 0


def test_dashboard_sector_performance(spark, sf0001):
    changes, volumes = defaultdict(list), defaultdict(int)
    for day, company, fact in calendar_facts(spark, sf0001):
        if day.year == 2024:
            changes[company.sector] += [] if fact.price_change is None else [fact.price_change]
            volumes[company.sector] += fact.volume or 0
    want = {
        sector: (
            float((sum(found) / len(found)).quantize(Decimal("0.0001"), ROUND_HALF_UP)),
            float((Decimal(volumes[sector]) / 1_000_000).quantize(Decimal("0.01"), ROUND_HALF_UP)),
        )
        for sector, found in changes.items()
    }
    got = datasets.dashboard_sector_performance(spark, sf0001, "2024-03-15").collect()
    assert {r.sector: (r.avg_daily_change, r.total_volume_millions) for r in got} == want
    assert [r.avg_daily_change for r in got] == sorted((r.avg_daily_change for r in got), reverse=True)
