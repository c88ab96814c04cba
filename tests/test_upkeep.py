"""Upkeep jobs and the run log against plain Python over the same tables."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

from payload_builders import  bar
from pyspark.sql import functions as F

from quotehouse.operators.cleaning import clean_prices
from quotehouse.operators.dimensions import number_rows
from quotehouse.plans import catch_up, datasets, jobs
from quotehouse.sources.warehouse import Warehouse

PRICES = ("open_price", "high_price", "low_price", "close_price")
FIRST, LAST, ANCHOR = dt.date(2020, 1, 1), dt.date(2030, 12, 31), dt.date(2019, 12, 31)


def rows_of(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


def warehouse(spark, folder, root):
    tables = {name: spark.read.parquet(f"{folder}/{table}.parquet") for name, table in (("base_facts", "price_facts"), ("base_companies", "company_dim"))}
    return Warehouse(spark, root, **tables)


def valid_bars(spark, folder):
    for r in datasets.parse_price_bars(spark, folder).where("reject_reason is null").collect():
        if r.sale_date.weekday() < 5 and all(x is not None and x > 0 for x in (r.open_price, r.close_price, r.volume)):
            yield r


def money(value):
    return None if value is None else Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_run_log_follows_the_watermark(spark, sf0001, workdir):
    tracked = {r.symbol for r in rows_of(spark, sf0001, "tracked_symbols")}
    known = {r.symbol for r in rows_of(spark, sf0001, "company_dim")}
    mark = ANCHOR + dt.timedelta(max(r.date_id for r in rows_of(spark, sf0001, "price_facts")))
    bars = {}
    for r in valid_bars(spark, sf0001):
        if r.symbol in tracked:
            bars.setdefault(r.snapshot_date, set()).add((r.symbol, r.sale_date))
    wh = warehouse(spark, sf0001, f"{workdir}/wh")
    tables = [spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("price_payloads", "tracked_symbols")]
    for _ in range(2):  # a repeated catch-up adds no row to the log
        catch_up.catch_up_daily_snapshots(spark, *tables, wh, f"{workdir}/raw", workdir, f"{workdir}/work")
    log = {r.snapshot_date: r for r in jobs.daily_run_log(wh).collect()}
    assert set(log) == {r.snapshot_date for r in tables[0].select("snapshot_date").distinct().collect()}
    for day, row in sorted(log.items()):
        found = bars.get(day, set())
        fresh = {bar for bar in found if bar[1] > mark}
        loads = {bar for bar in fresh if bar[0] in known and FIRST <= bar[1] <= LAST}
        assert row.watermark == mark
        assert (row.rows_available, row.rows_after_watermark, row.rows_unresolved) == (len(found), len(fresh), len(fresh - loads))
        assert (row.error is None) == (row.status != "failed")
        if row.status != "failed":
            assert (row.rows_loaded, row.status) == (len(loads), "loaded" if loads else "nothing new")
            mark = max([mark, *(bar[1] for bar in loads)])
    assert wh.appended_facts().count() == sum(r.rows_loaded for r in log.values()) > 0


def test_numbers_have_no_gaps(spark):
    rows = spark.range(3000).select(F.concat(F.lit("S"), "id").alias("symbol"))
    assert sorted(r.n for r in number_rows(rows, "symbol", "n", 5).collect()) == list(range(5, 3005))
    assert number_rows(rows.limit(0), "symbol", "n", 5).count() == 0
