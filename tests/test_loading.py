import datetime as dt

import pytest
from pyspark.sql import functions as F

from payload_builders import COMPANY_SCHEMA, LANDING_SCHEMA, WORKED_COMPANIES, bar, landing_rows, series_body, worked_example_payloads
from quotehouse.operators import loading
from quotehouse.operators.cleaning import clean_prices
from quotehouse.plans import jobs
from quotehouse.sources import staging
from quotehouse.sources.warehouse import Warehouse


def empty_warehouse(spark, root):
    companies = spark.createDataFrame(WORKED_COMPANIES, COMPANY_SCHEMA)
    return Warehouse(spark, root, base_companies=companies)


def worked_bars(spark):
    df = spark.createDataFrame(landing_rows(worked_example_payloads()), LANDING_SCHEMA)
    return clean_prices(df)


def test_first_load_and_rerun(spark, workdir):
    wh = empty_warehouse(spark, f"{workdir}/wh")
    appended, audit = jobs.load_bars(wh, worked_bars(spark))
    got = sorted((r.date_id, r.company_id, float(r.close_price), r.volume, float(r.price_change),
                  None if r.daily_range is None else float(r.daily_range)) for r in appended.collect())
    assert got == [
        (1549, 1, 98.0, 1005000, -1.0, 3.0),
        (1553, 1, 101.0, 1000000, 1.0, 3.0),
        (1553, 2, 50.13, 500000, 0.12, 1.0),
        (1553, 3, 10.25, 250000, 0.25, None),
        (1554, 1, 103.5, 2000000, 2.5, 3.5),
        (1554, 2, 49.5, 3000000, -0.5, None),
    ]
    assert audit["rows_unresolved"] == 2 and audit["rows_loaded"] == 6 and audit["watermark"] is None
    again, audit2 = jobs.load_bars(wh, worked_bars(spark))
    assert again.count() == 0 and audit2["rows_after_watermark"] == 0
    assert wh.facts().count() == 6


def _second_snapshot(spark):
    body_a = series_body({
        "2024-04-03": bar("104", "105", "103", "104.5", "10"),
        "2024-04-02": bar("101", "104", "100.5", "110", "2000000"),
    })
    body_c = series_body({
        "2024-04-03": bar("10", "11", "9", "10.5", "10"),
        "2024-04-02": bar("10", "11", "9", "10.5", "10"),
    })
    snap = dt.date(2024, 4, 3)
    return clean_prices(spark.createDataFrame(landing_rows([("AAA", body_a), ("CCC", body_c)], snap), LANDING_SCHEMA))


@pytest.mark.parametrize("mode,expected", [("watermark", 8), ("missing_keys", 9)])
def test_second_snapshot_modes(spark, workdir, mode, expected):
    wh = empty_warehouse(spark, f"{workdir}/wh")
    jobs.load_bars(wh, worked_bars(spark))
    jobs.load_bars(wh, _second_snapshot(spark), mode)
    assert wh.facts().count() == expected
    jobs.load_bars(wh, _second_snapshot(spark), mode)
    assert wh.facts().count() == expected
    # The revised close of a stored day is never taken.
    close = wh.facts().where("date_id = 1554 and company_id = 1").select("close_price").first()[0]
    assert float(close) == 103.5


def test_value_that_does_not_fit_writes_nothing(spark, workdir):
    wh = empty_warehouse(spark, f"{workdir}/wh")
    huge = series_body({"2024-04-01": bar("1", "2", "1", "99999999.995", "10"), "2024-04-02": bar("1", "2", "1", "2", "10")})
    bars = clean_prices(spark.createDataFrame(landing_rows([("AAA", huge)]), LANDING_SCHEMA))
    with pytest.raises(loading.LoadValidationError):
        jobs.load_bars(wh, bars)
    assert wh.facts().count() == 0


def test_processed_csv_round_trip(spark, workdir):
    bars = worked_bars(spark).union(
        spark.createDataFrame([("NA", dt.date(2024, 4, 1), 1.5, None, None, 2.0, 7, 0.5, None)], worked_bars(spark).schema)
    )
    staging.write_processed_csv(bars, workdir, dt.date(2024, 4, 2))
    back = staging.read_processed_csv(spark, workdir, dt.date(2024, 4, 2))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, bars.collect()), key=repr)
    with pytest.raises(Exception):
        staging.read_processed_csv(spark, workdir, dt.date(2024, 4, 9))


def test_staged_lines_fail_on_bad_line(spark):
    lines = spark.createDataFrame(
        [
            ("processed/2024-03-25/prices-00000.csv", 1, "symbol,sale_date,open_price,high_price,low_price,close_price,volume,price_change,daily_range"),
            ("processed/2024-03-25/prices-00000.csv", 2, "NA,2024-03-25,1.5,,,2.0,7,0.5,"),
            ("processed/2024-03-26/prices-00000.csv", 2, "AAA,2024-03-26,abc,,,2.0,7,0.5,"),
        ],
        "file_path string, line_no int, line string",
    )
    good = staging.read_staged_snapshot(lines, dt.date(2024, 3, 25)).collect()
    assert [tuple(r) for r in good] == [("NA", dt.date(2024, 3, 25), 1.5, None, None, 2.0, 7, 0.5, None)]
    with pytest.raises(Exception, match="unreadable staged line"):
        staging.read_staged_snapshot(lines, dt.date(2024, 3, 26)).collect()
    with pytest.raises(Exception):
        staging.read_staged_snapshot(lines, dt.date(2024, 3, 27))


def test_backfill_and_restart(spark, workdir, sf001):
    lines = spark.read.parquet(f"{sf001}/staged_price_lines.parquet")
    facts = spark.read.parquet(f"{sf001}/price_facts.parquet")
    companies = spark.read.parquet(f"{sf001}/company_dim.parquet")
    wh = Warehouse(spark, f"{workdir}/wh", base_facts=facts, base_companies=companies)
    out = jobs.backfill_staged_snapshots(wh, lines)
    keys = [(r.date_id, r.company_id) for r in out.collect()]
    assert len(keys) == len(set(keys)) > 0
    assert jobs.backfill_staged_snapshots(wh, lines).count() == len(keys)
    wh2 = Warehouse(spark, f"{workdir}/wh", base_facts=facts, base_companies=companies)
    assert len(wh2.runs("backfill")) == 5


def test_catch_up_equals_daily_runs(spark, workdir, sf0001):
    from quotehouse.plans import catch_up

    payloads = spark.read.parquet(f"{sf0001}/price_payloads.parquet")
    tracked = spark.read.parquet(f"{sf0001}/tracked_symbols.parquet")

    def fresh(name):
        return Warehouse(
            spark,
            f"{workdir}/{name}",
            base_facts=spark.read.parquet(f"{sf0001}/price_facts.parquet"),
            base_companies=spark.read.parquet(f"{sf0001}/company_dim.parquet"),
        )

    def key(df):
        return sorted((r.date_id, r.company_id, r.price_id, r.close_price, r.volume, r.daily_range) for r in df.collect())

    seq_wh = fresh("seq")
    seq = key(jobs.replay_daily_snapshots(spark, payloads, tracked, seq_wh, f"{workdir}/s/raw", f"{workdir}/s", f"{workdir}/s/w"))
    cu_wh = fresh("cu")
    cu = key(catch_up.catch_up_daily_snapshots(spark, payloads, tracked, cu_wh, f"{workdir}/c/raw", f"{workdir}/c", f"{workdir}/c/w"))
    assert seq == cu and len(cu) > 0
    assert {k: v["status"] for k, v in seq_wh.runs("daily_etl").items()} == {
        k: v["status"] for k, v in cu_wh.runs("daily_etl").items()
    }
    # A second catch-up over the same warehouse finds every snapshot done and appends nothing.
    again = catch_up.catch_up_daily_snapshots(spark, payloads, tracked, cu_wh, f"{workdir}/c/raw", f"{workdir}/c", f"{workdir}/c/w")
    assert key(again) == cu
