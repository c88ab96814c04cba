import datetime as dt
import json

import duckdb
import pytest

from quotehouse.operators import  reports
from quotehouse.plans import datasets


def _df(folder, table):
    return duckdb.connect().execute(f"select * from '{folder}/{table}.parquet'").fetchdf()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_integrity_report_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    facts, dims = _df(root, "price_facts"), _df(root, "company_dim")

    def dup_rows(frame, keys):
        sizes = frame.groupby(keys, dropna=False).size()
        return int(sizes[sizes > 1].sum())

    known = set(dims.company_id)
    want = {
        "fact_price_id_unique": dup_rows(facts, ["price_id"]),
        "fact_date_company_unique": dup_rows(facts, ["date_id", "company_id"]),
        "dim_company_id_unique": dup_rows(dims, ["company_id"]),
        "dim_symbol_unique": dup_rows(dims.dropna(subset=["symbol"]), ["symbol"]),
        "fact_company_fk": int((~facts.company_id.isin(known)).sum()),
        "fact_date_fk": int((~facts.date_id.between(1, 4018)).sum()),
        "dim_symbol_not_null": int(dims.symbol.isna().sum()),
        "fact_keys_not_null": int(facts[["price_id", "date_id", "company_id"]].isna().any(axis=1).sum()),
    }
    got = {r.check: (r.violations, r.passed) for r in datasets.warehouse_integrity_report(spark, root).collect()}
    assert got == {k: (v, v == 0) for k, v in want.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_trading_days_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    facts, dims = _df(root, "price_facts"), _df(root, "company_dim")
    names = dict(zip(dims.company_id, dims.symbol))
    want = set()
    anchor = dt.date(2019, 12, 31)
    for cid, grp in facts.groupby("company_id"):
        days = {anchor + dt.timedelta(days=int(d)) for d in grp.date_id}
        day = min(days)
        while day <= max(days):
            if day.weekday() < 5 and day not in days:
                want.add((int(cid), names.get(cid), day))
            day += dt.timedelta(days=1)
    got = {(r.company_id, r.symbol, r.date) for r in datasets.missing_trading_days(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_drift_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    raw, dims = _df(root, "company_profiles"), _df(root, "company_dim")
    latest = {}
    keys = [("Name", "company_name"), ("Sector", "sector"), ("Industry", "industry"),
            ("Exchange", "exchange"), ("Country", "country"), ("Currency", "currency")]
    for r in raw.itertuples():
        try:
            doc = json.loads(r.body) if r.body is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict) or "Symbol" not in doc:
            continue
        rank = (r.fetched_at, r.profile_id)
        if doc["Symbol"] not in latest or rank > latest[doc["Symbol"]][0]:
            latest[doc["Symbol"]] = (rank, {col: doc.get(k) for k, col in keys})
    want = set()
    for d in dims.itertuples():
        if d.symbol in latest:
            prof = latest[d.symbol][1]
            for _, col in keys:
                mine = getattr(d, col)
                mine = None if mine is None or (isinstance(mine, float)) else mine
                theirs = prof[col] if prof[col] is None else str(prof[col])
                if mine != theirs:
                    want.add((d.symbol, col, mine, theirs))
    got = {tuple(r) for r in datasets.profile_drift(spark, root).collect()}
    assert got == want


def test_dimension_setup_is_repeatable(spark, sf001, workdir):
    from quotehouse.plans import jobs
    from quotehouse.sources.warehouse import Warehouse

    wh = Warehouse(spark, f"{workdir}/wh", base_companies=spark.read.parquet(f"{sf001}/company_dim.parquet"))
    first = jobs.setup_dimensions(spark, wh, spark.read.parquet(f"{sf001}/company_profiles.parquet")).first()
    assert first.dates_added == 4018
    second = jobs.setup_dimensions(spark, wh, spark.read.parquet(f"{sf001}/company_profiles.parquet")).first()
    assert (second.dates_added, second.companies_added) == (0, 0)
    cal = {r.date: r for r in wh.calendar().collect()}
    row = cal[dt.date(2024, 3, 31)]
    assert (row.month_name, row.day_of_week_name, row.quarter_name, row.day_of_week, row.is_weekend) == (
        "March    ", "Sunday   ", "Q1", 7, True)
    assert row.date_id == 1552


def test_new_companies_get_fresh_ids(spark, workdir):
    from quotehouse.plans import jobs
    from quotehouse.sources.warehouse import Warehouse

    existing = spark.createDataFrame([(7, "AAA", "Alder", None, None, None, None, None)],
                                     "company_id bigint, symbol string, company_name string, sector string, industry string, exchange string, country string, currency string")
    # Made-up overview documents: a known symbol, a new one fetched twice, and a keyless error.
    docs = spark.createDataFrame(
        [
            (1, "AAA", dt.datetime(2024, 1, 1), json.dumps({"Symbol": "AAA", "Name": "Other"})),
            (2, "BBB", dt.datetime(2024, 1, 2), json.dumps({"Symbol": "BBB", "Name": "Birch", "Sector": "None"})),
            (3, "BBB", dt.datetime(2024, 1, 1), json.dumps({"Symbol": "BBB", "Name": "Birch early", "Sector": ""})),
            (4, "CCC", dt.datetime(2024, 1, 1), json.dumps({"Information": "made up"})),
        ],
        "profile_id bigint, requested_symbol string, fetched_at timestamp, body string",
    )
    wh = Warehouse(spark, f"{workdir}/wh", base_companies=existing)
    added = [tuple(r) for r in jobs.load_dim_company(wh, docs).collect()]
    assert added == [(8, "BBB", "Birch early", "", None, None, None, None)]
    assert jobs.load_dim_company(wh, docs).count() == 0
    long_name = spark.createDataFrame(
        [(5, "DDD", dt.datetime(2024, 1, 1), json.dumps({"Symbol": "DDDDDDDDDDDD"}))],
        "profile_id bigint, requested_symbol string, fetched_at timestamp, body string",
    )
    with pytest.raises(Exception, match="max_length"):
        jobs.load_dim_company(wh, long_name)
    assert wh.companies().count() == 2
