import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from payload_builders import COMPANY_SCHEMA, WORKED_COMPANIES
from quotehouse.operators import reports

FACT_SCHEMA = (
    "price_id bigint, date_id int, company_id bigint, open_price decimal(10,2), high_price decimal(10,2), "
    "low_price decimal(10,2), close_price decimal(10,2), volume bigint, price_change decimal(10,2), "
    "daily_range decimal(10,2), loaded_at timestamp_ntz"
)


def d(x):
    return None if x is None else Decimal(x)


def worked_facts(spark):
    """The six loaded facts of the worked example (made-up prices)."""
    t = dt.datetime(2024, 4, 2, 18)
    rows = [
        (1, 1549, 1, d("99.00"), d("100.00"), d("97.00"), d("98.00"), 1005000, d("-1.00"), d("3.00"), t),
        (2, 1553, 1, d("100.00"), d("102.00"), d("99.00"), d("101.00"), 1000000, d("1.00"), d("3.00"), t),
        (3, 1554, 1, d("101.00"), d("104.00"), d("100.50"), d("103.50"), 2000000, d("2.50"), d("3.50"), t),
        (4, 1553, 2, d("50.00"), d("50.50"), d("49.50"), d("50.13"), 500000, d("0.12"), d("1.00"), t),
        (5, 1554, 2, d("50.00"), None, d("49.00"), d("49.50"), 3000000, d("-0.50"), None, t),
        (6, 1553, 3, d("10.00"), None, d("9.00"), d("10.25"), 250000, d("0.25"), None, t),
    ]
    return spark.createDataFrame(rows, FACT_SCHEMA), spark.createDataFrame(WORKED_COMPANIES, COMPANY_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_worked_example_reports(spark):
    facts, companies = worked_facts(spark)
    as_of = dt.date(2024, 4, 2)
    assert rows(reports.best_performers_month(facts, companies, as_of)) == [
        ("AAA", "Alder", "TECH", 1.75, 3.5),
        ("CCC", "Cedar", None, 0.25, 0.25),
        ("BBB", "Birch", "TECH", -0.19, -0.38),
    ]
    assert rows(reports.most_volatile(facts, companies)) == [
        ("CCC", None, None, None),
        ("AAA", "TECH", 3.17, 3.5),
        ("BBB", "TECH", 1.0, 1.0),
    ]
    assert rows(reports.sector_performance_year(facts, companies, as_of)) == [
        ("TECH", 0.424, 7.51),
        (None, 0.25, 0.25),
    ]
    assert rows(reports.quarterly_volume(facts, companies)) == [
        (2024, "Q1", "AAA", 1.01),
        (2024, "Q2", "AAA", 3.0),
        (2024, "Q2", "BBB", 3.5),
        (2024, "Q2", "CCC", 0.25),
    ]
    assert rows(reports.top_closes(facts, companies)) == [
        ("AAA", "Alder", dt.date(2024, 4, 2), Decimal("103.50")),
        ("AAA", "Alder", dt.date(2024, 4, 1), Decimal("101.00")),
        ("AAA", "Alder", dt.date(2024, 3, 28), Decimal("98.00")),
        ("BBB", "Birch", dt.date(2024, 4, 1), Decimal("50.13")),
        ("BBB", "Birch", dt.date(2024, 4, 2), Decimal("49.50")),
    ]
    kpis = rows(reports.selection_kpis(facts, companies, ["AAA", "CCC"]))
    assert kpis == [(2, 4, dt.date(2024, 4, 2))]
    assert rows(reports.selection_kpis(facts, companies, [])) == [(0, 0, None)]
    assert reports.price_history(facts, companies, []).count() == 0


def test_month_without_facts_is_empty(spark):
    facts, companies = worked_facts(spark)
    assert reports.best_performers_month(facts, companies, dt.date(2023, 1, 10)).count() == 0


def test_mean_is_not_rounded_twice(spark):
    # 201 bars of one made-up sector: one change of 0.01, the rest 0. The exact mean is 0.0000498.
    t = dt.datetime(2024, 1, 1)
    facts = spark.createDataFrame(
        [(i, 1500 + i, 1, d("1.00"), d("1.00"), d("1.00"), d("1.00"), 1, d("0.01") if i == 0 else d("0.00"), d("0.00"), t) for i in range(201)],
        FACT_SCHEMA,
    )
    companies = spark.createDataFrame(WORKED_COMPANIES[:1], COMPANY_SCHEMA)
    out = rows(reports.sector_performance_year(facts, companies, dt.date(2024, 3, 1)))
    assert out[0][1] == 0.0


def test_ties_in_top_closes(spark):
    t = dt.datetime(2024, 1, 1)
    facts = spark.createDataFrame(
        [(i, 1500 + (i % 3), 1 + i // 3, d("1"), d("1"), d("1"), d("9.00"), 1, d("0"), d("0"), t) for i in range(6)],
        FACT_SCHEMA,
    )
    companies = spark.createDataFrame(WORKED_COMPANIES, COMPANY_SCHEMA)
    got = [(r.symbol, r.date) for r in reports.top_closes(facts, companies).collect()]
    assert got == [("AAA", dt.date(2024, 2, 8)), ("AAA", dt.date(2024, 2, 9)), ("AAA", dt.date(2024, 2, 10)),
                   ("BBB", dt.date(2024, 2, 8)), ("BBB", dt.date(2024, 2, 9))]


def _duck(folder):
    con = duckdb.connect()
    for t in ("price_facts", "company_dim"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v
