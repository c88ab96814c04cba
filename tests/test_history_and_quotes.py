"""Company history, quote board and SQL tables against plain Python; made-up responses are marked as such."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from payload_builders import LANDING_SCHEMA, bar, landing_rows, series_body

from quotehouse.operators.cleaning import clean_prices
from quotehouse.operators.ingest import current_payloads, parse_price_bars
from quotehouse.plans import datasets
from quotehouse.sources import staging
from quotehouse.streaming import ingest, quotes

KEYS = ("Name", "Sector", "Industry", "Exchange", "Country", "Currency")


def test_quote_board_in_any_order(spark, workdir):
    chance, landings = random.Random(7), []
    for i in range(60):  # made-up landings that repeat keys, revise days and arrive late
        symbol = chance.choice(["AAA", "BBB", "CCC"])
        days = {f"2024-04-{day:02d}": bar("5", "6", "4", str(chance.randrange(5)), str(chance.randrange(1, 9))) for day in chance.sample(range(1, 13), 3)}
        landings.append((i, f"raw/2024-04-12/{symbol}.json", dt.date(2024, 4, 12), dt.datetime(2024, 4, 12, chance.randrange(24)), series_body(days)))
    days = defaultdict(dict)
    for number, key, _, landed, body in sorted(landings, key=lambda r: (r[3], r[0])):
        for day, b in json.loads(body)["Time Series (Daily)"].items():
            if dt.date.fromisoformat(day).weekday() < 5 and float(b["4. close"]) > 0:
                days[key[15:-5]][dt.date.fromisoformat(day)] = (float(b["4. close"]), int(b["5. volume"]), landed)
    want = {}
    for symbol, found in days.items():
        (last, (close, volume, landed)), before = max(found.items()), sorted(found.items())[-2][1][0]
        want[symbol] = (symbol, last, close, volume, before, pytest.approx(100 * (close - before) / before), landed)
    chance.shuffle(landings)
    for start in (0, 20, 40):  # the stream stops after each part and goes on from its checkpoint
        spark.createDataFrame(landings[start : start + 20], LANDING_SCHEMA).repartition(3).write.mode("append").parquet(f"{workdir}/landings")
        stream = ingest.landing_stream(spark, f"{workdir}/landings", max_files_per_trigger=2)
        quotes.start_quote_board(stream, f"{workdir}/board", f"{workdir}/checkpoint").awaitTermination()
    assert {r.symbol: tuple(r) for r in quotes.quotes(spark, f"{workdir}/board").collect()} == want


def test_sql_tables(spark, sf0001):
    for _ in range(2):  # publishing again changes nothing
        got = {(r.table_name, r.column_name): r for r in datasets.warehouse_sql_tables(spark, sf0001).collect()}
    facts = {r.price_id: r for r in spark.read.parquet(f"{sf0001}/price_facts.parquet").collect()}.values()
    companies = spark.read.parquet(f"{sf0001}/company_dim.parquet").collect()
    assert len(got) == 10 + 8 + 11 and got["dim_date", "quarter"].data_type == "int" and got["dim_date", "date"].distinct_count == 4018
    for table, rows in (("fact_stock_prices", facts), ("dim_company", companies)):
        for position, column in enumerate(companies[0].__fields__ if table == "dim_company" else next(iter(facts)).__fields__, 1):
            values = [r[column] for r in rows]
            r = got[table, column]
            assert (r.position, r.row_count, r.null_count, r.distinct_count) == (position, len(rows), values.count(None), len(set(values) - {None}))
    assert spark.sql("SELECT count(*) FROM fact_stock_prices JOIN dim_date USING (date_id)").first()[0] == len(facts)


def test_strings_are_no_bars(spark):
    good = bar("10", "11", "9", "10.5", "100")
    # Made-up entries: a string that holds the text of a bar, and a bar that replaces such a string.
    body = series_body({"2024-04-01": json.dumps(good), "2024-04-02": good, "2024-04-03": " " + json.dumps(good)})
    doubled = body[:-2] + f', "2024-04-01": {json.dumps(good)}}}}}'
    rows = spark.createDataFrame(landing_rows([("AAA", body), ("BBB", doubled)]), LANDING_SCHEMA)
    got = {(r.symbol, r.date_key): r.reject_reason for r in parse_price_bars(current_payloads(rows)).collect()}
    assert got == {
        ("AAA", "2024-04-01"): "not_object", ("AAA", "2024-04-02"): None, ("AAA", "2024-04-03"): "not_object",
        ("BBB", "2024-04-01"): None, ("BBB", "2024-04-02"): None, ("BBB", "2024-04-03"): "not_object",
    }


def test_processed_csv_keeps_spaces_in_symbols(spark, workdir):
    body = series_body({"2024-04-01": bar("10", "11", "9", "10.5", "100")})
    bars = clean_prices(spark.createDataFrame(landing_rows([(" BBB", body), ("CCC ", body)]), LANDING_SCHEMA))
    staging.write_processed_csv(bars, workdir, "2024-04-01")
    assert {r.symbol for r in staging.read_processed_csv(spark, workdir, "2024-04-01").collect()} == {" BBB", "CCC "}
