import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from payload_builders import LANDING_SCHEMA, bar, landing_rows, series_body, worked_example_payloads
from quotehouse.operators import cleaning, ingest
from quotehouse.sources import landing


def landings(spark, entries, snapshot=dt.date(2024, 4, 2)):
    return spark.createDataFrame(landing_rows(entries, snapshot), LANDING_SCHEMA)


def test_worked_example_counts(spark):
    df = landings(spark, worked_example_payloads())
    objects = ingest.current_payloads(df)
    parsed = ingest.parse_price_bars(objects)
    assert parsed.count() == 15
    ok = parsed.where("reject_reason is null")
    assert ok.count() == 12
    assert ok.where(F.weekday("sale_date") < 5).count() == 11
    valid = cleaning.valid_bars(parsed)
    assert valid.count() == 8
    clean = {(r.symbol, r.sale_date): r for r in cleaning.clean_bars(parsed).collect()}
    bbb = clean[("BBB", dt.date(2024, 4, 1))]
    assert bbb.price_change == 0.12 and bbb.daily_range == 1.0
    assert clean[("BBB", dt.date(2024, 4, 2))].high_price is None
    assert clean[("BBB", dt.date(2024, 4, 2))].daily_range is None
    assert clean[("AAA", dt.date(2024, 3, 28))].price_change == -1.0


def test_payload_reasons(spark):
    entries = [
        ("OK1", series_body({})),
        ("NUL", None),
        ("BAD", '{"Time Series (Daily)": {"2024-01-02": {"1. open": "1'),
        ("ARR", "[1, 2]"),
        ("ERR", json.dumps({"Error Message": "made up", "Note": "x"})),
    ]
    rows = {r.symbol: r for r in ingest.accept_price_payloads(landings(spark, entries)).collect()}
    assert rows["OK1"].accepted and rows["OK1"].reason is None
    assert rows["NUL"].reason == "null_body" and rows["NUL"].top_level_keys is None
    assert rows["BAD"].reason == "invalid_json"
    assert rows["ARR"].reason == "not_object"
    assert rows["ERR"].reason == "no_series" and rows["ERR"].top_level_keys == ["Error Message", "Note"]


def test_bar_edge_cases(spark):
    # A date key written twice (the later entry counts), a junk bar, an impossible date,
    # padded and signed numbers, a "1d" price and a JSON null field.
    body = (
        '{"Time Series (Daily)": {'
        '"2024-06-03": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1.5", "5. volume": "5"},'
        '"2024-06-04": "junk",'
        '"2024-02-30": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1.5", "5. volume": "5"},'
        '"20240605": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1.5", "5. volume": "5"},'
        '"2024-06-06": {"1. open": " 12.5 ", "2. high": "+13", "3. low": "1e1", "4. close": "12", "5. volume": " +7 "},'
        '"2024-06-07": {"1. open": "1d", "2. high": "2", "3. low": "1", "4. close": "1.5", "5. volume": "5"},'
        '"2024-06-10": {"1. open": null, "2. high": "2", "3. low": "1", "4. close": "1.5", "5. volume": "5"},'
        '"2024-06-11": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1.5", "5. volume": "123.0"},'
        '"2024-06-03": {"1. open": "3", "2. high": "4", "3. low": "2", "4. close": "3.5", "5. volume": "9"}'
        "}}"
    )
    parsed = {r.date_key: r for r in ingest.parse_price_bars(
        ingest.current_payloads(landings(spark, [("EDG", body)]))).collect()}
    assert len(parsed) == 8
    assert parsed["2024-06-03"].open_price == 3.0 and parsed["2024-06-03"].volume == 9
    assert parsed["2024-06-04"].reject_reason == "not_object"
    assert parsed["2024-02-30"].reject_reason == "bad_date"
    assert parsed["20240605"].reject_reason == "bad_date"
    r = parsed["2024-06-06"]
    assert (r.open_price, r.high_price, r.low_price, r.volume, r.reject_reason) == (12.5, 13.0, 10.0, 7, None)
    assert parsed["2024-06-07"].reject_reason == "bad_number"
    assert parsed["2024-06-10"].reject_reason == "missing_field"
    assert parsed["2024-06-11"].reject_reason == "bad_number"
    assert parsed["2024-06-11"].open_price is None


def test_first_valid_copy_wins(spark):
    # Three snapshots carry the same bar; the first has volume 0 and is filtered out first.
    rows = []
    for i, vol in enumerate(["0", "100", "200"]):
        snap = dt.date(2024, 4, 1) + dt.timedelta(days=i)
        rows += [
            (i, f"raw/{snap}/AAA.json", snap, dt.datetime(2024, 4, 1 + i, 22), series_body({"2024-03-28": bar("1", "2", "1", "2", vol)}))
        ]
    df = spark.createDataFrame(rows, LANDING_SCHEMA)
    out = cleaning.clean_prices(df).collect()
    assert len(out) == 1 and out[0].volume == 100


def test_current_object_is_latest_landing(spark):
    snap = dt.date(2024, 4, 1)
    rows = [
        (1, f"raw/{snap}/AAA.json", snap, dt.datetime(2024, 4, 1, 10), "old"),
        (5, f"raw/{snap}/AAA.json", snap, dt.datetime(2024, 4, 1, 12), "new-low-id"),
        (7, f"raw/{snap}/AAA.json", snap, dt.datetime(2024, 4, 1, 12), "new-high-id"),
        (2, f"raw/{snap}/BBB.json.json", snap, dt.datetime(2024, 4, 1, 9), None),
    ]
    df = spark.createDataFrame(rows, LANDING_SCHEMA)
    got = {r.symbol: r.body for r in landing.read_raw_snapshot(df, snap).collect()}
    assert got == {"AAA": "new-high-id", "BBB": None}
    with pytest.raises(landing.MissingInputError):
        landing.read_raw_snapshot(df, dt.date(2024, 4, 5))


def _python_clean(path):
    """Brute-force cleaning of a landing table with the json module, for comparison."""
    import math
    import re

    rows = duckdb.connect().execute(
        f"select landing_id, object_key, snapshot_date, landed_at, body from '{path}'"
    ).fetchall()
    current = {}
    for lid, key, snap, landed, body in rows:
        if key not in current or (landed, lid) > current[key][:2]:
            current[key] = (landed, lid, snap, body)
    price_re = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    nan_re = re.compile(r"^\s*[+-]?nan\s*$", re.I)
    vol_re = re.compile(r"^\s*[+-]?[0-9]+\s*$")
    best = {}
    for key, (_, _, snap, body) in current.items():
        if body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or "Time Series (Daily)" not in doc:
            continue
        symbol = key.split("/")[-1].replace(".json", "")
        for date_key, b in (doc["Time Series (Daily)"] or {}).items():
            if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", date_key):
                continue
            try:
                day = dt.date.fromisoformat(date_key)
            except ValueError:
                continue
            if not isinstance(b, dict):
                continue
            vals = [b.get(f) for f in ("1. open", "2. high", "3. low", "4. close", "5. volume")]
            if any(v is None for v in vals):
                continue
            vals = [v if isinstance(v, str) else json.dumps(v) for v in vals]
            if not all(price_re.match(v) or nan_re.match(v) for v in vals[:4]) or not vol_re.match(vals[4]):
                continue
            o, h, l, c = [None if nan_re.match(v) else float(v) for v in vals[:4]]
            vol = int(vals[4])
            if day.weekday() >= 5 or o is None or c is None or not (o > 0 and c > 0 and vol > 0):
                continue
            change = round(c - o, 2) + 0.0
            rng = None if h is None or l is None else round(h - l, 2) + 0.0
            cand = (snap, key, (o, h, l, c, vol, change, rng))
            k = (symbol, day)
            if k not in best or cand[:2] < best[k][:2]:
                best[k] = cand
    return {k: v[2] for k, v in best.items()}


def test_clean_prices_matches_brute_force(spark, sf001):
    path = f"{sf001}/price_payloads.parquet"
    expected = _python_clean(path)
    got = {
        (r.symbol, r.sale_date): (r.open_price, r.high_price, r.low_price, r.close_price, r.volume, r.price_change, r.daily_range)
        for r in cleaning.clean_prices(spark.read.parquet(path)).collect()
    }
    assert len(got) == len(expected)
    assert got == expected


def test_clean_prices_odd_rows(spark, data_dir):
    path = f"{data_dir}/odd/price_payloads.parquet"
    expected = _python_clean(path)
    got = {
        (r.symbol, r.sale_date): (r.open_price, r.high_price, r.low_price, r.close_price, r.volume, r.price_change, r.daily_range)
        for r in cleaning.clean_prices(spark.read.parquet(path)).collect()
    }
    assert got == expected


def test_extraction_summary(spark):
    df = landings(spark, worked_example_payloads() + [("AAA.json", series_body({}))])
    # Made-up watchlist: two listed symbols with payloads, one listed twice, one without any.
    tracked = spark.createDataFrame(
        [("AAA", "core"), ("AAA", "core"), ("ERR", "watch"), ("MISS", "watch")], "symbol string, list_name string"
    )
    got = {r.symbol: (r.accepted, r.trading_days, r.top_level_keys) for r in
           ingest.extraction_summary(df, tracked, dt.date(2024, 4, 2)).collect()}
    assert got == {"AAA": (True, 10, None), "ERR": (False, None, ["Note"]), "MISS": (False, None, None)}
