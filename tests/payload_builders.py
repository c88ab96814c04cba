"""Builders of small landing tables for tests. All symbols, prices and times are made up."""

import datetime as dt
import json

LANDING_SCHEMA = "landing_id bigint, object_key string, snapshot_date date, landed_at timestamp, body string"


def series_body(bars, extra=None):
    """A price response body; ``bars`` maps a date key to a bar dict (or any JSON value)."""
    doc = {"Meta Data": {"information": "made up"}, "Time Series (Daily)": bars}
    if extra:
        doc.update(extra)
    return json.dumps(doc)


def bar(o, h, l, c, v):
    return {"1. open": o, "2. high": h, "3. low": l, "4. close": c, "5. volume": v}


def landing_rows(entries, snapshot=dt.date(2024, 4, 2)):
    """Rows for a landing table from (symbol, body) pairs, one landing each."""
    rows = []
    for i, (symbol, body) in enumerate(entries):
        rows.append(
            (i, f"raw/{snapshot.isoformat()}/{symbol}.json", snapshot, dt.datetime(2024, 4, 2, 22, 0, i), body)
        )
    return rows


def worked_example_payloads():
    """The worked example: three companies, an error payload and an unknown symbol."""
    aaa = series_body(
        {
            "2024-04-02": bar("101.0000", "104.0000", "100.5000", "103.5000", "2000000"),
            "2024-04-01": bar("100.0000", "102.0000", "99.0000", "101.0000", "1000000"),
            "2024-03-30": bar("99", "100", "98", "99", "100"),
            "2024-03-28": bar("99.0000", "100.0000", "97.0000", "98.0000", "1005000"),
            "2024-03-27": bar("abc", "100", "98", "99", "100"),
            "2024-03-26": {"1. open": "99", "2. high": "100", "3. low": "98", "5. volume": "100"},
            "2024-03-25": bar("99", "100", "98", "99", "10.0"),
            "2024-03-22": bar("NaN", "100", "98", "99", "100"),
            "2024-03-21": bar("99", "100", "98", "99", "0"),
            "2024-03-20": bar("99", "100", "98", "-1", "100"),
        }
    )
    bbb = series_body(
        {
            "2024-04-02": bar("50.0000", "NaN", "49.0000", "49.5000", "3000000"),
            "2024-04-01": bar("50.0000", "50.5000", "49.5000", "50.1250", "500000"),
            "2019-12-31": bar("40", "41", "39", "40", "100"),
        }
    )
    ccc = series_body({"2024-04-01": bar("10.0000", "NaN", "9.0000", "10.2500", "250000")})
    zzz = series_body({"2024-04-02": bar("5", "6", "4", "5", "100")})
    err = json.dumps({"Note": "x"})
    return [("AAA", aaa), ("BBB", bbb), ("CCC", ccc), ("ERR", err), ("ZZZ", zzz)]


COMPANY_SCHEMA = (
    "company_id bigint, symbol string, company_name string, sector string, industry string, "
    "exchange string, country string, currency string"
)
WORKED_COMPANIES = [
    (1, "AAA", "Alder", "TECH", None, None, None, None),
    (2, "BBB", "Birch", "TECH", None, None, None, None),
    (3, "CCC", "Cedar", None, None, None, None, None),
]
