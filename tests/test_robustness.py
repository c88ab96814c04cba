"""Faulty and unusual inputs: loose JSON, folder-shaped tables, prices out of range, repeated lines."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotehouse.functions.payload import payload_reason
from quotehouse.operators import loading
from quotehouse.plans import datasets
from quotehouse.session import apply_required_conf
from quotehouse.streaming import stream_jobs

SERIES = '"Time Series (Daily)"'


@pytest.mark.parametrize(
    "body, reason",
    [  # made-up bodies, each with one fault
        (f"{{{SERIES}: {{}}}}", None),
        (f' {{{SERIES}: {{}}, "a": 1, "a": 2}} ', None),
        (f"{{{SERIES}: {{}}}} junk", "invalid_json"),
        (f"{{{SERIES}: {{}}}}}}", "invalid_json"),
        (f"{{{SERIES}: {{}}}}, {{}}", "invalid_json"),
        ("{'Time Series (Daily)': {}}", "invalid_json"),
        (f'{{{SERIES}: {{}}, "a": "\t"}}', "invalid_json"),
        ('[{"a": 1, "a": 2}]', "not_object"),
        ("", "invalid_json"),
        ("{}", "no_series"),
        (None, "null_body"),
    ],
)
def test_only_valid_json_is_accepted(spark, body, reason):
    apply_required_conf(spark)
    row = spark.createDataFrame([(body,)], "body string").select(payload_reason(F.col("body"))).first()
    assert row[0] == reason


def test_streams_read_a_folder_like_a_file(spark, sf0001, workdir):
    for name in ("price_payloads", "price_facts", "company_dim"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows.repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    assert len(os.listdir(f"{workdir}/price_payloads.parquet")) > 3
    for job in (stream_jobs.stream_payload_acceptance, stream_jobs.ingest_new_snapshots_stream):
        from_file, from_folder = (job(spark, folder).drop("loaded_at", "price_id") for folder in (sf0001, workdir))
        assert from_file.count() > 0
        assert sorted(map(str, from_file.collect())) == sorted(map(str, from_folder.collect()))


def _bars(spark, high):
    columns = "symbol string, sale_date date, open_price double, high_price double, low_price double, close_price double, volume bigint, price_change double, daily_range double"
    return spark.createDataFrame([("AAA", dt.date(2024, 1, 2), 10.0, high, 9.0, 10.5, 100, 0.5, high - 9.0)], columns)


@pytest.mark.parametrize("threshold", ["-1", "10485760"])
def test_price_out_of_range(spark, threshold):
    companies = spark.createDataFrame([(1, "AAA")], "company_id bigint, symbol string")
    facts = spark.createDataFrame(
        [(1463, 1, Decimal("10.00"), None, Decimal("9.00"), Decimal("10.50"), 100)],
        "date_id int, company_id bigint, open_price decimal(10,2), high_price decimal(10,2), low_price decimal(10,2), close_price decimal(10,2), volume bigint",
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        found = loading.watermark_discards(_bars(spark, 1e12), companies, facts, dt.date(2024, 1, 31)).collect()
        assert [row.status for row in found] == ["revised"]
        assert loading.rebuild_facts(_bars(spark, 11.0), companies).count() == 1
        with pytest.raises(Exception, match="AAA 2024-01-02"):
            loading.rebuild_facts(_bars(spark, 1e12), companies).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_audit_counts_repeated_lines(spark):
    companies = spark.createDataFrame([(1, "AAA")], "company_id bigint, symbol string")
    bars = _bars(spark, 1e12).union(_bars(spark, 1e12)).union(_bars(spark, 11.0).withColumn("symbol", F.lit("ZZZ")))
    row = loading.load_counts(bars, companies, dt.date(2023, 12, 31)).first()
    assert (row.rows_available, row.rows_after_watermark, row.rows_unresolved, row.rows_loaded) == (3, 3, 1, 2)
    assert row.latest_loaded_date == dt.date(2024, 1, 2)


def test_price_trends_against_plain_python(spark, sf0001):
    got = {(r.company_id, r.date): r for r in datasets.price_trends(spark, sf0001).collect()}
    known = {r.company_id for r in spark.read.parquet(f"{sf0001}/company_dim.parquet").collect()}
    closes = {}
    for r in spark.read.parquet(f"{sf0001}/price_facts.parquet").orderBy(F.desc("price_id")).collect():
        if r.company_id in known and r.close_price is not None:
            closes.setdefault(r.company_id, {})[dt.date(2019, 12, 31) + dt.timedelta(r.date_id)] = r.close_price
    assert len(got) == sum(map(len, closes.values()))
    for company, days in list(closes.items())[:5]:
        ordered = sorted(days.items())
        for i, (day, close) in enumerate(ordered):
            row = got[company, day]
            previous = ordered[i - 1][1] if i else None
            last = [float(c) for _, c in ordered[max(0, i - 19) : i + 1]]
            assert (row.close_price, row.previous_close) == (close, previous)
            assert row.average_20 == pytest.approx(sum(last) / len(last))
            assert row.change_pct == (None if previous is None else pytest.approx(float(100 * (close - previous) / previous)))


def test_rejected_profiles_and_malformed_bars(spark, data_dir):
    folder = f"{data_dir}/odd"
    reasons = {(r.source, r.fetch_id): r.reason for r in datasets.rejected_profiles(spark, folder).collect()}
    for table, key in (("company_profiles", "profile_id"), ("profile_refreshes", "refresh_id")):
        for row in spark.read.parquet(f"{folder}/{table}.parquet").where(f"{key} is not null").collect():
            try:
                body = json.loads(row.body) if row.body is not None else None
                reason = "null_body" if row.body is None else "not_object" if not isinstance(body, dict) else None if "Symbol" in body else "no_symbol"
            except ValueError:
                reason = "invalid_json"
            assert reasons.get((table, row[key])) == reason
    found = datasets.malformed_bars(spark, folder).collect()
    parsed = datasets.parse_price_bars(spark, folder).where("reject_reason is not null")
    assert len(found) == parsed.count() > 0
    assert all((row.field is None) == (row.reject_reason in ("bad_date", "not_object")) for row in found)
