"""Plans that must stay as they are for large tables."""

import datetime as dt
import re

from payload_builders import LANDING_SCHEMA, landing_rows
from quotehouse.plans import datasets
from quotehouse.sources.warehouse import FACTS, Warehouse
from quotehouse.streaming import ingest


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_integrity_report_scans_the_facts_once(spark, sf0001):
    plan = plan_of(datasets.warehouse_integrity_report(spark, sf0001))
    assert len(re.findall(r"FileScan parquet \[[^]]*price_id", plan)) == 1
    assert len(re.findall(r"FileScan.*price_facts", plan)) == 1


def test_streams_read_only_the_seen_keys_of_their_days(spark, workdir):
    seen = ingest.SeenKeys(spark, f"{workdir}/seen")
    for epoch, day in enumerate((dt.date(2024, 4, 1), dt.date(2024, 4, 2))):
        seen.publish(epoch, spark.createDataFrame(landing_rows([("AAA", ""), ("BBB", "")], day), LANDING_SCHEMA), f"{workdir}/staging")
    batch = spark.createDataFrame(landing_rows([("AAA", ""), ("CCC", "")], dt.date(2024, 4, 2)), LANDING_SCHEMA)
    fresh = ingest.new_first_landings(batch, seen, 2)
    assert [r.object_key for r in fresh.collect()] == ["raw/2024-04-02/CCC.json"]
    assert re.search(r"PartitionFilters: \[[^]]*snapshot_date[^]]*2024-04-02", plan_of(fresh))


def test_unfinished_writes_are_not_read(spark, workdir):
    rows = spark.createDataFrame([(1, 5, 7)], "price_id long, date_id int, company_id long")
    columns = ["open_price", "high_price", "low_price", "close_price", "price_change", "daily_range"]
    rows = rows.selectExpr("*", *[f"cast(1 as decimal(10,2)) {c}" for c in columns], "1L volume", "timestamp_ntz'2024-04-01 00:00:00' loaded_at")
    wh = Warehouse(spark, f"{workdir}/wh", base_facts=rows)
    wh.commit(FACTS, rows.withColumn("price_id", rows.price_id + 1), "one")
    broken = [f"{wh.root}/{FACTS}/version=00000000/batch=two", f"{wh.root}/{FACTS}/version=00000001/rows"]
    for path in broken:  # as a job leaves them that died before its end
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert sorted(r.price_id for r in wh.facts().collect()) == [1, 2]
    wh.replace(FACTS, rows.withColumn("price_id", rows.price_id + 8))
    wh.commit(FACTS, rows.withColumn("price_id", rows.price_id + 9), "two")
    wh.commit(FACTS, rows, "one")  # published before the table was replaced
    assert sorted(r.price_id for r in wh.facts().collect()) == [9, 10]
    assert [r.price_id for r in wh.appended_facts().collect()] == [10]
