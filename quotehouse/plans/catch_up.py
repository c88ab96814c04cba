"""Catching up many daily snapshots in a few Spark jobs.

Running the daily job once per snapshot is a strictly sequential chain only through the
watermark, and the watermark is a running maximum: after a successful run it becomes the later of
itself and the latest day that run loaded. So the whole chain can be computed set-wise:

1. one pass parses and cleans every snapshot's tracked payloads (the transform of each run) and
   lands the accepted payloads, partitioned by snapshot date and symbol;
2. two dates per snapshot are brought to the driver: its latest resolvable day, and the latest day
   on which a value breaks a rule;
3. the driver walks the snapshots in order, deciding which runs succeed and the watermark each
   starts from, exactly as the sequential runs would;
4. one batch holds every run's fact rows and appears as a whole; the ledger then records each run
   with its counts, so a restart takes up the snapshots that are not recorded.

Each snapshot's processed CSV is written in the same pass as the fact rows' source.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.functions.calendar import date_id_of, date_in_calendar
from quotehouse.functions.numeric import fits_money
from quotehouse.operators import loading
from quotehouse.operators.cleaning import BAR_COLUMNS, first_bar_per_day, valid_bars, with_measures
from quotehouse.operators.ingest import current_payloads, classify_payloads, parse_price_bars, restrict_to_universe
from quotehouse.plans.jobs import RUN_COUNTS
from quotehouse.sources import files
from quotehouse.sources.landing import land_snapshots
from quotehouse.sources.staging import CSV_OPTIONS, processed_folder, write_processed_csv
from quotehouse.sources.warehouse import FACTS, Warehouse

JOB = "daily_etl"


def catch_up_daily_snapshots(
    spark: SparkSession,
    landings: DataFrame,
    tracked: DataFrame,
    warehouse: Warehouse,
    landing_root: str,
    processed_root: str,
    work: str,
) -> DataFrame:
    """Run the daily job's effect for every landed snapshot not yet in the ledger, in date order.

    Same result as running the daily job once per snapshot date: a snapshot without tracked
    payloads or without a parseable bar fails and appends nothing; a run whose new rows break a
    value rule fails whole; otherwise it appends its resolvable bars dated after the watermark
    left by the runs before it. Returns every fact row appended under the warehouse root.
    """
    done = warehouse.runs(JOB)
    run_id = uuid.uuid4().hex[:8]
    objects = restrict_to_universe(current_payloads(landings), tracked)
    if done:
        finished = [dt.date.fromisoformat(k) for k in done]
        objects = objects.where(~F.col("snapshot_date").isin(finished))
    classified_path = f"{work}/classified-{run_id}"
    classify_payloads(objects).write.parquet(classified_path)
    classified = spark.read.parquet(classified_path)

    # Land accepted payloads of all snapshots at once.
    accepted = classified.where("accepted").select("snapshot_date", "symbol", "body")
    land_snapshots(spark, accepted, landing_root)

    landed = accepted.select(
        F.concat(F.lit("raw/"), F.col("snapshot_date").cast("string"), F.lit("/"), F.col("symbol"), F.lit(".json")).alias("object_key"),
        "symbol",
        "snapshot_date",
        "body",
    )
    parsed_path = f"{work}/parsed-{run_id}"
    parse_price_bars(landed).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)

    # Per-snapshot transform: one bar per (snapshot, symbol, day), as each run's own cleaning.
    bars = with_measures(valid_bars(parsed))
    per_run = first_bar_per_day(
        bars.withColumn("symbol_day", F.struct("snapshot_date", "symbol")).drop("symbol")
        .withColumnRenamed("symbol_day", "symbol"),
        ("snapshot_date", "object_key"),
    )
    per_run = per_run.select(
        F.col("symbol.snapshot_date").alias("snapshot"), F.col("symbol.symbol").alias("symbol"),
        *[c for c in BAR_COLUMNS if c != "symbol"],
    )
    companies = warehouse.companies()
    facts = warehouse.facts()
    keyed = per_run.join(companies.select("symbol", "company_id"), "symbol", "left").withColumn(
        "resolved", F.col("company_id").isNotNull() & date_in_calendar("sale_date")
    )
    all_fit = fits_money("open_price") & fits_money("high_price") & fits_money("low_price") & \
        fits_money("close_price") & fits_money("price_change") & fits_money("daily_range")
    keyed = keyed.withColumn("date_id", date_id_of("sale_date")).withColumn("fit", all_fit)
    keyed_path = f"{work}/keyed-{run_id}"
    keyed.write.parquet(keyed_path)
    keyed = spark.read.parquet(keyed_path)

    # Processed CSV of every snapshot, one folder per day named as the daily job names it.
    csv_tmp = f"{work}/processed-{run_id}"
    by_day = keyed.select("snapshot", *BAR_COLUMNS).repartitionByRange("snapshot", "symbol")
    by_day.write.partitionBy("snapshot").options(**CSV_OPTIONS).csv(csv_tmp)
    for name in files.list_names(spark, csv_tmp):
        if name.startswith("snapshot="):
            day = name.split("=", 1)[1]
            dst = processed_folder(processed_root, day)
            if files.exists(spark, dst):  # left by an earlier attempt
                write_processed_csv(keyed.where(F.col("snapshot") == F.lit(day).cast("date")), processed_root, day)
            else:
                files.publish(spark, f"{csv_tmp}/{name}", dst)

    # One small row per snapshot for the driver.
    accepted = classified.groupBy("snapshot_date").agg(F.count_if("accepted").alias("n")).collect()
    parsed_ok = parsed.groupBy("snapshot_date").agg(F.count_if(F.col("reject_reason").isNull()).alias("n")).collect()
    accepted, parsed_ok = ({r["snapshot_date"]: r["n"] for r in rows} for rows in (accepted, parsed_ok))
    latest = {
        r["snapshot"]: (r["latest"], r["misfit"])
        for r in keyed.where("resolved")
        .groupBy("snapshot")
        .agg(F.max("sale_date").alias("latest"), F.max(F.when(~F.col("fit"), F.col("sale_date"))).alias("misfit"))
        .collect()
    }

    days = sorted(r[0] for r in landings.select("snapshot_date").distinct().collect() if r[0].isoformat() not in done)
    mark = loading.watermark_of(facts)
    starts, errors = {}, {}
    for day in days:
        starts[day] = mark
        newest, misfit = latest.get(day, (None, None))
        if day not in accepted:
            errors[day] = f"no tracked raw objects stored for snapshot {day}"
        elif not parsed_ok.get(day):
            errors[day] = f"snapshot {day}: not one bar parses"
        elif misfit is not None and (mark is None or misfit > mark):
            errors[day] = f"snapshot {day}: a value does not fit DECIMAL(10,2)"
        elif newest is not None:
            mark = newest if mark is None else max(mark, newest)
    if not days:
        return warehouse.appended_facts()

    plan = spark.createDataFrame([(day, start, day in errors) for day, start in starts.items()], "snapshot date, start_mark date, failed boolean")
    after = F.col("start_mark").isNull() | (F.col("sale_date") > F.col("start_mark"))
    judged = keyed.join(F.broadcast(plan), "snapshot").withColumn("after", after)
    loads = F.col("after") & F.col("resolved") & ~F.col("failed")
    counts = {
        r["snapshot"]: r
        for r in judged.groupBy("snapshot")
        .agg(
            F.count(F.lit(1)).alias("rows_available"),
            F.count_if("after").alias("rows_after_watermark"),
            F.count_if(F.col("after") & ~F.col("resolved")).alias("rows_unresolved"),
            F.count_if(loads).alias("rows_loaded"),
        )
        .collect()
    }
    if any(r["rows_loaded"] for r in counts.values()):
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        fact_rows = loading.with_free_ids(loading.to_fact_rows(judged.where(loads), loaded_at), facts)
        warehouse.commit(FACTS, fact_rows, f"catch-up-{run_id}", sort_by=("date_id", "company_id"), known_nonempty=True)
    for day in days:
        found = {c: counts[day][c] if day in counts else 0 for c in RUN_COUNTS}
        status = "failed" if day in errors else "loaded" if found["rows_loaded"] else "nothing new"
        warehouse.record_run(JOB, day.isoformat(), status=status, watermark=starts[day], error=errors.get(day), **found)
    return warehouse.appended_facts()
