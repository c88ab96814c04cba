"""Batch jobs: transform a snapshot, load it, run the daily job, backfill and replay.

Each job writes its intermediate results once (to the warehouse's staging area or a work
folder) and reads them back, so validation, counts and the final write never recompute the
parsing, and a lost executor only repeats the stage it was running.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotehouse.functions.calendar import CALENDAR_DAYS, date_id_of, date_in_calendar, to_date_value
from quotehouse.operators import loading
from quotehouse.operators.cleaning import clean_bars
from quotehouse.operators.dimensions import build_dim_date, company_violations, new_companies
from quotehouse.operators.ingest import current_payloads, classify_payloads, parse_price_bars, restrict_to_universe
from quotehouse.operators.profiles import skipped_profiles
from quotehouse.sources.landing import MissingInputError, land_raw_payloads, read_landed
from quotehouse.sources.staging import (
    read_processed_csv,
    read_staged_snapshot,
    staged_snapshot_dates,
    write_processed_csv,
)
from quotehouse.sources.warehouse import COMPANIES, COMPANY_SCHEMA, FACT_SCHEMA, FACTS, Warehouse


RUN_COUNTS = ("rows_available", "rows_after_watermark", "rows_unresolved", "rows_loaded")


class NoParseableBarsError(RuntimeError):
    """A snapshot has payloads, but not one date entry of them parses."""


@dataclass
class TransformReport:
    """What one snapshot's transformation did: counts, malformed bars, where the CSV went."""

    snapshot_date: dt.date
    files: int
    parsed_bars: int
    clean_bars: int
    malformed: DataFrame
    processed_path: str


@dataclass
class LoadPlan:
    """A validated, staged load that has not been published yet."""

    warehouse: Warehouse
    mode: str
    watermark: dt.date | None
    keyed: DataFrame
    audit: dict = field(default_factory=dict)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def transform_snapshot(
    spark: SparkSession, objects: DataFrame, snapshot_date, processed_root: str, work: str, files: int | None = None
) -> tuple[DataFrame, TransformReport]:
    """Clean one snapshot's payloads (``object_key, symbol, snapshot_date, body``) and write its
    processed CSV, replacing that date's earlier output. Returns the bars read back and a report.

    Counts are observed while the parsed bars and the CSV are written, so they cost no extra
    pass. Raises :class:`MissingInputError` when there is no object and
    :class:`NoParseableBarsError` when no date entry parses.
    """
    day = to_date_value(snapshot_date)
    if files is None:
        files = objects.count()
    if files == 0:
        raise MissingInputError(f"no raw objects stored for snapshot {day}")
    parsed_path = f"{work}/parsed/{day.isoformat()}-{uuid.uuid4().hex[:8]}"
    parse_obs = Observation("parsed")
    parse_price_bars(objects).observe(
        parse_obs, F.count_if(F.col("reject_reason").isNull()).alias("ok")
    ).write.parquet(parsed_path)
    parsed_ok = int(parse_obs.get["ok"] or 0)
    if not parsed_ok:
        raise NoParseableBarsError(f"snapshot {day}: {files} files but not one bar parses")
    parsed = spark.read.parquet(parsed_path)
    clean_obs = Observation("clean")
    path = write_processed_csv(
        clean_bars(parsed).observe(clean_obs, F.count(F.lit(1)).alias("n")), processed_root, day
    )
    report = TransformReport(
        snapshot_date=day,
        files=files,
        parsed_bars=parsed_ok,
        clean_bars=int(clean_obs.get["n"] or 0),
        malformed=parsed.where(F.col("reject_reason").isNotNull()),
        processed_path=path,
    )
    return read_processed_csv(spark, processed_root, day), report


_UNKNOWN = object()


def plan_load(
    warehouse: Warehouse, bars: DataFrame, mode: str = loading.WATERMARK, watermark=_UNKNOWN
) -> LoadPlan:
    """Stage and validate the fact rows a load would append, and audit it. Nothing is published.

    ``mode`` is ``watermark`` (bars after the latest loaded day) or ``missing_keys`` (bars whose
    key is not stored). A caller that already knows the watermark (a sequence of loads) may pass
    it. Raises :class:`loading.LoadValidationError` on a rule violation.
    """
    if mode not in (loading.WATERMARK, loading.MISSING_KEYS):
        raise ValueError(f"unknown load mode {mode!r}")
    facts = warehouse.facts()
    companies = warehouse.companies()
    if mode == loading.MISSING_KEYS:
        mark = None
    else:
        mark = loading.watermark_of(facts) if watermark is _UNKNOWN else watermark
    after = F.lit(True) if mark is None else F.col("sale_date") > F.lit(mark)
    looked_up = (
        bars.join(companies.select("symbol", "company_id"), "symbol", "left")
        .withColumn("after", after)
        .withColumn("resolved", F.col("company_id").isNotNull() & date_in_calendar("sale_date"))
        .withColumn("date_id", date_id_of("sale_date"))
    )
    loads = F.col("after") & F.col("resolved")
    if mode == loading.MISSING_KEYS:
        stored = facts.select("date_id", "company_id").distinct().withColumn("stored", F.lit(True))
        looked_up = looked_up.join(stored, ["date_id", "company_id"], "left")
        loads &= F.col("stored").isNull()
    obs = Observation("candidates")
    observed = looked_up.withColumn("loads", loads).observe(
        obs,
        F.count(F.lit(1)).alias("available"),
        F.count_if("after").alias("after"),
        F.count_if(F.col("after") & ~F.col("resolved")).alias("unresolved"),
        F.count_if("loads").alias("loaded"),
        F.max(F.when(F.col("loads"), F.col("sale_date"))).alias("latest"),
    )
    _, keyed = warehouse.stage(observed.where("loads"), "candidates")
    counts = obs.get
    loaded, latest = int(counts["loaded"] or 0), counts["latest"]
    if loaded:
        loading.raise_on_problems(loading.batch_problems(keyed, facts), "fact batch")
    audit = {
        "rows_available": int(counts["available"] or 0),
        "watermark": mark,
        "rows_after_watermark": int(counts["after"] or 0),
        "calendar_rows": CALENDAR_DAYS,
        "company_rows": companies.count(),
        "rows_unresolved": int(counts["unresolved"] or 0),
        "rows_loaded": loaded,
        "latest_loaded_date": latest,
    }
    return LoadPlan(warehouse, mode, mark, keyed, audit)


def commit_load(plan: LoadPlan, label: str | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Publish a planned load as one fact batch and return the appended rows.

    When nothing is new the job succeeds without writing and returns no rows.
    """
    wh = plan.warehouse
    if not plan.audit.get("rows_loaded"):
        return wh.spark.createDataFrame([], FACT_SCHEMA)
    label = label or f"{_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    rows = loading.with_free_ids(loading.to_fact_rows(plan.keyed, loaded_at or _now()), wh.facts())
    wh.commit(FACTS, rows, label, sort_by=("date_id", "company_id"), known_nonempty=True)
    return wh.read_batch(FACTS, label, FACT_SCHEMA)


def load_bars(
    warehouse: Warehouse, bars: DataFrame, mode: str = loading.WATERMARK, label: str | None = None, watermark=_UNKNOWN
) -> tuple[DataFrame, dict]:
    """Plan, validate and publish a load; returns the appended rows and the audit."""
    plan = plan_load(warehouse, bars, mode, watermark)
    return commit_load(plan, label), plan.audit


def load_staged_snapshot(
    warehouse: Warehouse, lines: DataFrame, snapshot_date, mode: str = loading.WATERMARK, watermark=_UNKNOWN
) -> tuple[DataFrame, dict]:
    """Load one snapshot of staged CSV lines; a missing folder or unreadable line fails."""
    bars = read_staged_snapshot(lines, snapshot_date)
    label = f"staged-{to_date_value(snapshot_date)}-{uuid.uuid4().hex[:8]}"
    return load_bars(warehouse, bars, mode, label=label, watermark=watermark)


def backfill_staged_snapshots(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load every staged snapshot in date order, each from the watermark the previous one left.

    A restart skips snapshots the ledger already records; a snapshot with nothing new is
    recorded and the sequence goes on. Returns every row appended by the sequence.
    """
    done = warehouse.runs("backfill")
    mark = loading.watermark_of(warehouse.facts())
    for day in staged_snapshot_dates(lines):
        key = day.isoformat()
        if key in done:
            continue
        appended, audit = load_staged_snapshot(warehouse, lines, day, watermark=mark)
        if audit["latest_loaded_date"] is not None:
            mark = max(d for d in (mark, audit["latest_loaded_date"]) if d is not None)
        warehouse.record_run("backfill", key, status="loaded", **audit)
    return warehouse.appended_facts()


def run_daily_etl(
    spark: SparkSession,
    landings: DataFrame,
    tracked: DataFrame,
    warehouse: Warehouse,
    snapshot_date,
    landing_root: str,
    processed_root: str,
    work: str,
    watermark=_UNKNOWN,
) -> tuple[DataFrame, dict]:
    """Land, clean and load one snapshot; append only days after the latest loaded day.

    Restricts payloads to tracked symbols, records rejected payloads with their top-level keys,
    lands accepted payloads by snapshot date and symbol, writes the snapshot's processed CSV and
    loads it with the strict watermark. Stops at the first failure; returns the appended rows and
    a run report.
    """
    day = to_date_value(snapshot_date)
    objects = restrict_to_universe(current_payloads(landings, day), tracked)
    classified_path = f"{work}/classified/{day.isoformat()}-{uuid.uuid4().hex[:8]}"
    obs = Observation("payloads")
    classify_payloads(objects).observe(
        obs, F.count(F.lit(1)).alias("files"), F.count_if("accepted").alias("accepted")
    ).write.parquet(classified_path)
    classified = spark.read.parquet(classified_path)
    files_seen = int(obs.get["files"] or 0)
    if files_seen == 0:
        raise MissingInputError(f"no tracked raw objects stored for snapshot {day}")
    if not obs.get["accepted"]:
        raise NoParseableBarsError(f"snapshot {day}: {files_seen} payloads, none accepted, so not one bar parses")
    landed = land_raw_payloads(
        spark, classified.where("accepted").select("symbol", "body"), landing_root, day
    )
    stored = landed.select(
        F.concat(F.lit(f"raw/{day.isoformat()}/"), F.col("symbol"), F.lit(".json")).alias("object_key"),
        "symbol",
        "snapshot_date",
        "body",
    )
    bars, transform = transform_snapshot(
        spark, stored, day, processed_root, work, files=int(obs.get["accepted"] or 0) or None
    )
    appended, audit = load_bars(
        warehouse, bars, loading.WATERMARK, label=f"daily-{day.isoformat()}-{uuid.uuid4().hex[:8]}", watermark=watermark
    )
    report = {
        "snapshot_date": day,
        "payloads": files_seen,
        "rejected_payloads": classified.where(~F.col("accepted")).select(
            "object_key", "symbol", "snapshot_date", "reason", "top_level_keys"
        ),
        "files": transform.files,
        "parsed_bars": transform.parsed_bars,
        "clean_bars": transform.clean_bars,
        **audit,
    }
    return appended, report


def replay_daily_snapshots(
    spark: SparkSession,
    landings: DataFrame,
    tracked: DataFrame,
    warehouse: Warehouse,
    landing_root: str,
    processed_root: str,
    work: str,
) -> DataFrame:
    """Run the daily job for every landed snapshot date in order, resuming after the last one
    the ledger records. A snapshot without parseable bars is recorded as failed and skipped.

    The watermark is read from the warehouse once and then carried forward from each run's
    audit, so later runs do not rescan the fact table for it.
    """
    done = warehouse.runs("daily_etl")
    days = sorted(r[0] for r in landings.select("snapshot_date").distinct().collect())
    mark = loading.watermark_of(warehouse.facts())
    for day in days:
        key = day.isoformat()
        if key in done:
            continue
        try:
            _, report = run_daily_etl(
                spark, landings, tracked, warehouse, day, landing_root, processed_root, work, watermark=mark
            )
            if report["latest_loaded_date"] is not None:
                mark = max(d for d in (mark, report["latest_loaded_date"]) if d is not None)
            counts = {c: report[c] for c in RUN_COUNTS}
            status = "loaded" if report["rows_loaded"] else "nothing new"
            warehouse.record_run("daily_etl", key, status=status, watermark=report["watermark"], **counts)
        except (NoParseableBarsError, MissingInputError, loading.LoadValidationError) as exc:
            warehouse.record_run("daily_etl", key, status="failed", error=str(exc))
    return warehouse.appended_facts()


def daily_run_log(warehouse: Warehouse) -> DataFrame:
    """Outcome, watermark, row counts and error of every recorded daily run, one row per snapshot."""
    rows = [
        (
            dt.date.fromisoformat(key),
            run["status"],
            dt.date.fromisoformat(run["watermark"]) if run.get("watermark") else None,
            *[int(run.get(c) or 0) for c in RUN_COUNTS],
            run.get("error"),
        )
        for key, run in warehouse.runs("daily_etl").items()
    ]
    counts = ", ".join(f"{c} bigint" for c in RUN_COUNTS)
    return warehouse.spark.createDataFrame(rows, f"snapshot_date date, status string, watermark date, {counts}, error string")


def raise_on_violations(warehouse: Warehouse, broken: DataFrame) -> None:
    """End a company load that breaks rules; all violations are kept as a report, a few are named."""
    if broken.isEmpty():
        return
    path = warehouse.write_report("company_violations", broken)
    report = warehouse.spark.read.parquet(path)
    some = "; ".join(f"{r['symbol']!r}: {', '.join(r['violations'])}" for r in report.limit(5).collect())
    raise loading.LoadValidationError(f"companies not written; {report.count()} rows break a rule (all in {path}), such as {some}")


def load_dim_company(warehouse: Warehouse, profiles: DataFrame, label: str | None = None) -> DataFrame:
    """Insert companies from accepted overviews whose symbol the dimension lacks.

    The new rows are staged and checked (symbol present, text lengths within limits) before one
    all-or-nothing commit; a rerun adds nothing. Returns the inserted rows. Overviews without a
    symbol are listed in the warehouse's ``skipped_profiles`` report.
    """
    warehouse.write_report("skipped_profiles", skipped_profiles(profiles, "company_profiles"))
    new = new_companies(profiles, warehouse.companies())
    _, staged = warehouse.stage(new, "companies")
    raise_on_violations(warehouse, company_violations(staged))
    label = label or f"{_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = warehouse.commit(COMPANIES, staged, label, sort_by=("symbol",))
    if path is None:
        return warehouse.spark.createDataFrame([], COMPANY_SCHEMA)
    return warehouse.read_batch(COMPANIES, label, COMPANY_SCHEMA)


def setup_dimensions(spark: SparkSession, warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Fill the 2020-2030 calendar and add companies from profiles; one row of counts."""
    dates_added = warehouse.write_calendar(build_dim_date(spark))
    companies_added = load_dim_company(warehouse, profiles).count()
    return spark.createDataFrame(
        [(int(dates_added), int(companies_added))], "dates_added bigint, companies_added bigint"
    )
