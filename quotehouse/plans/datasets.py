"""Runnable jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables as Parquet
(``price_payloads``, ``company_profiles``, ``tracked_symbols``, ``company_dim``, ``price_facts``,
``staged_price_lines``) and returns the job's result as a DataFrame. Jobs that write (landing,
processed CSV, fact appends) write into a fresh run folder under the session's shared checkpoint
folder, starting a warehouse from the given dimension and fact tables, and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.operators import cleaning, ingest, integrity, loading, performance, profiles, reports
from quotehouse.plans import catch_up, jobs, upkeep
from quotehouse.session import new_run_folder
from quotehouse.sources import landing, staging
from quotehouse.sources.tables import read_table
from quotehouse.sources.warehouse import Warehouse

DEFAULT_SNAPSHOT = dt.date(2024, 4, 1)
DEFAULT_STAGED_SNAPSHOT = dt.date(2024, 3, 25)
DEFAULT_AS_OF = reports.DEFAULT_AS_OF


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _facts(spark, root):
    return _t(spark, root, "price_facts")


def _companies(spark, root):
    return _t(spark, root, "company_dim")


def _warehouse(spark: SparkSession, root: str, job: str) -> tuple[Warehouse, str]:
    run = new_run_folder(spark, job)
    wh = Warehouse(spark, f"{run}/warehouse", base_facts=_facts(spark, root), base_companies=_companies(spark, root))
    return wh, run


# -- landing and ingestion ------------------------------------------------------------------


def read_raw_snapshot(spark: SparkSession, root: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Every current raw payload of one snapshot date, with its symbol and body as landed."""
    return landing.read_raw_snapshot(_t(spark, root, "price_payloads"), snapshot_date)


def land_raw_payloads(spark: SparkSession, root: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Land a snapshot's accepted payloads by snapshot date and symbol and read the store back."""
    objects = ingest.classify_payloads(ingest.current_payloads(_t(spark, root, "price_payloads"), snapshot_date))
    store = f"{new_run_folder(spark, 'land_raw_payloads')}/raw"
    return landing.land_raw_payloads(spark, objects.where("accepted").select("symbol", "body"), store, snapshot_date)


def accept_price_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every current payload sorted into accepted and rejected, with reason and top-level keys."""
    return ingest.accept_price_payloads(_t(spark, root, "price_payloads"))


def restrict_to_universe(spark: SparkSession, root: str) -> DataFrame:
    """Current payloads of tracked symbols only."""
    objects = ingest.current_payloads(_t(spark, root, "price_payloads"))
    return ingest.restrict_to_universe(objects, _t(spark, root, "tracked_symbols")).select(
        "object_key", "symbol", "snapshot_date"
    )


def project_company_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Accepted company overviews projected to dimension columns."""
    return profiles.project_company_profiles(_t(spark, root, "company_profiles"))


def parse_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """One row per date entry of every accepted current payload, malformed entries marked."""
    return ingest.parse_price_bars(ingest.current_payloads(_t(spark, root, "price_payloads")))


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicated bars of the whole landing zone."""
    return cleaning.clean_prices(_t(spark, root, "price_payloads"))


def read_processed_csv(spark: SparkSession, root: str, snapshot_date=DEFAULT_STAGED_SNAPSHOT) -> DataFrame:
    """Typed bars of one staged processed-CSV snapshot."""
    return staging.read_staged_snapshot(_t(spark, root, "staged_price_lines"), snapshot_date)


def rebuild_facts_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows the whole landing zone supports, ignoring the watermark."""
    bars = cleaning.clean_prices(_t(spark, root, "price_payloads"))
    return loading.rebuild_facts(bars, _companies(spark, root))


def lookup_failures(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars that can not become facts, with the reason."""
    bars = cleaning.clean_prices(_t(spark, root, "price_payloads"))
    return loading.lookup_failures(bars, _companies(spark, root))


def extract_and_land_prices(spark: SparkSession, root: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Per tracked symbol: accepted or not, trading days, keys of a rejected response; accepted
    payloads are landed by snapshot date and symbol."""
    payloads = _t(spark, root, "price_payloads")
    tracked = _t(spark, root, "tracked_symbols")
    objects = ingest.restrict_to_universe(ingest.current_payloads(payloads, snapshot_date), tracked)
    accepted = ingest.classify_payloads(objects).where("accepted").select("symbol", "body")
    landing.land_raw_payloads(spark, accepted, f"{new_run_folder(spark, 'extract')}/raw", snapshot_date)
    return ingest.extraction_summary(payloads, tracked, snapshot_date)


def cleaning_counts(spark: SparkSession, root: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Files, parsed bars and clean bars of one snapshot."""
    return cleaning.cleaning_counts(_t(spark, root, "price_payloads"), snapshot_date)


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-days whose landed values differ between snapshots."""
    return cleaning.bar_revisions(_t(spark, root, "price_payloads"))


def missing_snapshot_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot day, tracked symbols whose payload is missing or rejected."""
    classified = ingest.classify_landings(_t(spark, root, "price_payloads"))
    return ingest.missing_snapshot_symbols(classified, _t(spark, root, "tracked_symbols"))


def approx_symbols_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct symbols with an accepted payload per snapshot day."""
    classified = ingest.classify_landings(_t(spark, root, "price_payloads"))
    return ingest.approx_symbols_per_snapshot(classified)


def rejected_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Company overview fetches of setup and refresh runs that lack a symbol, with the reason."""
    first = profiles.skipped_profiles(_t(spark, root, "company_profiles"), "company_profiles")
    return first.unionByName(profiles.skipped_profiles(_t(spark, root, "profile_refreshes"), "profile_refreshes", "refresh_id"))


def price_trends(spark: SparkSession, root: str) -> DataFrame:
    """Every company's closing prices with daily change and 20-day and 50-day averages."""
    return reports.price_trends(_facts(spark, root), _companies(spark, root))


# -- jobs that write ------------------------------------------------------------------------


def transform_snapshot(spark: SparkSession, root: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Clean one snapshot's payloads and write its processed CSV; returns the CSV read back."""
    run = new_run_folder(spark, "transform_snapshot")
    objects = ingest.current_payloads(_t(spark, root, "price_payloads"), snapshot_date)
    bars, _ = jobs.transform_snapshot(spark, objects, snapshot_date, run, f"{run}/work")
    return bars


def malformed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Write every snapshot's rejected date entries to the quarantine and read it back."""
    store = f"{new_run_folder(spark, 'malformed_bars')}/quarantine"
    found = ingest.malformed_bars(ingest.current_payloads(_t(spark, root, "price_payloads")))
    return landing.replace_snapshots(spark, found, store)


def load_snapshot(spark: SparkSession, root: str, snapshot_date=DEFAULT_STAGED_SNAPSHOT) -> DataFrame:
    """Load one staged snapshot after the watermark; returns the appended fact rows."""
    wh, _ = _warehouse(spark, root, "load_snapshot")
    rows, _ = jobs.load_staged_snapshot(wh, _t(spark, root, "staged_price_lines"), snapshot_date)
    return rows


def load_snapshot_missing_keys(spark: SparkSession, root: str, snapshot_date=DEFAULT_STAGED_SNAPSHOT) -> DataFrame:
    """Load one staged snapshot, filling every fact key not yet stored; returns the appended rows."""
    wh, _ = _warehouse(spark, root, "load_snapshot_missing_keys")
    rows, _ = jobs.load_staged_snapshot(
        wh, _t(spark, root, "staged_price_lines"), snapshot_date, mode=loading.MISSING_KEYS
    )
    return rows


def load_audit(spark: SparkSession, root: str, snapshot_date=DEFAULT_STAGED_SNAPSHOT) -> DataFrame:
    """The audit of one staged snapshot's incremental load, computed before anything is appended."""
    bars = staging.read_staged_snapshot(_t(spark, root, "staged_price_lines"), snapshot_date)
    return loading.load_counts(bars, _companies(spark, root), loading.watermark_of(_facts(spark, root)))


def backfill_staged_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Load every staged snapshot in date order; returns all rows appended."""
    wh, _ = _warehouse(spark, root, "backfill")
    return jobs.backfill_staged_snapshots(wh, _t(spark, root, "staged_price_lines"))


def run_daily_etl(spark: SparkSession, root: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """The daily job for one snapshot; returns the appended fact rows."""
    wh, run = _warehouse(spark, root, "daily_etl")
    rows, _ = jobs.run_daily_etl(
        spark,
        _t(spark, root, "price_payloads"),
        _t(spark, root, "tracked_symbols"),
        wh,
        snapshot_date,
        f"{run}/raw",
        run,
        f"{run}/work",
    )
    return rows


def _caught_up(spark: SparkSession, root: str, job: str) -> tuple[Warehouse, DataFrame]:
    wh, run = _warehouse(spark, root, job)
    return wh, catch_up.catch_up_daily_snapshots(
        spark,
        _t(spark, root, "price_payloads"),
        _t(spark, root, "tracked_symbols"),
        wh,
        f"{run}/raw",
        run,
        f"{run}/work",
    )


def replay_daily_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The daily job's effect for every landed snapshot in order; returns all rows appended.

    Uses the set-wise catch-up, which gives the same rows as one daily run per snapshot.
    """
    return _caught_up(spark, root, "replay")[1]


def daily_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job's catch-up and return its log: outcome, counts and error per snapshot."""
    return jobs.daily_run_log(_caught_up(spark, root, "run_log")[0])


def create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """A new warehouse from fetched overviews and all landed prices; returns facts with attributes."""
    wh = Warehouse(spark, f"{new_run_folder(spark, 'create_warehouse')}/warehouse")
    return upkeep.create_warehouse(wh, _t(spark, root, "company_profiles"), _t(spark, root, "price_payloads"))


def merge_landed_prices(spark: SparkSession, root: str) -> DataFrame:
    """Bring the facts in line with all landed prices; returns inserted and updated keys."""
    return upkeep.merge_landed_prices(_warehouse(spark, root, "merge")[0], _t(spark, root, "price_payloads"))


def refresh_company_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Bring the companies up to date with refreshed overviews; returns the whole dimension."""
    return upkeep.refresh_companies(_warehouse(spark, root, "refresh")[0], _t(spark, root, "profile_refreshes"))


def company_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each company's attributes since the regular refreshes began."""
    return upkeep.company_history(_warehouse(spark, root, "company_history")[0], _t(spark, root, "profile_refreshes"))


def warehouse_sql_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the warehouse's three tables for SQL; returns the catalogue of their columns."""
    return upkeep.publish_sql_tables(_warehouse(spark, root, "sql_tables")[0])


def compact_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the facts by trading year, each row id once; returns the table read back."""
    return upkeep.compact_facts(_warehouse(spark, root, "compact")[0])


def load_dim_company(spark: SparkSession, root: str) -> DataFrame:
    """Companies added to the dimension from fetched overviews."""
    wh, _ = _warehouse(spark, root, "load_dim_company")
    return jobs.load_dim_company(wh, _t(spark, root, "company_profiles"))


def setup_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Calendar and company setup; one row with the rows each gained."""
    wh, _ = _warehouse(spark, root, "setup_dimensions")
    return jobs.setup_dimensions(spark, wh, _t(spark, root, "company_profiles"))


# -- reports --------------------------------------------------------------------------------


def best_performers_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.best_performers_month(_facts(spark, root), _companies(spark, root), as_of)


def most_volatile(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_volatile(_facts(spark, root), _companies(spark, root))


def sector_performance_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.sector_performance_year(_facts(spark, root), _companies(spark, root), as_of)


def quarterly_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarterly_volume(_facts(spark, root), _companies(spark, root))


def top_closes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.top_closes(_facts(spark, root), _companies(spark, root), k)


def company_directory(spark: SparkSession, root: str) -> DataFrame:
    return reports.company_directory(_companies(spark, root))


def default_symbols(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return reports.default_symbols(_companies(spark, root), n)


def price_history(spark: SparkSession, root: str, symbols=None) -> DataFrame:
    companies = _companies(spark, root)
    chosen = reports.default_symbol_list(companies) if symbols is None else symbols
    return reports.price_history(_facts(spark, root), companies, chosen)


def selection_kpis(spark: SparkSession, root: str, symbols=None) -> DataFrame:
    companies = _companies(spark, root)
    chosen = reports.default_symbol_list(companies) if symbols is None else symbols
    return reports.selection_kpis(_facts(spark, root), companies, chosen)


def dashboard_sector_performance(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.dashboard_sector_performance(_facts(spark, root), _companies(spark, root), as_of)


def dashboard_volatility(spark: SparkSession, root: str) -> DataFrame:
    return reports.dashboard_volatility(_facts(spark, root), _companies(spark, root))


def market_overview(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last close, changes over usual periods and yearly range of every company."""
    return performance.market_overview(_facts(spark, root), _companies(spark, root), as_of)


def period_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly, monthly, quarterly and yearly bars of every company."""
    return performance.period_bars(_facts(spark, root), _companies(spark, root))


def risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volatility and deepest fall of every company's closes."""
    return performance.risk_profile(_facts(spark, root), _companies(spark, root))


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How closely the daily returns of each two companies move together."""
    return performance.return_correlations(_facts(spark, root), _companies(spark, root))


def monthly_performance_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_performance_history(_facts(spark, root), _companies(spark, root))


def sector_performance_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.sector_performance_history(_facts(spark, root), _companies(spark, root))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return reports.high_water_mark(_facts(spark, root))


def fact_coverage_by_company(spark: SparkSession, root: str) -> DataFrame:
    return reports.fact_coverage_by_company(_facts(spark, root), _companies(spark, root))


def approx_range_quantiles_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_range_quantiles_by_sector(_facts(spark, root), _companies(spark, root))


def missing_trading_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_trading_days(_facts(spark, root), _companies(spark, root))


def companies_without_prices(spark: SparkSession, root: str) -> DataFrame:
    return reports.companies_without_prices(_facts(spark, root), _companies(spark, root))


def analysis_reports(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The five fixed reports as one frame: report name and each row as JSON, in report order."""
    return _stack(reports.analysis_reports(_facts(spark, root), _companies(spark, root), as_of))


def dashboard_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every dashboard dataset for the default symbol choice, as report name and row JSON."""
    return _stack(reports.dashboard_datasets(_facts(spark, root), _companies(spark, root), None, as_of))


def _stack(frames: dict[str, DataFrame]) -> DataFrame:
    """All frames as rows of (report_no, report, place, row): a report's rows are in order of their place."""
    out = None
    for i, (name, df) in enumerate(frames.items()):
        part = df.select(
            F.lit(i).alias("report_no"),
            F.lit(name).alias("report"),
            F.monotonically_increasing_id().alias("place"),  # rises with the sorted rows, with gaps
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# -- integrity and diagnostics ---------------------------------------------------------------


def check_fact_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_fact_uniqueness(_facts(spark, root))


def check_fact_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_fact_foreign_keys(_facts(spark, root), _companies(spark, root))


def check_column_rules(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_column_rules(_companies(spark, root), _facts(spark, root))


def warehouse_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return integrity.warehouse_integrity_report(_companies(spark, root), _facts(spark, root))


def watermark_discards(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars the strict watermark load discards: late days and revised values."""
    facts = _facts(spark, root)
    bars = cleaning.clean_prices(_t(spark, root, "price_payloads"))
    return loading.watermark_discards(bars, _companies(spark, root), facts, loading.watermark_of(facts))


def profile_drift(spark: SparkSession, root: str) -> DataFrame:
    return profiles.profile_drift(_t(spark, root, "company_profiles"), _companies(spark, root))
