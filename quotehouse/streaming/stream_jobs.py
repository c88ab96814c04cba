"""Runnable streaming jobs over a folder of input tables.

The landing table of the folder, a file or a folder of files, is the stream's input; files that
arrive in it later are picked up by later triggers. Each run keeps its checkpoint and outputs in a fresh folder
under the session's shared checkpoint folder and stops once all available files are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotehouse.session import new_run_folder
from quotehouse.sources.tables import read_table
from quotehouse.sources.warehouse import Warehouse
from quotehouse.streaming import ingest, quotes


def _landing_files(spark: SparkSession, root: str) -> DataFrame:
    # A pattern, as the source takes a plain path for a folder.
    return ingest.landing_stream(spark, f"{root.rstrip('/')}/price_payloads.parque[t]")


def ingest_new_snapshots_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing table into the fact table; returns every fact row appended."""
    run = new_run_folder(spark, "ingest_stream")
    wh = Warehouse(
        spark,
        f"{run}/warehouse",
        base_facts=read_table(spark, root, "price_facts"),
        base_companies=read_table(spark, root, "company_dim"),
    )
    query = ingest.start_fact_ingestion(_landing_files(spark, root), wh, f"{run}/checkpoint")
    query.awaitTermination()
    return wh.appended_facts()


def stream_payload_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing table into running acceptance counts; returns the final counts."""
    run = new_run_folder(spark, "acceptance_stream")
    query = ingest.start_acceptance_counts(_landing_files(spark, root), f"{run}/counts", f"{run}/checkpoint")
    query.awaitTermination()
    return ingest.acceptance_counts(spark, f"{run}/counts")


def live_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing table into the quote board; returns the board."""
    run = new_run_folder(spark, "live_quotes")
    quotes.start_quote_board(_landing_files(spark, root), f"{run}/board", f"{run}/checkpoint").awaitTermination()
    return quotes.quotes(spark, f"{run}/board")
