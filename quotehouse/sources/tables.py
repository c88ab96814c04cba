"""Reading the named input tables of a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotehouse.session import apply_required_conf

INPUT_TABLES = (
    "price_payloads",
    "company_profiles",
    "tracked_symbols",
    "company_dim",
    "price_facts",
    "staged_price_lines",
    "profile_refreshes",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``{root}/{name}.parquet``, in a session with the required settings."""
    apply_required_conf(spark)
    return spark.read.parquet(table_path(root, name))
