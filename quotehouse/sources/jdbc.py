"""Publishing the warehouse tables to an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows per multi-row INSERT sent by each writer task.
INSERT_BATCH_ROWS = 5000


def publish_to_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    writers: int | None = None,
) -> None:
    """Append ``df`` to ``table`` in 5,000-row insert batches.

    ``writers`` caps the number of concurrent connections (one per task) by coalescing first, so
    a large fact table does not open one connection per input partition. Each task commits its
    own rows; run integrity checks before publishing.
    """
    out = df.coalesce(writers) if writers else df
    (
        out.write.mode("append")
        .option("batchsize", str(INSERT_BATCH_ROWS))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties or {})
    )


def publish_warehouse(companies: DataFrame, facts: DataFrame, url: str, properties: dict[str, str] | None = None, writers: int = 16) -> None:
    """Copy the company dimension, then the fact table, into the serving database."""
    publish_to_jdbc(companies, url, "dim_company", properties, writers=1)
    publish_to_jdbc(facts, url, "fact_stock_prices", properties, writers=writers)
