"""The star-schema warehouse as Parquet folders, with all-or-nothing appends.

A warehouse has a root folder of its own and may start from existing tables written elsewhere
(read-only here). Each append is a batch folder of its own, and a table that is replaced as a whole
starts a new version folder, to which later batches go. Rows are staged and validated first. Readers
take a batch or a version only once it holds the ``_SUCCESS`` file that Spark writes last, so they see
all of it or nothing, and what a failed job left behind is never read. A small ledger of completed runs
lets sequences of loads resume after a restart. One job writes to a warehouse at a time.

Layout under the root::

    fact_stock_prices/version=<number>/rows/...          what replaced all earlier versions
    fact_stock_prices/version=<number>/batch=<label>/... what was appended since
    dim_company/version=<number>/...
    dim_date/part-*.parquet
    _reports/<name>/<id>/...
    _staging/<id>/...
    _ledger/<job>/<key>.json
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.sources import files

FACT_SCHEMA = (
    "price_id bigint, date_id int, company_id bigint, open_price decimal(10,2), "
    "high_price decimal(10,2), low_price decimal(10,2), close_price decimal(10,2), volume bigint, "
    "price_change decimal(10,2), daily_range decimal(10,2), loaded_at timestamp_ntz"
)
FACT_COLUMNS = tuple(c.split()[0] for c in FACT_SCHEMA.split(", "))
COMPANY_SCHEMA = (
    "company_id bigint, symbol string, company_name string, sector string, industry string, "
    "exchange string, country string, currency string"
)
COMPANY_COLUMNS = tuple(c.split()[0] for c in COMPANY_SCHEMA.split(", "))
FACTS = "fact_stock_prices"
COMPANIES = "dim_company"
CALENDAR = "dim_date"
YEAR = "trade_year"  # folders of a compacted fact table
FIRST_VERSION = "version=00000000"


def _typed(df: DataFrame, schema: str) -> DataFrame:
    cols = [c.split(" ", 1) for c in schema.split(", ")]
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in cols])


class Warehouse:
    """Fact and dimension tables rooted at ``root``, optionally on top of existing tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_facts: DataFrame | None = None,
        base_companies: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_facts = base_facts
        self.base_companies = base_companies
        for table in (FACTS, COMPANIES):
            files.mkdirs(spark, self.path(table))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _done(self, path: str) -> bool:
        return files.exists(self.spark, f"{path}/_SUCCESS")

    def _versions(self, table: str) -> list[str]:
        """Folders of the table's finished versions, the newest first; the first version needs no rows."""
        found = [self.path(table, name) for name in reversed(files.list_names(self.spark, self.path(table)))]
        return [path for path in found if path.endswith(FIRST_VERSION) or self._done(f"{path}/rows")] or [self.path(table, FIRST_VERSION)]

    def _own(self, table: str, schema: str) -> DataFrame | None:
        version = self._versions(table)[0]
        batches = [f"{version}/{name}" for name in files.list_names(self.spark, version) if name.startswith("batch=")]
        batches = [path for path in batches if self._done(path)]
        return self.spark.read.schema(schema).parquet(*batches) if batches else None

    def batch(self, table: str, label: str) -> str | None:
        """The folder of a batch, if it was ever published."""
        paths = [f"{version}/batch={label}" for version in self._versions(table)]
        return next((path for path in paths if self._done(path)), None)

    def _union(self, base: DataFrame | None, table: str, schema: str) -> DataFrame:
        parts = [_typed(d, schema) for d in (base, self._own(table, schema)) if d is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def facts(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """The fact table: existing rows, or what replaced them, plus every batch since.

        With a first or last day, folders of other trading years are skipped where the table has them;
        rows of other days may still be there.
        """
        base = self._base(FACTS, self.base_facts, FACT_SCHEMA)
        if base is not None and YEAR in base.columns:
            base = base.where(F.col(YEAR).between(first.year if first else 0, last.year if last else 9999))
        return self._union(base, FACTS, FACT_SCHEMA)

    def _base(self, table: str, given: DataFrame | None, schema: str) -> DataFrame | None:
        rows = f"{self._versions(table)[0]}/rows"
        return self.spark.read.schema(schema).parquet(rows) if self._done(rows) else given

    def appended_facts(self) -> DataFrame:
        """Only the fact rows committed under this root since the table was last replaced."""
        return self._union(None, FACTS, FACT_SCHEMA)

    def companies(self) -> DataFrame:
        return self._union(self._base(COMPANIES, self.base_companies, COMPANY_SCHEMA), COMPANIES, COMPANY_SCHEMA)

    def calendar(self) -> DataFrame | None:
        if not files.list_names(self.spark, self.path(CALENDAR)):
            return None
        return self.spark.read.parquet(self.path(CALENDAR))

    # -- writing -------------------------------------------------------------------------------

    def stage(self, df: DataFrame, name: str = "rows") -> tuple[str, DataFrame]:
        """Write ``df`` once to a fresh staging folder and return it read back.

        Validation and the final write then read the staged files, so an expensive plan runs
        once and its lineage ends here.
        """
        path = self.path("_staging", uuid.uuid4().hex, name)
        df.write.mode("errorifexists").parquet(path)
        return path, self.spark.read.parquet(path)

    def commit(
        self, table: str, rows: DataFrame, label: str, sort_by: tuple[str, ...] = (), known_nonempty: bool = False
    ) -> str | None:
        """Publish ``rows`` as one batch of ``table``; all or nothing.

        Returns the batch folder, or None when ``rows`` is empty (nothing is written). A batch
        label already present is left as it is, which makes a retried commit harmless.
        """
        found = self.batch(table, label)
        if found:
            return found
        if not known_nonempty and rows.isEmpty():
            return None
        path = f"{self._versions(table)[0]}/batch={label}"
        out = rows.sortWithinPartitions(*sort_by) if sort_by else rows
        out.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return path

    def create_tables(self) -> None:
        """Give company and fact table their column types before a first load; existing tables stay."""
        for table, schema in ((FACTS, FACT_SCHEMA), (COMPANIES, COMPANY_SCHEMA)):
            if not files.list_names(self.spark, self.path(table)):
                self.commit(table, self.spark.createDataFrame([], schema), "columns", known_nonempty=True)

    def replace(self, table: str, rows: DataFrame, partition_by: str | None = None) -> str:
        """Put ``rows`` in place of all that ``table`` holds, all or nothing; returns their folder."""
        numbers = [int(name.partition("=")[2]) for name in files.list_names(self.spark, self.path(table))]
        path = self.path(table, f"version={max(numbers, default=0) + 1:08d}", "rows")
        writer = rows.write.option("compression", "zstd")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
        return path

    def write_report(self, name: str, rows: DataFrame) -> str:
        """Keep a table of findings of one run beside the warehouse's tables; returns its folder."""
        path = self.path("_reports", name, uuid.uuid4().hex)
        rows.write.parquet(path)
        return path

    def read_batch(self, table: str, label: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.batch(table, label))

    def write_calendar(self, days: DataFrame) -> int:
        """Insert calendar days absent from the stored calendar; returns how many were added."""
        from quotehouse.operators.dimensions import missing_days

        existing = self.calendar()
        new = missing_days(days, existing)
        path, staged = self.stage(new, "dim_date")
        n = staged.count()
        if n:
            staged.write.mode("append").parquet(self.path(CALENDAR))
        return n

    # -- run ledger ----------------------------------------------------------------------------

    def record_run(self, job: str, key: str, **facts) -> None:
        entry = {"job": job, "key": key, "recorded_at": dt.datetime.now(dt.timezone.utc).isoformat(), **facts}
        files.write_text(self.spark, self.path("_ledger", job, f"{key}.json"), json.dumps(entry, default=str))

    def runs(self, job: str) -> dict[str, dict]:
        """Completed runs of ``job`` by key (one small record per run, read on the driver)."""
        out = {}
        for name in files.list_names(self.spark, self.path("_ledger", job)):
            if name.endswith(".json"):
                out[name[:-5]] = json.loads(files.read_text(self.spark, self.path("_ledger", job, name)))
        return out
