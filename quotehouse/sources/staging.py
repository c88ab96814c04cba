"""Processed CSV: the cleaned bars of one snapshot, staged as text for the load.

Files live under ``processed/{snapshot_date}/`` with a header line and the columns
``symbol, sale_date, open_price, high_price, low_price, close_price, volume, price_change,
daily_range``. An empty field is NULL; the ticker ``NA`` stays text.

Staged files can also arrive as a table of text lines (``file_path``, ``line_no``, ``line``);
:func:`parse_processed_lines` reads those with the same rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quotehouse.functions.calendar import to_date_value
from quotehouse.functions.numeric import PRICE_PATTERN, VOLUME_PATTERN
from quotehouse.operators.cleaning import BAR_COLUMNS
from quotehouse.sources.landing import MissingInputError

PROCESSED_SCHEMA = (
    "symbol string, sale_date date, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint, price_change double, daily_range double"
)
# Text is written as it is: the writer would otherwise trim it, and a trimmed symbol is another company's.
CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
DOUBLE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "price_change", "daily_range")


class UnreadableInputError(RuntimeError):
    """A staged line or file does not parse."""


def processed_folder(root: str, snapshot_date: dt.date | str) -> str:
    return f"{root.rstrip('/')}/processed/{to_date_value(snapshot_date).isoformat()}"


def write_processed_csv(bars: DataFrame, root: str, snapshot_date: dt.date | str) -> str:
    """Write one snapshot's bars as CSV with a header, replacing that date's earlier output."""
    path = processed_folder(root, snapshot_date)
    (
        bars.select(*BAR_COLUMNS)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(path)
    )
    return path


def read_processed_csv(spark: SparkSession, root: str, snapshot_date: dt.date | str) -> DataFrame:
    """Typed bars of one snapshot's processed folder; a malformed line fails the read.

    Raises :class:`MissingInputError` when the folder does not exist.
    """
    path = processed_folder(root, snapshot_date)
    try:
        return (
            spark.read.schema(PROCESSED_SCHEMA)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path)
        )
    except AnalysisException as exc:
        raise MissingInputError(f"no processed files at {path}") from exc


def staged_lines_of(lines: DataFrame, snapshot_date: dt.date | str) -> DataFrame:
    """Staged lines of files under ``processed/{snapshot_date}/``."""
    prefix = f"processed/{to_date_value(snapshot_date).isoformat()}/"
    return lines.where(F.col("file_path").startswith(prefix))


def staged_snapshot_dates(lines: DataFrame) -> list[dt.date]:
    """Snapshot dates with a processed folder among staged lines (one value per day reaches the driver)."""
    folder = F.regexp_extract("file_path", r"^processed/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    days = lines.select(folder.alias("d")).where(F.col("d") != "").distinct().collect()
    return sorted(dt.date.fromisoformat(r["d"]) for r in days)


def parse_processed_lines(lines: DataFrame) -> DataFrame:
    """Typed bars from staged CSV lines; line 1 of each file is the header.

    Every field must parse (or be empty, giving NULL) and a line must have exactly nine fields;
    otherwise evaluating the result raises an error naming the file and line.
    """
    data = lines.where(F.col("line_no") > 1)
    parts = F.split(F.col("line"), ",", -1)
    field = [F.get(parts, i) for i in range(9)]

    def empty(c):
        return c.isNull() | (c == "")

    def num_ok(c):
        return empty(c) | c.rlike(PRICE_PATTERN)

    parsed_date = F.try_to_date(field[1], "yyyy-MM-dd")
    bad = (
        (F.size(parts) != 9)
        | (~empty(field[1]) & (~field[1].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") | parsed_date.isNull()))
        | ~num_ok(field[2])
        | ~num_ok(field[3])
        | ~num_ok(field[4])
        | ~num_ok(field[5])
        | ~(empty(field[6]) | (field[6].rlike(VOLUME_PATTERN) & F.trim(field[6]).try_cast("bigint").isNotNull()))
        | ~num_ok(field[7])
        | ~num_ok(field[8])
    )
    guard = F.when(
        bad,
        F.raise_error(
            F.concat(F.lit("unreadable staged line "), F.col("file_path"), F.lit(":"), F.col("line_no").cast("string"))
        ),
    ).otherwise(F.lit(True))
    checked = data.where(guard)

    def number(c):
        return F.when(~empty(c), F.trim(c).try_cast("double"))

    return checked.select(
        F.when(~empty(field[0]), field[0]).alias("symbol"),
        F.when(~empty(field[1]), parsed_date).alias("sale_date"),
        number(field[2]).alias("open_price"),
        number(field[3]).alias("high_price"),
        number(field[4]).alias("low_price"),
        number(field[5]).alias("close_price"),
        F.when(~empty(field[6]), F.trim(field[6]).try_cast("bigint")).alias("volume"),
        number(field[7]).alias("price_change"),
        number(field[8]).alias("daily_range"),
    )


def read_staged_snapshot(lines: DataFrame, snapshot_date: dt.date | str) -> DataFrame:
    """Typed bars of one snapshot's staged lines; fails when the snapshot has no file."""
    mine = staged_lines_of(lines, snapshot_date)
    if mine.isEmpty():
        raise MissingInputError(f"no staged files under processed/{to_date_value(snapshot_date)}/")
    return parse_processed_lines(mine)
