"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` (key, label) rows of each label at most, chosen by a hash of the key.

    Rows with a null key or label take no part. The choice depends on keys alone, so a rerun
    picks the same rows. Labels must be few: one count for each comes to the driver.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
    share = F.lit(0.0)
    for label_value, count in rows.groupBy("label").count().collect():
        share = F.when(F.col("label") == F.lit(label_value), min(1.0, per_label / count)).otherwise(share)
    place = F.pmod(F.xxhash64(F.col("key").cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(place < share)
