"""The warehouse as named tables of Spark's catalogue, for analysts who write SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_table(spark: SparkSession, name: str, rows: DataFrame, folder: str) -> None:
    """Create the table with the rows' column types if it is absent, and make the rows all that it holds."""
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{folder}/{name}'")
    rows.write.insertInto(name, overwrite=True)


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column: its table, place and type, and how many rows, nulls and different values there are."""
    found = []
    for name in names:
        table = spark.table(name)
        counts = [F.struct(F.count_if(F.col(f"`{c}`").isNull()).alias("nulls"), F.count_distinct(f"`{c}`").alias("distinct")).alias(c) for c in table.columns]
        one = table.agg(F.count("*").alias("_rows"), *counts)
        columns = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.lit(place).alias("position"), F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("row_count"), F.col(f"`{field.name}`.nulls").alias("null_count"), F.col(f"`{field.name}`.distinct").alias("distinct_count"),
            )
            for place, field in enumerate(table.schema, 1)
        ]
        found.append(one.select(F.inline(F.array(*columns))))
    return reduce(DataFrame.union, found)
