"""Catalog tables: read, overwrite, append and literal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a (database-qualified) catalog table."""
    return spark.table(name)


def from_rows(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Literal rows as a DataFrame; for lookups and single records."""
    return spark.createDataFrame(rows, schema)


def write_table_overwrite(df: DataFrame, name: str, fmt: str = "parquet",
                          partition_by: list[str] | None = None) -> None:
    """Replace a managed table with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def write_table_append(df: DataFrame, name: str, fmt: str = "parquet",
                       skip_empty: bool = True) -> bool:
    """Append ``df`` by column name, creating the table if it is absent.

    The existing table's format wins over ``fmt``. An empty batch is not
    written when ``skip_empty``; the return value says whether a write ran.
    """
    spark = df.sparkSession
    if skip_empty and df.isEmpty():
        return False
    if spark.catalog.tableExists(name):
        provider = (spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
                    .filter("col_name = 'Provider'").select("data_type").first())
        fmt = provider[0] if provider else fmt
        target_cols = spark.table(name).columns
        df.select(*target_cols).write.format(fmt).mode("append").saveAsTable(name)
    else:
        df.write.format(fmt).mode("append").saveAsTable(name)
    return True
