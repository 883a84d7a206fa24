"""Load targets: one interface over catalog tables and JDBC tables.

The load jobs (window loads, snapshot loads, incremental loads) only need
to overwrite, append, read back and find a high-water mark. Every kind of
target offers that. Rows written are counted on the target after the write
(a footer read for Parquet, a ``count(*)`` in a database), never by
recomputing the batch; appends assume a single writer.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cardwise.sources.jdbc import (
    JdbcConnection,
    read_jdbc_query,
    read_jdbc_table,
    write_jdbc_append,
    write_jdbc_overwrite,
)


class LoadTarget(ABC):
    """Where a load writes."""

    spark: SparkSession

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def write(self, df: DataFrame, mode: str) -> None:
        """Write ``df`` with save mode ``mode`` (``overwrite`` or ``append``)."""

    @abstractmethod
    def max_value(self, col: str) -> tuple[object, DataType] | None:
        """Greatest non-NULL value of ``col`` and its type; None when the
        target is missing, empty or holds only NULLs."""

    def row_count(self) -> int:
        """Rows held now; 0 for a missing target."""
        return self.read().count() if self.exists() else 0

    def overwrite(self, df: DataFrame) -> int:
        """Replace the contents; return the number of rows written."""
        self.write(df, "overwrite")
        return self.row_count()

    def append(self, df: DataFrame) -> int:
        """Append rows; return the number written."""
        before = self.row_count()
        self.write(df, "append")
        return self.row_count() - before


def _is_missing_table(exc: AnalysisException) -> bool:
    text = str(exc)
    return "TABLE_OR_VIEW_NOT_FOUND" in text or "PATH_NOT_FOUND" in text


class CatalogTarget(LoadTarget):
    """A managed table in Spark's catalog (the warehouse)."""

    def __init__(self, spark: SparkSession, name: str, fmt: str = "parquet"):
        self.spark = spark
        self.name = name
        self.fmt = fmt

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def write(self, df: DataFrame, mode: str) -> None:
        if mode == "append" and self.exists():
            df = df.select(*self.read().columns)
        df.write.format(self.fmt).mode(mode).saveAsTable(self.name)

    def max_value(self, col: str):
        try:
            table = self.read()
        except AnalysisException as exc:
            if _is_missing_table(exc):
                return None
            raise
        value = table.agg(F.max(col)).first()[0]
        if value is None:
            return None
        return value, table.schema[col].dataType


# SQL states for a table that isn't there: PostgreSQL, MySQL and H2 (two versions), SQL Server, Derby, Db2.
MISSING_TABLE_STATES = {"42P01", "42S02", "42S03", "42S04", "S0002", "42X05", "42704"}
# Oracle's state is general; its error code says more.
MISSING_TABLE_CODES = {("42000", 942)}


def reports_missing_table(error: BaseException) -> bool:
    """Whether a database refused a query because its table does not exist.

    Follows the Java causes of an error down to the one with an SQL state. A
    missing database, a refused login and the like are not a missing table.
    """
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        try:
            state, code = cause.getSQLState(), cause.getErrorCode()
        except Exception:  # this cause is no SQL error
            cause = cause.getCause()
            continue
        return state in MISSING_TABLE_STATES or (state, code) in MISSING_TABLE_CODES
    return False


class JdbcTarget(LoadTarget):
    """A table in a JDBC database; the aggregate for the cursor runs there."""

    def __init__(self, spark: SparkSession, conn: JdbcConnection, table: str,
                 split_by: str | None = None, partitions: int = 1):
        self.spark = spark
        self.conn = conn
        self.table = table
        self.split_by = split_by
        self.partitions = partitions

    def exists(self) -> bool:
        try:
            read_jdbc_query(self.spark, self.conn,
                            f"SELECT 1 AS one FROM {self.table} WHERE 1 = 0").schema
            return True
        except Exception as exc:
            if reports_missing_table(exc):
                return False
            raise

    def read(self) -> DataFrame:
        return read_jdbc_table(self.spark, self.conn, self.table,
                               split_by=self.split_by, partitions=self.partitions)

    def row_count(self) -> int:
        if not self.exists():
            return 0
        return int(read_jdbc_query(self.spark, self.conn,
                                   f"SELECT COUNT(*) AS n FROM {self.table}").first()[0])

    def write(self, df: DataFrame, mode: str) -> None:
        if mode == "overwrite":
            write_jdbc_overwrite(df, self.conn, self.table)
        else:
            write_jdbc_append(df, self.conn, self.table)

    def max_value(self, col: str):
        if not self.exists():
            return None
        row = read_jdbc_query(self.spark, self.conn,
                              f'SELECT MAX({col}) AS hwm FROM {self.table}')
        value = row.first()[0]
        if value is None:
            return None
        return value, row.schema[0].dataType


class PathTarget(LoadTarget):
    """A folder of files (Parquet by default) addressed by path."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path
        self.fmt = fmt

    def exists(self) -> bool:
        try:
            self.read().schema
            return True
        except AnalysisException as exc:
            if _is_missing_table(exc):
                return False
            raise

    def read(self) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path)

    def write(self, df: DataFrame, mode: str) -> None:
        df.write.format(self.fmt).mode(mode).save(self.path)

    def max_value(self, col: str):
        try:
            table = self.read()
        except AnalysisException as exc:
            if _is_missing_table(exc):
                return None
            raise
        value = table.agg(F.max(col)).first()[0]
        if value is None:
            return None
        return value, table.schema[col].dataType
