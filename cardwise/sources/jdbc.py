"""JDBC sources and sinks for PostgreSQL, MySQL or any JDBC database.

Connection settings always come from the caller; nothing here names a host
or a credential. Reads can be split into parallel range scans, and filters
written on the returned DataFrame are pushed into the database's WHERE
clause by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to connect; the password never appears in ``repr``."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.properties}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def _reader(spark: SparkSession, conn: JdbcConnection):
    reader = spark.read.format("jdbc")
    for key, value in conn.options().items():
        reader = reader.option(key, value)
    return reader


def read_jdbc_query(spark: SparkSession, conn: JdbcConnection, query: str) -> DataFrame:
    """Run ``query`` in the database and read its result."""
    return _reader(spark, conn).option("query", query).load()


def read_jdbc_table(spark: SparkSession, conn: JdbcConnection, table: str,
                    split_by: str | None = None, partitions: int = 1,
                    lower: int | None = None, upper: int | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Scan a table, in ``partitions`` parallel range splits on ``split_by``.

    When the bounds are not given they are fetched with one aggregate query
    that runs in the database, not by pulling the column over the wire.
    """
    reader = _reader(spark, conn).option("dbtable", table).option("fetchsize", fetch_size)
    if split_by and partitions > 1:
        if lower is None or upper is None:
            bounds = read_jdbc_query(
                spark, conn,
                f'SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table}').first()
            lower = bounds["lo"] if lower is None else lower
            upper = bounds["hi"] if upper is None else upper
        if lower is not None and upper is not None:
            reader = (reader.option("partitionColumn", split_by)
                      .option("lowerBound", str(lower)).option("upperBound", str(upper))
                      .option("numPartitions", partitions))
    return reader.load()


def _write(df: DataFrame, conn: JdbcConnection, table: str, mode: str,
           batch_size: int) -> None:
    writer = df.write.format("jdbc").mode(mode).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    for key, value in conn.options().items():
        writer = writer.option(key, value)
    writer.save()


def write_jdbc_overwrite(df: DataFrame, conn: JdbcConnection, table: str,
                         batch_size: int = 10_000) -> None:
    """Drop, recreate and load a database table."""
    _write(df, conn, table, "overwrite", batch_size)


def write_jdbc_append(df: DataFrame, conn: JdbcConnection, table: str,
                      batch_size: int = 10_000) -> None:
    """Append to a database table.

    Each task commits on its own, so a failed job can leave part of the
    batch written; callers that move a cursor should write with one task or
    make the batch idempotent.
    """
    _write(df, conn, table, "append", batch_size)


def import_jdbc_to_files(spark: SparkSession, conn: JdbcConnection, table: str,
                         path: str, split_by: str | None = None, partitions: int = 1,
                         sep: str = ","):
    """Bulk-copy a table to headerless delimited files; return its schema."""
    from cardwise.sources.files import write_csv

    df = read_jdbc_table(spark, conn, table, split_by=split_by, partitions=partitions)
    write_csv(df, path, header=False, sep=sep)
    return df.schema
