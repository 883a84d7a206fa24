"""Streaming loads: each landed file once, restartable from a checkpoint.

All jobs read a folder (or glob) of landed Parquet files with a declared
schema, run with ``trigger(availableNow=True)`` (process what has landed, in
micro-batches of at most ``files_per_trigger`` files, then stop) and keep their progress in a checkpoint folder, so a re-run after
a stop resumes where it ended and adds nothing twice. State lives in the
RocksDB state store, which spills to local disk and snapshots to the
checkpoint, so large key sets do not have to fit in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwise.functions.columns import clean_category

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, landing: str, schema: StructType, fmt: str,
            files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep state in RocksDB, without a running count of its rows.

    For that count the store looks up every key once more as it writes or
    removes it. Without it, a query's progress gives 0 as ``numRowsTotal``.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def _append(rows: DataFrame, sink: str, checkpoint: str) -> None:
    """Append what has landed to the files at ``sink``, then stop."""
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()


def _register(spark: SparkSession, table: str | None, sink: str) -> None:
    """Expose the sink folder as a catalog table; reads of it, like reads of
    the folder, only see files that the sink's commit log lists."""
    if table:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{sink}'")
        spark.catalog.refreshTable(table)


def stream_incremental_load(spark: SparkSession, landing: str, schema: StructType, sink: str,
                            checkpoint: str,
                            transform: Callable[[DataFrame], DataFrame] | None = None,
                            fmt: str = "parquet", files_per_trigger: int | None = 1000,
                            table: str | None = None) -> str:
    """Append every landed row (through ``transform``) to the files at ``sink``.

    The file sink commits each micro-batch in its own log, so readers of
    ``sink`` see each row exactly once even after a restart. Rows are never
    dropped for being late: there is no watermark. With ``table``, a catalog
    table over ``sink`` is registered (once) as the warehouse table.
    Returns ``sink``.
    """
    rows = _source(spark, landing, schema, fmt, files_per_trigger)
    out = transform(rows) if transform else rows
    _append(out, sink, checkpoint)
    _register(spark, table, sink)
    return sink


def stream_dedup(spark: SparkSession, landing: str, schema: StructType, sink: str,
                 checkpoint: str, key: str = "trans_num", fmt: str = "parquet",
                 files_per_trigger: int | None = 1000, table: str | None = None) -> str:
    """Append each ``key`` once, however late its copies land.

    Seen keys stay in the state store for good, so a copy arriving days
    later or after a restart is still suppressed. Rows with a NULL key are
    all kept. With ``table``, a catalog table over ``sink`` is registered.
    Returns ``sink``.
    """
    _use_rocksdb(spark)
    rows = _source(spark, landing, schema, fmt, files_per_trigger)
    first = rows.filter(F.col(key).isNotNull()).dropDuplicates([key])
    keyless = rows.filter(F.col(key).isNull())
    _append(first.unionByName(keyless), sink, checkpoint)
    _register(spark, table, sink)
    return sink


def stream_scores(spark: SparkSession, landing: str, schema: StructType, score: Callable[[DataFrame], DataFrame],
                  scores: str, alerts: str, checkpoint: str, key: str = "row_id", alert: str = "alert",
                  fmt: str = "parquet", files_per_trigger: int | None = 1000) -> None:
    """Score landed rows once each, and keep those that call for action in a folder of their own.

    The first copy of each ``key`` passes through ``score`` to the files at
    ``scores``; keys stay in the state store for good, so a copy that lands
    much later is still left out. ``alerts`` follows ``scores``: a second
    stream reads what the first has committed and appends the rows whose
    ``alert`` is true. Each stream keeps its own progress below ``checkpoint``,
    so that a stop between the two, or within one, neither loses nor repeats
    an alert.
    """
    _use_rocksdb(spark)
    rows = _source(spark, landing, schema, fmt, files_per_trigger).dropDuplicates([key])
    scored = score(rows)
    _append(scored, scores, f"{checkpoint}/scores")
    committed = _source(spark, scores, scored.schema, "parquet", files_per_trigger)
    _append(committed.filter(F.col(alert)), alerts, f"{checkpoint}/alerts")


def stream_hourly_totals(spark: SparkSession, landing: str, schema: StructType, changelog: str,
                         checkpoint: str, ts: str = "trans_date_trans_time",
                         key: str = "trans_num", lateness: str = "30 days",
                         fmt: str = "parquet", files_per_trigger: int | None = 1000) -> str:
    """Hourly transactions, frauds and amount per cleaned category, by event time.

    Copies of a transaction count once. Rows up to ``lateness`` behind the
    latest event time seen still update their hour; the state of an hour is
    kept until the watermark passes it. Each micro-batch appends the hours
    it changed, tagged with its batch id, to ``changelog``;
    :func:`latest_totals` reads the current figures from it. A batch that is
    replayed after a failure rewrites identical rows under the same id.
    """
    _use_rocksdb(spark)
    # Watermarks need a zoned timestamp; the zone-free event time is read in
    # the session time zone (UTC from the session factory) and the window
    # start is turned back into a zone-free time on output.
    rows = (_source(spark, landing, schema, fmt, files_per_trigger)
            .filter(F.col(ts).isNotNull())
            .withColumn("_event", F.col(ts).cast("timestamp"))
            .withWatermark("_event", lateness)
            .dropDuplicatesWithinWatermark([key]))
    totals = (rows.groupBy(F.window("_event", "1 hour").alias("w"),
                           clean_category("category").alias("category"))
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.count_if(F.col("is_fraud") == 1).alias("frauds"),
                   F.sum("amt").alias("amount")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "category",
                      "transactions",
                      "frauds", "amount", F.lit(batch_id).alias("batch_id"))
         .write.mode("append").parquet(changelog))

    query = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return changelog


def latest_totals(spark: SparkSession, changelog: str) -> DataFrame:
    """Current hourly totals: each (hour, category)'s row of its latest batch."""
    log = spark.read.parquet(changelog)
    latest = (log.groupBy("window_start", "category")
              .agg(F.max_by(F.struct("transactions", "frauds", "amount"), "batch_id").alias("_t")))
    return latest.select("window_start", "category", "_t.transactions", "_t.frauds", "_t.amount")
