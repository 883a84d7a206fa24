"""Load pipelines: window loads, snapshot loads, incremental loads, cleaning.

A load reads its cursor (the target's high-water mark) as one scalar in the
column's own type, then filters the source with literals, so the filter is
pushed into the Parquet scan or the database query. Rows written are
counted on the target afterwards, never by recomputing the batch.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType, TimestampNTZType

from cardwise.functions.columns import (
    age_years,
    clean_category,
    event_date,
    full_name,
    parse_iso_date,
    typed_literal,
    uniform_int,
)
from cardwise.operators.cleaning import mode_value, require, uppercase_columns
from cardwise.operators.transactions import with_neighbour
from cardwise.session import materialize
from cardwise.sources.files import EmptyInputError
from cardwise.sources.targets import LoadTarget

EVENT_TIME = "trans_date_trans_time"
#: So many keys, of about 100 bytes each, fit into every task's memory.
BROADCAST_KEYS = 1_000_000

log = logging.getLogger(__name__)


def _plus_days(value: Column, days: int) -> Column:
    return value + F.make_dt_interval(F.lit(days))


@dataclass
class LoadResult:
    """What a load wrote: the rows (lazily) and how many."""

    rows: DataFrame
    written: int


# ---------------------------------------------------------------- cleaning

def clean_transactions(df: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Warehouse clean-up of raw transactions, in one projection.

    ``category`` NULL becomes ``travel``; ``cc_num`` is dropped; ``first``,
    ``last`` and ``city_pop`` become ``first_name``, ``last_name`` and
    ``population``; ``dob`` (if present) is parsed as ``yyyy-MM-dd`` and
    ``Age`` added; ``Date`` is added from the event time (if present); the
    first column is renamed ``id``. No shuffle.
    """
    renames = {"first": "first_name", "last": "last_name", "city_pop": "population"}
    first = df.columns[0]
    out: list[Column] = []
    for name in df.columns:
        if name == "cc_num":
            continue
        c = F.col(f"`{name}`")
        if name == "category":
            c = clean_category(c)
        elif name == "dob":
            c = parse_iso_date(c)
        target = "id" if name == first else renames.get(name, name)
        out.append(c.alias(target))
    if "dob" in df.columns:
        out.append(age_years(parse_iso_date("dob"), as_of).alias("Age"))
    if EVENT_TIME in df.columns:
        out.append(event_date(F.col(EVENT_TIME)).alias("Date"))
    return df.select(*out)


def clean_customers(df: DataFrame, country: str, key: str = "ROW_INDEX",
                    seed: int = 42, low: int = 30000, high: int = 100000) -> DataFrame:
    """Customer export clean-up, in order.

    Upper-case the column names; fill NULL ``COUNTRY`` with the most common
    country of the whole input (ties to the smallest text); add ``FULLNAME``
    and a seeded ``SALARY`` in ``[low, high)``; keep rows whose ``COUNTRY``
    equals ``country`` exactly. Missing columns fail the job; an empty result
    is checked by the caller before writing (see :func:`require`).
    """
    up = uppercase_columns(df)
    require(up, ["COUNTRY", "FIRST_NAME", "LAST_NAME"])
    filled = up.withColumn("COUNTRY", F.coalesce(F.col("COUNTRY"), mode_value(up, "COUNTRY")))
    enriched = (filled
                .withColumn("FULLNAME", full_name("FIRST_NAME", "LAST_NAME"))
                .withColumn("SALARY", uniform_int(F.col(key), low, high, seed)))
    return enriched.filter(F.col("COUNTRY") == F.lit(country))


# ---------------------------------------------------------------- cursors

def high_water_mark(target: LoadTarget, col: str,
                    missing_type: DataType = TimestampNTZType()) -> DataFrame:
    """One row: ``hwm`` (greatest ``col``) and ``rows`` of the target.

    A missing table gives ``hwm`` NULL (typed ``missing_type``) and ``rows``
    0; any other read failure propagates.
    """
    try:
        table = target.read()
        return table.agg(F.max(col).alias("hwm"), F.count(F.lit(1)).alias("rows"))
    except AnalysisException as exc:
        if "TABLE_OR_VIEW_NOT_FOUND" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
            raise
        schema = StructType([StructField("hwm", missing_type),
                             StructField("rows", LongType(), False)])
        return target.spark.createDataFrame([(None, 0)], schema)


def _require_source(source: DataFrame, ts: str):
    bounds = source.agg(F.min(ts).alias("lo")).first()
    if bounds is None or bounds["lo"] is None:
        raise EmptyInputError("the source holds no row with an event time")
    return bounds["lo"]


# ---------------------------------------------------------------- window loads

def initial_window_load(source: DataFrame, target: LoadTarget, ts: str = EVENT_TIME,
                        days: int = 100) -> LoadResult:
    """Replace the target with ``start <= ts < start + days``, start = min(ts).

    Rows are loaded as they are, repeats included; NULL times never load.
    An empty source is an error.
    """
    start = typed_literal(_require_source(source, ts), source.schema[ts].dataType)
    batch = source.filter((F.col(ts) >= start) & (F.col(ts) < _plus_days(start, days)))
    written = target.overwrite(batch)
    log.info("initial window load: %d rows written", written)
    return LoadResult(batch, written)


def next_window_load(source: DataFrame, target: LoadTarget, ts: str = EVENT_TIME,
                     days: int = 60, initial_days: int = 100,
                     skip_gaps: bool = False) -> LoadResult:
    """Append ``hwm < ts <= hwm + days`` where hwm is the target's max(ts).

    A missing or empty target falls back to :func:`initial_window_load`.
    With ``skip_gaps``, an empty window moves to ``[t, t + days]`` with t the
    first time above hwm, so a gap in the data does not stall the loads.
    """
    cursor = target.max_value(ts)
    if cursor is None:
        return initial_window_load(source, target, ts, initial_days)
    hwm = typed_literal(*cursor)
    batch = source.filter((F.col(ts) > hwm) & (F.col(ts) <= _plus_days(hwm, days)))
    if skip_gaps and batch.isEmpty():
        nxt = source.filter(F.col(ts) > hwm).agg(F.min(ts)).first()[0]
        if nxt is None:
            return LoadResult(batch, 0)
        t = typed_literal(nxt, cursor[1])
        batch = source.filter((F.col(ts) >= t) & (F.col(ts) <= _plus_days(t, days)))
    written = target.append(batch)
    log.info("next window load: %d rows appended", written)
    return LoadResult(batch, written)


def windowed_backfill(source: DataFrame, target: LoadTarget, ts: str = EVENT_TIME,
                      first_days: int = 100, days: int = 60,
                      batch_col: str = "batch") -> LoadResult:
    """Load the whole source window by window, one append per batch.

    Batch 1 is ``[start, start + first_days)``. Each later batch is
    ``(hwm, hwm + days]`` after the greatest time loaded so far; when that
    window is empty but later rows exist it becomes ``[t, t + days]`` with t
    the first later time. Every row with a time is loaded exactly once.

    The windows are planned from the source's different times, which are read
    from it once and stored in order, so that each step reads one window's
    times alone. The returned rows carry the number of the batch that loaded them.
    """
    dtype = source.schema[ts].dataType
    col = F.col(ts)
    times = materialize(source.select(ts).filter(col.isNotNull()).distinct().sort(ts), "times")
    start = typed_literal(_require_source(times, ts), dtype)
    window = (col >= start) & (col < _plus_days(start, first_days))
    ends: list[object] = []
    while True:
        end = times.filter(window).agg(F.max(ts)).first()[0]
        if end is not None:
            target.write(source.filter(window), "append" if ends else "overwrite")
            ends.append(end)
            hwm = typed_literal(end, dtype)
            window = (col > hwm) & (col <= _plus_days(hwm, days))
            continue
        following = times.filter(col > hwm).agg(F.min(ts)).first()[0]  # across a gap
        if following is None:
            break
        t = typed_literal(following, dtype)
        window = (col >= t) & (col <= _plus_days(t, days))
    batch = None
    for number, end in enumerate(ends, start=1):
        cond = col <= typed_literal(end, dtype)
        batch = F.when(cond, F.lit(number)) if batch is None else batch.when(cond, F.lit(number))
    rows = target.read().withColumn(
        batch_col, (batch if batch is not None else F.lit(None)).cast("int"))
    total = target.row_count()
    log.info("backfill: %d batches, %d rows loaded", len(ends), total)
    return LoadResult(rows, total)


# ---------------------------------------------------------------- warehouse loads

def full_load(source: DataFrame, target: LoadTarget,
              transform: Callable[[DataFrame], DataFrame] | None = None) -> LoadResult:
    """Snapshot ``source`` (through ``transform``) into the target, replacing it."""
    batch = transform(source) if transform else source
    written = target.overwrite(batch)
    log.info("full load: %d rows written", written)
    return LoadResult(batch, written)


def incremental_load(source: DataFrame, target: LoadTarget, cursor: str,
                     transform: Callable[[DataFrame], DataFrame] | None = None,
                     target_cursor: str | None = None) -> LoadResult:
    """Append source rows with ``cursor > hwm`` (no upper bound).

    hwm is read from the target (``target_cursor``, default ``cursor``); a
    missing or empty target has no lower bound. The cursor filter is a
    literal on the source, so it reaches the scan or the database. Nothing
    new means no write.
    """
    mark = target.max_value(target_cursor or cursor)
    batch = source
    if mark is not None:
        batch = source.filter(F.col(cursor) > typed_literal(*mark))
    batch = transform(batch) if transform else batch
    if batch.isEmpty():
        log.info("incremental load: nothing new, no write")
        return LoadResult(batch, 0)
    written = target.append(batch)
    log.info("incremental load: %d rows appended", written)
    return LoadResult(batch, written)


def repair_gaps(source: DataFrame, target: LoadTarget, key: str, target_key: str | None = None,
                transform: Callable[[DataFrame], DataFrame] | None = None) -> LoadResult:
    """Append the source rows whose ``key`` the target lacks, however old they are.

    A load that follows a cursor never sees rows that arrive behind it. This
    one compares keys. Only keys are matched against the target; a missing key's
    rows are appended as often as the source has them, through ``transform``.
    A NULL key is a key like any other. Nothing missing means no write; a
    missing target lacks every key.

    The missing keys are stored first. Up to ``BROADCAST_KEYS`` of them are sent
    to the source's rows, so that whole rows only move between tasks when very
    many are missing. The rows too are written to the shared folder before the
    append, since what is missing can't be worked out again after it.
    """
    missing = source
    if target.exists():
        keys = source.select(F.col(key).alias("_key"), F.lit(False).alias("_held"))
        held = target.read().select(F.col(target_key or key).alias("_key"), F.lit(True).alias("_held"))
        lacking = materialize(keys.union(held).groupBy("_key").agg(F.max("_held").alias("_held"))
                              .filter(~F.col("_held")).select("_key"), "missing-keys")
        count = lacking.count()
        if not count:
            log.info("gap repair: nothing missing, no write")
            return LoadResult(transform(source.limit(0)) if transform else source.limit(0), 0)
        if count <= BROADCAST_KEYS:
            lacking = F.broadcast(lacking)
        missing = source.join(lacking, source[key].eqNullSafe(F.col("_key")), "left_semi")
    batch = materialize(transform(missing) if transform else missing, "missing-rows")
    if batch.isEmpty():
        log.info("gap repair: nothing missing, no write")
        return LoadResult(batch, 0)
    written = target.append(batch)
    log.info("gap repair: %d rows appended", written)
    return LoadResult(batch, written)


def latest_version(df: DataFrame, key: str, cursor: str) -> DataFrame:
    """Each key's rows with the greatest ``cursor``, distinct.

    Versions that share the latest stamp but differ are all kept. NULL
    stamps count only when a key has no other stamp. The per-key maximum is
    a partial aggregate, so a key with many versions does not gather in one
    task before the join back.
    """
    rows = df.distinct()
    latest = rows.groupBy(F.col(key).alias("_k")).agg(F.max(cursor).alias("_m"))
    joined = rows.join(latest, (rows[key].eqNullSafe(latest["_k"]))
                       & (rows[cursor].eqNullSafe(latest["_m"])))
    return joined.select(*[rows[c] for c in df.columns])


def version_history(df: DataFrame, key: str, cursor: str) -> DataFrame:
    """A change log as one row per key and period in which its record stayed the same.

    ``cursor`` becomes ``valid_from``; ``valid_to`` is the start of the key's
    next period, NULL for the current one (``is_current``). Of versions with
    the same key and stamp the smallest row counts, NULL first. A version equal
    to the one before it starts no period. A key with very many versions is
    split by time (see ``with_neighbour``).
    """
    rest = [c for c in df.columns if c not in (key, cursor)]
    versions = df.groupBy(key, cursor).agg(F.min(F.struct(*rest)).alias("_record"))
    # Read twice below.
    versions = materialize(versions, "versions")
    periods = (with_neighbour(versions, key, cursor, [cursor], ["_record"], "_before")
               .filter(F.col("_before").isNull() | ~F.col("_record").eqNullSafe(F.col("_before._record")))
               .drop("_before"))
    periods = (with_neighbour(periods, key, cursor, [cursor], [cursor], "_after", following=True)
               .withColumn("valid_to", F.col(f"_after.{cursor}")))
    columns = [F.col(key) if c == key else F.col(f"_record.{c}") for c in df.columns if c != cursor]
    return periods.select(*columns, F.col(cursor).alias("valid_from"), "valid_to",
                          F.col("valid_to").isNull().alias("is_current"))


def stamp_changes(previous: DataFrame, current: DataFrame, key: str, at,
                  cursor: str = "last_updated") -> DataFrame:
    """Status and stamp of each current record against a previous snapshot.

    ``inserted`` (key absent before) and ``changed`` (any non-cursor column
    differs, NULL equal to NULL) are stamped with ``at``; ``unchanged``
    keeps the previous stamp. Both inputs hold one row per key.
    """
    compare = [c for c in current.columns if c not in (key, cursor)]
    prev = previous.select(F.col(key).alias("_pk"), F.col(cursor).alias("_pstamp"),
                           *[F.col(c).alias(f"_p_{c}") for c in compare])
    joined = current.join(prev, current[key] == prev["_pk"], "left")
    same = F.lit(True)
    for c in compare:
        same = same & joined[c].eqNullSafe(joined[f"_p_{c}"])
    status = (F.when(F.col("_pk").isNull(), F.lit("inserted"))
              .when(~same, F.lit("changed")).otherwise(F.lit("unchanged")))
    at_lit = typed_literal(at, current.schema[cursor].dataType) if not isinstance(at, Column) else at
    return joined.select(
        F.col(key), status.alias("status"),
        F.when(status == "unchanged", F.col("_pstamp")).otherwise(at_lit).alias("stamped"))


def csv_to_database(spark: SparkSession, path: str, target: LoadTarget,
                    schema: StructType | str | None = None, multiline: bool = False) -> LoadResult:
    """Replace a table with a header CSV export, unchanged.

    ``multiline`` is for exports with line breaks inside quoted fields.
    """
    from cardwise.sources.files import CSV_ROUND_TRIP_OPTIONS, read_csv

    opts = {k: v for k, v in CSV_ROUND_TRIP_OPTIONS.items() if k != "escape"}
    df = read_csv(spark, path, schema=schema, options=opts, multiline=multiline)
    written = target.overwrite(df)
    log.info("CSV load: %d rows written", written)
    return LoadResult(df, written)


__all__ = [
    "LoadResult", "clean_customers", "clean_transactions", "csv_to_database",
    "full_load", "high_water_mark", "incremental_load", "initial_window_load",
    "latest_version", "next_window_load", "stamp_changes", "typed_literal",
    "repair_gaps",
    "version_history",
    "windowed_backfill",
]
