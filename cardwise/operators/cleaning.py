"""Projection, filtering and cleaning operators.

Each takes a DataFrame and returns a new one, so they chain with
``DataFrame.transform``. Table-wide statistics (a mode, a maximum) are
computed once as scalar subqueries and never gathered row by row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.columns import uniform_int


class MissingColumnsError(ValueError):
    """Required columns are absent."""


class EmptyResultError(ValueError):
    """A result that must hold rows is empty."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, *cols: str | Column, **aliases: str | Column) -> DataFrame:
    """Choose columns; keyword arguments add ``alias=column`` pairs."""
    extra = [_col(c).alias(name) for name, c in aliases.items()]
    return df.select(*cols, *extra)


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Keep rows where ``condition`` is TRUE (NULL drops the row)."""
    return df.filter(condition)


def filter_time_range(df: DataFrame, col: str, start, end, closed: str = "left") -> DataFrame:
    """``[start, end)`` when ``closed='left'``, ``(start, end]`` when ``'right'``.

    Bounds may be Columns or literals; literal bounds reach the scan as
    pushed filters.
    """
    c = F.col(col)
    lo = start if isinstance(start, Column) else F.lit(start)
    hi = end if isinstance(end, Column) else F.lit(end)
    if closed == "left":
        return df.filter((c >= lo) & (c < hi))
    if closed == "right":
        return df.filter((c > lo) & (c <= hi))
    if closed == "both":
        return df.filter((c >= lo) & (c <= hi))
    raise ValueError(f"closed must be 'left', 'right' or 'both', not {closed!r}")


def derive_column(df: DataFrame, name: str, expr: Column | str) -> DataFrame:
    """Add or replace a computed column."""
    return df.withColumn(name, F.expr(expr) if isinstance(expr, str) else expr)


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns; absent names are ignored."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by name, keeping positions; absent names are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def rename_by_position(df: DataFrame, index: int, name: str) -> DataFrame:
    """Give the column at ``index`` a new name."""
    names = list(df.columns)
    names[index] = name
    return df.toDF(*names)


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name."""
    return df.toDF(*[c.upper() for c in df.columns])


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """NULL becomes a per-column constant; empty text is not NULL and stays."""
    return df.fillna(dict(values))


def mode_value(df: DataFrame, col: str) -> Column:
    """The commonest non-NULL value of ``col`` as a scalar subquery.

    Counting is a distributed group-by; only the single winning row leaves
    it. Ties go to the smallest value.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).count()
    top = counts.orderBy(F.desc("count"), F.asc(col)).limit(1).select(col)
    return top.scalar()


def fill_mode(df: DataFrame, col: str, source: DataFrame | None = None) -> DataFrame:
    """NULL becomes the commonest non-NULL value (of ``source``, default ``df``)."""
    return df.withColumn(col, F.coalesce(F.col(col), mode_value(source or df, col)))


def cast_column(df: DataFrame, col: str, data_type: str, strict: bool = False) -> DataFrame:
    """Change a column's type; bad values become NULL unless ``strict``."""
    c = F.col(col)
    return df.withColumn(col, c.cast(data_type) if strict else c.try_cast(data_type))


def scale_by_max(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """``x / max(x)`` over the whole table; NULL when the maximum is NULL or 0."""
    m = df.select(F.max(col)).scalar()
    return df.withColumn(out or col, F.try_divide(F.col(col).cast("double"), m))


def categorize(df: DataFrame, name: str, rules: Sequence[tuple[Column, object]],
               default: object) -> DataFrame:
    """First matching ``(condition, label)`` wins; otherwise (NULL too) ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(name, expr)


def random_int_column(df: DataFrame, name: str, low: int, high: int, key: str,
                      seed: int = 42) -> DataFrame:
    """A reproducible integer in ``[low, high)`` per row, from ``key`` and ``seed``.

    Copies of a row get the same value, whatever the partitioning.
    """
    return df.withColumn(name, uniform_int(F.col(key), low, high, seed))


def require(df: DataFrame, columns: Iterable[str] = (), non_empty: bool = False) -> DataFrame:
    """Fail on missing columns, or on an empty DataFrame when ``non_empty``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")
    if non_empty and df.isEmpty():
        raise EmptyResultError("the result has no rows")
    return df
