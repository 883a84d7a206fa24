"""Joins, aggregations, sorts and set operations.

Joins are equi-joins that Catalyst plans as broadcast or sort-merge joins;
adaptive execution splits skewed keys at run time. Grouped aggregates are
partial on the map side, so a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from cardwise.functions.columns import aggregate_literals
from cardwise.session import materialize


def _on(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> Column:
    return left[left_on] == right[right_on]


def join_inner(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Rows matching on ``left_on = right_on``; NULL keys match nothing."""
    return left.join(right, _on(left, right, left_on, right_on), "inner")


def join_left(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Every left row, with the matching right rows or NULLs."""
    return left.join(right, _on(left, right, left_on, right_on), "left")


def join_right(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Every right row, with the matching left rows or NULLs."""
    return left.join(right, _on(left, right, left_on, right_on), "right")


def join_full(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
              columns: Sequence[str | Column], distinct: bool = True) -> DataFrame:
    """Full outer join projected to ``columns``.

    With ``distinct`` the result equals ``left join UNION right join``:
    identical rows appear once.
    """
    out = left.join(right, _on(left, right, left_on, right_on), "full").select(*columns)
    return out.distinct() if distinct else out


def join_cross(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cartesian product; its size is the product of the inputs."""
    return left.crossJoin(right)


def peer_pairs(df: DataFrame, group: str, id_col: str, carry: Sequence[str] = (),
               salt: int = 1) -> DataFrame:
    """Ordered pairs of distinct rows sharing ``group`` (both (a, b) and (b, a)).

    NULL groups pair with nobody. The output is quadratic in the size of a
    group; ``salt`` > 1 spreads each group's pairs over that many tasks by
    hashing the left row and replicating the right side ``salt`` times.
    Columns come out as ``<name>1`` and ``<name>2`` for ``id_col`` and each
    ``carry`` column.
    """
    cols = [id_col, *carry]
    left = df.filter(F.col(group).isNotNull()).select(
        F.col(group).alias("_g"), *[F.col(c).alias(f"{c}1") for c in cols])
    right = df.filter(F.col(group).isNotNull()).select(
        F.col(group).alias("_g"), *[F.col(c).alias(f"{c}2") for c in cols])
    cond = ["_g"]
    if salt > 1:
        left = left.withColumn("_s", F.pmod(F.xxhash64(F.col(f"{id_col}1")), F.lit(salt)))
        right = right.withColumn("_s", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        cond = ["_g", "_s"]
    pairs = left.join(right, cond).filter(F.col(f"{id_col}1") != F.col(f"{id_col}2"))
    return pairs.select(*[f"{c}1" for c in cols], *[f"{c}2" for c in cols])


def join_chain(first: DataFrame, *steps: tuple[DataFrame, Column, str]) -> DataFrame:
    """Apply joins in order; each step is ``(right, condition, how)``."""
    out = first
    for right, cond, how in steps:
        out = out.join(right, cond, how)
    return out


def count_rows(df: DataFrame, conditions: Mapping[str, Column] | None = None,
               aggregates: Mapping[str, Column] | None = None) -> DataFrame:
    """One row: ``rows``, a count per named condition (rows where it is
    TRUE) and any further named aggregates, all from a single pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, c in (conditions or {}).items():
        aggs.append(F.count_if(F.coalesce(c, F.lit(False))).alias(name))
    for name, c in (aggregates or {}).items():
        aggs.append(c.alias(name))
    return df.agg(*aggs)


def column_bounds(df: DataFrame, col: str, lo: str = "min", hi: str = "max") -> DataFrame:
    """One row: global min and max of ``col``; NULL on empty input."""
    return df.agg(F.min(col).alias(lo), F.max(col).alias(hi))


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """``SELECT DISTINCT cols``; NULL is a value of its own."""
    return df.select(*cols).distinct()


def group_average(df: DataFrame, by: str, col: str, out: str = "avg") -> DataFrame:
    """Mean of non-NULL values per group, with the group's row count."""
    return df.groupBy(by).agg(F.avg(col).alias(out), F.count(F.lit(1)).alias("rows"))


def group_count(df: DataFrame, *by: str) -> DataFrame:
    """Rows per group; NULL keys form a group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def sort_rows(df: DataFrame, *keys: Column) -> DataFrame:
    """Global sort (range-partitioned, so it scales)."""
    return df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows: any ``n`` rows, or the top ``n`` when ordered."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def order_cut(df: DataFrame, key: str, n: int, descending: bool = False, ranges: int = 1024) -> Column | None:
    """A filter that keeps the first ``n`` rows in the order of a numeric ``key``, and few others.

    Rows are counted in equal ranges between the smallest and the largest
    key. The range in which the ``n``-th row lies is divided again, until it
    holds no more rows than are still wanted from it, twice over, or a single
    value. Each step is one aggregation with at most ``ranges`` result rows.
    None if fewer than ``n`` rows have a key. NaN counts as the largest value.
    """
    value = F.col(key)
    number = value.cast("double")
    usual = ~F.isnan(number) & (F.abs(number) < float("inf"))
    part, wanted = df.filter(value.isNotNull()), n
    low, high = part.filter(usual).agg(F.min(value), F.max(value)).first()
    while True:
        start = float(low if low is not None else 0)
        width = (float(high if high is not None else 0) / ranges - start / ranges) or 1.0
        place = (F.when(F.isnan(number), ranges + 1).when(number == float("inf"), ranges)
                 .when(number == float("-inf"), -1)
                 .otherwise(F.least(F.floor(number / width - start / width), F.lit(ranges - 1))))
        found = part.groupBy(place.alias("place")).agg(
            F.count(F.lit(1)).alias("rows"), F.min(value).alias("low"), F.max(value).alias("high")).collect()
        for row in sorted(found, key=lambda r: r["place"], reverse=descending):
            if row["rows"] >= wanted:
                break
            wanted -= row["rows"]
        else:
            return None
        same = row["low"] == row["high"] or not -1 < row["place"] < ranges or (row["low"], row["high"]) == (low, high)
        if row["rows"] <= 2 * wanted or same:
            return value >= F.lit(row["low"]) if descending else value <= F.lit(row["high"])
        low, high = row["low"], row["high"]
        part = part.filter(value.between(F.lit(low), F.lit(high)))


def smallest_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (rows counted one by one, NULL last).

    An ordered limit merges ``n`` rows of every input partition in one task.
    For a numeric key, rows beyond the cut-off are therefore left out first,
    so the merge holds few more than ``n`` rows however large the table is.
    """
    cut = order_cut(df, key, n) if isinstance(df.schema[key].dataType, NumericType) else None
    return (df if cut is None else df.filter(cut)).orderBy(F.asc_nulls_last(key)).limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``, with ``rank`` 1..k.

    Each partition keeps only its own best ``k`` before one task merges
    them, so the work is a scan plus a bounded merge.
    """
    return (df.orderBy(*order).limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))


def top_k_distinct(df: DataFrame, k: int, order: Sequence[Column],
                   value: str | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` distinct ``order`` keys, with ``rank`` 1..k, one row each.

    Copies of a row share its key. ``order`` must identify a row (end it with
    a unique key). When ``order`` starts with the numeric column ``value``
    descending, ``keys`` names the columns it sorts by. Rows beyond a cut-off
    value, found by counting, are then left out before copies are removed, so
    only the few rows above it are shuffled. If copies crowd out other keys
    there, the cut-off moves down.
    """
    if value and keys:
        rows, top = 2 * k, df
        while (cut := order_cut(df, value, rows, descending=True)) is not None:
            top = df.filter(cut)
            if top.select(*keys).distinct().limit(k).count() == k:
                break
            rows, top = 8 * rows, df
        df = top.dropDuplicates(list(keys))
    ranked = df.withColumn("rank", F.dense_rank().over(Window.orderBy(*order))).filter(F.col("rank") <= k)
    return ranked.dropDuplicates(["rank"]).withColumn("rank", F.col("rank").cast("int"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by position, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.union(other)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``: distinct rows of the concatenation; NULL equals NULL."""
    return union_all(*dfs).distinct()


def ordered_position(df: DataFrame, key: str, id_col: str, key_descending: bool = True) -> DataFrame:
    """Add ``position``: 1-based place in the order (``key``, then ``id_col``).

    ``key`` sorts descending (or ascending) with NULL last; ``id_col`` breaks
    ties ascending and must be unique. A global row number would put every
    row in one task. Here one shuffle cuts the rows into ranges of about equal
    size, wherever keys and ids crowd, and each range numbers its own rows. They
    are written to the shared folder; a range's place is the sum of those before.
    """
    order = [F.desc_nulls_last(key) if key_descending else F.asc_nulls_last(key), F.asc(id_col)]
    # The upper bits of this id are the range, the lower 33 count its rows from 0.
    numbered = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    numbered = materialize(numbered, "ordered").withColumn("_range", F.shiftright("_at", 33))
    sizes = numbered.groupBy(F.col("_range").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = numbered.join(F.broadcast(offsets), F.col("_range") == F.col("_of"))  # a row per shuffle partition
    within = F.col("_at").bitwiseAND(F.lit(2 ** 33 - 1))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_off") + within + 1).alias("position"))


def running_totals(df: DataFrame, value: str, total: str, by: Sequence[str] = (), name: str = "before",
                   blocks: int = 1024) -> DataFrame:
    """Add ``name``: the sum of ``total`` over the group's rows with a smaller ``value``.

    ``value`` is a number, never NULL, that occurs once in a group (``by``;
    one group without). One order over a whole group would run in a single
    task. Instead the values are cut at approximate quantiles: each range sums
    on its own, the ranges' sums (at most ``blocks`` + 2 per group) are summed
    in order, and the two are added. ``df`` is read several times.
    """
    number = F.col(value).cast("double")
    probs = [i / blocks for i in range(1, blocks)]
    cuts = df.select(number.alias("_x")).approxQuantile("_x", probs, 1.0 / (4 * blocks)) if probs else []
    finite = {c for c in cuts if abs(c) < float("inf")} or {0.0}  # NaN isn't below infinity
    splits = [float("-inf"), *sorted(finite), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_x", outputCol="_blk", handleInvalid="keep").transform(
        df.withColumn("_x", number))
    so_far = (Window.unboundedPreceding, -1)
    within = Window.partitionBy(*by, "_blk").orderBy(value).rowsBetween(*so_far)
    ranged = ranged.withColumn("_in", F.coalesce(F.sum(total).over(within), F.lit(0)))
    sums = ranged.groupBy(*by, "_blk").agg(F.sum(total).alias("_sum"))
    before = Window.partitionBy(*by).orderBy("_blk").rowsBetween(*so_far)
    offsets = sums.select(F.col("_blk").alias("_range"), *(F.col(c).alias(f"_of_{c}") for c in by),
                          F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_off"))
    same = F.col("_blk") == F.col("_range")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    joined = ranged.join(offsets, same)
    return joined.select(*(F.col(f"`{c}`") for c in df.columns), (F.col("_off") + F.col("_in")).alias(name))


def value_positions(df: DataFrame, value: str, by: Sequence[str] = (), blocks: int = 1024) -> DataFrame:
    """Where each value stands in the order of its group, one row per distinct value that isn't NULL.

    ``rows`` have the value and ``before`` have a smaller one, so it takes the
    places ``before`` to ``before + rows - 1``, counted from 0. That gives exact
    ranks and quantiles without a buffer of all values. Written to the shared folder.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("rows"))
    return materialize(running_totals(materialize(counts, "value-counts"), value, "rows", by, blocks=blocks), "positions")


def rank_by(df: DataFrame, col: str, descending: bool = True, out: str = "rank",
            max_blocks: int = 1024) -> DataFrame:
    """SQL ``rank()`` over the whole table by numeric ``col``, NULL last.

    A row's rank is 1 plus the number of rows ahead of it: ties share a rank,
    and NULLs share the one after all values. Values are put in order once
    each, however often they occur, and the ranks are joined back.
    """
    found = value_positions(df.select(col), col, blocks=max_blocks)
    values = aggregate_literals(found, n=F.coalesce(F.sum("rows"), F.lit(0)))["n"]
    ahead = values - F.col("before") - F.col("rows") if descending else F.col("before")
    ranks = found.select(F.col(col).alias("_v"), ahead.alias("_ahead"))
    joined = df.join(ranks, df[col] == ranks["_v"], "left")
    return joined.select(*[df[c] for c in df.columns],
                         (F.coalesce("_ahead", values) + 1).cast("long").alias(out))
