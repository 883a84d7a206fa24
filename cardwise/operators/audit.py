"""Comparing two large tables that should be equal, row by row only where they aren't."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges of keys, each of which is compared row by row if anything in it differs.
RANGES = 1024


def _digests(df: DataFrame, columns: list[str], key: str, cuts: list[int], name: str) -> DataFrame:
    """Per range: number of rows and a digest of them. A hash skips NULLs, so it also takes in where they are."""
    row = F.xxhash64(*(F.col(c) for c in columns), *(F.col(c).isNull() for c in columns))
    placed = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_key", outputCol="_range", handleInvalid="keep").transform(
        df.select(F.col(key).cast("double").alias("_key"), row.alias("_row")))
    return placed.groupBy("_range").agg(F.struct(F.count("*"), F.bit_xor("_row"), F.sum(F.pmod("_row", F.lit(1 << 20)))).alias(name))


def differing_ranges(source: DataFrame, copy: DataFrame, key: str, ranges: int = RANGES) -> list[tuple[int | None, int | None]]:
    """Ranges [low, high) of ``key`` in which two tables of one layout aren't equal; None is open.

    ``key`` is an integer below 2^53 that no row lacks. Ranges are cut at
    quantiles of the source's keys. Each table is read once for the digests,
    and one row per range leaves a task. Neighbouring ranges are joined.
    """
    quantiles = source.approxQuantile(key, [k / ranges for k in range(1, ranges)], 1 / (4 * ranges)) if ranges > 1 else []
    cuts = sorted({int(c) for c in quantiles}) or [0]
    both = _digests(source, source.columns, key, cuts, "a").join(_digests(copy, source.columns, key, cuts, "b"), "_range", "full")
    edges = [None, *cuts, None]
    found: list[tuple[int | None, int | None]] = []
    for n in sorted(int(r[0]) for r in both.filter(~F.col("a").eqNullSafe(F.col("b"))).select("_range").collect()):
        low = found.pop()[0] if found and n and found[-1][1] == edges[n] else edges[n]
        found.append((low, edges[n + 1]))
    return found


def compare_tables(source: DataFrame, copy: DataFrame, key: str, ranges: int = RANGES) -> DataFrame:
    """One row per ``key`` that isn't the same in both tables, which have one row per key.

    ``difference`` is 'missing' (only in ``source``), 'extra' (only in
    ``copy``) or 'changed'; ``changed_columns`` then names the columns that
    differ, in table order. NULL equals NULL. Ranges of keys with equal digests
    are left out first, by a filter that reaches the scan.
    """
    def within(df: DataFrame) -> DataFrame:
        wanted = F.lit(False)
        for low, high in found:
            part = F.lit(True)
            part = part if low is None else part & (F.col(key) >= low)
            part = part if high is None else part & (F.col(key) < high)
            wanted = wanted | part
        return df.filter(wanted)

    found = differing_ranges(source, copy, key, ranges)
    columns = source.columns
    a = within(source).select(F.struct(*columns).alias("_a"))
    b = within(copy).select(F.struct(*columns).alias("_b"))
    joined = a.join(b, F.col(f"_a.{key}") == F.col(f"_b.{key}"), "full")
    names = F.concat_ws(",", *(F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), F.lit(c)) for c in columns))
    kind = F.when(F.col("_b").isNull(), "missing").when(F.col("_a").isNull(), "extra").otherwise("changed")
    return (joined.select(F.coalesce(f"_a.{key}", f"_b.{key}").alias(key), kind.alias("difference"), names.alias("_names"))
            .filter("difference <> 'changed' OR _names <> ''")
            .select(key, "difference", F.when(F.col("difference") == "changed", F.col("_names")).alias("changed_columns")))
