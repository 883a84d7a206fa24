"""Exploratory statistics behind the fraud charts, computed on Spark.

Each function returns the numbers a chart would draw (a density curve,
box-plot figures, a 2-D histogram, a correlation matrix) as a small
DataFrame; no rows are gathered to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.columns import aggregate_literals
from cardwise.operators.relational import value_positions
from cardwise.session import materialize


def density_by_class(df: DataFrame, value: str, by: str, points: int = 200, reach: float | None = None) -> DataFrame:
    """Gaussian kernel density of ``value`` per class, scaled by class share.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule, sample standard deviation);
    ``points`` grid points from ``min - 3h`` to ``max + 3h`` of the class.
    Equal values are counted once with a weight. Each adds to the grid points
    at most ``reach`` bandwidths away, or to all: beyond 14 it adds less than
    1e-42 of what it adds to its own place.
    """
    rows = df.filter(F.col(value).isNotNull()).select(F.col(by).alias("_c"), F.col(value).cast("double").alias("_v"))
    stats = (rows.groupBy("_c")
             .agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_sd"), F.min("_v").alias("_min"), F.max("_v").alias("_max")))
    stats = materialize(stats, "class-statistics")  # a row per class, read several times
    total = aggregate_literals(stats, n=F.sum("_n"))["n"]
    h = F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    curves = stats.filter((F.col("_n") >= 2) & (F.col("_sd") > 0)).select(
        "_c", h.alias("_h"), (F.col("_min") - 3 * h).alias("_lo"), (F.col("_max") + 3 * h).alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    x = F.col("_lo") + F.col("point") * span / F.lit(points - 1)
    first, last = F.lit(0), F.lit(points - 1)
    if reach is not None:
        place, width = ((points - 1) * c / span for c in (F.col("_v") - F.col("_lo"), reach * F.col("_h")))
        first = F.greatest(first, F.ceil(place - width).cast("int"))
        last = F.least(last, F.floor(place + width).cast("int"))
    near = F.when(first <= last, F.sequence(first, last))
    z = (x - F.col("_v")) / F.col("_h")
    weights = rows.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_w"))
    sums = (weights.join(curves, "_c").select("*", F.explode(near).alias("point"))
            .groupBy(F.col("_c").alias("_of"), F.col("point").alias("_at"))
            .agg(F.sum(F.col("_w") * F.exp(-0.5 * z * z)).alias("_s")))
    grid = curves.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    density = F.coalesce("_s", F.lit(0.0)) * F.lit(1.0 / math.sqrt(2 * math.pi)) / (F.col("_h") * total)
    return (grid.join(sums, (F.col("_c") == F.col("_of")) & (F.col("point") == F.col("_at")), "left")
            .select(F.col("_c").alias(by), F.col("point").cast("int").alias("point"), x.alias("x"),
                    density.alias("density")))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Box-plot figures per class: n, quartiles (linear interpolation),
    Tukey whiskers (furthest values within 1.5 IQR) and outlier count.

    All are exact and come from where each distinct value stands in its
    class; no task holds all values of a class. Rows without a class are left out.
    """
    places = value_positions(df.filter(F.col(by).isNotNull()), value, [by])
    v, up_to = F.col(value), F.col("before") + F.col("rows")
    sizes = places.groupBy(F.col(by).alias("_c")).agg(F.sum("rows").alias("n"))

    def quartile(p: float) -> Column:
        at = p * (F.col("n") - 1)
        low = F.min(F.when(up_to > F.floor(at), v))
        return low + (F.min(F.when(up_to > F.ceil(at), v)) - low) * F.first(at - F.floor(at))

    quartiles = (places.join(sizes, F.col(by) == F.col("_c")).groupBy("_c", "n")
                 .agg(quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3")))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = v.between(F.col("q1") - reach, F.col("q3") + reach)
    return (places.join(quartiles, F.col(by) == F.col("_c")).groupBy(by, "n", "q1", "median", "q3")
            .agg(F.min(F.when(inside, v)).alias("lower_whisker"), F.max(F.when(inside, v)).alias("upper_whisker"),
                 F.sum(F.when(inside, 0).otherwise(F.col("rows"))).alias("outliers")))


def feature_drift(df: DataFrame, features: Sequence[str], ts: str, days: int = 100, parts: int = 10,
                  least: float = 0.0001) -> DataFrame:
    """How far numeric features have moved, month by month: the population stability index.

    The first ``days`` days are the baseline. Each feature is cut there into
    ``parts`` bins that hold equally many rows; NULL is a bin of its own. ``psi``
    sums (m - b) * ln(m / b) over the bins, with the bin's shares of the month's
    and the baseline's rows, each ``least`` at least. Below 0.1 little has
    changed, above 0.25 much. Rows without a time are left out.
    """
    start = aggregate_literals(df, start=F.min(ts))["start"]
    values = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))
    rows = (df.filter(F.col(ts).isNotNull())
            .select(F.trunc(ts, "month").alias("month"), (F.col(ts) < start + F.make_dt_interval(F.lit(days))).alias("_base"),
                    F.explode(values).alias("_f")).select("month", "_base", "_f.*"))
    places = value_positions(rows.filter("_base"), "value", ["feature"])
    sizes = places.groupBy(F.col("feature").alias("_of")).agg(F.sum("rows").alias("_n"))
    reached = (F.col("before") + F.col("rows")) * parts
    cuts = (places.join(sizes, F.col("feature") == F.col("_of")).groupBy("_of")
            .agg(F.array(*(F.min(F.when(reached >= k * F.col("_n"), F.col("value"))) for k in range(1, parts))).alias("_cuts")))
    below = F.array_size(F.filter("_cuts", lambda cut: cut < F.col("value")))
    bins = F.when(F.col("value").isNull(), parts).otherwise(F.coalesce(below, F.lit(0)))
    # A row per feature, so the cuts can be sent to all tasks.
    binned = rows.join(F.broadcast(cuts), F.col("feature") == F.col("_of"), "left").groupBy("month", "feature", bins.alias("_bin"))
    counts = materialize(binned.agg(F.count(F.lit(1)).alias("_rows"), F.count_if("_base").alias("_base_rows")), "bins")

    def per_bin(rows: str, name: str) -> list[Column]:
        return [F.sum(rows).alias(name), *(F.sum(F.when(F.col("_bin") == k, F.col(rows)).otherwise(0)).alias(f"{name}_{k}")
                                           for k in range(parts + 1))]

    months = counts.groupBy("month", "feature").agg(*per_bin("_rows", "rows"))
    base = counts.groupBy("feature").agg(*per_bin("_base_rows", "base"))
    psi = F.lit(0.0)
    for k in range(parts + 1):
        m, b = (F.greatest(F.col(f"{name}_{k}") / F.col(name), F.lit(least)) for name in ("rows", "base"))
        psi = psi + (m - b) * F.ln(m / b)
    return months.join(base, "feature").select("month", "feature", "rows", psi.alias("psi"))


def _bin(c: Column, lo: Column, hi: Column, bins: int) -> Column:
    scaled = F.floor((c - lo) / (hi - lo) * F.lit(bins))
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(scaled, F.lit(bins - 1))).cast("int")


def scatter_bins(df: DataFrame, x: str, y: str, by: str, bins: int = 50) -> DataFrame:
    """Cell counts of a ``bins`` x ``bins`` grid of ``x`` against ``y`` per class.

    Bin edges span all classes together; the maximum falls in the last bin.
    """
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    b = aggregate_literals(rows, xlo=F.min("_x"), xhi=F.max("_x"), ylo=F.min("_y"), yhi=F.max("_y"))
    xlo, xhi, ylo, yhi = b["xlo"], b["xhi"], b["ylo"], b["yhi"]
    return (rows.groupBy(by, _bin(F.col("_x"), xlo, xhi, bins).alias("x_bin"),
                         _bin(F.col("_y"), ylo, yhi, bins).alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("count")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` (pairwise complete), long form.

    One pass groups the rows by which columns are filled, so that all pairs
    share the same counts and means; a pair then adds up the groups that have
    both. ``r`` is NULL with fewer than two pairs or a constant variable, and
    1 on a valid diagonal.
    """
    places = range(len(cols))
    rows = df.select(*(F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)))
    moments = rows.groupBy(*(F.isnotnull(f"v{i}").alias(f"has{i}") for i in places)).agg(
        F.count(F.lit(1)).alias("n"),
        *(f(f"v{i}").alias(f"{name}{i}") for i in places for name, f in (("mean", F.avg), ("low", F.min), ("high", F.max))),
        *(F.covar_pop(f"v{i}", f"v{j}").alias(f"cov{i}_{j}") for i in places for j in places if i <= j))

    def entry(i: int, j: int) -> Column:
        both = F.col(f"has{i}") & F.col(f"has{j}")
        parts = {"n": F.col("n"), "x": F.col(f"mean{i}"), "y": F.col(f"mean{j}"), "xx": F.col(f"cov{i}_{i}"),
                 "yy": F.col(f"cov{j}_{j}"), "xy": F.col(f"cov{min(i, j)}_{max(i, j)}"),
                 "x_low": F.col(f"low{i}"), "x_high": F.col(f"high{i}"), "y_low": F.col(f"low{j}"), "y_high": F.col(f"high{j}")}
        return F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), *(F.when(both, c).alias(name) for name, c in parts.items()))

    nothing = df.sparkSession.range(1).select(F.lit(False).alias("has0"))  # every pair is listed, also without rows
    groups = (moments.unionByName(nothing, allowMissingColumns=True)
              .select(F.explode(F.array(*(entry(i, j) for i in places for j in places if i <= j))).alias("_e")).select("_e.*"))
    # Means are taken from one group's mean on, which keeps the digits that they differ in.
    pair = Window.partitionBy("i", "j")
    dx, dy = (F.col(c) - F.min(c).over(pair) for c in ("x", "y"))
    groups = groups.withColumns({"dx": dx, "dy": dy})

    def total(product: str, a: str, b: str) -> Column:
        n, a, b = F.col("n"), F.col(a), F.col(b)
        return F.sum(n * (F.col(product) + a * b)) - F.sum(n * a) * F.sum(n * b) / F.sum("n")

    varies = (F.min("x_low") < F.max("x_high")) & (F.min("y_low") < F.max("y_high"))
    r = F.when(F.col("i") == F.col("j"), 1.0).otherwise(
        total("xy", "dx", "dy") / F.sqrt(total("xx", "dx", "dx") * total("yy", "dy", "dy")))
    found = groups.groupBy("i", "j").agg(F.when(varies, r).alias("r"), F.coalesce(F.sum("n"), F.lit(0)).alias("pairs"))
    names = F.array(*map(F.lit, cols))
    sides = F.when(F.col("i") == F.col("j"), F.array(F.struct("i", "j"))).otherwise(
        F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"))))
    return found.select(F.explode(sides).alias("_s"), "r", "pairs").select(
        names[F.col("_s.i")].alias("col_a"), names[F.col("_s.j")].alias("col_b"), "r", "pairs")
