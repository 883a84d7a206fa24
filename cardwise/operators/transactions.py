"""Transaction analytics: deduplicated counts, rankings, late arrivals,
per-card profiles, as-of enrichment and approximate statistics.

Re-sent transactions are exact copies that share ``trans_num`` (and
``row_id``). Where a result counts transactions, copies are removed by a
grouping keyed on the transaction number, which spreads evenly over tasks;
the per-card or per-merchant totals that follow are partial aggregates, so
the one card that holds a tenth of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from cardwise.functions.columns import aggregate_literals, clean_category, event_date
from cardwise.operators.relational import top_k, top_k_distinct
from cardwise.session import materialize

EVENT_TIME = "trans_date_trans_time"
#: A sketch of distinct cards has two to the power of this many counters, a few bits each.
SKETCH_BITS = 14


def _is_fraud(col: str = "is_fraud") -> Column:
    return (F.col(col) == 1).cast("int")


def daily_category_fraud_rate(txns: DataFrame, ts: str = EVENT_TIME) -> DataFrame:
    """Per calendar day and cleaned category: transactions, frauds, fraud rate.

    A transaction is a distinct ``trans_num``; rows without a time are left out.
    """
    per_txn = (txns.filter(F.col(ts).isNotNull())
               .groupBy(event_date(ts).alias("day"), clean_category("category").alias("category"),
                        "trans_num")
               .agg(F.max(_is_fraud()).alias("_f")))
    return (per_txn.groupBy("day", "category")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("_f").cast("long").alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("transactions")))


def merchant_fraud_ranking(txns: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the most fraudulent transactions.

    Ranked by frauds descending, then merchant text ascending; distinct
    transaction numbers only; NULL merchants are left out.
    """
    per_txn = (txns.filter(F.col("merchant").isNotNull())
               .groupBy("merchant", "trans_num")
               .agg(F.max(_is_fraud()).alias("_f"), F.max("amt").alias("_amt")))
    per_merchant = per_txn.groupBy("merchant").agg(
        F.sum("_f").cast("long").alias("frauds"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(F.col("_f") == 1, F.col("_amt"))).alias("fraud_amount"))
    ranked = top_k(per_merchant, k, [F.desc("frauds"), F.asc("merchant")])
    return ranked.select("rank", "merchant", "frauds", "transactions", "fraud_amount")


def top_transactions(txns: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest transactions by amount (ties by ``row_id``); copies once."""
    cols = txns.select("row_id", "trans_num", "cc_num", "merchant", "amt")
    ranked = top_k_distinct(cols, k, [F.desc_nulls_last("amt"), F.asc("row_id")], value="amt",
                            keys=["amt", "row_id"])
    return ranked.select("rank", "row_id", "trans_num", "cc_num", "merchant", "amt")


def duplicate_transactions(txns: DataFrame, key: str = "trans_num",
                           order_key: str = "row_id") -> DataFrame:
    """Transaction numbers held by more than one row.

    ``copies`` counts rows, ``variants`` counts distinct whole rows and
    ``first_row_id`` is the smallest ``row_id``. Rows are first counted per
    number, which each task does for its own rows; only rows of repeated
    numbers are then compared whole. Rows without a number are one group.
    """
    counts = (txns.groupBy(key).agg(F.count(F.lit(1)).alias("copies"), F.min(order_key).alias("first_row_id"))
              .filter(F.col("copies") > 1))
    counts = materialize(counts, "repeated")  # then Spark knows its size when it plans the joins
    repeated = counts.select(F.col(key).alias("_key"))
    variants = (txns.join(repeated, txns[key].eqNullSafe(repeated["_key"]), "left_semi")
                .distinct().groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("variants")))
    return (counts.join(variants, counts[key].eqNullSafe(variants["_key"]))
            .select(key, "copies", "variants", "first_row_id"))


def card_spend_profile(txns: DataFrame, ts: str = EVENT_TIME) -> DataFrame:
    """Per card: transactions, spend, frauds, first and last activity, merchants.

    Copies are removed by transaction number first; the per-card totals are
    partial aggregates and the distinct-merchant count is planned by Spark
    as a two-level grouping, so a hot card is spread across tasks.
    """
    per_txn = (txns.select("trans_num", "cc_num", "amt", _is_fraud().alias("_f"),
                           F.col(ts).alias("_ts"), "merchant")
               .distinct())
    return per_txn.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amt").alias("spend"),
        F.sum("_f").cast("long").alias("frauds"),
        F.min("_ts").alias("first_seen"),
        F.max("_ts").alias("last_seen"),
        F.count_distinct("merchant").alias("merchants"))


def greatest_before(df: DataFrame, order_col: str, value: str, name: str, own: bool = False,
                    blocks: int = 1024) -> DataFrame:
    """Add ``name``: the greatest ``value`` over rows with a smaller ``order_col``.

    With ``own``, rows with an equal ``order_col`` count too. A running
    maximum over one global order would run in a single task. Instead
    ``order_col`` (a number) is cut at approximate quantiles, so that an
    extreme value doesn't put nearly all rows into one range: each range
    computes its own running maximum in parallel, the ranges' maxima (at most
    ``blocks`` rows, so broadcast is safe) are scanned in order, and the two
    are combined.
    """
    probs = [i / blocks for i in range(1, blocks)]
    cuts = df.approxQuantile(order_col, probs, 1.0 / (4 * blocks)) if blocks > 1 else []
    splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    blocked = Bucketizer(splits=splits, inputCol="_order", outputCol="_blk", handleInvalid="keep").transform(
        df.withColumn("_order", F.col(order_col).cast("double")))
    within = (Window.partitionBy("_blk").orderBy(order_col)
              .rangeBetween(Window.unboundedPreceding, 0 if own else -1))
    blocked = blocked.withColumn("_in", F.max(value).over(within))
    block_max = blocked.groupBy("_blk").agg(F.max(value).alias("_bm"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_prior = block_max.select("_blk", F.max("_bm").over(before).alias("_bp"))
    joined = blocked.join(F.broadcast(block_prior), "_blk")
    return joined.withColumn(name, F.greatest("_in", "_bp")).drop("_order", "_in", "_bp", "_blk")


def late_arrivals(txns: DataFrame, min_lag_seconds: int = 3600, ts: str = EVENT_TIME,
                  order_col: str = "row_id", blocks: int = 1024) -> DataFrame:
    """Rows that arrived at least ``min_lag_seconds`` behind a later event.

    Arrival order is ``order_col``; ``seen_before`` is the greatest event
    time among rows that arrived earlier (copies, which share
    ``order_col``, are not earlier than each other). NULL times are never
    late and never raise ``seen_before``.
    """
    rows = txns.select(order_col, ts)
    marked = greatest_before(rows, order_col, ts, "_prior", blocks=blocks)
    lag = F.expr(f"timestampdiff(SECOND, `{ts}`, _prior)")
    late = (marked.filter(F.col(ts).isNotNull() & F.col("_prior").isNotNull())
            .filter(F.col("_prior") >= F.col(ts) + F.make_dt_interval(secs=F.lit(min_lag_seconds))))
    return (late.select(order_col, ts, F.col("_prior").alias("seen_before"),
                        lag.cast("long").alias("late_seconds"))
            .dropDuplicates([order_col]))


def daily_totals_restated(txns: DataFrame, ts: str = EVENT_TIME, order_col: str = "row_id") -> DataFrame:
    """Each day's transactions and amount as first reported and as they ended up.

    Rows arrive in the order of ``order_col``. A delivery ends when an event of
    a later day arrives, and bears the latest date seen until then. A day is
    first reported from the delivery of its own date; ``settled_on`` is the
    date of the last delivery that changed it. Copies count once, rows without
    a time don't.
    """
    rows = txns.filter(F.col(ts).isNotNull()).select(order_col, ts, "amt").dropDuplicates([order_col])
    seen = greatest_before(materialize(rows, "arrivals"), order_col, ts, "_seen", own=True)
    parts = seen.groupBy(event_date(ts).alias("date"), event_date("_seen").alias("_delivery")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("amt").alias("_amount"))
    first = F.col("_delivery") == F.col("date")
    return parts.groupBy("date").agg(
        F.sum(F.when(first, F.col("_rows")).otherwise(0)).alias("reported_transactions"),
        F.sum(F.when(first, F.col("_amount")).otherwise(0)).alias("reported_amount"),
        F.sum("_rows").alias("final_transactions"), F.sum("_amount").alias("final_amount"),
        F.max("_delivery").alias("settled_on"))


def _day_number(c: Column) -> Column:
    return F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date"))


def asof_attach(txns: DataFrame, versions: DataFrame, key: str, ts: str, stamp: str,
                carry: Sequence[tuple[str, str]], keep: Sequence[str],
                bucket_days: int = 30) -> DataFrame:
    """Attach to each row the version of its key in effect at its time.

    The version in effect is the one with the greatest ``stamp <= ts``;
    versions sharing that stamp but differing in any column are all
    attached (so a row can appear more than once), exact repeats once; rows
    with no such version get NULLs. ``carry`` lists
    ``(version column, output name)``.

    Each version is valid from its stamp to the key's next stamp. Validity
    ranges are cut into ``bucket_days`` buckets, and the join is an
    equi-join on (key, bucket) with the range as a residual condition. A
    key's versions are therefore only compared with the rows of the same
    bucket, and a hot key is spread over as many buckets as its time span;
    the next-stamp lookup is bucketed the same way. A version has a copy in
    each bucket of its range, which Spark's estimate of their size leaves out.
    Compressed files make the versions themselves look small as well. So every
    join here sorts and merges both sides, and no task holds all versions.
    """
    dist = versions.distinct()
    # Each stamp's successor: within its (key, bucket) by a window, else the
    # first stamp of the key's next non-empty bucket. Both windows stay small
    # for a key with very many versions: one is per bucket, the other has
    # one row per bucket of the key's time span.
    stamps = (dist.select(key, stamp).distinct().filter(F.col(stamp).isNotNull())
              .withColumn("_sb", F.floor(_day_number(F.col(stamp)) / bucket_days)))
    stamps = stamps.withColumn(
        "_next_in", F.lead(stamp).over(Window.partitionBy(key, "_sb").orderBy(stamp)))
    firsts = stamps.groupBy(key, "_sb").agg(F.min(stamp).alias("_first"))
    firsts = firsts.select(key, "_sb", F.lead("_first").over(
        Window.partitionBy(key).orderBy("_sb")).alias("_next_bucket"))
    nxt = (stamps.join(firsts.hint("merge"), [key, "_sb"])
           .select(key, stamp, F.coalesce("_next_in", "_next_bucket").alias("_valid_to")))
    ranged = dist.join(nxt.hint("merge"), [key, stamp])

    span = aggregate_literals(txns, lo=F.min(ts), hi=F.max(ts))
    lo_b = F.floor(_day_number(span["lo"]) / bucket_days)
    hi_b = F.floor(_day_number(span["hi"]) / bucket_days)
    start = F.greatest(F.floor(_day_number(F.col(stamp)) / bucket_days), lo_b)
    end = F.least(F.coalesce(F.floor(_day_number(F.col("_valid_to")) / bucket_days), hi_b), hi_b)
    spans = ranged.withColumn(
        "_b", F.explode(F.when(start <= end, F.sequence(start, end))
                        .otherwise(F.array().cast("array<bigint>"))))
    v = spans.select(F.col(key).alias("_vk"), F.col("_b").alias("_vb"),
                     F.col(stamp).alias("version_time"), F.col("_valid_to"),
                     *[F.col(c).alias(out) for c, out in carry])

    t = txns.select(*keep).withColumn("_b", F.floor(_day_number(F.col(ts)) / bucket_days))
    cond = ((t[key] == v["_vk"]) & (t["_b"] == v["_vb"]) & (v["version_time"] <= t[ts])
            & (v["_valid_to"].isNull() | (t[ts] < v["_valid_to"])))
    joined = t.join(v.hint("merge"), cond, "left")
    return joined.select(*keep, "version_time", *[out for _, out in carry])


def approx_distinct_per_group(df: DataFrame, by: str, col: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and an HyperLogLog++ estimate of distinct ``col`` per group."""
    return (df.filter(F.col(by).isNotNull()).groupBy(by)
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.approx_count_distinct(col, rsd).alias("approx_cards")))


def approx_quantiles(df: DataFrame, by: Column, value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group.

    Each quantile is an actual value of the group whose rank is within
    ``1/accuracy`` of the exact one; memory per group is bounded.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    agg = (df.filter(F.col(value).isNotNull()).groupBy(by.alias("_g"))
           .agg(F.count(value).alias("rows"), q.alias("_q")))
    return agg.select(F.col("_g"), "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _micros(c: Column) -> Column:
    """Zone-free microseconds since 1970-01-01 00:00 of a zone-free timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def trailing_totals(df: DataFrame, key: str, ts: str, value: str,
                    windows: Sequence[tuple[str, int]], bucket_seconds: int = 2 * 86400) -> DataFrame:
    """Per row: count and sum of ``value`` over earlier rows of the same key.

    For each ``(name, seconds)`` in ``windows`` the row gets ``<name>_count``
    and ``<name>_sum`` over rows with the same ``key`` and a time in
    ``[ts - seconds, ts)``; without such rows both are 0. Sums are exact to six
    decimals and may reach 10^32; beyond that the job fails. A window partitioned by key alone would sort a
    hot key's rows in one task. Instead time is cut into buckets of
    ``bucket_seconds``; a row near the end of its bucket is also emitted, as
    context only, into the next bucket (one ``explode``, no second scan), and
    the windows run per (key, bucket). Rows without a time get NULLs.
    """
    longest = max(seconds for _, seconds in windows)
    if longest > bucket_seconds:
        raise ValueError("bucket_seconds must be at least the longest window")
    step = bucket_seconds * 1_000_000
    t = _micros(F.col(ts))
    b = F.floor(t / step)
    in_tail = t >= (b + 1) * step - longest * 1_000_000
    copies = F.when(in_tail, F.array(F.struct(b.alias("b"), F.lit(True).alias("own")),
                                     F.struct((b + 1).alias("b"), F.lit(False).alias("own"))))
    copies = copies.otherwise(F.array(F.struct(b.alias("b"), F.lit(True).alias("own"))))
    spread = df.select("*", t.alias("_t"), F.explode(copies).alias("_c")).select(
        "*", F.col("_c.b").alias("_b"), F.col("_c.own").alias("_own")).drop("_c")
    # A window that slides is summed anew for every row. Running totals are
    # not, and the total before ts less that before ts - seconds is the same.
    # Decimals make the difference exact.
    def before(micros: int) -> Window:
        return Window.partitionBy(key, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -micros)

    timed, amount = F.col("_t").isNotNull(), F.col(value).cast("decimal(38,6)")
    zero = F.lit(0).cast("decimal(38,6)")
    out = spread
    for name, seconds in windows:
        recent, older = before(1), before(seconds * 1_000_000 + 1)
        total = F.coalesce(F.sum(amount).over(recent), zero) - F.coalesce(F.sum(amount).over(older), zero)
        out = (out.withColumn(f"{name}_count", F.when(timed, F.count(F.col(value)).over(recent)
                                                      - F.count(F.col(value)).over(older)))
               .withColumn(f"{name}_sum", F.when(timed, total).cast("double")))
    return out.filter(F.col("_own")).drop("_t", "_b", "_own")


def with_neighbour(df: DataFrame, key: str, ts: str, order: Sequence[str], values: Sequence[str],
                   name: str, following: bool = False, range_days: int = 30) -> DataFrame:
    """``df`` plus ``name``: ``values`` of the row directly before (or ``following``) within its key.

    Rows are ordered by ``order``, which starts with the time ``ts`` (or a
    number, in days); NULL comes first. ``name`` is a struct, NULL where there is no such row. A window
    over the key alone would order a hot key's rows in one task. Instead time
    is cut into ranges of ``range_days``, and the last (or first) row of each
    range is handed on to the key's next (or previous) range that has rows.
    """
    day = F.col(ts) if isinstance(df.schema[ts].dataType, NumericType) else _day_number(F.col(ts))
    # Rows without a time have a range of their own, before all others.
    at = F.coalesce(F.floor(day / range_days), F.lit(-(1 << 40)))
    kept = [key, *dict.fromkeys([*order, *values])]
    rows = df.withColumn("_range", at)
    last, other = (F.min_by, F.lag) if following else (F.max_by, F.lead)
    edges = rows.groupBy(key, "_range").agg(last(F.struct(*(c for c in kept if c != key)), F.struct(*order)).alias("_row"))
    handed = (edges.select(key, other("_range").over(Window.partitionBy(key).orderBy("_range")).alias("_range"), "_row.*")
              .filter(F.col("_range").isNotNull()).withColumn("_own", F.lit(False)))
    both = rows.withColumn("_own", F.lit(True)).unionByName(handed, allowMissingColumns=True)
    beside = (F.lead if following else F.lag)(F.struct(*values)).over(Window.partitionBy(key, "_range").orderBy(*order))
    return both.withColumn(name, beside).filter("_own").drop("_own", "_range")


def kilometres(lat: Column, long: Column, lat_2: Column, long_2: Column, radius: float = 6371.0) -> Column:
    """Great-circle distance of two places in degrees, NULL if part of one is missing.

    The haversine formula is exact for near places too.
    """
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat, lat_2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat_2)) * half(long, long_2)
    return 2 * radius * F.asin(F.sqrt(F.when(chord > 1, F.lit(1.0)).otherwise(chord)))


def card_travel_speed(txns: DataFrame, ts: str = EVENT_TIME) -> DataFrame:
    """Distance and speed from a card's previous purchase, by where the merchants are.

    One row per transaction (``row_id``; copies count once) that isn't its
    card's first. ``km`` and ``speed_kmh`` are NULL if a coordinate is missing,
    and the speed also if no time has passed.
    """
    rows = txns.select("row_id", "cc_num", ts, "merch_lat", "merch_long").dropDuplicates(["row_id"])
    found = with_neighbour(rows, "cc_num", ts, [ts, "row_id"], ["row_id", ts, "merch_lat", "merch_long"], "_from")
    before = lambda c: F.col(f"_from.{c}")
    seconds = (_micros(F.col(ts)) - _micros(before(ts))) / 1e6
    km = kilometres(before("merch_lat"), before("merch_long"), F.col("merch_lat"), F.col("merch_long"))
    return (found.filter(F.col("_from").isNotNull())
            .select("row_id", "cc_num", before("row_id").alias("previous_row_id"), seconds.alias("seconds"), km.alias("km"))
            .withColumn("speed_kmh", F.when(F.col("seconds") != 0, F.col("km") / (F.col("seconds") / 3600))))


def card_velocity(txns: DataFrame, ts: str = EVENT_TIME) -> DataFrame:
    """Per distinct transaction: the card's transactions and spend in the
    preceding hour and the preceding 24 hours (earlier transactions only)."""
    per_txn = txns.select("trans_num", "cc_num", ts, "amt", "is_fraud").distinct()
    out = trailing_totals(per_txn, "cc_num", ts, "amt", [("hour", 3600), ("day", 86400)])
    return out.select("trans_num", "cc_num", ts, "amt", "is_fraud",
                      F.col("hour_count").alias("txns_1h"), F.col("hour_sum").alias("spend_1h"),
                      F.col("day_count").alias("txns_24h"), F.col("day_sum").alias("spend_24h"))


def daily_card_summaries(txns: DataFrame, ts: str = EVENT_TIME) -> DataFrame:
    """Per calendar date: exact ``transactions`` (distinct ``row_id``) and a mergeable sketch of its ``cards``."""
    rows = txns.filter(F.col(ts).isNotNull()).select(event_date(ts).alias("date"), "row_id", "cc_num").distinct()
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("transactions"),
                                    F.hll_sketch_agg("cc_num", F.lit(SKETCH_BITS)).alias("cards"))


def active_cards(summaries: DataFrame, periods: Sequence[tuple[str, int | None]]) -> DataFrame:
    """Estimated different cards in the days that end with each date, from daily summaries alone.

    ``periods`` lists (column, number of days), None for all days so far. A
    card active on several days counts once. The estimates' relative standard
    error is below 1%. There is one row per day, whatever the transactions, so
    a single task can order them.
    """
    day = Window.orderBy(_day_number(F.col("date")))
    found = summaries
    for name, days in periods:
        start = Window.unboundedPreceding if days is None else 1 - days
        found = found.withColumn(name, F.hll_sketch_estimate(F.hll_union_agg("cards").over(day.rangeBetween(start, 0))))
    return found.select("date", "transactions", *(name for name, _ in periods))


def fraud_rate_by_hour(txns: DataFrame, ts: str = EVENT_TIME) -> DataFrame:
    """Transactions, frauds and fraud rate per hour of day and cleaned category."""
    per_txn = (txns.filter(F.col(ts).isNotNull())
               .groupBy(F.hour(ts).alias("hour"), clean_category("category").alias("category"),
                        "trans_num")
               .agg(F.max(_is_fraud()).alias("_f")))
    return (per_txn.groupBy("hour", "category")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("_f").cast("long").alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("transactions")))


def merchant_category_mix(txns: DataFrame) -> DataFrame:
    """Per merchant and cleaned category: distinct transactions, their share
    of the merchant's transactions, and the fraud rate.

    Merchants whose category text varies show up with several rows. The
    merchant totals are a second partial aggregate joined back on the
    merchant; no window sorts a merchant's rows.
    """
    per_txn = (txns.filter(F.col("merchant").isNotNull())
               .groupBy("merchant", clean_category("category").alias("category"), "trans_num")
               .agg(F.max(_is_fraud()).alias("_f")))
    mix = per_txn.groupBy("merchant", "category").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("_f").cast("long").alias("frauds"))
    mix = materialize(mix, "merchant-mix")  # read twice below
    totals = mix.groupBy(F.col("merchant").alias("_m")).agg(F.sum("transactions").alias("_t"))
    joined = mix.join(totals, mix["merchant"] == totals["_m"])
    return joined.select("merchant", "category", "transactions",
                         (F.col("transactions") / F.col("_t")).alias("share"),
                         (F.col("frauds") / F.col("transactions")).alias("fraud_rate"))
