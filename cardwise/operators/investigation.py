"""Following up frauds: where card data was stolen, and which frauds belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.links import connected_components
from cardwise.operators.transactions import EVENT_TIME, with_neighbour
from cardwise.session import materialize


def compromise_points(txns: DataFrame, days: int = 30, ts: str = EVENT_TIME) -> DataFrame:
    """Merchants where cards shopped unusually often shortly before their first fraud.

    A visit is a transaction without fraud. It is exposed if the card's first
    fraud follows within ``days``. ``lift`` compares the merchant's share of
    exposed visits with that of all visits; NULL if no visit is exposed.
    Copies (equal ``row_id``) count once and visits without a merchant don't.

    Visits are counted per merchant and card first, so neither a merchant with
    most of the visits nor its different cards have to meet in one task.
    """
    rows = txns.select("row_id", "cc_num", "merchant", ts, "is_fraud").dropDuplicates(["row_id"])
    rows = materialize(rows, "visits")  # read twice
    first = (rows.filter((F.col("is_fraud") == 1) & F.col(ts).isNotNull())
             .groupBy(F.col("cc_num").alias("_card")).agg(F.min(ts).alias("_fraud")))
    visits = rows.filter((F.col("is_fraud") == 0) & F.col("merchant").isNotNull())
    soon = (F.col("_fraud") > F.col(ts)) & (F.col("_fraud") <= F.col(ts) + F.make_dt_interval(F.lit(days)))
    per_card = (visits.join(first, F.col("cc_num") == F.col("_card"), "left").groupBy("merchant", "cc_num")
                .agg(F.count(F.lit(1)).alias("_visits"), F.count_if(soon).alias("_exposed")))
    merchants = materialize(per_card.groupBy("merchant").agg(
        F.sum("_visits").alias("visits"), F.count("cc_num").alias("cards"), F.sum("_exposed").alias("exposed_visits"),
        F.count_if(F.col("_exposed") > 0).alias("exposed_cards")), "merchants")
    overall = merchants.agg((F.sum("exposed_visits") / F.sum("visits")).alias("_overall"))  # one row
    share = F.col("exposed_visits") / F.col("visits")
    return merchants.join(F.broadcast(overall)).select(
        "merchant", "visits", "cards", "exposed_visits", "exposed_cards",
        F.when(F.col("_overall") > 0, share / F.col("_overall")).alias("lift"))


def with_fraud_case(txns: DataFrame, hours: int = 24, ts: str = EVENT_TIME) -> DataFrame:
    """The frauds among ``txns`` with ``case_id``, equal for all that a chain of links connects.

    Two frauds are linked by the same card, or by the same merchant within
    ``hours``. ``case_id`` is the smallest ``row_id`` of the case. Copies (equal
    ``row_id``) appear once. A missing card, merchant or time links nothing.

    The frauds of a card are connected anyway, so cards are what gets linked;
    and of a merchant's frauds only neighbours in time need a link.
    """
    card = F.coalesce(F.concat(F.lit("card "), "cc_num"), F.concat(F.lit("row "), "row_id"))
    frauds = materialize(txns.filter(F.col("is_fraud") == 1).dropDuplicates(["row_id"])
                         .select("row_id", "cc_num", "merchant", ts, "amt", card.alias("_card")), "frauds")
    beside = with_neighbour(frauds.filter(F.col("merchant").isNotNull()), "merchant", ts, [ts, "row_id"], [ts, "_card"], "_last")
    near = beside.filter(F.col(f"_last.{ts}") >= F.col(ts) - F.make_dt_interval(hours=F.lit(hours)))
    roots = connected_components(near.select(F.col("_card").alias("node"), F.col("_last._card").alias("other")))
    cards = frauds.groupBy("_card").agg(F.min("row_id").alias("_first")).join(roots, F.col("_card") == F.col("node"), "left")
    cards = materialize(cards.select("_card", "_first", F.coalesce("root", "_card").alias("_group")), "fraud-cards")
    cases = cards.groupBy("_group").agg(F.min("_first").alias("case_id"))
    return (frauds.join(cards.join(cases, "_group").select("_card", "case_id"), "_card")
            .select("case_id", "row_id", "cc_num", "merchant", ts, "amt"))


def case_summary(frauds: DataFrame, ts: str = EVENT_TIME) -> DataFrame:
    """One row per ``case_id``: its transactions, different cards and merchants, amount, and first and last time."""
    return frauds.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("cc_num").alias("cards"),
        F.count_distinct("merchant").alias("merchants"), F.sum("amt").alias("amount"),
        F.min(ts).alias("first_time"), F.max(ts).alias("last_time"))
