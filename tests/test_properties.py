"""Property tests: Spark expressions agree with Python's own rules, and the
window loads load every row exactly once."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwise.functions import parse_number, split_tokens
from cardwise.operators import loads
from cardwise.session import scratch_database
from cardwise.sources.targets import CatalogTarget

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

NUMBER_ALPHABET = "0123456789_.eE+-nafiINFty \t\x1cx\u0663\uff15\u09e7\u00b2"
TEXT_ALPHABET = ("abcXYZ.,!'\u0130\u03a3\u03c3\u03c2\u00df\u00c61 \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0"
                 "\u1680\u2000\u2007\u200a\u200b\u2028\u2029\u202f\u205f\u3000\ufeff")


def _python_float(text):
    try:
        return float(text)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.text(alphabet=NUMBER_ALPHABET, max_size=8), min_size=1, max_size=60))
def test_parse_number_agrees_with_python_float(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_number("t").alias("v")).collect()}
    for i, text in enumerate(texts):
        expected = _python_float(text)
        value = got[i]
        if expected is None or value is None:
            assert value is None and expected is None, repr(text)
        elif expected != expected:
            assert value != value, repr(text)
        else:
            assert value == expected, repr(text)


@SETTINGS
@given(st.lists(st.text(alphabet=TEXT_ALPHABET, max_size=20), min_size=1, max_size=40))
def test_tokens_agree_with_python_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: list(r.v) for r in df.select("i", split_tokens("t").alias("v")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == text.lower().split(), repr(text)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=400 * 24)),
                min_size=1, max_size=40))
def test_backfill_loads_each_row_once(spark, hours):
    base = dt.datetime(2023, 1, 1)
    rows = [(i, None if h is None else base + dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    src = spark.createDataFrame(rows, "row_id long, trans_date_trans_time timestamp_ntz")
    if all(h is None for h in hours):
        return
    target = CatalogTarget(spark, f"{scratch_database(spark, 'prop')}.t")
    out = loads.windowed_backfill(src, target, first_days=100, days=60).rows.collect()
    assert sorted(r.row_id for r in out) == [i for i, h in enumerate(hours) if h is not None]
    spans = {}
    for r in out:
        lo, hi = spans.get(r.batch, (r.trans_date_trans_time, r.trans_date_trans_time))
        spans[r.batch] = (min(lo, r.trans_date_trans_time), max(hi, r.trans_date_trans_time))
    ordered = [spans[b] for b in sorted(spans)]
    assert sorted(spans) == list(range(1, len(spans) + 1))
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([0, 1, None, 2]), st.sampled_from([0, 1, None])),
                min_size=1, max_size=50))
def test_confusion_counts_add_up(spark, pairs):
    from cardwise.operators.metrics import confusion_matrix

    df = spark.createDataFrame(pairs, "y int, p int")
    c = confusion_matrix(df, "y", "p").first()
    valid = sum(1 for y, p in pairs if y in (0, 1) and p in (0, 1))
    assert c.tp + c.fp + c.fn + c.tn == valid


def test_split_ignores_partitioning(spark):
    from cardwise.operators.model import split_column

    df = spark.range(5000)
    a = df.repartition(1).select("id", split_column("id").alias("s"))
    b = df.repartition(9).select("id", split_column("id").alias("t"))
    assert a.join(b, "id").filter(F.col("s") != F.col("t")).count() == 0
