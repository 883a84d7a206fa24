"""Scalar column functions used by the cleaning, text and model jobs.

All are built from Spark's own expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

# Unicode white space as Python's str.split() and str.strip() define it:
# ASCII tab, line feed, vertical tab, form feed, carriage return, the file,
# group, record and unit separators, space, next line, no-break space,
# ogham space mark, en quad through hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

# The white space Python's float() ignores around a number: the same set
# without the file, group, record and unit separators.
NUMBER_WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

# Decimal floating-point text as Python's float() accepts it (ASCII digits):
# optional sign, digits with single underscores between them, optional
# fraction and exponent; or nan / inf / infinity in any letter case.
_DIGITS = "[0-9](?:_?[0-9])*"
DECIMAL_NUMBER_PATTERN = (
    f"^[+-]?(?:(?:{_DIGITS})?\\.{_DIGITS}|{_DIGITS}\\.?)(?:[eE][+-]?{_DIGITS})?$"
)
SPECIAL_NUMBER_PATTERN = "^(?i)[+-]?(?:nan|inf|infinity)$"

# Python's float() reads any Unicode decimal digit (Arabic-Indic, full-width
# and so on) as its ASCII value; this table is built from that rule.
_NON_ASCII_DIGITS = "".join(
    chr(cp) for cp in range(0x80, 0x110000) if unicodedata.decimal(chr(cp), None) is not None)
_ASCII_VALUES = "".join(str(unicodedata.decimal(c)) for c in _NON_ASCII_DIGITS)

DEFAULT_CATEGORY = "travel"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_category(c: Column | str, default: str = DEFAULT_CATEGORY) -> Column:
    """NULL becomes ``default``; every other value, empty text included, stays."""
    return F.coalesce(_col(c), F.lit(default))


def parse_iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; any other text or layout is NULL."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(c, "yyyy-MM-dd"))


def age_years(dob: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """Whole days from ``dob`` to ``as_of`` divided by 365, truncated toward zero.

    This is the warehouse's age rule, not calendar age. ``as_of`` defaults to
    the current date; pass a fixed date for reproducible loads.
    """
    if as_of is None:
        end = F.current_date()
    elif isinstance(as_of, Column):
        end = as_of
    else:
        end = F.lit(dt.date.fromisoformat(str(as_of)))
    return (F.datediff(end, _col(dob)) / F.lit(365)).cast("int")


def event_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def add_days(ts: Column | str, days: int | Column) -> Column:
    """Timestamp plus ``days`` 24-hour days, keeping the time of day."""
    n = days if isinstance(days, Column) else F.lit(days)
    return _col(ts) + F.make_dt_interval(n)


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(
        _col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def split_tokens(text: Column | str) -> Column:
    """Lower-cased tokens split on runs of Unicode white space.

    Punctuation stays on its token and empty tokens are dropped, so
    ``"The  cat the cat."`` gives ``the, cat, the, cat.``.
    """
    parts = F.split(F.lower(_col(text)), f"{WHITESPACE_CLASS}+")
    return F.filter(parts, lambda t: t != F.lit(""))


def parse_number(text: Column | str) -> Column:
    """Parse decimal floating-point text to a double; NULL when it is not one.

    Surrounding white space is ignored (as by Python's ``float``, which keeps
    the file, group, record and unit separators), and any Unicode decimal
    digit counts as its ASCII digit. Underscores between
    digits, ``nan`` and ``inf``/``infinity`` (any case, optional sign) are
    accepted; hexadecimal, type suffixes (``1d``) and anything else give NULL.
    """
    s = F.regexp_replace(
        _col(text), f"^{NUMBER_WHITESPACE_CLASS}+|{NUMBER_WHITESPACE_CLASS}+$", "")
    s = F.translate(s, _NON_ASCII_DIGITS, _ASCII_VALUES)
    lowered = F.lower(s)
    special = (
        F.when(lowered.endswith("nan"), F.lit(float("nan")))
        .when(lowered.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    plain = F.regexp_replace(s, "_", "").try_cast("double")
    return (F.when(s.rlike(DECIMAL_NUMBER_PATTERN), plain)
            .when(s.rlike(SPECIAL_NUMBER_PATTERN), special))


def key_hash(key: Column | str, seed: int = 42) -> Column:
    """A seeded 64-bit hash of a key; depends on the key and seed only."""
    return F.xxhash64(F.lit(seed), _col(key))


def uniform_int(key: Column | str, low: int, high: int, seed: int = 42) -> Column:
    """Integer in ``[low, high)`` drawn from the seeded hash of ``key``."""
    return (F.lit(low) + F.pmod(key_hash(key, seed), F.lit(high - low))).cast("int")


def typed_literal(value: object, data_type: DataType) -> Column:
    """A literal in ``data_type``; zone-free timestamps stay zone-free."""
    if isinstance(data_type, TimestampNTZType) and isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(TimestampNTZType())
    return F.lit(value).cast(data_type)


def aggregate_literals(df: DataFrame, **aggregates: Column) -> dict[str, Column]:
    """Run one global aggregate and return each result as a typed literal.

    Used for table-wide bounds that several expressions need: one job
    computes them all (Parquet footers answer plain min/max/count), and as
    literals they can be pushed into scans, unlike a subquery.
    """
    result = df.agg(*[c.alias(name) for name, c in aggregates.items()])
    row = result.first()
    return {name: typed_literal(row[name], result.schema[name].dataType) for name in aggregates}
