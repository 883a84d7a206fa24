"""Column-level helpers; each takes and returns a ``Column``."""

from cardwise.functions.columns import (
    add_days,
    aggregate_literals,
    age_years,
    clean_category,
    event_date,
    full_name,
    key_hash,
    parse_iso_date,
    parse_number,
    split_tokens,
    strip_whitespace,
    typed_literal,
    uniform_int,
)

__all__ = [
    "add_days", "aggregate_literals", "age_years", "clean_category", "event_date", "full_name",
    "key_hash", "parse_iso_date", "parse_number", "split_tokens",
    "strip_whitespace", "typed_literal", "uniform_int",
]
