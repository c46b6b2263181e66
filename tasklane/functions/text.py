"""String rules: name search patterns, category lists, email shape, lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tasklane.schemas import CATEGORIES

# Address shape: one '@' with text before it, a '.' somewhere after it, and
# no white space anywhere, also none beyond ASCII or at the end.
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]*\.[^@\s]*\z"


def contains_pattern(text: str) -> str:
    """LIKE pattern matching names that contain ``text``.

    ``%`` and ``_`` typed by the caller stay wildcards.  A backslash escapes
    only ``%``, ``_`` or another backslash; before any other character it is
    dropped, so the character itself is matched.
    """
    kept: list[str] = []
    i = 0
    while i < len(text):
        if text[i] != "\\":
            kept.append(text[i])
            i += 1
        elif i + 1 < len(text) and text[i + 1] in "%_\\":
            kept.append(text[i:i + 2])
            i += 2
        else:
            i += 1
    return "%" + "".join(kept) + "%"


def name_contains(column: Column, text: str) -> Column:
    """Case-insensitive substring match; an empty ``text`` matches all."""
    return column.ilike(contains_pattern(text))


def parse_categories(spec: str | None) -> list[str] | None:
    """Categories listed in a filter such as ``"'Delivery','Fashion'"``.

    ``None``, ``''`` and ``'All'`` mean no filter.  Each comma-separated name
    loses surrounding single quotes and must be one of the fifteen.
    """
    if spec is None or spec in ("", "All"):
        return None
    names = [part.strip("'") for part in spec.split(",")]
    unknown = [n for n in names if n not in CATEGORIES]
    if unknown:
        raise ValueError(f"unknown categories: {unknown}")
    return names


def is_email(column: Column) -> Column:
    return column.rlike(EMAIL_PATTERN)


def is_blank_or_null(column: Column) -> Column:
    return column.isNull() | (column == F.lit(""))


def known_category(column: Column) -> Column:
    return column.isin(CATEGORIES)
