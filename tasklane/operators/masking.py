"""The entity tables without names, contact details, free text and payment references.

Each value is replaced by an HMAC of itself under a secret key: equal values stay
equal, different ones stay different, and nobody without the key can tell which
value a replacement stands for.  A replacement breaks the validation rules that its
original breaks and no others, so checks find the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.functions.signing import padded_keys
from tasklane.functions.text import is_email
from tasklane.schemas import MAX_LEN
from tasklane.sources.snapshot import Tables

MASKED = {
    "users": ["name", "email", "mobile", "avatar"],
    "tasks": ["title", "description", "images", "files"],
    "fcm_tokens": ["token"],
    "payment_details": ["razorpay_order_id", "razorpay_payment_id", "razorpay_signature"],
}
#: Values that say nothing about a person.
PLAIN = {"avatar": ["", "default"]}


def mask(table: str, column: str, value: Column) -> Column:
    """The replacement of one value, with the padded keys in ``_inner`` and ``_outer``."""
    message = F.encode(F.concat(F.lit(f"{table}.{column}|"), value), "UTF-8")
    digest = F.sha2(F.concat("_outer", F.unhex(F.sha2(F.concat("_inner", message), 256))), 256)
    limit = MAX_LEN.get((table, column))
    if column == "mobile":
        # A short number needs all of an alphabet of 64 letters to stay unique.
        masked = F.left(F.base64(F.unhex(digest)), F.lit(limit))
    else:
        masked = digest
    if limit:
        masked = F.when(F.char_length(value) > limit, F.rpad(masked, limit + 1, "x")).otherwise(masked)
    if column == "email":
        masked = F.when(is_email(value), F.concat(masked, F.lit("@masked.example"))).otherwise(masked)
    return F.when(value.isin(PLAIN.get(column, [""])), value).otherwise(masked)


def _masker(table: str, column: str) -> Callable[[Column], Column]:
    return lambda value: mask(table, column, value)


def masked_tables(t: Tables, keys: DataFrame) -> Tables:
    """All six tables with the columns in ``MASKED`` replaced; ``keys`` holds the secret key in its only row.

    NULL, empty values and the avatar ``default`` stay, and so do the lengths of arrays.
    """
    inner, outer = padded_keys(keys)
    masked = {}
    for name, columns in MASKED.items():
        rows = getattr(t, name)
        new = {c: F.transform(c, _masker(name, c)) if c in ("images", "files") else mask(name, c, F.col(c)) for c in columns}
        masked[name] = rows.withColumns({"_inner": inner, "_outer": outer}).withColumns(new).select(*rows.columns)
    return t.replace(**masked)
