"""Strict reading of one JSON request body, as the service's reader does it.

A body must hold exactly one JSON object whose keys are the endpoint's
allowed keys (matched ignoring case; a repeated key keeps its last value)
and whose values have the right JSON type.  Spark's own JSON readers accept
single quotes, trailing values and duplicate keys, so this check runs as a
small helper over Arrow batches; everything around it stays in the JVM.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklane.schemas import BODY_KEYS, INTEGER_BODY_KEYS

JSON_SPACE = " \t\n\r"
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1

CHECK = T.StructType([T.StructField("reason", T.StringType()),
                      T.StructField("fields", T.StringType())])


def _make_checker(body_keys: dict[str, list[str]], integer_keys: set[str]):
    """Build the body check as closures only, so Spark ships its code to workers by value.

    Workers therefore need nothing of this package installed: the check and
    its key tables travel with the task.
    """

    class Pairs(list):
        """A JSON object as its (key, value) pairs, in body order, repeats kept."""

    def reject_constant(name: str):
        raise ValueError(name)

    def parse_int(digits: str) -> int | float:
        # No 64-bit integer is that long; Python refuses to read the longest ones.
        return int(digits) if len(digits) <= 20 else float("inf")

    def new_decoder() -> json.JSONDecoder:
        # Built where it runs: the decoder holds a C scanner that cannot be shipped.
        return json.JSONDecoder(object_pairs_hook=Pairs, parse_int=parse_int, parse_constant=reject_constant)

    def type_ok(key: str, value) -> bool:
        if value is None:
            return True
        if key in integer_keys:
            return type(value) is int and INT64_MIN <= value <= INT64_MAX
        return isinstance(value, str)

    def check(endpoint: str, body: str, decoder: json.JSONDecoder) -> tuple[str | None, str | None]:
        allowed = {k.casefold(): k for k in body_keys.get(endpoint, [])}
        text = body.lstrip(JSON_SPACE)
        try:
            value, end = decoder.raw_decode(text)
        except (ValueError, RecursionError):
            return "malformed", None
        if not isinstance(value, Pairs):
            return "wrong_type", None
        fields: dict[str, object] = {}
        for key, item in value:
            name = allowed.get(key.casefold())
            if name is None:
                return "unknown_key", None
            if not type_ok(name, item):
                return "wrong_type", None
            fields[name] = item
        if text[end:].strip(JSON_SPACE):
            return "multiple_values", None
        return None, json.dumps({k: v for k, v in fields.items() if v is not None})

    def check_series(endpoint: pd.Series, body: pd.Series) -> pd.DataFrame:
        decoder = new_decoder()
        reasons, values = [], []
        for ep, text in zip(endpoint.tolist(), body.tolist()):
            r, f = (None, None) if text is None else check(ep, text, decoder)
            reasons.append(r)
            values.append(f)
        return pd.DataFrame({"reason": reasons, "fields": values})

    def check_one(endpoint: str, body: str) -> tuple[str | None, str | None]:
        return check(endpoint, body, new_decoder())

    return check_one, check_series


_check, _check_series = _make_checker(
    {k: list(v) for k, v in BODY_KEYS.items()}, set(INTEGER_BODY_KEYS))


def check_body(endpoint: str, body: str) -> tuple[str | None, str | None]:
    """(reason, fields) for one body that is neither too large nor blank.

    ``fields`` is a canonical JSON object of the accepted keys with non-NULL
    values, named as the endpoint names them.
    """
    return _check(endpoint, body)


#: Vectorized :func:`check_body` over Arrow batches; rows with a NULL body give NULLs.
check_bodies = F.pandas_udf(_check_series, CHECK)
