"""HMAC-SHA256 signatures computed with Spark's own hash functions.

The signing key is data, not code: it is read from a restricted file into a
one-row DataFrame, and its padded forms enter the job as scalar subqueries.
The key therefore never appears as a literal in a query plan or a log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLOCK = 64  # SHA-256 block size in bytes
_INNER, _OUTER = 0x36, 0x5C  # HMAC inner and outer pad bytes


def read_key(spark: SparkSession, path: str) -> DataFrame:
    """A one-row DataFrame ``key`` holding the single line of the key file."""
    return spark.read.text(path).select(F.col("value").alias("key"))


def _padded(key: Column, pad_byte: int) -> Column:
    raw = F.encode(key, "UTF-8")
    raw = F.when(F.octet_length(raw) > _BLOCK, F.unhex(F.sha2(raw, 256))).otherwise(raw)
    hex_key = F.rpad(F.hex(raw), 2 * _BLOCK, "0")
    xored = F.transform(
        F.sequence(F.lit(0), F.lit(_BLOCK - 1)),
        lambda i: F.lpad(F.hex(F.conv(F.substr(hex_key, i * 2 + 1, F.lit(2)), 16, 10)
                               .cast("int").bitwiseXOR(F.lit(pad_byte))), 2, "0"))
    return F.unhex(F.array_join(xored, ""))


def padded_keys(keys: DataFrame) -> tuple[Column, Column]:
    """Inner and outer padded keys as scalar subqueries over ``keys``."""
    inner = keys.select(_padded(F.col("key"), _INNER)).scalar()
    outer = keys.select(_padded(F.col("key"), _OUTER)).scalar()
    return inner, outer


def hmac_sha256_hex(message: Column, keys: DataFrame) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 ``message`` under the key in ``keys``."""
    inner, outer = padded_keys(keys)
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)
