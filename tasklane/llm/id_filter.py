"""A filter of fixed size that tells which rows may be among many ids.

A join of long texts with a list of ids moves every text unless the list is
short.  This filter fits every task however long the list is, so only the texts
that it lets through need to move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of the filter, one bit each: 2 MB.
SLOTS = 1 << 24
#: Spark's bitmap functions keep so many bits in one piece.
PIECE_BITS = 32_768


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("string")), F.lit(SLOTS)) + 1


def may_hold(ids: DataFrame, id_col: str, column: str) -> Column:
    """Whether ``column`` may be one of the ids in ``id_col`` of ``ids``.

    True for every id in the list and for few others; the fuller the slots, the more.
    """
    pieces = (ids.select(_slot(id_col).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    by_piece = pieces.agg(F.map_from_entries(F.collect_list(F.struct("piece", "bits"))).alias("m"))
    table = by_piece.select(F.transform(F.sequence(F.lit(1), F.lit(SLOTS // PIECE_BITS)),
                                        lambda i: F.try_element_at("m", i.cast("long")))).scalar()
    place = F.bitmap_bit_position(_slot(column))
    bits = F.get(table, (F.bitmap_bucket_number(_slot(column)) - 1).cast("int"))
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.call_function("getbit", byte, (place % 8).cast("int")) == 1, F.lit(False))
