"""A filter of fixed size that spares most rows a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter; with all of them set it takes 2 MB, however many keys there are.
BITS = 1 << 24


def maybe_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose ``key`` is among those of ``keys``, and a few others.

    Each key sets one bit, so with a tenth as many keys as bits a tenth of the
    other rows pass.  An exact join or grouping must follow.  A null key never passes.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS)) + 1
    bits = keys.where(F.col(key).isNotNull()).select(place.alias("_place")).groupBy(
        F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    joined = rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("_bucket"))
    return joined.where(F.getbit(byte.cast("long"), (at % 8).cast("int")) == 1).drop("_bucket", "_bits")
