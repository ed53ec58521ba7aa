"""Drop rows that a join would drop anyway before it shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the filter in bits: 8 MB, however many keys there are.
BITS = 1 << 26


def likely_matches(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose columns ``on`` may have equals in ``keys``.

    Every key sets one bit of a broadcast filter, so no match is lost, and of the
    other rows about one in ``BITS`` per key stays. The join itself must follow.
    """
    bit, filters = _filters(keys, on)
    return (rows.join(F.broadcast(filters), F.bitmap_bucket_number(bit) == F.col("bucket"))
            .where(_is_set(bit)).select(rows.columns))


def sure_misses(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows that ``likely_matches`` leaves out: none has an equal in ``keys``."""
    bit, filters = _filters(keys, on)
    return (rows.join(F.broadcast(filters), F.bitmap_bucket_number(bit) == F.col("bucket"), "left")
            .where(F.col("bucket").isNull() | ~_is_set(bit)).select(rows.columns))


def _filters(keys: DataFrame, on: list[str]) -> tuple[Column, DataFrame]:
    """The bit of a key, and the bits of all keys in buckets."""
    bit = F.pmod(F.xxhash64(*on), F.lit(BITS))
    return bit, (keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))


def _is_set(bit: Column) -> Column:
    place = F.bitmap_bit_position(bit)
    octet = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(octet, (place % 8).cast("int")) == 1
