"""Thin out a large table before a join, by a bitmap of the keys it is joined to.

A semi-join moves every row of the large table to where its key's partner
might be.  A bitmap of hashed keys has a fixed size, so it can always go to
every executor, and rows without a partner mostly stop at the scan.  It never
misses a key; the more keys there are, the more other rows it lets through, so
the join itself still decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map (2 ** 26: 8 MB), useful up to some ten million keys.
BITS = 26


def _slot(keys: list[Column], bits: int) -> Column:
    """A key's bit, numbered from 1; NULLs hash like any value."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << bits)) + 1


def mark_known_keys(df: DataFrame, keys: DataFrame, on: list[str], name: str, bits: int = BITS) -> DataFrame:
    """Add a boolean ``name``: false only where ``keys`` surely has no row with equal ``on``."""
    slot = _slot([F.col(c) for c in on], bits)
    maps = keys.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    # at most 2 ** bits / 32768 rows of 4 kB
    return (df.join(F.broadcast(maps), F.bitmap_bucket_number(slot) == F.col("_bucket"), "left")
            .withColumn(name, found).drop("_bucket", "_bits"))


def with_known_keys(df: DataFrame, keys: DataFrame, on: list[str], bits: int = BITS) -> DataFrame:
    """Rows of ``df`` whose key ``keys`` may hold; columns unchanged."""
    return mark_known_keys(df, keys, on, "_known", bits).filter("_known").drop("_known")
