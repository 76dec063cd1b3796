"""Removing few rows from a table of texts without moving the texts that stay.

A join would shuffle every text to find the few to drop.  Here the keys to
drop first mark the bits of a bitmap of fixed size, which every task gets.  A
row whose bit is clear stays where it is; only rows with a marked bit are
joined with the exact keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap: 16 MB in all, however many keys there are.
BITS = 1 << 27


def split_by_marks(docs: DataFrame, key: Column, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows whose key (a long) is surely not in ``marked``'s column ``_key``, and all others.

    A null key is never marked.
    """
    def place(k: Column) -> Column:
        return F.pmod(k, F.lit(BITS)) + 1  # bitmaps count from 1

    maps = marked.where("_key is not null").select(place(F.col("_key")).alias("_at")).groupBy(
        F.bitmap_bucket_number("_at").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_bits"))
    # At most BITS / 32768 rows of 4 KB.
    flagged = docs.join(F.broadcast(maps), F.bitmap_bucket_number(place(key)) == maps["_bucket"], "left")
    bit = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring(maps["_bits"], (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.call_function("getbit", byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))
    columns = [docs[c] for c in docs.columns]
    return flagged.where(~hit).select(columns), flagged.where(hit).select(columns)
