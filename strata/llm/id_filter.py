"""A filter of fixed size that tells which rows surely lack a partner, so that their texts need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 4 MB. With very many ids more rows pass than need to; the join that follows stays exact.
BITS = 1 << 25


def likely_in(docs: DataFrame, ids: DataFrame, otherwise: bool = False) -> DataFrame:
    """The rows whose doc_id (long) is in the only column of ``ids``, and few others; with ``otherwise`` all the other rows.

    The bits are broadcast and tested by Spark itself: a Python worker for it
    would stand beside the one that reads the texts, and take as much memory.
    """
    place = lambda value: F.pmod(F.xxhash64(value), F.lit(BITS)) + 1
    marks = ids.select(place(F.col(ids.columns[0])).alias("p")).groupBy(F.bitmap_bucket_number("p").alias("_bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("_bits"))
    own = place(F.col("doc_id"))
    at = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(own) == F.col("_bucket")) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return docs.join(F.broadcast(marks), marked, "left_anti" if otherwise else "left_semi")
