"""Hold rows back from a shuffle when a list of ids surely lacks theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the map that every executor gets, about 50 MB at most.
WORDS = 1 << 20


def split_by_ids(df: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may be in the first column of ``ids``, and those whose key surely isn't.

    Each id sets a bit of a map of bounded size. The longer the list, the more rows
    are in doubt by chance, so they still have to be joined. Keys are not null.
    """
    listed = ids.columns[0]
    bits = F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(1, `{listed}`), 64) as int))"))
    words = ids.groupBy(F.pmod(F.xxhash64(listed), F.lit(WORDS)).alias("_word")).agg(bits.alias("_bits"))
    whole = df.select(F.struct("*").alias("_row"), F.pmod(F.xxhash64(key), F.lit(WORDS)).alias("_word"), F.pmod(F.xxhash64(F.lit(1), key), F.lit(64)).cast("int").alias("_bit"))
    found = whole.join(F.broadcast(words), "_word", "left")
    listed_maybe = F.coalesce(F.expr("shiftright(_bits, _bit) & 1") == 1, F.lit(False))
    return found.where(listed_maybe).select("_row.*"), found.where(~listed_maybe).select("_row.*")
