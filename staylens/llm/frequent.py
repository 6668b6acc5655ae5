"""The most frequent rows of a table of counts, without sorting it or sending more than asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Levels of counts for each doubling.
STEPS = 16


def most_frequent(counts: DataFrame, most: int, key: str, count: str = "n") -> DataFrame:
    """About ``most`` rows of ``counts`` (all, if there are no more), those with the highest ``count``.

    A histogram of counts gives the lowest level that still fits; of that level a share is taken, by a hash of ``key``.
    ``counts`` is read twice and should be stored.
    """
    level = F.floor(STEPS * F.log2(F.col(count).cast("double")))
    room, last, share = most, None, 1.0
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).orderBy(F.desc("level")).collect():
        last, share = row.level, min(1.0, room / row.rows)
        room -= row.rows
        if room <= 0:
            break
    if last is None:
        return counts
    return counts.filter((level > last) | (level == last) & (F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))))
