"""Split documents into ranges of a key that are known before any text is moved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def borders_below(borders: Sequence[int | float], key: Column, kind: str) -> Column:
    """How many of the ascending ``borders``, of SQL type ``kind``, are at most ``key``.

    A binary search, so thousands of borders cost little more than ten.
    """
    if not borders:
        return F.lit(0)
    count = len(borders)
    # One literal text is far quicker to plan than thousands of literal numbers.
    values = F.split(F.lit(",".join(map(str, borders))), ",").cast(f"array<{kind}>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(count.bit_length()))))
    further = lambda at, step: (at + step <= count) & (F.get(values, F.least(at + step, F.lit(count)) - 1) <= key)
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(further(at, step), at + step).otherwise(at))


def id_ranges(docs: DataFrame, parts: int) -> tuple[Column, int]:
    """The number of a document's range, rising with doc_id, and how many ranges there are.

    Ranges hold about as many documents each. Only their borders go through the
    driver. Null ids fall into range 0.
    """
    key = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    inner = [i / parts for i in range(1, parts)]
    found = docs.select(key.alias("key")).filter("key > double('-infinity')").approxQuantile("key", inner, 0.1 / parts) if inner else []
    borders = sorted(set(found))
    return borders_below(borders, key, "double"), len(borders) + 1


def number_of_parts(docs: DataFrame) -> int:
    """As many parts as the session shuffles into, or as the input has."""
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
