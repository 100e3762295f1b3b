"""Tables dealt to tasks by ranges of their row key.

The key stays an ordinary column. A database table can be fetched by ranges of its
key as well: see :func:`tablelab.sources.sql_query.read_query`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelab.functions.missing import col


def by_key_ranges(table: DataFrame, key: str, parts: int | None = None) -> DataFrame:
    """All rows of ``table`` in ``parts`` ranges of ``key``, null keys in the first.

    The table is read once. Borders come from a sample of the keys, so ranges hold
    about as many rows each. Without ``parts`` there are as many as the session
    shuffles into.
    """
    return table.repartitionByRange(*([parts] if parts else []), col(key))
