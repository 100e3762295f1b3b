"""Load the result of an SQL query into a table.

With a JDBC URL the query runs in the database: Spark's JDBC source sends it as
a subquery, and with a numeric partition column and bounds ``num_partitions``
readers each fetch their own range, so no single connection carries the whole
result. Without a URL the same SQL runs in Spark, over the DataFrames it is given,
and Catalyst plans it like any DataFrame job.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _run_on_tables(spark: SparkSession, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows ``query`` returns where ``tables`` are known by their names.

    Only the query sees the names: the session's own views stay as they are.
    """
    if not tables:
        return spark.sql(query)
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    for name, view in views.items():
        tables[name].createTempView(view)
    try:
        named = ", ".join(f"`{name}` AS (SELECT * FROM `{view}`)" for name, view in views.items())
        return spark.sql(f"WITH {named} SELECT * FROM (\n{query.rstrip().rstrip(';')}\n)")
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def read_query(spark: SparkSession, query: str, tables: Mapping[str, DataFrame] | None = None, url: str | None = None,
               properties: Mapping[str, str] | None = None, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """The rows ``query`` returns, as a DataFrame: from the database at ``url``, or else
    from ``tables`` and the session's catalog. An order inside ``query`` may be lost."""
    if url is None:
        return _run_on_tables(spark, query, tables or {})
    reader = (spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
              .options(**dict(properties or {})))
    if partition_column is None:
        return reader.option("query", query).load()
    if lower_bound is None or upper_bound is None or num_partitions is None:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return (reader.option("dbtable", f"({query}) AS q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions)).load())
