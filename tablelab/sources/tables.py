"""Reading the source tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.sources.schemas import LOOKUPS, SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; known tables are read with their declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {table: read_table(spark, data_dir, table) for table, _, _ in LOOKUPS}
