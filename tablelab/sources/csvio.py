"""CSV folders with a header row, read back with a declared schema.

Written without an index column. A null is written as an empty unquoted field
and the empty string as an empty quoted field (``""``), so the reader can tell
them apart: it maps unquoted empty fields to a sentinel that no stored value
uses and the sentinel to null, while a quoted empty field stays ``""``. Quotes
are doubled, values with commas, quotes or line breaks are quoted, leading and
trailing spaces are kept, and NaN is written as ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_WRITE = {**_COMMON, "nullValue": "", "emptyValue": '""'}
# Unquoted empty fields read as this sentinel, which is then read as null.
_NULL_SENTINEL = "\u0000"
_READ = {**_COMMON, "nullValue": _NULL_SENTINEL, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with an explicit schema (no type guessing)."""
    return spark.read.schema(schema).options(**_READ).csv(path)
