"""Where jobs write their tables.

Jobs write results under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session), each run into a folder of its
own, so no run ever overwrites or deletes another run's output. Writing a
table and reading it back also cuts the lineage: later stages and retries
after a lost executor start from the written files.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's table called ``name``."""
    return f"{shared_root(spark)}/tablelab/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, *folders: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder, in subfolders by the columns ``folders``, and return the table read back."""
    df.write.mode("errorifexists").partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_new_table(df: DataFrame, name: str, *folders: str) -> DataFrame:
    return write_table(df, new_table_path(df.sparkSession, name), *folders)


def write_with(rows: DataFrame, name: str, **beside: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write a job's rows, and the tables that belong to them, into one new folder; returns the rows read back.

    The rows go to the subfolder ``rows``. Each other table goes to the subfolder
    of its name, and is made from the written rows.
    """
    folder = new_table_path(rows.sparkSession, name)
    written = write_table(rows, f"{folder}/rows")
    for table, make in beside.items():
        write_table(make(written), f"{folder}/{table}")
    return written
