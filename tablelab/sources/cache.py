"""A reusable result cache with a completion marker.

Each build writes a new version folder under the cache location; Spark's
committer writes ``_SUCCESS`` only after every task has committed, so a folder
without it (a run stopped mid-write) is never read. A hit reads the newest
complete version without touching the sources; nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def source_state(spark: SparkSession, paths: list[str]) -> str:
    """A short name for the present state of files or folders: it changes with any file's name, size or time."""
    found = []
    for path in paths:
        fs, p, _ = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:32]


def complete_versions(spark: SparkSession, location: str) -> list[str]:
    """Version folders under ``location`` holding a completion marker, oldest first."""
    fs, root, jvm = _fs(spark, location)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), MARKER)):
            out.append(st.getPath().toString())
    return sorted(out)


def cached_table(spark: SparkSession, location: str, build: Callable[[], DataFrame], cached: bool,
                 schema: T.StructType | None = None) -> DataFrame:
    """Return the newest complete cache when ``cached`` is set and one exists;
    otherwise build, write a new version with its marker, and return it."""
    if cached:
        done = complete_versions(spark, location)
        if done:
            reader = spark.read.schema(schema) if schema is not None else spark.read
            return reader.parquet(done[-1])
    df = build()
    target = f"{location.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)
