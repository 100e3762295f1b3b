"""Latest date and distinct transaction count per (parcel, logerror), as a stream.

Deliveries are read with ``readStream``; replays are dropped by a streaming
``dropDuplicates`` on the transaction id (its state remembers every id seen),
and a streaming aggregation keeps, per (parcelid, logerror), the greatest date
and the number of distinct ids. No watermark is set, so late rows always update
their group and nothing is dropped for lateness. Progress and state live in a
checkpoint folder; a restarted query resumes from it. State is kept in RocksDB, so
it may outgrow an executor's memory.

Each micro-batch writes only the groups it changed, to a folder of its own. A
group's date and count never fall, so the greatest of all its written rows are the
current ones, also where a restart wrote a batch twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.missing import nan_to_null
from tablelab.sources.cache import complete_versions, is_folder
from tablelab.sources.schemas import SCHEMAS
from tablelab.sources.storage import new_table_path
from tablelab.sources.tables import table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def latest_groups_stream(deliveries: DataFrame) -> DataFrame:
    """The streaming plan: dedupe on id, then aggregate per (parcelid, logerror)."""
    clean = nan_to_null(deliveries, ["logerror"])
    once = clean.dropDuplicates(["id"])
    return once.groupBy("parcelid", "logerror").agg(
        F.max("transactiondate").alias("transactiondate"), F.count(F.lit(1)).alias("n_txns"))


def _write_changes(out_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out_dir}/b{batch_id:09d}-{uuid.uuid4().hex[:8]}")
    return write_batch


def current_groups(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result so far, from the changes of all complete batches."""
    written = complete_versions(spark, out_dir)
    if not written:
        raise RuntimeError("the stream produced no batch")
    return spark.read.parquet(*written).groupBy("parcelid", "logerror").agg(
        F.max("transactiondate").alias("transactiondate"), F.max("n_txns").alias("n_txns"))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own setting returns afterwards."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def run_txn_stream(spark: SparkSession, source: str, checkpoint: str, out_dir: str,
                   max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Process every delivery file available in the folder ``source`` (optionally only
    files matching ``file_glob``) and return the result.

    Re-running with the same ``checkpoint`` and ``out_dir`` resumes where a stopped
    run left off.
    """
    reader = spark.readStream.schema(SCHEMAS["parcel_txns"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = latest_groups_stream(reader.parquet(source))
    with _state_on_disk(spark):
        query = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .foreachBatch(_write_changes(out_dir)).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_groups(spark, out_dir)


def txn_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction table and return the final per-group result."""
    root = new_table_path(spark, "txn_stream_latest")
    table = table_path(data_dir, "parcel_txns")
    if is_folder(spark, table):  # its part files are the deliveries
        return run_txn_stream(spark, table, f"{root}/checkpoint", f"{root}/result", file_glob="*.parquet")
    return run_txn_stream(spark, data_dir, f"{root}/checkpoint", f"{root}/result",
                          file_glob="parcel_txns.parquet")
