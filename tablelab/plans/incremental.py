"""Keep the denormalised property table current as transaction batches arrive.

The parcel side (located parcels with their seven descriptions) is built once.
Each batch is reduced to the latest date per (parcelid, logerror), joined to the
parcel side and merged into the stored table keyed by (id, logerror): a new key
inserts a row, an existing key keeps the later date. ``max`` is commutative and
idempotent, so batch sizes, late rows and replays cannot change the final
table, which equals the full acquisition.

The table lies in buckets by record id. A delivery rewrites only the buckets that
it has rows for, into a folder of its own, and then writes a manifest: the current
folder of every bucket. The manifest's ``_SUCCESS`` marker commits the delivery, so
one that is stopped midway leaves the table as it was. A delivery whose id has a
committed manifest is passed over, so none is lost or applied twice, whether it
comes in the same call or a later one. Nothing is deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelab.functions.missing import col, nan_to_null
from tablelab.operators.relational import filter_not_missing, join_lookups, latest_per_key
from tablelab.plans.properties import ACQUIRED_COLUMNS, build_properties, read_sources
from tablelab.sources.cache import cached_table, complete_versions, source_state
from tablelab.sources.schemas import LOOKUPS
from tablelab.sources.storage import shared_root, write_new_table
from tablelab.sources.tables import table_path

KEY = ["id", "logerror"]
# Buckets of a new table. More of them let a small delivery rewrite less.
BUCKETS = 64


def parcel_side(parcels: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    located = filter_not_missing(nan_to_null(parcels), ["latitude", "longitude"])
    return join_lookups(located, [(lookups[t], k, d) for t, k, d in LOOKUPS])


def batch_rows(batch: DataFrame, side: DataFrame) -> DataFrame:
    latest = latest_per_key(batch, ("parcelid", "logerror"))
    return side.join(latest, on="parcelid", how="inner").select(*[col(c) for c in ACQUIRED_COLUMNS])


def merge(stored: DataFrame | None, incoming: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Upsert on (id, logerror), keeping the later transactiondate; ``bucket`` is added.

    Rows move once, to their bucket, and are merged and written there."""
    both = (incoming if stored is None else stored.unionByName(incoming)).withColumn("bucket", _bucket(buckets)).repartition("bucket")
    others = [c for c in ACQUIRED_COLUMNS if c not in KEY]
    best = both.groupBy("bucket", *KEY).agg(F.max_by(F.struct(*[col(c) for c in others]), col("transactiondate")).alias("_r"))
    return best.select("bucket", *KEY, "_r.*").select(*[col(c) for c in ACQUIRED_COLUMNS], "bucket")


def _version(path: str) -> tuple[int, str]:
    """A manifest's number and the id of the delivery that made it."""
    number, delivery = path.rstrip("/").rsplit("/v", 1)[-1].split("-", 1)
    return int(number), delivery


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("bucket")


def _read_buckets(spark: SparkSession, schema: StructType, folders: Iterable[str]) -> DataFrame:
    folders = sorted(folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def apply_batches(spark: SparkSession, location: str, side: DataFrame, batches: Mapping[str, DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Merge deliveries, given by their ids, into the table at ``location`` and return the
    current table. Ids may hold letters, digits, ``_``, ``.`` and ``=``.

    ``buckets`` counts for a new table; an old one keeps its number.
    """
    location = location.rstrip("/")
    done = complete_versions(spark, f"{location}/manifests")
    number = _version(done[-1])[0] if done else -1
    applied = {_version(path)[1] for path in done}
    stored = {r.bucket: r.folder for r in spark.read.parquet(done[-1]).collect()} if done else {}
    buckets = len(stored) or buckets
    schema = None
    for delivery, batch in batches.items():
        if not re.fullmatch(r"[\w.=]+", delivery):
            raise ValueError(f"not a delivery id: {delivery!r}")
        incoming = batch_rows(batch, side)
        schema = incoming.schema
        if delivery in applied:
            continue
        number += 1
        rows = write_new_table(incoming, "delivered_properties")
        touched = {r.bucket for r in rows.select(_bucket(buckets)).distinct().collect()}
        old = [stored[b] for b in touched if stored.get(b)]
        merged = merge(_read_buckets(spark, schema, old) if old else None, rows, buckets)
        folder = f"{location}/buckets/{delivery}-{uuid.uuid4().hex}"
        if touched:
            merged.write.partitionBy("bucket").parquet(folder)
        stored = {b: f"{folder}/bucket={b}" if b in touched else stored.get(b) for b in range(buckets)}
        manifest = spark.createDataFrame(list(stored.items()), "bucket int, folder string")
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{location}/manifests/v{number:09d}-{delivery}")
        applied.add(delivery)
    if schema is None:
        raise ValueError("no batch to apply")
    return _read_buckets(spark, schema, filter(None, stored.values()))


def refresh_properties(spark: SparkSession, parcels: DataFrame, lookups: Mapping[str, DataFrame],
                       location: str, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Merge the deliveries ``batches`` into the property table kept at ``location``."""
    return apply_batches(spark, location, parcel_side(parcels, lookups), batches)


def acquire_properties_cached(spark: SparkSession, data_dir: str, location: str | None = None, cached: bool = True) -> DataFrame:
    """The acquisition through a result cache at ``location``.

    With ``cached``, a complete result there is returned without reading the
    sources. Otherwise the result is built and written. By default the location
    is named after the state of the source files, so a later run finds the result
    for as long as no source changes.
    """
    if location is None:
        state = source_state(spark, [table_path(data_dir, t) for t in ("parcels", "parcel_txns", *(t for t, _, _ in LOOKUPS))])
        location = f"{shared_root(spark)}/tablelab/acquire_properties_cached/{state}"
    return cached_table(spark, location, lambda: build_properties(*read_sources(spark, data_dir)), cached)
