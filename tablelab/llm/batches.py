"""Helpers shared by the text operators: Arrow batches of texts, hold-outs, bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: UTF-8 bytes that array work on texts takes at a time, so memory does not follow the batch size.
SLICE_BYTES = 1_000_000
#: The least share of a bounded sample that each label gets, as far as it has rows.
LEAST_SHARE = 0.05


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' UTF-8 bytes in slices of whole texts, with the end of each text in its slice; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first + 1:last + 1] - offsets[first]
        first = last


def map_texts(docs: DataFrame, schema: str, score: Callable[[pa.Array], Sequence], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``docs`` beside the columns that ``score`` makes of each batch of ``text``.

    Only these columns are read, so others in ``docs`` cannot clash with the new ones.
    """
    out = T.StructType([docs.schema[c] for c in keep] + T.StructType.fromDDL(schema).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [x if isinstance(x, pa.Array) else pa.array(x) for x in score(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + made, names=out.names)

    return docs.select(*keep, F.col("text").cast("string").alias("text")).mapInArrow(run, out)


def keep_texts(docs: DataFrame, decide: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all their columns, for whose ``text`` ``decide`` is true."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(decide(batch.column("text")), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def remainder(parts: int, column: str = "doc_id") -> Column:
    """The part, 0 to ``parts`` - 1, that a document falls into by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % parts


def bounded_sample(rows: DataFrame, limit: int, column: str = "label") -> DataFrame:
    """About ``limit`` rows, the same on every run, drawn by a hash of doc_id: all values of ``column`` in their own shares.

    Rare values are drawn more often, until each is LEAST_SHARE of the sample or all of its rows are in.
    ``column`` has a few values only.
    """
    sizes = {r[column]: r["count"] for r in rows.groupBy(column).count().collect()}
    total, steps = sum(sizes.values()), 1 << 52  # fine enough for a table of any size
    if total <= limit:
        return rows
    shares = {value: min(1.0, max(limit / total, LEAST_SHARE * limit / n)) for value, n in sizes.items()}
    most = F.create_map(*(F.lit(x) for value, share in shares.items() for x in (value, int(share * steps))))
    return rows.filter(F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(steps)) < most[F.col(column)])


def labelled(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """doc_id, text and ``label`` of a bounded sample of the labelled documents; null labels are left out."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(F.col("label").isNotNull())
    return docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, limit)), "doc_id")
