"""Token ids of whole documents in Huffman-coded files.

A folder of token files has two tables. ``codebook`` gives the code length of
every id, from its count over all documents. ``blocks`` holds documents in
ascending doc_id order: about BLOCK ids to a row, with each document's length and
the bit at which every 256th id begins, so any block, and within it any
document, is read without the rest. Both are written by Spark, which commits
whole tasks only: a lost executor leaves no half-written block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm import huffman
from tablelab.llm.ranges import id_ranges, number_of_parts
from tablelab.llm.tokens import encoder
from tablelab.sources.storage import new_table_path

END = 2
#: Token ids of a block, but a document is never split between blocks.
BLOCK = 1_000_000
ROWS = 1_000


def _binary(data: bytes, ends: np.ndarray) -> pa.Array:
    """A column of byte strings that lie in a row in ``data``."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.astype(np.int32)))


def _joined(column: pa.Array) -> bytes:
    """The bytes of all the column's values in a row."""
    return b"".join(column.to_pylist())


def _tokenised(docs: DataFrame, vocabulary: str, end: int) -> DataFrame:
    """doc_id, n_tokens, and the ids with the end id as little-endian 32-bit, or 16-bit where all fit, numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = encoder(vocabulary)
        kind = np.dtype("<u2" if max(made.size, end + 1) <= 1 << 16 else "<u4")
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids, starts = made.encode(part.column("text"))
                ids = np.insert(ids, starts[1:], end).astype(kind)
                ends = starts[1:] + np.arange(1, len(starts))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(ends, prepend=0)), _binary(ids.tobytes(), ends * kind.itemsize)], names=out.names)

    out = T.StructType([docs.schema["doc_id"]] + T.StructType.fromDDL("n_tokens long, ids binary").fields)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, out)


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    counts, raw = batch.column("n_tokens").to_numpy(), _joined(batch.column("ids"))
    wide = len(raw) == 4 * counts.sum()
    return np.frombuffer(raw, "<u4" if wide else "<u2"), np.cumsum(counts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(_ids(batch)[0], minlength=len(total))
        found[:len(total)] += total
        total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end: int = END) -> None:
    """Encode every document, with ``end`` behind it, and write the folder ``path`` of token files.

    ``docs`` has doc_id and text. Null and empty texts are documents with the end
    id alone. Rows with equal ids stand beside each other, in no set order; null ids come first.
    """
    spark = docs.sparkSession
    scratch = new_table_path(spark, "token_ids")
    _tokenised(docs, vocabulary, end).write.option("compression", "zstd").parquet(scratch)
    ids = spark.read.parquet(scratch)
    # The codebook has a row for each id of the vocabulary, however large the corpus is.
    counted = ids.select("n_tokens", "ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(int(max(counted.column("id").to_pylist(), default=0)) + 1, np.int64)
    counts[counted.column("id").to_numpy()] = counted.column("n").to_numpy()
    lengths = huffman.code_lengths(counts)
    codes = huffman.canonical_codes(lengths)
    spark.createDataFrame(pa.table({"id": np.arange(len(lengths)), "bits": lengths.astype(np.int32)})).coalesce(1).write.parquet(f"{path}/codebook")

    part, parts = id_ranges(ids, number_of_parts(ids))
    coded = T.StructType([T.StructField("part", T.IntegerType()), docs.schema["doc_id"]] + T.StructType.fromDDL("n_tokens long, checkpoints array<int>, codes binary").fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                numbers, ends = _ids(batch)
                data, byte_ends, checkpoints = huffman.write(numbers, ends, lengths, codes)
                lanes = (np.diff(ends, prepend=0) + huffman.STRIDE - 1) // huffman.STRIDE
                yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("doc_id"), batch.column("n_tokens"), _lists(checkpoints, lanes), _binary(data, byte_ends)], names=coded.names)

    blocks = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType))]
                          + T.StructType.fromDDL("n_tokens array<long>, sizes array<int>, checkpoints array<int>, codes binary").fields)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, start = [], 0, 0

        def block() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            column = lambda name: rows.column(name).combine_chunks()
            data = column("codes").to_pylist()
            one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            return pa.RecordBatch.from_arrays([
                column("part")[:1], pa.array([start]), one(column("doc_id")), one(column("n_tokens")), one(pa.array(list(map(len, data)), pa.int32())),
                one(column("checkpoints").flatten()), pa.array([b"".join(data)])], names=blocks.names)

        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                held.append(batch)
                size += sum(batch.column("n_tokens").to_pylist())
                if size >= BLOCK:
                    yield block()
                    held, size, start = [], 0, start + size
        if held:
            yield block()

    (ids.select(part.cast("int").alias("part"), "doc_id", "n_tokens", "ids").mapInArrow(encode, coded)
     .repartitionById(parts, F.col("part")).sortWithinPartitions("part", F.asc_nulls_first("doc_id"))
     .mapInArrow(gather, blocks).write.option("compression", "uncompressed").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files: doc_id, start, n_tokens and the ids as little-endian 32-bit numbers.

    ``start`` is the number of ids before the document.
    """
    book = spark.read.parquet(f"{path}/codebook").toArrow().sort_by("id")
    lengths = book.column("bits").to_numpy().astype(np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).collect()
    before, total = {}, 0
    for row in sorted(totals):
        before[row.part], total = total, total + row.n
    out = T.StructType([T.StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType)] + T.StructType.fromDDL("start long, n_tokens long, ids binary").fields)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths, huffman.canonical_codes(lengths))
        for batch in batches:
            for i in range(len(batch)):
                cell = lambda name: batch.column(name)[i]
                counts = cell("n_tokens").values.to_numpy()
                ids = huffman.read(cell("codes").as_py(), np.cumsum(cell("sizes").values.to_numpy().astype(np.int64)), counts, cell("checkpoints").values.to_numpy().astype(np.int64), table)
                ends = np.cumsum(counts)
                start = before[cell("part").as_py()] + cell("start").as_py()
                yield pa.RecordBatch.from_arrays([cell("doc_ids").values, pa.array(start + ends - counts), pa.array(counts), _binary(ids.astype("<u4").tobytes(), 4 * ends)], names=out.names)

    return blocks.mapInArrow(decode, out)


def checksums(documents: DataFrame) -> DataFrame:
    """``documents`` as read from token files, with the unsigned CRC-32 of the ids in their place."""
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
