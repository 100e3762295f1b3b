"""Pack tokenised documents into sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost, which
grows with the square of each piece's length. Pieces are placed from the longest
to the shortest, each into an open sequence that can take it under every
capacity. The sequence chosen is the one with the smallest weighted norm of what
would be left, or with the largest weighted dot product of what the piece needs
and what is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm.tokens import encoder
from tablelab.sources.storage import write_new_table

END = 1
#: Pieces that one task packs together. Each group leaves about one sequence partly filled.
GROUP = 10_000
#: Documents that are encoded at a time.
ROWS = 1_000


@dataclass(frozen=True)
class Capacity:
    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 ** 2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"  # or "dot"


def pieces(docs: DataFrame, vocabulary: str, size: int, end: int = END) -> DataFrame:
    """Token ids of every document and its end id, cut into pieces of ``size``; one row per piece, without the ids."""
    out = T.StructType([docs.schema["doc_id"]] + T.StructType.fromDDL("piece int, start long, length long, ids_crc32 long").fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            ids, starts = encode(batch.column("text"))
            rows = []
            for row, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                whole = ids[a:b].astype("<u4").tobytes() + end.to_bytes(4, "little")
                for piece, begin in enumerate(range(0, len(whole), 4 * size)):
                    part = whole[begin:begin + 4 * size]
                    rows.append((row, piece, begin // 4, len(part) // 4, zlib.crc32(part)))
            row, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(rest[0].astype(np.int32)), *map(pa.array, rest[1:])], names=out.names)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(cut, out)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and place in it for pieces that are ordered from long to short."""
    needs = np.stack([lengths, np.ones_like(lengths), lengths ** 2]).astype(float)
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights) / full ** 2
    shortest = lengths.min() if len(lengths) else 0
    left, numbers = np.zeros((3, 1024)), np.zeros(1024, np.int64)  # open sequences, in the first ``count`` columns
    count = made = 0
    chosen, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in range(len(lengths)):
        need = needs[:, i]
        rest = left[:, :count] - need[:, None]
        able = np.flatnonzero(rest.min(0) >= 0) if count else ()
        if len(able):
            if capacity.rule == "dot":
                k = int(able[(weights * need @ left[:, able]).argmax()])
            else:
                k = int(able[(weights @ rest[:, able] ** 2).argmin()])
        else:
            if count == left.shape[1]:
                left, numbers = np.concatenate([left, np.zeros_like(left)], 1), np.concatenate([numbers, np.zeros_like(numbers)])
            k, count = count, count + 1
            left[:, k], numbers[k] = full, made
            made += 1
        chosen[i], places[i] = numbers[k], capacity.tokens - left[0, k]
        left[:, k] -= need
        if left[0, k] < shortest or left[1, k] < 1:  # nothing fits any more
            count -= 1
            left[:, k], numbers[k] = left[:, count], numbers[count]
    return chosen, places


def pack(parts: DataFrame, capacity: Capacity = Capacity(), group: int = GROUP) -> DataFrame:
    """``parts``, a written table with doc_id, piece and length, with each piece's sequence_id and offset in it."""
    groups = max(1, -(-parts.count() // group))
    schema = T.StructType([*parts.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    names = parts.columns

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows["pack_group"].iloc[0])
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable", ignore_index=True)
        sequence, place = best_fit(rows["length"].to_numpy(np.int64), capacity)
        return rows[names].assign(sequence_id=(number << 32) + sequence, offset=place)

    return parts.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).groupBy("pack_group").applyInPandas(fill, schema)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Pack every document into as few sequences as best fit finds.

    Only documents that are longer than a sequence are cut. Null and empty texts
    are a piece with the end id alone. Repeated rows are packed as often as they
    occur. An empty table gives an empty result.
    """
    return pack(write_new_table(pieces(docs, vocabulary, capacity.tokens), "pieces"), capacity)
