"""Near-duplicates by SimHash, linked through multi-index hashing.

A fingerprint has a bit for every bit position that is set in over half of the
text's shingle hashes. Two fingerprints that differ in few bits agree almost
wholly in at least one of a few segments. Each fingerprint therefore looks up,
segment by segment, the values within a small Hamming ball of its own, and the
whole distance of every match is checked.

Where thousands of fingerprints share a segment value, matching each with each
would grow with the square of their number. They are linked through shared
points instead: two fingerprints differ in at most 2k bits exactly if some point
lies within k bits of both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm.batches import map_texts
from tablelab.llm.components import components
from tablelab.sources.storage import write_new_table

SHINGLE, MAX_BITS, SEED = 3, 2, 42
#: Fingerprints that may share a segment value before they are linked through shared points.
CROWD = 64


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The text's 64-bit fingerprint; 0 without words. Shingles count as often as they occur."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:len(words) - size].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], "<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view("<u8")[0])


def _flip(values: Column, bits: int) -> Column:
    """All points within ``bits`` bits of the fingerprints in an array."""
    for _ in range(bits):
        near = F.transform(values, lambda v: F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: v.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i))))
        values = F.array_distinct(F.concat(values, F.flatten(near)))
    return values


def _with_bit(value: Column) -> Callable[[Column], Column]:
    """``value`` with one more bit set."""
    return lambda bit: value.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))


def _segments(print_: Column, max_bits: int) -> list[tuple[Column, Column]]:
    """For each segment: its value, and the values to look up.

    With a segment for every two bits of distance, two near fingerprints differ in at most one bit in one of the
    first ``max_bits`` % 2 + 1 segments, or agree in one of the others. Of two values that differ in a bit, only the one without it looks up the other.
    """
    count = max_bits // 2 + 1
    borders = [64 * i // count for i in range(count + 1)]
    made = []
    for k, (low, high) in enumerate(zip(borders, borders[1:])):
        value = F.shiftrightunsigned(F.shiftleft(print_, 64 - high), 64 - high + low)
        looked = F.array(value)
        if max_bits and k <= max_bits % count:
            looked = F.array_union(looked, F.transform(F.sequence(F.lit(0), F.lit(high - low - 1)), _with_bit(value)))
        made.append((value, looked))
    return made


def _links_by_point(prints: DataFrame, max_bits: int) -> DataFrame:
    """Link each fingerprint to the smallest one with which it shares a point."""
    print_ = F.col("print")
    if max_bits % 2:  # the odd bit is cleared, and named
        cleared = lambda i: print_.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
        spots = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.transform(_flip(F.array(cleared(i)), max_bits // 2), lambda v: F.struct(i.alias("bit"), v.alias("point")))))
    else:
        spots = F.transform(_flip(F.array(print_), max_bits // 2), lambda v: F.struct(F.lit(-1).alias("bit"), v.alias("point")))
    points = prints.select("print", F.explode(spots).alias("spot"))
    least = points.groupBy("spot").agg(F.min("print").alias("other"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return points.join(least, "spot").filter("print != other").select("print", "other").distinct()


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (print, other) that connect all different fingerprints at most ``max_bits`` bits apart."""
    segments = _segments(F.col("print"), max_bits)
    entries = prints.select("print", F.explode(F.array(*(F.struct(F.lit(k).alias("segment"), v.alias("value")) for k, (v, _) in enumerate(segments)))).alias("at")).select("print", "at.*")
    looks = reduce(DataFrame.union, (prints.select(F.col("print").alias("other"), F.lit(k).alias("segment"), F.explode(looked).alias("value")) for k, (_, looked) in enumerate(segments)))
    sizes = entries.groupBy("segment", "value").agg(F.count("*").alias("n"), F.min("print").alias("only"))
    # A value held by one fingerprint needs no list; most are of this kind.
    found = looks.join(sizes.filter((F.col("n") <= CROWD)), ["segment", "value"])
    near = lambda a, b: (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits) & (F.col(a) != F.col(b))
    single = found.filter((F.col("n") == 1) & near("only", "other")).select(F.col("only").alias("print"), "other")
    several = (found.filter("n > 1").select("segment", "value", "other").join(entries, ["segment", "value"])
               .filter(near("print", "other")).select("print", "other"))
    crowded = looks.join(sizes.filter(F.col("n") > CROWD), ["segment", "value"]).select(F.col("other").alias("print")).distinct()
    return single.union(several).union(_links_by_point(crowded, max_bits)).distinct()


def _prints(texts: pa.Array, shingle: int) -> np.ndarray:
    return np.array([simhash(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64)


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """doc_id and print of every document, with the root print of its group and the smallest doc_id there."""
    hashes = write_new_table(map_texts(docs, "print long", lambda texts: [_prints(texts, shingle)]), "simhashes")
    prints = write_new_table(hashes.groupBy("print").agg(F.min("doc_id").alias("least")), "simhash_prints")
    roots = components(links(prints.select("print"), max_bits).select(F.col("print").alias("a"), F.col("other").alias("b")))
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("print", "root", "component_id")
    return hashes.join(groups, "print")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates.

    component_id is the smallest doc_id that can be reached over links of at most
    ``max_bits`` differing bits, the document's own included. Texts without words,
    null ones too, have fingerprint 0 and are linked like any other. Rows with
    equal ids or texts fall into one group; a group without any id has a null one.
    """
    return _grouped(docs, shingle, max_bits).select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _rows_with_print(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """One row of ``docs``, with all its columns, for each doc_id and print in ``wanted``."""
    name = "_".join(["print", *docs.columns])  # a name that no column has
    out = T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_prints(batch.column("text"), shingle))], names=out.names)

    return docs.mapInArrow(add, out).join(wanted.withColumnRenamed("print", name), ["doc_id", name], "left_semi").dropDuplicates(["doc_id", name]).select(docs.columns)


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id of every group of near-duplicates, with all its columns.

    Null and empty texts are copies of each other, so one of them stays. Texts count
    whole, however long they are. Different texts that share an id are judged each on its own; of several with
    the smallest id in one group, one stays. Rows without an id cannot be told
    apart and all stay.
    """
    rows = write_new_table(_grouped(docs, shingle, max_bits).filter("doc_id IS NOT NULL"), "near_duplicates")
    ids = write_new_table(rows.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n")), "near_duplicate_ids")
    # The ids that go are too many to send everywhere in a large corpus, so they always meet the documents by a shuffle.
    gone = ids.filter("n > 1 OR doc_id != component_id").select("doc_id").hint("shuffle_hash")
    kept = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    repeated = ids.filter("n > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    first = rows.filter("doc_id = component_id").join(repeated, "doc_id", "left_semi").groupBy("doc_id", "root").agg(F.min("print").alias("print")).select("doc_id", "print")
    return kept.unionByName(_rows_with_print(docs.join(repeated, "doc_id", "left_semi").select(docs.columns), first, shingle))
