"""Shards of near equal bytes, in order of doc_id, by histogram sort.

The borders between shards are found before any text is moved. Candidate borders
are laid over the range of keys, and the bytes below each of them are counted
exactly over all partitions. Around every border that is still too far off, finer
candidates are laid and counted, until each is within a tolerance. Then every
document moves once, straight to its place.

A large shard is cut into pieces of bounded size, which are sorted side by side;
each knows how many documents stand before it. Everything runs in SQL functions.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.llm.ranges import borders_below
from tablelab.sources.storage import write_new_table

SHARDS = 16
#: How far a border may lie from its place, as a share of a part's bytes: between shards, and between the pieces of one.
TOLERANCE, ROUGH = 0.001, 0.2
#: About the bytes that one task sorts.
PIECE_BYTES = 128_000_000
#: Candidate borders that are counted at a time, or a few for each part if there are more parts.
PROBES = 4_096
KEY = "decimal(38,0)"


def _key() -> Column:
    """The order of documents as one number: by doc_id, null first, and by a hash of the text where ids repeat."""
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    tie = F.shiftrightunsigned(F.xxhash64(F.col("text").cast("string")), 4)
    return (number.cast("decimal(19,0)") * F.lit(1 << 60).cast("decimal(19,0)") + tie).cast(KEY)


def text_bytes() -> Column:
    """Size of a document: the UTF-8 bytes of its text, none for null, and one for its end."""
    return F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long") + 1


def _counted(sizes: DataFrame, borders: list[int]) -> dict[int, tuple[int, int, int, int]]:
    """For each range between borders that holds documents: their bytes and number, and the least and largest key."""
    at = borders_below(borders, F.col("key"), KEY).alias("range")
    rows = sizes.groupBy(at).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.min("key").alias("least"), F.max("key").alias("most")).collect()
    return {r["range"]: (r.bytes, r.n, int(r.least), int(r.most)) for r in sorted(rows)}


def splitters(sizes: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which the parts after the first begin, so that all parts hold about as many bytes.

    ``sizes`` has key and size. A border lies within ``tolerance`` of a part's
    bytes from its place, or as near as a whole document allows. Documents with one
    key stay together. Only counts of candidate borders reach the driver.
    """
    whole = _counted(sizes, [])
    if not whole:
        return []
    total, _, least, most = whole[0]
    wanted, count = {i: total * i / parts for i in range(1, parts)}, max(PROBES, 4 * parts)
    found, probes = {}, _between(least, most, count)
    while wanted:
        below, nearest, inside = 0, [(0, least)], []
        for number, (size, _, first, last) in _counted(sizes, probes).items():
            inside.append((below, size, first, last))
            below += size
            nearest.append((below, last + 1))
        spans, at = {}, 0
        for i, place in sorted(wanted.items()):
            while at + 1 < len(inside) and inside[at + 1][0] <= place:
                at += 1
            before, size, first, last = inside[at]
            off, border = min((abs(b - place), key) for b, key in nearest[at:at + 2])
            if off <= tolerance * total / parts or first == last:
                found[i] = border if border > least else least
            else:
                spans[first, last] = spans.get((first, last), 0) + 1
        wanted = {i: place for i, place in wanted.items() if i not in found}
        probes = sorted({key for (first, last), n in spans.items() for key in [first, *_between(first, last, max(2, count * n // len(wanted))), last + 1]})
    return sorted(found.values())


def _between(first: int, last: int, count: int) -> list[int]:
    """About ``count`` numbers over ``first``, up to ``last``, evenly apart."""
    return sorted({first + max(1, (last - first) * i // count) for i in range(1, count + 1)}) if last > first else []


def shard_documents(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Write ``docs`` into ``shards`` folders of near equal bytes and return the written table.

    Columns: document (all columns of the input), slot (the document's place in its
    shard, from 0 without gaps) and shard. Shards follow each other in order of
    doc_id, null first, and so do the documents in them. Documents with equal ids
    are ordered by a hash of their text; rows equal in both stay together. Null and
    empty texts count as one byte. A document is never cut, so one that is
    longer than a shard's share makes that shard larger and may leave others empty.
    """
    sizes = write_new_table(docs.select(_key().alias("key"), text_bytes().alias("size")), "shard_sizes")
    borders = splitters(sizes, shards, tolerance)
    pieces = -(-sum(size for size, *_ in _counted(sizes, []).values()) // PIECE_BYTES)
    cuts = sorted({*borders, *(splitters(sizes, pieces, ROUGH) if pieces > shards else [])})
    before, shard, n = [], [], 0
    counts = _counted(sizes, cuts)
    for i, start in enumerate([float("-inf"), *cuts]):
        shard.append(bisect_right(borders, start))
        n = 0 if i and shard[i] != shard[i - 1] else n
        before.append(n)
        n += counts[i][1] if i in counts else 0
    of_piece = lambda values, kind: F.get(F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>"), F.col("piece"))
    rank = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key"))
    moved = (docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), _key().alias("key"))
             .withColumn("piece", borders_below(cuts, F.col("key"), KEY)).repartitionById(len(cuts) + 1, F.col("piece")).withColumn("shard", of_piece(shard, "int")))
    return write_new_table(moved.select("document", (of_piece(before, "long") + rank - 1).alias("slot"), "shard"), "shards", "shard")


def shard_digests(sharded: DataFrame) -> DataFrame:
    """doc_id, size, checksum and place of every document in a table of shards.

    grown_shard is null: with another number of shards the borders move, and documents with them.
    """
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    return sharded.select("document.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
