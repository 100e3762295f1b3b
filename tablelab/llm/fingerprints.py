"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, phrases into longer phrases, and so on. Where a cut
falls depends only on a few symbols around it: deterministic coin tossing
labels every symbol by how it differs from the one before, and a phrase begins
at each local maximum of the labels. Equal passages are therefore cut alike
wherever they stand, and the hashed names of their inner phrases are equal.
A fingerprint keeps, for each of SLOTS classes of names, the smallest one; half of
the classes are for long phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm.batches import text_slices
from tablelab.llm.ranges import id_ranges
from tablelab.llm.textstats import mix

SLOTS = 64
#: Levels whose names are kept; phrases get about three times as long with each level.
LEVELS = (2, 3, 4)
#: From this level on, names go to the upper half of the slots. Unrelated texts share few of these phrases, however long they are.
LONG = 4
#: Texts that are parsed at a time.
CHUNK = 256


def _first_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which a and b differ, plus a's bit there: neighbours never get equal labels."""
    low = a ^ b
    low &= ~low + low.dtype.type(1)
    return (np.bitwise_count(low - low.dtype.type(1)) << 1) | ((a & low) != 0)


def _small_labels() -> np.ndarray:
    """The second and later tosses for labels under 128, as a table."""
    a = np.arange(128, dtype=np.uint8)
    return _first_difference(np.repeat(a, 128), np.tile(a, 128)).astype(np.uint8).reshape(128, 128)


TOSS = _small_labels()


#: Symbols' names are multiplied by their place in the phrase before they are added up.
PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _phrases(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing. ``first`` marks the first symbol of every text; so does the result."""
    # A run of equal symbols is one symbol, named by its length.
    head = first.copy()
    head[1:] |= symbols[1:] != symbols[:-1]
    at = np.flatnonzero(head)
    symbols, first, length = symbols[at], first[at], np.diff(at, append=len(symbols))
    names = BYTES[symbols] if symbols.dtype == np.uint8 else symbols.copy()
    runs = np.flatnonzero(length > 1)
    names[runs] = mix(names[runs] + length[runs].astype(np.uint64))
    short = symbols if symbols.dtype == np.uint8 else symbols.astype(np.uint32)
    label = np.zeros(len(names), np.uint8)
    label[1:] = _first_difference(short[1:], short[:-1])
    label[first] = 0
    for _ in range(2):
        label[1:] = TOSS[label[1:], label[:-1]]
        label[first] = 0
    cut = first.copy()
    # What follows a text has label 0, be it another text or nothing.
    cut[1:] |= (label[1:] > label[:-1]) & (label[1:] >= np.append(label[2:], np.uint8(0)))
    # No phrase is a text's first symbol alone.
    cut[1:] &= ~first[:-1] | first[1:]
    at = np.flatnonzero(cut)
    place = np.arange(len(names)) - np.repeat(at, np.diff(at, append=len(names)))
    return mix(np.add.reduceat(names * PLACES[place & 63], at)), first[at]


def fingerprints(texts: pa.Array) -> np.ndarray:
    """SLOTS numbers of 16 bits for each text; 0 is an empty slot. Equal texts get equal rows."""
    out = [np.zeros((0, SLOTS), np.uint16)]
    for data, ends in text_slices(texts):
        made = np.zeros((len(ends), SLOTS), np.uint16)
        sizes = np.diff(ends, prepend=0)
        owners = np.flatnonzero(sizes)
        first = np.zeros(len(data), bool)
        first[ends[owners] - sizes[owners]] = True
        names, found = data, []
        for level in range(1, LEVELS[-1] + 1):
            if len(names):
                names, first = _phrases(names, first)
                if level in LEVELS:
                    slot = (names % np.uint64(SLOTS // 2)).astype(np.int64) + (SLOTS // 2 if level >= LONG else 0)
                    found.append((owners[np.cumsum(first) - 1] * SLOTS + slot, names))
        if found:
            slot, names = (np.concatenate(x) for x in zip(*found))
            # Ordered by text, slot and name, the first of each text and slot is its smallest.
            order = np.lexsort((names, slot))
            slot, least = np.unique(slot[order], return_index=True)
            made.reshape(-1)[slot] = (names[order][least] >> np.uint64(8)) % np.uint64(65535) + np.uint64(1)
        out.append(made)
    return np.concatenate(out)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of their phrases that two texts have in common, as their fingerprints tell it; 1 for two empty texts."""
    same, used = ((a == b) & (a > 0)).sum(1), ((a > 0) | (b > 0)).sum(1)
    return np.where(used == 0, 1.0, 2 * same / np.maximum(used + same, 1))


def hexadecimal(rows: np.ndarray) -> list[str]:
    raw, size = rows.astype(">u2").tobytes().hex(), SLOTS * 4
    return [raw[i:i + size] for i in range(0, len(raw), size)]


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents into ranges of doc_id, each followed by the first row of the next lower range.

    Columns: part, edge (true for that extra row), doc_id and text, each part by descending doc_id. After the lowest
    range comes the highest. Texts are shuffled once, and only one id per range goes through the driver. Null ids come
    last; rows with equal ids are ordered by text, and the next range goes on with any one of them.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    part, count = id_ranges(docs, parts)
    placed = docs.withColumn("part", part)
    heads = sorted((row.part, row.doc_id) for row in placed.groupBy("part").agg(F.max("doc_id").alias("doc_id")).collect())
    head, above = [None] * count, [None] * count
    for (number, doc_id), (next_part, _) in zip(heads, [*heads[1:], *heads[:1]]):
        head[number], above[number] = doc_id, next_part
    # One look-up by range, so the expression stays flat however many ranges there are.
    of_part = lambda values, kind: F.get(F.array(*(F.lit(v).cast(kind) for v in values)), F.col("part"))
    plain = F.struct("part", F.lit(False).alias("edge"))
    # A range's first document also ends the range above it.
    extra = F.struct(of_part(above, "int").alias("part"), F.lit(True).alias("edge"))
    to = F.when(F.col("doc_id").eqNullSafe(of_part(head, docs.schema["doc_id"].dataType)), F.array(plain, extra)).otherwise(F.array(plain))
    return (placed.select(F.explode(to).alias("to"), "doc_id", "text").select("to.part", "to.edge", "doc_id", "text")
            .repartitionById(count, F.col("part")).sortWithinPartitions("part", "edge", F.desc_nulls_last("doc_id"), "text"))


def edited(text: str, other: str) -> str:
    """``text`` with its second half replaced by as many first characters of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def fingerprint_edits(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprint every document and a copy of it whose second half is the beginning of the next document.

    The next document is the one with the next smaller doc_id; the last is
    followed by the first. Returns both fingerprints, the SHA-256 of the edited
    text, and how alike the document is to its edited text and to the next
    document. Null texts count as empty; a single document is its own next one.
    """
    placed = with_next(docs, parts)
    out = T.StructType([docs.schema["doc_id"]] + T.StructType.fromDDL(
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double").fields)

    def rows(ids: list, texts: list[str]) -> pa.RecordBatch:
        """Results of all documents but the last, which is only the next one of the one before."""
        edits = [edited(a, b) for a, b in zip(texts, texts[1:])]
        both = fingerprints(pa.array(texts + edits, pa.large_string()))
        own, changed = both[:len(texts)], both[len(texts):]
        return pa.RecordBatch.from_arrays([
            pa.array(ids[:-1], kind), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edits], pa.string()),
            pa.array(hexadecimal(own[:-1]), pa.string()), pa.array(hexadecimal(changed), pa.string()),
            pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:]))], names=out.names)

    kind = pa.int64() if docs.schema["doc_id"].dataType == T.LongType() else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = [], []
        for batch in batches:
            for begin in range(0, len(batch), CHUNK):
                piece = batch.slice(begin, CHUNK)
                for edge, doc_id, text in zip(*(piece.column(c).to_pylist() for c in ("edge", "doc_id", "text"))):
                    ids.append(doc_id)
                    texts.append(text)
                    if edge and len(texts) > 1:  # the part ends here; rows that repeat the edge are passed over
                        yield rows(ids, texts)
                    if edge:
                        ids, texts = [], []
                if len(texts) > 1:
                    yield rows(ids, texts)
                    ids, texts = ids[-1:], texts[-1:]

    return placed.mapInArrow(run, out)
