"""How the words of sources differ, by counting whitespace chunks before splitting them into terms.

A language has far fewer different chunks than chunks. So documents are cut at
white space and their chunks are counted; every different chunk is then split into
terms once, and its terms meet the counts of all languages and sources that use
it.

A term counts for a language if enough of its documents hold it. Chunks bring
their number of documents, and the first and last of these. A chunk that is in
enough documents settles all its terms; of a rarer one, first and last are all the
documents there are, so terms of several rare chunks can be counted without listing
the documents of frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.sources.storage import write_new_table

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: ASCII characters that no term holds; ends of chunks are trimmed of them.
OUTSIDE = "".join(chr(i) for i in range(1, 128) if not chr(i).isalpha())
#: Documents that must hold a term. First and last name all documents of a chunk only if it is in fewer than this.
MIN_DOCUMENTS = 3
#: Terms that are listed for a source.
TOP = 200
#: Probabilities are whole numbers of this part.
PARTS = 1_000_000_000
#: UTF-8 bytes whose chunks are counted at a time.
SLICE_BYTES = 32_000_000

CHUNKS = "lang string, source string, chunk string, mixed boolean, n long, documents long, first long, last long"


def _counted(texts: pa.Array, group: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The chunks that each group of documents has: group, then chunk, whether it holds other characters than a term's, occurrences, documents, and the first and last of these.

    ``rows`` numbers the documents in ascending order.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    places = lists.offsets.to_numpy()
    words = lists.values.slice(places[0], places[-1] - places[0]).dictionary_encode()
    # Chunks that differ only at their ends, in characters outside terms, are one.
    names = pc.ascii_trim(words.dictionary, OUTSIDE).dictionary_encode()
    chunk = names.indices.to_numpy().astype(np.int64)[words.indices.to_numpy()]
    size = max(1, len(names.dictionary))
    document = np.repeat(np.arange(len(texts)), np.diff(places))
    pairs, n = np.unique(document * size + chunk, return_counts=True)
    document, chunk = pairs // size, pairs % size
    order = np.argsort(group[document] * size + chunk, kind="stable")
    document, chunk, n = document[order], chunk[order], n[order]
    key = group[document] * size + chunk
    begin = np.flatnonzero(np.diff(key, prepend=-1))
    end = np.append(begin[1:], len(key))
    total = np.add.reduceat(n, begin) if len(begin) else n
    mixed = pc.match_substring_regex(names.dictionary, r"[\x00-\x40\x5B-\x60\x7B-\x7F]")
    at = pa.array(chunk[begin])
    return group[document[begin]], [names.dictionary.take(at), mixed.take(at), *map(pa.array, (total, end - begin, rows[document[begin]], rows[document[end - 1]]))]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + SLICE_BYTES, "right")))
            part = batch.slice(first, last - first)
            lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            group, counts = _counted(part.column("text"), group, part.column("row").to_numpy())
            yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))), *counts],
                                             names=["lang", "source", "chunk", "mixed", "n", "documents", "first", "last"])
            first = last


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each source, and all sources of its language, have each term that is in enough of the language's documents.

    Columns: lang, source, term, n and lang_n.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")), F.monotonically_increasing_id().alias("row"))
    keys = ["chunk", "lang"]  # text first, which sorts fastest
    # Tasks send each chunk of a source about once already, so counts are not combined again before they move.
    # Chunks of digits and signs alone are empty once trimmed, and hold no term.
    uses = (texts.mapInArrow(_chunks, CHUNKS).filter("chunk != ''").repartition(*keys).groupBy(*keys, "mixed", "source")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.min("first").alias("first"), F.max("last").alias("last")))
    over = lambda total: total.over(Window.partitionBy(*keys))
    chunks = write_new_table(uses.withColumns({"lang_n": over(F.sum("n")), "documents": over(F.sum("documents")), "first": over(F.min("first")), "last": over(F.max("last"))}), "chunk_counts")

    mixed = chunks.filter("mixed")
    terms = mixed.select("chunk").distinct().select("chunk", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term"))
    parts = mixed.join(terms, "chunk").drop("chunk", "mixed")
    whole = chunks.filter("NOT mixed").drop("mixed").withColumnRenamed("chunk", "term")  # its own only term
    shared = parts.select("term").distinct()
    counts = whole.filter(F.col("documents") >= MIN_DOCUMENTS).join(shared, "term", "left_anti").select("lang", "source", "term", "n", "lang_n")
    # Other terms are in several chunks, some of which may be in the same document.
    several = whole.join(shared, "term", "left_semi").unionByName(parts)
    sums = several.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).withColumn("lang_n", F.sum("n").over(Window.partitionBy("term", "lang")))
    holders = F.when(F.col("documents") < MIN_DOCUMENTS, F.array("first", "last")).otherwise(F.array(F.lit(None).cast("long")))
    enough = (F.max("documents") >= MIN_DOCUMENTS) | (F.count_distinct("document") >= MIN_DOCUMENTS)
    kept = several.select("lang", "term", "documents", F.explode(holders).alias("document")).groupBy("lang", "term").agg(enough.alias("kept")).filter("kept").drop("kept")
    return write_new_table(counts.unionByName(sums.join(kept, ["term", "lang"])), "term_counts")


def _part(n: Column, total: Column, terms: Column) -> Column:
    """The share of a term with ``n`` occurrences among ``total``, as a whole number; every term counts once more."""
    short = F.call_function("div", (F.least(n, F.lit(PARTS)) + 1) * PARTS, total + terms)
    long = F.call_function("div", (n.cast("decimal(19,0)") + 1) * F.lit(PARTS).cast("decimal(10,0)"), (total + terms).cast("decimal(19,0)"))
    return F.when(n < PARTS, short).otherwise(long) + 1


def _gap(p: Column | str, q: Column | str) -> Column:
    """How far ``p`` is from ``q``, in parts of ``q``."""
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their rank in each source: by value, largest first, then by item."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def _pairs(used: DataFrame, sources: DataFrame) -> DataFrame:
    """Every source beside every other of its language, with the gaps of all terms added up.

    Most sources lack most terms. Gaps are therefore first added up as if the other
    source had none of a source's terms, and corrected for the terms that both have.
    """
    other = sources.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    pairs = sources.join(other, "lang").filter("source != item")
    apart = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * _gap("none", "other_none"), F.lit(0)).alias("value"))
    # Terms that a source has equally often have equal gaps.
    alike = used.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("n")).join(other, "lang").filter("source != item")
    single = lambda ends, value, base: alike.select("lang", *ends, (F.col("n") * (value - base)).alias("value"))
    first = single(["source", "item"], _gap("p", "other_none"), _gap("none", "other_none"))
    second = single([F.col("item").alias("source"), F.col("source").alias("item")], _gap("other_none", "p"), _gap("other_none", "none"))
    beside = used.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("none").alias("other_none"))
    excess = lambda p, q, none, other_none: F.sum(_gap(p, q) - _gap(p, other_none) - _gap(none, q) + _gap(none, other_none))
    both = used.join(beside, ["term", "lang"]).filter("source < item").groupBy("lang", "source", "item").agg(
        excess("p", "q", "none", "other_none").alias("there"), excess("q", "p", "other_none", "none").alias("back"))
    there, back = both.select("lang", "source", "item", "there"), both.select("lang", "item", "source", "back")
    return reduce(DataFrame.union, [apart, first, second, there, back]).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, top: int = TOP) -> DataFrame:
    """How far each source's words are from those of the other sources of its language, and the terms that stand out.

    ``docs`` has text, lang and source; null counts as empty in each, and every row
    as a document. Terms are runs of ASCII letters and other characters beyond
    ASCII, with A to Z as small letters. A language keeps the terms that at least
    three of its documents hold. Each source gives every kept term a share, and the
    gap between two shares is their squared difference over the second.

    Returns lang, source, part, item, value and rank. Part ``pair`` has the sum of
    all terms' gaps to each other source, 0 in a language without terms; part
    ``term`` has the ``top`` terms with the largest gaps to the whole language among
    those that the source has more often.
    """
    counts = term_counts(docs)
    languages = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    sources = write_new_table(groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").select(
        "lang", "source", "lang_total", F.coalesce("total", F.lit(0)).alias("total"), "terms", _part(F.lit(0), F.coalesce("total", F.lit(0)), F.col("terms")).alias("none")), "sources")
    share = lambda n, total: _part(F.col(n), F.col(total), F.col("terms"))
    used = counts.join(sources, ["lang", "source"]).select("lang", "source", "term", "none", share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))
    used = write_new_table(used, "term_shares")
    terms = _ranked(used.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value"))).filter(F.col("rank") <= top)
    pairs = _ranked(_pairs(used.drop("q"), sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    return pairs.unionByName(terms)
