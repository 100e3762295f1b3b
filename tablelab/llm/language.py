"""Language identification by multilingual mixture inference.

A language is known by how often each three-byte sequence occurs in its words.
A document may mix languages: expectation-maximisation estimates the share of
its words that each one wrote, and a language stays in the document's set only
if it raises the likelihood by more than a penalty that grows with the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.batches import keep_texts, map_texts, text_slices

UNKNOWN = "und"
#: Documents with a known language that one fit takes at most.
FIT_ROWS = 100_000
BUCKETS = 1 << 16
STEPS = 12
#: Share of words that any language may have written by chance: names, quotations, slips.
NOISE = 1e-3
#: Times half the logarithm of the word count that each further language must gain.
PENALTY = 2.0
#: Share of its words that a document's main language must have written for the document to be of clear language.
LEAST_SHARE = 0.5


def _letters() -> np.ndarray:
    """Bytes of letters, lower case; all other ASCII characters are white space."""
    table = np.full(256, 32, np.uint8)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


LETTERS = _letters()


def sequences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For slices of the texts: a bucket per letter with its neighbours, where words begin among them, each word's text, and the number of texts.

    A word's sequences reach to the white space on both of its sides, never into other words.
    """
    spaced = pc.binary_join_element_wise(pa.scalar(" "), pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), "")
    for data, ends in text_slices(spaced):
        chars = np.append(LETTERS[data], np.uint8(32)).astype(np.uint32)
        at = np.flatnonzero(chars[:-1] != 32)
        code = chars[at - 1] | (chars[at] << np.uint32(8)) | (chars[at + 1] << np.uint32(16))
        first = np.flatnonzero(chars[at - 1] == 32)
        yield (code * np.uint32(2654435761)) >> np.uint32(16), first, np.searchsorted(ends, at[first], "right"), len(ends)


@dataclass
class LanguageModel:
    names: list[str]
    logs: np.ndarray  # BUCKETS x languages

    def mixtures(self, texts: pa.Array) -> np.ndarray:
        """The share of every language in each text; rows of texts without words are zero."""
        parts = [_mixtures(np.add.reduceat(self.logs[codes], first, axis=0) if len(first) else np.zeros((0, len(self.names))), owner, n)
                 for codes, first, owner, n in sequences(texts)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.names)))


def _sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(owner, row, n) for row in values])


def _estimate(odds: np.ndarray, owner: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages by expectation-maximisation, and the log-likelihood they reach."""
    n = allowed.shape[1]
    words = np.bincount(owner, minlength=n)
    shares = allowed / allowed.sum(0)
    for _ in range(STEPS):
        joint = odds * np.repeat(shares, words, axis=1)
        joint /= joint.sum(0)
        shares = _sums(joint, owner, n) / words
    return shares, np.bincount(owner, np.log((odds * np.repeat(shares, words, axis=1)).sum(0)), n)


def _mixtures(logs: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Shares, one row per text; ``logs`` has a row per word, in the order of the texts."""
    odds = np.exp((logs - logs.max(1, keepdims=True)).T.astype(np.float64)) * (1 - NOISE) + NOISE
    size = len(odds)
    words = np.bincount(owner, minlength=n)
    cost = PENALTY * np.log(np.maximum(words, 2)) / 2
    alone = _sums(np.log(odds), owner, n)
    shares = np.eye(size)[alone.argmax(0)] * (words > 0)[:, None]
    best = alone.max(0) - cost
    # No set can be likelier than the best language of every word, whose odds are 1; that settles most texts.
    unsettled = np.flatnonzero((-2 * cost > best) & (words > 0))
    if not len(unsettled) or size < 2:
        return shares
    place = np.full(n, -1)
    place[unsettled] = np.arange(len(unsettled))
    mine = place[owner] >= 0
    odds, owner, cost = odds[:, mine], place[owner[mine]], cost[unsettled]
    allowed = np.ones((size, len(unsettled)))
    for languages in range(size, 1, -1):
        current, likelihood = _estimate(odds, owner, allowed)
        value = likelihood - languages * cost
        better = value > best[unsettled]
        shares[unsettled[better]] = current.T[better]
        best[unsettled[better]] = value[better]
        # The language with the smallest share leaves the set, unless no smaller set can still win.
        allowed[np.where(allowed > 0, current, np.inf).argmin(0), np.arange(len(unsettled))] = 0
        left = np.flatnonzero(likelihood - 2 * cost > best[unsettled])
        place = np.full(len(unsettled), -1)
        place[left] = np.arange(len(left))
        mine = place[owner] >= 0
        odds, owner, cost, unsettled, allowed = odds[:, mine], place[owner[mine]], cost[left], unsettled[left], allowed[:, left]
        if not len(left):
            break
    return shares


def _sample(known: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows at most, the same on every run: all rows of rare languages, and equally many of each of the others."""
    sizes = sorted((r["count"], r["lang"]) for r in known.groupBy("lang").count().collect())
    left = limit
    for k, (n, _) in enumerate(sizes):
        most = left / (len(sizes) - k)
        if n > most:
            steps = 1 << 52  # fine enough for a language of any size
            shares = F.create_map(*(F.lit(x) for size, lang in sizes[k:] for x in (lang, int(most / size * steps))))
            return known.filter(F.pmod(F.xxhash64(F.lit(7), "doc_id", "text"), F.lit(steps)) < F.coalesce(shares[F.col("lang")], F.lit(steps)))
        left -= n
    return known


def fit(docs: DataFrame, limit: int = FIT_ROWS) -> LanguageModel:
    """Count sequences by ``lang`` over a bounded sample of the documents that have one, with every language in it."""
    known = _sample(docs.filter(F.col("lang").isNotNull()).select("doc_id", F.col("lang").cast("string").alias("lang"), "text"), limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                mine = found.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for codes, _, _, _ in sequences(batch.filter(pc.equal(batch.column("lang"), lang)).column("text")):
                    mine += np.bincount(codes, minlength=BUCKETS)
        for lang, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], names=["lang", "bucket", "n"])

    table = (known.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((BUCKETS, len(names)), 0.5)
    column = np.array([names.index(x) for x in table.column("lang").to_pylist()], int)
    counts[table.column("bucket").to_numpy(), column] += table.column("n").to_numpy()
    return LanguageModel(names, np.log(counts / counts.sum(0)).astype(np.float32))


def _has_letter(texts: pa.Array) -> np.ndarray:
    plain = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False).to_numpy(zero_copy_only=False).copy()
    for i in np.flatnonzero(~plain):
        plain[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
    return plain


def _named(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The main language of each text and its share of the words."""
    if not model.names:
        return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    shares = model.mixtures(texts)
    known = _has_letter(texts) & (shares.sum(1) > 0)
    names = np.array(model.names, object)[shares.argmax(1)]
    return np.where(known, names, UNKNOWN), np.where(known, shares.max(1), 0.0).clip(0, 1)


def languages(docs: DataFrame, held_out: Column, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The main language of every document and its share of the words.

    ``docs`` has doc_id, text and lang. Rows for which ``held_out``, an
    expression on doc_id, is true are never learnt from, nor are rows without a
    lang. A null text, one without letters, and every text when no language is
    known, get UNKNOWN and a score of 0. Ties go to the language first in order.
    """
    model = fit(docs.filter(~held_out), fit_rows)
    named = map_texts(docs, "lang_pred string, score double", lambda texts: [pa.array(x) for x in _named(model, texts)])
    return named.withColumn("held_out", held_out)


def keep_clear_language(docs: DataFrame, least: float = LEAST_SHARE, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The documents, with all their columns, of which one known language wrote at least the ``least`` share.

    Null and empty texts, and others without a letter, go; texts count whole,
    however long they are. If no document has a language to learn from, all texts
    with a letter stay.
    """
    model = fit(docs, fit_rows)

    def clear(texts: pa.Array) -> np.ndarray:
        return _named(model, texts)[1] >= least if model.names else _has_letter(texts)

    return keep_texts(docs, clear)
