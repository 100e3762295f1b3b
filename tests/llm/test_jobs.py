"""The document jobs over whole tables, against plain single-machine versions."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.dataset as ds
import pytest
import xxhash
from tokenizers import Tokenizer

from tablelab.llm import quality_trees, queries
from tablelab.llm.batches import remainder
from tablelab.llm.tokens import tokenizer_file
from tests.conftest import data_root

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request) -> str:
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def docs(folder) -> dict[int, dict]:
    return {r["doc_id"]: r for r in ds.dataset(f"{folder}/documents.parquet").to_table().to_pylist()}


@pytest.fixture(scope="module")
def labels(folder) -> dict[int, dict]:
    return {r["doc_id"]: r for r in ds.dataset(f"{folder}/labels.parquet").to_table().to_pylist()}


def rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def part(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


def ranked(scores: list[float], labels: list[int]) -> float:
    """The chance that a document with label 1 scores above one with label 0."""
    good, bad = ([s for s, y in zip(scores, labels) if y == k] for k in (1, 0))
    return float(np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad]))


@pytest.mark.parametrize("job,label,parts,out,least", [
    (queries.quality_scores, "quality", 3, 1, 0.97), (queries.toxicity_scores, "toxic", 5, 0, 0.9)])
def test_scores_rank_held_out_labels(spark, folder, docs, labels, job, label, parts, out, least):
    found = rows(job(spark, folder))
    assert sorted(r["doc_id"] for r in found) == sorted(docs)
    assert all(r["held_out"] == (part(r["doc_id"], parts) == out) and 0 <= r["score"] <= 1 for r in found)
    assert all(r["predicted"] == (r["score"] >= 0.5) for r in found)
    held = [r for r in found if r["held_out"] and labels.get(r["doc_id"], {}).get(label) is not None]
    assert ranked([r["score"] for r in held], [labels[r["doc_id"]][label] for r in held]) >= least


def test_languages_of_held_out_documents(spark, folder, docs):
    found = rows(queries.document_languages(spark, folder))
    assert sorted(r["doc_id"] for r in found) == sorted(docs)
    for r in found:
        text = docs[r["doc_id"]]["text"]
        assert (r["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
    held = [r for r in found if r["held_out"] and docs[r["doc_id"]]["lang"] and docs[r["doc_id"]]["text"]]
    assert np.mean([r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in held]) >= 0.98


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, seen, repeated, covered = WORD.findall(text), set(), 0, set()
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    for i in range(len(words) - 4):
        if windows[tuple(words[i:i + 5])] > 1:
            covered.update(range(i, i + 5))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_quality_rules_count_like_a_plain_version(spark, folder, docs, labels):
    found = rows(queries.quality_verdicts(spark, folder))
    assert sorted(r["doc_id"] for r in found) == sorted(docs)
    for r in found:
        counts = plain_counts(docs[r["doc_id"]]["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r["base_failed"] and r["kept"])
    judged = [(r["kept"], labels[r["doc_id"]]["quality"]) for r in found if not r["base_failed"] and labels.get(r["doc_id"], {}).get("quality") is not None]
    assert np.mean([kept == (quality == 1) for kept, quality in judged]) >= 0.98


def test_quality_verdicts_on_labels_not_learnt_from(spark):
    where = f"{data_root()}/sf0.01"
    docs, labels = (spark.read.parquet(f"{where}/{t}.parquet") for t in ("documents", "labels"))
    found = quality_trees.quality_verdicts(docs, labels.filter(remainder(3) != 1)).join(labels.filter(remainder(3) == 1), "doc_id")
    judged = [(r["kept"], r["quality"]) for r in rows(found.filter("NOT base_failed AND quality IS NOT NULL"))]
    assert len(judged) > 100 and np.mean([kept == (quality == 1) for kept, quality in judged]) >= 0.95


def test_edit_fingerprints(spark, folder, docs):
    found = {r["doc_id"]: r for r in rows(queries.edit_fingerprints(spark, folder))}
    order = sorted(docs, reverse=True)
    assert sorted(found) == sorted(docs)
    by_text = defaultdict(set)
    for a, b in zip(order, order[1:] + order[:1]):
        text, other = docs[a]["text"] or "", docs[b]["text"] or ""
        half = len(text) // 2
        changed = text[:len(text) - half] + other[:half]
        assert found[a]["n_chars"] == len(text)
        assert found[a]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        by_text[text].add(found[a]["fingerprint"])
        by_text[changed].add(found[a]["edited_fingerprint"])
    assert all(len(x) == 1 for x in by_text.values())
    long = [r for r in found.values() if r["n_chars"] > 500]
    assert np.mean([r["near_edited"] > r["near_next"] for r in long]) > 0.98
    assert 0.4 < np.mean([r["near_edited"] for r in long]) < 0.6


def test_mix_meets_the_targets(spark, folder, docs):
    found = rows(queries.mixed_sources(spark, folder))
    assert sorted(r["doc_id"] for r in found) == sorted(docs)
    assert found == rows(queries.mixed_sources(spark, folder)) or sorted(map(str, found)) == sorted(map(str, rows(queries.mixed_sources(spark, folder))))
    sizes, taken, largest, target = Counter(), Counter(), Counter(), {}
    for r in found:
        source = docs[r["doc_id"]]["source"]
        assert r["size"] == len(WORD.findall(docs[r["doc_id"]]["text"] or "")) and 0 <= r["taken"] <= 2 * r["size"]
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        largest[source] = max(largest[source], r["size"])
        target[source] = r["target"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:  # reshare the excess by weight until nobody is above the limit
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        plain = {s: 2 * sizes[s] if s in full else rest * weights[s] / sum(weights[x] for x in order if x not in full) for s in order}
        above = {s for s in order if plain[s] > 2 * sizes[s]}
        if not above:
            break
        full |= above
    for s in order:
        assert target[s] == pytest.approx(plain[s])
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1


def plain_simhash(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, folder, docs):
    found = rows(queries.near_duplicates(spark, folder))
    assert sorted(r["doc_id"] for r in found) == sorted(docs)
    prints = {d: plain_simhash(r["text"]) for d, r in docs.items()}
    root = {d: d for d in docs}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    order = sorted(docs)
    for i, a in enumerate(order):
        for b in order[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    for r in found:
        assert r["fingerprint"] == f"{prints[r['doc_id']]:016x}"
        assert r["component_id"] == top(r["doc_id"])


@pytest.fixture(scope="module")
def ids(docs) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.VOCABULARY))
    return {d: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids for d, r in docs.items()}


def digest(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_token_once(spark, folder, ids):
    found = rows(queries.packed_documents(spark, folder))
    sequences, pieces = defaultdict(list), defaultdict(dict)
    for r in found:
        assert r["ids_crc32"] == digest([*ids[r["doc_id"]], 1][r["start"]:r["start"] + r["length"]])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]][r["piece"]] = r
    for d, own in ids.items():
        assert sorted(pieces[d]) == list(range(-(-(len(own) + 1) // 4096)))
        assert all(p["start"] == 4096 * k for k, p in pieces[d].items())
        assert sum(p["length"] for p in pieces[d].values()) == len(own) + 1
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    least = -(-sum(len(own) + 1 for own in ids.values()) // 4096)
    assert len(sequences) <= least * 1.02 + 1


def test_token_files_round_trip(spark, folder, ids):
    found = {r["doc_id"]: r for r in rows(queries.token_digests(spark, folder))}
    assert sorted(found) == sorted(ids)
    start = 0
    for d in sorted(ids):
        own = [*ids[d], 2]
        assert (found[d]["start"], found[d]["n_tokens"], found[d]["ids_crc32"]) == (start, len(own), digest(own))
        start += len(own)


def test_licences_of_plain_notices(spark, folder, docs):
    notices = {"Released under the MIT License.": "MIT", "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
               "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0", "All rights reserved.": "all-rights-reserved"}
    for r in rows(queries.document_licences(spark, folder)):
        want = {notices[line] for line in (docs[r["doc_id"]]["text"] or "").split("\n") if line in notices}
        assert set(r["licences"]) == want and (r["licence"] in want if want else r["licence"] is None)
