"""Gaps between the words of sources against a plain version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tablelab.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows: list[tuple], top: int) -> set[tuple]:
    """Every term of every text, counted one by one."""
    used, holders, names = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall((text or "").translate(SMALL))
        names[lang or ""].add(source or "")
        used[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = set()
    for lang, sources in names.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 1) // total for t in kept}

        gap = lambda p, q: (p - q) ** 2 // q
        whole = shares(sum((used[lang, s] for s in sources), Counter()))
        of = {s: shares(used[lang, s]) for s in sources}
        for source, p in of.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), other.encode()) for other, q in of.items() if other != source]
            terms = [(-gap(p[t], whole[t]), t.encode()) for t in kept if used[lang, source][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


def check(spark, rows: list[tuple], top: int = 200, parts: int = 5) -> None:
    found = [tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(parts), top).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows, top)


def test_matches_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SLICE_BYTES", 500)
    made = random.Random(4)
    # Made-up words, some in several chunks and some repeated inside one.
    words = [f"{made.choice(['the', 'harbour', 'Zoë', 'été', 'co', 'x' * i])}{made.choice(['', ',', '-harbour', '.', '/the/the', '1', chr(0xA0), '漢字', 'ÉA'])}" for i in range(120)]
    text = lambda: made.choice([" ", "\n", "\t", "\x0b"]).join(made.choices(words, [1 / (i + 1) for i in range(len(words))], k=made.randrange(60)))
    rows = [(i, text(), made.choice(["en", "en", "de", None]), made.choice(["a", "a", "a", "b", "c", "", None, "é"]), 1, "t") for i in range(300)]
    check(spark, rows)
    check(spark, rows, top=3, parts=1)


def test_documents_are_counted_once_for_each_term(spark):
    # "rare" is in two documents, through three chunks; "seen" is in three, through three.
    rows = [(1, "rare-a rare-b", "en", "s"), (2, "rare", "en", "t"), (3, "seen-a", "en", "s"), (4, "seen-b Seen", "en", "t"), (5, "(seen)", "en", "t")]
    rows = [(*r, None, None) for r in rows]
    kept = {r.term for r in divergence.term_counts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {"seen"}
    check(spark, rows)


def test_numbers_and_signs_are_no_terms(spark):
    rows = [(i, f"{'12 ' * i} - the (!) harbour" + " the" * (i % 3), "en", "st"[i % 2], None, None) for i in range(8)]
    assert {r.term for r in divergence.term_counts(spark.createDataFrame(rows, SCHEMA)).collect()} == {"the", "harbour"}
    check(spark, rows)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (2, "", "en", "a"), (3, "12 34 !", "en", "b"), (4, "x" * 300_000, "de", "a"), (5, "x" * 300_000, "de", "b"), (None, "x" * 300_000 + "\x00y", "de", None)]
    check(spark, [(*r, None, None) for r in rows])
    check(spark, [(*r, None, None) for r in rows] * 3)
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_very_frequent_terms_are_exact(spark):
    from pyspark.sql import functions as F

    for n, total in ((5, 10), (999_999_999, 10**12), (10**9, 10**12), (10**15, 10**16 + 7)):
        found = spark.range(1).select(divergence._part(F.lit(n).cast("long"), F.lit(total).cast("long"), F.lit(3).cast("long"))).first()[0]
        assert found == 1 + 10**9 * (n + 1) // (total + 3)
