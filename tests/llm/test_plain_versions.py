"""Models and fingerprints against plain versions that treat one text at a time. All texts are made up for the test."""

from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tablelab.llm import additive, fingerprints, language
from tablelab.llm.textstats import mix


def name(number: int) -> int:
    return int(mix(np.array([number % 2 ** 64], np.uint64))[0])


def toss(a: int, b: int, bits: int) -> int:
    place = next((i for i in range(bits) if (a ^ b) >> i & 1), None)
    return 2 * bits if place is None else 2 * place + (a >> place & 1)


def phrases(symbols: list[int], level: int) -> list[int]:
    """One level of parsing of one text."""
    runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
    names = [int(fingerprints.BYTES[s]) if level == 1 else s for s, _ in runs]
    names = [name(x + n) if n > 1 else x for x, (_, n) in zip(names, runs)]
    short, bits = [s % 2 ** 32 for s, _ in runs], 8 if level == 1 else 32
    labels = [0] + [toss(a, b, bits) for b, a in zip(short, short[1:])]
    for _ in range(2):
        labels = [0] + [toss(a, b, 8) for b, a in zip(labels, labels[1:])]
    after = [*labels[1:], 0]
    cuts = [0] + [i for i in range(2, len(labels)) if labels[i - 1] < labels[i] >= after[i]]
    made = []
    for begin, end in zip(cuts, [*cuts[1:], len(names)]):
        made.append(name(sum(x * int(fingerprints.PLACES[i % 64]) for i, x in enumerate(names[begin:end]))))
    return made


def plain_fingerprint(text: str) -> list[int]:
    symbols, least = list(text.encode()), {}
    for level in (1, 2, 3, 4):
        symbols = phrases(symbols, level) if symbols else []
        for x in symbols if level > 1 else []:
            slot = x % 32 + 32 * (level == 4)
            least[slot] = min(x, least.get(slot, x))
    return [(least[slot] >> 8) % 65535 + 1 if slot in least else 0 for slot in range(fingerprints.SLOTS)]


def test_fingerprints_do_not_depend_on_neighbours():
    made = random.Random(3)
    texts = ["", "a", "aa", "ab", "aaaaab", "é漢字", *("".join(made.choices("abcdefgh  é漢", k=made.randrange(1, 400))) for _ in range(60))]
    want = [plain_fingerprint(t) for t in texts]
    assert fingerprints.fingerprints(pa.array(texts)).tolist() == want
    assert [fingerprints.fingerprints(pa.array([t]))[0].tolist() for t in texts] == want


def test_long_unrelated_texts_stay_apart():
    made = random.Random(4)
    words = ["".join(made.choices("abcdefghijklmnop", k=made.randrange(2, 9))) for _ in range(2_000)]
    texts = [" ".join(made.choices(words, k=18_000)) for _ in range(8)]
    own = fingerprints.fingerprints(pa.array(texts))
    changed = fingerprints.fingerprints(pa.array([fingerprints.edited(a, b) for a, b in zip(texts, texts[1:])]))
    assert fingerprints.likeness(own[:-1], own[1:]).mean() < 0.2
    assert 0.4 < fingerprints.likeness(own[:-1], changed).mean() < 0.6


def test_tables_are_added_up():
    made = np.random.default_rng(2)
    features = made.normal(size=(3_000, 4)).round(1)
    rule = features[:, 0] + features[:, 1] * features[:, 2]
    label = (rule + made.normal(size=3_000) / 2 > 0).astype(float)
    model = additive.fit(features[:2_000], label[:2_000])
    place = lambda borders, x: sum(b <= x for b in borders)
    for row, score in zip(features[:100], model.score(features[:100])):
        total = model.base + sum(table[place(borders, x)] for borders, table, x in zip(model.borders, model.tables, row))
        total += sum(table[place(model.pair_borders[a], row[a]), place(model.pair_borders[b], row[b])] for (a, b), table in zip(model.pairs, model.pair_tables))
        assert score == pytest.approx(1 / (1 + np.exp(-total)))
    assert set(model.pairs[0]) == {1, 2}  # the two that act together
    right = lambda positive: (positive[2_000:] == label[2_000:]).mean()
    found, best = right(model.score(features) >= 0.5), right(rule > 0)  # the labels' noise limits even the rule behind them
    model.pairs = []
    assert found > best - 0.05 and found > right(model.score(features) >= 0.5) + 0.05


@pytest.fixture(scope="module")
def speakers(spark) -> tuple[language.LanguageModel, dict[str, list[str]]]:
    """A model of three invented languages, with their words."""
    made = random.Random(5)
    words = {lang: ["".join(made.choices(letters, k=made.randrange(3, 9))) for _ in range(300)]
             for lang, letters in {"xa": "abdegiklmno", "xb": "aefhorstuvw", "xc": "bcegnpqrxyz"}.items()}
    rows = [(i, lang, " ".join(made.choices(words[lang], k=80))) for i, lang in enumerate([*words] * 60)]
    return language.fit(spark.createDataFrame(rows, "doc_id long, lang string, text string")), words


@pytest.mark.parametrize("counts", [(200, 0, 0), (0, 5, 0), (150, 50, 0), (60, 0, 140), (100, 60, 40)])
def test_shares_are_those_of_the_words(speakers, counts):
    model, words = speakers
    made = random.Random(8)
    texts = []
    for _ in range(20):
        text = [w for lang, n in zip(words, counts) for w in made.choices(words[lang], k=n)]
        made.shuffle(text)
        texts.append(" ".join(text))
    want = np.array(counts) / sum(counts)
    found = model.mixtures(pa.array(texts))
    assert np.abs(found - want).max() < 0.03
    assert ((found > 0) == (want > 0)).all()  # no language is in the set by chance
    assert np.allclose(np.concatenate([model.mixtures(pa.array([t])) for t in texts]), found)
