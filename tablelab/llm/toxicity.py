"""Toxicity: a weighted lexicon found by an Aho-Corasick automaton.

Texts are folded first, so look-alike letters and digits or signs put for letters
do not hide a word. Entries are beginnings of words, or short whole words. The
longest entry at a place counts, so an exception is a longer phrase that weighs nothing. Entries and
weights are learnt from labelled documents, beside a short stated list.
"""

from __future__ import annotations

import functools
import math
import re
import unicodedata
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tablelab.llm.additive import sigmoid
from tablelab.llm.batches import labelled, map_texts

#: Labelled documents that one fit takes at most.
FIT_ROWS = 12_000
#: Letters of a beginning, least and most, and how many entries are learnt at most.
SHORTEST, LONGEST, ENTRIES = 4, 12, 2_000
#: Letters of the shortest whole word that can be an entry.
SHORTEST_WORD = 2
#: A learnt entry stands in toxic documents at least e^LEAST_WEIGHT times as often as in others.
LEAST_WEIGHT = 1.5

#: Words that insult, with the weight they have before anything is learnt.
STATED = dict.fromkeys(("idiot", "moron", "stupid", "pathetic", "worthless", "scum", "loser", "disgusting", "bastard", "bitch"), 3.0)
#: Phrases in which such a word, or one that is likely to be learnt, is harmless.
EXCEPTIONS = (
    "trash can", "trash bin", "trash collect", "trash bag", "clown fish", "clownfish", "circus clown", "pond scum",
    "idiot proof", "loser bracket", "losers bracket", "stupidly simple", "sympathetic", "moronic acid",
)

#: Look-alikes of Latin letters: Cyrillic, Greek, and digits or signs put for letters. l, i and 1 stand for each other, so all become i.
LOOKALIKES = dict(zip(
    "аеорсхуіѕјԁһмткԛԝӏѵгпь" "АВЕЗКМНОРСТХУІЅЈӀ" "αβγεικνορτυχωηϲϳ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "0123456789@" "lLIıɩɑɡ",
    "aeopcxyisjdhmtkqwivrnb" "abeekmhopctxyisji" "abyeikvoptuxwncj" "abezhikmnoptyx" "oizeasgtbga" "iiiiiag", strict=True))
#: Signs that stand for a letter only where a letter follows; elsewhere they are marks.
SIGNS = {"$": "s", "!": "i", "|": "i", "+": "t", "€": "e"}
FOLD = (
    {ord(c): " " for c in "\t\n\v\f\r\"#%&()*,./:;<=>?[\\]^_`{}~«»“”„…–—"}
    | {ord(a): b for a, b in LOOKALIKES.items()}
    | dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF, *range(0x300, 0x370)))  # invisible characters and accents
)
LETTERS, SPACES = str.maketrans(SIGNS), str.maketrans(dict.fromkeys(SIGNS, " "))
SIGN_IN_WORD = re.compile(r"[$!|+€](?=[^\W\d_])")
NUMBER = re.compile(r"(?<![\w@])[0-9]+(?!\w)")


def _readings(word: str) -> str:
    """A word with its signs as letters, then what follows each sign as a word of its own."""
    if not SIGN_IN_WORD.search(word):
        return word
    word = word.rstrip("".join(SIGNS))
    return " ".join([word.translate(LETTERS), *word.translate(SPACES).split()[not word.startswith(tuple(SIGNS)):]])


def fold(text: str | None) -> str:
    """Lower case, look-alikes put back, marks left out, and a space before and after every word. Numbers are no words in disguise."""
    text = NUMBER.sub("0", text or "")
    folded = (text if text.isascii() else unicodedata.normalize("NFKD", text)).translate(FOLD).lower()
    if SIGN_IN_WORD.search(folded):
        folded = " ".join(map(_readings, folded.split()))
    return f" {'  '.join(folded.translate(SPACES).split())} "


@dataclass
class Lexicon:
    #: By folded beginning of a word; an entry that ends in a space is a whole word.
    weights: dict[str, float]
    #: Constant and factors of the two measures, for the logistic score.
    score_weights: np.ndarray

    @functools.cached_property
    def automaton(self) -> ahocorasick.Automaton:
        made = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            made.add_word(" " + entry, weight)
        for phrase in EXCEPTIONS:
            made.add_word(fold(phrase)[:-1], 0.0)
        made.make_automaton()
        return made

    def measures(self, texts: list[str | None]) -> np.ndarray:
        """Per text: a constant, the weight found, and that weight for each hundred words, both as logarithms."""
        rows = []
        for text in texts:
            folded = fold(text)
            found = sum(weight for _, weight in self.automaton.iter_long(folded))
            rows.append((1.0, math.log1p(found), math.log1p(100 * found / (1 + folded.count(" ") // 2))))
        return np.array(rows).reshape(-1, 3)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(self.measures(texts) @ self.score_weights)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "score_weights": self.score_weights}


def _beginnings(words: Counter[str], among: dict[str, int] | None = None) -> Counter[str]:
    """Counts of words summed by their first SHORTEST to LONGEST letters."""
    found: Counter[str] = Counter()
    for word, n in words.items():
        for k in range(SHORTEST, min(len(word), LONGEST) + 1):
            if among is None or word[:k] in among:
                found[word[:k]] += n
    return found


def learn_entries(texts: list[str | None], toxic: np.ndarray) -> dict[str, float]:
    """Beginnings of words that toxic documents use far more often than others, with their log ratio.

    In toxic documents a word counts once for each different word before it, so
    that copies of one document don't make all of its words look toxic. Words too
    short for a beginning are entries as a whole. Most of them are common, so they
    count at most once for each document.
    """
    many, few = int(toxic.sum()), int((toxic == 0).sum())
    if not many or not few:
        return {}
    places: set[tuple[str, str]] = set()
    clean: Counter[str] = Counter()
    holders: Counter[str] = Counter()
    for text, y in zip(texts, toxic):
        words = fold(text).split()
        (holders if y else clean).update(set(words))
        if y:
            places.update(zip(["", *words], words))
    used = Counter(w for _, w in places)
    short = {w + " ": min(n, holders[w]) for w, n in used.items() if SHORTEST_WORD <= len(w) < SHORTEST}
    inside = {b: n for b, n in (_beginnings(used) | short).items() if n >= max(3, many // 100)}
    outside = _beginnings(clean, inside) | Counter({w: clean[w[:-1]] for w in short})
    weight = {b: math.log((n / (many + 1)) / ((outside[b] + 0.5) / (few + 1))) for b, n in inside.items()}
    kept: dict[str, float] = {}
    for entry in sorted((b for b, w in weight.items() if w >= LEAST_WEIGHT), key=lambda b: (-weight[b] * math.sqrt(inside[b]), len(b), b)):
        # An entry whose beginning is in already, with about its weight or more, tells nothing new.
        if not any(kept.get(entry[:k], 0) >= weight[entry] - 0.5 for k in range(SHORTEST, len(entry))):
            kept[entry] = round(weight[entry], 4)
            if len(kept) == ENTRIES:
                break
    return kept


def fit(texts: list[str | None], toxic: np.ndarray) -> Lexicon:
    """Learn the entries, then how much their weight in a text tells. Without labels of both kinds a stated scale is used.

    The rarer kind weighs more, by the square root of how much rarer it is, so that
    toxic texts still reach 0.5 where only one in a hundred is toxic.
    """
    lexicon = Lexicon({fold(word).strip(): weight for word, weight in STATED.items()} | learn_entries(texts, toxic), np.array([-4.0, 2.0, 1.0]))
    if len(np.unique(toxic)) == 2:
        x, y, b = lexicon.measures(texts), toxic.astype(float), np.zeros(3)
        weight = np.sqrt(np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())))
        for _ in range(25):  # Newton steps with a small ridge
            p = sigmoid(x @ b)
            b = b + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (weight * (y - p)) - 0.1 * b)
        lexicon.score_weights = b
    return lexicon


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score every document from 0 to 1; higher means that label toxic = 1 is likelier.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. Rows for which
    ``held_out``, an expression on doc_id, is true are never learnt from. Null
    and empty texts score as texts in which nothing was found. Repeated rows
    score alike.
    """
    known = labelled(docs.filter(~held_out), labels, "toxic", fit_rows).toArrow().sort_by("doc_id")
    lexicon = fit(known.column("text").to_pylist(), known.column("label").to_numpy())

    def score(texts: pa.Array) -> list[np.ndarray]:
        values = lexicon.score(texts.to_pylist())
        return [values, (values >= 0.5).astype(np.int32)]

    return map_texts(docs, "score double, predicted int", score).withColumn("held_out", held_out)
