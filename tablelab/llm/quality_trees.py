"""Quality rules: fixed limits on document statistics, then gradient-boosted trees.

The trees learn from quality labels. They are kept as arrays of nodes, so a
batch of documents walks down every tree at once. For chosen features the score
may only fall as the feature rises: more repetition never makes a text better.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.additive import cuts, labelled_features, sigmoid
from tablelab.llm.batches import keep_texts, map_texts
from tablelab.llm.textstats import COUNTS, FEATURES, text_stats

#: Labelled documents that one fit takes at most.
FIT_ROWS = 20_000
TREES, DEPTH, BINS, RATE = 60, 3, 64, 0.2
#: Documents of prior weight behind every leaf, and the least weight a leaf may have.
SMOOTHING, LEAST_WEIGHT = 2.0, 1.0
#: Features whose rise may only lower the score.
FALLING = ("symbol_share", "dup_line_share", "repeat_share", "same_neighbour_share", "exclaim_share")
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20


@dataclass
class Trees:
    """Each tree is a full binary tree; node i has its children at 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    border: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def score(self, features: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(features)), np.full(len(features), self.base)
        inner = self.feature.shape[1]
        for feature, border, leaf in zip(self.feature, self.border, self.leaf):
            node = np.zeros(len(features), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (features[rows, feature[node]] >= border[node])
            total += leaf[node - inner]
        return sigmoid(total)


def fit(features: np.ndarray, label: np.ndarray, falling: frozenset[int]) -> Trees:
    """Boost trees on 0/1 labels. Without labels of both kinds every score is their smoothed mean, at least 0.5."""
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    mean = (label.sum() + 0.5) / (len(label) + 1)
    made: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(np.unique(label)) < 2:
        empty = np.zeros((0, inner))
        return Trees(max(0.0, float(np.log(mean / (1 - mean)))), empty.astype(int), empty, np.zeros((0, leaves)))
    base = float(np.log(mean / (1 - mean)))
    borders = [cuts(features[:, j], BINS) for j in range(features.shape[1])]
    bins = [np.searchsorted(x, features[:, j], "right") for j, x in enumerate(borders)]
    total = np.full(len(label), base)
    for _ in range(TREES):
        p = sigmoid(total)
        g, h = label - p, p * (1 - p)
        feature, border, leaf = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(leaves)
        waiting = [(0, np.arange(len(label)), -np.inf, np.inf)]
        while waiting:
            node, rows, low, high = waiting.pop()
            value = float(np.clip(g[rows].sum() / (h[rows].sum() + SMOOTHING), low, high))
            if node >= inner:
                leaf[node - inner] = RATE * value
                total[rows] += RATE * value
                continue
            best = (1e-6, 0, 0, 0.0, 0.0)
            for j, index in enumerate(bins):
                size = len(borders[j]) + 1
                a, b = (np.cumsum(np.bincount(index[rows], x[rows], size))[:-1] for x in (g, h))
                if not len(a):
                    continue
                rest_g, rest_h = g[rows].sum() - a, h[rows].sum() - b
                left, right = (np.clip(x / (y + SMOOTHING), low, high) for x, y in ((a, b), (rest_g, rest_h)))
                gain = a * left - (b + SMOOTHING) * left ** 2 / 2 + rest_g * right - (rest_h + SMOOTHING) * right ** 2 / 2
                gain -= g[rows].sum() * value - (h[rows].sum() + SMOOTHING) * value ** 2 / 2
                gain[(b < LEAST_WEIGHT) | (rest_h < LEAST_WEIGHT) | ((right > left) & (j in falling))] = 0
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (float(gain[k]), j, k, float(left[k]), float(right[k]))
            gain, j, k, left, right = best
            if gain <= 1e-6:  # no cut is worth it: everything goes left
                waiting += [(2 * node + 1, rows, value, value), (2 * node + 2, rows[:0], value, value)]
                continue
            feature[node], border[node] = j, borders[j][k]
            upper = bins[j][rows] > k
            middle = (left + right) / 2
            limits = ((middle, high), (low, middle)) if j in falling else ((low, high), (low, high))
            waiting += [(2 * node + 1, rows[~upper], *limits[0]), (2 * node + 2, rows[upper], *limits[1])]
        made.append((feature, border, leaf))
    return Trees(base, *(np.array(x) for x in zip(*made)))


def _learnt(docs: DataFrame, labels: DataFrame, fit_rows: int) -> Trees:
    return fit(*labelled_features(docs, labels, "quality", fit_rows), frozenset(map(FEATURES.index, FALLING)))


def _failed(counts: np.ndarray) -> np.ndarray:
    """Which texts fail the fixed rules."""
    words, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def quality_verdicts(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Counts, score and verdict of every document.

    A document fails the fixed rules with fewer than MIN_WORDS words, or with
    more than MAX_REPEAT_PERCENT percent of its words in repeated five-word
    windows. The others are kept if the trees score them 0.5 or higher. Null and
    empty texts have no words and fail. Repeated rows get equal verdicts, and
    without labels only the fixed rules count.
    """
    trees = _learnt(docs, labels, fit_rows)

    def judge(texts: pa.Array) -> list[np.ndarray]:
        counts, features = text_stats(texts)
        return [*counts.T, trees.score(features), _failed(counts)]

    judged = map_texts(docs, ", ".join(f"{c} long" for c in COUNTS) + ", score double, base_failed boolean", judge)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0.5))


def keep_good_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The documents, with all their columns, that pass the fixed rules and that the trees keep.

    Null and empty texts go, since they have no words; texts count whole, however long they are.
    """
    trees = _learnt(docs, labels, fit_rows)

    def good(texts: pa.Array) -> np.ndarray:
        counts, features = text_stats(texts)
        return ~_failed(counts) & (trees.score(features) >= 0.5)

    return keep_texts(docs, good)
