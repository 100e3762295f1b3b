"""Quality classifier: a generalised additive model with pairwise interactions.

Every text is described by the shares of ``textstats``. Boosting goes round the
features; each step fits a tree of a few leaves on one feature, or on one pair
of features, and adds it to that feature's table. Scoring only looks up bins and
adds them, so the model stays a set of small tables that can be read and plotted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.batches import labelled, map_texts
from tablelab.llm.textstats import FEATURES, text_stats

#: Labelled documents that one fit takes at most.
FIT_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, LEAVES = 80, 40, 0.15, 4
#: Documents of prior weight behind every leaf.
SMOOTHING = 5.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Up to ``bins`` - 1 different borders with about as many values between each two."""
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.zeros(0)


def _leaf_values(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over ordered bins: the best cut is taken again and again until there are LEAVES leaves."""
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    edges = [0, len(gradient)]

    def gain(a: int, b: int) -> tuple[float, int]:
        if b - a < 2:
            return 0.0, a
        k = np.arange(a + 1, b)
        part = lambda x, y: (g[y] - g[x]) ** 2 / (h[y] - h[x] + SMOOTHING)
        each = part(a, k) + part(k, b) - part(a, b)
        return float(each.max()), int(k[each.argmax()])

    while len(edges) <= LEAVES:
        best, at = max(gain(a, b) for a, b in zip(edges, edges[1:]))
        if best <= 1e-9:
            break
        edges = sorted([*edges, at])
    out = np.zeros(len(gradient))
    for a, b in zip(edges, edges[1:]):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + SMOOTHING)
    return out


@dataclass
class AdditiveModel:
    base: float
    borders: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_borders: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for j, (border, table) in enumerate(zip(self.borders, self.tables)):
            total += table[np.searchsorted(border, features[:, j], "right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[tuple(np.searchsorted(self.pair_borders[j], features[:, j], "right") for j in (a, b))]
        return sigmoid(total)


def fit(features: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Fit the tables to 0/1 labels. Without labels of both kinds every score is their smoothed mean."""
    width = features.shape[1]
    mean = (label.sum() + 0.5) / (len(label) + 1)
    model = AdditiveModel(float(np.log(mean / (1 - mean))), [], [], [], [], [])
    if len(np.unique(label)) < 2:
        return model
    model.borders = [cuts(features[:, j], BINS) for j in range(width)]
    model.tables = [np.zeros(len(x) + 1) for x in model.borders]
    bins = [np.searchsorted(x, features[:, j], "right") for j, x in enumerate(model.borders)]
    total = np.full(len(label), model.base)

    def sums(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(total)
        return np.bincount(index, label - p, size), np.bincount(index, p * (1 - p), size)

    for _ in range(ROUNDS):
        for j, index in enumerate(bins):
            step = RATE * _leaf_values(*sums(index, len(model.tables[j])))
            model.tables[j] += step
            total += step[index]

    model.pair_borders = [cuts(features[:, j], PAIR_BINS) for j in range(width)]
    coarse = [np.searchsorted(x, features[:, j], "right") for j, x in enumerate(model.pair_borders)]
    sizes = [len(x) + 1 for x in model.pair_borders]
    cell = lambda a, b: coarse[a] * sizes[b] + coarse[b]

    def left(a: int, b: int) -> float:
        """What the pair's cells could still explain."""
        g, h = sums(cell(a, b), sizes[a] * sizes[b])
        return float((g ** 2 / (h + SMOOTHING)).sum())

    model.pairs = sorted(((a, b) for a in range(width) for b in range(a)), key=lambda p: -left(*p))[:PAIRS]
    model.pair_tables = [np.zeros((sizes[a], sizes[b])) for a, b in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            g, h = (x.reshape(table.shape) for x in sums(cell(a, b), table.size))
            # A shallow tree on one feature, with one on the other inside each of its halves.
            first = _leaf_values(g.sum(1), h.sum(1))
            half = first > np.median(first)
            step = np.zeros_like(table)
            for rows in (half, ~half):
                if rows.any():
                    step[rows] = RATE * _leaf_values(g[rows].sum(0), h[rows].sum(0))
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Text features and labels of a bounded sample of the labelled documents, in a fixed order."""
    stats = map_texts(labelled(docs, labels, label, limit), "features array<double>",
                      lambda texts: [pa.array(list(text_stats(texts)[1]), pa.list_(pa.float64()))], keep=("doc_id", "label"))
    rows = stats.toArrow().sort_by("doc_id")
    flat = rows.column("features").combine_chunks().values.to_numpy()
    return flat.reshape(len(rows), len(FEATURES)), rows.column("label").to_numpy().astype(float)


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score every document from 0 to 1; higher means that quality label 1 is likelier.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality. Rows for which
    ``held_out``, an expression on doc_id, is true are never learnt from. Null
    and empty texts are scored as texts without words. Repeated rows are scored
    alike, and an empty table gives an empty result.
    """
    model = fit(*labelled_features(docs.filter(~held_out), labels, "quality", fit_rows))

    def score(texts: pa.Array) -> list[np.ndarray]:
        values = model.score(text_stats(texts)[1])
        return [values, (values >= 0.5).astype(np.int32)]

    return map_texts(docs, "score double, predicted int", score).withColumn("held_out", held_out)
