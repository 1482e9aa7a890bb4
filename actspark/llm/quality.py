"""Quality classifier: gradient-boosted trees over statistics of whole documents.

Trees are grown level by level from histograms of binned statistics. A finished
forest is three flat arrays, in which all rows of a batch walk down together.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actspark.llm.labels import training_texts

ROWS_PER_CLASS = 12_000  # labelled documents of each class that the trees learn from
BINS = 64
DEPTH = 4
TREES = 60
RATE = 0.2
MIN_WEIGHT = 2.0  # least curvature of the loss in a leaf
RIDGE = 1.0

# Bytes that are counted together.
BYTE_KINDS = [string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n", ".,;:'\"-", "!?", "#$%&*@^~+=", "|<>{}[]()\\/_`"]
KIND_OF_BYTE = np.array([[chr(b) in kind for kind in BYTE_KINDS] + [b >= 128] for b in range(256)], float)


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text; all are zero for null and empty ones."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    words = (text or "").split()
    lines = (text or "").split("\n")
    if not words:
        return np.zeros(KIND_OF_BYTE.shape[1] + 9)
    shares = np.bincount(raw, minlength=256) @ KIND_OF_BYTE / len(raw)
    distinct = len(set(words))
    repeats = sum(map(str.__eq__, words, words[1:]))
    bare = sum(map(str.isalpha, words))
    capitals = sum(map(str.isupper, words))
    rest = [
        np.log1p(len(raw)),
        np.log1p(len(words)),
        len(text) / len(words),
        distinct / len(words),
        np.log(distinct) / np.log(len(words) + 1),
        repeats / len(words),
        bare / len(words),
        capitals / len(words),
        len(set(lines)) / len(lines),
    ]
    return np.concatenate([shares, rest])


class Forest:
    """Complete binary trees of ``DEPTH`` levels in flat arrays, one tree after the other."""

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, leaf: np.ndarray, start: float):
        self.feature = feature  # of the inner nodes
        self.threshold = threshold  # rows above it go right
        self.leaf = leaf
        self.start = start

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        inner, outer = (1 << DEPTH) - 1, 1 << DEPTH
        total = np.full(len(rows), self.start)
        at = np.arange(len(rows))
        for tree in range(len(self.leaf) // outer):
            node = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                here = tree * inner + node
                node = 2 * node + 1 + (rows[at, self.feature[here]] > self.threshold[here])
            total += self.leaf[tree * outer + node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def grow_forest(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Forest:
    """Boost trees on the logistic loss; a node without a useful split sends all rows left."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)])
    n_features = rows.shape[1]
    mean = np.average(labels, weights=weights).clip(1e-6, 1 - 1e-6)
    start = float(np.log(mean / (1 - mean)))
    total = np.full(len(rows), start)
    feature, threshold, leaf = [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = weights * (labels - p), weights * p * (1 - p)
        node = np.zeros(len(rows), int)
        for level in range(DEPTH):
            n_nodes = 1 << level
            cell = node[:, None] * BINS + binned
            sums = np.array(
                [
                    [np.bincount(cell[:, f], v, n_nodes * BINS).reshape(n_nodes, BINS).cumsum(1) for v in (slope, curve)]
                    for f in range(n_features)
                ]
            )  # feature, slope or curve, node, bin
            g, h = sums[:, 0], sums[:, 1]
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g**2 / (h + RIDGE) + (all_g - g) ** 2 / (all_h - h + RIDGE) - all_g**2 / (all_h + RIDGE)
            gain[(h < MIN_WEIGHT) | (all_h - h < MIN_WEIGHT)] = 0
            by_node = gain.transpose(1, 0, 2).reshape(n_nodes, -1)
            best = by_node.argmax(1)
            useful = by_node[np.arange(n_nodes), best] > 1e-9
            chosen = np.where(useful, best // BINS, 0)
            cut = np.where(useful, best % BINS, BINS)
            feature.append(chosen)
            threshold.append(np.array([edges[f][c] if u else np.inf for f, c, u in zip(chosen, cut, useful, strict=True)]))
            node = 2 * node + (binned[np.arange(len(rows)), chosen[node]] > cut[node])
        g, h = (np.bincount(node, v, 1 << DEPTH) for v in (slope, curve))
        values = RATE * g / (h + RIDGE)
        leaf.append(values)
        total += values[node]
    return Forest(np.concatenate(feature), np.concatenate(threshold), np.concatenate(leaf), start)


def fit(documents: DataFrame, labels: DataFrame) -> Forest:
    """Learn ``quality`` from a bounded sample of labelled documents that aren't held out.

    Without any labelled row the forest is empty and every text scores one half.
    """

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["label", "rows"]].assign(row=[text_statistics(t) for t in frame["text"]])

    texts = training_texts(documents, labels, "quality", ROWS_PER_CLASS).select("text", "label", "rows")
    rows = texts.mapInPandas(describe, "label int, rows long, row array<double>").toPandas()
    if rows.empty:
        return Forest(np.empty(0, int), np.empty(0), np.empty(0), 0.0)
    share = rows["rows"] / rows.groupby("label")["label"].transform("size")
    return grow_forest(np.stack(rows["row"].to_numpy()), rows["label"].to_numpy(), (share / share.mean()).to_numpy())


def score_column(spark: SparkSession, text: Column | str, forest: Forest) -> Column:
    """Quality (0 to 1) of a text column; null, empty and blank texts get the score of no text."""

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        rows = np.array([text_statistics(value.as_py()) for value in batch]).reshape(-1, KIND_OF_BYTE.shape[1] + 9)
        return pa.array(forest.score(rows))

    return score(text)
