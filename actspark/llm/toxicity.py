"""Toxicity by class-conditional Kneser-Ney models.

Two models of letters within words, one of toxic and one of ordinary documents, give
each word a log-likelihood; their difference per letter tells how much likelier the
word is in toxic documents. Each class has its own counts of the longest letter
groups; what a class has rarely seen falls back to counts that both share, so a new
ending of a known insult still counts and a new harmless word doesn't. A logistic
curve over a document's most telling words turns the comparison into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actspark.llm.labels import training_texts
from actspark.session import checkpoint

ORDER = 5  # letters in a group, word ends included
DISCOUNT = 0.75
ROWS_PER_CLASS = 12_000  # labelled documents of each class that the models learn from
FOLDS = 3  # parts of the sample that are described by models of the others
TOP_WORDS = 3
KNOWN_WORDS = 500_000  # scored words a task keeps before it starts afresh


def words_of(text: str) -> set[str]:
    return set(text.lower().split())


def letter_groups(word: str) -> list[str]:
    padded = "\n" * (ORDER - 1) + word + "\n"
    return [padded[i : i + ORDER] for i in range(len(word) + 1)]


def count_groups(texts: DataFrame) -> DataFrame:
    """In how many documents' words each letter group stands, by fold and class: ``gram``, ``fold``, ``n0``, ``n1``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for fold, rows in frame.groupby("fold"):
                words = [Counter(), Counter()]
                for text, label in zip(rows["text"], rows["label"], strict=True):
                    words[label].update(words_of(text))
                groups = [Counter(), Counter()]
                for label in (0, 1):
                    for word, n in words[label].items():
                        for gram in letter_groups(word):
                            groups[label][gram] += n
                grams = list(groups[0].keys() | groups[1].keys())
                counts = {f"n{k}": [groups[k][g] for g in grams] for k in (0, 1)}
                yield pd.DataFrame({"gram": grams, "fold": fold} | counts)

    parts = texts.select("text", "label", "fold").mapInPandas(count, "gram string, fold int, n0 long, n1 long")
    return checkpoint(_added(parts, "gram", "fold"))


def _added(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def shared_probability(grams: pd.Series) -> np.ndarray:
    """Probability of each group's last letter after all but its first, from both classes together.

    Counts are of distinct letters that precede a group, discounted and smoothed by
    the same rule one letter shorter, down to single letters.
    """
    letters = grams.str[-1]
    below = np.full(len(grams), 1.0 / letters.nunique())
    for length in range(1, ORDER):
        seen = pd.DataFrame({"gram": grams.str[-length:], "from": grams.str[-length - 1 :]}).drop_duplicates()
        counts = seen.groupby("gram").size()
        context = pd.Series(counts.index.str[:-1], counts.index)
        total, kinds = counts.groupby(context).sum(), counts.groupby(context).size()
        own = grams.str[-length:]
        before = own.str[:-1]
        n = before.map(total).to_numpy(float)
        below = (own.map(counts).to_numpy() - DISCOUNT) / n + DISCOUNT * before.map(kinds).to_numpy() / n * below
    return below


def likelihood_ratios(counts: pd.DataFrame) -> dict[str, float]:
    """Log ratio, toxic to ordinary, of a letter's probability after its context.

    Keys are whole letter groups, and contexts for letters never seen after them: the
    shared part then cancels out, as it does to zero after an unknown context.
    """
    if counts.empty:
        return {}
    shared = shared_probability(counts["gram"])
    context = counts["gram"].str[:-1]
    whole, rest = np.zeros(len(counts)), 0.0
    for n, sign in ((counts["n1"], 1), (counts["n0"], -1)):
        total = n.groupby(context).sum()
        kinds = (n > 0).groupby(context).sum()
        backoff = (DISCOUNT * kinds / total).where(total > 0, 1.0)
        own = (n - DISCOUNT).clip(lower=0) / context.map(total).clip(lower=1)
        whole += sign * np.log(own.to_numpy() + context.map(backoff).to_numpy() * shared)
        rest = rest + sign * np.log(backoff)
    return dict(zip(counts["gram"], whole.tolist(), strict=True)) | dict(zip(rest.index, rest.tolist(), strict=True))


class WordComparison:
    """Describes texts by their words' likelihood ratios."""

    def __init__(self, ratios: dict[str, float]):
        self.ratios = ratios
        self.known: dict[str, float] = {}

    def of_word(self, word: str) -> float:
        find = self.ratios.get
        total = 0.0
        for gram in letter_groups(word):
            ratio = find(gram)
            total += find(gram[:-1], 0.0) if ratio is None else ratio
        return total / (len(word) + 1)

    def describe(self, text: str) -> list[float]:
        """The highest ratios, their mean over all words, and the logarithm of the number of words."""
        words = words_of(text)
        if not words:
            return [0.0] * (TOP_WORDS + 2)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in words.difference(self.known):
            self.known[word] = self.of_word(word)
        values = sorted(map(self.known.__getitem__, words), reverse=True)
        top = (values + [0.0] * TOP_WORDS)[:TOP_WORDS]
        return [*top, sum(values) / len(values), float(np.log1p(len(words)))]


def fit_curve(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([rows, np.ones(len(rows))])
    curve = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - 1e-2 * curve
        curve += np.linalg.solve((x.T * (weights * p * (1 - p))) @ x + 1e-2 * np.eye(len(curve)), slope)
    return curve


class ToxicityModel:
    """Letter-group ratios and the curve that turns a text's description into a score from 0 to 1."""

    def __init__(self, ratios: dict[str, float], curve: np.ndarray):
        self.ratios = ratios
        self.curve = curve

    def column(self, spark: SparkSession, text: Column | str) -> Column:
        """Score of a text column; null, empty and blank texts get the score of a text without words."""
        shared, curve = spark.sparkContext.broadcast(self.ratios), self.curve

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            comparison = WordComparison(shared.value)
            for batch in batches:
                rows = np.array([comparison.describe(value.as_py() or "") for value in batch]).reshape(-1, TOP_WORDS + 2)
                yield pa.array(1 / (1 + np.exp(-np.clip(rows @ curve[:-1] + curve[-1], -30, 30))))

        return score(text)


def _described(texts: DataFrame, ratios: dict[str, float]) -> pd.DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(ratios)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        comparison = WordComparison(shared.value)
        for frame in frames:
            yield frame[["label", "rows"]].assign(row=[comparison.describe(t) for t in frame["text"]])

    return texts.select("text", "label", "rows").mapInPandas(describe, "label int, rows long, row array<double>").toPandas()


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of labelled documents that aren't held out.

    The curve is fitted on descriptions by models that haven't seen the document: each
    fold of the sample is described with the counts of the others. Scores come from the
    counts of all. If a class has no row, every text scores next to zero.
    """
    texts = training_texts(documents, labels, "toxic", ROWS_PER_CLASS)
    texts = checkpoint(texts.withColumn("fold", F.pmod("part", F.lit(FOLDS)).cast("int")))
    counts = count_groups(texts)
    rows = []
    for fold in range(FOLDS):
        ratios = likelihood_ratios(_added(counts.where(F.col("fold") != fold), "gram").toPandas())
        rows.append(_described(texts.where(F.col("fold") == fold), ratios))
        del ratios  # before the next fold's come
    rows = pd.concat(rows, ignore_index=True)
    if rows["label"].nunique() < 2:
        return ToxicityModel({}, np.array([0.0] * (TOP_WORDS + 2) + [-30.0]))
    share = rows["rows"] / rows.groupby("label")["label"].transform("size")
    weights = (share / share.mean()).to_numpy()
    curve = fit_curve(np.stack(rows["row"].to_numpy()), rows["label"].to_numpy(), weights)
    return ToxicityModel(likelihood_ratios(_added(counts, "gram").toPandas()), curve)
