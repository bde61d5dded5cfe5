"""Toxicity of documents, by a chain of linear classifiers.

The categories are predicted in order, and each classifier also sees what the
earlier ones said.  While it is trained, it sees predictions made by models
that had not been given the document (out-of-fold), since a model's answers on
its own training rows are better than those on new ones.

The features are counts of words and of word beginnings, which catch inflected
forms.  For each category, those that differ most between its documents and the
rest are picked by a chi-square test.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.llm.words import ALPHANUMERIC, KnownHashes, Texts, Words, blocks, selected
from plowline.sources.shared_folder import kept

#: Labelled documents that the classifiers are fitted on at most.
TRAINING_ROWS = 10_000
FEATURES = 256
FOLDS = 5
RIDGE = 0.3
_BEGINNINGS = (4, 5, 6, 7, 8)


def _features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words and of their beginnings, with the text each is in."""
    texts = texts.lowered()
    words = Words(texts, ALPHANUMERIC)
    yield words.hashes(), words.text
    for size in _BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[longer]
        yield texts.hashes(starts, starts + size) + np.uint64(size), words.text[longer]


def _counts(texts: Texts, known: KnownHashes) -> np.ndarray:
    """Logarithmic count of each known feature (column) in each text (row)."""
    width = len(known.hashes)
    total = np.zeros(len(texts) * width, np.int64)
    for hashes, text in _features(texts):
        found, place = known.find(hashes)
        total += np.bincount(text[found] * width + place, minlength=len(total))
    return np.log1p(total.reshape(len(texts), width))


def _logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights (the constant first) of a ridge-regularised logistic regression."""
    inputs = np.column_stack([np.ones(len(inputs)), inputs])
    penalty = np.full(inputs.shape[1], RIDGE)
    penalty[0] = 1e-3
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = _chance(inputs @ weights)
        slope = inputs.T @ (labels - chance) - penalty * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-5:
            break
    return weights


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _best_cut(chance: np.ndarray, labels: np.ndarray) -> float:
    """The probability from which on calling a document positive gives the best F1."""
    order = np.argsort(-chance)
    hits = np.cumsum(labels[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(hits) + 1) + labels.sum())))
    after = chance[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((chance[order[best]] + after) / 2)


@dataclass
class ToxicityChain:
    """Fitted classifiers: for each category its name, features, weights and cut."""

    categories: list[str]
    features: np.ndarray
    columns: list[np.ndarray]
    weights: list[np.ndarray]
    cuts: list[float]

    def scorer(self) -> Callable[[Texts], np.ndarray]:
        """A function from texts to probabilities, one row for each category."""
        known = KnownHashes(self.features)

        def score(texts: Texts) -> np.ndarray:
            counts = _counts(texts, known)
            chances: list[np.ndarray] = []
            for columns, weights in zip(self.columns, self.weights, strict=True):
                inputs = np.column_stack([counts[:, columns], *chances])
                chances.append(_chance(weights[0] + inputs @ weights[1:]))
            return np.array(chances).reshape(len(chances), len(texts))

        return score


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], training_rows: int = TRAINING_ROWS
) -> ToxicityChain:
    """Fit the chain on documents that ``labels`` has 0 or 1 for in each category.

    At most ``training_rows`` labelled documents are used, chosen by a hash of
    their id.  Labels without a document or with a null count for nothing.  A
    category with one value only gets its share as a constant probability.
    """
    sample = kept(
        labels.select("doc_id", *(F.col(name).cast("double").alias(f"label_{name}") for name in categories))
        .na.drop().dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    names = [f"label_{name}" for name in categories]
    rows = kept(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            hashes, text = (np.concatenate(x) for x in zip(*_features(texts), strict=True))
            keys, place = np.unique(hashes, return_inverse=True)
            pairs = np.unique(place * len(texts) + text)
            place, text = pairs // len(texts), pairs % len(texts)
            marks = [np.ones(len(texts)), *(part.column(name).to_numpy() for name in names)]
            sums = [np.bincount(place, weights=mark[text], minlength=len(keys)) for mark in marks]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), *map(pa.array, sums)], names=["feature", "docs", *names]
            )

    totals = rows.agg(F.count("*").alias("docs"), *(F.sum(name).alias(name) for name in names)).first()
    n = totals.docs or 1
    table = kept(
        rows.mapInArrow(frequencies, "feature long, docs double, " + ", ".join(f"`{name}` double" for name in names))
        .groupBy("feature").agg(*(F.sum(name).alias(name) for name in ("docs", *names))).where("docs > 2")
    )
    chosen = []
    for name in names:
        ones = totals[name] or 0.0
        gap = F.col(name) * F.lit(float(n)) - F.col("docs") * F.lit(ones)
        strength = gap * gap / ((F.col("docs") + 1) * (F.lit(n + 1.0) - F.col("docs")))
        best = table.orderBy(strength.desc(), "feature").limit(FEATURES).select("feature").toPandas()
        chosen.append(best["feature"].to_numpy(np.int64).view(np.uint64))
    features = np.unique(np.concatenate(chosen))
    known = KnownHashes(features)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            counts = _counts(texts, known).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(part.column(name) for name in names),
                 pa.array([row.tobytes() for row in counts], pa.binary())],
                names=["doc_id", *names, "counts"],
            )

    fitted = rows.mapInArrow(dense, "doc_id long, " + ", ".join(f"`{x}` double" for x in names) + ", counts binary")
    fitted = fitted.toPandas().sort_values("doc_id", ignore_index=True)
    counts = np.frombuffer(b"".join(fitted["counts"]), np.float32).reshape(len(fitted), len(features))
    fold = np.random.default_rng(0).permutation(len(fitted)) % FOLDS
    chain = ToxicityChain(list(categories), features, [], [], [])
    earlier: list[np.ndarray] = []
    for name, own in zip(names, chosen, strict=True):
        columns = np.searchsorted(features, own)
        inputs = np.column_stack([counts[:, columns], *earlier]).astype(float)
        truth = fitted[name].to_numpy()
        outside = np.full(len(fitted), truth.mean() if len(truth) else 0.0)
        if 0 < truth.sum() < len(truth):
            weights = _logistic(inputs, truth)
            for part in range(FOLDS):
                rest = fold != part
                if 0 < truth[rest].sum() < rest.sum():
                    without = _logistic(inputs[rest], truth[rest])
                    outside[~rest] = _chance(without[0] + inputs[~rest] @ without[1:])
            cut = _best_cut(outside, truth)
        else:
            weights = np.zeros(1 + inputs.shape[1])
            weights[0] = 30.0 if truth.sum() else -30.0
            cut = 0.5
        earlier.append(outside)
        chain.columns.append(columns)
        chain.weights.append(weights)
        chain.cuts.append(cut)
    return chain


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``doc_id``, the probability of each category and whether the last one is met.

    A null or empty text is scored as one without words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = chain.scorer()
        for part, texts in blocks(batches):
            chances = scorer(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, chances), pa.array(chances[-1] >= chain.cuts[-1])],
                names=["doc_id", *(f"{name}_chance" for name in chain.categories), "rejected"],
            )

    chances = ", ".join(f"`{name}_chance` double" for name in chain.categories)
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id long, {chances}, rejected boolean")


def without_toxic(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """The rows of ``docs`` that don't meet the chain's last category."""

    def make() -> Callable[[Texts], np.ndarray]:
        scorer = chain.scorer()
        return lambda texts: scorer(texts)[-1] < chain.cuts[-1]

    return selected(docs, make)
