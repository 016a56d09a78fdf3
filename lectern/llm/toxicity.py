"""Toxicity scores from a chain of linear classifiers.

A chain predicts several yes/no categories in a fixed order. Each category has
a logistic regression over the words of a text and the beginnings of its words;
every model after the first also gets the probabilities of the categories
before it. While fitting, those probabilities come from models that did not see
the row (out-of-fold predictions), so a later model learns how far an earlier
one can be trusted on new texts.

Fitting takes a bounded sample of the labelled rows (``max_rows``) to the
driver as hashed features. Scoring runs in the tasks that read the texts and
moves no text.

Null and empty texts have no features and get the probabilities that the
models give to an empty text. Repeated ids are scored row by row. Without
labelled rows of both kinds a category has the constant share of its positive
labels (0 without any), and nothing is rejected for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.hashing import Words, chunks

BITS = 22
BEGINNINGS = (5, 6, 7, 8)
# Texts of the sample that a feature must occur in.
FEWEST = 3


@dataclass
class LinearModel:
    """A logistic regression: weights of hashed features, then of earlier probabilities."""

    bias: float
    features: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    earlier: np.ndarray = field(default_factory=lambda: np.empty(0))

    def probability(self, rows: np.ndarray, features: np.ndarray, n_rows: int,
                    earlier: np.ndarray) -> np.ndarray:
        """Of each row, from its distinct (row, feature) pairs and earlier probabilities."""
        margin = np.full(n_rows, self.bias)
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            known = self.features[at] == features
            margin += np.bincount(rows[known], self.weights[at[known]], minlength=n_rows)
        if len(self.earlier):
            margin += earlier[:, :len(self.earlier)] @ self.earlier
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass
class ClassifierChain:
    """Fitted models by category, in chain order, with the probability that rejects."""

    models: dict[str, LinearModel]
    thresholds: dict[str, float]

    def probabilities(self, rows: np.ndarray, features: np.ndarray, n_rows: int) -> np.ndarray:
        out = np.zeros((n_rows, len(self.models)))
        for k, model in enumerate(self.models.values()):
            out[:, k] = model.probability(rows, features, n_rows, out[:, :k])
        return out


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of a chunk: hashed words and word beginnings."""
    words = Words(data, offsets)
    row = words.rows()
    hashes, rows = [words.hash], [row]
    for length in BEGINNINGS:
        some, which = words.beginnings(length)
        hashes.append(some)
        rows.append(row[which])
    return np.concatenate(rows), (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64)


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((rows << BITS) | features)
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _select(rows: np.ndarray, features: np.ndarray, target: np.ndarray, most: int) -> np.ndarray:
    """The features whose presence tells most about the target, by chi-square."""
    present = np.bincount(features, minlength=1 << BITS).astype(float)
    hits = np.bincount(features, target[rows], minlength=1 << BITS)
    share = target.mean()
    known = np.flatnonzero(present >= FEWEST)
    expected = present[known] * share
    score = (hits[known] - expected) ** 2 / (expected * (1 - share))
    best = np.argsort(-score, kind="stable")[:most]
    return np.sort(known[best][score[best] > 6])


def fit_linear(rows: np.ndarray, features: np.ndarray, target: np.ndarray, earlier: np.ndarray,
               most: int = 4096, penalty: float = 0.02, steps: int = 300) -> LinearModel:
    """Logistic regression on the most telling features, by gradient descent with momentum."""
    share = float(target.mean()) if len(target) else 0.0
    if share in (0.0, 1.0):
        return LinearModel(bias=-30.0 if share == 0 else 30.0)
    chosen = _select(rows, features, target, most)
    n, width = len(target), len(chosen)
    if width:
        at = np.minimum(np.searchsorted(chosen, features), width - 1)
        known = chosen[at] == features
        rows, at = rows[known], at[known]
    else:
        rows = at = np.empty(0, dtype=np.int64)
    weights, prior = np.zeros(width), np.zeros(earlier.shape[1])
    bias = np.log(share / (1 - share))
    mean, square = np.zeros(width + len(prior) + 1), np.zeros(width + len(prior) + 1)
    for step in range(1, steps + 1):
        margin = bias + np.bincount(rows, weights[at], minlength=n) + earlier @ prior
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target) / n
        gradient = np.concatenate([
            np.bincount(at, error[rows], minlength=width) + penalty * weights / n,
            earlier.T @ error + penalty * prior / n, [error.sum()]])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        change = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights -= change[:width]
        prior -= change[width:-1]
        bias -= change[-1]
    return LinearModel(float(bias), chosen, weights, prior)


def best_threshold(probability: np.ndarray, target: np.ndarray) -> float:
    """The probability from which on rejecting has the highest F1, halfway to the next row."""
    order = np.argsort(-probability, kind="stable")
    hits = np.cumsum(target[order])
    score = 2 * hits / (np.arange(1, len(order) + 1) + max(target.sum(), 1))
    ranked = probability[order]
    score[:-1][ranked[:-1] == ranked[1:]] = -1
    best = int(np.argmax(score))
    return float((ranked[best] + (ranked[best + 1] if best + 1 < len(ranked) else 0)) / 2)


def fit_chain(labelled: DataFrame, categories: list[str], text: str = "text", key: str = "doc_id",
              max_rows: int = 8000, folds: int = 4) -> ClassifierChain:
    """Fit a chain to labelled texts; ``categories`` are 0/1 columns in chain order.

    About ``max_rows`` rows, chosen by a hash of ``key``, are used; rows with a
    null category are left out.
    """
    labelled = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"),
                               *[F.col(c).cast("double").alias(f"label_{k}")
                                 for k, c in enumerate(categories)]).dropna(
        subset=[f"label_{k}" for k in range(len(categories))])
    share = max_rows / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(
            F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    names = [f"label_{k}" for k in range(len(categories))]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch["text"]):
                rows, features = _distinct(*text_features(data, offsets))
                first = np.searchsorted(rows, np.arange(len(offsets)))
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part["key"], *[part[n] for n in names],
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()),
                                              pa.array(features, pa.int32()))],
                    names=["key", *names, "features"])

    schema = ("key " + labelled.schema["key"].dataType.simpleString() + ", "
              + ", ".join(f"{n} double" for n in names) + ", features array<int>")
    sample = labelled.mapInArrow(hashed, schema).toArrow().sort_by("key").combine_chunks()
    n = sample.num_rows
    lists = sample["features"].combine_chunks()
    features = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(n, dtype=np.int32), lists.value_lengths().to_numpy() if n else [])
    # Rarer features are never selected.
    common = (np.bincount(features, minlength=1 << BITS) >= FEWEST)[features]
    features, rows = features[common], rows[common]
    fold = np.random.default_rng(0).permutation(n) % folds
    earlier = np.zeros((n, len(categories)))
    models, thresholds = {}, {}
    for k, category in enumerate(categories):
        target = sample[f"label_{k}"].to_numpy()
        for part in range(folds):
            inside = fold != part
            place = np.cumsum(inside) - 1
            use = inside[rows]
            model = fit_linear(place[rows[use]], features[use], target[inside],
                               earlier[inside, :k])
            held = model.probability(rows[~use], features[~use], n, earlier[:, :k])
            earlier[~inside, k] = held[~inside]
        models[category] = fit_linear(rows, features, target, earlier[:, :k])
        both = 0 < target.sum() < n
        thresholds[category] = best_threshold(earlier[:, k], target) if both else 2.0
    return ClassifierChain(models, thresholds)


def score_chain(texts: DataFrame, chain: ClassifierChain, text: str = "text", key: str = "doc_id",
                keep: list[str] | None = None) -> DataFrame:
    """One row per text: the key (or the columns in ``keep``), p_<category> of each
    category, and rejected (by the last one)."""
    names = [f"p_{c}" for c in chain.models]
    keep = [key] if keep is None else keep
    limit = list(chain.thresholds.values())[-1]
    known = np.zeros(1 << BITS, dtype=bool)
    for model in chain.models.values():
        known[model.features] = True
    where = np.packbits(known)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.unpackbits(where).astype(bool)
        for batch in batches:
            for row, data, offsets in chunks(batch[text]):
                rows, features = text_features(data, offsets)
                some = used[features]
                p = chain.probabilities(*_distinct(rows[some], features[some]), len(offsets) - 1)
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*[part[c] for c in keep], *[pa.array(x) for x in p.T], pa.array(p[:, -1] >= limit)],
                    names=[*keep, *names, "rejected"])

    schema = ", ".join([f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep]
                       + [f"`{n}` double" for n in names])
    return texts.select(*dict.fromkeys([*keep, text])).mapInArrow(scored, schema + ", rejected boolean")


def without_rejected(texts: DataFrame, chain: ClassifierChain, text: str = "text") -> DataFrame:
    """The rows that the chain does not reject, with their columns."""
    scored = score_chain(texts.select(*[F.col(c).alias(f"in_{c}") for c in texts.columns]), chain,
                         f"in_{text}", keep=[f"in_{c}" for c in texts.columns])
    return scored.where("not rejected").select(*[F.col(f"in_{c}").alias(c) for c in texts.columns])


def document_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with the two judgements of a chain: low quality, then toxic."""
    judged = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return documents.select("doc_id", "text").join(judged, "doc_id")
