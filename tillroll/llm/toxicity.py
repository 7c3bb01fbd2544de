"""Toxicity scores from a classifier that must not react to which group a text mentions.

The model is a logistic regression over the words of a text and their stems,
learned from a bounded sample of labelled texts.  Each training text that names
a group gets a twin in which every identity term is swapped for another, and a
penalty on the difference of their scores keeps identity terms themselves from
carrying weight.  The sample and the model are small; scoring runs over all
texts in parallel.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled texts that the model is fitted on, at most.
MAX_TRAINING_ROWS = 8000
FEATURES = 1 << 20
STEMS = (4, 5, 6, 7)
# Words remembered with their weight in one Python worker.
REMEMBERED = 500_000

# Terms that name a group of people; any may stand for any other.
IDENTITY_TERMS = (
    "women men girls boys muslims christians jews hindus buddhists atheists immigrants refugees "
    "gay lesbian bisexual transgender straight black white asian latino african european american "
    "disabled deaf blind elderly young muslim christian jewish hindu buddhist woman man "
    "femmes hommes musulmans juifs frauen männer muslime juden mujeres hombres musulmanes judíos"
).split()

_WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[int]:
    """Hashed features of a lower-cased word: the word and its stems."""
    return [zlib.crc32(f.encode()) % FEATURES for f in (word, *("^" + word[:k] for k in STEMS if len(word) > k))]


def text_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swapped(words: set[str], terms: list[str]) -> set[str]:
    """The words with each identity term replaced by another, the same for equal sets."""
    named = sorted(words & set(terms))
    turn = 1 + zlib.crc32(" ".join(named).encode()) % max(1, len(terms) - 1)
    return (words - set(named)) | {terms[(terms.index(t) + turn) % len(terms)] for t in named}


def _counts(words: set[str]) -> tuple[bytes, bytes]:
    """The features of some words and how often each occurs, as packed 32-bit integers."""
    at, n = np.unique(np.array([f for w in words for f in features(w)], np.int32), return_counts=True)
    return at.tobytes(), n.astype(np.uint32).tobytes()


@dataclass
class Model:
    """Weights by feature, a bias, and the weight of a text's number of different words."""

    weights: dict[int, float]
    bias: float
    size: float
    _known: dict[str, float] = field(default_factory=dict, repr=False, compare=False)

    def word_weight(self, word: str) -> float:
        if len(self._known) >= REMEMBERED:
            self._known.clear()
        found = self._known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def score(self, text: str | None) -> float:
        known, words = self._known, text_words(text)
        total = self.bias + self.size * math.log1p(len(words))
        for word in sorted(words):  # one order, so that equal texts score alike
            weight = known.get(word)
            total += self.word_weight(word) if weight is None else weight
        return 1 / (1 + math.exp(-min(max(total, -40), 40)))


def fit(
    texts: list[tuple[bytes, bytes]], twins: list, sizes: list[int], toxic: list[int],
    fairness: float = 1.0, sparsity: float = 0.01, steps: int = 400,
) -> Model:
    """Fit by proximal gradient steps on features that tell the classes apart.

    ``twins`` holds the features of each text's swapped version, or None;
    ``fairness`` weighs the squared difference of their scores, ``sparsity`` the
    size of the weights.
    """
    y = np.asarray(toxic, float)
    if len(set(toxic)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return Model({}, math.log(share / (1 - share)), 0.0)
    seen = [
        np.bincount(np.frombuffer(b"".join([at for (at, _), t in zip(texts, toxic) if t == k]), np.int32), minlength=FEATURES) for k in (0, 1)
    ]
    n0, n1 = len(y) - y.sum(), y.sum()
    both = (seen[0] + seen[1]) / len(y)
    apart = (seen[1] / n1 - seen[0] / n0) / np.sqrt(np.clip(both * (1 - both), 1e-9, None) * (1 / n0 + 1 / n1))
    chosen = np.flatnonzero((np.abs(apart) >= 4) & (seen[0] + seen[1] >= 3))
    column = np.full(FEATURES, -1)
    column[chosen] = np.arange(len(chosen))

    def dense(rows_of) -> np.ndarray:
        out = np.zeros((len(rows_of), len(chosen) + 2), np.float32)
        for i, (a, n) in enumerate(rows_of):
            c = column[np.frombuffer(a, np.int32)]
            out[i, c[c >= 0]] = np.frombuffer(n, np.uint32)[c >= 0]
        return out

    x = dense(texts)
    x[:, -2], x[:, -1] = 1, np.log1p(sizes)
    named = [i for i, twin in enumerate(twins) if twin is not None]
    gap = x[named] - dense([twins[i] for i in named]) if named else np.zeros((0, x.shape[1]), np.float32)
    gap[:, -2:] = 0
    w, mean, square, rate = np.zeros(x.shape[1], np.float32), 0.0, 0.0, 0.05
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        slope = x.T @ (p - y).astype(np.float32) / len(y) + 2 * fairness * (gap.T @ (gap @ w)) / max(1, len(named))
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = (w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        w[:-2] = np.sign(w[:-2]) * np.maximum(np.abs(w[:-2]) - rate * sparsity, 0)
    return Model({int(f): float(v) for f, v in zip(chosen, w) if v}, float(w[-2]), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, terms: list[str] = IDENTITY_TERMS) -> Model:
    """Fit a model on ``labels`` (doc_id, toxic 0/1) of ``docs`` (doc_id, text).

    Above ``max_rows`` labelled documents, those with the smallest hashes of
    their ids are used.  Labels that are NULL or name no document are passed over.
    """
    terms = list(terms)
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    @F.pandas_udf("struct<at:binary,n:binary,twin_at:binary,twin_n:binary,words:int>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text_words(text)
            twin = _counts(swapped(words, terms)) if words & set(terms) else (None, None)
            rows.append((*_counts(words), *twin, len(words)))
        return pd.DataFrame(rows, columns=["at", "n", "twin_at", "twin_n", "words"])

    # The sample's size is bounded by max_rows, so it is safe to broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", describe("text").alias("x"))
    found = sorted(rows.select("doc_id", "toxic", "x.*").collect(), key=lambda r: r.doc_id)
    if not found:
        return Model({}, 0.0, 0.0)
    return fit(
        [(r.at, r.n) for r in found], [None if r.twin_at is None else (r.twin_at, r.twin_n) for r in found],
        [r.words for r in found], [int(r.toxic) for r in found],
    )


def toxicity(text, model: Model):
    """Column of scores from 0 to 1; a NULL or empty text is scored as one without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
