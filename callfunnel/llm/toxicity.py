"""Scoring documents for toxicity by the words in them, misspelt ones included.

Every word is a bag of its character n-grams, so an unseen spelling shares vectors with known
ones.  The vectors of the words in a passage of fixed length are averaged (up to that length as
a factor), and a linear softmax says how likely the passage is toxic; vectors and softmax are trained together in numpy.  A document is labelled as a
whole but may be toxic in one place only.  So it scores as its worst passage does; training begins
with all passages and goes on with the worst of each document.

The model is fitted on a bounded sample of labelled documents; scoring reads every whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfunnel.llm.tables import texts, whole

WORD = re.compile(r"\w+")
BUCKETS = 1 << 17


def ngrams(word: str) -> np.ndarray:
    """Numbers of the vectors that a word shares: its n-grams of 3 to 5 characters, and itself."""
    marked = f"<{word}>"
    grams = {marked} | {marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)}
    return np.unique([zlib.crc32(gram.encode()) % BUCKETS for gram in grams])


@dataclass
class Model:
    """What scoring needs of the trained vectors: each n-gram's pull towards toxic."""

    pull: np.ndarray
    span: int
    scale: float = 1.0
    shift: float = 0.0

    def __post_init__(self):
        self.words: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": {}}

    def worst(self, text: str) -> float:
        """The log-odds of the most toxic passage; missing words of a short text count as 0."""
        found, known = WORD.findall(text.lower()), self.words
        missing = {w for w in found if w not in known}
        if len(known) + len(missing) > 600_000:
            known.clear()
            missing = set(found)
        for word in missing:
            known[word] = float(self.pull[ngrams(word)].mean())
        pulls = np.array([known[w] for w in found] or [0.0])
        total = np.concatenate([[0.0], np.cumsum(pulls)])
        within = total[self.span:] - total[:-self.span] if len(found) > self.span else total[-1:]
        return self.scale * float(within.max()) + self.shift


@dataclass
class Sample:
    """Labelled documents as numbers: passages of word numbers (-1: none), and their n-grams."""

    passages: np.ndarray
    owner: np.ndarray
    word: np.ndarray
    gram: np.ndarray
    grams_in_word: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, documents: list[str], span: int) -> Sample:
        vocabulary: dict[str, int] = {}
        grams: list[np.ndarray] = []
        passages, owner, spread = [], [], np.zeros(BUCKETS, int)
        for n, text in enumerate(documents):
            ids = []
            for word in WORD.findall(text.lower()):
                if word not in vocabulary:
                    vocabulary[word] = len(vocabulary)
                    grams.append(ngrams(word))
                ids.append(vocabulary[word])
            if ids:
                spread[np.unique(np.concatenate([grams[i] for i in set(ids)]))] += 1
            ids += [-1] * (-len(ids) % span or span * (not ids))
            passages.append(np.array(ids, "int32").reshape(-1, span))
            owner += [n] * len(passages[-1])
        known = spread >= max(5, len(documents) // 100)
        flat = np.concatenate([*grams, np.empty(0, int)]).astype(int)
        sizes = np.array([len(g) for g in grams], int)
        word, used = np.repeat(np.arange(len(grams)), sizes), known[flat]
        return cls(np.concatenate(passages), np.array(owner), word[used],
                   (np.cumsum(known) - 1)[flat[used]], sizes, known)


def train(documents: list[str], toxic: np.ndarray, prior: float, span: int = 5, size: int = 4,
          steps: int = 60, rate: float = 0.05, decay: float = 3e-4, seed: int = 7) -> Model:
    """Fit vectors and softmax on labelled documents.

    N-grams of fewer than 1% of the documents (five at least) get no vector, so that no document
    is learnt by heart.  ``prior`` is the share of toxic documents outside the sample.
    """
    rng, sample = np.random.default_rng(seed), Sample.of(documents, span)
    words, buckets = len(sample.grams_in_word), int(sample.known.sum())
    vectors = rng.normal(0, 0.1, (buckets, size))
    softmax, bias = rng.normal(0, 0.5, (size, 2)), np.zeros(2)
    parameters = vectors, softmax, bias
    slopes_seen = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    label = toxic[sample.owner].astype(int)
    chosen = np.arange(len(label))

    for step in range(1, steps + 1):
        by_word = np.stack([np.bincount(sample.word, vectors[sample.gram, d], words + 1)
                            for d in range(size)], axis=1)
        by_word[:words] /= sample.grams_in_word[:, None]
        if step >= 15 and step % 5 == 0:  # from now on the worst passage stands for a document
            odds = by_word[sample.passages].sum(axis=1) @ (softmax[:, 1] - softmax[:, 0])
            order = np.lexsort((-odds, sample.owner))
            chosen = order[np.append(True, np.diff(sample.owner[order]) > 0)]
        rows, truth = sample.passages[chosen], label[chosen]
        total = by_word[rows].sum(axis=1)
        logits = total @ softmax + bias
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(truth)), truth] -= 1
        error *= (0.5 / np.bincount(truth, minlength=2).clip(1))[truth][:, None]
        slope, back = decay * vectors, error @ softmax.T
        for d in range(size):
            to_word = np.bincount(rows.ravel() % (words + 1), np.repeat(back[:, d], span),
                                  words + 1)[:words] / sample.grams_in_word
            slope[:, d] += np.bincount(sample.gram, to_word[sample.word], buckets)
        for value, now, (mean, square) in zip(
                parameters, (slope, total.T @ error, error.sum(axis=0)), slopes_seen):
            mean += 0.1 * (now - mean)
            square += 0.01 * (now * now - square)
            value -= rate * (mean / (1 - 0.9 ** step)) / (
                np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    pull = np.zeros(BUCKETS)
    pull[sample.known] = vectors @ (softmax[:, 1] - softmax[:, 0])
    model = Model(pull, span)
    _calibrate(model, np.array([model.worst(t) for t in documents]), toxic, prior)
    return model


def _calibrate(model: Model, odds: np.ndarray, toxic: np.ndarray, prior: float) -> None:
    """Put even odds where the sample, weighted to the true share of toxic texts, errs least."""
    if toxic.all() or not toxic.any():
        model.shift = 20.0 if toxic.any() else -20.0
        return
    weight = np.where(toxic, prior / toxic.mean(), (1 - prior) / (1 - toxic.mean()))
    order = np.argsort(odds)
    lost = np.cumsum(np.where(toxic[order], weight[order], 0))
    spared = np.cumsum(np.where(toxic[order], 0, weight[order]))
    errors = lost + spared[-1] - spared
    cuts = (odds[order] + odds[np.append(order[1:], order[-1])]) / 2
    errors[cuts <= 0] = np.inf  # a text without any telling word has odds of 0 and isn't toxic
    cut = float(np.median(cuts[errors <= errors.min() + 1e-9])) if cuts[-1] > 0 else 1e-6
    spread = max(1e-6, float(np.abs(odds - cut).mean()))
    model.scale, model.shift = 3 / spread, -3 * cut / spread


def fit(docs: DataFrame, labels: DataFrame, most: int = 1000, longest: int = 100_000,
        id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Train on labelled documents: of either label, ``most`` chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1).  Texts over ``longest`` characters are
    left out of the sample, never of scoring.  Without labelled documents every text scores near 0.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not sizes:
        return Model(np.zeros(BUCKETS), 5, shift=-20.0)
    rows = []
    for toxic in sizes:
        some = labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id")
        sample = texts(docs, id_col, text_col).join(F.broadcast(some.limit(most)), "doc_id")
        rows += sample.where(F.length("text") <= longest).orderBy("doc_id").select(
            "text", "toxic").collect()
    if not rows:
        return Model(np.zeros(BUCKETS), 5, shift=-20.0)
    toxic = np.array([r.toxic == 1 for r in rows], bool)
    return train([r.text for r in rows], toxic, sizes.get(1, 0) / sum(sizes.values()))


def scored(docs: DataFrame, model: Model, text_col: str = "text", name: str = "score"
           ) -> DataFrame:
    """The columns of ``docs`` with the toxicity (0 to 1) of each row's whole text as ``name``.

    A column that has this name already is replaced.  A null or empty text scores as one without any
    telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            odds = np.array([shared.value.worst(text) for text in batch], "float64")
            yield pd.Series(1 / (1 + np.exp(-odds.clip(-50, 50))))

    return docs.withColumn(name, toxicity(whole(text_col)))
