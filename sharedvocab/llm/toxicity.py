"""Score toxicity categories with a chain of linear classifiers.

Categories are predicted in order, and each model also sees the probabilities of the
categories before it. In training, those come from models that were fitted without the row.
"""

from __future__ import annotations

import pickle
import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.llm.common import read

#: Labelled rows that the models are fitted on, at most: those with the smallest hashed ids.
TRAIN_ROWS = 5000
#: Documents whose words are held at once.
ROWS = 500
FOLDS = 3
MOST_WORDS = 300
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    """Weights of words that a document has, of earlier categories' probabilities, and of nothing (last)."""

    words: dict[str, int]
    weights: np.ndarray

    def scores(self, docs: Sequence[set[str]], before: np.ndarray) -> np.ndarray:
        out = before @ self.weights[len(self.words): -1] + self.weights[-1]
        for i, own in enumerate(docs):
            for word in own & self.words.keys():
                out[i] += self.weights[self.words[word]]
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit_category(docs: Sequence[set[str]], before: np.ndarray, label: np.ndarray, penalty: float = 1.0) -> Model:
    """Logistic regression by Newton's method on the words that tell the label best."""
    n, positive = len(docs), max(int(label.sum()), 1)
    all_, ours = Counter(w for d in docs for w in d), Counter(w for d, y in zip(docs, label) if y for w in d)
    share = positive / max(n, 1)
    least = max(3, n // 1000)
    told = {w: abs(ours[w] - k * share) / (k * share * (1 - share) + 1) ** 0.5 for w, k in all_.items() if k >= least}
    words = {w: i for i, w in enumerate(sorted(told, key=lambda w: (-told[w], w))[:MOST_WORDS])}
    x = np.zeros((n, len(words) + before.shape[1] + 1))
    for i, own in enumerate(docs):
        x[i, [words[w] for w in own & words.keys()]] = 1
    x[:, len(words): -1], x[:, -1] = before, 1
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), x.T @ (label - p) - ridge * weights)
        weights += step
        if abs(step).max() < 1e-4:
            break
    return Model(words, weights)


def fit_chain(docs: Sequence[set[str]], labels: np.ndarray) -> list[Model]:
    """A model for each column of ``labels``; each fold's probabilities come from models of the other folds."""
    chain, before = [], np.zeros((len(docs), 0))
    fold = np.arange(len(docs)) % FOLDS
    for label in labels.T:
        chain.append(fit_category(docs, before, label))
        held_out = np.zeros(len(docs))
        for k in range(FOLDS):
            train, rest = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if len(train) and len(rest):
                model = fit_category([docs[i] for i in train], before[train], label[train])
                held_out[rest] = model.scores([docs[i] for i in rest], before[rest])
        before = np.column_stack([before, held_out])
    return chain


def _word_set(text: str | None) -> set[str]:
    return set(map(sys.intern, _WORD.findall((text or "").lower())))


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str]) -> list[Model]:
    """Fit the chain on documents joined with labels: (doc_id, one 0/1 column for each category).

    Rows with a null label or text are left out. Fitting runs in one task, on ``TRAIN_ROWS`` rows at most.
    """
    chosen = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS)
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")  # TRAIN_ROWS small rows

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("doc_id")
        chain = fit_chain([_word_set(t) for t in sample["text"]], sample[list(categories)].to_numpy(dtype=float))
        return pd.DataFrame({"model": [pickle.dumps(chain)]})

    found = rows.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(fit, "model binary").collect()
    return pickle.loads(bytes(found[0].model)) if found else []


def score(docs: DataFrame, chain: list[Model], categories: Sequence[str]) -> DataFrame:
    """(doc_id, p_<category>...) for each document, its whole text read; without a model, probabilities are null."""
    names = [f"p_{c}" for c in categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            own = [_word_set(t.as_py()) for t in batch.column(1)]
            before = np.zeros((len(own), 0))
            for model in chain:
                before = np.column_stack([before, model.scores(own, before)])
            columns = [pa.array(p) for p in before.T] if chain else [pa.nulls(len(own), pa.float64()) for _ in names]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, ", ".join(["doc_id long", *(f"{n} double" for n in names)]))


CATEGORIES = ("low_quality", "toxic")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> list[Model]:
    """The chain of both labelled categories: poor text first, then toxicity."""
    return train(docs, labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"), CATEGORIES)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probabilities, and whether it is toxic; a null text is not."""
    docs = read(spark, data_dir, "documents")
    scored = score(docs, toxicity_model(docs, read(spark, data_dir, "labels")), CATEGORIES)
    return scored.withColumn("toxic", F.coalesce(F.col("p_toxic") >= 0.5, F.lit(False)))
