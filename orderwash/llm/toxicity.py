"""Toxicity scores by a factorization machine over hashed terms.

A linear model adds up the weight of each term. A factorization machine (Rendle, 2010) also gives
each term a short vector, and the product of two terms' vectors is the weight of their meeting in one
text. So it learns that an insult beside the mention of a group is worse than the two apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwash.llm.terms import Adam, interacting_terms, labelled_terms, locate, sample_classes, sigmoid, telling_terms
from orderwash.llm.textarrays import LETTERS, find_words, slices


#: Bytes of the word beginnings that count as terms of their own, so inflected insults are known.
HEADS = (4, 5, 6, 7)


def words_and_heads(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text (runs of letters and digits, A-Z as a-z) and how they begin."""
    words = find_words(texts, LETTERS)
    parts = [(words.row, words.hash), *(words.heads(size) for size in HEADS)]
    return np.concatenate([x for x, _ in parts]), np.concatenate([x for _, x in parts])


@dataclass
class FactorizationMachine:
    vocabulary: np.ndarray
    parameters: dict[str, np.ndarray]

    def raw(self, row: np.ndarray, at: np.ndarray, rows: int) -> np.ndarray:
        """Log-odds of each text."""
        factors = self.parameters["factors"][at]
        sums = np.stack([np.bincount(row, f, rows) for f in factors.T], axis=1)
        squares = np.bincount(row, (factors**2).sum(axis=1), rows)
        linear = np.bincount(row, self.parameters["weights"][at], rows)
        return self.parameters["bias"] + linear + ((sums**2).sum(axis=1) - squares) / 2

    def score(self, texts: pa.Array) -> np.ndarray:
        row, at = locate(*words_and_heads(texts), self.vocabulary)
        return sigmoid(self.raw(row, at, len(texts)))


def fit(row: np.ndarray, terms: np.ndarray, labels: np.ndarray, factors: int = 8, steps: int = 400, decay: float = 1e-4) -> FactorizationMachine:
    """Fit to the terms of labelled texts (1: toxic) by logistic loss; both classes weigh alike.

    Texts and terms are few enough here for a dense matrix, so each step is two products of matrices.
    """
    vocabulary = np.union1d(telling_terms(row, terms, labels), interacting_terms(row, terms, labels))
    row, at = locate(row, terms, vocabulary)
    start = np.random.default_rng(3).normal(0, 0.05, (len(vocabulary), factors))
    model = FactorizationMachine(vocabulary, {"bias": np.zeros(1), "weights": np.zeros(len(vocabulary)), "factors": start})
    if not len(labels):
        return model
    share = np.clip(np.mean(labels == 1), 1e-3, 1 - 1e-3)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    adam = Adam(model.parameters, 0.05)
    present = np.zeros((len(labels), len(vocabulary)), np.float32)
    present[row, at] = 1
    for _ in range(steps):
        bias, weights, factors = model.parameters.values()
        found = present @ np.column_stack([weights, (factors**2).sum(axis=1), factors]).astype(np.float32)
        linear, squares, sums = found[:, 0], found[:, 1], found[:, 2:]
        error = weight * (sigmoid(bias + linear + ((sums**2).sum(axis=1) - squares) / 2) - (labels == 1))
        slopes = present.T @ np.column_stack([error, error[:, None] * sums]).astype(np.float32)
        adam.step({
            "bias": error.sum(keepdims=True),
            "weights": slopes[:, 0] + decay * weights,
            "factors": slopes[:, 1:] - slopes[:, :1] * factors + decay * factors,
        })
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> DataFrame:
    """Add `toxicity` (0 to 1, higher: likelier toxic) to all documents.

    `docs` needs `doc_id` and `text`. `labels` (doc_id, toxic 0 or 1) names the rows to learn from; about
    `per_class` of each class are used, rows with a null in either column aren't. The score depends on
    the text alone: each term counts once, wherever it stands. Terms that tell nothing alone are learned where
    they matter beside another. Null and empty texts get the score of
    a text without telling terms, and so does every text if there is nothing to learn from.

    Returns all columns of `docs`; `toxicity` replaces one of that name.
    """
    docs = docs.drop("toxicity")
    rows = labels.where("doc_id is not null").select("doc_id", F.col("toxic").alias("label"))
    model = fit(*labelled_terms(docs, sample_classes(rows, "label", per_class, "doc_id"), words_and_heads))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = dict(zip(batch.schema.names, batch.columns))
            yield pa.RecordBatch.from_pydict(columns | {"toxicity": pa.array(shared.value.score(batch.column("text")))})

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())]))
