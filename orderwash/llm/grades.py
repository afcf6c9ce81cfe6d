"""Expected quality grades by ordinal regression on graded ratings.

Ratings are ordered, but the steps between them needn't be equal. The cumulative link model
(McCullagh, 1980) has one weight for each hashed term, shared by all grades, and ordered thresholds on
their sum. It gives the probability of reaching each grade, so documents can be chosen by the
expected grade or by the chance to be good enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwash.llm.terms import Adam, labelled_terms, locate, sample_classes, sigmoid, telling_terms
from orderwash.llm.textarrays import LETTERS, find_words, mix, slices, text_bytes

_BYTES = np.arange(256)
#: Kinds of characters, of which three in a row make a shape.
_KIND = np.select(
    [np.isin(_BYTES, [32, 9, 11, 12, 13]), _BYTES == 10, (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), np.isin(_BYTES, list(b".,;:'\"-?()")), (_BYTES > 32) & (_BYTES < 97) | (_BYTES > 122) & (_BYTES < 128)],
    [0, 1, 2, 3, 4, 5],
    6,
).astype(np.int64)
_SHAPES = 7**3


def words_and_shapes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Terms of each text: its words, and how frequent each shape is, in powers of two.

    Shapes tell prose from shouting, symbol noise and tables whatever the words are.
    """
    words = find_words(texts, LETTERS)
    data, offsets = text_bytes(texts)
    kinds = _KIND[data]
    shape = kinds[:-2] * 49 + kinds[1:-1] * 7 + kinds[2:]
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(shape)]
    counts = np.bincount(row * _SHAPES + shape, minlength=len(texts) * _SHAPES).reshape(-1, _SHAPES)
    at, which = np.nonzero(counts)
    share = np.log2(counts[at, which] / np.diff(offsets)[at]).round().astype(np.int64)
    shapes = mix((which * 64 - share).astype(np.uint64) + np.uint64(1 << 40))
    return np.append(words.row, at), np.append(words.hash, shapes)


@dataclass
class CumulativeLink:
    vocabulary: np.ndarray
    grades: np.ndarray
    parameters: dict[str, np.ndarray]

    @property
    def thresholds(self) -> np.ndarray:
        """The first is free and the rest follow by positive steps, so they stay ordered."""
        first, steps = self.parameters["first"], self.parameters["steps"]
        return np.concatenate([first, first + np.cumsum(np.exp(steps))])[: max(0, len(self.grades) - 1)]

    def reaching(self, row: np.ndarray, at: np.ndarray, rows: int) -> np.ndarray:
        """Per text the probability of each grade above the lowest, or a higher one."""
        return sigmoid(np.bincount(row, self.parameters["weights"][at], rows)[:, None] - self.thresholds)


def fit(row: np.ndarray, terms: np.ndarray, labels: np.ndarray, steps: int = 400, decay: float = 1e-3) -> CumulativeLink:
    """Fit by maximum likelihood to the terms of rated texts."""
    vocabulary, grades = telling_terms(row, terms, labels), np.unique(labels)
    row, at = locate(row, terms, vocabulary)
    model = CumulativeLink(vocabulary, grades, {"weights": np.zeros(len(vocabulary)), "first": np.zeros(1), "steps": np.zeros(max(0, len(grades) - 2))})
    if len(grades) < 2:
        return model
    grade = np.searchsorted(grades, labels)
    adam = Adam(model.parameters, 0.05)
    for _ in range(steps):
        reach = np.column_stack([np.ones(len(labels)), model.reaching(row, at, len(labels)), np.zeros(len(labels))])
        each = np.arange(len(labels))
        above, below = reach[each, grade], reach[each, grade + 1]
        chance = np.maximum(above - below, 1e-9)
        up, down = above * (1 - above) / chance, below * (1 - below) / chance
        slope = (down - up) / len(labels)
        threshold = np.bincount(grade, up, len(grades))[1:] - np.bincount(grade + 1, down, len(grades) + 1)[1:-1]
        threshold /= len(labels)
        later = np.cumsum(threshold[::-1])[::-1]
        adam.step({
            "weights": np.bincount(at, slope[row], len(vocabulary)) + decay * model.parameters["weights"],
            "first": later[:1],
            "steps": later[1:] * np.exp(model.parameters["steps"]),
        })
    return model


def grade_documents(docs: DataFrame, ratings: DataFrame, good: int, per_grade: int = 4000) -> DataFrame:
    """Add `expected_grade` and `good_chance`, the probability of grade `good` or better.

    `docs` needs `doc_id` and `text`. `ratings` (doc_id, grade integer) names the rows to learn from;
    about `per_grade` of each grade are used, rows with a null in either column aren't. Both values
    depend on the text alone. Null and empty texts are judged by what they lack. Without ratings both are
    null; if all have one grade, that is expected.

    Returns all columns of `docs`; the new ones replace any of their names.
    """
    docs = docs.drop("expected_grade", "good_chance")
    rows = ratings.where("doc_id is not null").select("doc_id", F.col("grade").alias("label"))
    model = fit(*labelled_terms(docs, sample_classes(rows, "label", per_grade, "doc_id"), words_and_shapes))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            expected = chance = pa.nulls(batch.num_rows, pa.float64())
            if len(model.grades):
                reach = model.reaching(*locate(*words_and_shapes(batch.column("text")), model.vocabulary), batch.num_rows)
                expected = pa.array(model.grades[0] + reach @ np.diff(model.grades))
                levels = np.column_stack([np.ones(batch.num_rows), reach, np.zeros(batch.num_rows)])
                chance = pa.array(levels[:, np.searchsorted(model.grades, good)])
            columns = dict(zip(batch.schema.names, batch.columns))
            yield pa.RecordBatch.from_pydict(columns | {"expected_grade": expected, "good_chance": chance})

    new = [T.StructField(name, T.DoubleType()) for name in ("expected_grade", "good_chance")]
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *new]))
