"""Hashed terms of labelled documents, as the text classifiers learn from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.llm.textarrays import slices

#: A function from texts to the terms found in them, as arrays of the text's row and the term's hash.
Terms = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def sample_classes(rows: DataFrame, label: str, per_class: int, key: str) -> DataFrame:
    """About `per_class` rows of each class, or all if it has fewer, chosen by the hash of `key`.

    Classes are few, as a model has an output for each; null is none.
    """
    shares = rows.where(F.col(label).isNotNull()).groupBy(label).agg((F.lit(per_class) / F.count("*")).alias("_share"))
    picked = F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.col("_share") * 1_000_000
    return rows.join(F.broadcast(shares), label).where(picked).drop("_share")


def labelled_terms(docs: DataFrame, labels: DataFrame, find: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of the labelled documents: row, hash, and each row's label.

    `labels` (doc_id, label) is a bounded sample, so it can be sent to all documents and the terms of
    its documents fit on the driver.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, found = find(batch.column("text"))
            order = np.lexsort((found, row))
            row, found = row[order], found[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
            row, found = row[new], found[new]
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("label"), lists], ["label", "terms"])

    sample = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", F.col("label").cast("long"))
    table = sample.mapInArrow(terms, "label long, terms array<long>").toArrow().combine_chunks()
    lists = table.column("terms").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) and lists.num_chunks else lists
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())) if len(lists) else np.zeros(0, np.int64)
    return row, lists.flatten().to_numpy().astype(np.int64).view(np.uint64), table.column("label").to_numpy()


def telling_terms(row: np.ndarray, terms: np.ndarray, labels: np.ndarray, most: int = 4096, least: float = 20.0) -> np.ndarray:
    """Sorted hashes of the terms whose presence depends most on the label.

    Measured by the G statistic over classes; terms under `least` can't be told from chance. Without
    this choice, the many rare words of long texts would add up to noise.
    """
    vocabulary, at = np.unique(terms, return_inverse=True)
    classes = np.unique(labels)
    seen = np.stack([np.bincount(at[labels[row] == c], minlength=len(vocabulary)) for c in classes] or [np.zeros(0)])
    sizes = np.array([[np.sum(labels == c)] for c in classes], float)
    total = seen.sum(axis=0)
    expected = sizes * total / max(1, len(labels))
    parts = [(seen, expected), (sizes - seen, sizes - expected)]
    score = 2 * sum((o * np.log(np.maximum(o, 1e-9) / np.maximum(e, 1e-9))).sum(axis=0) for o, e in parts)
    best = np.argsort(-score, kind="stable")[:most]
    return np.sort(vocabulary[best[score[best] >= least]])


def interacting_terms(row: np.ndarray, terms: np.ndarray, labels: np.ndarray, common: int = 2048, least: float = 40.0) -> np.ndarray:
    """Sorted hashes of the terms that tell the classes apart together with another term.

    A term can be as frequent in one class as in the other and still matter beside a second one. So each
    pair of the `common` terms that vary most between texts is measured by what the G statistic of the two
    together exceeds the sum of their own. `least` is higher than for single terms, as there are millions of pairs.
    """
    vocabulary, at = np.unique(terms, return_inverse=True)
    seen = np.bincount(at, minlength=len(vocabulary))
    chosen = np.argsort(-np.minimum(seen, len(labels) - seen), kind="stable")[:common]
    place = np.full(len(vocabulary), -1)
    place[chosen] = np.arange(len(chosen))
    held = place[at] >= 0
    present = np.zeros((len(labels), len(chosen)), np.float32)
    present[row[held], place[at[held]]] = 1
    total = present.T @ present
    own, both = np.zeros(len(chosen)), np.zeros(total.shape)
    for c in np.unique(labels):
        part = present[labels == c]
        size, share = len(part), len(part) / len(labels)
        met = part.T @ part
        one, all_one = np.diag(met), np.diag(total)
        for mine, every in ((one, all_one), (size - one, len(labels) - all_one)):
            own += _surprise(mine, share * every)
        for mine, every in (
            (met, total),
            (one[:, None] - met, all_one[:, None] - total),
            (one - met, all_one - total),
            (size - one[:, None] - one + met, len(labels) - all_one[:, None] - all_one + total),
        ):
            both += _surprise(mine, share * every)
    gain = both - own[:, None] - own
    np.fill_diagonal(gain, 0)
    return np.sort(vocabulary[chosen[gain.max(axis=1, initial=0) >= least]])


def _surprise(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """A cell's part of the G statistic."""
    return 2 * seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))


def locate(row: np.ndarray, terms: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and vocabulary index of the terms in the vocabulary, each once per row, in row order."""
    if not len(vocabulary) or not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    maybe = np.zeros(1 << 16, bool)
    maybe[vocabulary >> np.uint64(48)] = True
    near = np.flatnonzero(maybe[terms >> np.uint64(48)])
    at = np.minimum(np.searchsorted(vocabulary, terms[near]), len(vocabulary) - 1)
    found = vocabulary[at] == terms[near]
    pairs = np.unique(row[near[found]] * len(vocabulary) + at[found])
    return pairs // len(vocabulary), pairs % len(vocabulary)


class Adam:
    """Step sizes of Kingma and Ba (2015) for a dictionary of parameters."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float) -> None:
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.999 * self.square[k] + 0.001 * g * g
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.999**self.steps)
            self.parameters[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
