"""Ranked lexical search of many queries at once, as multiplication of dense matrices.

A document's score for an item is the sum, over the item's terms, of a weight that falls with the number
of documents holding the term times an impact that grows with how often this document does. For a
block of items, the weights make a matrix of terms by items and the impacts one of documents by terms.
Their product has all scores. Only the items' own terms have a row, so the matrices are small enough to
be dense, and BLAS multiplies them far faster than postings could be merged.

All numbers are whole. The matrices are cut into tiles of so few terms that partial sums stay below 2**53,
up to which doubles are exact, and the sums of tiles are added as integers. So scores don't depend on the
order of additions, and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwash.llm.scratch import staged
from orderwash.llm.textarrays import LETTERS, Words, find_words, slices
from orderwash.operators.sets import union_by_name

#: Items that are scored in one pass over the documents, on average.
ITEMS = 512
#: Terms and documents in a tile. A product of weight and impact is below 2**36, even with 2**64 documents.
TERMS, DOCS = 4096, 256
#: An impact is below this.
IMPACT = 1_000_000


@dataclass
class ItemBlock:
    """Ids of some items, the sorted hashes of their terms, and which item (column) has which term (row)."""

    ids: pa.Array
    vocabulary: np.ndarray
    holds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> ItemBlock:
        ids = rows.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
        words = find_words(rows.column("text").combine_chunks(), LETTERS)
        vocabulary, at = np.unique(words.hash, return_inverse=True)
        holds = np.zeros((len(vocabulary), len(ids.dictionary)), bool)
        holds[at, ids.indices.to_numpy()[words.row]] = True
        return cls(ids.dictionary, vocabulary, holds)

    def count(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, term and number of the block's terms in each text, by row and term."""
        at = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hash
        pairs, times = np.unique(words.row[known] * len(self.vocabulary) + at[known], return_counts=True)
        return pairs // len(self.vocabulary), pairs % len(self.vocabulary), times


def _statistics(shared):
    """Per term the number of documents that hold it, then that of documents with terms and of all terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        size = len(block.vocabulary)
        totals = np.zeros(size + 2, np.int64)
        for batch in slices(batches):
            words = find_words(batch.column("text"), LETTERS)
            totals[:size] += np.bincount(block.count(words)[1], minlength=size)
            totals[size:] += np.count_nonzero(words.counts), len(words.hash)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["term", "n"])

    return count


class Best:
    """The `k` best documents of each item so far: highest scores first, then smallest ids."""

    def __init__(self, items: int, k: int) -> None:
        self.k, self.least = k, np.ones(items, np.int64)
        self.held = np.zeros((3, 0), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        self.held = np.concatenate([self.held, [item, scores[row, item], ids[row]]], axis=1)
        if self.held.shape[1] > 4 * self.k * len(self.least):
            self.prune()

    def prune(self) -> np.ndarray:
        item, score, ids = self.held = self.held[:, np.lexsort((self.held[2], -self.held[1], self.held[0]))]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.k - 1
        self.least[item[last]] = score[last]  # ties may still have smaller ids
        self.held = self.held[:, place < self.k]
        return self.held


def _scores(shared, docs: int, terms: int, k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, weights = shared.value
        tiles = [(a, weights[a : a + TERMS, None] * block.holds[a : a + TERMS].astype(float)) for a in range(0, len(weights), TERMS)]
        best, none = Best(len(block.ids), k), np.iinfo(np.int64).max
        for batch in slices(batches):
            words = find_words(batch.column("text"), LETTERS)
            ids = batch.column("doc_id").fill_null(none).to_numpy()
            row, term, times = block.count(words)
            # Python's integers, as the product can pass 2**63.
            length = np.array([50 + 50 * n * docs // terms if n else 0 for n in words.counts.tolist()], np.int64)
            impact = 1000 * IMPACT * times // (1000 * times + 20 * length[row])
            for first in range(0, len(ids), DOCS):
                cut = slice(*np.searchsorted(row, [first, first + DOCS]))
                total = np.zeros((min(DOCS, len(ids) - first), len(block.ids)), np.int64)
                for begin, matrix in tiles:
                    own = np.flatnonzero((term[cut] >= begin) & (term[cut] < begin + TERMS)) + cut.start
                    dense = np.zeros((len(total), len(matrix)))
                    dense[row[own] - first, term[own] - begin] = impact[own]
                    total += (dense @ matrix).astype(np.int64)
                best.add(total, ids[first : first + DOCS])
        item, scores, ids = best.prune()
        columns = [block.ids.take(pa.array(item)), pa.array(ids, mask=ids == none), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return score


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """Rank the `k` best documents for each item.

    `docs` needs `doc_id` (integer) and `text`, `items` needs `item_id` and `text`; other columns are
    ignored. Terms are runs of letters and digits, compared without regard to the case of A-Z.

    Returns `item_id, rank, doc_id, score` for documents that share a term with the item: ranks from 1,
    higher scores first, ties by ascending doc_id, rows without a doc_id last. Rows that repeat an item_id
    are one item with the terms of all, and so are rows without one. Repeated documents are ranked one by
    one. Null and empty texts have no terms, so such items have no rows.

    Items are taken in blocks of a few hundred, each with two passes over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = max(1, ceil(items.count() / ITEMS))
    kind = items.schema["item_id"].dataType.simpleString()
    found = [spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")]
    for number in range(blocks):
        own = items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number)
        block = ItemBlock.of(own.toArrow())
        if not len(block.vocabulary):
            continue
        counts = texts.select("text").mapInArrow(_statistics(spark.sparkContext.broadcast(block)), "term long, n long")
        counts = dict(map(tuple, counts.groupBy("term").agg(F.sum("n")).collect()))
        size = len(block.vocabulary)
        n_docs, n_terms = counts.get(size, 0), counts.get(size + 1, 0)
        weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * counts.get(term, 0) + 1))) for term in range(size)], float)
        shared = spark.sparkContext.broadcast((block, weights))
        found.append(staged(texts.mapInArrow(_scores(shared, n_docs, n_terms, k), found[0].schema), "found"))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = union_by_name(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
