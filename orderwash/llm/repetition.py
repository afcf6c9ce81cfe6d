"""Quality rules on repetition within a document, by suffix arrays over its words.

In a suffix array, the places where a passage recurs stand side by side, and the longest common
prefix of neighbours tells how far they agree. Each maximal repeated passage is an interval of
such neighbours. The rules limit the share of a document that repeated passages cover together and
the length of the longest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwash.llm.textarrays import SPACED_CASED, Words, find_words, mix, slices, windows

#: Words of the shortest repeated passage that counts.
WINDOW = 5
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BLANK = " \t\n\x0b\x0c\r"
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def longest_repeats(tokens: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest run of tokens from there that also occurs elsewhere.

    Sorts all suffixes by prefix doubling. The ranks of each doubling are kept: from the longest to
    the shortest, they measure the common prefix of neighbours in the suffix array.
    """
    n = len(tokens)
    if not n:
        return np.zeros(0, np.int64)
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    ranks, step = [rank], 1
    while rank.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1].astype(np.int64)
        ranks.append(rank)
        step *= 2
    suffixes = np.argsort(rank)
    one, two, common = suffixes[:-1], suffixes[1:], np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        size = 1 << level
        a, b = one + common, two + common
        fits = np.maximum(a, b) + size <= n
        same = fits & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        common += same * size
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, one, common)
    np.maximum.at(longest, two, common)
    return longest


def repeated(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text the number of words in repeated passages of WINDOW words or more, and the longest.

    Passages can't overlap the rest of a text, in which no run of WINDOW words recurs, so only the
    stretches where some do enter the suffix array.
    """
    covered, longest = np.zeros(words.rows, np.int64), np.zeros(words.rows, np.int64)
    hashes, at = windows(words, WINDOW)
    hashes = mix(hashes + mix(words.row[at].astype(np.uint64)))
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    starts = np.zeros(len(words.hash) + 1, np.int64)
    for side in (order[1:][equal], order[:-1][equal]):
        starts[at[side]] = 1
    if not starts.any():
        return covered, longest
    inside = _cover(np.flatnonzero(starts), WINDOW, len(starts))
    places = np.flatnonzero(inside)
    # A number of its own ends each stretch; texts don't share tokens.
    ends = np.flatnonzero(~np.append(inside[places[:-1] + 1] & (words.row[places[1:]] == words.row[places[:-1]]), False)) + 1
    tokens = mix(words.hash[places] + mix(words.row[places].astype(np.uint64)))
    tokens = np.insert(tokens, ends, np.arange(len(ends), dtype=np.uint64))
    places = np.insert(places, ends, -1)
    lengths = longest_repeats(tokens)
    lengths[(lengths < WINDOW) | (places < 0)] = 0
    begins = np.flatnonzero(lengths)
    within = _cover(begins, lengths[begins], len(tokens)) & (places >= 0)
    covered += np.bincount(words.row[places[within]], minlength=words.rows)
    np.maximum.at(longest, words.row[places[begins]], lengths[begins])
    return covered, longest


def _cover(begins: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n places lie in any of the spans."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, np.minimum(begins + lengths, n), -1)
    return np.cumsum(change)[:n] > 0


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = find_words(batch.column("text"), SPACED_CASED)
        per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[words.offsets])
        chars = per_text((SPACED_CASED != 0)[words.data] & ((words.data & 0xC0) != 0x80))
        lines = [[x for x in (text or "").split("\n") if x.strip(_BLANK)] for text in batch.column("text").to_pylist()]
        same_lines = np.array([len(x) - len(set(x)) for x in lines])
        values = (words.counts, chars, per_text(_SYMBOLS[words.data]), same_lines, *repeated(words))
        columns = dict(zip(batch.schema.names, batch.columns))
        quality = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in values], FIELDS)
        yield pa.RecordBatch.from_pydict(columns | {"quality": quality})


def repetition_rules(docs: DataFrame, min_words: int = 10, max_percent: int = 20, max_repeat: int = 200) -> DataFrame:
    """Add a struct column `quality` with measures of each text and the verdict `kept`.

    `docs` needs `text`. Words are split at white space and compared with case. Repeated passages have 5
    words or more, and every occurrence counts. A document is rejected if it has fewer than
    `min_words` words, if repeated passages cover more than `max_percent` percent of them, or if the
    longest repeated passage exceeds `max_repeat` words.

    `quality` replaces a column of that name and has n_words, word_chars (characters in words), n_symbols
    (any of #*$%&|<>), n_dup_lines (lines with a word that repeat an earlier line), n_repeat_words (words
    in repeated passages), longest_repeat (words), base_failed (one of the first two rules) and kept. A
    null text has no words, so it is rejected. Repeated rows are judged alike.
    """
    docs = docs.drop("quality")
    measures = T.StructType([T.StructField(name, T.LongType()) for name in FIELDS])
    measured = docs.mapInArrow(_measure, T.StructType([*docs.schema.fields, T.StructField("quality", measures)]))
    words, repeats = F.col("quality.n_words"), F.col("quality.n_repeat_words")
    failed = (words < min_words) | (100 * repeats > max_percent * words)
    kept = ~failed & (F.col("quality.longest_repeat") <= max_repeat)
    return measured.withColumn("quality", F.struct("quality.*", failed.alias("base_failed"), kept.alias("kept")))
