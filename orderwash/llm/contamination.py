"""Benchmark passages in training text, found with a suffix automaton.

The automaton of all test items recognises every run of words that occurs in an item. It reads a
document word by word and always knows the longest run ending there that some item contains. Where
this run reaches the window length, its words are leaked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwash.llm.scratch import staged
from orderwash.llm.textarrays import LETTERS, find_words, slices, windows

#: Words of test items that one automaton holds, some 100 MB; more items take more passes.
AUTOMATON_WORDS = 200_000
LEAK = "n_words long, spans array<array<int>>, items array<string>"


class ItemAutomaton:
    """Generalised suffix automaton over the word hashes of test items.

    A state stands for the runs of words that end at the same places in the items; `length` is that
    of the longest, `link` the state of the longest shorter run, `items` who contains them.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.whole: dict[int, set[tuple[int, str]]] = {}
        self.shortest = window

    def _state(self, length: int, follow: dict[int, int], link: int, items: set[str]) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.items.append(items)
        return len(self.next) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state of `parent`'s longest run followed by `word`, which some item already contains."""
        state = self.next[parent][word]
        if self.length[state] == self.length[parent] + 1:
            return state
        copy = self._state(self.length[parent] + 1, dict(self.next[state]), self.link[state], set(self.items[state]))
        self.link[state] = copy
        while parent >= 0 and self.next[parent].get(word) == state:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0, set())
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def add(self, words: list[int]) -> None:
        """Items without words have no window and can't be found."""
        state = 0
        for word in words:
            state = self._extend(state, word)
        self.shortest = min(self.shortest, len(words) or self.window)

    def mark(self, item: str, words: list[int]) -> None:
        """Note the item at all states of its runs, once every item is added."""
        state = 0
        for word in words:
            state = above = self.next[state][word]
            while above > 0 and item not in self.items[above]:
                self.items[above].add(item)
                above = self.link[above]
        if words and len(words) < self.window:
            while self.length[self.link[state]] >= len(words):
                state = self.link[state]
            self.whole.setdefault(state, set()).add((len(words), item))

    def leaks(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Begin and end of each leaked run of words as it grows, with the items it comes from."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            above = state
            if length >= self.window:
                while self.length[self.link[above]] >= self.window:
                    above = self.link[above]
                yield i + 1 - length, i + 1, self.items[above]
            while above > 0 and self.whole:
                for size, item in self.whole.get(above, ()):
                    if size <= length:
                        yield i + 1 - size, i + 1, {item}
                above = self.link[above]


def _automata(items: DataFrame, window: int) -> Iterator[tuple[ItemAutomaton, np.ndarray]]:
    """Automata over all items, and the hashes of the short word runs that they contain.

    Items come to the driver one after the other and leave it with their automaton.
    """

    def finish(held: list) -> tuple[ItemAutomaton, np.ndarray]:
        automaton = ItemAutomaton(window)
        for _, words in held:
            automaton.add(words.hash.tolist())
        for item, words in held:
            automaton.mark(item, words.hash.tolist())
        gram = min(2, automaton.shortest)
        return automaton, np.unique(np.concatenate([windows(words, gram)[0] for _, words in held]))

    held, total = [], 0
    for item, text in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        words = find_words(pa.array([text], pa.string()), LETTERS)
        if held and total + len(words.hash) > AUTOMATON_WORDS:
            yield finish(held)
            held, total = [], 0
        held.append((item, words))
        total += len(words.hash)
    if held:
        yield finish(held)


def union_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping and touching spans."""
    merged: list[list[int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    return merged


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Add a struct column `leak` that tells which words of each text occur in test items.

    `docs` needs `text`, `items` needs `item_id` and `text`. Words are runs of letters and digits,
    compared without regard to the case of A-Z. A word is leaked if it lies in a run of `window` words
    that an item contains, or in the whole of an item that is shorter.

    `leak` has `n_words`, the merged `spans` of leaked words (begin and end, counted in words) and the
    sorted `items` they occur in. It replaces a column of that name. A null text has no words, and a null
    item_id counts as an empty one. Repeated rows are treated alike; without items nothing is leaked.
    """
    none = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<array<int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = T.StructType([*docs.drop("leak").schema.fields, T.StructField("leak", T._parse_datatype_string(LEAK))])
    found, passes = docs.withColumn("leak", none).select(*schema.names), 0
    for automaton in _automata(items, window):
        found = staged(found, "leaks") if passes else found
        found = found.mapInArrow(_reader(docs.sparkSession.sparkContext.broadcast(automaton)), schema)
        passes += 1
    return found if passes else found.mapInArrow(_reader(docs.sparkSession.sparkContext.broadcast((ItemAutomaton(window), np.zeros(0, np.uint64)))), schema)


def _reader(shared):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, grams = shared.value
        gram = min(2, automaton.shortest)
        known = np.zeros(1 << 20, bool)
        known[grams >> np.uint64(44)] = True
        for batch in slices(batches):
            words = find_words(batch.column("text"), LETTERS)
            before = batch.column("leak")
            spans, items = before.field("spans").to_pylist(), before.field("items").to_pylist()
            for row, begin, end in _known_runs(words, grams, known, gram, automaton.shortest):
                first = int(words.first[row])
                for a, b, names in automaton.leaks(words.hash[begin:end].tolist()):
                    spans[row].append([a + begin - first, b + begin - first])
                    items[row] = {*items[row]} | names
            leak = [
                {"n_words": n, "spans": union_spans(own), "items": sorted(names)}
                for n, own, names in zip(words.counts.tolist(), spans, items)
            ]
            columns = dict(zip(batch.schema.names, batch.columns))
            kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int32()))), ("items", pa.list_(pa.string()))])
            yield pa.RecordBatch.from_pydict(columns | {"leak": pa.array(leak, kind)})

    return read


def _known_runs(words, grams: np.ndarray, known: np.ndarray, gram: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    """Row, begin and end of the runs of words made of the items' own word pairs only.

    Every leak lies within such a run, and hardly any other text has long ones.
    """
    hashes, at = windows(words, gram)
    maybe = np.flatnonzero(known[hashes >> np.uint64(44)])
    if not len(maybe) or not len(grams):
        return
    place = np.minimum(np.searchsorted(grams, hashes[maybe]), len(grams) - 1)
    at = at[maybe[grams[place] == hashes[maybe]]]
    if not len(at):
        return
    cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(words.row[at]) != 0)) + 1
    begins, ends = at[np.concatenate([[0], cuts])], at[np.concatenate([cuts - 1, [len(at) - 1]])] + gram
    for i in np.flatnonzero(ends - begins >= shortest).tolist():
        yield int(words.row[begins[i]]), int(begins[i]), int(ends[i])


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """Cut leaked words out of the texts and drop documents that are mostly leaked.

    Takes and treats what `find_leaks` does. Each leaked span becomes a line break. Documents of which
    more than `max_share` of the words are leaked go. Returns the columns of `docs`.
    """
    columns = docs.columns
    docs = docs.withColumnRenamed("leak", "own_leak")
    found = find_leaks(docs, items, window)
    hit = F.aggregate("leak.spans", F.lit(0).cast("long"), lambda total, x: total + x[1] - x[0])
    found = found.where(hit <= F.col("leak.n_words") * max_share)
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            for row, spans in enumerate(batch.column("leak").field("spans").to_pylist()):
                if spans:
                    words, data, at, parts = find_words(pa.array([texts[row]]), LETTERS), texts[row].encode(), 0, []
                    for begin, end in spans:
                        parts.append(data[at : words.start[begin]])
                        at = int(words.end[end - 1])
                    texts[row] = b"\n".join([*parts, data[at:]]).decode()
            columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in names})

    return found.mapInArrow(cut, docs.schema).withColumnRenamed("own_leak", "leak").select(*columns)
