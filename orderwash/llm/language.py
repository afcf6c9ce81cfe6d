"""Language identification by character language models.

Each language has a model of which character follows the last three, with interpolated Kneser-Ney
smoothing (Chen and Goodman, 1999). The language whose model needs the fewest bits per character
wins. If even that one is surprised more than by its own texts, the language isn't known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwash.llm.terms import sample_classes
from orderwash.llm.textarrays import slices

ORDER = 4
#: Numbers that patterns count among the letters, such as fractions and Roman numerals.
_NUMERALS = "".join(x for x in map(chr, range(0x110000)) if x.isnumeric() and not x.isalpha() and not x.isdecimal())
_OTHER = re.compile(rf"[\W\d_{''.join(x for x in _NUMERALS if x <= '\uffff')}]+")
#: Patterns try characters beyond the first 65,536 one by one, so only texts that have any are searched for these.
_WIDE = re.compile("[\U00010000-\U0010ffff]")
_WIDE_NUMERALS = re.compile(f"[{''.join(x for x in _NUMERALS if x > '\uffff')}]")
_MASKS = [np.uint64((1 << 16 * k) - 1) for k in range(ORDER + 1) if k < 4] + [np.uint64(2**64 - 1)]


def _words(text: str) -> str:
    """The text in lower case, with one space for everything between its words."""
    text = text.lower()
    if not text.isascii() and _WIDE.search(text):
        text = _WIDE_NUMERALS.sub(" ", text)
    return _OTHER.sub(" ", text).strip()


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The last four characters at each place of the texts, as one number of 16 bits each, and the row.

    Letters count in lower case; everything between words is one space.
    """
    plain = [" " + _words(text or "") + " " for text in texts]
    rows = np.repeat(np.arange(len(texts)), [len(x) - 1 if len(x) > 2 else 0 for x in plain])
    # Three spaces before each text keep it apart from the last one.
    codes = np.frombuffer("".join("  " + x for x in plain if len(x) > 2).encode("utf-32-le"), np.uint32)
    codes = ((codes ^ codes >> 16) & 0xFFFF).astype(np.uint64)
    if not len(rows):
        return np.zeros(0, np.uint64), rows
    packed = codes[3:].copy()
    for back in (1, 2, 3):
        packed |= codes[3 - back : len(codes) - back] << np.uint64(16 * back)
    first = np.concatenate([[True], rows[1:] != rows[:-1]])
    at = np.arange(len(rows)) + 3 * (np.cumsum(first) - 1)
    return packed[at], rows


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in a sorted array, and whether they are there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class KneserNey:
    """Interpolated Kneser-Ney model of one language, in sorted arrays of hashed runs of characters."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.levels = []
        for order in range(ORDER, 0, -1):
            table = np.sort(keys)
            counts = counts[np.argsort(keys)].astype(float)
            once, twice = np.sum(counts == 1), np.sum(counts == 2)
            discount = np.clip(once / max(1, once + 2 * twice), 0.1, 0.9)
            contexts, begins = np.unique(table >> np.uint64(16), return_index=True)
            totals = np.add.reduceat(counts, begins)
            kinds = np.diff(np.append(begins, len(table)))
            self.levels.append((_MASKS[order], table, np.maximum(counts - discount, 0), contexts, totals, discount * kinds))
            # Shorter runs count by how many characters they follow.
            keys, counts = np.unique(table & _MASKS[order - 1], return_counts=True)

    def chance(self, keys: np.ndarray) -> np.ndarray:
        """Probability of the last character of each run after the others."""
        chance = np.full(len(keys), 1 / 65536)
        for mask, table, counts, contexts, totals, spare in reversed(self.levels):
            own = keys & mask
            at, found = _find(table, own)
            context, known = _find(contexts, own >> np.uint64(16))
            mixed = (np.where(found, counts[at], 0) + spare[context] * chance) / totals[context]
            chance = np.where(known, mixed, chance)
        return chance


@dataclass
class LanguageModels:
    """Models of all languages, with the costs of all runs seen in any of them worked out beforehand."""

    names: list[str]
    models: list[KneserNey]
    known: np.ndarray
    costs: np.ndarray
    limits: np.ndarray
    sharpness: float = 1.0

    def bits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each model, and the number of characters."""
        keys, rows = grams(texts)
        n = np.bincount(rows, minlength=len(texts))
        if not len(keys) or not self.names:
            return np.zeros((len(texts), len(self.names))), n
        at, found = _find(self.known, keys)
        new, which = np.unique(keys[~found], return_inverse=True)
        if len(new):
            at[~found] = len(self.known) + which
        costs = np.concatenate([self.costs, self._costs(new)])
        return np.stack([np.bincount(rows, own[at], len(texts)) for own in costs.T], axis=1) / np.maximum(n, 1)[:, None], n

    def _costs(self, keys: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(model.chance(keys)) for model in self.models], axis=1).astype(np.float32)

    def classify(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language, its probability, whether it is accepted, whether there is a letter."""
        bits, n = self.bits(texts)
        if not self.names:
            return np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts), bool), np.zeros(len(texts), bool)
        best, each = bits.argmin(axis=1), np.arange(len(texts))
        odds = np.exp2(-self.sharpness * (bits - bits[each, best][:, None]))
        return best, 1 / odds.sum(axis=1), bits[each, best] <= self.limits[best], n > 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        keys, rows = grams(batch.column("text").to_pylist())
        names = np.array(batch.column("label").to_pylist(), object)
        for name in dict.fromkeys(names):
            own, counts = np.unique(keys[(names == name)[rows]], return_counts=True)
            labels = pa.array([name] * len(own), pa.string())
            yield pa.RecordBatch.from_arrays([labels, pa.array(own.view(np.int64)), pa.array(counts)], ["label", "key", "n"])


def learn(texts: DataFrame, per_language: int) -> LanguageModels:
    """Learn from about `per_language` of the texts of each language, given as columns text and label.

    A fifth of them isn't counted but used to set the limits of surprise and the sharpness of the
    probabilities.
    """
    texts = texts.where("text is not null").withColumn("pick", F.xxhash64("text"))
    sample = sample_classes(texts, "label", per_language, "pick").withColumn("test", F.pmod(F.col("pick"), F.lit(5)) == 0)
    counts = sample.where("not test").select("text", "label").mapInArrow(_count, "label string, key long, n long")
    counts = counts.groupBy("label", "key").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    names, models = [], []
    for name, own in counts.groupby("label", sort=True):
        names.append(name)
        models.append(KneserNey(own["key"].to_numpy().view(np.uint64), own["n"].to_numpy()))
    known = np.unique(counts["key"].to_numpy(np.int64).view(np.uint64))
    result = LanguageModels(names, models, known, np.zeros((0, len(names))), np.full(len(names), np.inf))
    if not names:
        return result
    result.costs = result._costs(known)
    shared = texts.sparkSession.sparkContext.broadcast(result)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits, n = shared.value.bits(batch.column("text").to_pylist())
            keep = pa.array(n > 0)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bits.ravel()), bits.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), lists], ["label", "bits"]).filter(keep)

    tests = sample.where("test").select("text", "label").mapInArrow(measure, "label string, bits array<double>").toArrow().to_pandas()
    tests = tests[tests["label"].isin(names)]
    if len(tests):
        bits, truth = np.stack(tests["bits"]), np.searchsorted(names, tests["label"])
        own = bits[np.arange(len(bits)), truth]
        for k in set(truth.tolist()):
            middle, high = np.quantile(own[truth == k], [0.5, 0.99])
            result.limits[k] = high + (high - middle)
        loss = lambda s: np.log2(np.exp2(-s * (bits - own[:, None])).sum(axis=1)).mean()
        result.sharpness = min((1.0, 2.0, 4.0, 8.0, 16.0), key=loss)
    return result


def identify_language(docs: DataFrame, labelled: DataFrame, per_language: int = 1000) -> DataFrame:
    """Add a struct column `language` with the language of each text.

    `docs` needs `text`. `labelled` (text, lang) is what to learn from; about `per_language` texts of each
    language are used, rows with a null aren't. The result depends on the text alone.

    `language` replaces a column of that name and has best (the likeliest language, or null if a text
    is null or has no letter, or if there is nothing to learn from), score (its probability among the
    languages learned, 0 without one) and accepted (false if the text is unlike all of them).
    """
    docs = docs.drop("language")
    models = learn(labelled.select("text", F.col("lang").alias("label")), per_language)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            best, score, accepted, letters = shared.value.classify(batch.column("text").to_pylist())
            names = [shared.value.names[k] if some else None for k, some in zip(best.tolist(), letters.tolist())]
            fields = [pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(accepted & letters)]
            language = pa.StructArray.from_arrays(fields, ["best", "score", "accepted"])
            yield pa.RecordBatch.from_pydict(dict(zip(batch.schema.names, batch.columns)) | {"language": language})

    kind = T.StructType([T.StructField("best", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    return docs.mapInArrow(identify, T.StructType([*docs.schema.fields, T.StructField("language", kind)]))
