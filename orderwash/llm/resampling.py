"""Choosing documents that resemble target texts, by importance resampling over hashed word runs.

Following Xie et al. (2023), texts are seen as bags of words and short word runs in a fixed number of
hash buckets. A bucket's gain is the logarithm of how much more often target texts use it than the
documents do, and a document's weight is the sum of its gains. Adding independent Gumbel noise to the
weights and keeping the highest draws without replacement in proportion to the importance.

A batch's texts are joined with a separator, so one pass of one pattern finds all their words. The
offsets of the texts then tell which runs would reach from one text into the next; these are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwash.llm.scratch import staged
from orderwash.llm.textarrays import slices, text_bytes
from orderwash.operators.numbering import number_rows

#: A word: letters and digits of ASCII, in lower case, and all other characters, as UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class _Buckets(dict):
    """Bucket by word run, worked out when first asked for."""

    def __init__(self, buckets: int) -> None:
        self.buckets = buckets

    def __missing__(self, run: bytes) -> int:
        if len(self) > 1_000_000:  # rare runs never end
            self.clear()
        self[run] = found = crc32(run) % self.buckets
        return found


def find_features(texts: pa.Array, longest: int, bucket: _Buckets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every run of up to `longest` words within a text, and each text's number of words."""
    data, offsets = text_bytes(texts)
    begins = offsets[:-1] + np.arange(len(texts))
    parts = [data[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    found = [(match.start(), match[0]) for match in _WORD.finditer(b"\n".join(parts).lower())]
    starts, words = np.array([a for a, _ in found], np.int64), [word for _, word in found]
    row = np.searchsorted(begins, starts, side="right") - 1
    rows, buckets = [], []
    for size in range(1, longest + 1):
        runs = words if size == 1 else map(b" ".join, zip(*(words[k:] for k in range(size))))
        own = np.fromiter(map(bucket.__getitem__, runs), np.int64)
        within = row[: len(own)] == row[size - 1 :][: len(own)]
        rows.append(row[: len(own)][within])
        buckets.append(own[within])
    return np.concatenate(rows), np.concatenate(buckets), np.bincount(row, minlength=len(texts))


def count_buckets(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, bucket = np.zeros(buckets, np.int64), _Buckets(buckets)
        for batch in slices(batches):
            total += np.bincount(find_features(batch.column("text"), longest, bucket)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(docs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of each bucket's share in the targets over that in the documents.

    Every bucket counts once more than it was seen, so that none has a share of 0.
    """
    size, own, aim = len(docs), int(docs.sum()), int(targets.sum())
    return np.array([floor(1000 * log((t + 1) * (own + size) / ((s + 1) * (aim + size)))) for s, t in zip(docs.tolist(), targets.tolist())], np.int64)


def resample(
    docs: DataFrame, targets: DataFrame, percent: float = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Draw documents that resemble the target texts.

    `docs` needs `doc_id` (integer) and `text`, `targets` needs `text`. Features are runs of up to `longest`
    words, repeats included; words are runs of letters and digits without regard to the case of A-Z. Of the
    documents with `min_words` or more, `percent` per cent are drawn, rounded down.

    Returns the columns of `docs` but the text, which would only be moved about, and the struct `draw`, which
    replaces a column of that name: `n_features`, `weight`, `score` (the weight with noise, both in
    thousandths) and `rank`, from 1 in falling order of score, ties by doc_id, and null for documents not drawn.
    Null and empty texts have no features and weight 0. The noise depends on `seed` and doc_id alone; documents
    without one share theirs, and come last in ties.
    """
    docs = docs.drop("draw")
    gains = bucket_gains(count_buckets(docs, buckets, longest), count_buckets(targets, buckets, longest))
    found = "n_words long, n_features long, weight long"
    names = [name for name in docs.columns if name != "text"]
    schema = T.StructType([*(x for x in docs.schema.fields if x.name != "text"), T.StructField("draw", T._parse_datatype_string(found))])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = _Buckets(buckets)
        for batch in slices(batches):
            row, own, n_words = find_features(batch.column("text"), longest, bucket)
            weight = np.zeros(batch.num_rows, np.int64)
            np.add.at(weight, row, gains[own])
            counts = [n_words, np.bincount(row, minlength=batch.num_rows), weight]
            draw = pa.StructArray.from_arrays([pa.array(x) for x in counts], ["n_words", "n_features", "weight"])
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), draw], schema.names)

    uniform = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((uniform.cast("double") + 0.5) / 2.0**32)))
    weighed = docs.mapInArrow(weigh, schema).withColumn("draw", F.col("draw").withField("score", F.col("draw.weight") + noise))
    weighed = staged(weighed, "weights")
    enough = F.col("draw.n_words") >= min_words
    drawn = floor(weighed.where(enough).count() * percent / 100)
    order = [F.col("draw.score").desc(), F.col("doc_id").asc_nulls_last()]
    ranked = number_rows(weighed.where(enough).select(F.struct("*").alias("row"), "draw", "doc_id"), order, "rank")
    place = F.when(F.col("rank") <= drawn, F.col("rank"))
    rest = weighed.where(~enough).select(F.struct("*").alias("row"), F.lit(None).cast("long").alias("place"))
    both = ranked.select("row", place.alias("place")).union(rest)
    draw = F.struct("row.draw.n_features", "row.draw.weight", "row.draw.score", F.col("place").alias("rank"))
    return both.select(*[F.col(f"row.`{name}`") for name in names], draw.alias("draw"))
