"""Best-fit packing of documents into training sequences of one length.

Each piece goes to the fullest sequence that has room for it and doesn't conflict: no sequence holds
two copies or near copies of a text, or more than a few pieces of one source, so the model doesn't
see them in one context. Packing groups of a few thousand pieces on their own wastes about one sequence each and
lets the groups run in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.llm.components import components
from orderwash.llm.near_duplicates import near_duplicates
from orderwash.llm.scratch import staged
from orderwash.llm.textarrays import LETTERS, SPACED, find_words, mix, slices

#: Pieces that are packed together, on average.
GROUP_PIECES = 4096
#: What is returned of each piece.
PLACES = ["doc_id", "piece", "n_words", "begin", "chars", "bin_id", "bin_offset"]


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[tuple[int, int]]:
    """Sequence and offset for each piece, largest pieces first.

    Open sequences stand in the order of their free room. The search starts at the first with enough
    room and goes on to the next larger until one doesn't conflict. A sequence carries a bitmap of its
    sources, with `per_source` bits for each, and one of its clusters of copies.
    """
    source_bit = {x: per_source * i for i, x in enumerate(dict.fromkeys(sources))}
    copies = [x for x, n in Counter(clusters).items() if n > 1]
    cluster_bit = {x: 1 << i for i, x in enumerate(copies)}
    free: list[tuple[int, int]] = []
    seen_sources, seen_clusters, out = [], [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        last, own = 1 << source_bit[source] + per_source - 1, cluster_bit.get(cluster, 0)
        for at in range(bisect_left(free, (size, -1)), len(free)):
            room, number = free[at]
            if not (seen_sources[number] & last or seen_clusters[number] & own):
                del free[at]
                break
        else:
            room, number = capacity, len(seen_sources)
            seen_sources.append(0)
            seen_clusters.append(0)
        out.append((number, capacity - room))
        bit = 1 << source_bit[source]
        while seen_sources[number] & bit:
            bit <<= 1
        seen_sources[number] |= bit
        seen_clusters[number] |= own
        if room > size:
            insort(free, (room - size, number))
    return out


def _pieces(capacity: int, texts: bool):
    """Documents in pieces of up to `capacity` words that together make up the whole text.

    `same` is equal for texts that differ only in case and punctuation. With `texts`, each piece carries
    its own part of the text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, letters = find_words(batch.column("text"), SPACED), find_words(batch.column("text"), LETTERS)
            place = (np.arange(len(letters.hash)) - letters.first[letters.row]).astype(np.uint64)
            same = np.zeros(letters.rows, np.uint64)
            np.add.at(same, letters.row, mix(letters.hash + mix(place)))
            chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            rows, piece, n_words, begin, length, parts = [], [], [], [], [], []
            for row, (count, first) in enumerate(zip(words.counts.tolist(), words.first.tolist())):
                starts = words.start[first : first + count : capacity].copy()
                if count:
                    starts[0] = words.offsets[row]
                    cuts = np.append(starts, words.offsets[row + 1])
                    at = chars[cuts]
                    rows += [row] * len(starts)
                    piece += range(len(starts))
                    n_words += [min(capacity, count - k) for k in range(0, count, capacity)]
                    begin += (at[:-1] - at[0]).tolist()
                    length += np.diff(at).tolist()
                    if texts:
                        parts += [words.data[a:b].tobytes().decode() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            taken = batch.select(["row", "doc_id", "source"]).take(pa.array(rows, pa.int64()))
            arrays = [pa.array(x, pa.int64()) for x in (piece, n_words, begin, length, same.view(np.int64)[rows] if rows else [])]
            names = ["row", "doc_id", "source", "piece", "n_words", "begin", "chars", "same"]
            if texts:
                arrays.append(pa.array(parts, pa.string()))
                names.append("text")
            yield pa.RecordBatch.from_arrays([*taken.columns, *arrays], names)

    return cut


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in `row`, as a doc_id can be null or repeated."""
    source = F.col("source").cast("string").alias("source")
    return staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), source, "text"), "numbered")


def _cut(docs: DataFrame, capacity: int, texts: bool = False) -> DataFrame:
    schema = "row long, doc_id long, source string, piece long, n_words long, begin long, chars long, same long"
    return docs.mapInArrow(_pieces(capacity, texts), schema + ", text string" * texts)


def _clusters(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """A number for each `row` that it shares with all copies and near copies of its text.

    Punctuation belongs to the words of near copies, so groups of them that hold texts equal but for
    punctuation are joined.
    """
    near = near_duplicates(docs.select(F.col("row").alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("near"))
    rows = staged(pieces.where("piece = 0").select("row", "same").distinct().join(near, "row"), "clusters")
    groups = rows.select("same", "near").distinct()
    split = groups.groupBy("same").agg(F.min("near").alias("low"), F.max("near").alias("high")).where("low < high")
    joined = components(groups.join(split, "same").select(F.col("near").alias("a"), F.col("low").alias("b")))
    joined = joined.withColumnRenamed("id", "near")
    return rows.join(joined, "near", "left").select("row", F.coalesce("component", "near").alias("cluster"))


def _fill(docs: DataFrame, capacity: int, per_source: int) -> DataFrame:
    """The place of each piece of documents with a key in `row`: the key and the columns that `pack` returns."""
    pieces = staged(_cut(docs, capacity), "pieces")
    groups = max(1, ceil(pieces.count() / GROUP_PIECES))
    pieces = pieces.join(_clusters(docs, pieces), "row")

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_words", "row", "piece"], ascending=[False, True, True])
        keys = group["source"].where(group["source"].notna(), None).tolist()
        bins = best_fit(group["n_words"].tolist(), keys, group["cluster"].tolist(), capacity, per_source)
        number, offset = zip(*bins)
        group["bin_id"] = group["group"] * 2**32 + np.array(number)
        group["bin_offset"] = offset
        return group[["row", *PLACES]].astype({"doc_id": "Int64"})

    # Rows without a doc_id can be equal in great numbers.
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("row", "piece", own), F.lit(groups)))
    return grouped.groupBy("group").applyInPandas(fill, ", ".join(f"{name} long" for name in ["row", *PLACES]))


def pack(docs: DataFrame, capacity: int = 2048, per_source: int = 4) -> DataFrame:
    """Pack all texts into sequences of up to `capacity` words.

    `docs` needs `doc_id` (integer), `text` and `source`; other columns are ignored. Longer texts are cut
    into pieces. Texts that differ only in case and punctuation are copies of each other, and so are texts
    that `near_duplicates` links; null sources count as one source.

    Returns a row for each piece: `doc_id`, `piece` (from 0), `n_words`, `begin` and `chars` (where it
    stands in the text, in characters), `bin_id` (the sequence) and `bin_offset` (words before it there).
    Texts without words (null, empty, blank) have no piece. Repeated rows are packed as copies.
    """
    own = F.xxhash64("doc_id", "text").alias("row")  # equal for repeated rows, which are copies
    docs = docs.select(own, F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return _fill(docs, capacity, per_source).drop("row")


def packed_texts(docs: DataFrame, capacity: int = 2048, per_source: int = 4) -> DataFrame:
    """The result of `pack` with the `text` of each piece. Joined in the order of `piece`, the pieces
    of a document make up its whole text. Rows without a doc_id or with a repeated one keep their own text."""
    docs = _numbered(docs)
    texts = _cut(docs, capacity, texts=True).select("row", "piece", "text")
    return _fill(docs, capacity, per_source).join(texts, ["row", "piece"]).select(*PLACES, "text")
