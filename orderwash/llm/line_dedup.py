"""Removal of lines that many documents share, such as menus, notices and licence texts."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwash.llm.scratch import staged
from orderwash.llm.textarrays import slices

_BLANK = b" \t\n\x0b\x0c\r"


def _keys(text: str | None, min_chars: int) -> list[int | None]:
    """Per line the hash of its normalised form; None for lines too short to be dropped."""
    keys: list[int | None] = []
    for line in (text or "").encode().split(b"\n"):
        line = line.strip(_BLANK).lower()  # of bytes: A-Z only
        long = len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars)
        keys.append(int.from_bytes(blake2b(line, digest_size=8).digest(), "little", signed=True) if long else None)
    return keys


def _unused(name: str, docs: DataFrame) -> str:
    while name in docs.columns:
        name += "_"
    return name


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Drop lines found in at least `min_docs` documents everywhere but in the largest doc_id.

    `docs` needs `doc_id` (integer) and `text`. Lines are compared stripped of white space at both
    ends and without regard to the case of A-Z; those of under `min_chars` characters always stay.
    The rest of a text keeps its lines and their order.

    Returns all columns of `docs` with the new `text`, and `n_lines` (before dropping) and `n_dropped`,
    which replace columns of these names. A null text stays null and counts as one empty line. Rows
    without a doc_id aren't counted and keep all their lines; rows that repeat one count once.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, keys = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = {*_keys(text, min_chars)} - {None}
                keys += own
                ids += [doc] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.int64())], ["key", "doc"])

    docs = docs.drop("n_lines", "n_dropped")
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    lines = staged(narrow.mapInArrow(find, "key long, doc long"), "lines")
    often = lines.groupBy("key").agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("last"))
    # Without a new deal of these, the join would keep the counts' partitions and a common line one task.
    often = often.where(F.col("docs") >= min_docs).hint("rebalance")
    dropped = lines.join(often, "key").where("doc <> last")
    # A document's own lines bound the size of its set.
    dropped = dropped.groupBy("doc").agg(F.collect_set("key").alias("keys"))

    doc, gone_keys = _unused("_doc", docs), _unused("_keys", docs)
    joined = docs.join(dropped.toDF(doc, gone_keys), F.col("doc_id") == F.col(doc), "left").drop(doc)
    counts = [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, n_lines, n_dropped = [], [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column(gone_keys).to_pylist()):
                lines = (text or "").split("\n")
                kept = lines
                if gone:
                    gone = {*gone}
                    kept = [line for line, key in zip(lines, _keys(text, min_chars)) if key not in gone]
                    text = "\n".join(kept)
                texts.append(text)
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(texts, pa.string())}
            del columns[gone_keys]
            yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})

    return joined.mapInArrow(drop, T.StructType(docs.schema.fields + counts))
