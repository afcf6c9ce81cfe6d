"""Dataset writers and readers. Writes are parallel: one task per partition, no funnel."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderwash.session import _hadoop_path

FORMATS = ("csv", "parquet", "json")

# Values are written exactly: no white space is stripped (Spark strips it by default when
# writing) and quotes inside values are doubled, as in RFC 4180, on both write and read.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Values may hold line breaks. A file read this way isn't split, but each dataset has many.
    "multiLine": True,
}


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    parts: int | None = None,
    partition_by: list[str] | None = None,
    replace_all: bool = True,
    gather: bool = True,
) -> None:
    """Replace the folder at ``path`` with ``df``; with ``replace_all`` False, only the partitions
    that ``df`` has rows for.

    CSV files start with a header line; an empty frame still leaves one header-only file.
    ``parts`` fixes the number of CSV part files (a round-robin repartition), some with only a
    header if there are fewer rows; without it, every partition writes its own part in parallel.
    ``gather`` False leaves rows where they are, which suits large tables with few folders.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    if parts is not None:
        df = df.repartition(parts)
    elif partition_by and gather:
        # Gather each output folder's rows into few tasks so it gets few files, not one per
        # task; adaptive execution still splits a folder that holds a large share of rows.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        writer = writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
        if parts is not None:
            _add_empty_parts(df, path, parts)
    else:
        writer.format(fmt).save(path)


def _add_empty_parts(df: DataFrame, path: str, parts: int) -> None:
    """Bring a CSV folder to ``parts`` files: Spark writes none for a partition without rows."""
    spark = df.sparkSession
    fs, pattern = _hadoop_path(spark, f"{path}/part-*")
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    for i in range(parts - len(fs.globStatus(pattern))):
        stream = fs.create(_hadoop_path(spark, f"{path}/part-empty-{i:05d}.csv")[1], False)
        stream.write(bytearray(header.getvalue(), "utf-8"))
        stream.close()


def read_dataset(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read a dataset written by :func:`write_dataset` back under ``schema``.

    CSV is read as text under its header and cast to the schema's types, so a file with
    reordered columns still binds by name.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    text = spark.read.options(**CSV_OPTIONS).option("inferSchema", False).csv(path)
    return text.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in text.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def write_csv_dataset(df: DataFrame, path: str, parts: int | None = None) -> None:
    """Headered CSV into ``path``, replacing what was there, in ``parts`` files if given."""
    write_dataset(df, path, "csv", parts)
