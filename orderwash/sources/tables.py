"""The landing-zone tables, read from one folder of Parquet tables.

A cleaning job receives its input as these tables: one row per landed file version
(``landing_files``), the daily listings of the landing zone (``file_snapshots``) and the data
lines of the files split by layout (``order_rows``, ``short_rows``, ``loose_rows``) or kept as
plain CSV text (``raw_lines``). Reads are lazy and use declared schemas, so no footer is read
to infer them; Catalyst prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.contract import CANONICAL_COLUMNS

_TS = "timestamp_ntz"

SCHEMAS = {
    "landing_files": (
        f"file_id bigint, path string, name string, folder string, header string, "
        f"size_bytes bigint, created_at {_TS}, modified_at {_TS}, arrived_at {_TS}"
    ),
    "file_snapshots": (
        f"poll_id bigint, polled_at {_TS}, path string, modified_at {_TS}, "
        f"created_at {_TS}, size_bytes bigint"
    ),
    "order_rows": "row_id bigint, file_id bigint, line_no int, "
    + ", ".join(f"{c} string" for c in CANONICAL_COLUMNS),
    "short_rows": "row_id bigint, file_id bigint, line_no int, id string, name string, amount string",
    "loose_rows": "row_id bigint, file_id bigint, line_no int, fields array<string>",
    "raw_lines": "file_id bigint, line_no int, text string",
}
TABLE_NAMES = tuple(SCHEMAS)
PER_FILE = ("landing_files", "order_rows", "short_rows", "loose_rows", "raw_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class LandingTables:
    """Lazy handles on the landing-zone tables; each is opened on first use."""

    def __init__(self, spark: SparkSession, folder: str | None = None, **frames: DataFrame):
        self._spark = spark
        self._folder = folder
        self._frames = dict(frames)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LandingTables":
        return cls(spark, folder)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._folder is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self._spark, self._folder, name)
        return self._frames[name]

    landing_files = property(lambda self: self.table("landing_files"))
    file_snapshots = property(lambda self: self.table("file_snapshots"))
    order_rows = property(lambda self: self.table("order_rows"))
    short_rows = property(lambda self: self.table("short_rows"))
    loose_rows = property(lambda self: self.table("loose_rows"))
    raw_lines = property(lambda self: self.table("raw_lines"))

    def restrict_files(self, files: DataFrame) -> "LandingTables":
        """Keep only the file versions whose ``file_id`` appears in ``files``.

        A left-semi join, so no row is multiplied. Each task gets all ids, a number a file, so no line
        has to move.
        """
        ids = F.broadcast(files.select("file_id").distinct())
        frames = {name: self.table(name).join(ids, "file_id", "left_semi") for name in PER_FILE}
        return LandingTables(self._spark, self._folder, file_snapshots=self.file_snapshots, **frames)

    def restrict_id_range(self, files: DataFrame) -> "LandingTables":
        """Keep only rows between the lowest and the highest ``file_id`` in ``files``.

        The two ids are constants that the Parquet scans use to skip row groups. Ids grow as files
        arrive, so a few new files are read without the history, if the tables are stored in that order.
        """
        low, high = files.agg(F.min("file_id"), F.max("file_id")).first()
        between = F.col("file_id").between(F.lit(low).cast("bigint"), F.lit(high).cast("bigint"))
        frames = {name: self.table(name).where(between) for name in PER_FILE}
        return LandingTables(self._spark, self._folder, file_snapshots=self.file_snapshots, **frames)
