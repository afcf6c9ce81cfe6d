"""Expressions over file names and paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basename(path: Column | str) -> Column:
    """The last '/'-separated segment of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def strip_extension(name: Column | str) -> Column:
    """Drop the last '.' and everything after it; a name without '.' is kept whole."""
    return F.regexp_replace(_col(name), r"\.[^.]*$", "")


def slug(name: Column | str) -> Column:
    """Folder-safe slug of a file name: extension dropped, other characters become '_'.

    Every character outside a-z, A-Z, 0-9, '_' and '-' becomes one '_'; Java regular expressions
    work on code points, so each non-ASCII character counts once.
    """
    return F.regexp_replace(strip_extension(name), r"[^a-zA-Z0-9_\-]", "_")
