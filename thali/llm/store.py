"""Binary files that tasks write and read in any store the cluster reaches."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

MOST_TASKS = 100_000


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a URI or an absolute path) and the path within it."""
    if "://" not in path and path.startswith("file:"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def one_task_each(pieces: DataFrame, *columns: str) -> DataFrame:
    """``pieces`` (of files) dealt by ``columns`` to as many tasks as there are pieces.

    Few bytes name a lot of work here.  Adaptive execution merges small
    partitions unless their number is given, so it is.
    """
    return pieces.repartition(max(1, min(pieces.count(), MOST_TASKS)), *columns)
