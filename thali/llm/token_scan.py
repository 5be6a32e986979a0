"""Counting tokens per document in flat token files that have no index.

Such a file is a run of little-endian integers; a separator id ends each
document.  Files are cut into blocks that tasks scan side by side.  A document
may begin in one block and end in another: every block reports its separators,
and a running maximum and sum over the blocks of a file tell each block where
its first document began and how many ended before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.llm.store import one_task_each, open_store

BLOCK_TOKENS = 1 << 24
_READ_TOKENS = 1 << 20


def separators(path: str, start: int, stop: int, width: int, separator: int) -> np.ndarray:
    """Positions of ``separator`` among the tokens from ``start`` to ``stop`` of a file."""
    store, name = open_store(path)
    found = [np.empty(0, np.int64)]
    with store.open_input_file(name) as file:
        file.seek(start * width)
        for at in range(start, stop, _READ_TOKENS):
            tokens = np.frombuffer(file.read(min(_READ_TOKENS, stop - at) * width), f"<u{width}")
            found.append(np.flatnonzero(tokens == separator) + at)
    return np.concatenate(found)


def count_tokens(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(path, document, start, tokens, complete) for each document of ``files`` (path, bytes).

    ``document`` counts the documents of a file from 0, ``start`` is the position
    of its first token, and ``tokens`` leaves the separator out.  Adjacent
    separators hold an empty document between them.  Tokens after the last
    separator are a document that isn't complete.  An empty file has none.
    A file whose size is no multiple of ``width`` is refused.
    """
    size = F.when(F.col("bytes") % width == 0, F.col("bytes") / width).otherwise(
        F.raise_error(F.concat(F.lit("size is no multiple of the token width: "), "path"))).cast("long")
    blocks = (files.select("path", size.alias("size")).where("size > 0")
              .select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1,
                                                           F.lit(block_tokens).cast("long"))).alias("block")))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size, block in batch.itertuples(index=False):
                ends = separators(path, block, min(block + block_tokens, size), width, separator)
                yield pd.DataFrame({"path": path, "size": size, "block": block, "ends": [ends]})

    found = one_task_each(blocks, "path", "block").mapInPandas(scan, "path string, size long, block long, ends array<long>").checkpoint()
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # one narrow row a block: 2 bytes x 16 million tokens of the file each
    stitched = found.select("path", "block", "size", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "block", "size", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ended"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open_since"), "n", "last")
    documents = (found.select("path", "block", "ends")
                 .join(stitched.select("path", "block", "ended", "open_since"), ["path", "block"])
                 .select("path", "ended", F.posexplode(F.zip_with(
                     F.concat(F.array("open_since"), F.transform("ends", lambda e: e + 1)), "ends",
                     lambda start, end: F.struct(start.alias("start"), end.alias("end")))))
                 .where(F.col("col.end").isNotNull())
                 .select("path", (F.col("ended") + F.col("pos")).alias("document"), "col.start",
                         (F.col("col.end") - F.col("col.start")).alias("tokens"), F.lit(True).alias("complete")))
    unfinished = (stitched.groupBy("path").agg(F.max("size").alias("size"), F.sum("n").alias("document"),
                                               (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"))
                  .where("start < size")
                  .select("path", "document", "start", (F.col("size") - F.col("start")).alias("tokens"),
                          F.lit(False).alias("complete")))
    return documents.unionByName(unfinished)
