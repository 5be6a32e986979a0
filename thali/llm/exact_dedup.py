"""Finding documents with equal text by naming their blocks.

Texts are cut into blocks of a fixed number of bytes.  The distinct blocks are
sorted and numbered, so each has an integer name.  Adjacent names of a document
are then paired, and the distinct pairs sorted and numbered in turn, until every
document has one name left.  Texts are equal exactly when they came to the same
name in the same number of rounds: no step rests on a hash being unique.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.llm.shared import broadcast_if_small, read_corpus

BLOCK_BYTES = 4096


def _blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """A row for each block of ``text``, numbered by ``pos`` out of ``n``; an empty text is one empty block."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    starts = F.sequence(F.lit(0), F.greatest(F.length(text) - 1, F.lit(0)), F.lit(block_bytes))
    others = [c for c in rows.columns if c != "text"]
    return rows.select(*others, F.size(starts).alias("n"), F.posexplode(
        F.transform(starts, lambda at: F.substring(text, at + 1, F.lit(block_bytes)))).alias("pos", "block"))


def _names(keys: DataFrame) -> DataFrame:
    """The distinct rows of ``keys`` with a ``name``: an integer that rises in their sorted order."""
    return (keys.distinct().orderBy(*keys.columns)
            .withColumn("name", F.monotonically_increasing_id()).checkpoint())


def _marked_blocks(docs: DataFrame, carry: tuple[str, ...], block_bytes: int,
                   mark: Callable[[Column], Column]) -> DataFrame:
    """Blocks as (row, n, pos, mark, clash), which together are equal only for equal blocks.

    Whole blocks travel once, to be compared with those of the same hash.  After
    that the hash stands for its block; blocks that share a hash with a different
    one also keep their bytes, in ``clash``.  The first block of a text carries
    the columns ``carry`` and the digest of the text.
    """
    clashing = (_blocks(docs.select("text"), block_bytes).groupBy(mark(F.col("block")).alias("mark"))
                .agg(F.min("block").alias("low"), F.max("block").alias("high"))
                .where("low != high").select("mark").checkpoint())
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
                       F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("text_sha256"), "text")
    first = F.col("pos") == 0
    blocks = _blocks(rows, block_bytes).select(
        "row", "n", "pos", "block", mark(F.col("block")).alias("mark"),
        F.when(first, F.col("doc")).alias("doc"), F.when(first, F.col("text_sha256")).alias("text_sha256"))
    clash = F.lit(b"")
    if not clashing.isEmpty():
        blocks = blocks.join(broadcast_if_small(clashing.withColumn("shared", F.lit(True))), "mark", "left")
        clash = F.when(F.col("shared"), F.col("block")).otherwise(clash)
    return blocks.withColumn("clash", clash).drop("block", "shared").checkpoint()


def equal_texts(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), block_bytes: int = BLOCK_BYTES,
                mark: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """(doc, keep_id, group_size, kept, text_sha256) of every row of ``docs`` (doc_id, text).

    ``doc`` is a struct of the columns ``carry``.  Of the ``group_size`` rows with
    equal text the one with the largest doc_id is kept, ``keep_id``.  Null counts
    as the empty text.  Rows without a doc_id give way to any other; of rows that
    also share the doc_id, one is kept.  ``mark`` is the hash that routes blocks;
    a poor one costs time, not correctness.
    """
    carry = tuple(dict.fromkeys((*carry, "doc_id")))
    blocks = _marked_blocks(docs, carry, block_bytes, mark)
    named = blocks.join(_names(blocks.select("mark", "clash")), ["mark", "clash"]).select("row", "n", "pos", "name").checkpoint()
    finished, rounds = [], 0
    while True:
        finished.append(named.where("n = 1").select("row", "name", F.lit(rounds).alias("rounds")))
        open_ = named.where("n > 1")
        if open_.isEmpty():
            break
        left, right = (F.max(F.when(F.col("pos") % 2 == side, F.col("name"))) for side in (0, 1))
        pairs = (open_.groupBy("row", F.floor(F.col("pos") / 2).alias("pair"))
                 .agg(F.max("n").alias("n"), left.alias("left"), F.coalesce(right, F.lit(-1)).alias("right")).checkpoint())
        named = pairs.join(_names(pairs.select("left", "right")), ["left", "right"]).select(
            "row", F.ceil(F.col("n") / 2).alias("n"), F.col("pair").alias("pos"), "name").checkpoint()
        rounds += 1
    texts = (blocks.where("pos = 0").select("row", "doc", "text_sha256")
             .join(reduce(DataFrame.unionByName, finished), "row").checkpoint())
    # most texts occur once; only those that recur are joined with their group
    groups = (texts.groupBy("rounds", "name").agg(F.count(F.lit(1)).alias("size"), F.max(
                  F.struct(F.col("doc.doc_id").alias("doc_id"), (-F.col("row")).alias("row"))).alias("keep"))
              .where("size > 1").checkpoint())
    alone = F.col("size").isNull()
    return texts.join(groups, ["rounds", "name"], "left").select(
        "doc", F.when(alone, F.col("doc.doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("keep.row") == -F.col("row"))).alias("kept"), "text_sha256")


def drop_equal_texts(docs: DataFrame, **settings) -> DataFrame:
    """``docs``, all columns, with one row of each text: that with the largest doc_id."""
    done = equal_texts(docs, carry=tuple(docs.columns), **settings).where("kept")
    return done.select(*[F.col(f"doc.`{c}`") for c in docs.columns])


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of all with its text."""
    return equal_texts(read_corpus(spark, source_dir, "documents")).select(
        "doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")
