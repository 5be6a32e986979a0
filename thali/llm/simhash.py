"""Near-duplicate documents by SimHash, compared exactly in tiles.

Each document gets a 64-bit fingerprint of its word shingles.  Documents whose
fingerprints differ in few bits are near duplicates.  Equal fingerprints are
merged first, so copies cost nothing.  The distinct fingerprints are dealt into
tiles by their number of set bits: fingerprints within ``d`` bits of each other
have bit counts within ``d``, so most tile pairs are never formed.  The pairs
that remain are compared in full with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.llm.links import Forest, components
from thali.llm.shared import broadcast_if_small, read_corpus

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
TILE_ROWS = 1 << 18
TASK_COMPARISONS = 1 << 27
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of ``text`` over runs of ``shingle`` words.

    ASCII letters are lower-cased; words are separated by ASCII white space.
    Each run, joined by single spaces, is hashed with XXH64 (seed 42); repeats
    count.  A bit is set when more than half of the hashes have it.  A text
    with fewer words is hashed as one run; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle, len(words))
    first, last = starts[:len(words) - size + 1], ends[size - 1:] - 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(first), _BLOCK):
        runs = zip(first[at:at + _BLOCK].tolist(), last[at:at + _BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in runs], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fingerprint) of every row of ``docs`` (doc_id, text)."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield batch[["doc_id", "text_key"]].assign(fingerprint=marks.view(np.int64)).astype({"doc_id": "Int64"})

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
            .mapInPandas(compute, "doc_id long, text_key long, fingerprint long"))


def near_links(marks: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (src, dst) that connect all of ``marks`` (fingerprint, rep) within ``max_bits``.

    ``marks`` must hold each fingerprint once.  Bit counts with many
    fingerprints are split into tiles of about ``tile_rows``, so a task holds
    two tiles at most.  The number of tasks follows the number of comparisons,
    which grows faster than the rows.  Pairs inside a dense group are not emitted:
    each task returns only the links that join groups it had not joined yet.
    """
    marks = marks.withColumn("ones", F.bit_count("fingerprint"))
    sizes = {r["ones"]: r["count"] for r in marks.groupBy("ones").count().collect()}  # 65 at most
    comparisons = sum(n * sizes.get(other, 0) for ones, n in sizes.items() for other in range(ones, ones + max_bits + 1))
    tiles = F.array(*[F.lit(-(-sizes.get(ones, 0) // tile_rows)) for ones in range(65)])
    tile = F.when(tiles[F.col("ones")] > 0,
                  F.pmod(F.xxhash64("fingerprint"), tiles[F.col("ones")])).cast("int")
    me = F.struct(F.col("ones"), F.col("tile"))

    def partners(first, last):
        return F.flatten(F.transform(
            F.sequence(first, last), lambda ones: F.transform(
                F.sequence(F.lit(0), F.greatest(tiles[ones] - 1, F.lit(0))),
                lambda n: F.struct(ones.alias("ones"), n.cast("int").alias("tile")))))

    # a tile is the left side for itself and for tiles after it, the right side for those before
    after = F.filter(partners(F.col("ones"), F.least(F.col("ones") + max_bits, F.lit(64))), lambda t: t >= me)
    before = F.filter(partners(F.greatest(F.col("ones") - max_bits, F.lit(0)), F.col("ones")), lambda t: t < me)
    dealt = (marks.withColumn("tile", tile)
             .select("fingerprint", "rep", F.explode(F.concat(
                 F.transform(after, lambda t: F.struct(me.alias("a"), t.alias("b"), F.lit(True).alias("left"))),
                 F.transform(before, lambda t: F.struct(t.alias("a"), me.alias("b"), F.lit(False).alias("left"))),
             )).alias("at"))
             .select("fingerprint", "rep", "at.left",
                     F.concat_ws(".", "at.a.ones", "at.a.tile", "at.b.ones", "at.b.tile").alias("pair")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left = group["left"].to_numpy(bool)
        bits = group["fingerprint"].to_numpy(np.int64).view(np.uint64)
        rows_a = np.flatnonzero(left)
        rows_b = np.flatnonzero(~left)
        src, dst = linked_rows(bits, rows_a, rows_b if len(rows_b) else rows_a, max_bits)
        rep = group["rep"].to_numpy(np.int64)
        return pd.DataFrame({"src": rep[src], "dst": rep[dst]})

    return (dealt.repartition(1 + comparisons // TASK_COMPARISONS, "pair")
            .groupBy("pair").applyInPandas(compare, "src long, dst long"))


def linked_rows(bits: np.ndarray, rows_a: np.ndarray, rows_b: np.ndarray,
                max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two tiles within ``max_bits``, reduced to the links that join groups.

    Both tiles are ordered by the bit count of the upper half.  Upper halves
    whose counts differ beyond the radius are skipped together.
    """
    upper = np.bitwise_count(bits >> np.uint64(32)).astype(np.int64)
    rows_a = rows_a[np.argsort(upper[rows_a], kind="stable")]
    rows_b = rows_b[np.argsort(upper[rows_b], kind="stable")]
    a, b, upper_b = bits[rows_a], bits[rows_b], upper[rows_b]
    forest, src, dst = Forest(len(bits)), [], []
    for i in range(0, len(a), 64):
        part = a[i:i + 64]
        near = upper[rows_a[i:i + 64]]
        start, stop = np.searchsorted(upper_b, [near[0] - max_bits, near[-1] + max_bits + 1])
        for j in range(start, stop, 4096):
            x, y = np.nonzero(np.bitwise_count(part[:, None] ^ b[None, j:min(j + 4096, stop)]) <= max_bits)
            if len(x):
                u, v = forest.join(rows_a[i + x], rows_b[j + y])
                src.append(u)
                dst.append(v)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *src]), np.concatenate([none, *dst])


def _grouped(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
             tile_rows: int = TILE_ROWS) -> DataFrame:
    """(doc_id, text_key, fingerprint, component, component_id) of every row of ``docs``.

    ``component`` names the group; groups may share their smallest id if rows do.
    """
    marks = fingerprints(docs, shingle).checkpoint()
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).where("least IS NOT NULL").checkpoint()
    links = near_links(distinct.select("fingerprint", F.col("fingerprint").alias("rep")), max_bits, tile_rows)
    groups = components(links).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")).checkpoint()
    ids = grouped.groupBy("component").agg(F.min("least").alias("component_id")).checkpoint()
    named = grouped.join(broadcast_if_small(ids), "component").select(
        "fingerprint", "component", "component_id").checkpoint()
    return marks.join(broadcast_if_small(named), "fingerprint", "left")


def near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits.  Null, empty and blank texts have fingerprint
    0 and are linked like any other.  Rows without a doc_id keep their
    fingerprint; they belong to the group of that fingerprint, or to none
    (null) when no row with an id has it.  Rows that repeat a doc_id are each
    returned, in the group of their own text.  Other columns are ignored.
    """
    return _grouped(docs, **settings).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def text_groups(docs: DataFrame, **settings) -> DataFrame:
    """(text_key, component) for each text of ``docs`` (doc_id, text): its XXH64 and the near-duplicate group it is in.

    Texts found only in rows without a doc_id have no group.
    """
    return _grouped(docs, **settings).where("component IS NOT NULL").select("text_key", "component").distinct()


def keep_one_per_group(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    All columns stay as they are.  Rows without a doc_id cannot be told apart
    and stay.  Rows that share a doc_id are judged by their own texts; of rows
    with equal id and text one stays.
    """
    found = _grouped(docs, **settings).where("doc_id IS NOT NULL")
    rows = found.groupBy("doc_id", "text_key", "component", "component_id").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    # several texts of a group may share its smallest id
    first = rows.where("doc_id = component_id").groupBy("component", "doc_id").agg(
        F.min("text_key").alias("first"), F.count(F.lit(1)).alias("texts")).where("texts > 1").checkpoint()
    extra = rows.where("doc_id != component_id").select("doc_id", "text_key")
    if not first.isEmpty():
        extra = extra.unionByName(rows.join(first, ["component", "doc_id"]).where("text_key != first")
                                  .select("doc_id", "text_key"))
    key = [F.col("doc_id").cast("long").alias("__id"), F.xxhash64("text").alias("__text")]

    def named(some: DataFrame) -> DataFrame:
        return broadcast_if_small(some.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__text")).checkpoint())

    kept = docs.select("*", *key).join(named(extra), ["__id", "__text"], "left_anti")
    repeated = rows.where("copies > 1")
    if not repeated.isEmpty():
        again = named(repeated)
        once = kept.join(again, ["__id", "__text"], "left_semi").dropDuplicates(["__id", "__text"])
        kept = kept.join(again, ["__id", "__text"], "left_anti").unionByName(once)
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, 4 differing bits at most."""
    return near_duplicates(read_corpus(spark, source_dir, "documents"))
