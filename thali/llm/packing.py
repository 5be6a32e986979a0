"""Packing documents into fixed-length training sequences.

Best-fit: pieces are placed largest first, each into the fullest bin that still
has room for it.  Bins are ordered by the room left.  A bin carries two
bitmaps: the duplicate clusters it holds, and the sources it has enough of.  A
piece skips bins where its cluster or source is marked, and moves on to the
next fuller-to-emptier bin until it finds one that is compatible.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.llm.shared import broadcast_if_small, read_corpus, word_count
from thali.llm.simhash import text_groups

CAPACITY = 4096
PER_SOURCE = 8
GROUP_PIECES = 8192


def _bits(labels: pd.Series) -> list[int]:
    """A bit for each label that occurs more than once; 0 for the others."""
    codes, distinct = pd.factorize(labels, use_na_sentinel=False)
    counts = np.bincount(codes, minlength=len(distinct))
    place = np.cumsum(counts > 1) - 1
    return [1 << int(place[c]) if counts[c] > 1 else 0 for c in codes]


def best_fit(lengths: list[int], clusters: list[int], sources: list[int], capacity: int,
             per_source: int) -> list[int]:
    """The bin of each piece, given in order of falling length.

    ``clusters`` and ``sources`` hold each piece's bit, or 0 if it conflicts
    with nothing.  ``shelves[r]`` lists the bins with room ``r``, and bit ``r``
    of ``stocked`` is set if there are any, so the next shelf is found at once.
    """
    shelves: list[list[int]] = [[] for _ in range(capacity + 1)]
    stocked, held, full, counts, places = 0, [], [], [], []
    for length, cluster, source in zip(lengths, clusters, sources):
        room, chosen = length, -1
        while chosen < 0 and (above := stocked >> room):
            room += (above & -above).bit_length() - 1
            for i, b in enumerate(shelves[room]):
                if not (held[b] & cluster or full[b] & source):
                    chosen = shelves[room].pop(i)
                    stocked ^= 0 if shelves[room] else 1 << room
                    break
            else:
                room += 1
        if chosen < 0:
            room, chosen = capacity, len(held)
            held.append(0)
            full.append(0)
            counts.append({})
        held[chosen] |= cluster
        if source:
            n = counts[chosen][source] = counts[chosen].get(source, 0) + 1
            full[chosen] |= source if n >= per_source else 0
        shelves[room - length].append(chosen)
        stocked |= 1 << (room - length)
        places.append(chosen)
    return places


def pack(items: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """(doc_id, source, start, length, bin_id, place) for each piece of ``items``.

    ``items`` has doc_id, source, cluster and length.  Documents longer than
    ``capacity`` are cut into pieces; every unit of every document is placed
    once.  A bin holds no two pieces of one cluster and at most ``per_source``
    pieces of one source.  Pieces are dealt by hash into groups of about
    ``GROUP_PIECES``, packed side by side by different tasks; so a frequent
    source or cluster is spread over all groups.  Null and zero lengths take
    no room and have no bin; null sources form a source, a null cluster
    conflicts with nothing.  Repeated rows are packed as documents of their own.
    """
    size = F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0))
    pieces = (items.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                           F.xxhash64("cluster").alias("cluster"), F.col("cluster").isNull().alias("free"), size.alias("size"))
              .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)),
                                                F.lit(capacity).cast("long"))).alias("start"))
              .withColumn("row", F.monotonically_increasing_id())
              .withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(capacity))).checkpoint())
    groups = max(1, round(pieces.where("length > 0").count() / GROUP_PIECES))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        clusters = [0 if free else bit for bit, free in zip(_bits(group["cluster"]), group["free"])]
        bins = np.array(best_fit(group["length"].tolist(), clusters, _bits(group["source"]), capacity, per_source))
        group["bin_id"] = group["group"].to_numpy() * (1 << 32) + bins
        group["place"] = group.groupby("bin_id").cumcount()
        return group[["doc_id", "source", "start", "length", "bin_id", "place"]]

    schema = "doc_id long, source string, start long, length long, bin_id long, place long"
    packed = (pieces.where("length > 0")
              .withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "size", "row"), F.lit(groups)))
              .groupBy("group").applyInPandas(place, schema))
    nowhere = pieces.where("length = 0").select("doc_id", "source", "start", "length", F.lit(None).cast("long").alias("bin_id"),
                                                F.lit(None).cast("long").alias("place"))
    return packed.unionByName(nowhere)


def pack_documents(docs: DataFrame, groups: DataFrame | None = None, **settings) -> DataFrame:
    """Pack ``docs`` (doc_id, source, text) by words, keeping copies apart.

    Documents with equal text are one cluster; with ``groups`` (text_key,
    component; see ``simhash.text_groups``) near copies are as well.
    """
    items = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), word_count(F.col("text")).alias("length"))
    cluster = F.col("text_key")
    if groups is not None:
        items = items.join(broadcast_if_small(groups.checkpoint()), "text_key", "left")
        cluster = F.coalesce("component", cluster)
    return pack(items.select("doc_id", "source", cluster.alias("cluster"), "length"), **settings)


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document packed into sequences of 4,096 words, none with two near copies."""
    docs = read_corpus(spark, source_dir, "documents")
    return pack_documents(docs, text_groups(docs))
