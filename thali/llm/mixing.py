"""Mixing sources to target sizes by entropy balancing.

Each source gets a target number of words.  Documents start at a rate of one
copy each; the balanced rates are the ones closest to that, in relative
entropy, whose expected words meet the targets with no rate above a cap.  They
have the form ``min(cap, exp(tilt * words))`` with one tilt per source, found
by Newton steps on the convex dual.  The steps only need sums over the number
of documents of each size, which Spark gathers once.  Rates are then rounded
into whole copies, largest documents first, each rounding making up for the
error of those before it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thali.llm.shared import broadcast_if_small, read_corpus, word_count

SOURCE_WEIGHTS = (5, 2, 1)
GROWTH = 1.5
CAP = 2
TOLERANCE = 1e-9
MAX_STEPS = 80
_SHELVES = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   growth: float = GROWTH, cap: int = CAP) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, size).

    Sources in code point order, null last, take the ``weights`` in turn and
    share ``growth`` times all words.  No target exceeds ``cap`` times its
    source; what is over goes to the others by weight.  Sharing level ``t``
    gives a source ``min(cap * size, t * weight)``: with sources ordered by the
    level at which they fill up, ``t`` is the largest level any number of full
    sources leaves to the rest.  Works on one row per source.
    """
    everyone = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(1))
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("place", F.row_number().over(everyone) - 1)
              .withColumn("weight", F.array(*map(F.lit, weights))[F.col("place") % len(weights)])
              .withColumn("most", cap * F.col("source_size").cast("double"))
              .withColumn("full_at", F.col("most") / F.col("weight")))
    rest = F.sum("source_size").over(whole) * growth - F.coalesce(F.sum("most").over(by_level), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(by_level), F.lit(0))
    return (ranked.withColumn("level", rest / open_weight)
            .withColumn("level", F.max("level").over(whole))
            .select("source", "source_size",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def balance(sizes: DataFrame, targets: DataFrame, cap: int = CAP) -> DataFrame:
    """(source, size, n, rate): the balanced rate of the documents of each size.

    ``sizes`` holds (source, size, n).  All sources take their Newton steps
    together, on the logarithm of the expected words; a step that leaves the
    bracket known to hold the answer is replaced by its middle.  Sources whose
    target is the cap take every document at the cap.
    """
    totals = sizes.where("size > 0").groupBy("source").agg(
        F.min("size").alias("least"), (F.sum(F.col("n") * F.col("size") * F.col("size"))
                                       / F.sum(F.col("n") * F.col("size"))).alias("scale"))
    state = (targets.join(totals, targets["source"].eqNullSafe(totals["source"]))
             .select(targets["source"], "source_size", "target", "scale",
                     (F.col("target") >= cap * F.col("source_size") * (1 - TOLERANCE)).alias("full"),
                     F.lit(0.0).alias("tilt"),
                     F.when(F.col("target") >= F.col("source_size"), 0.0)
                     .otherwise(-700.0 * F.col("scale") / F.col("least")).alias("low"),
                     F.when(F.col("target") < F.col("source_size"), 0.0)
                     .otherwise(math.log(cap) * F.col("scale") / F.col("least")).alias("high"))
             .checkpoint())
    rate = F.when(F.col("full"), F.lit(float(cap))).otherwise(
        F.least(F.lit(float(cap)), F.exp(F.col("tilt") * F.col("size") / F.col("scale"))))
    for _ in range(MAX_STEPS):
        known = broadcast_if_small(state.withColumnRenamed("source", "name"))
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < cap, words * F.col("size") / F.col("scale")).otherwise(0.0)
        sums = (sizes.join(known, sizes["source"].eqNullSafe(F.col("name"))).where(~F.col("full"))
                .groupBy(sizes["source"].alias("key")).agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")))
        over = F.col("words") > F.col("target")
        step = F.col("tilt") - F.ln(F.col("words") / F.col("target")) * F.col("words") / F.nullif("slope", F.lit(0.0))
        moved = (state.join(sums, state["source"].eqNullSafe(sums["key"]), "left")
                 .withColumn("off", F.coalesce(F.abs(F.col("words") / F.col("target") - 1), F.lit(0.0)))
                 .withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
                 .withColumn("low", F.when(~over, F.col("tilt")).otherwise(F.col("low")))
                 .withColumn("next", step)
                 .withColumn("next", F.when((F.col("next") > F.col("low")) & (F.col("next") < F.col("high")),
                                            F.col("next")).otherwise((F.col("low") + F.col("high")) / 2))
                 .withColumn("tilt", F.when(F.col("off") > TOLERANCE, F.col("next")).otherwise(F.col("tilt")))
                 .select(*state.columns[:8], "off").checkpoint())
        off = moved.agg(F.max("off")).first()[0]
        state = moved.select(*state.columns)
        if not off or off <= TOLERANCE:
            break
    known = broadcast_if_small(state.withColumnRenamed("source", "name"))
    return (sizes.join(known, sizes["source"].eqNullSafe(F.col("name")), "left")
            .select(sizes["source"], "size", "n", F.coalesce(rate, F.lit(1.0)).alias("rate")))


def round_rates(group: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size of one source take a copy more than their rate's floor.

    One row per size, largest first, so the words still owed at the end are
    fewer than the smallest documents can't make up for.
    """
    group = group.sort_values("size", ascending=False, ignore_index=True)
    size, n = group["size"].to_numpy(), group["n"].to_numpy()
    base = np.floor(group["rate"].to_numpy() + 1e-9)
    part = np.maximum(group["rate"].to_numpy() - base, 0)
    extra, owed = np.zeros(len(group), np.int64), 0.0
    for i in range(len(group)):
        if part[i] > 0 and size[i] > 0:
            owed += part[i] * n[i] * size[i]
            extra[i] = min(n[i], max(0, round(owed / size[i])))
            owed -= extra[i] * size[i]
    return group[["source", "size"]].assign(base=base.astype(np.int64), extra=extra)


def mix(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, growth: float = GROWTH,
        cap: int = CAP) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken) of every row of ``docs``.

    ``docs`` has doc_id, source and text; other columns are ignored.  Sizes are
    in words; null, empty and blank texts have none and one copy.  Documents
    of one source and size are alike; which of them take a further copy is
    decided by a hash of their id, so reruns agree.  Rows with a null source
    form a source; rows repeating an id are counted as documents of their own.
    """
    key = F.xxhash64(F.col("doc_id"), F.lit("copy"))
    rows = (docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
            .withColumn("order", key).withColumn("shelf", F.pmod("order", F.lit(_SHELVES))).checkpoint())
    shelves = rows.groupBy("source", "size", "shelf").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = shelves.groupBy("source", "size").agg(F.sum("n").alias("n")).checkpoint()
    targets = source_targets(sizes.select("source", (F.col("n") * F.col("size")).alias("size")),
                             weights, growth, cap).checkpoint()
    rounded = (balance(sizes, targets, cap).groupBy("source")
               .applyInPandas(round_rates, "source string, size long, base long, extra long"))
    # a (source, size) group may be huge: its further copies are dealt to shelves first, then within one
    before = (Window.partitionBy("source", "size").orderBy("shelf")
              .rowsBetween(Window.unboundedPreceding, -1))
    quota = (shelves.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).alias("s")
             .join(rounded.alias("r"), F.col("s.source").eqNullSafe(F.col("r.source")) & (F.col("s.size") == F.col("r.size")))
             .select("s.source", "s.size", "s.shelf", "base", (F.col("extra") - F.col("before")).alias("quota"))
             .checkpoint())
    place = F.row_number().over(Window.partitionBy("source", "size", "shelf").orderBy("order", "doc_id"))
    same = (F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d.size") == F.col("q.size"))
            & (F.col("d.shelf") == F.col("q.shelf")))
    named = broadcast_if_small(targets.withColumnRenamed("source", "name"))
    return (rows.withColumn("place", place).alias("d").join(quota.alias("q"), same)
            .join(named, F.col("d.source").eqNullSafe(F.col("name")))
            .withColumn("copies", F.col("base") + (F.col("place") <= F.col("quota")).cast("long"))
            .select("doc_id", F.col("d.size").alias("size"), "source_size", "target", "copies",
                    (F.col("copies") * F.col("d.size")).alias("taken")))


def repeat_to_mix(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; all columns stay.

    Rows that share a doc_id, or have none, are taken equally often: as often as
    the most taken of them.
    """
    copies = (mix(docs, **settings).groupBy("doc_id").agg(F.max("copies").alias("copies"))
              .select(F.struct(F.col("doc_id").alias("id"), "copies").alias("mixed")).checkpoint())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return (rows.join(broadcast_if_small(copies), F.col("doc.doc_id").eqNullSafe(F.col("mixed.id")))
            .select("doc", F.explode(F.array_repeat(F.lit(1), F.col("mixed.copies").cast("int"))))
            .select("doc.*"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix(read_corpus(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
