"""Near-duplicate embeddings through an inverted multi-index.

Vectors are scaled to length one and cut in two halves.  Each half has its own
codebook; the pair of nearest codes is the vector's cell in a product grid.  A
vector is compared with the vectors of its own cell and of the nearest other
cells, visited in order of distance.  How many cells to visit is measured on
the hardest case, pairs exactly at the cosine threshold: enough cells are taken
to meet a target share of them.  Every pair met is verified by its cosine in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.llm.links import Forest, components
from thali.llm.shared import broadcast_if_small, read_corpus

MIN_COSINE = 0.9
TARGET_RECALL = 0.97
FIT_ROWS = 8192
CELL_ROWS = 64
MAX_CODES = 128
CHUNK_ROWS = 4096


@dataclass
class MultiIndex:
    """Two codebooks over the halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each half of each vector to the codes of its codebook."""
        half = unit.shape[1] // 2
        return _squared(unit[:, :half], self.first), _squared(unit[:, half:], self.second)

    def nearest_cells(self, unit: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each vector, nearest first.

        The sequence over both codebooks sorted by distance can reach the pair
        of ranks (i, j) only after all (i + 1) * (j + 1) - 1 pairs that are
        nearer in both, so only pairs below that bound are looked at.
        """
        a, b = self.distances(unit)
        order_a, order_b = np.argsort(a, axis=1), np.argsort(b, axis=1)
        i, j = np.indices((a.shape[1], b.shape[1])).reshape(2, -1)
        reach = (i + 1) * (j + 1) <= visits
        i, j = i[reach], j[reach]
        rows = np.arange(len(unit))[:, None]
        code_a, code_b = order_a[:, i], order_b[:, j]
        nearest = np.argsort(a[rows, code_a] + b[rows, code_b], axis=1, kind="stable")[:, :visits]
        return code_a[rows, nearest] * b.shape[1] + code_b[rows, nearest]


def _squared(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] + (codes**2).sum(1) - 2 * points @ codes.T, 0)


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)  # so squares neither overflow nor vanish
    return stacked / np.sqrt((stacked**2).sum(axis=1, keepdims=True))


def fit_codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """``codes`` k-means centres of ``points``, from a fixed random start."""
    chance = np.random.default_rng(0)
    centres = points[chance.choice(len(points), codes, replace=False)]
    for _ in range(rounds):
        nearest = _squared(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        n = np.bincount(nearest, minlength=codes)[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def comparable_vectors(table: DataFrame) -> DataFrame:
    """(rep, vector, n): each distinct vector that has a direction, with its smallest id.

    Leaves out vectors that are null, empty, zero, or hold null or non-finite
    components.  Shorter vectors are filled up with zeros.
    """
    kind = table.schema["embedding"].dataType.elementType
    sound = table.select("vec_id", F.col("embedding").alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0))
    longest = sound.agg(F.max(F.size("v"))).first()[0] or 0
    filled = F.concat("v", F.array_repeat(F.lit(0).cast(kind), F.lit(longest + longest % 2) - F.size("v")))
    return (sound.select("vec_id", filled.alias("vector")).groupBy("vector")
            .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("n"))
            .where(F.col("rep").isNotNull()).checkpoint())


def fit_index(vectors: DataFrame, min_cosine: float = MIN_COSINE,
              recall: float = TARGET_RECALL) -> tuple[MultiIndex, int]:
    """Codebooks, and how many cells to visit for ``recall`` of the pairs at ``min_cosine``.

    Both are fitted on at most ``FIT_ROWS`` distinct vectors, lowest hash first.
    The grid grows with the number of vectors, to about ``CELL_ROWS`` a cell.
    """
    rows = vectors.count()
    sample = _unit(vectors.orderBy(F.xxhash64("rep"), "rep").limit(FIT_ROWS).toPandas()["vector"])
    codes = int(min(len(sample), MAX_CODES, max(2, round((rows / CELL_ROWS) ** 0.5))))
    half = sample.shape[1] // 2
    index = MultiIndex(fit_codebook(sample[:, :half], codes), fit_codebook(sample[:, half:], codes))
    return index, visits_for_recall(sample[:512], index, min_cosine, recall)


def visits_for_recall(unit: np.ndarray, index: MultiIndex, min_cosine: float, recall: float) -> int:
    """How many cells to visit to meet ``recall`` of the neighbours at exactly ``min_cosine``.

    Each vector gets a neighbour in a random direction at that cosine.  The
    visit that meets it is the place of its cell in the vector's order of cells.
    """
    away = np.random.default_rng(0).normal(size=unit.shape)
    away -= (away * unit).sum(axis=1, keepdims=True) * unit
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    a, b = index.distances(unit)
    cells = np.sort((a[:, :, None] + b[:, None, :]).reshape(len(unit), -1), axis=1)
    met = index.nearest_cells(min_cosine * unit + np.sqrt(1 - min_cosine**2) * away, 1)[:, 0]
    rows = np.arange(len(unit))
    reached = a[rows, met // b.shape[1]] + b[rows, met % b.shape[1]]
    places = [np.searchsorted(order, d, side="right") for order, d in zip(cells, reached)]
    return max(1, int(np.ceil(np.quantile(places, recall))))


def _deal(vectors: DataFrame, index: MultiIndex, visits: int) -> DataFrame:
    """A row for each vector and cell it is compared in; ``home`` marks its own cell.

    Of two cells only the lower-numbered one's vectors visit the other, so no
    pair is met twice.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                near = shared.value.nearest_cells(_unit(part["vector"]), visits)
                yield part.assign(cells=[np.append(c[0], c[1:][c[1:] > c[0]]) for c in near])

    kind = vectors.schema["vector"].dataType.simpleString()
    return (vectors.mapInPandas(cells, f"vector {kind}, rep long, n long, cells array<long>")
            .select("rep", "n", "vector", F.posexplode("cells").alias("place", "cell"))
            .select("rep", "n", "vector", "cell", (F.col("place") == 0).alias("home")))


def near_links(vectors: DataFrame, index: MultiIndex, visits: int, min_cosine: float = MIN_COSINE,
               chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Links counted and joined: rows (src, dst, links).

    A row with ``src = dst`` has the number of vectors linked with it, copies
    included; any other row is a link that joins two groups.  Pairs are not
    emitted.  A cell
    with many vectors or visitors is cut into chunks that are compared in turn
    by different tasks, so no task holds more than about two chunks.
    """
    dealt = _deal(vectors, index, visits)
    # at most one row for each cell of the grid
    sizes = F.broadcast(dealt.groupBy("cell").agg(
        F.ceil(F.count_if("home") / chunk_rows).cast("int").alias("homes"),
        F.ceil(F.count(F.lit(1)) / chunk_rows).cast("int").alias("guests")).where("homes > 0").checkpoint())
    salt = F.xxhash64("rep", F.lit("chunk"))
    guest = F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda h: F.struct(
        h.alias("h"), F.pmod(salt, F.col("guests")).cast("int").alias("g"), F.lit(False).alias("host")))
    host = F.transform(F.sequence(F.lit(0), F.col("guests") - 1), lambda g: F.struct(
        F.pmod(salt, F.col("homes")).cast("int").alias("h"), g.alias("g"), F.lit(True).alias("host")))
    tasks = (dealt.join(sizes, "cell")
             .select("rep", "n", "vector", "home", "cell",
                     F.explode(F.when(F.col("home"), F.concat(host, guest)).otherwise(guest)).alias("at"))
             .select("rep", "n", "vector", "home", "cell", "at.h", "at.g", "at.host"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        at_home = group["host"].to_numpy(bool)
        hosts, guests = np.flatnonzero(at_home), np.flatnonzero(~at_home)
        if not len(hosts) or not len(guests):
            return pd.DataFrame({"src": [], "dst": [], "links": []}, dtype=np.int64)
        unit, rep, n = _unit(group["vector"]), group["rep"].to_numpy(), group["n"].to_numpy()
        home, links = group["home"].to_numpy(bool), np.zeros(len(group), np.int64)
        forest, edges = Forest(len(group)), []
        for i in range(0, len(guests), 512):
            part = guests[i:i + 512]
            near = unit[part] @ unit[hosts].T >= min_cosine
            near &= ~home[part][:, None] | (rep[part][:, None] < rep[hosts])  # once for a pair of one cell
            links[part] += near @ n[hosts]
            links[hosts] += n[part] @ near
            x, y = np.nonzero(near)
            edges.append(forest.join(part[x], hosts[y]))
        src, dst = (rep[np.concatenate(side)] for side in zip(*edges))
        hit = np.flatnonzero(links)
        return pd.DataFrame({"src": np.concatenate([rep[hit], src]), "dst": np.concatenate([rep[hit], dst]),
                             "links": np.concatenate([links[hit], np.zeros(len(src), np.int64)])})

    return tasks.groupBy("cell", "h", "g").applyInPandas(compare, "src long, dst long, links long")


def near_duplicate_vectors(table: DataFrame, min_cosine: float = MIN_COSINE,
                           recall: float = TARGET_RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``table`` (vec_id, embedding).

    Equal vectors are merged before the search and counted as links of each
    other.  Vectors without a direction (null, empty, zero, or with null or
    non-finite components) link with nothing and form their own group, as do
    rows without a vec_id.  Other columns are ignored.
    """
    table = table.select(F.col("vec_id").cast("long"), "embedding")
    vectors = comparable_vectors(table)
    if vectors.isEmpty():
        return table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    index, visits = fit_index(vectors, min_cosine, recall)
    found = near_links(vectors, index, visits, min_cosine).checkpoint()
    groups = components(found.select("src", "dst")).withColumnRenamed("node", "rep")
    counts = found.groupBy(F.col("src").alias("rep")).agg(F.sum("links").alias("links"))
    known = (vectors.join(counts, "rep", "left").join(groups, "rep", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")).checkpoint())
    width = known.select(F.size("vector")).first()[0]
    v, kind = F.col("embedding"), table.schema["embedding"].dataType.elementType
    rows = table.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.concat(v, F.array_repeat(
        F.lit(0).cast(kind), F.lit(width) - F.size(v)))).alias("vector"))
    return (rows.join(known, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_corpus(spark, source_dir, "embeddings"))
