"""Tables that change in atomic runs, without a transactional table format.

Every run writes the partitions it changes into its own folder
(``<root>/<table>/run=<n>-<random>/``) and then commits a manifest version
(``<root>/_manifests/v=<n>``) naming, for every table, the folder of each
live partition, plus the log of input files loaded so far.  The manifest is
one file written by an ordinary Spark job, whose commit protocol makes it
appear whole or not at all.  Readers use the highest committed version, so a
run that stops half way leaves nothing in the tables.  No run writes over or
removes a folder of an earlier one.

Tables of dish lines grow by pieces: a run stores its rows in one folder and
lists the stored rows that they replace.  Readers leave those out, so a run
writes what it brings, however large the table is.  Every so often a run
stores the current rows as one piece.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.sources.files import list_partitions

PART = "__part"
WHOLE = "__whole"
PIECE = "__piece"
REPLACED = "__replaced"
MOST_PIECES = 20  # pieces of a table that are kept before they are merged into one
MARK_WORDS = 1 << 20  # words of 64 marks that are sent to all executors

REPLACED_LINES = T.StructType([
    T.StructField("replaced_line", T.LongType()),
    T.StructField("replaced_in", T.LongType()),  # the run that stored the line anew
])

MANIFEST = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("rows_read", T.LongType()),
])


@dataclass
class Snapshot:
    """One committed state: live partition folders per table and the file log."""

    version: int = 0
    parts: dict[str, dict[str, str]] = field(default_factory=dict)
    log: list[tuple] = field(default_factory=list)


class SnapshotStore:
    """A set of tables under ``root`` that change together in atomic runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> Snapshot:
        """The highest committed version, or an empty state."""
        manifests = list_partitions(self.spark, f"{self.root}/_manifests", "v")
        for version in sorted(map(int, manifests), reverse=True):
            rows = self.spark.read.schema(MANIFEST).parquet(manifests[str(version)]).collect()
            if not rows:  # a commit that stopped before its file appeared
                continue
            snap = Snapshot(version=version)
            for r in rows:
                if r.kind == "part":
                    snap.parts.setdefault(r.name, {})[r.part] = r.path
                else:
                    snap.log.append((r.batch_id, r.received_at, r.rows_read))
            return snap
        return Snapshot()

    def stage(self, df: DataFrame, name: str, version: int) -> DataFrame:
        """Write intermediate rows of one run to a new folder and read them back."""
        path = self._new_folder(f"_staging/{name}", version)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _new_folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/run={version}-{uuid.uuid4().hex}"

    def read(self, snap: Snapshot, name: str, schema: T.StructType,
             parts: list[str] | None = None) -> DataFrame:
        """Rows of table ``name`` in ``snap``, optionally only some partitions."""
        live = snap.parts.get(name, {})
        paths = [p for k, p in live.items() if parts is None or k in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        if not snap.parts.get(name + REPLACED):
            return self.spark.read.schema(schema).parquet(*paths)
        return self.without_replaced(snap, name, self.read_pieces(snap, name, schema)).select(*schema.fieldNames())

    def read_pieces(self, snap: Snapshot, name: str, schema: T.StructType) -> DataFrame:
        """All stored rows of ``name``, replaced ones too, with the piece that holds each."""
        columns = T.StructType([*schema.fields, T.StructField(PIECE, T.LongType())])
        paths = snap.parts.get(name, {}).values()
        if not paths:
            return self.spark.createDataFrame([], columns)
        # rows stored by month, before there were pieces, count as piece 0
        return self.spark.read.schema(columns).parquet(*paths).withColumn(PIECE, F.coalesce(PIECE, F.lit(0)))

    def without_replaced(self, snap: Snapshot, name: str, rows: DataFrame) -> DataFrame:
        """Those of ``rows``, read from the pieces of ``name``, that no later run replaced."""
        lists = snap.parts.get(name + REPLACED)
        if not lists:
            return rows
        replaced = self.spark.read.schema(REPLACED_LINES).parquet(*lists.values())
        return rows.join(replaced, (F.col("line_id") == F.col("replaced_line")) & (F.col(PIECE) < F.col("replaced_in")),
                         "left_anti")

    def write_parts(self, df: DataFrame, name: str, version: int,
                    part_col: F.Column | None) -> dict[str, str]:
        """Write ``df`` for one run; return its partitions and their folders."""
        target = self._new_folder(name, version)
        if part_col is None:
            df.write.parquet(target)
            return {WHOLE: target}
        (df.withColumn(PART, part_col).hint("rebalance", PART)
         .write.partitionBy(PART).parquet(target))
        return list_partitions(self.spark, target, PART)

    def commit(self, version: int, parts: dict[str, dict[str, str]], log: list[tuple]) -> None:
        """Publish a new version naming ``parts`` and the file ``log``."""
        rows = [("part", name, part, path, None, None, None)
                for name, by_part in parts.items() for part, path in by_part.items()]
        rows += [("log", None, None, None, b, at, n) for b, at, n in log]
        # appends, as a commit that stopped early may have left the empty folder
        (self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append")
         .parquet(f"{self.root}/_manifests/v={version}"))


def _mark() -> F.Column:
    return F.pmod(F.xxhash64("line_id"), F.lit(64 * MARK_WORDS))


def marked_lines(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with a column ``marked``: true if their line is in ``ids``, and for a few others.

    Each id sets one of a fixed number of marks.  However many ids there are,
    the marks fit in memory, so the rows needn't be moved to meet them.
    """
    words = ids.select(F.floor(_mark() / 64).alias("word"), F.expr("1L").alias("one"), (_mark() % 64).cast("int").alias("at"))
    words = words.groupBy("word").agg(F.bit_or(F.call_function("shiftleft", "one", "at")).alias("marks"))
    # broadcast: at most MARK_WORDS rows of two numbers
    found = rows.join(F.broadcast(words), F.floor(_mark() / 64) == F.col("word"), "left")
    marked = F.coalesce(F.getbit("marks", (_mark() % 64).cast("int")), F.lit(0)) == 1
    return found.select(*rows.columns, marked.alias("marked"))


@dataclass
class LineChanges:
    """New rows of dish lines, by whether their line has other rows."""

    single: DataFrame    # the only row of its line, stored rows included
    repeated: DataFrame  # all rows of lines that have several, and a few single ones
    previous: DataFrame  # stored current rows of lines that come again
    replaced: str        # folder that lists the lines of ``previous``


def line_changes(store: SnapshotStore, snap: Snapshot, name: str, schema: T.StructType,
                 rows: DataFrame) -> LineChanges:
    """Compare new ``rows`` with each other and with the lines stored in ``name``.

    Only line ids are shuffled.  Most lines come once, and their rows stay
    where they are read.
    """
    version = snap.version + 1
    ids = rows.select("line_id", F.lit(True).alias("new")).unionByName(
        store.read_pieces(snap, name, schema).select("line_id", F.lit(False).alias("new")))
    several = ids.groupBy("line_id").agg(F.count(F.lit(1)).alias("n"), F.max("new").alias("new")).where("new AND n > 1")
    several = store.stage(several.select("line_id"), "lines_with_several_rows", version)
    stored = marked_lines(store.read_pieces(snap, name, schema), several).where("marked").join(several, "line_id", "left_semi")
    previous = store.stage(store.without_replaced(snap, name, stored).select(*schema.fieldNames()), "previous", version)
    replaced = store.write_parts(previous.select(
        F.col("line_id").alias("replaced_line"), F.lit(version).cast("long").alias("replaced_in")),
        name + REPLACED, version, None)[WHOLE]
    new = marked_lines(rows, several)
    # rows without an id are compared with each other
    repeated = new.where("marked OR line_id IS NULL").drop("marked")
    return LineChanges(new.where("NOT marked AND line_id IS NOT NULL").drop("marked"),
                       store.stage(repeated, "repeated", version), previous, replaced)


def add_piece(store: SnapshotStore, snap: Snapshot, parts: dict[str, dict[str, str]], name: str,
              rows: DataFrame, replaced: str) -> DataFrame:
    """Store ``rows`` as a new piece of ``name`` that replaces the rows listed in ``replaced``.

    ``parts`` is updated in place.  Returns the rows as stored.
    """
    version, schema = snap.version + 1, rows.schema
    if parts.get(name):
        parts.setdefault(name + REPLACED, {})[str(version)] = replaced

    def store_piece(piece: DataFrame) -> str:
        return store.write_parts(piece.withColumn(PIECE, F.lit(version).cast("long")), name, version, None)[WHOLE]

    added = store_piece(rows)
    parts.setdefault(name, {})[str(version)] = added
    if len(parts[name]) > MOST_PIECES:
        parts[name] = {str(version): store_piece(store.read(Snapshot(version, parts), name, schema))}
        parts.pop(name + REPLACED, None)
    return store.spark.read.schema(schema).parquet(added)


def upsert(store: SnapshotStore, snap: Snapshot, parts: dict[str, dict[str, str]], version: int,
           name: str, schema: T.StructType, keys: list[str], part_col: F.Column,
           updates: DataFrame, removed_keys: DataFrame | None = None,
           old_parts: list[str] | None = None) -> None:
    """Replace the rows of ``keys`` in ``updates`` (and drop ``removed_keys``).

    Only partitions holding an old or a new row of those keys are read and
    rewritten; ``parts`` is updated in place to name the new folders.  When
    the caller knows the partitions of the old rows (``old_parts``), the
    stored table is not searched for them.
    """
    touched = updates.select(*keys)
    if removed_keys is not None:
        touched = touched.unionByName(removed_keys.select(*keys))
    touched = touched.distinct()
    new_parts = {r.p for r in updates.select(part_col.alias("p")).distinct().collect()}
    if old_parts is None:
        old = store.read(snap, name, schema).join(touched, keys, "left_semi")
        old_parts = [r.p for r in old.select(part_col.alias("p")).distinct().collect()]
    affected = sorted(new_parts | set(old_parts))
    live = parts.setdefault(name, {})
    if not affected:
        return
    kept = store.read(snap, name, schema, affected).join(touched, keys, "left_anti")
    written = store.write_parts(kept.unionByName(updates.select(*schema.fieldNames())),
                                name, version, part_col)
    for p in affected:
        live.pop(p, None)
    live.update(written)
