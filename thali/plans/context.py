"""Clean dish lines shared by all reports of a session.

Resolving versions and validating lines reads every raw row several times.
It runs once per session and source folder: the validated current versions
are written as a Parquet table in the shared checkpoint folder, partitioned
by ``is_valid``.  Reports read the valid partition back with column pruning,
and the stored table also cuts the lineage, so a lost executor never forces
the cleaning shuffle to run again.  When files arrive, go or change in the
source table, the next report cleans it again.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.operators.cleaning import RATING_MAX, RATING_MIN, latest_versions, repeated_lines, validate
from thali.session import new_work_path
from thali.sources.files import file_state
from thali.sources.schemas import CLEAN_COLUMNS, CLEAN_LINES
from thali.sources.snapshots import marked_lines
from thali.sources.tables import read_table, table_path

VALIDATED_LINES = T.StructType([
    *CLEAN_LINES.fields,
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("is_valid", T.BooleanType()),
])

_LOCK = threading.Lock()
# (application, source folder) -> (state of the source files, folder of their versions)
_STORED: dict[tuple[str, str], tuple[str, str]] = {}


def _checked(latest: DataFrame) -> DataFrame:
    """Rows as they are stored: validated, with out-of-range ratings blanked."""
    return validate(latest).select(
        *[c for c in CLEAN_COLUMNS if c not in ("rating", "rating_count")],
        F.when(F.col("rating").between(RATING_MIN, RATING_MAX), F.col("rating")).alias("rating"),
        F.when(F.col("rating_count") >= 0, F.col("rating_count")).alias("rating_count"),
        "reasons",
        (F.size("reasons") == 0).alias("is_valid"))


def write_versions(raw: DataFrame, path: str) -> None:
    """Write validated current versions to ``path``, split by ``is_valid``.

    Most lines come once.  Only rows of lines that may have several are moved
    to compare them; the others are written by the tasks that read them.
    Valid and rejected ones are written in turn, as splitting them in one go
    would sort all rows of a task, more than fit in its memory.
    """
    rows = marked_lines(raw, repeated_lines(raw).checkpoint())
    _checked(latest_versions(rows.where("marked"))).write.partitionBy("is_valid").parquet(path)
    single = _checked(rows.where("NOT marked"))
    single.where("is_valid").drop("is_valid").write.mode("append").parquet(f"{path}/is_valid=true")
    single.where("NOT is_valid").drop("is_valid").write.mode("append").parquet(f"{path}/is_valid=false")


def versions_path(spark: SparkSession, source_dir: str) -> str:
    """Folder of the validated versions of ``source_dir``, written when its files are new."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    state = file_state(spark, table_path(source_dir, "dish_orders"))
    with _LOCK:
        known, path = _STORED.get(key, (None, ""))
        if known != state:
            path = new_work_path(spark, "validated_lines")
            write_versions(read_table(spark, source_dir, "dish_orders"), path)
            _STORED[key] = (state, path)
    return path


def clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean dish lines of ``source_dir``: one current valid row per line."""
    stored = spark.read.schema(VALIDATED_LINES).parquet(versions_path(spark, source_dir))
    return stored.where(F.col("is_valid")).select(*CLEAN_COLUMNS)


def rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of ``source_dir`` whose current version is rejected, with reasons."""
    stored = spark.read.schema(VALIDATED_LINES).parquet(versions_path(spark, source_dir))
    return stored.where(~F.col("is_valid")).select(
        "line_id", "batch_id", "ingested_at", "reasons")


def forget_clean_lines(spark: SparkSession, source_dir: str) -> None:
    """Drop the session's stored clean lines of ``source_dir``; the next use rebuilds them."""
    with _LOCK:
        _STORED.pop((spark.sparkContext.applicationId, source_dir.rstrip("/")), None)
