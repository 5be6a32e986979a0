"""Landing raw dish-order exports into a typed, partitioned landing table.

Rows keep every exported value unchanged and gain ``ingest_date`` (the UTC
date of ``ingested_at``) and their file's ``source_system`` and
``schema_version``.  Every run writes a folder of its own, split by
``ingest_date``, and then logs its files.  Only rows of a run's logged files
belong to the table, so a stopped run leaves nothing behind in it, and a
restart skips files already landed.  Rows of files missing from the manifest
go to a rejected table, again with a folder for each run.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.functions.calendar import utc_date
from thali.sources.files import exists
from thali.sources.schemas import DISH_ORDERS

LANDING = T.StructType([
    *DISH_ORDERS.fields,
    T.StructField("ingest_date", T.DateType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("schema_version", T.IntegerType()),
])
LANDING_COLUMNS = ("line_id", "batch_id", "ingested_at", "order_date", "state", "city",
                   "location", "restaurant_name", "outlet_id", "category", "dish_name",
                   "price_inr", "rating", "rating_count", "ingest_date", "source_system",
                   "schema_version")
RUN = T.StructField("run", T.StringType())
LOG = T.StructType([T.StructField("batch_id", T.LongType()), RUN])


def landed_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """Files already landed (batch_id, run), from the landing log."""
    log = f"{landing_path}/_landed_files"
    if not exists(spark, log):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(log)


def land_exports(spark: SparkSession, raw: DataFrame, batches: DataFrame, landing_path: str,
                 rejected_path: str) -> DataFrame:
    """Land the rows of listed files not landed yet; return the whole landing table."""
    landing_path = landing_path.rstrip("/")
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    files = batches.select("batch_id", "source_system", "schema_version")
    pending = files.join(landed_files(spark, landing_path), "batch_id", "left_anti")
    rows = raw.join(pending, "batch_id").withColumn("ingest_date", utc_date("ingested_at"))
    (rows.select(*LANDING_COLUMNS).hint("rebalance", "ingest_date")
     .write.partitionBy("ingest_date").parquet(f"{landing_path}/run={run}"))
    (raw.join(files.select("batch_id"), "batch_id", "left_anti")
     .write.parquet(f"{rejected_path}/run={run}"))
    (pending.select("batch_id", F.lit(run).alias("run"))
     .write.mode("append").parquet(f"{landing_path}/_landed_files"))
    return read_landing(spark, landing_path)


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """The landing table with its declared column order."""
    stored = spark.read.schema(T.StructType([*LANDING.fields, RUN])).parquet(landing_path)
    landed = landed_files(spark, landing_path)
    return stored.join(landed, ["run", "batch_id"], "left_semi").select(*LANDING_COLUMNS)


# Reference SQL: the landed rows, from the raw tables.
INGEST_DISH_ORDERS_SQL = """
SELECT d.line_id, d.batch_id, d.ingested_at, d.order_date, d.state, d.city, d.location,
       d.restaurant_name, d.outlet_id, d.category, d.dish_name, d.price_inr, d.rating,
       d.rating_count, CAST(timezone('UTC', d.ingested_at) AS DATE) AS ingest_date,
       b.source_system, b.schema_version
FROM dish_orders d JOIN load_batches b USING (batch_id)"""
