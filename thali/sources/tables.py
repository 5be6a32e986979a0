"""Reading the raw export tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.sources.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    The schema is given rather than inferred, so a file whose columns drift
    from the declared types fails here instead of deep inside a report.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))


def read_exports(spark: SparkSession, path: str, name: str = "dish_orders",
                 fmt: str = "parquet", timestamp_format: str | None = None,
                 columns: dict[str, str] | None = None, date_format: str | None = None) -> DataFrame:
    """Read export files of table ``name`` in Parquet or CSV with the declared types.

    CSV fields are read as text and converted with ``try_cast``, so a value
    that does not parse (a bad date, ``n/a`` as a price) becomes null and is
    rejected later by cleaning instead of failing the whole read.  Empty text
    becomes null.  ``columns`` maps our column names to those of the file's
    header, where they differ; ``date_format`` is the pattern of its dates.
    Fields may hold line breaks, so a file is read by one task: export large
    tables as many files.
    """
    schema = RAW_TABLES[name]
    # arrays are written as JSON, or as plain labels separated by | or ;
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported format: {fmt}")
    # quotes inside a quoted field are doubled
    raw = (spark.read.option("header", True).option("escape", "\"").option("multiLine", True)
           .option("inferSchema", False).csv(path))
    named = columns or {}
    raw = raw.select(*[F.nullif(F.col(f"`{named.get(f.name, f.name)}`"), F.lit("")).alias(f.name)
                       for f in schema.fields])
    typed = []
    for field in schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            value = F.trim(F.col(field.name))
            typed.append(F.when(value.startswith("["), F.from_json(value, field.dataType))
                         .otherwise(F.split(value, r"\s*[|;]\s*").cast(field.dataType))
                         .alias(field.name))
        elif isinstance(field.dataType, T.TimestampType) and timestamp_format:
            typed.append(F.try_to_timestamp(F.col(field.name), F.lit(timestamp_format))
                         .alias(field.name))
        elif isinstance(field.dataType, T.DateType) and date_format:
            typed.append(F.try_to_timestamp(F.col(field.name), F.lit(date_format)).cast("date")
                         .alias(field.name))
        else:
            typed.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return raw.select(*typed)
