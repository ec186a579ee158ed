"""Session-level helpers: the shared work folder and size-checked dimension joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Dimension tables of up to this many bytes are broadcast to the fact side.
BROADCAST_MAX_BYTES = 64 << 20


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Intermediate tables that cut lineage are written here, never to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one materialised table of this run."""
    return f"{work_dir(spark)}/blockwatch/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as parquet under the work folder and return a scan of it.

    Cuts lineage so a lost executor re-reads the written files instead of recomputing the plan,
    and lets every later reader prune columns, and folders by the values of ``partition_by``.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.mode("error").partitionBy(*[partition_by] * bool(partition_by)).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def data_bytes(df: DataFrame) -> int:
    """Approximate bytes of all rows of ``df``: measured for text and nested columns, 8 for other values."""
    widths = [F.lit(8)]
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            widths.append(F.coalesce(F.octet_length(field.name), F.lit(0)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            widths.append(F.coalesce(F.octet_length(F.to_json(F.struct(field.name))), F.lit(0)))
        else:
            widths.append(F.lit(8))
    return df.agg(F.sum(sum(widths[1:], widths[0]).cast("long"))).first()[0] or 0


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner", max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join a dimension table, broadcasting it only after measuring that it is small; else both sides shuffle."""
    side = F.broadcast(dim) if data_bytes(dim) <= max_bytes else dim
    return fact.join(side, on, how)
