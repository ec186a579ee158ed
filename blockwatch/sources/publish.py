"""Publishing of the refresh outputs as header CSV folders with atomic replacement.

A run writes each output to a fresh CSV folder and then names all of them in one commit record (see
:mod:`blockwatch.sources.store`), so readers of ``published_folder`` see the previous complete set or the
new complete set, never a mix.

Readers that know nothing of commits use the session catalog: each output is an external table of a fixed
name, such as ``monthly_total``, whose location moves to the newest folder.  No file is overwritten or deleted.
Tables move one after another, just after the commit; if a run stops in between, the next call of
``point_tables`` (every publication makes one) moves the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import store

CSV_OPTIONS = {"header": "true", "nullValue": "", "emptyValue": "", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}


def write_folder(df: DataFrame, root: str, name: str, sort_by: list[str], header_names: dict[str, str] | None = None) -> str:
    """Write ``df`` sorted by ``sort_by`` as a fresh header CSV folder, not published yet; return the folder.

    The sort is a range-partitioned global sort, so part files in name order hold ascending rows.
    """
    header_names = header_names or {}
    folder = store.new_data_folder(f"{root.rstrip('/')}/{name}")
    df.orderBy(*sort_by).select(*[F.col(c).alias(header_names.get(c, c)) for c in df.columns]).write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)
    return folder


def publish(spark: SparkSession, root: str, folders: dict[str, str]) -> None:
    """Make ``folders`` (by output name) the current outputs under ``root``, all at once."""
    record = store.latest_commit(spark, root.rstrip("/")) or {"outputs": {}}
    store.commit(spark, root.rstrip("/"), {"outputs": record["outputs"] | folders})


def point_tables(spark: SparkSession, root: str, schemas: dict[str, StructType]) -> None:
    """Make the catalog tables named by ``schemas``, in the current database, read the published outputs of ``root``.

    A table whose columns have changed is defined anew; its files stay, as for every external table.
    """
    for name, schema in schemas.items():
        folder = published_folder(spark, root, name)
        if folder is None:
            continue
        columns = [(f.name, f.dataType) for f in schema.fields]
        if spark.catalog.tableExists(name):
            if [(f.name, f.dataType) for f in spark.table(name).schema.fields] == columns:
                spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{folder}'")
                continue
            spark.sql(f"DROP TABLE `{name}`")
        spark.catalog.createTable(name, path=folder, source="csv", schema=schema, **CSV_OPTIONS)


def write_csv(df: DataFrame, root: str, name: str, sort_by: list[str], header_names: dict[str, str] | None = None) -> None:
    """Write and publish a single output."""
    publish(df.sparkSession, root, {name: write_folder(df, root, name, sort_by, header_names)})


def published_folder(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest complete output ``name`` under ``root``."""
    record = store.latest_commit(spark, root.rstrip("/"))
    return record["outputs"].get(name) if record else None


def read_published(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    folder = published_folder(spark, root, name)
    if folder is None:
        raise FileNotFoundError(f"no published output {name!r} under {root}")
    return spark.read.schema(schema).option("header", "true").option("enforceSchema", "true").csv(folder)
