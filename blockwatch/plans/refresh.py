"""The daily refresh: enrich once, derive the five published tables and write them as CSV.

``full_refresh`` recomputes everything from the raw inputs.  ``IncrementalMonthlyTotals`` keeps the
monthly table current as incident batches arrive: each batch is merged into the current-incident
table, and only the months holding an incident whose current row changed (its old month and its
new month) are re-enriched and recomputed; the other months keep their stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import trends
from ..sources import publish, store
from ..sources.scans import read_table
from ..session import materialize, work_dir
from .current_table import CurrentIncidentTable, updated_on_batches
from .enrich import SOURCE_COLUMNS, classified, enrich_current, enriched_incidents, street_index
from .incident_rows import IncidentRows

PUBLISHED = ("monthly_total", "yearly_total", "three_yr_avgs", "vi_co_pivot", "gp_co_pivot")
_KEYS = {"monthly_total": ["year_month"]}
_HEADERS = {"monthly_total": {"year_month": "year-month"}}


def published_tables(enriched: DataFrame) -> dict[str, DataFrame]:
    """The five published tables as lazy plans over the enriched table.

    Monthly totals are computed once and written to the work folder; every other table is a
    small derivation of them.
    """
    monthly = materialize(trends.period_totals(enriched, period="month"), "monthly_total")
    yearly = trends.years_from_months(monthly)
    return {
        "monthly_total": monthly,
        "yearly_total": yearly,
        "three_yr_avgs": trends.three_year_averages(trends.yearly_arrest_ratio(monthly)),
        "vi_co_pivot": trends.month_pivot(monthly, "total_violent_count"),
        "gp_co_pivot": trends.month_pivot(monthly, "total_gun_poss_count"),
    }


def default_output_root(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/blockwatch/published"


def export_csv(tables: dict[str, DataFrame], output_root: str) -> list[tuple[str, int]]:
    """Write all tables as header CSV folders (rows ascending by key), then publish them together.

    Returns the row count of each.  A run stopped part-way leaves the earlier set published.  The catalog
    tables of the same names then read the new set.
    """
    folders = {name: publish.write_folder(tables[name], output_root, name, _KEYS.get(name, ["year"]), _HEADERS.get(name)) for name in PUBLISHED}
    spark = next(iter(tables.values())).sparkSession
    publish.publish(spark, output_root, folders)
    publish.point_tables(spark, output_root, {name: tables[name].schema for name in PUBLISHED})
    return [(name, tables[name].count()) for name in PUBLISHED]


def full_refresh(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Rebuild and publish every output; returns the yearly totals."""
    tables = published_tables(enriched_incidents(spark, base_dir, rebuild=True))
    export_csv(tables, output_root or default_output_root(spark))
    return tables["yearly_total"]


def csv_export(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Publish the five tables and report ``table_name`` and ``row_count`` of each."""
    tables = published_tables(enriched_incidents(spark, base_dir, rebuild=True))
    written = export_csv(tables, output_root or default_output_root(spark))
    return spark.createDataFrame(written, "table_name string, row_count bigint")


# ------------------------------------------------------------------------------- incremental

# What monthly totals read of an enriched row.  Every batch writes and merges such rows, so they stay narrow.
TOTALLED_COLUMNS = ("incident_id", "year_month", "year", "is_violent", "gun_possession", "violent_arrests", "gun_arrests")


class IncrementalMonthlyTotals:
    """Monthly totals kept current batch by batch.

    State lives under ``root``: the current incidents with the columns that enrichment reads, what the totals read
    of their enriched rows, and the monthly totals, each versioned.  A batch is merged into the current incidents; only incidents whose current row changed are
    enriched; and only the months of their old and new rows are totalled again.

    The merged rows of a batch, with the months that they have left, stay on record.  So a batch that stopped
    anywhere after its merge is finished by the next call, whatever batch that brings.
    """

    def __init__(self, spark: SparkSession, root: str, streets: DataFrame, communities: DataFrame, index=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.incidents = CurrentIncidentTable(spark, f"{self.root}/current_incidents", SOURCE_COLUMNS)
        self.enriched = IncidentRows(spark, f"{self.root}/enriched", partition_by="year_month")
        self.monthly_root = f"{self.root}/monthly_total"
        self.streets = streets
        self.communities = communities
        self.index = index

    def monthly(self) -> DataFrame:
        folder = store.current_folder(self.spark, self.monthly_root)
        return None if folder is None else self.spark.read.parquet(folder)

    def _folded(self) -> list[str]:
        record = store.latest_commit(self.spark, self.monthly_root)
        return list(record["batches"]) if record else []

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        folded = self._folded()
        if batch_id in folded:
            return
        self.incidents.apply(batch, batch_id)
        for merged in self.incidents.applied_batches():
            if merged not in folded:
                self._fold(merged, folded)
                folded.append(merged)

    def _fold(self, batch_id: str, folded: list[str]) -> None:
        """Bring the enriched rows and the totals up to date with a merged batch."""
        changed = self.incidents.changed(batch_id)
        months = changed.select(F.explode(F.array("old_month", F.date_format("date", "yyyy-MM"))).alias("m")).where("m IS NOT NULL")
        # Distinct calendar months: a few hundred values at most come back to the driver.
        months = sorted(r.m for r in months.distinct().collect())
        if batch_id not in self.enriched.applied_batches():
            fresh = enrich_current(classified(changed.drop("old_month")), self.streets, self.communities, self.index, columns=TOTALLED_COLUMNS)
            self.enriched.replace(fresh, batch_id, ids=changed)
        totals = trends.period_totals(self.enriched.table().where(F.col("year_month").isin(months)), period="month")
        if (kept := self.monthly()) is not None:
            totals = kept.where(~F.col("year_month").isin(months)).unionByName(totals)
        store.write_version(totals, self.monthly_root, extra={"batches": [*folded, batch_id]})


def incremental_refresh(spark: SparkSession, base_dir: str, bounds: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Feed the incidents in ``updated_on`` batches through :class:`IncrementalMonthlyTotals`."""
    root = root or store.new_data_folder(f"{work_dir(spark)}/blockwatch", "incremental")
    streets = read_table(spark, base_dir, "streets")
    communities = read_table(spark, base_dir, "communities")
    job = IncrementalMonthlyTotals(spark, root, streets, communities, street_index(spark, base_dir))
    incidents = read_table(spark, base_dir, "incidents")
    for batch_id, batch in updated_on_batches(incidents, bounds or ["2018-01-01", "2022-01-01", "2025-01-01"]):
        job.apply(batch, batch_id)
    return job.monthly()
