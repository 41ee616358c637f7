"""Daily yellow trip totals, maintained incrementally across monthly loads and reloads.

Trips for a given day can appear in any month's file, so a small auxiliary table stores partial
aggregates per source month and day. A refresh scans only the loaded month, regardless of table size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from curbflow.functions.amounts import from_hundredths, hundredths, wide_sum
from curbflow.operators.intake import IngestionReport
from curbflow.plans.monthly import MONTH, copy_of_yellow_trips, load_month
from curbflow.schemas import BIGINT, DOUBLE, TEXT, columns
from curbflow.sources.dataset import resolve_raw_source
from curbflow.sources.scratch import create_temp_folder
from curbflow.sources.versioned import VersionedTable

DAILY_TOTAL_SCHEMA = columns(pickup_date=DateType(), trips=BIGINT, revenue=DOUBLE)
CONTRIBUTION_SCHEMA = columns(
    source_month=TEXT,
    pickup_date=DateType(),
    trips=BIGINT,
    hundredths=DecimalType(28, 0),
)


class DailyTotals:
    """Trip count and revenue per pickup date for the monthly table ``trips``, stored in ``folder``."""

    def __init__(self, spark: SparkSession, trips: str, folder: str):
        self.spark = spark
        self.trips = trips
        self.totals = VersionedTable(
            spark, f"{folder}/totals", DAILY_TOTAL_SCHEMA, ["pickup_date"]
        )
        self.contributions = VersionedTable(
            spark, f"{folder}/contributions", CONTRIBUTION_SCHEMA
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    def rebuild(self) -> None:
        """Recompute the totals from the full trips table."""
        self.contributions.replace(
            _aggregate_contributions(self.spark.table(self.trips))
        )
        self.totals.replace(self._due_totals())

    def load_month(self, source: str, month: str) -> IngestionReport:
        """Load a month's files and refresh the totals. Rerun to recover from an interruption."""
        report = load_month(self.spark, source, self.trips, month)
        self.refresh(month)
        return report

    def refresh(self, month: str) -> None:
        """Upsert or delete only the days affected by loading ``month``.

        Changes are detected by diffing against the stored totals, so a refresh is idempotent and an
        interrupted one is completed by the next run. The first refresh performs a full rebuild.
        """
        if not self.contributions.exists():
            self.rebuild()
            return
        month_filter = F.col(MONTH) == month
        new_contributions = _aggregate_contributions(
            self.spark.table(self.trips).filter(month_filter)
        )
        self.contributions.replace(
            self.contributions.read()
            .filter(~month_filter)
            .unionByName(new_contributions)
        )

        metrics = F.struct("trips", "revenue")
        stored = self.read().select("pickup_date", metrics.alias("stored"))
        joined = self._due_totals().join(stored, "pickup_date", "full")
        changed = joined.filter(~metrics.eqNullSafe(F.col("stored")))
        self.totals.merge(changed.withColumn("deleted", F.col("trips").isNull()))

    def _due_totals(self) -> DataFrame:
        by_date = self.contributions.read().groupBy("pickup_date")
        revenue = from_hundredths(F.sum("hundredths"))
        return by_date.agg(F.sum("trips").alias("trips"), revenue.alias("revenue"))


def _aggregate_contributions(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(MONTH, F.to_date("tpep_pickup_datetime").alias("pickup_date"))
        .agg(
            F.count("*").alias("trips"),
            wide_sum(hundredths("total_amount")).alias("hundredths"),
        )
    )


def daily_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally refreshed daily totals after reloading January 2019 and loading March."""
    totals = DailyTotals(
        spark, copy_of_yellow_trips(spark, data_dir), create_temp_folder(spark)
    )
    totals.rebuild()
    for month in ("2019-01", "2019-03"):
        totals.load_month(resolve_raw_source(spark, data_dir, "yellow_csv"), month)
    return totals.read()
