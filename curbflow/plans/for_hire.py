"""For-hire trips and their dispatching bases. Base names are matched ignoring padding and case."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.functions.times import format_month
from curbflow.functions.values import base_name, location_id
from curbflow.operators.graphs import connected_components
from curbflow.operators.intake import IngestionReport, report_ingestion
from curbflow.operators.intervals import count_overlaps
from curbflow.operators.records import parse_by_position
from curbflow.schemas import FHV_TRIP_SCHEMA
from curbflow.sources.dataset import resolve_raw_source, read_table
from curbflow.sources.lines import read_lines, require_files
from curbflow.sources.scratch import create_temp_database
from curbflow.sources.tables import replace_table


def load_fhv_trips(
    spark: SparkSession, source: str, table: str, allow_empty: bool = False
) -> IngestionReport:
    """Overwrite a table with the source records, mapping and casting fields by position.

    A source with no files raises an error unless ``allow_empty`` is set, which truncates the table.
    """
    lines = read_lines(spark, source)
    if not allow_empty:
        require_files(lines, source)
    replace_table(parse_by_position(lines, FHV_TRIP_SCHEMA), table)
    return report_ingestion(lines, table)


def rank_bases(fhv: DataFrame) -> DataFrame:
    """Return each base's monthly trip count, rank, share and previous month's trip count.

    Ranks are derived from a histogram of trip counts. A month with n trips has fewer than ``sqrt(2n)``
    distinct counts regardless of the number of bases, so no task has to sort all of a month's bases.
    """
    month, trips = F.col("month"), F.col("trips")
    # Raw base names have low cardinality, so pre-aggregate before normalizing them.
    monthly_counts = (
        fhv.groupBy(
            F.trunc("pickup_datetime", "month").alias("month"), "dispatching_base_num"
        )
        .count()
        .filter(month.isNotNull())
        .groupBy(month, base_name(F.col("dispatching_base_num")).alias("base"))
        .agg(F.sum("count").alias("trips"))
        .dropna()
    )
    month_window = Window.partitionBy(month)
    higher_ranked_count = F.sum("count").over(
        month_window.orderBy(trips.desc())
    ) - F.col("count")
    rankings = (
        monthly_counts.groupBy(month, trips)
        .count()
        .select(
            month,
            trips,
            (higher_ranked_count + 1).alias("trip_rank"),
            (trips / F.sum(trips * F.col("count")).over(month_window)).alias(
                "month_share"
            ),
        )
    )
    month_index = F.year(month) * 12 + F.month(month)
    prev_month_window = (
        Window.partitionBy("base").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        monthly_counts.withColumn(
            "previous_trips", F.coalesce(F.sum(trips).over(prev_month_window), F.lit(0))
        )
        .join(rankings, ["month", "trips"])
        .withColumn("pickup_month", format_month(month))
        .select(
            "pickup_month",
            "base",
            "trips",
            "trip_rank",
            "month_share",
            "previous_trips",
        )
    )


def find_shared_overlaps(fhv: DataFrame) -> DataFrame:
    """Count each base's shared rides that overlap in time with another from the same pickup zone."""
    shared_rides = fhv.filter(F.col("sr_flag") == "1").select(
        base_name(F.col("dispatching_base_num")).alias("base"),
        location_id(F.col("pulocationid")).alias("pu_location_id"),
        "pickup_datetime",
        "dropoff_datetime",
    )
    zone_overlaps = count_overlaps(
        shared_rides.dropna(),
        ["base", "pu_location_id"],
        "pickup_datetime",
        "dropoff_datetime",
    )
    return zone_overlaps.groupBy("base").agg(
        F.sum("intervals").alias("shared_trips"),
        F.sum("overlapped").alias("overlapped_trips"),
        F.sum("pairs").alias("overlapping_pairs"),
    )


def find_networks(fhv: DataFrame) -> DataFrame:
    """Group bases into networks: connected components of the dispatching/affiliated base graph."""
    raw_pairs = fhv.select("dispatching_base_num", "affiliated_base_number").distinct()
    edges = raw_pairs.select(*(base_name(F.col(name)) for name in raw_pairs.columns))
    return connected_components(edges.toDF("src", "dst")).toDF(
        "base", "network_id", "network_size"
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the for-hire files into a typed table and return its contents."""
    table = f"{create_temp_database(spark)}.fhv_trip"
    load_fhv_trips(
        spark, resolve_raw_source(spark, data_dir, "fhv_csv"), table, allow_empty=True
    )
    return spark.table(table)


def base_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bases by trip count within each month."""
    return rank_bases(read_table(spark, data_dir, "fhv_trip"))


def shared_ride_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlapping shared rides per base."""
    return find_shared_overlaps(read_table(spark, data_dir, "fhv_trip"))


def base_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base's network, using the network's minimum base name as its ID."""
    return find_networks(read_table(spark, data_dir, "fhv_trip"))
