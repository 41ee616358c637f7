"""Data quality checks on stored tables: foreign keys, duplicates, fare reconciliation and offset gaps."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.functions.amounts import (
    round_amount,
    from_hundredths,
    hundredths,
    wide_sum,
)
from curbflow.functions.times import format_month
from curbflow.operators.constraints import foreign_key_violations
from curbflow.operators.profiling import profile_columns
from curbflow.plans.warehouse import TRIP_FOREIGN_KEYS, ZONE_KEY
from curbflow.sources.dataset import read_table, read_tables

# The trip table has no primary key, so these columns serve as a ride's natural key.
RIDE_KEY = (
    "vendor_id",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "pu_location_id",
    "do_location_id",
)

# The amounts that should add up to a trip's total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)

# Gap detection splits each topic partition into blocks of 2**OFFSET_BLOCK_BITS offsets.
OFFSET_BLOCK_BITS = 16


def floats_to_decimal(df: DataFrame) -> DataFrame:
    float_cols = (
        name for name, type_name in df.dtypes if type_name in ("float", "double")
    )
    return df.withColumns({name: round_amount(name) for name in float_cols})


def find_duplicates(trips: DataFrame) -> DataFrame:
    """Return duplicated ride keys with their row count (``copies``) and distinct row count (``versions``).

    Only the ride key and a 64-bit hash of the other columns are shuffled. The hash only needs to be
    unique within a ride key. Hashing skips nulls, so each column's null flag is hashed as well.
    """
    non_key_cols = [name for name in trips.columns if name not in RIDE_KEY]
    row_hash = F.xxhash64(*non_key_cols, *map(F.isnull, non_key_cols))
    version_counts = floats_to_decimal(trips).groupBy(*RIDE_KEY, row_hash).count()
    ride_counts = version_counts.groupBy(*RIDE_KEY).agg(
        F.sum("count").alias("copies"), F.count("*").alias("versions")
    )
    return ride_counts.filter(F.col("copies") > 1)


def reconcile_fares(trips: DataFrame) -> DataFrame:
    """Count trips whose total is null or differs from the sum of their charges, per vendor and month."""
    total_charges = reduce(
        add, (F.coalesce(hundredths(name), F.lit(0)) for name in CHARGE_COLUMNS)
    )
    differences = trips.select(
        "vendor_id",
        F.trunc("lpep_pickup_datetime", "month").alias("pickup_month"),
        (hundredths("total_amount") - total_charges).alias("difference"),
    )
    difference = F.col("difference")
    monthly_stats = differences.groupBy("vendor_id", "pickup_month").agg(
        F.count("*").alias("trips"),
        F.count_if(difference.isNull()).alias("no_total"),
        F.count_if(difference > 0).alias("overstated"),
        F.count_if(difference < 0).alias("understated"),
        from_hundredths(F.coalesce(wide_sum(difference), F.lit(0))).alias(
            "net_difference"
        ),
    )
    return monthly_stats.withColumn("pickup_month", format_month(F.col("pickup_month")))


def match_reversals(trips: DataFrame) -> DataFrame:
    """Count reversals (negative totals) per pickup date, and how many match a charge for the same ride.

    Rows with the same ride key and absolute amount are interchangeable, so the match count is
    ``min(charges, reversals)``. This avoids a self-join.
    """
    total = F.col("total")
    ride_counts = (
        trips.select(*RIDE_KEY, hundredths("total_amount").alias("total"))
        .filter(total != 0)
        .groupBy(*RIDE_KEY, F.abs(total).alias("size"))
        .agg(
            F.count_if(total > 0).alias("charges"),
            F.count_if(total < 0).alias("reversals"),
        )
        .filter(F.col("reversals") > 0)
        .withColumn("matched", F.least("charges", "reversals"))
    )
    unmatched_amount = (F.col("matched") - F.col("reversals")) * F.col("size").cast(
        "decimal(15,0)"
    )
    return ride_counts.groupBy(
        F.to_date("lpep_pickup_datetime").alias("pickup_date")
    ).agg(
        F.sum("reversals").alias("reversals"),
        F.sum("matched").alias("matched_reversals"),
        from_hundredths(F.sum(unmatched_amount)).alias("unmatched_amount"),
    )


def find_month_mismatches(yellow_trips: DataFrame) -> DataFrame:
    """Summarise trips whose pickup month is null or differs from their source month."""
    pickup_time = F.col("tpep_pickup_datetime")
    monthly_stats = yellow_trips.groupBy(
        "source_month", F.trunc(pickup_time, "month").alias("month")
    ).agg(
        F.count("*").alias("trips"),
        F.min(pickup_time).alias("first_pickup"),
        F.max(pickup_time).alias("last_pickup"),
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("source_month"))
    monthly_shares = monthly_stats.select(
        "source_month",
        format_month(F.col("month")).alias("pickup_month"),
        "trips",
        share.alias("month_share"),
        "first_pickup",
        "last_pickup",
    )
    return monthly_shares.filter(
        ~F.col("pickup_month").eqNullSafe(F.col("source_month"))
    )


def audit_partitions(
    messages: DataFrame, block_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Return each topic partition's offset range, gaps, distinct keys, bytes and share of the topic.

    A skewed partition may hold most of a topic, so gaps are detected in parallel within blocks of
    offsets, and then across the boundaries of adjacent blocks.
    """
    partition_cols = ["topic", "partition_id"]
    offset = F.col("msg_offset")
    block_window = Window.partitionBy(*partition_cols, "block").orderBy(offset)
    block_stats = (
        messages.select(
            *partition_cols,
            offset,
            F.shiftright(offset, block_bits).alias("block"),
            F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("value_bytes"),
        )
        .withColumn("gap", offset - F.lag(offset).over(block_window) - 1)
        .groupBy(*partition_cols, "block")
        .agg(
            F.count("*").alias("messages"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.max("gap").alias("gap"),
            F.sum("value_bytes").alias("value_bytes"),
        )
    )
    prev_block_end = F.lag("last_offset").over(
        Window.partitionBy(*partition_cols).orderBy("block")
    )
    offset_stats = (
        block_stats.withColumn(
            "gap",
            F.greatest("gap", F.col("first_offset") - prev_block_end - 1, F.lit(0)),
        )
        .groupBy(*partition_cols)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.max("gap").alias("longest_gap"),
            F.sum("value_bytes").alias("value_bytes"),
        )
    )
    key_counts = messages.groupBy(*partition_cols).agg(
        F.count_distinct("msg_key").alias("distinct_keys")
    )
    expected_count = F.col("last_offset") - F.col("first_offset") + 1
    return offset_stats.join(key_counts, partition_cols).select(
        *partition_cols,
        "messages",
        "first_offset",
        "last_offset",
        (expected_count - F.col("messages")).alias("missing_offsets"),
        "longest_gap",
        "distinct_keys",
        "value_bytes",
        (F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))).alias(
            "topic_share"
        ),
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trips whose pickup or drop-off id is not in the zone lookup, one row per violation."""
    trips, zones = read_tables(spark, data_dir, "trip", "taxi_zone")
    return foreign_key_violations(trips, zones, ZONE_KEY, TRIP_FOREIGN_KEYS).select(
        "constraint_name",
        ZONE_KEY,
        "vendor_id",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and value range of each green trip column."""
    return profile_columns(
        floats_to_decimal(read_table(spark, data_dir, "trip"))
    ).select(
        "column_name",
        (F.col("stored_rows") - F.col("filled_rows")).alias("null_rows"),
        "distinct_values",
        "min_number",
        "max_number",
        "min_time",
        "max_time",
    )


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green rides that were recorded more than once."""
    return find_duplicates(read_table(spark, data_dir, "trip"))


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile green trip totals against their itemised charges, per vendor and month."""
    return reconcile_fares(read_table(spark, data_dir, "trip"))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily green trip reversal counts and the amount with no matching charge."""
    return match_reversals(read_table(spark, data_dir, "trip"))


def stray_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loaded yellow source months that contain trips from other months."""
    return find_month_mismatches(read_table(spark, data_dir, "yellow_trip"))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and skew for each partition of the recorded topics."""
    return audit_partitions(read_table(spark, data_dir, "topic_message"))
