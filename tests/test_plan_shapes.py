"""Test the physical plan properties that determine whether a job scales."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbflow.models import anomalies
from curbflow.operators.graphs import connected_components
from curbflow.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    BROADCAST_ROWS_SETTING,
    broadcast_if_small,
    is_broadcastable,
)
from curbflow.operators.sampling import stratified_sample
from curbflow.plans import files, fleets, for_hire, quality, questions, reports
from curbflow.session import temporary_settings
from curbflow.sources.dataset import read_table, read_tables
from curbflow.sources.scratch import materialize
from curbflow.streaming import publishing
from tests.helpers import get_executed_plan

LAZY_QUERIES = [
    questions.top_tip_zones_per_pickup_zone,
    files.row_index,
    files.schema_drift,
    files.check_column_types,
    quality.topic_partition_audit,
    quality.reversal_matching,
    quality.trip_column_profile,
    reports.route_duration_percentiles,
    fleets.peak_concurrent_trips,
    for_hire.shared_ride_overlaps,
    for_hire.base_monthly_ranking,
    anomalies.trip_anomaly_scores,
]


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("run", LAZY_QUERIES, ids=lambda run: run.__name__)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(spark, city, run):
    assert not re.findall(
        "Python|Cartesian|NestedLoop|SinglePartition",
        get_executed_plan(run(spark, city)),
    )


def test_tip_query_prunes_columns_and_shuffles_only_partial_sums(spark, city):
    plan = get_executed_plan(questions.top_dropoff_zones_by_tip(spark, city))
    assert (
        "struct<pu_location_id:bigint,do_location_id:bigint,tip_amount:float>" in plan
    )
    assert (
        plan.count("BuildRight"),
        plan.count("BuildLeft"),
        count_shuffles(plan),
    ) == (2, 0, 1)
    assert (
        "EqualTo(zone,Astoria)" in plan
        and "partial_sum" in plan
        and "TakeOrderedAndProject" in plan
    )


def test_time_range_filters_are_pushed_down(spark, city):
    trips = read_table(spark, city, "trip")
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        for df in (
            questions.count_by_passengers(trips),
            questions.count_trips_on_day(trips, year=2019),
        ):
            assert "GreaterThanOrEqual(lpep_pickup_datetime" in get_executed_plan(df)
            assert "LessThan(lpep_pickup_datetime" in get_executed_plan(df)


def test_lookup_is_broadcast_only_if_known_to_be_small(spark, city):
    trips, zones = read_tables(spark, city, "trip", "taxi_zone")
    zones_without_stats = spark.createDataFrame(zones.rdd, zones.schema)

    def is_broadcast(lookup):
        return "Broadcast" in get_executed_plan(
            trips.join(lookup, F.col("pu_location_id") == F.col("location_id"))
        )

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert is_broadcast(broadcast_if_small(zones))
        assert not is_broadcast(broadcast_if_small(zones_without_stats))
        with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "100"}):
            assert not is_broadcast(broadcast_if_small(zones))


def test_per_file_limit_is_applied_before_shuffle(spark, city):
    limited_lines = publishing.lines_to_publish(
        spark, publishing.feed_sources(spark, city), limit=5
    )
    for df in (files.csv_sample_schema(spark, city), limited_lines):
        assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(df))


def test_duplicate_detection_shuffles_only_on_trip_key_and_hash(spark, city):
    keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        get_executed_plan(quality.duplicate_trips(spark, city)),
    )
    assert sorted(len(columns.split(", ")) for columns in keys) == [5, 6]


def test_sampling_prefilters_before_sort_and_samples_duplicates_proportionally(spark):
    df = spark.range(90_000).selectExpr("0 AS zone", "greatest(id, 29999) AS id")
    sample = stratified_sample(df, "zone", 0.01, seed=1)
    assert spark.read.parquet(*sample.inputFiles()).count() < 2000
    assert (sample.count(), sample.filter("id = 29999").count()) == (900, 300)


def test_giant_component_does_not_cause_partition_skew(spark):
    edges = spark.range(1, 30_000).selectExpr(
        "id AS src", "if(id < 20000, 0, id) AS dst"
    )
    no_broadcast_or_aqe = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    components = connected_components(edges)
    with temporary_settings(spark, no_broadcast_or_aqe):
        rows = components.select(
            "component", "size", F.spark_partition_id().alias("task")
        ).collect()
    assert Counter(row[:2] for row in rows) == {(0, 20_000): 20_000} | {
        (n, 1): 1 for n in range(20_000, 30_000)
    }
    assert max(Counter(row.task for row in rows).values()) < 2 * len(rows) / 8


def test_lookup_under_byte_limit_but_over_row_limit_is_not_broadcast(spark):
    lookup = materialize(spark.range(2000))
    for max_rows, expected in (("2000", True), ("1999", False)):
        with temporary_settings(spark, {BROADCAST_ROWS_SETTING: max_rows}):
            assert is_broadcastable(lookup) == expected
