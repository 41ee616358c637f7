"""Tests that approximate results stay within their error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from curbflow.functions.sketches import distinct_sketch
from curbflow.plans import estimates, estimates_sql
from curbflow.sources.dataset import read_table
from curbflow.streaming import bases, bases_sql
from tests.helpers import to_multiset, run_sql


def assert_last_column_is_close(df, reference_sql, data_dir):
    exact = {row[:-1]: row[-1] for row in run_sql(reference_sql, data_dir)[1]}
    estimated = df.collect()
    assert len(estimated) == len(exact)
    assert {row[:-1]: row[-1] for row in estimated} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_approx_distinct_routes_are_within_tolerance(spark, data_dir):
    routes = estimates.approx_distinct_routes(spark, data_dir)
    assert_last_column_is_close(routes, estimates_sql.EXACT_DISTINCT_ROUTES, data_dir)


def test_approx_active_bases_are_within_tolerance(spark, data_dir):
    daily_counts = bases.stream_approx_active_bases(spark, data_dir)
    assert_last_column_is_close(daily_counts, bases_sql.EXACT_ACTIVE_BASES, data_dir)


def test_hll_sketch_is_accurate_at_high_cardinality(spark):
    sketch = distinct_sketch(F.col("id") % 1000, F.col("id") % 999)
    estimate = spark.range(3_000_000).agg(F.hll_sketch_estimate(sketch)).first()[0]
    assert estimate == pytest.approx(999_000, rel=0.03)


def test_fare_quantiles_are_within_rank_error_bound(spark, data_dir):
    fares = dict(run_sql(estimates_sql.SORTED_FARES_BY_BOROUGH, data_dir)[1])
    quantiles = estimates.approx_fare_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in quantiles) == to_multiset(
        (name, percentile) for name in fares for percentile in (50, 90, 99)
    )
    for borough, percentile, trip_count, amount in quantiles:
        values = fares[borough]
        assert trip_count == len(values) and amount in values
        rank_tolerance = trip_count / 1000 + 1
        assert (
            bisect_left(values, amount) + 1 - rank_tolerance
            <= trip_count * percentile / 100
        )
        assert (
            trip_count * percentile / 100
            <= bisect_right(values, amount) + rank_tolerance
        )


def test_stratified_sample_covers_every_location(spark, data_dir):
    sample_df = estimates.stratified_trip_sample(spark, data_dir)
    sampled_rows = sample_df.collect()
    trips = (
        read_table(spark, data_dir, "trip")
        .select(*sample_df.drop("stratum_trips").columns)
        .collect()
    )
    sizes = Counter(trip.pu_location_id for trip in trips)
    assert Counter(row[:2] for row in sampled_rows) == {
        item: math.ceil(item[1] / 100) for item in sizes.items()
    }
    assert to_multiset(row[:1] + row[2:] for row in sampled_rows) <= to_multiset(trips)


def test_stratified_sample_preserves_pickup_time_distribution(spark, city):
    trips = read_table(spark, city, "trip").dropna(subset="lpep_pickup_datetime")
    population = defaultdict(list)
    sample = defaultdict(list)
    for times, df in [
        (population, trips),
        (sample, estimates.sample_trips(trips, fraction=0.2, seed=5)),
    ]:
        for row in sorted(df.collect(), key=lambda row: row.lpep_pickup_datetime):
            times[row.pu_location_id].append(row.lpep_pickup_datetime)

    for location, times in population.items():
        sampled = sample[location]
        ks_stat = max(
            abs(
                bisect_left(sampled, t) / len(sampled)
                - bisect_left(times, t) / len(times)
            )
            for t in times
        )
        assert ks_stat <= 2.5 / math.sqrt(len(sampled))
