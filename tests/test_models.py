"""Test models against exact solutions and against simple baselines on held-out trips."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbflow.functions.times import timestamp_literal
from curbflow.models import anomalies, demand, rides, rides_sql, tariff, tariff_sql
from curbflow.sources.dataset import read_table, read_tables
from tests.helpers import (
    assert_rows,
    at,
    to_multiset,
    run_sql,
    make_trips_df,
    make_zones_df,
)

JUNE = at("2019-06-01 00:00:00")


def make_ride(miles, minutes, fare=None, pickup=at("2019-01-15 10:00:00"), **overrides):
    return {
        "lpep_pickup_datetime": pickup,
        "lpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "trip_distance": float(miles),
        "fare_amount": fare,
        "ratecode_id": 1,
        **overrides,
    }


def query_train_test_rows(query, data_dir):
    rows = run_sql(query, data_dir)[1]
    return [row for row in rows if row[0] < JUNE], [
        row for row in rows if row[0] >= JUNE
    ]


def overwrite_column_from_day(trips, start_day, column, value):
    is_on_or_after = F.col("lpep_pickup_datetime") >= timestamp_literal(start_day)
    return trips.withColumn(
        column, F.when(is_on_or_after, value).otherwise(F.col(column))
    )


class TestTariff:
    def test_fit_matches_least_squares_solution(self, spark, data_dir):
        rows = np.array(run_sql(tariff_sql.METERED_RIDES, data_dir)[1])
        design_matrix = np.column_stack([np.ones(len(rows)), rows[:, :2]])
        coefficients, residual_sum_squares, *_ = np.linalg.lstsq(
            design_matrix, rows[:, 2]
        )
        expected = (
            len(rows),
            *coefficients,
            math.sqrt(residual_sum_squares[0] / len(rows)),
        )
        assert tuple(tariff.fare_regression(spark, data_dir).first()) == pytest.approx(
            expected, rel=1e-9
        )

    def test_recovers_coefficients_from_noiseless_fares(self, spark):
        metered = [
            make_ride(m, t, 2.5 + 2 * m + 0.25 * t)
            for m, t in [(1, 4), (2, 5), (100, 180), (0.5, 9)]
        ]
        excluded = [
            make_ride(101, 5, 1.0),
            make_ride(1, 181, 1.0),
            make_ride(1, 5, 0.0),
            make_ride(1, 5, 1.0, ratecode_id=2),
        ]
        assert_rows(
            tariff.fit_tariff(make_trips_df(spark, metered + excluded)),
            [(4, 2.5, 2.0, 0.25, 0.0)],
        )

    @pytest.mark.parametrize("count", [0, 2, 30])
    def test_collinear_features_return_null_coefficients(self, spark, count):
        collinear_trips = [
            make_ride(0.1 * n + 0.1, 3 * n + 7, float(n * n + 1)) for n in range(count)
        ]
        assert_rows(
            tariff.fit_tariff(make_trips_df(spark, collinear_trips)),
            [(count, None, None, None, None)],
        )


class TestRideTime:
    @pytest.mark.parametrize("dataset", ["small_city", "city"])
    def test_beats_constant_speed_baseline_on_holdout(self, spark, request, dataset):
        data_dir = request.getfixturevalue(dataset)
        train_rows, _ = query_train_test_rows(rides_sql.PLAUSIBLE_RIDES, data_dir)
        seconds_per_mile = sum(row[4] for row in train_rows) / sum(
            row[3] for row in train_rows
        )
        scored = rides.trip_duration_model(spark, data_dir).collect()
        error = sum(abs(row.predicted_seconds - row.actual_seconds) for row in scored)
        assert error <= 0.7 * sum(
            abs(row.trip_distance * seconds_per_mile - row.actual_seconds)
            for row in scored
        )

    def test_predicts_positive_finite_duration_for_every_holdout_trip(
        self, spark, awkward_city
    ):
        scored = rides.trip_duration_model(spark, awkward_city).collect()
        _, test_rows = query_train_test_rows(rides_sql.PLAUSIBLE_RIDES, awkward_city)
        assert to_multiset(row[:-1] for row in scored) == to_multiset(test_rows)
        assert all(0 < row.predicted_seconds < math.inf for row in scored)

    def test_holdout_durations_do_not_leak_into_predictions(self, spark, small_city):
        trips = read_table(spark, small_city, "trip")
        pickup_plus_hour = F.col("lpep_pickup_datetime") + F.expr("INTERVAL 1 HOUR")
        original, perturbed = (
            {
                row[:4]: row.predicted_seconds
                for row in rides.predict_durations(df).collect()
            }
            for df in (
                trips,
                overwrite_column_from_day(
                    trips, JUNE, "lpep_dropoff_datetime", pickup_plus_hour
                ),
            )
        )
        assert {
            features: perturbed[features] for features in original
        } == pytest.approx(original)

    @pytest.mark.parametrize(
        ("history", "seconds"), [([], 600), ([make_ride(1, 7)], 420)]
    )
    def test_predicts_with_little_or_no_training_data(self, spark, history, seconds):
        trips = make_trips_df(spark, [*history, make_ride(2, 5, pickup=JUNE)])
        assert rides.predict_durations(
            trips
        ).first().predicted_seconds == pytest.approx(seconds)


class TestTipping:
    def test_beats_base_rate_on_holdout(self, spark, city):
        train_rows, _ = query_train_test_rows(rides_sql.CARD_PAYMENTS, city)
        base_rate = np.mean([row[4] for row in train_rows])
        scored = rides.tip_propensity_model(spark, city).collect()
        error = sum((row.tip_probability - row.tipped) ** 2 for row in scored)
        assert error <= 0.9 * sum((base_rate - row.tipped) ** 2 for row in scored)

    def test_scores_trips_with_null_features(self, spark, awkward_city):
        scored = rides.tip_propensity_model(spark, awkward_city).collect()
        _, test_rows = query_train_test_rows(rides_sql.CARD_PAYMENTS, awkward_city)
        assert to_multiset(row[:-1] for row in scored) == to_multiset(test_rows)
        assert all(0 <= row.tip_probability <= 1 for row in scored)

    def test_holdout_tips_do_not_leak_into_probabilities(self, spark, small_city):
        trips = read_table(spark, small_city, "trip").filter("tip_amount >= 0")
        original, perturbed = (
            sorted(row.tip_probability for row in rides.predict_tipping(df).collect())
            for df in (trips, overwrite_column_from_day(trips, JUNE, "tip_amount", 0.0))
        )
        assert perturbed == pytest.approx(original)

    @pytest.mark.parametrize(
        ("tips", "chance"), [([], 0.5), ([0.0, 0.0], 0.0), ([1.0], 1.0)]
    )
    def test_predicts_with_empty_or_single_class_training_data(
        self, spark, tips, chance
    ):
        history = [make_ride(1, 5, payment_type=1, tip_amount=tip) for tip in tips]
        trips = make_trips_df(
            spark,
            [*history, make_ride(1, 5, pickup=JUNE, payment_type=1, tip_amount=1.0)],
        )
        assert rides.predict_tipping(trips).first().tip_probability == chance


class TestDemand:
    @pytest.mark.parametrize("dataset", ["small_city", "city"])
    def test_forecast_beats_seasonal_naive_baseline(self, spark, request, dataset):
        data_dir = request.getfixturevalue(dataset)
        pickups = Counter(
            run_sql(
                "SELECT pu_location_id, lpep_pickup_datetime::DATE FROM trip", data_dir
            )[1]
        )
        zones = run_sql("SELECT location_id FROM taxi_zone", data_dir)[1]
        zone_days = [
            (zone, date(2019, 6, day)) for (zone,) in zones for day in range(24, 31)
        ]

        forecast = demand.zone_demand_forecast(spark, data_dir).collect()
        assert to_multiset(row[:3] for row in forecast) == to_multiset(
            (*key, pickups[key]) for key in zone_days
        )
        assert all(row.forecast_trips >= 0 for row in forecast)
        baseline_error = sum(
            (pickups[zone, day] - pickups[zone, day - timedelta(7)]) ** 2
            for zone, day in zone_days
        )
        assert (
            sum((row.forecast_trips - row.actual_trips) ** 2 for row in forecast)
            <= 0.8 * baseline_error
        )

    def test_holdout_trips_do_not_leak_into_forecast(self, spark, awkward_city):
        trips, zones = read_tables(spark, awkward_city, "trip", "taxi_zone")
        original, perturbed = (
            {
                row[:2]: row.forecast_trips
                for row in demand.forecast_week(df, zones).collect()
            }
            for df in (
                trips,
                overwrite_column_from_day(
                    trips, demand.FORECAST_START, "pu_location_id", 10
                ),
            )
        )
        assert perturbed == pytest.approx(original)

    def test_clustering_assigns_each_zone_to_nearest_centroid(self, spark, data_dir):
        query = """
            SELECT location_id, hour(lpep_pickup_datetime) FROM trip
            JOIN taxi_zone ON location_id = pu_location_id WHERE lpep_pickup_datetime IS NOT NULL
        """
        hourly = defaultdict(lambda: np.zeros(24))
        for zone, hour in run_sql(query, data_dir)[1]:
            hourly[zone][hour] += 1
        profiles = {zone: counts / counts.sum() for zone, counts in hourly.items()}

        actual = demand.zone_profile_clusters(spark, data_dir).collect()
        assert to_multiset(row[:2] for row in actual) == to_multiset(
            (zone, counts.sum()) for zone, counts in hourly.items()
        )
        members = defaultdict(list)
        for row in actual:
            members[row.cluster_id].append(row.location_id)
        assert len(members) == 4 and all(
            label == min(zones) for label, zones in members.items()
        )
        centroids = {
            label: np.mean([profiles[z] for z in zones], axis=0)
            for label, zones in members.items()
        }
        for zone, _, label, distance in actual:
            distances = {
                cluster: np.linalg.norm(profiles[zone] - centroid)
                for cluster, centroid in centroids.items()
            }
            assert (
                distance == pytest.approx(distances[label]) == min(distances.values())
            )

    def test_one_cluster_per_distinct_profile_when_fewer_than_k(self, spark):
        zone_hours = [(1, 8), (2, 8), (2, 8), (3, 9), (4, 9), (5, 8)]
        trips = [
            make_ride(1, 5, pickup=JUNE + timedelta(hours=hour), pu_location_id=zone)
            for zone, hour in zone_hours
        ]
        actual = demand.cluster_zones(
            make_trips_df(spark, trips), make_zones_df(spark, dict.fromkeys(range(7)))
        )
        assert_rows(
            actual,
            [
                (1, 1, 1, 0.0),
                (2, 2, 1, 0.0),
                (3, 1, 3, 0.0),
                (4, 1, 3, 0.0),
                (5, 1, 1, 0.0),
            ],
        )


class TestAnomalies:
    def test_detects_contextual_anomalies(self, spark):
        rng = random.Random(0)

        def make_noisy_trip(dropoff_zone, miles, minutes, fare):
            noisy_values = (
                value * rng.uniform(0.85, 1.15) for value in (miles, minutes, fare)
            )
            return make_ride(
                *noisy_values, pu_location_id=1, do_location_id=dropoff_zone
            )

        inliers = [
            make_noisy_trip(*params) for params in [(1, 1, 5, 6), (2, 10, 40, 35)] * 300
        ]
        outliers = {
            "distance": make_noisy_trip(1, 10, 40, 35),
            "duration": make_noisy_trip(1, 1, 40, 6),
            "fare": make_noisy_trip(1, 1, 5, 35),
        }
        zones = make_zones_df(spark, {1: "Near", 2: "Far"})
        baselines = anomalies.compute_peer_baselines(
            make_trips_df(spark, inliers), zones
        )
        scored = anomalies.score_trips(
            make_trips_df(spark, [*inliers, *outliers.values()]), zones, baselines
        )

        flagged = scored.filter("anomaly_score > 4")
        assert_rows(
            flagged.select("oddest_aspect", flagged.anomaly_score > 10),
            [(name, True) for name in outliers],
        )

    def test_every_trip_has_a_finite_score(self, spark, data_dir):
        scored = anomalies.trip_anomaly_scores(spark, data_dir).collect()
        trips = read_table(spark, data_dir, "trip").select(*anomalies.OUTPUT_COLUMNS)
        assert_rows(trips, (row[: len(anomalies.OUTPUT_COLUMNS)] for row in scored))
        assert all(0 <= row.anomaly_score < math.inf for row in scored)

    def test_flags_invalid_trips_with_few_false_positives(self, spark, city):
        duration = F.col("lpep_dropoff_datetime") - F.col("lpep_pickup_datetime")
        is_invalid = F.expr("fare_amount < 0 OR trip_distance > 200") | (
            duration > F.expr("INTERVAL 1 DAY")
        )
        scored = anomalies.trip_anomaly_scores(spark, city)
        flag_rates = dict(
            scored.groupBy(is_invalid)
            .agg(F.avg((scored.anomaly_score > 6).cast("int")))
            .collect()
        )
        assert flag_rates[True] > 0.9 and flag_rates[False] < 0.05
