from datetime import date

import pytest
from curbflow.plans import questions
from tests.helpers import assert_rows, at, make_trips_df, make_zones_df

TRIP_COLUMNS = (
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "passenger_count",
    "trip_distance",
    "tip_amount",
)
TRIPS = [
    (at("2019-01-15 10:00:00"), at("2019-01-15 10:20:00"), 1, 2, 1, 2.0, 3.0),
    (at("2019-01-15 10:00:00"), at("2019-01-15 10:30:00"), 1, 3, 2, 3.0, 3.0),
    (at("2019-01-15 23:50:00"), at("2019-01-16 00:00:00"), 1, 4, 1, 4.0, 5.0),
    (at("2018-01-15 08:00:00"), at("2018-01-15 08:10:00"), 2, 1, 1, 1.0, 0.0),
    (at("2019-01-01 00:00:00"), at("2019-01-01 00:05:00"), 1, 5, 2, None, None),
    (at("2019-01-01 23:59:59"), at("2019-01-02 00:09:00"), None, 2, None, 1.0, 9.0),
    (at("2019-01-02 00:00:00"), at("2019-01-02 00:15:00"), 1, 99, 3, 0.5, 8.0),
]


@pytest.fixture
def trips(spark):
    return make_trips_df(
        spark, [dict(zip(TRIP_COLUMNS, trip, strict=True)) for trip in TRIPS]
    )


@pytest.fixture
def zones(spark):
    return make_zones_df(
        spark, {1: "Astoria", 2: "Twin", 3: "Twin", 4: "Park, North", 5: None}
    )


def test_daily_trip_count_has_optional_year_filter_and_excludes_next_midnight(trips):
    assert_rows(questions.count_trips_on_day(trips), [(3,)])
    assert_rows(questions.count_trips_on_day(trips, year=2019), [(2,)])
    assert_rows(questions.count_trips_on_day(trips, day=200), [(0,)])


def test_day_filter_includes_start_and_excludes_end(trips):
    assert_rows(questions.count_by_passengers(trips), [(2, 1), (None, 1)])
    assert_rows(questions.count_by_passengers(trips, only=[2, 3]), [(2, 1)])


def test_ranking_sorts_nulls_first_and_breaks_ties_by_earliest_time(trips):
    assert questions.rank_pickup_times(trips).collect() == [
        (at("2019-01-01 00:00:00"), None),
        (at("2019-01-15 10:00:00"), 5.0),
        (at("2019-01-15 23:50:00"), 4.0),
        (at("2018-01-15 08:00:00"), 1.0),
        (at("2019-01-01 23:59:59"), 1.0),
    ]
    assert questions.rank_pickup_times(trips, 1, by_day=True).collect() == [
        (date(2019, 1, 15), 9.0)
    ]
    ranked_days = questions.rank_days_by_longest_trip(trips, count=2)
    assert ranked_days.collect() == [(date(2019, 1, 15), 4.0), (date(2018, 1, 15), 1.0)]


def test_total_and_max_tip_rankings_group_by_zone_name_and_differ_in_order(
    trips, zones
):
    by_total = questions.rank_dropoffs_by_total_tip(trips, zones)
    by_largest = questions.rank_dropoffs_by_largest_tip(trips, zones)
    assert by_total.collect() == [(None, None), ("Twin", 6.0), ("Park, North", 5.0)]
    assert by_largest.collect() == [(None, None), ("Park, North", 5.0), ("Twin", 3.0)]
