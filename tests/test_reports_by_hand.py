"""Test reports on small synthetic trip datasets against hand-computed results."""

from datetime import date

from curbflow.plans import for_hire, quality, reports
from curbflow.schemas import FHV_TRIP_SCHEMA
from tests.helpers import assert_rows, at, make_trips_df


def trip(day, **values):
    return {
        "vendor_id": 1,
        "pu_location_id": 7,
        "lpep_pickup_datetime": at(f"2019-01-{day:02} 10:00"),
        **values,
    }


def test_fares_are_reconciled_to_the_cent(spark):
    totals = (0.3, 0.31, 0.25, None)
    trips = [
        trip(1, fare_amount=0.1, tip_amount=0.2, total_amount=total) for total in totals
    ]
    reconciled = quality.reconcile_fares(make_trips_df(spark, [*trips, {}]))
    assert_rows(
        reconciled, [(1, "2019-01", 4, 1, 1, 1, -0.04), (None, None, 1, 1, 0, 0, 0.0)]
    )


def test_each_charge_matches_at_most_one_reversal(spark):
    trips = [trip(1, total_amount=total) for total in (9.5, -9.5, -9.5, 0.0, None)]
    trips += [
        trip(2, total_amount=-3.0),
        trip(2, total_amount=3.0, vendor_id=2),
        trip(3, total_amount=4.0),
    ]
    matched = quality.match_reversals(make_trips_df(spark, trips))
    assert_rows(
        matched, [(date(2019, 1, 1), 2, 1, -9.5), (date(2019, 1, 2), 1, 0, -3.0)]
    )


def test_trip_versions_are_distinguished_by_rounded_amounts_and_null_positions(spark):
    variants = [
        {"extra": 1.0},
        {"extra": 1.001},
        {"mta_tax": 1.0},
        {"extra": 0.0},
        {"extra": -0.0},
    ]
    duplicates = quality.find_duplicates(
        make_trips_df(spark, [trip(2), *(trip(1, **variant) for variant in variants)])
    )
    assert_rows(duplicates.select("copies", "versions"), [(5, 3)])


def test_demand_counts_days_without_trips_as_zero(spark):
    trend = reports.compute_demand_trend(
        make_trips_df(spark, [*map(trip, (1, 1, 7, 8)), trip(8, pu_location_id=None)])
    )
    expected = [(1, 2, 2 / 7, 2, 2), (7, 1, 3 / 7, 1, 3), (8, 1, 2 / 7, -1, 4)]
    assert_rows(trend, [(7, date(2019, 1, day), *values) for day, *values in expected])


def test_tied_bases_share_a_rank_and_missing_months_count_as_zero(spark):
    bases_by_month = {
        "2018-12": [" a", "A", "B", "b", "C", "", None],
        "2019-01": ["A"],
        "2019-03": ["A"],
    }
    rows = [
        (base, at(f"{month}-01"), *[None] * 5)
        for month, bases in bases_by_month.items()
        for base in bases
    ]
    assert_rows(
        for_hire.rank_bases(spark.createDataFrame(rows, FHV_TRIP_SCHEMA)),
        [
            ("2018-12", "A", 2, 1, 0.4, 0),
            ("2018-12", "B", 2, 1, 0.4, 0),
            ("2018-12", "C", 1, 3, 0.2, 0),
            ("2019-01", "A", 1, 1, 1.0, 2),
            ("2019-03", "A", 1, 1, 1.0, 0),
        ],
    )
