"""Tests for the warehouse jobs using files on disk. The invalid records are synthetic test data."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from curbflow.plans import warehouse as jobs
from curbflow.plans import warehouse_sql
from curbflow.plans.questions import Questions
from curbflow.plans.warehouse import Warehouse
from curbflow.schemas import GREEN_TRIP_SCHEMA
from tests.helpers import (
    read_archived_files,
    assert_matches_sql,
    assert_rows,
    write_files,
    make_zones_df,
)


@pytest.fixture
def warehouse(database):
    return Warehouse.in_database(database)


def trip_line(vendor, pickup_zone=1, dropoff_zone=1, tip=""):
    timestamps = "2020-02-03 10:00:00,2020-02-03 10:20:00"
    return f"{vendor},{timestamps},N,1,{pickup_zone},{dropoff_zone},2,1.5,,,,{tip},,,,9.5,1,1,"


def zone_file(*ids):
    return ["header", *(f"{id_},North,Zone {id_},a" for id_ in ids)]


def trip_file(*vendor_ids):
    return ["header", *map(trip_line, vendor_ids)]


def errors_by_file_name(rejected_df):
    return dict(
        rejected_df.select(
            F.url_decode(F.substring_index("file_path", "/", -1)), "fault"
        ).collect()
    )


def read_vendor_ids(spark, warehouse):
    return sorted(row.vendor_id for row in spark.table(warehouse.trips).collect())


def test_loading_raw_files_matches_sql_over_archives(
    spark, warehouse, awkward_city, tmp_path
):
    sources = [
        write_files(tmp_path / n, read_archived_files(awkward_city, n))
        for n in ("zone_csv", "green_csv")
    ]
    rejected_df = jobs.load_warehouse(spark, *sources, warehouse)

    trips_df = spark.table(warehouse.trips).select(*GREEN_TRIP_SCHEMA.names)
    assert_matches_sql(trips_df, warehouse_sql.WAREHOUSE_LOAD, awkward_city)
    errors = errors_by_file_name(rejected_df)
    assert errors.pop("dirty.csv.gz")
    assert errors == {
        "03.csv": "key_taken",
        "05.csv": "key_taken",
        "07.csv": "repeated_key",
        "08.csv": "null_key",
        "09.csv": "invalid_value",
        "late_fault.csv": "invalid_value",
        "orphan.csv": "unknown_zone",
    }


def test_load_and_answer_applies_question_params(spark, warehouse, tmp_path):
    trip_lines = [
        "header",
        trip_line(1, 2, 1, tip=3),
        trip_line(1, 2, 2, tip=1),
        trip_line(1, 1, 2, tip=9),
    ]
    write_files(tmp_path, {"zones.csv": zone_file(1, 2), "trips.csv.gz": trip_lines})
    sources = str(tmp_path / "zones.csv"), str(tmp_path / "trips.csv.gz")
    params = Questions(
        day_of_year=34, pickup_date=date(2020, 2, 3), pickup_zone="Zone 2", top_count=1
    )
    assert_rows(
        jobs.load_and_answer(spark, *sources, warehouse, params),
        [
            ("trips_on_day", None, 3.0),
            ("top_pickup_times_by_distance", "2020-02-03 10:00:00", 4.5),
            ("trips_by_passenger_count", "2", 3.0),
            ("top_dropoff_zones_by_tip", "Zone 1", 3.0),
        ],
    )


def test_zone_key_conflicts_resolve_like_sequential_loads(spark, warehouse, tmp_path):
    rng = random.Random(1)
    initial_files = {"stored.csv": [0, 1]}
    new_files = {f"{n:02}.csv": rng.sample(range(40), 2) for n in range(30)}
    new_files |= {f"chain{n}.csv": [100 + n, 101 + n] for n in range(6)}

    loaded_ids, expected_errors = set(), {}
    for name, ids in [*initial_files.items(), *sorted(new_files.items())]:
        if loaded_ids.isdisjoint(ids):
            loaded_ids.update(ids)
        else:
            expected_errors[name] = "key_taken"

    for folder, files in [("first", initial_files), ("later", new_files)]:
        source = write_files(
            tmp_path / folder, {name: zone_file(*ids) for name, ids in files.items()}
        )
        rejected_df = jobs.load_zones(spark, source, warehouse)
    assert errors_by_file_name(rejected_df) == expected_errors
    assert_rows(
        spark.table(warehouse.zones).select("location_id"),
        [(id_,) for id_ in loaded_ids],
    )


def test_rerun_reads_only_new_and_rejected_files(spark, warehouse, tmp_path, caplog):
    zones_df = make_zones_df(spark, {1: "Zone 1"})
    files = {"good.csv.gz": trip_file(1, 1), "bad [1] {a,b}.csv": trip_file(2, 40000)}
    rejected_df = jobs.load_trips(
        spark, write_files(tmp_path, files), zones_df, warehouse
    )
    assert errors_by_file_name(rejected_df) == {"bad [1] {a,b}.csv": "invalid_value"}
    assert "refused file" in caplog.text
    assert read_vendor_ids(spark, warehouse) == [1, 1]

    (tmp_path / "good.csv.gz").write_text("can no longer be unpacked")
    source = write_files(
        tmp_path, {"bad [1] {a,b}.csv": trip_file(2, 3), "more/new.csv": trip_file(4)}
    )
    assert jobs.load_trips(spark, source, zones_df, warehouse).isEmpty()
    assert read_vendor_ids(spark, warehouse) == [1, 1, 2, 3, 4]


def test_interrupted_trip_load_exposes_no_partial_data(
    spark, database, warehouse, tmp_path, monkeypatch
):
    source = write_files(tmp_path, {"a.csv": trip_file(1, 2)})
    original_write_load = jobs.write_load

    def fail_after_partial_write(df, table, load_id):
        if table != warehouse.trips:
            return original_write_load(df, table, load_id)
        database_uri = spark.catalog.getDatabase(database).locationUri
        df.limit(1).write.parquet(f"{database_uri}/trip/load_id={load_id}")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "write_load", fail_after_partial_write)
        jobs.load_trips(spark, source, None, warehouse)
    assert read_vendor_ids(spark, warehouse) == []

    jobs.load_trips(spark, source, None, warehouse)
    assert read_vendor_ids(spark, warehouse) == [1, 2]


def test_rerun_does_not_duplicate_trips_or_quarantined_records(
    spark, warehouse, tmp_path
):
    errors_by_line = {
        '1,"open': "malformed",
        "1,2": "field_count",
        trip_line("x", 9): "invalid_value",
    }
    errors_by_line[trip_line(2, dropoff_zone=9)] = "unknown_zone"
    source = write_files(tmp_path, {"a.csv": [*trip_file(1), "", *errors_by_line]})
    for _ in range(2):
        jobs.load_trips(
            spark,
            source,
            make_zones_df(spark, {1: "Zone 1"}),
            warehouse,
            keep_good_records=True,
        )

    assert read_vendor_ids(spark, warehouse) == [1]
    assert_rows(
        spark.table(warehouse.quarantine).select("raw_line", "fault"),
        errors_by_line.items(),
    )
    assert_rows(
        jobs.summarise_trip_files(spark, warehouse).drop("file_path"),
        [(1, 1, 1, 1, 1, 9.5)],
    )


def test_invalid_records_are_quarantined_once_and_cleared_when_file_is_fixed(
    spark, warehouse, tmp_path
):
    source = write_files(tmp_path, {"a.csv": [*trip_file(1), "1,2"]})
    for _ in range(2):
        jobs.load_trips(spark, source, None, warehouse)
        assert_rows(
            spark.table(warehouse.quarantine).select("raw_line", "fault"),
            [("1,2", "field_count")],
        )
    jobs.load_trips(
        spark, write_files(tmp_path, {"a.csv": trip_file(1)}), None, warehouse
    )
    assert spark.table(warehouse.quarantine).isEmpty()


def test_merge_zones_is_idempotent(spark, warehouse, tmp_path):
    jobs.load_zones(
        spark, write_files(tmp_path / "old", {"a.csv": zone_file(1, 2)}), warehouse
    )
    files = {"a.csv": ["h", "2,early,,", "3,new,,", "x,,,"], "b.csv": ["h", '02,,"",']}
    updates_dir = write_files(tmp_path / "new", files)
    expected = [
        (1, "North", "Zone 1", "a"),
        (2, None, "", None),
        (3, "new", None, None),
    ]

    for outcomes in (["unchanged", "updated", "inserted"], ["unchanged"] * 3):
        merged_df, skipped_df = jobs.merge_zones(spark, updates_dir, warehouse)
        assert_rows(
            merged_df.select("location_id", "outcome"), enumerate(outcomes, start=1)
        )
        assert_rows(skipped_df.select("raw_line", "fault"), [("x,,,", "invalid_value")])
        assert_rows(spark.table(warehouse.zones), expected)
