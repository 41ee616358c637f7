import pytest

from curbflow.cli import main
from curbflow.sources.database import create_embedded_database
from tests.helpers import assert_rows, write_files

GREEN_LINE = "1,2019-01-15 10:00:00,2019-01-15 10:20:00,N,1,1,2,2,1.5,,,,3,,,,9.5,1,1,"
YELLOW_FILE = [
    "VendorID,tpep_pickup_datetime,total_amount",
    "1,2019-01-15 10:00:00,2.5",
]


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_command(*arguments):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*map(str, arguments), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_lists_and_runs_builtin_jobs(spark, small_city, capsys):
    main(["list"])
    assert "trips_on_day: How many trips" in capsys.readouterr().out
    main(["run", "count_rows", small_city])
    assert "|trips|" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "unknown", "."],
        ["load-month", ".", "January"],
        ["publish", "files", "--to", "."],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_warehouse_commands(result_of, database, tmp_path):
    table_args = [
        "--zone-table",
        f"{database}.zones",
        "--trip-table",
        f"{database}.trips",
    ]
    zones = write_files(
        tmp_path / "zones", {"z.csv": ["h", "1,North,Astoria,a", "2,North,Park,a"]}
    )
    trips = write_files(
        tmp_path / "trips", {"a.csv.gz": ["h", GREEN_LINE], "b.csv": ["h", "too,short"]}
    )
    assert_rows(
        result_of("load-warehouse", zones, trips, *table_args).select("fault"),
        [("field_count",)],
    )

    zone_updates = write_files(
        tmp_path / "edition", {"z.csv": ["h", "2,North,Old Park,a"]}
    )
    assert_rows(
        result_of("merge-zones", zone_updates, *table_args).select("outcome"),
        [("updated",)],
    )
    assert ("top_dropoff_zones_by_tip", "Old Park", 3.0) in result_of(
        "answer", *table_args
    ).collect()
    assert_rows(
        result_of("sql", f"SELECT count(*) AS trips FROM {database}.trips"), [(1,)]
    )


def test_monthly_commands(spark, result_of, database, tmp_path):
    source = write_files(
        tmp_path / "in",
        {f"yellow_tripdata_2019-0{n}.csv.gz": YELLOW_FILE for n in (1, 2)},
    )
    table_args = ["--table", f"{database}.yellow"]
    main(["backfill", source, "--now", "2019-02-02 06:00", *table_args])
    assert (
        result_of("daily-totals", tmp_path / "totals", *table_args).first().revenue
        == 2.5
    )
    assert result_of("load-month", source, "2019-02", *table_args).isEmpty()
    assert (
        result_of(
            "daily-totals", tmp_path / "totals", "--month", "2019-02", *table_args
        )
        .first()
        .revenue
        == 5
    )

    assert (
        result_of(
            "watch", source, f"{database}.landed", tmp_path / "job", "--drain"
        ).count()
        == 2
    )
    embedded_db = create_embedded_database(spark)
    result_of("load-database", source, "2019-02", embedded_db.url)
    assert embedded_db.count_rows(spark, "yellow_taxi_2019_02") == 1
    assert result_of(
        "append-database", embedded_db.url, "yellow_taxi_2019_02", source
    ).isEmpty()
    assert_rows(
        result_of("from-database", embedded_db.url, f"{database}.copied"),
        [("2019-02", 3)],
    )
    result_of("to-database", embedded_db.url, "anything", source)
    assert embedded_db.count_rows(spark, "anything") == 2


def test_file_commands(spark, result_of, database, tmp_path):
    archive = str(tmp_path / "lines.parquet")
    main(["archive", write_files(tmp_path / "in", {"a.csv": YELLOW_FILE}), archive])
    types_df = result_of("describe", archive, "--sample", 1).select("column_type")
    assert_rows(types_df, [("bigint",), ("timestamp",), ("double",)])
    result_of("rebuild-table", archive, f"{database}.rebuilt")
    result_of("load-for-hire", archive, "--table", f"{database}.fhv")
    assert (
        spark.table(f"{database}.rebuilt").count()
        == spark.table(f"{database}.fhv").count()
        == 1
    )


def test_streaming_commands(spark, result_of, database, tmp_path):
    green = write_files(tmp_path / "green", {"a.csv": ["h", GREEN_LINE]})
    fhv = write_files(tmp_path / "fhv", {"a.csv": ["h", "B1,,,1,2,,"]})
    topics = str(tmp_path / "topics")
    main(["publish", f"green_tripdata={green}", f"fhv_tripdata={fhv}", "--to", topics])
    assert_rows(
        result_of("stream", "popularity", topics, tmp_path / "count", "--drain"),
        [("1", 2)],
    )
    main(["publish", f"fhv_tripdata={fhv}", "--to", topics, "--no-keys"])
    assert_rows(
        spark.read.parquet(topics).select("msg_key"), [(b"1",), (b"B1",), (None,)]
    )
    assert_rows(
        result_of("stream", "popularity", topics, tmp_path / "count", "--peek"),
        [("1", 2)],
    )
    counts_df = result_of(
        "count-clean", topics, tmp_path / "chain", "--drain", "--rides-clean", "all"
    )
    assert_rows(counts_df, [("1", 2)])
    tail_df = result_of(
        "stream",
        "tail",
        tmp_path / "chain/merged",
        tmp_path / "tail",
        "--drain",
        "--follow",
        "all",
    )
    assert_rows(tail_df.select("value_text"), [("1, 2",)] * 2)
    assert (
        result_of("stream", "parse-green", topics, tmp_path / "parse", "--drain")
        .first()
        .tip_amount
        == 3
    )

    spark.sql(
        f"CREATE TABLE {database}.zones AS SELECT 1 AS location_id, '' AS borough, 'Park' AS zone"
    )
    top_zones_df = result_of(
        "top-zones",
        topics,
        tmp_path / "top",
        "--drain",
        "--zone-table",
        f"{database}.zones",
    )
    assert_rows(top_zones_df, [("Park", 3, 1, 2)])
