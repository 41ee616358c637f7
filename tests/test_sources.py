import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from curbflow.operators.records import is_record
from curbflow.plans.for_hire import load_fhv_trips
from curbflow.schemas import BIGINT, MESSAGE_SCHEMA, TEXT, TIMESTAMP_NTZ, columns
from curbflow.session import temporary_settings
from curbflow.sources import scratch, tables
from curbflow.sources.database import Database, create_embedded_database
from curbflow.sources.lines import (
    NoFilesError,
    archive_lines,
    list_files,
    read_first_lines,
    read_lines,
    materialize_lines,
    read_lines_stream,
)
from curbflow.sources.topics import KafkaTopics, TopicFolder, from_kafka, to_kafka
from curbflow.sources.versioned import VersionedTable
from curbflow.streaming.job import StreamJob
from tests.helpers import (
    read_archived_files,
    assert_rows,
    at,
    make_line_rows,
    write_files,
)

KEY_VALUE_SCHEMA = columns(key=TEXT, value=BIGINT)


def with_relative_paths(lines_df, folder):
    return lines_df.withColumn(
        "file_path", F.substring_index("file_path", f"{folder}/", -1)
    )


def pairs(spark, **values):
    return spark.createDataFrame(list(values.items()), KEY_VALUE_SCHEMA)


def inject_failure(df):
    return df.filter(F.assert_true(F.col("value") < 0).isNull())


def mock_cluster_session(**settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


class TestLines:
    def test_byte_offsets_are_exact_for_plain_and_gzip_files_with_small_splits(
        self, spark, awkward_city, tmp_path
    ):
        files = read_archived_files(awkward_city, "green_csv")
        small_split_settings = {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
        with temporary_settings(spark, small_split_settings):
            lines_df = read_lines(spark, write_files(tmp_path, files))
        assert_rows(with_relative_paths(lines_df, tmp_path), make_line_rows(files))

    def test_crlf_counts_toward_offsets_but_is_stripped_from_lines(
        self, spark, tmp_path
    ):
        source = write_files(
            tmp_path, {"a.csv": ["h", "", "é,1", "x"]}, line_end="\r\n"
        )
        expected = [(0, "h"), (3, ""), (5, "é,1"), (11, "x")]
        assert_rows(read_lines(spark, source).drop("file_path"), expected)

    def test_name_filter_opens_only_matching_files(self, spark, tmp_path):
        source = write_files(
            tmp_path, {"a/wanted.csv.gz": ["h", "1"], "b/wanted.csv.gz": ["h"]}
        )
        (tmp_path / "other.csv.gz").write_text("made up for the test, and not gzipped")
        (tmp_path / "notes.txt").write_text("no CSV file")
        assert read_lines(spark, source, ["wanted.csv.gz"]).count() == 3
        assert read_lines(spark, source, ["absent.csv"]).count() == 0

    @pytest.mark.parametrize("name", ["B.CSV", "_b.csv", "d [1].txt", "e.gz"])
    @pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzipped"])
    def test_explicit_file_path_is_read_regardless_of_name(
        self, spark, tmp_path, name, pack
    ):
        (path := tmp_path / name).write_bytes(pack(b"h\n1\n"))
        uri = path.as_uri().replace("///", "/")
        assert_rows(read_lines(spark, str(path)), [(uri, 0, "h"), (uri, 2, "1")])

    def test_skipped_files_are_logged(self, spark, tmp_path, caplog):
        skipped = ["_b.csv", "deep/_late/c.csv", "d.txt", "e.gz"]
        source = write_files(
            tmp_path, dict.fromkeys(["a.csv", "deep/B.CSV", *skipped], ["h"])
        )
        assert_rows(
            with_relative_paths(read_lines(spark, source), tmp_path),
            [("a.csv", 0, "h"), ("deep/B.CSV", 0, "h")],
        )
        assert all(name.removesuffix("/c.csv") in caplog.text for name in skipped)
        assert read_lines(spark, source, any_name=True).count() == 4

    def test_empty_source_truncates_table_only_with_allow_empty(
        self, spark, database, tmp_path
    ):
        table = f"{database}.fhv"
        empty_source = write_files(tmp_path / "notes", {"read me": ["no CSV file"]})
        load_fhv_trips(
            spark, write_files(tmp_path / "in", {"a.csv": ["h", "B1"]}), table
        )
        with pytest.raises(NoFilesError):
            load_fhv_trips(spark, empty_source, table)
        assert spark.table(table).count() == 1
        load_fhv_trips(spark, empty_source, table, allow_empty=True)
        assert spark.table(table).isEmpty()

    def test_list_files_does_not_open_files(self, spark, tmp_path):
        (tmp_path / "a.csv.gz").write_text("made up for the test, and not gzipped")
        assert_rows(
            with_relative_paths(list_files(spark, str(tmp_path)), tmp_path),
            [("a.csv.gz",)],
        )

    def test_materializes_only_first_lines_across_splits(self, spark, tmp_path):
        files = {
            "a.csv": ["h", "", *["x" * 301] * 50],
            "b.csv.gz": ["h", "", *["y"] * 50],
        }
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
            first_lines_df = read_first_lines(
                spark, write_files(tmp_path, files), is_record(), 5
            )
        expected = [
            row
            for row in make_line_rows(
                {name: lines[:7] for name, lines in files.items()}
            )
            if row[2]
        ]
        assert_rows(with_relative_paths(first_lines_df, tmp_path), expected)
        stored_df = spark.read.schema("raw_line string").parquet(
            *first_lines_df.inputFiles()
        )
        assert stored_df.dropna().count() == len(expected)

    def test_stream_byte_offsets_are_exact_across_splits(self, spark, tmp_path):
        files = {"a.csv": [str(number) * 3 for number in range(500)]}
        actual_rows = []
        job = StreamJob.replay(spark)
        stream_df = read_lines_stream(spark, write_files(tmp_path, files))

        def collect_batch(batch_df, _batch_id):
            actual_rows.extend(
                with_relative_paths(materialize_lines(batch_df), tmp_path).collect()
            )

        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            job.run([job.for_each_batch("lines", stream_df, collect_batch)])
        assert sorted(actual_rows) == make_line_rows(files)

    def test_archived_lines_match_source(self, spark, tmp_path):
        files = {"a.csv.gz": ["h", "1"], "b.csv": ["h", "2"]}
        archive = str(tmp_path / "lines.parquet")
        archive_lines(spark, write_files(tmp_path / "raw", files), archive)
        assert_rows(
            with_relative_paths(read_lines(spark, archive), tmp_path / "raw"),
            make_line_rows(files),
        )
        assert_rows(
            read_lines(spark, archive, ["b.csv"]).select("raw_line"), [("h",), ("2",)]
        )


class TestTables:
    def test_replace_overwrites_schema_and_append_preserves_it(self, spark, database):
        table = f"{database}.pairs"
        tables.replace_table(spark.range(3), table)
        tables.replace_with_empty_table(spark, table, KEY_VALUE_SCHEMA)
        assert spark.table(table).isEmpty()
        for _ in range(2):
            tables.append_by_name(
                pairs(spark, a=1).select("value", F.lit("unknown"), "key"), table
            )
        assert_rows(spark.table(table), [("a", 1), ("a", 1)])

    def test_failed_overwrite_preserves_existing_partitions(self, spark, database):
        table = f"{database}.pairs"
        tables.replace_table(pairs(spark, a=1, b=2), table, "key")
        with pytest.raises(Exception, match="is not true"):
            tables.replace_partitions(inject_failure(pairs(spark, a=3)), table, "key")
        tables.replace_partitions(pairs(spark, b=4), table, "key")
        assert_rows(spark.table(table), [(1, "a"), (4, "b")])
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"

    @pytest.mark.parametrize("layout", [[], ["value"]])
    def test_replace_partitions_rejects_mismatched_partition_columns(
        self, spark, database, layout
    ):
        table = f"{database}.pairs"
        tables.replace_table(pairs(spark, a=1, b=1), table, *layout)
        with pytest.raises(AnalysisException):
            tables.replace_partitions(pairs(spark, b=1), table, "key")
        assert spark.table(table).count() == 2

    def test_atomic_swap_can_read_from_target_and_preserves_it_on_failure(
        self, spark, database
    ):
        table = f"{database}.pairs"
        tables.replace_table(pairs(spark, a=1), table)
        for _ in range(2):
            tables.swap_table_atomically(
                spark.table(table).withColumn("value", F.col("value") + 1), table
            )
        with pytest.raises(Exception, match="is not true"):
            tables.swap_table_atomically(inject_failure(spark.table(table)), table)
        assert_rows(spark.table(table), [("a", 3)])


class TestVersionedTable:
    def test_changes_apply_in_order_across_snapshots(self, spark, tmp_path):
        table = VersionedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3
        )
        assert table.read().isEmpty()
        expected = {}
        for changes in [
            {"a": 1, "b": 1},
            {"a": 2},
            {"b": None},
            {"c": 4, "a": None},
            {"b": 5},
        ]:
            table.merge(
                pairs(spark, **changes).withColumn("deleted", F.isnull("value"))
            )
            expected = {
                key: value for key, value in (expected | changes).items() if value
            }
            assert_rows(table.read(), expected.items())

    def test_prunes_old_versions_but_retains_those_from_previous_run(
        self, spark, tmp_path
    ):
        VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).merge(
            pairs(spark, first=0)
        )
        table = VersionedTable(
            spark,
            str(tmp_path),
            KEY_VALUE_SCHEMA,
            ["key"],
            snapshot_every=2,
            grace_versions=1,
        )
        for value in range(8):
            pre_merge_df = table.read()
            table.merge(pairs(spark, a=value))
            assert ("first", 0) in pre_merge_df.collect()
            assert len(list(tmp_path.iterdir())) <= 4
        assert_rows(table.read(), [("first", 0), ("a", 7)])
        assert min(tmp_path.iterdir()).name == "000000000000-snapshot"

    def test_replayed_version_is_ignored(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
        for version, value in [(0, 1), (1, 2), (1, 3), (0, 4)]:
            table.merge(pairs(spark, a=value), version)
        assert_rows(table.read(), [("a", 2)])

    def test_uncommitted_version_is_ignored_then_overwritten(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
        table.merge(pairs(spark, a=1))
        table.merge(pairs(spark, b=2))
        max(tmp_path.glob("*/_SUCCESS")).unlink()
        assert_rows(table.read(), [("a", 1)])
        table.merge(pairs(spark, c=3))
        assert_rows(table.read(), [("a", 1), ("c", 3)])


class TestTopics:
    def test_publish_assigns_unique_partition_offset_pairs(self, spark, tmp_path):
        topics = TopicFolder(spark, str(tmp_path))
        rows = [("1", "k", "é"), ("2", None, None)]
        messages_df = spark.createDataFrame(rows, ["topic", "msg_key", "msg_value"])
        for _ in range(2):
            topics.publish(messages_df)
        assert_rows(
            topics.read("1").select(*messages_df.columns),
            [("1", b"k", "é".encode())] * 2,
        )
        assert (
            topics.read("1", "2")
            .select("partition_id", "msg_offset")
            .distinct()
            .count()
            == 4
        )

    def test_streaming_sink_folder_rejects_batch_publish(self, spark, tmp_path):
        source, target = (
            TopicFolder(spark, str(tmp_path / name)) for name in ("source", "target")
        )
        (tmp_path / "source").mkdir()
        job = StreamJob.replay(spark)
        job.run([job.publish("copy", source.subscribe("a"), target)])
        with pytest.raises(ValueError, match="a stream writes"):
            target.publish(source.read("a"))

    def test_subscribe_raises_on_missing_folder(self, spark, tmp_path):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            TopicFolder(spark, str(tmp_path / "mistyped")).subscribe("a")

    def test_kafka_options_use_earliest_offsets_and_acks_all(self, spark):
        kafka = KafkaTopics(spark, "broker:9092", {"minPartitions": "64"})
        common_options = {
            "kafka.bootstrap.servers": "broker:9092",
            "minPartitions": "64",
        }
        assert kafka.read_options("a", "b") == common_options | {
            "subscribe": "a,b",
            "startingOffsets": "earliest",
        }
        assert kafka.write_options() == common_options | {"kafka.acks": "all"}

    def test_kafka_rows_round_trip_through_message_schema(self, spark):
        kafka_df = spark.sql(
            "SELECT X'6B' AS key, X'76' AS value, 'a' AS topic, 3 AS partition, 7L AS offset,"
            " TIMESTAMP '2019-01-15 10:00:00' AS timestamp, 0 AS timestampType"
        )
        messages_df = from_kafka(kafka_df)
        assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
        assert_rows(messages_df, [(3, 7, at("2019-01-15 10:00:00"), b"k", b"v", "a")])
        assert (
            to_kafka(messages_df).collect()
            == kafka_df.select("key", "value", "topic").collect()
        )


class TestDatabase:
    @pytest.fixture
    def jvm_with_daylight_saving(self, spark):
        timezone_class = spark._jvm.java.util.TimeZone
        original_timezone = timezone_class.getDefault()
        timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
        yield
        timezone_class.setDefault(original_timezone)

    @pytest.mark.usefixtures("jvm_with_daylight_saving")
    @pytest.mark.parametrize(
        "times",
        [
            [
                "2019-01-15 10:00:00",
                "2019-11-03 01:30:00",
                "2019-11-03 05:30:00",
                "0001-01-01 10:00:00",
            ],
            [
                "2019-03-10 02:30:00",
                "2019-03-10 02:59:59.000001",
                "9999-12-31 23:59:59.5",
            ],
        ],
    )
    def test_timestamps_round_trip_regardless_of_jvm_timezone(self, spark, times):
        rows = [(at(time).hour, time) for time in times] + [(None, None)]
        df = spark.createDataFrame(rows, "clock_hour int, moment string")
        database = create_embedded_database(spark)
        database.replace_table(
            df.withColumn("moment", df.moment.cast(TIMESTAMP_NTZ)), "times"
        )

        assert database.count_rows(
            spark, 'times WHERE HOUR("moment") = "clock_hour"'
        ) == len(times)
        stored_df = database.read_table(spark, "times", split_on="clock_hour")
        assert stored_df.schema["moment"].dataType == TIMESTAMP_NTZ
        assert_rows(
            stored_df.withColumn("moment", stored_df.moment.cast("string")), rows
        )

    def test_repr_hides_password_and_batch_size_is_validated(self):
        # Dummy credentials for testing.
        assert "not-a-secret" not in repr(
            Database("jdbc:none", "someone", "not-a-secret")
        )
        with pytest.raises(ValueError, match="a batch holds"):
            Database("jdbc:none", batch_rows=100_001)

    def test_embedded_database_is_rejected_on_cluster(self):
        with pytest.raises(ValueError, match="shared one"):
            create_embedded_database(mock_cluster_session())


class TestScratch:
    def test_cluster_requires_checkpoint_dir(self):
        configured_session = mock_cluster_session(
            **{"spark.checkpoint.dir": "hdfs:///shared/"}
        )
        assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            scratch.get_shared_folder(mock_cluster_session())

    def test_materialize_writes_to_checkpoint_dir(self, spark):
        materialized_df = scratch.materialize(spark.range(5))
        assert all(
            spark.conf.get("spark.checkpoint.dir") in path
            for path in materialized_df.inputFiles()
        )

    def test_temporary_folder_cleanup_preserves_other_folders(self, spark):
        other_folder = Path(scratch.create_temp_folder(spark))
        with scratch.temporary_folder(spark) as folder:
            scratch.materialize(spark.range(1), folder)
        assert other_folder.exists() and not Path(folder).exists()
