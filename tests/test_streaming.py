"""Tests that streaming results match batch results across micro-batch boundaries and restarts.

The invalid records and messages are synthetic test data.
"""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curbflow.functions.wire import message_text
from curbflow.session import temporary_settings
from curbflow.sources.dataset import read_table, table_path
from curbflow.sources.topics import RenamedTopics, TopicFolder
from curbflow.sources.versioned import VersionedTable
from curbflow.streaming import (
    archiving,
    archiving_sql,
    bases,
    bases_sql,
    chain,
    chain_sql,
    cleaning,
    cleaning_sql,
    contested,
    contested_sql,
    feeds,
    feeds_sql,
    landing,
    landing_sql,
    publishing,
    rides,
    rides_sql,
    windows,
    windows_sql,
)
from curbflow.streaming.feeds import FEED_TOPICS, FHV, GREEN, MESSAGE_ID
from curbflow.streaming.job import Output, StreamJob
from tests.helpers import (
    read_archived_files,
    assert_matches_sql,
    assert_rows,
    at,
    make_lines_df,
    write_files,
)


def clean_values(job, source):
    clean_df = cleaning.run_deduplication(job, source)
    source_topics = {
        clean_topic: topic for topic, clean_topic in cleaning.CLEAN_TOPICS.items()
    }
    return clean_df.select(
        "topic", message_text(clean_df.msg_value).alias("value_text")
    ).replace(source_topics)


def chained_counts(job, source):
    counts_df = chain.run_chain(
        job,
        source,
        names=chain.TopicNames(green_clean="g", fhv_clean="f", rides_clean="r"),
    )
    return chain.reconcile_counts(
        counts_df, chain.create_job_topics(job, "merged").read("r")
    )


JOBS = {
    chained_counts: chain_sql.DISTINCT_RIDES_BY_PICKUP,
    feeds.run_tail: feeds_sql.TOPIC_TAIL,
    rides.run_popularity: rides_sql.PICKUP_POPULARITY,
    rides.run_fan_out: rides_sql.STREAM_FAN_OUT,
    windows.run_hourly_pickups: windows_sql.STREAM_HOURLY_PICKUPS,
    windows.run_sliding_revenue: windows_sql.STREAM_SLIDING_REVENUE,
    clean_values: cleaning_sql.STREAM_DEDUP_MESSAGES,
    bases.run_base_status: bases_sql.STREAM_BASE_STATUS_UPSERT,
    bases.run_active_bases: bases_sql.EXACT_ACTIVE_BASES,
    bases.run_sessions: bases_sql.STREAM_BASE_SESSIONS,
    contested.run_contested_rides: contested_sql.STREAM_CONTESTED_RIDES,
}


@pytest.fixture
def job(spark, tmp_path):
    return StreamJob(spark, str(tmp_path / "job"), drain=True)


@pytest.fixture
def source(spark, tmp_path):
    (tmp_path / "topics").mkdir()
    return TopicFolder(spark, str(tmp_path / "topics"), files_per_batch=1)


def delete_last_commits(job):
    """Delete each query's latest checkpoint commit to simulate a crash between write and commit."""
    for commits_dir in Path(job.folder).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_restart(run, job, source, data_dir):
    """Run two micro-batches, simulate a crash before the second commits, then restart with a backdated third."""
    messages = pq.read_table(table_path(data_dir, "topic_message"))
    batches = [
        messages.take(list(range(start, len(messages), 3))) for start in range(3)
    ]
    for batch_index in (0, 1):
        pq.write_table(batches[batch_index], f"{source.path}/{batch_index}.parquet")
    run(job, source)
    delete_last_commits(job)
    pq.write_table(batches[2], f"{source.path}/2.parquet")
    os.utime(f"{source.path}/2.parquet", (1_000_000, 1_000_000))
    return run(job, source)


def publish_values(source, topic, *values):
    rows = [(topic, None, value) for value in values]
    df = source.spark.createDataFrame(
        rows, "topic string, msg_key string, msg_value string"
    )
    source.publish(df.coalesce(1))


def green_pickups(zone, pickup_time, count=1):
    return [f"1, 2019-01-15 {pickup_time}, , , , {zone}"] * count


def count_state_salt_buckets(job, join_side, zone_col, salt_col):
    """Count the non-empty salt buckets per zone in one side of the contested rides join state."""
    reader = job.spark.read.format("statestore").option("joinSide", join_side)
    state_df = reader.load(job.path("checkpoints/contested_rides")).select(
        f"value.{zone_col}", f"value.{salt_col}"
    )
    return dict(state_df.distinct().groupBy(zone_col).count().collect())


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.parametrize("run", JOBS, ids=lambda run: run.__name__)
def test_results_are_exactly_once_across_restart(run, job, source, awkward_city):
    assert_matches_sql(
        run_with_restart(run, job, source, awkward_city), JOBS[run], awkward_city
    )


def test_top_zones_recover_after_restart(spark, job, source, awkward_city):
    zones_df = read_table(spark, awkward_city, "taxi_zone")
    top_zones_df = run_with_restart(
        lambda *args: rides.run_top_zones(*args, zones_df), job, source, awkward_city
    )
    assert_matches_sql(top_zones_df, rides_sql.STREAM_TOP_PICKUP_ZONES, awkward_city)


def test_upserted_table_is_consistent_across_snapshots(
    spark, job, source, awkward_city
):
    status_df = bases.base_status(source.subscribe(FHV.topic))
    table = VersionedTable(
        spark, job.path("status"), status_df.schema, ["base"], snapshot_every=2
    )
    output = Output(
        "status",
        status_df,
        "update",
        status_df.writeStream.foreachBatch(table.merge),
        table.read,
    )
    stored_df = run_with_restart(
        lambda *_: job.result(output), job, source, awkward_city
    )
    assert_matches_sql(stored_df, bases_sql.STREAM_BASE_STATUS_UPSERT, awkward_city)


def test_each_message_is_routed_to_valid_or_dead_letter_output(
    spark, job, source, awkward_city
):
    dead_letters_df = run_with_restart(
        cleaning.run_dead_letters, job, source, awkward_city
    )
    assert_matches_sql(
        dead_letters_df.select(*MESSAGE_ID, "reason"),
        cleaning_sql.STREAM_DEAD_LETTERS,
        awkward_city,
    )

    input_df = source.read(*FEED_TOPICS)
    outputs = [
        dead_letters_df,
        *(
            spark.read.parquet(job.path(f"sound_{fleet}_rows"))
            for fleet in ("green", "fhv")
        ),
    ]
    assert_rows(
        input_df.select(*MESSAGE_ID),
        [row for df in outputs for row in df[MESSAGE_ID].collect()],
    )
    assert dead_letters_df.select(*input_df.columns).exceptAll(input_df).isEmpty()


def test_archive_resumes_after_compaction_with_one_file_per_day(
    spark, job, source, small_city, caplog
):
    stale_file_counts = []

    def run(*args):
        summary_df = archiving.run_archive(*args, now=lambda: archiving.DATASET_NOW)
        active_files = (
            archiving.TopicArchive(spark, job.path("archive")).read().inputFiles()
        )
        assert len(active_files) == summary_df.filter("kept_messages > 0").count()
        stale_file_counts.append(
            len(list(Path(job.path("archive/data")).rglob("*.parquet")))
            - len(active_files)
        )
        return summary_df

    summary_df = run_with_restart(run, job, source, small_city)
    assert_matches_sql(
        summary_df, archiving_sql.ARCHIVED_AND_RETAINED_BY_DAY, small_city
    )
    assert stale_file_counts == [0, caplog.text.count("may be deleted")]


def test_late_ride_merges_two_sessions(job, source):
    publish_values(
        source,
        FHV.topic,
        "B1, 2019-01-15 10:00:00",
        "b1, 2019-01-15 11:00:00",
        "B1, 2019-01-15 11:30:01",
    )
    assert bases.run_sessions(job, source).count() == 3
    publish_values(source, FHV.topic, " B1, 2019-01-15 10:30:00")
    assert_rows(
        bases.run_sessions(job, source),
        [
            ("B1", at("2019-01-15 10:00:00"), at("2019-01-15 11:00:00"), 3),
            ("B1", at("2019-01-15 11:30:01"), at("2019-01-15 11:30:01"), 1),
        ],
    )


def test_fhv_pickup_matches_within_five_minutes_regardless_of_lateness(job, source):
    green_times = ["09:54:59", "09:55:00", "10:05:00", "10:05:01"]
    publish_values(
        source,
        GREEN.topic,
        *(f"1, 2019-01-15 {pickup_time}, , , , 7" for pickup_time in green_times),
    )
    publish_values(
        source,
        FHV.topic,
        "B1, 2039-01-01 00:00:00, , 7",
        "B1, 2019-01-15 10:05:01, , 8",
    )
    assert contested.run_contested_rides(job, source).isEmpty()
    publish_values(source, FHV.topic, *["B1, 2019-01-15 10:00:00, , 007"] * 2)
    matched_df = contested.run_contested_rides(job, source).select("pickup_datetime")
    assert_rows(
        matched_df, [(at("2019-01-15 09:55:00"),), (at("2019-01-15 10:05:00"),)]
    )


def test_restart_publishes_new_files_without_double_counting(
    spark, job, awkward_city, tmp_path
):
    files = {
        feed.topic: read_archived_files(awkward_city, f"{feed.fleet}_csv")
        for feed in feeds.FEEDS
    }
    for file_limit in (1, None):
        sources = {
            t: write_files(tmp_path / t, dict(list(files[t].items())[:file_limit]))
            for t in files
        }
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
            counts_df = rides.run_files_to_popularity(job, sources)
        delete_last_commits(job)
    assert_matches_sql(counts_df, rides_sql.FILES_TO_PICKUP_POPULARITY, awkward_city)


def test_publish_limit_applies_per_file(spark, source, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": ["h", "", "1,,x", 'bad"', "3"], "b.csv": ["h", "4"]}
    )
    stats = publishing.publish_files(spark, {"smoke": input_dir}, source, limit=2)[
        "smoke"
    ]
    assert_rows(publishing.as_text(source.read("smoke")), [("1", "1, , x"), ("4", "4")])
    assert (stats.files, stats.well_formed_records, stats.malformed_records) == (
        2,
        2,
        1,
    )


def test_landed_files_are_ingested_once_regardless_of_mtime(
    job, database, awkward_city, tmp_path
):
    files = list(read_archived_files(awkward_city, "yellow_csv").items())
    folder = tmp_path / "landing"
    table = f"{database}.landed"
    landing.run_file_ingest(job, write_files(folder, dict(files[::2])), table)
    delete_last_commits(job)

    write_files(folder, dict(files[1::2]))
    for name, _ in files[1::2]:
        os.utime(folder / name, (1_000_000, 1_000_000))
    summary_df = landing.summarise_landed(
        landing.run_file_ingest(job, str(folder), table)
    )
    assert_matches_sql(summary_df, landing_sql.STREAM_MONTHLY_FILE_INGEST, awkward_city)


def test_ingests_file_across_batches_and_quarantines_malformed_lines(
    spark, job, database, tmp_path
):
    name = "yellow_tripdata_2019-01.csv.gz"
    archive = str(tmp_path / "lines.parquet")
    table = f"{database}.landed"
    lines_df = make_lines_df(
        spark,
        {name: ["extra,VendorID", ",1", ",2", 'bad"'], f"orphan/{name}": ["h", "3"]},
    )
    for offset_filter in ("byte_pos < 18", "byte_pos >= 18"):
        lines_df.filter(f"file_path = '{name}' AND {offset_filter}").write.parquet(
            archive, mode="append"
        )
        trips_df = landing.run_file_ingest(job, archive, table)
        delete_last_commits(job)
    assert_rows(trips_df.select("vendorid"), [(1,), (2,)])
    assert_rows(
        spark.table(f"{table}_malformed").select(*lines_df.columns),
        [(name, 21, 'bad"')],
    )

    lines_df.filter("raw_line = '3'").write.parquet(archive, mode="append")
    with pytest.raises(StreamingQueryException, match="without the header of orphan/"):
        landing.run_file_ingest(job, archive, table)


def test_output_offsets_are_deterministic_and_renamed_topic_is_readable(
    spark, job, source
):
    publish_values(source, "cars", "B1, , , 7, 8", "B1, , , 7, 8")
    publish_values(source, "cars", "B2, , , 9")
    renamed_source = RenamedTopics(source, {FHV.topic: "cars"})
    rows_by_run = []
    for name in ("first", "second"):
        folder = TopicFolder(spark, job.path(name))
        rides.run_merge(
            StreamJob.replay(spark),
            renamed_source,
            RenamedTopics(folder, {"rides": "all"}),
        )
        rows_by_run.append(
            sorted(feeds.run_tail(StreamJob.replay(spark), folder, ("all",)).collect())
        )
    assert rows_by_run[0] == rows_by_run[1]
    assert sorted(row.value_text for row in rows_by_run[0]) == ["7, 8", "7, 8", "9, "]
    assert len({row[:3] for row in rows_by_run[0] if None not in row}) == 3


def test_salt_bucket_count_is_fixed_by_initial_shuffle_partitions(spark, job):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "10000"}):
        assert contested.load_or_init_salt_buckets(job) == 200
    assert contested.load_or_init_salt_buckets(job) == 200
    with pytest.raises(ValueError, match="has 200 lanes"):
        contested.load_or_init_salt_buckets(job, 4)


def test_salting_applies_only_to_skewed_zones_and_persists_across_restart(job, source):
    skewed_count = contested.BUSY_SLOT_PICKUPS + 1
    publish_values(
        source,
        GREEN.topic,
        *green_pickups(7, "10:00:00", skewed_count),
        *green_pickups(8, "10:00:00", 50),
    )
    publish_values(source, FHV.topic, "B1, 2019-01-15 10:00:00, , 9")
    assert contested.run_contested_rides(job, source).isEmpty()
    salt_buckets = contested.load_or_init_salt_buckets(job)
    assert count_state_salt_buckets(job, "left", "pu_location_id", "own_lane") == {
        7: salt_buckets,
        8: 1,
    }

    delete_last_commits(job)
    publish_values(source, GREEN.topic, *green_pickups(9, "10:05:00", skewed_count))
    publish_values(
        source,
        FHV.topic,
        "B1, 2019-01-15 10:05:00, , 7",
        "B1, 2019-01-15 09:55:00, , 8",
    )
    matched_df = contested.run_contested_rides(job, source)
    assert_rows(
        matched_df.groupBy("pu_location_id").count(),
        [(7, skewed_count), (8, 50), (9, skewed_count)],
    )
    assert count_state_salt_buckets(job, "right", "zone_id", "lane") == {
        7: salt_buckets,
        8: 1,
        9: 1,
    }


@pytest.mark.parametrize(
    "lanes, waiting", [(None, 50), (4, contested.BUSY_SLOT_PICKUPS)]
)
def test_salting_all_zones_persists_across_restart(job, source, lanes, waiting):
    publish_values(
        source,
        GREEN.topic,
        *green_pickups(7, "10:00:00", waiting),
        *green_pickups(8, "10:00:00"),
    )
    contested.run_contested_rides(job, source, lanes=lanes)
    publish_values(
        source, GREEN.topic, *green_pickups(9, "10:00:00", contested.BUSY_SLOT_PICKUPS)
    )
    publish_values(source, FHV.topic, "B1, 2019-01-15 10:00:00, , 7")
    assert contested.run_contested_rides(job, source).count() == waiting
    assert count_state_salt_buckets(job, "right", "zone_id", "lane") == {7: 4}


def test_busy_zones_uses_peak_slot_count_and_returns_none_above_zone_limit(
    source, monkeypatch
):
    monkeypatch.setattr(contested, "BUSY_SLOT_PICKUPS", 2)
    unskewed = green_pickups(9, "10:00:00", 2) + green_pickups(9, "10:10:00", 2)
    publish_values(
        source,
        GREEN.topic,
        *green_pickups(7, "10:00:00", 3),
        *green_pickups(8, "11:00:00", 3),
        *unskewed,
    )
    pickups_df = contested.parse_valid_pickups(source.read(GREEN.topic))
    assert contested.busy_zones(pickups_df) == [7, 8]
    assert contested.busy_zones(pickups_df.filter("pu_location_id = 9")) == []
    assert contested.busy_zones(pickups_df.filter("false")) is None
    monkeypatch.setattr(contested, "MAX_LISTED_ZONES", 1)
    assert contested.busy_zones(pickups_df) is None


@pytest.mark.parametrize("lanes", [None, 4])
def test_join_drops_invalid_pickups_and_keeps_duplicates_regardless_of_salting(
    job, source, monkeypatch, lanes
):
    monkeypatch.setattr(contested, "BUSY_SLOT_PICKUPS", 3)
    invalid = [
        None,
        "",
        "1, , , 7, , 7",
        "1, 2019-02-30 10:00:00, , 7, , 7",
        "1, 2019-01-15 10:00:00, , x, , x",
    ]
    publish_values(
        source,
        GREEN.topic,
        *invalid,
        *green_pickups(7, "10:00:00", 2),
        *green_pickups("8.9", "10:00:00"),
    )
    publish_values(
        source,
        FHV.topic,
        *invalid,
        "B1, 2019-01-15 10:00:00, , 7",
        "B1, 2019-01-15 10:00:00, , 8",
    )
    source.read(*FEED_TOPICS).write.partitionBy("topic").parquet(
        source.path, mode="append"
    )
    matched_df = contested.run_contested_rides(job, source, lanes=lanes)
    assert_rows(
        matched_df.groupBy("msg_offset", "pu_location_id").count(),
        [(5, 7, 2), (6, 7, 2), (7, 8, 2)],
    )


def test_contested_rides_track_state_row_count_only_when_enabled(
    spark, job, source, monkeypatch
):
    queries, original_start = {}, StreamJob._start

    def start_and_capture_query(self, output):
        queries[output.name] = original_start(self, output)
        return queries[output.name]

    def process_pickup_and_get_state_row_count():
        publish_values(source, GREEN.topic, *green_pickups(7, "10:00:00"))
        contested.run_contested_rides(job, source)
        return queries["contested_rides"].lastProgress.stateOperators[0].numRowsTotal

    monkeypatch.setattr(StreamJob, "_start", start_and_capture_query)
    assert process_pickup_and_get_state_row_count() == 0
    assert spark.conf.get(contested.TRACK_STATE_ROWS_KEY, None) is None
    with temporary_settings(spark, {contested.TRACK_STATE_ROWS_KEY: "true"}):
        assert process_pickup_and_get_state_row_count() == 2


@pytest.mark.parametrize(
    "run", [feeds.run_tail, bases.run_base_status], ids=lambda run: run.__name__
)
def test_display_prints_untruncated_values_once_without_extra_query(
    spark, source, tmp_path, capsys, run
):
    for base in "AB":
        publish_values(source, FHV.topic, f"{base * 500}, 2019-01-15 10:00:00")
    run(StreamJob(spark, str(tmp_path / "job"), drain=True, display_rows=5), source)
    stdout = capsys.readouterr().out
    assert stdout.count("A" * 500) == stdout.count("B" * 500) == 1
    assert len(list(tmp_path.glob("job/checkpoints/*"))) == 1


def test_live_job_processes_new_input_and_returns_when_any_query_terminates(
    spark, source, tmp_path
):
    live_job = StreamJob(spark, str(tmp_path / "job"), interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(rides.run_popularity, live_job, source)
        try:
            wait_until(lambda: len(spark.streams.active) == 2)
            publish_values(source, FHV.topic, "B1, , , 7, 8", "B2, , , 7, 9")
            wait_until(
                lambda: any(Path(live_job.folder).glob("pickup_counts/*/_SUCCESS"))
            )
        finally:
            spark.streams.active[0].stop()
        assert_rows(future.result(timeout=120), [("7", 2)])
    assert not spark.streams.active


def test_query_failure_stops_other_queries_and_propagates(spark, source, tmp_path):
    def fail(_batch_df, _batch_id):
        raise OSError("the sink is full")

    publish_values(source, FHV.topic, "B1")
    live_job = StreamJob(spark, str(tmp_path / "job"))
    messages_df = source.subscribe(FHV.topic)
    with pytest.raises(StreamingQueryException, match="the sink is full"):
        live_job.run(
            [
                live_job.append("sound", messages_df),
                live_job.for_each_batch("broken", messages_df, fail),
            ]
        )
    assert not spark.streams.active
