"""Find green pickups that have a for-hire pickup in the same zone at about the same time.

Joining the two feeds directly would compare every pair of rides in a hot zone. Instead, one query aggregates
each batch of for-hire pickups into *match ranges*: for each zone and time slot, the intervals at the start
and end of the slot that are close enough to some pickup. A second query semi-joins the green pickups to these
ranges. The cost scales with rides rather than ride pairs, and late messages from either feed still match.
"""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.times import seconds_since_year_one
from curbflow.functions.values import location_id
from curbflow.session import temporary_settings
from curbflow.sources.filesystem import Location, file_stream_reader
from curbflow.sources.topics import Topics
from curbflow.streaming.feeds import FHV, GREEN, parse_rides, recorded_topics
from curbflow.streaming.job import StreamJob

WITHIN_SECONDS = 300

# Salting spreads the green pickups in each slot of a hot zone over at least this many tasks.
MIN_SALT_BUCKETS = 4

# A zone is hot if any of its slots has more green pickups than this. Smaller slots aren't worth salting.
BUSY_SLOT_PICKUPS = 1000

# Hot zones are inlined in the query plan. Above this limit, every zone is treated as hot instead.
MAX_LISTED_ZONES = 1000

# Spark requires a watermark for a stream-stream semi-join. This delay ensures no ride is dropped as late.
UNBOUNDED_WATERMARK_DELAY = "10000 years"

# Tracking the state row count makes Spark read each key before writing it. Disabled unless the session sets it.
TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def parse_valid_pickups(messages: DataFrame) -> DataFrame:
    """Parse messages with a valid pickup id and time, adding the time as an integer ``second`` column."""
    pickups = parse_rides(messages).select(
        "partition_id",
        "msg_offset",
        location_id(F.col("pulocationid")).alias("pu_location_id"),
        F.col("pickup_time").alias("pickup_datetime"),
        seconds_since_year_one(F.col("pickup_time")).alias("second"),
    )
    return pickups.dropna(subset=["pu_location_id", "pickup_datetime"])


def compute_match_ranges(pickups: DataFrame, within: int = WITHIN_SECONDS) -> DataFrame:
    """Compute the matching seconds per ``zone_id`` and ``slot``: up to ``reach_until`` and from ``reach_from`` on.

    A slot is ``2 * within`` seconds long, so a pickup's range covers the end of one slot and the start of the next.
    """
    range_start = F.col("second") - within
    range_end = F.col("second") + within
    is_first = F.col("is_first")
    return (
        pickups.withColumn("is_first", F.explode(F.lit([True, False])))
        .groupBy(
            F.col("pu_location_id").alias("zone_id"),
            _slot_as_timestamp(
                F.when(is_first, range_start).otherwise(range_end), within
            ).alias("slot"),
        )
        .agg(
            F.max(F.when(~is_first, range_end)).alias("reach_until"),
            F.min(F.when(is_first, range_start)).alias("reach_from"),
        )
    )


def filter_pickups_in_ranges(
    pickups: DataFrame,
    ranges: DataFrame,
    within: int = WITHIN_SECONDS,
    lanes: int = MIN_SALT_BUCKETS,
    hot_zones: list[int] | None = None,
) -> DataFrame:
    """Semi-join pickups to the match ranges, returning each matching pickup once. Both sides may be streams.

    The ``hot_zones`` (all zones by default) get ``lanes`` salt buckets and the rest get one. Results are unaffected.
    """

    def get_bucket_count(zone_col: str) -> Column:
        return (
            F.lit(lanes)
            if hot_zones is None
            else F.when(F.col(zone_col).isin(hot_zones), lanes).otherwise(1)
        )

    second = F.col("second")
    pickups = pickups.withColumns(
        {
            "own_slot": _slot_as_timestamp(second, within),
            "own_lane": F.pmod(
                F.hash("partition_id", "msg_offset"), get_bucket_count("pu_location_id")
            ),
        }
    )
    ranges = ranges.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), get_bucket_count("zone_id") - 1))
    )
    join_condition = (
        (F.col("pu_location_id") == F.col("zone_id"))
        & (F.col("own_slot") == F.col("slot"))
        & (F.col("own_lane") == F.col("lane"))
        & ((second <= F.col("reach_until")) | (second >= F.col("reach_from")))
    )
    matched = pickups.join(
        ranges.withWatermark("slot", UNBOUNDED_WATERMARK_DELAY),
        join_condition,
        "left_semi",
    )
    return matched.drop("second", "own_slot", "own_lane")


def _slot_as_timestamp(second: Column, within: int) -> Column:
    """Encode the slot index as a timestamp after the Unix epoch, as a watermark requires."""
    return F.timestamp_seconds(F.floor(second / (2 * within)) + 2)


def load_or_init_salt_buckets(job: StreamJob, requested: int | None = None) -> int:
    """Return the salt bucket count, which the first run chooses and persists in the job folder.

    A hot zone's match ranges are replicated to every bucket. The default, twice the square root of the
    shuffle partition count, balances that replication against the skew of the largest slot.
    """
    metadata_file = Location(job.spark, job.path("lanes"))
    if not metadata_file.exists():
        num_partitions = int(job.spark.conf.get("spark.sql.shuffle.partitions"))
        metadata_file.write(
            b"%d" % (requested or max(MIN_SALT_BUCKETS, 2 * math.isqrt(num_partitions)))
        )
    num_buckets = int(metadata_file.read_start(20))
    if requested not in (None, num_buckets):
        raise ValueError(
            f"the state in {job.folder} has {num_buckets} lanes, not {requested}"
        )
    return num_buckets


def busy_zones(pickups: DataFrame, within: int = WITHIN_SECONDS) -> list[int] | None:
    """Return the zones to salt, or ``None`` for all if there are too few pickups to tell or too many zones to list."""
    slot_counts = pickups.groupBy(
        "pu_location_id", _slot_as_timestamp(F.col("second"), within)
    ).count()
    hot_zones = F.collect_set(
        F.when(F.col("count") > BUSY_SLOT_PICKUPS, F.col("pu_location_id"))
    )
    is_usable = (F.sum("count") > BUSY_SLOT_PICKUPS) & (
        F.size(hot_zones) <= MAX_LISTED_ZONES
    )
    # Counts are far smaller in shuffle files than in a hash table, so AQE coalescing would use a lot of memory.
    with temporary_settings(
        pickups.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return slot_counts.agg(F.when(is_usable, F.sort_array(hot_zones))).first()[0]


def load_or_init_hot_zones(
    job: StreamJob, source: Topics, within: int, all_busy: bool
) -> list[int] | None:
    """Return the green feed's :func:`busy_zones`, which the first run computes and persists in the job folder.

    Pickups buffered in state keep their assigned salt, so a job that started without this file keeps salting all zones.
    """
    metadata_file = Location(job.spark, job.path("busy_zones"))
    if not metadata_file.exists():
        if (
            all_busy
            or job.peek
            or Location(job.spark, job.path("checkpoints")).exists()
        ):
            return None
        hot_zones = busy_zones(parse_valid_pickups(source.read(GREEN.topic)), within)
        metadata_file.write(json.dumps(hot_zones).encode())
    return json.loads(metadata_file.read_start(32 * MAX_LISTED_ZONES))


def run_contested_rides(
    job: StreamJob,
    source: Topics,
    within: int = WITHIN_SECONDS,
    lanes: int | None = None,
) -> DataFrame:
    """Append each green pickup to a table as soon as a matching for-hire pickup is seen.

    Only zones that are hot on the first run are salted. If that run sets ``lanes`` (the salt bucket count),
    all zones are. The stored state depends on ``within`` and ``lanes``, so changing them requires a new job folder.
    """
    hot_zones = load_or_init_hot_zones(job, source, within, all_busy=lanes is not None)
    lanes = load_or_init_salt_buckets(job, lanes)
    fhv_pickups = parse_valid_pickups(source.subscribe(FHV.topic))
    ranges_path = job.path("reach")
    Location(job.spark, ranges_path).make_folder()

    def append_ranges(batch: DataFrame, _batch_id: int) -> None:
        # A replayed batch appends duplicate ranges, which don't affect the semi-join.
        compute_match_ranges(batch, within).write.parquet(ranges_path, mode="append")

    ranges = (
        file_stream_reader(job.spark)
        .schema(compute_match_ranges(fhv_pickups, within).schema)
        .parquet(ranges_path)
    )
    green_pickups = parse_valid_pickups(source.subscribe(GREEN.topic))
    output = job.append(
        "contested_rides",
        filter_pickups_in_ranges(green_pickups, ranges, within, lanes, hot_zones),
    )
    with temporary_settings(
        job.spark,
        {TRACK_STATE_ROWS_KEY: job.spark.conf.get(TRACK_STATE_ROWS_KEY, "false")},
    ):
        job.run([job.for_each_batch("reach", fhv_pickups, append_ranges)], [output])
    return output.read()


def stream_contested_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded green pickups with a for-hire pickup in the same zone within five minutes."""
    return run_contested_rides(
        StreamJob.replay(spark), recorded_topics(spark, data_dir)
    )
