"""Score trips for anomalous combinations of route, duration, distance and fare.

Three metrics are compared with peer group baselines: distance given the route, duration given the
distance and hour, and fare given the distance and duration. Baselines use the median and interquartile
range (IQR), which are robust to outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.amounts import round_amount
from curbflow.operators.joins import broadcast_if_small, join_zones
from curbflow.operators.ranking import exact_percentiles
from curbflow.plans.reports import ROUTE, ride_seconds
from curbflow.sources.dataset import read_tables
from curbflow.sources.scratch import materialize

# Minimum number of trips for a peer group baseline. Smaller groups fall back to a broader group.
MIN_PEERS = 20
# Values are quantized on a log scale in 1% steps. The spread has a floor of ten steps.
STEPS_PER_UNIT = 100
MIN_SPREAD = 10
# IQR of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349

OUTPUT_COLUMNS = (
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    *ROUTE,
    "trip_distance",
    "fare_amount",
)


@dataclass(frozen=True)
class AnomalyMetric:
    """A trip metric and the peer groups it is compared against, ordered from narrowest to broadest."""

    name: str
    value: Column
    peer_groups: list[list[Column | str]]

    def group_ids(self) -> list[Column]:
        """Return a 64-bit id per peer group. ``xxhash64`` skips nulls, so null indicators are hashed too."""
        return [
            F.xxhash64(F.lit(self.name), F.lit(level), *keys, *map(F.isnull, keys))
            for level, keys in enumerate(self.peer_groups)
        ]


def compute_peer_baselines(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the median (``usual``) and ``spread`` of every large enough peer group in a single scan."""
    observations = (
        F.struct(group_id.alias("group_id"), metric.value.alias("value"))
        for metric in _anomaly_metrics()
        for group_id in metric.group_ids()
    )
    values = (
        _build_anomaly_features(trips, zones)
        .select(F.inline(F.array(*observations)))
        .dropna()
    )
    quartiles = exact_percentiles(
        values, ["group_id"], "value", {"low": 25, "usual": 50, "high": 75}
    )
    spread = F.greatest(
        (F.col("high") - F.col("low")) / IQR_PER_STDDEV, F.lit(MIN_SPREAD)
    )
    eligible_groups = quartiles.filter(F.col("rows") >= MIN_PEERS)
    return materialize(
        eligible_groups.select("group_id", "usual", spread.alias("spread"))
    )


def score_trips(trips: DataFrame, zones: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each trip with its three deviations, ``anomaly_score`` and most anomalous metric (``oddest_aspect``).

    Each deviation is a signed robust z-score, or null if the value or baseline is missing. The score is
    the Euclidean norm of the three. Scores below 3 are normal, and scores above 6 are worth reviewing.
    """
    scored = _build_anomaly_features(trips, zones)
    lookup = broadcast_if_small(baselines)
    deviation_cols = {}
    for metric in _anomaly_metrics():
        col_name = deviation_cols[metric.name] = f"{metric.name}_deviation"
        scored = scored.withColumn(col_name, F.lit(None))
        for keys, group_id in zip(metric.peer_groups, metric.group_ids()):
            if keys:
                scored = scored.join(lookup, group_id == F.col("group_id"), "left")
            else:
                global_baseline = baselines.filter(F.col("group_id") == group_id)
                scored = scored.withColumns(
                    {
                        stat: global_baseline.select(stat).scalar()
                        for stat in ("usual", "spread")
                    }
                )
            deviation = (metric.value - F.col("usual")) / F.col("spread")
            scored = scored.withColumn(col_name, F.coalesce(col_name, deviation)).drop(
                *baselines.columns
            )
    magnitudes = {
        metric: F.coalesce(F.abs(col_name), F.lit(0.0))
        for metric, col_name in deviation_cols.items()
    }
    score = F.sqrt(sum(magnitude * magnitude for magnitude in magnitudes.values()))
    max_deviation = F.greatest(
        *(
            F.struct(magnitude.alias("size"), F.lit(name).alias("name"))
            for name, magnitude in magnitudes.items()
        )
    )
    return scored.select(
        *OUTPUT_COLUMNS,
        *deviation_cols.values(),
        score.alias("anomaly_score"),
        F.when(score > 0, max_deviation["name"]).alias("oddest_aspect"),
    )


def _build_anomaly_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return join_zones(
        trips.select(*OUTPUT_COLUMNS), zones, "pu", "do", how="left"
    ).withColumns(
        {
            "distance_steps": _steps(round_amount("trip_distance"), unit=0.2),
            "duration_steps": _steps(ride_seconds(), unit=60),
            "fare_steps": _steps(round_amount("fare_amount"), unit=1),
        }
    )


def _steps(value: Column, unit: float) -> Column:
    """Quantize on an asinh scale (logarithmic above ``unit``, linear below) to support zero and negative values."""
    return F.floor(F.asinh(value / unit) * STEPS_PER_UNIT)


def _anomaly_metrics() -> list[AnomalyMetric]:
    distance = F.col("distance_steps")
    duration = F.col("duration_steps")
    distance_bucket = F.floor(distance / 25)
    duration_bucket = F.floor(duration / 50)
    hour = F.hour("lpep_pickup_datetime")
    return [
        AnomalyMetric(
            "distance", distance, [list(ROUTE), ["pu_borough", "do_borough"], []]
        ),
        AnomalyMetric(
            "duration", duration, [[distance_bucket, hour], [distance_bucket]]
        ),
        AnomalyMetric(
            "fare",
            F.col("fare_steps"),
            [[distance_bucket, duration_bucket], [distance_bucket]],
        ),
    ]


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every green taxi trip against baselines computed from the same table."""
    trips, zones = read_tables(spark, data_dir, "trip", "taxi_zone")
    return score_trips(trips, zones, compute_peer_baselines(trips, zones))
