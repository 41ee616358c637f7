"""Time interval overlap detection using a sweep line instead of a self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.times import seconds_since_year_one
from curbflow.operators.running import with_preceding_aggregates
from curbflow.sources.scratch import materialize

BLOCK_SECONDS = 6 * 3600


def sweep_intervals(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return one row per group and ``instant`` at which intervals start or end.

    Intervals are half-open, ``[start, end)``, and empty ones are dropped. Each row has the counts
    ``starts``, ``ends`` and ``open_before``, the group's ``previous_instant``, and ``ended_since``, the
    latest start among the intervals ending there. Events at the same instant are aggregated before
    the shuffle, and skewed groups are split across tasks in blocks of a few hours.
    """
    is_start = F.col("is_start")
    instants = (
        intervals.filter(F.col(start_col) < F.col(end_col))
        .withColumn("is_start", F.explode(F.lit([True, False])))
        .groupBy(
            *keys,
            F.when(is_start, F.col(start_col))
            .otherwise(F.col(end_col))
            .alias("instant")
        )
        .agg(
            F.count_if(is_start).alias("starts"),
            F.count_if(~is_start).alias("ends"),
            F.max(F.when(~is_start, F.col(start_col))).alias("ended_since"),
        )
    )
    return with_preceding_aggregates(
        materialize(instants),
        keys,
        ["instant"],
        block=F.floor(seconds_since_year_one(F.col("instant")) / BLOCK_SECONDS),
        sums={"open_before": F.col("starts") - F.col("ends")},
        maxima={"previous_instant": F.col("instant")},
    )


def count_overlaps(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count each group's ``intervals``, those ``overlapped`` by another, and the overlapping ``pairs``."""
    starts = F.col("starts")
    # Count each pair at the start of its later interval.
    pairs = starts * (F.col("open_before") - F.col("ends")) + F.shiftright(
        starts * (starts - 1), 1
    )
    # An interval has no overlaps if it is the only one open at its end and no event occurred since its start.
    is_isolated = (F.col("open_before") == 1) & (
        F.col("ended_since") == F.col("previous_instant")
    )
    return (
        sweep_intervals(intervals, keys, start_col, end_col)
        .groupBy(*keys)
        .agg(
            F.sum(starts).alias("intervals"),
            (F.sum(starts) - F.count_if(is_isolated)).alias("overlapped"),
            F.sum(pairs).alias("pairs"),
        )
    )
