"""Estimate the meter tariff from observed fares."""

import math
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.amounts import hundredths
from curbflow.models.rides import MAX_RIDE_MILES, MAX_RIDE_SECONDS
from curbflow.plans.reports import ride_seconds
from curbflow.schemas import BIGINT, DOUBLE, columns
from curbflow.sources.dataset import read_table

METERED_RATE = 1
TARIFF_SCHEMA = columns(
    trips=BIGINT, base_fare=DOUBLE, per_mile=DOUBLE, per_minute=DOUBLE, rmse=DOUBLE
)


def fit_tariff(trips: DataFrame) -> DataFrame:
    """Return one row with the least-squares base fare and per-mile and per-minute rates of valid metered rides.

    A single scan sums the pairwise products of integer cents, hundredths of a mile and seconds. These ten
    sums are exact, so the fit has no rounding error and a singular system is always detected. In that
    case the estimates are null.
    """
    rides = (
        trips.filter(F.col("ratecode_id") == METERED_RATE)
        .select(
            F.lit(1).alias("one"),
            hundredths("trip_distance").alias("distance"),
            ride_seconds().alias("seconds"),
            hundredths("fare_amount").alias("fare"),
        )
        .filter(F.col("distance").between(1, MAX_RIDE_MILES * 100))
        .filter(F.col("seconds").between(1, MAX_RIDE_SECONDS) & (F.col("fare") > 0))
    )
    pairs = list(combinations_with_replacement(rides.columns, 2))
    decimal_cols = {name: F.col(name).cast("decimal(15,0)") for name in rides.columns}
    sums = rides.agg(
        *(F.sum(decimal_cols[a] * decimal_cols[b]) for a, b in pairs)
    ).first()
    moments = {pair: int(total or 0) for pair, total in zip(pairs, sums, strict=True)}

    values = moments["one", "one"], *(_solve_least_squares(moments) or [None] * 4)
    output_cols = (
        F.lit(v).cast(f.dataType).alias(f.name)
        for v, f in zip(values, TARIFF_SCHEMA, strict=True)
    )
    return trips.sparkSession.range(1).select(*output_cols)


def _solve_least_squares(
    moments: dict[tuple[str, str], int],
) -> tuple[float, ...] | None:
    """Return the base fare, per-mile rate, per-minute rate and RMSE, or None if there is no unique solution."""
    row_count = moments["one", "one"]
    if not row_count:
        return None

    def mean(name: str) -> Fraction:
        return Fraction(moments["one", name], row_count)

    def covariance(a: str, b: str) -> Fraction:
        return Fraction(moments[a, b], row_count) - mean(a) * mean(b)

    var_distance = covariance("distance", "distance")
    var_seconds = covariance("seconds", "seconds")
    cov_distance_seconds = covariance("distance", "seconds")
    determinant = var_distance * var_seconds - cov_distance_seconds**2
    if not determinant:
        return None
    cov_distance_fare = covariance("distance", "fare")
    cov_seconds_fare = covariance("seconds", "fare")
    per_mile = (
        cov_distance_fare * var_seconds - cov_seconds_fare * cov_distance_seconds
    ) / determinant
    per_second = (
        cov_seconds_fare * var_distance - cov_distance_fare * cov_distance_seconds
    ) / determinant
    intercept = (
        mean("fare") - per_mile * mean("distance") - per_second * mean("seconds")
    )
    residual_variance = (
        covariance("fare", "fare")
        - per_mile * cov_distance_fare
        - per_second * cov_seconds_fare
    )
    per_minute = per_second * 60 / 100
    return (
        float(intercept / 100),
        float(per_mile),
        float(per_minute),
        math.sqrt(residual_variance) / 100,
    )


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tariff from metered green taxi fares."""
    return fit_tariff(read_table(spark, data_dir, "trip"))
