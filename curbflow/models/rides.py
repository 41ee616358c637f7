"""Trip-level predictions: trip duration, and tip probability for card payments."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.amounts import hundredths
from curbflow.functions.times import timestamp_literal
from curbflow.models.linear import (
    Features,
    fit_logistic_regression,
    fit_linear_regression,
)
from curbflow.plans.reports import ROUTE, ride_seconds
from curbflow.sources.dataset import read_table

# Trips picked up before this date are used for training, and later trips are scored.
TRAINING_END = date(2019, 6, 1)

# Rides over these limits are treated as meter errors.
MAX_RIDE_SECONDS = 3 * 3600
MAX_RIDE_MILES = 100

CARD_PAYMENT = 1

# Fallback values for an empty training set.
DEFAULT_SECONDS_PER_MILE = 300
DEFAULT_TIP_PROBABILITY = 0.5

OUTPUT_COLUMNS = ("lpep_pickup_datetime", *ROUTE, "trip_distance")


def predict_durations(trips: DataFrame, training_end: date = TRAINING_END) -> DataFrame:
    """Train a duration model on valid trips before ``training_end`` and score the later ones.

    Distance, hour, weekday and both zones have multiplicative effects, so the model is linear in log duration.
    """
    seconds = F.col("actual_seconds")
    miles = F.col("trip_distance")
    valid_trips = trips.select(
        *OUTPUT_COLUMNS, ride_seconds().alias("actual_seconds")
    ).filter(
        seconds.between(1, MAX_RIDE_SECONDS) & (miles > 0) & (miles <= MAX_RIDE_MILES)
    )
    train_df, test_df = _train_test_split(valid_trips, training_end)
    predictor = fit_linear_regression(
        train_df, _trip_features(), F.ln(seconds), penalty=5
    )
    predicted = F.coalesce(F.exp("log_seconds"), miles * DEFAULT_SECONDS_PER_MILE)
    clipped = F.least(F.greatest(predicted, F.lit(1)), F.lit(MAX_RIDE_SECONDS))
    scored = predictor.predict(test_df, "log_seconds")
    return scored.select(*test_df.columns, clipped.alias("predicted_seconds"))


def predict_tipping(trips: DataFrame, training_end: date = TRAINING_END) -> DataFrame:
    """Train a tip classifier on card payments before ``training_end`` and score the later ones.

    No monetary amount is used as a feature.
    """
    tip_cents = hundredths("tip_amount")
    card_trips = trips.filter(
        (F.col("payment_type") == CARD_PAYMENT) & (tip_cents >= 0)
    )
    train_df, test_df = _train_test_split(
        card_trips.withColumn("tipped", tip_cents > 0), training_end
    )
    features = _trip_features(
        passengers=F.col("passenger_count"), kind=F.col("trip_type")
    )
    predictor = fit_logistic_regression(train_df, features, F.col("tipped"), penalty=5)
    scored = predictor.predict(test_df, "tip_probability").select(
        *OUTPUT_COLUMNS, "tipped", "tip_probability"
    )
    return scored.fillna(DEFAULT_TIP_PROBABILITY, ["tip_probability"])


def _train_test_split(
    trips: DataFrame, training_end: date
) -> tuple[DataFrame, DataFrame]:
    pickup_time = F.col("lpep_pickup_datetime")
    cutoff = timestamp_literal(training_end)
    return trips.filter(pickup_time < cutoff), trips.filter(pickup_time >= cutoff)


def _trip_features(**extra_categories: Column) -> Features:
    miles = F.col("trip_distance")
    pickup_time = F.col("lpep_pickup_datetime")
    has_valid_distance = (miles > 0) & (miles <= MAX_RIDE_MILES)
    # Quantize log2(miles / 2) in 4% distance steps so that similar trips aggregate into one training row.
    log_distance = F.when(
        has_valid_distance, F.rint(F.log2(F.greatest(miles, F.lit(0.1)) / 2) * 16) / 16
    )
    return Features(
        numbers={"length": log_distance, "length_squared": log_distance * log_distance},
        categories={
            "is_measured": has_valid_distance.eqNullSafe(True),
            "hour": F.hour(pickup_time),
            "is_weekend": F.weekday(pickup_time) >= 5,
            "pickup_zone": F.col("pu_location_id"),
            "dropoff_zone": F.col("do_location_id"),
            **extra_categories,
        },
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted durations for green taxi trips from June 2019 onward."""
    return predict_durations(read_table(spark, data_dir, "trip"))


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip probability and actual outcome for green taxi card payments from June 2019 onward."""
    return predict_tipping(read_table(spark, data_dir, "trip"))
