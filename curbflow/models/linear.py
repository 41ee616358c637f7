"""L2-regularized linear models over coarse features, trained on pre-aggregated, weighted rows.

A single scan groups trips with identical features into one weighted row. The number of groups levels
off as the data grows, and the solver's iterations read only the aggregated rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.sources.scratch import materialize

HASHED_FEATURES = 2**15
SOLVER_PARAMS = {
    "standardization": False,
    "weightCol": "weight",
    "maxIter": 50,
    "tol": 1e-4,
}


@dataclass(frozen=True)
class Features:
    """Named model inputs: ``numbers`` are numeric features and ``categories`` are categorical features.

    Null inputs and categories unseen in training have no effect on the prediction.
    """

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]

    @property
    def named(self) -> dict[str, Column]:
        return {
            f"input_{name}": value
            for name, value in {**self.numbers, **self.categories}.items()
        }

    def hashed(self, df: DataFrame) -> DataFrame:
        return FeatureHasher(
            inputCols=list(self.named),
            categoricalCols=[f"input_{name}" for name in self.categories],
            numFeatures=HASHED_FEATURES,
            outputCol="features",
        ).transform(df)


@dataclass(frozen=True)
class Predictor:
    """A fitted model (``None`` if the training set was empty) and the expression that extracts its prediction."""

    features: Features
    model: Model | None
    prediction: Column

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, which is null if there is no model."""
        if self.model is None:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        scored = self.model.transform(
            self.features.hashed(df.withColumns(self.features.named))
        )
        return scored.select(*df.columns, self.prediction.alias(output_col))


def fit_linear_regression(
    df: DataFrame, features: Features, label: Column, penalty: float
) -> Predictor:
    """Fit a ridge regression. A category with about ``penalty`` rows has its coefficient shrunk by half."""
    weighted_df, row_count = _aggregate_training_rows(
        df, features.named, F.avg(label).alias("label")
    )
    regression = LinearRegression(
        solver="l-bfgs", regParam=penalty / max(row_count, 1), **SOLVER_PARAMS
    )
    model = regression.fit(features.hashed(weighted_df)) if row_count else None
    return Predictor(features, model, F.col("prediction"))


def fit_logistic_regression(
    df: DataFrame, features: Features, label: Column, penalty: float
) -> Predictor:
    """Fit a logistic regression for the probability that the boolean ``label`` is true."""
    weighted_df, row_count = _aggregate_training_rows(
        df, {**features.named, "label": label.cast("double")}
    )
    regression = LogisticRegression(
        family="binomial", regParam=penalty / max(row_count, 1), **SOLVER_PARAMS
    )
    model = regression.fit(features.hashed(weighted_df)) if row_count else None
    return Predictor(features, model, vector_to_array("probability")[1])


def _aggregate_training_rows(
    df: DataFrame, keys: Mapping[str, Column], *agg_exprs: Column
) -> tuple[DataFrame, int]:
    grouped = df.groupBy(*(value.alias(name) for name, value in keys.items()))
    weighted_df = materialize(grouped.agg(F.count("*").alias("weight"), *agg_exprs))
    return weighted_df, weighted_df.agg(F.sum("weight")).first()[0] or 0
