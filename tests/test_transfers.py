"""Tests for transfers to and from an embedded database. The files and their errors are synthetic test data."""

import pytest
from curbflow.sources.database import Database, create_embedded_database
from tests.helpers import at


@pytest.fixture(scope="module")
def derby(spark):
    return create_embedded_database(spark)


def test_quantile_partitions_are_balanced_despite_nulls_and_outliers(spark, derby):
    skewed_df = spark.range(1000).selectExpr(
        "CASE WHEN id = 999 THEN 1e18::LONG WHEN id >= 200 THEN id END AS id"
    )
    derby.replace_table(skewed_df, "skewed")
    partition_sizes = (
        Database(derby.url, connections=4)
        .read_table(spark, "skewed")
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert partition_sizes == [250] * 4
