import pytest

from curbflow.llm.batches import MEMORY_SETTINGS, prepare_executors
from curbflow.session import temporary_settings


@pytest.mark.parametrize(
    ("key", "chosen"),
    [
        ("spark.sql.execution.arrow.maxBytesPerBatch", "1000"),
        ("parquet.hadoop.vectored.io.enabled", "true"),
    ],
)
def test_memory_defaults_apply_only_when_unset(spark, key, chosen):
    with temporary_settings(spark, {key: chosen}):
        prepare_executors(spark)
        assert spark.conf.get(key) == chosen

        spark.conf.unset(key)
        prepare_executors(spark)
        assert spark.conf.get(key) == MEMORY_SETTINGS[key]
