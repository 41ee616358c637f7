"""Approximate distinct counts in bounded memory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets take 8 KB and give a standard error of 0.8%.
BUCKET_BITS = 14


def distinct_sketch(*cols: Column | str) -> Column:
    """Aggregate the combinations of non-null values in ``cols`` into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(F.xxhash64(*cols), BUCKET_BITS)
