"""Stratified sampling with exact sample sizes."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.operators.joins import broadcast_if_small
from curbflow.operators.running import with_preceding_aggregates
from curbflow.sources.scratch import materialize

BLOCK_ROWS = 100_000
HASH_RANGE = 2.0**64
WIDE_DECIMAL = "decimal(19,0)"

# Rows in a stratum are bucketed by the lowest bits of their hash. The next bits provide random signs.
BUCKET_BITS = 8
SIGN_BITS = 4


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    fraction: float,
    seed: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Sample ``ceil(n * fraction)`` of the n rows in each stratum, and add n as ``stratum_rows``.

    Each stratum is ordered by a seeded hash, and one contiguous, wrap-around range is taken from a random
    offset. The first scan only counts rows per bucket, so only buckets overlapping the range are shuffled.

    Duplicate rows sort together, so a range would take all or none of them. Buckets with many duplicates
    therefore form a second sequence, sampled systematically at evenly spaced positions. In both cases rows
    are sampled with equal probability, without replacement, and independently of the storage layout.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    # The hash skips nulls, so add null flags to distinguish rows that differ only in null positions.
    hashed = df.withColumn(
        "draw", F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    )
    bucket = F.pmod("draw", F.lit(2**BUCKET_BITS))
    buckets = _plan_bucket_samples(
        hashed, F.col(stratum_col), bucket, Fraction(str(fraction)), seed
    )
    sampled_buckets = materialize(
        buckets.filter(
            _count_sampled_in_range(F.col("rows_before"), F.col("bucket_rows")) > 0
        )
    )

    join_condition = F.col(stratum_col).eqNullSafe(F.col("stratum")) & (
        bucket == F.col("bucket")
    )
    candidates = hashed.join(broadcast_if_small(sampled_buckets), join_condition)
    ranked = with_preceding_aggregates(
        materialize(
            candidates.groupBy(*candidates.columns).agg(F.count("*").alias("copies"))
        ),
        [stratum_col, "bucket"],
        ["draw", *df.columns],
        block=F.floor(
            (F.col("draw") / HASH_RANGE + 0.5)
            * F.ceil(F.col("bucket_rows") / block_rows)
        ),
        sums={"place": F.col("copies")},
    )
    sample_count = _count_sampled_in_range(
        F.col("rows_before") + F.col("place"), F.col("copies")
    ).alias("times")
    return _replicate_rows(
        ranked.select(*df.columns, "stratum_rows", sample_count).filter("times > 0"),
        block_rows,
    )


def _plan_bucket_samples(
    hashed: DataFrame, stratum: Column, bucket: Column, fraction: Fraction, seed: int
) -> DataFrame:
    """Return each bucket's offset in its sequence and the sampling parameters for that sequence.

    Duplicates are detected with an AMS sketch (Alon, Matias and Szegedy, 1996): the squared sum of random
    signs estimates the sum of squared row frequencies, which equals the row count if all rows are distinct.
    """
    signs = (
        F.getbit("draw", F.lit(BUCKET_BITS + bit)) * 2.0 - 1 for bit in range(SIGN_BITS)
    )
    has_duplicates = sum(F.sum(sign) ** 2 for sign in signs) / SIGN_BITS > 4 * F.count(
        "*"
    )
    bucket_stats = hashed.groupBy(stratum.alias("stratum"), bucket.alias("bucket")).agg(
        F.count("*").alias("bucket_rows"), has_duplicates.alias("has_copies")
    )
    row_count = F.sum("bucket_rows")
    size = F.col("stratum_rows")
    sequence_window = Window.partitionBy("stratum", "has_copies")
    return bucket_stats.withColumn(
        "stratum_rows", row_count.over(Window.partitionBy("stratum"))
    ).withColumns(
        {
            "line_rows": row_count.over(sequence_window),
            "rows_before": row_count.over(sequence_window.orderBy("bucket"))
            - F.col("bucket_rows"),
            "quota": _safe_mul_add_div(
                size,
                F.lit(fraction.numerator),
                fraction.denominator - 1,
                fraction.denominator,
            ),
            "luck": F.xxhash64(F.lit(seed), "stratum"),
        }
    )


def _count_sampled_in_range(start: Column, length: Column) -> Column:
    """Count the sampled positions of a sequence in ``[start, start + length)``."""
    stratum_size = F.col("stratum_rows")
    sample_size = F.col("quota")
    sequence_size = F.col("line_rows")

    def count_systematic(end: Column) -> Column:
        return _safe_mul_add_div(
            end, sample_size, F.pmod("luck", stratum_size), stratum_size
        )

    def count_contiguous(end: Column) -> Column:
        range_size = sample_size - count_systematic(stratum_size - sequence_size)
        shifted = end + F.pmod(F.xxhash64("luck"), sequence_size)
        return F.call_function("div", shifted, sequence_size) * range_size + F.least(
            shifted % sequence_size, range_size
        )

    systematic, contiguous = (
        func(start + length) - func(start)
        for func in (count_systematic, count_contiguous)
    )
    return F.when(F.col("has_copies"), systematic).otherwise(contiguous)


def _safe_mul_add_div(
    count: Column, factor: Column, offset: Column | int, divisor: Column | int
) -> Column:
    """Compute ``(count * factor + offset) // divisor`` without overflow."""
    return F.call_function(
        "div", count.cast(WIDE_DECIMAL) * factor + offset, F.lit(divisor)
    )


def _replicate_rows(df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each row by its ``times`` count, splitting large counts across tasks."""
    blocks = df.withColumn(
        "done", F.explode(F.sequence(F.lit(0), F.col("times") - 1, F.lit(block_rows)))
    )
    copies_in_block = F.least(F.col("times") - F.col("done"), F.lit(block_rows)).cast(
        "int"
    )
    replicated = blocks.repartition(*blocks.columns).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(True), copies_in_block))
    )
    return replicated.drop("times", "done", "copy")
