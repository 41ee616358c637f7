"""Top-k, row numbering and exact percentiles without sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.operators.running import with_preceding_aggregates

# Files are split into blocks of this size for line numbering.
FILE_BLOCK_BYTES = 1024 * 1024


def descending_order(metric_col: str, tie_break_col: str) -> list[Column]:
    """Return sort expressions for ``metric_col`` descending, then ``tie_break_col`` ascending.

    Null metrics sort first, as with PostgreSQL's ``ORDER BY ... DESC``, so groups with no value stay visible.
    """
    return [F.col(metric_col).desc_nulls_first(), F.col(tie_break_col).asc_nulls_last()]


def get_top_rows(
    df: DataFrame, metric_col: str, tie_break_col: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows by :func:`descending_order`. Each task keeps only its local top rows."""
    return df.orderBy(*descending_order(metric_col, tie_break_col)).limit(limit)


def number_lines(
    lines: DataFrame,
    block_bytes: int = FILE_BLOCK_BYTES,
    order: Sequence[str] = ("byte_pos",),
) -> DataFrame:
    """Add ``row_index``, the zero-based position among the input lines from the same file."""
    block = F.floor(F.col("byte_pos") / block_bytes)
    return with_preceding_aggregates(
        lines, ["file_path"], order, block, {"row_index": F.lit(1)}
    )


def get_first_lines_per_file(
    lines: DataFrame, limit: int, order: Sequence[str] = ("byte_pos",)
) -> DataFrame:
    """Return the first ``limit`` input lines from each file."""
    # Up to this threshold, Spark applies the limit within each task before the shuffle.
    group_limit_threshold = lines.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit > int(group_limit_threshold):
        return (
            number_lines(lines, order=order)
            .filter(F.col("row_index") < limit)
            .drop("row_index")
        )
    row_number = F.row_number().over(Window.partitionBy("file_path").orderBy(*order))
    return (
        lines.withColumn("place", row_number)
        .filter(F.col("place") <= limit)
        .drop("place")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return each group's row count (``rows``) and named nearest-rank percentiles.

    The p-th percentile of n values is the value at rank ``ceil(n * p / 100)`` in ascending order. Values
    are first aggregated into a histogram, so a group's cost scales with its distinct values rather than
    its rows. This suits discrete values such as whole seconds or cents.
    """
    window = Window.partitionBy(*keys)
    histogram = df.groupBy(*keys, value_col).count()
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy(value_col)),
            "rows": F.sum("count").over(window),
        }
    )
    percentiles = (
        F.min(
            F.when(F.col("reached") * 100 >= F.col("rows") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    )
    return cumulative.groupBy(*keys).agg(F.max("rows").alias("rows"), *percentiles)
