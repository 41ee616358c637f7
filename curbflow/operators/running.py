"""Running aggregates over groups of any size.

A plain window sorts each group in a single task, which fails when the data is skewed toward one file,
fleet or base. Instead, each group is split into consecutive blocks that are windowed in parallel.
Each block starts with an extra offset row holding the aggregates of all preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add named sums and maxima over the preceding rows in each group, excluding the current row.

    ``order`` must be unique within a group, and ``block`` must be non-decreasing in ``order``. For a
    group's first row, sums are 0 and maxima are null. Null keys form their own group.
    """
    maxima = maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)

    def aggregate_preceding(rows: DataFrame, window: WindowSpec) -> DataFrame:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns(
            {name: func(name).over(preceding) for name, func in agg_funcs.items()}
        )

    rows = df.withColumns({"block": block, "is_own": F.lit(True), **sums, **maxima})
    block_aggs = rows.groupBy("block", *keys).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    block_offsets = aggregate_preceding(
        block_aggs, Window.partitionBy(*keys).orderBy("block")
    )
    block_window = Window.partitionBy("block", *keys).orderBy(
        F.asc_nulls_first("is_own"), *order
    )
    running = aggregate_preceding(
        rows.unionByName(block_offsets, allowMissingColumns=True), block_window
    )
    return running.filter("is_own").drop("block", "is_own").fillna(0, list(sums))
