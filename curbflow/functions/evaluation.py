"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without re-evaluating it.

    The optimizer would inline the expression into each filter. Wrapping it in a generator prevents that.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and apply ``body`` to it. Intended for large expressions that few rows reach.

    Spark skips code generation for the body. Inlining it would push the stage's generated method past the
    JVM's 8,000-byte JIT compilation limit, making every row three times slower.
    """
    return F.transform(F.array(expr), lambda value: body(value))[0]
