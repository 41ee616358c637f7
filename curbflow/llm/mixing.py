"""Mix sources to target weights using Pareto order sampling (Rosen, 1997).

A source whose target is 1.4 times its size contributes one guaranteed copy of every document. The remaining
0.4 is sampled without replacement: documents are ranked by random odds divided by inclusion odds, and the
lowest are selected until the sample reaches its fixed size. Targets and sample sizes are measured in words.

The result is a *plan* with one row per source. It is applied with a lookup join, so text is never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.evaluation import with_column_evaluated_once
from curbflow.llm.words import text_or_empty, word_count
from curbflow.operators.joins import join_lookup
from curbflow.operators.running import with_preceding_aggregates
from curbflow.sources.dataset import read_table
from curbflow.sources.scratch import materialize

WEIGHT_CYCLE = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2


def build_sampling_frame(
    docs: DataFrame, *extra_cols: Column, priority: Column | None = None, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``priority`` and ``random_odds``.

    Within a source, inclusion odds are proportional to the priority, which is clamped to at least 1e-9. It
    defaults to ``log1p(size)``, so stubs are repeated less often than articles. The random odds depend only
    on the seed, id and text, so sampling is deterministic and identical rows are kept or dropped together.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    sampling_frame = docs.select(
        "doc_id",
        "source",
        text_or_empty(),
        (uniform / (1 - uniform)).alias("random_odds"),
        (F.lit(None) if priority is None else priority).alias("priority"),
        *extra_cols,
    )
    raw_priority = F.log1p("size") if priority is None else F.col("priority")
    with_size = with_column_evaluated_once(
        sampling_frame, "size", word_count(F.col("text"))
    ).drop("text")
    return with_size.withColumn("priority", F.greatest(raw_priority, F.lit(1e-9)))


def assign_cyclic_weights(
    sources: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to distinct sources, in code point order with nulls last."""
    sort_keys = sources.select("source", F.isnull("source").alias("is_unnamed"))
    block = F.struct("is_unnamed", F.substring("source", 1, 4).alias("start"))
    ranked = with_preceding_aggregates(
        sort_keys, [], ["is_unnamed", "source"], block, {"place": F.lit(1)}
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(F.col("place") % len(cycle)).cast("int")].alias("weight")
    )


def allocate_source_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` by splitting ``total_share`` times the total ``source_size`` by ``weight``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed to the others.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    max_target = size * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_target
        remaining_budget = (
            F.sum(size) * total_share
            - F.sum(F.when(is_capped, size).otherwise(0)) * max_epochs
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_target, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def pareto_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the highest sampled ``rank`` per ``source`` as ``cutoff``, omitting sources with an empty sample.

    Rows are selected in ascending rank order until their total ``size`` is closest to the source's ``quota``;
    with sizes of 1, that is exactly ``quota`` rows. The running total is computed in about sqrt(n) blocks
    for n rows, so a source of any size is distributed across many tasks. ``odds_scale`` is the source's
    typical inclusion odds, and ``source_docs`` is its row count.
    """
    approx_quantile = 1 - 1 / (1 + F.col("rank") * F.col("odds_scale"))
    block = F.floor(approx_quantile * F.sqrt("source_docs"))
    size_by_rank = ranked.groupBy("source", "rank", "quota", block.alias("part")).agg(
        F.sum("size").alias("size")
    )
    running_totals = with_preceding_aggregates(
        size_by_rank, ["source"], ["rank"], F.col("part"), {"before": F.col("size")}
    )
    sample = running_totals.filter(F.col("before") + F.col("size") / 2 < F.col("quota"))
    return sample.groupBy("source").agg(F.max("rank").alias("cutoff"))


def _pareto_rank() -> Column:
    inclusion_odds = F.col("odds_scale") * F.col("priority") / F.col("mean_priority")
    return F.try_divide("random_odds", inclusion_odds)


def plan_mix(
    sampling_frame: DataFrame,
    weights: DataFrame | None = None,
    total_share: float = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Compute ``source_size``, ``target`` and sampling parameters per source of :func:`build_sampling_frame`.

    ``weights`` has one row of ``source`` and ``weight`` per source and defaults to
    :func:`assign_cyclic_weights`. A null source is treated like any other. Sources with no words, or with a
    missing or negative weight, get a target of 0. The sampled word count differs from the target by at most
    half the size of the document at the cutoff.
    """
    if total_share < 0 or max_epochs < 1:
        raise ValueError(
            "total_share can't be negative, and max_epochs must be at least 1"
        )
    sources = materialize(
        sampling_frame.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.count("*").alias("source_docs"),
            F.try_divide(F.sum(F.col("priority") * F.col("size")), F.sum("size")).alias(
                "mean_priority"
            ),
        )
    )
    weights = assign_cyclic_weights(sources) if weights is None else weights
    weight_lookup = weights.select(F.col("source").alias("weighed"), "weight")
    weighted_sources = sources.join(
        weight_lookup, F.col("source").eqNullSafe(F.col("weighed")), "left"
    ).drop("weighed")
    weighted_sources = materialize(
        weighted_sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    size = F.col("source_size")
    plan = (
        allocate_source_targets(weighted_sources, total_share, max_epochs)
        .withColumn(
            "certain_copies", F.floor(F.col("target") / F.greatest(size, F.lit(1)))
        )
        .withColumn("quota", F.col("target") - F.col("certain_copies") * size)
        .withColumn("odds_scale", F.try_divide("quota", size - F.col("quota")))
    )
    candidates = join_lookup(
        sampling_frame, plan.filter(F.col("quota") > 0), ["source"], "random_odds"
    )
    cutoffs = pareto_cutoffs(
        candidates.withColumn("rank", _pareto_rank())
    ).withColumnRenamed("source", "cut")
    return materialize(
        plan.join(cutoffs, F.col("source").eqNullSafe(F.col("cut")), "left").drop("cut")
    )


def with_copy_counts(sampling_frame: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies``, the number of times each row appears in the mix."""
    is_sampled = F.coalesce(_pareto_rank() <= F.col("cutoff"), F.lit(False))
    with_plan = join_lookup(sampling_frame, plan, ["source"], "random_odds")
    return with_plan.withColumn(
        "copies", F.col("certain_copies") + is_sampled.cast("long")
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame | None = None,
    total_share: float = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` according to :func:`plan_mix`, repeating or dropping rows without modifying them."""
    sampling_frame = build_sampling_frame(
        docs, F.struct("*").alias("row"), priority=priority, seed=seed
    )
    plan = plan_mix(
        materialize(sampling_frame.drop("row")), weights, total_share, max_epochs
    )
    return with_copy_counts(sampling_frame, plan).select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    sampling_frame = materialize(
        build_sampling_frame(read_table(spark, data_dir, "documents"))
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return with_copy_counts(sampling_frame, plan_mix(sampling_frame)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )
