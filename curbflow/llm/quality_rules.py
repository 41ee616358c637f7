"""Heuristic quality rules, with results stored in a ledger table of failure bitmasks.

A single scan of the text computes all metrics and evaluates all rules. The ledger stores one narrow row
per document. A policy is a versioned mask over the failure bits, so policy changes and rule ablations
never rescan the text. All logic uses built-in Spark expressions, and only reports require a shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.evaluation import with_column_evaluated_once, let
from curbflow.llm.words import WORD_PATTERN, select_texts
from curbflow.sources.dataset import read_table
from curbflow.sources.scratch import create_temp_folder


class Rule(NamedTuple):
    """A SQL predicate on the metrics. Stored ledgers depend on ``bit``, so assign a new one if the rule changes."""

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(4, "shouting", "100 * n_capitals > 60 * n_letters"),
    Rule(5, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(6, "mostly_repeated_lines", "100 * n_dup_lines > 60 * n_lines"),
    Rule(7, "some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(8, "some_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(9, "too_long", "n_words > 100000"),
)


def build_rule_mask(*names: str, rules: Sequence[Rule] = RULES) -> int:
    bit_by_name = {rule.name: rule.bit for rule in rules}
    return sum(1 << bit_by_name[name] for name in set(names))


class Policy(NamedTuple):
    """Rejects a document if any ``fatal`` bit is set, or if more than ``tolerated`` ``warnings`` bits are set."""

    version: str
    fatal: int
    warnings: int = 0
    tolerated: int = 0

    def keeps(self, fail_bits: Column) -> Column:
        warning_count = F.bit_count(fail_bits.bitwiseAND(self.warnings))
        return (fail_bits.bitwiseAND(self.fatal) == 0) & (
            warning_count <= self.tolerated
        )


BASE_POLICY = Policy("base-1", build_rule_mask("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "standard-1",
    BASE_POLICY.fatal
    | build_rule_mask("many_symbols", "odd_word_length", "shouting", "few_letters"),
    warnings=build_rule_mask("mostly_repeated_lines", "some_symbols", "too_long"),
    tolerated=1,
)
STRICT_POLICY = Policy(
    "strict-1",
    STANDARD_POLICY.fatal
    | STANDARD_POLICY.warnings
    | build_rule_mask("some_repeated_lines"),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute metrics over the full text of each row in ``docs``. Null text is treated as empty.

    ``word_chars``, ``n_symbols``, ``n_letters`` and ``n_capitals`` count code points. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any trigram that occurs more than once.
    """
    text = F.col("text")
    df = with_column_evaluated_once(
        select_texts(docs), "words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    )
    df = with_column_evaluated_once(df, "phrases", _sorted_trigrams(F.col("words")))
    df = with_column_evaluated_once(
        df,
        "lines",
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col("phrases")),
        "n_lines": F.size("lines"),
        "n_letters": F.length(F.regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
    }
    return df.select(
        "doc_id", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    num_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = (
        F.slice(words, start, num_trigrams).alias(f"word{start}") for start in (1, 2, 3)
    )
    positions = F.slice(F.sequence(F.lit(0), num_trigrams), 1, num_trigrams).alias(
        "place"
    )
    return F.sort_array(F.arrays_zip(*shifted, positions))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        matches = (
            trigrams[index][word] == trigrams[index - 1][word]
            for word in ("word3", "word2", "word1")
        )
        return reduce(Column.__and__, matches)

    def get_word_positions(index: Column) -> Column:
        positions = (trigrams[index - lag]["place"] for lag in (0, 1))
        return F.concat(
            *(
                let(pos, lambda start: F.array(start, start + 1, start + 2))
                for pos in positions
            )
        )

    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.size(trigrams) - 1), equals_previous
    )
    word_positions = F.array_distinct(
        F.flatten(F.transform(duplicate_indices, get_word_positions))
    )
    return F.when(F.size(trigrams) > 1, F.size(word_positions)).otherwise(0)


def write_ledger(
    docs: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write the output of :func:`compute_quality_metrics` plus ``fail_bits`` to a new ``path`` and read it back.

    Duplicate rows and rows with null IDs each get a ledger row. Empty text fails only ``too_short``.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    failure_flags = (
        F.when(F.expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    )
    fail_bits = reduce(Column.bitwiseOR, failure_flags, F.lit(0).cast("long"))
    ledger = compute_quality_metrics(docs).withColumn("fail_bits", fail_bits)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the ``policy`` version to each ledger row."""
    return ledger.withColumns(
        {"kept": policy.keeps(F.col("fail_bits")), "policy": F.lit(policy.version)}
    )


def ablate_rules(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Report the impact of each ``rule`` under ``policy``. An empty ledger produces no rows.

    ``failed_docs`` counts documents that fail the rule. ``regained_docs`` and ``regained_words`` count what
    removing it would recover, and ``lost_docs`` counts what making it fatal would drop. ``always_with`` and
    ``ever_with`` are bitmasks of the other rules failed by all or any of its failing documents, respectively.
    Documents are pre-aggregated to one row per distinct bitmask.
    """
    mask_counts = ledger.groupBy("fail_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_structs = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(1 << rule.bit).cast("long").alias("flag"),
        )
        for rule in rules
    )
    fail_bits = F.col("fail_bits")
    other_bits = fail_bits.bitwiseAND(F.bitwise_not("flag"))
    fails_rule = fail_bits != other_bits
    is_regained = policy.keeps(other_bits) & ~policy.keeps(fail_bits)

    def sum_if(condition: Column, col_name: str) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        mask_counts.select("*", F.inline(F.array(*rule_structs)))
        .groupBy("rule")
        .agg(
            sum_if(fails_rule, "docs").alias("failed_docs"),
            sum_if(is_regained, "docs").alias("regained_docs"),
            sum_if(is_regained, "words").alias("regained_words"),
            sum_if(fails_rule & policy.keeps(fail_bits), "docs").alias("lost_docs"),
            F.bit_and(F.when(fails_rule, other_bits)).alias("always_with"),
            F.bit_or(F.when(fails_rule, other_bits)).alias("ever_with"),
        )
    )


def _build_dataset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_ledger(
        read_table(spark, data_dir, "documents"), f"{create_temp_folder(spark)}/ledger"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and evaluate the base and standard policies."""
    return apply_policy(_build_dataset_ledger(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.keeps(F.col("fail_bits"))).alias("base_failed"),
        *("kept", "fail_bits", "policy"),
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data would be recovered by removing each quality rule from the standard policy."""
    return ablate_rules(_build_dataset_ledger(spark, data_dir))
