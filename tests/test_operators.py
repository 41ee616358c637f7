"""Test operators against brute-force results, using small block sizes so that groups span many blocks."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from curbflow.operators.intervals import count_overlaps
from curbflow.operators.ranking import (
    exact_percentiles,
    get_first_lines_per_file,
    number_lines,
)
from curbflow.operators.running import with_preceding_aggregates
from curbflow.operators.sampling import stratified_sample
from curbflow.plans import files, quality, quality_sql
from curbflow.sources.dataset import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    at,
    to_multiset,
    make_lines_df,
)


def test_running_totals_carry_across_blocks(spark):
    rng = random.Random(0)
    keys = ["hot", "hot", "a", None]
    values = [None, -3, 1, 9]
    rows = [
        (rng.choice(keys), position, rng.choice(values)) for position in range(-99, 200)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, place int, value int"
    )
    value = F.col("value")
    block = F.floor(F.col("place") / 7)
    actual = with_preceding_aggregates(
        df, ["key"], ["place"], block, {"sum": value}, {"max": value}
    )

    def compute_expected_row(key, position, current_value):
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        return (
            key,
            position,
            current_value,
            sum(preceding),
            max(preceding, default=None),
        )

    assert_rows(actual, [compute_expected_row(*row) for row in rows])


def test_lines_are_numbered_across_blocks(spark):
    lines = make_lines_df(
        spark,
        {name: [str(n) for n in range(size)] for name, size in [("a", 300), ("b", 2)]},
    )
    numbered = number_lines(lines.repartition(5), block_bytes=50)
    assert numbered.count() == 302
    assert numbered.filter(
        F.col("row_index") != F.col("raw_line").cast("bigint")
    ).isEmpty()


@pytest.mark.parametrize("count", [3, 1200])
def test_returns_first_lines_per_file_for_small_and_large_counts(spark, count):
    lines = make_lines_df(
        spark, {"a": [str(n) for n in range(1500)], "b": ["0"]}
    ).repartition(5)
    expected = [("a", str(n)) for n in range(count)] + [("b", "0")]
    assert_rows(
        get_first_lines_per_file(lines, count).select("file_path", "raw_line"), expected
    )


def test_duplicate_files_require_same_lines_in_same_order(spark):
    original = ["h", "1", "2"]
    reordered = ["h", "2", "1"]
    lines = make_lines_df(
        spark,
        {
            "a": original,
            "b": reordered,
            "c": original,
            "d": original,
            "e": [*original, ""],
        },
    )
    assert_rows(files.find_duplicate_files(lines), [("c", "a", 3), ("d", "a", 3)])


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.choices(range(20), k=size)) for size in (1, 2, 9, 10, 11, 200)
    }
    df = spark.createDataFrame(
        [(n, value) for n in groups for value in groups[n]], "key int, value int"
    )
    expected = [
        (n, n, groups[n][(n + 1) // 2 - 1], groups[n][(9 * n + 9) // 10 - 1])
        for n in groups
    ]
    assert_rows(
        exact_percentiles(df, ["key"], "value", {"median": 50, "p90": 90}), expected
    )


def test_sweep_line_overlap_counts_match_pairwise_comparison(spark):
    rng = random.Random(0)
    starts = [
        (key, rng.randrange(300))
        for key, size in enumerate([1, 5, 30, 80, 200])
        for _ in range(size)
    ]
    intervals = [
        (key, start, start + rng.choice([-1, 0, 1, 1, 1, 2, 3, 20]))
        for key, start in starts
    ]

    def compute_expected_row(key):
        key_intervals = list(
            enumerate(row[1:] for row in intervals if row[0] == key and row[1] < row[2])
        )
        pairs = [
            (i, j)
            for (i, a), (j, b) in combinations(key_intervals, 2)
            if a[0] < b[1] and b[0] < a[1]
        ]
        return (
            key,
            len(key_intervals),
            len({index for pair in pairs for index in pair}),
            len(pairs),
        )

    base_time = at("2019-01-01 00:00:00")
    rows = [
        (key, *(base_time + timedelta(hours=hour) for hour in hours))
        for key, *hours in intervals
    ]
    df = spark.createDataFrame(rows, "key int, start timestamp_ntz, end timestamp_ntz")
    assert_rows(
        count_overlaps(df, ["key"], "start", "end"),
        [r for r in map(compute_expected_row, range(5)) if r[1]],
    )


@pytest.mark.parametrize("block_bits", [0, 2, 40])
def test_offset_gaps_do_not_depend_on_the_block_size(spark, awkward_city, block_bits):
    audit = quality.audit_partitions(
        read_table(spark, awkward_city, "topic_message"), block_bits
    )
    assert_matches_sql(audit, quality_sql.TOPIC_PARTITION_AUDIT, awkward_city)


class TestStratifiedSample:
    ROWS = (
        [("distinct", float(n)) for n in range(100)]
        + [("copies", 1.0)] * 300
        + [("copies", float(n % 7)) for n in range(31)]
        + [(None, value) for value in (None, math.nan, 1.0)] * 5
        + [("single", 0.0)]
    )

    def sample(self, spark, fraction, seed=0, partitions=3, block_rows=10):
        df = spark.createDataFrame(self.ROWS, "kind string, value double").repartition(
            partitions
        )
        return stratified_sample(df, "kind", fraction, seed, block_rows).collect()

    @pytest.mark.parametrize("percent", [7, 50, 100])
    def test_samples_exact_fraction_per_stratum_without_replacement(
        self, spark, percent
    ):
        sampled = self.sample(spark, percent / 100)
        sizes = Counter(kind for kind, _ in self.ROWS)
        expected = {
            (kind, size): -(-size * percent // 100) for kind, size in sizes.items()
        }
        assert Counter((row.kind, row.stratum_rows) for row in sampled) == expected
        assert to_multiset(row[:2] for row in sampled) <= to_multiset(self.ROWS)

    def test_sample_depends_on_seed_but_not_partitioning_or_block_size(self, spark):
        sampled = to_multiset(self.sample(spark, 0.2))
        assert (
            to_multiset(self.sample(spark, 0.2, partitions=7, block_rows=1000))
            == sampled
        )
        assert to_multiset(self.sample(spark, 0.2, seed=1)) != sampled

    def test_duplicate_and_unique_rows_have_equal_sampling_probability(self, spark):
        strata = spark.range(4000).select(
            "id", F.explode(F.lit(["a", "a", "a", "b"])).alias("value")
        )
        sample_counts = dict(
            stratified_sample(strata, "id", 0.25, seed=0)
            .groupBy("value")
            .count()
            .collect()
        )
        assert sample_counts["a"] + sample_counts["b"] == 4000
        assert sample_counts["b"] == pytest.approx(
            1000, abs=4 * math.sqrt(4000 * 0.25 * 0.75)
        )
