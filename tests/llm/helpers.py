"""Small synthetic corpora and helpers for the LLM tests."""

import random
import re

import duckdb

from curbflow.sources.dataset import table_path
from tests.helpers import assert_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "size",
    "score",
    "key",
    "row",
    "file",
    "words",
    "kept",
    "copies",
    "component_id",
    "host",
    "rank",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, "one", "b"),
    (4, "one", "b"),
    (None, "no id  here", None),
    (None, None, None),
    (-5, "Ünï\u00a0cödé 😀 漢字 \x00 a\u2028b İ", "é"),
    (6, "la la la la la la la\nla la la la la la la", "b"),
    (7, generate_text(7, 60_000), "a"),
    (2**62, "x" * 100_000, ""),
]


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in CLASHING_COLUMNS))


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        spark.createDataFrame([(*row, None)[:3] for row in rows], DOCUMENT_SCHEMA)
    )


def dataset(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(table_path(folder, name))
    return str(folder)


def assert_matches_sql(df, query, data_dir, table):
    arrow_table = (
        df.sparkSession.read.parquet(table_path(data_dir, table))
        .drop(*CLASHING_COLUMNS)
        .toArrow()
    )
    with duckdb.connect() as connection:
        connection.register(table, arrow_table)
        result = connection.sql(query)
        assert df.columns == list(result.columns)
        assert_rows(df, result.fetchall())
