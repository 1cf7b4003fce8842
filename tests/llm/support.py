"""Test data and helpers for the text operators. All texts are synthetic."""

import random
from itertools import accumulate, product

import duckdb
import pyarrow.parquet as pq

from blotter.operators.bounded import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Names of the operators' output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """score SPANS key row matches fingerprint words token_ids clauses first stays c0 c1 id payload
    original part place piece count a.b odd`name""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 345",
    "é",
    "a\x00b\r\n",
    "漢字かな 😀 İß",
    "▁ literal ▁sign",
    "x" * 5000,
]


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    """Add a constant column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.selectExpr(
        "*",
        *(
            "'extra' AS `" + name.replace("`", "``") + "`"
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_table(data_dir, table, query):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(query).fetchall()


class TextGenerator:
    """Generate synthetic words with a Zipf-like frequency distribution."""

    def __init__(self, seed, syllables="ba de ki lo mu na pe ri so tu va ze"):
        self.dice = random.Random(seed)
        self.vocabulary = [
            "".join(parts)
            for n in (1, 2, 3, 4)
            for parts in product(syllables.split(), repeat=n)
        ]
        self.weights = list(
            accumulate(1 / rank for rank in range(2, len(self.vocabulary) + 2))
        )

    def words(self, count):
        return self.dice.choices(self.vocabulary, cum_weights=self.weights, k=count)

    def text(self, count):
        return " ".join(self.words(count))
