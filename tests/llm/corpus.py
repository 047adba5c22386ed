"""Small synthetic corpora and helpers for the tests."""

import random
import re

import duckdb
from pyspark.sql import functions as F

from stagewarden.cross_checks import cross_check_sql
from tests.support.landing import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "size",
        "shard",
        "slot",
        "rank",
        "node",
        "keys",
        "ticket",
        "slice",
        "position",
    ),
    *(
        "score",
        "kept",
        "label",
        "phase",
        "text_sha256",
        "row_key",
        "set_key",
        "key_hash",
        "a.b",
    ),
)


def generate_text(rng, num_words, vocab_size=3000):
    """Generate random sentences with a Zipf-like word frequency distribution."""
    words = [number_to_word(int(vocab_size ** rng.random())) for _ in range(num_words)]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 1, 1], k=num_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def number_to_word(number):
    syllables = ("ka", "lo", "mi", "nu", "pé", "ra", "so", "ti", "vü", "ze")
    return "".join(syllables[int(digit)] for digit in str(number))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE  two\r\n",
    "no\u00a0break\u2003here \x00 😀 ÄÖ\x1c <|endoftext|> it's 'll 4.5\n\n\nend \n x",
    "again\nagain\n\n\nagain \nagain",
    "x" * 70_000,
    generate_text(random.Random(0), 40_000),
]

EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, text, None if doc_id % 3 else "web")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, "a row without an id", "web"),
    (None, None, None),
    (20, "this very row is repeated twice", "books"),
    (20, "this very row is repeated twice", "books"),
    (20, "the same id with another text", "books"),
    (-5, "a row without an id", "web"),
]


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_documents_df(spark, rows, num_partitions=3):
    """Build a repartitioned DataFrame of ``(doc_id, text[, source])`` plus conflicting columns."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, padded_rows).repartition(num_partitions)
    )


def make_labels_df(spark, rows):
    return create_df(spark, "doc_id long, label int", rows)


def run_duckdb_query(query_name, data_dir, table_name):
    """Run a query's DuckDB cross-check SQL against one table and return the rows as dicts."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        result = conn.sql(cross_check_sql(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
