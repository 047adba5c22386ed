"""Configuration and input helpers shared by the corpus queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.llm.ordinal import OrdinalModel
from stagewarden.llm.quality_classifier import train_quality_classifier
from stagewarden.llm.url_filter import ALLOW, BLOCK, Rule, site_rule

# Mixing weights at the start, middle and end of training, assigned to sources round-robin. They
# average 5, 2 and 1: bulk sources decay over time while scarce ones are upweighted at the end.
SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 0.75, 2.0))

SHARDS = 40

# MinHash deduplication: shingle size in words, and similarity threshold in percent.
MINHASH_WORDS, MINHASH_PERCENT = 3, 85

# Embeddings are quantized before whitening: each value c becomes floor(scale * c) + offset.
GRID_SCALE, GRID_OFFSET = 64, 1_000_000
WHITENED_COMPONENTS = 16

COLLOCATIONS_PER_LANGUAGE = 2000

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

# Quality classifier grades, from worst to best. Selection requires a grade above JUNK.
JUNK, WELL_FORMED_BUT_TOXIC, WELL_FORMED = GRADES = range(3)

SITE_RULES = (
    site_rule(ALLOW, "com", "/"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)

# URL blocklist patterns for gambling, pharmacy, adult, advertising, link-farm and account pages.
UNWANTED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^pills^",
    "^adult^",
    "^xxx^",
    "||ads^",
    "^spam^",
    "/wp-login.php^",
    "/cart/*^checkout^",
)

URL_RULES = (*SITE_RULES, *(Rule(pattern, pattern) for pattern in UNWANTED_PATTERNS))


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path under ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train the classifier on ``GRADES`` derived from the ``quality`` and ``toxic`` labels."""
    well_formed_grade = F.when(F.col("toxic") > 0, WELL_FORMED_BUT_TOXIC).otherwise(
        WELL_FORMED
    )
    grade = F.when(F.col("quality") > 0, well_formed_grade).when(
        F.col("quality") == 0, JUNK
    )
    labels_df = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("label")
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return train_quality_classifier(docs, labels_df, len(GRADES))
