"""Queries that run each corpus operator over its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.llm import recipe
from stagewarden.llm.collocations import rank_collocations, mine_collocations
from stagewarden.llm.columns import nested_literal, null_to_empty, word_count
from stagewarden.llm.curriculum import (
    assign_schedules_round_robin,
    plan_curriculum,
    training_order,
)
from stagewarden.llm.exact_dedup import mark_exact_duplicates
from stagewarden.llm.jaccard_join import jaccard_components
from stagewarden.llm.minhash_dedup import minhash_components
from stagewarden.llm.quality_classifier import grade_documents
from stagewarden.llm.quality_rules import (
    apply_quality_rules,
    calibrate_anomaly_rule,
    rule_statistics,
)
from stagewarden.llm.recipe import read_corpus_table
from stagewarden.llm.sharding import assign_shards
from stagewarden.llm.toxicity import score_toxicity, train_toxicity_model
from stagewarden.llm.url_filter import apply_url_rules, rule_table
from stagewarden.llm.whitening import fit_whitening, identity_error, is_valid_vector
from stagewarden.storage.scratch import materialize


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. A fixed 20% of the labels is ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    is_held_out = fold.eqNullSafe(0)
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    model = train_toxicity_model(
        docs, train_labels_df.select("doc_id", F.col("toxic").alias("label"))
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the curriculum, in order of first use."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_curriculum(
        sizes_df,
        assign_schedules_round_robin(sizes_df, recipe.SCHEDULES),
        F.col("size"),
    )
    return (
        training_order(plan, with_skipped=True)
        .where("epoch = 0 OR epoch IS NULL")
        .select(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("positions")).alias("taken"),
            "row.source",
            F.size("positions").alias("epochs"),
            F.col("position").alias("first_position"),
            F.array_max("positions").alias("last_position"),
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, non-junk probability and whether it is kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return grade_documents(docs, recipe.quality_model(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating duplicates."""
    text_bytes = null_to_empty("text").cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    return assign_shards(docs, F.array("text_hash"), recipe.SHARDS).select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and anomaly rules."""
    stats_df = materialize(
        rule_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    labels_df = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    return apply_quality_rules(
        stats_df, calibrate_anomaly_rule(stats_df, labels_df)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 over 5-word shingles."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching site ``rule``, or else a ``pattern``."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    is_site_rule = F.col("rule").isin([site.rule for site in recipe.SITE_RULES])
    return apply_url_rules(pages_df, rule_table(spark, recipe.URL_RULES)).select(
        "row.page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def minhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates with MinHash at a Jaccard threshold of 0.85 over 3-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return minhash_components(docs, recipe.MINHASH_WORDS, recipe.MINHASH_PERCENT)


def _quantize(entry: Column) -> Column:
    """Quantize an embedding value to an integer, or null if it is non-finite or out of range."""
    scaled = recipe.GRID_SCALE * entry.cast("double")
    return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + recipe.GRID_OFFSET)


def _scaled_squared_distance(vectors_df: DataFrame, n: int) -> Column:
    """Return the exact squared distance between ``n * x`` and the sum of the ``n`` vectors.

    The result is null if it overflows 64 bits. Each sum is split into its quotient and remainder
    by ``n`` to avoid overflow in intermediate steps.
    """
    entries_df = vectors_df.select(
        F.posexplode(F.col("x").cast("array<decimal(28, 0)>"))
    )
    sums = sorted(entries_df.groupBy("pos").agg(F.sum("col")).collect())
    means = nested_literal(
        [divmod(int(total), n) for _, total in sums], "array<array<bigint>>"
    )

    def squared_diff(x: Column, mean: Column) -> Column:
        diff = F.try_subtract(
            F.try_multiply(F.try_subtract(x, mean[0]), F.lit(n)), mean[1]
        )
        return F.try_multiply(diff, diff)

    squared_diffs = F.zip_with("x", means, squared_diff)
    zero = F.lit(0).cast("long")
    return F.aggregate(squared_diffs, zero, lambda acc, x: F.try_add(acc, x))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each valid embedding using the top components of the distinct quantized vectors.

    The ``identity_error`` column is computed from the whitened values of those ``n`` vectors.
    """
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    quantized_df = embeddings_df.select(
        "vec_id", F.transform("embedding", _quantize).alias("x")
    )
    vectors_df = materialize(quantized_df.select("x").distinct()).where(
        is_valid_vector("x")
    )
    model = fit_whitening(vectors_df, "x", recipe.WHITENED_COMPONENTS)
    train_df = vectors_df.where(F.size("x") == len(model.components))
    whitened = model.whitened("x")
    error = identity_error(materialize(train_df.select(whitened.alias("x"))), "x")
    deviation = _scaled_squared_distance(train_df, model.moments.count).alias(
        "deviation"
    )
    projected_df = quantized_df.select(
        "vec_id", deviation, whitened.alias("coordinates")
    )
    return projected_df.select(
        "*", F.posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.moments.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        nested_literal(model.explained.tolist(), "array<double>")[F.col("place")].alias(
            "explained"
        ),
        F.lit(error).alias("identity_error"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two to four words for each language."""
    scored_df = mine_collocations(read_corpus_table(spark, data_dir, "documents"))
    return rank_collocations(scored_df, recipe.COLLOCATIONS_PER_LANGUAGE)
