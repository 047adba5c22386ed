"""Collocation mining: find frequent phrases with strong word association at every split point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join
from stagewarden.algorithms.ordering import top_per_key
from stagewarden.llm.phrase_counts import count_phrases
from stagewarden.llm.tasks import frugal_tasks
from stagewarden.storage.scratch import materialize_result

# Scores are Dice coefficients in millionths.
SCORE_SCALE = 1_000_000


def _overflow_safe_sql(count_col: str) -> str:
    """Return SQL that casts a count to decimal so multiplying by small factors cannot overflow."""
    return f"CAST({count_col} AS DECIMAL(20, 0))"


def _min_score_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    splits = candidates.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
    for side, part_sql in (
        ("l", "slice(words, 1, cut)"),
        ("r", "slice(words, cut + 1, size(words))"),
    ):
        part_counts = counts.selectExpr("lang", "words AS part", f"count AS {side}")
        splits = skew_join(
            splits.withColumn("part", F.expr(part_sql)),
            part_counts,
            ["lang", "part"],
            "inner",
        )
    score_sql = f"({2 * SCORE_SCALE} * {_overflow_safe_sql('a')}) DIV ({_overflow_safe_sql('l')} + r)"
    return (
        splits.groupBy("lang", "words", "a")
        .agg(F.expr(f"min(struct({score_sql} AS score, cut, l, r)) AS weakest"))
        .select("lang", "words", "a", "weakest.*")
    )


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """Return each subphrase with the highest count among the longer candidates that contain it."""
    return (
        candidates.where("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS length")
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS start")
        .groupBy("lang", F.slice("words", "start", "length").alias("words"))
        .agg(F.max("a").alias("host"))
    )


def score_phrases(counts: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Score the phrases from :func:`count_phrases` by their minimum Dice coefficient.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. A phrase occurs ``a``
    times among the ``n`` words of its language. Each split gives two parts that occur ``l`` and
    ``r`` times, and scores ``2 a / (l + r)`` in millionths, rounded down. The lowest score is used,
    with ties going to the earliest split. A phrase is dropped as a fragment if a longer phrase
    containing it has at least ``nested_percent`` percent of its count. All arithmetic is exact.
    """
    candidates = counts.where("size(words) > 1").withColumnRenamed("count", "a")
    is_fragment = f"100 * {_overflow_safe_sql('host')} >= {nested_percent} * {_overflow_safe_sql('a')}"
    with_superphrase_counts = candidates.join(
        _max_superphrase_counts(candidates), ["lang", "words"], "left"
    )
    scored = _min_score_splits(
        with_superphrase_counts.where(f"({is_fragment}) IS NOT TRUE").drop("host"),
        counts,
    )
    totals = counts.where("size(words) = 0").selectExpr("lang", "count AS n")
    return skew_join(scored, totals, ["lang"], "inner").select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "n", "score"
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    **tuning: int,
) -> DataFrame:
    """Apply :func:`score_phrases` to phrases that occur at least ``min_count`` times in a ``lang``.

    Every word of every ``text`` is counted. Null text is treated as empty and a null language as
    ``und``. Duplicate rows are counted each time, other columns are ignored, and empty input gives
    empty output. See :func:`count_phrases` for ``tuning`` and the handling of very long texts.
    """
    with frugal_tasks(docs.sparkSession):
        counts = materialize_result(
            lambda: count_phrases(docs, max_words, min_count, **tuning)
        )
    return score_phrases(counts, nested_percent)


def rank_collocations(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` phrases per language with a one-based ``rank``.

    Score ties are broken by descending frequency, then by the phrase's UTF-8 byte order.
    """
    sort_key = F.struct(-F.col("score"), -F.col("a"))
    ranked = top_per_key(scored, ["lang"], sort_key, ["phrase"], limit, "rank")
    return ranked.select("lang", F.col("rank").cast("long"), *scored.columns[1:])
