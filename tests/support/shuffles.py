"""Collect shuffle metrics from executed query plans."""

from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from stagewarden.session import setting


class Shuffle(NamedTuple):
    columns: str
    rows: int
    tasks: int


def _walk_plan(node):
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _walk_plan(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _walk_plan(node.plan())
    elif node_type == "ShuffleExchangeExec":
        row_count = node.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(node.schema().catalogString(), row_count, node.numPartitions())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))


@contextmanager
def without_broadcasts(spark):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


def collect_shuffles(df):
    """Execute a query and return its shuffles, counting reused exchanges only once."""
    plan = df.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return list(_walk_plan(plan))


def capture_shuffles(spark, build_query):
    """Return shuffles for the result and Parquet writes of ``build_query``, with auto-broadcast off."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args):
        shuffles.extend(collect_shuffles(writer._df))
        original_write(writer, *args)

    with without_broadcasts(spark), patch.object(
        DataFrameWriter, "parquet", capture_and_write
    ):
        shuffles.extend(collect_shuffles(build_query()))
    return shuffles


def count_shuffled_rows(spark, build_query, column=""):
    """Sum the rows from :func:`capture_shuffles`, optionally only for shuffles with ``column``."""
    return sum(
        shuffle.rows
        for shuffle in capture_shuffles(spark, build_query)
        if column in shuffle.columns
    )
