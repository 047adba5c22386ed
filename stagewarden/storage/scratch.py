"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from stagewarden.session import run_concurrently, is_local_mode
from stagewarden.storage.folders import Folder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stagewarden-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the ``output_dir`` folder if given, or a scratch folder for a trial run."""
    return Folder(spark, output_dir) if output_dir else scratch_folder(spark, "trial")


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a shared folder that is deleted on application or :func:`scratch_scope` exit."""
    folder = (
        Folder(spark, _get_scratch_root(spark)) / f"{label}-{uuid.uuid4().hex}"
    ).create()
    if scope := _scope.get():
        scope.callback(folder.remove)
    else:
        fs, jvm_path = folder.hadoop_path
        fs.deleteOnExit(jvm_path)
    return folder


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch folder and read it back, to avoid recomputing a reused result.

    The copy survives executor loss and gives Spark accurate size statistics for join planning. It
    is deleted when the application or the enclosing :func:`scratch_scope` exits. Pass ``spark`` to
    read it in another session, e.g. to detach a micro-batch from its stream's restricted session.
    """
    spark = spark or rows.sparkSession
    folder = scratch_folder(spark, "step") / "rows"
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several independent DataFrames concurrently."""
    return list(run_concurrently(dfs[0].sparkSession, materialize, dfs).values())


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``build_df`` and delete its intermediate scratch data."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_df())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created in the block on exit. Required for long-running streams."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
