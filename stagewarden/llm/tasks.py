"""Runs NumPy code on the executors, over chunks of text that are small enough to bound memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import Context
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagewarden.llm.arrays import lengths_to_offsets, run_offsets
from stagewarden.llm.columns import null_to_empty
from stagewarden.session import setting
from stagewarden.storage.scratch import scratch_folder

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
ROW_BYTES = 256

Columns = Mapping[str, object]


@lru_cache(maxsize=1)
def _add_package_to_context(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # An empty context keeps the folder out of any scratch scope, as late-starting executors need it.
    folder = Context().run(scratch_folder, SparkSession.active(), "code").absolute()
    archive_name = f"{package_dir.name}-tasks.zip"
    folder.create_file(archive_name, archive.getvalue())
    context.addPyFile((folder / archive_name).path)


def ship_package() -> None:
    """Ship this package to the executors, unless it was loaded from an archive they already have."""
    _add_package_to_context(SparkSession.active().sparkContext)


@contextmanager
def frugal_tasks(
    spark: SparkSession, batch_bytes: int = 8 * CHUNK_BYTES
) -> Iterator[None]:
    """Enable early shuffle file cleanup and cap the Arrow batch size, for materialized steps."""
    with (
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(batch_bytes)),
    ):
        yield


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    """Estimate each row's size in bytes as its text length plus a fixed overhead."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES


def _chunk_ranges(
    row_bytes: np.ndarray, chunk_bytes: int, used_bytes: int = 0
) -> Iterator[tuple[int, int]]:
    offsets = run_offsets(
        (lengths_to_offsets(row_bytes)[:-1] + used_bytes) // chunk_bytes
    ).tolist()
    return zip(offsets, offsets[1:])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size, ending each chunk with the row that reaches ``chunk_bytes``."""
    pending, used_bytes = [], 0
    for batch in batches:
        row_bytes = estimate_row_bytes(batch["text"])
        for start, end in _chunk_ranges(row_bytes, chunk_bytes, used_bytes):
            pending.append(batch[start:end])
            used_bytes += int(row_bytes[start:end].sum())
            if used_bytes >= chunk_bytes:
                yield pa.concat_batches(pending)
                pending, used_bytes = [], used_bytes % chunk_bytes
    if pending:
        yield pa.concat_batches(pending)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df`` to the columns returned by ``func``. Requires a ``text`` column."""
    ship_package()
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.record_batch(func(chunk), output_schema)

    return df.mapInArrow(apply, schema)


def apply_text_udf(
    func: Callable[..., Columns],
    schema: str,
    text: Column | str = "text",
    *extra_columns: Column | str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of the given columns and return a struct column of ``schema``."""
    ship_package()
    output_schema = arrow_schema(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(
                func(*(column[start:end] for column in columns)), output_schema
            )
            for start, end in _chunk_ranges(estimate_row_bytes(columns[0]), limit)
        ]
        return pa.concat_batches(results).to_struct_array()

    return F.arrow_udf(apply, schema)(null_to_empty(text), *extra_columns)
