"""Drop documents by their position in the input files to avoid shuffling text.

Rows to drop are marked in deletion bitmaps, with one bit per row of a file. The files are then
re-read in ranges, each joined to its own broadcast bitmaps. Spark opens only the files in that
range.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import union_by_name
from stagewarden.algorithms.ordering import with_sorted_running_aggregates
from stagewarden.llm.columns import BITMAP_BITS, BITMAP_BYTES, is_bit_set, row_struct
from stagewarden.storage.scratch import materialize, materialize_result

MAX_RANGE_BYTES = 128 << 20

# The key of a row's bitmap, and the row's bit position within it.
_BITMAP_KEY_EXPRS = ("place.file AS file", f"place.line DIV {BITMAP_BITS} AS stretch")
_BIT_POSITION_EXPR = f"place.line % {BITMAP_BITS}"


def _reads_files_once(docs: DataFrame) -> bool:
    """Return whether the plan scans distinct Parquet files with only projections and filters."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    node = docs._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    if node.nodeName() != "LogicalRelation":
        return False
    return len(node.relation().inputFiles()) == len(docs._jdf.inputFiles())


def _placed(docs: DataFrame) -> DataFrame:
    """Return each ``row`` struct with ``place``, a unique file position stable across reads."""
    if _reads_files_once(docs):
        source_df, row = docs, row_struct()
    else:
        source_df = materialize(docs.select(row_struct()))
        row = F.col("row")
    metadata = source_df.metadataColumn("_metadata")
    file_key = F.xxhash64(metadata["file_path"]).alias("file")
    row_index = metadata["row_index"].alias("line")
    return source_df.select(row, F.struct(file_key, row_index).alias("place"))


def _file_ranges(bitmaps: DataFrame, max_bytes: int) -> list[tuple[int, int]]:
    """Split all file keys into ranges with up to ``max_bytes`` of bitmaps beyond the first file."""
    totals = with_sorted_running_aggregates(
        bitmaps.groupBy("file").count(), [], ["file"], {"count": F.sum}
    )
    ranges = totals.groupBy(F.expr(f"count * {BITMAP_BYTES} DIV {max_bytes}")).min(
        "file"
    )
    starts = sorted(start for _, start in ranges.collect())
    return [
        (start, stop - 1) for start, stop in pairwise([-1 << 63, *starts[1:], 1 << 63])
    ]


def drop_documents(
    docs: DataFrame,
    select_to_drop: Callable[[DataFrame], DataFrame],
    max_bytes: int = MAX_RANGE_BYTES,
) -> DataFrame:
    """Return ``docs`` without the rows chosen by ``select_to_drop``, with all columns unchanged.

    The callback receives each row's ``doc_id``, ``text`` and sortable ``place``, which is unique
    even for duplicate rows, and returns a DataFrame with the ``place`` of each row to drop. Each
    broadcast holds at most ``max_bytes`` plus the bitmaps of one file. Input that is not read
    directly from Parquet files is materialized first. Empty input gives empty output.
    """

    def build_bitmaps() -> DataFrame:
        to_drop = select_to_drop(rows.select("row.doc_id", "row.text", "place"))
        grouped = to_drop.selectExpr(
            *_BITMAP_KEY_EXPRS, f"{_BIT_POSITION_EXPR} AS bit"
        ).groupBy("file", "stretch")
        return grouped.agg(F.bitmap_construct_agg("bit").alias("bitmap"))

    def filter_file_range(first: int, last: int) -> DataFrame:
        in_range = F.col("file").between(first, last)
        range_rows = rows.selectExpr(
            "row", *_BITMAP_KEY_EXPRS, f"{_BIT_POSITION_EXPR} AS bit"
        ).where(in_range)
        joined = range_rows.join(
            F.broadcast(bitmaps.where(in_range)), ["file", "stretch"], "left"
        )
        return joined.where(
            ~is_bit_set(F.col("bitmap"), F.col("bit")).eqNullSafe(True)
        ).select("row")

    rows = _placed(docs)
    bitmaps = materialize_result(build_bitmaps)
    return union_by_name(
        filter_file_range(*bounds) for bounds in _file_ranges(bitmaps, max_bytes)
    ).select("row.*")
