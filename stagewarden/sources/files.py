"""Helpers for listing a table's files and deriving file and row identifiers from file metadata."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewarden.storage.folders import Folder
from stagewarden.storage.scratch import materialize

FILE_KEY, ADDRESS = "file_key", "row_address"


def file_identity_columns() -> list[Column]:
    """Return the ``FILE_KEY`` and ``path`` columns that identify a row's source file.

    The key hashes the path, size and modification time, so an overwritten file gets a new key.
    """
    key = F.xxhash64(
        *(f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time"))
    )
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return [key.alias(FILE_KEY), path.alias("path")]


def list_files(*tables: Folder) -> DataFrame:
    """List the tables' current files as :func:`file_identity_columns`, without opening them."""
    spark = tables[0].spark
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([table.path for table in tables]).select(
        *file_identity_columns()
    )
    return files_df.coalesce(spark.sparkContext.defaultParallelism)


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Sort the paths and escape glob characters so that Spark readers treat them literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in sorted(paths)]


def with_row_address(df: DataFrame) -> DataFrame:
    """Add ``ADDRESS``, a row ID that distinguishes exact duplicates and is stable across reads.

    The ID is a hash of the source file path and row index. A DataFrame that is not read directly
    from Parquet files is materialized first.
    """
    if ADDRESS in df.columns:
        return df
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            ADDRESS, F.xxhash64(metadata["file_path"], metadata["row_index"])
        )
    except AnalysisException:
        return with_row_address(materialize(df))
