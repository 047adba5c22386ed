"""Readers for a landing folder, where each table is a Parquet file or folder ``<name>.parquet``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagewarden.algorithms.joins import union_by_name
from stagewarden.sources.files import with_row_address, escape_glob_paths
from stagewarden.sources.schemas import (
    ENVELOPE_SCHEMA,
    HTTP_OK,
    RAW_RESPONSES_SCHEMA,
    RESPONSE_KINDS,
    TABLE_SCHEMAS,
    ResponseKind,
)
from stagewarden.storage.folders import Folder
from stagewarden.storage.ledger import TransactionLog
from stagewarden.storage.tables import create_empty_df, read_folders

logger = logging.getLogger(__name__)

# The table of responses that could not be ingested.
QUARANTINE = "quarantine"
# The promotion log that the archiving job writes for the scans it archives.
ARCHIVED_PROMOTIONS = "archived_promotions"


def _read(
    table: Folder, schema: StructType, files: Collection[str] | None
) -> DataFrame:
    if files is not None and not files:
        return create_empty_df(table.spark, schema)
    if files is None or table.is_file():
        return read_folders(table.spark, schema, [table])
    reader = table.spark.read.schema(schema).option("basePath", table.path)
    return reader.parquet(*escape_glob_paths(files)).selectExpr(*schema.names)


def read_table(
    spark: SparkSession, data_dir: str, name: str, files: Collection[str] | None = None
) -> DataFrame:
    """Read a landing table with its declared schema, optionally restricted to ``files``."""
    return _read(
        Folder(spark, data_dir) / f"{name}.parquet", TABLE_SCHEMAS[name], files
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a file stream with its declared schema."""
    table = Folder(spark, data_dir) / f"{name}.parquet"
    if not table.exists():
        raise FileNotFoundError(f"There is no {name}.parquet in {data_dir}.")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # By default the file source skips files that are a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    source = table if table.names("*") else table.parent / f"{{{table.name}}}"
    return reader.parquet(source.path).selectExpr(*TABLE_SCHEMAS[name].names)


def infer_manifests(responses_df: DataFrame) -> DataFrame:
    """Infer scan manifests, treating each scan as complete and dating it by its first response."""
    return responses_df.groupBy("scan_id").agg(
        F.min("triplet_name").alias("triplet_name"),
        F.min("fetched_at").alias("as_of"),
        F.max("fetched_at").alias("landed_at"),
    )


def mark_as_failed(quarantine_df: DataFrame) -> DataFrame:
    """Replace HTTP 200 statuses with null so that all quarantined responses count as failed."""
    return quarantine_df.withColumn(
        "http_status", F.nullif("http_status", F.lit(HTTP_OK))
    )


class DataFolder:
    """Reader for the tables in a landing folder or in the ingestion job's output folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._root = Folder(spark, data_dir)
        has_manifests = (self._root / "scan_runs.parquet").exists()
        self.ingested = not has_manifests and (self._root / QUARANTINE).exists()

    def table(self, name: str) -> Folder:
        return self._root / (name if self.ingested else f"{name}.parquet")

    def read(self, name: str, files: Collection[str] | None = None) -> DataFrame:
        """Read a stored table with its declared schema, optionally restricted to ``files``."""
        schema = RAW_RESPONSES_SCHEMA if name == QUARANTINE else TABLE_SCHEMAS[name]
        return _read(self.table(name), schema, files)

    def landing(self, files: Mapping[str, Collection[str]] | None = None) -> Landing:
        """Return the folder as a :class:`Landing`, optionally restricted to ``files`` per table."""

        def load_table(name: str) -> DataFrame:
            read_all = files is None or name == "scan_runs"
            return self.read(name, None if read_all else files.get(name, ()))

        return (
            Landing.of_ingested(load_table)
            if self.ingested
            else Landing(load_table, self._root)
        )


class Landing:
    """The scan manifests and the eight response tables, each loaded lazily on first access."""

    def __init__(
        self, load_table: Callable[[str], DataFrame], folder: Folder | None = None
    ):
        self._open_table = cache(load_table)
        self._folder = folder

    @staticmethod
    def at(spark: SparkSession, data_dir: str) -> Landing:
        """Open the tables in a landing folder or in the ingestion job's output folder."""
        return DataFolder(spark, data_dir).landing()

    @classmethod
    def of_ingested(cls, load_table: Callable[[str], DataFrame]) -> Landing:
        """Build a landing from accepted and quarantined responses using :func:`infer_manifests`."""
        ingested = cls(load_table)
        kinds = {kind.table: kind for kind in RESPONSE_KINDS}

        def build_manifests() -> DataFrame:
            envelope_dfs = [
                ingested[name].select(*ENVELOPE_SCHEMA.names)
                for name in (*kinds, QUARANTINE)
            ]
            return infer_manifests(union_by_name(envelope_dfs))

        def load_responses(kind: ResponseKind) -> DataFrame:
            rejected_df = mark_as_failed(
                ingested[QUARANTINE].where(F.col("kind") == kind.name)
            )
            requests_df = rejected_df.select(
                *ENVELOPE_SCHEMA.names, *kind.request_columns
            )
            return union_by_name([with_row_address(ingested[kind.table]), requests_df])

        return cls(
            lambda name: (
                build_manifests()
                if name == "scan_runs"
                else load_responses(kinds[name])
            )
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def where(self, condition: Column) -> Landing:
        """Return a landing with every table filtered by ``condition``."""
        return Landing(lambda name: self[name].where(condition))

    def archived_promotions(self, policy: Mapping[str, object]) -> DataFrame | None:
        """Read the promotion log of this folder's archived scans, or return ``None`` if absent."""
        log_dir = self._folder and self._folder / ARCHIVED_PROMOTIONS
        if not log_dir or not log_dir.exists():
            return None
        if (
            stored_policy := TransactionLog(log_dir).state.get("policy", policy)
        ) != policy:
            logger.warning(
                "%s was worked out under another policy: %s.",
                log_dir.path,
                stored_policy,
            )
        return log_dir.spark.read.option("recursiveFileLookup", True).parquet(
            log_dir.path
        )
