"""Tables stored as plain Parquet or JSON files at a fixed path, readable by any tool.

Spark's ``overwrite`` deletes the old files before the new ones exist, and an interrupted ``append``
leaves partial output. Here each write is staged outside the table, recorded in its transaction log,
and only then renamed into place. If it is interrupted between renames, the next job that opens the
table completes them. Superseded files are kept in the transaction log's folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagewarden.algorithms.joins import union_by_name
from stagewarden.session import run_concurrently
from stagewarden.storage.buckets import (
    BucketSpec,
    bucket_folder,
    get_default_bucket_count,
)
from stagewarden.storage.folders import Folder
from stagewarden.storage.ledger import TransactionLog

# Sentinel partition path that refers to the entire table.
_WHOLE_TABLE = ""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("r"))
        .select("r.*")
        .limit(0)
    )


def read_folders(
    spark: SparkSession,
    schema: StructType,
    folders: Iterable[Folder],
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files currently in ``folders``, selecting exactly the columns of ``schema``."""
    paths = [folder.path for folder in folders]
    if not paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .format(file_format)
        .load(paths)
        .selectExpr(*schema.names)
    )


def write_atomically(df: DataFrame, folder: Folder) -> None:
    """Atomically write ``df`` as Parquet to ``folder``, which must not already exist."""
    staging_dir = folder.parent / f"_draft-{uuid.uuid4().hex}"
    df.write.parquet(staging_dir.path)
    staging_dir.move_to(folder)


class StoredTable:
    """Writer for a table that is overwritten in full. Readers need only its ``folder``."""

    # The partition folder that a full overwrite writes to.
    _first_part = _WHOLE_TABLE

    def __init__(self, folder: Folder, file_format: str = "parquet"):
        self.folder = folder
        self.file_format = file_format
        self.ledger = TransactionLog(folder)
        if not self.exists and folder.exists():
            raise FileExistsError(
                f"{folder.path} was not written by this library; it stays as is."
            )
        self.schema = (
            StructType.fromJson(self.ledger.state["schema"]) if self.exists else None
        )
        self._own_parts: set[str] = set()
        self._switch()

    @property
    def exists(self) -> bool:
        return bool(self.ledger.state)

    def create(self, schema: StructType) -> Self:
        """Create an empty table if it does not already exist."""
        self.declare(schema)
        return (
            self
            if self.exists
            else self.replace(create_empty_df(self.folder.spark, schema))
        )

    def declare(self, schema: StructType) -> Self:
        """Set the table's schema, or validate that ``schema`` matches the existing one."""
        if self.schema is None:
            self.schema = schema
        elif schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"{self.folder.path} holds {self.schema.simpleString()}, "
                f"not {schema.simpleString()}."
            )
        return self

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table's current contents. The result is valid only until the next write."""
        if not self.exists:
            raise FileNotFoundError(f"There is no table in {self.folder.path}.")
        return self._read([self.folder], schema)

    def _read(
        self, folders: Iterable[Folder], schema: StructType | None = None
    ) -> DataFrame:
        return read_folders(
            self.folder.spark, schema or self.schema, folders, self.file_format
        )

    def _new_draft(self, schema: StructType) -> Folder:
        self.declare(schema)
        return self.ledger.folder / "drafts" / uuid.uuid4().hex

    def stage(self, df: DataFrame, partition: str | None = None) -> Folder:
        """Write ``df`` to a staging folder that is not visible to readers, and return it."""
        staging_dir = self._new_draft(df.schema)
        df.write.format(self.file_format).save(
            (staging_dir / (partition or self._first_part)).path
        )
        return staging_dir

    def commit(
        self, draft: Folder, parts: Sequence[str] = (_WHOLE_TABLE,), **metadata: object
    ) -> Self:
        """Publish the staging folder ``draft``, or only its partitions listed in ``parts``.

        ``metadata`` is recorded in the transaction log.
        """
        schema = self.schema.jsonValue()
        self.ledger.record(
            draft=draft.name, parts=list(parts), schema=schema, **metadata
        )
        self._switch()
        overwritten = self._own_parts.intersection(parts)
        self.ledger.retire(
            self._superseded(draft.name) / partition for partition in overwritten
        )
        self._own_parts.update(parts)
        if _WHOLE_TABLE not in parts:
            draft.remove()
        return self

    def _superseded(self, staging_name: str) -> Folder:
        return self.ledger.folder / "superseded" / staging_name

    def _switch(self) -> None:
        for partition in self.ledger.state.get("parts", ()):
            name = self.ledger.state["draft"]
            staged = self.ledger.folder / "drafts" / name / partition
            live = self.folder / partition
            if staged.exists():
                if live.exists():
                    live.move_to(self._superseded(name) / partition)
                staged.move_to(live)

    def replace(self, df: DataFrame) -> Self:
        return self.commit(self.stage(df))

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and orphaned folders for a retention job to delete."""
        roots = (self.ledger.folder / "superseded", self.ledger.folder / "drafts")
        return [(root / name).path for root in roots for name in root.names("*")]


class AppendOnlyTable(StoredTable):
    """A table where each append adds one ``batch=<number>`` partition."""

    _first_part = "batch=0"

    def append(self, df: DataFrame, **metadata: object) -> Self:
        """Append ``df`` atomically, so that an interrupted run never leaves a partial batch."""
        partition = f"batch={self.ledger.state.get('version', 0)}"
        staging_dir = self.stage(df, partition)
        if self.exists and self._read([staging_dir]).isEmpty():
            staging_dir.remove()
            return self
        return self.commit(
            staging_dir, [partition if self.exists else _WHOLE_TABLE], **metadata
        )

    def unseen(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not in the table yet."""
        if not self.exists:
            return df
        existing_keys_df = self.read().select(*keys).distinct()
        return df.join(existing_keys_df, list(keys), "left_anti").select(*df.columns)


class BucketedTable(StoredTable):
    """A table with ``bucket=<number>`` partitions that can be overwritten selectively."""

    # An empty placeholder partition, so that readers can infer the schema if all buckets are empty.
    _first_part = bucket_folder(-1)

    def __init__(self, folder: Folder, column: str, count: int | None = None):
        super().__init__(folder)
        count = (
            self.ledger.state.get("buckets")
            or count
            or get_default_bucket_count(folder.spark)
        )
        self.buckets = BucketSpec(column, count)

    def read_buckets(self, buckets: Iterable[int]) -> DataFrame:
        existing_partitions = set(self.folder.names("*")).intersection(
            map(bucket_folder, buckets)
        )
        return self._read(self.folder / name for name in sorted(existing_partitions))

    def replace_buckets(
        self, buckets: Iterable[int], df: DataFrame, **metadata: object
    ) -> Self:
        """Overwrite the given buckets with ``df``, which may itself be read from this table."""
        staging_dir = self._new_draft(df.schema)
        partitions = list(map(bucket_folder, buckets))
        if not self.buckets.write(df, staging_dir):
            create_empty_df(self.folder.spark, self.schema).write.parquet(
                (staging_dir / self._first_part).path
            )
            partitions.append(self._first_part)
        if not self.exists:
            partitions = [_WHOLE_TABLE]
        for partition in partitions:
            (staging_dir / partition).create()
        return self.commit(
            staging_dir, partitions, buckets=self.buckets.count, **metadata
        )


def stage_tables(
    dfs: Mapping[AppendOnlyTable, DataFrame],
) -> dict[AppendOnlyTable, Folder]:
    """Stage same-schema DataFrames for several Parquet tables and return their staging folders.

    A single query writes them all, so a shuffle shared by their plans runs only once.
    """
    staging_dirs = {table: table._new_draft(df.schema) for table, df in dfs.items()}
    shared_dir = next(iter(staging_dirs.values()))
    combined_df = union_by_name(
        df.withColumn("table", F.lit(i)) for i, df in enumerate(dfs.values())
    )
    combined_df.write.partitionBy("table").parquet(shared_dir.path)
    for index, (table, staging_dir) in enumerate(staging_dirs.items()):
        source = shared_dir / f"table={index}"
        target = staging_dir / table._first_part
        if source.exists():
            source.move_to(target)
        else:
            create_empty_df(staging_dir.spark, table.schema).write.parquet(target.path)
    return staging_dirs


def replace_tables(
    folder: Folder, dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite several tables under ``folder``, in order, and return their stored contents.

    All tables are staged before any is committed, so a failed computation leaves them unchanged.
    """
    tables = {name: StoredTable(folder / name) for name in dfs}
    staging_dirs = run_concurrently(
        folder.spark, lambda name: tables[name].stage(dfs[name]), tables
    )
    for name, table in tables.items():
        table.commit(staging_dirs[name])
    return {name: table.read() for name, table in tables.items()}
