"""Flatten the lists in landed responses into one row per entry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import KEY_HASH, skew_join, with_key_hash
from stagewarden.algorithms.lanes import skew_bucket_columns
from stagewarden.sources.files import ADDRESS, with_row_address
from stagewarden.sources.schemas import HTTP_OK


def is_successful_response() -> Column:
    """Return whether a response succeeded. A timeout has a null status and counts as a failure."""
    return F.expr(f"http_status <=> {HTTP_OK}")


def with_manifests(
    pages: DataFrame, scans: DataFrame | None, carried: Sequence[str] = ()
) -> DataFrame:
    """Inner join to ``scans``, if given, adding ``triplet_name``, ``scan_timestamp`` and ``carried`` columns."""
    if scans is None:
        return pages
    manifests = scans.selectExpr(
        "scan_id",
        "triplet_name",
        "as_of AS scan_timestamp",
        *carried,
        *skew_bucket_columns(pages, scans),
    )
    return skew_join(pages, manifests, ["scan_id"], "inner")


def _deduplicate_pages(
    pages: DataFrame, scans: DataFrame | None, carried: Sequence[str]
) -> DataFrame:
    """Deduplicate pages and join their manifests using only ids and row addresses.

    Keeps the minimum row address per id, which needs just three longs and allows a hash aggregate.
    The lists are then shuffled once, by address, so they are never sorted and no task receives an
    entire scan or all duplicates of a page.
    """
    page_keys = ["response_id", "scan_id", *skew_bucket_columns(pages)]
    min_addresses = pages.groupBy(*page_keys).agg(F.min(ADDRESS).alias(ADDRESS))
    page_lookup = with_manifests(min_addresses, scans, carried).hint("shuffle_hash")
    return pages.join(page_lookup, [ADDRESS, *page_keys])


@dataclass(frozen=True)
class EntryList:
    """The list at ``path`` in a response, with a mapping from output columns to entry fields.

    Spark cannot prune the fields of an array of structs that passes through an aggregate or a
    generator. The list is therefore split into one array per field: a query that needs only item
    names reads and shuffles only those. The first field is always read.
    """

    path: str
    fields: Mapping[str, str]

    def split(self, responses: DataFrame) -> DataFrame:
        """Return successful responses with the list replaced by one array per field."""
        other_columns = [
            name for name in responses.columns if name != self.path.partition(".")[0]
        ]
        array_exprs = [
            f"{self.path}.{field} AS {name}" for name, field in self.fields.items()
        ]
        return responses.where(f"http_status = {HTTP_OK}").selectExpr(
            *other_columns, *array_exprs
        )

    def explode(
        self,
        split_responses: DataFrame,
        position_column: str = "entry_pos",
        keep_empty: bool = False,
    ) -> DataFrame:
        """Explode split lists into one row per entry. ``keep_empty`` emits a null entry for an empty list."""
        first_field, *other_fields = self.fields
        other_columns = [
            name for name in split_responses.columns if name not in self.fields
        ]
        generator = "posexplode_outer" if keep_empty else "posexplode"
        entries = split_responses.selectExpr(
            *other_columns,
            *other_fields,
            f"{generator}({first_field}) AS ({position_column}, {first_field})",
        )
        element_exprs = [
            f"get({name}, {position_column}) AS {name}" for name in other_fields
        ]
        return entries.selectExpr(
            *other_columns, position_column, first_field, *element_exprs
        )

    def entries(
        self,
        pages: DataFrame,
        scans: DataFrame | None = None,
        distinct: bool = True,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per entry of each successful page, with the page's columns and ``entry_pos``.

        If ``scans`` is given, only their pages are kept, and the manifest supplies ``triplet_name``,
        ``scan_timestamp`` and the ``carried`` columns. Pages are deduplicated by default; callers
        that tolerate duplicates can skip that step with ``distinct=False``.
        Either way, a page's lists are shuffled at most once.
        """
        split_responses = self.split(with_row_address(pages) if distinct else pages)
        if scans is not None:
            split_responses = split_responses.drop("triplet_name")
        select_pages = _deduplicate_pages if distinct else with_manifests
        return self.explode(select_pages(split_responses, scans, carried).drop(ADDRESS))

    def attach_last_answers(
        self, entries: DataFrame, responses: DataFrame, id_column: str, how: str
    ) -> DataFrame:
        """Join each entry to the split list of the latest successful response for its scan and ``id_column``.

        Selecting the latest response reuses the join's shuffle and sort. Entries with a null id
        never match, so they are spread across all tasks. Spark estimates an array's size as a
        single element, so a merge hint prevents the responses from being broadcast.
        """
        request_keys = [id_column, "scan_id"]
        join_keys = [KEY_HASH, *request_keys, *skew_bucket_columns(responses, entries)]
        latest_first_window = Window.partitionBy(*join_keys).orderBy(
            F.desc("response_id")
        )
        latest_responses = (
            with_key_hash(self.split(responses), request_keys)
            .withColumn("from_last", F.row_number().over(latest_first_window))
            .where("from_last = 1")
            .select(*join_keys, *self.fields)
        )
        key_hash_sql = f"nvl2({id_column}, xxhash64({id_column}, scan_id), xxhash64(response_id, entry_pos))"
        hashed_entries = entries.withColumn(KEY_HASH, F.expr(key_hash_sql))
        return hashed_entries.join(latest_responses.hint("merge"), join_keys, how).drop(
            KEY_HASH
        )
