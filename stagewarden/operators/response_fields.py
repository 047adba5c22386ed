"""Profile the fields in service responses against the declared schemas.

A field that a service renames or stops sending is silently read as null, so rules that depend
on it stop firing. This profile surfaces that schema drift.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from stagewarden.sources.raw import to_json_type
from stagewarden.sources.schemas import RESPONSE_KINDS


def _iter_field_paths(data_type: DataType, path: str) -> Iterator[tuple[str, DataType]]:
    yield path, data_type
    element_type = (
        data_type.elementType if isinstance(data_type, ArrayType) else data_type
    )
    if isinstance(element_type, StructType):
        for field in element_type:
            yield from _iter_field_paths(field.dataType, f"{path}.{field.name}")


# Data type by declared field path. Paths start with the response kind, e.g. ``commits.value.comment``.
_DECLARED_FIELD_TYPES = {
    path: data_type
    for kind in RESPONSE_KINDS
    for path, data_type in _iter_field_paths(to_json_type(kind.body), kind.name)
}


def _is_declared_as(type_class: type) -> Column:
    paths = [
        path
        for path, data_type in _DECLARED_FIELD_TYPES.items()
        if isinstance(data_type, type_class)
    ]
    return F.col("path").isin(paths)


def _flatten_one_level(json_values: DataFrame) -> DataFrame:
    """Add a row per non-null field of each declared struct or array, and clear the parent's JSON."""
    objects_json = F.when(_is_declared_as(ArrayType), F.col("json")).when(
        _is_declared_as(StructType), F.expr("'[' || json || ']'")
    )
    members_sql = (
        "flatten(transform(array_compact(objects), object -> map_entries(object)))"
    )
    children_sql = (
        f"transform(filter({members_sql}, member -> member.value IS NOT NULL), "
        "member -> struct(path || '.' || member.key AS path, member.value AS json))"
    )
    parent_sql = "array(struct(path, string(NULL) AS json))"
    parsed = json_values.withColumn(
        "objects", F.from_json(objects_json, "array<map<string, string>>")
    )
    return parsed.selectExpr(
        "kind", f"inline(concat({parent_sql}, coalesce({children_sql}, array())))"
    )


def profile_response_fields(valid_responses: DataFrame) -> DataFrame:
    """Count non-null values per kind and JSON field in well-formed responses.

    ``status`` is ``filled`` or ``never_filled`` for declared fields, and ``undeclared`` otherwise.
    """
    json_values = valid_responses.selectExpr("kind", "kind AS path", "body AS json")
    for _ in range(max(path.count(".") for path in _DECLARED_FIELD_TYPES)):
        json_values = _flatten_one_level(json_values)
    path_counts = json_values.groupBy("kind", "path").agg(
        F.count("*").alias("occurrences")
    )
    # Replace each kind's root row with a zero-count row for each of its declared fields.
    is_root = F.col("path") == F.col("kind")
    paths = F.when(is_root, F.lit(list(_DECLARED_FIELD_TYPES))).otherwise(
        F.array("path")
    )
    occurrences = F.when(is_root, 0).otherwise(F.col("occurrences"))
    status = (
        F.when(~_is_declared_as(DataType), "undeclared")
        .when(F.col("occurrences") > 0, "filled")
        .otherwise("never_filled")
    )
    return (
        path_counts.select(
            "kind", F.explode(paths).alias("path"), occurrences.alias("occurrences")
        )
        .where("startswith(path, kind || '.')")
        .groupBy("kind", "path")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("status", status)
        .selectExpr(
            "kind",
            "substring(path, length(kind) + 2) AS field",
            "occurrences",
            "status",
        )
    )
