"""Parsers for raw JSON responses. Invalid documents are flagged and never fail the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from stagewarden.functions.measures import null_to_zero
from stagewarden.sources.landing import QUARANTINE
from stagewarden.sources.schemas import (
    ENVELOPE_SCHEMA,
    HTTP_OK,
    RAW_RESPONSES_SCHEMA,
    RESPONSE_KINDS,
    TEXT,
    ResponseKind,
    record,
)

ACCEPTED = "accepted"
FAILED = "failed"
UNKNOWN_KIND = "unknown_kind"
MALFORMED = "malformed"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
    "timeZone": "UTC",
}
_CORRUPT_RECORD_FIELD = StructField("_corrupt", TEXT)

# From the end of the last match, skip strings, integers and punctuation and capture the next float.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,}\]])"
)


def _quote_floats(column: str) -> Column:
    """Quote JSON float literals, which Spark would reformat when reading them as strings."""
    quoted = F.regexp_replace(column, _NEXT_FLOAT_PATTERN, '$1"$2"')
    return F.when(F.col(column).rlike(r'"\s*:\s*-?\d+[.eE]'), quoted).otherwise(
        F.col(column)
    )


def read_landed_json(
    spark: SparkSession, paths: str | list[str]
) -> tuple[DataFrame, DataFrame]:
    """Read JSON Lines files and return the valid responses and the invalid lines.

    Each line is one ``raw_responses`` record. Its ``body`` may be a string or a nested object.
    """
    lines_df = spark.read.text(paths, recursiveFileLookup=True).where(
        "trim(value) != ''"
    )
    line = _quote_floats("value")
    response = F.from_json(
        line,
        StructType([*RAW_RESPONSES_SCHEMA, _CORRUPT_RECORD_FIELD]),
        _STRICT_JSON_OPTIONS,
    )
    # Expand the struct with a generator so that downstream filters do not re-parse each line.
    parsed_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
        F.inline(F.array(response)),
    )
    required = ("response_id", "scan_id", "triplet_name", "fetched_at", "kind")
    is_valid = " AND ".join(
        ["_corrupt IS NULL", *(f"{name} IS NOT NULL" for name in required)]
    )
    return (
        parsed_df.where(is_valid).select(*RAW_RESPONSES_SCHEMA.names),
        parsed_df.where(f"NOT ({is_valid})").select("file", "line"),
    )


def _to_json_field_name(column: str) -> str:
    first, *rest = column.split("_")
    return (
        "value" if column == "entries" else first + "".join(map(str.capitalize, rest))
    )


def to_json_type(data_type: DataType) -> DataType:
    """Recursively rename struct fields to the JSON field names that the services use."""
    if isinstance(data_type, ArrayType):
        return ArrayType(to_json_type(data_type.elementType))
    if isinstance(data_type, StructType):
        return record(
            **{
                _to_json_field_name(field.name): to_json_type(field.dataType)
                for field in data_type
            }
        )
    return data_type


def _parse_with_checksum(kind: ResponseKind) -> Column:
    """Parse the body wrapped in a two-element array whose second element holds its checksum.

    ``from_json`` stops after the first JSON value and ignores trailing content. The checksum is
    parsed as the second element only if the body is exactly one JSON value.
    """
    wrapped_json = F.expr(
        """concat('{"parts":[', exact_body, ',{"_seal":"', seal, '"}]}')"""
    )
    element_type = to_json_type(kind.body).add("_seal", TEXT)
    return F.from_json(
        wrapped_json,
        record(parts=ArrayType(element_type)).add(_CORRUPT_RECORD_FIELD),
        _STRICT_JSON_OPTIONS,
    )


def _extract_validated_body(kind: ResponseKind) -> Column:
    """Return the parsed body, or null if it is not a single well-formed JSON object."""
    parts = f"{kind.table}.parts"
    is_valid = f"{kind.table}._corrupt IS NULL AND get({parts}, 1)._seal = seal"
    return F.expr(f"IF({is_valid}, get({parts}, 0), NULL)")


def parse_responses(raw_df: DataFrame) -> DataFrame:
    """Add each response's ``verdict`` and, in a column named after its table, its parsed body.

    Each body is parsed once, using the schema for its response kind.
    """
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    kind_name = F.col("kind")
    body_columns = {
        kind.table: F.when(
            is_http_ok & (kind_name == kind.name), _parse_with_checksum(kind)
        )
        for kind in RESPONSE_KINDS
    }
    verdict = (
        F.when(~is_http_ok, FAILED)
        .when(~kind_name.isin([kind.name for kind in RESPONSE_KINDS]), UNKNOWN_KIND)
        .when(F.greatest(*map(F.isnotnull, body_columns)), ACCEPTED)
        .otherwise(MALFORMED)
    )
    return (
        raw_df.withColumn("seal", F.xxhash64("body").cast("string"))
        .withColumn("exact_body", _quote_floats("body"))
        .withColumns(body_columns)
        .withColumns(
            {kind.table: _extract_validated_body(kind) for kind in RESPONSE_KINDS}
        )
        .withColumn("verdict", verdict)
        .drop("seal", "exact_body")
    )


def deduplicate_and_parse(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and parse responses, keeping the raw body only for rejected ones.

    The single shuffle also range-partitions by scan, so that an audit can skip entire files.
    """
    keys = ["scan_id", "response_id"]
    parsed_df = parse_responses(raw_df.repartitionByRange(*keys).dropDuplicates(keys))
    return parsed_df.withColumn(
        "body", F.when(F.col("verdict") != ACCEPTED, F.col("body"))
    )


def split_by_kind(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Split accepted responses by kind and quarantine the rest, keyed by table name."""
    is_accepted = F.col("verdict") == ACCEPTED

    def build_typed_df(kind: ResponseKind) -> DataFrame:
        return (
            parsed_df.where(is_accepted & (F.col("kind") == kind.name))
            .withColumn("body", F.col(kind.table).dropFields("_seal").cast(kind.body))
            .select(*ENVELOPE_SCHEMA.names, *kind.request_columns, "body.*")
        )

    quarantine_df = parsed_df.where(~is_accepted).select(
        *RAW_RESPONSES_SCHEMA.names, "verdict"
    )
    return {
        **{kind.table: build_typed_df(kind) for kind in RESPONSE_KINDS},
        QUARANTINE: quarantine_df,
    }


def summarize_responses(typed_df: DataFrame, kind: ResponseKind) -> DataFrame:
    """Return one row per accepted response with its entry count."""
    return typed_df.select(
        "response_id",
        "scan_id",
        "triplet_name",
        F.lit(kind.name).alias("kind"),
        F.lit(ACCEPTED).alias("verdict"),
        null_to_zero(F.array_size(kind.list_path)).alias("entry_count"),
    )
