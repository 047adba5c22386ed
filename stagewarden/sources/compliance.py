"""Readers for the two input tables of the compliance dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType

from stagewarden.sources.schemas import TABLE_SCHEMAS


def read_compliance_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``inventory`` or ``violations`` and conform it to its declared schema.

    A missing column raises ``ValueError``, since reading it as null would silently produce wrong
    metrics. Timestamps without a time zone are interpreted as UTC.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    schema = TABLE_SCHEMAS[name]
    actual_types = {field.name: field.dataType for field in df.schema}
    if missing := [column for column in schema.names if column not in actual_types]:
        raise ValueError(
            f"{name} in {data_dir} lacks the columns {', '.join(missing)}."
        )

    def build_cast_expr(column: str, sql_type: str) -> str:
        is_timestamp_ntz = isinstance(actual_types[column], TimestampNTZType)
        value = f"string({column}) || 'Z'" if is_timestamp_ntz else column
        return f"CAST({value} AS {sql_type}) AS {column}"

    return df.selectExpr(
        *(build_cast_expr(f.name, f.dataType.simpleString()) for f in schema)
    )


def read_compliance_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``inventory`` and ``violations`` tables."""
    return (
        read_compliance_table(spark, data_dir, "inventory"),
        read_compliance_table(spark, data_dir, "violations"),
    )
