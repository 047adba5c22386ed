"""Helpers for operators that define their expressions in SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagewarden.vocabulary import DOWNSTREAM_STAGES, PROD, TEST


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def stage_struct_sql(template: str) -> str:
    """Build SQL for a struct with Test and Prod fields, rendering ``template`` per ``{stage}``."""
    fields = (
        f"{template.format(stage=stage)} AS {stage}" for stage in DOWNSTREAM_STAGES
    )
    return f"struct({', '.join(fields)})"


def get_stage_field(struct_col: str) -> Column:
    """Return the field of a :func:`stage_struct_sql` struct that matches the row's ``stage``."""
    return F.expr(f"if(stage = '{PROD}', {struct_col}.{PROD}, {struct_col}.{TEST})")
