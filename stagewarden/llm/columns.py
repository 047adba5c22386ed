"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Size of the bitmap returned by ``bitmap_construct_agg``.
BITMAP_BYTES = 4096
BITMAP_BITS = 8 * BITMAP_BYTES


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias("row")


def is_bit_set(bitmap: Column, bit: Column) -> Column:
    """Check whether ``bit`` is set in a ``bitmap_construct_agg`` bitmap; null for a null bitmap."""
    byte = F.conv(
        F.hex(F.substring(bitmap, F.shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    )
    return F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal of any size, sending the value to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
