"""String expressions for normalizing and parsing names, item types and repository paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A word that some services include in item types and others omit.
LEGACY_TYPE_WORD = "Synapse"


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. The services use both for "not set"."""
    return F.nullif(text, F.lit(""))


def name_key(name: Column | str) -> Column:
    """Return the join key that identifies an item across workspaces: its trimmed, lowercased name.

    A null name maps to the empty string.
    """
    return F.coalesce(F.lower(F.btrim(name, F.lit(WHITE_SPACE))), F.lit(""))


def normalize_item_type(item_type: Column | str) -> Column:
    """Normalize an item type to the spelling used in item lists; null maps to the empty string."""
    return F.coalesce(F.replace(item_type, F.lit(LEGACY_TYPE_WORD)), F.lit(""))


def path_to_item(path: Column | str) -> Column:
    """Extract the item name from a repository path: the top-level directory up to the first dot."""
    return F.regexp_extract(path, "^/*([^/.]*)", 1)


def has_path_segment(path: Column | str) -> Column:
    """Check whether a path contains anything other than slashes."""
    return F.replace(path, F.lit("/")) != ""


def follows_ticket_convention(message: Column | str) -> Column:
    """Whether a commit message starts like ``OPS-12: Fix totals``. Null does not."""
    pattern = f"^[A-Z][A-Z0-9]*-[0-9]+: [^{WHITE_SPACE}]"
    return F.coalesce(F.regexp_like(message, F.lit(pattern)), F.lit(False))
