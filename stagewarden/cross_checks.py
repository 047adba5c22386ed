"""DuckDB reference implementations of the queries, used to validate the Spark results.

Each ``<name>.sql`` file lives next to the code for query ``<name>`` and is written for clarity, not
for scale. It references input tables by name and other statements as ``@name``. The macros below
are invoked as ``$macro(column)``. Timestamps are returned in UTC without a time zone.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_WHITE_SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"

MACROS = {
    "utc": "make_timestamp(epoch_us(#))",
    "hours": "(epoch_us(#) / 3600000000)",
    "name_key": (
        f"coalesce(regexp_replace(lower(#), '^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+$', '', 'g'), '')"
    ),
    "time_text": rf"""CASE
      WHEN regexp_full_match(#, '\d+') THEN make_timestamp(CASE
        WHEN try_cast(# AS BIGINT) <= 10000000000 THEN try_cast(# AS BIGINT) * 1000000
        WHEN try_cast(# AS BIGINT) < 253402300800000 THEN try_cast(# AS BIGINT) * 1000 END)
      WHEN regexp_full_match(#, '\d{{8}}T\d{{6}}Z') THEN try_strptime(#, '%Y%m%dT%H%M%SZ')
      WHEN regexp_full_match(#, '\d{{4}}-\d\d-\d\d([T ]{_TIME_PATTERN})?')
        THEN try_cast(regexp_replace(#, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(CASE
          WHEN regexp_matches(#, '[+-]\d\d:\d\d$') THEN if(#[-6] = '-', -1, 1)
            * (60 * try_cast(#[-5:-4] AS INT) + try_cast(#[-2:] AS INT))
          ELSE 0 END)
    END""",
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_cross_check(name: str) -> bool:
    """Return whether the query has an exact SQL reference implementation."""
    return name in _find_sql_files()


def cross_check_sql(name: str) -> str:
    """Build self-contained SQL for ``name``, with dependencies as CTEs and macros expanded."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            body = _find_sql_files()[cte_name].read_text(encoding="utf-8")
            for dependency in re.findall(r"@(\w+)", body):
                add_cte(dependency)
            ctes[cte_name] = body

    add_cte(name)
    cte_sql = ",\n".join(
        f"@{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    sql = re.sub(r"@(\w+)", r"q_\1", f"WITH {cte_sql}\nSELECT * FROM @{name}")
    return re.sub(
        r"\$(\w+)\(([^()]+)\)", lambda m: MACROS[m[1]].replace("#", m[2]), sql
    )
