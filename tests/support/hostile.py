"""Random adversarial tables that satisfy the key constraints but no other data quality rules.

Values are drawn from small pools, so ties, duplicates and boundary timestamps are common. Any
array, element or field may be null. All data, including the corrupted JSON, is synthetic.
"""

import random
from collections import defaultdict
from datetime import timedelta, timezone
from itertools import count

from pyspark.sql.types import ArrayType, BooleanType, StructType, TimestampType

from stagewarden.sources.schemas import (
    INVENTORY_SCHEMA,
    RESPONSE_KINDS,
    VIOLATIONS_SCHEMA,
)
from tests.support.landing import to_raw_responses, utc

# The lookback windows of these scans span a daylight saving time transition.
SCAN_TIMES = [
    utc("2026-03-20") + timedelta(hours=hours) for hours in (0, 23.5, 24, 96, 240, 720)
]
EVENT_TIMES = [
    scan_time - timedelta(days=days, microseconds=micros)
    for scan_time in SCAN_TIMES
    for days, micros in (
        (-1, 0),
        (0, 0),
        (0.00625, 0),
        (7, 0),
        (23, 0),
        (30, 0),
        (30, 1),
    )
]
MALFORMED_TIMESTAMPS = ["", "n/a", "2026-02-30", "T08:15:00", "2026-03-01 ", "9" * 20]
MALFORMED_TIMESTAMPS += [
    "0",
    "0001-01-01T00:00:00",
    "1969-12-31T23:30:00Z",
    "9999-12-31T23:59:59Z",
]

ITEM_NAMES = [
    "Sales",
    " SALES",
    "sales\t",
    "\xa0Sales\x1f",
    "sale",
    "Übersicht",
    "在庫",
    "😀",
    "～",
]
ITEM_NAMES += [
    "",
    " ",
    "Plan v3.1",
    "Plan v3",
    "Costs",
    "Cost",
    "Stock",
    "Risk",
    "x" * 300,
]
CHANGE_TYPES = ["Added", "Modified", "Deleted", "", "", "", ""]
ITEM_TYPES = [
    "Report",
    "Notebook",
    "SynapseNotebook",
    "SynapseJobSynapse",
    "Synapse",
    "",
]
USER_NAMES = ["ann@example.org", "ANN@example.org", "bob@example.org", "Unknown", ""]
USER_IDS = ["u1", "u2", "u3", "U1", ""]
STAGE_IDS = ["s0", "s1", "s2", "s1", "s2", ""]
OPERATION_IDS = [f"o{number}" for number in range(11)] + [""]
COMMIT_IDS = [f"c{number}" for number in range(7)] + [""]
TRIPLETS = [f"team-{number}" for number in range(24)] + ["TEAM-1", ""] * 3

# Value pools keyed by field path suffix; the first match is used.
FIELD_VALUE_POOLS = {
    "principal.id": USER_IDS,
    "performed_by.id": USER_IDS,
    "principal.display_name": USER_NAMES,
    "stages.id": STAGE_IDS,
    "stages.display_name": [
        "Dev",
        "Test",
        "Prod",
        "Test",
        "Prod",
        "Production",
        "Unknown",
        "",
    ],
    "operation_pages.entries.id": OPERATION_IDS,
    "stage_id": STAGE_IDS,
    "commit_id": COMMIT_IDS,
    "id": [f"i{number}" for number in range(60)] + [""],
    "display_name": ITEM_NAMES,
    "object_name": ITEM_NAMES,
    "triplet_name": TRIPLETS,
    "user_principal_name": USER_NAMES,
    "modified_by": USER_NAMES,
    "email": USER_NAMES,
    "conflict_type": ["None"] * 6 + ["", "none"],
    "_change": CHANGE_TYPES,
    "violation_type": [
        "UNSYNCED",
        "ORPHANED_OBJECT",
        "UNCOMMITTED_PROMOTION",
        "unsynced",
        "",
    ],
    "type": ITEM_TYPES,
    "status": ["Succeeded"] * 5 + ["Failed", "Failed", "Running", "succeeded"],
    "comment": [
        "OPS-1: Fix",
        "A1-22: é\nmore",
        "OPS-1: \xa0x",
        "ops-1: x",
        "",
        "😀" * 201,
    ],
    "path": [f"/{name}.Report/a" for name in ITEM_NAMES]
    + ["/", "", "//Risk//a", "/.config", "Stock"],
    "workspace": ["Dev", "Test", "Prod", "prod"],
    "sync_state": ["Synced", "Unsynced", "synced"],
    "": ["a", "b", ""],
}

REQUESTS = {
    "git_status_pages": [{"workspace_id": "w"}],
    "item_pages": [
        {"workspace_id": "w", "stage": stage} for stage in ("Test", "Prod", "prod")
    ],
    "role_pages": [{"stage": stage} for stage in ("Sandbox", "Prod", "Test", "Dev")],
    "operation_details": [{"operation_id": key} for key in OPERATION_IDS],
    "commit_changes": [{"commit_id": key} for key in COMMIT_IDS],
}


def _random_timestamp_string(rng):
    event_time = rng.choice(EVENT_TIMES)
    candidates = [
        event_time.isoformat().replace("+00:00", "Z"),
        event_time.strftime("%Y-%m-%d %H:%M:%S.%f999"),
        event_time.astimezone(timezone(timedelta(minutes=-210))).isoformat(),
        event_time.strftime("%Y%m%dT%H%M%SZ"),
        event_time.strftime("%Y-%m-%d"),
        str(int(event_time.timestamp())),
        str(int(event_time.timestamp() * 1000)),
        rng.choice(MALFORMED_TIMESTAMPS),
    ]
    return rng.choice(candidates)


def _random_value(rng, data_type, path):
    if rng.random() < 0.05:
        return None
    if isinstance(data_type, StructType):
        return _random_record(rng, data_type, path)
    if isinstance(data_type, ArrayType):
        length = rng.choice([0, 2, 4, 6, 6, 9, 12])
        elements = [
            _random_value(rng, data_type.elementType, path) for _ in range(length)
        ]
        return elements + elements[: rng.randrange(2)]
    if isinstance(data_type, BooleanType):
        return rng.random() < 0.5
    if isinstance(data_type, TimestampType):
        return rng.choice(EVENT_TIMES)
    if path.endswith(("_time", ".date")):
        return _random_timestamp_string(rng)
    return rng.choice(
        next(
            pool for suffix, pool in FIELD_VALUE_POOLS.items() if path.endswith(suffix)
        )
    )


def _random_record(rng, schema, path):
    return {
        field.name: _random_value(rng, field.dataType, f"{path}.{field.name}")
        for field in schema
    }


def _corrupt(response):
    body = response["body"]
    schema_mismatch = '{"value": 1, "changes": [1], "stages": {}, "executionPlan": []}'
    corrupt_bodies = [
        body[:-1],
        body + "}",
        f"[{body}]",
        None,
        "",
        "<html>",
        schema_mismatch,
    ]
    choice = random.Random(response["response_id"]).randrange(250)
    if choice == len(corrupt_bodies):
        return {**response, "kind": "Items"}
    return (
        {**response, "body": corrupt_bodies[choice]}
        if choice < len(corrupt_bodies)
        else response
    )


def generate_adversarial_tables(seed, num_scans=110):
    """Generate rows for every input table. Two scans have responses but no manifest."""
    rng = random.Random(seed)
    tables = defaultdict(list)
    response_ids = count(-50)
    cached_bodies = {}
    for scan_id in range(-2, num_scans):
        triplet = rng.choice(TRIPLETS)
        as_of = rng.choice(SCAN_TIMES)
        if scan_id >= 0:
            landed_at = as_of if rng.random() < 0.9 else None
            manifest = {"triplet_name": triplet, "as_of": as_of, "landed_at": landed_at}
            tables["scan_runs"].append({"scan_id": scan_id, **manifest})
        for kind in RESPONSE_KINDS:
            for request in REQUESTS.get(kind.table, [{}]):
                for page in range(rng.choices([0, 1, 2], [1, 40, 15])[0]):
                    cache_key = (triplet, kind.table, *request.values(), page)
                    if cache_key not in cached_bodies or rng.random() < 0.6:
                        cached_bodies[cache_key] = _random_record(
                            rng, kind.body, kind.table
                        )
                    response = {
                        "response_id": next(response_ids),
                        "scan_id": scan_id,
                        "triplet_name": (
                            triplet if rng.random() < 0.97 else "zz-mislabelled"
                        ),
                        "fetched_at": as_of
                        + timedelta(minutes=rng.choice([0, 10, 30, 40, 41])),
                        "http_status": rng.choices(
                            [200, None, 401, 429], [150, 1, 1, 1]
                        )[0],
                        **request,
                        **cached_bodies[cache_key],
                    }
                    tables[kind.table] += [response] * rng.choice([1, 1, 1, 2])
    for name, schema, num_rows in (
        ("inventory", INVENTORY_SCHEMA, 500),
        ("violations", VIOLATIONS_SCHEMA, 250),
    ):
        rows = [_random_record(rng, schema, name) for _ in range(num_rows)]
        tables[name] = rows + rows[:30]
    tables["raw_responses"] = [
        _corrupt(response) for response in to_raw_responses(tables)
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
