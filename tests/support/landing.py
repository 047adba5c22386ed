"""Helpers for building small landing directories. All names and people are fictional."""

import json
import uuid
from collections import defaultdict
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from stagewarden.sources.schemas import ENVELOPE_SCHEMA, RESPONSE_KINDS, TABLE_SCHEMAS

GIT_STATES = {
    "Committed": {"conflict_type": "None"},
    "Uncommitted": {"workspace_change": "Modified", "conflict_type": "None"},
    "New": {"workspace_change": "Added"},
    "Incoming": {"remote_change": "Added"},
    "Conflict": {"workspace_change": "Modified", "remote_change": "Modified"},
}


def utc(iso_string):
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def create_df(spark, ddl, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = DataType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir, tables):
    """Append one file to each table that has rows or does not exist yet; return the root path."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if tables.get(name) or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            # Write, then rename atomically so a running stream never reads a partial file.
            pq.write_table(arrow_table, table_dir / "_arriving")
            (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def _camel_case(value):
    if isinstance(value, list):
        return [_camel_case(entry) for entry in value]
    if isinstance(value, dict):
        names = (name[0] + name.title().replace("_", "")[1:] for name in value)
        return dict(zip(names, map(_camel_case, value.values())))
    return value


def to_raw_responses(tables):
    """Serialize typed responses back to raw responses with JSON bodies."""
    raw_responses = []
    for kind in RESPONSE_KINDS:
        for row in tables[kind.table]:
            body = {
                name.replace("entries", "value"): row.get(name)
                for name in kind.body.names
            }
            request = {
                name: row[name]
                for name in (*ENVELOPE_SCHEMA.names, *kind.request_columns)
            }
            body_json = json.dumps(
                _camel_case(body), indent=row["response_id"] % 2 or None
            )
            raw_responses.append({**request, "kind": kind.name, "body": body_json})
    return raw_responses


@dataclass
class Deployment:
    items: str
    stage: str
    at: str
    status: str = "Succeeded"
    step_status: str = "Succeeded"
    by: str | None = "u1"


class ScanFixtureBuilder:
    """Builds the manifests and API responses for test scans."""

    def __init__(self):
        self.tables = defaultdict(list)
        self._response_ids = count(1)

    def scan(
        self,
        scan_id,
        triplet,
        as_of,
        dev=None,
        test="",
        prod="",
        deployments=(),
        commits=None,
        finished=True,
        failing=(),
        stage_names=("Dev", "Test", "Prod"),
    ):
        """Add a scan. ``dev`` maps item names to Git states; ``commits`` maps them to dates."""
        scan_time = utc(as_of)
        scan_keys = {"scan_id": scan_id, "triplet_name": triplet}
        landed_at = scan_time + timedelta(minutes=5) if finished else None
        self.tables["scan_runs"].append(
            {**scan_keys, "as_of": scan_time, "landed_at": landed_at}
        )
        self._last_scan = {"fetched_at": scan_time, **scan_keys}

        def add_response(table, **columns):
            self.respond(table, http_status=401 if table in failing else 200, **columns)

        changes = [
            {
                "item_metadata": {"display_name": name, "item_type": "Report"},
                **GIT_STATES[state],
            }
            for name, state in (dev or {}).items()
        ]
        add_response("git_status_pages", workspace_id="w-Dev", changes=changes)
        for stage, names in (("Test", test), ("Prod", prod)):
            items = [
                {"id": stage + n, "display_name": n, "type": "Report"}
                for n in names.split()
            ]
            add_response(
                "item_pages", workspace_id=f"w-{stage}", stage=stage, entries=items
            )
        role_assignment = {"principal": {"id": "u1", "user_principal_name": "ann"}}
        add_response("role_pages", stage="Dev", entries=[role_assignment])
        stages = zip(("Dev", "Test", "Prod"), stage_names)
        add_response(
            "stage_lists",
            stages=[{"id": key, "display_name": name} for key, name in stages],
        )
        add_response(
            "operation_pages",
            entries=[_operation(deployment) for deployment in deployments],
        )
        for deployment in deployments:
            steps = [
                {
                    "status": deployment.step_status,
                    "source_and_target": _step_item(name),
                }
                for name in deployment.items.split()
            ]
            operation_id = _operation(deployment)["id"]
            add_response(
                "operation_details",
                operation_id=operation_id,
                execution_plan={"steps": steps},
            )
        commits = commits or {}
        entries = [
            {"commit_id": name, "author": {"date": date}}
            for name, date in commits.items()
        ]
        add_response("commit_pages", entries=entries)
        for name in commits:
            add_response(
                "commit_changes",
                commit_id=name,
                changes=[{"item": {"path": f"/{name}.R/x"}}],
            )
        return self

    def respond(self, table, http_status=200, **columns):
        """Append a response to the last scan."""
        envelope = {"response_id": next(self._response_ids), **self._last_scan}
        self.tables[table].append({**envelope, "http_status": http_status, **columns})
        return self

    def commit(self, commit_id, date, *paths, email=None, comment=None):
        """Add a commit and its changed paths to the last scan."""
        entry = {"commit_id": commit_id, "author": {"date": date, "email": email}}
        self.respond("commit_pages", entries=[{**entry, "comment": comment}])
        changes = [{"item": {"path": path}} for path in paths]
        return self.respond("commit_changes", commit_id=commit_id, changes=changes)

    def land(self, data_dir):
        """Write the scans that were added since the last call."""
        tables, self.tables = self.tables, defaultdict(list)
        return write_tables(data_dir, tables)


def _step_item(name):
    return {"source_item_display_name": name, "item_type": "Report"}


def _operation(deployment):
    return {
        "id": f"{deployment.items} to {deployment.stage} at {deployment.at}",
        "status": deployment.status,
        "execution_start_time": deployment.at,
        "execution_end_time": deployment.at,
        "source_stage_id": "Test" if deployment.stage == "Prod" else "Dev",
        "target_stage_id": deployment.stage,
        "performed_by": {"id": deployment.by},
    }
