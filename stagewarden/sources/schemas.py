"""Declared schemas of every input table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def records(**fields: DataType) -> ArrayType:
    """Build an array-of-structs type with the given nullable fields."""
    return ArrayType(record(**fields))


HTTP_OK = 200

# The leading columns shared by all response tables. A null status indicates a timeout.
ENVELOPE_SCHEMA = record(
    response_id=LongType(),
    scan_id=LongType(),
    triplet_name=TEXT,
    fetched_at=TIME,
    http_status=IntegerType(),
)


@dataclass(frozen=True)
class ResponseKind:
    """A kind of service response and the typed table that stores it."""

    name: str
    table: str
    request_columns: tuple[str, ...]
    list_path: str
    body: StructType

    @property
    def schema(self) -> StructType:
        request_fields = [StructField(name, TEXT) for name in self.request_columns]
        return StructType([*ENVELOPE_SCHEMA, *request_fields, *self.body])


RESPONSE_KINDS = (
    ResponseKind(
        name="git_status",
        table="git_status_pages",
        request_columns=("workspace_id",),
        list_path="changes",
        body=record(
            workspace_head=TEXT,
            remote_commit_hash=TEXT,
            changes=records(
                item_metadata=record(
                    item_identifier=record(object_id=TEXT),
                    display_name=TEXT,
                    item_type=TEXT,
                ),
                workspace_change=TEXT,
                remote_change=TEXT,
                conflict_type=TEXT,
                modified_date_time=TEXT,
                modified_by=TEXT,
            ),
        ),
    ),
    ResponseKind(
        name="items",
        table="item_pages",
        request_columns=("workspace_id", "stage"),
        list_path="entries",
        body=record(
            entries=records(
                id=TEXT,
                display_name=TEXT,
                type=TEXT,
                modified_date_time=TEXT,
                modified_by=TEXT,
            )
        ),
    ),
    ResponseKind(
        name="role_assignments",
        table="role_pages",
        request_columns=("stage",),
        list_path="entries",
        body=record(
            entries=records(
                principal=record(id=TEXT, user_principal_name=TEXT, display_name=TEXT)
            )
        ),
    ),
    ResponseKind(
        name="stages",
        table="stage_lists",
        request_columns=(),
        list_path="stages",
        body=record(stages=records(id=TEXT, display_name=TEXT)),
    ),
    ResponseKind(
        name="operations",
        table="operation_pages",
        request_columns=(),
        list_path="entries",
        body=record(
            entries=records(
                id=TEXT,
                type=TEXT,
                status=TEXT,
                execution_start_time=TEXT,
                execution_end_time=TEXT,
                source_stage_id=TEXT,
                target_stage_id=TEXT,
                performed_by=record(id=TEXT),
            )
        ),
    ),
    ResponseKind(
        name="operation_detail",
        table="operation_details",
        request_columns=("operation_id",),
        list_path="execution_plan.steps",
        body=record(
            execution_plan=record(
                steps=records(
                    status=TEXT,
                    pre_deployment_diff_state=TEXT,
                    source_and_target=record(
                        source_item_id=TEXT,
                        source_item_display_name=TEXT,
                        item_type=TEXT,
                    ),
                )
            )
        ),
    ),
    ResponseKind(
        name="commits",
        table="commit_pages",
        request_columns=(),
        list_path="entries",
        body=record(
            entries=records(
                commit_id=TEXT, author=record(email=TEXT, date=TEXT), comment=TEXT
            )
        ),
    ),
    ResponseKind(
        name="commit_changes",
        table="commit_changes",
        request_columns=("commit_id",),
        list_path="changes",
        body=record(changes=records(item=record(path=TEXT))),
    ),
)

SCAN_RUNS_SCHEMA = record(
    scan_id=LongType(), triplet_name=TEXT, as_of=TIME, landed_at=TIME
)

RAW_RESPONSES_SCHEMA = StructType(
    [
        *ENVELOPE_SCHEMA,
        *record(
            kind=TEXT,
            workspace_id=TEXT,
            stage=TEXT,
            operation_id=TEXT,
            commit_id=TEXT,
            body=TEXT,
        ),
    ]
)

INVENTORY_SCHEMA = record(
    triplet_name=TEXT,
    workspace=TEXT,
    object_type=TEXT,
    object_name=TEXT,
    sync_state=TEXT,
    exists_in_dev=FLAG,
    exists_in_test=FLAG,
    exists_in_prod=FLAG,
    exists_in_git=FLAG,
    last_modified=TIME,
)

VIOLATIONS_SCHEMA = record(
    triplet_name=TEXT,
    workspace=TEXT,
    object_type=TEXT,
    object_name=TEXT,
    violation_type=TEXT,
    sync_state=TEXT,
    detected_at=TIME,
)

TABLE_SCHEMAS = {
    "scan_runs": SCAN_RUNS_SCHEMA,
    **{kind.table: kind.schema for kind in RESPONSE_KINDS},
    "raw_responses": RAW_RESPONSES_SCHEMA,
    "inventory": INVENTORY_SCHEMA,
    "violations": VIOLATIONS_SCHEMA,
}
