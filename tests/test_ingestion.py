"""Test ingestion of raw JSON into typed tables and findings. The malformed documents are synthetic."""

import json
import os
from collections import Counter

from stagewarden.jobs.ingestion import ingest_raw_responses, scan_raw_responses
from stagewarden.plans.scanning.queries import detect_violations, response_field_profile
from tests.support.faults import corrupt_files, list_response_files
from tests.support.landing import (
    ScanFixtureBuilder,
    to_raw_responses,
    utc,
    write_tables,
)
from tests.support.results import expected_rows, list_part_files, collect_sorted_tuples

# Commit list response bodies mapped to their expected entry count, or None if malformed.
BODIES = {
    "{}": 0,
    '{"value": null}': 0,
    ' \n{"extra": [1], "value": [null, {}]}\r\n': 2,
    '{"value": [{"author": {"date": 1777624200}, "comment": "\\u00e9\\n"}]}': 1,
    '{"_corrupt": "x", "_seal": {"a": 1}, "Value": [{}]}': 0,
    None: None,
    "": None,
    "null": None,
    '"text"': None,
    "[]": None,
    '[{"value": []}]': None,
    '{"value": [{}': None,
    '{"value": []} trailing': None,
    '{"value": []}{}': None,
    '{"value": []},{}': None,
    '{"value": []},{"_seal": "0"}]}': None,
    "{'value': []}": None,
    '{"value": [], "n": NaN}': None,
    '{"value": ""}': None,
    '{"value": {}}': None,
    '{"value": [7]}': None,
    '{"value": [{"author": "ann"}]}': None,
    '{"value": [{}, {"author": []}]}': None,
    '{"value": ' + "[" * 5000: None,
}


def read_output_table(spark, output_dir, table):
    return spark.read.parquet(f"{output_dir}/{table}").drop("batch")


def test_accepts_only_single_json_objects_matching_schema(spark, tmp_path, output_dir):
    envelope = {"scan_id": 1, "triplet_name": "a", "fetched_at": utc("2026-05-01")}
    responses = [
        {
            "response_id": response_id,
            **envelope,
            "http_status": 200,
            "kind": "commits",
            "body": body,
        }
        for response_id, body in enumerate(BODIES)
    ]
    data_dir = write_tables(tmp_path, {"raw_responses": responses})
    receipts_df = ingest_raw_responses(spark, data_dir, output_dir)
    assert collect_sorted_tuples(
        receipts_df, "response_id", "verdict", "entry_count"
    ) == [
        (response_id, "malformed" if entry_count is None else "accepted", entry_count)
        for response_id, entry_count in enumerate(BODIES.values())
    ]
    quarantined = {
        body
        for (body,) in collect_sorted_tuples(
            read_output_table(spark, output_dir, "quarantine"), "body"
        )
    }
    assert quarantined == {
        body for body, entry_count in BODIES.items() if entry_count is None
    }
    commit = (
        read_output_table(spark, output_dir, "commit_pages")
        .where("response_id = 3")
        .first()
        .entries[0]
    )
    assert (commit.author.date, commit.comment) == ("1777624200", "é\n")


def test_number_in_string_field_is_preserved_verbatim(spark, tmp_path, output_dir):
    numbers = [
        "12345678.5",
        "1.50",
        "-0.0",
        "1e3",
        "2.5E-7",
        "123456789012345678901234567890",
    ]
    escaped_string = r'"\\\": 1.50, \\"'
    values = [*numbers, escaped_string, "01.5", "1.", "1.5.5", "1.5, 2.5: 1"]
    padding = '"x": [' + '"a", 1, ' * 20_000 + "0.10]"
    envelope = {
        "scan_id": 1,
        "triplet_name": "a",
        "http_status": 200,
        "kind": "commits",
    }
    responses = [
        {
            "response_id": response_id,
            **envelope,
            "body": f'{{{padding}, "value": [{{"comment": {value} }}]}}',
        }
        for response_id, value in enumerate(values)
    ]
    ingest_raw_responses(
        spark, write_tables(tmp_path, {"raw_responses": responses}), output_dir
    )
    pages = (
        read_output_table(spark, output_dir, "commit_pages")
        .sort("response_id")
        .collect()
    )
    assert [page.entries[0].comment for page in pages] == [
        *numbers,
        json.loads(escaped_string),
    ]


def test_incremental_run_audits_only_scans_with_new_responses(
    spark, tmp_path, output_dir
):
    def run_audit(responses):
        data_dir = write_tables(tmp_path, {"raw_responses": responses})
        return collect_sorted_tuples(
            scan_raw_responses(spark, data_dir, output_dir), "scan_id", "severity"
        )

    builder = (
        ScanFixtureBuilder()
        .scan(1, "a", "2026-05-01", test="costs")
        .scan(2, "b", "2026-05-01", prod="x")
    )
    *initial_responses, late_commit_list = to_raw_responses(builder.tables)
    assert run_audit(initial_responses) == [(1, "MEDIUM")]
    files_before = list_part_files(f"{output_dir}/findings") | list_part_files(
        f"{output_dir}/item_pages"
    )
    assert run_audit([late_commit_list]) == [(1, "MEDIUM"), (2, "CRITICAL")]
    files_after = list_part_files(f"{output_dir}/findings") | list_part_files(
        f"{output_dir}/item_pages"
    )
    assert files_before < files_after and len(files_after - files_before) == 1


def test_incremental_run_skips_processed_files_and_ingests_late_files(
    spark, tmp_path, output_dir
):
    first, *others = responses = to_raw_responses(
        ScanFixtureBuilder().scan(1, "a", "2026-05-01").tables
    )
    data_dir = write_tables(tmp_path, {"raw_responses": others})
    ingest_raw_responses(spark, data_dir, output_dir)
    processed_files = list_response_files(data_dir)
    corrupt_files(processed_files)

    write_tables(tmp_path, {"raw_responses": [first, others[0]]})
    (late_file,) = list_response_files(data_dir) - processed_files
    os.utime(late_file, (1, 1))
    for _ in range(2):
        receipts_df = ingest_raw_responses(spark, data_dir, output_dir)
        assert collect_sorted_tuples(receipts_df, "response_id") == sorted(
            (r["response_id"],) for r in responses
        )
        corrupt_files([late_file])


def test_json_lines_file_is_reread_only_after_it_grows(spark, tmp_path, output_dir):
    def ingest_and_count():
        receipts_df = ingest_raw_responses(
            spark, str(input_file.parent), output_dir, json_lines=True
        )
        return (
            receipts_df.count(),
            read_output_table(spark, output_dir, "unreadable_lines").count(),
        )

    responses = to_raw_responses(ScanFixtureBuilder().scan(1, "a", "2026-05-01").tables)
    lines = [
        json.dumps(response, default=lambda timestamp: timestamp.isoformat())
        for response in responses
    ]
    input_file = tmp_path / "landed" / "100% [may]+{1}.jsonl"
    input_file.parent.mkdir()
    assert ingest_raw_responses(
        spark, str(input_file.parent), output_dir, json_lines=True
    ).isEmpty()
    input_file.write_text("\n".join(["cut off", *lines[:2]]))
    assert ingest_and_count() == (2, 1)
    input_file.write_text("\n".join(["cut off", *lines]))
    assert ingest_and_count() == (len(lines), 1)
    corrupt_files([input_file])
    assert ingest_and_count() == (len(lines), 1)


def test_field_profile_counts_all_non_null_values(spark, hostile, hostile_dir):
    def iter_field_paths(value, prefix=""):
        for entry in value if isinstance(value, list) else [value]:
            for name, field_value in entry.items() if isinstance(entry, dict) else ():
                if field_value is not None:
                    yield prefix + name
                    yield from iter_field_paths(field_value, f"{prefix}{name}.")

    bodies = {row["response_id"]: row["body"] for row in hostile["raw_responses"]}
    expected = Counter(
        (receipt["kind"], path)
        for receipt in expected_rows("ingest_raw_responses", hostile_dir)
        if receipt["verdict"] == "accepted"
        for path in iter_field_paths(json.loads(bodies[receipt["response_id"]]))
    )
    profile = collect_sorted_tuples(response_field_profile(spark, hostile_dir))
    assert profile == sorted(
        (*field, count, "filled") for field, count in expected.items()
    )


def test_field_profile_reports_renamed_field(spark, tmp_path):
    body = '{"stages": [{"id": "s1", "name": "Dev"}, {"id": "s2", "name": {"en": "Test"}}]}'
    response = {"response_id": 1, "http_status": 200, "kind": "stages", "body": body}
    data_dir = write_tables(tmp_path, {"raw_responses": [response, response]})
    assert collect_sorted_tuples(response_field_profile(spark, data_dir)) == [
        ("stages", "stages", 1, "filled"),
        ("stages", "stages.displayName", 0, "never_filled"),
        ("stages", "stages.id", 2, "filled"),
        ("stages", "stages.name", 2, "undeclared"),
    ]
