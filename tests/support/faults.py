"""Fault injection helpers for testing job failures."""

import os
from pathlib import Path

import pytest


def corrupt_files(files):
    """Zero-fill files, preserving size and timestamps so the corruption is only detectable on read."""
    for file in map(Path, files):
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def list_response_files(data_dir, table_pattern="*"):
    """Return the Parquet files of the landed response tables whose names match a glob pattern."""
    files = Path(data_dir).glob(f"{table_pattern}.parquet/*.parquet")
    return {file for file in files if file.parent.name != "scan_runs.parquet"}
