"""A lightweight transaction log that atomically records what a job has written."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable

from stagewarden.storage.folders import Folder

# Number of subsequent writes for which a run retains files that it wrote and then superseded.
RETENTION_WRITES = 2


class TransactionLog:
    """Versioned JSON files in ``_ledgers/<name>`` next to a table. ``state`` holds the latest.

    A table supports one writer at a time; a concurrent writer fails when it tries to commit.
    """

    def __init__(self, table: Folder):
        self.folder = table.parent / "_ledgers" / table.name
        self._versions = self.folder / "versions"
        latest_file = self._versions.last_name("*.json")
        self.state = (
            json.loads(self._versions.read_text(latest_file)) if latest_file else {}
        )
        self._retired: deque[list[Folder]] = deque()

    def record(self, **changes: object) -> None:
        state = {**self.state, **changes, "version": self.state.get("version", 0) + 1}
        self._versions.create_text(f"{state['version']:010d}.json", json.dumps(state))
        self.state = state

    def retire(self, superseded_folders: Iterable[Folder]) -> None:
        """Schedule superseded folders for deletion after ``RETENTION_WRITES`` more writes.

        This limits a stream's storage growth. Pass only folders created by the current run.
        """
        self._retired.append(list(superseded_folders))
        if len(self._retired) > RETENTION_WRITES:
            for folder in self._retired.popleft():
                folder.remove()
