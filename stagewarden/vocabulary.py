"""Shared constants and defaults for the audit."""

# Workspace stages, in promotion order.
DEV, TEST, PROD = "Dev", "Test", "Prod"
STAGES = (DEV, TEST, PROD)
DOWNSTREAM_STAGES = (TEST, PROD)

# Placeholder for a stage, Git state or user that could not be determined.
UNKNOWN = "Unknown"

# States of a Dev item relative to its Git branch.
COMMITTED = "Committed"
UNCOMMITTED = "Uncommitted"
NOT_IN_WORKSPACE = "NotInWorkspace"
CONFLICT = "Conflict"

# Terminal statuses of a deployment or deployment step.
SUCCEEDED, FAILED = "Succeeded", "Failed"

# Finding severity levels, from highest to lowest.
CRITICAL = "CRITICAL"
HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"
NONE = "NONE"
SEVERITIES = (CRITICAL, HIGH, MEDIUM, LOW, NONE)

# Violation types and sync states in the dashboard files.
UNSYNCED = "UNSYNCED"
ORPHANED_OBJECT = "ORPHANED_OBJECT"
UNCOMMITTED_PROMOTION = "UNCOMMITTED_PROMOTION"
VIOLATION_TYPES = (UNSYNCED, ORPHANED_OBJECT, UNCOMMITTED_PROMOTION)
IN_SYNC, OUT_OF_SYNC = "Synced", "Unsynced"

# Lookback window for deployments and commits, relative to the scan time.
LOOKBACK_DAYS = 30

# Item IDs differ between workspaces, so items are keyed by normalised name. The key is scoped to
# one scan for rule evaluation, and to the triplet for anything that spans scans.
SCAN_ITEM_KEY = ("scan_id", "name_key")
TRIPLET_ITEM_KEY = ("triplet_name", "name_key")
