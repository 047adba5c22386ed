"""Registry of all queries and jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stagewarden.jobs import archiving
from stagewarden.jobs import dashboard as dashboard_jobs
from stagewarden.jobs import (
    database,
    findings_history,
    ingestion,
    logs,
    publishing,
    validation,
    worklists,
)
from stagewarden.models import anomalies, failure, profiles
from stagewarden.plans.dashboard import queries as dashboard
from stagewarden.plans.diagnostics import queries as diagnostics
from stagewarden.plans.history import queries as history
from stagewarden.plans.reports import queries as reports
from stagewarden.plans.scanning import queries as scanning
from stagewarden.streaming import counters, git_drift, missing_details, scans

Query = Callable[..., DataFrame]

_MODULES = (
    *(publishing, validation, ingestion, database, dashboard_jobs),
    *(logs, findings_history, archiving, worklists),
    *(scanning, reports, diagnostics, history, dashboard),
    *(scans, counters, git_drift, missing_details),
    *(failure, anomalies, profiles),
)


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return public functions defined in ``module`` that take ``spark`` and ``data_dir`` first."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


QUERIES = {
    name: query
    for module in _MODULES
    for name, query in _discover_queries(module).items()
}
