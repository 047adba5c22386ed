"""Release-governance audits for Dev, Test and Prod workspaces, as Spark jobs.

A *triplet* is a set of Dev, Test and Prod workspaces with a Git repository, and a *scan* is one
snapshot of a triplet. From the raw service responses that scans collect, the library detects items
that drifted from Git or reached Test or Prod without a deployment, assigns them a severity, and
publishes reports.
"""

__version__ = "0.3.0"
