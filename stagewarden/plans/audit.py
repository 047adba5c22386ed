"""Audit plan that transforms the landed responses of a set of scans into findings."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import union_by_name
from stagewarden.algorithms.lanes import SKEW_BUCKET, gather, plan_colocated_buckets
from stagewarden.functions.text import name_key
from stagewarden.functions.times import within_lookback
from stagewarden.operators import (
    commits,
    deployments,
    directories,
    history,
    items,
    rules,
)
from stagewarden.operators.responses import with_manifests
from stagewarden.operators.scans import (
    COMMIT_SOURCES,
    DEPLOYMENT_SOURCES,
    PROMOTION_SOURCES,
    RESPONSE_TABLES,
    build_scan_range_filter,
    get_latest_scans,
    filter_by_triplets,
    compute_scan_verdicts,
    filter_usable_scans,
    restrict_landing_to_scans,
)
from stagewarden.sources.landing import Landing
from stagewarden.storage.scratch import materialize
from stagewarden.vocabulary import LOOKBACK_DAYS, TRIPLET_ITEM_KEY


@dataclass(frozen=True)
class Policy:
    """Configurable audit settings: the lookback window and stage aliases for Test and Prod."""

    lookback_days: int = LOOKBACK_DAYS
    stage_aliases: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError(
                f"lookback_days must not be negative, got {self.lookback_days}."
            )

    def settings(self) -> dict[str, object]:
        """Return the policy as a plain dict, to store with the results computed under it."""
        aliases = dict(self.stage_aliases or {})
        return {"lookback_days": self.lookback_days, "stage_aliases": aliases}


DEFAULT_POLICY = Policy()


@dataclass(frozen=True, eq=False)
class Audit:
    """The intermediate results of auditing ``scans``, exposed as lazy DataFrames.

    Scans are independent, so one plan can audit any number of them. ``responses`` is the subset
    of ``landing`` read for those scans. If selecting it requires a join to ``scans``, ``nearby``
    holds the same tables before the join. Create instances with the ``of`` factory methods.
    """

    landing: Landing
    scans: DataFrame
    responses: Landing
    policy: Policy = DEFAULT_POLICY
    distinct: bool = True
    stored_steps: DataFrame | None = None
    nearby: Landing | None = None

    @classmethod
    def of_all_scans(cls, landing: Landing, policy: Policy = DEFAULT_POLICY) -> Audit:
        """Create an audit of every scan that has a manifest, including incomplete scans."""
        return cls(landing, landing["scan_runs"], landing, policy)

    @classmethod
    def of(
        cls,
        landing: Landing,
        scans: DataFrame,
        policy: Policy = DEFAULT_POLICY,
        pruned_landing: Landing | None = None,
    ) -> Audit:
        """Create an audit of a subset of landed scans. ``scans`` should be cheap to re-read.

        ``pruned_landing`` is any subset of ``landing`` known to contain all of their responses.
        """
        pruned_landing = pruned_landing or landing.where(build_scan_range_filter(scans))
        return cls(
            landing,
            scans,
            restrict_landing_to_scans(pruned_landing, scans),
            policy,
            nearby=pruned_landing,
        )

    @classmethod
    def of_selection(
        cls, landing: Landing, scans: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> Audit:
        """Create an audit of ``scans``, materializing them first because every input joins to them."""
        return cls.of(landing, materialize(scans), policy)

    @classmethod
    def of_usable_scans(
        cls,
        landing: Landing,
        policy: Policy = DEFAULT_POLICY,
        among: DataFrame | None = None,
    ) -> Audit:
        """Create an audit of scans with complete required lists, optionally limited to ``among``.

        When all manifests are audited, no files can be pruned. The audit's joins discard responses
        of rejected scans, which is cheaper than an extra shuffle of the largest tables to do so.
        """
        usable_scans = materialize(
            filter_usable_scans(compute_scan_verdicts(landing, among))
        )
        if among is None:
            return cls(landing, usable_scans, landing, policy)
        return cls.of(landing, usable_scans, policy)

    @classmethod
    def of_current_scans(
        cls, landing: Landing, policy: Policy = DEFAULT_POLICY
    ) -> Audit:
        """Create an audit of the latest usable scan of each triplet."""
        current_scans = get_latest_scans(
            filter_usable_scans(compute_scan_verdicts(landing))
        )
        return cls.of_selection(landing, current_scans, policy)

    @cached_property
    def with_copies(self) -> Audit:
        """The same audit without the shuffle that deduplicates redelivered pages.

        Use it for results that depend only on whether or when an event occurred, not on counts.
        """
        return replace(self, distinct=False) if self.distinct else self

    def with_stored_steps(self, steps: DataFrame) -> Audit:
        """Return this audit backed by materialized ``steps``, to avoid recomputing their joins."""
        keyed_steps = steps.withColumn("name_key", name_key("item_display_name"))
        return replace(self, stored_steps=keyed_steps)

    def _part(self, condition: Column) -> Audit:
        return replace(
            self,
            scans=self.scans.where(condition),
            responses=(self.nearby or self.responses).where(condition),
            stored_steps=self.stored_steps and self.stored_steps.where(condition),
            nearby=None,
        )

    def scan_by_scan(
        self,
        query: Callable[[Audit], DataFrame],
        tables: Sequence[str] = RESPONSE_TABLES,
    ) -> DataFrame:
        """Apply ``query`` to this audit, shuffling the responses of normal-sized scans only once.

        Each such scan is processed in one task, usually colocated with its triplet's other scans.
        Skewed scans are reshuffled across all tasks for each join. The responses in ``tables`` are
        counted eagerly to detect skew. ``query`` must read only those tables, joined to the
        manifests, and each output row must derive from a single scan.
        """
        responses = self.nearby or self.responses
        inputs = (self.scans, *(responses[name] for name in tables))
        scan_keys = union_by_name(df.select("scan_id", "triplet_name") for df in inputs)
        num_buckets, skewed_scan_ids, bucket_key = plan_colocated_buckets(
            scan_keys, "scan_id", "triplet_name"
        )
        is_skewed = F.col("scan_id").isin(skewed_scan_ids)
        sub_audits = [
            _ScanPartitionedAudit.of_whole(
                self._part(~is_skewed), bucket_key, num_buckets
            )
        ]
        if skewed_scan_ids:
            sub_audits.append(self._part(is_skewed))
        return union_by_name(query(audit).drop(SKEW_BUCKET) for audit in sub_audits)

    def _placed(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the responses. Its rows must identify a scan and its triplet."""
        return df

    def _with_steps(self, operations: DataFrame) -> DataFrame:
        return deployments.attach_steps(operations, self.responses["operation_details"])

    def _filter_lookback(self, events: DataFrame, timestamp_col: str) -> DataFrame:
        return events.where(
            within_lookback(timestamp_col, "scan_timestamp", self.policy.lookback_days)
        )

    @cached_property
    def git_status(self) -> DataFrame:
        pages = self.responses["git_status_pages"]
        return items.flatten_git_status(pages, self.scans, self.distinct)

    @cached_property
    def downstream_items(self) -> DataFrame:
        pages = self.responses["item_pages"]
        return items.flatten_workspace_items(pages, self.scans, self.distinct)

    @cached_property
    def users(self) -> DataFrame:
        return directories.build_user_directory(self.responses["role_pages"])

    @cached_property
    def stages(self) -> DataFrame:
        return directories.build_stage_directory(
            self.responses["stage_lists"], self.policy.stage_aliases
        )

    @cached_property
    def operations(self) -> DataFrame:
        """All listed deployments, including those outside the lookback window."""
        pages = self.responses["operation_pages"]
        return deployments.flatten_operations(pages, self.scans, self.distinct)

    @cached_property
    def operations_in_window(self) -> DataFrame:
        return self._filter_lookback(self.operations, "created_at")

    @cached_property
    def _scans_with_stages(self) -> DataFrame:
        stage_lists = self.responses["stage_lists"]
        return directories.with_stage_names(
            self.scans, stage_lists, self.policy.stage_aliases
        )

    @cached_property
    def _operations_with_stages(self) -> DataFrame:
        pages = self.responses["operation_pages"]
        scans = self._scans_with_stages
        operations = deployments.flatten_operations(
            pages, scans, self.distinct, ["stage_names"]
        )
        return directories.resolve_stages(operations)

    @cached_property
    def routed_operations(self) -> DataFrame:
        return self._filter_lookback(self._operations_with_stages, "created_at")

    @cached_property
    def detailed_operations(self) -> DataFrame:
        """Deployments in the lookback window, with their stages, triggering user and steps."""
        return self._with_steps(
            directories.resolve_users(self.routed_operations, self.users)
        )

    @cached_property
    def steps(self) -> DataFrame:
        if self.stored_steps is not None:
            return self.stored_steps
        return deployments.flatten_deployment_steps(self.detailed_operations)

    @cached_property
    def successful_steps(self) -> DataFrame:
        return deployments.filter_successful_deployments(self.steps)

    @cached_property
    def last_promotions(self) -> DataFrame:
        return deployments.last_promotion(self.with_copies.successful_steps)

    @cached_property
    def commits_in_window(self) -> DataFrame:
        all_commits = commits.flatten_commits(
            self.responses["commit_pages"], self.scans, self.distinct
        )
        return self._filter_lookback(all_commits, "committed_at")

    @cached_property
    def item_changes(self) -> DataFrame:
        changes = self.responses["commit_changes"]
        return commits.flatten_commit_changes(self.commits_in_window, changes)

    @cached_property
    def last_commits(self) -> DataFrame:
        return commits.last_commit_per_item(self.with_copies.item_changes)

    @cached_property
    def unverified(self) -> DataFrame:
        return rules.unverified_downstream(
            self.downstream_items,
            self.with_copies.successful_steps,
            self.policy.lookback_days,
        )

    @cached_property
    def findings(self) -> DataFrame:
        return self.scan_by_scan(lambda audit: audit.findings_with(audit.last_commits))

    def findings_with(self, last_commits: DataFrame) -> DataFrame:
        """Compute findings from ``last_commits``, which the caller may have materialized for reuse."""
        return rules.detect_violations(
            self.with_copies.git_status,
            self.with_copies.downstream_items,
            self.last_promotions,
            last_commits,
            self.policy.lookback_days,
        )

    @cached_property
    def deployment_log(self) -> DataFrame:
        operations = self.with_copies.scan_by_scan(
            lambda audit: audit._operations_with_stages, DEPLOYMENT_SOURCES
        )
        return history.deployment_log(operations)

    @cached_property
    def commit_log(self) -> DataFrame:
        return self.commit_log_of(history.COMMIT_VALUE_COLUMNS)

    def commit_log_of(self, value_columns: Sequence[str]) -> DataFrame:
        """Build the commit log with only the given ``value_columns``, to avoid shuffling the rest."""
        changes = self.with_copies.scan_by_scan(
            lambda audit: audit.item_changes, COMMIT_SOURCES
        )
        return history.build_commit_log(changes, value_columns)

    @cached_property
    def promotion_log(self) -> DataFrame:
        observations = self.with_copies.scan_by_scan(
            lambda audit: history.get_promotion_observations(audit.detailed_operations),
            PROMOTION_SOURCES,
        )
        return history.promotion_log(observations)

    def of_triplet_history(
        self, triplets: DataFrame, policy: Policy | None = None
    ) -> Audit:
        """Create an audit of every landed scan of ``triplets``, without page deduplication."""
        triplet_scans = filter_by_triplets(self.landing["scan_runs"], triplets)
        return Audit.of_selection(
            self.landing, triplet_scans, policy or self.policy
        ).with_copies

    def arrivals_of(self, items_df: DataFrame) -> DataFrame:
        """Return when each item in ``items_df`` was deployed to each stage, across all scans.

        Responses of other triplets are filtered out before any details are sorted or joined.
        Archived scans are included through their promotion log. ``items_df`` is read twice.
        """
        item_keys = items_df.select(*TRIPLET_ITEM_KEY).distinct()
        history_audit = self.of_triplet_history(items_df)
        archived = self.landing.archived_promotions(self.policy.settings())
        return history.arrivals_of(
            history_audit._with_steps(history_audit.routed_operations),
            item_keys,
            archived,
        )

    def with_last_deployments(
        self, findings: DataFrame, promotions: DataFrame
    ) -> DataFrame:
        """Add last deployments to findings for publishing and reports. Requires one scan per triplet."""
        last_deployments = history.get_last_deployments(promotions, self.scans)
        return history.with_last_deployments(findings, last_deployments)

    def traced_findings(self, promotions: DataFrame) -> DataFrame:
        """Like :meth:`with_last_deployments` on this audit's findings, without reshuffling them."""
        last_deployments = history.get_last_deployments(
            promotions, self.scans, ["triplet_name"]
        )

        def enrich_findings(audit: Audit) -> DataFrame:
            colocated = audit._placed(last_deployments).drop("triplet_name")
            return history.with_last_deployments(
                audit.findings_with(audit.last_commits), colocated
            )

        return self.scan_by_scan(enrich_findings)

    def traced(self, findings: DataFrame) -> DataFrame:
        """Apply :meth:`with_last_deployments` without a stored log, looking up only v4-flagged items."""
        findings = materialize(findings)
        flagged = findings.where("v4_direct_edit_test OR v4_direct_edit_prod")
        return self.with_last_deployments(findings, self.arrivals_of(flagged))


@dataclass(frozen=True, eq=False, kw_only=True)
class _ScanPartitionedAudit(Audit):
    """An audit over the inputs of ``scattered``, repartitioned so each scan is in one bucket."""

    scattered: Audit
    to_lanes: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_whole(cls, audit: Audit, bucket_key: Column, lanes: int) -> Audit:
        repartition_by_bucket = partial(gather, key=bucket_key, lanes=lanes)
        return cls(
            audit.landing,
            repartition_by_bucket(audit.scans),
            Landing(lambda name: repartition_by_bucket(audit.responses[name])),
            audit.policy,
            audit.distinct,
            audit.stored_steps and repartition_by_bucket(audit.stored_steps),
            scattered=audit,
            to_lanes=repartition_by_bucket,
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return self.to_lanes(df)

    @cached_property
    def _scans_with_stages(self) -> DataFrame:
        return self.to_lanes(
            replace(self.scattered, policy=self.policy)._scans_with_stages
        )

    def findings_with(self, last_commits: DataFrame) -> DataFrame:
        """Compute findings, repartitioning items after the union and joining manifests last.

        The order matters because a union does not preserve partitioning.
        """
        git_pages, item_pages = (
            self.scattered.responses[name].selectExpr(
                "*", "timestamp(NULL) AS scan_timestamp"
            )
            for name in ("git_status_pages", "item_pages")
        )
        findings = rules.detect_violations(
            items.flatten_git_status(git_pages, None, distinct=False),
            items.flatten_workspace_items(item_pages, None, distinct=False),
            self.last_promotions,
            last_commits,
            self.policy.lookback_days,
            self.to_lanes,
        ).drop("triplet_name", "scan_timestamp")
        return with_manifests(findings, self.scans).selectExpr(
            *rules.FINDING_COLUMNS, SKEW_BUCKET
        )


def audit_all_scans(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> Audit:
    """Call :meth:`Audit.of_all_scans` on the landing tables in ``data_dir``."""
    return Audit.of_all_scans(Landing.at(spark, data_dir), policy)


def audit_usable_scans(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> Audit:
    """Call :meth:`Audit.of_usable_scans` on the landing tables in ``data_dir``."""
    return Audit.of_usable_scans(Landing.at(spark, data_dir), policy)


def audit_current_scans(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> Audit:
    """Call :meth:`Audit.of_current_scans` on the landing tables in ``data_dir``."""
    return Audit.of_current_scans(Landing.at(spark, data_dir), policy)
