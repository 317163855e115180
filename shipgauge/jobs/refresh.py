"""The two scheduled runs: from the CSV export to the mart, and from the mart to report tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from shipgauge.concurrency import map_concurrently, run_concurrently
from shipgauge.jobs.ingest import load_report, stage_export
from shipgauge.jobs.layers import publish_views
from shipgauge.jobs.mart import store_mart
from shipgauge.jobs.profiling import profile_staging
from shipgauge.jobs.reconcile import Expectations, compare_totals, control_totals
from shipgauge.operators.frames import create_literal_df, union_by_name
from shipgauge.plans.slicing import Slice
from shipgauge.plans.star import StoredStar, open_star_schema
from shipgauge.policy import DEFAULT_POLICY, Policy
from shipgauge.reports import delivery, detail, overview, quality, scorecard
from shipgauge.sources import files
from shipgauge.sources.csv_export import Manifest
from shipgauge.sources.staging import Staging
from shipgauge.sources.workspace import new_scratch_path, temporary_steps
from shipgauge.view import DEFAULT_VIEW, View

REPORT_PAGES = {
    "overview": (
        overview.executive_summary,
        overview.monthly_otd_trend,
        overview.monthly_revenue_trend,
        overview.worst_states,
    ),
    "scorecard": (
        scorecard.supplier_scorecard,
        scorecard.abc_summary,
        scorecard.supplier_risk_matrix,
        scorecard.critical_suppliers,
    ),
    "detail": (
        detail.supplier_detail,
        detail.supplier_monthly_trend,
        detail.supplier_category_mix,
    ),
    "delivery": (
        delivery.late_handover_pareto,
        delivery.late_order_decomposition,
        delivery.monthly_lead_time,
        delivery.complaint_lift,
    ),
    "quality": (quality.dq_report, quality.dq_by_dimension),
}


def full_refresh_from_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    expectations: Expectations | None = None,
    policy: Policy = DEFAULT_POLICY,
    required: Sequence[str] = (),
    single_line: Collection[str] = (),
    manifest: Manifest | None = None,
    trust_keys: bool = False,
) -> DataFrame:
    """Run the whole chain on an export and return its control totals.

    ``target`` receives the folders ``staging``, ``mart`` and ``audit``; the last holds the load
    report, the raw profile and the totals. With ``expectations`` each total is marked PASS or
    FAIL. Every step replaces its output in full, so the result never depends on an earlier run.

    In particular, a table without files counts as empty. Name the tables that must not be missing
    in ``required``, and an export without them is refused before anything is replaced. The other
    options are those of ``stage_export`` and ``write_mart``.
    """
    target = target or new_scratch_path(spark, "warehouse")
    staging = Staging(spark, f"{target}/staging")
    loads = stage_export(
        spark,
        source,
        staging.folder,
        required=required,
        single_line=single_line,
        manifest=manifest,
    )
    for table in (
        staging.table(load.table_name) for load in loads if load.status == "missing"
    ):
        files.store(create_literal_df(spark, [], table.schema), table.path)

    def audit() -> None:
        files.store(load_report(spark, loads), f"{target}/audit/load_report")
        files.store(profile_staging(spark, staging.folder), f"{target}/audit/profile")
        publish_views(staging)

    def build() -> DataFrame:
        totals = control_totals(
            staging, store_mart(staging, f"{target}/mart", policy, trust_keys)
        )
        return files.store(totals, f"{target}/audit/control_totals")

    totals, _ = run_concurrently(spark, [build, audit])
    return totals if expectations is None else compare_totals(totals, expectations)


def refresh_report_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    """Store the tables behind all five report pages, from one mart, and count their rows.

    If ``data_dir`` is a staging folder, its mart is first stored in ``<target>/mart``. The tables
    go to ``<target>/reports/<name>``, and the time of the refresh to ``<target>/refresh_log``.
    """
    target = target or new_scratch_path(spark, "reports")
    mart = open_star_schema(spark, data_dir, view.policy)
    if not isinstance(mart, StoredStar):
        mart = store_mart(Staging(spark, data_dir), f"{target}/mart", view.policy)
    page_of = {
        report: page for page, reports in REPORT_PAGES.items() for report in reports
    }

    def store(report: Callable[..., DataFrame]) -> DataFrame:
        name = report.__name__
        rows = ranked[report] if report in ranked else report(spark, mart.folder, view)
        return files.store(rows, f"{target}/reports/{name}").selectExpr(
            f"'{name}' AS result_name",
            f"'{page_of[report]}' AS page",
            "count(*) AS row_count",
        )

    with temporary_steps():
        ranked = scorecard.build_page_reports(Slice(mart, view))
        summary = union_by_name(map_concurrently(spark, store, page_of))
    log = summary.selectExpr("*", "current_timestamp() AS refreshed_at")
    return files.store(log, f"{target}/refresh_log").drop("refreshed_at")
