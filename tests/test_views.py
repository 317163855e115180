"""Test that running a report with a view matches running it on pre-filtered data."""

import inspect

import pytest

from shipgauge import View, open_slice
from shipgauge.cli import discover_entry_points
from shipgauge.reports.scorecard import build_page_reports
from tests.compare import assert_rows_equal
from tests.marketplace import generate_dirty_marketplace, write_staging

# Data quality scores and supplier segments are always computed over the full dataset.
UNRESTRICTED_REPORTS = {
    "dq_by_dimension",
    "dq_report",
    "kpi_target_status",
    "measures_on_request",
    "validate_measures_all",
    "slice_segment",
}
REPORTS = {
    name: entry_point
    for name, entry_point in discover_entry_points().items()
    if "view" in inspect.signature(entry_point).parameters
    and entry_point.__module__.split(".")[1] in ("reports", "analysis")
}


def get_default_view(report_name) -> View:
    return inspect.signature(REPORTS[report_name]).parameters["view"].default


@pytest.fixture(scope="module")
def only_selected_rows(tmp_path_factory):
    tables = generate_dirty_marketplace()
    sp_customer_ids = {row[0] for row in tables["customers"] if row[4] in ("SP", "sp")}
    product_ids = {row[0] for row in tables["products"] if row[2] != "999"}
    tables["orders"] = [row for row in tables["orders"] if row[1] in sp_customer_ids]
    tables["order_items"] = [
        row for row in tables["order_items"] if row[2] in product_ids
    ]
    return write_staging(tmp_path_factory.mktemp("selected"), **tables)


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - UNRESTRICTED_REPORTS))
def test_report_with_view_matches_prefiltered_data(
    spark, odd_mart, only_selected_rows, name
):
    view = (
        get_default_view(name).for_role("SP").where("product", "NOT weight_g <=> 999")
    )
    # orders_without_items comes from the order fact table, which product filters do not apply to.
    actual_df = REPORTS[name](spark, odd_mart, view).drop("orders_without_items")
    expected_df = REPORTS[name](spark, only_selected_rows).drop("orders_without_items")
    assert_rows_equal(actual_df, expected_df.collect())


@pytest.mark.parametrize(
    "name",
    [
        "supplier_scorecard",
        "supplier_abc_within_state",
        "supplier_late_shares",
        "supplier_quarterly_moves",
        "approx_abc_classes",
        "shared_handover_exposure",
        "shared_order_supplier_groups",
        "late_handover_blame",
    ],
)
def test_supplier_filter_preserves_supplier_metrics(spark, odd_mart, name):
    expected_rows = REPORTS[name](spark, odd_mart).where("seller_id = 's1'").collect()
    assert expected_rows
    assert_rows_equal(
        REPORTS[name](spark, odd_mart, View().for_suppliers("s1")), expected_rows
    )


def test_view_role_segment_and_year_override_defaults(spark, odd_mart):
    rj_view = View().for_role("RJ")
    summary_rows = REPORTS["executive_summary"](spark, odd_mart, rj_view).collect()
    assert_rows_equal(
        REPORTS["region_role_overview"](spark, odd_mart, rj_view), summary_rows
    )

    class_b_view = View().in_segment(abc="B")
    total_by_month, total_by_supplier = (
        sum(
            row.order_items
            for row in REPORTS[name](spark, odd_mart, class_b_view).collect()
        )
        for name in ("slice_segment", "supplier_detail")
    )
    assert total_by_month == total_by_supplier > 0
    assert not REPORTS["otd_change_attribution"](
        spark, odd_mart, View().in_year(2017)
    ).isEmpty()


@pytest.mark.parametrize(
    "view", [View(), View().for_role("SP").in_segment(abc=["A", "B"])]
)
def test_scorecard_page_matches_standalone_reports_without_rescanning_facts(
    spark, odd_mart, view
):
    for report, page_df in build_page_reports(
        open_slice(spark, odd_mart, view)
    ).items():
        standalone_df = report(spark, odd_mart, view)
        assert page_df.dtypes == standalone_df.dtypes
        assert_rows_equal(page_df, standalone_df.collect())
        assert not any("fact_order" in path for path in page_df.inputFiles())
