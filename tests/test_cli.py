"""Tests for the command-line interface."""

import json

import pytest
from pyspark.errors import AnalysisException

from shipgauge.cli import main
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.marketplace import item, order, review

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_entry_points_and_measures(capsys):
    assert main(["list"]) == 0
    listed_names = {
        line.split()[0] for line in capsys.readouterr().out.splitlines() if line
    }
    assert {
        "supplier_scorecard",
        "refresh_mart",
        "stream_order_state",
        "rolling_otd",
    } <= listed_names


def test_writes_report_filtered_by_role(spark, odd_dir, odd_mart, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "supplier_scorecard",
                odd_mart,
                "--role",
                "SP",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), odd_dir, "region_role_scorecard"
    )


def test_computes_requested_measures(spark, staged, tmp_path):
    folder = staged(
        orders=[order("old", "2016-05-01"), order("new")],
        order_items=[item("old", "a"), item("old", "b"), item("new", "a")],
    )
    args = "--measures order_items --by year --all-dates --supplier a".split()
    main(
        [
            "run",
            "measures_on_request",
            folder,
            *args,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")), [(2016, 1), (2018, 1)]
    )


def test_policy_file_applies_to_reports_and_jobs(spark, staged, tmp_path):
    policy = {
        "analysis_period": ["2024-01-01", "2024-12-31"],
        "complaint_score": 3,
        "class_a_share": 0.7,
        "targets": [["complaint_rate", "<=", 0.5]],
    }
    (tmp_path / "policy.json").write_text(json.dumps(policy))
    folder = staged(orders=[order("o", "2024-05-01")], order_reviews=[review("o", "3")])

    def run_entry_point(name):
        output_path = f"{tmp_path}/{name}"
        main(
            [
                "run",
                name,
                folder,
                "--policy",
                f"{tmp_path}/policy.json",
                "--output",
                output_path,
            ]
        )
        return spark.read.parquet(output_path)

    targets = run_entry_point("kpi_target_status").collect()
    assert len(targets) == 7 and ("complaint_rate", 1.0, "<=", 0.5, False) in targets
    assert run_entry_point("fact_orders").first().is_complaint == 1


@pytest.mark.parametrize(("expected_orders", "status"), [(1, 0), (2, 1)])
def test_exit_status_reflects_reconciliation_result(
    staged, tmp_path, expected_orders, status
):
    expectations_path = tmp_path / "totals.json"
    expectations_path.write_text(json.dumps({"stg.orders rows": expected_orders}))
    command = ["run", "reconcile_control_totals", staged(orders=[order("o")])]
    assert main([*command, "--expect", str(expectations_path)]) == status


def test_output_does_not_overwrite_existing_directory(odd_dir, tmp_path):
    (tmp_path / "precious.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        main(["run", "core_orders", odd_dir, "--output", str(tmp_path)])
    assert (tmp_path / "precious.txt").read_text() == "kept"


def test_rejects_option_unsupported_by_entry_point(odd_dir):
    with pytest.raises(SystemExit, match="core_orders takes no view"):
        main(["run", "core_orders", odd_dir, "--role", "SP"])
