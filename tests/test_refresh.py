"""Test refreshes, reruns and reconciliation of the persisted layers."""

import csv
from decimal import Decimal

import pytest

from shipgauge import Policy, View, measure, open_slice
from shipgauge.jobs.mart import refresh_mart
from shipgauge.jobs.profiling import profile_text_widths
from shipgauge.jobs.reconcile import reconcile_control_totals, reconcile_layers
from shipgauge.jobs.refresh import full_refresh_from_csv, refresh_report_tables
from shipgauge.plans.star import StoredStar, open_star_schema
from shipgauge.sources.staging import STAGING_COLUMNS, STANDARD_TABLES
from tests.brute_force import read_archived_records
from tests.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.marketplace import customer, item, order, seller


def write_export(export_dir, **tables) -> str:
    export_dir.mkdir()
    for table, rows in tables.items():
        with open(
            export_dir / f"{table}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([STAGING_COLUMNS[table], *rows])
    return str(export_dir)


def test_full_refresh_end_to_end_on_sample_export(spark, sample_dir, staged, tmp_path):
    records = {
        table: read_archived_records(sample_dir, table)[1] for table in STANDARD_TABLES
    }
    reference_dir = staged(
        **{table: [row[1:] for row in rows] for table, rows in records.items()}
    )
    totals_df = full_refresh_from_csv(spark, sample_dir, str(tmp_path))

    query = "SELECT test_name, actual_value FROM result"
    assert_rows_equal(
        totals_df, fetch_sql_rows(reference_dir, "reconcile_control_totals", query)
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/audit/profile"),
        reference_dir,
        "profile_staging",
    )
    assert_matches_sql(spark.table("core_orders"), reference_dir, "core_orders")
    assert_matches_sql(
        spark.table("mart_fact_order_items"), reference_dir, "fact_order_items"
    )
    assert_matches_sql(
        spark.table("mart_supplier_segments"), reference_dir, "supplier_segments"
    )


def test_full_refresh_clears_tables_missing_from_export(spark, tmp_path):
    first_export = write_export(
        tmp_path / "first", orders=[order("a")], order_items=[item("a")]
    )
    second_export = write_export(tmp_path / "second", orders=[order("a"), order("b")])
    expected = {
        "stg.orders rows": 2,
        "mart.fact_order_items rows": 0,
        "revenue BRL (all)": 10,
    }
    full_refresh_from_csv(spark, first_export, f"{tmp_path}/target")
    results_df = full_refresh_from_csv(
        spark, second_export, f"{tmp_path}/target", expected
    )
    assert [
        (row.test_name, row.actual_value, row.result) for row in results_df.collect()
    ] == [
        ("revenue BRL (all)", None, "FAIL"),
        ("mart.fact_order_items rows", 0, "PASS"),
        ("stg.orders rows", 2, "PASS"),
    ]


def test_duplicate_dimension_rows_do_not_fan_out_facts(spark, tmp_path):
    export_dir = write_export(
        tmp_path / "export",
        orders=[order("a")],
        order_items=[item("a")],
        customers=[customer("c1"), customer("c1"), customer("c1", "RJ", city="other")],
        sellers=[seller("s1")] * 2,
        products=[("p1", "casa", "1")] * 2,
        category_translation=[("casa", None)] * 2,
    )
    totals = dict(full_refresh_from_csv(spark, export_dir, str(tmp_path)).collect())
    assert totals["mart.fact_orders rows"] == totals["mart.fact_order_items rows"] == 1
    unreviewed_orders, product_dq_failures = 1, 2 * 2
    assert totals["DQ failed rows (sum)"] == unreviewed_orders + product_dq_failures
    city_slice = open_slice(
        spark, f"{tmp_path}/mart", View().where("customer", "city = 'town'")
    )
    assert_rows_equal(
        measure(city_slice, ["order_items"], ["category"]), [("unknown", 1)]
    )


def test_export_missing_required_table_leaves_target_unchanged(spark, tmp_path):
    target_dir = f"{tmp_path}/target"
    full_refresh_from_csv(
        spark, write_export(tmp_path / "whole", orders=[order("kept")]), target_dir
    )
    partial_export = write_export(tmp_path / "partial", sellers=[seller("s1")])
    (tmp_path / "partial" / "orders.csv").touch()
    with pytest.raises(FileNotFoundError, match="lacks orders"):
        full_refresh_from_csv(
            spark, partial_export, target_dir, required=["sellers", "orders"]
        )
    widths = profile_text_widths(spark, f"{target_dir}/staging").collect()
    max_lengths = {row[:2]: row.longest for row in widths}
    assert (
        max_lengths["orders", "order_id"] == len("kept")
        and max_lengths["sellers", "seller_id"] == 0
    )


def test_refresh_removes_stale_year_partitions(spark, configure, staged, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    refresh_mart(spark, staged(orders=[order("old", "2016-05-01")]), str(tmp_path))
    refresh_mart(
        spark, staged(orders=[order("new"), order("undated", None)]), str(tmp_path)
    )
    assert_rows_equal(
        spark.sql("SELECT order_id FROM mart_fact_orders"), [("new",), ("undated",)]
    )
    assert spark.table("dq_checks").count() == 13


def test_partially_refreshed_mart_is_rejected_until_rerun(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_replace = StoredStar.replace

    def fail_on_items(mart, name, df):
        if name == "fact_order_items":
            raise InterruptedError
        original_replace(mart, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredStar, "replace", fail_on_items)
        refresh_mart(spark, odd_dir, str(tmp_path))
    with pytest.raises(RuntimeError, match="not finished"):
        open_star_schema(spark, str(tmp_path))
    assert_matches_sql(
        refresh_mart(spark, odd_dir, str(tmp_path)), odd_dir, "refresh_mart"
    )


def test_failed_refresh_leaves_the_old_mart_readable(
    spark, staged, tmp_path, monkeypatch
):
    def read_order_ids():
        orders_df = open_star_schema(spark, str(tmp_path)).fact("fact_orders")
        return [row.order_id for row in orders_df.collect()]

    def interrupt(*_):
        raise InterruptedError

    refresh_mart(spark, staged(orders=[order("old")]), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredStar, "with_segments", interrupt)
        refresh_mart(spark, staged(orders=[order("lost")]), str(tmp_path))
    assert read_order_ids() == ["old"]
    for order_id in ("new", "newer"):
        refresh_mart(spark, staged(orders=[order(order_id)]), str(tmp_path))
        assert read_order_ids() == [order_id] and len(list(tmp_path.iterdir())) == 2


def test_rejects_policy_incompatible_with_mart(spark, odd_mart):
    with pytest.raises(ValueError, match="built with complaint_score 2"):
        open_slice(spark, odd_mart, View(Policy(complaint_score=3)))
    strict_otd_slice = open_slice(spark, odd_mart, View(Policy(green_otd=0.99)))
    assert measure(strict_otd_slice, ["otd_status"]).collect()
    with pytest.raises(ValueError, match="built with green_otd 0.95"):
        measure(strict_otd_slice, ["order_items"], ["otd_segment"])


@pytest.mark.parametrize("single_line", [[], ["orders"]])
def test_large_file_is_loaded_by_multiple_tasks(
    spark, configure, tmp_path, single_line
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "50k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        }
    )
    export_dir = write_export(
        tmp_path / "export", orders=[order(f"o{n}") for n in range(3000)]
    )
    totals_df = full_refresh_from_csv(
        spark, export_dir, str(tmp_path), single_line=single_line
    )
    assert dict(totals_df.collect())["mart.fact_orders rows"] == 3000
    staged_orders_df = spark.read.parquet(f"{tmp_path}/staging/raw_orders.parquet")
    assert staged_orders_df.select("_metadata.file_name").distinct().count() > 2


def test_persisted_report_tables_match_reference_sql(
    spark, odd_dir, odd_mart, tmp_path
):
    for row in refresh_report_tables(spark, odd_mart, str(tmp_path)).collect():
        report_df = spark.read.parquet(f"{tmp_path}/reports/{row.result_name}")
        assert_matches_sql(report_df, odd_dir, row.result_name)
    timestamps_df = (
        spark.read.parquet(f"{tmp_path}/refresh_log").select("refreshed_at").dropna()
    )
    assert timestamps_df.count() == 17 and timestamps_df.distinct().count() == 1


def test_reconciliation_lists_failures_first(spark, staged):
    data_dir = staged(orders=[order("a")], order_items=[item("a", price="10.01")])
    expected_totals = {
        "customer OTD % (all)": 100,
        "canceled orders": 0,
        "unheard of": 1,
        "revenue BRL (all)": Decimal("10.00"),
    }
    results = reconcile_control_totals(spark, data_dir, expected_totals).collect()
    assert [(row.test_name, row.result) for row in results] == [
        ("revenue BRL (all)", "FAIL"),
        ("unheard of", "FAIL"),
        ("canceled orders", "PASS"),
        ("customer OTD % (all)", "PASS"),
    ]


def test_layer_reconciliation_detects_stale_mart(spark, staged, odd_mart):
    results_df = reconcile_layers(spark, staged(orders=[order("a")]), odd_mart)
    failed_checks = {
        row.test_name for row in results_df.collect() if row.result == "FAIL"
    }
    assert failed_checks == {"orders kept", "items kept", "revenue kept"}
