"""Test the physical plan properties that jobs need in order to scale to large inputs."""

import inspect
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shipgauge import View
from shipgauge.cli import discover_entry_points
from shipgauge.jobs.layers import fact_order_items, fact_orders
from shipgauge.jobs.mart import refresh_mart
from shipgauge.operators.joins import skew_safe_join
from shipgauge.plans.star import StoredStar
from shipgauge.reports import delivery, detail, kpis, overview
from shipgauge.sources.staging import STAGING_COLUMNS, Staging
from shipgauge.sources.workspace import materialize, shared_folder
from tests.marketplace import item, order, review, table_path, write_table

REPORTS = {
    name: entry_point
    for name, entry_point in discover_entry_points().items()
    if "view" in inspect.signature(entry_point).parameters
    and ".models." not in entry_point.__module__
}


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scanned_tables(df) -> list[str]:
    return sorted(re.findall(r"raw_(\w+)\.parquet", get_executed_plan(df)))


@pytest.fixture(autouse=True)
def full_plan_texts(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_workers_and_cartesian_or_nested_loop_joins(
    spark, odd_mart, name
):
    plan = (
        REPORTS[name](spark, odd_mart)._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search(
        "Python|InPandas|ExistingRDD|CartesianProduct|NestedLoopJoin", plan
    )


def test_scans_only_required_tables(spark, odd_dir):
    assert get_scanned_tables(delivery.monthly_lead_time(spark, odd_dir)) == ["orders"]
    assert get_scanned_tables(delivery.complaint_lift(spark, odd_dir)) == [
        "order_reviews",
        "orders",
    ]


def test_missing_table_fails_only_dependent_reports(spark, tmp_path):
    write_table(table_path(tmp_path, "orders"), "orders", [order("o")])
    assert (
        delivery.monthly_lead_time(spark, str(tmp_path)).where("is_slowest").count()
        == 1
    )
    with pytest.raises(Exception, match="raw_order_reviews.parquet does not exist"):
        delivery.complaint_lift(spark, str(tmp_path)).collect()


def test_period_comparisons_scan_each_table_once(spark, odd_dir):
    assert get_scanned_tables(detail.supplier_revenue_yoy(spark, odd_dir)) == [
        "order_items",
        "orders",
    ]
    assert get_scanned_tables(overview.customer_otd_rolling(spark, odd_dir)) == [
        "customers",
        "orders",
    ]


def test_view_filters_are_pushed_down_to_mart_scan(spark, odd_mart):
    view = View().in_year(2018, quarter=1).for_suppliers("s0")
    plan = get_executed_plan(detail.supplier_monthly_trend(spark, odd_mart, view))
    assert re.search(r"PartitionFilters: \[[^]]*purchase_year#\d+ >= 2018", plan)
    assert (
        "LessThanOrEqual(purchase_date,2018-03-31)" in plan
        and "EqualTo(seller_id,s0)" in plan
    )
    assert "order_id" not in plan


def test_role_and_state_queries_on_mart_avoid_joins(spark, odd_mart):
    role_plan = get_executed_plan(
        overview.executive_summary(spark, odd_mart, View().for_role("SP"))
    )
    assert "Join" not in role_plan and "EqualTo(customer_state,SP)" in role_plan
    assert "Join" not in get_executed_plan(delivery.delivery_summary(spark, odd_mart))


def test_fact_orders_shuffle_count_is_bounded(spark, configure, odd_dir, monkeypatch):
    def count_shuffles(df) -> int:
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hash")

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    written_dfs = {}
    original_replace = StoredStar.replace

    def spy_replace(mart, name, df):
        written_dfs[name] = df
        original_replace(mart, name, df)

    monkeypatch.setattr(StoredStar, "replace", spy_replace)
    refresh_mart(spark, odd_dir)
    assert count_shuffles(fact_orders(spark, odd_dir)) <= 3
    assert (
        count_shuffles(written_dfs["fact_orders"]) <= 5
        and count_shuffles(written_dfs["dim_customer"]) == 0
    )


def test_distinct_counts_with_subtotals_do_not_expand_fact_rows(spark, odd_mart):
    assert "Expand" not in get_executed_plan(kpis.volume_kpis(spark, odd_mart))


@pytest.fixture
def cluster_limits(configure):
    """Scale a cluster's size thresholds down to match the test tables."""
    configure(
        {
            "spark.sql.shuffle.partitions": "128",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


@pytest.mark.usefixtures("cluster_limits")
def test_consecutive_semi_joins_both_split_skewed_partitions(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr("if(id % 3 = 0, 0, id) AS id")
    for step in (1, 2):
        df = skew_safe_join(
            df, spark.range(0, 60_000, step).distinct(), "id", "left_semi"
        )
    assert get_executed_plan(df.agg(F.count("*"))).count("skew=true") == 2


@pytest.mark.usefixtures("cluster_limits")
@pytest.mark.parametrize(
    ("fact", "hot_table", "splits"),
    [
        (fact_orders, "orders", 1),
        (fact_order_items, "orders", 2),
        (fact_order_items, "order_items", 1),
    ],
)
def test_all_joins_on_hot_order_id_split_skewed_partitions(
    spark, tmp_path, fact, hot_table, splits
):
    num_rows = 60_000
    templates = {
        "orders": order(""),
        "order_items": item(""),
        "order_reviews": review("", "5"),
    }
    for table, template in templates.items():
        key_expr = "if(id % 3 = 0, 0, id)" if table == hot_table else "id"
        columns = {
            n: F.lit(v).cast("string") for n, v in zip(STAGING_COLUMNS[table], template)
        }
        columns["order_id"] = F.expr(f"md5(string({key_expr}))")
        input_df = spark.range(num_rows, numPartitions=8).withColumns(columns)
        input_df.write.parquet(Staging(spark, str(tmp_path)).table(table).path)

    checksum = F.sum(F.hash("*")).alias("checksum")
    by_order = fact(spark, str(tmp_path)).groupBy("order_id")
    totals_df = by_order.agg(F.count("*").alias("n"), checksum).agg(
        F.sum("n"), F.max("checksum")
    )
    assert get_executed_plan(totals_df).count("skew=true") == splits
    assert totals_df.first()[0] == num_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
