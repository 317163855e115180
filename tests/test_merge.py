"""Upserts match a full rebuild regardless of how the feed is batched, replayed or interrupted."""

import pytest

from shipgauge.jobs.merge import MergedSupplierMonths, merge_supplier_months
from shipgauge.operators.frames import create_literal_df
from shipgauge.plans.running_tallies import RunningAggregates
from shipgauge.sources.feed_files import FeedFileLedger
from shipgauge.sources.staging import Staging
from shipgauge.sources.upsert_table import UpsertTable
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.marketplace import item, order, table_path, update, write_table


@pytest.fixture
def table(spark, tmp_path):
    columns = {"key": "string", "value": "int"}
    return UpsertTable(spark, str(tmp_path), columns, ("key",), max_change_sets=2)


def rows(spark, *pairs):
    return create_literal_df(spark, pairs, "key string, value int")


def test_upserts_update_and_delete_across_compactions(spark, table, tmp_path):
    assert table.last_batch() == -1 and table.read().isEmpty()
    states = [[("a", 1), ("a", 2), ("kept", 1), ("kept", 1), (None, 1)]]
    table.replace(rows(spark, *states[0]), 0)
    changes = [
        {"a": 3},
        {None: 4, "b": 5},
        {"a": 0},
        {},
        {"a": 6, None: 0},
        {"b": None},
    ]
    for batch_id, change in enumerate(changes, start=1):
        for _ in range(2):
            table.upsert(
                rows(spark, *change.items()), batch_id, remove_when="value = 0"
            )
        unchanged_rows = [row for row in states[-1] if row[0] not in change]
        states.append(unchanged_rows + [row for row in change.items() if row[1] != 0])
        assert table.last_batch() == batch_id
        assert_rows_equal(table.read(), states[-1])
        assert_rows_equal(table.read(before=batch_id), states[-2])
    assert len(list(tmp_path.glob("*-snapshot"))) == 3


def test_failed_upsert_is_not_committed(spark, table):
    table.replace(rows(spark, ("a", 1)), 0)
    failing_df = rows(spark, ("a", 2)).selectExpr(
        "key", "int(raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, 1)
    assert table.last_batch() == 0
    assert_rows_equal(table.read(), [("a", 1)])


def test_reuses_directories_and_rejects_expired_versions(spark, table, tmp_path):
    for batch_id in range(50):
        table.upsert(rows(spark, (f"key {batch_id % 7}", batch_id)), batch_id)
    assert len(list(tmp_path.iterdir())) == 7
    assert_rows_equal(
        table.read(), [(f"key {batch_id % 7}", batch_id) for batch_id in range(43, 50)]
    )
    assert_rows_equal(
        table.read(before=47),
        [(f"key {batch_id % 7}", batch_id) for batch_id in range(40, 47)],
    )
    with pytest.raises(LookupError, match="no longer"):
        table.read(before=40)


def test_point_lookup_scans_small_fraction_of_table(spark, configure, table):
    table.replace(
        spark.range(400_000).selectExpr("string(id) AS key", "id AS value"), 0
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    matched_df = table.read(matching=rows(spark, ("123456", 0)))
    assert_rows_equal(matched_df, [("123456", 123456)])
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 40_000


def test_feed_files_are_applied_only_once(spark, tmp_path):
    ledger = FeedFileLedger(
        Staging(spark, str(tmp_path)).order_updates, f"{tmp_path}/ledger"
    )

    def write_and_ingest(**ids_by_file):
        for name, ids in ids_by_file.items():
            messages = [update(n, "2018-04-01", order("a")) for n in ids]
            file = table_path(tmp_path, "updates") / f"{name} [1].parquet"
            write_table(file, "updates", messages)
        applied_ids = []
        ledger.apply_new(
            lambda df: applied_ids.extend(row.update_id for row in df.collect())
        )
        return sorted(applied_ids)

    assert write_and_ingest(first=[1], second=[2]) == [1, 2]
    assert write_and_ingest() == []
    assert write_and_ingest(second=[2, 3], third=[4]) == [2, 3, 4]
    ledger.forget()
    assert write_and_ingest() == [1, 2, 3, 4]


def make_out_of_order_batches(staging: Staging) -> list:
    """Return four feed batches: newer messages, older messages, a replay and an empty batch."""
    updates_df = staging.order_updates.read()
    is_new = "changed_at > TIMESTAMP_NTZ '2018-06-05 00:00:00' AND update_id < 120"
    return [
        updates_df.where(predicate)
        for predicate in (is_new, f"NOT ({is_new})", is_new, "false")
    ]


def test_supplier_months_recover_from_failure_between_writes(
    spark, odd_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    staging = Staging(spark, odd_dir)
    supplier_months = MergedSupplierMonths(staging, str(tmp_path))
    supplier_months.rebuild()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunningAggregates, "apply", interrupt)
        supplier_months.apply(staging.order_updates.read())
    for batch_df in make_out_of_order_batches(staging):
        supplier_months.apply(batch_df)
    assert_matches_sql(
        supplier_months.restatements(since=1), odd_dir, "merge_supplier_months"
    )


def test_order_date_change_drops_empty_month_and_rerun_restates_nothing(
    spark, staged, tmp_path
):
    data_dir = staged(
        orders=[
            order("moved", "2018-02-01"),
            order("stays", "2018-02-01"),
            order("other"),
        ],
        order_items=[
            item("moved", "only"),
            item("moved", "both"),
            item("stays", "both", price=None),
            item("other", "untouched"),
        ],
        updates=[update(1, "2018-04-01", order("moved", "2018-01-31"))],
    )
    for is_restated in (True, False):
        months_df = merge_supplier_months(spark, data_dir, str(tmp_path))
        assert_rows_equal(
            months_df.select("seller_id", "year_month", "revenue_brl", "is_restated"),
            [
                ("only", "2018-01", 10, is_restated),
                ("both", "2018-01", 10, is_restated),
                ("both", "2018-02", None, is_restated),
                ("untouched", "2018-03", 10, False),
            ],
        )
