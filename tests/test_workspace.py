"""Test that cleanup deletes only intermediate tables, as soon as they are no longer needed."""

from functools import partial

import pytest

from shipgauge.analysis.shared_orders import late_handover_blame
from shipgauge.concurrency import run_concurrently
from shipgauge.jobs.merge import merge_order_updates, merge_supplier_months
from shipgauge.jobs.refresh import full_refresh_from_csv, refresh_report_tables
from shipgauge.sources import files, workspace
from shipgauge.sources.workspace import (
    iterate,
    materialize,
    new_scratch_path,
    temporary_steps,
)
from shipgauge.streaming.dq_monitor import stream_dq_monitor
from tests.compare import assert_rows_equal


@pytest.fixture
def count_steps(tmp_path, monkeypatch):
    """Isolate the workspace directory and return a function that counts its intermediate tables."""
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    return lambda: len(list(tmp_path.glob("step-*")))


def test_temporary_steps_cleans_up_only_its_own_scope(spark, count_steps):
    unscoped_df = materialize(spark.range(1))
    with temporary_steps():
        outer_df = materialize(spark.range(2))
        with temporary_steps():
            inner_dfs = run_concurrently(
                spark, [partial(materialize, spark.range(3))] * 2
            )
            output_df = files.store(inner_dfs[0], new_scratch_path(spark, "output"))
            assert count_steps() == 4
        assert count_steps() == 2 and outer_df.count() == 2
    assert count_steps() == 1 and unscoped_df.count() == 1 and output_df.count() == 3


def test_temporary_steps_cleans_up_on_failure(spark, count_steps):
    with pytest.raises(Exception, match="broken"), temporary_steps():
        materialize(
            materialize(spark.range(3)).selectExpr("int(raise_error('broken')) AS id")
        )
    assert count_steps() == 0


def test_iterate_retains_only_latest_result(spark, count_steps):
    def double_ids(df):
        assert count_steps() <= 2
        return materialize(df).selectExpr("2 * id AS id")

    initial_df = materialize(spark.range(1, 2))
    with temporary_steps():
        result_df = iterate(
            initial_df, [double_ids] * 10, until=lambda df: df.first().id > 10
        )
        assert_rows_equal(result_df, [(16,)])
        assert count_steps() == 2
    assert count_steps() == 1
    assert_rows_equal(initial_df, [(1,)])


@pytest.mark.parametrize(
    ("job", "needed_by_result"),
    [
        (merge_order_updates, 0),
        (merge_supplier_months, 0),
        (stream_dq_monitor, 0),
        (refresh_report_tables, 0),
        (full_refresh_from_csv, 0),
        (late_handover_blame, 4),
    ],
)
def test_jobs_do_not_leak_intermediate_tables_across_batches_or_iterations(
    spark, sample_dir, count_steps, job, needed_by_result
):
    result_df = job(spark, sample_dir)
    assert count_steps() == needed_by_result
    assert result_df.collect()
