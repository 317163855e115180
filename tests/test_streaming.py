"""Streams end in the batch result, although files land late and a batch is interrupted."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from shipgauge.operators.frames import create_literal_df
from shipgauge.sources.csv_export import ARCHIVE_SCHEMA, ARCHIVE_TABLE
from shipgauge.sources.staging import STAGING_COLUMNS
from shipgauge.sources.upsert_table import UpsertTable
from shipgauge.streaming.customer_otd import stream_customer_otd
from shipgauge.streaming.dq_monitor import stream_dq_monitor
from shipgauge.streaming.late_complaints import stream_late_complaints
from shipgauge.streaming.order_files import (
    read_order_files,
    start_order_files,
    stream_order_files,
)
from shipgauge.streaming.order_state import stream_order_state
from shipgauge.streaming.overdue_orders import stream_overdue_orders
from shipgauge.streaming.supplier_otd import stream_supplier_otd
from tests.brute_force import read_archived_records
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.marketplace import (
    TOO_EARLY,
    generate_dirty_marketplace,
    order,
    review,
    table_path,
    update,
    write_table,
)

STREAMED_TABLES = {
    stream_order_state: ["updates"],
    stream_customer_otd: ["updates"],
    stream_dq_monitor: ["updates"],
    stream_overdue_orders: ["updates"],
    stream_supplier_otd: ["order_items"],
    stream_late_complaints: ["orders", "order_reviews"],
}


@pytest.fixture
def land(tmp_path):
    """Adds a file of rows to a table in ``tmp_path``."""

    def add(table: str, rows: list[tuple]) -> None:
        folder = table_path(tmp_path, table)
        write_table(folder / f"{len(list(folder.glob('*')))}.parquet", table, rows)

    return add


@pytest.mark.parametrize("stream", STREAMED_TABLES, ids=lambda stream: stream.__name__)
def test_stream_resumes_after_a_stop(
    spark, odd_dir, tmp_path, land, monkeypatch, stream
):
    tables = generate_dirty_marketplace()
    arguments = (spark, str(tmp_path), f"{tmp_path}/target")
    if stream is stream_supplier_otd:
        land("orders", tables["orders"])

    def land_third(part: int) -> None:
        for table in STREAMED_TABLES[stream]:
            land(table, tables[table][part::3])

    land_third(0)
    stream(*arguments)

    upsert = UpsertTable.upsert

    def write_then_stop(*args, **options):
        upsert(*args, **options)
        raise InterruptedError("stopped before the batch was committed")

    land_third(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertTable, "upsert", write_then_stop)
        stream(*arguments)

    land_third(2)
    assert_matches_sql(stream(*arguments), odd_dir, stream.__name__)


def test_backfill_of_a_single_file_takes_several_batches_once(spark, odd_dir, tmp_path):
    for _ in range(2):
        suppliers = stream_supplier_otd(spark, odd_dir, str(tmp_path))
        assert_matches_sql(suppliers, odd_dir, "stream_supplier_otd")
        assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3


@pytest.mark.parametrize(("options", "batches"), [({}, 3), ({"batch_rows": 2}, 5)])
def test_folder_of_one_file_takes_several_batches(
    spark, tmp_path, land, options, batches
):
    land("updates", [update(n, "2018-04-01", order(f"o{n}")) for n in range(9)])
    state = stream_order_state(spark, str(tmp_path), f"{tmp_path}/target", **options)
    assert state.count() == 9
    assert len(list(tmp_path.glob("target/checkpoint/commits/[0-9]*"))) == batches


@pytest.mark.parametrize("file", ["", "part.parquet"], ids=["one file", "folder"])
def test_rewritten_source_is_not_resumed(spark, tmp_path, file):
    feed = table_path(tmp_path, "updates") / file
    write_table(feed, "updates", [update(1, "2018-04-01", order("a"))])
    stream_order_state(spark, str(tmp_path), f"{tmp_path}/target")
    write_table(feed, "updates", [update(2, "2018-04-02", order("b"))])
    with pytest.raises(RuntimeError, match="was rewritten"):
        stream_order_state(spark, str(tmp_path), f"{tmp_path}/target")


def test_archive_that_grew_is_not_resumed(spark, tmp_path):
    def add_to_archive(name):
        file = (name, "orders", ",".join(STAGING_COLUMNS["orders"]))
        part = create_literal_df(spark, [file], ARCHIVE_SCHEMA)
        part.write.parquet(f"{tmp_path}/{ARCHIVE_TABLE}", mode="append")

    add_to_archive("a.csv")
    stream_order_files(spark, str(tmp_path), f"{tmp_path}/target")
    add_to_archive("b.csv")
    with pytest.raises(RuntimeError, match="was rewritten"):
        stream_order_files(spark, str(tmp_path), f"{tmp_path}/target")


def test_order_files_with_other_columns_are_refused(spark, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "a.csv").write_text(
        ",".join(reversed(STAGING_COLUMNS["orders"]))
    )
    with pytest.raises(ValueError, match="must start with the columns"):
        stream_order_files(spark, str(tmp_path))


def test_later_file_with_other_columns_stops_the_stream(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    query = start_order_files(
        spark, f"{tmp_path}/landing", str(tmp_path), every="100 milliseconds"
    )
    swapped = (
        ",".join(reversed(STAGING_COLUMNS["orders"])) + "\n" + ",".join(order("a"))
    )
    (tmp_path / "a.csv").write_text(swapped)
    os.link(tmp_path / "a.csv", tmp_path / "landing" / "a.csv")
    with pytest.raises(StreamingQueryException, match="must start with the columns"):
        query.awaitTermination(60)


def test_order_becomes_overdue_by_the_clock_and_leaves_on_delivery(
    spark, tmp_path, land
):
    def overdue_after(*message):
        land("updates", [update(*message)])
        listed = stream_overdue_orders(spark, str(tmp_path), f"{tmp_path}/target")
        return [
            (row.order_id, row.days_overdue, row.waiting_on) for row in listed.collect()
        ]

    waiting = order(
        "a", status=None, carrier=None, delivered=None, promised="2018-03-15"
    )
    assert overdue_after(1, "2018-03-15 23:00:00", waiting) == []
    assert overdue_after(2, "2018-03-18", order("b")) == [("a", 3, "supplier")]
    assert overdue_after(3, "2018-03-02", order("a")) == [("a", 3, "supplier")]
    assert overdue_after(4, "2018-03-16", order("a")) == []


def test_review_may_come_before_its_order(spark, tmp_path, land):
    def cases_after(orders, reviews):
        land("orders", orders)
        land("order_reviews", reviews)
        cases = stream_late_complaints(spark, str(tmp_path), f"{tmp_path}/target")
        return [(row.order_id, row.review_score_min) for row in cases.collect()]

    assert (
        cases_after([order("punctual")], [review("a", "2"), review("punctual", "1")])
        == []
    )
    assert cases_after([order("a", promised=TOO_EARLY)] * 2, [review("a", "5")]) == [
        ("a", 2)
    ]
    assert cases_after([], [review("a", "1")]) == [("a", 1)]


def test_sample_order_files_equal_a_batch_read(spark, sample_dir, staged, tmp_path):
    _, records = read_archived_records(sample_dir, "orders")
    parsed = staged(orders=[record[1:] for record in records])
    for _ in range(2):
        stored = stream_order_files(spark, sample_dir, str(tmp_path))
        assert_rows_equal(
            stored.select("file_name", "order_id"), [record[:2] for record in records]
        )
        assert_matches_sql(stored.drop("file_name"), parsed, "core_orders")


def test_running_stream_takes_each_file_once_however_old(spark, tmp_path):
    landing = tmp_path / "landing"
    target = f"{tmp_path}/target"
    landing.mkdir()
    text = ",".join(STAGING_COLUMNS["orders"]) + "\r\n" + ",".join(order("same"))
    for name, modified in {
        "first.csv": 1_700_000_000,
        "older.csv": 1_500_000_000,
    }.items():
        (landing / name).write_bytes(text.encode())
        os.utime(landing / name, (modified, modified))
        query = start_order_files(spark, str(landing), target, every="100 milliseconds")
        query.processAllAvailable()
        query.stop()
    stored = read_order_files(spark, target).select("file_name", "order_id")
    assert_rows_equal(stored, [("first.csv", "same"), ("older.csv", "same")])
