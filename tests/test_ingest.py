"""Tests that CSV exports are ingested into staging without losing or altering values."""

import logging
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import CALL_COMMAND_NAME

from shipgauge.jobs.ingest import (
    load_by_manifest,
    load_staging,
    load_whole_export,
    scan_review_csv,
    stage_export,
)
from shipgauge.sources import files
from shipgauge.sources.csv_text import read_csv, read_csv_stream
from shipgauge.sources.staging import ALL_TABLES, Staging
from shipgauge.streaming.order_files import stream_order_files
from tests.brute_force import read_archived_records
from tests.compare import assert_rows_equal

# Synthetic edge-case fragments that CSV readers often mishandle.
FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\n\n",
    "\\",
    "#",
    "é",
    "😀",
    "\t",
    "NA",
    "007",
]
FRAGMENTS += [
    "null",
    "'",
    "\r",
    "\r",
    "\uffff",
    "\x00",
    "\x85",
    "\u2028",
    "\ufeff",
    "e\u0301",
]


def random_csv_file(rng: random.Random) -> tuple[str, list[tuple]]:
    """Return well-formed CSV text in a random dialect, along with its expected records."""
    quote_all = rng.random() < 0.4

    def format_field(value: str) -> str:
        needs_quotes = quote_all or set(value) & set(',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def format_row(values) -> str:
        return ",".join(map(format_field, values))

    def make_newlines(*counts: int) -> str:
        return rng.choice(["\n", "\r\n"]) * rng.choice(counts)

    records = [
        ["".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 2, 5]))) for _ in range(3)]
        for _ in range(rng.choice([0, 1, 12]))
    ]
    text = rng.choice(["", "\ufeff"]) + make_newlines(0, 0, 1)
    text += format_row(rng.choice(["abc", "ABC", [" A ", " b", "c "]]))
    text += "".join(
        make_newlines(1, 1, 2) + format_row(record) for record in records
    ) + make_newlines(0, 1, 2)
    return text, [tuple(value or None for value in record) for record in records]


@pytest.mark.parametrize("packed", [False, True])
def test_random_csv_dialects_round_trip(spark, tmp_path, packed):
    rng = random.Random(5)
    names = [f"{n}.csv" for n in range(150)] + ["007", "a b+c%20é=[1].csv"]
    csv_files = {name: random_csv_file(rng) for name in names}
    if packed:
        contents = [text for text, _ in csv_files.values()]
        archive = {
            "file_name": names,
            "folder": ["order_reviews"] * len(names),
            "csv_text": contents,
        }
        pq.write_table(pa.table(archive), tmp_path / "csv_files.parquet")
    else:
        (tmp_path / "order_reviews").mkdir()
        for name, (text, _) in csv_files.items():
            (tmp_path / "order_reviews" / name).write_bytes(text.encode())

    reviews_df = scan_review_csv(spark, str(tmp_path))
    assert reviews_df.columns == ["file_name", "a", "b", "c"]
    assert_rows_equal(
        reviews_df,
        [(name, *row) for name, (_, rows) in csv_files.items() for row in rows],
    )


def test_small_input_splits_and_streaming_preserve_records(spark, configure, tmp_path):
    rng = random.Random(6)
    records = [("\r", None, None), ("x" * 500, "\n" * 500, "x\r")]
    (tmp_path / "in").mkdir()
    edge_case_csv = (
        "\r\n" * 200 + f'a,b,c\n"\r",,\n{records[1][0]},"{records[1][1]}","x\r"'
    )
    (tmp_path / "in" / "tricky.csv").write_bytes(edge_case_csv.encode())
    for file_index in range(25):
        text, file_records = random_csv_file(rng)
        (tmp_path / "in" / f"{file_index}.csv").write_bytes(text.encode())
        records += file_records

    stream_df = read_csv_stream(spark.readStream, f"{tmp_path}/in", "abc").drop(
        "file_name"
    )
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/log"
    ).awaitTermination()
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), records)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "53",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert_rows_equal(read_csv(spark, f"{tmp_path}/in"), records)


@pytest.mark.parametrize(
    ("second_file", "multi_line", "complaint"),
    [
        ("b,a\n1,2", True, "has the header"),
        ("b,a\n1,2", False, "has the header"),
        ('a,b\n1,"2', True, "unclosed quote"),
        ('a,b\n1,"2\n"', False, "line break"),
        ('a,b\n1,"2\r"', False, "line break"),
        ("a,b\n1,2,3", True, "more fields"),
    ],
)
def test_rejects_malformed_or_mismatched_csv(
    spark, tmp_path, second_file, multi_line, complaint
):
    (tmp_path / "1.csv").write_text("a,b\n1,2")
    (tmp_path / "2.csv").write_bytes(second_file.encode())
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), multi_line=multi_line).collect()


def test_hidden_file_is_skipped_and_logged(spark, tmp_path, caplog):
    (tmp_path / "sellers").mkdir()
    for name in ("1.csv", "_3.csv"):
        (tmp_path / "sellers" / name).write_text("seller_id\ns")
    loads = stage_export(spark, str(tmp_path), f"{tmp_path}/staging")
    assert (
        "sellers",
        "loaded",
        1,
        0,
        "seller_id",
    ) in loads and "_3.csv is skipped" in caplog.text


def test_manifest_load_reports_status_of_every_file(spark, tmp_path):
    source_dir = tmp_path / "in"
    staging = Staging(spark, f"{tmp_path}/staging")
    source_dir.mkdir()
    contents = {
        "orders.csv": "A,b\n1,\n1,",
        "_x y%.txt": "a,B\n2,2",
        "[bare]": "a,b",
        "zero": "",
    }
    for name, text in {**contents, "sellers.csv": "x\n1", "points": "lat\n1"}.items():
        (source_dir / name).write_text(text)
    manifest = dict.fromkeys(contents, "sellers") | {
        "points": "geolocation",
        "gone": "orders",
    }
    assert_rows_equal(
        load_by_manifest(spark, str(source_dir), manifest, staging.folder),
        [
            ("orders.csv", "sellers", "loaded", 2, 2),
            ("_x y%.txt", "sellers", "loaded", 1, 0),
            ("[bare]", "sellers", "loaded", 0, 0),
            ("zero", "sellers", "loaded", 0, 0),
            ("sellers.csv", None, "unlisted", None, None),
            ("points", "geolocation", "not_requested", None, None),
            ("gone", "orders", "missing", None, None),
        ],
    )
    assert (
        staging.present_tables() == ["sellers"] and len(list(source_dir.iterdir())) == 6
    )
    assert_rows_equal(
        staging.read_as_loaded("sellers"), [("1", None), ("1", None), ("2", "2")]
    )
    load_staging(
        spark, str(source_dir), staging.folder, with_geolocation=True, manifest=manifest
    )
    assert staging.present_tables() == ["sellers", "geolocation"]
    with pytest.raises(ValueError, match="unknown tables"):
        load_by_manifest(spark, str(source_dir), {"points": "places"})


def write_small_files(output_dir, count: int) -> list[str]:
    output_dir.mkdir()
    names = [f"{n}.csv" for n in range(count)]
    for name in names:
        (output_dir / name).write_text(f"a,b\n{name},")
    return names


def test_small_files_share_tasks_and_are_not_inlined_in_query_plan(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "8m"})
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    names = write_small_files(tmp_path / "in", 40 * sc.defaultParallelism)
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        report_df = load_by_manifest(
            spark, f"{tmp_path}/in", dict.fromkeys(names, "sellers")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows_equal(report_df, [(name, "sellers", "loaded", 1, 1) for name in names])

    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert max(stage.numTasks for stage in stages) <= len(names) / 4
    assert names[-1] not in report_df._jdf.queryExecution().analyzed().toString()


def test_listing_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    names = write_small_files(tmp_path / "in", 500) + ["a, b%20+é\\n\n.csv", "_hidden"]
    for name in names:
        (tmp_path / "in" / name).touch()
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def record_and_send(command, *args, **kwargs):
        calls.append(command.startswith(CALL_COMMAND_NAME))
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_and_send)
    assert sorted(files.list_child_names(spark, f"{tmp_path}/in")) == sorted(names)
    assert 0 < sum(calls) < 50


def test_failed_read_leaves_spark_conf_unchanged(spark, configure, tmp_path):
    configure({"spark.sql.files.openCostInBytes": "1"})
    original_conf = spark.conf.getAll
    (tmp_path / "1.csv").write_text('a\n"1')
    with pytest.raises(ValueError, match="unclosed quote"):
        read_csv(spark, str(tmp_path))
    assert spark.conf.getAll == original_conf


def test_empty_directory_without_manifest_returns_empty_report(spark, tmp_path):
    assert load_by_manifest(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("name", ["plain.csv", "a, [b] {c}*.csv"])
def test_header_is_detected_regardless_of_file_name(spark, tmp_path, name):
    (tmp_path / "empty.csv").touch()
    (tmp_path / name).write_bytes("\ufeff Order.Id ,Zip Code\r\n1,01000\r\n".encode())
    df = read_csv(spark, str(tmp_path))
    assert [row.asDict() for row in df.collect()] == [
        {"order.id": "1", "zip code": "01000"}
    ]


def test_single_line_mode_splits_file_into_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    rows = [(f"{n:04d}", "x, y") for n in range(1000)]
    text = "\ufeffA,B\r\n" + "".join(f'{a},"{b}"\r\n' for a, b in rows)
    (tmp_path / "big.csv").write_bytes(text.encode())
    df = read_csv(spark, str(tmp_path / "big.csv"), multi_line=False)
    assert df.columns == ["a", "b"] and df.rdd.getNumPartitions() > 1
    assert_rows_equal(df, rows)


def test_sample_reviews_match_source_records(spark, sample_dir):
    header, rows = read_archived_records(sample_dir, "order_reviews")
    reviews_df = scan_review_csv(spark, sample_dir)
    assert reviews_df.columns == ["file_name", *header]
    assert_rows_equal(reviews_df, rows)


def test_sample_export_is_staged_and_reported(spark, sample_dir, tmp_path):
    load_staging(spark, sample_dir, str(tmp_path))
    report_df = load_whole_export(spark, sample_dir, str(tmp_path))
    expected = []
    for table in ALL_TABLES:
        header, rows = read_archived_records(sample_dir, table)
        if not header:
            expected.append((table, "missing", None, None, None))
            continue
        null_count = sum(row.count(None) for row in rows)
        expected.append((table, "loaded", len(rows), null_count, ",".join(header)))
        assert_rows_equal(
            Staging(spark, str(tmp_path)).read_as_loaded(table),
            [row[1:] for row in rows],
        )
    assert_rows_equal(report_df, expected)


def test_archive_of_unrecognized_files_reports_all_tables_missing(spark, tmp_path):
    archive = {"file_name": ["a.csv", "b.csv"], "folder": ["notes", "Orders"]}
    pq.write_table(
        pa.table({**archive, "csv_text": ["x\n1"] * 2}), tmp_path / "csv_files.parquet"
    )
    assert {row.status for row in load_staging(spark, str(tmp_path)).collect()} == {
        "missing"
    }
    assert scan_review_csv(spark, str(tmp_path)).isEmpty()
    assert stream_order_files(spark, str(tmp_path)).isEmpty()


def test_geolocation_is_skipped_by_default(spark, tmp_path, caplog):
    (tmp_path / "geolocation.csv").write_text("lat\n1\n")
    (tmp_path / "sellers.csv").write_text("seller_id,seller_city\n")
    with caplog.at_level(logging.INFO, "shipgauge"):
        loads = stage_export(spark, str(tmp_path), str(tmp_path / "staging"))
    loaded = [load for load in loads if load.status == "loaded"]
    assert len(loads) == 8 and loaded == [
        ("sellers", "loaded", 0, 0, "seller_id,seller_city")
    ]
    assert "sellers: 0 rows in" in caplog.text and "orders: no files" in caplog.text


def test_unwritable_target_fails_before_reading_source(spark, tmp_path):
    (tmp_path / "a file").write_text("kept")
    with pytest.raises(OSError, match="cannot write"):
        stage_export(spark, str(tmp_path / "no such source"), str(tmp_path / "a file"))
    assert (tmp_path / "a file").read_text() == "kept"


@pytest.mark.parametrize("source", ["no such folder", "."])
def test_invalid_source_raises_file_not_found(spark, tmp_path, source):
    (tmp_path / "notes.csv").touch()
    with pytest.raises(FileNotFoundError):
        stage_export(spark, str(tmp_path / source), str(tmp_path / "staging"))
