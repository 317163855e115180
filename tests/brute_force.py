"""Plain Python reference implementations of the library's distributed computations."""

from __future__ import annotations

import csv
import io
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow.parquet as pq


def min_connected_nodes(edges: Iterable[Iterable[Hashable]]) -> dict:
    """Map each node to the minimum node in its connected component."""
    component_by_node = {}
    for edge in edges:
        merged = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def parse_csv(text: str) -> tuple[list[str], list[tuple]]:
    """Parse CSV text into a normalized header and a list of records."""
    lines = io.StringIO(text.removeprefix("\ufeff"), newline="")
    header, *records = filter(None, csv.reader(lines))
    rows = [tuple(field or None for field in record) for record in records]
    return [name.strip().lower() for name in header], rows


def read_archived_records(data_dir: str, table: str) -> tuple[list[str], list[tuple]]:
    """Return an archived table's header and records, each record prefixed with its file name."""
    header, rows = [], []
    for file in pq.read_table(Path(data_dir, "csv_files.parquet")).to_pylist():
        if file["folder"] == table:
            header, records = parse_csv(file["csv_text"])
            rows += [(file["file_name"], *record) for record in records]
    return header, rows
