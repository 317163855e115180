"""Compare each result that has a reference SQL query with that query's output, cell by cell."""

import inspect

import pytest

from shipgauge import crosscheck
from shipgauge.cli import discover_entry_points
from tests.compare import assert_matches_sql

CROSSCHECKED_ENTRY_POINTS = {
    name: run
    for name, run in discover_entry_points().items()
    if name in crosscheck.names()
}
STAR_SCHEMA_ENTRY_POINTS = [
    name
    for name in CROSSCHECKED_ENTRY_POINTS
    if "view" in inspect.signature(CROSSCHECKED_ENTRY_POINTS[name]).parameters
]


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", CROSSCHECKED_ENTRY_POINTS)
def test_result_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(CROSSCHECKED_ENTRY_POINTS[name](spark, data_dir), data_dir, name)


@pytest.mark.parametrize(
    "name", [*STAR_SCHEMA_ENTRY_POINTS, "fact_orders", "fact_order_items"]
)
def test_materialized_mart_matches_reference_sql(spark, odd_dir, odd_mart, name):
    assert_matches_sql(CROSSCHECKED_ENTRY_POINTS[name](spark, odd_mart), odd_dir, name)
