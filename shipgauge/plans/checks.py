"""The data-quality checks. They report findings and never remove a row or stop a run.

To add a check, add an entry to ``CHECKS``. The counts and the lists of failing rows both follow.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipgauge.operators.census import count_duplicates, count_unmatched
from shipgauge.operators.frames import union_by_name
from shipgauge.operators.joins import skew_safe_join
from shipgauge.plans.core import UNKNOWN_CATEGORY, CoreTables


@dataclass(frozen=True)
class Check:
    """A row-level, referential integrity or uniqueness check on one table.

    Attributes:
        fails_when: Row-level check: a SQL predicate on a core row. A null result is not a failure.
        key, listed_in: Referential check: the key must exist in the ``listed_in`` staging table.
        key: On its own, a uniqueness check: the key must be non-null and unique.
    """

    check_id: int
    dimension: str
    table: str
    name: str
    fails_when: str | None = None
    key: str | None = None
    listed_in: str | None = None

    @property
    def counter(self) -> str:
        return f"failed_{self.check_id}"


# Reports list each check by its ID, quality dimension, table and name.
CHECKS = (
    Check(
        1,
        "Completeness",
        "orders",
        "Delivered order without delivery date",
        fails_when="order_status = 'delivered' AND delivered_customer_ts IS NULL",
    ),
    Check(
        2,
        "Completeness",
        "orders",
        "Order without any item",
        key="order_id",
        listed_in="order_items",
    ),
    Check(
        3,
        "Completeness",
        "orders",
        "Order without review",
        key="order_id",
        listed_in="order_reviews",
    ),
    Check(
        4,
        "Validity",
        "orders",
        "Purchase timestamp not convertible",
        fails_when="purchase_ts IS NULL",
    ),
    Check(
        5,
        "Consistency",
        "orders",
        "Handed to carrier before approval",
        fails_when="delivered_carrier_ts < approved_ts",
    ),
    Check(
        6,
        "Consistency",
        "orders",
        "Handed to carrier before purchase",
        fails_when="delivered_carrier_ts < purchase_ts",
    ),
    Check(
        7,
        "Consistency",
        "orders",
        "Delivered to customer before carrier pickup",
        fails_when="delivered_customer_ts < delivered_carrier_ts",
    ),
    Check(
        8,
        "Consistency",
        "orders",
        "Not delivered, but delivery date set",
        fails_when="order_status != 'delivered' AND delivered_customer_ts IS NOT NULL",
    ),
    Check(
        9,
        "Validity",
        "order_items",
        "Price missing or <= 0",
        fails_when="price_brl IS NULL OR price_brl <= 0",
    ),
    Check(
        10, "Uniqueness", "order_reviews", "Duplicate review_id rows", key="review_id"
    ),
    Check(
        11,
        "Completeness",
        "products",
        "Product without category",
        fails_when=f"category = '{UNKNOWN_CATEGORY}'",
    ),
    Check(
        12,
        "Completeness",
        "products",
        "Category missing in translation file",
        fails_when="category_not_translated = 1",
    ),
    Check(
        13,
        "Integrity",
        "order_items",
        "Item with unknown seller",
        key="seller_id",
        listed_in="sellers",
    ),
)


def _count_failures(core: CoreTables, checks: Sequence[Check]) -> DataFrame:
    """Run a group of checks in one pass, returning one row of ``total_rows`` and failure counts."""
    first, read = checks[0], core.staging.read
    if first.fails_when:
        return core.table(first.table).selectExpr(
            "count(*) AS total_rows",
            *(f"count_if({check.fails_when}) AS {check.counter}" for check in checks),
        )
    if first.listed_in:
        references = {check.counter: read(check.listed_in) for check in checks}
        return count_unmatched(read(first.table), first.key, references)
    failure_counts = {check.counter: F.col("surplus_rows") for check in checks}
    return count_duplicates(read(first.table), first.key).withColumns(failure_counts)


def _unpivot_check_counts(counts: DataFrame, checks: Sequence[Check]) -> DataFrame:
    structs = [
        F.struct(
            F.lit(check.check_id).alias("check_id"),
            F.lit(check.dimension).alias("dimension"),
            F.lit(check.table).alias("table_name"),
            F.lit(check.name).alias("check_name"),
            F.col(check.counter).alias("failed_rows"),
            "total_rows",
        )
        for check in checks
    ]
    return counts.select(F.inline(F.array(*structs)))


def run_checks(core: CoreTables, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return one row per check with its failed and total row counts.

    Row-level checks on a table share one scan, and referential checks on a key share one shuffle.
    """
    groups = defaultdict(list)
    for check in checks:
        groups[check.table, check.key, bool(check.listed_in)].append(check)
    return union_by_name(
        _unpivot_check_counts(_count_failures(core, group), group)
        for group in groups.values()
    )


def get_failing_rows(
    core: CoreTables, table: str, df: DataFrame, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return each core row in ``df`` once per row-level or referential check that it fails."""
    table_checks = [check for check in checks if check.table == table]
    check_exprs = [
        F.when(F.expr(c.fails_when), c.check_id) for c in table_checks if c.fails_when
    ]
    failed_ids = F.explode(F.array(*check_exprs).cast("array<int>"))
    failures = [df.withColumn("check_id", failed_ids).where("check_id IS NOT NULL")]
    for check in table_checks:
        if check.listed_in:
            ref_keys = core.staging.read(check.listed_in).select(check.key).distinct()
            unmatched = skew_safe_join(df, ref_keys, check.key, "left_anti")
            failures.append(unmatched.withColumn("check_id", F.lit(check.check_id)))
    return union_by_name(failures)


def failed_checks(table: str, key_exists: Mapping[str, Column]) -> Column:
    """Return an array of the IDs of the row-level and referential checks that a core row fails.

    ``key_exists`` maps each referenced table to a flag for whether it contains the row's key.
    """

    def fails(check: Check) -> Column:
        if check.listed_in:
            return ~F.coalesce(key_exists[check.listed_in], F.lit(False))
        return F.expr(check.fails_when)

    return F.array_compact(
        F.array(*(F.when(fails(c), c.check_id) for c in get_table_checks(table)))
    )


def get_table_checks(table: str) -> list[Check]:
    return [check for check in CHECKS if check.table == table]
