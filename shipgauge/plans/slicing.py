"""Apply a view to the star schema, propagating filters and attributes to related tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.dates import DATE_ATTRIBUTES, date_attribute, falls_in
from shipgauge.operators.joins import skew_safe_join
from shipgauge.periods import ALL_DATES, Period, month_end
from shipgauge.plans.dimensions import build_date_spine
from shipgauge.plans.schemas import (
    CUSTOMER_STATE,
    ITEMS,
    ORDERS,
    QUALITY,
    SEGMENT_COLUMNS,
)
from shipgauge.plans.star import StarSchema, open_star_schema
from shipgauge.view import DEFAULT_VIEW, DIMENSIONS, NO_SEGMENT, View

# Dimensions related to each table. "order", "item" and "check" refer to the table's own columns.
RELATED_DIMENSIONS = {
    ORDERS: ("date", "customer", "order"),
    ITEMS: ("date", "customer", "seller", "product", "order", "item"),
    QUALITY: ("check",),
}


class Attribute(NamedTuple):
    """A grouping attribute. ``column`` is set if it must be looked up in a dimension table."""

    dimension: str
    column: str | None = None


ATTRIBUTES = {
    **{name: Attribute("date") for name in DATE_ATTRIBUTES},
    "is_analysis_period": Attribute("date"),
    "customer_id": Attribute("customer"),
    "customer_unique_id": Attribute("customer", "customer_unique_id"),
    "customer_zip_prefix": Attribute("customer", "zip_prefix"),
    "customer_city": Attribute("customer", "city"),
    "customer_state": Attribute("customer", "state"),
    "seller_id": Attribute("seller"),
    "seller_city": Attribute("seller", "city"),
    "seller_state": Attribute("seller", "state"),
    "abc_segment": Attribute("seller", "abc_segment"),
    "otd_segment": Attribute("seller", "otd_segment"),
    "product_id": Attribute("product"),
    "category": Attribute("product", "category"),
    "weight_g": Attribute("product", "weight_g"),
    "order_status": Attribute("order"),
    "delivery_on_time": Attribute("order"),
    "is_complaint": Attribute("order"),
    "handover_on_time": Attribute("item"),
    "check_id": Attribute("check"),
    "check_name": Attribute("check"),
    "dimension": Attribute("check"),
    "table_name": Attribute("check"),
}


def get_dimension_attributes(attributes: Sequence[str], *dimensions: str) -> list[str]:
    """Return the attributes that belong to any of the given dimensions."""
    return [name for name in attributes if ATTRIBUTES[name].dimension in dimensions]


def _apply_filters(df: DataFrame, conditions: Sequence[Column | str]) -> DataFrame:
    for condition in conditions:
        df = df.where(condition)
    return df


@dataclass(frozen=True)
class Slice:
    """A star schema and a view. Filtering is deferred because some measures override the view."""

    star: StarSchema
    view: View

    def seen_as(self, view: View) -> Slice:
        return Slice(self.star, view)

    @cached_property
    def purchase_months(self) -> list[date]:
        """The start date of each month that has orders, ignoring the view's filters."""
        months = (
            self.star.fact(ORDERS)
            .select(date_attribute("month_start"))
            .dropna()
            .distinct()
        )
        return sorted(month for (month,) in months.collect())

    @property
    def calendar(self) -> Period:
        """The time axis range: the selected period, or else the span of all months with orders."""
        if self.view.period != ALL_DATES:
            return self.view.period
        months = [
            Period(day, month_end(day.year, day.month)) for day in self.purchase_months
        ]
        return Period.spanning(months)

    def dated(self) -> Slice:
        """Return this slice restricted to its calendar range, which excludes null dates."""
        return self.seen_as(self.view.during(self.calendar))

    def days(self) -> DataFrame:
        """Return a date spine of every selected ``purchase_date``, with or without activity."""
        return self.on_selected_days(build_date_spine(self.star.spark, self.calendar))

    def on_selected_days(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``purchase_date`` matches the view's date attribute filters."""
        conditions = self.view.conditions_on("date")
        if not conditions:
            return df
        enriched = self.with_date_attributes(df.where("purchase_date IS NOT NULL"))
        return _apply_filters(enriched, conditions).select(df.columns)

    def with_date_attributes(self, df: DataFrame) -> DataFrame:
        """Add all date attributes, deriving them from ``purchase_date`` to avoid a join."""
        in_analysis = falls_in(self.view.policy.analysis_period).alias(
            "is_analysis_period"
        )
        return df.select("*", *map(date_attribute, DATE_ATTRIBUTES), in_analysis)

    def orders(self, *attributes: str) -> DataFrame:
        """Return the filtered order fact with the given dimension attributes."""
        return self.fact(ORDERS, attributes)

    def items(self, *attributes: str) -> DataFrame:
        """Return the filtered item fact with the given dimension attributes."""
        return self.fact(ITEMS, attributes)

    def fact(
        self,
        name: str,
        attributes: Sequence[str] = (),
        also_during: Sequence[Period] = (),
    ) -> DataFrame:
        """Return a fact table filtered by the view, with the given dimension attributes.

        Rows with an unmatched dimension key are kept with null attributes, so groups sum to the
        total. With ``also_during``, every day in those periods and the selected range is included,
        and the caller is responsible for applying ``on_selected_days``.
        """
        view = self.view
        lookup_attrs = [
            attribute for attribute in attributes if ATTRIBUTES[attribute].column
        ]
        needs_only_state = get_dimension_attributes(lookup_attrs, "customer") == [
            CUSTOMER_STATE
        ]
        with_state = needs_only_state or view.role_state is not None
        df = self.star.fact(name, [view.period, *also_during], with_state=with_state)
        if not also_during:
            df = self.on_selected_days(df)
        if with_state:
            lookup_attrs = [
                attribute for attribute in lookup_attrs if attribute != CUSTOMER_STATE
            ]
        if view.role_state is not None:
            df = df.where(F.col(CUSTOMER_STATE) == view.role_state)
        if name == ITEMS:
            df = self.picked(df)
        for dimension in DIMENSIONS:
            if dimension in RELATED_DIMENSIONS[name]:
                df = self._relate(
                    df, dimension, get_dimension_attributes(lookup_attrs, dimension)
                )
        return df

    def members(self, dimension: str, *, labelled: bool = False) -> DataFrame:
        """Return a dimension table with the view's filters on that dimension applied."""
        conditions = self.view.conditions_on(dimension)
        # Segment labels require an item scan unless already stored, so add them only if needed.
        has_segment_filter = any(
            name in str(conditions).lower() for name in SEGMENT_COLUMNS
        )
        if dimension == "seller" and (labelled or has_segment_filter):
            return _apply_filters(self.star.labelled_sellers(), conditions)
        return _apply_filters(self.star.table(f"dim_{dimension}"), conditions)

    def picked(self, df: DataFrame) -> DataFrame:
        """Apply the view's seller ID and segment filters, if any."""
        view = self.view
        if view.seller_ids is not None:
            df = df.where(F.col("seller_id").isin(list(view.seller_ids)))
        segments = zip(SEGMENT_COLUMNS, (view.abc_segments, view.otd_segments))
        conditions = [
            F.nvl(name, F.lit(NO_SEGMENT)).isin(*values)
            for name, values in segments
            if values
        ]
        if not conditions:
            return df
        labels = self.star.labelled_sellers().select("seller_id", *SEGMENT_COLUMNS)
        existing_columns = [name for name in SEGMENT_COLUMNS if name in df.columns]
        labelled = skew_safe_join(df, labels.drop(*existing_columns), "seller_id")
        return _apply_filters(labelled, conditions).select(df.columns)

    def with_seller(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join seller dimension columns onto aggregated rows, placing them after ``seller_id``."""
        sellers = self.star.table("dim_seller").select("seller_id", *columns)
        other_columns = [name for name in df.columns if name != "seller_id"]
        return skew_safe_join(df, sellers, "seller_id").selectExpr(
            "seller_id", *columns, *other_columns
        )

    def _relate(
        self, df: DataFrame, dimension: str, attributes: Sequence[str]
    ) -> DataFrame:
        """Apply a dimension's filters and look up its attributes using at most one join."""
        conditions = self.view.conditions_on(dimension)
        if not conditions and not attributes:
            return df
        join_key = f"{dimension}_id"
        dim_df = self.members(
            dimension, labelled=any(n in SEGMENT_COLUMNS for n in attributes)
        )
        dim_df = dim_df.selectExpr(
            join_key, *(f"{ATTRIBUTES[n].column} AS {n}" for n in attributes)
        )
        return skew_safe_join(df, dim_df, join_key, "inner" if conditions else "left")


def open_slice(spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW) -> Slice:
    """Open a staging or mart directory as a slice with the given view."""
    return Slice(open_star_schema(spark, data_dir, view.policy), view)
