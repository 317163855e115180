"""Analysis of the effect of shipping distance on lead time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.dates import falls_in
from shipgauge.functions.parsing import parse_degrees
from shipgauge.functions.ratios import money_ratio
from shipgauge.operators.joins import skew_safe_join
from shipgauge.operators.quantiles import compute_medians
from shipgauge.plans.core import CoreTables
from shipgauge.plans.facts import build_handovers, with_order_rules
from shipgauge.policy import DEFAULT_POLICY, Policy
from shipgauge.sources.staging import Staging
from shipgauge.sources.workspace import materialize

EARTH_RADIUS_KM = 6371
# Bin width of about 100 m. Caps each prefix's histogram at 360,001 bins, regardless of row count.
_CELL_DEGREES = 0.001


def get_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return the median latitude and longitude of each ``zip_prefix`` as a ``place`` struct.

    Unlike the mean, the median is robust to outliers such as points on another continent.
    """
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
        parse_degrees("geolocation_lat", 90).alias("lat"),
        parse_degrees("geolocation_lng", 180).alias("lng"),
    )
    coordinates = materialize(points.dropna()).unpivot(
        "zip_prefix", None, "axis", "degrees"
    )
    medians = compute_medians(
        coordinates, "degrees", ["zip_prefix", "axis"], _CELL_DEGREES
    )
    axes = (
        F.expr(f"max(if(axis = '{axis}', median, NULL)) AS {axis}")
        for axis in ("lat", "lng")
    )
    return medians.groupBy("zip_prefix").agg(F.struct(*axes).alias("place"))


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two points in km, or null if either is null."""
    hav_lat, hav_lng = (
        F.sin(F.radians(start[axis] - end[axis]) / 2) ** 2 for axis in ("lat", "lng")
    )
    haversine = (
        hav_lat
        + F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"])) * hav_lng
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def delivery_by_distance(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    band_km: int = 250,
) -> DataFrame:
    """Aggregate item lead time, on-time rates and freight by distance over the analysis period.

    Distance is measured between the supplier and customer zip prefix centroids. Items missing
    either centroid fall into the null band. Requires a staging directory with geolocation loaded.
    """
    core = CoreTables(Staging(spark, data_dir))
    centroids = materialize(get_zip_centroids(core.staging.read("geolocation")))

    def geocode(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        joined = skew_safe_join(df, centroids, "zip_prefix", "inner")
        return joined.select(key_col, F.col("place").alias(output_col))

    sellers = core.sellers.select("seller_id", "zip_prefix").distinct()
    origins = geocode(sellers, "seller_id", "origin")
    orders = with_order_rules(core.orders).where(falls_in(policy.analysis_period))
    orders = skew_safe_join(
        orders, geocode(core.customers, "customer_id", "destination"), "customer_id"
    )
    items = skew_safe_join(
        build_handovers(core.order_items, orders), origins, "seller_id"
    )
    band = (F.floor(F.col("distance") / band_km) * band_km).cast("int")
    return (
        items.withColumn(
            "distance", great_circle_km(F.col("origin"), F.col("destination"))
        )
        .groupBy(band.alias("band_km"))
        .agg(
            F.count("*").alias("order_items"),
            F.avg("distance").alias("avg_distance_km"),
            F.avg("lead_time_days").alias("avg_lead_time_days"),
            F.avg("handover_on_time").alias("supplier_otd"),
            F.avg("delivery_on_time").alias("delivery_otd"),
            money_ratio(F.sum("freight_brl"), F.count("freight_brl")).alias(
                "avg_freight_brl"
            ),
        )
    )
