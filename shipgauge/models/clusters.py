"""K-means supplier clustering, complementing the fixed traffic-light thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.operators.joins import skew_safe_join
from shipgauge.operators.kmeans import with_clusters
from shipgauge.plans.slicing import open_slice
from shipgauge.reports.scorecard import relevant_suppliers
from shipgauge.sources.workspace import materialize
from shipgauge.view import DEFAULT_VIEW, View

FEATURE_COLUMNS = ("supplier_otd", "avg_processing_days", "supplier_complaint_rate")


def _standardise_features(df: DataFrame) -> DataFrame:
    """Add a ``point`` array column of feature z-scores, using 0 for constant features."""
    stats_df = df.selectExpr(
        *(f"avg({c}) AS mean_{c}" for c in FEATURE_COLUMNS),
        *(
            f"if(min({c}) < max({c}), stddev_pop({c}), NULL) AS spread_{c}"
            for c in FEATURE_COLUMNS
        ),
    )
    z_scores = [
        F.expr(f"coalesce(({c} - mean_{c}) / spread_{c}, 0)") for c in FEATURE_COLUMNS
    ]
    return skew_safe_join(df, stats_df, []).select(
        *df.columns, F.array(z_scores).alias("point")
    )


def supplier_clusters(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW, num_clusters: int = 4
) -> DataFrame:
    """Cluster relevant suppliers by on-time delivery, processing time and complaint rate.

    ``distance`` is the Euclidean distance to the cluster centroid, in standard deviations.
    """
    suppliers_df = relevant_suppliers(
        open_slice(spark, data_dir, view), FEATURE_COLUMNS
    ).dropna(subset=FEATURE_COLUMNS)
    standardised_df = materialize(_standardise_features(materialize(suppliers_df)))
    clustered_df = with_clusters(standardised_df, "seller_id", num_clusters)
    dims = range(len(FEATURE_COLUMNS))
    centroids_df = clustered_df.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("point")[dim]) for dim in dims)).alias("centre")
    )
    distance = F.sqrt(
        sum((F.col("point")[dim] - F.col("centre")[dim]) ** 2 for dim in dims)
    )
    joined_df = clustered_df.join(
        F.broadcast(centroids_df), "cluster"
    )  # one centroid per cluster
    return joined_df.select(
        "seller_id", *FEATURE_COLUMNS, "cluster", distance.alias("distance")
    )
