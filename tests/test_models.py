"""Test the models against held-out data and a NumPy reference fit, and check for data leakage."""

import json
import math

import numpy as np
import pytest

from shipgauge import Period, open_slice
from shipgauge.models import late_risk
from shipgauge.models.clusters import FEATURE_COLUMNS, supplier_clusters
from shipgauge.models.complaint_odds import complaint_driver_model
from shipgauge.models.forecast import supplier_volume_forecast
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.marketplace import TOO_EARLY, item, generate_dirty_marketplace, order, review

SCORED_ORDERS_SQL = """
    SELECT order_id, max(1 - delivery_on_time) FROM result
    WHERE order_id IS NOT NULL AND purchase_date >= '2018-05-01' GROUP BY order_id"""


def test_late_risk_meets_auc_threshold_on_held_out_orders(spark, sample_dir, tmp_path):
    rows = late_risk.late_delivery_risk_model(
        spark, sample_dir, target=str(tmp_path)
    ).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        fetch_sql_rows(sample_dir, "period_orders", SCORED_ORDERS_SQL),
    )
    late_scores, on_time_scores = (
        [row[2] for row in rows if row.is_late == label] for label in (1, 0)
    )
    auc = (np.sign(np.subtract.outer(late_scores, on_time_scores)).mean() + 1) / 2
    assert auc >= 0.65
    reported_auc = json.loads((tmp_path / "evaluation.json").read_text())[
        "area_under_roc"
    ]
    assert reported_auc == pytest.approx(auc, abs=1e-9)
    holdout_period = Period.of("2018-05-01", "2018-08-31")
    assert_rows_equal(
        late_risk.score(
            open_slice(spark, sample_dir), f"{tmp_path}/model", holdout_period
        ),
        rows,
    )


def test_late_risk_does_not_leak_post_purchase_data(spark, odd_dir, staged):
    scores = late_risk.late_delivery_risk_model(spark, odd_dir).collect()
    assert_rows_equal(
        [row[:2] for row in scores],
        fetch_sql_rows(odd_dir, "period_orders", SCORED_ORDERS_SQL),
    )
    assert all(0 <= row.late_probability <= 1 for row in scores)

    scored_ids = {row.order_id for row in scores}
    tables = generate_dirty_marketplace()
    overrides = {
        "status": "canceled",
        "approved": "2018-01-01",
        "carrier": "2018-04-01",
    }
    tables["orders"] = [
        (
            order(row[0], row[3], customer=row[1], promised=row[7], **overrides)
            if row[0] in scored_ids
            else row
        )
        for row in tables["orders"]
    ]
    tables["order_items"] = [
        (*row[:4], TOO_EARLY, *row[5:]) if row[0] in scored_ids else row
        for row in tables["order_items"]
    ]
    rescored_df = late_risk.late_delivery_risk_model(spark, staged(**tables)).drop(
        "is_late"
    )
    assert dict(rescored_df.collect()) == pytest.approx(
        {row[0]: row[2] for row in scores}, abs=1e-9
    )


def test_late_risk_predicts_even_odds_without_training_data(spark, staged, empty_dir):
    data_dir = staged(orders=[order("new", "2018-06-01", promised=None)])
    assert_rows_equal(
        late_risk.late_delivery_risk_model(spark, data_dir), [("new", None, 0.5)]
    )
    assert late_risk.late_delivery_risk_model(spark, empty_dir).isEmpty()


def assert_maximum_likelihood(spark, data_dir):
    query = "SELECT is_complaint, 1, 1 - delivery_on_time, lead_time_days, item_count FROM result"
    rows = np.array(
        [
            row
            for row in fetch_sql_rows(data_dir, "period_orders", query)
            if None not in row
        ]
    )
    labels = rows[:, 0]
    features = rows[:, 1:].astype(float)
    weights = np.zeros(4)
    for _ in range(100):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        weights += np.linalg.solve(hessian, features.T @ (labels - probabilities))

    coefficients = complaint_driver_model(spark, data_dir).collect()
    assert [row.term for row in coefficients] == [
        "intercept",
        "is_late",
        "lead_time_days",
        "item_count",
    ]
    for row, weight in zip(coefficients, weights):
        assert row[1:] == pytest.approx((weight, math.exp(weight), len(rows)), rel=1e-6)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_complaint_odds_maximise_the_likelihood(spark, request, data):
    assert_maximum_likelihood(spark, request.getfixturevalue(data))


@pytest.mark.parametrize("score", ["1", "5"])
def test_complaint_odds_converge_with_item_count_outlier(spark, staged, score):
    tables = generate_dirty_marketplace()
    tables["orders"].append(order("enormous"))
    tables["order_items"] += [item("enormous")] * 100_000
    tables["order_reviews"].append(review("enormous", score))
    assert_maximum_likelihood(spark, staged(**tables))


@pytest.mark.parametrize("scores", [[], ["5", "5"], ["1", "5"]])
def test_complaint_odds_return_all_terms_without_unique_fit(spark, staged, scores):
    data_dir = staged(
        orders=[order(f"o{n}") for n in range(len(scores))],
        order_reviews=[review(f"o{n}", score) for n, score in enumerate(scores)],
    )
    coefficients = complaint_driver_model(spark, data_dir).collect()
    assert [row.training_rows for row in coefficients] == [len(scores)] * 4


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = supplier_clusters(spark, data_dir).collect()
    query = f"SELECT seller_id, {', '.join(FEATURE_COLUMNS)} FROM result"
    scorecard_rows = fetch_sql_rows(data_dir, "supplier_scorecard", query)
    assert_rows_equal(
        [row[:4] for row in rows],
        [row for row in scorecard_rows if None not in row[1:]],
    )

    features = np.array([row[1:4] for row in rows])
    labels = np.array([row.cluster for row in rows])
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in labels]
    )
    distances = np.linalg.norm(scaled_features - centroids, axis=1)
    assert set(labels) == {0, 1, 2, 3}
    assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-9)
    assert (distances**2).sum() <= 0.6 * (scaled_features**2).sum()


def test_clusters_are_independent_of_input_partitioning(
    spark, configure, odd_dir, odd_mart
):
    expected = supplier_clusters(spark, odd_dir).collect()
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    )
    assert_rows_equal(supplier_clusters(spark, odd_mart), expected)


def test_identical_suppliers_share_a_cluster(spark, staged, empty_dir):
    data_dir = staged(
        orders=[order("o")],
        order_items=[item("o", "a"), item("o", None)] * 20,
        order_reviews=[review("o", "5")],
    )
    assert_rows_equal(
        supplier_clusters(spark, data_dir).select("cluster", "distance"), [(0, 0.0)] * 2
    )
    assert supplier_clusters(spark, empty_dir).isEmpty()


def test_fewer_distinct_feature_vectors_than_clusters(spark, staged):
    data_dir = staged(
        orders=[order("o")],
        order_items=[item("o", "a"), item("o", "b"), item("o", "late", limit=TOO_EARLY)]
        * 20,
        order_reviews=[review("o", "5")],
    )
    cluster_by_seller = dict(
        supplier_clusters(spark, data_dir).select("seller_id", "cluster").collect()
    )
    assert cluster_by_seller["a"] == cluster_by_seller["b"] != cluster_by_seller["late"]


VOLUMES_SQL = """
    SELECT seller_id, month, count(*) FILTER (year_month = month),
           count(*) FILTER (year_month = '2018-05')
    FROM (SELECT *, unnest(['2018-06', '2018-07', '2018-08']) AS month FROM result)
    WHERE seller_id IS NOT NULL
    GROUP BY ALL HAVING count(*) FILTER (year_month < '2018-06') >= 20"""


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_forecast_covers_eligible_suppliers(spark, request, data):
    data_dir = request.getfixturevalue(data)
    forecast_df = supplier_volume_forecast(spark, data_dir)
    assert_rows_equal(
        forecast_df.drop("forecast_items"),
        fetch_sql_rows(data_dir, "period_items", VOLUMES_SQL),
    )
    assert all(0 <= row.forecast_items < math.inf for row in forecast_df.collect())


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    rows = supplier_volume_forecast(spark, sample_dir).collect()
    total_abs_error = sum(abs(row.forecast_items - row.actual_items) for row in rows)
    assert total_abs_error <= 0.95 * sum(
        abs(row.last_month_items - row.actual_items) for row in rows
    )


def test_forecast_for_new_constant_volume_supplier_does_not_leak_future_data(
    spark, staged
):
    volumes = {"2018-03-31": 10, "2018-04-01": 10, "2018-05-31": 10, "2018-06-01": 500}
    data_dir = staged(
        orders=[order(day, day) for day in volumes],
        order_items=[item(day) for day, count in volumes.items() for _ in range(count)],
    )
    assert_rows_equal(
        supplier_volume_forecast(spark, data_dir),
        [
            ("s1", f"2018-0{month}", 10.0, 500 if month == 6 else 0, 10)
            for month in (6, 7, 8)
        ],
    )
