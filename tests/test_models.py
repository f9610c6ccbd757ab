"""Tests for the ML jobs, evaluated on a time-based holdout set."""

from __future__ import annotations

import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from plateflow.plans.learning.forecast import forecast_restaurant_orders
from plateflow.plans.learning.outliers import flag_unusual_orders
from plateflow.plans.learning.recommend import recommend_items
from plateflow.plans.learning.risk import (
    predict_order_cancellation,
    predict_payment_failure,
)
from plateflow.plans.learning.segments import segment_customers
from plateflow.schema import STORED_TABLES
from tests.support import (
    collect_column_by_key,
    connect_duckdb,
    collect_sorted_rows,
    write_dataset,
)

MODELS = [
    predict_payment_failure,
    predict_order_cancellation,
    forecast_restaurant_orders,
    recommend_items,
    segment_customers,
    flag_unusual_orders,
]

CREATE_PURCHASES_SQL = """
    CREATE TABLE purchases AS
    SELECT DISTINCT customer_id, item_id, order_date < '2025-10-01' AS is_past
    FROM food_orders JOIN order_lines USING (order_id) JOIN menu_items USING (item_id)
    WHERE quantity > 0 AND order_date IS NOT NULL AND lower(rtrim(status, ' ')) <> 'cancelled'
"""


def connect_with_result(data_dir: str, result_df):
    connection = connect_duckdb(data_dir)
    connection.register("result", result_df.toArrow())
    return connection


def create_modified_dataset(
    data_dir: str, output_dir: Path, table: str, query: str
) -> str:
    for name in STORED_TABLES:
        shutil.copyfile(
            Path(data_dir) / f"{name}.parquet", output_dir / f"{name}.parquet"
        )
    connect_duckdb(data_dir).sql(query).write_parquet(
        str(output_dir / f"{table}.parquet")
    )
    return str(output_dir)


@pytest.mark.parametrize("job", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_payment_risk_beats_per_method_failure_rate_baseline(spark, sample_dir):
    scored_count, expected_count, label_mismatches, log_loss, baseline_log_loss = (
        connect_with_result(sample_dir, predict_payment_failure(spark, sample_dir))
        .sql("""
            WITH settled AS (
                SELECT
                    payment_id, coalesce(lower(rtrim(payment_method, ' ')), '-') AS method,
                    lower(rtrim(payment_status, ' ')) = 'failed' AS y,
                    payment_date < '2025-10-01' AS is_past
                FROM payments
                WHERE lower(rtrim(payment_status, ' ')) IN ('failed', 'completed')
            ),
            rates AS (
                SELECT method,
                    (count(*) FILTER (y AND is_past) + 1) / (count(*) FILTER (is_past) + 2) AS rate
                FROM settled GROUP BY ALL
            )
            SELECT
                count(failure_probability), count(*), count(*) FILTER (y <> failed),
                -avg(ln(if(y, failure_probability, 1 - failure_probability))),
                -avg(ln(if(y, rate, 1 - rate)))
            FROM settled JOIN rates USING (method) LEFT JOIN result USING (payment_id)
            WHERE NOT is_past
        """)
        .fetchall()[0]
    )
    assert scored_count == expected_count > 1000 and label_mismatches == 0
    assert log_loss < baseline_log_loss


def test_payment_risk_uses_smoothed_rate_without_past_failures(spark, tmp_path):
    training_rows = [
        (key, key, "Cash", "completed", 5, datetime(2025, 1, 1)) for key in range(8)
    ]
    holdout_row = (9, 9, None, "FAILED ", -5, datetime(2025, 10, 1))
    data_dir = write_dataset(tmp_path, {"payments": [*training_rows, holdout_row]})
    assert collect_sorted_rows(predict_payment_failure(spark, data_dir)) == [
        (9, True, 0.1)
    ]


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    scored = predict_order_cancellation(spark, sample_dir).toArrow().to_pandas()
    positives = scored.cancelled.sum()
    negatives = (~scored.cancelled).sum()
    rank_sum = scored.cancel_probability.rank()[scored.cancelled].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.62
    assert scored.cancel_probability.mean() == pytest.approx(
        scored.cancelled.mean(), abs=0.03
    )


@pytest.mark.parametrize(
    "job, table, time, status",
    [
        (predict_payment_failure, "payments", "payment_date", "payment_status"),
        (predict_order_cancellation, "food_orders", "order_date", "status"),
    ],
)
def test_holdout_labels_do_not_leak_into_model(
    spark, awkward_dir, tmp_path, job, table, time, status
):
    is_positive = (
        f"{time} >= '2025-10-01' AND lower(rtrim({status})) IN ('failed', 'cancelled')"
    )
    query = f"SELECT * REPLACE (if({is_positive}, 'completed', {status}) AS {status}) FROM {table}"
    original = collect_sorted_rows(job(spark, awkward_dir))
    relabelled = collect_sorted_rows(
        job(spark, create_modified_dataset(awkward_dir, tmp_path, table, query))
    )
    assert any(row[1] for row in original) and not any(row[1] for row in relabelled)
    assert [row[2] for row in relabelled] == pytest.approx([row[2] for row in original])
    assert all(0 < row[2] < 1 for row in original)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    restaurant_count, expected_count, mismatched_actuals, rmse_ratio = (
        connect_with_result(sample_dir, forecast_restaurant_orders(spark, sample_dir))
        .sql("""
            WITH daily AS (
                SELECT restaurant_id, order_date::DATE AS day, count(DISTINCT order_id) AS n
                FROM food_orders JOIN order_lines USING (order_id) JOIN menu_items USING (item_id)
                GROUP BY ALL
            ),
            errors AS (
                SELECT
                    count(*) FILTER (actual_orders <> coalesce(actual.n, 0)) AS wrong,
                    sqrt(avg((predicted_orders - actual_orders) ** 2)) AS ours,
                    sqrt(avg((coalesce(last_week.n, 0) - actual_orders) ** 2)) AS naive
                FROM result AS r
                LEFT JOIN daily AS actual
                    ON actual.restaurant_id = r.restaurant_id AND actual.day = forecast_day
                LEFT JOIN daily AS last_week ON last_week.restaurant_id = r.restaurant_id
                    AND last_week.day - DATE '2025-12-11' = (forecast_day - DATE '2025-12-18') % 7
                GROUP BY r.restaurant_id
                HAVING count(*) = 14 AND min(predicted_orders) >= 0
            )
            SELECT
                count(*),
                (SELECT count(DISTINCT restaurant_id) FROM daily WHERE day < '2025-12-18'),
                sum(wrong),
                avg(ours) / avg(naive)
            FROM errors
        """)
        .fetchall()[0]
    )
    assert restaurant_count == expected_count and mismatched_actuals == 0
    assert rmse_ratio <= 0.85


def test_forecast_captures_weekly_seasonality_and_ignores_holdout(spark, tmp_path):
    saturdays = [datetime(2025, 12, 13) - timedelta(weeks=week) for week in range(30)]
    timestamps = saturdays * 4 + [datetime(2025, 12, 18)] * 50 + [None]
    data_dir = write_dataset(
        tmp_path,
        {
            "menu_items": [(1, 7, "Soup", None, 3)],
            "food_orders": [
                (key, 1, ts, "pending") for key, ts in enumerate(timestamps)
            ],
            "order_lines": [
                (key, key // 2, 1, 0) for key in range(2 * len(timestamps))
            ],
        },
    )
    forecast_df = forecast_restaurant_orders(spark, data_dir)
    predicted = collect_column_by_key(forecast_df, "forecast_day", "predicted_orders")
    assert predicted.pop(date(2025, 12, 20)) == pytest.approx(4, abs=0.01)
    assert predicted.pop(date(2025, 12, 27)) == pytest.approx(4, abs=0.01)
    assert list(predicted.values()) == [0] * 12


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    connection = connect_with_result(sample_dir, recommend_items(spark, sample_dir))
    connection.sql(CREATE_PURCHASES_SQL)
    hits, baseline_hits = connection.sql("""
        WITH past AS (FROM purchases WHERE is_past),
        later AS (FROM purchases WHERE NOT is_past),
        popular AS (
            SELECT customer_id, item_id
            FROM (SELECT DISTINCT customer_id FROM past)
            CROSS JOIN (SELECT item_id, count(*) AS buyers FROM past GROUP BY ALL)
            ANTI JOIN past USING (customer_id, item_id)
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, item_id) <= 10
        )
        SELECT
            (SELECT count(DISTINCT customer_id) FROM result NATURAL JOIN later),
            (SELECT count(DISTINCT customer_id) FROM popular NATURAL JOIN later)
    """).fetchall()[0]
    assert hits >= 1.2 * baseline_hits


def test_holdout_purchases_do_not_affect_recommendations(spark, awkward_dir, tmp_path):
    query = "FROM food_orders WHERE order_date < '2025-10-01'"
    training_only_df = recommend_items(
        spark, create_modified_dataset(awkward_dir, tmp_path, "food_orders", query)
    )
    assert collect_sorted_rows(
        recommend_items(spark, awkward_dir)
    ) == collect_sorted_rows(training_only_df)


def test_recommends_up_to_ten_unpurchased_items_per_customer(spark, awkward_dir):
    connection = connect_with_result(awkward_dir, recommend_items(spark, awkward_dir))
    connection.sql(CREATE_PURCHASES_SQL)
    purchases = dict(
        connection.sql(
            "FROM purchases SELECT customer_id, list(item_id) WHERE is_past GROUP BY 1"
        ).fetchall()
    )
    recommendations = {customer_id: rest for customer_id, *rest in connection.sql("""
            SELECT customer_id, list(item_id), list(position ORDER BY score DESC, item_id)
            FROM result GROUP BY 1
        """).fetchall()}
    candidates = set().union(*purchases.values())
    assert set(recommendations) <= set(purchases)
    assert any(len(candidates - set(items)) < 10 for items in purchases.values())
    for customer_id, purchased_items in purchases.items():
        items, positions = recommendations.get(customer_id, ([], []))
        assert set(items) <= candidates - set(purchased_items)
        assert (
            len(set(items))
            == len(items)
            == min(10, len(candidates - set(purchased_items)))
        )
        assert positions == list(range(1, len(items) + 1))


def test_segments_are_compact_and_converged(spark, sample_dir):
    customers = segment_customers(spark, sample_dir).toArrow().to_pandas()
    features = np.log1p(
        customers[["recency_days", "order_count", "mean_total"]].to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize("totals", [[8], [8, 9], [8, 8.01, 8.02, 8.03, 90000]])
def test_assigns_one_segment_per_distinct_feature_vector(spark, tmp_path, totals):
    amounts = totals + totals[:1] * 200
    orders = [
        (key, key, datetime(2025, 6, 1), "completed", amount)
        for key, amount in enumerate(amounts)
    ]
    segmented_df = segment_customers(
        spark, write_dataset(tmp_path, {"food_orders": orders})
    )
    segments = collect_column_by_key(
        segmented_df.drop("customer_id").distinct(), "mean_total", "segment"
    )
    assert sorted(segments.values()) == list(range(len(totals)))


def test_flags_injected_anomalies_but_not_recurring_bulk_orders(spark, tmp_path):
    bulk_customer_id = 99
    noon = datetime(2025, 5, 5, 12)
    baseline = {
        "quantity": 2,
        "total": 20,
        "time": noon,
        "charged": 1,
        "delay": timedelta(minutes=5),
    }
    anomalies = {
        "quantity": {"quantity": 400},
        "total": {"total": 9000},
        "time_of_day": {"time": noon.replace(hour=3)},
        "payment_amount": {"charged": -1},
        "payment_time": {"delay": timedelta(days=-3)},
    }
    orders = [
        (customer_id, baseline | overrides)
        for customer_id, overrides in enumerate(anomalies.values())
    ]
    orders += [
        (n % 20, baseline | {"quantity": 1 + n % 3, "total": 15 + n % 11})
        for n in range(2000)
    ]
    orders += [(bulk_customer_id, baseline | {"quantity": 400, "total": 9000})] * 30
    tables = {
        "menu_items": [(1, 1, "Soup", None, 10)],
        "food_orders": [],
        "order_lines": [],
    }
    for key, (customer_id, order) in enumerate(orders):
        amount = order["total"] * order["charged"]
        paid_at = order["time"] + order["delay"]
        tables["food_orders"].append(
            (key, customer_id, order["time"], "completed", order["total"])
        )
        tables["order_lines"].append((key, key, 1, order["quantity"]))
        tables.setdefault("payments", []).append(
            (key, key, "Cash", "completed", amount, paid_at)
        )
    tables["food_orders"].append((-1, 500, None, "pending", None))

    flagged_df = flag_unusual_orders(spark, write_dataset(tmp_path, tables))
    assert collect_column_by_key(flagged_df, "order_id", "reasons") == dict(
        enumerate(anomalies)
    )


def test_flags_under_five_percent_of_sample_orders(spark, sample_dir):
    (order_count,) = (
        connect_duckdb(sample_dir).sql("SELECT count(*) FROM food_orders").fetchall()[0]
    )
    assert 0 < flag_unusual_orders(spark, sample_dir).count() < 0.05 * order_count
