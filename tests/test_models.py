"""Tests for model output rows, accuracy on held-out days and absence of data leakage."""

from itertools import product as assignments
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from stockwright.plans import predictions
from stockwright.plans.common import SALES_CTES, STOCK_CTE
from tests.builders import stock_snapshot, day, item, order, product, values
from tests.compare import assert_matches_sql, assert_same_rows

FORECAST_CASES_SQL = f"""
WITH {SALES_CTES},
cases AS (
    SELECT sku, (SELECT max(batch_date) FROM store_orders) - unnest(range(7))::INT AS forecast_date
    FROM products)
SELECT cases.*, coalesce(now.daily_demand, 0) AS actual,
       coalesce(past.daily_demand, 0) AS week_before
FROM cases LEFT JOIN sales now ON now.sku = cases.sku AND now.batch_date = forecast_date
LEFT JOIN sales past ON past.sku = cases.sku AND past.batch_date = forecast_date - 7"""

STOCKOUT_CASES_SQL = f"""
WITH {STOCK_CTE}
SELECT now.sku, now.batch_date, now.current_stock, later.current_stock <= 0 AS ran_out
FROM stock now JOIN stock later ON later.sku = now.sku AND later.batch_date = now.batch_date + 2
WHERE now.current_stock > 0 AND now.sku IN (SELECT sku FROM products)
  AND later.batch_date > (SELECT max(batch_date) FROM stock_snapshots) - 7"""

DELAY_CASES_SQL = """
WITH latest AS (SELECT max(order_date) FROM purchase_lines)
SELECT line_id, supplier_id, order_date + lead_time_days AS due_date,
       received_date IS NULL OR received_date > due_date AS is_late
FROM purchase_lines JOIN suppliers USING (supplier_id)
WHERE order_date > (FROM latest) - 14 AND due_date <= (FROM latest)"""


def read_tables(data_dir, *names):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in names
    }


def compute_roc_auc(df, label_col, score_col):
    pdf = df.toPandas()
    scores = pdf[score_col].to_numpy()
    labels = pdf[label_col].to_numpy()
    margins = np.subtract.outer(scores[labels], scores[~labels])
    return np.mean(np.sign(margins) + 1) / 2


@pytest.mark.parametrize(
    ("job", "cases", "prediction", "most"),
    [
        (predictions.demand_forecast_model, FORECAST_CASES_SQL, "forecast", 1e15),
        (predictions.stockout_risk_model, STOCKOUT_CASES_SQL, "risk", 1),
        (predictions.delivery_delay_model, DELAY_CASES_SQL, "delay_risk", 1),
    ],
    ids=["forecast", "stockouts", "delays"],
)
def test_every_edge_case_gets_a_prediction(
    spark, odd_dir, job, cases, prediction, most
):
    result_df = job(spark, odd_dir)
    assert_matches_sql(result_df.drop(prediction), odd_dir, cases)
    predicted = values(result_df, prediction)
    assert predicted and all(0 <= value <= most for (value,) in predicted)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    pdf = predictions.demand_forecast_model(spark, medium_dir).toPandas()
    errors = pdf[["forecast", "week_before"]].sub(pdf.actual, axis=0).abs().sum()
    assert errors.forecast <= 0.9 * errors.week_before


def test_stockout_model_meets_auc_threshold(spark, medium_dir):
    risks_df = predictions.stockout_risk_model(spark, medium_dir)
    assert compute_roc_auc(risks_df, "ran_out", "risk") >= 0.8


def test_delay_model_meets_auc_threshold(spark, medium_dir):
    risks_df = predictions.delivery_delay_model(spark, medium_dir)
    assert compute_roc_auc(risks_df, "is_late", "delay_risk") >= 0.75


def assert_same_predictions(spark, job, data_dirs, *columns):
    assert_same_rows(
        *(values(job(spark, data_dir), *columns) for data_dir in data_dirs)
    )


def test_forecast_has_no_leakage_from_holdout_week(spark, small_dir, tables):
    table_rows = read_tables(small_dir, "store_orders", "products")
    latest_date = max(row["batch_date"] for row in table_rows["store_orders"])
    for row in table_rows["store_orders"]:
        if (latest_date - row["batch_date"]).days < 7:
            row["items"] = [item(table_rows["products"][0]["sku"], 999)]
    job = predictions.demand_forecast_model
    data_dirs = (small_dir, tables(**table_rows))
    assert_same_predictions(spark, job, data_dirs, "sku", "forecast_date", "forecast")


def test_stockout_risk_has_no_leakage_from_later_days(spark, small_dir, tables):
    def get_first_day_risks(data_dir):
        risks_df = predictions.stockout_risk_model(spark, data_dir)
        risks = values(risks_df, "batch_date", "sku", "risk")
        return [row for row in risks if row[0] == risks[0][0]]

    baseline = get_first_day_risks(small_dir)
    table_rows = read_tables(small_dir, "store_orders", "stock_snapshots", "products")
    table_rows["store_orders"] = [
        row for row in table_rows["store_orders"] if row["batch_date"] < baseline[0][0]
    ]
    for snapshot in table_rows["stock_snapshots"]:
        if snapshot["batch_date"] > baseline[0][0]:
            snapshot["available_qty"] = 0
    assert_same_rows(get_first_day_risks(tables(**table_rows)), baseline)


def test_delay_risk_has_no_leakage_from_holdout_receipts(spark, small_dir, tables):
    job = predictions.delivery_delay_model
    table_rows = read_tables(small_dir, "purchase_lines", "suppliers")
    scored_line_ids = {row.line_id for row in job(spark, small_dir).collect()}
    for line in table_rows["purchase_lines"]:
        if line["line_id"] in scored_line_ids:
            line.update(received_date=None, received_qty=None)
    assert_same_predictions(
        spark, job, (small_dir, tables(**table_rows)), "line_id", "delay_risk"
    )


def test_models_fall_back_to_baselines_without_history(spark, tables):
    data_dir = tables(
        store_orders=[order(item("A", 3))],
        stock_snapshots=[stock_snapshot("A", 5), stock_snapshot("A", 0, on=2)],
        products=[product("A")],
    )
    assert (
        values(predictions.demand_forecast_model(spark, data_dir), "forecast")
        == [(0.0,)] * 7
    )
    assert values(predictions.stockout_risk_model(spark, data_dir)) == [
        ("A", day(0), 5, True, 0.5)
    ]


def write_store_order_tables(tables, line_counts):
    orders = [
        order(*[item(sku)] * line_count, store_id=f"S{store_index:03}")
        for store_index, counts in enumerate(line_counts)
        for sku, line_count in zip("ABC", counts)
    ]
    unknown_sku_order = order(*[item("UNKNOWN")] * 300, store_id="NO-KNOWN-LINES")
    products = [product(sku, category=sku) for sku in "ABC"]
    return tables(store_orders=[*orders, unknown_sku_order], products=products)


def test_segmentation_converges_to_near_optimal_clustering(spark, tables):
    line_counts = np.random.default_rng(5).integers(70, 400, size=(8, 3))
    rows = values(
        predictions.store_segmentation(
            spark, write_store_order_tables(tables, line_counts)
        )
    )
    profiles = line_counts / line_counts.sum(axis=1, keepdims=True)

    def compute_distances(labels):
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in range(4)]
        )
        return np.linalg.norm(profiles[:, None] - centroids, axis=2)

    clusterings = (np.array((0, *rest)) for rest in assignments(range(4), repeat=7))
    min_inertia = min(
        (compute_distances(c)[range(8), c] ** 2).sum()
        for c in clusterings
        if len(set(c)) == 4
    )
    _, sizes, labels, actual_distances = map(np.array, zip(*rows))
    assert sizes.tolist() == line_counts.sum(axis=1).tolist()
    assert actual_distances == pytest.approx(
        compute_distances(labels)[range(8), labels]
    )
    assert actual_distances == pytest.approx(compute_distances(labels).min(axis=1))
    assert (actual_distances**2).sum() <= 1.25 * min_inertia


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_few_distinct_profiles_get_one_segment_each(spark, tables, kinds):
    rare_profiles = [(0, 200, 0), (0, 200, 1), (0, 200, 2)]
    data_dir = write_store_order_tables(
        tables, [(200, 0, 0)] * 30 + rare_profiles[: kinds - 1]
    )
    rows = values(
        predictions.store_segmentation(spark, data_dir), "segment", "distance"
    )
    assert {segment for segment, _ in rows} == set(range(kinds))
    assert max(distance for _, distance in rows) == pytest.approx(0)


def test_order_anomalies_are_relative_to_store_baseline(spark, tables):
    rng = Random(2)

    def make_items(units, price=2.5):
        return [item(sku, round(units * rng.uniform(0.8, 1.2)), price) for sku in "ABC"]

    normal_orders = [order(*make_items(5), store_id="KIOSK") for _ in range(1500)]
    normal_orders += [order(*make_items(800), store_id="DEPOT") for _ in range(300)]
    anomalous_orders = [
        order(*make_items(800), store_id="KIOSK", order_id="BULK"),
        order(
            *make_items(5)[:2], item("C", 1, 250.0), store_id="KIOSK", order_id="PRICE"
        ),
        order(store_id="KIOSK", order_id="EMPTY"),
        order(store_id="KIOSK", order_id="NO LIST", items=None),
    ]
    data_dir = tables(
        store_orders=normal_orders + anomalous_orders,
        products=list(map(product, "ABC")),
    )
    anomalies_df = predictions.order_anomaly_scores(spark, data_dir).filter(
        "is_unusual"
    )
    top_features = dict(values(anomalies_df, "order_id", "main_trait"))
    assert top_features.keys() == {"BULK", "PRICE", "EMPTY", "NO LIST"}
    assert top_features["PRICE"] == "price_gap"


def test_every_edge_case_order_gets_a_finite_score(spark, odd_dir):
    scores = (
        predictions.order_anomaly_scores(spark, odd_dir)
        .select("score")
        .toPandas()
        .score
    )
    assert len(scores) > 700 and np.isfinite(scores).all()


def test_recovers_known_elasticity_despite_data_entry_errors(spark, tables):
    def make_daily_order(sku, base_demand, offset, price):
        units = base_demand // price**2
        return order(
            *(
                item(sku, units, unit_price)
                for unit_price in (price, price, price * 100)
            ),
            on=offset,
        )

    orders = [
        make_daily_order(sku, base_demand, offset, price)
        for sku, base_demand in (("A", 400), ("B", 6400))
        for offset, price in enumerate((1, 2, 4))
    ]
    fixed_price_orders = [
        order(item("C", units, 3), on=offset) for offset, units in enumerate((5, 50))
    ]
    data_dir = tables(
        store_orders=orders + fixed_price_orders, products=list(map(product, "ABC"))
    )
    assert_same_rows(
        values(predictions.price_elasticity(spark, data_dir)),
        [("EPICERIE", 2, 6, -2.0)],
    )
