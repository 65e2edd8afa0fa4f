"""Tests for model accuracy on held-out data and for the invariants a correct fit must satisfy."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from branchtally.models import effects, kmeans, profit, queries
from branchtally.models.habits import BEHAVIOR_FEATURES
from branchtally.statements import build_statement
from tests.support import create_df, run_sql


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_joined_sales(data_dir) -> pd.DataFrame:
    columns = "* EXCLUDE (sale_date) REPLACE (branch_id::VARCHAR AS branch)"
    return run_sql(
        f"SELECT {columns} FROM ({build_statement('enriched_fact')})", data_dir
    ).to_pandas()


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name",
    [
        "rate_effects",
        "customer_clusters",
        "estimate_missing_profit",
        "score_strategic_customers",
    ],
)
def test_empty_sources_return_no_rows(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).isEmpty()


def assert_least_squares(fitted_effects: pd.DataFrame, sales: pd.DataFrame) -> None:
    sales = sales.dropna(subset=["rate", *effects.FACTORS])
    levels = {
        factor: rows.set_index("level").sort_index()
        for factor, rows in fitted_effects.groupby("factor")
    }
    residual = sales.rate - sum(
        sales[factor].map(levels[factor].effect) for factor in effects.FACTORS
    )
    for factor, fitted in levels.items():
        assert fitted.n_sales.to_dict() == sales[factor].value_counts().to_dict()
        assert fitted.mean_rate.to_dict() == approx(
            sales.groupby(factor).rate.mean().to_dict()
        )
        assert residual.groupby(sales[factor]).mean().abs().max() < 1e-7
        assert (
            factor == "product"
            or abs(np.average(fitted.effect, weights=fitted.n_sales)) < 1e-9
        )


def test_rate_effects_satisfy_least_squares_conditions(spark, data_dir):
    assert_least_squares(
        to_pandas(queries.rate_effects(spark, data_dir)), load_joined_sales(data_dir)
    )


def test_rate_effects_handle_high_cardinality_and_near_collinearity(spark):
    sales_df = spark.range(3200 * 50).selectExpr(
        "id % 3200 AS branch_id",
        "string(branch_id) AS branch",
        "string((branch_id + int(id % 1009 = 0)) % 4) AS product",
        "string(pmod(hash(id), 3)) AS segment",
        "int(product) / 10 + pmod(hash(branch_id), 50) / 1000 + pmod(hash(id, 1), 50) / 1000 AS rate",
    )
    assert_least_squares(to_pandas(effects.rate_effects(sales_df)), to_pandas(sales_df))


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        kmeans.with_clusters(spark.range(50).selectExpr("double(id) AS x"), ["x"])


def test_customer_clusters_converge_with_low_inertia(spark, data_dir):
    clustered = (
        to_pandas(queries.customer_clusters(spark, data_dir))
        .set_index("customer_id")
        .sort_index()
    )
    customer_sales = load_joined_sales(data_dir).assign(
        size=lambda s: s.amount.abs(), credit=lambda s: s.product_type == "Crédito"
    )
    customer_sales = customer_sales.groupby("customer_id")
    features = np.column_stack(
        [
            np.log(customer_sales.size()),
            np.log1p(customer_sales["size"].mean()),
            customer_sales.credit.mean(),
        ]
    )
    assert clustered[list(BEHAVIOR_FEATURES)].to_numpy() == approx(features)

    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clustered.cluster) == set(range(5))
    centroids = np.array(
        [
            scaled_features[clustered.cluster == cluster].mean(axis=0)
            for cluster in range(5)
        ]
    )
    distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clustered.cluster).mean() >= 0.99
    assert ((scaled_features - centroids[clustered.cluster]) ** 2).sum() <= 0.5 * (
        scaled_features**2
    ).sum()


@pytest.mark.parametrize(
    ("values", "n_clusters"),
    [
        ([3.0] * 9, 1),
        ([1.0, 2.0, 2.0, 9.0], 3),
        ([0.0] * 500 + [1e-3, 2e-3, 3e-3, 1e3], 5),
    ],
)
def test_kmeans_uses_max_possible_clusters_on_degenerate_input(
    spark, values, n_clusters
):
    df = create_df(
        spark, [(value, 0.1) for value in values], "x double, constant double"
    )
    clustered = to_pandas(kmeans.with_clusters(df, ["x", "constant"]))
    assert set(clustered.cluster) == set(range(n_clusters))
    assert (clustered.groupby("x").cluster.nunique() == 1).all()


def test_estimated_profit_beats_flat_margin_on_latest_quarter(spark, medium_dir):
    sales = load_joined_sales(medium_dir)
    predictions = to_pandas(queries.estimate_missing_profit(spark, medium_dir)).merge(
        sales.drop(columns="profit"), on="line_no"
    )
    period = predictions.year * 4 + predictions.quarter
    splits = np.select(
        [predictions.profit.isna(), period == period.max()],
        ["missing", "test"],
        "train",
    )
    assert (
        len(predictions) == len(sales)
        and (predictions.split == splits).all()
        and np.isfinite(predictions.predicted_profit).all()
    )
    train = predictions[splits == "train"]
    test = predictions[splits == "test"]
    baseline = test.amount * train.profit.sum() / train.amount.sum()
    assert (test.predicted_profit - test.profit).abs().mean() < 0.4 * (
        baseline - test.profit
    ).abs().mean()


def test_estimated_profit_handles_missing_values_and_ignores_held_out_sales(spark):
    schema = "line_no long, sale_date timestamp_ntz, product string, amount double, rate double, profit double"
    train_date = datetime(2024, 1, 1)
    test_date = datetime(2024, 6, 1)
    held_out = [
        (1, test_date, "cdt", 1000.0, 0.2, 9e9),
        (2, test_date, "nuevo", 1000.0, 0.2, 9e9),
        (3, train_date, None, -1000.0, None, None),
    ]
    training = [
        (4, train_date, "cdt", 100.0, 0.1, 5.0),
        (5, train_date, "cdt", 0.0, 0.3, 0.0),
    ]
    outliers = [(6, train_date, "cdt", 1.0, 0.1, 5e6)]

    def predict(rows):
        return [
            row.predicted_profit
            for row in sorted(
                profit.estimate_profits(create_df(spark, rows, schema)).collect()
            )
        ]

    assert predict(held_out + training) == approx([100, 100, -50, 5, 0])
    assert predict(held_out + training + outliers) == approx(
        [100, 100, -50, 5, 0, 0.05]
    )
    assert predict(held_out + training[1:]) == [0, 0, 0, 0]
    assert predict(held_out) == [None] * 3


def test_strategic_scores_exceed_auc_threshold_on_held_out_customers(spark, medium_dir):
    scored = to_pandas(queries.score_strategic_customers(spark, medium_dir))
    test = scored[scored.split == "test"]
    assert len(test) / scored.label.count() == approx(0.2, abs=0.03)
    positive_scores, negative_scores = (
        test.score[test.label == label].to_numpy() for label in (1, 0)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.72


def test_every_customer_is_scored_and_only_binary_flags_are_labels(spark, odd_dir):
    labels_sql = f"""
        SELECT id, CASE WHEN number IN (0, 1) THEN number::INT END AS label
        FROM raw_customers LEFT JOIN ({build_statement("readings")}) ON raw = cliente_estrategico
        WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
    """
    scored = queries.score_strategic_customers(spark, odd_dir).collect()
    assert sorted(row[:2] for row in scored) == sorted(
        zip(*run_sql(labels_sql, odd_dir).to_pydict().values())
    )
    assert all(
        0 <= row.score <= 1 and (row.split == "unlabelled") == (row.label is None)
        for row in scored
    )
