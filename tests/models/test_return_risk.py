import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import queries, return_risk
from tallyhouse.sources.tables import read_tables
from tests.support import assert_same_rows, collect_sorted_rows, query_duckdb

EARLIER = "2024-12-31 23:59:59"
LATER = "2025-01-01 00:00:00"


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    returned = np.array(labels)
    return (ranks[returned].mean() - (returned.sum() + 1) / 2) / (~returned).sum()


def get_scores(table, lines: list[tuple]) -> list[tuple]:
    tables = table("shop_orders", "order_id", []), table("products", "product_id", [])
    scored_df = return_risk.score_later_lines(
        table("order_lines", "row_id created_at returned", lines), *tables
    )
    return collect_sorted_rows(scored_df, "row_id", "return_probability")


def test_holdout_auc_beats_shipping_mode_baseline(spark, medium_data):
    holdout_rows = query_duckdb(
        medium_data,
        """
        SELECT row_id, returned, avg(if(year(created_at) < 2025, returned::INT, NULL)) OVER (PARTITION BY shipping_mode)
        FROM order_lines LEFT JOIN (SELECT DISTINCT order_id, shipping_mode FROM shop_orders) USING (order_id)
        QUALIFY year(created_at) >= 2025 AND returned IS NOT NULL
        """,
    )
    row_ids, labels, baseline_scores = zip(*holdout_rows)
    scores = dict(collect_sorted_rows(queries.return_risk_scores(spark, medium_data)))
    model_auc = area_under_curve([scores[row_id] for row_id in row_ids], labels)
    assert model_auc > area_under_curve(baseline_scores, labels) + 0.03


def test_holdout_lines_are_scored_once_without_label_leakage(
    spark, odd_data, as_if_large
):
    lines_df, *other_tables = read_tables(
        spark, odd_data, "order_lines", "shop_orders", "products"
    )
    is_holdout = F.year("created_at") >= 2025
    scores = collect_sorted_rows(
        return_risk.score_later_lines(lines_df, *other_tables),
        "row_id",
        "return_probability",
    )
    assert [row[:1] for row in scores] == collect_sorted_rows(
        lines_df.where(is_holdout), "row_id"
    )
    assert all(0 < probability < 1 for _, probability in scores)

    flipped_df = lines_df.withColumn("returned", F.col("returned") != is_holdout)
    assert_same_rows(
        return_risk.score_later_lines(flipped_df, *other_tables).select(
            "row_id", "return_probability"
        ),
        scores,
    )


@pytest.mark.parametrize(("outcome", "probability"), [(None, 0), (False, 0), (True, 1)])
def test_handles_unlabeled_or_single_class_training_data(table, outcome, probability):
    assert get_scores(
        table, [(1, EARLIER, outcome), (2, LATER, True), (3, None, True)]
    ) == [(2, probability)]


def test_rare_shipping_modes_score_near_average(frame):
    common_rows = [
        (mode, mode == "Air" and number % 2 == 0)
        for mode in ("Air", "Van")
        for number in range(200)
    ]
    rare_rows = [(f"mode {number}", number % 10 == 0) for number in range(1000)]
    features_df = frame(
        "shipping_mode string, returned boolean", common_rows + rare_rows
    )
    features_df = features_df.withColumns(
        {feature: F.lit("same") for feature in return_risk.FEATURES[1:]}
    )
    scores = dict(
        collect_sorted_rows(
            return_risk.train(features_df).score(features_df),
            "shipping_mode",
            "return_probability",
        )
    )
    assert len(scores) == 1002
    assert (scores["Van"], scores["mode 999"], scores["Air"]) == pytest.approx(
        (0, 0.1, 0.5), abs=0.03
    )


@pytest.mark.parametrize(("modes", "categories"), [(300, 1), (600, 200)])
def test_auc_matches_baseline_with_high_cardinality_shipping_mode(
    spark, modes, categories
):
    rng = np.random.default_rng(modes)
    lines_pdf = pd.DataFrame(
        {
            "shipping_mode": rng.integers(modes, size=60_000),
            "delivery": True,
            "bulk": False,
        }
    )
    lines_pdf["item_cat"] = rng.integers(categories, size=len(lines_pdf))
    lines_pdf["returned"] = (
        rng.random(len(lines_pdf)) < rng.beta(1, 4, modes)[lines_pdf.shipping_mode]
    )
    train_df, holdout_df = (
        spark.createDataFrame(pa.Table.from_pandas(split))
        for split in (lines_pdf[:30_000], lines_pdf[30_000:])
    )
    scored_pdf = return_risk.train(train_df).score(holdout_df).toArrow().to_pandas()
    baseline_scores = scored_pdf.shipping_mode.map(
        lines_pdf[:30_000].groupby("shipping_mode").returned.mean()
    )
    baseline_auc = area_under_curve(baseline_scores, scored_pdf.returned)
    assert (
        baseline_auc > 0.7
        and area_under_curve(scored_pdf.return_probability, scored_pdf.returned)
        > baseline_auc - 0.005
    )


def test_predicted_rates_are_calibrated(spark, medium_data):
    bins = [
        row
        for row in queries.return_risk_calibration(spark, medium_data).collect()
        if row.line_count > 500
    ]
    assert len(bins) >= 3
    assert [row.actual_rate for row in bins] == pytest.approx(
        [row.predicted_rate for row in bins], abs=0.03
    )


def test_calibration_bins_skip_null_labels_and_include_probability_one(frame):
    rows = [(0.01, True), (0.015, False), (0.5, None), (1, True)]
    bins_df = return_risk.compute_calibration(
        frame("return_probability double, returned boolean", rows)
    )
    bins_df = bins_df.withColumn(
        "probability_from", F.col("probability_from").cast("double")
    )
    assert_same_rows(bins_df, [(0.0, 2, 1, 0.0125, 0.5), (0.98, 1, 1, 1.0, 1.0)])
