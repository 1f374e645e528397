"""Predict order line returns with logistic regression on order and product features.

Each feature value is encoded as its smoothed weight of evidence (WoE) via a lookup table. The regression
fits one coefficient for each of the four features, so its size is independent of their cardinality.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import coalesce_zero, ratio
from tallyhouse.functions.temporal import start_of_day
from tallyhouse.operators.joins import lookup_each
from tallyhouse.reports.orders import deduplicate_orders
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize

# Default split date: earlier lines are used for training, and lines on or after it are scored.
SCORED_FROM = date(2025, 1, 1)

# Minimum quantity for a line to count as a bulk purchase.
BULK_QUANTITY = 10

FEATURES = ["shipping_mode", "item_cat", "delivery", "bulk"]

# Smoothing pseudo-count that shrinks each feature value's return rate towards the overall rate.
_PRIOR_LINES = 20

# Number of equal-width probability bins in the calibration report.
_NUM_CALIBRATION_BINS = 50


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _weight_of_evidence(
    feature: str, overall_rate: float, excluded_label: Column | None = None
) -> Column:
    """Return the value's smoothed log-odds minus the overall log-odds; leave-one-out if ``excluded_label`` is given."""
    line_count = coalesce_zero(f"{feature}_lines")
    return_count = coalesce_zero(f"{feature}_returns")
    if excluded_label is not None:
        line_count = line_count - 1
        return_count = return_count - excluded_label
    smoothed_rate = (return_count + _PRIOR_LINES * overall_rate) / (
        line_count + _PRIOR_LINES
    )
    return _log_odds(smoothed_rate) - _log_odds(F.lit(overall_rate))


def _join_feature_stats(
    df: DataFrame, feature_stats: Mapping[str, DataFrame]
) -> DataFrame:
    # Wrap each join key in a struct to make the join null-safe.
    join_keys = {f"{feature}_key": F.struct(feature) for feature in feature_stats}
    return lookup_each(
        df.withColumns(join_keys), dict(zip(join_keys, feature_stats.values()))
    )


@dataclass(frozen=True)
class ReturnModel:
    """Models the log-odds of a return as the ``intercept`` plus a weighted sum of the WoE-encoded features.

    ``histories`` maps each feature to a table of labeled line counts and return counts per value.
    """

    overall_rate: float
    intercept: float
    weights: Mapping[str, float]
    histories: Mapping[str, DataFrame]

    def score(self, line_features: DataFrame) -> DataFrame:
        """Add each line's ``return_probability``. Unseen feature values fall back to the overall rate."""
        terms = (
            weight * _weight_of_evidence(feature, self.overall_rate)
            for feature, weight in self.weights.items()
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        return _join_feature_stats(line_features, self.histories).select(
            *line_features.columns, probability.alias("return_probability")
        )


def build_line_features(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each line's ``row_id``, ``created_at``, ``returned`` and ``FEATURES`` columns, null where unknown."""
    lookups = {
        "product_id": products.select("product_id", "item_cat"),
        "order_id": deduplicate_orders(orders).select("order_id", "shipping_mode"),
    }
    is_bulk = (F.col("quantity") >= BULK_QUANTITY).alias("bulk")
    base_features = lines.select(
        "row_id", "created_at", "returned", "delivery", is_bulk, *lookups
    )
    return lookup_each(base_features, lookups).drop(*lookups)


def train(line_features: DataFrame) -> ReturnModel:
    """Fit the model on the labeled lines. If there are none, the model predicts no returns.

    Lines with identical features and label are aggregated into one weighted example, which gives the same
    fit as training on the individual lines.
    """
    labeled_lines = line_features.filter(F.col("returned").isNotNull())
    examples = materialize(
        labeled_lines.groupBy(*FEATURES, "returned").agg(F.count("*").alias("lines")),
        "return-examples",
    )
    count_exprs = {
        "lines": F.sum("lines"),
        "returns": F.sum(F.col("lines") * F.col("returned").cast("int")),
    }
    line_count, return_count = examples.agg(*count_exprs.values()).first()
    if not return_count or return_count == line_count:
        return ReturnModel(
            float(bool(return_count)), math.inf if return_count else -math.inf, {}, {}
        )

    def compute_feature_stats(feature: str) -> DataFrame:
        totals = (
            total.alias(f"{feature}_{name}") for name, total in count_exprs.items()
        )
        return materialize(
            examples.groupBy(F.struct(feature).alias(f"{feature}_key")).agg(*totals),
            "return-history",
        )

    feature_stats = dict(
        zip(
            FEATURES,
            run_concurrently(
                line_features.sparkSession,
                [partial(compute_feature_stats, feature) for feature in FEATURES],
            ),
        )
    )
    overall_rate = return_count / line_count
    label = F.col("returned").cast("double")
    # Use leave-one-out encoding to prevent target leakage through rare feature values.
    feature_vector = array_to_vector(
        F.array(
            *(_weight_of_evidence(feature, overall_rate, label) for feature in FEATURES)
        )
    )
    # The L2 penalty is a standard normal prior on each coefficient; the zero lower bound preserves the sign of the WoE.
    regression = LogisticRegression(
        weightCol="lines",
        regParam=1 / line_count,
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(FEATURES), [0] * len(FEATURES)),
    )
    model = regression.fit(
        _join_feature_stats(examples, feature_stats).withColumns(
            {"features": feature_vector, "label": label}
        )
    )
    return ReturnModel(
        overall_rate,
        model.intercept,
        dict(zip(FEATURES, map(float, model.coefficients))),
        feature_stats,
    )


def score_later_lines(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    scored_from: date = SCORED_FROM,
) -> DataFrame:
    """Train on lines before ``scored_from`` and predict ``return_probability`` for lines on or after it."""
    in_scoring_period = F.col("created_at") >= start_of_day(F.lit(scored_from))
    model = train(
        build_line_features(lines.filter(~in_scoring_period), orders, products)
    )
    return model.score(
        build_line_features(lines.filter(in_scoring_period), orders, products)
    )


def compute_calibration(scored_lines: DataFrame) -> DataFrame:
    """Compare predicted and actual return rates for the labeled lines in each probability bin."""
    bin_index = F.least(
        F.floor(F.col("return_probability") * _NUM_CALIBRATION_BINS),
        F.lit(_NUM_CALIBRATION_BINS - 1),
    )
    return (
        scored_lines.filter(F.col("returned").isNotNull())
        .groupBy(
            (bin_index / _NUM_CALIBRATION_BINS)
            .cast("decimal(3,2)")
            .alias("probability_from")
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("returned").alias("returned_lines"),
            F.avg("return_probability").alias("predicted_rate"),
        )
        .withColumn("actual_rate", ratio(F.col("returned_lines"), F.col("line_count")))
        .orderBy("probability_from")
    )
