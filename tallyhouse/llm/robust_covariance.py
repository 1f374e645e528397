"""Minimum covariance determinant (MCD) estimation for any number of groups, using only DataFrame operations.

Each group is initialized from its medians and interquartile ranges. A *concentration step* (C-step; Rousseeuw
and Van Driessen, 1999) recomputes the mean and covariance from the fraction of points nearest to the current
estimate, which lowers the determinant. C-steps repeat until convergence, followed by one reweighting step.

Each step is a single pass with map-side aggregation, so it scales to groups of any size. Points are aggregated
into narrow distance bins, and the bin containing the cutoff gets a fractional weight. No sampling is used.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_all
from tallyhouse.storage.scratch import materialize

_RINGS_PER_DOUBLING = 32
_INNERMOST_RING = 1e-3
_MIN_IMPROVEMENT = 0.01
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_IQR = 1.349
_QUANTIZATION_SCALE = 1024


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + term for term in range(100 + int(value)))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile, i.e. the squared Mahalanobis distance cutoff for normally distributed data."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def quantize_point(coordinates: Sequence[Column]) -> Column:
    """Round coordinates to a fine binary grid so that sums are exact and exact medians need little memory."""
    return F.array(
        *(
            F.rint(coordinate * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
            for coordinate in coordinates
        )
    )


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` given an estimate's ``center`` and ``precision``."""
    offsets = [f"(point[{i}] - center[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in _upper_triangle_indices(dimensions)
    )
    return F.expr(f"greatest(0, {' + '.join(terms)})")


def _invert_covariance(estimates: DataFrame, dimensions: int) -> DataFrame:
    """Replace the flattened ``covariance`` matrix with its inverse, ``precision``, and its ``log_determinant``."""
    row = f"(at div {dimensions})"
    column = f"(at % {dimensions})"
    pivot = f"so_far.precision[k * {dimensions + 1}]"
    row_entry = f"so_far.precision[{row} * {dimensions} + k]"
    column_entry = f"so_far.precision[k * {dimensions} + {column}]"
    # In-place Gauss-Jordan elimination. The matrix is positive definite, so no pivot search is needed.
    elimination_sql = f"""
        aggregate(
            sequence(0, {dimensions - 1}),
            named_struct('precision', covariance, 'log_determinant', 0D),
            (so_far, k) -> named_struct(
                'precision', transform(so_far.precision, (entry, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                    WHEN {row} = k THEN entry / {pivot}
                    WHEN {column} = k THEN -entry / {pivot}
                    ELSE entry - {row_entry} * {column_entry} / {pivot} END),
                'log_determinant', so_far.log_determinant + ln({pivot})))"""
    return estimates.select("*", F.inline(F.array(F.expr(elimination_sql)))).drop(
        "covariance"
    )


class _Estimator:
    """The steps of the MCD algorithm. Each takes and returns DataFrames keyed by ``group``."""

    def __init__(self, min_stddevs: Sequence[float], support_fraction: float) -> None:
        self.size = len(min_stddevs)
        self.support = support_fraction
        self.ridge = [stddev**2 for stddev in min_stddevs]
        self.distance = squared_distance(self.size)
        self.moments = {
            "n": "1",
            **{f"sum_{i}": f"point[{i}]" for i in range(self.size)},
            **{
                f"sum_{i}_{j}": f"point[{i}] * point[{j}]"
                for i, j in _upper_triangle_indices(self.size)
            },
        }
        self.sums = [
            F.expr(f"sum({moment}) AS {name}") for name, moment in self.moments.items()
        ]

    def _estimate(
        self, groups: DataFrame, center: list[str], scatter: dict[tuple[int, int], str]
    ) -> DataFrame:
        entries = (
            f"{scatter.get((min(i, j), max(i, j)), '0D')} + {self.ridge[i] if i == j else 0}D"
            for i in range(self.size)
            for j in range(self.size)
        )
        estimate_exprs = (
            f"array({', '.join(center)}) AS center",
            f"array({', '.join(entries)}) AS covariance",
        )
        return _invert_covariance(
            groups.selectExpr("group", "earlier", *estimate_exprs), self.size
        )

    def _from_sums(self, sums: DataFrame, factor: float = 1.0) -> DataFrame:
        scatter = {
            (i, j): f"{factor}D * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n"
            for i, j in _upper_triangle_indices(self.size)
        }
        return self._estimate(sums, [f"sum_{i} / n" for i in range(self.size)], scatter)

    def _consistency(self, fraction: float) -> float:
        """Return the covariance consistency factor for a normal distribution trimmed to its central ``fraction``."""
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, self.size), self.size + 2
        )

    def start(self, points: DataFrame) -> DataFrame:
        quartiles = (
            F.percentile(F.col("point")[i], [0.25, 0.5, 0.75]).alias(f"q{i}")
            for i in range(self.size)
        )
        groups = points.groupBy("group").agg(
            *quartiles, F.lit(math.inf).alias("earlier")
        )
        scatter = {
            (i, i): f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)"
            for i in range(self.size)
        }
        estimates = self._estimate(
            groups, [f"q{i}[1]" for i in range(self.size)], scatter
        )
        # The initial estimate is not the covariance of any subset, so exclude it from the convergence check.
        return estimates.withColumn("log_determinant", F.lit(math.inf))

    def concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        distance_bin = F.floor(
            F.log2(self.distance + _INNERMOST_RING) * _RINGS_PER_DOUBLING
        )
        keys = (
            "group",
            F.col("log_determinant").alias("earlier"),
            distance_bin.alias("ring"),
        )
        bins = (
            lookup(points, estimates, "group", "inner").groupBy(*keys).agg(*self.sums)
        )
        support_size = F.ceil(
            self.support * F.sum("n").over(Window.partitionBy("group"))
        )
        preceding_count = F.sum("n").over(
            Window.partitionBy("group").orderBy("ring")
        ) - F.col("n")
        support_bins = bins.withColumn(
            "part", F.least((support_size - preceding_count) / F.col("n"), F.lit(1.0))
        ).filter("part > 0")
        weighted_sums = (
            F.expr(f"sum(part * {name}) AS {name}") for name in self.moments
        )
        return self._from_sums(
            support_bins.groupBy("group", "earlier").agg(*weighted_sums)
        )

    def reweight(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        threshold = chi_square_quantile(
            _REWEIGHTING_QUANTILE, self.size
        ) * self._consistency(self.support)
        inliers = lookup(points, estimates, "group", "inner").filter(
            self.distance <= threshold
        )
        sums = inliers.groupBy("group", F.col("log_determinant").alias("earlier")).agg(
            *self.sums
        )
        return self._from_sums(sums, self._consistency(_REWEIGHTING_QUANTILE))


def minimum_covariance_determinant(
    points: DataFrame, min_stddevs: Sequence[float], support_fraction: float = 0.75
) -> DataFrame:
    """Estimate the robust ``center`` and flattened ``precision`` matrix of ``point`` for each ``group``.

    ``support_fraction`` is the fraction of each group used for the fit; the rest may be arbitrary outliers.
    ``min_stddevs`` holds one positive value per coordinate. Their squares are added to the covariance
    diagonal, keeping it invertible even if most points are identical. Groups and points must not be null.
    """
    if not 0.5 <= support_fraction < 1 or min(min_stddevs) <= 0:
        raise ValueError(
            "The support must be at least 0.5 and below 1, and the least spreads positive"
        )
    estimator = _Estimator(min_stddevs, support_fraction)
    is_improving = F.col("earlier") - F.col("log_determinant") > _MIN_IMPROVEMENT
    active = materialize(estimator.start(points), "covariances")
    converged = []
    # Regularization bounds the determinant from below, so the loop is guaranteed to terminate.
    while not converged or not active.isEmpty():
        updated = materialize(estimator.concentrate(points, active), "covariances")
        active = updated.filter(is_improving)
        converged.append(updated.filter(~is_improving))
    raw_estimates = materialize(union_all(converged).hint("rebalance"), "covariances")
    return materialize(
        estimator.reweight(points, raw_estimates).select(
            "group", "center", "precision"
        ),
        "covariances",
    )
