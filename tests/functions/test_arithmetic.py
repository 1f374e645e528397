import math
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tallyhouse.functions import arithmetic
from tallyhouse.functions.orders import loyalty_tier
from tests.support import collect_rows


def evaluate(df, column_fn) -> list:
    return [
        value
        for (value,) in collect_rows(
            df.select(column_fn(*map(F.col, df.columns)).alias("result"))
        )
    ]


def test_percentages_are_rounded_once_from_exact_value(frame):
    counts_df = frame(
        "part bigint, whole bigint",
        [(7, 100), (23, 80), (1, 300), (1, 200), (5, 5), (0, 0)],
    )
    assert evaluate(counts_df, arithmetic.percent_label) == [
        "7.00 %",
        "29.00 %",
        "0.00 %",
        "1.00 %",
        "100.00 %",
        None,
    ]
    assert evaluate(counts_df, arithmetic.percent) == [
        *map(Decimal, ["7.0", "28.8", "0.3", "0.5", "100.0"]),
        None,
    ]


def test_percent_keeps_precision_at_rounding_boundary_for_large_counts(frame):
    counts_df = frame(
        "part bigint, whole bigint",
        [(23 * 10**12 - 1, 80 * 10**12), (23 * 10**12, 80 * 10**12)],
    )
    assert evaluate(counts_df, arithmetic.percent) == [Decimal("28.7"), Decimal("28.8")]


def test_divide_and_round_rounds_half_away_from_zero(frame):
    cases = [
        (Decimal(cents) / 100, count)
        for cents in range(-30, 31)
        for count in range(1, 9)
    ]
    actual = evaluate(
        frame("total decimal(20,2), n bigint", cases),
        lambda *cols: arithmetic.divide_and_round(*cols, 2),
    )
    assert actual == [
        (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for total, count in cases
    ]


def test_ratio_is_null_for_zero_denominator_and_never_negative_zero(frame):
    amounts_df = frame(
        "a decimal(38,2), b decimal(38,2)",
        [(1, 0), (None, 2), (1, None), (1, -4), (0, -4)],
    )
    ratios = evaluate(amounts_df, arithmetic.ratio)
    assert ratios == [None, None, None, -0.25, 0]
    assert math.copysign(1, ratios[-1]) == 1


def test_relative_change_is_positive_for_increase_from_negative_baseline(frame):
    assert evaluate(
        frame("now int, before int", [(50, -100), (50, 100)]),
        arithmetic.relative_change,
    ) == [1.5, -0.5]


def test_loyalty_tier_changes_at_thresholds(frame):
    counts_df = frame(
        "orders int", [(count,) for count in (None, 0, 1, 2, 4, 5, 9, 10)]
    )
    assert evaluate(counts_df, loyalty_tier) == [
        None,
        None,
        "New",
        "Regular",
        "Regular",
        "Loyal",
        "Loyal",
        "Very Loyal",
    ]
