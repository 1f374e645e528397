"""Weekly ingredient demand forecasting and purchase planning.

Weeks are counted back from the last day of the history, so the latest week is never partial. A linear
trend is fitted per product over all weeks since its first sale, including weeks with no sales, using
exponential weights with a half-life of ``HALF_LIFE_WEEKS``. Recipes then convert product trends into
ingredient trends, so the recipe join fans out one row per product rather than one per product and week.
"""

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import coalesce_zero, ratio
from tallyhouse.functions.temporal import start_of_day
from tallyhouse.reports.kitchen import recipes, stock

HORIZON_WEEKS = 6
HALF_LIFE_WEEKS = 26

# Default target probability that purchases cover demand.
SERVICE_LEVEL = 0.95

# Ridge penalty on the slope, which shrinks the trend when there are only a few weeks of history.
_TREND_DAMPING = 100.0

# The Cornish-Fisher expansion is only valid up to roughly this skewness.
_MAX_SKEWNESS = 3.0

# Minimum line volume for normal trading: a day relative to its week's daily mean, a week relative to a typical week.
_LEAST_DAY, _LEAST_WEEK = 0.25, 0.2

# Window length of the backtest's trailing-average baseline.
TRAILING_WEEKS = 13


def get_last_order_day(lines: DataFrame) -> date:
    """Return the last day with normal order volume, which ends the history, or today if there are no valid lines.

    This excludes future-dated outliers: either their day has low volume for its week, or their
    week has low volume compared with a typical week.
    """
    valid_lines = lines.dropna(subset=["created_at", "product_id", "quantity"])
    daily_counts = valid_lines.groupBy(
        F.col("created_at").cast("date").alias("day")
    ).count()
    # Unpartitioned windows are safe here: there is only one row per day.
    rolling_counts = daily_counts.withColumn(
        "in_week",
        F.sum("count").over(Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)),
    )
    median_weekly_count = F.percentile("in_week", 0.5, F.col("count")).over(
        Window.partitionBy()
    )
    has_normal_volume = (F.col("count") >= _LEAST_DAY * F.col("in_week") / 7) & (
        F.col("in_week") >= _LEAST_WEEK * median_weekly_count
    )
    return (
        rolling_counts.select(F.when(has_normal_volume, F.col("day")).alias("day"))
        .agg(F.max("day"))
        .first()[0]
        or date.today()
    )


def _weeks_before(day: date) -> Column:
    """Return a line's age in weeks: 0 for the seven days through ``day``, 1 for the prior seven, negative if later."""
    return F.floor(F.datediff(F.lit(day), F.col("created_at").cast("date")) / 7).cast(
        "int"
    )


def _weight(weeks_ago: Column) -> Column:
    return F.pow(0.5, weeks_ago / HALF_LIFE_WEEKS)


def _week_age_moments(n_weeks: Column) -> tuple[Column, Column, Column]:
    """Return the total weight of the last ``n_weeks`` weeks and the weighted mean and variance of their ages.

    The weights form a geometric series with a closed form, so weeks without sales need no zero-filled rows.
    """
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    tail = _weight(n_weeks)
    total_weight = (1 - tail) / (1 - decay)
    mean = decay / (1 - decay) - n_weeks * tail / (1 - tail)
    variance = decay / (1 - decay) ** 2 - n_weeks**2 * tail / (1 - tail) ** 2
    return total_weight, mean, variance


def fit_product_trends(lines: DataFrame, as_of: date) -> DataFrame:
    """Return each product's total units ``sold`` and weekly ``level``, ``growth`` and ``variance`` up to ``as_of``.

    ``level`` is the fitted value for the latest week, and ``variance`` is the residual variance around
    the trend. Undated lines and lines after ``as_of`` count towards ``sold`` but are excluded from the fit.
    """
    age = F.col("weeks_ago")
    units = F.col("units").cast("double")
    weighted_sums = (
        lines.withColumn(
            "weeks_ago", F.when(_weeks_before(as_of) >= 0, _weeks_before(as_of))
        )
        .filter(F.col("quantity").isNotNull())
        .groupBy("product_id", "weeks_ago")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("sold"),
            (coalesce_zero(F.max(age)) + 1).alias("weeks"),
            coalesce_zero(F.sum(_weight(age) * units)).alias("by_weight"),
            coalesce_zero(F.sum(_weight(age) * units * age)).alias("by_age"),
            coalesce_zero(F.sum(_weight(age) * units * units)).alias("squared"),
        )
    )
    total_weight, mean_age, age_variance = _week_age_moments(F.col("weeks"))
    mean_units = F.col("by_weight") / total_weight
    covariance = F.col("by_age") / total_weight - mean_units * mean_age
    growth = -covariance / (age_variance + _TREND_DAMPING / total_weight)
    residual_variance = (
        F.col("squared") / total_weight - mean_units**2 + growth * covariance
    )
    return weighted_sums.select(
        "product_id",
        "sold",
        (mean_units + growth * mean_age).alias("level"),
        growth.alias("growth"),
        F.greatest(residual_variance, F.lit(0.0)).alias("variance"),
    )


def _compute_ingredient_trends(
    lines: DataFrame, products: DataFrame, recipe: DataFrame, as_of: date
) -> DataFrame:
    per_unit = F.col("per_unit")
    return (
        recipes.join_recipe_ingredients(
            fit_product_trends(lines, as_of), products, recipe
        )
        .filter(F.col("ing_id").isNotNull())
        .groupBy("ing_id")
        .agg(
            F.sum(per_unit * F.col("sold")).alias("used_weight"),
            F.sum(per_unit * F.col("level")).alias("level"),
            F.sum(per_unit * F.col("growth")).alias("growth"),
            # Residuals are assumed to be independent across products.
            F.sum(per_unit**2 * F.col("variance")).alias("variance"),
        )
    )


def _project_demand(trends: DataFrame, horizon: int, service_level: float) -> DataFrame:
    """Project each week's ``forecast_weight`` and the ``safety_weight`` for cumulative demand through that week.

    The safety stock accounts for trend estimation error and for the right skew that bulk orders add to
    demand. It uses the Cornish-Fisher quantile with the skewness of a gamma distribution.
    """
    weeks = F.col("weeks_ahead")
    z_score = NormalDist().inv_cdf(service_level)
    cumulative_demand = F.greatest(
        weeks * (F.col("level") + F.col("growth") * (weeks + 1) / 2), F.lit(0.0)
    )
    stddev = F.sqrt(F.col("variance") * weeks * (1 + weeks / HALF_LIFE_WEEKS))
    skewness = F.least(
        F.try_divide(2 * stddev, cumulative_demand), F.lit(_MAX_SKEWNESS)
    )
    projections = {
        "forecast_weight": F.col("level") + F.col("growth") * weeks,
        "safety_weight": stddev * (z_score + skewness * (z_score**2 - 1) / 6),
    }
    future_weeks = trends.withColumn(
        "weeks_ahead", F.explode(F.lit(list(range(1, horizon + 1))))
    )
    return future_weeks.withColumns(
        {name: F.greatest(value, F.lit(0.0)) for name, value in projections.items()}
    )


def _filter_as_of(df: DataFrame, time_column: str, as_of: date | None) -> DataFrame:
    return (
        df.filter(
            F.col(time_column).isNull() | (F.col(time_column).cast("date") <= as_of)
        )
        if as_of
        else df
    )


def forecast_demand(
    lines: DataFrame,
    products: DataFrame,
    recipe: DataFrame,
    ingredients: DataFrame,
    deliveries: DataFrame,
    lead_times: DataFrame,
    as_of: date | None = None,
    horizon: int = HORIZON_WEEKS,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Build a purchase plan for every ingredient and each of the ``horizon`` weeks after ``as_of``.

    If ``as_of`` is given, later data is excluded. Otherwise it defaults to ``get_last_order_day``, and
    every line and delivery counts towards the stock regardless of date.

    ``projected_weight`` is the end-of-week stock assuming no purchases, or null if the stock was never
    counted. ``packs_to_order`` must arrive by ``week_start`` to maintain the safety stock ``safety_weight``;
    it is null for a pack size of 0. Negative or uncounted stock is treated as zero. ``order_by`` is
    the last day to order from the supplier with the shortest lead time, if the ingredient has one.
    """
    lines = _filter_as_of(lines, "created_at", as_of)
    deliveries = _filter_as_of(deliveries, "delivery_date", as_of)
    as_of = as_of or get_last_order_day(lines)
    fastest_supplier = F.min(F.struct("lead_days", "row_id", "supplier_name")).alias(
        "fastest"
    )
    trends = (
        ingredients.join(
            _compute_ingredient_trends(lines, products, recipe, as_of), "ing_id", "left"
        )
        .join(
            deliveries.groupBy("ing_id").agg(F.sum("packs").alias("delivered")),
            "ing_id",
            "left",
        )
        .join(
            lead_times.filter(F.col("lead_days") >= 0)
            .groupBy("ing_id")
            .agg(fastest_supplier),
            "ing_id",
            "left",
        )
    )
    ingredient_window = Window.partitionBy("ing_id").orderBy("weeks_ahead")

    received = stock.stock_weight() + coalesce_zero("delivered") * F.col("ing_weight")
    remaining_stock = F.greatest(
        received - coalesce_zero("used_weight"), F.lit(0)
    ) - F.sum("forecast_weight").over(ingredient_window)
    shortfall = F.greatest(F.col("safety_weight") - F.col("left"), F.lit(0.0))
    cumulative_packs = F.when(
        F.col("ing_weight") > 0, F.ceil(shortfall / F.col("ing_weight"))
    )
    return (
        _project_demand(trends, horizon, service_level)
        .withColumns(
            {
                "left": remaining_stock,
                "week_start": F.date_add(F.lit(as_of), F.col("weeks_ahead") * 7 - 6),
            }
        )
        .select(
            "ing_id",
            "ing_name",
            F.lit(as_of).alias("as_of"),
            "weeks_ahead",
            "week_start",
            "forecast_weight",
            "safety_weight",
            F.when(F.col("stock_packs").isNotNull(), F.col("left")).alias(
                "projected_weight"
            ),
            (
                cumulative_packs
                - F.lag(cumulative_packs, default=0).over(ingredient_window)
            ).alias("packs_to_order"),
            "fastest.supplier_name",
            F.date_sub("week_start", F.col("fastest.lead_days")).alias("order_by"),
        )
    )


def backtest_demand(
    lines: DataFrame,
    products: DataFrame,
    recipe: DataFrame,
    as_of: date | None = None,
    horizon: int = HORIZON_WEEKS,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Hold out the last ``horizon`` weeks, forecast them from earlier data, and compare with actual usage.

    ``error_ratio`` is the weekly WAPE: total absolute error across ingredients divided by total absolute
    usage, so a zero forecast scores 1. ``horizon_error_ratio`` is the same metric on cumulative usage through
    that week, which is what a purchase has to cover. The ``naive`` baseline repeats the last observed week,
    and the ``trailing`` baseline averages the last ``TRAILING_WEEKS``. The ``service_level`` column is the
    fraction of ingredients whose cumulative usage stayed within the forecast plus safety stock.
    """
    as_of = as_of or get_last_order_day(lines)
    cutoff = as_of - timedelta(weeks=horizon)
    first_day = cutoff - timedelta(weeks=TRAILING_WEEKS, days=-1)
    created_at = F.col("created_at")
    week = F.col("week")
    recent_lines = lines.filter(
        (created_at >= start_of_day(F.lit(first_day)))
        & (created_at < start_of_day(F.lit(as_of) + 1))
    )
    weekly_usage = recipes.ingredient_usage(
        recent_lines.withColumn("week", -_weeks_before(cutoff)),
        products,
        recipe,
        ["week"],
    )

    def sum_usage(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("ordered_weight")))

    actuals_and_baselines = (
        weekly_usage.filter(F.col("ing_id").isNotNull())
        .groupBy("ing_id")
        .agg(
            F.array(
                *(sum_usage(week == offset) for offset in range(1, horizon + 1))
            ).alias("actual"),
            sum_usage(week == 0).alias("naive"),
            (sum_usage(week <= 0) / TRAILING_WEEKS).alias("trailing"),
        )
    )
    trends = _compute_ingredient_trends(
        _filter_as_of(lines, "created_at", cutoff), products, recipe, cutoff
    )
    series_columns = ("actual", "forecast_weight", "trailing")
    ingredient_window = Window.partitionBy("ing_id").orderBy("weeks_ahead")

    def error_ratio(estimate: str, actual: str) -> Column:
        return ratio(
            F.sum(F.abs(coalesce_zero(estimate) - coalesce_zero(actual))),
            F.sum(F.abs(actual)),
        )

    is_covered = F.col("actual_so_far") <= F.round(
        F.col("forecast_weight_so_far") + F.col("safety_weight")
    )
    return (
        _project_demand(
            trends.join(actuals_and_baselines, "ing_id", "full"), horizon, service_level
        )
        .withColumn("actual", F.element_at("actual", F.col("weeks_ahead")))
        .withColumns(
            {
                f"{name}_so_far": F.sum(coalesce_zero(name)).over(ingredient_window)
                for name in series_columns
            }
        )
        .groupBy("weeks_ahead")
        .agg(
            F.count("*").alias("ingredients"),
            coalesce_zero(F.sum("actual")).alias("used_weight"),
            F.sum("forecast_weight").alias("forecast_weight"),
            error_ratio("forecast_weight", "actual").alias("error_ratio"),
            error_ratio("naive", "actual").alias("naive_error_ratio"),
            error_ratio("trailing", "actual").alias("trailing_error_ratio"),
            error_ratio("forecast_weight_so_far", "actual_so_far").alias(
                "horizon_error_ratio"
            ),
            error_ratio("trailing_so_far", "actual_so_far").alias(
                "trailing_horizon_error_ratio"
            ),
            F.avg(is_covered.cast("int")).alias("service_level"),
            F.lit(cutoff).alias("forecast_from"),
        )
        .orderBy("weeks_ahead")
    )
