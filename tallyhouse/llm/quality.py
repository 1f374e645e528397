"""Flag documents whose text statistics are outliers for their language and source.

Uses only DataFrame functions. The texts are scanned once, and all later steps operate on a few
numeric features per document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import select_id_and_text
from tallyhouse.llm.robust_covariance import (
    chi_square_quantile,
    minimum_covariance_determinant,
    quantize_point,
    squared_distance,
)
from tallyhouse.llm.text_statistics import text_statistics
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# (numerator, denominator, minimum spread) for each ratio. Most documents have no symbols or duplicate
# lines, so without a minimum spread a single occurrence would give an infinite distance.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.06),
    ("n_non_letters", "word_chars", 0.06),
    ("n_dup_lines", "n_lines", 0.12),
    ("n_repeat_words", "n_words", 0.12),
)
_MIN_WORD_LENGTH_SPREAD = 0.1


def _transformed_statistics() -> Column:
    """Build the feature vector: log mean word length and the variance-stabilized (arcsine square root) ratios."""
    ratios = (
        F.asin(F.sqrt(F.try_divide(numerator, denominator)))
        for numerator, denominator, _ in _RATIO_FEATURES
    )
    return quantize_point([F.log(F.try_divide("word_chars", "n_words")), *ratios])


def _peer_groups(strata: Sequence[str]) -> Column:
    """The names of a document's groups from the narrowest to the whole corpus, such as ``["en","web"]``."""
    values = F.array(*(F.col(name).cast("string") for name in strata)).cast(
        "array<string>"
    )
    return F.array(
        *(F.to_json(F.slice(values, 1, depth)) for depth in range(len(strata), -1, -1))
    )


def _select_peer_groups(valid_docs: DataFrame, min_group_size: int) -> DataFrame:
    """Map each ``stratum`` to its most specific ``group`` with enough documents, falling back to the whole corpus."""
    stratum_counts = valid_docs.groupBy("peer_groups").count()
    candidates = stratum_counts.select(
        F.col("peer_groups")[0].alias("stratum"), "count", F.posexplode("peer_groups")
    )
    candidates = materialize(
        candidates.withColumnsRenamed({"pos": "width", "col": "group"}), "strata"
    )
    group_sizes = candidates.groupBy("group").agg(F.sum("count").alias("peers"))
    eligible = candidates.join(group_sizes, "group").filter(
        (F.col("peers") >= min_group_size) | (F.col("group") == "[]")
    )
    return materialize(
        eligible.groupBy("stratum").agg(F.min_by("group", "width").alias("group")),
        "peer-groups",
    )


def evaluate_quality(
    docs: DataFrame,
    strata: Sequence[str] = ("lang", "source"),
    *,
    false_positive_rate: float = 1e-4,
    support: float = 0.75,
    min_group_size: int = 60,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics``, ``base_failed``, ``kept``, ``distance`` and ``peer_group``.

    A text fails the base rules if it is null or empty, has fewer than ten words, or has over 20% of its words
    in repeated windows. Such texts are rejected and get a null distance. The rest are used to fit a minimum
    covariance determinant estimate per combination of ``strata``. A document is kept unless the p-value of
    its Mahalanobis ``distance`` under a normal distribution is below ``false_positive_rate``.

    A stratum with fewer than ``min_group_size`` documents falls back to the next broader group: its language,
    then the corpus. Null is a regular stratum value. Duplicate rows are each counted and get the same
    result, as do ties. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(
        docs, id_column, text_column, _peer_groups(strata).alias("peer_groups")
    )
    stats = texts.select(
        "doc_id", F.inline(F.array(text_statistics(F.col("text")))), "peer_groups"
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    flagged = stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    feature_vector = F.when(~F.col("base_failed"), _transformed_statistics())
    features = materialize(
        flagged.withColumn("point", feature_vector), "text-statistics"
    )

    valid_docs = features.filter(~F.col("base_failed"))
    stratum_groups = _select_peer_groups(valid_docs, min_group_size)
    candidates = valid_docs.select(F.explode("peer_groups").alias("group"), "point")
    points = materialize(
        lookup(
            candidates, stratum_groups.select("group").distinct(), "group", "left_semi"
        ),
        "points",
    )
    min_spreads = [
        _MIN_WORD_LENGTH_SPREAD,
        *(spread for _, _, spread in _RATIO_FEATURES),
    ]
    estimates = minimum_covariance_determinant(points, min_spreads, support)
    stratum_estimates = materialize(
        lookup(stratum_groups, estimates, "group", "inner"), "stratum-covariances"
    )

    with_estimates = lookup(
        features.withColumn("stratum", F.col("peer_groups")[0]),
        stratum_estimates,
        "stratum",
    )
    distance = F.when(~F.col("base_failed"), F.sqrt(squared_distance(len(min_spreads))))
    threshold = chi_square_quantile(1 - false_positive_rate, len(min_spreads)) ** 0.5
    return with_estimates.withColumn("distance", distance).select(
        *flagged.drop("peer_groups").columns,
        (~F.col("base_failed") & (F.col("distance") <= threshold)).alias("kept"),
        "distance",
        F.col("group").alias("peer_group"),
    )
