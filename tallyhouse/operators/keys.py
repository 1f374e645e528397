"""Data quality checks for unenforced primary key, foreign key and not-null constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import coalesce_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_all
from tallyhouse.storage.scratch import materialize

_VIOLATION_COLUMNS = ["column_name", "rule", "violations"]


def _audit_foreign_key(
    tables: Mapping[str, DataFrame], source: str, target: str
) -> DataFrame:
    def select_keys(qualified_column: str, is_target: bool) -> DataFrame:
        table, column = qualified_column.split(".")
        return tables[table].select(
            F.col(column).alias("key"), F.lit(is_target).alias("is_target")
        )

    # Aggregating the union of both sides needs one shuffle with partial aggregation and no join.
    key_stats = (
        union_all([select_keys(source, False), select_keys(target, True)])
        .groupBy("key")
        .agg(
            F.count_if(~F.col("is_target")).alias("uses"),
            F.bool_or("is_target").alias("known"),
        )
    )
    key, reference_count = F.col("key"), F.col("uses")
    is_orphan = key.isNotNull() & ~F.col("known")
    return key_stats.agg(
        F.lit(source).alias("source_column"),
        coalesce_zero(F.sum(reference_count)).alias("total_rows"),
        coalesce_zero(F.sum(F.when(key.isNull(), reference_count))).alias("null_rows"),
        coalesce_zero(F.sum(F.when(is_orphan, reference_count))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, str]
) -> DataFrame:
    """Return one row per foreign key with counts of total rows, null rows, orphan rows and distinct orphan keys.

    ``foreign_keys`` maps each ``table.column`` to the ``table.column`` it references.
    """
    return union_all(
        _audit_foreign_key(tables, source, target)
        for source, target in foreign_keys.items()
    )


def _count_duplicate_keys(df: DataFrame, key: str, allow_copies: bool) -> DataFrame:
    non_null_df = df.filter(F.col(key).isNotNull())
    duplicates = non_null_df.groupBy(key).count().filter(F.col("count") > 1)
    if allow_copies:
        # Filter to duplicate keys first, so only their full rows are shuffled for comparison.
        candidates = lookup(
            non_null_df, materialize(duplicates, "repeated-keys"), key, "left_semi"
        )
        duplicates = candidates.distinct().groupBy(key).count()
    return duplicates.agg(
        F.lit(key), F.lit("duplicate_key"), coalesce_zero(F.sum(F.col("count") - 1))
    ).toDF(*_VIOLATION_COLUMNS)


def audit_table(
    df: DataFrame, key: str, required_cols: Sequence[str], allow_copies: bool = False
) -> DataFrame:
    """Return ``(column_name, rule, violations)`` for each constraint, including those with no violations.

    ``not_null`` counts the nulls in the key and in each required column. ``duplicate_key`` counts
    the rows beyond the first for each key; with ``allow_copies``, exact duplicates are ignored.
    """
    null_counts = df.agg(
        *(
            F.count_if(F.col(name).isNull()).alias(name)
            for name in [key, *required_cols]
        )
    )
    null_checks = null_counts.unpivot(
        [], null_counts.columns, "column_name", "violations"
    ).withColumn("rule", F.lit("not_null"))
    return union_all([_count_duplicate_keys(df, key, allow_copies), null_checks])
