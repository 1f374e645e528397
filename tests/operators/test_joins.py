import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    skew_join,
    lookup,
    lookup_each,
    lookup_max,
    flag_known_keys,
)
from tests.support import (
    get_max_partition_fraction,
    overridden,
    plan_of,
    collect_sorted_rows,
)


@pytest.fixture
def lopsided(frame):
    """Return skewed join inputs. Hot keys are 1 (left), 2 (right), 3 (both), and the unmatched null and 4."""
    left_keys = [1] * 60 + [2] + [3] * 30 + [4] * 30 + [None] * 30 + list(range(10, 30))
    right_keys = [1] * 2 + [2] * 60 + [3] * 30 + [None] * 20 + list(range(20, 40))
    return frame("a int, key bigint", list(enumerate(left_keys))), frame(
        "b int, key bigint", list(enumerate(right_keys))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_both_sides_matches_unsalted_join(lopsided, as_if_large, how):
    left_df, right_df = lopsided
    joined_df = skew_join(
        left_df, right_df, "key", how, left_keys=left_df, right_keys=right_df
    )
    assert "_left_salt" in plan_of(joined_df) and "_right_salt" in plan_of(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(lopsided, as_if_large, how):
    left_df, right_df = lopsided
    assert collect_sorted_rows(
        lookup(left_df, right_df, "key", how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_right_side_duplicates_produce_no_spurious_unmatched_rows(frame, as_if_large):
    left_df = frame("key int", [(1,), (2,)])
    right_df = frame("key int, b int", [(1, 7)] * 50).coalesce(1)
    assert collect_sorted_rows(
        skew_join(left_df, right_df, "key", "left", right_keys=right_df)
    ) == [(1, 7)] * 50 + [(2, None)]


@pytest.mark.parametrize("hot_key", [5, None])
def test_lookup_spreads_hot_key_across_partitions(spark, as_if_large, hot_key):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(hot_key)
    )
    lookup_df = spark.range(30_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    assert get_max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(lookup(df, lookup_df, "key")) < 0.2


def test_small_table_is_broadcast_without_salting(lopsided):
    plan = plan_of(lookup(*lopsided, "key"))
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_multiple_lookups_do_not_drop_or_duplicate_rows(frame, as_if_large):
    df = frame("x int, y int", [(1, 1)] * 20 + [(2, None)])
    tables = {
        "x": frame("x int, p string", [(1, "p")]),
        "y": frame("y int, q string", [(1, "q"), (None, "r")]),
    }
    assert collect_sorted_rows(lookup_each(df, tables), "x", "y", "p", "q") == [
        (1, 1, "p", "q")
    ] * 20 + [(2, None, None, None)]


@pytest.mark.parametrize(
    "threshold", ["10m", "100k"], ids=["small table", "large table"]
)
def test_unknown_keys_are_flagged_without_shuffle(spark, threshold):
    df = spark.range(-2, 50_003).select(F.nullif("id", F.lit(7)).alias("id"))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        flagged_df = flag_known_keys(df, spark.range(50_000), "id", "known")
        assert "hashpartitioning" not in plan_of(flagged_df)
        assert dict(flagged_df.groupBy("known").count().collect()) == {
            False: 6,
            True: 49_999,
        }


def test_salting_rejects_unsupported_join_type_and_mismatched_key_types(
    lopsided, as_if_large
):
    left_df, right_df = lopsided
    with pytest.raises(ValueError, match="how must be"):
        skew_join(left_df, right_df, "key", "left_anti", right_keys=right_df)
    with pytest.raises(TypeError, match="same types"):
        lookup(left_df, right_df.withColumn("key", F.col("key").cast("int")), "key")


def test_lookup_max_deduplicates_and_joins_with_one_shuffle_per_side(
    spark, as_if_large
):
    df = spark.range(9000).select(
        F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("key")
    )
    joined_df = lookup_max(
        df, spark.range(30).select((F.col("id") % 10).alias("key"), "id"), "key"
    )
    assert (
        plan_of(joined_df, "simple").count("Exchange") == 2
        and get_max_partition_fraction(joined_df) < 0.3
    )
    assert dict(joined_df.groupBy("id").count().collect()) == {
        21: 4501,
        23: 1,
        25: 1,
        27: 1,
        29: 1,
        None: 4495,
    }
