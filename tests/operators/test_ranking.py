from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import accumulate_descending, rank_descending
from tests.support import get_max_partition_fraction, collect_sorted_rows

rng = Random(3)
VALUE_DISTRIBUTIONS = {
    "distinct": rng.sample(range(-500, 500), 300),
    "few_values": rng.choices([None, -1, 0, 7], k=300),
    "one_frequent_value": [40] * 100 + rng.choices(range(80), k=200),
    "all_equal": [5] * 300,
    "beyond_doubles": rng.choices(range(2**54, 2**54 + 50), k=300),
    "fewer_rows_than_tasks": [2, None, 2],
    "no_rows": [],
}


@pytest.fixture(params=VALUE_DISTRIBUTIONS)
def rows(request, frame, as_if_large):
    """Return a DataFrame with two rows per id. The team is derived from the id, so some rows are exact duplicates."""
    id_value_pairs = [
        (i // 2, value) for i, value in enumerate(VALUE_DISTRIBUTIONS[request.param])
    ]
    return frame(
        "id bigint, value bigint, team int",
        [(key, value, key % 4 or None) for key, value in id_value_pairs],
    )


def test_ranks_match_global_window(rows):
    value_window = Window.orderBy(F.desc("value"))
    expected_df = rows.select(
        "*",
        F.row_number().over(Window.orderBy(F.desc("value"), "id")),
        F.rank().over(value_window),
        F.dense_rank().over(value_window),
        F.rank().over(value_window.partitionBy("team")),
    )
    assert collect_sorted_rows(
        rank_descending(rows, "value", "id", within="team")
    ) == collect_sorted_rows(expected_df)


def test_running_totals_match_global_window(rows):
    non_null_df = rows.filter(F.col("value").isNotNull())
    value_window = Window.orderBy(F.desc("value"))
    expected_df = non_null_df.select(
        "*",
        F.rank().over(value_window),
        F.sum("value").over(value_window),
        F.sum("value").over(Window.partitionBy()),
    )
    assert collect_sorted_rows(
        accumulate_descending(non_null_df, "value", "id")
    ) == collect_sorted_rows(expected_df)


def test_ranking_spreads_highly_compressible_duplicates_across_partitions(spark):
    skewed_value = F.when(F.col("id") % 2 == 0, 77).otherwise(F.col("id"))
    df = spark.range(20_000, numPartitions=16).select(
        skewed_value.alias("key"), skewed_value.alias("value")
    )
    assert get_max_partition_fraction(rank_descending(df, "value", "key")) < 0.3
