"""Tests that histogram-based bin packing matches sequential packing and that shard and slot IDs are contiguous."""

import bisect
import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.balanced_tree import BalancedTree
from tallyhouse.llm.offsets import range_partition, with_offset
from tallyhouse.llm.sharding import (
    best_fit_decreasing,
    find_shard_capacity,
    pack_shards,
    write_shards,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    prose,
    read_parquet_rows,
    create_df_with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    collect_sorted_rows,
)


def assign_shards_sequentially(sizes: list[int], capacity: int) -> list[int]:
    remaining_capacities, assignments = [], []
    for size in sorted(sizes, reverse=True):
        _, shard = min(
            (
                (remaining, shard)
                for shard, remaining in enumerate(remaining_capacities)
                if remaining >= size
            ),
            default=(0, len(remaining_capacities)),
        )
        remaining_capacities += [capacity] * (shard == len(remaining_capacities))
        remaining_capacities[shard] -= size
        assignments.append(shard)
    return assignments


def check_slots_and_get_shard_sizes(rows: list) -> list[int]:
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(len(rows_by_shard)))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(row.size for row in rows_by_shard[shard]) for shard in sorted(rows_by_shard)
    ]


def test_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(1)
    tree = BalancedTree()
    keys = []
    for step in range(6000):
        if step < 2000 or rng.random() < 0.5:
            tree.add(key := (step if step < 2000 else rng.randrange(2000), step))
            bisect.insort(keys, key)
        else:
            index = bisect.bisect_left(keys, bound := (rng.randrange(2100),))
            assert tree.pop_ceiling(bound) == (
                keys.pop(index) if index < len(keys) else None
            )
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


@pytest.mark.parametrize("seed", range(20))
def test_runs_and_capacities_match_sequential_packing(seed):
    rng = random.Random(seed)
    sizes = [
        rng.choice([0, 3, 3, rng.randrange(60), rng.randrange(60), 5 * seed])
        for _ in range(15 * seed)
    ]
    histogram = sorted(Counter(sizes).items(), reverse=True)
    runs = best_fit_decreasing(histogram, 50)
    assert [
        run.shard for run in runs for _ in range(run.first, run.last + 1)
    ] == assign_shards_sequentially(sizes, 50)
    capacity = find_shard_capacity(histogram, 7)
    assert len(set(assign_shards_sequentially(sizes, capacity))) <= 7
    assert (
        capacity == 1 or len(set(assign_shards_sequentially(sizes, capacity - 1))) > 7
    )


def test_offsets_are_running_totals_and_duplicates_do_not_skew_partitions(
    spark, as_if_large
):
    rows = [("hot" if i % 3 else f"g{i % 7}", i, i % 5) for i in range(900)]
    df = create_df_with_conflicting_columns(
        spark, "name string, at long, weight long", rows
    ).select("name", "at", "weight")
    expected = []
    for name in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == name]
        expected += [
            (*row, offset)
            for row, offset in zip(
                group_rows, accumulate((row[2] for row in group_rows), initial=0)
            )
        ]
    assert_same_rows(with_offset(df, "offset", ["at"], ["name"], "weight"), expected)
    assert (
        get_max_partition_fraction(
            range_partition(
                spark.range(8000, numPartitions=8).select(
                    F.expr("id div 9000 AS same")
                ),
                "same",
            )
        )
        < 0.3
    )


def test_fixed_capacity_uses_best_fit_packing(spark):
    sizes = [
        ("a", 4),
        ("a", 4),
        ("b", 6),
        ("c", 3),
        ("d", 1),
        ("e", 2),
        ("f", 30),
        (None, None),
        ("g", -4),
    ]
    df = create_df_with_conflicting_columns(spark, "name string, bytes long", sizes)
    assignments_df = pack_shards(
        df, F.col("bytes"), F.col("name"), capacity=10, keep=["name"]
    )
    assert check_slots_and_get_shard_sizes(assignments_df.collect()) == [30, 10, 10]
    assert collect_sorted_rows(assignments_df.filter("size > 0"), "shard", "name") == [
        (0, "f"),
        *zip([1, 1, 1, 2, 2, 2], "aaebcd"),
    ]


def test_other_shards_stay_balanced_with_edge_case_rows_and_oversized_group(
    spark, as_if_large, tmp_path
):
    duplicate_rows = [(1000 + i, prose(0, 50), "en", "web") for i in range(200)]
    rows = (
        [
            (doc_id, prose(doc_id, 1 + doc_id % 40), "en", "web")
            for doc_id in range(1, 400)
        ]
        + duplicate_rows
        + make_edge_case_documents()
    )

    def pack_rows(input_rows: list[tuple]):
        return pack_shards(
            documents(spark, input_rows),
            F.octet_length("text"),
            F.col("text"),
            shards=6,
            keep=["doc_id", "text"],
        )

    assignments_df = pack_rows(rows)
    actual = assignments_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        row[:2] for row in rows
    )
    assert len({(row.text, row.shard) for row in actual}) == len(
        {row.text for row in actual}
    )
    _, _, *other_sizes = check_slots_and_get_shard_sizes(actual)
    assert len(other_sizes) == 4 and max(other_sizes) - min(other_sizes) < 0.002 * max(
        other_sizes
    )
    assert (
        collect_sorted_rows(pack_rows(rows[::-1]))
        == collect_sorted_rows(assignments_df)
        and pack_rows([]).count() == 0
    )

    write_shards(documents(spark, rows[:399]), assignments_df, str(tmp_path / "shards"))
    columns = "doc_id", "text", "shard", "slot"
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    ) == collect_sorted_rows(assignments_df.filter("doc_id < 400"), *columns)


def test_shard_assignment_query_produces_24_balanced_shards(spark, medium_data):
    actual = queries.shard_assignment(spark, medium_data).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_rows(medium_data, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in actual) == expected
    shard_sizes = check_slots_and_get_shard_sizes(actual)
    assert len(shard_sizes) == 24 and min(shard_sizes) > 0.99 * max(shard_sizes)
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
