from itertools import permutations
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.storage import files
from tallyhouse.storage.append_table import AppendTable
from tallyhouse.storage.live_table import LiveTable, read_live_table
from tallyhouse.storage.merged_table import MergedTable
from tests.support import (
    get_data_file_mtimes,
    overridden,
    plan_of,
    collect_sorted_rows,
    get_shuffle_row_counts,
    capture_materialized_steps,
    stopped_before_completing,
)

SCHEMA = "key int, day int, note string"


def count_file_system_calls(action) -> int:
    with patch.object(files, "_locate", wraps=files._locate) as locate_spy:
        action()
    return locate_spy.call_count


class TestAppendTable:
    @pytest.fixture
    def stored(self, spark, tmp_path):
        return AppendTable(spark, str(tmp_path), SCHEMA, partition_by=["day"])

    def test_repeated_load_overwrites_only_its_own_rows(self, stored, frame):
        assert collect_sorted_rows(stored.read()) == []
        stored.append(frame(SCHEMA, [(1, 1, "a")]), "01")
        stored.append(frame(SCHEMA, [(2, 1, "b"), (3, 2, "c")]), "02")
        stored.append(frame(SCHEMA, [(2, 1, "B")]), "02")
        assert collect_sorted_rows(stored.read()) == [
            (1, 1, "a", "01"),
            (2, 1, "B", "02"),
        ]

    def test_uncommitted_load_is_not_visible(self, stored, frame, tmp_path):
        with stopped_before_completing():
            stored.append(frame(SCHEMA, [(1, 1, "a")]), "01")
        assert (
            get_data_file_mtimes(tmp_path)
            and not stored.loads()
            and stored.read().isEmpty()
        )
        stored.append(frame(SCHEMA, [(2, 1, "b")]), "02")
        assert collect_sorted_rows(stored.read()) == [(2, 1, "b", "02")]

    def test_listing_loads_uses_constant_file_system_calls(self, stored):
        call_counts = []
        for load_id in range(200):
            stored.append(MagicMock(), str(load_id))
            call_counts += (
                [count_file_system_calls(stored.loads)] if load_id in (1, 199) else []
            )
        assert call_counts[0] == call_counts[1] and len(stored.loads()) == 200

    def test_filters_prune_partitions(self, stored, frame):
        stored.append(frame(SCHEMA, [(1, 1, "a"), (2, 2, "b")]), "01")
        assert "PartitionFilters: [isnotnull(day" in plan_of(
            stored.read().filter("day = 2")
        )


class TestMergedTable:
    @staticmethod
    def stored(spark, folder):
        partition_expr = F.coalesce(F.floor(F.col("key") / 10), F.lit(-1))
        return MergedTable(
            spark, str(folder), SCHEMA, ["key"], ["day"], "tens", partition_expr
        )

    def test_merge_is_order_independent_and_idempotent(self, spark, frame, tmp_path):
        increments = [
            [(1, 1, "old"), (None, 1, "old"), (11, 5, "new")],
            [(1, 2, None), (None, 3, "new"), (11, 4, "old")],
        ]
        for index, (first, second) in enumerate(permutations(increments)):
            table = self.stored(spark, tmp_path / str(index))
            for increment in (first, second, [], first):
                table.merge(frame(SCHEMA, increment))
            assert collect_sorted_rows(table.read()) == [
                (None, 3, "new"),
                (1, 2, None),
                (11, 5, "new"),
            ]

    def test_merge_rewrites_only_affected_partitions(self, spark, frame, tmp_path):
        table = self.stored(spark, tmp_path)
        table.merge(frame(SCHEMA, [(1, 1, "a"), (11, 1, "b")]))
        partitions_before = table.partitions()
        table.merge(frame(SCHEMA, [(12, 1, "c")]))
        assert [
            value
            for value, folder in table.partitions().items()
            if folder != partitions_before[value]
        ] == ["1"]
        assert collect_sorted_rows(table.read(), "key") == [(1,), (11,), (12,)]

    def test_interrupted_merge_leaves_table_unchanged(self, spark, frame, tmp_path):
        table = self.stored(spark, tmp_path)
        table.merge(frame(SCHEMA, [(1, 1, "old")]), {"file": "first"})
        with stopped_before_completing():
            table.merge(frame(SCHEMA, [(1, 2, "new")]), {"file": "second"})
        assert (collect_sorted_rows(table.read()), table.inputs()) == (
            [(1, 1, "old")],
            {"file": "first"},
        )

    def test_unmatched_stored_rows_are_not_aggregated_or_shuffled(
        self, spark, frame, tmp_path
    ):
        table = self.stored(spark, tmp_path)
        table.merge(frame(SCHEMA, [(1, 1, "b"), (2, 1, "b")]))
        *_, written_df, result_df = capture_materialized_steps(
            lambda: table.merge(frame(SCHEMA, [(1, 1, "a")])) or table.read()
        )
        passthrough_plan = plan_of(written_df, "simple").partition("LeftAnti")[0]
        assert (
            "Aggregate" not in passthrough_plan and "Exchange" not in passthrough_plan
        )
        assert collect_sorted_rows(result_df) == [(1, 1, "a"), (2, 1, "b")]

    def test_listing_partitions_uses_constant_file_system_calls(
        self, spark, frame, tmp_path
    ):
        table = self.stored(spark, tmp_path)
        call_counts = set()
        for key in (1, 11, 21):
            table.merge(frame(SCHEMA, [(key, 1, "a")]))
            call_counts.add(count_file_system_calls(table.partitions))
        assert len(call_counts) == 1


class TestLiveTable:
    @pytest.fixture
    def stored(self, spark, tmp_path):
        return LiveTable(
            spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], snapshot_every=3
        )

    def test_returns_latest_row_per_key_across_snapshots(
        self, spark, stored, frame, tmp_path
    ):
        stored.initialize(frame(SCHEMA, [(9, 0, "opening"), (None, 0, "opening")]))
        expected = {9: (9, 0, "opening"), None: (None, 0, "opening")}
        for batch_id, key in enumerate([1, None, 1, 2, None]):
            expected[key] = (key, -batch_id, "changed")
            stored.update(frame(SCHEMA, [expected[key]]), batch_id)
            assert sorted(collect_sorted_rows(stored.read()), key=str) == sorted(
                expected.values(), key=str
            )
        assert len(list(tmp_path.glob("*snapshot*"))) == 3
        assert collect_sorted_rows(
            read_live_table(spark, str(tmp_path))
        ) == collect_sorted_rows(stored.read())

    @pytest.mark.parametrize(
        "threshold",
        ["-1", "1k", "10m"],
        ids=["both large", "small batch", "small table"],
    )
    def test_joins_batch_to_latest_stored_row_per_key(
        self, spark, stored, frame, threshold
    ):
        for batch_id, keys in enumerate([[1, 2, 3, None], [], [2, 4], [3, None]]):
            stored.update(
                frame(
                    SCHEMA,
                    [(key, -batch_id, None if batch_id else "first") for key in keys],
                ),
                batch_id,
            )
        batch_df = frame(
            "key bigint, day int, own int", [(key, 9, 8) for key in (None, 0, 1, 2, 3)]
        )
        latest_by_key = {
            None: (None, -3, None),
            0: None,
            1: (1, 0, "first"),
            2: (2, -2, None),
            3: (3, -3, None),
        }
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert collect_sorted_rows(stored.beside_stored(batch_df, batch_df)) == [
                (key, 9, 8, row) for key, row in latest_by_key.items()
            ]
            assert stored.beside_stored(batch_df.limit(0), batch_df.limit(0)).isEmpty()

    def test_stored_rows_are_shuffled_once(self, stored, frame, as_if_large):
        for batch_id in range(2):
            stored.update(
                frame(SCHEMA, [(key, batch_id, "a") for key in range(500)]), batch_id
            )
        assert get_shuffle_row_counts(
            stored.beside_stored(frame(SCHEMA, [(1, 2, "b")]))
        ) == [1001]

    def test_small_batch_shuffles_only_matching_stored_rows(self, spark, stored, frame):
        stored.update(frame(SCHEMA, [(key, 1, "a") for key in range(500)]), 0)
        batch_df = frame(SCHEMA, [(1, 2, "b")])
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
            assert (
                max(get_shuffle_row_counts(stored.beside_stored(batch_df, batch_df)))
                == 2
            )

    def test_batch_replay_and_reinitialization_are_noops(self, stored, frame):
        stored.update(frame(SCHEMA, [(1, 1, "once")]), 0)
        stored.update(frame(SCHEMA, [(1, 2, "twice")]), 0)
        stored.initialize(frame(SCHEMA, [(1, 0, "opening")]))
        assert collect_sorted_rows(stored.read()) == [(1, 1, "once")]

    def test_rejects_out_of_sequence_batch_id(self, stored, frame):
        with pytest.raises(ValueError, match="holds 0 batches"):
            stored.update(frame(SCHEMA, []), 5)
