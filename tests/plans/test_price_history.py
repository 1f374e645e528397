"""Tests for price history versioning. All export lines, including the deliberately malformed one, are synthetic."""

from decimal import Decimal
from itertools import groupby
from random import Random

from tallyhouse.plans.price_history import PriceHistory, with_price_versions
from tests.support import (
    assert_same_rows,
    create_raw_lines_df,
    collect_sorted_rows,
    stopped_before_completing,
)


def test_late_arriving_price_change_splits_existing_version(spark, tmp_path):
    raw_df = create_raw_lines_df(
        spark,
        *(
            {"item.csv": [f"pie;P;Pie;Main;L;{price}"]}
            for price in ["5", "6,5", "5,00", "x", "5,0"]
        ),
    )
    history = PriceHistory(spark, str(tmp_path))
    history.merge(raw_df.filter("drop_id != 2"))
    assert collect_sorted_rows(history.read()) == [
        ("item.csv", "pie", 1, 5, 1, 2, None)
    ]

    with stopped_before_completing():
        history.merge(raw_df.filter("drop_id = 2"))
    history.merge(raw_df.filter("drop_id IN (2, 3)"))
    versions = [(1, 5, 1, 2, 4), (2, Decimal("6.5"), 2, 4, 6), (3, 5, 3, 6, None)]
    assert collect_sorted_rows(history.read()) == [
        ("item.csv", "pie", *version) for version in versions
    ]


def test_versions_are_continuous_across_line_id_buckets(frame, as_if_large):
    rng = Random(1)
    line_ids = sorted(rng.sample(range(-(2**21), 2**21), 300))
    lines = [
        ("item.csv", rng.choice("aab"), rng.choice([1, 1, 1, 2]), 0, line_id)
        for line_id in line_ids
    ]
    expected = []
    for record_id in "ab":
        start_line_ids = [
            next(run)[-1]
            for _, run in groupby(
                (line for line in lines if line[1] == record_id), lambda line: line[2]
            )
        ]
        expected += [
            (record_id, version_no, *bounds)
            for version_no, bounds in enumerate(
                zip(start_line_ids, [*start_line_ids[1:], None]), 1
            )
        ]
    versioned_df = with_price_versions(
        frame(
            "file_name string, record_id string, price int, drop_id long, line_id long",
            lines,
        )
    )
    assert_same_rows(
        versioned_df.filter("version_no > 0").select(
            "record_id", "version_no", "line_id", "to_line_id"
        ),
        expected,
    )
