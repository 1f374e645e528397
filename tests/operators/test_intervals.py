from itertools import combinations
from random import Random

import pytest

from tallyhouse.operators.intervals import find_overlapping_pairs
from tests.support import assert_same_rows


@pytest.mark.parametrize("slot_length", [1, 7, 1000])
def test_overlapping_pairs_match_brute_force(frame, as_if_large, slot_length):
    rng = Random(2)
    starts = (
        [rng.randrange(-40, 40) for _ in range(90)]
        + [3] * 30
        + rng.sample(range(100, 1500), 100)
    )
    intervals = [
        (rng.choice("aab"), key, start, start + rng.randrange(20))
        for key, start in enumerate(starts)
    ]
    expected = [
        (first[0], first[1], second[1], overlap)
        for first, second in combinations(intervals, 2)
        if first[0] == second[0]
        and (overlap := min(first[3], second[3]) - max(first[2], second[2])) > 0
    ]
    intervals_df = frame(
        "person string, id bigint, start bigint, end bigint", intervals
    )
    assert_same_rows(
        find_overlapping_pairs(intervals_df, "person", slot_length), expected
    )
