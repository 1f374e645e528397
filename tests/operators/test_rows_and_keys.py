from tallyhouse.operators.keys import audit_foreign_keys
from tallyhouse.operators.rows import latest_per_key, create_string_df, sort_findings
from tests.support import collect_rows, collect_sorted_rows


def test_latest_per_key_keeps_entire_row_including_nulls(frame):
    df = frame(
        "key int, note string, day int",
        [(1, "old", 1), (1, None, 2), (None, "x", 1), (None, "x", 1)],
    )
    assert collect_sorted_rows(
        latest_per_key(df, ["key"], ["day"], count_as="seen")
    ) == [(None, "x", 1, 2), (1, None, 2, 2)]


def test_findings_are_sorted_across_partitions(spark, as_if_large):
    assert collect_rows(
        sort_findings(create_string_df(spark, "letter", "qwertyuiop"), "letter")
    ) == [(c,) for c in "eiopqrtuwy"]


def test_foreign_key_audit_ignores_duplicate_and_null_parent_keys(frame):
    tables = {
        "line": frame("item int", [(1,), (1,), (7,), (7,), (8,), (None,)]),
        "item": frame("id int", [(1,), (1,), (2,), (None,)]),
        "nothing": frame("item int", []),
    }
    audit_df = audit_foreign_keys(
        tables, {"line.item": "item.id", "nothing.item": "item.id"}
    )
    assert collect_sorted_rows(audit_df) == [
        ("line.item", 6, 1, 3, 2),
        ("nothing.item", 0, 0, 0, 0),
    ]
