"""All lines in these tests, including the deliberately malformed ones, are synthetic."""

import re
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest

from tallyhouse.functions import delimited
from tallyhouse.sources.exports import StagedExports, validate_lines
from tallyhouse.sources.layouts import (
    ADDRESS,
    CUSTOMERS,
    INGREDIENT,
    ORDERS,
    SHIFT,
    Layout,
)
from tests.support import create_raw_lines_df, collect_sorted_rows

REJECTED = object()

CASES = {
    "int": (
        delimited.INT,
        {
            "0": 0,
            "-007": -7,
            "2147483647": 2**31 - 1,
            "-2147483648": -(2**31),
            "0" * 30 + "5": 5,
            **dict.fromkeys(
                [
                    "2147483648",
                    "+1",
                    "1.0",
                    "1,0",
                    "1e3",
                    "-",
                    "1 2",
                    "\u0663",
                    "1\u00a0",
                ],
                REJECTED,
            ),
        },
    ),
    "bigint": (
        delimited.BIGINT,
        {"9223372036854775807": 2**63 - 1, "9223372036854775808": REJECTED},
    ),
    "decimal": (
        delimited.decimal(5),
        {
            "3,7": Decimal("3.70"),
            "12": Decimal(12),
            "-999,99": Decimal("-999.99"),
            **dict.fromkeys(
                ["3.7", "1000", "0001", "1,234", ",5", "5,", "1,2,3"], REJECTED
            ),
        },
    ),
    "flag": (
        delimited.FLAG,
        {"0": False, "1": True, **dict.fromkeys(["true", "01", "2"], REJECTED)},
    ),
    "time": (
        delimited.TIME,
        {
            "00:00:00": timedelta(0),
            "23:59:59": timedelta(seconds=86399),
            **dict.fromkeys(
                ["24:00:00", "9:00:00", "09:00", "09:60:00", "09:00:60"], REJECTED
            ),
        },
    ),
    "datetime": (
        delimited.DATETIME,
        {
            "01.02.2025": datetime(2025, 2, 1),
            "09.03.2025 02:30": datetime(2025, 3, 9, 2, 30),
            "10.10.1582": datetime(1582, 10, 10),
            **dict.fromkeys(
                ["1.2.2025", "2025-02-01", "01.02.2025 24:00", "01.02.2025 10:00:00"],
                REJECTED,
            ),
        },
    ),
    "text": (
        delimited.text(3),
        {
            "007": "007",
            "a b": "a b",
            "\\": "\\",
            "\U0001f355" * 3: "\U0001f355" * 3,
            "abcd": REJECTED,
            "": REJECTED,
        },
    ),
}


def parse_fields(spark, field_type: delimited.FieldType, fields: list[str]) -> list:
    layout = Layout("sample", {"place": delimited.INT, "value": field_type})
    raw_df = create_raw_lines_df(
        spark,
        {"sample.csv": [f"{index};{field}\r" for index, field in enumerate(fields)]},
    )
    values = dict(
        collect_sorted_rows(
            StagedExports(raw_df, [layout]).current(layout), "place", "value"
        )
    )
    return [values.get(index, REJECTED) for index in range(len(fields))]


@pytest.mark.parametrize("name", CASES)
def test_parses_unquoted_padded_and_quoted_values_identically(spark, name):
    field_type, expected = CASES[name]
    templates = ["{}", " {}\t", '"{}"', '"\t{} "']
    fields = [template.format(text) for template in templates for text in expected]
    assert parse_fields(spark, field_type, fields) == list(expected.values()) * len(
        templates
    )


def test_accepts_valid_dates_and_rejects_invalid_dates(spark):
    def parse_expected_date(text: str):
        try:
            return datetime.strptime(text, "%d.%m.%Y")
        except ValueError:
            return REJECTED

    date_strings = [
        f"{day:02}.{month:02}.{year:04}"
        for day, month, year in product(range(33), range(14), (0, 1900, 2024))
    ]
    assert parse_fields(spark, delimited.DATETIME, date_strings) == [
        parse_expected_date(text) for text in date_strings
    ]


def test_splits_all_short_lines_according_to_csv_dialect(spark):
    field_pattern = r'("(?:[^"]|"")*"|[^";]*)'

    def parse_expected_field(raw_field: str) -> str | None:
        unquoted = (
            raw_field[1:-1].replace('""', '"')
            if raw_field.startswith('"')
            else raw_field
        )
        return unquoted.strip(" \t") or None

    suffixes = [
        "".join(chars)
        for length in range(7)
        for chars in product('a; "\r', repeat=length)
    ]
    matches = {
        index: re.fullmatch(
            f"{field_pattern};{field_pattern}", suffix.removesuffix("\r")
        )
        for index, suffix in enumerate(suffixes)
    }
    layout = Layout(
        "sample",
        {"place": delimited.INT, "a": delimited.text(9), "b": delimited.text(9)},
        ("a", "b"),
    )
    raw_df = create_raw_lines_df(
        spark,
        {"sample.csv": [f"{index};{suffix}" for index, suffix in enumerate(suffixes)]},
    )
    assert collect_sorted_rows(
        StagedExports(raw_df, [layout]).current(layout), *layout.columns
    ) == [
        (index, *map(parse_expected_field, match.groups()))
        for index, match in matches.items()
        if match
    ]


def test_validates_very_long_lines_without_truncation(spark):
    padding = " " * 200_000
    lines = [
        f'1;"{padding}Ann";Lee{padding}',
        '2;"' + '""' * 200_000 + '";Lee',
        f"3;Ann;Lee{padding}x",
        '"";' * 50_000,
    ]
    validated_df = validate_lines(
        create_raw_lines_df(spark, {"customers.csv": lines}), [CUSTOMERS]
    )
    failed_rules = [
        [problem.rule for problem in problems]
        for _, problems in collect_sorted_rows(validated_df, "line_id", "problems")
    ]
    assert failed_rules == [[], ["max_length"], ["max_length"], ["malformed"]]


def test_current_returns_latest_valid_record_per_parsed_key(spark):
    raw_df = create_raw_lines_df(
        spark,
        {
            "customers.csv": ["7;Old;Lee", "8;Kept;Lee"],
            "ingredient.csv": ["g;Salt;1;g;1", "G;Sage;1;g;1"],
        },
        {
            "customers.csv": ['"007";New;Lee', "8;;Lee"],
            "Customers.csv": ["9;Ignored;Lee"],
        },
    )
    staged = StagedExports(raw_df)
    assert collect_sorted_rows(
        staged.current(CUSTOMERS), "cust_id", "cust_firstname", "drop_id"
    ) == [(7, "New", 2), (8, "Kept", 1)]
    assert collect_sorted_rows(staged.current(INGREDIENT), "ing_id") == [("G",), ("g",)]
    assert collect_sorted_rows(staged.current(SHIFT)) == []
    assert collect_sorted_rows(staged.line_counts()) == [
        ("customers.csv", 4, 1),
        ("ingredient.csv", 2, 0),
    ]


def test_quarantine_preserves_raw_line_and_lists_all_errors(spark):
    invalid_line = "x;12345678901;01.09.2025;;1;1;1;1\r"
    raw_df = create_raw_lines_df(
        spark,
        {"orders.csv": [invalid_line, ""], "address.csv": ['1;Main St;;Town;"0790\t"']},
    )
    assert collect_sorted_rows(StagedExports(raw_df, [ORDERS, ADDRESS]).rejected()) == [
        (
            2,
            1,
            "orders.csv",
            2,
            invalid_line,
            "row_id: type; order_id: max_length; item_id: not_null",
        ),
        (3, 1, "orders.csv", 3, "", "*: malformed"),
    ]


def test_current_raises_for_unstaged_file(spark):
    with pytest.raises(ValueError, match="not staged"):
        StagedExports(create_raw_lines_df(spark, {"shift.csv": []}), [ORDERS]).current(
            SHIFT
        )
