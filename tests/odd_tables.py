"""Generate small tables of dirty but schema-valid test data. All names and malformed lines are synthetic.

Values are sampled from short lists so that ties, duplicate keys and orphaned foreign keys are common.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from random import Random

MAX_ID = 2**63 - 1

_TEXTS = ["Ann", "ann", "Ann ", "", "Żo", "\U0001f355", "\uff5e", "a > b"]
_SCENARIOS = ["Actual"] * 4 + ["Budget"] * 3 + ["actual", "Budget ", "forecast"]
_AMOUNTS = [
    "0",
    "0.01",
    "-0.01",
    "100",
    "100",
    "125",
    "75",
    "-100",
    "9999999999999999.99",
    "-1234.56",
]
_DECEMBER_DATES = ["2025-11-30", "2025-12-31"]
_OTHER_DATES = ["2024-12-31", "2025-01-01", "2025-02-10", "1970-01-01", "2052-12-01"]
_ORDER_DATES = [
    "2019-12-31",
    "2020-01-01",
    "2024-01-01",
    "2024-02-29",
    "2024-12-31",
    "2025-01-01",
    "2025-12-31",
]
# In a time zone with daylight saving, the second timestamp is nonexistent and the third is ambiguous.
_TIMESTAMPS = [
    "2024-12-31 23:59:59",
    "2025-03-09 02:30:00",
    "2025-11-02 01:30:00",
    "2025-12-01 00:00:00",
]
_ITEM_NAMES = [
    "Smoky soup",
    "smoky pie",
    "Crème tart",
    "Cr\U0001f355me ",
    "20% off",
    "a_b",
    "Smoky\nsoup",
    "soup ",
]
_SKUS = ["A", "a", "A ", "B", "C", "D", ""]

_NUMBERS = ["1", "2", "3", "003", "-4", "0", "5", "6"]
_CODES = ["a", "A", "b", "c", "d", "Żo", "x;y", 'q"t']
_PRICES = ["3,7", "12", "0,05", "-1,25", "999,99"]
_DATETIMES = [
    "09.03.2025 02:30",
    "09.03.2025",
    "10.03.2025 23:59",
    "29.02.2024",
    "01.01.1500",
]
_TIMES = ["00:00:00", "01:30:15", "09:00:00", "13:00:00", "22:00:00"]
_EXPORT_FIELDS = {
    "orders.csv": [
        range(40),
        _NUMBERS,
        _DATETIMES,
        _CODES,
        _NUMBERS,
        _NUMBERS,
        ["0", "1"],
        _NUMBERS,
    ],
    "customers.csv": [_NUMBERS, _CODES, _CODES],
    "address.csv": [_NUMBERS, _CODES, ["", "rear"], _CODES, _NUMBERS],
    "item.csv": [_CODES[1:], _CODES, _CODES, _CODES, _CODES, _PRICES],
    "ingredient.csv": [_CODES[1:], _CODES, _NUMBERS, _CODES, _PRICES],
    "recipe.csv": [range(20), _CODES[:-2], _CODES, _NUMBERS],
    "inventory.csv": [_NUMBERS, _CODES, _NUMBERS],
    "staff.csv": [_CODES[1:], _CODES, _CODES, _CODES, _PRICES],
    "shift.csv": [_CODES[1:], _CODES, _TIMES, _TIMES],
    "rota.csv": [range(60), _CODES, _DATETIMES, _CODES, _CODES[:3]],
    "Orders.csv": [_NUMBERS],
}
_BROKEN_FIELDS = [
    "",
    " ",
    '"',
    'a"b',
    '"a" ',
    "1;2",
    "1.5",
    "1,234",
    "2147483648",
    "31.04.2025",
    "24:00:00",
    "x" * 11,
]


class _RandomDataGenerator(Random):
    def maybe(self, values: Sequence):
        return None if self.random() < 0.08 else self.choice(values)

    def rows(self, keys: Sequence, *columns: Sequence) -> list[tuple]:
        return [(key, *map(self.maybe, columns)) for key in keys]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 12
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_ids(count: int) -> list[int]:
    return [*range(-2, count - 4), MAX_ID, -MAX_ID]


def _generate_date_dimension() -> list[tuple]:
    days = (date(2024, 1, 1) + timedelta(offset) for offset in range(731))
    period_dates = {
        day: day + timedelta(1) if day == date(2025, 11, 30) else day for day in days
    }
    return [
        (day, period_date.year, period_date.month, f"{period_date:%Y-%m}")
        for day, period_date in period_dates.items()
    ]


def _generate_ledger_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    cost_center_ids = _generate_ids(16)
    entity_ids = [101, 102, 103]
    foreign_keys = _generate_ids(14), [*cost_center_ids, 101], [101, 102, 999]
    # December postings only use the misspelled "forecast", so that month has no Forecast scenario.
    postings = rng.rows(
        _generate_ids(1100),
        _OTHER_DATES,
        *foreign_keys,
        _SCENARIOS + ["Forecast"] * 3,
        _AMOUNTS,
    )
    postings += rng.rows(
        range(2000, 2400), _DECEMBER_DATES, *foreign_keys, _SCENARIOS, _AMOUNTS
    )
    names = [*_TEXTS, *"BCDEFGHIJKLMNOP"]
    return {
        "finance_fact": rng.with_copies(
            [(*posting, rng.choice(_TIMESTAMPS)) for posting in postings]
        ),
        "dim_date": _generate_date_dimension(),
        "dim_account": rng.rows(
            _generate_ids(12),
            _TEXTS,
            ["Revenue", "OPEX"] * 3 + ["opex"],
            _TEXTS,
            [1, -1],
        ),
        "dim_org_unit": [
            (unit_id, "cost_center", rng.maybe(names)) for unit_id in cost_center_ids
        ]
        + [(unit_id, "entity", rng.maybe(names)) for unit_id in entity_ids],
    }


def _generate_shop_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    customer_ids = _generate_ids(160) + [1] * 80
    product_ids = _generate_ids(26) + [1] * 13
    ingredient_ids = [f"i{number}" for number in range(9)]
    prices = ["0", "0.01", "0.02", "9.99", "9.99", "250", "99999999.99"]
    flags = [True, False]
    cities = ["Los Angeles"] * 4 + _TEXTS
    states = ["California"] * 12 + _TEXTS[:3]
    quantities = [1, 1, 2, 0, -3, 50, 100_000]
    return {
        "shop_orders": rng.with_copies(
            rng.rows(
                _generate_ids(700), customer_ids, _ORDER_DATES, cities, states, _TEXTS
            )
        ),
        "order_lines": rng.rows(
            _generate_ids(1200),
            _generate_ids(720),
            _TIMESTAMPS,
            product_ids,
            quantities,
            prices,
            customer_ids,
            flags,
            flags,
            flags,
        ),
        "shop_customers": rng.rows([*_generate_ids(150), 500], *[_TEXTS] * 6),
        "products": rng.rows(
            [*_generate_ids(24), 500],
            _SKUS,
            _ITEM_NAMES,
            _TEXTS,
            _TEXTS,
            prices,
            _TEXTS,
        ),
        "recipe": [
            (
                row_id,
                rng.choice([*_SKUS[1:], "Z"]),
                rng.choice(ingredient_ids),
                rng.choice([0, 5, 5, 120, -2]),
            )
            for row_id in _generate_ids(25)
        ],
        "ingredient": [
            (
                ing_id,
                rng.choice(_TEXTS),
                rng.choice([0, 3, 2000, 25_000]),
                "g",
                "4.22",
                rng.maybe([0, 2, 10**6]),
            )
            for ing_id in [*ingredient_ids[1:], "unused"]
        ],
    }


def _generate_employees(rng: _RandomDataGenerator) -> list[tuple]:
    ids = _generate_ids(120)
    managers = {ids[i]: rng.maybe(ids[max(0, i - 4) : i]) for i in range(1, len(ids))}
    edge_cases = {
        ids[0]: None,
        200: 200,
        201: 202,
        202: 203,
        203: 201,
        199: 203,
        198: 199,
        300: 999,
        301: 300,
    }
    return [
        (employee_id, rng.maybe(_TEXTS), rng.maybe(_TEXTS), manager_id)
        for employee_id, manager_id in (managers | edge_cases).items()
    ]


def _generate_export_line(rng: _RandomDataGenerator, fields: Sequence[Sequence]) -> str:
    def format_field(value: str) -> str:
        if rng.random() < 0.03:
            return rng.choice(_BROKEN_FIELDS)
        padded = f" {value}\t" if rng.random() < 0.05 else value
        needs_quotes = ";" in value or '"' in value or rng.random() < 0.05
        return '"' + padded.replace('"', '""') + '"' if needs_quotes else padded

    return ";".join(
        format_field(str(rng.choice(values))) for values in fields
    ) + rng.choice(["\r", "\r", ""])


def _generate_export_rows(rng: _RandomDataGenerator) -> list[tuple]:
    lines = []
    for drop_id in (2, 1, 3):
        for file_name, fields in _EXPORT_FIELDS.items():
            texts = [
                "\ufeffheader\r",
                "",
                *(_generate_export_line(rng, fields) for _ in range(20)),
            ]
            lines += [
                (drop_id, file_name, line_no, text)
                for line_no, text in enumerate(texts, start=1)
            ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_purchasing_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    ingredient_ids = [*(f"i{number}" for number in range(8)), "I1", "i1 "]
    return {
        "ingredient_deliveries": rng.rows(
            _generate_ids(150), ingredient_ids, _ORDER_DATES, [1, 1, 5, 0, -2, 10**6]
        ),
        "supplier_lead_times": rng.rows(
            _generate_ids(20), ingredient_ids, _TEXTS, [0, 3, 3, 14]
        ),
    }


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tables = {
        **_generate_ledger_tables(rng),
        **_generate_shop_tables(rng),
        "employees": _generate_employees(rng),
        "restaurant_csv": _generate_export_rows(rng),
    }
    return tables | _generate_purchasing_tables(rng)
