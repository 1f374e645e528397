"""Layouts of the ten restaurant export files: column order, types and maximum lengths."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from tallyhouse.functions.delimited import (
    BIGINT,
    DATETIME,
    FLAG,
    INT,
    TIME,
    FieldType,
    decimal,
    text,
)


@dataclass(frozen=True)
class Layout:
    """The schema of one export type. The first column is the key; only ``optional`` columns are nullable."""

    table: str
    columns: Mapping[str, FieldType]
    optional: Collection[str] = ()
    control_column: str | None = None

    @property
    def file_name(self) -> str:
        """The name of the export's CSV file."""
        return f"{self.table}.csv"

    @property
    def key(self) -> str:
        """The primary key column, which identifies a row across all drops."""
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {field_type.name}" for name, field_type in self.columns.items()
        )

    @property
    def plain_line(self) -> str:
        """A regex matching lines whose fields are all valid without cleaning."""
        return (
            r"\A"
            + ";".join(field_type.plain for field_type in self.columns.values())
            + r"\r?\z"
        )


ORDERS = Layout(
    "orders",
    {
        "row_id": BIGINT,
        "order_id": text(10),
        "created_at": DATETIME,
        "item_id": text(10),
        "quantity": INT,
        "cust_id": BIGINT,
        "delivery": FLAG,
        "add_id": BIGINT,
    },
    control_column="quantity",
)
CUSTOMERS = Layout(
    "customers",
    {"cust_id": BIGINT, "cust_firstname": text(50), "cust_lastname": text(50)},
)
ADDRESS = Layout(
    "address",
    {
        "add_id": BIGINT,
        "delivery_address1": text(200),
        "delivery_address2": text(200),
        "delivery_city": text(50),
        "delivery_zipcode": text(20),
    },
    optional=("delivery_address2",),
)
ITEM = Layout(
    "item",
    {
        "item_id": text(10),
        "sku": text(20),
        "item_name": text(100),
        "item_cat": text(100),
        "item_size": text(10),
        "item_price": decimal(10),
    },
    control_column="item_price",
)
INGREDIENT = Layout(
    "ingredient",
    {
        "ing_id": text(10),
        "ing_name": text(200),
        "ing_weight": INT,
        "ing_meas": text(20),
        "ing_price": decimal(5),
    },
    control_column="ing_price",
)
# recipe_id references item.sku.
RECIPE = Layout(
    "recipe",
    {"row_id": BIGINT, "recipe_id": text(20), "ing_id": text(10), "quantity": INT},
    control_column="quantity",
)
# Here item_id references ingredient.ing_id, and quantity is in packs.
INVENTORY = Layout(
    "inventory",
    {"inv_id": BIGINT, "item_id": text(10), "quantity": INT},
    control_column="quantity",
)
STAFF = Layout(
    "staff",
    {
        "staff_id": text(20),
        "first_name": text(50),
        "last_name": text(50),
        "position": text(100),
        "hourly_rate": decimal(5),
    },
    control_column="hourly_rate",
)
SHIFT = Layout(
    "shift",
    {
        "shift_id": text(20),
        "day_of_week": text(10),
        "start_time": TIME,
        "end_time": TIME,
    },
)
ROTA = Layout(
    "rota",
    {
        "row_id": BIGINT,
        "rota_id": text(20),
        "date": DATETIME,
        "shift_id": text(20),
        "staff_id": text(20),
    },
)

ALL_LAYOUTS = (
    ORDERS,
    CUSTOMERS,
    ADDRESS,
    ITEM,
    INGREDIENT,
    RECIPE,
    INVENTORY,
    STAFF,
    SHIFT,
    ROTA,
)
