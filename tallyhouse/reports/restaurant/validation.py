"""Data quality checks that validate the exports against their declared layouts."""

from collections.abc import Mapping, Sequence
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keys import audit_foreign_keys
from tallyhouse.sources.exports import lookup_by_layout, validate_lines, normalized_key
from tallyhouse.sources.layouts import ALL_LAYOUTS, Layout

# Maps each foreign key to the column it references in another export.
FOREIGN_KEYS = {
    "orders.item_id": "item.item_id",
    "orders.cust_id": "customers.cust_id",
    "orders.add_id": "address.add_id",
    "item.sku": "recipe.recipe_id",
    "recipe.recipe_id": "item.sku",
    "recipe.ing_id": "ingredient.ing_id",
    "inventory.item_id": "ingredient.ing_id",
    "rota.shift_id": "shift.shift_id",
    "rota.staff_id": "staff.staff_id",
}


def constraint_violations(
    raw_lines: DataFrame, layouts: Sequence[Layout] = ALL_LAYOUTS
) -> DataFrame:
    """Count ``violations`` per file, column and rule in a single scan of the raw lines.

    In addition to the ``validate_lines`` rules, ``duplicate_key`` counts each valid line after the first
    with the same key in one drop. A key resent in another drop is a correction, not a violation.
    """
    is_valid = F.col("rule").isNull()
    drop_scoped_key = F.when(
        is_valid, F.concat_ws(" ", "drop_id", normalized_key(layouts))
    )
    return (
        validate_lines(raw_lines, layouts)
        .select("*", F.inline_outer("problems"))
        .groupBy("file_name", "column_name", "rule", drop_scoped_key)
        .agg((F.count("*") - is_valid.cast("int")).alias("violations"))
        .filter(F.col("violations") > 0)
        .groupBy(
            "file_name",
            F.coalesce(
                "column_name", lookup_by_layout(layouts, attrgetter("key"))
            ).alias("column_name"),
            F.coalesce("rule", F.lit("duplicate_key")).alias("rule"),
        )
        .agg(F.sum("violations").alias("violations"))
    )


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report orphan values for each of ``FOREIGN_KEYS``, given each export's current rows by table name."""
    return audit_foreign_keys(tables, FOREIGN_KEYS).drop("null_rows")
