"""Where orders are delivered."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_each
from tallyhouse.storage.scratch import materialize

# Default report parameters.
STATE = "California"
CITY = "Los Angeles"
CUSTOMER_ID_UPPER_BOUND = 50
ORDER_DATE_CUTOFF = date(2020, 1, 1)
MIN_CITY_ORDERS = 5
MAX_CITY_ORDERS = 200


def orders_in_state(orders: DataFrame, state: str = STATE) -> DataFrame:
    """The order rows delivered to one state."""
    return orders.filter(F.col("delivery_state") == state)


def orders_compound_filter(
    orders: DataFrame,
    customer_below: int = CUSTOMER_ID_UPPER_BOUND,
    city: str = CITY,
    before: date = ORDER_DATE_CUTOFF,
) -> DataFrame:
    """Orders of the earliest customers in one city, and everybody's orders before a date."""
    early_local_customer = (F.col("customer_id") < customer_below) & (
        F.col("delivery_city") == city
    )
    return orders.filter(early_local_customer | (F.col("order_date") < before))


def state_order_span(orders: DataFrame) -> DataFrame:
    """The dates of each state's last and first order."""
    return orders.groupBy("delivery_state").agg(
        F.max("order_date").alias("last_order"),
        F.min("order_date").alias("first_order"),
    )


def cities_by_order_band(
    orders: DataFrame,
    least_orders: int = MIN_CITY_ORDERS,
    most_orders: int = MAX_CITY_ORDERS,
) -> DataFrame:
    """Cities whose number of orders lies in the band, ends included, by descending customers."""
    return (
        orders.groupBy("delivery_city")
        .agg(
            F.count_distinct("customer_id").alias("nr_of_customers"),
            F.count("*").alias("nr_of_orders"),
        )
        .filter(F.col("nr_of_orders").between(least_orders, most_orders))
        .orderBy(F.desc("nr_of_customers"), "delivery_city")
    )


def order_geo_context(orders: DataFrame) -> DataFrame:
    """Each order row with its city's number of orders and its state's first order date.

    A window would send a whole state to one task. The figures are aggregated and joined back
    instead; once stored they are known to be small, so the orders are not shuffled at all.
    """
    places = materialize(
        orders.groupBy("delivery_city", "delivery_state").agg(
            F.count("*").alias("orders"), F.min("order_date").alias("first_order")
        ),
        "places",
    )
    # Wrapped in a struct, a null city or state matches itself in the joins.
    city = F.struct("delivery_city").alias("city")
    state = F.struct("delivery_state").alias("state")
    context = {
        "city": places.groupBy(city).agg(F.sum("orders").alias("city_orders")),
        "state": places.groupBy(state).agg(
            F.min("first_order").alias("first_state_order")
        ),
    }
    shown = ["order_id", "order_date", "delivery_city", "delivery_state"]
    return lookup_each(orders.select(*shown, city, state), context).select(
        *shown, "city_orders", "first_state_order"
    )
