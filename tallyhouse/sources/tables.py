"""Input tables in a data directory, each read from ``<name>.parquet`` with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage import files

# The first column of each table is its key.
SCHEMAS = {
    "finance_fact": """
        posting_id bigint, posting_date date, account_id bigint, cost_center_id bigint,
        entity_id bigint, scenario string, amount decimal(18,2), loaded_at timestamp_ntz""",
    "dim_date": "calendar_date date, fiscal_year int, fiscal_month int, year_month string",
    "dim_account": """
        account_id bigint, account_name string, account_group string, pnl_line string,
        sign_multiplier int""",
    "dim_org_unit": "unit_id bigint, unit_type string, unit_name string",
    "shop_orders": """
        order_id bigint, customer_id bigint, order_date date, delivery_city string,
        delivery_state string, shipping_mode string""",
    "order_lines": """
        row_id bigint, order_id bigint, created_at timestamp_ntz, product_id bigint, quantity int,
        sale_price decimal(10,2), customer_id bigint, delivery boolean, returned boolean,
        next_order_free boolean""",
    "shop_customers": """
        customer_id bigint, first_name string, last_name string, delivery_address1 string,
        delivery_address2 string, delivery_city string, delivery_zipcode string""",
    "products": """
        product_id bigint, sku string, item_name string, item_cat string, item_size string,
        product_price decimal(10,2), group_id string""",
    "recipe": "row_id bigint, recipe_id string, ing_id string, quantity int",
    "ingredient": """
        ing_id string, ing_name string, ing_weight int, ing_meas string, ing_price decimal(5,2),
        stock_packs int""",
    "ingredient_deliveries": "delivery_id bigint, ing_id string, delivery_date date, packs int",
    "supplier_lead_times": "row_id bigint, ing_id string, supplier_name string, lead_days int",
    "employees": "employee_id bigint, first_name string, job_role string, manager_id bigint",
    "restaurant_csv": "line_id bigint, drop_id bigint, file_name string, line_no int, line_text string",
}

# Non-nullable columns, in addition to the keys.
REQUIRED_COLUMNS = {
    "finance_fact": ["loaded_at"],
    "dim_date": ["fiscal_year", "fiscal_month", "year_month"],
    "dim_org_unit": ["unit_type"],
    "recipe": ["recipe_id", "ing_id", "quantity"],
    "ingredient": ["ing_name", "ing_weight", "ing_meas", "ing_price"],
    "restaurant_csv": ["drop_id", "file_name", "line_no", "line_text"],
}

# Only these tables may contain duplicate keys, and only as exact duplicate rows.
TABLES_WITH_DUPLICATES = ("finance_fact", "shop_orders")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder."""
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Its files are listed eagerly, so all uses of the result see the same snapshot."""
    reader = spark.read.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_existing_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all input tables that exist in ``data_dir``, keyed by name."""
    existing_names = [
        name for name in SCHEMAS if files.exists(spark, table_path(data_dir, name))
    ]
    if not existing_names:
        raise FileNotFoundError(f"{data_dir} holds none of the input tables")
    return {name: read_table(spark, data_dir, name) for name in existing_names}


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Register the input tables as temporary views and run an ad hoc Spark SQL statement."""
    for name, df in read_existing_tables(spark, data_dir).items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
