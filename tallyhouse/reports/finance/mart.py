"""The denormalized finance mart for BI tools, and its reconciliation against the ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.arithmetic import money_sum
from tallyhouse.operators.joins import lookup_each
from tallyhouse.reports.finance import ledger
from tallyhouse.sources.tables import SCHEMAS, table_path
from tallyhouse.storage import files

VIEW_NAME = "bi_finance_mart"
SOURCE_TABLES = ("finance_fact", "dim_date", "dim_account", "dim_org_unit")

SCHEMA = """
    posting_date date, year int, month int, year_month string, entity_name string, cost_center_name string,
    account_name string, account_group string, pnl_line string, sign_multiplier int, scenario string,
    amount decimal(18,2), amount_pnl decimal(38,2)"""

# The catalog stores views as SQL text, so the mart is defined once, in SQL.
_VIEW_SQL = """
    SELECT posting_date, fiscal_year AS year, fiscal_month AS month, year_month,
           entity.unit_name AS entity_name, center.unit_name AS cost_center_name,
           account_name, account_group, pnl_line, sign_multiplier, scenario, amount,
           CAST(amount * sign_multiplier AS decimal(38,2)) AS amount_pnl
    FROM {finance_fact}
    JOIN {dim_account} USING (account_id)
    JOIN {dim_date} ON calendar_date = posting_date
    JOIN {dim_org_unit} center ON center.unit_id = cost_center_id AND center.unit_type = 'cost_center'
    JOIN {dim_org_unit} entity ON entity.unit_id = entity_id AND entity.unit_type = 'entity'
"""


def finance_mart(
    fact: DataFrame, dates: DataFrame, accounts: DataFrame, units: DataFrame
) -> DataFrame:
    """Join the postings to all four dimensions, dropping those with no match in one or more of them."""
    return fact.sparkSession.sql(
        _VIEW_SQL,
        finance_fact=fact,
        dim_date=dates,
        dim_account=accounts,
        dim_org_unit=units,
    )


def _quote_identifier(parts: Sequence[str]) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _build_typed_select(spark: SparkSession, data_dir: str, table: str) -> str:
    """Build a subquery that casts a table to its declared schema, so the view does not inherit the files' types."""
    schema = StructType.fromDDL(SCHEMAS[table])
    columns = ", ".join(
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return f"(SELECT {columns} FROM {_quote_identifier(['parquet', files.qualify_path(spark, table_path(data_dir, table))])})"


def publish_view(spark: SparkSession, data_dir: str, view: str = VIEW_NAME) -> str:
    """Create or replace the mart as a catalog view over the tables' files, and return its quoted name.

    No data is copied. The view is visible to every session that shares the same metastore.
    """
    sources = {
        table: _build_typed_select(spark, data_dir, table) for table in SOURCE_TABLES
    }
    quoted_name = _quote_identifier(view.split("."))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted_name} AS {_VIEW_SQL.format(**sources)}")
    return quoted_name


def finance_mart_reconciliation(
    fact: DataFrame, dates: DataFrame, accounts: DataFrame, units: DataFrame
) -> DataFrame:
    """Return row counts and amounts by month, scenario and status (``in_mart`` or the first unmatched dimension)."""
    dimensions = {
        "no_date": ledger.prepare_calendar(dates).select("posting_date", "year_month"),
        "no_account": accounts.select("account_id"),
        "no_cost_center": ledger.filter_units_by_type(units, ledger.COST_CENTER).select(
            "cost_center_id"
        ),
        "no_entity": ledger.filter_units_by_type(units, ledger.ENTITY).select(
            "entity_id"
        ),
    }
    # Add a marker column to each dimension; after the left join it is null for unmatched postings.
    marked_dimensions = {
        df.columns[0]: df.withColumn(status, F.lit(False))
        for status, df in dimensions.items()
    }
    unmatched_statuses = [
        F.when(F.col(status).isNull(), status) for status in dimensions
    ]
    postings = lookup_each(fact, marked_dimensions).withColumn(
        "status", F.coalesce(*unmatched_statuses, F.lit("in_mart"))
    )
    return postings.groupBy("year_month", "scenario", "status").agg(
        F.count("*").alias("rows_cnt"), money_sum("amount").alias("total_amount")
    )
