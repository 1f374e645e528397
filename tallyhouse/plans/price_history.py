"""Version history of the restaurants' menu prices, ingredient prices and hourly rates.

The stored table keeps the price from every valid line and flags the lines that start a version. Lines with an
unchanged price are needed too: a late-arriving line may fall between two equal prices and make the second a new version.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import latest_per_key, union_all
from tallyhouse.plans.export_increments import merge_new_exports, create_id_keyed_table
from tallyhouse.sources import exports
from tallyhouse.sources.arrivals import FileSignatures
from tallyhouse.sources.layouts import INGREDIENT, ITEM, STAFF
from tallyhouse.storage.outputs import job_folder
from tallyhouse.storage.scratch import materialize

_PRICE_COLUMNS = (
    (ITEM, "item_price"),
    (INGREDIENT, "ing_price"),
    (STAFF, "hourly_rate"),
)
_RECORD_KEY = ["file_name", "record_id"]
_LINE_COLUMNS = [*_RECORD_KEY, "price", "drop_id", "line_id"]
_SCHEMA = """
    file_name string, record_id string, price decimal(10,2), drop_id bigint, line_id bigint,
    version_no int, to_line_id bigint"""

# Partition each record's lines into ranges of 2**16 line ids to spread skewed keys across tasks.
_LINE_RANGE_BITS = 16


def extract_prices(raw_lines: DataFrame) -> DataFrame:
    """Extract the record key and price from each valid line of the three files that contain prices."""
    validated = materialize(
        exports.validate_lines(raw_lines, [layout for layout, _ in _PRICE_COLUMNS]),
        "price-lines",
    )
    return union_all(
        exports.to_typed_rows(
            validated.filter(F.col("destination") == layout.table), layout
        )
        .select(
            F.lit(layout.file_name),
            layout.key,
            F.col(price_column).cast("decimal(10,2)"),
            "drop_id",
            "line_id",
        )
        .toDF(*_LINE_COLUMNS)
        for layout, price_column in _PRICE_COLUMNS
    )


def with_price_versions(lines: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``to_line_id`` to lines whose price differs from the record's previous line."""
    range_key = [*_RECORD_KEY, "stretch"]
    range_window = Window.partitionBy(*range_key)
    record_window = Window.partitionBy(*_RECORD_KEY)
    flagged_lines = lines.withColumn(
        "stretch", F.shiftright("line_id", _LINE_RANGE_BITS)
    ).withColumn(
        "differs",
        F.col("price") != F.lag("price").over(range_window.orderBy("line_id")),
    )
    range_stats = flagged_lines.groupBy(*range_key).agg(
        F.min_by("price", "line_id").alias("first_price"),
        F.max_by("price", "line_id").alias("last_price"),
        F.min("line_id").alias("first_line"),
        F.min(F.when(F.col("differs"), F.col("line_id"))).alias("first_change"),
        F.count_if("differs").alias("changes"),
    )
    changed_at_boundary = ~F.col("first_price").eqNullSafe(
        F.lag("last_price").over(record_window.orderBy("stretch"))
    )
    version_count = F.col("changes") + F.col("opens").cast("int")
    first_version_start = F.when(F.col("opens"), F.col("first_line")).otherwise(
        F.col("first_change")
    )
    later_ranges_window = record_window.orderBy(F.desc("stretch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = range_stats.withColumn("opens", changed_at_boundary).select(
        *range_key,
        "opens",
        (
            F.sum(version_count).over(record_window.orderBy("stretch")) - version_count
        ).alias("starts_before"),
        F.min(first_version_start).over(later_ranges_window).alias("next_start"),
    )

    start_id = F.when(F.coalesce("differs", "opens"), F.col("line_id"))
    version_no = F.col("starts_before") + F.count(start_id).over(
        range_window.orderBy("line_id")
    )
    later_lines_window = range_window.orderBy(F.desc("line_id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return flagged_lines.join(range_offsets, range_key).select(
        *_LINE_COLUMNS,
        F.when(start_id.isNotNull(), version_no.cast("int")).alias("version_no"),
        F.when(
            start_id.isNotNull(),
            F.coalesce(F.min(start_id).over(later_lines_window), "next_start"),
        ).alias("to_line_id"),
    )


class PriceHistory:
    """The persisted price history. Incremental batches may overlap, be replayed or arrive out of order."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self._lines = create_id_keyed_table(
            spark,
            job_folder(spark, output_dir, "restaurant_price_history"),
            _SCHEMA,
            "line_id",
        )

    def inputs(self) -> FileSignatures:
        """Return the signatures of the input files that have been fully merged."""
        return self._lines.inputs()

    def merge(self, raw_lines: DataFrame, inputs: FileSignatures | None = None) -> None:
        """Merge a batch of raw lines. Only affected records are renumbered, and only changed rows are upserted."""
        incoming = extract_prices(raw_lines)
        existing = lookup(
            self._lines.read(),
            incoming.select(*_RECORD_KEY).distinct(),
            _RECORD_KEY,
            "left_semi",
        )
        tagged_dfs = [
            df.select(*_LINE_COLUMNS, F.lit(df is incoming).alias("is_fresh"))
            for df in (existing, incoming)
        ]
        lines = materialize(
            latest_per_key(union_all(tagged_dfs), ["line_id"], ["is_fresh"]).select(
                *_LINE_COLUMNS
            ),
            "price-lines",
        )
        self._lines.merge(
            with_price_versions(lines).select(*existing.columns).subtract(existing),
            inputs,
        )

    def read(self) -> DataFrame:
        """Return one row per version, with the line that started it and the line that ended it, if any."""
        renamed = self._lines.read().withColumnsRenamed(
            {"drop_id": "from_drop_id", "line_id": "from_line_id"}
        )
        versions = renamed.filter(F.col("version_no").isNotNull())
        return versions.select(
            *_RECORD_KEY,
            "version_no",
            "price",
            "from_drop_id",
            "from_line_id",
            "to_line_id",
        )


def restaurant_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the new exports into the stored history of prices and hourly rates, and return its versions."""
    history = PriceHistory(spark, output_dir)
    merge_new_exports(spark, data_dir, history.inputs(), history.merge)
    return history.read()
