"""Validation and parsing of raw export lines into typed rows and quarantined lines.

A raw line has ``line_id`` (arrival order), ``drop_id`` (the delivery), ``file_name``,
``line_no`` and ``line_text``. If a line violates any rule of its layout, the entire line is rejected.
Valid lines are deduplicated by key, keeping the last to arrive as the *current* row.
"""

import json
from collections.abc import Callable, Sequence
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.delimited import field_value, parse_plain_values, split_fields
from tallyhouse.operators.rows import latest_per_key
from tallyhouse.sources.layouts import ALL_LAYOUTS, Layout
from tallyhouse.storage import files, scratch

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = "line_id bigint, drop_id bigint, file_name string, line_no int, line_text string, reason string"
HEADER_LINE_NO = 1

# The job that stores the current rows of each export under its table name.
LOAD_JOB = "restaurant_csv_load"


def _declared_columns(layouts: Sequence[Layout]) -> Column:
    """Look up the column specs for each line's file. Encoding them as data lets one expression validate all files."""
    specs_by_file = {
        layout.file_name: [
            {
                "name": name,
                "type": field_type.name,
                "max_length": field_type.max_length,
                "required": name not in layout.optional,
            }
            for name, field_type in layout.columns.items()
        ]
        for layout in layouts
    }
    schema = "map<string, array<struct<name string, type string, max_length int, required boolean>>>"
    return F.from_json(F.lit(json.dumps(specs_by_file)), schema)[F.col("file_name")]


def _violation_struct(column_name: Column, rule: Column) -> Column:
    return F.struct(column_name.alias("column_name"), rule.alias("rule"))


def _find_violations(values: Column, layouts: Sequence[Layout]) -> Column:
    strict_types = {
        field_type.name: field_type
        for layout in layouts
        for field_type in layout.columns.values()
        if field_type.form
    }

    def validate_value(value: Column, spec: Column) -> Column:
        rule = F.when(value.isNull(), F.when(spec["required"], "not_null"))
        rule = rule.when(spec["max_length"] < F.length(value), "max_length")
        for type_name, field_type in strict_types.items():
            rule = rule.when(
                spec["type"] == type_name, F.when(~field_type.accepts(value), "type")
            )
        return _violation_struct(spec["name"], rule)

    column_specs = _declared_columns(layouts)
    violations = F.filter(
        F.zip_with(values, column_specs, validate_value),
        lambda result: result["rule"].isNotNull(),
    )
    malformed = F.array(_violation_struct(F.lit("*"), F.lit("malformed")))
    return F.when(
        F.array_size(values) == F.array_size(column_specs), violations
    ).otherwise(malformed)


def lookup_by_layout(
    layouts: Sequence[Layout], value_fn: Callable[[Layout], Column | str]
) -> Column:
    """Return ``value_fn(layout)`` for the layout matching each line's file name."""
    return F.coalesce(
        *(
            F.when(F.col("file_name") == layout.file_name, value_fn(layout))
            for layout in layouts
        )
    )


def validate_lines(
    raw_df: DataFrame, layouts: Sequence[Layout] = ALL_LAYOUTS
) -> DataFrame:
    """Validate the data lines of the given layouts in a single pass. ``raw_df`` may be a streaming DataFrame.

    ``problems`` lists each ``column_name`` with the ``rule`` it violates: ``not_null``,
    ``max_length`` or ``type``. A line with a stray quote or the wrong number of fields is instead
    reported as ``malformed`` for the column ``*``. ``destination`` is the layout's table, or
    ``QUARANTINE`` if there are any violations.

    Most lines are plain (valid without cleaning) and take a fast path: a single regex match, several times
    faster than per-field validation. Only the remaining lines are split into ``cleaned`` values.
    """
    line = F.col("line_text")
    is_plain = F.col("is_plain")
    is_selected_file = F.col("file_name").isin([layout.file_name for layout in layouts])
    return (
        raw_df.filter(is_selected_file & (F.col("line_no") != HEADER_LINE_NO))
        .withColumn(
            "is_plain",
            lookup_by_layout(layouts, lambda layout: line.rlike(layout.plain_line)),
        )
        .withColumn(
            "cleaned", F.when(~is_plain, F.transform(split_fields(line), field_value))
        )
        .withColumn(
            "problems",
            F.when(is_plain, F.array()).otherwise(
                _find_violations(F.col("cleaned"), layouts)
            ),
        )
        .withColumn(
            "destination",
            F.when(
                _is_valid(), lookup_by_layout(layouts, attrgetter("table"))
            ).otherwise(QUARANTINE),
        )
        .drop("is_plain")
    )


def _is_valid() -> Column:
    return F.array_size("problems") == 0


def normalized_key(layouts: Sequence[Layout]) -> Column:
    """Return the key of a line that passed validation as a canonical string, so numeric ``007`` equals ``7``."""
    raw_key = F.coalesce(F.get("cleaned", 0), F.substring_index("line_text", ";", 1))
    return lookup_by_layout(
        layouts,
        lambda layout: layout.columns[layout.key].convert(raw_key).cast("string"),
    )


def typed_schema(layout: Layout) -> str:
    """Return the output schema of ``to_typed_rows`` as a DDL string."""
    return f"{layout.schema}, drop_id bigint, line_id bigint"


def _with_values(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn(
        "values", F.coalesce("cleaned", parse_plain_values(F.col("line_text")))
    )


def _typed_columns(layout: Layout) -> list[Column]:
    values = F.col("values")
    return [
        field_type.convert(values[index]).alias(name)
        for index, (name, field_type) in enumerate(layout.columns.items())
    ]


def to_typed_rows(valid_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse one export's valid lines from ``validate_lines`` into typed columns, plus ``drop_id`` and ``line_id``."""
    return _with_values(valid_df).select(*_typed_columns(layout), "drop_id", "line_id")


def to_quarantine_rows(rejected_df: DataFrame) -> DataFrame:
    """Checked, rejected lines as they arrived, with a ``reason`` such as ``quantity: type``."""
    reasons = F.transform(
        "problems",
        lambda violation: F.concat_ws(
            ": ", violation["column_name"], violation["rule"]
        ),
    )
    return rejected_df.select(
        "line_id",
        "drop_id",
        "file_name",
        "line_no",
        "line_text",
        F.array_join(reasons, "; ").alias("reason"),
    )


class StagedExports:
    """Current and rejected export lines, staged in a scratch table partitioned by destination.

    The input mixes lines from all files, so staging them together takes just one scan and one shuffle.
    Current lines are stored as typed columns, so reports benefit from column pruning and avoid reparsing.
    """

    def __init__(self, raw_df: DataFrame, layouts: Sequence[Layout] = ALL_LAYOUTS):
        self._spark = raw_df.sparkSession
        self._destinations = {QUARANTINE, *(layout.table for layout in layouts)}
        self._folder = files.join_path(
            scratch.create_scratch_folder(self._spark, "exports"), "lines"
        )

        # Key rejected lines by line_id so they are never deduplicated against other lines.
        dedup_key = F.when(_is_valid(), normalized_key(layouts)).otherwise(
            F.col("line_id").cast("string")
        )
        keyed_df = validate_lines(raw_df, layouts).withColumn("key", dedup_key)
        latest_df = latest_per_key(
            keyed_df, ["key", "destination"], ["line_id"], count_as="lines"
        ).drop("key")
        fields = {layout.table: _typed_columns(layout) for layout in layouts}
        fields[QUARANTINE] = ["line_no", "line_text", "problems"]
        structs = (
            F.when(F.col("destination") == name, F.struct(*columns)).alias(name)
            for name, columns in fields.items()
        )
        staged_df = _with_values(latest_df).select(
            "line_id", "drop_id", "file_name", "lines", *structs, "destination"
        )
        staged_df.write.partitionBy("destination").parquet(self._folder)
        self._schema = staged_df.schema

    def _lines(self, destination: str) -> DataFrame:
        if destination not in self._destinations:
            raise ValueError(f"The {destination} export was not staged")
        # Read the partition folder directly so the optimizer's size estimate covers only that partition.
        folder = files.join_path(self._folder, f"destination={destination}")
        lines_df = files.read_parquet(
            self._spark,
            self._schema,
            [folder] if files.exists(self._spark, folder) else [],
        )
        return lines_df.select(f"{destination}.*", "drop_id", "line_id", "file_name")

    def current(self, layout: Layout) -> DataFrame:
        """Return the latest valid row per key for an export, in the ``to_typed_rows`` schema."""
        return self._lines(layout.table).drop("file_name")

    def rejected(self) -> DataFrame:
        """Return the invalid lines of all staged files, in the ``to_quarantine_rows`` schema."""
        return to_quarantine_rows(self._lines(QUARANTINE))

    def line_counts(self) -> DataFrame:
        """Count ``data_lines`` and ``rejected_lines`` for each ``file_name`` that has data lines."""
        lines_df = files.read_parquet(self._spark, self._schema, [self._folder])
        return lines_df.groupBy("file_name").agg(
            F.sum("lines").alias("data_lines"),
            F.count_if(F.col("destination") == QUARANTINE).alias("rejected_lines"),
        )
