"""Column expressions for parsing the restaurants' CSV dialect.

Spark's CSV reader is too permissive here: it reads ``3,7`` as 37, turns 0/1 flags into nulls and
accepts stray quotes. Lines are split with string functions instead, and each type has one strict format.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.temporal import TIME_OF_DAY

# A field is either fully quoted, with "" as an escaped quote, or contains no quotes or semicolons.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^";]*+'
_PADDING = " \t"


def parse_plain_values(line: Column) -> Column:
    """Split a line into values, assuming every field matches its type's ``plain`` pattern."""
    return F.split(F.btrim(line, F.lit("\r")), ";")


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, or return null if it has a misplaced quote."""
    content = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    terminated = F.concat(content, F.lit(";"))
    is_well_formed = terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN});)++\z")
    return F.when(
        is_well_formed, F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN});"))
    )


def field_value(field: Column) -> Column:
    """Unquote a field and trim spaces and tabs, returning null if the result is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    value = F.btrim(
        F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(_PADDING)
    )
    return F.when(value != "", value)


@dataclass(frozen=True)
class FieldType:
    """Text format and conversion rules for the Spark type ``name``.

    ``convert`` returns null for text that matches ``form`` but is out of range, such as 31 February.
    ``plain`` matches only fields that are valid as is, without unquoting or a range check.
    """

    name: str
    convert: Callable[[Column], Column]
    plain: str
    form: str | None = None
    max_length: int | None = None

    def accepts(self, value: Column) -> Column:
        """Check whether a non-null value matches the type's format and is in range."""
        return value.rlike(rf"\A(?:{self.form})\z") & self.convert(value).isNotNull()


def text(max_length: int) -> FieldType:
    """Return a field type for strings of at most ``max_length`` code points."""
    plain_pattern = rf'(?![{_PADDING}])[^";\r]{{1,{max_length}}}+(?<![{_PADDING}])'
    return FieldType(
        "string", lambda value: value, plain_pattern, max_length=max_length
    )


def decimal(precision: int) -> FieldType:
    """Return a field type for numbers with a decimal comma and up to two decimal places."""
    type_name = f"decimal({precision},2)"
    pattern = rf"-?\d{{1,{precision - 2}}}(?:,\d\d?)?"
    return FieldType(
        type_name,
        lambda value: F.replace(value, F.lit(","), F.lit(".")).try_cast(type_name),
        pattern,
        pattern,
    )


def _parse_day_first_timestamp(value: Column) -> Column:
    day = value.substr(1, 2)
    month = value.substr(4, 2)
    year = value.substr(7, 4)
    time = value.substr(11, 6)
    return F.concat(year, F.lit("-"), month, F.lit("-"), day, time).try_cast(
        "timestamp_ntz"
    )


_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = rf"{_HOUR_MINUTE_PATTERN}:[0-5]\d"
_NON_LEAP_DAY_MONTH_PATTERN = (
    r"(?:(?:0[1-9]|1\d|2[0-8])\.(?:0[1-9]|1[0-2])"  # every month
    r"|(?:29|30)\.(?:0[13-9]|1[0-2])"  # all but February
    r"|31\.(?:0[13578]|1[02]))"  # 31-day months
)
_YEAR_TIME_PATTERN = rf"\.(?!0000)\d{{4}}(?: {_HOUR_MINUTE_PATTERN})?"

INT = FieldType(
    "int", lambda value: value.try_cast("int"), plain=r"-?\d{1,9}", form=r"-?\d+"
)
BIGINT = FieldType(
    "bigint", lambda value: value.try_cast("bigint"), plain=r"-?\d{1,18}", form=r"-?\d+"
)
FLAG = FieldType("boolean", lambda value: value == "1", plain="[01]", form="[01]")
TIME = FieldType(
    TIME_OF_DAY,
    lambda value: value.try_cast(TIME_OF_DAY),
    plain=_TIME_PATTERN,
    form=_TIME_PATTERN,
)
DATETIME = FieldType(
    "timestamp_ntz",
    _parse_day_first_timestamp,
    plain=_NON_LEAP_DAY_MONTH_PATTERN + _YEAR_TIME_PATTERN,
    form=r"\d\d\.\d\d" + _YEAR_TIME_PATTERN,
)
