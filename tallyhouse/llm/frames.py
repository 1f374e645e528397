"""Column helpers that the corpus operators share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"\S+"


def select_id_and_text(
    docs: DataFrame, id_column: str, text_column: str, *more: Column
) -> DataFrame:
    """Only ``doc_id``, ``text`` (empty for null) and ``more``, so that no other column can clash with a result."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), *more)


def get_column_type(rows: DataFrame, column: str) -> str:
    """A column's type as it is written in a schema."""
    return rows.schema[column].dataType.simpleString()


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for ``body``. Otherwise it may be computed at each use, or for each element."""
    return F.transform(F.array(value), body)[0]


def extract_words(text: Column) -> Column:
    """The words of a text, as an array."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
