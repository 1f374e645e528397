"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """size shard slot group key row kept fingerprint component_id segment place term point distance copies
target taken content lot cell held_out symbols sections start end n_words n_tokens cohort host _slice _origin""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "two WORDS",
    "Ünï ÇÖDÉ İstanbul ΟΔΟΣ straße J\u030c e\u0301 \u0301 日本語のテキスト 🙂🙂",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00null",
    "it's a <|endoftext|> mark, isn't it?! x!!, 3.14; #*$%&|<>",
    "line\r\nline\nline\n\nline\n \n",
]


def prose(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate sentences and lines of synthetic words with a skewed frequency distribution."""
    rng, tokens = random.Random(seed), []
    for i in range(num_words):
        word_id = int(vocabulary ** rng.random()) * 7919
        word = "".join(
            "ta re mi no su ka lo vi en or".split()[int(digit)]
            for digit in str(word_id)[-2 - word_id % 3 :]
        )
        is_sentence_start = not tokens or "." in tokens[-1]
        separator = (
            "."
            if i == num_words - 1
            else rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        )
        tokens.append((word.capitalize() if is_sentence_start else word) + separator)
    return "".join(tokens)


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Build document rows with edge-case and very long texts, nulls in every column, and duplicates."""
    rows = [(first_id + i, text, "en", "web") for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (first_id + 20, prose(901, 40), "en", "web")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 21, prose(902, 70_000, 10**6), "en", "web"),
        (first_id + 22, prose(903, 30), None, None),
        (None, prose(904, 30), "en", None),
    ]


def create_df_with_conflicting_columns(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns whose names collide with the operators' internal columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    extra_cols = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    ]
    return (
        spark.createDataFrame(arrow_table, schema).select("*", *extra_cols).coalesce(3)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows)


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def split_on_ascii_whitespace(text: str | None, lower_case: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return [
        word.decode() for word in (encoded.lower() if lower_case else encoded).split()
    ]
