"""Tests that positional index search matches a brute-force scan of every document."""

import random
import re

import duckdb
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import compute_contamination
from tallyhouse.llm.positional_index import build_index, find_matches, open_index
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    prose,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def generate_random_text(seed: int, num_words: int) -> str:
    """Generate random text from a vocabulary small enough to produce every kind of overlap."""
    return " ".join(
        random.Random(seed).choices(
            ["a", "B,", "c-d", "É", "é", "7"], [8, 4, 2, 1, 1, 1], k=num_words
        )
    )


ROWS = [
    (doc_id, generate_random_text(doc_id, doc_id % 40), "en", "web")
    for doc_id in range(120)
] + make_edge_case_documents()
BENCHMARK = [
    (item_id, generate_random_text(500 + item_id, 3 + item_id)) for item_id in range(12)
]
BENCHMARK += [
    (3, BENCHMARK[3][1]),
    (20, None),
    (21, "?!"),
    (22, "one"),
    (None, prose(901, 12)),
    (23, prose(902, 9, 10**6)),
]


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination_scan(text: str | None, width: int, slop: int) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in BENCHMARK
    ):
        for ngram in (
            item_words[i : i + width]
            for i in range(max(len(item_words) - width + 1, bool(item_words)))
        ):
            for start in (
                start for start, word in enumerate(words) if word == ngram[0]
            ):
                window = iter(enumerate(words[start : start + len(ngram) + slop]))
                offsets = [
                    next((i for i, word in window if word == term), None)
                    for term in ngram
                ]
                if None not in offsets:
                    hit_positions |= set(range(start, start + offsets[-1] + 1))
                    item_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index") / "segments")
    build_index(documents(spark, ROWS), index_dir, segment_bytes=600)
    return open_index(spark, index_dir)


@pytest.mark.parametrize(
    ("width", "slop", "block_bytes"), [(6, 0, 4096), (7, 2, 4096), (5, 0, 250)]
)
def test_contamination_matches_brute_force_scan(spark, index, width, slop, block_bytes):
    actual_df = compute_contamination(
        index,
        create_df_with_conflicting_columns(spark, ITEMS_SCHEMA, BENCHMARK),
        width,
        slop,
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, *reference_contamination_scan(text, width, slop))
        for doc_id, text, *_ in ROWS
    ]
    assert_same_rows(actual_df, expected)
    assert sum(0 < n_hit < n_words for _, n_words, n_hit, *_ in expected) > 20


def test_spans_are_merged_and_do_not_cross_documents(spark, tmp_path):
    texts = ["x one two three four y one two three", "one two", "three one y two three"]
    index = build_index(
        documents(
            spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
        ).coalesce(1),
        f"{tmp_path}/i",
    )
    items_df = create_df_with_conflicting_columns(
        spark, ITEMS_SCHEMA, [(5, "One, two; THREE four")]
    )
    columns = ("doc_id", "item_id", "start", "end")
    assert collect_sorted_rows(find_matches(index, items_df, 3), *columns) == [
        (0, "5", 1, 5),
        (0, "5", 6, 9),
    ]
    assert collect_sorted_rows(find_matches(index, items_df, 3, slop=1), *columns)[
        2:
    ] == [(2, "5", 1, 5)]


def test_handles_empty_benchmark_or_corpus(spark, index, tmp_path):
    clean_df = compute_contamination(
        index, create_df_with_conflicting_columns(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_rows(clean_df, "n_hit", "item_ids", "contaminated") == [
        (0, [], False)
    ] * len(ROWS)
    empty_index = build_index(documents(spark, []), f"{tmp_path}/i")
    assert compute_contamination(
        empty_index, create_df_with_conflicting_columns(spark, ITEMS_SCHEMA, BENCHMARK)
    ).isEmpty()


def test_benchmark_overlap_query_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_data}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall()
    assert_same_rows(queries.benchmark_overlap(spark, medium_data), expected)
    assert any(contaminated for *_, contaminated in expected)
