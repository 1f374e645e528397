"""Tests that per-section token attribution matches a character-level reference count."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.encoders import get_tokenizer_path
from tallyhouse.llm.token_attribution import (
    RULES,
    attribute_tokens,
    concat_fields,
    split_prose_sections,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    prose,
    read_parquet_rows,
    create_df_with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BPE_RANKS_FILE = get_tokenizer_path("byte_bpe_50k.tiktoken")
SECTIONED_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, parts array<struct<label string, start int, end int>>"
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    """Load the same vocabulary with Hugging Face Tokenizers, which reports character offsets natively."""
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens, hf_tokenizer.post_processor = True, None
    return hf_tokenizer


@pytest.mark.parametrize("rule", RULES)
def test_attribution_rules_match_character_level_reference(spark, tokenizer, rule):
    texts = (
        [text for text in EDGE_CASE_TEXTS if text]
        + [prose(seed, 40) for seed in range(7)]
        + ["a  b   \n\n  c  "]
    )
    widths = {doc_id: 1 + doc_id % 7 for doc_id in range(len(texts))}
    rows = [
        (
            doc_id,
            text,
            [
                (str(start), start, start + widths[doc_id])
                for start in range(0, len(text), widths[doc_id])
            ],
        )
        for doc_id, text in enumerate(texts)
    ]
    token_counts = Counter()
    crossing_counts = Counter()
    for doc_id, text in enumerate(texts):
        for start, end in tokenizer.encode(text, add_special_tokens=False).offsets:
            chars_by_section = Counter(
                (doc_id, offset - offset % widths[doc_id])
                for offset in range(start, end)
            )
            weights_by_rule = {
                "start": {min(chars_by_section): 1},
                "majority": {chars_by_section.most_common(1)[0][0]: 1},
                "proportional": {
                    section: chars / (end - start)
                    for section, chars in chars_by_section.items()
                },
            }
            token_counts.update(weights_by_rule[rule])
            crossing_counts.update(
                chars_by_section.keys() if len(chars_by_section) > 1 else []
            )

    actual = attribute_tokens(
        create_df_with_conflicting_columns(spark, SECTIONED_DOCUMENTS_SCHEMA, rows),
        F.col("parts"),
        BPE_RANKS_FILE,
        rule,
    ).collect()
    assert (
        len(actual) == sum(len(sections) for *_, sections in rows)
        and crossing_counts.total() > 100
    )
    for row in actual:
        assert (row.n_tokens, row.n_crossing) == (
            pytest.approx(token_counts[row.doc_id, row.start]),
            crossing_counts[row.doc_id, row.start],
        )


def test_handles_section_gaps_overlaps_and_nulls(spark):
    text = "one two three four five"
    sections = [
        ("late", 7, 99),
        None,
        ("early", 3, 13),
        ("open", None, 2),
        ("empty", 1, 1),
    ]
    docs_df = create_df_with_conflicting_columns(
        spark,
        SECTIONED_DOCUMENTS_SCHEMA,
        [(1, text, sections), (2, text, None), (3, None, sections)],
    )
    assert collect_sorted_rows(
        attribute_tokens(docs_df, F.col("parts"), BPE_RANKS_FILE),
        "doc_id",
        "start",
        "end",
        "section",
        "n_tokens",
    ) == [
        (1, 0, 3, None, 1),
        (1, 3, 13, "early", 2),
        (1, 13, 23, "late", 2),
        (2, 0, 23, None, 5),
        (3, 0, 0, None, 0),
    ]


def test_fields_are_concatenated_before_tokenization(spark):
    text, sections = concat_fields(["question", "hint", "answer"], separator="")
    docs_df = create_df_with_conflicting_columns(
        spark,
        "doc_id long, question string, hint string, answer string",
        [(1, "Say hel", None, "lo now")],
    )
    counts_df = attribute_tokens(
        docs_df.withColumn("text", text), sections, BPE_RANKS_FILE
    )
    assert collect_sorted_rows(counts_df, "section", "n_tokens", "n_crossing") == [
        ("answer", 1, 1),
        ("question", 2, 1),
    ]


def test_splits_prose_into_lead_opening_body_and_closing(spark):
    docs_df = documents(
        spark,
        [
            (1, "Go on. Then stop.\nOne\nTwo\nEnd", "en", "web"),
            (2, "No stop", "en", "web"),
        ],
    )
    counts_df = attribute_tokens(
        docs_df, split_prose_sections(F.col("text")), BPE_RANKS_FILE
    )
    assert collect_sorted_rows(counts_df, "doc_id", "start", "end", "section") == [
        (1, 0, 7, "lead"),
        (1, 7, 18, "opening"),
        (1, 18, 26, "body"),
        (1, 26, 29, "closing"),
        (2, 0, 7, "lead"),
    ]


def test_counts_each_token_exactly_once_for_edge_case_rows(spark, tokenizer):
    rows = [*make_edge_case_documents(), (1, " " * 30_000 + "x" * 30_000, "en", "web")]
    expected = Counter()
    for doc_id, text, *_ in rows:
        expected[doc_id] += len(tokenizer.encode(text or "", add_special_tokens=False))
    counts_df = attribute_tokens(
        documents(spark, rows), split_prose_sections(F.col("text")), BPE_RANKS_FILE
    )
    assert dict(counts_df.groupBy("doc_id").sum("n_tokens").collect()) == dict(expected)
    assert (
        attribute_tokens(
            documents(spark, []), split_prose_sections(F.col("text")), BPE_RANKS_FILE
        ).count()
        == 0
    )


def test_section_token_counts_query_sums_to_document_totals(
    spark, tokenizer, small_data
):
    totals_df = (
        queries.section_token_counts(spark, small_data)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    rows = read_parquet_rows(small_data, "documents")
    assert dict(totals_df.collect()) == {
        row["doc_id"]: len(tokenizer.encode(row["text"])) for row in rows
    }
