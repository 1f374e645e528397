"""Tests for the output of each stage, including on edge-case rows, and for the end-to-end pipeline."""

import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import stages
from tests.llm.corpora import documents, make_edge_case_documents, prose
from tests.support import LARGE_DATA_CONF, overridden, plan_of

PASSAGE = prose(7000, 30)
CLEAN_DOCUMENTS = [
    (doc_id, prose(doc_id, 60), "en", "ab"[doc_id % 2]) for doc_id in range(70)
]
# Synthetic defects: low-quality text, exact and lowercased duplicates, and a benchmark passage in short and long texts.
DEFECTIVE_DOCUMENTS = [
    (100, prose(100, 60).replace(" ", "$$$ "), "en", "a"),
    (101, CLEAN_DOCUMENTS[1][1], "en", "a"),
    (102, CLEAN_DOCUMENTS[2][1].lower(), "en", "b"),
    (103, f"{prose(103, 60)} {PASSAGE}", "en", "a"),
    (104, f"{prose(104, 700)} {PASSAGE}", "en", "a"),
]
ROWS = (
    CLEAN_DOCUMENTS
    + DEFECTIVE_DOCUMENTS
    + make_edge_case_documents()
    + [(None, f"{PASSAGE} ".upper(), "en", "a")]
)
COLUMN_NAMES = ["doc_id", "text", "lang", "source"]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"item_id": [1], "text": [PASSAGE]}), corpus_dir / "benchmark.parquet"
    )
    pq.write_table(
        pa.table(dict(zip(COLUMN_NAMES, zip(*CLEAN_DOCUMENTS, *DEFECTIVE_DOCUMENTS)))),
        corpus_dir / "documents.parquet",
    )
    return str(corpus_dir)


def after(spark, stage, data_dir: str) -> Counter:
    """Return a stage's output rows, asserting that it preserves the schema and shuffles the rows at most once."""
    docs_df = documents(spark, ROWS)
    result_df = stage(spark, docs_df, data_dir)
    with overridden(spark, LARGE_DATA_CONF):
        plan_nodes = plan_of(result_df.select("*")).split("\n\n")
    assert sum(") Exchange" in node and "row#" in node for node in plan_nodes) <= 1
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and {
        value for row in rows for value in row[4:]
    } == {"extra"}
    return Counter(row[:4] for row in rows)


def dropped_ids(spark, stage, data_dir: str) -> list:
    retained_rows = after(spark, stage, data_dir)
    assert not retained_rows - Counter(ROWS)
    return [row[0] for row in (Counter(ROWS) - retained_rows).elements()]


def test_drops_short_and_outlier_documents(spark, data_dir):
    assert dropped_ids(spark, stages.drop_low_quality, data_dir) == [
        100,
        *range(9000, 9009),
        None,
    ]


def test_keeps_one_row_per_near_duplicate_group(spark, data_dir):
    assert dropped_ids(spark, stages.drop_near_duplicates, data_dir) == [
        101,
        102,
        9001,
        9002,
        9020,
    ]


def test_drops_contaminated_documents(spark, data_dir):
    assert dropped_ids(spark, stages.drop_contaminated, data_dir) == [103, None]


def test_document_counts_match_mix_plan(spark, data_dir):
    planned_counts = Counter()
    for row in stages.build_mix_plan(documents(spark, ROWS)).collect():
        planned_counts[row.doc_id] += row.copies
    actual_counts = Counter(
        row[0] for row in after(spark, stages.mix_to_weights, data_dir).elements()
    )
    assert (
        [actual_counts[row[0]] for row in CLEAN_DOCUMENTS]
        == [planned_counts[row[0]] for row in CLEAN_DOCUMENTS]
        == [3] * len(CLEAN_DOCUMENTS)
    )
    assert (
        actual_counts[9000],
        actual_counts[9001],
        actual_counts[9021],
        actual_counts[None],
    ) == (0, 0, 1, 6)


def test_assigns_unique_shard_slot_to_each_row(spark, data_dir):
    actual = stages.assign_shards(spark, documents(spark, ROWS), data_dir).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in ROWS)
    assert len({(row.shard, row.slot) for row in actual}) == len(ROWS)
    assert [(row.size, row.text_crc32) for row in actual if row.doc_id == 9000] == [
        (8, 0)
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_empty_output(spark, data_dir, stage):
    assert stage(spark, documents(spark, []), data_dir).count() == 0


def test_pipeline_shards_weighted_mix_of_clean_documents(spark, data_dir):
    copies = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    )
    assert copies.keys().isdisjoint([100, 101, 102, 103]) and copies[104] in (1, 2)
    assert {copies[doc_id] for doc_id in range(0, 70, 2)} <= {1, 2}
    assert sum(copies[doc_id] for doc_id in range(1, 70, 2)) == round(
        (70 * 60 + 730) * 2 / 7 / 60
    )


def test_runs_without_package_installed_on_executors(data_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from tallyhouse.llm import extraction, queries
from tallyhouse.session import create_session
spark = create_session("local[4]", {{"spark.sql.shuffle.partitions": "2"}})
names = "token_file_contents section_token_counts benchmark_overlap near_duplicate_groups language_model_scores"
for name in names.split():
    assert getattr(queries, name)(spark, {data_dir!r}).count() >= 75
pages = spark.sql("SELECT 1 AS page_id, 'a.example' AS url, '<p>Text' AS html")
assert extraction.extract_main_text(pages).first().text == "Text"
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )
