"""Tests that text statistics are exact and that the estimates used for outlier detection are robust to outliers."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.robust_covariance import (
    chi_square_quantile,
    minimum_covariance_determinant,
    quantize_point,
)
from tests.llm.corpora import (
    split_on_ascii_whitespace,
    documents,
    make_edge_case_documents,
    prose,
    read_parquet_rows,
)
from tests.support import assert_same_rows, plan_of, capture_materialized_steps

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted(text: str | None) -> tuple:
    words = split_on_ascii_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if split_on_ascii_whitespace(line)
    ]
    starts_by_ngram = {}
    for start in range(len(words) - 4):
        starts_by_ngram.setdefault(tuple(words[start : start + 5]), []).append(start)
    n_repeat_words = len(
        {
            start + offset
            for starts in starts_by_ngram.values()
            if len(starts) > 1
            for start in starts
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_chi_square_quantiles_match_published_tables():
    actual = [chi_square_quantile(*args) for args in [(0.975, 2), (0.5, 5), (0.999, 6)]]
    assert actual == pytest.approx([7.378, 4.351, 22.458], abs=1e-3)


def test_estimates_are_robust_to_20_percent_correlation_outliers(spark, as_if_large):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    mixed_points = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 4000),
            rng.normal([1.5, -1.5], 0.2, (1000, 2)),
        ]
    )
    groups = {
        "mixed": mixed_points,
        "shifted": rng.normal([50, -3], [2, 0.5], (2000, 2)),
        "equal": np.full((3, 2), 7.0),
    }
    rows = [
        {"group": name, "x": x, "y": y}
        for name, points in groups.items()
        for x, y in points
    ]
    points_df = spark.createDataFrame(pa.Table.from_pylist(rows)).select(
        "group", quantize_point([F.col("x"), F.col("y")]).alias("point")
    )
    estimates = {
        row.group: row
        for row in minimum_covariance_determinant(points_df, [0.01, 0.01]).collect()
    }

    def get_covariance(group: str) -> np.ndarray:
        return np.linalg.inv(np.reshape(estimates[group].precision, (2, 2)))

    assert np.cov(mixed_points.T)[0, 1] < 0.5
    assert estimates["mixed"].center == pytest.approx([0, 0], abs=0.07)
    assert get_covariance("mixed") == pytest.approx(covariance, abs=0.12)
    assert get_covariance("shifted") == pytest.approx(
        np.diag([4, 0.25]), rel=0.12, abs=0.08
    )
    assert estimates["equal"].center == [7, 7] and get_covariance(
        "equal"
    ) == pytest.approx(np.eye(2) * 1e-4)


@pytest.fixture(scope="module")
def judged(spark) -> tuple:
    """Return the input rows, quality verdicts and query plans. Low-quality rows are generated by corrupting prose."""
    clean_rows = [
        (doc_id, prose(doc_id, 30 + doc_id), "en", "web") for doc_id in range(100)
    ]
    tabular_rows = [
        (100 + doc_id, prose(doc_id, 80).replace(" ", " | "), "en", "tables")
        for doc_id in range(70)
    ]
    low_quality_rows = [
        (200, prose(1, 80).replace(" ", " | "), "en", "web"),
        (201, prose(2, 80).upper(), "en", "web"),
        (202, prose(3, 80).upper(), "en", "rare"),
        (203, prose(4, 80).replace(" ", "#$% "), None, "web"),
    ]
    repetitive_texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e " * 2 + " ".join(map(str, range(40))),
        "x y z " * 9 + "end",
    ]
    rows = (
        clean_rows
        + tabular_rows
        + low_quality_rows
        + [(300 + i, text, "en", "web") for i, text in enumerate(repetitive_texts)]
        + make_edge_case_documents()
    )
    steps = capture_materialized_steps(lambda: evaluate_quality(documents(spark, rows)))
    return rows, steps[-1], "".join(map(plan_of, steps))


def test_every_row_has_exact_counts(judged):
    rows, verdicts_df, _ = judged
    assert_same_rows(
        verdicts_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *counted(text)) for doc_id, text, *_ in rows],
    )
    assert verdicts_df.where(
        "kept IS NULL OR base_failed AND (kept OR distance IS NOT NULL)"
    ).isEmpty()


def test_detects_outliers_within_peer_group(judged):
    verdicts_by_id = {row.doc_id: row for row in judged[1].collect()}
    assert all(verdicts_by_id[doc_id].kept for doc_id in range(170))
    assert not any(
        verdicts_by_id[doc_id].kept or verdicts_by_id[doc_id].base_failed
        for doc_id in range(200, 204)
    )
    assert [verdicts_by_id[doc_id].peer_group for doc_id in (200, 202, 203)] == [
        '["en","web"]',
        '["en"]',
        "[]",
    ]


def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(judged):
    assert not any(
        node in judged[2]
        for node in ("EvalPython", "InPandas", "InArrow", "Cartesian", "NestedLoop")
    )


def test_handles_empty_input_and_null_text(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
    assert [
        row.kept
        for row in evaluate_quality(documents(spark, [(1, None, None, None)])).collect()
    ] == [False]


def test_quality_verdicts_query_matches_sample_labels(spark, medium_data):
    verdicts_df = queries.quality_verdicts(spark, medium_data)
    rows = read_parquet_rows(medium_data, "documents")
    labels = read_parquet_rows(medium_data, "labels")
    assert_same_rows(
        verdicts_df.select("doc_id", *COUNT_COLUMNS),
        [(row["doc_id"], *counted(row["text"])) for row in rows],
    )
    kept_by_id = dict(
        verdicts_df.where("NOT base_failed").select("doc_id", "kept").collect()
    )
    labeled_verdicts = [
        (row["quality"], kept_by_id[row["doc_id"]])
        for row in labels
        if row["doc_id"] in kept_by_id
    ]
    low_quality_keep_rate, clean_keep_rate = (
        np.mean([is_kept for quality, is_kept in labeled_verdicts if quality == label])
        for label in (0, 1)
    )
    assert low_quality_keep_rate < 0.05 and clean_keep_rate > 0.99
