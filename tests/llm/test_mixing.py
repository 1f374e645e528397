"""Tests that token routing fills quotas at minimum cost and that mixing meets its targets with whole documents."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.flow import iter_cost_breakpoints, route_tokens
from tallyhouse.llm.frames import extract_words
from tallyhouse.llm.mixing import mix_sources, compute_source_targets
from tests.llm.corpora import (
    split_on_ascii_whitespace,
    documents,
    make_edge_case_documents,
    prose,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows


def mixed(spark, rows, weights, **options):
    return mix_sources(
        documents(spark, rows), F.size(extract_words(F.col("text"))), weights, **options
    )


def assert_targets_are_met(rows: list) -> None:
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= max(row.size for row in source_rows) / 2 + 1
        )
    assert all(0 <= row.copies <= 3 for row in rows)


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    targets = compute_source_targets(
        {"a": 10, "b": 70, "c": 900, "d": 0, "e": 20},
        {"a": 5, "b": 2, "c": 1, "d": 1},
        400,
        3,
    )
    assert targets == {"a": 30, "b": 210, "c": 160, "d": 0, "e": 0}


@pytest.mark.parametrize("seed", range(40))
def test_routing_matches_brute_force_min_cost_max_flow(seed):
    rng = random.Random(seed)
    pools = {pool: rng.randint(1, 3) for pool in "pqr"}
    quotas = {source: rng.randint(0, 7) for source in "abc"}
    capacities = {
        arc: rng.randint(1, 5) for arc in rng.sample(list(product(pools, quotas)), 5)
    }

    def score_flows(flows) -> tuple:
        totals = Counter()
        for arc, flow in zip(capacities, flows):
            totals.update(dict.fromkeys(arc, flow))
        breakpoints = np.array([0, *iter_cost_breakpoints(20)])
        cost = sum(
            size * np.interp(totals[pool] / size, breakpoints, breakpoints**2)
            for pool, size in pools.items()
        )
        return (
            all(totals[source] <= quota for source, quota in quotas.items()),
            sum(flows),
            -round(cost, 6),
        )

    arc_flows = route_tokens(pools, capacities, quotas)
    assert all(0 <= arc_flows[arc] <= capacity for arc, capacity in capacities.items())
    assert score_flows(list(arc_flows.values())) == max(
        map(
            score_flows,
            product(*(range(capacity + 1) for capacity in capacities.values())),
        )
    )


def test_allocates_shared_texts_to_source_without_alternatives(spark):
    shared_texts, exclusive_texts = (
        [prose(seed, 10) for seed in seeds] for seeds in (range(20), range(20, 40))
    )
    texts = [(text, "small") for text in shared_texts] + [
        (text, "large") for text in shared_texts + exclusive_texts
    ]
    rows = [(doc_id, text, "en", source) for doc_id, (text, source) in enumerate(texts)]
    copies = [
        copies
        for _, copies in collect_sorted_rows(
            mixed(spark, rows, {"small": 1, "large": 1}, total=400), "doc_id", "copies"
        )
    ]
    assert copies == [1] * 20 + [0] * 20 + [1] * 20


@pytest.mark.parametrize("most_arcs", [1000, 4])
def test_meets_targets_with_many_overlap_patterns_and_edge_case_rows(
    spark, as_if_large, most_arcs
):
    rng = random.Random(3)
    texts = [prose(seed, rng.randint(5, 40)) for seed in range(150)]
    rows = [
        (doc_id, rng.choice(texts), "en", rng.choice("aaaabcde"))
        for doc_id in range(500)
    ] + make_edge_case_documents()
    weights = {"a": 1, "b": 5, "c": 2, "d": 0, None: 9, "web": 1}
    actual = mixed(spark, rows, weights, total=9000, most_arcs=most_arcs).collect()
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (row[0], len(split_on_ascii_whitespace(row[1]))) for row in rows
    )
    assert_targets_are_met(actual)
    assert {row.copies for row in actual if row.source is None} == {3}
    assert {
        row.copies for row in actual if row.source in ("d", "e") or not row.size
    } == {0}


def test_sampling_depends_on_seed_but_not_row_order(spark):
    rows = [(doc_id, prose(doc_id, 10), "en", "web") for doc_id in range(60)]
    runs = (rows, 1), (rows[::-1], 1), (rows, 2)
    baseline, reordered, reseeded = (
        collect_sorted_rows(mixed(spark, input_rows, {"web": 1}, total=300, seed=seed))
        for input_rows, seed in runs
    )
    assert baseline == reordered != reseeded


def test_empty_input_returns_empty_mix(spark):
    assert mixed(spark, [], {"web": 1}).count() == 0


def test_source_mix_query_assigns_weights_round_robin(spark, medium_data):
    actual = queries.source_mix(spark, medium_data).collect()
    sizes = {
        row["doc_id"]: len(split_on_ascii_whitespace(row["text"]))
        for row in read_parquet_rows(medium_data, "documents")
    }
    assert {row.doc_id: row.size for row in actual} == sizes and len(actual) == len(
        sizes
    )
    assert_targets_are_met(actual)
    targets = [
        target for _, target in sorted({(row.source, row.target) for row in actual})
    ]
    weights = ([5, 2, 1] * len(targets))[: len(targets)]
    assert targets == pytest.approx(
        [weight * sum(sizes.values()) / sum(weights) for weight in weights]
    )
