"""Mix overlapping sources to target weights while minimizing text repetition.

A text's *pattern* is the set of sources that contain it. Spark aggregates the documents by pattern, a
minimum-cost flow allocates each pattern's tokens to the source quotas, and Spark then samples documents
in a seeded order until each allocation is filled. This prevents a shared text from being repeated by
every source that contains it while those sources still have unused texts.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.flow import route_tokens
from tallyhouse.llm.offsets import with_offset
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 100_000

_PLAN_SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "passes": pa.int64(),
        "remainder": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
    }
)


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Weights, total: int, most_repeats: int
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``most_repeats`` times its size and redistributing the excess."""
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    tokens_left = Fraction(total)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            tokens_left * active_weights[source] / weight_left,
            most_repeats * sizes[source],
        )
        targets[source], tokens_left, weight_left = (
            float(target),
            tokens_left - target,
            weight_left - active_weights[source],
        )
    return targets


def _get_source_sizes(docs: DataFrame) -> dict[Source, int]:
    """Return the token count per source, with sources in code point order and null last."""
    sizes = (
        docs.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh at most {MAX_SOURCES} sources; group them first"
        )
    return dict(sizes)


def _assign_pools(docs: DataFrame, most_arcs: int) -> DataFrame:
    """Return one row per (text, source) pair with its ``pool`` and its ``cell``, the (pool, source) key."""
    source_texts = docs.groupBy("holding").agg(
        F.sum("size").alias("tokens"),
        F.max("size").alias("size"),
        F.min("lot").alias("first_lot"),
    )
    # Duplicates are already aggregated, so each text has one row per source.
    source = F.col("holding.source")
    text_window = Window.partitionBy("holding.content")
    pattern = F.bit_xor(F.xxhash64(source)).over(text_window)
    n_sources = F.count("*").over(text_window)
    with_patterns = source_texts.withColumns(
        {"source": source, "pattern": pattern, "n_sources": n_sources}
    )
    with_patterns = materialize(with_patterns, "patterns")

    shared = (
        with_patterns.filter("n_sources > 1")
        .groupBy("pattern", "n_sources")
        .agg(F.sum("tokens").alias("tokens"))
    )
    sort_keys = F.desc("tokens"), "pattern"
    arc_count = F.sum("n_sources").over(Window.orderBy(*sort_keys))
    top_patterns = (
        shared.orderBy(*sort_keys)
        .limit(most_arcs)
        .select("pattern", (arc_count <= most_arcs).alias("is_joint"))
    )
    pool = F.when(F.col("is_joint"), F.col("pattern")).otherwise(
        F.xxhash64("source", F.col("n_sources") > 1)
    )
    with_pools = lookup(
        with_patterns, materialize(top_patterns, "joint-patterns"), "pattern"
    ).withColumn("pool", pool)
    return with_pools.withColumn("cell", F.xxhash64("pool", "source"))


def _plan_passes(
    source_texts: DataFrame,
    sizes: Mapping[Source, int],
    targets: Weights,
    most_repeats: int,
) -> DataFrame:
    """Solve the flow and return each cell's full ``passes`` over its documents and its ``remainder`` in tokens."""
    aggs = F.sum("tokens").alias("tokens"), F.sum(
        F.col("size").cast("decimal(20)") / F.col("n_sources")
    ).alias("share")
    cells = source_texts.groupBy("cell", "pool", "source").agg(*aggs).collect()
    cells.sort(key=lambda cell: (-cell.tokens, cell.cell))
    distinct_tokens = Counter()
    for cell in cells:
        distinct_tokens[cell.pool] += cell.share
    allocations = route_tokens(
        {pool: max(1, round(tokens)) for pool, tokens in distinct_tokens.items()},
        {(cell.pool, cell.source): most_repeats * cell.tokens for cell in cells},
        {source: round(target) for source, target in targets.items()},
    )
    rows = (
        (
            cell,
            *divmod(allocations[pool, source], max(tokens, 1)),
            sizes[source],
            targets[source],
        )
        for cell, pool, source, tokens, _ in cells
    )
    plan = pa.Table.from_pylist(
        [dict(zip(_PLAN_SCHEMA.names, row)) for row in rows], _PLAN_SCHEMA
    )
    return source_texts.sparkSession.createDataFrame(plan)


def _assign_copies(planned_docs: DataFrame) -> DataFrame:
    """Assign each document one copy per pass of its cell, plus one for the leading documents that fill the remainder."""
    with_offsets = with_offset(
        planned_docs, "before", ["is_spare", "lot"], ["cell"], weight="size"
    )
    with_offsets = with_offsets.withColumn("owed", F.col("remainder") - F.col("before"))
    is_boundary = (F.col("owed") > 0) & (F.col("owed") < F.col("size"))
    # Each cell has at most one boundary document. Round them jointly per source so errors do not accumulate.
    source_window = Window.partitionBy("source")
    cumulative_size = F.sum("size").over(source_window.orderBy("size", "cell"))
    should_round_up = cumulative_size - F.col("size") / 2 <= F.sum("owed").over(
        source_window
    )
    non_boundary = with_offsets.filter(~is_boundary).withColumn(
        "once_more", F.col("owed") > 0
    )
    flagged = non_boundary.unionByName(
        with_offsets.filter(is_boundary).withColumn("once_more", should_round_up)
    )
    copies = F.when(
        F.col("size") > 0, F.col("passes") + F.col("once_more").cast("long")
    ).otherwise(0)
    return flagged.withColumn("copies", copies)


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Weights | Callable[[list[Source]], Weights],
    *,
    total: int | None = None,
    most_repeats: int = 3,
    seed: int = 0,
    most_arcs: int = 200_000,
    id_column: str = "doc_id",
    source_column: str = "source",
    content_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` in the mix.

    ``weights`` maps sources to weights, or is a function that builds the mapping from the sorted sources.
    Sources without a weight are excluded. The token budget is ``total``, which defaults to the corpus size.
    No row is sampled more than ``most_repeats`` times, and each source ends within half a document of its
    target. Rows with equal ``content_column`` are duplicates. The mix is deterministic for a given ``seed``.

    The flow network has at most ``most_arcs`` arcs from shared patterns, in descending order of token count.
    Texts in the remaining patterns are split among their sources up front. They stay eligible and targets
    are still met, but their repeats are not balanced across sources.

    Null is a regular source or content value. A null or negative size counts as 0, and such rows are never
    sampled. Duplicate rows are separate documents. Other columns are ignored, and empty input returns no rows.
    """
    if most_repeats < 1 or (total or 0) < 0:
        raise ValueError(
            "most_repeats must be positive, and the total cannot be negative"
        )
    source = F.col(source_column).cast("string")
    content_hash = F.xxhash64(content_column)
    doc_metadata = docs.select(
        F.col(id_column).alias("doc_id"),
        source.alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        content_hash.alias("content"),
    ).withColumns(
        {
            "holding": F.struct("content", "source"),
            "lot": F.xxhash64(F.lit(seed), "doc_id", "content"),
        }
    )
    doc_metadata = materialize(doc_metadata.drop("content"), "mix-members")

    sizes = _get_source_sizes(doc_metadata)
    source_weights = weights(list(sizes)) if callable(weights) else weights
    if not all(0 <= weight < math.inf for weight in source_weights.values()):
        raise ValueError("Weights must be finite and not negative")
    targets = compute_source_targets(
        sizes,
        source_weights,
        sum(sizes.values()) if total is None else total,
        most_repeats,
    )

    source_texts = _assign_pools(doc_metadata, most_arcs)
    plan = _plan_passes(source_texts, sizes, targets, most_repeats)
    text_plan = lookup(
        source_texts.select("holding", "first_lot", "cell"), plan, "cell", "inner"
    )
    # Within a source, duplicates of a text are sampled only after the other texts.
    planned_docs = lookup(doc_metadata, text_plan, "holding", "inner").withColumn(
        "is_spare", F.col("lot") > F.col("first_lot")
    )
    with_copies = _assign_copies(planned_docs.drop("holding", "first_lot"))
    return with_copies.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )
