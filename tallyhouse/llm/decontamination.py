"""Detect training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.positional_index import BLOCK_BYTES, PositionalIndex, find_matches

_DOCUMENT_KEY = ["segment", "place"]


def compute_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    *,
    min_hit_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each indexed row.

    ``benchmark`` has ``item_id`` and ``text``; see ``find_matches`` for windows, slop and blocks. A word covered
    by one or more matches counts as one hit. A document is contaminated if it has hits and they make up at
    least ``min_hit_percent`` of its words. ``item_ids`` are the distinct ids of the matching items, sorted as
    strings; an item with a null id contributes hits but is not listed.

    Null and empty texts are uncontaminated, and duplicate rows each get the same result. An empty benchmark
    flags no documents, and an empty index returns no rows.
    """
    matches = find_matches(
        index, benchmark, window_words, slop, block_bytes=block_bytes
    )
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_window)),
        F.lit(0),
    )
    hits = (
        matches.withColumn("newly_hit", new_hit_count)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return index.documents.join(hits, _DOCUMENT_KEY, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )
