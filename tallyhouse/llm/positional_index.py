"""A persistent positional inverted index with exact phrase and proximity search.

The index is partitioned by document: a *segment* covers a few megabytes of text and has one row per term,
with that term's positions. Frequent words therefore cause neither long posting lists nor task skew, and the
build needs no shuffle. A search fetches only the query terms' postings and intersects them per segment.

Words are runs of digits, a-z and non-ASCII characters, after lowercasing A-Z.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    pack_array,
    split_words,
    unpacked,
    build_translation_table,
)
from tallyhouse.llm.frames import select_id_and_text, get_column_type
from tallyhouse.llm.offsets import with_offset
from tallyhouse.llm.postings import Segment, Windows, merge_spans, build_windows
from tallyhouse.operators.rows import union_all
from tallyhouse.storage import files
from tallyhouse.storage.scratch import materialize

# Default amount of test item text to search for per block.
BLOCK_BYTES = 4 << 20

_WORD_TRANSLATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)
_POSITION_DTYPE = "<u4"


@dataclass(frozen=True)
class PositionalIndex:
    """Index tables: ``documents`` (segment, place, doc_id, n_words) and ``postings`` (segment, term, positions)."""

    documents: DataFrame
    postings: DataFrame


def _index_from_dataframe(df: DataFrame) -> PositionalIndex:
    return PositionalIndex(
        df.filter(F.col("term").isNull()).select(
            "segment", "place", "doc_id", "n_words"
        ),
        df.filter(F.col("term").isNotNull()).select("segment", "term", "positions"),
    )


def open_index(spark: SparkSession, folder: str) -> PositionalIndex:
    """Load an index written to ``folder`` by ``build_index``."""
    return _index_from_dataframe(spark.read.parquet(folder))


def _build_postings(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch_index, batch in enumerate(split_batches(batches, "text", segment_bytes)):
        words, doc_bounds = split_words(batch["text"], _WORD_TRANSLATION_TABLE)
        encoded = words.dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(
            _POSITION_DTYPE
        )
        posting_lists = pack_array(
            positions,
            lengths_to_offsets(np.bincount(term_ids)) * positions.itemsize,
            pa.binary(),
        )

        documents = {
            "place": np.arange(len(batch)),
            "doc_id": batch["doc_id"],
            "n_words": np.diff(doc_bounds),
        }
        tables = [
            pa.table(documents),
            pa.table({"term": encoded.dictionary, "positions": posting_lists}),
        ]
        rows = pa.concat_tables(tables, promote_options="default")
        segment_id = TaskContext.get().partitionId() << 32 | batch_index
        yield from rows.append_column(
            "segment", pa.repeat(segment_id, len(rows))
        ).to_batches()


def build_index(
    docs: DataFrame,
    folder: str,
    *,
    segment_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> PositionalIndex:
    """Index every word of every row and write the index to a new Parquet folder.

    Null and empty texts are indexed as documents with no words. Texts larger than a segment are not split.
    Each row is a separate document, even if its ID is null or duplicated. Other columns are ignored.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    schema = f"place long, doc_id {get_column_type(texts, 'doc_id')}, n_words long, term string, positions binary, segment long"
    # A segment's documents and postings go to the same file, so they stay consistent across task retries.
    index_rows = texts.mapInArrow(
        partial(_build_postings, segment_bytes=segment_bytes), schema
    )
    index_rows.write.parquet(folder, compression="zstd")
    return _index_from_dataframe(
        files.read_parquet(docs.sparkSession, schema, [folder])
    )


def _search_segment(
    postings: pa.Table, documents: pa.Table, query: Broadcast, slop: int
) -> pa.Table:
    item_ids, n_terms, *windows = query.value
    postings = postings.sort_by("number")
    documents = documents.sort_by("place")
    positions, posting_bounds = unpacked(postings["positions"], _POSITION_DTYPE)
    term_counts = np.zeros(n_terms + 1, np.int64)
    term_counts[postings["number"].to_numpy()] = np.diff(posting_bounds)
    segment = Segment(
        term_counts,
        positions.astype(np.int64),
        lengths_to_offsets(documents["n_words"].to_numpy()),
    )

    spans = np.empty((3, 0), np.int64)
    for match_batch in segment.matches(Windows(*windows), slop):
        spans = merge_spans(*np.hstack([spans, match_batch]))
    item_indices, starts, ends = spans
    doc_indices = segment.documents_at(starts)
    matched_docs = documents.take(doc_indices)
    return pa.table(
        {
            **{name: matched_docs[name] for name in ("segment", "place", "doc_id")},
            "item_id": item_ids.take(item_indices),
            "start": starts - segment.doc_bounds[doc_indices],
            "end": ends - segment.doc_bounds[doc_indices],
        }
    )


def _search_block(
    index: PositionalIndex, items: pa.Table, window_words: int, slop: int
) -> DataFrame:
    """Return the matches for one block of test items. The block size bounds the size of both broadcasts."""
    spark = index.postings.sparkSession
    words, item_bounds = split_words(items["text"], _WORD_TRANSLATION_TABLE)
    encoded = words.dictionary_encode()
    windows = build_windows(encoded.indices.to_numpy(), item_bounds, window_words)
    query = spark.sparkContext.broadcast(
        (items["item_id"], len(encoded.dictionary), *windows)
    )
    query_terms = pa.table(
        {"term": encoded.dictionary, "number": np.arange(len(encoded.dictionary))}
    )

    query_postings = index.postings.join(
        F.broadcast(spark.createDataFrame(query_terms)), "term"
    )
    by_segment = query_postings.select(
        F.col("segment").alias("of_segment"), "number", "positions"
    ).groupBy("of_segment")
    id_type = get_column_type(index.documents, "doc_id")
    matches = by_segment.cogroup(index.documents.groupBy("segment")).applyInArrow(
        lambda postings, documents: _search_segment(postings, documents, query, slop),
        f"segment long, place long, doc_id {id_type}, item_id string, start long, end long",
    )
    materialized = materialize(matches, "matches")
    query.unpersist()
    return materialized


def find_matches(
    index: PositionalIndex,
    items: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    *,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Search for windows of the test ``items``, returning segment, place, doc_id, item_id (string), start and end.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. With ``slop``
    0 it must match as an exact phrase. Otherwise its words must appear in order, with at most ``slop`` intervening
    words in total. ``start`` (inclusive) and ``end`` (exclusive) are zero-based word offsets in the document.
    Overlapping matches of the same item are merged into one span.

    Items are processed in blocks of about ``block_bytes``, so their number is unlimited. Null items and items
    with no words never match. Duplicate items produce duplicate matches. Other columns are ignored.
    """
    if window_words < 1 or slop < 0:
        raise ValueError(
            "A window needs at least one word, and the slop cannot be negative"
        )
    texts = select_id_and_text(items, id_column, text_column).select(
        F.col("doc_id").cast("string").alias("item_id"), "text"
    )
    with_sizes = texts.withColumn(
        "bytes", F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    )
    blocks = [with_sizes]
    if (total_bytes := with_sizes.agg(F.sum("bytes")).first()[0] or 0) > block_bytes:
        with_offsets = with_offset(with_sizes, "offset", ["item_id"], weight="bytes")
        block_starts = range(0, total_bytes, block_bytes)
        blocks = [
            with_offsets.filter(F.col("offset").between(start, start + block_bytes - 1))
            for start in block_starts
        ]
    return union_all(
        _search_block(index, block.toArrow(), window_words, slop) for block in blocks
    )
