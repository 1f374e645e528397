"""Near-duplicate detection with SimHash, using the Golay code for candidate generation.

Fingerprints are deduplicated, bucketed by their Golay keys, and compared by Hamming distance within each
bucket. A skewed bucket is split using an additional codeword. If it is still too large, it is divided into
blocks, and each pair of blocks forms a separate *tile*, so no task processes a whole bucket and no comparison
is missed. Tasks emit only enough edges to connect the matches they find, never all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import split_batches, find_run_offsets, to_utf8_bytes
from tallyhouse.llm.components import connected_components, merge_roots
from tallyhouse.llm.frames import select_id_and_text, get_column_type
from tallyhouse.llm.golay import (
    CLOSE_DISTANCE,
    MAX_DISTANCE,
    compute_bucket_keys,
    refine_bucket_keys,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000
# Splitting a bucket replicates each member about five times, so tiling costs no more up to this many blocks.
_MAX_UNSPLIT_BLOCKS = 5


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + offset : start + offset + _SHINGLE_BATCH_SIZE]
                for offset in range(width)
            )
        )
        hashes = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        fingerprints = pa.array(
            [fingerprint(text, shingle_words) for text in to_utf8_bytes(batch["text"])],
            pa.int64(),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, row_indices = compute_bucket_keys(fingerprints, max_distance)
        yield pa.record_batch(
            {"bucket": keys, "fingerprint": fingerprints[row_indices]}
        )


def _refine_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, row_indices = refine_bucket_keys(
            batch["fingerprint"].to_numpy(), batch["bucket"].to_numpy()
        )
        yield pa.record_batch(
            {"bucket": keys, "fingerprint": batch["fingerprint"].take(row_indices)}
        )


def _add_block_counts(
    members: DataFrame, block_size: int, may_split: bool
) -> DataFrame:
    """Add each bucket's block count as ``blocks``, first splitting the largest buckets once if ``may_split``."""
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_buckets = materialize(block_counts.filter("blocks > 1"), "crowded-buckets")
    with_counts = lookup(members, skewed_buckets, "bucket").fillna(1, "blocks")
    needs_split = F.col("blocks") > _MAX_UNSPLIT_BLOCKS
    if not may_split or skewed_buckets.filter(needs_split).isEmpty():
        return with_counts
    refined = with_counts.filter(needs_split).mapInArrow(
        _refine_buckets, members.schema
    )
    return with_counts.filter(~needs_split).unionByName(
        _add_block_counts(refined, block_size, may_split=False)
    )


def _find_spanning_links(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare fingerprints within each tile and link each to its component's minimum. ``tiles`` must be sorted."""
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    bits = fingerprints.view(np.uint64)
    tile_offsets = find_run_offsets(tiles)
    remaining_in_tile = (
        np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - np.arange(len(tiles)) - 1
    )
    indices = np.flatnonzero(remaining_in_tile)
    for gap in count(1):
        indices = indices[remaining_in_tile[indices] >= gap]
        if not len(indices):
            break
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + gap]) <= max_distance
        ]
        merge_roots(roots, nodes[matches], nodes[matches + gap])
    is_non_root = roots != np.arange(len(distinct))
    return pa.record_batch(
        {"first": distinct[is_non_root], "second": distinct[roots[is_non_root]]}
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pending_tile = np.empty((2, 0), np.int64)
    for batch in batches:
        members = np.hstack(
            [pending_tile, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_tiles, pending_tile = np.hsplit(
            members, [np.searchsorted(members[0], members[0, -1])]
        )
        yield _find_spanning_links(*complete_tiles, max_distance)
    yield _find_spanning_links(*pending_tile, max_distance)


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = 512
) -> DataFrame:
    """Link distinct ``fingerprint`` values into the same components as all pairs within ``max_distance`` bits would."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    assign_buckets = partial(_assign_buckets, max_distance=max_distance)
    members = fingerprints.select("fingerprint").mapInArrow(
        assign_buckets, "bucket long, fingerprint long"
    )
    with_counts = _add_block_counts(
        members, block_size, may_split=max_distance <= CLOSE_DISTANCE
    )
    num_blocks = F.col("blocks")
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_block = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    block_pairs = with_counts.select(
        "bucket", "fingerprint", block.alias("own"), other_block.alias("other")
    )
    # A hash collision between tiles is harmless: it only adds comparisons.
    tile_key = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    tiles = (
        block_pairs.select(tile_key.alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance),
        "first long, second long",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the minimum id in its cluster).

    Documents are clustered transitively if their fingerprints differ in at most ``max_distance`` bits. No
    such pair is missed. Shingles cover the whole text, with A-Z lowercased; a text shorter than a shingle
    counts as one shingle. Null and empty texts have fingerprint 0 and are matched like any other. Tied bits
    are set to 0. Duplicate rows each get the same result, and ``component_id`` is null only if every id in
    the cluster is null. Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    texts = select_id_and_text(docs, id_column, text_column)
    schema = f"doc_id {get_column_type(texts, 'doc_id')}, fingerprint long"
    fingerprints = materialize(
        texts.mapInArrow(
            partial(_compute_fingerprints, shingle_words=shingle_words), schema
        ),
        "fingerprints",
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprints",
    )

    roots = connected_components(
        find_near_duplicate_links(distinct, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = materialize(with_roots, "components")
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = lookup(with_roots, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
