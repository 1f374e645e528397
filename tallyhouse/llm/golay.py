"""Golay code bucketing, which guarantees that 64-bit fingerprints within a small Hamming distance share a key.

The binary Golay code has 4,096 codewords of 23 bits, and every 23-bit word is within distance 3 of
exactly one. Each word therefore has one *nearest* codeword, and one or six *nearby* codewords within distance 4.
For two words at distance 1, each one's nearest codeword is a nearby codeword of the other; at distance 2,
they share a nearby codeword.

Each fingerprint is split into three segments. By the pigeonhole principle, two fingerprints within distance 4
either match on a whole segment, or differ by exactly one bit in each of two segments. Within distance 6,
those two segments differ by at most two bits each. The bucket keys are therefore the raw segments plus,
for each pair of segments, the pairs of their codeword indices. A single index would give only 4,096
buckets, whereas a pair gives 16 million.

With billions of fingerprints, even those buckets get large. Within distance 4, one of the segments outside
the shared key differs by at most two bits, so its nearby codewords can split an oversized bucket further.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 6
# Up to this Hamming distance, fewer keys are needed and buckets can be split.
CLOSE_DISTANCE = 4

_LENGTH, _INDEX_BITS = 23, 12
_CHECK_BITS = _LENGTH - _INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101
_MAX_NEARBY_CODEWORDS = 6

# The (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Each key is prefixed with its table ID. The masks mark the segments used to build each table's keys.
_TABLE_SHIFT = 2 * _INDEX_BITS
_SEGMENT_MASKS = np.array(
    [
        [i in subset for i in range(3)]
        for size in (1, 2)
        for subset in combinations(range(3), size)
    ]
)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS))
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, sorted by Hamming weight and padded with -1."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(_LENGTH), weight)
    )
    patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.int32
    )
    syndromes = _compute_syndromes(patterns)
    order = np.argsort(syndromes, kind="stable")
    ranks = np.arange(len(order)) - np.searchsorted(syndromes[order], syndromes[order])
    table = np.full((1 << _CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1, np.int32)
    table[syndromes[order], ranks] = patterns[order]
    return table


_SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords within distance 4 of each 23-bit word, nearest first, padded with -1."""
    errors = _SYNDROME_TABLE[_compute_syndromes(words)]
    return np.where(errors >= 0, (words[:, None] ^ errors) >> _CHECK_BITS, -1)


def _split_segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [
        (fingerprints >> shift & (1 << width) - 1).astype(np.int32)
        for shift, width in _SEGMENTS
    ]


def compute_bucket_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of all bucket keys and the index of the fingerprint each key belongs to."""
    segments = _split_segments(fingerprints)
    codeword_indices = [find_nearby_codewords(segment) for segment in segments]
    if max_distance <= CLOSE_DISTANCE:
        # Exactly one of two words at distance 1 has even parity, and that word only needs its nearest codeword.
        for segment, nearby in zip(segments, codeword_indices):
            nearby[np.bitwise_count(segment) % 2 == 0, 1:] = -1

    tables = [(segment, np.arange(len(segment))) for segment in segments]
    for first, second in combinations(codeword_indices, 2):
        row_indices, left, right = np.nonzero(
            (first >= 0)[:, :, None] & (second >= 0)[:, None, :]
        )
        tables.append(
            (
                first[row_indices, left] << _INDEX_BITS | second[row_indices, right],
                row_indices,
            )
        )
    keys = [
        table_id << _TABLE_SHIFT | table_keys
        for table_id, (table_keys, _) in enumerate(tables)
    ]
    return np.concatenate(keys, dtype=np.int64), np.concatenate(
        [row_indices for _, row_indices in tables]
    )


def refine_bucket_keys(
    fingerprints: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand one key per fingerprint into longer sub-bucket keys, in the same format as ``compute_bucket_keys``."""
    nearby = np.stack(
        [find_nearby_codewords(segment) for segment in _split_segments(fingerprints)],
        axis=1,
    )
    row_indices, segment_indices, _ = positions = np.nonzero(
        (nearby >= 0) & ~_SEGMENT_MASKS[keys >> _TABLE_SHIFT][:, :, None]
    )
    return ((segment_indices + 1) << _INDEX_BITS | nearby[positions]) << 32 | keys[
        row_indices
    ], row_indices
