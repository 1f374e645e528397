"""Arrow and numpy helpers for the work that a task does on its batch of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_SPACE = ord(" ")


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and then where the last one ends."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into near equal slices, none of whose sizes exceed ``limit`` by more than its last one."""
    bounds = lengths_to_offsets(sizes)
    total = int(bounds[-1]) + 1
    return (
        slice(*ends)
        for ends in pairwise(
            find_run_offsets(bounds[:-1] * -(-total // limit) // total).tolist()
        )
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches down to about ``limit`` bytes of a text or binary column. A longer value stays whole."""
    for batch in batches:
        for portion in chunk_slices(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[portion]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; a null has none."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def pack_array(
    data: np.ndarray | bytes, bounds: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """A binary or string array whose values are the stretches of ``data`` between the byte ``bounds``."""
    return pa.Array.from_buffers(
        kind,
        len(bounds) - 1,
        [None, pa.py_buffer(bounds.astype("<i4")), pa.py_buffer(data)],
    )


def unpacked(
    values: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all values of a binary array, and the bounds of each value among them."""
    pieces = values.to_pylist()
    return (
        np.frombuffer(b"".join(pieces), dtype),
        lengths_to_offsets(list(map(len, pieces))) // np.dtype(dtype).itemsize,
    )


def build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """The byte table for ``split_words``: which ASCII characters end a word, and whether A-Z become a-z."""
    table = bytes(_SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


def split_words(texts: pa.Array, rule: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and the bounds of each text among them. A null has no words."""
    pieces = to_utf8_bytes(texts)
    joined = b" ".join([b"", *pieces, b""]).translate(rule)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    words = pack_array(
        joined.translate(None, b" "), lengths_to_offsets(ends - starts), pa.string()
    )
    return words, np.searchsorted(
        starts, lengths_to_offsets([len(piece) + 1 for piece in pieces])
    )
