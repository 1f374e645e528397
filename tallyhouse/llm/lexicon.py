"""Corpus word counts and the mapping from words to the network's fixed symbol vocabulary.

The most frequent words get dedicated symbols. Every other word is bucketed by its *shape*, a hash of its prefix
and suffix, and the counts give its probability within that bucket. The full word counts stay in a
DataFrame; only a bounded number of the most frequent words is broadcast to tasks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    WHITE_SPACE,
    split_batches,
    lengths_to_offsets,
    chunk_slices,
    find_run_offsets,
    split_words,
    build_translation_table,
)
from tallyhouse.llm.gru import END

# Additive smoothing constant, so that unseen words have nonzero probability.
PSEUDO_COUNT = 0.1
TEXT_BATCH_BYTES = 8 << 20

_WORD_TRANSLATION_TABLE = build_translation_table(WHITE_SPACE, lower_case=True)
_SPLIT_BATCH_BYTES = 1 << 18
_SHAPE_BITS = 9
_GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_WORD_LENGTH = 64
# Words are never empty, so the empty string is a safe sentinel for the end token in the word counts.
_END_WORD = ""


class Lexicon(NamedTuple):
    """The top ``words``, their ``counts`` and the symbol IDs, assigned by descending frequency after ``END``."""

    words: pa.Array
    counts: np.ndarray
    word_symbols: np.ndarray
    shape_symbols: np.ndarray
    # Sum of smoothed word counts per symbol. Each shape gets one extra pseudo-count for unseen words.
    frequencies: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words not in ``self.words``."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        symbols = self.shape_symbols[hash_word_shapes(words)]
        has_word_symbol = indices < len(self.word_symbols)
        symbols[has_word_symbol] = self.word_symbols[indices[has_word_symbol]]
        return symbols, np.append(self.counts, 0)[indices]

    def class_bounds(self, num_classes: int) -> np.ndarray:
        """Bin symbols into classes of equal total sqrt(frequency), so that frequent symbols are in small classes."""
        sqrt_frequencies = np.sqrt(self.frequencies)
        return find_run_offsets(
            (
                (np.cumsum(sqrt_frequencies) - sqrt_frequencies)
                * num_classes
                / sqrt_frequencies.sum()
            ).astype(int)
        )


def hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word to a shape bucket by its first two bytes, plus its last byte if that is punctuation or a digit."""
    _, offsets_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(words) + 1, 4 * words.offset)
    data = np.frombuffer(data_buffer, np.uint8)
    first_indices = offsets[:-1]
    last_indices = offsets[1:] - 1
    first, second, last = (
        data[indices].astype(np.uint32)
        for indices in (
            first_indices,
            np.minimum(first_indices + 1, last_indices),
            last_indices,
        )
    )
    return (
        first << 16 | second << 8 | last * (last < ord("A"))
    ) * _GOLDEN_RATIO_MULTIPLIER >> 32 - _SHAPE_BITS


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat word array and per-text offsets, working in chunks that fit the CPU cache."""
    sizes = pc.binary_length(texts).to_numpy()
    words, offsets = zip(
        *(
            split_words(texts[chunk], _WORD_TRANSLATION_TABLE)
            for chunk in chunk_slices(sizes, _SPLIT_BATCH_BYTES)
        )
    )
    return pa.concat_arrays(words), lengths_to_offsets(
        np.concatenate(list(map(np.diff, offsets)))
    )


def _count_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 2 * TEXT_BATCH_BYTES):
        word_counts = tokenize(batch["text"])[0].value_counts()
        yield pa.record_batch(
            {"word": word_counts.field("values"), "count": word_counts.field("counts")}
        )
        yield pa.record_batch({"word": [_END_WORD], "count": [len(batch)]})


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the ``text`` column, including one end token per row."""
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_batch_words, "word string, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _sum_counts_by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = pa.table(
            {
                "shape": hash_word_shapes(batch["word"].cast(pa.string())).astype(int),
                "count": batch["count"],
            }
        )
        sums = shapes.group_by("shape", use_threads=False).aggregate(
            [("count", "sum"), ("count", "count")]
        )
        yield from sums.select(["shape", "count_sum", "count_count"]).to_batches()


def _get_top_words(counts_df: DataFrame, max_words: int) -> pa.Table:
    """Return the end token's count, if present, followed by the counts of the most frequent words."""
    eligible_df = counts_df.filter(F.octet_length("word") <= _MAX_WORD_LENGTH)
    # Prune most words using a log2 histogram of the counts. Otherwise every task would send its own full top-k list.
    min_count, num_candidates = 1, 0
    for bit_length, num_words in sorted(
        eligible_df.groupBy(F.length(F.bin("count"))).count().collect(), reverse=True
    ):
        if num_candidates <= max_words:
            min_count = 1 << bit_length - 1
            num_candidates = num_candidates + num_words
    is_word = F.col("word") != _END_WORD
    candidates_df = eligible_df.filter(~is_word | (F.col("count") >= min_count))
    return (
        candidates_df.orderBy(is_word, F.desc("count"), "word")
        .limit(1 + max_words)
        .toArrow()
    )


def build_lexicon(
    counts_df: DataFrame, num_word_symbols: int, num_top_words: int
) -> Lexicon:
    """Build a ``Lexicon`` from the output of ``count_words``. Ties in count are broken by code point order."""
    top_words = _get_top_words(counts_df, max(num_top_words, num_word_symbols))
    n_texts = sum(top_words["count"][:1].to_pylist())
    words = top_words["word"][1:].combine_chunks().cast(pa.string())
    word_counts = top_words["count"][1:].to_numpy()

    words_df = counts_df.filter(F.col("word") != _END_WORD)
    shapes_df = words_df.mapInArrow(
        _sum_counts_by_shape, "shape long, count_sum long, count_count long"
    )
    token_counts, distinct_counts = np.zeros((2, 1 << _SHAPE_BITS), np.int64)
    for shape, *sums in (
        shapes_df.groupBy("shape").sum("count_sum", "count_count").collect()
    ):
        token_counts[shape], distinct_counts[shape] = sums

    word_frequencies = word_counts[:num_word_symbols] + PSEUDO_COUNT
    excluded_counts = np.bincount(
        hash_word_shapes(words[:num_word_symbols]), word_frequencies, len(token_counts)
    )
    frequencies = np.concatenate(
        [
            word_frequencies,
            token_counts + PSEUDO_COUNT * (distinct_counts + 1) - excluded_counts,
        ]
    )
    order = np.argsort(-frequencies, kind="stable")
    word_symbols, shape_symbols = np.split(
        (END + 1 + np.argsort(order)).astype(np.uint16), [len(word_frequencies)]
    )
    return Lexicon(
        words,
        word_counts,
        word_symbols,
        shape_symbols,
        np.append(n_texts + PSEUDO_COUNT, frequencies[order]),
        n_texts,
        n_tokens=n_texts + int(token_counts.sum()),
        n_distinct=(n_texts > 0) + int(distinct_counts.sum()),
    )
