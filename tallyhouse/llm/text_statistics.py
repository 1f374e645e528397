"""Text statistics as native Spark expressions. None requires a shuffle or a Python UDF."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.frames import WORD_PATTERN, bind_once, extract_words

REPEAT_WINDOW = 5

_COUNTED_CHARACTERS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\s\p{M}]",
}
_LOW_32_BITS_MASK = (1 << 32) - 1


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def select_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return (key(value) == key(F.get(sorted_values, i - 1))) | (
                key(value) == key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return bind_once(F.sort_array(values), select_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the given sorted start positions."""
    # The last n-gram has no successor, so its gap is null, which ``least`` ignores.
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting integers is far cheaper than sorting strings, so each n-gram is first packed into a long: its hash
    in the high 32 bits and its start in the low 32. Only n-grams with matching hashes are then compared as text.
    """

    def pack_ngram(start: Column) -> Column:
        ngram_hash = F.hash(
            *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.shiftleft(ngram_hash.cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ").alias("text"),
            start.alias("start"),
        )

    packed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), pack_ngram
    )
    candidates = _find_duplicates_by_key(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW,
        bind_once(F.sort_array(duplicates["start"]), _count_covered_words),
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts computed over the entire text, which must not be null.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_lines`` (lines containing a word),
    ``n_dup_lines`` (those that duplicate an earlier line), ``n_repeat_words`` (words covered by repeated
    5-grams), and the character counts ``n_symbols``, ``n_capitals`` and ``n_non_letters``.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in _COUNTED_CHARACTERS.items()
            },
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        extract_words(text),
        lambda words: bind_once(
            lines_with_words, lambda lines: build_counts(words, lines)
        ),
    )
