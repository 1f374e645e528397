"""Encode batches of text as token ids using a ``tokenizers`` vocabulary."""

import os
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.arrays import (
    WHITE_SPACE,
    lengths_to_offsets,
    pack_array,
    split_words,
    to_utf8_bytes,
    build_translation_table,
)

_WORD_TRANSLATION_TABLE = build_translation_table(WHITE_SPACE, lower_case=False)
_PUNCTUATION = ".,;:!?"
# Latin-1 letters, which are unaffected by Unicode composition, followed by optional punctuation.
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"
_PROBE_TEXT = " The\tQUICK  Öl,\n\nstraße?! año. Déjà: it's 1984; naïve...\r\n(x) "
# Caps the cache at about 150 MB. Once it is full, uncached words are re-encoded each time.
_MAX_CACHE_SIZE = 1_000_000


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Give the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


class Encoder:
    """Batch encoder that returns the ids from ``Tokenizer.encode(text, add_special_tokens=False)`` as packed bytes.

    Word-level vocabularies ignore case and whitespace and split punctuation from words, so a text's ids are
    the concatenation of its words' ids. If a probe text confirms this for the vocabulary, each distinct word
    is encoded once and cached, which is about ten times as fast. Otherwise, texts are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._remembered = {}
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self.by_word = self._encode_by_word(
            pa.array([_PROBE_TEXT])
        ) == self._encode_whole([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self.by_word:
            return self._encode_by_word(texts)
        return self._encode_whole(
            [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
        )

    def _as_bytes(self, id_lists: list[list[int]]) -> list[bytes]:
        ids = np.array([token for tokens in id_lists for token in tokens], self.dtype)
        return pack_array(
            ids,
            lengths_to_offsets(list(map(len, id_lists))) * ids.itemsize,
            pa.binary(),
        ).to_pylist()

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return self._as_bytes(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ]
        )

    def _encode_stems(self, stems: list[str]) -> list[bytes]:
        """Encode stems directly with the model, since lowercase letters need no normalization or splitting."""
        (space, _), (byte_level_text, _) = (
            self._spelling.pre_tokenize_str(text)[0] for text in (" ", " ".join(stems))
        )
        token_lists = map(self._tokenizer.model.tokenize, byte_level_text.split(space))
        return self._as_bytes(
            [[token.id for token in tokens] for tokens in token_lists]
        )

    def _recall(
        self, strings: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return the token ids of each string, calling ``encode`` only for cache misses."""
        distinct = strings.dictionary_encode()
        keys = to_utf8_bytes(distinct.dictionary)
        ids = list(map(self._remembered.get, keys))
        if misses := list(
            compress(range(len(keys)), [cached is None for cached in ids])
        ):
            for i, encoded in zip(
                misses,
                encode([keys[i].decode(errors="replace") for i in misses]),
                strict=True,
            ):
                ids[i] = encoded
            remaining_capacity = _MAX_CACHE_SIZE - len(self._remembered)
            self._remembered.update(
                (keys[i], ids[i]) for i in misses[:remaining_capacity]
            )
        return pa.array(ids, pa.binary()).take(distinct.indices)

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words, text_offsets = split_words(texts, _WORD_TRANSLATION_TABLE)
        words = words.dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD_PATTERN)
        plain_words = words.dictionary.filter(is_plain)
        other_words = words.dictionary.filter(pc.invert(is_plain))
        stem_ids = self._recall(
            pc.utf8_lower(pc.ascii_rtrim(plain_words, _PUNCTUATION)), self._encode_stems
        )
        letters = "".join(filter(str.isalpha, map(chr, range(256))))
        punctuation_ids = self._recall(
            pc.utf8_ltrim(plain_words, letters), self._encode_whole
        )
        plain_word_ids = pc.binary_join_element_wise(stem_ids, punctuation_ids, b"")

        ids = pa.concat_arrays(
            [plain_word_ids, self._recall(other_words, self._encode_whole)]
        )
        inverse_order = np.argsort(
            np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable"),
            kind="stable",
        )
        ids_by_text = pa.ListArray.from_arrays(
            text_offsets, ids.take(inverse_order).take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()
