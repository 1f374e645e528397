"""Tests that token files store the exact tokenizer output in the Zstandard seekable format."""

import io
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.encoders import Encoder, get_tokenizer_path
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    prose,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows

WORD_TOKENIZER_FILE = get_tokenizer_path("word_bpe_49k.json")
ROWS = [
    (doc_id * 7 % 61 - 5, prose(doc_id, 5 + doc_id), "en", "web")
    for doc_id in range(60)
] + make_edge_case_documents()


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(WORD_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(WORD_TOKENIZER_FILE).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    write_token_files(
        documents(spark, ROWS),
        str(output_dir),
        WORD_TOKENIZER_FILE,
        end_id=1,
        file_documents=4,
    )
    return output_dir


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


TEXT_FRAGMENTS = st.sampled_from(
    [*"aZÉéßÿ×µª .,!?:'\n\t\u00a0\u0301\u030a5ΣİJ", "'s", "<|endoftext|>", "The"]
) | st.text(max_size=2)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.by_word
    encoded = [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts))
    ]
    assert encoded == [encode_text(tokenizer, text) for text in texts]


def test_case_and_whitespace_preserving_tokenizer_encodes_full_text():
    path = get_tokenizer_path("byte_bpe_50k.json")
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(EDGE_CASE_TEXTS))
    ]
    assert not encoder.by_word and encoded == [
        encode_text(tokenizer, text) for text in EDGE_CASE_TEXTS
    ]


def test_round_trip_returns_all_rows_in_doc_id_order(spark, tokenizer, folder):
    rows = collect_sorted_rows(
        read_token_files(spark, str(folder)), "start", "doc_id", "n_tokens", "token_ids"
    )
    starts, doc_ids, lengths, tokens = zip(*rows)
    assert list(doc_ids) == [
        None,
        *sorted(row[0] for row in ROWS if row[0] is not None),
    ]
    assert list(starts) == [0, *accumulate(lengths)][:-1]
    expected = {doc_id: [*encode_text(tokenizer, text), 1] for doc_id, text, *_ in ROWS}
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokens] == [
        expected[doc_id] for doc_id in doc_ids
    ]


def test_files_follow_zstd_seekable_format(folder):
    for path in folder.glob("*.zst"):
        data = path.read_bytes()
        num_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        assert (flags, magic) == (0x80, 0x8F92EAB1) and num_frames <= 5
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(data), read_across_frames=True)
            .read()
        )
        offset, contents = 0, []
        for compressed_size, decompressed_size, checksum in struct.iter_unpack(
            "<III", data[-9 - 12 * num_frames : -9]
        ):
            contents.append(
                zstandard.decompress(data[offset : offset + compressed_size])
                if decompressed_size
                else b""
            )
            assert (
                len(contents[-1]),
                xxhash.xxh64_intdigest(contents[-1]) % 2**32,
            ) == (decompressed_size, checksum)
            offset += compressed_size
        assert b"".join(contents) == decompressed
        assert struct.unpack_from("<II", data, offset) == (
            0x184D2A5E,
            12 * num_frames + 9,
        )


def test_corrupt_frame_raises_only_when_requested(spark, tmp_path):
    rows = [(doc_id, prose(doc_id, 50), "en", "web") for doc_id in range(40)]
    write_token_files(
        documents(spark, rows), str(tmp_path), WORD_TOKENIZER_FILE, end_id=1
    )
    original_rows = collect_sorted_rows(read_token_files(spark, str(tmp_path)))
    # Deliberately corrupt the first document's frame.
    first_file = min(tmp_path.glob("*.zst"))
    data = bytearray(first_file.read_bytes())
    data[40] ^= 0x10
    first_file.write_bytes(data)

    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path), [1, 3, 4, 39, 777])
    ) == [original_rows[i] for i in (1, 3, 4, 39)]
    with pytest.raises(Exception, match="Frame 0 is damaged"):
        read_token_files(spark, str(tmp_path), [0]).collect()


def test_empty_input_writes_no_documents_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), WORD_TOKENIZER_FILE, end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ROWS), str(tmp_path), WORD_TOKENIZER_FILE, end_id=1
        )


def test_token_file_contents_returns_document_checksums(spark, tokenizer, small_data):
    expected, start = [], 0
    for row in sorted(
        read_parquet_rows(small_data, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*encode_text(tokenizer, row["text"]), 1]
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_file_contents(spark, small_data)) == expected
    )
