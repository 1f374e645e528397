"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes and checksums.

The seek table is a skippable frame, so any Zstandard decoder reads the file as the concatenated frame contents.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tallyhouse.llm.arrays import lengths_to_offsets

# Magic numbers, and the flag indicating that the seek table includes checksums.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

# Skippable header (magic, length), entry (compressed size, raw size, checksum), footer (frame count, flags, magic).
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)


def checksum(content: bytes) -> int:
    """Return the low 32 bits of the content's XXH64 hash."""
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


class SeekableWriter:
    """Writes frames to a stream and appends the seek table on ``finish``."""

    def __init__(self, stream: pa.NativeFile, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), checksum(content)
        )

    def add_frame(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def add_note(self, metadata: bytes) -> None:
        """Write a skippable metadata frame. The seek table records it as empty, so it embeds its own checksum."""
        self._append(
            _build_skippable_frame(
                _NOTE_MAGIC, metadata + checksum(metadata).to_bytes(4, "little")
            ),
            b"",
        )

    def finish(self) -> None:
        footer = struct.pack(
            _FOOTER, len(self._entries) // _ENTRY_BYTES, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(_build_skippable_frame(_TABLE_MAGIC, self._entries + footer))


class SeekableReader:
    """Provides random access to a file's frames. Raises ``ValueError`` if the data being read is corrupt."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER_BYTES
        footer = (
            file.read_at(_FOOTER_BYTES, footer_offset)
            if footer_offset > 0
            else bytes(_FOOTER_BYTES)
        )
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _FOOTER_MAGIC,
        ) or num_frames * _ENTRY_BYTES > footer_offset:
            raise ValueError("The file does not end in a seek table with checksums")
        seek_table = file.read_at(
            num_frames * _ENTRY_BYTES, footer_offset - num_frames * _ENTRY_BYTES
        )
        compressed_sizes, self.sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(num_frames, 3).T
        )
        self._file = file
        self._offsets = lengths_to_offsets(compressed_sizes)
        self._decompressor = zstandard.ZstdDecompressor()

    def _stored(self, start: int, end: int) -> bytes:
        return self._file.read_at(
            self._offsets[end] - self._offsets[start], self._offsets[start]
        )

    def _verified(self, frame_index: int, frame: memoryview) -> bytes:
        try:
            if zstandard.frame_content_size(frame) == self.sizes[frame_index]:
                content = self._decompressor.decompress(frame)
                if checksum(content) == self._checksums[frame_index]:
                    return content
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {frame_index} is damaged") from error
        raise ValueError(f"Frame {frame_index} is damaged")

    def frames(self, start: int, end: int) -> list[bytes]:
        """Return the decompressed frames in ``[start, end)``, fetched with a single read."""
        compressed = memoryview(self._stored(start, end))
        offsets = self._offsets[start : end + 1] - self._offsets[start]
        return [
            self._verified(start + i, compressed[offsets[i] : offsets[i + 1]])
            for i in range(end - start)
        ]

    def note(self, frame_index: int) -> bytes:
        frame = self._stored(frame_index, frame_index + 1)
        metadata = frame[_HEADER_BYTES:-4]
        if checksum(metadata) != int.from_bytes(frame[-4:], "little"):
            raise ValueError(f"Frame {frame_index} is damaged")
        return metadata
