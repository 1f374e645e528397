"""Store token ids in seekable Zstandard files with random access to individual documents.

Each document is one frame of little-endian token ids, 2 or 4 bytes each. The last frame before the seek
table holds metadata: the token width and the document ids. Executors read and write the files directly.
The ``manifest`` Parquet directory lists the files in order. It is complete only if every file is, and it
never references orphaned files left by a lost executor.
"""

import re
import struct
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain, islice, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    pack_array,
    chunk_slices,
    find_run_offsets,
)
from tallyhouse.llm.encoders import Encoder
from tallyhouse.llm.frames import select_id_and_text
from tallyhouse.llm.offsets import range_partition
from tallyhouse.llm.seekable import SeekableReader, SeekableWriter
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage import files

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
# The metadata header holds the bytes per token id and the number of documents with a null id, which are stored first.
_METADATA_HEADER_FORMAT = "<II"
_BATCH_BYTES = 4 << 20

_Document = tuple[int | None, bytes]


def _locate(folder: str, file_name: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-qualified folder and a file name to an Arrow file system and path."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", f"{folder}/{file_name}"), safe="/:@")
    )


def _write_file(
    folder: str,
    file_name: str,
    documents: Iterator[_Document],
    token_width: int,
    level: int,
) -> dict:
    file_system, path = _locate(folder, file_name)
    doc_ids, n_bytes = [], 0
    with file_system.open_output_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        writer = SeekableWriter(stream, level)
        for doc_id, tokens in documents:
            writer.add_frame(tokens)
            doc_ids.append(doc_id)
            n_bytes += len(tokens)
        non_null_ids = doc_ids[doc_ids.count(None) :]
        writer.add_note(
            struct.pack(
                _METADATA_HEADER_FORMAT, token_width, len(doc_ids) - len(non_null_ids)
            )
            + np.array(non_null_ids, "<i8").tobytes()
        )
        writer.finish()
    return {
        "file": file_name,
        "first_id": min(non_null_ids, default=None),
        "last_id": doc_ids[-1],
        "n_tokens": n_bytes // token_width,
    }


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Broadcast,
    end_id: int,
    level: int,
    file_documents: int,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in vocabulary.value:
        vocabulary.value["encoder"] = Encoder(vocabulary.value["definition"])
    encoder = vocabulary.value["encoder"]
    task_context = TaskContext.get()
    end_bytes = end_id.to_bytes(encoder.dtype.itemsize, "little")
    documents = (
        (doc_id, tokens + end_bytes)
        for batch in split_batches(batches, "text", 2 * _BATCH_BYTES)
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        )
    )
    for file_index, first_doc in enumerate(documents):
        file_name = f"tokens-{task_context.partitionId():08}-{file_index:05}-{task_context.taskAttemptId()}.zst"
        entry = _write_file(
            folder,
            file_name,
            chain([first_doc], islice(documents, file_documents - 1)),
            len(end_bytes),
            level,
        )
        yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    level: int = 3,
    file_documents: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each document in full, append ``end_id``, and write to a new folder in ascending integer id order.

    A null or empty text is encoded as just ``end_id``. Null ids sort first, ties on id are broken
    by a hash of the text, and duplicate rows are kept. Other columns are ignored, and an empty
    input produces an empty manifest. Executors do not need access to ``tokenizer_path``.
    """
    spark = docs.sparkSession
    files.create_empty_file(spark, files.join_path(folder, "_STARTED"))
    write_partition = partial(
        _write_partition,
        folder=files.qualify_path(spark, folder),
        vocabulary=spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
        ),
        end_id=end_id,
        level=level,
        file_documents=file_documents,
    )
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    sorted_texts = range_partition(
        texts.withColumn("content", F.xxhash64("text")), "doc_id", "content"
    ).select("doc_id", "text")
    sorted_texts.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(files.join_path(folder, "manifest"))


def _read_file(
    reader: SeekableReader, start_offset: int, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    metadata = reader.note(len(reader.sizes) - 1)
    token_width, n_null_ids = struct.unpack_from(_METADATA_HEADER_FORMAT, metadata)
    non_null_ids = np.frombuffer(
        metadata, "<i8", offset=struct.calcsize(_METADATA_HEADER_FORMAT)
    )
    doc_ids = pa.concat_arrays(
        [pa.nulls(n_null_ids, pa.int64()), pa.array(non_null_ids)]
    )
    offsets = start_offset + lengths_to_offsets(reader.sizes // token_width)

    selected = (
        np.arange(len(doc_ids))
        if wanted is None
        else n_null_ids + np.flatnonzero(np.isin(non_null_ids, wanted))
    )
    for indices in (
        selected[chunk] for chunk in chunk_slices(reader.sizes[selected], _BATCH_BYTES)
    ):
        contiguous_runs = pairwise(find_run_offsets(indices - np.arange(len(indices))))
        frames = [
            frame
            for start, end in contiguous_runs
            for frame in reader.frames(indices[start], indices[end - 1] + 1)
        ]
        lengths = offsets[indices + 1] - offsets[indices]
        tokens = np.frombuffer(b"".join(frames), f"<u{token_width}").astype("<u4")
        columns = (
            doc_ids.take(indices),
            offsets[indices],
            lengths,
            pack_array(tokens, 4 * lengths_to_offsets(lengths), pa.binary()),
        )
        yield pa.record_batch(
            list(columns), names=["doc_id", "start", "n_tokens", "token_ids"]
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        first_id = entry["first_id"]
        last_id = entry["last_id"]
        if wanted is None or (
            first_id is not None
            and wanted.searchsorted(first_id) < wanted.searchsorted(last_id, "right")
        ):
            file_system, path = _locate(folder, entry["file"])
            with file_system.open_input_file(path) as file:
                try:
                    yield from _read_file(SeekableReader(file), entry["start"], wanted)
                except ValueError as error:
                    raise ValueError(f"{path}: {error}") from error


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only ``doc_ids``, as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the total token count of all preceding documents, and ``token_ids`` holds little-endian unsigned
    32-bit integers. Only the files and frames of the requested documents are read, and each frame's
    checksum is verified. Ids that are not found are skipped.
    """
    manifest = files.read_parquet(
        spark,
        from_arrow_schema(_MANIFEST_SCHEMA),
        [files.join_path(folder, "manifest")],
    )
    # An unpartitioned window is safe here: there is only one row per file.
    file_window = Window.orderBy("file")
    file_offsets = manifest.withColumns(
        {
            "start": F.sum("n_tokens").over(file_window) - F.col("n_tokens"),
            "number": F.row_number().over(file_window),
        }
    )
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    return file_offsets.repartitionById(
        get_shuffle_partitions(spark), "number"
    ).mapInArrow(
        partial(
            _read_files, folder=files.qualify_path(spark, folder), wanted=requested_ids
        ),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )
