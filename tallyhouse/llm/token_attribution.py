"""Token counts for each field or section of a document, matching the tokenization the model sees.

Tokenizing sections separately gives wrong counts, because tokens merge differently at the boundaries. Instead,
each document is tokenized once in full, and its token spans are joined to its section spans. Both are sorted,
so the join is a binary search within the task, and tokens are never exploded into rows or shuffled.
"""

import base64
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import split_batches, lengths_to_offsets, to_utf8_bytes
from tallyhouse.llm.frames import select_id_and_text, get_column_type

RULES = ("start", "majority", "proportional")

# Pre-tokenization regex for GPT-2-style byte-level BPE. Possessive quantifiers avoid stack overflows on long runs.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _make_section(label: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(label).alias("label"), start.alias("start"), end.alias("end"))


def concat_fields(
    fields: Sequence[str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Concatenate columns and return the text along with one section per field. Nulls are treated as empty."""
    values = [F.coalesce(field, F.lit("")) for field in fields]
    sections = []
    start = F.lit(0)
    for field, value in zip(fields, values):
        sections.append(_make_section(field, start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return F.concat_ws(separator, *values), F.array(*sections)


def split_prose_sections(text: Column) -> Column:
    """Split text into ``lead`` (first sentence), ``opening`` (rest of that line), ``body`` and ``closing`` line."""
    end = F.length(text)
    lead_end = F.coalesce(
        F.nullif(F.regexp_instr(text, F.lit(r"(?<=[.!?]) |\n")), F.lit(0)), end
    )
    opening_end = F.least(F.length(F.substring_index(text, "\n", 1)) + 1, end)
    body_end = F.greatest(
        end - F.length(F.substring_index(text, "\n", -1)), opening_end
    )
    bounds = F.lit(0), lead_end, opening_end, body_end, end
    return F.array(
        *map(_make_section, ("lead", "opening", "body", "closing"), bounds, bounds[1:])
    )


def _normalize_sections(
    sections: list[dict | None] | None, length: int
) -> list[tuple[str | None, int, int]]:
    """Sort the sections, clip them to the text, trim overlaps, and fill gaps with unlabelled sections."""
    valid_sections = (
        section
        for section in sections or []
        if section and None not in (section["start"], section["end"])
    )
    spans, prev_end = [], 0
    for section in sorted(valid_sections, key=lambda section: section["start"]):
        start = max(section["start"], prev_end)
        end = min(section["end"], length)
        if start < end:
            spans += [(None, prev_end, start)] * (prev_end < start) + [
                (section["label"], start, end)
            ]
            prev_end = end
    return spans + [(None, prev_end, length)] * (prev_end < length or not spans)


def _compute_token_spans(
    texts: list[str], encoding: tiktoken.Encoding, token_byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token start and end character offsets in the concatenated texts. Partial characters count as whole."""
    token_ids = np.concatenate(
        [encoding.encode_to_numpy(text, disallowed_special=()) for text in texts]
    )
    byte_offsets = lengths_to_offsets(token_byte_lengths[token_ids])
    cumulative_chars = np.cumsum(
        np.frombuffer("".join(texts).encode(), np.uint8) & 0xC0 != 0x80, dtype=np.int32
    )
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attributed and boundary-crossing token counts for each section delimited by ``bounds``."""
    first = np.searchsorted(ends, bounds[:-1], "right")
    end = np.searchsorted(starts, bounds[1:], "left")
    # Only the first and last tokens overlapping a section can cross its boundaries.
    sections = np.concatenate(
        [np.flatnonzero(end - first > 0), np.flatnonzero(end - first > 1)]
    )
    tokens = np.concatenate([first[end - first > 0], end[end - first > 1] - 1])
    overlaps = np.minimum(ends[tokens], bounds[sections + 1]) - np.maximum(
        starts[tokens], bounds[sections]
    )
    weights = overlaps / (ends[tokens] - starts[tokens])
    n_crossing = np.bincount(sections[weights < 1], minlength=len(first))
    if rule != "proportional":
        priority_order = np.lexsort(
            (sections, -overlaps) if rule == "majority" else (sections,)
        )
        weights = np.zeros(len(tokens))
        weights[
            priority_order[np.unique(tokens[priority_order], return_index=True)[1]]
        ] = 1
    return (end - first + np.bincount(sections, weights - 1, len(first))).astype(
        float
    ), n_crossing


def _attribute_batches(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast, pattern: str, rule: str
) -> Iterator[pa.RecordBatch]:
    encoding = tiktoken.Encoding(
        "attribution", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={}
    )
    token_byte_lengths = np.zeros(encoding.n_vocab, np.int32)
    token_byte_lengths[list(ranks.value.values())] = list(map(len, ranks.value))
    for batch in split_batches(batches, "text"):
        texts = [text.decode(errors="replace") for text in to_utf8_bytes(batch["text"])]
        sections_by_doc = list(
            map(_normalize_sections, batch["sections"].to_pylist(), map(len, texts))
        )
        labels, starts, ends = zip(
            *(section for sections in sections_by_doc for section in sections)
        )
        token_spans = _compute_token_spans(texts, encoding, token_byte_lengths)
        n_tokens, n_crossing = _allocate_tokens(
            *token_spans,
            lengths_to_offsets(np.subtract(ends, starts)).astype(np.int32),
            rule,
        )
        doc_ids = batch["doc_id"].take(
            np.repeat(np.arange(len(texts)), list(map(len, sections_by_doc)))
        )
        columns = (
            doc_ids,
            pa.array(labels, pa.string()),
            pa.array(starts),
            pa.array(ends),
            n_tokens,
            n_crossing,
        )
        yield pa.record_batch(
            list(columns),
            names=["doc_id", "section", "start", "end", "n_tokens", "n_crossing"],
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a ``.tiktoken`` file."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    ranks_path: str,
    rule: str = "majority",
    *,
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per section: ``doc_id``, ``section``, ``start``, ``end``, ``n_tokens`` and ``n_crossing``.

    ``sections`` is an array of (``label``, ``start``, ``end``) structs with zero-based, end-exclusive code point
    offsets. A token that crosses a boundary counts in ``n_crossing`` on each side, and ``rule`` assigns it

    - ``start``: to the section containing its first character;
    - ``majority``: to the section with most of its characters, with ties going to the earlier section;
    - ``proportional``: to each section in proportion to the character overlap.

    A document's ``n_tokens`` values always sum to its total token count: text outside all sections is
    reported under a null label. Overlapping text belongs to the section that starts first. Null and empty
    sections are skipped, and a null or empty text yields one empty, unlabelled section. Duplicate rows are
    processed independently, other columns are ignored, and empty input produces empty output.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    texts = select_id_and_text(docs, id_column, text_column, sections.alias("sections"))
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return texts.mapInArrow(
        partial(_attribute_batches, ranks=ranks, pattern=pattern, rule=rule),
        f"doc_id {get_column_type(texts, 'doc_id')}, section string, start long, end long, n_tokens double, n_crossing long",
    )
