"""Substring deduplication by prefix doubling.

A window of words can repeat only if both of its halves do. All short windows are compared across the corpus, and
only the repeated ones are combined into windows twice as long for the next level (after Karp, Miller and
Rosenberg, 1972). A long window's hash is computed from the hashes of its halves, so later levels need no text.

Windows are shuffled between *blocks* of documents and *slices* of the hash space, both a few megabytes in size.
Windows with the same block and slice are packed into one row, a *message*, at about ten bytes each. A block sends
only the first occurrences of a hash for comparison and resolves the rest locally, so frequent passages cannot
skew a slice.

Hashes are 64-bit. Among n candidates, the collision probability for a given window is about n / 2^64.
"""

import math
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.llm import arrays
from branchtally.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    WORD,
    document_key,
    text_or_empty,
    row_struct,
)
from branchtally.sources.scratch import Scratch, materialize, eager_shuffle_cleanup

# Positions in a block are split into low and high 16-bit halves, because the high halves compress very well.
# Negative slices hold messages that need no comparison, including the one with a block's document directory.
_MESSAGE_SCHEMA = "slice long, block long, names binary, low binary, high binary, owners binary, directory binary"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_OWNER_DTYPE = np.dtype([("id_order", "<i8"), ("text_hash", "<i8")])
_DIRECTORY_DTYPE = np.dtype([("owner", _OWNER_DTYPE), ("begin", "<i8")])


@dataclass(frozen=True)
class _Level:
    """One doubling level, which compares windows of ``length`` words. ``goal`` is the target window length."""

    length: int
    goal: int
    slices: int

    @property
    def is_last(self) -> bool:
        return self.length == self.goal

    def doubled(self) -> "_Level":
        """Return the next level. If its length is capped at ``goal``, the two halves of each window overlap."""
        return replace(self, length=min(2 * self.length, self.goal))


def repeated_spans(
    documents: DataFrame,
    window: int = 20,
    first_length: int = 5,
    block_bytes: int = arrays.BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, the word ``spans`` to remove and the deduplicated ``text`` for each input row.

    A word is removed if it is in a ``window`` of words that also starts earlier in the same or a preceding document.
    Windows are matched against the original input. Spans are zero-based, end-exclusive word ranges, and whitespace
    between retained words is preserved. Null texts stay null. Null texts and texts shorter than the window have no
    spans. Rows with the same id and text are treated as one document and get the same result; different texts with
    the same id are ordered by hash.
    """
    deduped = _deduplicate_spans(documents, window, first_length, block_bytes)
    return deduped.select(
        "row.doc_id",
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
        "row.text",
    )


def drop_repeated_spans(
    documents: DataFrame,
    window: int = 20,
    first_length: int = 5,
    block_bytes: int = arrays.BLOCK_BYTES,
) -> DataFrame:
    """Return all input rows and columns, with the text deduplicated as in ``repeated_spans``."""
    return _deduplicate_spans(documents, window, first_length, block_bytes).select(
        "row.*"
    )


def repeat_profile(documents: DataFrame, first_length: int = 5) -> dict[int, int]:
    """Count repeated windows at each doubled length until none repeat. Useful for choosing a window size."""
    with Scratch() as scratch:
        return {
            length: (repeated.agg(F.sum(F.octet_length("low"))).first()[0] or 0) // 2
            for length, repeated in _iter_levels(
                documents, first_length, sys.maxsize, arrays.BLOCK_BYTES, scratch
            )
        }


def _deduplicate_spans(
    documents: DataFrame, window: int, first_length: int, block_bytes: int
) -> DataFrame:
    with Scratch() as scratch:
        *_, (_, repeated) = _iter_levels(
            documents, first_length, window, block_bytes, scratch
        )
        schema = f"id_order long, text_hash long, spans {_SPANS_TYPE}"
        spans = repeated.groupBy("block").applyInArrow(
            lambda block: _merge_windows(block, window), schema
        )
        spans = materialize(spans.dropDuplicates(DOCUMENT_KEY_COLUMNS), "spans")

    @F.arrow_udf("string")
    def remove_spans_udf(text: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, text.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    rows = documents.select(*document_key(), row_struct(documents)).join(
        spans, DOCUMENT_KEY_COLUMNS, "left"
    )
    deduped_text = remove_spans_udf(
        F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans"
    )
    return rows.withColumn(
        "row", F.col("row").withField("text", F.coalesce(deduped_text, "row.text"))
    )


def _iter_levels(
    documents: DataFrame,
    first_length: int,
    target_length: int,
    block_bytes: int,
    scratch: Scratch,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (length, repeated windows) until none repeat or ``target_length`` is reached, freeing earlier levels."""
    if min(first_length, target_length) < 1:
        raise ValueError("A window needs at least one word.")
    spark = documents.sparkSession
    texts = documents.select(*document_key(), text_or_empty().alias("text"))
    n_slices = math.ceil(
        (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
    )
    level = _Level(
        min(first_length, target_length),
        target_length,
        max(n_slices, 4 * spark.sparkContext.defaultParallelism),
    )
    # Sort so that task retries produce the same blocks and positions within a block follow corpus order.
    messages = texts.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS).mapInArrow(
        partial(_emit_initial_windows, level, block_bytes), _MESSAGE_SCHEMA
    )
    previous = []
    while True:
        with eager_shuffle_cleanup(spark):
            repeated = scratch.store(_compare_slices(messages, level), "windows")
        scratch.free(*previous)
        yield level.length, repeated
        if level.is_last or repeated.filter("directory IS NULL").isEmpty():
            return
        messages = _extend_blocks(repeated, level)
        previous = [repeated]
        level = level.doubled()


def _compare_slices(messages: DataFrame, level: _Level) -> DataFrame:
    return messages.groupBy("slice").applyInArrow(
        lambda group: _filter_repeated_windows(group, level), _MESSAGE_SCHEMA
    )


def _extend_blocks(repeated: DataFrame, level: _Level) -> DataFrame:
    return repeated.groupBy("block").applyInArrow(
        lambda group: _extend_windows(group, level), _MESSAGE_SCHEMA
    )


def _emit_initial_windows(
    level: _Level, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a sorted partition into blocks and emit messages for all their windows."""
    for block_idx, block in enumerate(arrays.split_into_blocks(batches, block_bytes)):
        doc_keys = np.rec.fromarrays(
            [block[name].to_numpy() for name in DOCUMENT_KEY_COLUMNS],
            dtype=_OWNER_DTYPE,
        )
        distinct = arrays.run_bounds(doc_keys)[:-1]
        windows = arrays.hash_word_windows(block["text"].take(distinct), level.length)
        directory = np.empty(len(distinct), _DIRECTORY_DTYPE)
        # Pad each document by one position so that windows are never combined across document boundaries.
        directory["owner"], directory["begin"] = (
            doc_keys[distinct],
            arrays.counts_to_offsets(windows.word_counts + 1)[:-1],
        )
        positions = arrays.concat_ranges(directory["begin"], windows.counts)
        block_id = (TaskContext.get().partitionId() << 32) + block_idx
        yield from _build_messages(
            block_id, directory, positions, windows.hashes, level
        ).to_batches()


def _build_messages(
    block_id: int,
    directory: np.ndarray,
    positions: np.ndarray,
    hashes: np.ndarray,
    level: _Level,
) -> pa.Table:
    """Build a block's messages. Two occurrences prove that a hash repeats, and only the first can be the earliest."""
    is_resolved = arrays.occurrence_numbers(hashes) >= (1 if level.is_last else 2)
    slice_offset = hash((block_id, level.length)) % level.slices
    slice_ids = (hashes % np.uint64(level.slices)).astype(np.int64)
    slice_ids[is_resolved] = (
        -1 - (slice_offset + positions[is_resolved] // 8192) % level.slices
    )
    order = np.argsort(
        slice_ids.astype(np.min_scalar_type(-level.slices - 1)), kind="stable"
    )
    slice_ids = slice_ids[order]
    positions = positions[order]
    offsets = np.append(arrays.run_bounds(slice_ids), len(order))
    n_messages = len(offsets) - 1
    doc_keys = pa.nulls(n_messages, pa.binary())
    if level.is_last:
        doc_keys = arrays.to_binary(
            directory["owner"][_documents_at(directory, positions)], offsets
        )
    return pa.table(
        {
            "slice": np.append(slice_ids[offsets[:-2]], -1 - slice_offset),
            "block": np.full(n_messages, block_id),
            "names": arrays.to_binary(hashes[order], offsets),
            "low": arrays.to_binary(positions.astype(np.uint16), offsets),
            "high": arrays.to_binary((positions >> 16).astype(np.uint16), offsets),
            "owners": doc_keys,
            "directory": pa.array(
                [None] * (n_messages - 1) + [directory.tobytes()], pa.binary()
            ),
        }
    )


def _filter_repeated_windows(messages: pa.Table, level: _Level) -> pa.Table:
    """Filter a slice's messages to repeated windows. On the last level, also exclude the earliest occurrences."""
    hashes, offsets = arrays.from_binary(messages["names"], np.uint64)
    if messages["slice"][0].as_py() < 0:
        keep_mask = np.ones(len(hashes), bool)
    elif level.is_last:
        keep_mask = _is_later_occurrence(
            hashes, arrays.from_binary(messages["owners"], _OWNER_DTYPE)[0]
        )
    else:
        keep_mask = arrays.is_repeated(hashes)
    offsets = arrays.counts_to_offsets(keep_mask)[offsets]
    nulls = pa.nulls(len(messages), pa.binary())
    columns = dict(zip(messages.column_names, messages.columns), owners=nulls)
    columns["names"] = (
        nulls if level.is_last else arrays.to_binary(hashes[keep_mask], offsets)
    )
    for half in ("low", "high"):
        columns[half] = arrays.to_binary(
            arrays.from_binary(messages[half], np.uint16)[0][keep_mask], offsets
        )
    return pa.table(columns).filter(
        pc.or_(pa.array(np.diff(offsets) > 0), messages["directory"].is_valid())
    )


def _is_later_occurrence(hashes: np.ndarray, doc_keys: np.ndarray) -> np.ndarray:
    order = np.lexsort((doc_keys["text_hash"], doc_keys["id_order"], hashes))
    offsets = arrays.run_bounds(hashes[order])
    is_later = np.empty(len(hashes), bool)
    is_later[order] = (
        doc_keys[order] != doc_keys[np.repeat(order[offsets[:-1]], np.diff(offsets))]
    )
    return is_later


def _extend_windows(messages: pa.Table, level: _Level) -> pa.Table:
    """Combine pairs of a block's repeated windows and return messages for the longer windows."""
    directory, positions = _unpack_messages(messages)
    order = np.argsort(positions)
    positions = positions[order]
    hashes = arrays.from_binary(messages["names"], np.uint64)[0][order]
    right_positions = positions + (level.doubled().length - level.length)
    right_indices = np.searchsorted(positions, right_positions)
    is_paired = np.append(positions, -1)[right_indices] == right_positions
    pair_hashes = arrays.combine_hashes(
        hashes[is_paired], hashes[right_indices[is_paired]]
    )
    return _build_messages(
        messages["block"][0].as_py(),
        directory,
        positions[is_paired],
        pair_hashes,
        level.doubled(),
    )


def _merge_windows(messages: pa.Table, length: int) -> pa.Table:
    """Merge a block's overlapping or adjacent repeated windows into spans for each document."""
    directory, positions = _unpack_messages(messages)
    positions.sort()
    runs = arrays.run_bounds(np.cumsum(np.diff(positions, prepend=0) > length))
    starts = positions[runs[:-1]]
    ends = positions[runs[1:] - 1] + length
    doc_indices = _documents_at(directory, starts)
    endpoints = [
        (endpoint - directory["begin"][doc_indices]).astype(np.int32)
        for endpoint in (starts, ends)
    ]
    offsets = arrays.run_bounds(doc_indices)
    doc_keys = directory["owner"][doc_indices[offsets[:-1]]]
    spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(endpoints, ["start", "end"])
    )
    return pa.table(
        {
            **{
                name: np.ascontiguousarray(doc_keys[name])
                for name in DOCUMENT_KEY_COLUMNS
            },
            "spans": spans,
        }
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the document directory and window positions from a block's messages."""
    low, high = (
        arrays.from_binary(messages[half], np.uint16)[0] for half in ("low", "high")
    )
    return (
        np.frombuffer(messages["directory"].drop_null()[0].as_py(), _DIRECTORY_DTYPE),
        high.astype(np.int64) << 16 | low,
    )


def _documents_at(directory: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(directory["begin"], positions, side="right") - 1


def _remove_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts = re.split(f"({WORD})", text)
    endpoints = [
        0,
        *(2 * span[field] + 1 for span in spans for field in ("start", "end")),
        len(parts),
    ]
    return "".join(
        "".join(parts[start:end]) for start, end in zip(endpoints[::2], endpoints[1::2])
    )
