"""NumPy and Arrow helpers for tasks that handle millions of words at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 << 20

# The multipliers of the SplitMix64 mixing function.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each block's ``text`` is at most ``block_bytes`` plus one document."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for start, end in pairwise(
            run_bounds(counts_to_offsets(sizes)[:-1] // block_bytes)
        ):
            yield batch.slice(start, end - start)
    # The worker process is reused across tasks, so release this task's memory before it goes idle.
    pa.default_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    counts = np.diff(run_bounds(values[order]))
    mask = np.empty(len(values), bool)
    mask[order] = np.repeat(counts > 1, counts)
    return mask


def occurrence_numbers(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    duplicate_indices = np.flatnonzero(is_repeated(values))
    order = duplicate_indices[np.argsort(values[duplicate_indices], kind="stable")]
    counts = np.diff(run_bounds(values[order]))
    occurrences = np.zeros(len(values), np.int64)
    occurrences[order] = concat_ranges(np.zeros_like(counts), counts)
    return occurrences


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left.view(np.uint64) * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(31)
    mixed += right.view(np.uint64)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


class WindowHashes(NamedTuple):
    """Flattened window hashes for a batch of texts, with the window count and word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray
    word_counts: np.ndarray


def hash_word_windows(
    texts: pa.Array, window_size: int, at_least: int = 0
) -> WindowHashes:
    """Hash every sliding window of ``window_size`` words. With ``at_least=1``, a shorter text yields one window."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
        encoded.indices.to_numpy()[is_word]
    ]
    word_counts = np.diff(counts_to_offsets(is_word)[tokens.offsets.to_numpy()])

    offsets = counts_to_offsets(word_counts + window_size)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
    hashes = padded
    for shift in range(1, window_size):
        hashes = combine_hashes(hashes[:-1], padded[shift:])
    window_counts = np.maximum(word_counts - window_size + 1, at_least)
    return WindowHashes(
        hashes[concat_ranges(offsets[:-1], window_counts)], window_counts, word_counts
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each group of values into one binary cell, which Spark copies whole without per-value row overhead."""
    offset_buf = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offset_buf, pa.py_buffer(values.view(np.uint8))],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets. This is the inverse of ``to_binary``."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offset_buf, data_buf = column.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
