"""Order MinHash sketches of word shingles, and the edit similarity they approximate.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from branchtally.llm import arrays
from branchtally.llm.alignment import within_edit_distance

_HASH_BITS = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class Shingles:
    """Concatenated shingle hashes for a batch of texts. ``labelled`` distinguishes repeats of a shingle in one text."""

    plain: np.ndarray
    labelled: np.ndarray
    counts: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each text's shingles, followed by the final end offset."""
        return arrays.counts_to_offsets(self.counts)

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the shingles selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)


@dataclass(frozen=True)
class OrderMinHash:
    """Matches texts whose shingle sequences have an edit similarity, ``1 - edits / length``, of at least ``threshold``.

    The length is that of the longer sequence. A shingle is ``shingle_words`` lowercased words; a shorter text is a
    single shingle. Texts with reordered passages are not similar, even though they share their shingles.

    Each of the ``sketches`` takes the ``picks`` smallest labelled shingles under its own hash, in text order, and
    texts are candidates if any sketch matches. With the defaults, the false negative rate is about 1 in 5,000 at
    the threshold, and less than 1 in 100 million at a similarity of 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 3
    sketches: int = 24
    seed: int = 0

    def shingles(self, texts: pa.Array | pa.ChunkedArray) -> Shingles:
        """Compute the shingles of ``texts``, which must not contain nulls."""
        lowercased = pc.utf8_lower(
            texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        )
        hashes, counts, _ = arrays.hash_word_windows(
            lowercased, self.shingle_words, at_least=1
        )
        occurrences = arrays.occurrence_numbers(
            arrays.combine_hashes(hashes, np.repeat(np.arange(len(counts)), counts))
        )
        return Shingles(hashes, arrays.combine_hashes(hashes, occurrences), counts)

    def buckets(self, shingles: Shingles) -> np.ndarray:
        """Return LSH bucket hashes, with one row per text and one column per sketch."""
        starts = shingles.offsets[:-1]
        positions = np.arange(len(shingles.plain), dtype=np.uint64)
        multipliers = arrays.combine_hashes(
            np.arange(1, self.sketches + 1), np.array([self.seed])
        ) | np.uint64(1)
        buckets = np.empty((len(starts), self.sketches), np.uint64)
        for sketch_index, multiplier in enumerate(multipliers):
            # Pack the hash into the high bits and the position into the low bits, so the minimum also gives the argmin.
            keys = shingles.labelled * multiplier
            keys &= _HASH_BITS
            keys |= positions
            min_positions = np.empty((self.picks, len(starts)), np.int64)
            for indices in min_positions:
                indices[:] = np.minimum.reduceat(keys, starts) & ~_HASH_BITS
                keys[indices] |= _HASH_BITS
            bucket = np.full(len(starts), multiplier)
            for indices in np.sort(min_positions, axis=0):
                bucket = arrays.combine_hashes(bucket, shingles.plain[indices])
            buckets[:, sketch_index] = bucket
        return buckets.view(np.int64)

    def matches_needed(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum shingle overlap of a similar pair in which one text has ``length`` shingles."""
        return np.ceil(self.threshold * length - 1e-9).astype(np.int64)

    def merge_classes(self, shingles: Shingles, cluster_ids: np.ndarray) -> np.ndarray:
        """Merge clusters that contain similar texts, keeping the smallest id, and return each text's cluster id.

        A pair is aligned only if it is not already connected and meets the minimum shingle overlap.
        """
        cluster_ids = cluster_ids.copy()
        counts = shingles.counts
        offsets = shingles.offsets
        unique_shingles, shingle_ids = np.unique(shingles.labelled, return_inverse=True)
        sequences = np.split(
            (shingles.plain >> np.uint64(1)).view(np.int64), offsets[1:-1]
        )
        last_seen_in = np.full(len(unique_shingles), -1, np.int32)
        for i in range(len(cluster_ids) - 1):
            if (cluster_ids[i:] == cluster_ids[i]).all():
                break
            last_seen_in[shingle_ids[offsets[i] : offsets[i + 1]]] = i
            max_lengths = np.maximum(counts, counts[i])
            min_overlap = self.matches_needed(max_lengths)
            candidates = np.flatnonzero(
                shingles.count_per_text(last_seen_in[shingle_ids] == i) >= min_overlap
            )
            for j in candidates[candidates > i]:
                low, high = sorted((cluster_ids[i], cluster_ids[j]))
                if low != high and within_edit_distance(
                    sequences[i], sequences[j], max_lengths[j] - min_overlap[j]
                ):
                    cluster_ids[cluster_ids == high] = low
        return cluster_ids
