"""Sequence alignment over hashes: banded edit distance and patience diff."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np

_LOOKAHEAD = np.arange(64)
_UNREACHED = np.full(2, -2)
# Polynomial rolling hash for runs of lines. The modulus is the largest prime that fits in a signed 64-bit integer.
_BASE, _PRIME = 0x3F58476D1CE4E5B9, 2**63 - 25


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Values must be non-negative. Only diagonals that can still reach the end within the limit are searched, and only
    the furthest-reaching point of each is tracked (Ukkonen, 1985). Memory is linear in ``max_edits``.
    """
    rows, columns = len(left), len(right)
    target = columns - rows
    if abs(target) > max_edits:
        return False
    left = np.append(left, -1)
    right = np.append(right, -2)
    diagonals = np.zeros(1, np.int64)
    furthest = np.zeros(1, np.int64)
    for remaining in range(max_edits - 1, -2, -1):
        _extend_diagonals(left, right, diagonals, furthest)
        first = int(diagonals[0])
        last = int(diagonals[-1])
        if first <= target <= last and furthest[target - first] == rows:
            return True
        padded = np.concatenate([_UNREACHED, furthest, _UNREACHED])
        candidates = np.maximum(np.maximum(padded[1:-1], padded[2:]) + 1, padded[:-2])
        diagonals = np.arange(
            max(first - 1, target - remaining, -rows),
            min(last + 1, target + remaining, columns) + 1,
        )
        furthest = np.minimum(
            candidates[diagonals - (first - 1)], np.minimum(columns - diagonals, rows)
        )
    return False


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, diagonals: np.ndarray, furthest: np.ndarray
) -> None:
    """Advance ``furthest`` along each diagonal while values match. The sequences must end in distinct sentinels."""
    active = np.flatnonzero(left[furthest] == right[furthest + diagonals])
    while len(active):
        indices = furthest[active, None] + _LOOKAHEAD
        is_equal = left.take(indices, mode="clip") == right.take(
            indices + diagonals[active, None], mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        furthest[active] += np.where(
            all_equal, len(_LOOKAHEAD), is_equal.argmin(axis=1)
        )
        active = active[all_equal]


def shortest_runs(
    line_hashes: Sequence[int], lengths: Sequence[int], min_chars: int
) -> dict[int, list[range]]:
    """Return the shortest line ranges of at least ``min_chars`` that start or end at each line, keyed by hash.

    Any block of that size is fully covered by runs inside it, and these runs do not depend on the block's position.
    A single-line run uses that line's hash. Prefix hashes avoid rescanning a run, however many blank lines it has.
    """
    char_offsets = [0, *accumulate(lengths)]
    spans = set()
    runs: dict[int, list[range]] = {}
    for pos, length in enumerate(lengths):
        if length >= min_chars:
            runs.setdefault(line_hashes[pos], []).append(range(pos, pos + 1))
            continue
        if (end := bisect_left(char_offsets, char_offsets[pos] + min_chars)) < len(
            char_offsets
        ):
            spans.add((pos, end))
        if (
            start := bisect_right(char_offsets, char_offsets[pos + 1] - min_chars) - 1
        ) >= 0:
            spans.add((start, pos + 1))
    if spans:
        prefix_hashes = list(
            accumulate(
                line_hashes, lambda acc, x: (acc * _BASE + x) % _PRIME, initial=0
            )
        )
        for start, end in spans:
            run_hash = (
                prefix_hashes[end]
                - prefix_hashes[start] * pow(_BASE, end - start, _PRIME)
            ) % _PRIME
            runs.setdefault(run_hash, []).append(range(start, end))
    return runs


def covered_positions(spans: Iterable[range]) -> Iterator[int]:
    """Yield each position covered by the spans, visiting overlapping positions only once."""
    covered_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        yield from range(max(covered_end, span.start), span.stop)
        covered_end = max(covered_end, span.stop)


class CommonBlock(NamedTuple):
    """A block of ``length`` matching lines, with its start in the query (guest) and the reference (host)."""

    guest_start: int
    host_start: int
    length: int


class PatienceDiff:
    """Aligns many queries against one reference. The reference is indexed once, so cost scales with query length."""

    def __init__(self, reference: Sequence[int]):
        self._host = reference
        self._places: dict[int, list[int]] = defaultdict(list)
        for pos, line in enumerate(reference):
            self._places[line].append(pos)

    def common_blocks(self, query: Sequence[int]) -> list[CommonBlock]:
        """Return the matching blocks in order."""
        blocks = []
        indexed_matches = enumerate(sorted(self._matches(query)))
        for _, run in groupby(
            indexed_matches,
            key=lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0]),
        ):
            matches = [match for _, match in run]
            blocks.append(CommonBlock(*matches[0], len(matches)))
        return blocks

    def _matches(self, query: Sequence[int]) -> list[tuple[int, int]]:
        """Match the common prefix and suffix, anchor on the LCS of unique lines, and recurse between the anchors."""
        matches = []
        regions = [(0, len(query), 0, len(self._host))]
        while regions:
            start, end, ref_start, ref_end = regions.pop()
            while (
                start < end
                and ref_start < ref_end
                and query[start] == self._host[ref_start]
            ):
                matches.append((start, ref_start))
                start, ref_start = start + 1, ref_start + 1
            while (
                start < end
                and ref_start < ref_end
                and query[end - 1] == self._host[ref_end - 1]
            ):
                end, ref_end = end - 1, ref_end - 1
                matches.append((end, ref_end))
            if start == end or ref_start == ref_end:
                continue
            if anchors := _longest_increasing_subsequence(
                self._unique_matches(query, start, end, ref_start, ref_end)
            ):
                matches += anchors
                boundaries = pairwise(
                    [(start - 1, ref_start - 1), *anchors, (end, ref_end)]
                )
                regions += [
                    (lower[0] + 1, upper[0], lower[1] + 1, upper[1])
                    for lower, upper in boundaries
                ]
        return matches

    def _unique_matches(
        self, query: Sequence[int], start: int, end: int, ref_start: int, ref_end: int
    ) -> list[tuple[int, int]]:
        counts, matches = Counter(query[start:end]), []
        for pos in range(start, end):
            if (ref_positions := self._places.get(query[pos])) and counts[
                query[pos]
            ] == 1:
                first = bisect_left(ref_positions, ref_start)
                if bisect_left(ref_positions, ref_end) == first + 1:
                    matches.append((pos, ref_positions[first]))
        return matches


def _longest_increasing_subsequence(
    matches: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of matches with increasing reference positions, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        match, chain = chain
        subsequence.append(match)
    return subsequence[::-1]
