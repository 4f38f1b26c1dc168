"""Build a shard's suffix array and longest common prefix (LCP) array, and merge sorted runs across shards."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np

_WORD_BYTES = 8
_LANE = 64
_BYTE_WEIGHTS = np.uint64(256) ** np.arange(_WORD_BYTES, dtype=np.uint64)


def suffix_array(text: bytes) -> np.ndarray:
    """Return the start offsets of the text's suffixes in lexicographic order (Larsson and Sadakane 2007).

    Uses prefix doubling. Suffixes are sorted by their first eight bytes, then each pass doubles the sorted depth
    by breaking ties on the rank of the suffix `depth` bytes ahead. Fully sorted suffixes are skipped.
    """
    size = len(text)
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = np.arange(size)
    suffixes = np.arange(size)
    keys = _prefix_keys(text)
    depth = _WORD_BYTES
    while len(slots):
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        suffixes = suffixes[sort_indices]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        groups = np.maximum.accumulate(slots * is_group_start)
        order[slots], ranks[suffixes] = suffixes, groups

        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes, lookahead = slots[tied], suffixes[tied], suffixes[tied] + depth
        # Suffixes with no bytes beyond this depth sort before the rest of their group, shortest first.
        keys = (groups[tied] << 32) + np.where(
            lookahead < size, ranks.take(lookahead, mode="clip"), size - 1 - lookahead
        )
        depth *= 2
    return order


def compute_lcp_array(text: bytes, order: np.ndarray, max_length: int) -> np.ndarray:
    """Return each suffix's LCP with its predecessor in `order`, capped at `max_length` bytes (Kasai et al. 2001).

    The LCP drops by at most one from one text position to the next, so each comparison resumes from that lower
    bound. The text is split into lanes that advance in lockstep, which vectorises the comparisons.
    """
    size, words = len(text), _prefix_keys(text)
    predecessors = np.empty(size, np.int64)
    lcp = np.empty(size, np.int64)
    predecessors[order] = np.append(size, order)[:-1]
    lower_bounds = np.zeros(-(-size // _LANE), np.int64)
    for step in range(min(_LANE, size)):
        starts = np.arange(step, size, _LANE)
        prev_starts = predecessors[step::_LANE].copy()
        limit = np.minimum(max_length, size - np.maximum(starts, prev_starts))
        match_lengths = lower_bounds[: len(starts)]
        active_lanes = np.flatnonzero(match_lengths < limit)
        while len(active_lanes):
            offsets = match_lengths[active_lanes]
            diff_bits = (
                words[starts[active_lanes] + offsets]
                ^ words[prev_starts[active_lanes] + offsets]
            )
            offsets += _WORD_BYTES - np.searchsorted(_BYTE_WEIGHTS, diff_bits, "right")
            match_lengths[active_lanes] = offsets
            active_lanes = active_lanes[
                (diff_bits == 0) & (offsets < limit[active_lanes])
            ]
        lcp[step::_LANE] = match_lengths = np.minimum(match_lengths, limit)
        lower_bounds = np.maximum(match_lengths - 1, 0)
    return lcp[order]


def merge_runs(strings: np.ndarray, runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge runs of indices pairwise using binary search. Each run must be sorted by its values in `strings`."""
    queue = deque(runs)
    while len(queue) > 1:
        left, right = queue.popleft(), queue.popleft()
        queue.append(
            np.insert(left, np.searchsorted(strings[left], strings[right]), right)
        )
    return queue[0]


def _prefix_keys(text: bytes) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer sort key, zero-padding past the end."""
    return np.ndarray(len(text), ">u8", text + bytes(_WORD_BYTES), strides=(1,)).astype(
        np.uint64
    )
