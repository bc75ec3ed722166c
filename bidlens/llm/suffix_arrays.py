"""NumPy kernels for substring deduplication: minimizers, suffix arrays and LPF arrays."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_MULTIPLIER = np.uint32(0x9E3779B1)


def minimizer_runs(
    data: bytes, window: int, kmer_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and minimizer offset of each run of windows sharing a minimizer.

    A window's minimizer is its leftmost substring of ``kmer_size`` bytes with the smallest hash.
    It depends only on the window's contents, so identical windows have identical minimizers.
    """
    hashes = np.frombuffer(data, np.uint8).astype(np.uint32)
    width = 1
    while width < kmer_size:
        step = min(width, kmer_size - width)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 15)) * _MULTIPLIER + hashes[step:]
        width += step

    minima = (hashes * _MULTIPLIER).astype(np.int64) << 32 | np.arange(len(hashes))
    while width < window:
        step = min(width - kmer_size + 1, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step

    run_starts = np.concatenate(([0], np.flatnonzero(minima[1:] != minima[:-1]) + 1))
    return run_starts, minima[run_starts] & 0xFFFFFFFF


def suffix_array(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Each suffix must be at least ``depth`` bytes long. Returns the indices in suffix order and the
    length of each suffix's longest common prefix (LCP) with its predecessor in that order.
    """
    prefixes = sliding_window_view(np.frombuffer(data, np.uint8), depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    first_diff = mismatches.argmax(axis=1)
    lcp = np.where(
        mismatches[np.arange(len(first_diff)), first_diff], first_diff, depth
    )
    return order, np.concatenate(([0], lcp))


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the longest previous factor (LPF) length of each suffix, in suffix order.

    The LPF is the longest prefix of a suffix that also starts at a smaller position.
    The best earlier match is at the previous or next smaller position in suffix order
    (Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and Applications").
    """
    lcp_with_next = np.append(lcp[1:], 0)
    prev_match = _match_previous_smaller(positions, lcp)
    next_match = _match_previous_smaller(positions[::-1], lcp_with_next[::-1])[::-1]
    return np.maximum(prev_match, next_match)


def _match_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix at a smaller position.

    Uses vectorized pointer jumping, tracking the minimum LCP along each path.
    """
    active = np.arange(len(positions))
    pointers, min_lcp = active - 1, lcp.copy()
    while len(active):
        needs_jump = positions[pointers[active]] > positions[active]
        active = active[needs_jump & (min_lcp[active] > 0)]
        targets = pointers[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[targets])
        pointers[active] = pointers[targets]
    return min_lcp
