"""Capped longest common prefix (LCP) arrays from a Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013), with early termination. The input is treated as cyclic, so
no byte value has to be reserved as a sentinel.
"""

import numpy as np

from trastienda.llm.arrays import sliding_uint64, concat_ranges, find_run_bounds


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a cyclic suffix array, sorted by at least the first `depth` bytes of each suffix."""
    size = len(data)
    rank_bits = size.bit_length()
    keys = sliding_uint64(np.resize(data, size + 7))[:size].byteswap()
    sorted_depth = 8
    while sorted_depth < depth:
        ranks = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        keys, ranks_per_key = ranks, 64 // rank_bits
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * sorted_depth)
        sorted_depth *= ranks_per_key
    return np.argsort(keys)


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in sort order, capped at `max_lcp`.

    Iteration `n` takes row intervals that each share an `n`-byte prefix and extends them backward
    by every byte in their BWT range. If an extended interval ends at a boundary whose LCP is still
    unset, that LCP is `n`. Only those intervals continue to the next iteration.
    """
    size = len(bwt)
    sort_order = np.argsort(bwt, kind="stable")
    first_column = bwt[sort_order]
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[sort_order] = np.arange(size)

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(max_lcp):
        sizes = ends - starts
        # Pack each LF-mapped row into the high 32 bits and its interval start into the low 32.
        packed = np.sort(
            lf_mapping[concat_ranges(starts, sizes)] << 32 | np.repeat(starts, sizes)
        )
        rows = packed >> 32
        run_bounds = find_run_bounds(packed & 0xFFFFFFFF, first_column[rows])
        starts = rows[run_bounds[:-1]]
        ends = rows[run_bounds[1:] - 1] + 1
        is_new = lcp[ends] == max_lcp
        starts, ends = starts[is_new], ends[is_new]
        if not len(starts):
            break
        lcp[ends] = length
    return lcp[:size]


def min_by_substring(data: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    """Group positions by the `length` bytes starting there and return each one's group minimum."""
    suffix_array = build_suffix_array(data, length)
    group_starts = np.flatnonzero(
        build_lcp_array(data[suffix_array - 1], length) < length
    )
    group_mins = np.minimum.reduceat(values[suffix_array], group_starts)
    result = np.empty_like(values)
    result[suffix_array] = np.repeat(
        group_mins, np.diff(group_starts, append=len(data))
    )
    return result
