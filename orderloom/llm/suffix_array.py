"""Suffix array and permuted longest-common-prefix (PLCP) array construction for one shard.

Suffix sorting uses SA-IS, from Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost
Pure Induced-Sorting" (DCC 2009). The PLCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (CPM 2009).
"""

import numpy as np

from orderloom.llm.buffers import (
    lengths_to_bounds,
    sliding_uint64,
    concat_ranges,
    run_starts,
)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte buffer's suffixes in lexicographic suffix order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    symbols[:-1] = data
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def permuted_common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in `order`, in text order.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining (irreducible) positions are compared directly.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    prev_suffix = np.full(size, size)
    prev_suffix[order[1:]] = order[:-1]
    prev_byte = np.concatenate(([-1], data[:-1], [-2]), dtype=np.int16)
    irreducible = np.flatnonzero(prev_byte[:-1] != prev_byte[prev_suffix])
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, prev_suffix[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes with SA-IS. `symbols` must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate(([False], is_s_type[1:] & ~is_s_type[:-1]))
    lms_positions = np.flatnonzero(is_lms)
    # Inducing from the leftmost S-type (LMS) positions in any order sorts the LMS substrings.
    partial_order = _induced_sort(
        symbols, is_s_type, _sort_by_symbol(symbols[lms_positions], lms_positions)[1]
    )
    lms_order = (np.cumsum(is_lms) - 1)[partial_order[is_lms[partial_order]]]
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    if ranks.max() < len(lms_positions) - 1:
        lms_order = _sort_suffixes(ranks)
    return _induced_sort(symbols, is_s_type, lms_positions[lms_order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (those smaller than the next). A run of equal symbols shares one type."""
    starts = run_starts(symbols)
    is_s_run = np.append(symbols[starts[:-1]] < symbols[starts[1:]], True)
    return np.repeat(is_s_run, np.diff(starts, append=len(symbols)))


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    same_length_pairs = np.flatnonzero(lengths[1:] == lengths[:-1])
    pair_lengths = lengths[same_length_pairs]
    positions = concat_ranges(starts[same_length_pairs], pair_lengths)
    mismatches = (
        symbols[positions]
        != symbols[
            positions + np.repeat(np.diff(starts)[same_length_pairs], pair_lengths)
        ]
    )
    is_new_rank = np.arange(len(lms_positions)) > 0
    is_new_rank[same_length_pairs + 1] = np.logical_or.reduceat(
        mismatches, lengths_to_bounds(pair_lengths)[:-1]
    )
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_order] = np.cumsum(is_new_rank)
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """From sorted LMS positions, induce L-type suffixes left to right, then S-type right to left."""
    size = len(symbols)
    bucket_sizes = np.bincount(2 * symbols + is_s_type, minlength=2 * symbols.max() + 2)
    bucket_bounds = lengths_to_bounds(bucket_sizes)
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)
    order = np.zeros(size, np.int64)
    order[
        _allocate_bucket_slots(bucket_bounds[1::2].copy(), symbols[lms_positions])
    ] = lms_positions

    def get_prev_symbols(type_mask: np.ndarray) -> np.ndarray:
        return np.roll(symbols * type_mask, 1)

    _scan(order, ~is_s_slot, bucket_bounds[:-1:2].copy(), get_prev_symbols(~is_s_type))
    order = order[::-1].copy()
    is_s_slot[0] = False
    _scan(
        order, is_s_slot[::-1], size - bucket_bounds[2::2], get_prev_symbols(is_s_type)
    )
    return order[::-1]


def _scan(
    order: np.ndarray, is_empty: np.ndarray, heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan `order`, appending each predecessor with a nonzero `prev_symbols` entry to its bucket.

    All entries up to the next empty slot are final, so they are processed in one vectorised step.
    """
    is_empty = np.append(is_empty, True)
    cursor = 0
    while cursor < len(order):
        ready = order[cursor : cursor + is_empty[cursor:].argmax()]
        cursor += len(ready)
        buckets = prev_symbols[ready]
        inducing = buckets.nonzero()[0]
        buckets, inducing = _sort_by_symbol(buckets[inducing], inducing)
        slots = _allocate_bucket_slots(heads, buckets)
        order[slots] = ready[inducing] - 1
        is_empty[slots] = False


def _sort_by_symbol(
    symbols: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = symbols.astype(np.int64) << 32 | positions
    pairs.sort()
    return pairs >> 32, pairs & 0xFFFFFFFF


def _allocate_bucket_slots(heads: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return the next free slot for each entry of sorted `buckets`, advancing `heads` in place."""
    indices = np.arange(len(buckets))
    first_indices = indices.copy()
    first_indices[1:] *= buckets[1:] != buckets[:-1]
    slots = heads[buckets] + indices - np.maximum.accumulate(first_indices)
    heads[buckets] = slots + 1
    return slots


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    blocks = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    prefix_lengths = np.zeros(len(left), np.int64)
    matching, offset = np.arange(len(left)), 0
    while len(matching):
        difference = blocks[left[matching] + offset] ^ blocks[right[matching] + offset]
        prefix_lengths[matching] += (
            np.bitwise_count(~difference & (difference - 1)) >> 3
        )
        offset += 8
        matching = matching[(difference == 0) & (max_lengths[matching] > offset)]
    return np.minimum(prefix_lengths, max_lengths)
