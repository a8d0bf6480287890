"""Suffix array construction, longest common prefixes (LCP) and binary search for one shard."""

import numpy as np

from snapshotlake.llm.texts import sliding_uint64

# Two ranks and a position have to fit into one 63-bit sort key.
MAX_SYMBOLS = 2**21 - 1

_KASAI_CHUNK_SIZE = 32
_STRIDE_BYTES = 128
_PROBE_BATCH_SIZE = 4096


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of small non-negative integers.

    Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007). Each pass doubles
    the sorted depth by ordering tied suffixes by the rank of the suffix that many positions ahead.
    Suffixes that already have a unique rank are skipped in later passes.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols, not {size}")
    bits = size.bit_length()
    keys, depth = _pack_leading_symbols(symbols, 63 - bits)
    suffixes = np.arange(size)
    slots = np.arange(1, size + 1, dtype=np.int32)
    # A group of tied suffixes is ranked by its first slot. The empty suffix sorts first, at rank 0.
    ranks = np.zeros(size + 1, np.int32)
    while len(suffixes):
        keys <<= bits
        keys |= suffixes
        keys.sort()
        suffixes = keys & ((1 << bits) - 1)
        keys >>= bits
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        group_ranks = np.maximum.accumulate(slots * is_group_start[:-1])
        ranks[suffixes] = group_ranks

        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = np.left_shift(group_ranks[unsorted], bits, dtype=np.int64)
        keys |= ranks[depth:][suffixes]
        depth *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks[:size] - 1] = np.arange(size)
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``limit`` bytes.

    Follows Kasai et al. (2001): in text order the LCP drops by at most one byte per suffix, so each
    comparison resumes from there. The scan is vectorized across chunks of the text.
    """
    size = len(data)
    previous = np.full(size, size)
    previous[suffix_array[1:]] = suffix_array[:-1]
    uint64_windows = sliding_uint64(data).copy()
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(_STRIDE_BYTES, np.uint8)), _STRIDE_BYTES
    )
    lengths = np.empty(size, np.int64)
    lcp = np.zeros(-(-size // _KASAI_CHUNK_SIZE), np.int64)
    for step in range(_KASAI_CHUNK_SIZE):
        pos = np.arange(step, size, _KASAI_CHUNK_SIZE)
        prev_pos = previous[step::_KASAI_CHUNK_SIZE]
        max_lcp = np.minimum(size - np.maximum(pos, prev_pos), limit)
        lcp = np.maximum(lcp[: len(pos)] - 1, 0)

        # Most comparisons end within eight bytes. The rest continue _STRIDE_BYTES at a time.
        diff_bits = uint64_windows[pos + lcp] ^ uint64_windows[prev_pos + lcp]
        lcp += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        active = np.flatnonzero((diff_bits == 0) & (lcp < max_lcp))
        while len(active):
            differs = (
                windows[pos[active] + lcp[active]]
                != windows[prev_pos[active] + lcp[active]]
            )
            first_mismatch = differs.argmax(axis=1)
            has_mismatch = differs[np.arange(len(active)), first_mismatch]
            lcp[active] += np.where(has_mismatch, first_mismatch, _STRIDE_BYTES)
            active = active[~has_mismatch & (lcp[active] < max_lcp[active])]
        lengths[step::_KASAI_CHUNK_SIZE] = lcp = np.minimum(lcp, max_lcp)
    return lengths[suffix_array]


def search_suffix_array(
    data: np.ndarray,
    suffix_array: np.ndarray,
    query: np.ndarray,
    probes: np.ndarray,
    width: int,
) -> np.ndarray:
    """Binary-search ``data`` for the ``width``-byte patterns at offsets ``probes`` in ``query``.

    ``suffix_array`` must be non-empty and contain only suffixes of at least ``width`` bytes.
    Returns the offset of the first sorted suffix that starts with each pattern, or -1 if none does.
    """
    windows = _sliding_windows(data, width)
    query_windows = _sliding_windows(query, width)
    matches = np.empty(len(probes), np.int64)
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = slice(start, start + _PROBE_BATCH_SIZE)
        patterns = query_windows[probes[batch]]
        low = np.zeros(len(patterns), np.int64)
        count = len(suffix_array)
        while count > 1:
            half = count // 2
            low += half * (windows[suffix_array[low + half - 1]] < patterns)
            count -= half
        matches[batch] = np.where(
            windows[suffix_array[low]] == patterns, suffix_array[low], -1
        )
    return matches


def _pack_leading_symbols(symbols: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into ``bits`` bits. Return keys and symbols per key."""
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = bits // symbol_bits
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(depth, np.int64))
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + len(symbols)]
    return keys, depth


def _sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    return np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))
