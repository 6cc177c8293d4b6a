"""Per-shard suffix arrays built with SA-IS (Nong, Zhang and Chan, 2009), and longest common prefix (LCP) arrays."""

from __future__ import annotations

import numpy as np

from lanemark.llm.arrays import lengths_to_offsets, concat_ranges, sliding_uint64


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the byte array ``data``, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.uint16) + 1, np.uint16(0)))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique 0 sentinel."""
    if text.max() == len(text) - 1 and np.bincount(text).all():
        order = np.empty(len(text), np.int64)
        order[text] = np.arange(len(text))
        return order
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings. Their names form a reduced
    # string of at most half the length, whose suffix array gives the LMS order for the final induced sort.
    order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    names = _name_lms_substrings(
        text, lms_positions, (np.cumsum(is_lms) - 1)[order[is_lms[order]]]
    )
    return _induced_sort(text, is_s_type, lms_positions[_sort_suffixes(names)])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes its last suffix's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank in the sorted ``order``, so equal substrings share a name."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    differs = np.append(False, lengths[1:] != lengths[:-1])
    length_ties = np.flatnonzero(~differs)[1:]
    if len(length_ties):
        positions = concat_ranges(starts[length_ties], lengths[length_ties])
        prev_positions = positions + np.repeat(
            starts[length_ties - 1] - starts[length_ties], lengths[length_ties]
        )
        differs[length_ties] = np.logical_or.reduceat(
            text[positions] != text[prev_positions],
            lengths_to_offsets(lengths[length_ties])[:-1],
        )
    ranks = np.cumsum(differs)
    names = np.empty(len(order), np.min_scalar_type(ranks[-1]))
    names[order] = ranks
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from ``lms_positions`` in a forward pass, then S-type suffixes in a backward pass."""
    forward_order = _induce_pass(text, ~is_s_type, lms_positions)
    to_induce = np.append(is_s_type[:-1], False)
    return _induce_pass(
        text.max() - text, to_induce, forward_order[~to_induce[forward_order]][::-1]
    )[::-1]


def _induce_pass(
    text: np.ndarray, to_induce: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Merge the suffixes flagged in ``to_induce`` into the sorted ``seeds``, ahead of the seeds within each bucket.

    Scanning suffix i puts suffix i - 1 into the next free slot of its bucket. All suffixes before the first free slot
    are final, so they are scanned in one vectorized step.
    """
    alphabet_size = int(text.max()) + 1
    induced_offsets = lengths_to_offsets(
        np.bincount(text[to_induce], minlength=alphabet_size)
    )
    bucket_heads = (
        induced_offsets
        + lengths_to_offsets(np.bincount(text[seeds], minlength=alphabet_size))
    )[:-1]
    slots = np.full(induced_offsets[-1] + len(seeds), -1)
    slots[induced_offsets[1:][text[seeds]] + np.arange(len(seeds))] = seeds
    indices = np.arange(len(slots))
    num_scanned, num_ready = 0, 0
    while num_scanned < len(slots):
        lookahead = slots[num_scanned : num_scanned + 2 * num_ready + 1024]
        first_free = int(lookahead.argmin())
        num_ready = first_free if lookahead[first_free] < 0 else len(lookahead)
        num_scanned += num_ready
        predecessors = lookahead[:num_ready] - 1
        predecessors = predecessors.compress(to_induce.take(predecessors))
        symbols = text.take(predecessors)
        order = symbols.argsort(kind="stable")
        buckets = symbols.take(order).astype(np.intp)
        # The running maximum propagates the shift of each bucket's first suffix to the rest of that bucket.
        shifts = np.maximum.accumulate(
            bucket_heads.take(buckets) - indices[: len(order)]
        )
        slots[shifts + indices[: len(order)]] = predecessors.take(order)
        np.add.at(bucket_heads, buckets, 1)
    return slots


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position in ``data``, return the LCP length of its suffix and the preceding suffix in ``order``.

    If both suffixes are preceded by the same byte, the value is the previous position's minus one. Only the remaining,
    irreducible positions are compared (Kärkkäinen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    size = len(data)
    prev_suffix = np.full(size, size)
    prev_suffix[order[1:]] = order[:-1]
    prev_byte = np.concatenate(([-1], data[:-1], [-2]), dtype=np.int16)
    positions = np.flatnonzero(prev_byte[:size] != prev_byte[prev_suffix])
    words = np.ascontiguousarray(sliding_uint64(data))
    match_ends = np.zeros(size, np.int64)
    left, right = positions, prev_suffix[positions]
    while len(positions):
        difference = words[left] ^ words[right]
        matched_bytes = np.bitwise_count(~difference & (difference - 1)) >> 3
        matched_bytes = np.minimum(matched_bytes, size - np.maximum(left, right))
        match_ends[positions] = left + matched_bytes
        active = np.flatnonzero(matched_bytes == 8)
        positions = positions[active]
        left = left[active] + 8
        right = right[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)
