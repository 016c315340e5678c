"""Edit distance from a pattern to its best-matching substring, using Myers' bit-parallel algorithm (1999)."""

from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


def _advance_column(
    match_mask: Bits, v_pos: Bits, v_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Advance the edit distance matrix by one column, given its positive and negative vertical deltas.

    Return the next column's vertical deltas, followed by the horizontal deltas between the two columns.
    """
    diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    h_pos_shifted = h_pos << 1
    return (
        (h_neg << 1) | ~(diag_zero | h_pos_shifted),
        h_pos_shifted & diag_zero,
        h_pos,
        h_neg,
    )


def find_best_match(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of a non-empty ``pattern`` in ``text``."""
    char_masks: dict[str, int] = {}
    for i, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << i
    last_row_mask = 1 << len(pattern) - 1
    full_mask = 2 * last_row_mask - 1

    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    best_end = 0
    for end, character in enumerate(text, 1):
        v_pos, v_neg, h_pos, h_neg = _advance_column(
            char_masks.get(character, 0), v_pos & full_mask, v_neg & full_mask
        )
        if h_pos & last_row_mask:
            distance += 1
        elif h_neg & last_row_mask:
            distance -= 1
            if distance < min_distance:
                min_distance, best_end = distance, end
    return min_distance, best_end


def batch_min_edit_distances(
    match_masks: np.ndarray, pattern_lengths: np.ndarray
) -> np.ndarray:
    """Compute the `find_best_match` distance for a batch of (pattern, text) pairs with pattern lengths of 1 to 64.

    ``match_masks[step, pair]`` is a bitmask of the pattern positions that match the text character at that step.
    """
    last_row = (pattern_lengths - 1).astype(np.uint64)
    v_neg = np.zeros(len(pattern_lengths), np.uint64)
    v_pos = ~v_neg
    distance = min_distance = pattern_lengths.astype(np.uint64)
    for match_mask in match_masks:
        v_pos, v_neg, h_pos, h_neg = _advance_column(match_mask, v_pos, v_neg)
        distance = distance + (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        min_distance = np.minimum(min_distance, distance)
    return min_distance.astype(np.int64)
