"""Banded edit distance between two sequences of hashes."""

from __future__ import annotations

from collections.abc import Sequence


def is_within_edit_distance(
    first: Sequence[int], second: Sequence[int], max_distance: int, band: int = 0
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    The band starts at ``band``, ideally a lower bound on the distance, and doubles up to
    ``max_distance``. An alignment within that cost cannot leave a band that wide.
    """
    band = max(min(band, max_distance), abs(len(first) - len(second)))
    if band > max_distance:
        return False
    while banded_edit_distance(first, second, band) > max_distance:
        if band == max_distance:
            return False
        band = min(2 * band + 1, max_distance)
    return True


def banded_edit_distance(
    source: Sequence[int], target: Sequence[int], band: int
) -> int:
    """Return the banded alignment cost, which equals the edit distance if that is at most ``band``.

    The lengths must differ by at most ``band``. The band is computed one column at a time, using
    bit vectors of the positive and negative vertical deltas between cells (Myers, 1999).
    """
    width = 2 * band + 1
    band_mask = (1 << width) - 1
    bottom_bit = 1 << (width - 1)
    vert_pos, vert_neg, top_row, top_cost, next_row = band_mask, 0, 0, 0, 0
    match_masks: dict[int, tuple[int, int]] = {}

    def get_match_mask(item: int) -> int:
        base_row, bits = match_masks.get(item, (0, 0))
        return (
            bits << (base_row - top_row)
            if base_row > top_row
            else bits >> (top_row - base_row)
        )

    for column, item in enumerate(target):
        if column > band:
            top_row, top_cost = top_row + 1, top_cost + (vert_pos & 1) - (vert_neg & 1)
            vert_pos = vert_pos >> 1 | bottom_bit
            vert_neg = vert_neg >> 1
        for row_item in source[next_row : top_row + width]:
            mask = row_item in match_masks and get_match_mask(row_item)
            match_masks[row_item] = (
                (top_row, mask | 1 << (next_row - top_row)) if mask else (next_row, 1)
            )
            next_row += 1
        matches = get_match_mask(item)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & band_mask
        vert_neg = horiz_pos & diag_zero & band_mask
        top_cost += 1

    remaining_mask = (1 << (len(source) - top_row)) - 1
    return (
        top_cost
        + (vert_pos & remaining_mask).bit_count()
        - (vert_neg & remaining_mask).bit_count()
    )
