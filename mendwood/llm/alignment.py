"""Bounded edit distance using bit-parallel banded alignment.

An alignment with at most k edits stays within a band of k + 1 diagonals. Each column of the band is stored as two bit
vectors of deltas between adjacent cells (Myers, 1999; Hyyrö, 2003), so a step costs a few integer operations.
"""

from collections.abc import Hashable, Sequence

INITIAL_BAND_WIDTH = 1024


def _edit_distance_within_band(
    longer: Sequence[Hashable], shorter: Sequence[Hashable], max_edits: int
) -> int | None:
    distance = len(longer) - len(shorter)
    margin = (max_edits - distance) // 2
    lookahead = distance + margin
    high_bit = 1 << (lookahead + margin)
    final_diagonal_bit = 1 << lookahead
    band_mask = 2 * high_bit - 1
    # Pad the matrix with virtual rows above the first, so the band has its full width from the start.
    vert_neg = (1 << margin) - 1
    vert_pos = band_mask ^ vert_neg
    # Map each symbol in the band to its last index in `longer` and its match mask as of that index.
    symbol_masks: dict[Hashable, tuple[int, int]] = {}
    for index in range(len(shorter) + lookahead):
        if index < len(longer):
            last_index, mask = symbol_masks.get(longer[index], (0, 0))
            symbol_masks[longer[index]] = index, mask >> (index - last_index) | high_bit
        if index < lookahead:
            continue
        last_index, mask = symbol_masks.get(shorter[index - lookahead], (0, 0))
        matches = mask >> (index - last_index)
        diag_zero = (
            ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal_bit:
            distance += 1
            if distance > max_edits:
                return None
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        diag_shifted = diag_zero >> 1
        vert_pos = (diag_zero & vert_pos | ~(diag_shifted | horiz_pos)) & band_mask
        vert_neg = diag_shifted & horiz_pos
        evict_index = index - lookahead - margin
        if evict_index >= 0 and symbol_masks[longer[evict_index]][0] == evict_index:
            del symbol_masks[longer[evict_index]]
    return distance


def banded_edit_distance(
    first: Sequence[Hashable], second: Sequence[Hashable], max_edits: int
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds `max_edits`.

    Long sequences start with a narrow band, which is widened only if no alignment fits within it.
    """
    shorter, longer = sorted((first, second), key=len)
    if len(longer) - len(shorter) > max_edits:
        return None
    width = len(longer) - len(shorter) + INITIAL_BAND_WIDTH
    while (
        distance := _edit_distance_within_band(longer, shorter, min(width, max_edits))
    ) is None and width < max_edits:
        width *= 4
    return distance
