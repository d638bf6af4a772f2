"""Check whether two strings are within a maximum edit distance."""

from os.path import commonprefix

import numpy as np

from tonewire.llm.arrays import HASH_MULTIPLIER, sizes_to_offsets

# A single edit removes at most two character bigrams and adds at most two.
SKETCH_BITS_PER_EDIT = 4


def pair_sketches(lines: list[str]) -> np.ndarray:
    """Return a 64-bit sketch per line: the parity of its bigram count in each of 64 hash buckets.

    Lines must not contain line feeds.
    """
    code_points = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    hashes = (code_points[:-1] << 21 | code_points[1:]) * HASH_MULTIPLIER
    buckets = (hashes ^ hashes >> 32) * HASH_MULTIPLIER >> 58
    line_starts = sizes_to_offsets(np.fromiter(map(len, lines), np.int64) + 1)[:-1]
    return np.bitwise_xor.reduceat(np.uint64(1) << buckets, line_starts)


def banded_distance(left: str, right: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance in characters, or None if it exceeds ``max_distance``.

    Uses Hyyrö's (2003) bit-parallel algorithm. Each bit vector holds the deltas between adjacent
    cells on the ``2 * max_distance + 1`` diagonals that an alignment within the bound can reach.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    distance = len(longer) - len(shorter)
    if distance > max_distance:
        return None
    for _ in ("prefix", "suffix"):
        prefix_length = len(commonprefix([longer, shorter]))
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]

    band_mask = (2 << 2 * max_distance) - 1
    bottom_row_bit = 1 << 2 * max_distance
    final_diagonal_bit = 1 << max_distance + distance
    vertical_neg = (1 << max_distance) - 1
    vertical_pos = band_mask ^ vertical_neg
    # Map each character to its bitmask of matching band rows and the column of its last update.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        mask, last_column = match_masks.get(char, (0, column))
        return mask >> column - last_column

    for column in range(-max_distance, len(shorter)):
        if next_char := longer[column + max_distance : column + max_distance + 1]:
            match_masks[next_char] = (
                get_match_mask(next_char, column) | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        match_or_neg = get_match_mask(shorter[column], column) | vertical_neg
        diagonal_zero = (
            (match_or_neg & vertical_pos) + vertical_pos ^ vertical_pos | match_or_neg
        ) & band_mask
        if (
            not diagonal_zero & final_diagonal_bit
            and (distance := distance + 1) > max_distance
        ):
            return None
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
    return distance
