"""Approximate string matching using Myers' bit-parallel edit distance algorithm (Journal of the ACM, 1999)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A text span ``[start, end)`` and its edit distance to the pattern."""

    distance: int
    start: int
    end: int


def iter_edit_distances(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> Iterator[int]:
    """For each text position, yield the minimum edit distance between the pattern and any span ending there."""
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    distance = len(pattern)
    full_mask = (1 << distance) - 1
    high_bit = 1 << distance - 1
    vertical_pos, vertical_neg = full_mask, 0
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & full_mask
        vertical_pos = (
            horizontal_neg << 1 | ~(horizontal_pos << 1 | diagonal_zero)
        ) & full_mask
        yield distance


def find_matches(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> Iterator[Match]:
    """Yield non-overlapping text spans within ``max_edits`` edits of the pattern, best match first.

    ``max_edits`` must be less than the pattern length.
    """
    candidates = [
        (distance, end)
        for end, distance in enumerate(iter_edit_distances(pattern, text), 1)
        if distance <= max_edits
    ]
    matched_mask = bytearray(len(text))
    for distance, end in sorted(candidates):
        min_start = max(end - len(pattern) - distance, 0)
        unmatched_text = text[
            max(matched_mask.rfind(1, min_start, end) + 1, min_start) : end
        ]
        for length, reverse_distance in enumerate(
            iter_edit_distances(pattern[::-1], unmatched_text[::-1]), 1
        ):
            if reverse_distance <= distance:
                start = end - length
                # Next to a better match, the span found by the reverse scan can stop before `end`.
                length = [*iter_edit_distances(pattern, text[start:end])].index(
                    distance
                ) + 1
                matched_mask[start : start + length] = b"\1" * length
                yield Match(distance, start, start + length)
                break
