"""Sequence alignment using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise


def longest_increasing_subsequence(values: Sequence[float]) -> list[int]:
    """Return the indices of a longest strictly increasing subsequence, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, value in enumerate(values):
        pile = bisect_left(pile_tops, value, key=values.__getitem__)
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    indices = pile_tops[-1:]
    while indices and predecessors[indices[-1]] is not None:
        indices.append(predecessors[indices[-1]])
    return indices[::-1]


def _unique_item_positions(
    items: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    positions: dict[Hashable, int | None] = {}
    for pos in range(start, stop):
        positions[items[pos]] = None if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos is not None}


def patience_align(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return (left, right) index pairs of matching items, increasing in both sequences.

    Items that occur exactly once in each sequence are candidate anchors, and their longest common
    subsequence is kept. Each gap between anchors is then aligned the same way, after matching any equal
    items adjacent to an anchor, since more items are unique within the smaller range.
    """
    pairs: list[tuple[int, int]] = []
    gaps = [(0, 0, len(left), len(right))]
    while gaps:
        left_start, right_start, left_stop, right_stop = gaps.pop()
        while (
            0 < left_start < left_stop
            and right_start < right_stop
            and left[left_start] == right[right_start]
        ):
            pairs.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while left_start < left_stop < len(left) and right_start < right_stop:
            if left[left_stop - 1] != right[right_stop - 1]:
                break
            left_stop = left_stop - 1
            right_stop = right_stop - 1
            pairs.append((left_stop, right_stop))
        if left_start == left_stop or right_start == right_stop:
            continue
        left_unique, right_unique = _unique_item_positions(
            left, left_start, left_stop
        ), _unique_item_positions(right, right_start, right_stop)
        candidates = [
            (pos, right_unique[item])
            for item, pos in left_unique.items()
            if item in right_unique
        ]
        if anchors := [
            candidates[i]
            for i in longest_increasing_subsequence([pos for _, pos in candidates])
        ]:
            pairs += anchors
            boundaries = [
                (left_start - 1, right_start - 1),
                *anchors,
                (left_stop, right_stop),
            ]
            gaps += [
                (lower[0] + 1, lower[1] + 1, *upper)
                for lower, upper in pairwise(boundaries)
            ]
    return sorted(pairs)
