"""Non-recursive suffix array construction (GSACA), vectorized across many texts.

Phase one groups suffixes by their first byte and processes the groups in descending order. Each
member points to its parent, the nearest preceding suffix in a smaller group. The parents now have
a longer known prefix and move to new groups directly after their old ones. At the end, each group
contains the suffixes with the same longest Lyndon prefix. Phase two processes the groups in
ascending order and sorts the members of each by the suffix that follows that prefix.
See Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (CPM 2016).

Both phases are sequential within a text, so the texts are processed in lockstep, one group per text
per iteration. Each iteration takes a few dozen NumPy calls regardless of the number of texts.
"""

import numpy as np

from strongroom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    runs,
)


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the positions in ``data``, sorted by text and then by suffix.

    ``data`` is the concatenation of texts with the given ``lengths``.
    """
    sentinels = lengths_to_offsets(lengths + 1)[:-1]
    # Prefix each text with a sentinel that sorts before every byte and represents its empty suffix.
    symbols = np.insert(data.astype(np.int64) + 1, lengths_to_offsets(lengths)[:-1], 0)
    text_ids = lengths_to_segment_ids(lengths + 1)
    group_start, next_smaller = _build_lyndon_groups(
        text_ids << 9 | symbols, sentinels, sentinels + lengths
    )
    suffixes = _order_groups(group_start, next_smaller, sentinels, sentinels + lengths)
    return np.delete(suffixes - text_ids - 1, sentinels)


def _build_lyndon_groups(
    symbols: np.ndarray, sentinels: np.ndarray, last_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group start index and the position after its Lyndon prefix."""
    symbols, suffixes = _sort_with_indices(symbols)
    starts, sizes = runs(symbols)
    positions = np.arange(len(symbols))
    rank, group_start, group_end = (np.empty(len(symbols), np.int64) for _ in range(3))
    rank[suffixes], group_start[suffixes], group_end[starts] = (
        positions,
        starts.repeat(sizes),
        starts + sizes,
    )

    # Suffixes in unprocessed groups form a circular linked list for each text.
    left, right = positions - 1, positions + 1
    right[last_positions] = sentinels

    cursors = last_positions[last_positions > sentinels]
    lower_bounds = sentinels[last_positions > sentinels]
    while len(cursors):
        current_starts = group_start[suffixes[cursors]]
        members = suffixes[ranges(current_starts, cursors - current_starts + 1)]
        members.sort()

        # Members that are adjacent in the linked list share the same previous smaller suffix.
        predecessors = left[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != members[:-1]
        boundaries = is_boundary.nonzero()[0]
        parents = predecessors[boundaries[:-1]]
        successors = right[members[boundaries[1:] - 1]]
        right[parents], left[successors] = successors, parents
        _promote(
            parents,
            boundaries[1:] - boundaries[:-1],
            suffixes,
            rank,
            group_start,
            group_end,
        )

        is_active = current_starts - 1 > lower_bounds
        cursors = current_starts[is_active] - 1
        lower_bounds = lower_bounds[is_active]
    return group_start, right


def _promote(
    parents: np.ndarray,
    child_counts: np.ndarray,
    suffixes: np.ndarray,
    rank: np.ndarray,
    group_start: np.ndarray,
    group_end: np.ndarray,
) -> None:
    """Move parents to the end of their groups in place, creating one new group per child count."""
    old_groups = group_start[parents]
    sort_keys = old_groups << 32 | child_counts
    order = sort_keys.argsort(kind="stable")
    parents = parents[order]
    old_groups = old_groups[order]
    starts, counts = runs(old_groups)
    split_groups = old_groups[starts]
    group_end[split_groups] = new_ends = group_end[split_groups] - counts
    target_slots = ranges(new_ends, counts)

    source_slots = rank[parents]
    suffixes[source_slots] = -1
    displaced = suffixes[target_slots]
    displaced = displaced[displaced >= 0]
    suffixes[target_slots], rank[parents] = parents, target_slots
    free_slots = source_slots[suffixes[source_slots] < 0]
    suffixes[free_slots], rank[displaced] = displaced, free_slots

    starts, counts = runs(sort_keys[order])
    new_groups = target_slots[starts]
    group_start[parents], group_end[new_groups] = (
        new_groups.repeat(counts),
        new_groups + counts,
    )


def _order_groups(
    group_start: np.ndarray,
    next_smaller: np.ndarray,
    sentinels: np.ndarray,
    last_positions: np.ndarray,
) -> np.ndarray:
    """Order the suffixes within each group by induced sorting.

    Scan the sorted suffixes in ascending order and, for each one, insert the suffixes whose Lyndon
    prefix ends where it starts.
    """
    size = len(group_start)
    next_smaller[sentinels] = size
    _, dependents = _sort_with_indices(next_smaller)
    dependent_counts = np.bincount(next_smaller, minlength=size)
    dependent_offsets = lengths_to_offsets(dependent_counts)

    suffixes = np.empty(size, np.int64)
    next_free = np.arange(size)
    suffixes[sentinels], next_free[sentinels] = sentinels, sentinels + 1
    cursors = sentinels
    while len(cursors):
        ends = next_free[group_start[suffixes[cursors]]]
        scanned = suffixes[ranges(cursors, ends - cursors)]
        induced = dependents[
            ranges(dependent_offsets[scanned], dependent_counts[scanned])
        ]
        target_groups, order = _sort_with_indices(group_start[induced])
        starts, counts = runs(target_groups)
        target_groups = target_groups[starts]
        suffixes[ranges(next_free[target_groups], counts)] = induced[order]
        next_free[target_groups] += counts

        is_active = ends <= last_positions
        cursors = ends[is_active]
        last_positions = last_positions[is_active]
    return suffixes


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted values and their original indices.

    Values must be below 2**31. Faster than ``argsort``.
    """
    packed = values << 32 | np.arange(len(values))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF
