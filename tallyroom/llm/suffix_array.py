"""Linear-time, non-recursive suffix array construction using GSACA (Baier, 2016).

The first phase sorts suffixes into groups that share their longest Lyndon prefix. It processes the groups in
descending order; each member points to the previous position in a smaller group, and the target positions move up
into new groups because their Lyndon prefix has been extended. The second phase scans the suffix array as it is being
written, and follows the same pointers to fill each group from the front.
"""

from collections import Counter, defaultdict
from itertools import chain

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> list[int]:
    """Return the start positions of all suffixes in lexicographic order. A prefix sorts before its extensions."""
    group_ids, previous_smaller = _build_lyndon_groups(symbols)
    suffix_array = [0] * len(symbols)
    next_free_slot = list(range(len(symbols)))
    # Every slot is written before the scan reaches it. The empty suffix is processed first.
    for suffix in chain([len(symbols)], suffix_array):
        pos = suffix - 1
        while (group_id := group_ids[pos]) >= 0:
            suffix_array[next_free_slot[group_id]] = pos
            next_free_slot[group_id] += 1
            group_ids[pos] = -1
            pos = previous_smaller[pos]
    return suffix_array


def _build_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each position's group id (the group's first slot in the suffix array) and previous-smaller pointer.

    The group id list ends with a -1 sentinel, which represents position -1 and terminates every pointer traversal.
    """
    n = len(symbols)
    _, ranks, symbol_counts = np.unique(
        symbols, return_inverse=True, return_counts=True
    )
    starts = np.cumsum(symbol_counts) - symbol_counts
    group_ids = [*starts[ranks].tolist(), -1]
    previous_smaller = [-1] * n
    group_sizes = [0] * n
    members = [None] * n
    sorted_positions = np.argsort(ranks, kind="stable").tolist()
    for start, length in zip(starts.tolist(), symbol_counts.tolist()):
        group_sizes[start], members[start] = (
            length,
            sorted_positions[start : start + length],
        )

    for current_group in reversed(range(n)):
        if members[current_group] is None:
            continue
        targets = []
        for member in members[current_group]:
            if group_ids[member] == current_group:
                pos = member - 1
                while group_ids[pos] >= current_group:
                    pos = previous_smaller[pos]
                previous_smaller[member] = pos
                if pos >= 0:
                    targets.append(pos)
        members[current_group] = None
        for subgroup in (
            [targets]
            if len(targets) == 1
            else _group_by_pointer_count(targets, group_ids)
        ):
            old_group = group_ids[subgroup[0]]
            group_sizes[old_group] -= len(subgroup)
            new_group = old_group + group_sizes[old_group]
            group_sizes[new_group], members[new_group] = len(subgroup), subgroup
            for pos in subgroup:
                group_ids[pos] = new_group
    return group_ids, previous_smaller


def _group_by_pointer_count(
    targets: list[int], group_ids: list[int]
) -> list[list[int]]:
    """Partition positions by incoming pointer count and group. Higher counts come first, so they get higher slots."""
    subgroups = defaultdict(list)
    for pos, pointer_count in Counter(targets).items():
        subgroups[pointer_count, group_ids[pos]].append(pos)
    return [subgroups[key] for key in sorted(subgroups, reverse=True)]


def build_lcp_array(symbols: np.ndarray, suffix_array: list[int]) -> list[int]:
    """Return the longest common prefix length of each sorted suffix and its predecessor (Kasai et al., 2001)."""
    text = [*symbols.tolist(), None]
    lcp = [0] * len(suffix_array)
    length = 0
    for pos, rank in enumerate(np.argsort(suffix_array).tolist()):
        if rank:
            prev_pos = suffix_array[rank - 1]
            while text[pos + length] == text[prev_pos + length]:
                length += 1
            lcp[rank] = length
        length = length - 1 if rank and length else 0
    return lcp
