"""Compute Lyndon arrays with Baier's grouping algorithm and use them to find runs (maximal repetitions).

A Lyndon word is lexicographically smaller than all its proper suffixes. Under either the symbol order or its reverse,
some rotation of a run's period is the longest Lyndon word at its position (Bannai et al., "The 'Runs' Theorem", 2017).
The longest Lyndon words under the two orders are therefore the only candidate roots.
"""

from collections import defaultdict
from itertools import pairwise
from operator import itemgetter

import numpy as np

from cardloom.llm.arrays import offsets_to_row_indices, run_offsets

_COMPARISON_BATCH_SIZE = 2**20


def lyndon_groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest Lyndon word at each position, and a group id shared by identical words.

    This is phase one of Baier's suffix sorting algorithm ("Linear-time Suffix Sorting", CPM 2016). All positions in a
    group start with the same Lyndon word, their context, which is initially one symbol. Groups are processed in
    descending order, and the contexts of the highest group are final. Each is appended to the context that ends where
    it starts. Extended positions move to a new group just above their old one, ranked by the number of copies appended.
    """
    order = np.argsort(symbols, kind="stable")
    group_offsets = run_offsets(symbols[order])
    initial_groups = np.empty(len(symbols), int)
    initial_groups[order] = offsets_to_row_indices(group_offsets)
    group_ids = initial_groups.tolist()
    lengths = [1] * len(symbols)
    predecessors = list(range(-1, len(symbols)))
    members = [
        order[start:stop].tolist() for start, stop in pairwise(group_offsets.tolist())
    ]
    # The highest group is on top of the stack. Subgroups rank between their parent and the next group, oldest highest.
    stack = list(range(len(members)))
    subgroups = defaultdict(list)

    while stack:
        if stack[-1] in subgroups:
            stack += reversed(subgroups.pop(stack[-1]))
            continue
        group = stack.pop()
        extensions = defaultdict(int)
        new_groups = {}
        for position in members[group]:
            if group_ids[position] == group:
                predecessor = predecessors[position + lengths[position]] = predecessors[
                    position
                ]
                extensions[predecessor] += lengths[position]
        members[group] = None
        extensions.pop(-1, None)
        for predecessor, extension in sorted(
            extensions.items(), key=itemgetter(1), reverse=True
        ):
            new_group = new_groups.setdefault(
                (group_ids[predecessor], extension), len(members)
            )
            if new_group == len(members):
                members.append([])
                subgroups[group_ids[predecessor]].append(new_group)
            members[new_group].append(predecessor)
            group_ids[predecessor] = new_group
            lengths[predecessor] += extension
    return np.array(lengths, int), np.array(group_ids, int)


def find_periodic_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int, min_exponent: int
) -> np.ndarray:
    """Find the runs in each row of non-negative symbols, as (start, length, period) sorted by start and then period.

    A run has at least ``min_length`` symbols and ``min_exponent`` periods, and cannot be extended in either direction.
    """
    # Delimit rows with unique sentinels that sort below every symbol under both orders.
    sentinels = -1 - np.arange(len(offsets))
    candidates = [
        _extend_lyndon_roots(np.insert(ranks, offsets, sentinels), min_exponent)
        for ranks in (symbols, symbols.max(initial=0) - symbols)
    ]
    start, period, length = np.unique(np.concatenate(candidates), axis=0).T
    start -= np.searchsorted(offsets + np.arange(len(offsets)), start)
    return np.column_stack([start, length, period])[
        length >= np.maximum(min_length, min_exponent * period)
    ]


def common_extensions(
    symbols: np.ndarray,
    positions_a: np.ndarray,
    positions_b: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Return the length of the longest common extension of each pair of positions in the given direction.

    The first and last symbols must be unique. All pairs advance together, with a stride that doubles up to the memory
    limit for one step.
    """
    match_lengths, active, stride = (
        np.zeros(len(positions_a), int),
        np.arange(len(positions_a)),
        1,
    )
    while len(active):
        offsets = direction * (match_lengths[active, None] + np.arange(stride))
        window_a, window_b = (
            symbols.take(positions[active, None] + offsets, mode="clip")
            for positions in (positions_a, positions_b)
        )
        num_matched = np.logical_and.accumulate(window_a == window_b, axis=1).sum(
            axis=1
        )
        match_lengths[active] += num_matched
        active = active[num_matched == stride]
        stride = min(2 * stride, _COMPARISON_BATCH_SIZE // max(1, len(active)) + 1)
    return match_lengths


def _extend_lyndon_roots(symbols: np.ndarray, min_exponent: int) -> np.ndarray:
    """Extend each chain of adjacent identical Lyndon words in both directions. Returns rows of (start, period, length).

    An extension is shorter than one period, so chains with too few roots can be skipped.
    """
    lengths, group_ids = lyndon_groups(symbols)
    order = np.argsort(group_ids, kind="stable")
    chain_offsets = run_offsets(
        group_ids[order], order - np.arange(len(order)) * lengths[order]
    )
    start = order[chain_offsets[:-1]]
    root_counts = np.diff(chain_offsets)
    is_candidate = (root_counts >= min_exponent - 1) & (symbols[start] >= 0)
    start, period = start[is_candidate], lengths[start[is_candidate]]
    stop = start + root_counts[is_candidate] * period
    left = common_extensions(symbols, start - 1, stop - 1, -1)
    right = common_extensions(symbols, start, stop, 1)
    return np.column_stack([start - left, period, left + stop - start + right])
