"""Subtree totals of a trie that is written as balanced parentheses.

A node is an opening parenthesis, its subtree, and the closing one.  What a subtree holds then lies between the two, so a
total is a difference of running totals.  The closing parenthesis is the next place where fewer are open than at the
node; smallest counts of blocks, and of ever larger runs of blocks, lead there.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64


def closing_places(opens: np.ndarray) -> np.ndarray:
    """Place of the parenthesis that closes each opening one, in order; ``opens`` is 1 for opening and 0 for closing."""
    depth = np.cumsum(2 * opens.astype(np.int64) - 1)
    starts = np.flatnonzero(opens)
    wanted = depth[starts] - 1
    padded = np.full(-(-len(depth) // BLOCK) * BLOCK, -1)
    padded[:len(depth)] = depth
    levels = [padded.reshape(-1, BLOCK).min(axis=1)]
    while len(levels[-1]) > 1:
        level = np.append(levels[-1], -1) if len(levels[-1]) % 2 else levels[-1]
        levels[-1] = level
        levels.append(level.reshape(-1, 2).min(axis=1))

    ends = np.full(len(starts), -1)

    def scan(seekers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Look from ``places`` to the end of their block; returns those that found nothing."""
        missed = []
        while len(seekers):
            found = padded[places] <= wanted[seekers]
            ends[seekers[found]] = places[found]
            at_end = places % BLOCK == BLOCK - 1
            missed.append(seekers[~found & at_end])
            seekers, places = seekers[~found & ~at_end], places[~found & ~at_end] + 1
        return np.concatenate([seekers, *missed])

    far = scan(np.arange(len(starts)), starts)               # nothing closes at its own opening
    # Climb until the run of blocks to the right holds the place, then go down into it.
    block = starts[far] // BLOCK
    top = np.full(len(far), -1)
    for k, level in enumerate(levels):
        climbing = top < 0
        right = np.minimum(block + 1, len(level) - 1)
        here = climbing & (block % 2 == 0) & (right > block) & (level[right] <= wanted[far])
        block = np.where(here, block + 1, np.where(climbing, block // 2, block))
        top[here] = k
    for k in range(len(levels) - 1, 0, -1):
        below = top >= k
        first = np.minimum(2 * block, len(levels[k - 1]) - 1)
        block = np.where(below, 2 * block + (levels[k - 1][first] > wanted[far]), block)
    scan(far, block * BLOCK)
    return ends


def subtree_totals(lengths: np.ndarray, nodes: np.ndarray, is_leaf: np.ndarray, values: np.ndarray):
    """Totals over the subtree of every node of the trie that paths make up.

    The paths lie one after another in ``nodes``, which holds the number of each node passed (0, 1, ...); paths that share a
    node share all before it.  For each step of a path, ``is_leaf`` marks a leaf to count and ``values`` has one row of numbers to
    add up.  Returns one step that leads to each node, the number of marked leaves and the totals.
    """
    starts = np.cumsum(lengths) - lengths
    keys = nodes.astype(">u4")
    order = np.array(sorted(range(len(lengths)), key=lambda i: keys[starts[i]:starts[i] + lengths[i]].tobytes()), np.int64)
    lengths, starts = lengths[order], starts[order]
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    source = np.repeat(starts, lengths) + step
    before = np.concatenate([[0], lengths[:-1]])
    previous = np.repeat(np.concatenate([[0], starts[:-1]]), lengths) + step
    shared = step < np.repeat(before, lengths)
    shared &= nodes[np.where(shared, previous, 0)] == nodes[source]
    common = np.add.reduceat(shared, np.cumsum(lengths) - lengths)
    first = source[~shared]                                  # one step for each node, parents before children

    runs = np.empty(2 * len(lengths) + 1, np.int64)          # closing, opening, closing, ...
    runs[0:-1:2], runs[1::2], runs[-1] = before - common, lengths - common, lengths[-1]
    opens = np.repeat(np.arange(len(runs)) % 2, runs)
    begin, end = np.flatnonzero(opens), closing_places(opens)

    number = np.empty(nodes.max() + 1, np.int64)
    number[nodes[first]] = np.arange(len(first))
    marked, added = np.zeros(len(first), bool), np.zeros((len(first), values.shape[1]), np.int64)
    marked[number[nodes[is_leaf]]] = True
    np.add.at(added, number[nodes], values)
    pairs = np.zeros(len(opens) + 1, np.int64)               # pairs () of marked leaves up to a place
    pairs[begin[marked] + 1] = end[marked] == begin[marked] + 1
    pairs = np.cumsum(pairs)
    totals = np.concatenate([np.zeros((1, values.shape[1]), np.int64), np.cumsum(added, axis=0)])
    here = np.arange(len(first))
    return first, pairs[end] - pairs[begin], totals[here + (end - begin + 1) // 2] - totals[here]
