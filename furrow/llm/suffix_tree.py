"""Suffix trees of number sequences, and the longest common extension of any two positions."""

from __future__ import annotations

import numpy as np


def _grown(text: list[int], size: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's online construction: edges by (node * size + first number), and each node's label range.

    Node 0 is the root.  Leaves reach to the end of the text, which must be a number
    that occurs nowhere else.
    """
    last = len(text)
    starts, ends, links, edges = [0], [0], [0], {}
    node = at = length = waiting = 0  # the active point is ``length`` numbers down the edge text[at] of ``node``
    for place, number in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                at = place
            key = node * size + text[at]
            child = edges.get(key)
            if child is None:
                edges[key] = len(starts)
                starts.append(place)
                ends.append(last)
                links.append(0)
                above = node
            else:
                begin = starts[child]
                label = ends[child] - begin
                if length >= label:
                    node, at, length = child, at + label, length - label
                    continue
                if text[begin + length] == number:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                above = edges[key] = len(starts)
                starts += (begin, place)
                ends += (begin + length, last)
                links += (0, 0)
                starts[child] = begin + length
                edges[above * size + text[begin + length]] = child
                edges[above * size + number] = above + 1
            if unlinked:
                links[unlinked] = above
            unlinked = above
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                at = place - waiting + 1
    return edges, starts, ends


class SuffixTree:
    """Order and shared prefixes of all suffixes of ``text``, an array of numbers from 1 on.

    ``rank`` has each suffix's place in their order.  Of the tree's Euler tour, the
    turns between neighbouring leaves are kept: their depths are the lengths that
    neighbouring suffixes share, and the lowest turn between two leaves is their
    lowest common ancestor, found in constant time from minima over powers of two.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        size = int(text.max(initial=0)) + 1
        edges, starts, ends = _grown([*text.tolist(), 0], size)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        children = np.fromiter(edges.values(), np.int64, len(edges))
        del edges
        order = np.argsort(keys)
        first = np.searchsorted(keys[order] // size, np.arange(len(starts) + 1)).tolist()
        children = children[order].tolist()
        leaves, turns = [], []
        waiting, turn = [(0, 0, 0)], 0  # node, its parent's depth, the turn before it
        while waiting:
            node, depth, before = waiting.pop()
            turn = min(turn, before)
            depth += ends[node] - starts[node]
            low, high = first[node], first[node + 1]
            if low == high:
                leaves.append(n + 1 - depth)
                turns.append(turn)
                turn = n + 1
            else:
                waiting += [(child, depth, depth) for child in children[low:high][::-1]]
        self.rank = np.empty(n + 1, np.int64)
        self.rank[leaves] = np.arange(n + 1)
        self.minima = [np.array(turns, np.int32)]
        while 1 << len(self.minima) <= n + 1:
            half = 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes from a and from b (never the same) share at their start."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        shared = np.empty(len(low), np.int64)
        for power in np.unique(level):
            these = level == power
            table = self.minima[power]
            shared[these] = np.minimum(table[low[these]], table[high[these] - (1 << int(power))])
        return shared
