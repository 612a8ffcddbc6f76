"""Suffix trees of word sequences, and how far two places of a sequence agree."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of codes above 0; its end counts as a 0.

    ``extension(i, j)`` tells, in constant time, how many codes from i and from
    j on are equal.  That is the depth of the lowest common ancestor of two
    leaves, the shallowest node on the Euler tour from one to the other.
    """

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        self._build([*codes.tolist(), 0])
        order, between = self._tour(descending=False)
        self.rank = np.empty(self.n + 1, np.int64)
        self.rank[order] = np.arange(self.n + 1)
        self.least = [between]
        while 2 << (len(self.least) - 1) <= len(between):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _build(self, s: list[int]) -> None:
        """Add one code at a time; open leaves grow by themselves."""
        n, width = len(s), max(s) + 1
        start, end, link = [0], [0], [0]
        child: dict[int, int] = {}
        node = edge = length = waiting = 0
        for i, code in enumerate(s):
            waiting += 1
            made = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + s[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(i)
                    end.append(n)
                    link.append(0)
                    if made:
                        link[made] = node
                        made = 0
                else:
                    a = start[below]
                    size = end[below] - a
                    if length >= size:
                        edge += size
                        length -= size
                        node = below
                        continue
                    if s[a + length] == code:
                        length += 1
                        if made:
                            link[made] = node
                        break
                    split = len(start)
                    child[key] = split
                    child[split * width + s[a + length]] = below
                    child[split * width + code] = split + 1
                    start += (a, i)
                    end += (a + length, n)
                    link += (0, 0)
                    start[below] = a + length
                    if made:
                        link[made] = split
                    made = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        edges = np.fromiter(child, np.int64, len(child))
        self.child = np.fromiter(child.values(), np.int64, len(child))
        self.parent, self.code = edges // width, edges % width
        self.size = np.array(end) - np.array(start)

    def _tour(self, descending: bool) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of their codes, and the least depth between neighbours.

        The end of the sequence comes before all codes in both directions.
        """
        code = np.where(self.code > 0, -self.code, self.code.min() - self.code.max() - 1) \
            if descending else self.code
        order = np.lexsort((-code, self.parent))
        below = self.child[order].tolist()
        first = np.searchsorted(self.parent[order], np.arange(len(self.size) + 1)).tolist()
        size = self.size.tolist()
        suffixes, between, total = [], [], self.n + 1
        stack = [(c, 0) for c in below[:first[1]]]
        at_leaf = False
        while stack:
            node, depth = stack.pop()
            if at_leaf:
                between.append(depth)
                at_leaf = False
            depth += size[node]
            a, b = first[node], first[node + 1]
            if a == b:
                suffixes.append(total - depth)
                at_leaf = True
            else:
                stack += [(c, depth) for c in below[a:b]]
        return np.array(suffixes, np.int64), np.array(between, np.int32)

    def descending_rank(self) -> np.ndarray:
        """Rank of each suffix when greater codes come first."""
        rank = np.empty(self.n + 1, np.int64)
        rank[self._tour(descending=True)[0]] = np.arange(self.n + 1)
        return rank

    def extension(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the longest common beginning of the suffixes at ``i`` and ``j``, i <> j."""
        a, b = self.rank[i], self.rank[j]
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((b - a).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            of = level == k
            out[of] = np.minimum(self.least[k][a[of]], self.least[k][b[of] - (1 << int(k))])
        return out
