"""Byte-pair merging with a heap of candidate pairs and a linked list of symbols."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush

#: A pair of symbols is looked up by ``left << SHIFT | right``.
SHIFT = 20


def merge_pairs(symbols: list[int], rank: Callable[[int], int | None], first: int = 0) -> int:
    """Merge neighbours by rising rank, leftmost first, until no pair has a rank.

    ``rank`` gives the rank of a pair (``left << SHIFT | right``) or None; the
    symbol that replaces the pair is ``first + rank``.  ``symbols`` is changed
    in place: a merged symbol stands where its left part stood, its right part
    becomes -1.  Returns how many merges were made.  A heap holds the pairs that
    may merge and two link lists name each symbol's neighbours, so n symbols
    take n log n steps.
    """
    n = len(symbols)
    current = [rank(left << SHIFT | right) for left, right in zip(symbols, symbols[1:])]
    heap = [r * n + i for i, r in enumerate(current) if r is not None]
    if not heap:
        return 0
    heapify(heap)
    current.append(None)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    merges = 0
    while heap:
        r, i = divmod(heappop(heap), n)
        if current[i] != r:
            continue  # one of the two was merged elsewhere since
        j = after[i]
        symbols[i] = joined = first + r
        symbols[j] = -1
        current[i] = current[j] = None
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            current[i] = r = rank(joined << SHIFT | symbols[k])
            if r is not None:
                heappush(heap, r * n + i)
        h = before[i]
        if h >= 0:
            current[h] = r = rank(symbols[h] << SHIFT | joined)
            if r is not None:
                heappush(heap, r * n + h)
    return merges
