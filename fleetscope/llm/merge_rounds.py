"""Byte-pair merging of many words at once on flat numpy arrays.

The symbols of all words lie in one array.  A round finds the best-ranked pair
of every word, merges all its occurrences from the left at the same time and
compacts the array; words without a known pair are finished.  The result is
that of merging one pair at a time, best rank first and leftmost among equals,
as long as a merge never creates a pair that ranks before or with it.  The
rounds notice words where that happens (vocabularies with tied ranks, such as
runs of spaces), and those are merged one pair at a time.
"""

from __future__ import annotations

import heapq

import numpy as np

NEVER = np.iinfo(np.int32).max


class MergeTable:
    """Known pairs of symbols: ``left``, ``right``, the ``merged`` symbol and its ``rank`` (lower merges first)."""

    def __init__(self, left, right, merged, rank, symbols: int):
        keys = np.asarray(left, np.int64) * symbols + np.asarray(right, np.int64)
        order = np.argsort(keys, kind="stable")
        # A last entry that no pair equals keeps every lookup inside the arrays.
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.merged = np.append(np.asarray(merged, np.int32)[order], -1)
        self.rank = np.append(np.asarray(rank, np.int32)[order], NEVER)
        self.symbols = symbols
        self._known: dict[int, tuple[int, int]] | None = None

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NEVER`` if unknown) and merged symbol of each pair."""
        keys = left.astype(np.int64) * self.symbols + right
        at = np.searchsorted(self.keys, keys)
        known = self.keys[at] == keys
        return np.where(known, self.rank[at], NEVER), self.merged[at]

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left in every word (at least one symbol long), as flat symbols and new lengths."""
        original, starts = symbols, np.cumsum(lengths) - lengths
        symbols = symbols.astype(np.int32)
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank, merged = self._pairs(symbols, word, np.arange(len(symbols)))
        done_word, done_symbols, slow = [], [], []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            finished = best == NEVER
            done_word.append(word[finished])
            done_symbols.append(symbols[finished])
            hit = (rank == best) & ~finished
            # Of overlapping pairs, every second one merges, counted from the left.
            at = np.arange(len(hit))
            run = at - np.maximum.accumulate(np.where(hit, -1, at))
            hit &= run % 2 == 1
            symbols = np.where(hit, merged, symbols)
            keep = ~finished
            keep[1:] &= ~hit[:-1]
            symbols, word, rank, merged, best, hit = (x[keep] for x in (symbols, word, rank, merged, best, hit))
            changed = np.flatnonzero(hit | np.append(hit[1:], False)[:len(hit)])
            rank[changed], merged[changed] = self._pairs(symbols, word, changed)
            early = changed[rank[changed] <= best[changed]]
            if len(early):
                early = np.unique(word[early])
                slow.append(early)
                keep = ~np.isin(word, early)
                symbols, word, rank, merged = symbols[keep], word[keep], rank[keep], merged[keep]
        for w in np.concatenate(slow) if slow else ():
            left = self._one_by_one(original[starts[w]:starts[w] + lengths[w]].tolist())
            done_word.append(np.full(len(left), w))
            done_symbols.append(np.array(left, np.int32))
        if not done_word:
            return symbols, lengths
        word = np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(word, minlength=len(lengths))

    def _pairs(self, symbols, word, at):
        """Rank and merged symbol of the pairs that begin at ``at``; none begins at a word's end."""
        after = np.minimum(at + 1, len(symbols) - 1)
        rank, merged = self.look_up(symbols[at], symbols[after])
        return np.where((after > at) & (word[after] == word[at]), rank, NEVER), merged

    def _one_by_one(self, symbols: list[int]) -> list[int]:
        """Merge the best pair, leftmost among equals, until none is left."""
        if self._known is None:
            self._known = dict(zip(self.keys.tolist(), zip(self.rank.tolist(), self.merged.tolist())))
        after = list(range(1, len(symbols))) + [None]
        before = [None] + list(range(len(symbols) - 1))
        queue = []

        def offer(i):
            if i is not None and after[i] is not None:
                found = self._known.get(symbols[i] * self.symbols + symbols[after[i]])
                if found:
                    heapq.heappush(queue, (found[0], i, symbols[i], symbols[after[i]], found[1]))
        for i in range(len(symbols)):
            offer(i)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j is None or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = merged, None, after[j]
            if after[i] is not None:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s is not None]

