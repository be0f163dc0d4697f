"""Counts of word sequences in a HAT-trie: hash containers under a shallow trie of word ids.

A phrase is a packed number: the ids of its words, each in as many bits, first word highest, zeros after the
last. A container holds the phrases below a run of word ids. One that grows too large bursts: into two with
shorter runs, or, if all its phrases share the word at its depth, into a trie level for the next word.
"""

from __future__ import annotations

import numpy as np

#: Phrases that a container holds before it bursts.
BURST = 1 << 15


class TrieLevel:
    """The phrases below one prefix. ``shift`` is the place of the word that tells its children apart."""

    def __init__(self, shift: int, bits: int):
        self.shift, self.bits = shift, bits
        self.starts, self.children = [0], [{}]

    def _words(self, keys: np.ndarray) -> np.ndarray:
        return keys >> self.shift & (1 << self.bits) - 1

    def __len__(self) -> int:
        return sum(map(len, self.children))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Count phrases, given as distinct ascending keys."""
        cuts = [0, *np.searchsorted(self._words(keys), self.starts[1:]).tolist(), len(keys)]
        for i in reversed(range(len(self.children))):  # from the last on, because a burst adds children behind its place
            child, part = self.children[i], slice(cuts[i], cuts[i + 1])
            if part.start == part.stop:
                continue
            if isinstance(child, TrieLevel):
                child.add(keys[part], counts[part])
                continue
            known = child.get
            for key, count in zip(keys[part].tolist(), counts[part].tolist()):
                child[key] = known(key, 0) + count
            if len(child) > BURST:
                self._burst(i)

    def _burst(self, i: int) -> None:
        keys, counts = entries(self.children[i])
        words = self._words(keys)
        if words[0] == words[-1]:
            self.children[i] = TrieLevel(self.shift - self.bits, self.bits)
            self.children[i].add(keys, counts)
            return
        middle = words[len(words) // 2]
        start = middle if middle > words[0] else words[np.searchsorted(words, middle, "right")]
        cut = int(np.searchsorted(words, start))
        halves = [dict(zip(keys[part].tolist(), counts[part].tolist())) for part in (slice(cut), slice(cut, None))]
        self.starts.insert(i + 1, int(start))
        self.children[i:i + 1] = halves
        for at in (i + 1, i):
            if len(self.children[at]) > BURST:
                self._burst(at)

    def take_largest(self, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Remove whole subtrees, the largest first, until at least ``share`` of all phrases is gone, and return them in order."""
        wanted, taken = share * len(self), []
        for i in sorted(range(len(self.children)), key=lambda i: -len(self.children[i])):
            if wanted <= 0:
                break
            wanted -= len(self.children[i])
            taken.append(entries(self.children[i]))
            self.children[i] = {}
        keys, counts = (np.concatenate([np.empty(0, np.int64), *part]) for part in (zip(*taken) if taken else ((), ())))
        order = np.argsort(keys)
        return keys[order], counts[order]


def entries(subtree: dict[int, int] | TrieLevel) -> tuple[np.ndarray, np.ndarray]:
    """Keys in ascending order and their counts."""
    if isinstance(subtree, TrieLevel):
        keys, counts = map(np.concatenate, zip(*map(entries, subtree.children)))
        return keys, counts
    keys = np.fromiter(subtree.keys(), np.int64, len(subtree))
    order = np.argsort(keys)
    return keys[order], np.fromiter(subtree.values(), np.int64, len(subtree))[order]
