"""Search of a word list for entries within a few edits of a given word."""

from __future__ import annotations

import re
from collections.abc import Iterable


class FuzzyTrie:
    """A trie of terms, walked together with the Levenshtein automaton of a word.

    The automaton's state after reading a path of the trie is one row of edit
    distances; a branch is left as soon as no distance in the row is in reach.
    """

    def __init__(self, terms: Iterable[str], reach: tuple[int, ...] = (6, 12), slips_from: int = 4):
        """``reach`` holds the term lengths from which one, two, ... edits are allowed.

        So many words are one edit away from a shorter term that only the commonest slip
        counts there: two neighbours swapped, from ``slips_from`` letters on.
        """
        self.reach = reach
        terms = sorted(terms)
        self.slips = {term[:i] + term[i + 1] + term[i] + term[i + 2:]: term
                      for term in terms if slips_from <= len(term) < reach[0] for i in range(len(term) - 1)}
        self.root: dict = {}
        self.most = 0
        for term in terms:
            self.most = max(self.most, self.edits(term))
            node = self.root
            for char in term:
                node = node.setdefault(char, {})
            node[""] = term

    def edits(self, term: str) -> int:
        return sum(len(term) >= length for length in self.reach)

    def nearest(self, word: str) -> tuple[str, int] | None:
        """The closest term within its allowed edits, and the distance; ties by spelling."""
        best: tuple[int, str] | None = (1, self.slips[word]) if word in self.slips else None
        stack = [(self.root, tuple(range(len(word) + 1)))]
        while stack:
            node, row = stack.pop()
            for char, child in node.items():
                if char == "":
                    if row[-1] <= self.edits(child) and (best is None or (row[-1], child) < best):
                        best = (row[-1], child)
                    continue
                new = [row[0] + 1]
                for i, letter in enumerate(word):
                    new.append(min(new[i] + 1, row[i + 1] + 1, row[i] + (letter != char)))
                if min(new) <= self.most:
                    stack.append((child, tuple(new)))
        return (best[1], best[0]) if best else None

    def patterns(self) -> list[str]:
        """Regular expressions of which every word in reach of a term matches one, but for ``slips``.

        A term cut into one more part than edits are allowed keeps a part intact: its
        start, its end, or a part between that the edits may have moved.
        """
        found, stack = set(), [self.root]
        while stack:
            for char, child in stack.pop().items():
                if char != "":
                    stack.append(child)
                    continue
                edits, size = self.edits(child), len(child)
                cuts = [size * i // (edits + 1) for i in range(edits + 2)]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    part = re.escape(child[a:b])
                    found.add(f"{'' if a else '^'}{part}{'' if b < size else '$'}")
        return sorted(found)
