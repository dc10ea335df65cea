"""Byte-pair encoding by dynamic programming over prefixes.

A segmentation is the encoding of a string exactly if every two neighbouring tokens are
the encoding of their own concatenation. So each prefix of a string has one last token,
found from the last tokens of shorter prefixes, and the number of tokens of every prefix
follows without encoding any prefix again.
"""

from __future__ import annotations

import math
from collections.abc import Callable

#: Entries a cache may hold before it starts anew; bounds the memory of a task.
CACHE_ENTRIES = 300_000

#: Pairs of tokens whose fit is remembered by number, at about 100 bytes each.
PAIRS = 1_000_000

#: Entries of each of two generations of known words: when the younger is full it replaces the older, and words
#: that are still in use move on, so frequent words stay known.
GENERATION = 250_000

#: Priority with which two neighbouring parts merge, or None.
Merge = Callable[[str, str], int | None]

ONE = (1,)


class PrefixEncoder:
    """Prefix tables of strings for one vocabulary.

    ``tokens`` holds the strings of all tokens, one character per symbol; ``rank`` gives the
    priority (smaller first) with which two neighbouring parts merge, or None.
    Single symbols are always tokens, known to the vocabulary or not.
    """

    def __init__(self, tokens: set[str], rank: Merge) -> None:
        self.rank = rank
        self.fits: dict[tuple[str, str], bool] = {}
        self.splits: dict[str, tuple[str, str]] = {}
        self.tokens = {t for t in tokens if len(t) == 1 or self.merged(t) == [t]}
        self.edges: dict[str, tuple[list[tuple[str, float]], list[tuple[str, float]]]] = {}
        # Lengths worth trying for a token that ends with given three, or else two, symbols, longest first.
        lengths: dict[str, set[int]] = {t: {2, 1} for t in self.tokens if len(t) == 2}
        for t in self.tokens:
            if len(t) > 2:
                lengths.setdefault(t[-3:], {1} | ({2} if t[-2:] in self.tokens else set())).add(len(t))
        self.lengths = {c: sorted(n, reverse=True) for c, n in lengths.items()}
        # The same for a token that begins with given four, three or two symbols.
        heads: dict[str, set[int]] = {}
        for t in self.tokens:
            if len(t) > 1:
                shorter = {k for k in (1, 2, 3) if k == 1 or t[:k] in self.tokens and k < len(t)}
                heads.setdefault(t[:4], shorter).add(len(t))
        self.heads = {c: sorted(n, reverse=True) for c, n in heads.items()}
        self.numbers = {t: k for k, t in enumerate(sorted(self.tokens))}
        self.pairs: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Encoding of a short string by merging the best pair, leftmost first, until none merges."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                r = self.rank(parts[i], parts[i + 1])
                if r is not None and (best is None or r < best):
                    best, at = r, i
            if best is None:
                break
            if len(parts) == 2:
                self.splits[text] = (parts[0], parts[1])
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge_parts(self, token: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """Parts that stand at a token's left and at its right edge while it forms, each with the priority that ends it."""
        found = self.edges.get(token)
        if found is None:
            sides = []
            for side in (0, 1):
                parts, part, end = [], token, math.inf
                while True:
                    parts.append((part, end))
                    if part not in self.splits:
                        break
                    pair = self.splits[part]
                    part, end = pair[side], self.rank(*pair)
                parts.reverse()
                sides.append([(p, max(r for _, r in parts[:k + 1])) for k, (p, _) in enumerate(parts)])
            found = self.edges[token] = (sides[0], sides[1])
        return found

    def compatible(self, left: str, right: str) -> bool:
        """Whether two tokens stay as they are side by side; known pairs are remembered."""
        key = (left, right)
        found = self.fits.get(key)
        if found is None:
            if len(self.fits) >= CACHE_ENTRIES:
                self.fits.clear()
            found = self.fits[key] = self.stay(left, right)
        return found

    def stay(self, left: str, right: str) -> bool:
        """Both tokens form merge by merge; they do not stay if at some time the parts at their border
        merge with each other before either merges within its own token.
        """
        ends, starts, rank = self.edge_parts(left)[1], self.edge_parts(right)[0], self.rank
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ends[i], starts[j]
            r = rank(a, b)
            if r is not None and r < a_ends and r <= b_ends:
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def extend(self, text: str, last: list[str | None], end: int) -> None:
        """Appends the last token of each prefix of ``text`` up to length ``end`` to those of shorter ones."""
        tokens, lengths, fits, compatible = self.tokens, self.lengths, self.fits, self.compatible
        for stop in range(len(last), end + 1):
            sizes = stop > 2 and lengths.get(text[stop - 3:stop]) or stop > 1 and lengths.get(text[stop - 2:stop]) or ONE
            for size in sizes:
                at = stop - size
                if at < 0:
                    continue
                token = text[at:stop]
                if token in tokens or size == 1:
                    before = last[at]
                    if before is None:
                        break
                    stay = fits.get((before, token))
                    if stay or stay is None and compatible(before, token):
                        break
            last.append(token)

    def prefix_tokens(self, text: str) -> list[str | None]:
        """Last token of each prefix of ``text``, by length; None for the empty one."""
        last: list[str | None] = [None]
        self.extend(text, last, len(text))
        return last

    def encode(self, text: str) -> list[str]:
        """Tokens of a string: the only path on which all neighbours may stand side by side.

        Long tokens are tried first. A prefix has one encoding, so an end from which no path leads on
        is never tried again, and the work grows with the length of the string.
        """
        numbers, heads, pairs = self.numbers.get, self.heads.get, self.pairs
        if len(pairs) >= PAIRS:
            pairs.clear()
        count, size, at = len(self.numbers), len(text), 0
        found: list[str] = []
        closed: set[int] = set()
        row = -1  # where the pairs of the token before begin; negative if everything may follow it
        while at < size:
            for length in heads(text[at:at + 4]) or heads(text[at:at + 3]) or heads(text[at:at + 2]) or ONE:
                token = text[at:at + length]
                number = numbers(token)
                if closed and at + len(token) in closed:
                    continue
                if number is None:
                    if length == 1:
                        break
                else:
                    if row < 0:
                        break
                    fits = pairs.get(row + number)
                    if fits is None:
                        fits = pairs[row + number] = self.stay(found[-1], token)
                    if fits:
                        break
            else:
                closed.add(at)
                at -= len(found.pop())
                row = numbers(found[-1], -1) * count if found else -1
                continue
            found.append(token)
            at += len(token)
            row = -1 if number is None else number * count
        return found
