"""A memory of finished words for tokenizers, bounded by bytes.

Tokenizers that never join what stands before and after a single space between two visible
characters can work word by word. Texts repeat most of their words, so each worker keeps
what it made of a word. The memory has two halves: words in use are in the young one, and
when that is full it becomes the old one, whose words return as they are used again. So
frequent words stay, rare ones go, and the size has a bound.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import accumulate, chain

MEMORY_BYTES = 192 << 20
ENTRY_BYTES = 200  # two objects' headers and a place in the dictionary
_DOUBLE_SPACE = re.compile(r" \s|\s ")
_CLEAN_SPACE = re.compile(r"(?<=\S) (?=\S)")


def split_words(text: str) -> list[str]:
    """The text cut at each single space between visible characters; these spaces go."""
    return _CLEAN_SPACE.split(text) if _DOUBLE_SPACE.search(text) else text.split(" ")


class WordMemory:
    """Looks words up, and has ``make`` work out all that are missing at once."""

    def __init__(self, make: Callable[[list[str]], list[bytes]], max_bytes: int = MEMORY_BYTES):
        self.make, self.room = make, max_bytes // 2
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.used = 0

    def __call__(self, texts: list[list[str]]) -> list[bytes]:
        """What was made of the words of each text, joined."""
        words = list(chain.from_iterable(texts))
        found = list(map(self.young.get, words))
        if None in found:
            gaps = [i for i, value in enumerate(found) if value is None]
            missing = {words[i] for i in gaps}
            again = {word: self.old[word] for word in missing if word in self.old}
            new = list(missing.difference(again))
            again.update(zip(new, self.make(new)))
            for i in gaps:
                found[i] = again[words[i]]
            self.young.update(again)
            self.used += sum(len(w) + len(v) + ENTRY_BYTES for w, v in again.items())
            if self.used > self.room:
                self.old, self.young, self.used = self.young, {}, 0
        ends = list(accumulate(map(len, texts), initial=0))
        return [b"".join(found[a:b]) for a, b in zip(ends, ends[1:])]
