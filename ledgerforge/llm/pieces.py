"""Cutting text into pieces that byte-level tokenizers never join.

A single space between two characters that aren't white space always starts a
new token, so the ids of a text are those of its pieces in a row.  Words repeat
a lot: each worker remembers the codes of the pieces it has met.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

SEGMENT_CHARS = 1 << 20
GROUP_CHARS = 1 << 22
REMEMBERED = 300_000

_CROWDED = re.compile(r"\s\s")
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut before such spaces."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and (text[cut - 1].isspace() or text[cut + 1 : cut + 2].strip() == ""):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def keys_of(segment: str) -> list[str]:
    """A key for each piece: the piece without the space before it.

    The first piece has no such space and gets one in its key, which no other
    key begins with.
    """
    keys = _BETWEEN.split(segment) if _CROWDED.search(segment) else segment.split(" ")
    keys[0] = " " + keys[0]
    return keys


def piece_of(key: str) -> str:
    return key[1:] if key[:1] == " " else " " + key


class PieceCodes:
    """Token ids of texts, packed as little-endian unsigned 32-bit numbers.

    ``encode`` gives the packed ids of many pieces at once.  At most about
    ``remembered`` pieces are kept in mind; forgetting them costs time only.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], group_chars: int = GROUP_CHARS, remembered: int = REMEMBERED
    ):
        self.encode, self.group_chars, self.remembered = encode, group_chars, remembered
        self.known: dict[str, bytes] = {}

    def packed(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The packed ids of each text, working on ``group_chars`` at a time."""
        begun: list[bytes] = []
        group, chars = [], 0
        for text in texts:
            *parts, last = segments(text)
            for segment in (*parts, last):
                group.append((segment, segment is last))
                chars += len(segment)
                if chars >= self.group_chars:
                    yield from self._texts(group, begun)
                    group, chars = [], 0
        yield from self._texts(group, begun)

    def _texts(self, group: list[tuple[str, bool]], begun: list[bytes]) -> Iterator[bytes]:
        """The texts that end in ``group``; the ids of one that goes on stay in ``begun``."""
        if len(self.known) > self.remembered:
            self.known = {}
        keys = [keys_of(segment) for segment, _ in group]
        new = list(set().union(*keys).difference(self.known))
        self.known.update(zip(new, self.encode([piece_of(key) for key in new])))
        for found, (_, ends) in zip(keys, group):
            begun.append(b"".join(map(self.known.__getitem__, found)))
            if ends:
                yield b"".join(begun)
                begun.clear()
