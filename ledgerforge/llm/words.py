"""Words of a text: runs of anything but ASCII white space."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

BLOCK_BYTES = 1 << 22
GROUP_BYTES = 1 << 18

# Odd base of the rolling hashes.
FACTOR = 0x9E3779B97F4A7C15

_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_known_powers = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def text_blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """UTF-8 ``text`` in parts of about ``size`` bytes, cut after white space."""
    start = 0
    while len(text) - start > size:
        space = _SPACE.search(text, start + size)
        if not space:
            break
        yield text[start : space.end()]
        start = space.end()
    yield text[start:] if start else text


def word_blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of UTF-8 ``text``, in lists that cover about ``size`` bytes each."""
    return (block.split() for block in text_blocks(text, size))


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``count`` powers of ``FACTOR`` and of its inverse, modulo 2**64."""
    global _known_powers
    if len(_known_powers[0]) < count:
        count = max(count, 1 << 17)
        _known_powers = tuple(
            np.cumprod(np.append(np.uint64(1), np.full(count - 1, factor, np.uint64)))
            for factor in (FACTOR, pow(FACTOR, -1, 1 << 64))
        )
    return _known_powers


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values in each span."""
    powers, inverse = _powers(len(values) + 1)
    sums = np.append(np.uint64(0), np.cumsum(values * powers[: len(values)]))
    return _mixed((sums[ends] - sums[starts]) * inverse[starts])


def _named(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = np.frombuffer(block + b" ", np.uint8)
    inside = np.zeros(len(letters) + 1, np.int8)
    inside[1:] = (letters != 32) & ((letters < 9) | (letters > 13))
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    names = _spans(letters.astype(np.uint64) + np.uint64(1), starts, ends)
    return names, letters[starts].astype(np.int64) << 8 | letters[starts + 1], starts


def named_texts(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A 64-bit hash of each word, its first two bytes as a number, and the words of each text.

    Short texts are taken together, some ``GROUP_BYTES`` at a time.
    """
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_BYTES:
            yield _named_group(group)
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield _named_group(group)


def _named_group(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(texts) == 1:
        names, heads, _ = zip(*map(_named, text_blocks(texts[0])))
        names = np.concatenate(names)
        return names, np.concatenate(heads), np.array([len(names)])
    names, heads, starts = _named(b" ".join(texts))
    ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    return names, heads, np.diff(ends, prepend=0)


def word_names(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text``."""
    return _named_group([text])[0]


def word_digests(text: bytes) -> np.ndarray:
    """A second 64-bit hash of each word, which tells words apart that ``word_names`` takes for the same."""
    words = (word for block in word_blocks(text) for word in block)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def run_names(names: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` names."""
    starts = np.arange(max(0, len(names) - size + 1))
    return _spans(names, starts, starts + size)
