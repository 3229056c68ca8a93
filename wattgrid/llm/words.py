"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than ASCII white space, with A-Z in lower
case.  Texts are hashed in blocks of about a megabyte with numpy, so a task's
memory does not grow with its partition, and no text is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_FACTOR = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _FACTOR, np.uint64))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_PLACES = _powers(SHINGLE_WORDS)


class Words(NamedTuple):
    """Word hashes of a block; text i has the words ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """Runs of whole texts of about ``block_bytes``, each with the place of its first text."""
    begin, size, block = 0, 0, []
    for i, text in enumerate(column.cast(pa.large_binary())):
        text = text.as_py()
        if block and size + len(text or b"") > block_bytes:
            yield begin, block
            begin, size, block = i, 0, []
        block.append(text)
        size += len(text or b"")
    if block:
        yield begin, block


def words(texts: list[bytes | None], lower: bool = True) -> Words:
    """The words of each text (none for null)."""
    joined = b"\n".join(t or b"" for t in texts) + b"\n"
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    starts, lengths = edges[0::2], edges[1::2] - edges[0::2]
    begins = np.concatenate(([0], np.cumsum([len(t or b"") + 1 for t in texts])))
    first = np.searchsorted(starts, begins)
    if not len(starts):
        return Words(np.empty(0, np.uint64), first, starts, lengths, data)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    values = _BYTE_VALUES[data[inside]] * _powers(int(lengths.max()))[place]
    return Words(mix(np.add.reduceat(values, offsets[:-1])), first, starts, lengths, data)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` (at most five) consecutive words."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = hashes[: len(hashes) - n + 1] * _PLACES[0]
    for k in range(1, n):
        total = total + hashes[k: len(hashes) - n + 1 + k] * _PLACES[k]
    return mix(total)


def shingle_sets(found: Words) -> Iterator[np.ndarray]:
    """Per text its distinct five-word shingles, sorted; a shorter text is one shingle of all its words."""
    windows = window_hashes(found.hashes, SHINGLE_WORDS)
    for begin, end in zip(found.first[:-1], found.first[1:], strict=True):
        if end - begin >= SHINGLE_WORDS:
            yield np.unique(windows[begin: end - SHINGLE_WORDS + 1])
        elif end > begin:
            yield window_hashes(found.hashes[begin:end], end - begin) ^ np.uint64(end - begin)
        else:
            yield np.empty(0, np.uint64)
