"""Distinct five-word shingles of many texts at once, as 64-bit hashes.

Words are runs of anything but space and the five ASCII control spaces; A-Z
are lower-cased first. All texts of a block are hashed together over their
UTF-8 bytes, so the cost is a few numpy passes per block and not a Python call
per word. Two different shingles share a 64-bit hash with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_PER_SHINGLE = 5
# Texts hashed together, which takes about 50 times this much memory. A longer single text forms a block of its own.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def hash_words(low: np.ndarray, ends: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a block begin and stop, and their hashes.

    Texts end at ``ends``; ``gap`` marks the bytes that belong to no word.
    """
    up, down = _powers(max(BLOCK_BYTES, 1 << len(low).bit_length()))
    sums = np.zeros(len(low) + 1, np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * up[: len(low)], out=sums[1:])
    # A word starts where a text starts or a gap precedes it.
    starts_text = np.zeros(len(low) + 1, bool)
    starts_text[ends] = True
    starts_text[0] = True
    begins = np.flatnonzero(~gap & (starts_text[:-1] | np.concatenate(([True], gap[:-1]))))
    stops = np.flatnonzero(~gap & (starts_text[1:] | np.concatenate((gap[1:], [True])))) + 1
    return begins, stops, mix((sums[stops] - sums[begins]) * down[begins] + (stops - begins).astype(np.uint64))


def _block_sets(data: np.ndarray, ends: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text that ends at ``ends`` in ``data``."""
    begins, _, words = hash_words(lower_ascii(data), ends, (data == 32) | ((data >= 9) & (data <= 13)))
    upto = np.searchsorted(begins, ends)
    rolled = None
    if len(words) >= width:
        count = len(words) - width + 1
        rolled = np.zeros(count, np.uint64)
        for k in range(width):
            rolled = mix(rolled + words[k : k + count])
    first = 0
    for last in upto:
        n = last - first
        if n == 0:
            yield np.empty(0, np.uint64)
        elif n < width:
            h = np.zeros(1, np.uint64)
            for k in range(first, last):
                h = mix(h + words[k : k + 1])
            yield mix(h + np.uint64(n))
        else:
            own = np.sort(rolled[first : last - width + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        first = last


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts and where each text ends in them; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    total = np.concatenate(([0], np.cumsum(lengths)))
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(total, total[at] + BLOCK_BYTES, side="right")) - 1)
        part = texts.slice(at, upto - at)
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        size = int(offsets[-1] - offsets[0])
        data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if size else np.empty(0, np.uint8)
        yield data, offsets[1:] - offsets[0]
        at = upto


def shingle_sets(texts: pa.Array, width: int = WORDS_PER_SHINGLE) -> Iterator[np.ndarray]:
    """One sorted array of distinct shingle hashes per text, in order.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle. A null text, or one without words, has none.
    """
    for data, ends in text_blocks(texts):
        if len(data):
            yield from _block_sets(data, ends, width)
        else:
            yield from (np.empty(0, np.uint64) for _ in ends)
