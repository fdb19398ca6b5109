"""Words of many texts at once, as positions and 64-bit hashes in numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  Texts are handled as UTF-8 bytes, a few megabytes at a time, so no
Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

BLANKS = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 21

IS_BLANK = np.zeros(256, bool)
IS_BLANK[list(BLANKS)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# A span is hashed eight bytes at a time; the few longer than this by a library, one by one.
LONG_SPAN = 512
SEED = np.uint64(0x9E3779B97F4A7C15)
# The part of eight loaded bytes that belongs to a span of which 0 to 8 bytes are left.
KEPT = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def unmix(h: np.ndarray) -> np.ndarray:
    """The value that :func:`mix` made ``h`` of."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 1 << 64))
    h = (h ^ (h >> np.uint64(33))) * np.uint64(pow(0xFF51AFD7ED558CCD, -1, 1 << 64))
    return h ^ (h >> np.uint64(33))


class SpanHasher:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""

    def fit(self, data: np.ndarray) -> None:
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])
        # The eight bytes from every place on, as one number.
        self.eight = np.ndarray(len(data) + 1, "<u8", self.data, strides=(1,))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sizes = ends - starts
        hashes = mix(sizes.astype(np.uint64) + SEED)
        left, done = np.flatnonzero((sizes > 0) & (sizes <= LONG_SPAN)), 0
        while len(left):
            part = self.eight[starts[left] + done] & KEPT[np.minimum(sizes[left] - done, 8)]
            hashes[left] = mix(hashes[left] ^ part)
            done += 8
            left = left[sizes[left] > done]
        for k in np.flatnonzero(sizes > LONG_SPAN):
            hashes[k] = xxhash.xxh3_64_intdigest(self.data[starts[k]:ends[k]].tobytes())
        return hashes


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are the words of text ``i``."""

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hasher: SpanHasher

    def hashes(self) -> np.ndarray:
        return self.hasher.of(self.starts, self.ends)

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """Hashes of the first ``n_bytes`` bytes of each word (of the whole word if shorter)."""
        return self.hasher.of(self.starts, np.minimum(self.starts + n_bytes, self.ends))


def chunks(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``CHUNK_BYTES`` together; a longer text is alone."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or b"")
        if size and size + n > CHUNK_BYTES:
            yield begin, i
            begin, size = i, 0
        size += n + 1
    if begin < len(texts):
        yield begin, len(texts)


def find_words(texts: list[bytes | None], hasher: SpanHasher, lower: bool = False,
               separators: np.ndarray = IS_BLANK) -> Words:
    """The words of ``texts``; with ``lower``, A-Z are hashed as a-z.  A null text has none.

    ``separators`` says for each byte whether it stands between words; a space always must.
    """
    data = np.frombuffer(b" ".join([b"", *[t or b"" for t in texts], b""]), np.uint8)
    blank = separators[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([1, *[len(t or b"") + 1 for t in texts]])
    hasher.fit(LOWER[data] if lower else data)
    return Words(np.searchsorted(starts, bounds), starts, ends, hasher)
