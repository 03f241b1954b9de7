"""Words and word shingles of whole texts, hashed with numpy over Arrow batches.

A word is a run of anything but space, tab, newline, vertical tab, form feed
and carriage return.  These are single bytes in UTF-8, so words are found on the
bytes of a whole batch at once, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text handled at once, which takes about 60 times as much memory; a longer single text is handled alone.
CHUNK_BYTES = 1 << 18

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser (splitmix): equal inputs stay equal, near ones spread."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(256, dtype=np.uint64))
    codes[65:91] = codes[97:123]  # A-Z count as a-z
    return codes


def _is_space() -> np.ndarray:
    space = np.zeros(256, dtype=bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return space


_CODES, _SPACE = _byte_codes(), _is_space()


_KEPT_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64; a chunk's worth is kept."""
    if n <= CHUNK_BYTES + 1:
        if base not in _KEPT_POWERS:
            _KEPT_POWERS[base] = _powers(base, CHUNK_BYTES + 1)
        return _KEPT_POWERS[base][:n]
    return _powers(base, n)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a column of texts into ``(first row, bytes, bounds)``; nulls are empty.

    ``bounds`` holds one more entry than the chunk has rows.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and ``first``: row ``i`` has the words ``first[i]:first[i + 1]``.

    ``between`` says for each byte whether it stands between words.
    """
    inside = ~between[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers(_BASE, len(data)), out=total[1:])
    hashes = (total[ends] - total[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(hashes), np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as the only shingle; one
    without words has none.
    """
    words, first = word_hashes(data, bounds)
    n = np.diff(first)
    joined = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        joined[:len(words) - k] = joined[:len(words) - k] * _STEP + words[k:]
    joined = mix(joined)
    sets = []
    for row, count in enumerate(n.tolist()):
        at = first[row]
        if count >= width:
            sets.append(distinct(joined[at:at + count - width + 1]))
        elif count:
            short = np.uint64(count)
            with np.errstate(over="ignore"):
                for word in words[at:at + count]:
                    short = short * _STEP + word
            sets.append(mix(np.array([short])))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
