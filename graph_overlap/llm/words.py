"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; one longer text is still handled whole.
SLICE_BYTES = 1 << 16

_RANDOM = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Every byte value, A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end only at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words made of ASCII letters and digits and of all characters beyond ASCII.
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[48:58] = LETTERS_DIGITS[65:91] = LETTERS_DIGITS[97:123] = LETTERS_DIGITS[128:] = True

_powers = np.ones((2, 1), dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        grown = np.empty((2, max(n, SLICE_BYTES)), dtype=np.uint64)
        grown[0], grown[1] = _BASE, _INVERSE
        grown[:, 0] = 1
        grown = np.cumprod(grown, axis=1, dtype=np.uint64)
        if n > 4 * SLICE_BYTES:
            return grown  # for one very long text; not kept
        _powers = grown
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about :data:`SLICE_BYTES` of text each.

    Yields ``(rows, data, ends)``: the rows, their UTF-8 bytes end to end and
    the end of each text in them. A null text is empty.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        part = offsets[first : last + 1]
        yield batch.slice(first, last - first), data[part[0] : part[-1]], part[1:] - part[0]
        first = last


def rolling_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``sums, inverse``: ``(sums[b] - sums[a]) * inverse[a]`` is a hash of ``data[a:b]``, wherever it stands."""
    powers = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_RANDOM[data] * powers[0, : len(data)], out=sums[1:])
    return sums, powers[1]


def hashed_words(data: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z taken as a-z, and for each text the number of words up to its end.

    ``letters`` tells for each byte value whether it belongs to words.
    """
    n = len(data)
    if n == 0:
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = letters[data]
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts_of_texts = ends[:-1][ends[:-1] < n]
    before[starts_of_texts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[starts_of_texts[starts_of_texts > 0] - 1] = False
    stops = np.flatnonzero(inside & ~after) + 1
    sums, inverse = rolling_sums(LOWER[data])
    return mix((sums[stops] - sums[starts]) * inverse[starts]), np.searchsorted(starts, ends)
