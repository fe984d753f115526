"""Word, line and shingle hashes of many texts at once, with numpy inside tasks.

The functions take an Arrow string array (a column of one record batch) and work on
its bytes: a lookup table marks separators, another folds A-Z to a-z, and one pass
gives every token a 64-bit hash that is the same on every machine. Null texts have
no tokens. Collisions of two different tokens have a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANKS = bytes([0x20, *range(0x09, 0x0E)])
# ASCII characters that are neither letters nor digits.
NON_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

# An odd base has an inverse modulo 2**64, so a token's hash does not depend on its place.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``max_bytes`` of text each (or one
    row), so that the arrays built for a part stay small whatever the batch holds."""
    ends = _offsets(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def hash_tokens(texts: pa.Array, separators: bytes, fold_case: bool = False,
                first_chars: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in order, and the bounds of each text's tokens: the
    tokens of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``. With ``first_chars``
    only that many characters of each token count."""
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    values = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    codes = values[data]
    inside = codes != 0
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    if first_chars is not None:
        chars = np.cumsum((data & 0xC0) != 0x80)  # the other bytes continue a character
        lengths = np.diff(starts, append=len(data))
        codes[starts[0]:][chars[starts[0]:] - np.repeat(chars[starts], lengths) >= first_chars] = 0
    codes *= _power_table(_BASE, len(data))[:len(data)]
    hashes = np.add.reduceat(codes, starts) * _power_table(_INVERSE, len(data))[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly (the finalizer of MurmurHash3)."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return hashes ^ (hashes >> np.uint64(33))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word windows of one text; a shorter text
    is one shingle, a text without words has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    combined = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        combined = combined * np.uint64(_BASE) + words[k:k + count]
    return np.unique(mix(combined))


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    raw = np.frombuffer(texts.buffers()[1], dtype=kind)
    return raw[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def _power_table(base: int, length: int) -> np.ndarray:
    """Powers 0, 1, 2, ... of ``base`` modulo 2**64, at least ``length`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, 1 << 20) + 1, base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if length <= 1 << 22:
            _powers[base] = table
    return table
