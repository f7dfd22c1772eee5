"""Words of Arrow text columns as numpy arrays: positions and 64-bit hashes.

The functions work on the UTF-8 bytes of a whole batch at once, so no Python
object is made for a word. Blocks bound the memory that long texts need.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19
_ODD = 0x9E3779B97F4A7C15


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Table of 256 flags: True for word bytes, False inside the excluded ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in excluded:
        table[low:high + 1] = False
    return table


#: Words are runs of anything but space and the ASCII control spaces.
NON_SPACE = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
#: The same without A-Z: capitals separate words, as the text classifiers read them.
WITHOUT_CAPITALS = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte values with A-Z as a-z, the same with case, powers of an odd base, inverse powers."""
    exact = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    folded = exact.copy()
    folded[65:91] = exact[97:123]
    base = 0xD1342543DE82EF95
    powers = np.full(BLOCK + 1, base, dtype=np.uint64)
    inverse = np.full(BLOCK + 1, pow(base, -1, 1 << 64), dtype=np.uint64)
    powers[0] = inverse[0] = 1
    return folded, exact, np.cumprod(powers), np.cumprod(inverse)


@dataclass
class Words:
    """Words of a batch in order. ``bounds[i]:bounds[i + 1]`` are those of text i."""

    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prefixes: list[np.ndarray]
    trimmed: np.ndarray | None = None


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, members: np.ndarray, fold: bool = True, prefix_bytes: tuple[int, ...] = (),
          trim: bytes = b"") -> Words:
    """Split every text into words and hash them.

    ``members`` flags the bytes that words consist of. With ``fold`` the letters
    A-Z hash like a-z. For each length in ``prefix_bytes`` the words' first bytes
    get a hash too. A byte of ``trim`` that ends a word after a letter a-z is cut off
    and kept in ``trimmed``, which is 0 for other words.
    """
    data, offsets = text_bytes(column)
    flags = np.zeros(len(data) + 1, dtype=bool)
    flags[:-1] = members[data]
    opens = flags[:-1].copy()
    opens[1:] &= ~flags[:-2]
    closes = flags[:-1] & ~flags[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    opens[inner] = flags[inner]
    closes[inner - 1] = flags[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    del flags, opens, closes
    trimmed = None
    if trim and len(starts):
        last, before = data[ends - 1], data[np.maximum(ends - 2, 0)] | 32
        cut = np.isin(last, list(trim)) & (before >= 97) & (before <= 122) & (ends - starts > 1)
        trimmed = np.where(cut, last, 0).astype(np.uint8)
        ends = ends - cut
    hashes = np.empty(len(starts), np.uint64)
    prefixes = [np.empty(len(starts), np.uint64) for _ in prefix_bytes]
    at = 0
    while at < len(starts):
        begin = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, begin + BLOCK, side="right")))
        low, high = starts[at:stop] - begin, ends[at:stop] - begin
        if high[-1] > BLOCK:
            hashes[at] = _long_hash(data[begin:begin + high[-1]], fold)
            for out, size in zip(prefixes, prefix_bytes):
                out[at] = _span_hashes(data[begin:begin + size], low, np.minimum(high, size), fold)[0]
        else:
            hashes[at:stop], *rest = _span_hashes(data[begin:begin + high[-1]], low, high, fold, prefix_bytes)
            for out, values in zip(prefixes, rest):
                out[at:stop] = values
        at = stop
    return Words(np.searchsorted(starts, offsets), hashes, starts, ends, prefixes, trimmed)


def _span_hashes(data, low, high, fold, prefix_bytes=()) -> list[np.ndarray]:
    folded, exact, powers, inverse = _tables()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((folded if fold else exact)[data] * powers[:len(data)], out=sums[1:])
    back = inverse[low]
    return [mix((sums[np.minimum(high, low + size) if size else high] - sums[low]) * back)
            for size in (0, *prefix_bytes)]


def _long_hash(data: np.ndarray, fold: bool) -> np.uint64:
    """Hash of a word longer than a block, from the hashes of its blocks."""
    total = np.zeros(1, np.uint64)
    for at in range(0, len(data), BLOCK):
        part = data[at:at + BLOCK]
        total = mix(total + _span_hashes(part, np.array([0]), np.array([len(part)]), fold)[0])
    return total[0]


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each position that has so many after it."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = (total * np.uint64(0xD1342543DE82EF95)) + hashes[i:i + count]
    return mix(total)


def batches(batch: pa.RecordBatch, text: str, most_bytes: int = 3 << 20):
    """Cut a batch into slices of about ``most_bytes`` of text, at least one row each."""
    column = batch.column(batch.schema.get_field_index(text))
    sizes = np.diff(text_bytes(column)[1]) + 64
    ends = np.cumsum(sizes)
    at = 0
    while at < len(ends):
        limit = (ends[at - 1] if at else 0) + most_bytes
        stop = max(at + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(at, stop - at)
        at = stop
