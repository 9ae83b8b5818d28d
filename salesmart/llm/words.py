"""Words and shingles of many texts at once.

A word is a maximal run of characters other than the space and the controls
tab to carriage return (``[^\\x20\\x09-\\x0D]+``). Texts stay UTF-8 bytes in an
Arrow column; words are found and hashed with numpy over the whole batch, so no
Python object is made per word. Letters A-Z hash like a-z when ``fold`` is set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SHINGLE_WORDS = 5
#: Bytes of text looked at together; a longer text is taken alone, whole. The arrays made on the way take some 80 times as much.
CHUNK_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """n fixed odd 64-bit multipliers."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


CODES = constants(256, 1)
FOLDED = CODES.copy()
FOLDED[65:91] = CODES[97:123]
ORDER = constants(64, 2)


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD1342543DE82EF95
    inverse = pow(base, -1, 1 << 64)
    up, down = np.full(1 << bits, base, np.uint64), np.full(1 << bits, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class SpanHasher:
    """64-bit hashes of spans of the same bytes; equal bytes hash alike wherever they stand."""

    def __init__(self, data: np.ndarray, fold: bool):
        up, self.down = _powers(max(CHUNK_BYTES, len(data)).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((FOLDED if fold else CODES)[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts: text i has those from first[i] up to first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold: bool = True) -> np.ndarray:
        return SpanHasher(self.data, fold)(self.starts, self.ends)


def find_words(texts: pa.Array, apart: np.ndarray = SPACE) -> Words:
    """Words of every text, parted by the bytes that ``apart`` marks; a null text has none."""
    column = texts.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~apart[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def with_id(rows: DataFrame, columns: str) -> StructType:
    """Schema of a result that repeats the rows' column ``id``, of any type, and adds columns."""
    return StructType([rows.schema["id"], *StructType.fromDDL(columns).fields])


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds CHUNK_BYTES of text, or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes), 0
        while start < len(batch):
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + CHUNK_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the width words from each position on; the last width - 1 positions are left out."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total += words[i : i + n] * ORDER[i]
    return mix(total + np.uint64(width))


def shingle_sets(words: Words, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    hashes = words.hashes()
    windows = window_hashes(hashes, width)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= width:
            found = np.sort(windows[a : b - width + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            sets.append(window_hashes(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets
