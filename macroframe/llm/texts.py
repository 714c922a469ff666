"""Arrow batches of texts: bounded slices, and 64-bit hashes of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

_U = np.uint64


def schema_with(schema: StructType, columns: str) -> StructType:
    """``schema`` followed by ``columns``, given like ``"n long, ids array<int>"``."""
    return StructType([*schema, *StructType.fromDDL(columns)])


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The text column with nulls as empty texts."""
    column = batch.column(batch.schema.get_field_index(name))
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive row ranges of at most ``max_bytes`` of text; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start, before = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield slice(start, stop)
        start, before = stop, ends[stop - 1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def salt(k: int) -> np.uint64:
    """A number for each ``k``, to hash the same values differently."""
    return _U(k * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)


def _byte_values() -> np.ndarray:
    """A random value for each byte of a word, 0 for bytes between words.

    Words are runs of digits, letters and all characters outside ASCII; A-Z
    count as a-z.
    """
    values = mixed(np.arange(1, 257, dtype=_U) * salt(1))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    inside = np.zeros(256, dtype=bool)
    for low, high in (("0", "9"), ("A", "Z"), ("a", "z")):
        inside[ord(low) : ord(high) + 1] = True
    inside[128:] = True
    return np.where(inside, values, _U(0))


BYTE_VALUES = _byte_values()
POWERS = np.cumprod(np.full(1 << 16, 0xD1342543DE82EF95, dtype=_U))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one behind the other, and where each begins and ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin and end among them."""
    return run_hashes(*text_bytes(texts), BYTE_VALUES)


def run_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray, block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of bytes whose ``values`` aren't 0.

    Returns the hashes in order, and where those of each text begin and end.
    Works on all texts at once, hashing about ``block`` bytes at a time, so
    memory stays near three times the text.
    """
    if not len(data):
        return np.empty(0, dtype=_U), np.zeros(len(offsets), dtype=np.int64)
    inside = (values != 0)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]  # a run never reaches over the end of its text
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), dtype=_U)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + block)))
        low = starts[first]
        high = starts[last] if last < len(starts) else len(data)
        own = starts[first:last] - low
        at = np.arange(high - low) - np.repeat(own, np.diff(own, append=high - low))
        hashes[first:last] = np.add.reduceat(values[data[low:high]] * POWERS[at & 0xFFFF], own)
        first = last
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words.

    A text of fewer words, but not none, is one shingle.
    """
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(bounds[1:], lengths) - np.arange(len(words))  # words from here to the text's end
    total = np.zeros(len(words), dtype=_U)
    for k in range(size):
        value = mixed(words[k:] + salt(k + 1))
        total[: len(words) - k] += np.where(left[: len(words) - k] > k, value, _U(0))
    whole = (left >= size) | (np.arange(len(words)) == np.repeat(bounds[:-1], lengths))
    return mixed(total[whole]), text[whole]
