"""Words of Arrow text columns, found and hashed over whole byte buffers with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.int64).astype(_U64) | _U64(1)
_powers: list[np.ndarray] = [np.ones(1, _U64), np.ones(1, _U64)]


def fold_ascii(separators: Iterable[int]) -> np.ndarray:
    """Byte table: A-Z to lower case, separators to 0, everything else to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are everything between blanks (space, tab to carriage return).
BLANK_SEPARATED = fold_ascii([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = fold_ascii([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the len + 1 offsets of its texts; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def chunks(batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` text bytes; a longer text is a batch of its own."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, _U64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class Words:
    """Words of consecutive texts: byte positions, and for text i the words first[i] to first[i + 1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray):
        self.folded = table[data]
        inside = self.folded != 0
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        begins = inside & cut[:-1]
        begins[1:] |= inside[1:] & ~inside[:-1]
        ends = inside & cut[1:]
        ends[:-1] |= inside[:-1] & ~inside[1:]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's folded bytes."""
        return range_hashes(self.folded, self.starts, self.ends)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of the bytes in each range, wherever it lies."""
    if not len(starts):
        return np.zeros(0, _U64)
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(codes[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


#: For a second hash that is independent of the first.
OTHER_CODES = _BYTE_CODES[::-1].copy()


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's word shingles, and where each text's shingles begin.

    A text of fewer than ``size`` words, but not none, has its whole sequence as its only shingle.
    """
    counts = np.diff(first)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(kept)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], kept)
    last = np.repeat(first[1:], kept)
    total = np.zeros(len(at), _U64)
    for k in range(size):
        here = at + k
        inside = here < last
        word = words[np.minimum(here, len(words) - 1)] if len(words) else np.zeros(0, _U64)
        total += np.where(inside, word | _U64(1), _U64(0)) * _U64((2 * k + 3) * 0xD6E8FEB86659FD93 % 2**64)
    return mix(total), begin
