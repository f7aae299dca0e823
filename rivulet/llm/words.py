"""Vectorised words and word-sequence hashes over Arrow text columns.

A word is a run of bytes outside ASCII white space (space and 0x09 to 0x0D). Texts are
handled as UTF-8 bytes, a few megabytes at a time, so a task's memory stays flat however
many rows a batch holds; only a single longer text makes a slice larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z as a-z

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * SLICE_BYTES)
        _powers, _inverses = (np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                              for base in (_BASE, _BASE_INVERSE))
    return _powers, _inverses


class Words:
    """The words of a run of texts: byte range and hash per word, and each text's first word.

    ``gaps`` marks the bytes that separate words.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False, gaps: np.ndarray = _SPACE):
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        if texts.null_count:  # null texts may own bytes; a rebuilt array gives them none
            texts = texts.fill_null(b"")
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        self.data = np.frombuffer(body, np.uint8)[offsets[0]: offsets[-1]] if body is not None else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        inside = ~gaps[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = self.offsets[:-1][self.offsets[:-1] < len(self.data)]
        begins[cuts] = inside[cuts]
        self.starts = np.flatnonzero(begins)
        # a word ends where the next byte is white space or begins another text
        following = np.append(begins[1:] | ~inside[1:], True)
        self.ends = np.flatnonzero(inside & following[: len(inside)]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.fold_case = fold_case
        self._sums: np.ndarray | None = None

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word that depends on its bytes alone."""
        return self._between(self.ends)

    def beginnings(self, size: int) -> np.ndarray:
        """A hash of each word's first ``size`` bytes."""
        return self._between(np.minimum(self.starts + size, self.ends))

    def _between(self, ends: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        powers, inverses = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((_FOLDED_CODES if self.fold_case else _BYTE_CODES)[self.data] * powers[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[self.starts]) * inverses[self.starts])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbours in ``words``."""
    n = max(len(words) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * _ODD + words[i: i + n]
    return mix(out)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text each."""
    if not batch.num_rows:
        return
    texts = batch.column(batch.schema.get_field_index(column))
    sizes = np.asarray(pc.binary_length(texts).fill_null(0)).astype(np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
