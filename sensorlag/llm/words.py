"""Words of Arrow text columns as numpy arrays, shared by the text operators.

A word is a run of the letters a-z, the digits 0-9 and characters outside ASCII, after
A-Z have been lower-cased.  In UTF-8 every byte of a non-ASCII character is 0x80 or more,
so words can be found on bytes.  Text is handled in pieces of about half a megabyte, which
keeps every temporary array inside the processor's cache; one longer text is one piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19
PIECE_ROWS = 4000

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
WORD_BYTE = ((LOWER >= 97) & (LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_COMBINE = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Words ``first[r]:first[r + 1]`` belong to row ``r``; positions are bytes of the piece."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each row in them; a null row is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def pieces(batch: pa.RecordBatch, column: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``PIECE_ROWS`` whole rows whose text takes about ``limit`` bytes."""
    if not batch.num_rows:
        return
    _, at = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = min(start + PIECE_ROWS, max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1))
        yield batch.slice(start, stop - start)
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> _SHIFT)) * _MULTIPLY
    values = (values ^ (values >> _SHIFT)) * _COMBINE
    return values ^ (values >> _SHIFT)


def eight_bytes(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number (zeros beyond the end)."""
    padded = np.zeros(len(raw) + 8, np.uint8)
    padded[:len(raw)] = raw
    return np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    view, length = eight_bytes(raw), ends - starts
    hashes = mix((view[starts] & _KEEP[np.minimum(length, 8)]) + length.astype(np.uint64) * _COMBINE)
    longer, done = np.flatnonzero(length > 8), 8
    while len(longer):
        chunk = view[starts[longer] + done] & _KEEP[np.minimum(length[longer] - done, 8)]
        hashes[longer] = mix(hashes[longer] + chunk)
        done += 8
        longer = longer[length[longer] > done]
    return hashes


def find_words(raw: np.ndarray, at: np.ndarray) -> Words:
    """All words of a piece; a word never crosses rows."""
    inside = WORD_BYTE[raw]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[at[:-1][at[:-1] < len(raw)]] = False
    after[at[1:][at[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, at), hash_spans(LOWER[raw], starts, ends))


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies inside one row."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = words.hashes[:count].copy()
    for k in range(1, size):
        hashes *= _MULTIPLY
        hashes += words.hashes[k:count + k]
    rows = words.rows()
    at = np.flatnonzero(rows[:count] == rows[size - 1:])
    return at, mix(hashes[at])
