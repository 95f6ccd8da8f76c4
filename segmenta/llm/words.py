"""Words of Arrow text batches, found and hashed with whole-array operations.

A batch is worked through in pieces of about ``PIECE_BYTES`` (a longer text is a piece of
its own), so the memory a task needs follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


class WordRule(NamedTuple):
    """Which bytes belong to words, and the value each byte adds to a word's hash."""

    member: np.ndarray
    value: np.ndarray


class Words(NamedTuple):
    """The words of one piece: ``row`` is the text's index in the batch."""

    first_row: int
    end_row: int
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    data: np.ndarray


def word_rule(separators: bytes, lower: bool) -> WordRule:
    """Words are runs of bytes outside ``separators``; ``lower`` folds A-Z only."""
    member = np.ones(256, bool)
    member[list(separators)] = False
    value = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    if lower:
        value[65:91] = value[97:123]
    return WordRule(member, value)


WHITESPACE = bytes([*range(0x09, 0x0E), 0x20])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(2 * PIECE_BYTES, n + 1)
    if size not in _powers:
        up, down = (np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64)))
        up[0] = down[0] = 1
        tables = np.cumprod(up), np.cumprod(down)
        if size > 2 * PIECE_BYTES:
            return tables
        _powers[size] = tables
    return _powers[size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a binary column; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null(b"")
    wide = pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    return offsets.astype(np.int64), np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def text_of(batch: pa.RecordBatch) -> pa.Array:
    """The ``text`` field of the batch's ``document`` structs, as bytes."""
    return batch.column("document").field("text").cast(pa.binary())


def pieces(offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, min(end, n)
        row = end


def split_words(texts: pa.Array, rule: WordRule) -> Iterator[Words]:
    """Words of every text, piece by piece, in text order."""
    offsets, everything = text_bytes(texts)
    for first, end_row in pieces(offsets):
        data = everything[offsets[first]:offsets[end_row]]
        bounds = offsets[first:end_row + 1] - offsets[first]
        n = len(data)
        inside = rule.member[data]
        follows = np.zeros(n, bool)
        follows[1:] = inside[:-1]
        follows[bounds[:-1][bounds[:-1] < n]] = False
        precedes = np.zeros(n, bool)
        precedes[:-1] = inside[1:]
        precedes[bounds[1:][bounds[1:] > 0] - 1] = False
        start = np.flatnonzero(inside & ~follows)
        end = np.flatnonzero(inside & ~precedes) + 1
        up, down = _power_tables(n)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(rule.value[data] * up[:n], out=total[1:])
        code = mix((total[end] - total[start]) * down[start])
        yield Words(first, end_row, first + np.searchsorted(bounds[1:], start, "right"), start, end, code, data)


def sequence_codes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from each position, and whether they lie in one text."""
    n = max(0, len(words.code) - length + 1)
    h = np.zeros(n, np.uint64)
    for j in range(length):
        h = h * _STEP + words.code[j:j + n]
    return mix(h), words.row[:n] == words.row[length - 1:length - 1 + n]
