"""Hashes of words and word windows, computed for whole Arrow columns at once.

Texts are read as UTF-8 bytes. A word is a maximal run of bytes other than the
blank and the control characters tab to carriage return. Its hash is a
polynomial over its bytes modulo 2**64, taken from one running sum over the
column, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes worked on at a time; a longer text is still taken whole.
SLICE_BYTES = 1 << 20

_BYTE_STEP = 0x5851F42D4C957F2D
_WORD_STEP = 0x2545F4914F6CDD1D
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16) + 1, base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each range."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power(step, n), out=sums[1:])
    back = _power(pow(step, -1, 1 << 64), n + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


def text_slices(texts: pa.Array | pa.ChunkedArray, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and document offsets of the column, in slices of whole documents.

    A null text is an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def word_bytes(data: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to a word."""
    return ~((data == 32) | ((data - np.uint8(9)) < 5))


def spans(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each run of ``solid`` bytes within a document, and their number per document."""
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(solid))]
    first[cuts] = solid[cuts]
    last[cuts - 1] = solid[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the number of words of each document."""
    return spans(word_bytes(data), offsets)


def runs(data: np.ndarray, solid: np.ndarray, offsets: np.ndarray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The runs of ``solid`` bytes as strings, and their number per document."""
    starts, ends, counts = spans(solid, offsets)
    ends_in_row = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(ends_in_row), pa.py_buffer(data[solid])]), counts


def string_hashes(strings: pa.LargeBinaryArray) -> np.ndarray:
    """Hash of each string, as ``word_hashes`` gives it for a word."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    out, at = np.empty(len(strings), np.uint64), 0
    while at < len(strings):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        some = offsets[at:end + 1] - offsets[at]
        out[at:end] = range_hashes(_BYTES[data[offsets[at]:offsets[end]]], some[:-1], some[1:], _BYTE_STEP)
        at = end
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the number of words of each document."""
    return spans(word_bytes(data), offsets)


def word_hashes(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the column in order, and the number of words per document.

    With ``fold_case``, A-Z count as a-z.
    """
    table = _FOLDED if fold_case else _BYTES
    hashes, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for data, offsets in text_slices(texts):
        starts, ends, n = word_spans(data, offsets)
        hashes.append(range_hashes(table[data], starts, ends, _BYTE_STEP))
        counts.append(n)
    return np.concatenate(hashes), np.concatenate(counts)


def window_hashes(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``length`` words within one document."""
    ends = np.repeat(np.cumsum(counts), counts)
    starts = np.flatnonzero(np.arange(len(words)) + length <= ends)
    return starts, range_hashes(words, starts, starts + length, _WORD_STEP)


def sequence_hashes(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash of each document's whole word sequence."""
    ends = np.cumsum(counts)
    return range_hashes(words, ends - counts, ends, _WORD_STEP)
