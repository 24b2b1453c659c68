"""Vectorised word splitting and hashing of Arrow text columns.

A word is a maximal run of bytes other than the blank and the control characters
09 to 0D; hashes read A-Z as a-z unless told otherwise.  Hashes are the same on every machine and in every
run; two different words share a 64-bit hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time: bounds the working memory to about 40 bytes for each.
BLOCK = 1 << 20

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95
_POWERS = np.full(BLOCK, _BASE, np.uint64)
_POWERS[0] = 1
np.multiply.accumulate(_POWERS, out=_POWERS)
_INVERSE = np.full(BLOCK, pow(_BASE, -1, 1 << 64), np.uint64)
_INVERSE[0] = 1
np.multiply.accumulate(_INVERSE, out=_INVERSE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its n + 1 offsets; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a text's end also ends its last word."""
    solid = np.empty(len(raw) + 1, bool)
    np.logical_not(_SPACE[raw], out=solid[:-1])
    solid[-1] = False
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], solid[:-1]))
    starts = np.flatnonzero(solid & (cut | ~before))
    ends = np.flatnonzero(before & (cut | ~solid))
    return starts, ends


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, computed from running sums over blocks of bytes.
    Without ``fold``, capitals A-Z count as letters of their own."""
    values = _BYTE[_LOWER] if fold else _BYTE
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + BLOCK, side="right")))
        if ends[to - 1] - base > BLOCK:  # one word longer than a block
            out[at] = _long_word(raw[base:ends[at]], values)
        else:
            part = values[raw[base:ends[to - 1]]]
            part *= _POWERS[:len(part)]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part, out=sums[1:])
            s, e = starts[at:to] - base, ends[at:to] - base
            out[at:to] = (sums[e] - sums[s]) * _INVERSE[s]
        at = to
    return mix(out + (ends - starts).astype(np.uint64))


def _long_word(word: np.ndarray, values: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for i in range(0, len(word), BLOCK):
        part = values[word[i:i + BLOCK]]
        total += int((part * _POWERS[:len(part)]).sum(dtype=np.uint64)) * scale
        scale = scale * pow(_BASE, BLOCK, 1 << 64) % (1 << 64)
    return _U(total % (1 << 64))


def byte_slices(texts: pa.Array, most: int = 4 * BLOCK) -> Iterator[tuple[int, pa.Array]]:
    """Cuts an array into runs of texts of at most ``most`` bytes, or one longer text;
    yields the index of the first and the run."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has its whole sequence as its only shingle; a null text
    or one without words has none.
    """
    odd = mix(np.arange(1, width + 1, dtype=np.uint64)) | _U(1)
    for _, part in byte_slices(texts):
        raw, offsets = text_bytes(part)
        starts, ends = word_bounds(raw, offsets)
        hashes = hash_words(raw, starts, ends)
        first = np.searchsorted(starts, offsets)
        n = max(0, len(hashes) - width + 1)
        runs = np.zeros(n, np.uint64)
        for i in range(width):
            runs += hashes[i:n + i] * odd[i]
        runs = mix(runs)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                s = np.sort(runs[a:b - width + 1])
                yield s[np.concatenate(([True], s[1:] != s[:-1]))]
            elif b > a:
                yield mix((hashes[a:b] * odd[:b - a]).sum(dtype=np.uint64, keepdims=True) + _U(b - a))
            else:
                yield np.zeros(0, np.uint64)
