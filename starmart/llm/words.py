"""Words of whole Arrow text columns as 64-bit hashes, found with numpy a few megabytes at a time.

A word is a run of bytes that are not separators.  All separators used here are ASCII, so the
UTF-8 bytes of other characters always belong to words.  A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.  Working arrays take about 45 times as much.
SLICE_BYTES = 1 << 19

_CODES = np.arange(256)
#: Separators of words made of letters and digits: all ASCII but 0-9, A-Z and a-z.
NOT_ALPHANUMERIC = (_CODES < 128) & ~np.isin(_CODES, np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
#: Separators of words made of anything but white space.
WHITE_SPACE = np.isin(_CODES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
_VALUES = np.random.default_rng(20180).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        out = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def hash_ranges(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each begin to its end, the same wherever they stand."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[raw] * _power(_STEP, len(raw)), out=total[1:])
    return mix((total[end] - total[begin]) * _power(_STEP_BACK, len(raw) + 1)[begin])


@dataclass
class Words:
    """Words of consecutive texts: text i has words first[i] to first[i + 1].

    heads, where asked for, has hashes of the words' first few bytes.
    """

    first: np.ndarray
    hashes: np.ndarray
    heads: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self, places: np.ndarray) -> np.ndarray:
        """The text that holds each word place."""
        return np.searchsorted(self.first, places, side="right") - 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and where each text starts and ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(at: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most `limit` bytes together, or one longer text each."""
    low = 0
    while low < len(at) - 1:
        high = max(low + 1, int(np.searchsorted(at, at[low] + limit, side="right")) - 1)
        yield low, high
        low = high


def words_of(raw: np.ndarray, at: np.ndarray, separators: np.ndarray, head: int = 0) -> Words:
    """Hashes of the words of some texts, given as bytes and offsets from 0."""
    if not len(raw):
        return Words(np.zeros(len(at), np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    inside = ~separators[raw]
    starts, ends = np.empty(len(raw) + 1, bool), np.empty(len(raw) + 1, bool)
    starts[0], starts[-1], starts[1:-1] = inside[0], False, inside[1:] & ~inside[:-1]
    ends[0], ends[-1], ends[1:-1] = False, inside[-1], inside[:-1] & ~inside[1:]
    edges = at[(at > 0) & (at < len(raw))]
    starts[edges], ends[edges] = inside[edges], inside[edges - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends)
    raw = LOWER[raw]
    return Words(np.searchsorted(begin, at), hash_ranges(raw, begin, end),
                 hash_ranges(raw, begin, np.minimum(end, begin + head)) if head else None)


def word_slices(texts: pa.Array, separators: np.ndarray, head: int = 0) -> Iterator[Words]:
    """The words of a text column, in slices of bounded size that follow one another; at least one."""
    raw, at = text_bytes(texts)
    for low, high in [*slices(at)] or [(0, 0)]:
        yield words_of(raw[at[low]:at[high]], at[low:high + 1] - at[low], separators, head)


def rolling(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each k consecutive words, for the places where k words follow."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * np.uint64(0xBF58476D1CE4E5B9) + hashes[j:j + n]
    return mix(out)


def shingle_sets(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct k-word shingles of each text, one after another, and their offsets.

    A text of fewer words, but at least one, has one shingle of all its words.
    """
    counts, first = words.counts, words.first
    grams = rolling(words.hashes, k)
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - k + 1, 0))
    inner = np.arange(len(owner)) - np.repeat(
        np.concatenate([[0], np.cumsum(np.maximum(counts - k + 1, 0))[:-1]]), np.maximum(counts - k + 1, 0))
    values = grams[first[owner] + inner] if len(owner) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < k))
    if len(short):
        whole = [rolling(words.hashes[first[i]:first[i + 1]], counts[i])[0] ^ np.uint64(counts[i]) for i in short]
        owner, values = np.concatenate([owner, short]), np.concatenate([values, np.array(whole, np.uint64)])
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))
