"""Words, word hashes and n-gram hashes of Arrow text columns as NumPy arrays.

A word is a run of bytes other than space and the five ASCII control blanks
(tab to carriage return), so it never depends on the Unicode tables of a
runtime. All work is done on the UTF-8 bytes of a quarter of a megabyte of text
at a time; only a single longer text makes a larger piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
_BLANKS = bytes([9, 10, 11, 12, 13, 32])
_SOLID = bytes(c not in _BLANKS for c in range(256))
_FOLDED = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_LONG_WORD = 256
_GRAM_BASES = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser of shifts and multiplications)."""
    x = x + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray      # bytes of all texts
    offsets: np.ndarray   # where each text starts in data, and the end
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` reads A-Z as a-z."""
        raw = self.data.tobytes()
        if fold_case:
            raw = raw.translate(_FOLDED)
        # The eight bytes from every position on, as one number.
        eights = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))
        length = self.ends - self.starts
        out = length.astype(np.uint64)
        which, at, left = slice(None), self.starts, length
        while len(left):
            unused = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
            out[which] = mix(out[which] ^ (eights[at] << unused))
            more = np.flatnonzero((left > 8) & (length[which] <= _LONG_WORD))
            which = more if isinstance(which, slice) else which[more]
            at, left = at[more] + 8, left[more] - 8
        for i in np.flatnonzero(length > _LONG_WORD):
            digest = hashlib.blake2b(raw[self.starts[i]:self.ends[i]], digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        return out


def byte_pieces(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``PIECE_BYTES``: (rows, bytes, offsets).

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1
        end = min(n, max(end, row + 1))
        yield slice(row, end), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find the words of the texts that ``offsets`` cuts out of ``data``."""
    solid = np.empty(len(data) + 1, bool)
    solid[:-1] = np.frombuffer(data.tobytes().translate(_SOLID), bool)
    solid[-1] = False
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    after = np.ones(len(data) + 1, bool)          # the byte before is blank or of another text
    after[1:] = ~solid[:-1]
    starts = np.flatnonzero(solid & (after | edge))
    ends = np.flatnonzero(~after & (~solid | edge))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def word_pieces(texts: pa.Array) -> Iterator[tuple[slice, Words]]:
    """Words of a text column, a run of rows at a time."""
    for rows, data, offsets in byte_pieces(texts):
        yield rows, split_words(data, offsets)


def gram_hashes(words: np.ndarray, n: int, which: int = 0) -> np.ndarray:
    """Hash of the ``n`` word hashes from each position on; ``which`` picks one of two
    independent functions. Positions ignore text ends; see ``gram_positions``."""
    m = max(0, len(words) - n + 1)
    out = np.zeros(m, np.uint64)
    for i in range(n):
        out *= _GRAM_BASES[which]
        out += words[i:i + m]
    return mix(out, which + 1)


def gram_positions(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where ``n`` words of one text start, and the text of each."""
    count = np.maximum(np.diff(first) - n + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    ahead = np.cumsum(count) - count
    return np.arange(count.sum()) - ahead[text] + first[:-1][text], text
