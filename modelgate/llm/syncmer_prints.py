"""Document fingerprints from closed syncmers.

A syncmer is a substring whose least inner substring lies at one of its ends. That depends on
the substring alone, not on what stands around it, so a passage has the same anchors wherever
it is found. A fingerprint is a fixed number of a text's anchors, those with the least hashes,
in the order of the text. Two fingerprints are compared by the anchors that they share in the
same order.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from modelgate.llm.text_arrays import byte_pieces, mix

LENGTH, INNER = 16, 8       # bytes of a syncmer and of its inner substrings
ANCHORS = 128               # kept of each text
_DIGITS = 8                 # of an anchor in a fingerprint, 32 bits


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the closed syncmers of consecutive texts, and where those of each text start."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    eights = np.ndarray(len(data) - INNER + 1, "<u8", data.tobytes(), strides=(1,))
    inner = mix(eights)
    # Least hash of the inner substrings from each position on, over doubling spans.
    least, span, spans = inner, 1, LENGTH - INNER + 1
    while 2 * span <= spans:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:count], least[spans - span:][:count])
    at_edge = (inner[:count] == least) | (inner[LENGTH - INNER:] == least)
    at = np.flatnonzero(at_edge)
    text = np.searchsorted(offsets, at, "right")
    at = at[at + LENGTH <= offsets[np.minimum(text, len(offsets) - 1)]]
    hashes = mix(inner[at] + (eights[at + LENGTH - INNER] << np.uint64(1)), 1) >> np.uint64(32)
    return hashes, np.searchsorted(at, offsets)


def _number_within(groups: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for equal neighbours."""
    at = np.arange(len(groups))
    first = np.ones(len(groups), bool)
    first[1:] = groups[1:] != groups[:-1]
    return at - np.maximum.accumulate(np.where(first, at, 0))


def fingerprints(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text: up to ``ANCHORS`` hashes of eight hexadecimal digits.

    The second and later occurrences of a syncmer are anchors of their own, so that repeated
    text counts as often as it stands there.
    """
    out = []
    for _, data, offsets in byte_pieces(texts):
        hashes, first = _anchors(data, offsets)
        text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64) << np.uint64(32), np.diff(first))
        alike = np.argsort(text | hashes, kind="stable")
        again = np.empty(len(hashes), np.uint64)
        again[alike] = _number_within((text | hashes)[alike])
        hashes = mix(hashes + (again << np.uint64(32)), 3) >> np.uint64(32)
        least = np.argsort(text | hashes, kind="stable")
        kept = np.zeros(len(hashes), bool)
        kept[least[_number_within(text[least]) < ANCHORS]] = True
        digits = hashes[kept].astype(">u4").tobytes().hex()
        ends = _DIGITS * np.append(0, np.cumsum(kept))[first]
        for i, (start, end) in enumerate(zip(ends, ends[1:])):
            if start == end and offsets[i] < offsets[i + 1]:
                # No syncmer fits: the whole text is the only anchor.
                out.append(blake2b(data[offsets[i]:offsets[i + 1]].tobytes(), digest_size=_DIGITS // 2).hexdigest())
            else:
                out.append(digits[start:end])
    return pa.array(out, pa.string())


def _alike(a: str, b: str) -> float:
    if a == b:
        return 1.0
    left, right = ([p[i:i + _DIGITS] for i in range(0, len(p), _DIGITS)] for p in (a, b))
    place = {anchor: i for i, anchor in enumerate(right)}
    # Only the least hashes of both together are a fair sample of both texts.
    sample = sorted(place.keys() | set(left))[:ANCHORS]
    if not sample or not left or not right:
        return 0.0
    shared = [place[anchor] for anchor in left if anchor in place and anchor <= sample[-1]]
    chain: list[int] = []       # the longest run of shared anchors in the same order ends here
    for at in shared:
        where = bisect_left(chain, at)
        chain[where:where + 1] = [at]
    return 2 * len(chain) / (len(sample) + len(shared))


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return fingerprints(texts)


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([_alike(x or "", y or "") for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text of any length; the same for equal texts.

    A null counts as an empty text, whose fingerprint is an empty string. A text shorter than
    16 bytes, or without a syncmer, has one anchor made of all of it.
    """
    return _fingerprint(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of text that two fingerprints have in common in the same order, 0 to 1.

    Half of two equally long texts in common gives about 0.5. Equal fingerprints give 1, an empty
    and another one 0.
    """
    return _likeness(a, b)
