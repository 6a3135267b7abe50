"""Fingerprints of texts by context-triggered piecewise hashing, and how alike two of them are.

A rolling hash of the last seven bytes decides where a chunk ends, so an edit moves only
the boundaries near it.  Every chunk becomes a short code, and two texts are as alike as
their rows of codes by edit distance.  A boundary is a hash that ends in a number of zero
bits; the number is chosen so that a text has at most ``CHUNKS`` different chunks.  A
fingerprint holds the codes for this number and for the next, so that texts of up to about
twice each other's length can be compared.  A text that only repeats a few letters may
have no boundary at all; then it is like equal texts alone.
"""

from __future__ import annotations

from collections import defaultdict
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from skein.llm.words import as_bytes

WINDOW = 7
CHUNKS = 64
FEWEST_BITS, MOST_BITS = 2, 30
PIECE = 1 << 20
_LETTERS = ascii_letters + digits + "+/"
_FACTOR, _MIX = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def _rolling(text: bytes, start: int) -> np.ndarray:
    """Hash of the last ``WINDOW`` bytes at each place of the piece of ``text`` from ``start`` on."""
    first = max(0, start - WINDOW + 1)
    part = np.frombuffer(text, np.uint8, min(len(text), start + PIECE) - first, first).astype(np.uint32)
    part = np.concatenate([np.zeros(WINDOW - 1 - (start - first), np.uint32), part])
    n = len(part) - WINDOW + 1
    h = part[:n]
    for i in range(1, WINDOW):
        h = h * _FACTOR + part[i:n + i]
    h = (h ^ (h >> np.uint32(15))) * _MIX
    return h ^ (h >> np.uint32(16))


def boundaries(text: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places after which a chunk of ``text`` may end, and the rolling hashes there, which end in ``bits`` zero bits."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for start in range(0, len(text), PIECE):
        h = _rolling(text, start)
        ends = np.flatnonzero(_marks(h, bits))
        places.append(ends + start + 1)
        hashes.append(h[ends])
    return np.concatenate(places), np.concatenate(hashes)


def _marks(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes & np.uint32((1 << bits) - 1) == 0


def chunk_codes(text: bytes, ends: np.ndarray) -> list[str]:
    """Two letters for every different chunk of ``text``, in order; what follows the last boundary is a chunk too."""
    cuts = np.unique(np.concatenate([[0], ends, [len(text)]])).tolist()
    view = memoryview(text)
    hashes = dict.fromkeys(xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))
    return [_LETTERS[h & 63] + _LETTERS[h >> 6 & 63] for h in hashes]


def fingerprint_of(text: bytes | None) -> str:
    """``bits:codes:codes`` of a whole text; null counts as empty, which has no codes."""
    text = text or b""
    bits = max(FEWEST_BITS, (len(text) // CHUNKS).bit_length() - 1)
    ends, hashes = boundaries(text, bits)
    codes = chunk_codes(text, ends)
    while True:
        rarer = _marks(hashes, bits + 1)
        ends, hashes = ends[rarer], hashes[rarer]
        finer, codes = codes, chunk_codes(text, ends)
        if len(finer) <= CHUNKS or bits == MOST_BITS:
            return f"{bits}:{''.join(finer)}:{''.join(codes)}"
        bits += 1


def _common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, with one bit of a number for every place of ``a``."""
    masks, full = defaultdict(int), (1 << len(a)) - 1
    for i, code in enumerate(a):
        masks[code] |= 1 << i
    open_places = full
    for code in b:
        used = open_places & masks[code]
        open_places = ((open_places + used) | (open_places - used)) & full
    return len(a) - open_places.bit_count()


def likeness_of(one: str | None, other: str | None) -> float | None:
    """1 less the edit distance (insertions and deletions) of two fingerprints as a share of their codes.

    Taken at the finest size that both hold.  Equal fingerprints give 1, those without a
    common size 0, and null gives null.
    """
    if one is None or other is None:
        return None
    if one == other:
        return 1.0
    (bits, *codes), (other_bits, *other_codes) = one.split(":"), other.split(":")
    shift = int(other_bits) - int(bits)
    if abs(shift) > 1:
        return 0.0
    a, b = ([s[i:i + 2] for i in range(0, len(s), 2)] for s in (codes[max(shift, 0)], other_codes[max(-shift, 0)]))
    return 2 * _common(a, b) / (len(a) + len(b)) if a and b else 0.0


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of every whole text; equal texts have equal fingerprints."""
    return pa.array(map(fingerprint_of, as_bytes(texts)), pa.string())


@F.arrow_udf(DoubleType())
def likeness(ones: pa.Array, others: pa.Array) -> pa.Array:
    """How alike two texts are, from 0 to 1, by their fingerprints alone."""
    return pa.array(map(likeness_of, ones.to_pylist(), others.to_pylist()), pa.float64())
