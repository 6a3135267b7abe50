"""Words and word n-grams of texts as 64-bit codes, computed inside Arrow-batched tasks.

Texts arrive as UTF-8 bytes.  Two word rules are used: words separated by white
space, and words of letters, digits and non-ASCII characters.  Both ignore only
the case of A to Z, and only where a caller asks for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)

#: Maps A-Z to a-z and every ASCII character that is neither a letter nor a digit to a space.
ALPHANUMERIC = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in (ord(chr(i).lower()) if i < 0x80 else i for i in range(256)))


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return text.split() if text else []


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, ASCII digits and non-ASCII characters."""
    return text.translate(ALPHANUMERIC).split() if text else []


def codes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_codes(word_codes: np.ndarray, k: int) -> np.ndarray:
    """One 64-bit hash for each run of ``k`` consecutive words; empty if there are fewer words."""
    n = len(word_codes) - k + 1
    if n <= 0:
        return word_codes[:0]
    h = word_codes[:n] * _STEP
    for j in range(1, k):
        h = (h + word_codes[j:j + n]) * _STEP
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes, without decoding it."""
    return column.cast(pa.binary()).to_pylist()


def rows_of(batches: Iterator[pa.RecordBatch], text: str, *others: str) -> Iterator[tuple]:
    """``(text bytes, other values ...)`` of every row of the batches."""
    for batch in batches:
        yield from zip(as_bytes(batch.column(text)), *(batch.column(c).to_pylist() for c in others), strict=True)


def longs(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit codes as the signed longs that Spark stores."""
    return values.view(np.int64)
