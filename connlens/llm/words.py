"""Vectorised word and n-gram hashing over batches of texts.

Texts are UTF-8 bytes.  A byte table folds letters and turns separators into
spaces, numpy finds the word borders of many texts at once, and each word gets
a 64-bit polynomial hash of its bytes, so no Python object is made per word.
Equal words have equal hashes in every process and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_CHUNK_BYTES = 1 << 20


def byte_table(separators: bytes, fold_case: bool) -> bytes:
    """A ``bytes.translate`` table: separators become spaces, A-Z may become a-z."""
    table = bytearray(range(256))
    if fold_case:
        for c in range(ord("A"), ord("Z") + 1):
            table[c] = c + 32
    for c in separators:
        table[c] = 32
    return bytes(table)


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(b"\t\n\v\f\r", fold_case=False)
SPACED_FOLDED = byte_table(b"\t\n\v\f\r", fold_case=True)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALNUM_FOLDED = byte_table(
    bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]),
    fold_case=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Sums:
    """Sums of bytes times powers of the hash base, up to any byte of a buffer.

    The buffer is summed piece by piece, so memory does not grow with its length, and
    the tables of powers stay as long as one piece.
    """

    PIECE = 2 * _CHUNK_BYTES
    INVERSE = pow(_BASE, -1, 1 << 64)

    def __init__(self):
        self.up = self.down = None

    def _running(self, part: np.ndarray) -> np.ndarray:
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * self.up[:len(part)], out=total[1:])
        return total

    def upto(self, chars: np.ndarray, places: list[np.ndarray]) -> list[np.ndarray]:
        """For each ascending array of places, the sums of all bytes before them."""
        if self.up is None:
            self.up, self.down = _powers(_BASE, self.PIECE), _powers(self.INVERSE, self.PIECE)
        if len(chars) < self.PIECE:
            total = self._running(chars)
            return [total[p] for p in places]
        out = [np.empty(len(p), np.uint64) for p in places]
        carry = 0
        for at in range(0, len(chars) + 1, self.PIECE):
            part = chars[at:at + self.PIECE]
            total = self._running(part)
            scale = pow(_BASE, at, 1 << 64)
            for wanted, sums in zip(places, out):
                a, b = np.searchsorted(wanted, [at, at + self.PIECE])
                sums[a:b] = total[wanted[a:b] - at] * np.uint64(scale) + np.uint64(carry)
            carry = (carry + scale * int(total[-1])) % (1 << 64)
        return out

    def shift(self, starts: np.ndarray) -> np.ndarray:
        """Factors that make a word's hash the same wherever the word starts."""
        if starts[-1] < self.PIECE:
            return self.down[starts]
        piece, within = np.divmod(starts, self.PIECE)
        factors = _powers(pow(self.INVERSE, self.PIECE, 1 << 64), int(piece[-1]) + 1)
        return self.down[within] * factors[piece]


_SUMS = _Sums()


def word_hashes(buffer: bytes, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of every space-separated word of ``buffer``.

    With ``prefixes`` the hashes have a column for the word and one for each
    prefix of so many bytes; it is 0 if the word is not longer.
    """
    chars = np.frombuffer(b" " + buffer + b" ", dtype=np.uint8)
    inside = chars != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty((0, 1 + len(prefixes)) if prefixes else 0, np.uint64), starts, ends
    chars = chars[1:-1]
    cuts = [np.minimum(starts + n, len(chars)) for n in prefixes]
    before, after, *cut = _SUMS.upto(chars, [starts, ends, *cuts])
    shift = _SUMS.shift(starts)
    found = mix((after - before) * shift)
    if prefixes:
        parts = [np.where(ends - starts > n, mix((sums - before) * shift + np.uint64(n)), np.uint64(0))
                 for n, sums in zip(prefixes, cut)]
        found = np.stack([found, *parts], axis=1)
    return found, starts, ends


def points_before(buffer: bytes, places: np.ndarray) -> np.ndarray:
    """How many code points of UTF-8 text start before each of the ascending bytes ``places``."""
    leads = (np.frombuffer(buffer, dtype=np.uint8) & 0xC0) != 0x80
    places = np.asarray(places, dtype=np.int64)
    return np.cumsum([np.count_nonzero(leads[a:b]) for a, b in zip(np.append(0, places[:-1]), places)], dtype=np.int64)


def chunks(texts: list[bytes], table: bytes) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Join texts into buffers of about a megabyte.

    Yields the first text's index, the index after the last, the translated
    buffer and the byte at which each text starts (one more entry ends the last).
    A longer text makes a buffer of its own, whole.
    """
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _CHUNK_BYTES:
            yield _chunk(texts, first, i, table)
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield _chunk(texts, first, len(texts), table)


def _chunk(texts, first, last, table):
    part = texts[first:last]
    starts = np.zeros(len(part) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in part], out=starts[1:])
    return first, last, b" ".join(part).translate(table), starts


def word_lists(texts: list[bytes], table: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of many texts.

    Yields the first text's index, the words' hashes, and the offsets of each
    text's words among them (one more entry than texts in the group).
    """
    for first, _, buffer, starts in chunks(texts, table):
        hashes, begin, _ = word_hashes(buffer)
        yield first, hashes, np.searchsorted(begin, starts)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words (empty if there are fewer)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + count]
    return mix(out)


def to_bytes(text: str | None) -> bytes:
    """A text as UTF-8; null is empty."""
    return text.encode("utf-8", "surrogatepass") if text else b""
