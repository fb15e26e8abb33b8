"""Words as numbers: 64-bit hashes of words and of runs of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Texts are hashed together up to about this many bytes.
GROUP_BYTES = 1 << 20


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Runs of anything but ASCII white space, in UTF-8; with ``lower``, A to
    Z become lower case and other letters stay."""
    data = (text or "").encode(errors="surrogatepass")
    return (data.lower() if lower else data).split()


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads the bits of 64-bit numbers."""
    other = x >> np.uint64(30)
    x = x ^ other
    for factor, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        x *= np.uint64(factor)
        other = x >> np.uint64(shift)
        x ^= other
    return x


# An odd factor for each place in a run of words.
_PLACES = mixed(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)
# Masks that keep the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _hashes(group: list[bytes]) -> Iterator[np.ndarray]:
    data = b"\n".join(group)
    flat = np.frombuffer(data, np.uint8)
    edge = np.flatnonzero(np.diff((flat != 32) & ((flat < 9) | (flat > 13)), prepend=False, append=False))
    at, left = edge[::2], edge[1::2] - edge[::2]
    ends = np.searchsorted(at, np.cumsum([len(x) + 1 for x in group])).tolist()
    # The eight bytes from each place on, as one number.
    eight = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    out, rest = left.astype(np.uint64), np.arange(len(at))
    while len(rest):
        out[rest] = mixed(out[rest] * np.uint64(0x9E3779B97F4A7C15) + (eight[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        longer = left > 8
        rest, at, left = rest[longer], at[longer] + 8, left[longer] - 8
    return (out[start:end] for start, end in zip([0, *ends], ends, strict=False))


def word_hashes(texts: Iterable[str | None], lower: bool = False) -> Iterator[np.ndarray]:
    """For each text a hash of each word that ``split_words`` gives."""
    group, size = [], 0
    for text in texts:
        data = (text or "").encode(errors="surrogatepass")
        group.append(data.lower() if lower else data)
        size += len(data)
        if size > GROUP_BYTES:
            yield from _hashes(group)
            group, size = [], 0
    if group:
        yield from _hashes(group)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words, 64 at most."""
    size = max(0, len(words) - n + 1)
    out = np.full(size, n, np.uint64)
    part = np.empty_like(out)
    for i in range(n):
        out += np.multiply(words[i:i + size], _PLACES[i], out=part)
    return mixed(out)


def sorted_set(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]
