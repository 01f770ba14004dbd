"""64-bit hashes of all words of a batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Bytes hashed at a time, unless one text is longer.
SLICE_BYTES = 2_000_000
#: Bytes whose sums are in memory at once, about, so that they stay in the processor's cache.
WINDOW = 50_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_MARKS = np.isin(np.arange(256), [k for k in range(33, 127) if not chr(k).isalnum()])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers; different numbers stay different."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


_LOWER_BYTES = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache
def _window_powers() -> tuple[np.ndarray, np.ndarray]:
    return powers(_STEP, 2 * WINDOW), powers(_BACK, 2 * WINDOW)


def slices(texts: Sequence[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in order, in lists of bounded size; a null text is empty."""
    part, size = [], 0
    for text in texts:
        part.append((text or "").encode("utf-8", "replace"))
        size += len(part[-1])
        if size > SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def word_hashes(texts: list[bytes], marks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and where each text's words start (one more entry than texts).

    Words are what stands between spaces, tabs and line breaks; only A-Z is lower-cased.
    Without ``marks``, ASCII punctuation also stands between words.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    begin = 1 + np.cumsum([0] + [len(t) + 1 for t in texts])
    between, words, found = _SPACE if marks else _SPACE | _MARKS, [], []
    cuts = np.unique(np.append(begin[np.searchsorted(begin, np.arange(1, len(data), WINDOW))], begin[-1]) - 1)
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):  # from one space between texts to another
        part = data[a : b + 1]
        edges = np.flatnonzero(np.diff(between[part])) + 1
        starts, ends = edges[::2], edges[1::2]
        up, down = _window_powers() if len(part) <= 2 * WINDOW else (powers(_STEP, len(part)), powers(_BACK, len(part)))
        sums = np.cumsum(_LOWER_BYTES[part] * up[: len(part)], dtype=np.uint64)
        words.append(mix((sums[ends - 1] - sums[starts - 1]) * down[starts]))
        found.append(a + starts)
    return np.concatenate([np.zeros(0, np.uint64), *words]), np.searchsorted(np.concatenate([np.zeros(0, np.int64), *found]), begin)


def shingle_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Distinct hashes of ``n`` words in a row for each text; of all its words if it has fewer."""
    words, first = word_hashes(texts)
    weights = powers(np.uint64(0xD6E8FEB86659FD93), n)
    rows = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        rows += words[k : k + len(rows)] * weights[k]
    rows = mix(rows)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= n:
            out.append(np.unique(rows[a : b - n + 1]))
        else:
            out.append(mix((words[a:b] * weights[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))[: b > a])
    return out
