"""Which of many pairs of texts differ by few edits of single letters."""

from __future__ import annotations

import numpy as np

#: Letters compared at once where two texts agree for long, and places of edit tables held at a time.
AHEAD, TABLE = 64, 300_000


def allowed_edits(longer: np.ndarray, similarity: float) -> np.ndarray:
    """Edits that leave texts alike, the longer of which has so many letters."""
    return (round(1 - similarity, 6) * longer + 1e-6).astype(np.int64)


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as small numbers, twice with different ends of text, and where each starts."""
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    number = np.zeros(0x110000, np.uint32)
    number[data] = 1
    number = np.cumsum(number, dtype=np.uint32) + np.uint32(1)
    kind = np.min_scalar_type(number[-1])
    starts = np.cumsum([0] + [len(x) + 1 for x in texts])
    sides = np.zeros((2, len(data) + AHEAD), kind)
    sides[:, : len(data)] = number.astype(kind)[data]
    sides[0, starts[1:] - 1], sides[1, starts[1:] - 1] = 0, 1
    return sides[0], sides[1], starts


def within(texts: list[str], a: np.ndarray, b: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Whether text ``a`` becomes text ``b`` by at most ``allowed`` insertions, deletions and replacements.

    Of each diagonal of the table of edits only the furthest place that so many edits reach is
    kept, so the work grows with the square of the edits and not with that of the letters.
    """
    found = np.zeros(len(a), bool)
    if not len(a):
        return found
    left, right, starts = _letters(texts)
    width = left.itemsize
    eight = [np.ndarray(len(x) - 8 // width + 1, "<u8", x, strides=(width,)) for x in (left, right)]
    many = [np.lib.stride_tricks.sliding_window_view(x, AHEAD) for x in (left, right)]

    def agree(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Letters that agree from the places ``x`` and ``y`` on."""
        differ = eight[0][x] ^ eight[1][y]
        n = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.int64) // (8 * width)
        more = np.flatnonzero(differ == 0)
        while len(more):
            same = many[0][x[more] + n[more]] == many[1][y[more] + n[more]]
            further = np.where(same.all(1), AHEAD, same.argmin(1))
            n[more] += further
            more = more[further == AHEAD]
        return n

    sizes = np.diff(starts) - 1
    order = np.flatnonzero(np.abs(sizes[a] - sizes[b]) <= allowed)
    order = order[np.argsort(-allowed[order], kind="stable")]
    while len(order):
        most = int(allowed[order[0]])
        some = max(1, TABLE // (2 * most + 3))
        pair, order = order[:some], order[some:]
        reach = np.full((len(pair), 2 * most + 3), -2, np.int64)
        for edits in range(most + 1):
            n, m, left_over = sizes[a[pair]][:, None], sizes[b[pair]][:, None], allowed[pair][:, None] - edits
            ways = np.arange(-edits, edits + 1)
            low, high = most + 1 - edits, most + 2 + edits
            far = np.maximum(np.maximum(reach[:, low - 1 : high - 1], reach[:, low:high] + 1), reach[:, low + 1 : high + 1] + 1) if edits else np.zeros((len(pair), 1), np.int64)
            far = np.minimum(far, np.minimum(n, m - ways))
            # A diagonal too far from the end of both texts cannot get there with the edits left.
            row, way = np.nonzero((far >= np.maximum(0, -ways)) & (np.abs(m - n - ways) <= left_over))
            place = far[row, way]
            far[row, way] += agree(starts[a[pair]][row] + place, starts[b[pair]][row] + place + ways[way])
            reach[:, low:high] = far
            done = reach[np.arange(len(pair)), (m - n)[:, 0] + most + 1] >= n[:, 0]
            found[pair[done]] = True
            going = ~done & (left_over[:, 0] > 0)
            if not going.any():
                break
            if not going.all():
                pair, reach = pair[going], reach[going]
    return found
