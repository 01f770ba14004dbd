"""Find benchmark items inside documents, small edits included.

An item with an error budget of ``k`` edits is split into ``k + 1`` pieces: if a
passage differs from it by at most ``k`` edits, one piece is in there unchanged.
All pieces are searched at once, and around each hit the edit distance of the
whole item is computed with bit-parallel steps, one text character at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Edits allowed per character of an item.
ERROR_RATE = 0.05
#: Benchmarks are far smaller than corpora; a larger one is searched in several passes of this many characters.
PASS_CHARS = 20_000_000


def normalise(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """The item in ``edits + 1`` parts of near equal length, with their places."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_end(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and where that part ends."""
    places: dict[str, int] = {}
    for k, sign in enumerate(item):
        places[sign] = places.get(sign, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, distance = full, 0, len(item)
    best = (distance, 0)
    for k, sign in enumerate(text, 1):
        eq = places.get(sign, 0)
        x = ((eq & plus) + plus ^ plus) | eq | minus
        up, down = minus | ~(x | plus) & full, plus & x
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~((eq | minus) | up) & full, up & (eq | minus)
        if distance < best[0]:
            best = (distance, k)
    return best


class Items:
    """Benchmark items ready for searching, known by their place: ids may repeat or be missing."""

    def __init__(self, items: list[tuple[int | None, str]], rate: float) -> None:
        import ahocorasick

        found = dict.fromkeys((i, t) for i, text in items if (t := normalise(text)))
        self.ids, self.items = [i for i, _ in found], [t for _, t in found]
        self.edits = [int(len(t) * rate) for t in self.items]
        self.search = ahocorasick.Automaton()
        by_piece: dict[str, list[tuple[int, int]]] = {}
        for i, t in enumerate(self.items):
            for at, piece in pieces(t, self.edits[i]):
                by_piece.setdefault(piece, []).append((i, at))
        for piece, where in by_piece.items():
            self.search.add_word(piece, (len(piece), where))
        if by_piece:
            self.search.make_automaton()

    def inside(self, text: str | None) -> dict[int, tuple[int, int]]:
        """Places of the items in ``text``: their smallest distance and where in the normalised text that match ends."""
        found: dict[int, tuple[int, int]] = {}
        if not self.items or not text:
            return found
        text, tried = normalise(text), set()
        for end, (size, where) in self.search.iter(text):
            for i, at in where:
                edits, start = self.edits[i], end + 1 - size - at
                if (i, start) in tried or found.get(i, (1,))[0] == 0:
                    continue
                tried.add((i, start))
                a = max(0, start - edits)
                distance, stop = best_end(self.items[i], text[a : start + len(self.items[i]) + edits])
                if distance <= edits and (i not in found or distance < found[i][0]):
                    found[i] = (distance, a + stop)
        return found


def benchmark_passes(benchmark: DataFrame) -> list[list[tuple[int | None, str]]]:
    """All items, in lists of bounded size."""
    rows = benchmark.select("item_id", "text").where("text is not null").dropDuplicates()
    passes, size = [[]], 0
    for row in rows.toLocalIterator():
        if size > PASS_CHARS:
            passes.append([])
            size = 0
        passes[-1].append((row["item_id"], row["text"]))
        size += len(row["text"])
    return passes


def find_items(documents: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """Every benchmark item that a document holds: ``doc_id, item_id, distance, match_end``.

    ``rate`` allows that many edits per character of an item. Case and white
    space don't count. Null and empty texts hold nothing and null or empty items
    are in nothing; an item that occurs repeatedly in a document is returned
    once, with its closest match. Different texts with one ``item_id``, or with
    none, are different items. Other columns are ignored.
    """

    def searching(items: list[tuple[int | None, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ready = Items(items, rate)
            for batch in batches:
                out = [(d, ready.ids[i], n, end) for d, x in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True) for i, (n, end) in ready.inside(x.as_py()).items()]
                if out:
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out, strict=True), kinds)), ["doc_id", "item_id", "distance", "match_end"])

        return run

    found = [documents.select("doc_id", "text").mapInArrow(searching(p), "doc_id long, item_id long, distance int, match_end long") for p in benchmark_passes(benchmark)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""

    def clean(items: list[tuple[int | None, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ready = Items(items, rate)
            for batch in batches:
                yield batch.filter(pa.array([not ready.inside(x.as_py()) for x in batch["text"]], pa.bool_()))

        return run

    for items in benchmark_passes(benchmark):
        documents = documents.mapInArrow(clean(items), documents.schema)
    return documents
