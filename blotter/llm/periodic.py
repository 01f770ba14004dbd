"""Find stretches of text that repeat themselves word by word, and remove the repeats.

Every block of 1, 2, 4, 8, ... words gets a name, made from the names of its two
halves; equal blocks have equal names. Where a block of ``n`` words comes again at
most ``n`` words later, and so do the blocks that begin at the next words, the
text has a period of that distance. Such a progression begins and ends where the
period does, as every block is compared with its next occurrence only. Blocks that
occur once in a text can't be part of longer repeated ones and are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.hashing import mix, slices

#: A run has so many words at least, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words in the shortest blocks compared. Twice as many must fit into the shortest run.
LEAST_BLOCK = 8
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _repeated(names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the blocks that begin at ``at``: those that occur again, then those with a later copy and its distance."""
    order = np.argsort(names, kind="stable")
    same = np.flatnonzero(names[order[1:]] == names[order[:-1]])
    again = np.zeros(len(at), bool)
    again[order[same]] = again[order[same + 1]] = True
    return again, at[order[same]], at[order[same + 1]] - at[order[same]]


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Start, length and smallest period of every run in each text, a list of words; sorted."""
    ends = np.cumsum([len(words) + 1 for words in texts], dtype=np.int64)  # after each text comes a word that occurs once
    names = np.fromiter((hash(w) for words in texts for w in (*words, b"")), np.int64).view(np.uint64)
    text = np.repeat(np.arange(len(texts)), [len(words) + 1 for words in texts])
    names[ends - 1] = mix(np.arange(len(texts), dtype=np.uint64))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    at, size = np.arange(len(names)), 1
    while len(at):
        if size >= LEAST_BLOCK:
            if size == LEAST_BLOCK:  # from here on, blocks of different texts have different names
                names = mix(names + mix(text.astype(np.uint64)))
            again, start, gap = _repeated(names[at], at)
            near = np.flatnonzero((gap <= size) & ((gap > size // 2) | (size == LEAST_BLOCK)))
            near = near[np.argsort(start[near])]
            start, gap = start[near], gap[near]
            breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(gap) != 0)) + 1
            first, last = np.r_[0, breaks][: len(start)], np.r_[breaks, len(start)][: len(start)] - 1
            length = start[last] - start[first] + size + gap[first] if len(start) else first
            for k in np.flatnonzero(length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * gap[first])) if len(start) else ():
                begin, own = int(start[first[k]]), int(text[start[first[k]]])
                found[own].append((begin - int(ends[own]) + len(texts[own]) + 1, int(length[k]), int(gap[first[k]])))
            at = at[again]
        # Names of blocks twice as long, where both halves are still of interest.
        alive = np.zeros(len(names) + size, bool)
        alive[at] = True
        at = at[alive[at + size]]
        longer = mix(names[at] * _LEFT + names[at + size] * _RIGHT + np.uint64(size))
        names = np.zeros_like(names)
        names[at] = longer
        size *= 2
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    drop = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return [w for w, n in zip(words, np.cumsum(drop).tolist(), strict=False) if not n]


COLUMNS = {"n_runs": "long", "start": "long", "length": "long", "period": "long", "exponent_milli": "long", "runs_sha256": "string", "collapsed_sha256": "string"}


def _row(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    top = None
    for run in runs:  # sorted, so that of equal ones the first stays
        if top is None or run[1] * top[2] > top[1] * run[2]:
            top = run
    best = (*top, 1000 * top[1] // top[2]) if top else (None,) * 4
    kept = b" ".join(collapse(words, runs))
    return (len(runs), *best, *(hashlib.sha256(x).hexdigest() for x in (listed.encode(), kept)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for part in slices(x.as_py() for x in batch["text"]):
            texts = [text.split() for text in part]
            rows += map(_row, texts, find_runs(texts))
        if rows:
            kinds = [pa.string() if kind == "string" else pa.int64() for kind in COLUMNS.values()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *COLUMNS])


def describe_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of every text: their number, the one with most periods, and hashes.

    Words stand between spaces, tabs and line breaks and are numbered from 0. A
    run has at least 24 words and three periods, and ends where the next word
    would break its period. ``runs_sha256`` stands for all runs, written as
    ``start,length,period`` lines, and ``collapsed_sha256`` for the text without
    what runs repeat. Null and empty texts have no runs. Repeated rows are
    described one by one; other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(_describe, ", ".join(["doc_id long", *(f"{c} {kind}" for c, kind in COLUMNS.items())]))


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for part in slices(x.as_py() for x in batch["text"]):
            texts = [text.split() for text in part]
            kept += [b" ".join(collapse(words, runs)).decode() if runs else None for words, runs in zip(texts, find_runs(texts), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.string())], ["doc_id", "text"])


def collapsed_texts(documents: DataFrame) -> DataFrame:
    """Texts that hold runs, with each run cut to its first period and one space between words: ``doc_id, text``."""
    return documents.select("doc_id", "text").mapInArrow(_shorten, "doc_id long, text string").where("text is not null")
