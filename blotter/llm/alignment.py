"""Align the tokens of two tokenizers over the same texts.

Tokens of both sides are intervals of the text's bytes. Sorted by start, they
fall into groups: a new group begins where a start reaches the furthest end so
far. Inside a group, tokens that overlap are linked. How often two ids are linked
in all texts tells which tokens stand for each other.

Both tokenizers begin anew at a space between two words, so a worker aligns each
distinct word once. Pairs of ids are counted per slice of texts before they meet
in a shuffle, and the totals come back to each slice once per pair.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import byte_level
from blotter.session import run_folder

#: Characters whose pairs are counted together, and words kept per worker: these bound its memory.
SLICE_CHARS, WORDS_KEPT, LONG_WORD = 4_000_000, 180_000, 64
#: A space beside other white space, or at an end of the text, may not be where both tokenizers begin anew.
UNCLEAR_SPACE = re.compile(r" (?:(?<!\S )|(?!\S))")
CLEAR_SPACE = re.compile(r"(?<=\S) (?=\S)")


def piece_bytes(piece: str) -> bytes:
    """The bytes of a piece, in which U+2581 is a space and <0xHH> one byte."""
    if re.fullmatch(r"<0x[0-9A-F]{2}>", piece):
        return bytes((int(piece[3:5], 16),))
    return piece.replace("▁", " ").encode()


def coalesce(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every token of both sides, from their ends in one row of bytes without gaps."""
    ends = np.r_[ends_a, ends_b]
    starts = np.r_[0, ends_a[:-1], 0, ends_b[:-1]] if len(ends) else ends
    order = np.lexsort((ends, starts))
    furthest = np.maximum.accumulate(ends[order])
    groups = np.empty(len(ends), np.int64)
    groups[order] = np.cumsum(np.r_[False, starts[order][1:] >= furthest[:-1]]) if len(ends) else 0
    return groups[: len(ends_a)], groups[len(ends_a) :]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all overlapping tokens of both sides, and whether the two end together."""
    cuts = np.union1d(ends_a, ends_b)  # each stretch between two cuts lies in one token of either side
    a, b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
    return a, b, ends_a[a] == ends_b[b]


class Aligner:
    """Aligns the words of a byte-level tokenizer file and a sentencepiece model."""

    def __init__(self, path_a: str, path_b: str, ends_only: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b, self.ends_only = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b), ends_only
        self.a.encode_special_tokens = True  # their strings in a text are then ordinary text
        self.bytes_a = byte_level(self.a.get_vocab())
        self.bytes_b = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.sizes = [np.array([len(x) for x in table], np.int64) for table in (self.bytes_a, self.bytes_b)]
        self.words: dict[str, tuple[int, int, str, bytes] | None] = {}
        self.earlier: dict[str, tuple[int, int, str, bytes] | None] = {}

    def align(self, words: list[str]) -> Iterator[tuple[int, int, str, bytes] | None]:
        """Tokens of both sides, groups and links of each word; none if tokens don't give back its bytes."""
        own = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        other = self.b.encode(words, num_threads=1)
        whole = [
            b"".join(map(self.bytes_a.__getitem__, x)) == b"".join(map(self.bytes_b.__getitem__, y)) == b" " + w.encode()
            for w, x, y in zip(words, own, other, strict=True)
        ]
        ids, ends, first = [], [], []
        for side, sizes in ((own, self.sizes[0]), (other, self.sizes[1])):
            kept = [x for x, ok in zip(side, whole, strict=True) if ok]
            ids.append(np.fromiter((i for x in kept for i in x), np.int64))
            ends.append(np.cumsum(sizes[ids[-1]]))
            first.append(np.cumsum([0, *map(len, kept)]).tolist())
        groups = [g.tolist() for g in coalesce(*ends)]
        a, b, together = overlaps(*ends)
        if self.ends_only:
            a, b = a[together], b[together]
        pairs = (ids[0][a] << 32 | ids[1][b]).astype("<i8").tobytes()
        link = (8 * np.searchsorted(a, first[0])).tolist()
        names, k = [list(map(str, x.tolist())) for x in ids], 0
        for ok in whole:
            if not ok:
                yield None
                continue
            (i, j), (m, n) = ((f[k], f[k + 1]) for f in first)
            sides = [_by_group(name[s:e], group[s:e]) for name, group, s, e in zip(names, groups, (i, m), (j, n), strict=True)]
            yield j - i, n - m, ";".join(map("|".join, zip(*sides, strict=True))), pairs[link[k] : link[k + 1]]
            k += 1

    def texts(self, texts: Sequence[str]) -> list[tuple[int, int, str, bytes]]:
        """The same for whole texts; those with a word that doesn't come back have no tokens."""
        split = [(CLEAR_SPACE.split(x) if UNCLEAR_SPACE.search(x) else x.split(" ")) if x else [] for x in texts]
        table, earlier = self.words, self.earlier
        new = list({w for words in split for w in words if w not in table})
        table.update((w, earlier[w]) for w in new if w in earlier)
        unknown = [w for w in new if w not in earlier]
        table.update(zip(unknown, self.align(unknown), strict=True))
        out = []
        for words in split:
            found = list(map(table.__getitem__, words))
            if found and None not in found:
                a, b, groups, links = zip(*found, strict=True)
                out.append((sum(a), sum(b), ";".join(groups), b"".join(links)))
            else:
                out.append((0, 0, "", b""))
        for w in new:
            if len(w) > LONG_WORD:
                del table[w]
        if len(table) > WORDS_KEPT:  # words in use come back from the earlier table
            self.words, self.earlier = {}, table
        return out


def _by_group(names: list[str], groups: list[int]) -> list[str]:
    """Ids with commas between them, one string per group."""
    out, last = [], None
    for name, group in zip(names, groups, strict=True):
        if group == last:
            out[-1] += "," + name
        else:
            out.append(name)
        last = group
    return out


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str, ends_only: bool) -> Aligner:
    """The worker's aligner; its word table lives as long as the worker."""
    return Aligner(path_a, path_b, ends_only)


ALIGNED = pa.schema(
    [
        *[(c, pa.int64()) for c in ("slice", "doc_id", "n_a", "n_b", "n_groups", "n_links")],
        ("groups_sha256", pa.string()),
        ("links", pa.binary()),
        ("pairs", pa.list_(pa.int64())),
        ("times", pa.list_(pa.int64())),
    ]
)
ALIGNED_SQL = "slice long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, pairs array<long>, times array<long>"


def _align(path_a: str, path_b: str, ends_only: bool):
    """Rows of texts, whose links are places in the list of pairs that follows them as a row of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = aligner(path_a, path_b, ends_only), TaskContext.get().partitionId() << 32
        for batch in batches:
            docs, texts = batch["doc_id"].to_pylist(), [x.as_py() for x in batch["text"]]
            ends = np.cumsum([len(x) for x in texts]) // SLICE_CHARS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                if not len(part):
                    continue
                found = own.texts([texts[k] for k in part])
                links = np.frombuffer(b"".join(x[3] for x in found), "<i8")
                pairs, places, times = np.unique(links, return_inverse=True, return_counts=True)
                sizes = [len(x[3]) // 8 for x in found]
                places = np.split(places.astype("<u4"), np.cumsum(sizes)[:-1])
                rows = [
                    (number, docs[k], a, b, groups.count("|"), n, hashlib.sha256(groups.encode()).hexdigest() if groups else "", p.tobytes(), None, None)
                    for k, (a, b, groups, _), n, p in zip(part, found, sizes, places, strict=True)
                ]
                rows.append((number, *[None] * 7, pairs, times))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), ALIGNED.types, strict=True)], schema=ALIGNED)
                number += 1

    return run


def _sum_up(texts: pa.Table, totals: pa.Table) -> pa.Table:
    """Sums over the links of each text of one slice, from the totals of the slice's pairs."""
    place = totals["place"].to_numpy()
    count, best = np.zeros((2, place.max(initial=-1) + 1), np.int64)
    count[place], best[place] = totals["count"].to_numpy(), totals["best"].to_numpy()
    links = [np.frombuffer(x.as_py(), "<u4") for x in texts["links"]]
    out = texts.drop(["slice", "links"])
    for name, value in (("n_best", best), ("count_sum", count)):
        out = out.append_column(name, pa.array([int(value[x].sum()) for x in links], pa.int64()))
    return out


def align_tokens(documents: DataFrame, path_a: str, path_b: str, ends_only: bool = False) -> DataFrame:
    """Align the tokens of every text under two tokenizers, and weigh the links by their count in all texts.

    ``path_a`` is a byte-level file of the tokenizers library, ``path_b`` a
    sentencepiece model; each text is read with a space before it and without
    special tokens. ``ends_only`` links only tokens that end together instead of
    all that overlap. Returns ``doc_id``, the numbers of tokens, groups and links,
    ``groups_sha256`` of the ids by group (``a1,a2|b1;a3|b2,b3``), ``n_best`` links
    whose pair is the most frequent one of its id on side B, and ``count_sum``,
    the counts of all its links' pairs.

    Null and empty texts, and those that either tokenizer doesn't give back
    byte for byte, have no tokens: zeros and an empty ``groups_sha256``. Repeated
    rows are aligned, and counted, one by one. Other columns are ignored.
    """
    folder = run_folder(documents.sparkSession, "alignment")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(_align(path_a, path_b, ends_only), ALIGNED_SQL).write.parquet(folder)
    pairs, rows = (documents.sparkSession.read.parquet(folder).where(f"pairs is {kind}") for kind in ("not null", "null"))
    pairs = pairs.select("slice", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "met"))
    pairs = pairs.select("slice", "place", "met.pairs", "met.times")
    totals = pairs.groupBy("pairs").agg(F.sum("times").alias("count"))
    b = F.col("pairs").bitwiseAND((1 << 32) - 1).alias("b")
    highest = totals.groupBy(b).agg(F.max("count").alias("highest"))  # at most one row per id of the vocabulary
    totals = totals.select("pairs", b, "count").join(F.broadcast(highest), "b").select("pairs", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    back = pairs.join(totals, "pairs").select("slice", "place", "count", "best")
    kinds = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return rows.drop("pairs", "times").groupBy("slice").cogroup(back.groupBy("slice")).applyInArrow(_sum_up, kinds)
