"""Best-fit packing of tokenised texts into sequences of fixed length.

Minimum bin slack: each sequence starts with the longest piece left, and a
subset-sum table, kept as the bits of one integer, finds the fullest combination
of the remaining lengths for the rest of it. Pieces of equal length are
interchangeable, so the plan needs only the number of pieces per length: a table
of at most ``length`` rows, whatever the size of the corpus. A combination is
repeated as long as its lengths last. Spark then numbers the pieces of each
length and gives every number its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.tokens import ID, encoder
from blotter.session import run_folder

SEQUENCE_LENGTH = 2048
#: Pieces that one task numbers at a time.
NUMBERED_TOGETHER = 200_000
#: Bytes of ids that a task returns at a time, unless one text has more, which bound its memory.
SENT_BYTES = 4_000_000
PIECES_SQL = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(n_ids: int, length: int) -> list[tuple[int, int]]:
    """(start, end) of the pieces of a text: all of full length but the first."""
    first = (n_ids - 1) % length + 1
    ends = range(first, n_ids + 1, length)
    return [(max(0, end - length) if end > first else 0, end) for end in ends]


def token_pieces(documents: DataFrame, path: str, length: int = SEQUENCE_LENGTH, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Encode every text, add ``end_id`` and cut what is longer than ``length``."""

    def pieces(docs: list[int | None], found: list[bytes]) -> pa.RecordBatch:
        rows = [(d, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for d, ids in zip(docs, found, strict=True) for k, (a, b) in enumerate(cut(len(ids) // 4, length))]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        if with_ids:
            ends = np.cumsum([0, *(row[3] for row in rows)])
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4"))))
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], ID).tobytes()
        for batch in batches:
            docs, found, size = [], [], 0
            for doc_id, ids in zip(batch["doc_id"], encoder(path).encode(x.as_py() for x in batch["text"]), strict=True):
                docs.append(doc_id.as_py())
                found.append(ids + end)
                size += len(found[-1])
                if size >= SENT_BYTES:
                    yield pieces(docs, found)
                    docs, found, size = [], [], 0
            if docs:
                yield pieces(docs, found)

    return documents.select("doc_id", "text").mapInArrow(run, PIECES_SQL + ", ids array<int>" * with_ids)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths that fill ``room`` best: how many of each."""
    reach, mask, steps = 1, (2 << room) - 1, []
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left, k = min(counts[size], room // size), 1
        while left:  # 1, 2, 4, ... copies together stand for any number of them
            k = min(k, left)
            steps.append((size, k, reach))
            reach |= reach << k * size & mask
            left, k = left - k, k * 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {}
    for size, k, before in reversed(steps):
        if not before >> total & 1:
            used[size] = used.get(size, 0) + k
            total -= k * size
    return used


def plan_sequences(counts: dict[int, int], length: int) -> np.ndarray:
    """Runs of equally placed pieces: size, first number, pieces per sequence, first sequence, offset."""
    left, taken = {s: n for s, n in counts.items() if n}, dict.fromkeys(counts, 0)
    runs, sequence = [], 0
    while left:
        longest = max(left)
        rest = {s: n - (s == longest) for s, n in left.items() if n > (s == longest)}
        used = fullest(rest, length - longest)
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(left[s] // k for s, k in used.items()), 0
        for size, k in used.items():
            runs.append((size, taken[size], k, sequence, offset))
            offset += k * size
            taken[size] += k * times
            left[size] -= k * times
            if not left[size]:
                del left[size]
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def place(runs: np.ndarray):
    """Look up the sequence and offset of pieces by their length and number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            size, number = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "number"))
            _, first, each, sequence, offset = runs[np.searchsorted(starts, size << 48 | number, "right") - 1].T
            nth = number - first
            columns = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(sequence + nth // each), pa.array(offset + nth % each * size)],
                [*columns, "sequence_id", "offset"],
            )

    return run


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of at most ``length`` tokens."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `length` rows
    parts = 1 + sum(counts.values()) // NUMBERED_TOGETHER
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (
        dealt.withColumn("nth", F.row_number().over(within) - 1)
        .join(firsts, ["length", "part"])
        .select(*pieces.columns, (F.col("first") + F.col("nth")).alias("number"))
    )
    schema = ", ".join(f"{c} {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return numbered.mapInArrow(place(plan_sequences(counts, length)), schema)


def pack_documents(documents: DataFrame, path: str, length: int = SEQUENCE_LENGTH, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pack all texts into as few sequences of at most ``length`` tokens as the method finds.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`` and, if asked for, the ``ids`` themselves. A null or
    empty text is the end id alone. Repeated rows are packed as often as they
    occur; other columns are ignored; no documents give no rows.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "packing")
    pieces = token_pieces(documents, path, length, end_id, with_ids)
    if not with_ids:
        pieces.write.parquet(folder)
        return pack_pieces(spark.read.parquet(folder), length)
    # Ids are large and take no part in the plan: they stay behind and join the places by a row number, which storing makes last.
    pieces.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    placed = pack_pieces(stored.drop("ids"), length).join(stored.select("row", "ids"), "row")
    return placed.select(*pieces.columns, "sequence_id", "offset")
