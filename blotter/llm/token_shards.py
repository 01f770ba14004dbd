"""Token ids on disk, compressed by a grammar per shard.

Re-Pair: the most frequent pairs of neighbouring ids are replaced by new
symbols, again and again, until pairs stop repeating. A shard stores the rules,
the remaining symbols and the number of ids that each symbol stands for, so any
range of ids can be decoded without the rest. Shards are rows of a Parquet
table: Spark's writers commit them safely, and any store that Spark reads will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.tokens import ID, encoder

#: Ids of a shard, after which the next text starts another.
SHARD_IDS = 2_000_000
#: Rounds of replacement, pairs replaced in each, and how often a pair must occur.
ROUNDS, PAIRS, LEAST = 8, 2048, 8
#: Pairs are counted by hash first; only those in full cells are counted exactly.
CELLS = 1 << 20

SHARDS_SQL = "shard string, nth int, first_doc long, doc_ids array<long>, lengths array<long>, n_ids long, base long, rules binary, spans binary, symbols binary"
SHARDS = pa.schema(
    [("shard", pa.string()), ("nth", pa.int32()), ("first_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("base", pa.int64())]
    + [(c, pa.binary()) for c in ("rules", "spans", "symbols")]
)


def frequent_pairs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs, where they start, and which pair starts there."""
    cell = (symbols[:-1] * np.uint32(2654435761) ^ symbols[1:] * np.uint32(2246822519)) >> np.uint32(12)
    counts = np.bincount(cell, minlength=CELLS)
    enough = counts[counts >= LEAST]
    least = np.partition(enough, -PAIRS)[-PAIRS] if len(enough) > PAIRS else LEAST
    at = np.flatnonzero((counts >= least)[cell])
    pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
    found, which, times = np.unique(pairs, return_inverse=True, return_counts=True)
    keep = times >= LEAST
    number = np.cumsum(keep) - 1
    chosen = keep[which]
    return found[keep], at[chosen], number[which[chosen]]


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """First new symbol, rules (two symbols each), ids per new symbol, and symbols left."""
    symbols, base = ids.astype(np.uint32), int(ids.max(initial=0)) + 1
    rules, spans = np.zeros((0, 2), np.uint32), np.zeros(0, np.int64)
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs, at, which = frequent_pairs(symbols)
        if not len(at):
            break
        start = np.r_[True, np.diff(at) > 1]  # of runs of overlapping pairs, of which every second one is replaced
        free = (at - at[np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))]) % 2 == 0
        at, which = at[free], which[free]
        new = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        width = np.ones(new.shape, np.int64)
        width[new >= base] = spans[new[new >= base] - base]
        symbols[at] = base + len(rules) + which
        symbols = np.delete(symbols, at + 1)
        rules, spans = np.concatenate([rules, new]), np.concatenate([spans, width.sum(1)])
    return base, rules, spans, symbols


def _replace(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    while (new := symbols >= base).any():
        first = np.cumsum(1 + new) - 1 - new
        out = np.empty(len(symbols) + int(new.sum()), np.uint32)
        out[first] = symbols
        pair = rules[symbols[new] - base]
        out[first[new]], out[first[new] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def expand(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for. Rules are expanded once, and their ids copied wherever they are used."""
    inner, spans = rules >= base, np.ones(len(rules), np.int64)
    while True:
        width = np.ones(rules.shape, np.int64)
        width[inner] = spans[rules[inner] - base]
        if (width.sum(1) == spans).all():
            break
        spans = width.sum(1)
    ids = _replace(np.arange(base, base + len(rules), dtype=np.uint32), base, rules)
    new = np.flatnonzero(symbols >= base)
    rule = symbols[new] - base
    size = np.ones(len(symbols), np.int64)
    size[new] = spans[rule]
    first = np.cumsum(size) - size
    out = np.empty(int(size.sum()), np.uint32)
    out[first] = symbols
    nth = np.arange(int(spans[rule].sum()))
    before = np.cumsum(spans[rule]) - spans[rule]
    out[nth + np.repeat(first[new] - before, spans[rule])] = ids[nth + np.repeat((np.cumsum(spans) - spans)[rule] - before, spans[rule])]
    return out


def read_range(shard: dict, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of one shard; only the symbols that cover them are expanded."""
    symbols, spans = np.frombuffer(shard["symbols"], np.uint32), np.frombuffer(shard["spans"], np.int64)
    rules, base = np.frombuffer(shard["rules"], np.uint32).reshape(-1, 2), shard["base"]
    width = np.ones(len(symbols), np.int64)
    new = symbols >= base
    width[new] = spans[symbols[new] - base]
    ends = np.cumsum(width)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    skipped = start - (ends[a - 1] if a else 0)
    return expand(symbols[a:b], base, rules)[skipped : skipped + end - start]


def write_shards(documents: DataFrame, path: str, target: str, end_id: int = 2) -> None:
    """Encode all texts in ascending ``doc_id`` order and write them to ``target``.

    ``end_id`` follows each text; a null or empty text is that id alone.
    Repeated rows are written as often as they occur; other columns are ignored.
    """

    def shard(nth: int, docs: list[int], parts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), ID)
        base, rules, spans, symbols = compress(ids)
        name = f"{TaskContext.get().partitionId():06d}-{nth}"
        row = [name, nth, docs[0], docs, [len(p) // 4 for p in parts], len(ids), base, rules.tobytes(), spans.tobytes(), symbols.tobytes()]
        return pa.RecordBatch.from_pylist([dict(zip(SHARDS.names, row, strict=True))], SHARDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, docs, parts, size, nth = np.array([end_id], ID).tobytes(), [], [], 0, 0
        for batch in batches:
            ids = encoder(path).encode(x.as_py() for x in batch["text"])
            for doc_id, found in zip(batch["doc_id"].to_pylist(), ids, strict=True):
                docs.append(doc_id)
                parts.append(found + end)
                size += len(parts[-1]) // 4
                if size >= SHARD_IDS:
                    yield shard(nth, docs, parts)
                    docs, parts, size, nth = [], [], 0, nth + 1
        if docs:
            yield shard(nth, docs, parts)

    texts = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    texts.mapInArrow(run, SHARDS_SQL).write.parquet(target)


def read_shards(shards: DataFrame) -> DataFrame:
    """Decode stored shards to ``doc_id, start, n_tokens, ids_crc32``, one row per text.

    ``start`` counts the ids of all texts before it; the checksum is that of the
    ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):  # one shard at a time in memory
                row = batch.slice(k, 1).to_pylist()[0]
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = expand(np.frombuffer(row["symbols"], np.uint32), row["base"], np.frombuffer(row["rules"], np.uint32).reshape(-1, 2))
                data = memoryview(ids.astype(ID).tobytes())
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), row["lengths"], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ends)), pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["shard", "doc_id", "within", "n_tokens", "ids_crc32"],
                )

    # One row per shard: its ids before it, in text order.
    order = Window.orderBy(F.asc_nulls_first("first_doc"), "nth").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shards.select("shard", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("first"))
    texts = shards.select("shard", "doc_ids", "lengths", "base", "rules", "symbols").mapInArrow(run, "shard string, doc_id long, within long, n_tokens long, ids_crc32 long")
    return texts.join(firsts, "shard").select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
