"""Remove passages that an earlier document already holds, byte by byte.

Two equal strings of 50 bytes hold the same 24-byte groups, so the lowest group
hash inside a string tells where to look for its equals. Neighbouring strings
mostly share it. First only the hashes meet, which tells each document those that
another one has as well; few strings are left, and these travel with the text
under them. Where they meet, suffix sorting finds the equal ones: multikey quicksort orders them by
eight bytes at a time down to a shallow depth, and those that still agree are put
in order by blind tries, in which one comparison with a leader shows where each
string branches off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.hashing import mix, slices
from blotter.session import run_folder

LENGTH = 50
GROUP = 24
#: Bytes ordered by multikey quicksort before blind tries take over.
SHALLOW = 16
#: Text per meeting place, which bounds the memory of a task.
PLACE_BYTES = 8_000_000
#: Strings that travel together at most.
RUN = 1000


def lowest_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The lowest hash of 24 neighbouring bytes inside the string that starts at each byte."""
    two = data[:-1].astype(np.uint64) | data[1:].astype(np.uint64) << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    low = mix(eight[:-16] ^ mix(eight[8:-8] ^ mix(eight[16:])))
    width, span = length - GROUP + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[: len(low) - (width - span)], low[width - span :])


def runs(texts: list[bytes], length: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, and runs of strings with one lowest hash: hash, text, first string, strings."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = b"".join(texts)
    if len(data) < length:
        return data, *(np.zeros(0, np.int64) for _ in range(4))
    low = lowest_hashes(np.frombuffer(data, np.uint8), length)
    begin = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), np.maximum(0, sizes - length + 1))
    first = np.cumsum(np.maximum(0, sizes - length + 1)) - np.maximum(0, sizes - length + 1)
    at = np.arange(len(text)) - first[text] + begin[text]  # strings never cross texts
    value = low[at]
    new = np.r_[True, (value[1:] != value[:-1]) | (text[1:] != text[:-1])][: len(at)]
    start = np.flatnonzero(new)
    count = np.diff(np.r_[start, len(at)])
    parts = -(-count // RUN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, count = np.repeat(start, parts) + nth * RUN, np.minimum(RUN, np.repeat(count, parts) - nth * RUN)
    return data, value[start], text[start], at[start], count


def sort_strings(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings of ``length`` bytes that start at ``at``; equal ones get the same number.

    Returns the order and, along it, the number of each string's group of equals.
    """
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    order, group = np.arange(len(at)), np.zeros(len(at), np.int64)

    def split(rows: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Order tied rows by their key, and tell which of them start a new group."""
        by = np.lexsort((key, group[rows]))
        order[rows] = order[rows][by]
        key, own = key[by], group[rows]
        return np.r_[True, (own[1:] != own[:-1]) | (key[1:] != key[:-1])], by

    def tied(rows: np.ndarray) -> np.ndarray:
        same = group[rows][1:] == group[rows][:-1]
        return rows[np.r_[False, same] | np.r_[same, False]] if len(rows) else rows

    rows = tied(order.copy())
    for depth in range(0, SHALLOW, 8):
        if len(rows):
            new, _ = split(rows, words[at[order[rows]] + depth].astype(np.uint64))
            group[rows] = rows[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
            rows = tied(rows)
    while len(rows):
        own = group[rows]
        leader = np.maximum.accumulate(np.where(np.r_[True, own[1:] != own[:-1]], np.arange(len(rows)), 0))
        here = at[order[rows]]
        branch = np.full(len(rows), 1 << 20, np.int64)  # where equals stand, between lower and higher strings
        open_ = np.arange(len(rows))
        for depth in [*range(SHALLOW, length - 8, 8), length - 8]:
            mine, theirs = (words[here[x] + depth].astype(np.uint64) for x in (open_, leader[open_]))
            differ = np.flatnonzero(mine != theirs)
            if len(differ):
                x, a, b = open_[differ], mine[differ], theirs[differ]
                byte = ((a ^ b).astype(">u8").view(np.uint8).reshape(-1, 8) != 0).argmax(1)
                sign = a.astype(">u8").view(np.uint8).reshape(-1, 8)[np.arange(len(x)), byte].astype(np.int64)
                place = (depth + byte) * 256
                branch[x] = np.where(a < b, place + sign, (1 << 21) - place + sign)
                open_ = np.delete(open_, differ)
        new, by = split(rows, branch)
        group[rows] = rows[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
        rows = tied(rows[branch[by] != 1 << 20])
    return order, group


def _deal(value: np.ndarray, places: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """A short form of each hash, and the runs that go to each meeting place."""
    spread = mix(value.astype(np.uint64))
    place = (spread % np.uint64(places)).astype(np.int64)
    by = np.argsort(place, kind="stable")
    cuts = np.flatnonzero(np.diff(place[by], prepend=-1, append=-1)).tolist()
    return (spread >> np.uint64(32)).astype("<u4"), [(int(place[by[a]]), by[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _table(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds.values())), list(kinds))


def _announce(places: int, length: int):
    """The short hashes of all strings, with their documents, to the places that they name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch["doc_id"].to_numpy(), 0
            for part in slices(x.as_py() for x in batch["text"]):
                _, value, text, _, _ = runs(part, length)
                (short, dealt), doc = _deal(value, places), ids[done:][text]
                rows = [(place, len(own), pa.compress(doc[own].tobytes() + short[own].tobytes(), "zstd", asbytes=True)) for place, own in dealt]
                done += len(part)
                yield _table(rows, {"place": pa.int64(), "runs": pa.int64(), "hashes": pa.binary()})

    return run


def _shared(rows: pa.Table) -> pa.Table:
    """The hashes of one place that several documents have, for each of these documents."""
    docs, hashes = [], []
    for r in rows.to_pylist():
        data = pa.decompress(r["hashes"], 12 * r["runs"], "zstd", asbytes=True)
        docs.append(np.frombuffer(data, np.int64, r["runs"]))
        hashes.append(np.frombuffer(data, "<u4", offset=8 * r["runs"]))
    doc, short = np.concatenate(docs), np.concatenate(hashes)
    by = np.lexsort((doc, short))
    doc, short = doc[by], short[by]
    edge = np.flatnonzero(np.r_[True, short[1:] != short[:-1]])
    last = np.r_[edge[1:], len(doc)] - 1
    again = np.r_[False, (short[1:] == short[:-1]) & (doc[1:] == doc[:-1])]
    met = np.repeat(doc[edge] < doc[last], last - edge + 1) & ~again
    doc, short = doc[met], short[met]
    by = np.argsort(doc, kind="stable")
    doc, data = doc[by], short[by].tobytes()
    edge = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]][: len(doc)])
    ends = np.r_[edge[1:], len(doc)].tolist()
    packed = [data[4 * a : 4 * b] for a, b in zip(edge.tolist(), ends, strict=False)]
    return pa.table([pa.array(doc[edge], pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "hashes"])


def _send(places: int, length: int):
    """Each run of strings whose hash other documents have, with its text, to the place that the hash names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch["doc_id"].to_numpy(), 0
            for part in slices(x.as_py() for x in batch["text"]):
                data, *found = runs(part, length)
                known = [np.frombuffer(b"".join(h), "<u4") for h in batch["hashes"].slice(done, len(part)).to_pylist()]
                known = np.concatenate([k.astype(np.int64) | i << 32 for i, k in enumerate(known)])
                met = np.isin(_deal(found[0], places)[0].astype(np.int64) | found[1].astype(np.int64) << 32, known)
                value, text, at, count = (x[met] for x in found)
                begin = np.cumsum([0] + [len(t) for t in part])
                rows = []
                for place, own in _deal(value, places)[1]:
                    under = b"".join([data[s:e] for s, e in zip(at[own].tolist(), (at[own] + count[own] + length - 1).tolist(), strict=True)])
                    head = [value[own], ids[done:][text[own]], at[own] - begin[text[own]], count[own].astype(np.int64)]
                    packed = [pa.compress(x, "zstd", asbytes=True) for x in (b"".join(h.tobytes() for h in head), under)]
                    rows.append((place, len(own), len(under), *packed))
                done += len(part)
                yield _table(rows, {"place": pa.int64(), "runs": pa.int64(), "size": pa.int64(), "head": pa.binary(), "under": pa.binary()})

    return run


def _meet(length: int):
    """Strings of one place that also start in a document with a smaller id, one range per row."""

    def run(rows: pa.Table) -> pa.Table:
        heads, texts = [], []
        for r in rows.to_pylist():
            heads.append(np.frombuffer(pa.decompress(r["head"], 32 * r["runs"], "zstd", asbytes=True), np.int64).reshape(4, -1))
            texts.append(pa.decompress(r["under"], r["size"], "zstd", asbytes=True))
        value, doc, start, count = np.concatenate(heads, axis=1)
        data = np.frombuffer(b"".join(texts), np.uint8)
        under = np.cumsum(count + length - 1) - (count + length - 1)
        by = np.argsort(value, kind="stable")
        edge = np.flatnonzero(np.r_[True, np.diff(value[by]) != 0])
        low, high = np.minimum.reduceat(doc[by], edge), np.maximum.reduceat(doc[by], edge)
        own = np.sort(by[np.repeat(low < high, np.diff(np.r_[edge, len(by)]))])  # runs whose hash more documents have
        run_of = np.repeat(own, count[own])
        nth = np.arange(len(run_of)) - np.repeat(np.cumsum(count[own]) - count[own], count[own])
        gone = np.zeros(len(run_of), bool)
        if len(run_of):
            order, group = sort_strings(data, under[run_of] + nth, length)
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            docs = doc[run_of][order]
            gone[order] = docs > np.repeat(np.minimum.reduceat(docs, first), np.diff(np.r_[first, len(docs)]))
        place = np.flatnonzero(gone)
        begins = start[run_of[place]] + nth[place]
        new = np.r_[True, (np.diff(run_of[place]) != 0) | (np.diff(begins) != 1)][: len(place)]
        at = np.flatnonzero(new)
        last = np.r_[at[1:], len(place)] - 1 if len(at) else at
        return pa.table([doc[run_of[place[at]]], begins[at], begins[last] + length], ["doc_id", "begin", "end"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, begins, ends in zip(*(batch[c] for c in ("text", "begins", "ends")), strict=True):
            data = (text.as_py() or "").encode("utf-8")
            parts, at, spans = [], 0, 0
            for a, b in sorted(zip(begins.as_py() or [], ends.as_py() or [], strict=True)):
                if a > at or not spans:
                    parts.append(data[at:a])
                    spans += 1
                at = max(at, b)
            parts.append(data[at:])
            kept = b"".join(parts)
            out.append((len(data), len(data) - len(kept), spans, kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = list(map(pa.array, zip(*out, strict=True), kinds)) if out else [pa.array([], k) for k in kinds]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte under a string of ``length`` bytes that also starts in a document with a smaller id.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: the UTF-8 size, the
    bytes removed, the stretches they form, and the bytes that stay, which may
    start or end inside a character. All texts are judged as they were given.
    Null texts are empty, and texts under ``length`` bytes stay. Of several rows
    with one ``doc_id`` the lowest text counts; rows without an id stay whole.
    Other columns are ignored.

    What is learned about documents is written to the shared folder and read
    again, so Spark knows its size and moves whole texts only where it is large.
    """
    if not length >= GROUP + 8:
        raise ValueError(f"length must be at least {GROUP + 8}")
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "passages")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    given = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    several = stored(given.groupBy("doc_id").count().where("count > 1").select("doc_id"), "several")
    texts = given.join(several, "doc_id", "left_anti").unionByName(
        given.join(several, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    )
    long = texts.where((F.octet_length("text") >= length) & F.col("doc_id").isNotNull())
    sizes = stored(long.select("doc_id", F.sha2("text", 256).alias("key"), F.octet_length("text").cast("long").alias("size")), "sizes")
    firsts = sizes.groupBy("key").agg(F.min("doc_id").alias("first"))
    copies = stored(sizes.join(firsts, "key").where("doc_id != first").select("doc_id", "size"), "copies")  # removed as a whole

    places = 1 + int(sizes.agg(F.sum("size")).first()[0] or 0) // PLACE_BYTES
    own = long.join(copies, "doc_id", "left_anti")
    announced = own.mapInArrow(_announce(places, length), "place long, runs long, hashes binary")
    shared = announced.groupBy("place").applyInArrow(_shared, "doc_id long, hashes binary")
    shared = stored(shared.groupBy("doc_id").agg(F.collect_list("hashes").alias("hashes")), "shared")
    sent = long.join(shared, "doc_id").select("doc_id", "text", "hashes")
    sent = sent.mapInArrow(_send(places, length), "place long, runs long, size long, head binary, under binary")
    met = sent.groupBy("place").applyInArrow(_meet(length), "doc_id long, begin long, end long")
    met = met.groupBy("doc_id").agg(*[F.collect_list(c).alias(f"{c}s") for c in ("begin", "end")])
    whole = copies.select("doc_id", F.array(F.lit(0).cast("long")).alias("begins"), F.array("size").alias("ends"))
    joined = texts.join(stored(met.unionByName(whole), "spans"), "doc_id", "left")
    return joined.select("doc_id", "text", "begins", "ends").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
