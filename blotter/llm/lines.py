"""Remove lines that repeat, also with small changes, across documents.

Lines are compared as their words in lower case, without punctuation. Equal
lines are counted as one first. Each distinct line then gets a SimHash in blocks.
A SimHash over all words changes in every block when one word of ten changes, so
each block sums up only three word pairs of the line, drawn by their smallest
hashes: a changed word leaves most blocks as they are, and lines that share most
pairs agree in at least one whole block. In short lines one other word changes a
large part of the pairs, so these also get blocks of what is left without any one
or two words. Lines that agree in a block are candidates. Their edit similarity
decides, and of each connected group of lines the earliest occurrence stays.

Blocks travel packed, many to a row. Lines of one block are first compared with the
first of them, and then, if they are not yet in one group with it, with their neighbour
in an order that differs from block to block. That joins most copies at little cost.
Where a block still holds several groups, all its lines of different groups are
compared inside the tasks, which return only links: marks of their letter pairs, which
few edits cannot change much, rule out most pairs without a look at the texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.edits import allowed_edits, within
from blotter.llm.graph import components
from blotter.llm.hashing import mix, powers, slices, word_hashes
from blotter.session import run_folder

SIMILARITY = 0.9
#: Lines that share two thirds of their word pairs, as with one word in ten replaced, agree in no block in 0.4 % of cases.
BLOCKS, PAIRS = 16, 3
BLOCK_BYTES = 5
#: Up to so many words, lines meet whichever one or two words differ.
SHORT = 12
#: Blocks that one row packs at most, and blocks per meeting place, which bound the memory of a task.
PACKED, PLACE_BLOCKS = 2_000_000, 2_000_000
#: Numbers of 64 marks that stand for the letter pairs of a line.
MARKS = 8
#: Lines of a crowded block that are compared with as many others at a time, about, and pairs whose edits are counted at once.
SHARE, AT_ONCE = 1000, 200_000
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]")


def simhash_blocks(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The SimHash blocks of every line; no line may be empty.

    The last word of a line pairs with its first. Each bit of a block is the one
    that most of its three pairs have in their hashes.
    """
    after = np.arange(1, len(words) + 1)
    after[first[1:] - 1] = first[:-1]
    pairs = (mix(words + mix(words[after])) >> np.uint64(32)).astype(np.uint32)
    seeds = mix(np.arange(1, BLOCKS * PAIRS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    drawn = [mix(np.minimum.reduceat(pairs * seed, first[:-1]).astype(np.uint64) + np.uint64(seed) * np.uint64(1 << 32)) for seed in seeds]
    return np.stack([(a & b) | (a & c) | (b & c) for a, b, c in zip(*(drawn[k::PAIRS] for k in range(PAIRS)), strict=True)], 1)


def short_blocks(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of all words and of all but one or two, for short lines: the line and the block."""
    sizes, weights = np.diff(first), powers(mix(np.array([4], np.uint64))[0] | np.uint64(1), SHORT + 1)[1:]
    lines, blocks = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for n in range(2, SHORT + 1):
        own = np.flatnonzero(sizes == n)
        whole = words[first[own][:, None] + np.arange(n)]
        gone = [(), *(g for size in (1, 2) if n - size > size for g in combinations(range(n), size))]
        for rest in (np.delete(whole, g, axis=1) for g in map(list, gone)):
            lines.append(own)
            blocks.append(mix((rest * weights[: rest.shape[1]]).sum(1, dtype=np.uint64)))
    return np.concatenate(lines), np.concatenate(blocks)


def meeting_blocks(words: np.ndarray, first: np.ndarray) -> list[bytes]:
    """All blocks of every line, one after another."""
    short, rest = short_blocks(words, first)
    blocks = simhash_blocks(words, first)
    line = np.r_[np.repeat(np.arange(len(blocks)), BLOCKS), short]
    order = np.argsort(line, kind="stable")
    data = np.r_[blocks.ravel(), rest][order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :BLOCK_BYTES].tobytes()
    ends = (np.searchsorted(line[order], np.arange(len(first))) * BLOCK_BYTES).tolist()
    return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def line_keys(words: np.ndarray, first: np.ndarray) -> list[bytes]:
    """128 bits that stand for the word sequence of each line."""
    sides = []
    for k in (1, 2):
        weights = powers(mix(np.array([k], np.uint64))[0] | np.uint64(1), int(np.diff(first).max(initial=0)))
        place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
        sides.append(mix(np.add.reduceat(mix(words + np.uint64(k)) * weights[place], first[:-1])))
    return [x.tobytes() for x in np.stack(sides, 1)]


def _lines(least_bytes: int, blocks: bool):
    """Every line with its key and, if wanted, its blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, done = list(zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(), strict=True)), 0
            for part in slices(x.as_py() for x in batch["text"]):
                rows = [(*d, k, line) for d, text in zip(docs[done:], part, strict=False) for k, line in enumerate(text.split(b"\n")) if len(line) >= least_bytes and WORD.search(line)]
                done += len(part)
                if rows:
                    doc, version, number, texts = zip(*rows, strict=True)
                    words, first = word_hashes(list(texts), marks=False)
                    columns = [pa.array(doc, pa.int64()), pa.array(version, pa.int64()), pa.array(number, pa.int32()), pa.array(line_keys(words, first))]
                    columns += [pa.array(meeting_blocks(words, first))] if blocks else []
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "line_no", "key", "blocks"][: len(columns)])

    return run


def _planes(x: np.ndarray) -> bytes:
    """Numbers as planes of bytes, in which small differences compress well."""
    return pa.compress(np.diff(x, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _from_planes(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i8").ravel())


def _send(places: int):
    """The blocks of all lines, with the lines, packed for the places that the blocks name."""

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        line = np.concatenate([b["line"].to_numpy() for b in held])
        texts = [x for b in held for x in b["blocks"].to_pylist()]
        counts = np.array([len(x) for x in texts]) // BLOCK_BYTES
        wide = np.zeros((counts.sum(), 8), np.uint8)
        wide[:, :BLOCK_BYTES] = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, BLOCK_BYTES)
        # The place of a block tells its kind, but all extra blocks of short lines are of one kind.
        wide[:, BLOCK_BYTES] = np.minimum(np.arange(len(wide)) - np.repeat(np.cumsum(counts) - counts, counts), BLOCKS)
        block, line = mix(wide.view("<u8").ravel()), np.repeat(line, counts)
        place = (block % np.uint64(places)).astype(np.int64)
        by = np.argsort(place, kind="stable")
        place, line, block = place[by], line[by], (block[by] >> np.uint64(32)).astype("<u4")
        cuts = np.flatnonzero(np.diff(place, prepend=-1, append=-1)).tolist()
        rows = [(int(place[a]), b - a, _planes(line[a:b]), block[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["place", "n", "lines", "blocks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch["blocks"].nbytes // BLOCK_BYTES
            if size >= PACKED:
                yield packed(held)
                held, size = [], 0
        if sum(b.num_rows for b in held):
            yield packed(held)

    return run


def _candidates(block: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of lines that agree in a block, whether with its first line, the block, and where first lines stand.

    Every line of a block is in a pair with its first line, so these pairs also tell what a block holds.
    """
    by = np.lexsort((line, block))
    new = np.r_[True, np.diff(block[by]) != 0]
    heads = by[new]
    met = by[~new | np.r_[~new[1:], False]]
    block, line = block[met], line[met]
    new = np.r_[True, np.diff(block) != 0][: len(block)]
    first = line[np.maximum.accumulate(np.where(new, np.arange(len(block)), 0))]
    around = np.lexsort((mix(line.astype(np.uint64) ^ mix(block.astype(np.uint64))), block))
    same = np.diff(block[around]) == 0
    a = np.r_[first, line[around][:-1][same]]
    b = np.r_[line, line[around][1:][same]]
    led = np.r_[np.ones(len(line), bool), np.zeros(same.sum(), bool)]
    shared = np.r_[block, block[around][1:][same]]
    return np.minimum(a, b)[a != b], np.maximum(a, b)[a != b], led[a != b], shared[a != b], heads


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates of all places of a partition, in whose order rows come.

    Of a crowded place only the first line of each block stays in memory.
    """
    here, blocks, lines, size = None, [], [], 0

    def found() -> pa.RecordBatch:
        block, line = np.concatenate(blocks), np.concatenate(lines)
        a, b, led, shared, heads = _candidates(block, line)
        blocks[:], lines[:] = [block[heads]], [line[heads]]
        shared = (here << 32) + shared.astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(led), pa.array(shared)], ["a", "b", "led", "block"])

    for batch in batches:
        for row in batch.to_pylist():
            if blocks and (row["place"] != here or size >= PLACE_BLOCKS):
                yield found()
                size = 0
                if row["place"] != here:
                    blocks, lines = [], []
            here = row["place"]
            blocks.append(np.frombuffer(row["blocks"], "<u4"))
            lines.append(_from_planes(row["lines"], row["n"]))
            size += row["n"]
    if blocks:
        yield found()


def letter_marks(text: str) -> np.ndarray:
    """Marks for the letter pairs that a text holds; one edit changes four of them at most."""
    letters = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    marks = np.zeros(64 * MARKS, bool)
    marks[mix(letters[:-1] << np.uint64(32) | letters[1:]) % np.uint64(len(marks))] = True
    return np.packbits(marks).view("<i8")


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = pa.array([letter_marks(x.as_py()).tobytes() for x in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["line"], batch["text"], marks], ["line", "text", "marks"])


def _alike(similarity: float):
    """The pairs whose texts are alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n = batch["text_a"].to_pylist() + batch["text_b"].to_pylist(), np.arange(batch.num_rows)
            sizes = np.array([len(x) for x in texts], np.int64)
            allowed = allowed_edits(np.maximum(sizes[: len(n)], sizes[len(n) :]), similarity)
            yield batch.select(["a", "b"]).filter(pa.array(within(texts, n, n + len(n), allowed)))

    return run


def _met_before(block: int, blocks: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which lines also meet in a block with a lower number, where they are compared instead."""
    line, other = np.repeat(np.arange(len(blocks)), [len(x) for x in blocks]), np.concatenate(blocks)
    line, other = line[other < block], other[other < block]
    _, other, times = np.unique(other, return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    line, other = line[times[other] > 1], shared[other[times[other] > 1]]
    met = np.zeros((len(left), len(right)), bool)
    for k in range(0, int(other.max(initial=-1)) + 1, SHARE):
        held, now = np.zeros((len(blocks), SHARE), np.float32), (other >= k) & (other < k + SHARE)
        held[line[now], other[now] - k] = 1
        met |= held[left] @ held[right].T > 0
    return met


def _compare_all(similarity: float):
    """Links between different groups of lines that meet in a block; rows come in order of ``block, low, high``."""

    def compared(rows: pa.RecordBatch) -> pa.RecordBatch:
        places = np.stack([rows[c].to_numpy() for c in ("block", "low", "high")])
        cuts = [0, *(np.flatnonzero((places[:, 1:] != places[:, :-1]).any(0)) + 1).tolist(), rows.num_rows]
        line, group, share = (rows[c].to_numpy() for c in ("line", "group", "share"))
        texts, blocks = rows["text"].to_pylist(), [x.values.to_numpy() for x in rows["blocks"]]
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), "<u8").reshape(-1, MARKS)
        sizes, found, held, n = np.array([len(x) for x in texts]), [], [], 0

        def check() -> None:
            a, b = np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held])
            same = within(texts, a, b, allowed_edits(np.maximum(sizes[a], sizes[b]), similarity))
            found.append(np.stack([a[same], b[same]]))
            held.clear()

        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            block, low, high = places[:, start].tolist()
            left, right = (start + np.flatnonzero(share[start:end] == k) for k in (low, high))
            near = group[left][:, None] != group[right]
            if low == high:
                near &= line[left][:, None] < line[right]
            allowed = allowed_edits(np.maximum(sizes[left][:, None], sizes[right]), similarity)
            near &= np.abs(sizes[left][:, None] - sizes[right]) <= allowed
            changed = np.zeros(near.shape, np.int64)
            for k in range(MARKS):
                changed += np.bitwise_count(marks[left, k][:, None] ^ marks[right, k])
            near &= changed <= 4 * allowed
            if near.any():
                a, b = np.nonzero(near & ~_met_before(block, blocks[start:end], left - start, right - start))
                for k in range(0, len(a), AT_ONCE):
                    held.append((left[a[k : k + AT_ONCE]], right[b[k : k + AT_ONCE]]))
                    n += len(held[-1][0])
                    if n >= AT_ONCE:
                        check()
                        n = 0
        if held:
            check()
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], 1)
        # One link between two groups joins them.
        _, once = np.unique(np.sort(np.stack([group[a], group[b]]), 0), axis=1, return_index=True)
        return pa.RecordBatch.from_arrays([pa.array(line[a[once]]), pa.array(line[b[once]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.concat_batches([rest, batch]) if rest else batch
            last = np.ones(rows.num_rows, bool)
            for c in ("block", "low", "high"):
                last &= rows[c].to_numpy() == rows[c][-1].as_py()
            first = int(last.argmax())
            if first:
                yield compared(rows.slice(0, first))
            rest = rows.slice(first)
        if rest:
            yield compared(rest)

    return run


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose lines are not in one group."""
    for k in "ab":
        group = groups.select(F.col("node").alias(k), F.col("component").alias(f"group_{k}"))
        pairs = pairs.join(group, k, "left").withColumn(f"group_{k}", F.coalesce(f"group_{k}", k))
    return pairs.where("group_a != group_b").select("a", "b")


def _others(met: DataFrame, apart: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links between lines that agree in a block and are in different groups.

    ``apart`` holds the pairs with first lines whose groups differ. Blocks that hold the same lines count as one.
    """
    led = met.where("led").select("a", "b", "block")
    mixed = led.join(apart, ["a", "b"], "left_semi").select("block").distinct()
    held = led.join(mixed, "block").select("block", F.explode(F.array("a", "b")).alias("line")).distinct()
    sets = held.groupBy("block").agg(F.count("line").alias("n"), F.bit_xor(F.xxhash64("line")).alias("all"))
    held = held.join(sets.where("n > 2").dropDuplicates(["n", "all"]).select("block", "n"), "block")
    held = held.groupBy("line").agg(F.collect_list(F.struct("block", "n")).alias("held"))
    marked = texts.join(held, "line", "left_semi").mapInArrow(_marked, "line long, text string, marks binary")
    held = held.join(marked, "line")
    held = held.join(groups.select(F.col("node").alias("line"), "component"), "line", "left")
    lines = held.select("line", F.coalesce("component", "line").alias("group"), "text", "marks", F.col("held.block").alias("blocks"), F.inline("held"))
    # A crowded block is dealt to several tasks: each compares two shares of its lines, or one with itself.
    shares = F.floor(F.col("n") / SHARE) + 1
    lines = lines.withColumn("share", F.pmod(F.xxhash64("line"), shares)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
    lines = lines.withColumn("low", F.least("share", "other")).withColumn("high", F.greatest("share", "other")).drop("other", "n")
    place = ["block", "low", "high"]
    # A named number keeps Spark from merging partitions of few bytes, which can hold many comparisons.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(tasks, *place).sortWithinPartitions(*place).mapInArrow(_compare_all(similarity), "a long, b long")


def _from_lines(use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of the lines of ``text``, which are split once and not again for every line."""
    return F.transform(F.array(F.split("text", "\n")), use)[0]


def _version() -> Column:
    """Tells texts with the same ``doc_id`` apart."""
    return F.xxhash64("text")


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY, least_bytes: int = 1) -> DataFrame:
    """Numbers, from 0, of the lines to remove from each document: ``doc_id, version, repeated``.

    Only documents that lose lines are returned; ``version`` tells texts with the
    same ``doc_id`` apart. Null and empty texts lose nothing, nor do lines
    without letters or digits and those under ``least_bytes`` bytes. Rows with
    the same ``doc_id`` and text count as one document. Other columns are ignored.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "lines")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    given = documents.select("doc_id", _version().alias("version"), "text")
    columns = "doc_id long, version long, line_no int, key binary"
    lines = given.mapInArrow(_lines(least_bytes, blocks=True), f"{columns}, blocks binary")
    earliest = F.min(F.struct("doc_id", "version", "line_no")).alias("first")
    distinct = lines.groupBy("key").agg(earliest, F.count("key").alias("times"), F.first("blocks").alias("blocks"))
    # Lines travel in many copies, so each gets a short number; storing it makes it last.
    distinct = stored(distinct.withColumn("line", F.monotonically_increasing_id()), "distinct")
    places = 1 + int(distinct.agg(F.sum(F.length("blocks"))).first()[0] or 0) // BLOCK_BYTES // PLACE_BLOCKS
    sent = distinct.select("line", "blocks").mapInArrow(_send(places), "place long, n long, lines binary, blocks binary")
    met = stored(sent.repartition("place").sortWithinPartitions("place").mapInArrow(_meet, "a long, b long, led boolean, block long"), "met")
    pairs = stored(met.groupBy("a", "b").agg(F.max("led").alias("led")), "pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(distinct, "line")
    wanted = wanted.groupBy("first.doc_id", "first.version").agg(F.collect_list(F.struct("line", "first.line_no")).alias("wanted"))
    pick = _from_lines(lambda own: F.transform("wanted", lambda w: F.struct(w["line"].alias("line"), F.get(own, w["line_no"]).alias("text"))))
    plain = F.trim(F.regexp_replace(F.lower("text"), r"\s+", " "))
    own = given["doc_id"].eqNullSafe(wanted["doc_id"]) & (given["version"] == wanted["version"])
    texts = given.join(wanted, own).select(F.inline(pick))
    texts = stored(texts.groupBy("line").agg(F.min(plain).alias("text")), "texts")
    side = lambda k: texts.select(F.col("line").alias(k), F.col("text").alias(f"text_{k}"))

    def alike(pairs: DataFrame) -> DataFrame:
        both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
        return both.mapInArrow(_alike(similarity), "a long, b long")

    links = stored(alike(pairs.where("led")), "led_links")
    grouped = stored(components(links), "grouped")
    links = stored(links.unionByName(alike(_apart(pairs.where("not led"), grouped))), "links")
    grouped = stored(components(links), "regrouped")
    more = stored(_others(met, _apart(pairs.where("led"), grouped), grouped, texts, similarity), "more_links")
    if not more.isEmpty():
        grouped = components(links.unionByName(more))

    groups = distinct.join(grouped, F.col("line") == F.col("node"), "left").withColumn("group", F.coalesce("component", "line"))
    stays = groups.groupBy("group").agg(F.min("first").alias("stays"), F.sum("times").alias("all")).where("all > 1")
    losing = groups.select("key", "group").join(stays, "group").select("key", "stays")
    # Keys are quick to compute again, while stored lines take as much room as the texts.
    lines = given.mapInArrow(_lines(least_bytes, blocks=False), columns)
    gone = lines.join(losing, "key").where(~F.struct("doc_id", "version", "line_no").eqNullSafe(F.col("stays")))
    return stored(gone.groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("repeated")), "repeated")


def drop_lines(documents: DataFrame, repeated: DataFrame, count: str | None = None) -> DataFrame:
    """The documents, with all their columns, without their repeated lines.

    The number of lines removed from each follows in the column ``count``, if given.
    """
    gone = repeated.select(F.col("doc_id").alias("__doc"), F.col("version").alias("__version"), F.col("repeated").alias("__gone"))
    joined = documents.join(gone, documents["doc_id"].eqNullSafe(gone["__doc"]) & (_version() == gone["__version"]), "left")
    rest = lambda own: F.array_except(F.sequence(F.lit(0), F.size(own) - 1), F.col("__gone"))
    kept = _from_lines(lambda own: F.array_join(F.transform(rest(own), lambda k: F.get(own, k)), "\n"))
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(kept)
    columns = [text.alias(c) if c == "text" else documents[c] for c in documents.columns]
    return joined.select(*columns, *([F.coalesce(F.size("__gone"), F.lit(0)).alias(count)] if count else []))
