"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A text longer than one chunk is cut into chunks that overlap, the chunks are
spread over the cluster and each is encoded on its own. Inside an overlap the
left chunk's token boundaries are those of the whole text, except near its end.
Where a word starts in both encodings, everything after it is encoded alike, so
the count changes over from the left chunk to the right one at that point. A
text for which some overlap holds no such point is encoded again with longer
chunks and overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import encoder
from blotter.session import run_folder

CHUNK_CHARS = 64_000
OVERLAP_CHARS = 1_000
#: Characters at the end of a chunk whose tokens may still change: longer than any special token.
UNSURE_CHARS = 64


def _count_short(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder(path).encode(x.as_py() for x in batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array([len(x) // 4 for x in ids], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return run


def word_starts(encoding) -> list[tuple[int, int]]:
    """(character, tokens before it) wherever a word starts, the first word left out."""
    words, spans = encoding.word_ids, encoding.offsets
    return [(spans[i][0], i) for i in range(1, len(words)) if words[i] != words[i - 1] or words[i] is None]


def _count_chunks(path: str, step: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(path).library
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                encoding = library.encode(row["text"], add_special_tokens=False)
                starts = word_starts(encoding)
                last = row["chunk"] == row["chunks"] - 1
                here = {"key": row["key"], "doc_id": row["doc_id"], "n_bytes": row["n_bytes"]}
                if row["chunk"]:
                    head = [x for x in starts if x[0] < overlap]
                    rows.append(here | {"seam": row["chunk"], "sign": -1, "at": [p for p, _ in head], "before": [n for _, n in head]})
                tail = [] if last else [(p - step, n) for p, n in starts if step < p < step + overlap - UNSURE_CHARS]
                if last:  # the end of the text is a seam with one side, always met
                    tail = [(0, len(encoding))]
                rows.append(here | {"seam": 0 if last else row["chunk"] + 1, "sign": 1, "at": [p for p, _ in tail], "before": [n for _, n in tail]})
            yield pa.RecordBatch.from_pylist(rows, SEAMS)

    return run


SEAMS = pa.schema(
    [("key", pa.string()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("seam", pa.int64()), ("sign", pa.int32()), ("at", pa.list_(pa.int64())), ("before", pa.list_(pa.int64()))]
)
SEAMS_SQL = "key string, doc_id long, n_bytes long, seam long, sign int, at array<long>, before array<long>"


def _seams(texts: DataFrame, path: str, step: int, overlap: int) -> DataFrame:
    """Tokens of each long text, null where two chunks share no word start."""
    size = F.greatest(F.lit(1), F.ceil((F.length("text") - overlap) / step))
    chunks = (
        texts.withColumn("chunks", size)
        .select("key", "doc_id", "n_bytes", "chunks", "text", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
        .withColumn("text", F.expr(f"substring(text, int(chunk * {step} + 1), if(chunk = chunks - 1, length(text), {step + overlap}))"))
        .repartition("key", "chunk")
    )
    sides = chunks.mapInArrow(_count_chunks(path, step, overlap), SEAMS_SQL)
    side = lambda sign, name: F.max(F.when(F.col("sign") == sign, F.col(name)))
    met = (
        sides.groupBy("key", "doc_id", "n_bytes", "seam")
        .agg(*[side(s, c).alias(f"{c}{i}") for i, s in enumerate((1, -1)) for c in ("at", "before")])
        .withColumn("p", F.array_min(F.array_intersect("at0", "at1")))
        .withColumn(
            "n",
            F.when(F.col("seam") == 0, F.col("before0")[0]).otherwise(
                F.expr("before0[int(array_position(at0, p)) - 1] - before1[int(array_position(at1, p)) - 1]")
            ),
        )
    )
    whole = F.count("n") == F.count(F.lit(1))
    return met.groupBy("key", "doc_id", "n_bytes").agg(F.when(whole, F.sum("n")).alias("n_tokens"))


def count_tokens(documents: DataFrame, path: str, limit: int = 512, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``path`` is a file of the tokenizers library; no special tokens are added.
    A null or empty text has 0 bytes and 0 tokens. Repeated rows are counted
    one by one and returned as often; other columns are ignored. ``over_limit``
    tells texts of more than ``limit`` tokens.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    short = texts.where(F.length("text") <= chunk + overlap)
    counted = short.mapInArrow(_count_short(path), "doc_id long, n_bytes long, n_tokens long")
    long = texts.where(F.length("text") > chunk + overlap).withColumn("key", F.sha2("text", 256))
    copies = long.select("key", "doc_id")
    folder = run_folder(documents.sparkSession, "token_counts")
    todo, done, turn = long, [], 0
    while True:
        found = _seams(todo.dropDuplicates(["key"]), path, chunk, overlap)
        found.write.parquet(f"{folder}/{turn}")
        found = documents.sparkSession.read.parquet(f"{folder}/{turn}")
        done.append(found.where("n_tokens is not null"))
        failed = found.where("n_tokens is null").select("key")
        if failed.isEmpty():
            break
        turn, chunk, overlap = turn + 1, chunk * 4, overlap * 8
        todo = long.join(failed, "key", "left_semi")
    sums = done[0]
    for more in done[1:]:
        sums = sums.unionByName(more)
    joined = copies.join(sums.drop("doc_id"), "key").select("doc_id", "n_bytes", "n_tokens")
    return counted.unionByName(joined).withColumn("over_limit", F.col("n_tokens") > limit)
