"""Token counts, packing and stored ids against the tokenizers library itself."""

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import packing, token_counts, token_shards
from blotter.llm.tokens import ID, encoder, tokenizer_path

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
ODD = [None, "", " ", "\n", "a  b", " lead and trail ", "don't stop.\nNew line", "x<|endoftext|> y", "İ! é漢😀", "zz" * 400]


def documents(spark, texts):
    # An extra column named like one that the operators make must do no harm.
    rows = [(k, x, "other") for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def expected(name, texts, end=()):
    library = encoder(tokenizer_path(name)).library
    return [[*library.encode(x or "", add_special_tokens=False).ids, *end] for x in texts]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_word_table_equals_library(name):
    pick, signs = random.Random(3), [*"abÉ.,'s19 \n\tİ漢", "  ", "<|endoftext|>", "'ll"]
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 30))) for _ in range(5000)] + ODD
    own = encoder(tokenizer_path(name))
    assert own.by_word
    assert [np.frombuffer(x, ID).tolist() for x in own.encode(texts)] == expected(name, texts)


def test_no_words_stay_in_memory():
    own = encoder(tokenizer_path(BYTES))
    list(own.encode(["some words first"]))
    tracemalloc.start()
    for _ in own.encode([" ".join(f"w{k}" for k in range(30_000))]):
        pass
    del _
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 500_000


def test_plain_parts_need_no_library_call(monkeypatch):
    texts = ["Schöne Grüße, don't 'some' 15 ¼ ÀÉ!", "", "It''s \n 'LL've ß'"]
    want, own = expected(WORDS, texts), encoder(tokenizer_path(WORDS))
    monkeypatch.setattr(own, "whole", None)
    assert [np.frombuffer(x, ID).tolist() for x in own.encode(texts)] == want


@pytest.mark.parametrize(("chunk", "overlap"), [(64_000, 1_000), (300, 100)])
def test_counts_in_overlapping_chunks(spark, chunk, overlap):
    pick = random.Random(5)
    long = [" ".join(pick.choices(["of", "the", "rather", "Ünion,", "<|endoftext|>", "end.\n\n", "  "], k=n)) for n in (150, 900)]
    texts = [*ODD, *long, "q" * 3000, long[0]]  # one word longer than several chunks makes the overlaps grow
    rows = token_counts.count_tokens(documents(spark, texts), tokenizer_path(BYTES), 512, chunk, overlap).collect()
    want = [(k, len((x or "").encode()), len(i), len(i) > 512) for k, (x, i) in enumerate(zip(texts, expected(BYTES, texts)))]
    assert sorted(map(tuple, rows)) == want


def test_pieces_fill_sequences_without_gaps(spark):
    pick = random.Random(7)
    texts = [*ODD, *[" ".join(pick.choices(["of", "a", "b."], k=pick.randint(1, 60))) for _ in range(200)]]
    rows = packing.pack_documents(documents(spark, texts), tokenizer_path(BYTES), 32, with_ids=True).collect()
    ids = expected(BYTES, texts, [0])
    for k, want in enumerate(ids):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == want
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 32 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, ID).tobytes()) and r.length == len(r.ids) for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 32
    assert len(sequences) <= 1 + -(-sum(map(len, ids)) // 32)


def test_ids_leave_a_task_in_small_batches(monkeypatch):
    """So a worker never holds the ids of thousands of texts."""
    monkeypatch.setattr(packing, "SENT_BYTES", 400)
    found = []

    class Rows:
        """Runs the task's function in this process."""

        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            given = pa.RecordBatch.from_pydict({"doc_id": list(range(100)), "text": ["of the end"] * 99 + [None]})
            found.extend(run(iter([given])))

    packing.token_pieces(Rows(), tokenizer_path(BYTES), with_ids=True)
    assert sum(b.num_rows for b in found) == 100
    assert max(len(b["ids"].flatten()) for b in found) <= 110


def test_fullest_combination_is_the_best_one():
    pick = random.Random(11)
    for _ in range(200):
        counts = {pick.randint(1, 12): pick.randint(1, 3) for _ in range(4)}
        room, sums = pick.randint(0, 25), {0}
        for size, n in counts.items():
            sums = {s + size * k for s in sums for k in range(n + 1)}
        used = packing.fullest(counts, room)
        assert sum(s * k for s, k in used.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[s] for s, k in used.items())


def test_stored_ids_come_back(spark, scratch):
    texts = [*ODD, *["the same words again and again " * k for k in range(30)]]
    token_shards.write_shards(documents(spark, texts).repartition(3), tokenizer_path(WORDS), f"{scratch}/shards")
    rows = token_shards.read_shards(spark.read.parquet(f"{scratch}/shards")).orderBy("doc_id").collect()
    ids, start = expected(WORDS, texts, [2]), 0
    for row, want in zip(rows, ids, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(want), zlib.crc32(np.array(want, ID).tobytes()))
        start += len(want)


def test_grammar_round_trip_and_ranges():
    ids = np.random.default_rng(1).zipf(1.5, 20_000).clip(0, 50).astype(ID)
    base, rules, spans, symbols = token_shards.compress(ids)
    assert len(symbols) < len(ids) / 2
    assert (token_shards.expand(symbols, base, rules) == ids).all()
    shard = {"symbols": symbols.tobytes(), "spans": spans.tobytes(), "rules": rules.tobytes(), "base": base}
    for a, b in ((0, 1), (17, 530), (19_990, 20_000), (0, 20_000)):
        assert (token_shards.read_range(shard, a, b) == ids[a:b]).all()


def test_no_documents(spark, scratch):
    none = documents(spark, ["x"]).where("doc_id < 0")
    assert token_counts.count_tokens(none, tokenizer_path(BYTES)).count() == 0
    assert packing.pack_documents(none, tokenizer_path(BYTES)).count() == 0
    token_shards.write_shards(none, tokenizer_path(WORDS), f"{scratch}/none")
    assert token_shards.read_shards(spark.read.parquet(f"{scratch}/none")).count() == 0
