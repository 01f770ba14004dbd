"""Byte-pair encoding, token alignment and periodic runs against plain versions of themselves."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blotter.llm import alignment, byte_pairs, periodic
from blotter.llm.tokens import ID, tokenizer_path

ODD = [None, "", " ", "\n", "a  b", " lead and trail ", "don't stop.\nNew line", "x<|endoftext|> y", "İ! é漢😀", "▁ and <0x41>", "zz" * 400]
SIGNS = [*"abst é漢😀▁'\n\t19", "  ", "the", " of", "<s>", "<|endoftext|>", "<0x0A>", "'ll"]


def texts(n, seed):
    pick = random.Random(seed)
    return [*ODD, *["".join(pick.choices(SIGNS, k=pick.randint(0, 40))) for _ in range(n)]]


def documents(spark, found):
    # Extra columns named like those that the operators make must do no harm.
    return spark.createDataFrame([(k, x, "other", 1) for k, x in enumerate(found)], "doc_id long, text string, links string, slice int")


def sha(x):
    return hashlib.sha256(x).hexdigest()


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    with open(tokenizer_path(request.param), "rb") as f:
        return byte_pairs.read_ranks(f)


def test_transducer_equals_merging(ranks):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pick, own, tokens = random.Random(4), byte_pairs.Codec(ranks), list(ranks)
    joined = [b"".join(pick.choices(tokens, k=3)).decode("utf-8", "ignore") for _ in range(3000)]
    for text in [*texts(3000, 5)[1:], *joined, "a" * 500, "ab" * 99]:
        assert np.frombuffer(own.encode(text), ID).tolist() == library.encode_ordinary(text), text


def test_small_tables_and_slices_change_nothing(ranks, monkeypatch):
    text = " ".join(x for x in texts(60, 6) if x)
    want = byte_pairs.Codec(ranks).encode(text)
    for name, value in (("SLICE_CHARS", 20), ("STEPS_KEPT", 30), ("WORDS_KEPT", 10), ("LONG_WORD", 3)):
        monkeypatch.setattr(byte_pairs, name, value)
    assert byte_pairs.Codec(ranks).encode(text) == want


def test_many_texts_at_once(ranks):
    """Distinct words stand next to others than in their texts, which must not join their white space."""
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = [*texts(2000, 12)[1:], "x b\n", "x ", "x \ny", "x b\n\n", "x c"]
    for some in (found, found[-5:]):
        assert [np.frombuffer(x, ID).tolist() for x in byte_pairs.Codec(ranks).encode_all(some)] == [library.encode_ordinary(x) for x in some]


def test_parts_of_words_are_encoded_once(ranks, monkeypatch):
    own, seen = byte_pairs.Codec(ranks), []
    encode = own.transducer.encode
    monkeypatch.setattr(own.transducer, "encode", lambda word: seen.append(word) or encode(word))
    own.encode("a housing, housing. (housing) housing; housing")
    assert len(seen) == len(set(seen))


def test_tokens_that_no_merge_makes():
    """Made-up ranks: without 'ab' and 'bc' no merge makes 'abc', but a whole word still gets it."""
    ranks = {bytes((k,)): k for k in range(256)} | {b"abc": 256, b"ca": 257}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    own = byte_pairs.Codec(ranks)
    for text in ("abc", "abcab", "xabc", "aabcc", "ababab"):
        assert np.frombuffer(own.encode(text), ID).tolist() == library.encode_ordinary(text), text


def test_characters_cut_between_ids(ranks):
    own = byte_pairs.Codec(ranks)
    ids = [ranks[bytes((b,))] for b in "é漢😀x".encode()]
    pieces = list(own.decode(np.array([i]) for i in ids))
    assert "".join(pieces) == "é漢😀x"
    assert pieces[:2] == ["", "é"]
    assert "".join(own.decode([np.array(ids[:1])])) == "�"


def test_round_trip_rows(spark):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = byte_pairs.read_ranks(f)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = [*texts(50, 7), "a", "a"]
    rows = byte_pairs.check_round_trip(documents(spark, found), path).collect()
    ids = [library.encode_ordinary(x or "") for x in found]
    assert sorted(map(tuple, rows)) == [(k, len(i), sha(np.array(i, ID).tobytes()), sha((x or "").encode())) for k, (x, i) in enumerate(zip(found, ids))]
    assert sorted(map(tuple, byte_pairs.encode_texts(documents(spark, found), path).collect())) == list(enumerate(ids))
    assert byte_pairs.check_round_trip(documents(spark, found).limit(0), path).count() == 0


def plain_alignment(found, ends_only):
    """Groups by common ends, links by comparing all tokens of a text."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    table = alignment.byte_level(a.get_vocab())
    rows, counts = [], {}
    for text in found:
        sides = []
        for ids, size in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, table.__getitem__), (b.encode(text or ""), lambda i: alignment.piece_bytes(b.id_to_piece(i)))):
            end, spans = 0, []
            for i in ids:
                spans.append((end, end := end + len(size(i)), i))
            sides.append((spans, b"".join(map(size, ids))))
        (x, bytes_x), (y, bytes_y) = sides
        if not text or not bytes_x == bytes_y == (" " + text).encode():
            rows.append((0, 0, 0, [], ""))
            continue
        cuts, start, groups = sorted({e for _, e, _ in x} & {e for _, e, _ in y}), 0, []
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s < cut) for side in (x, y)))
            start = cut
        links = [(i, j) for s, e, i in x for t, f, j in y if (e == f if ends_only else s < f and t < e)]
        for link in links:
            counts[link] = counts.get(link, 0) + 1
        rows.append((len(x), len(y), len(groups), links, sha(";".join(groups).encode())))
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    for k, (n_a, n_b, n_groups, links, digest) in enumerate(rows):
        yield k, n_a, n_b, n_groups, len(links), digest, sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links)


@pytest.mark.parametrize("ends_only", [True, False])
def test_alignment_equals_comparing_all_tokens(spark, ends_only, monkeypatch):
    found = texts(300, 8)
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    rows = alignment.align_tokens(documents(spark, found).repartition(3), *paths, ends_only=ends_only).collect()
    assert sorted(map(tuple, rows)) == list(plain_alignment(found, ends_only))
    assert alignment.align_tokens(documents(spark, found).limit(0), *paths).count() == 0


def plain_runs(words):
    """All maximal runs, period by period."""
    out = []
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            n = j + p - i
            if n >= max(24, 3 * p) and not any(words[i : i + n - q] == words[i + q : i + n] for q in range(1, p)):
                out.append((i, n, p))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def repetitive(n, seed):
    pick = random.Random(seed)
    for _ in range(n):
        words = []
        for _ in range(pick.randint(0, 5)):
            part = [pick.choice([b"a", b"b", b"c", b"A"]) for _ in range(pick.randint(1, 14))]
            words += part * pick.randint(1, 9) + part[: pick.randint(0, len(part))]
        yield words


def test_runs_equal_those_of_every_period():
    found = [*repetitive(400, 9), [], [b"a"], [b"a"] * 24, [b"a"] * 23, [b"a", b"b"] * 600]
    assert periodic.find_runs(found) == list(map(plain_runs, found))
    assert periodic.find_runs([]) == []


def test_run_rows(spark):
    found = [None, "", " \t\n", "word", *[" \n".join(x.decode() for x in words) for words in repetitive(80, 10)], "x y " * 40, "x y " * 40]
    rows = {r.doc_id: r for r in periodic.describe_runs(documents(spark, found)).collect()}
    short = {r.doc_id: r.text for r in periodic.collapsed_texts(documents(spark, found)).collect()}
    assert len(rows) == len(found)
    for k, text in enumerate(found):
        words, row = (text or "").encode().split(), rows[k]
        runs = plain_runs(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_runs, row.runs_sha256) == (len(runs), sha("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()))
        assert row.collapsed_sha256 == sha(kept) and (short.get(k) == kept.decode() if runs else k not in short)
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        want = (*top, 1000 * top[1] // top[2]) if top else (None,) * 4
        assert (row.start, row.length, row.period, row.exponent_milli) == want
