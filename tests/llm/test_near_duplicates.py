"""Near-duplicate texts, lines, passages and vectors against plain comparisons of all pairs."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

import corpus_pipeline
from blotter.llm import edits, hashing, lines, minhash, passages, vectors
from blotter.llm.graph import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reachable(nodes, links):
    """Smallest node that each node reaches."""
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def documents(spark, texts):
    # An extra column named like one that the operators make must do no harm.
    return spark.createDataFrame([(k, x, "other") for k, x in enumerate(texts)], "doc_id long, text string, n string")


@pytest.mark.parametrize("window", [3, 20, 50_000])
def test_word_hashes_do_not_depend_on_windows(window, monkeypatch):
    monkeypatch.setattr(hashing, "WINDOW", window)
    hashing._window_powers.cache_clear()
    found = [b"One two", b"", b" ", b"two,one " * 9, b"x", b"TWO"]
    each = [hashing.word_hashes([text])[0].tolist() for text in found]
    words, first = hashing.word_hashes(found)
    hashing._window_powers.cache_clear()
    assert [words[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == each
    assert list(map(len, each)) == [2, 0, 0, 9, 1, 1] and each[0][1] == each[5][0]
    assert len(hashing.word_hashes([])[0]) == 0


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unrelated ones, copies, edited copies, and odd ones."""
    pick = random.Random(2)
    words = [f"w{k}" for k in range(300)]
    base = [" ".join(pick.choices(words, k=80)) for _ in range(8)]
    edited = []
    for text in base[:3]:
        for n in range(12):
            parts = text.split(" ")
            for _ in range(n % 4):
                parts[pick.randrange(80)] = pick.choice(words)
            edited.append(" ".join(parts))
    return [None, "", " \n", "one two", "ONE  two", "é", *base, *edited, base[5].upper(), base[5], base[5]]


def test_components(spark):
    pick = random.Random(4)
    links = [(pick.randrange(200), pick.randrange(200)) for _ in range(150)] + [(k, k + 1) for k in range(300, 340)]
    want = reachable({n for link in links for n in link}, links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {n: c for n, c in want.items() if any(n in link and link[0] != link[1] for link in links)}


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_of_documents(spark, texts, percent):
    sets = {}
    for k, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = reachable(sets, links)
    rows = minhash.near_duplicates(documents(spark, texts), percent).collect()
    assert sorted(map(tuple, rows)) == [(k, len(sets[k]), low[k], low[k] == k) for k in sets]


def test_removed_passages(spark, texts):
    shared = "a passage of more than fifty bytes, Ünicode included, that repeats"
    texts = [*texts, f"x{shared}y", f"{shared} and {shared}", shared[5:], "z" * 200, "z" * 90]
    seen, want = {}, []
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i : i + 50], k) < k:
                gone[i : i + 50] = [True] * 50
        kept = bytes(x for x, g in zip(data, gone) if not g)
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        want.append((k, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    rows = passages.remove_passages(documents(spark, texts)).collect()
    assert sorted((*r[:4], hashlib.sha256(r.kept).hexdigest()) for r in rows) == want


def test_ranges_do_not_depend_on_meeting_places():
    shared = " ".join(f"word{k * k}" for k in range(100))
    docs = pa.record_batch([pa.array([1, 2, 3]), pa.array([shared, f"x{shared}", f"{shared}y"])], ["doc_id", "text"])

    def each_place(batches, use):
        rows = pa.Table.from_batches(batches)
        return pa.concat_tables(use(rows.filter(pc.equal(rows["place"], k))) for k in set(rows["place"].to_pylist()))

    def rows(places):
        known = each_place(passages._announce(places, 50)(iter([docs])), passages._shared).to_pylist()
        hashes = pa.array([[r["hashes"] for r in known if r["doc_id"] == k] for k in (1, 2, 3)])
        return each_place(passages._send(places, 50)(iter([docs.append_column("hashes", hashes)])), passages._meet(50)).num_rows

    assert rows(1) == rows(7) == rows(40) > 2


def test_repeated_and_missing_ids(spark):
    rows = [(1, "b" * 60), (1, "a" * 60), (2, "a" * 70), (2, "a" * 70), (None, "a" * 60), (None, None), (3, "b" * 60)]
    found = passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, 60, 0), (2, 70, 70), (3, 60, 0), (None, 0, 0), (None, 60, 0)]
    assert sorted((tuple(r[:3]) for r in found), key=str) == want


def test_string_order():
    data = np.random.default_rng(3).choice(np.frombuffer(b"ab", np.uint8), 4000, p=[0.97, 0.03])
    at = np.arange(len(data) - 50)
    order, group = passages.sort_strings(data, at, 50)
    strings = [data[k : k + 50].tobytes() for k in order]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(group, group[1:])] == [a == b for a, b in zip(strings, strings[1:])]


def test_repeated_lines(spark):
    line = "This line of a licence stands in many documents, with twelve more words behind"
    texts = [None, "", f"first\n{line}\nshort", f"{line.upper()}\nshort\nand a line that nobody else has", line + ".", "short\n\nshort", f"{line}\n{line}"]
    given = documents(spark, texts)
    rows = lines.drop_lines(given, lines.repeated_lines(given, least_bytes=20)).orderBy("doc_id").collect()
    assert rows[0].asDict().keys() == {"doc_id", "text", "n"}
    assert [r.text for r in rows] == [None, "", texts[2], "short\nand a line that nobody else has", "", "short\n\nshort", ""]


def test_lines_of_texts_with_one_id(spark):
    texts = ["one line of the first text\nanother line of it", "a line that stands once\none line of the first text", "x1", "x1\nx2"]
    given = spark.createDataFrame([(k, x) for k, x in zip([7, 7, None, None], texts)], "doc_id long, text string")
    found = lines.drop_lines(given, lines.repeated_lines(given), count="gone").collect()
    assert sum(r.gone for r in found) == 2
    kept = sorted(line for r in found for line in r.text.split("\n") if line)
    assert kept == sorted({line for x in texts for line in x.split("\n")})


def test_lines_that_differ_in_one_id(spark):
    """Made-up log lines: none is a copy, though all share most words. One pair of other lines is."""
    pick = random.Random(8)
    name = lambda: "".join(pick.choices("0123456789abcdef", k=24))
    texts = [f"request {name()} was served by the second node" for _ in range(3000)]
    texts += ["an entirely different line about ships in the harbour", "an entirely different line about ship in the harbour"]
    assert [r.doc_id for r in lines.repeated_lines(documents(spark, texts)).collect()] == [3001]


def test_all_lines_of_a_crowded_block(spark):
    """Made-up log lines that share all words but one; every tenth has an edited copy somewhere among them."""
    pick = random.Random(9)
    names = ["".join(pick.choices("0123456789abcdef", k=24)) for _ in range(600)]
    names += [name[:11] + "x" + name[12:] for name in names[::10]]
    order = pick.sample(range(len(names)), len(names))
    given = documents(spark, [f"request {names[k]} was served by the second node" for k in order])
    want = {max(order.index(k), order.index(600 + k // 10)) for k in range(0, 600, 10)}
    assert {r.doc_id for r in lines.repeated_lines(given).collect()} == want


def test_crowded_block_in_many_shares(spark, monkeypatch):
    """Made-up log lines: no edited pair is lost between the shares of a block, and only links leave the tasks."""
    pick = random.Random(12)
    names = ["".join(pick.choices("0123456789abcdef", k=24)) for _ in range(300)]
    names += [name[:11] + "x" + name[12:] for name in names[::10]]
    texts = [(k, f"request {name} was served by the second node") for k, name in enumerate(names)]
    texts = spark.createDataFrame(texts, "line long, text string")
    met = spark.createDataFrame([(0, k, True, block) for k in range(1, 330) for block in (5, 6 + k % 2)], "a long, b long, led boolean, block long")
    groups = spark.createDataFrame([], "node long, component long")
    monkeypatch.setattr(lines, "SHARE", 40)
    found = lines._others(met, met.select("a", "b"), groups, texts, 0.9).collect()
    assert sorted((min(r), max(r)) for r in found) == [(10 * k, 300 + k) for k in range(30)]


def test_few_edits():
    """Made-up texts: the pairs within some edits are those that the whole table of edits gives."""

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    pick = random.Random(13)
    for letters in ("ab", "abcdefgh é漢", "".join(map(chr, range(300, 900)))):
        texts = []
        for _ in range(300):
            text = pick.choices(letters, k=pick.choice([0, 1, 2, 5, 20, 150]))
            texts.append("".join(text))
            for _ in range(pick.randrange(12)):
                k = pick.randrange(len(text) + 1)
                text[k : k + pick.randrange(2)] = pick.choices(letters, k=pick.randrange(2))
            texts.append("".join(text))
        allowed = np.array([pick.randrange(12) for _ in range(300)])
        want = [distance(a, b) <= k for a, b, k in zip(texts[::2], texts[1::2], allowed, strict=True)]
        assert edits.within(texts, np.arange(0, 600, 2), np.arange(1, 600, 2), allowed).tolist() == want


def test_pipeline_drops_edited_lines_of_a_crowded_block(spark):
    """Made-up log lines as whole documents: of each edited pair the pipeline keeps the first."""
    pick = random.Random(11)
    names = ["".join(pick.choices("0123456789abcdef", k=24)) for _ in range(300)]
    names += [name[:11] + "x" + name[12:] for name in names[::10]]
    texts = [f"request {name} was served by the second node" for name in names]
    docs = spark.createDataFrame([(k, x, len(x)) for k, x in enumerate(texts)], "doc_id long, text string, n_chars int")
    kept = corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(k, x, len(x)) for k, x in enumerate(texts[:300])]


def test_letter_marks():
    pick = random.Random(10)
    text = "".join(pick.choices("abcdeé ", k=200))
    for _ in range(200):
        k, new = pick.randrange(200), pick.choice(["", "x", "xy"])
        changed = lines.letter_marks(text) ^ lines.letter_marks(text[:k] + new + text[k + 1 :])
        assert np.bitwise_count(changed.view(np.uint64)).sum() <= 4 * max(1, len(new))


def test_edited_lines(spark):
    """One changed word in lines of 5 to 80 words, and two or more in some, at any place."""
    pick = random.Random(6)
    word = lambda: "".join(pick.choices("abcdefghij", k=8))
    texts = []
    for size in range(5, 81):
        for changed in (1, 1, 1, 2, max(1, size // 12)):
            line = [word() for _ in range(size)]
            other = list(line)
            for k in pick.sample(range(size), changed):
                other[k] = other[k][:6] + "xy"
            texts += [" ".join(line), " ".join(other)]
    found = {r.doc_id for r in lines.repeated_lines(documents(spark, texts)).collect()}
    assert all(k % 2 for k in found)
    assert len(found) >= 0.98 * len(texts) / 2
    ones = {k for k in range(1, len(texts), 2) if k // 2 % 5 < 3}
    assert len(found & ones) >= 0.995 * len(ones)


def test_linked_vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((6, 16))
    rows = [(k, (centres[k % 6] + draw.standard_normal(16) * 0.12).tolist(), k % 2) for k in range(240)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], 0)]
    usable = [(k, np.array(v) / np.linalg.norm(v), label) for k, v, label in rows if label is not None and (k < 1000 or k == 2001)]
    links = [(a, b) for a, x, m in usable for b, y, n in usable if b < a and m == n and x @ y >= 0.93]
    low = reachable([r[0] for r in rows], links)
    want = [(k, sum(k in link for link in links), low[k], low[k] == k) for k, _, _ in rows]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(tuple, found)) == want


def test_vectors_far_from_zero(spark):
    """Planted pairs are found in a large label whose vectors all point to one side."""
    draw = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    side = np.eye(32)[0]
    x = unit(unit(draw.standard_normal((3000, 32))) * 0.3**0.5 + side * 0.7**0.5)
    away = draw.standard_normal((200, 32))
    away = unit(away - (away * x[:200]).sum(1, keepdims=True) * x[:200])
    x = np.vstack([x, 0.935 * x[:200] + (1 - 0.935**2) ** 0.5 * away])
    rows = [(k, v, 0) for k, v in enumerate(x.tolist())]
    found = {r.vec_id: r.component_id for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert all(found[k] == found[3000 + k] for k in range(200))
    assert vectors.passes(1_000_000, 0.0, 0.93) > 2 * vectors.passes(10_000, 0.0, 0.93)


def test_no_rows(spark):
    none = documents(spark, ["x"]).where("doc_id < 0")
    assert minhash.near_duplicates(none).count() == 0
    assert passages.remove_passages(none).count() == 0
    assert lines.repeated_lines(none).count() == 0
