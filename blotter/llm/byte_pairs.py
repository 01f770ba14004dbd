"""Byte-pair encoding of whole texts by a transducer, and decoding as a stream.

Merging byte pairs needs the whole word first. The same ids also follow from a
rule on neighbours: a row of tokens is the encoding of its bytes if every two
neighbours are the encoding of theirs. A transducer that reads byte by byte
follows all rows of tokens that may still come true, and returns a token once
all of them hold it, at most one token's length behind the input. Its states are
sets of such rows. They are made when a text first needs them.
"""

from __future__ import annotations

import base64
import hashlib
from codecs import getincrementaldecoder
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import ID, SPLIT, UNCLEAR_SPACE, encode_words

#: A text may be cut before any white space that follows something else.
CUT = regex.compile(r"(?<=\S)\s")
#: Characters split into words at a time, transitions and parts of words kept: these bound a worker's memory.
SLICE_CHARS, STEPS_KEPT, WORDS_KEPT = 4_000_000, 500_000, 300_000
#: Longer words are encoded whenever they occur.
LONG_WORD = 64
#: Ids decoded at a time.
SLICE_IDS = 65_536
NEVER = 1 << 62


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Tokens and their ids from the lines of a rank file: the token in base 64, a space, the id."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """Encodes words by their bytes; ``ranks`` gives each token's id, which is also its merge priority.

    As in every trained vocabulary, the two parts of a merged token rank before it.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.begun = {token[:k] for token in ranks for k in range(1, len(token))}  # what a longer token begins with
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.forget()

    def forget(self) -> None:
        """Start again without states. A state is the last token returned and all rows that may follow it."""
        self.fits: dict[tuple[int, int], bool] = {}
        start = (-1, (((), b""),))
        self.states, self.numbers = [start], {start: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def merged_from(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one; none for single bytes and tokens that no merge makes."""
        if token not in self.halves:
            parts, limit = [token[k : k + 1] for k in range(len(token))], self.ranks[token]
            while len(parts) > 2:
                rank, k = min((self.ranks.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if rank >= limit:
                    break
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def edge(self, rank: int, side: int) -> list[tuple[bytes, int]]:
        """The tokens that stand at one side of a token while it is being merged, and when each is used up."""
        out = self.edges[side].get(rank)
        if out is None:
            token, until = self.tokens[rank], NEVER
            out = self.edges[side][rank] = [(token, until)]
            while halves := self.merged_from(token):
                until, token = self.ranks[token], halves[side]
                out.append((token, until))
        return out

    def neighbours(self, left: int, right: int) -> bool:
        """True if the bytes of two tokens are encoded as these two; a negative ``left`` is the start of a word.

        They are not if a merge across the border comes up before its parts are
        used up otherwise. Of equal merges the left one comes first.
        """
        if len(self.tokens[right]) > 1 and not self.merged_from(self.tokens[right]):
            return False
        if left < 0:
            return True
        rank_of, begins = self.ranks.get, self.edge(right, 0)
        for a, i in self.edge(left, 1):
            for b, j in begins:
                rank = rank_of(a + b, NEVER)
                if rank < i and rank <= j:
                    return False
        return True

    def step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens that are now certain."""
        last, rows = self.states[state]
        after, whole, end = [], None, bytes((byte,))
        for row, begun in rows:
            part = begun + end
            if part in self.begun:
                after.append((row, part))
            token = self.ranks.get(part) if whole is None else None
            if token is not None:
                pair = (row[-1] if row else last, token)
                fits = self.fits.get(pair)
                if fits is None:
                    fits = self.fits[pair] = self.neighbours(*pair)
                if fits:
                    whole = (*row, token)
        after.append((whole, b""))  # exactly one row ends with this byte
        shared = 0
        for tokens in zip(*(row for row, _ in after), strict=False):
            if tokens.count(tokens[0]) < len(tokens):
                break
            shared += 1
        if shared:
            last, after = whole[shared - 1], [(row[shared:], part) for row, part in after]
        found = (last if any(not row for row, _ in after) else 0, tuple(after))  # a row's own last token counts otherwise
        number = self.numbers.setdefault(found, len(self.states))
        if number == len(self.states):
            self.states.append(found)
        out = self.steps[state << 8 | byte] = (number, whole[:shared])
        return out

    def encode(self, word: bytes) -> list[int]:
        """Ids of one word."""
        if word in self.ranks:
            return [self.ranks[word]]
        if len(self.steps) > STEPS_KEPT:
            self.forget()
        state, out, known = 0, [], self.steps.get
        for byte in word:
            state, sure = known(state << 8 | byte) or self.step(state, byte)
            if sure:
                out += sure
        return [*out, *self.states[state][1][-1][0]]


def cut_text(text: str) -> Iterator[str]:
    """A long text in slices that are encoded on their own."""
    start = 0
    while start < len(text):
        cut = CUT.search(text, start + SLICE_CHARS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


class Codec:
    """Encodes texts to ids and decodes ids to text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.transducer, self.split = Transducer(ranks), regex.compile(SPLIT)
        self.parts: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, in order."""
        held, size = [], 0
        for text in texts:
            if len(text) > SLICE_CHARS:
                yield from self._slice(held)
                held, size = [], 0
                yield b"".join(ids for part in cut_text(text) for ids in self._slice([part]))
                continue
            held.append(text)
            size += len(text)
            if size >= SLICE_CHARS:
                yield from self._slice(held)
                held, size = [], 0
        yield from self._slice(held)

    def _slice(self, texts: list[str]) -> list[bytes]:
        out = [b""] * len(texts)
        unclear = [bool(UNCLEAR_SPACE.search(text)) for text in texts]
        for way in (False, True):
            own = [k for k, x in enumerate(unclear) if x == way]
            some = [texts[k] for k in own]
            for k, ids in zip(own, self._whole(some) if way else encode_words(some, self._whole, self._words), strict=True):
                out[k] = ids
        if len(self.parts) > WORDS_KEPT:  # parts in use come back from the earlier table
            self.parts, self.earlier = {}, self.parts
        return out

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [b"".join(self._ids(self.split.findall(text))) for text in texts]

    def _words(self, data: bytes, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words that each begin with a space, and the number of each word's ids."""
        text = data.decode()
        parts = self.split.findall(text)
        first = np.flatnonzero(np.fromiter(map(str.startswith, parts, repeat(" ")), bool, len(parts)))
        if len(first) < len(start) - 1:  # white space of one word ran into the next
            each = [self.split.findall(" " + word) for word in text.split(" ")[1:]]
            parts, first = list(chain.from_iterable(each)), np.cumsum([0, *map(len, each[:-1])])
        ids = self._ids(parts)
        return np.frombuffer(b"".join(ids), ID), np.add.reduceat(np.fromiter(map(len, ids), np.int64, len(ids)), first) // ID.itemsize

    def _ids(self, parts: list[str]) -> list[bytes]:
        """Ids of each part of a text that is encoded on its own; each distinct one is encoded once."""
        table, long = self.parts, []
        for part in set(parts).difference(table):
            ids = self.earlier.get(part)
            table[part] = np.array(self.transducer.encode(part.encode()), ID).tobytes() if ids is None else ids
            if len(part) > LONG_WORD:
                long.append(part)
        found = list(map(table.__getitem__, parts))
        for part in long:
            del table[part]
        return found

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of arrays of ids, piece by piece; a character cut between two arrays waits for its rest."""
        characters, table = getincrementaldecoder("utf-8")("replace"), self.transducer.tokens.__getitem__
        for part in ids:
            yield characters.decode(b"".join(map(table, part.tolist())))
        yield characters.decode(b"", True)


@lru_cache(maxsize=1)
def codec(lines: tuple[bytes, ...]) -> Codec:
    """The worker's codec of a rank file; its tables live as long as the worker."""
    return Codec(read_ranks(lines))


def _round_trip(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(path, "rb") as f:
            own = codec(tuple(f))
        for batch in batches:
            rows = []
            for ids in own.encode_all(text.as_py() for text in batch["text"]):
                array, back = np.frombuffer(ids, ID), hashlib.sha256()
                for piece in own.decode(array[k : k + SLICE_IDS] for k in range(0, len(array), SLICE_IDS)):
                    back.update(piece.encode())
                rows.append((len(array), hashlib.sha256(ids).hexdigest(), back.hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.string()), strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(path, "rb") as f:
            own = codec(tuple(f))
        for batch in batches:
            ids = [np.frombuffer(x, ID).astype(np.int32) for x in own.encode_all(text.as_py() for text in batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return run


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def encode_texts(documents: DataFrame, path: str) -> DataFrame:
    """Ids of every text under the rank file ``path``: ``doc_id, ids``.

    A null or empty text has none. Repeated rows are encoded one by one; other columns are ignored.
    """
    return _texts(documents).mapInArrow(_encode(path), "doc_id long, ids array<int>")


def check_round_trip(documents: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The hashes are those of the ids, as little-endian unsigned 32-bit integers,
    and of the decoded bytes. Null, empty and repeated rows count as in
    ``encode_texts``. Each task keeps a slice of the texts, or one long text, at a time besides its tables.
    """
    return _texts(documents).mapInArrow(_round_trip(path), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
