"""Token ids of whole texts, at the speed of a word table.

A tokenizer that splits text at spaces encodes equal words equally. So Arrow
numbers the distinct words of some megabytes of text, each of them is encoded
once, and numpy puts the ids in their places. No words are kept afterwards. Texts
whose white space could be split differently, and tokenizers with other split
rules, go to the library whole. Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

ID = np.dtype("<u4")
#: Characters split into words at a time, which bounds a worker's memory.
SLICE_CHARS = 4_000_000
#: A space between other white space may belong to the run or to the next word.
UNCLEAR_SPACE = re.compile(r"\s (?=\s|\Z)")
#: Texts that normalisation leaves alone but for their case and white space: one byte per character in Latin-1.
PLAIN_TEXT = re.compile("[\t\n\r -~\u00a1-\u00ff]*")
#: White space, letters, digits and other characters of plain texts, by their byte.
SPACE, LETTER, DIGIT, OTHER = range(4)
KINDS = bytes(SPACE if c.isspace() else LETTER if c.isalpha() else DIGIT if c.isnumeric() else OTHER for c in map(chr, range(256)))
LOWER = bytes(range(256)).decode("latin-1").lower().encode("latin-1")
#: How tokenizers that drop white space cut texts into parts that are encoded on their own.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
#: How byte-level tokenizers cut texts into words that are encoded on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that byte-level vocabularies write as themselves; the others follow as characters from 256 on.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The last byte of a part is written this much higher, so that its tokens differ from those inside a part.
LAST = 0x200
#: Words encoded in one call, where their ids can be told apart.
JOINED_WORDS = 1000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache
def byte_codes() -> np.ndarray:
    """The code point that byte-level vocabularies write for each byte."""
    codes = np.arange(256, dtype="<u4")
    hidden = np.setdiff1d(codes, SHOWN)
    codes[hidden] = 256 + np.arange(len(hidden))
    return codes


def byte_level(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    table = {code: b for b, code in enumerate(byte_codes().tolist())}
    out = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, i in vocabulary.items():
        out[i] = token.translate(table).encode("latin-1", "replace")
    return out


def splits_at_spaces(config: dict) -> bool:
    """True if every word with its leading space is encoded on its own."""
    if config.get("truncation") or config.get("padding"):
        return False
    if any(t.get("lstrip") or t.get("rstrip") or " " in t["content"] for t in config.get("added_tokens", [])):
        return False
    normalizer, split = config.get("normalizer"), config.get("pre_tokenizer") or {}
    if normalizer is None and split.get("type") == "ByteLevel":
        return bool(split.get("use_regex", True)) and not split.get("add_prefix_space")
    first = (split.get("pretokenizers") or [{}])[0]
    steps = [n["type"] for n in (normalizer or {}).get("normalizers", [])]
    drops_spaces = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
    return bool(drops_spaces and "\\s\\p{L}" in first["pattern"].get("Regex", "") and set(steps) <= {"NFC", "Replace", "Lowercase"})


def cuts_parts(config: dict) -> bool:
    """True if white space is dropped and plain texts are cut into ``PARTS``, whose last token tells that they end."""
    normalizers = (config.get("normalizer") or {}).get("normalizers", [])
    first = ((config.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    spaces = all(n["pattern"] == {"Regex": "\\s+"} for n in normalizers if n["type"] == "Replace")
    return spaces and first.get("pattern") == {"Regex": PARTS} and config["model"].get("end_of_word_suffix") == "</w>"


def merger(config: dict, tokens: dict[bytes, int], split: str):
    """The file's merges as the tiktoken library runs them, which takes a fifth of the time; ``tokens`` with their ids.

    None where ids don't follow the order of merges, on which that library relies.
    """
    from tiktoken import Encoding

    model = config["model"]
    made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model.get("merges", [])]
    if model.get("dropout") or model.get("ignore_merges") or made != sorted(set(made)):
        return None
    return Encoding("words", pat_str=split, mergeable_ranks=tokens, special_tokens={})


def part_merger(config: dict):
    """Merges for parts written in the vocabulary's own characters, the last one of each raised by ``LAST``."""
    vocabulary = config["model"]["vocab"]
    tokens = {}
    for token, i in vocabulary.items():
        body = token.removesuffix("</w>")
        if body and body != token:
            tokens[body[:-1] + chr(ord(body[-1]) + LAST)] = i
        elif all(ord(c) < LAST for c in token):
            tokens[token] = i
    single = [tokens.get(chr(c + last)) for c in byte_codes().tolist() for last in (0, LAST)]
    if None in single or max(single) > min((i for t, i in tokens.items() if len(t) > 1), default=len(tokens)):
        return None  # characters of two bytes must be put together before anything else
    return merger(config, {t.encode(): i for t, i in tokens.items()}, f"[^{chr(LAST)}-{chr(2 * LAST)}]*[{chr(LAST)}-{chr(2 * LAST)}]")


def cut_parts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of a plain text in Latin-1 start, and which bytes are no white space; two of it must end the text."""
    signs, kinds = np.frombuffer(data, np.uint8), np.frombuffer(data.translate(KINDS), np.uint8)
    solid = kinds != SPACE
    start = solid & ((kinds != np.r_[np.uint8(SPACE), kinds[:-1]]) | (kinds == DIGIT))
    for at in np.flatnonzero((signs == ord("'")) & start).tolist():
        size = 2 if data[at + 1] in b"stmd" else 3 if data[at + 1 : at + 3] in (b"re", b"ve", b"ll") else 0
        if size:
            start[at + 1], start[at + size] = False, solid[at + size]
    return start, solid


class Encoder:
    """Encodes texts with one tokenizer file, without added special tokens."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self.by_word = splits_at_spaces(config)
        self.lowers = "Lowercase" in str(config.get("normalizer"))
        added = [re.escape(t["content"]) for t in config.get("added_tokens", [])]
        self.added = re.compile("|".join(added) or r"(?!)", re.IGNORECASE)
        vocabulary = self.library.get_vocab()
        self.keeps_spaces = (config.get("pre_tokenizer") or {}).get("type") == "ByteLevel"
        self.marked = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # ids that begin a word, or end a part of one
        self.merges = self.part_merges = None
        if self.by_word and self.keeps_spaces:
            self.marked[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
            self.merges = merger(config, {t: i for i, t in enumerate(byte_level(config["model"]["vocab"])) if t}, SPLIT)
        elif self.by_word and cuts_parts(config):
            self.marked[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
            self.part_merges = part_merger(config)

    def whole(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text as the library encodes it in one go."""
        return [np.array(e.ids, ID).tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Ids of each text, in order; a null text has none."""
        part: list[str] = []
        size = 0
        for text in texts:
            part.append(text or "")
            size += len(part[-1])
            if size >= SLICE_CHARS:
                yield from self._slice(part)
                part, size = [], 0
        yield from self._slice(part)

    def _slice(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self.whole(texts)
        ways: dict[Callable, list[int]] = {self._by_part: [], self._by_word: [], self.whole: []}
        for k, text in enumerate(texts):
            if self.part_merges and PLAIN_TEXT.fullmatch(text) and not self.added.search(text):
                ways[self._by_part].append(k)
            else:
                ways[self.whole if UNCLEAR_SPACE.search(text) else self._by_word].append(k)
        out = [b""] * len(texts)
        for way, own in ways.items():
            for k, ids in zip(own, way([texts[k] for k in own]) if own else [], strict=True):
                out[k] = ids
        return out

    def _by_word(self, texts: list[str]) -> list[bytes]:
        return encode_words(texts, self.whole, self._words)

    def _words(self, data: bytes, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that each begin with a space, and the number of each word's ids; many share one call."""
        found, sizes = [], []
        for k in range(0, len(start) - 1, JOINED_WORDS):
            cuts = start[k : k + JOINED_WORDS + 1]
            text = data[cuts[0] : cuts[-1]].decode()
            if self.keeps_spaces:
                ids = self.merges.encode_to_numpy(text) if self.merges and not self.added.search(text) else np.frombuffer(self.whole([text])[0], ID)
                at = np.flatnonzero(self.marked[ids])
                if len(at) == len(cuts) - 1 and at[0] == 0:
                    found.append(ids)
                    sizes.append(np.diff(at, append=len(ids)))
                    continue
            each = self.whole([" " + word for word in text.split(" ")[1:]])
            found.append(np.frombuffer(b"".join(each), ID))
            sizes.append(np.array([len(ids) // ID.itemsize for ids in each]))
        return np.concatenate(found), np.concatenate(sizes)

    def _by_part(self, texts: list[str]) -> list[bytes]:
        """Plain texts, cut into parts that are encoded on their own."""
        data = "\n".join([*texts, "", ""]).encode("latin-1")
        data = data.translate(LOWER) if self.lowers else data
        start, solid = cut_parts(data)
        ends = np.searchsorted(np.flatnonzero(start), np.cumsum([len(text) + 1 for text in texts]))
        return put_ids(np.frombuffer(data, np.uint8)[solid].tobytes(), np.flatnonzero(start[solid]), ends, self._parts)

    def _parts(self, data: bytes, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts in Latin-1, and the number of each part's ids."""
        last = np.cumsum(1 + (np.frombuffer(data, np.uint8) >= 128))[start[1:] - 1] - 1  # in UTF-8
        codes = byte_codes()[np.frombuffer(data.decode("latin-1").encode(), np.uint8)]
        codes[last] += LAST
        ids = self.part_merges.encode_to_numpy(codes.tobytes().decode("utf-32-le"))
        return ids, np.diff(np.flatnonzero(self.marked[ids]), prepend=-1)


def put_ids(data: bytes, start: np.ndarray, ends: np.ndarray, encode: Callable) -> list[bytes]:
    """Ids of texts made of the words that start at ``start``; ``ends`` counts the words up to the end of each text.

    ``encode`` gets the distinct words, joined, and where they start, with the end of the last one.
    """
    if not len(start):
        return [b""] * len(ends)
    offsets = pa.py_buffer(np.append(start, len(data)).astype(np.int64))
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
    _, offsets, distinct = words.dictionary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(words.dictionary) + 1)
    ids, sizes = encode(distinct.to_pybytes()[: offsets[-1]], offsets)
    which = words.indices.to_numpy()
    size = sizes[which]
    after = np.cumsum(size)
    at = np.repeat((np.cumsum(sizes) - sizes)[which] - after + size, size)
    at += np.arange(len(at))
    found = ids[at].astype(ID, copy=False).tobytes()
    cuts = (np.append(0, after)[np.append(0, ends)] * ID.itemsize).tolist()
    return [found[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def encode_words(texts: list[str], whole: Callable, words: Callable) -> list[bytes]:
    """Ids of texts in which each word is encoded with the space before it, and what precedes the first space on its own.

    ``whole`` encodes a list of texts and ``words`` the distinct words as in ``put_ids``.
    """
    heads = [text.partition(" ")[0] for text in texts]
    rest = [text[len(head) :].encode() for head, text in zip(heads, texts, strict=True)]
    data = b"".join(rest)
    start = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    ends = np.searchsorted(start, np.cumsum([len(r) for r in rest]))
    return [head + ids for head, ids in zip(whole(heads), put_ids(data, start, ends, words), strict=True)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder of a tokenizer file."""
    return Encoder(path)
