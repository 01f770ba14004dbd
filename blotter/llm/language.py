"""Language of a text by its nearest centroid.

Texts become normalised TF-IDF vectors of one to three characters. Each language
has a few centroids, found by clustering a bounded sample of labelled texts; a
text takes the language of the centroid with the highest cosine. Texts that are
far from every centroid are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of the hashed character groups.
CELLS = 4096
#: Texts per language in the sample that the centroids are fitted on, and centroids per language.
SAMPLE, CENTROIDS = 300, 4
#: Languages learned at most, the most frequent ones first.
LANGUAGES = 500
#: A text is rejected below this part of a cosine to their own language that all but a few sampled texts reach.
REJECT, FEW = 0.3, 0.05
SLICE_CHARS = 2_000_000


def count_cells(text: str) -> np.ndarray:
    """Occurrences of each hashed group of one to three characters; all but letters count as spaces."""
    counts = np.zeros(CELLS, np.float32)
    for k in range(0, len(text), SLICE_CHARS):
        part = text[max(0, k - 2) : k + SLICE_CHARS].lower()
        signs = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        signs = np.where((signs < 97) | (signs > 122) & (signs < 192), np.uint32(32), signs)
        group = signs
        for n in range(3):
            if n:
                group = group[:-1] * np.uint32(0x9E3779B1) + signs[n:]
            cells = (group * np.uint32(0x85EBCA6B)) >> np.uint32(20)
            counts += np.bincount(cells, minlength=CELLS)
    counts[(32 * 0x85EBCA6B % 2**32) >> 20] = 0  # single spaces tell nothing
    return counts


@dataclass
class Centroids:
    languages: list[str]  # of each centroid
    vectors: np.ndarray
    weights: np.ndarray
    least: np.ndarray  # cosine below which a text is rejected, of each centroid

    def vector(self, text: str) -> np.ndarray:
        v = np.log1p(count_cells(text)) * self.weights
        return v / max(float(np.linalg.norm(v)), 1e-9)

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is rejected; ``und`` without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0, True
        cosines = self.vectors @ self.vector(text)
        best = int(cosines.argmax())
        score = float(min(1.0, max(0.0, cosines[best])))
        return self.languages[best], score, score < float(self.least[best])


def cluster(vectors: np.ndarray, k: int, turns: int = 10) -> np.ndarray:
    """Centroids of unit vectors by cosine; the first ones are far from each other."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(turns):
        own = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[own == c].sum(0) if (own == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit(labelled: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> Centroids:
    """Fit on ``text`` and ``lang``: about ``sample`` distinct texts of each language, chosen by a hash of the text."""
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("h"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES).collect()
    chances = [F.lit(x) for r in sizes for x in (r["lang"], min(1.0, 1.2 * sample / r["n"]))]
    chance = F.create_map(*chances)[F.col("lang")] if chances else F.lit(0.0)
    chosen = rows.where(F.pmod("h", F.lit(1_000_003)) < chance * 1_000_003)  # in the scan itself, so that few texts move

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array([any(map(str.isalpha, x.as_py())) for x in batch["text"]], pa.bool_()))
            cells = [count_cells(x.as_py()).tobytes() for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["h"], pa.array(cells, pa.binary())], ["lang", "h", "cells"])

    found = chosen.dropDuplicates(["lang", "h"]).select("lang", "h", "text").mapInArrow(run, "lang string, h long, cells binary")
    texts = sorted((r["lang"], r["h"], r["cells"]) for r in found.collect() if any(r["cells"]))  # bounded by sample and languages
    if not texts:
        return Centroids([], np.zeros((0, CELLS), np.float32), np.ones(CELLS, np.float32), np.zeros(0))
    counts = np.stack([np.frombuffer(c, np.float32) for _, _, c in texts])
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    vectors = np.log1p(counts) * weights
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    labels = np.array([lang for lang, _, _ in texts])
    names, centres, least = [], [], []
    for lang in sorted(set(labels)):
        own = vectors[labels == lang]
        found_centres = cluster(own, centroids)
        usual = np.quantile((own @ found_centres.T).max(1), FEW, method="higher")
        least += [REJECT * usual] * len(found_centres)
        names += [str(lang)] * len(found_centres)
        centres.append(found_centres)
    return Centroids(names, np.vstack(centres).astype(np.float32), weights, np.array(least))


def identify(documents: DataFrame, model: Centroids) -> DataFrame:
    """Predict the language of every whole text from the text alone.

    Returns ``doc_id, lang_pred, score, rejected``. A text that is null or has
    no letter gets ``und``, score 0, and is rejected. Repeated rows are answered
    one by one; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(model.nearest(x.as_py()) for x in batch["text"]), strict=True)) or [[], [], []]
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found, kinds)], ["doc_id", "lang_pred", "score", "rejected"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_identified(documents: DataFrame, model: Centroids) -> DataFrame:
    """The documents, with all their columns, whose text the model does not reject."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not model.nearest(x.as_py())[2] for x in batch["text"]], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def held_out() -> Column:
    """One document in five, by its id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
