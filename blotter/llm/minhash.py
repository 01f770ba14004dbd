"""Near-duplicate documents by min-max hashing of their word shingles.

Under each permutation of the shingles both the smallest and the largest value
are kept: two almost independent samples for one hash evaluation. Five values
make a band; documents that share a band are candidates. Texts with equal
shingles count as one. Within a band all documents are first compared with one
of them; only pairs that these links leave in different components are compared
after that, so large groups of copies don't need all their pairs. A link counts
only if the full shingle sets confirm it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.graph import components
from blotter.llm.hashing import mix, shingle_sets, slices
from blotter.session import run_folder

WORDS = 5
#: Hash evaluations per shingle; each gives two values.
HASHES = 64
BAND = 5

_FACTORS = mix(np.arange(1000, 1000 + HASHES, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest and largest value of each non-empty set under each permutation."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), 2 * HASHES), np.uint64)
    for k, factor in enumerate(_FACTORS):
        values = flat * factor
        out[:, 2 * k] = np.minimum.reduceat(values, starts)
        out[:, 2 * k + 1] = np.maximum.reduceat(values, starts)
    return out


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash per band of each signature."""
    count = signature.shape[1] // BAND
    parts = mix(signature[:, : count * BAND]).reshape(len(signature), count, BAND)
    weights = mix(np.arange(1, BAND + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((parts * weights).sum(2, dtype=np.uint64) + np.arange(count, dtype=np.uint64))


def lanes(signature: np.ndarray) -> np.ndarray:
    """Four mixed bits of each value, sixteen to a number."""
    bits = (mix(signature) & np.uint64(15)).reshape(len(signature), -1, 16)
    return (bits << np.arange(0, 64, 4, dtype=np.uint64)).sum(2, dtype=np.uint64)


def most_apart(percent: int) -> int:
    """Values in which two sets at the threshold differ by their four bits, but for one pair in 100,000."""
    differ = (1 - percent / 100) * 15 / 16
    count = 2 * HASHES
    return math.ceil(count * differ + 4.3 * math.sqrt(count * differ * (1 - differ)))


SKETCHES_SQL = "doc_id long, n long, key1 long, key2 long, lanes array<long>, bands array<long>"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
    for batch in batches:
        done = 0
        for part in slices(x.as_py() for x in batch["text"]):
            sets = shingle_sets(part, WORDS)
            size = np.array([len(s) for s in sets], np.int64)
            full = [s if len(s) else np.zeros(1, np.uint64) for s in sets]
            found = signatures(full)
            keys = [np.array([mix(s ^ np.uint64(k)).sum(dtype=np.uint64) for s in full]).view(np.int64) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(done, len(part)), pa.array(size), *map(pa.array, keys), rows(lanes(found)), rows(bands(found))],
                ["doc_id", "n", "key1", "key2", "lanes", "bands"],
            )
            done += len(part)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in slices(x.as_py() for x in batch["text"]):
            sets = [pa.array(s.view(np.int64)) for s in shingle_sets(part, WORDS)]
            offsets = pa.array(np.cumsum([0] + [len(s) for s in sets]), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(sets))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(part)), lists], ["node", "shingles"])
            done += len(part)


def _overlap(a: str, b: str, percent: int) -> Column:
    """Whether two sets share at least ``percent`` of their union: of both sizes together, it counts them twice."""
    return (100 + percent) * F.size(F.array_intersect(a, b)) >= percent * (F.size(a) + F.size(b))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sets share at least ``percent`` of their union."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_overlap("set_a", "set_b", percent)).select("a", "b")


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns ``doc_id, n_shingles, component_id, kept``: the number of distinct
    runs of five words, the smallest ``doc_id`` reachable by links, and whether
    that is the document itself. A text of fewer words is one shingle; null
    texts and texts without words have none and are linked with nothing.
    Repeated rows get equal answers; other columns are ignored.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(_sketch, SKETCHES_SQL), "sketches")
    full = sketches.where("n > 0")
    first = full.groupBy("key1", "key2", "n").agg(F.min(F.struct("doc_id", "lanes", "bands")).alias("d"))
    first = stored(first.select("key1", "key2", F.col("d.doc_id").alias("node"), "n", "d.lanes", "d.bands"), "first")

    shared = first.select("node", "n", F.explode("bands").alias("band"))
    leaders = shared.groupBy("band").agg(F.min("node").alias("a"), F.min_by("n", "node").alias("n_a"), F.count("node").alias("c")).where("c > 1")
    banded = stored(shared.join(leaders, "band").select("band", "a", "n_a", F.col("node").alias("b"), "n"), "banded")
    alike = lambda x, y: (100 * F.least(x, y) >= percent * F.greatest(x, y))
    wanted = banded.select(F.col("b").alias("doc_id")).distinct()
    sets = stored(texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_shingles, "node long, shingles array<long>"), "sets")
    star = banded.where((F.col("a") != F.col("b")) & alike(F.col("n_a"), F.col("n"))).select("a", "b").distinct()
    links = stored(_confirmed(star, sets, percent), "star_links")

    # Bands whose documents are not yet in one component.
    grouped = banded.select("band", F.col("b").alias("node"), "n").join(components(links), "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    split = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    sketch = first.select("node", "bands", *[F.col("lanes")[k].alias(f"l{k}") for k in range(HASHES // 8)])
    open_bands = stored(grouped.join(split.select("band"), "band").join(sketch, "node").join(sets, "node"), "open")
    x, y = (open_bands.select([F.col(c).alias(f"{side}_{c}") for c in open_bands.columns]) for side in "xy")
    apart = F.lit(0)
    for k in range(HASHES // 8):
        bits = F.col(f"x_l{k}").bitwiseXOR(F.col(f"y_l{k}"))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2)).bitwiseAND(F.lit(0x1111111111111111))
        apart = apart + F.bit_count(bits)
    condition = (F.col("x_band") == F.col("y_band")) & (F.col("x_node") < F.col("y_node")) & (F.col("x_component") != F.col("y_component"))
    # The join itself checks the full sets, once per pair: in the first band that both share.
    once = F.array_min(F.array_intersect("x_bands", "y_bands")) == F.col("x_band")
    linked = _overlap("x_shingles", "y_shingles", percent)
    cross = x.join(y, condition & alike(F.col("x_n"), F.col("y_n")) & (apart <= most_apart(percent)) & once & linked)
    more = cross.select(F.col("x_node").alias("a"), F.col("y_node").alias("b"))
    groups = components(links.unionByName(more))

    classes = first.join(groups, "node", "left").select("key1", "key2", F.coalesce("component", "node").alias("component"))
    found = sketches.join(classes, ["key1", "key2"], "left")
    own = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id")).withColumn("kept", F.col("component_id") == F.col("doc_id"))
