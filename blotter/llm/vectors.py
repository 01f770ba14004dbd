"""Near-duplicate embeddings by sorted projection passes.

Equal vectors are searched as one. In each pass the vectors of a label are
ordered by a string of random hash bits, which are the signs of random projections
from the label's mean, so that close vectors tend to stand side by side. Labels
with more vectors get more passes. Each is compared with its nearest places in that order, and the
pairs that cosine confirms in any pass are joined to groups. Inside a group all
vectors are then compared, in blocks, to count every link exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.graph import components
from blotter.session import run_folder

COSINE = 0.93
#: Passes at least; more are made until a pair at the threshold is missed once in 20,000 times.
PASSES, BITS, WINDOW, MISSED = 32, 64, 16, 1 / 20_000
#: Where most vectors of a label are nearly linked, passes are counted for this cosine from the mean.
LEAST_CENTRED = 0.7
#: Vectors of a group that are compared with each other in one task.
BLOCK = 1024


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors at length one, in double precision."""
    for batch in batches:
        rows = []
        for vec_id, label, v in zip(*(batch[c].to_pylist() for c in ("vec_id", "label", "embedding")), strict=True):
            x = np.array([np.nan if c is None else c for c in v or []], np.float64)
            size = np.abs(x).max(initial=0)
            if label is not None and np.isfinite(size) and size > 0:
                x /= size
                rows.append((vec_id, str(label), (x / np.linalg.norm(x)).tobytes()))
        if rows:
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, (pa.int64(), pa.string(), pa.binary()))), ["vec_id", "label", "unit"])


def passes(vectors: int, mean_cosine: float, cosine: float) -> int:
    """Passes for a label: a pair must agree in as many bits as leave one window of vectors."""
    centred = min(max((cosine - mean_cosine) / max(1 - mean_cosine, 1e-9), LEAST_CENTRED), 0.9999)
    agree = (1 - np.arccos(centred) / np.pi) ** max(1.0, np.log2(vectors / WINDOW))
    return max(PASSES, int(np.ceil(np.log(MISSED) / np.log1p(-agree))))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the vectors of each label and length in a batch."""
    for batch in batches:
        rows = batch.to_pandas()
        out = [(label, size, len(own), np.frombuffer(b"".join(own)).reshape(len(own), -1).sum(0).tobytes()) for (label, size), own in rows.groupby(["label", "size"])["unit"]]
        if out:
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out, strict=True), kinds)), ["label", "size", "n", "total"])


def _means(cosine: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        n = int(rows["n"].sum())
        mean = np.frombuffer(b"".join(rows["total"])).reshape(len(rows), -1).sum(0) / n
        return pd.DataFrame({"label": [key[0]], "size": [key[1]], "mean": [mean.tobytes()], "passes": [passes(n, float(mean @ mean), cosine)]})

    return run


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector once per pass, with its hash bits in that pass."""
    for batch in batches:
        units = batch["unit"].to_pylist()
        for size in {len(u) for u in units}:
            own = pa.array([k for k, u in enumerate(units) if len(u) == size])
            part = batch.take(own)
            x = np.frombuffer(b"".join(part["unit"].to_pylist())).reshape(len(own), -1)
            centred = x - np.frombuffer(b"".join(batch["mean"].take(own).to_pylist())).reshape(x.shape)
            turns = batch["passes"].take(own).to_numpy()
            for turn in range(turns.max()):
                now = np.flatnonzero(turns > turn)
                planes = np.random.default_rng(turn).standard_normal((x.shape[1], BITS))
                codes = [c.tobytes() for c in np.packbits(centred[now] @ planes > 0, axis=1)]
                order = [pa.array([turn] * len(now), pa.int32()), pa.array(codes, pa.binary())]
                yield pa.RecordBatch.from_arrays([*order, *(part[c].take(pa.array(now)) for c in ("label", "vec_id", "unit"))], ["pass", "code", "label", "vec_id", "unit"])


def _neighbours(cosine: float):
    """Links between vectors that stand close in the order, as a forest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks()
            kept = table.slice(max(0, table.num_rows - WINDOW)).to_batches()[0]
            ids = table["vec_id"].to_numpy()
            places = table.select(["pass", "label"]).to_pandas()
            units = table["unit"].to_pylist()
            place = (places.ne(places.shift()).any(axis=1) | pd.Series(map(len, units)).diff().ne(0)).cumsum().to_numpy()
            a, b = [], []
            for start in np.unique(place, return_index=True)[1].tolist():
                end = int(np.searchsorted(place, place[start], "right"))
                x = np.frombuffer(b"".join(units[start:end])).reshape(end - start, -1)
                for d in range(1, min(WINDOW, end - start - 1) + 1):
                    near = np.flatnonzero(np.einsum("ij,ij->i", x[:-d], x[d:]) >= cosine) + start
                    a.append(near)
                    b.append(near + d)
            if not a or not len(a := np.concatenate(a)):
                continue
            b, low = np.concatenate(b), np.arange(len(ids))
            while True:  # the lowest place that each one reaches
                before = low.copy()
                np.minimum.at(low, b, low[a])
                np.minimum.at(low, a, low[b])
                if (low == before).all():
                    break
            linked = np.flatnonzero(low != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[low[linked]]), pa.array(ids[linked])], ["a", "b"])

    return run


def _count_links(cosine: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(rows["unit"])).reshape(len(rows), -1)
        first, second = ((rows["block"] == b).to_numpy() for b in key[1:])
        linked = x[first] @ x[second].T >= cosine
        if key[1] == key[2]:
            np.fill_diagonal(linked, False)
            return pd.DataFrame({"vec_id": rows["vec_id"], "n": linked.sum(1)})
        return pd.DataFrame({"vec_id": pd.concat([rows["vec_id"][first], rows["vec_id"][second]]), "n": np.r_[linked.sum(1), linked.sum(0)]})

    return run


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors of equal label with at least that cosine.

    Returns ``vec_id, n_links, component_id, kept``. Vectors without a label,
    null or zero vectors and those with null or non-finite components link with
    nothing, nor do vectors of different length. Rows with the same ``vec_id``
    count as one vector. Other columns are ignored.
    """
    spark, folder = embeddings.sparkSession, run_folder(embeddings.sparkSession, "vectors")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    once = embeddings.select("vec_id", "label", "embedding").dropDuplicates(["vec_id"])
    units = stored(once.mapInArrow(_units, "vec_id long, label string, unit binary"), "units")
    same = units.groupBy("label", "unit").agg(F.min("vec_id").alias("vec_id"), F.count("vec_id").alias("times"))
    same = stored(same.withColumn("size", F.length("unit")), "same")
    sums = same.select("label", "size", "unit").mapInArrow(_sums, "label string, size int, n long, total binary")
    means = stored(sums.groupBy("label", "size").applyInPandas(_means(cosine), "label string, size int, mean binary, passes int"), "means")
    coded = same.join(means, ["label", "size"]).select("vec_id", "label", "unit", "mean", "passes").mapInArrow(_codes, "pass int, code binary, label string, vec_id long, unit binary")
    order = ["pass", "label", "code", "vec_id"]
    coded = stored(coded, "coded").repartitionByRange(*order).sortWithinPartitions(*order)
    found = coded.mapInArrow(_neighbours(cosine), "a long, b long").distinct()
    copied = same.where("times > 1").select("label", "unit", F.col("vec_id").alias("a"))
    found = found.unionByName(units.join(copied, ["label", "unit"]).where("a != vec_id").select("a", F.col("vec_id").alias("b")))
    groups = stored(components(found), "groups")

    sizes = groups.groupBy("component").agg(F.ceil(F.count("node") / BLOCK).alias("blocks"))
    members = groups.join(sizes, "component").join(units, F.col("node") == F.col("vec_id"))
    members = members.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "vec_id", "block", "unit")
    counts = members.groupBy("component", "low", "high").applyInPandas(_count_links(cosine), "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    joined = embeddings.select("vec_id").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").join(counts, "vec_id", "left")
    own = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept"))
