"""Hard negatives: rows of another label that are nearly as similar to an anchor as its own.

Similarity is the inner product of vectors of whole numbers. Every row stores its angles to
a few reference directions. By the triangle inequality two such angles bound the angle
between two vectors, and times the norms its cosine bounds the inner product. Rows are laid
out by their nearest direction and angle, so neighbouring rows have similar bounds: a chunk
of them is only multiplied with the anchors whose window of scores the bounds can reach.
What is skipped changes the cost only, never the result.

Anchors are taken in blocks of bounded size. Each block passes over the stored rows twice,
for the positives and then for the negatives, and a task keeps only its best rows for each
anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from brierworks.session import fresh_dir, materialize, release

CHUNK_ROWS = 1024
SAMPLE_ROWS = 1000
ANGLE_MARGIN = 1e-5  # wider than the rounding errors of stored angles and of cosines
INDEX = ("vec_id bigint, label bigint, anchor boolean, nearest int, angle float, norm double, angles binary, "
         "vector binary")
POSITIVES = "anchor_id bigint, positive_id bigint, score bigint"
MINED = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"


class Vectors(NamedTuple):
    """Index rows as arrays, one row each."""
    ids: np.ndarray
    labels: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    values: np.ndarray


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, label, vector)`` with each component of ``embedding`` times ``scale``, rounded
    down. Rows with a null id, label or vector, or any null or non-finite component, are left
    out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return (rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)
            .select("vec_id", "label", whole.alias("vector")))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, directions: int = 16,
                        block_anchors: int = 4096) -> DataFrame:
    """For each anchor and each of its positives, the best negatives below the positive.

    ``rows (vec_id, label, vector)`` hold whole numbers without nulls; scores must fit 53 bits.
    Anchors are the rows that satisfy ``is_anchor``. Higher scores come first, then smaller
    ids. Positives are the first ``positives`` other rows of the anchor's label; negatives the
    first ``negatives`` rows of another label whose score is ``least_percent`` to
    ``most_percent`` of the positive's. Returns ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id`` and both scores; an anchor without positives or negatives has no row.

    Missing components at the end of a shorter vector count as 0. Of several rows with one id
    only one takes part, the same in each run.

    The reference directions come from ``SAMPLE_ROWS`` rows, drawn by hash of the id. The driver
    holds that sample and one block of about ``block_anchors`` anchors at a time.
    """
    spark = rows.sparkSession
    index, kind = _index(rows, is_anchor, directions)
    anchors = index.where("anchor").select("vec_id", "label", "norm", "angles", "vector")
    blocks = -(-anchors.count() // block_anchors)
    home = fresh_dir(spark, "hard-negatives")
    spark.createDataFrame([], MINED).write.parquet(home)
    for block in range(blocks):
        members = _vectors(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow(), kind)
        pairs = _best_positives(index, members, positives, kind).collect()
        _best_negatives(index, members, pairs, negatives, (least_percent, most_percent), kind).write.mode(
            "append").parquet(home)
    release(index)
    return spark.read.schema(MINED.replace("anchor_id", "rank int, anchor_id")).parquet(home).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _index(rows: DataFrame, is_anchor: Column, directions: int) -> tuple[DataFrame, np.dtype]:
    """The stored rows, by nearest direction and angle, and the number type of their vectors."""
    size, most = rows.agg(F.max(F.size("vector")),
                          F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()
    size, kind = size or 0, np.dtype(np.min_scalar_type(-(most or 0) - 1)).newbyteorder("<")
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("vector")))
    plain = rows.select("vec_id", F.xxhash64(F.col("label").cast("string")).alias("label"),
                        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), padded.alias("vector"))
    sample = plain.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE_ROWS).select("vector").collect()
    references = spread_directions(np.array([r[0] for r in sample], dtype=float).reshape(len(sample), size), directions)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, size)
            norms, angles = angles_to(values.astype(float), references)
            nearest = angles.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").cast(pa.int64()), batch.column("label"), batch.column("anchor"),
                 pa.array(nearest, pa.int32()), pa.array(angles[np.arange(len(nearest)), nearest]), pa.array(norms),
                 _as_binary(angles), _as_binary(values.astype(kind))], [f.split()[0] for f in INDEX.split(", ")])

    measured = plain.mapInArrow(measure, INDEX)
    rest = F.struct(*[c for c in measured.columns if c != "vec_id"])
    once = measured.groupBy("vec_id").agg(F.min(rest).alias("row")).select("vec_id", "row.*")
    laid_out = once.repartitionByRange("nearest", "angle", "vec_id").sortWithinPartitions("nearest", "angle", "vec_id")
    return materialize(laid_out, "vector-angles"), kind


def _as_binary(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def spread_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors along some of the given vectors, each as far from the others as possible;
    one axis if all are zero."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    chosen, closest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms of the vectors, and their angles to the references; a right angle for zero."""
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (vectors @ references.T) / np.maximum(norms, 1e-300)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1)).astype("<f4")


def score_bounds(chunk: Vectors, anchors: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, bounds of its scores with all rows of the chunk."""
    low, high = chunk.angles.min(axis=0), chunk.angles.max(axis=0)
    least = np.maximum(anchors.angles - high, low - anchors.angles).max(axis=1) - ANGLE_MARGIN
    most = (anchors.angles + high).min(axis=1) + ANGLE_MARGIN
    norms = np.array([chunk.norms.min(), chunk.norms.max()]) * anchors.norms[:, None]
    slack = 1 + 1e-9 * norms[:, 1]
    upper = (np.cos(np.clip(least, 0, np.pi))[:, None] * norms).max(axis=1) + slack
    lower = (np.cos(np.clip(most, 0, np.pi))[:, None] * norms).min(axis=1) - slack
    return lower, upper


def _vectors(rows: pa.Table | pa.RecordBatch, kind: np.dtype) -> Vectors:
    def matrix(name: str, dtype: str | np.dtype) -> np.ndarray:
        return np.frombuffer(b"".join(rows.column(name).to_pylist()), dtype).reshape(rows.num_rows, -1).astype(float)

    ids, labels, norms = (np.asarray(rows.column(c)) for c in ("vec_id", "label", "norm"))
    return Vectors(ids, labels, norms, matrix("angles", "<f4"), matrix("vector", kind))


def _chunks(batches: Iterable[pa.RecordBatch], kind: np.dtype) -> Iterator[Vectors]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            yield _vectors(batch.slice(start, CHUNK_ROWS), kind)


def _best(found: list[np.ndarray], count: int, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` rows ``(group, id, score)`` of each group, and for each group the
    score that another row needs to get among them."""
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
    starts = np.searchsorted(rows[0], np.arange(groups + 1))
    rank = np.arange(rows.shape[1]) - starts[rows[0]]
    needed = np.full(groups, np.iinfo(np.int64).min)
    full = np.diff(starts) >= count
    needed[full] = rows[2, starts[:-1][full] + count - 1]
    return rows[:, rank < count], needed


def _best_positives(index: DataFrame, anchors: Vectors, count: int, kind: np.dtype) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        best, needed = np.empty((3, 0), np.int64), np.full(len(own.ids), np.iinfo(np.int64).min)
        for chunk in _chunks(batches, kind):
            near = np.flatnonzero((score_bounds(chunk, own)[1] >= needed) & np.isin(own.labels, chunk.labels))
            scores = chunk.values @ own.values[near].T
            row, at = np.nonzero((scores >= needed[near]) & (chunk.labels[:, None] == own.labels[near])
                                 & (chunk.ids[:, None] != own.ids[near]))
            if len(row):
                found = np.stack([near[at], chunk.ids[row], scores[row, at].astype(np.int64)])
                best, needed = _best([best, found], count, len(own.ids))
        yield pa.RecordBatch.from_arrays([pa.array(own.ids[best[0]]), pa.array(best[1]), pa.array(best[2])],
                                         ["anchor_id", "positive_id", "score"])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    return (index.select("vec_id", "label", "norm", "angles", "vector").mapInArrow(search, POSITIVES)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).drop("rank"))


def _best_negatives(index: DataFrame, anchors: Vectors, pairs: list[Row], count: int, percent: tuple[int, int],
                    kind: np.dtype) -> DataFrame:
    place = {int(a): i for i, a in enumerate(anchors.ids)}
    listed = sorted((place[r.anchor_id], r.positive_id, r.score, -(-percent[0] * r.score // 100),
                     percent[1] * r.score // 100) for r in pairs)
    windows = np.array([w for w in listed if w[3] <= w[4]], dtype=np.int64).reshape(-1, 5).T
    shared = index.sparkSession.sparkContext.broadcast((anchors, windows))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (anchor, positive, positive_score, least, most) = shared.value
        searched, first, sizes = np.unique(anchor, return_index=True, return_counts=True)
        own = Vectors(*(values[searched] for values in own))
        best, needed = np.empty((3, 0), np.int64), least
        top = np.maximum.reduceat(most, first) if len(first) else most
        for chunk in _chunks(batches, kind) if len(first) else ():
            bottom = np.minimum.reduceat(needed, first)
            lower, upper = score_bounds(chunk, own)
            near = np.flatnonzero((upper >= bottom) & (lower <= top))
            scores = chunk.values @ own.values[near].T
            row, at = np.nonzero((scores >= bottom[near]) & (scores <= top[near])
                                 & (chunk.labels[:, None] != own.labels[near]))
            score, at_anchor = scores[row, at].astype(np.int64), near[at]
            # Each hit is tried in the windows of all positives of its anchor.
            repeats = sizes[at_anchor]
            hit = np.repeat(np.arange(len(row)), repeats)
            window = first[at_anchor][hit] + np.arange(len(hit)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
            fits = (score[hit] >= needed[window]) & (score[hit] <= most[window])
            if fits.any():
                found = np.stack([window[fits], chunk.ids[row[hit[fits]]], score[hit[fits]]])
                best, reached = _best([best, found], count, len(least))
                needed = np.maximum(least, reached)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own.ids[np.searchsorted(searched, anchor[best[0]])]), pa.array(positive[best[0]]),
             pa.array(best[1]), pa.array(positive_score[best[0]]), pa.array(best[2])],
            [f.split()[0] for f in MINED.split(", ")])

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (index.select("vec_id", "label", "norm", "angles", "vector").mapInArrow(search, MINED)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))
