"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

The features of a text are the words it contains and the word beginnings that are
frequent in it, out of a bounded vocabulary; beginnings catch the many forms of one
abusive stem in languages that inflect or compound words. One weight vector serves all severity grades; ordered thresholds cut the weighted sum:
``P(grade >= k) = sigmoid(weights . features - threshold[k])``. The sum of these
probabilities is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brierworks.llm.tokens import NON_ALPHANUMERIC, hash_tokens, slices


STEM_CHARS = 5


class SeverityModel(NamedTuple):
    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit_severity(graded: DataFrame, vocabulary_size: int = 500, sample_rows: int = 20_000,
                 least_texts: int = 5, least_distance: float = 25.0, penalty: float = 0.02) -> SeverityModel:
    """Fit on ``graded (text, grade)`` with grades 0, 1, 2, ...; null grades are left out.

    The vocabulary is chosen from all graded texts: the features whose share of texts
    differs most between grade 0 and the others, each in ``least_texts`` texts or more.
    The difference is the squared distance from the expected count over that count;
    features below ``least_distance`` differ by chance and are left out.
    The weights are fitted on at most ``sample_rows`` texts, drawn by hash, so what the
    driver holds is bounded by these two parameters.
    """
    graded = graded.where("grade is not null").select("text", F.col("grade").cast("int").alias("grade"),
                                                      F.xxhash64("text").alias("text_key"))
    listed = "grade int, text_key bigint, features array<bigint>"
    features = graded.mapInArrow(_feature_lists(None), listed)
    totals = {r["high"]: r["n"] for r in graded.groupBy((F.col("grade") > 0).alias("high"))
              .agg(F.count("*").alias("n")).collect()}
    high, low = totals.get(True, 0), totals.get(False, 0)
    if not high or not low:
        return SeverityModel(np.empty(0, np.int64), np.empty(0), np.array([-20.0 if high else 20.0]))
    counts = features.select("grade", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("texts"), F.count_if(F.col("grade") > 0).alias("high"))
    expected = F.col("texts") * (high / (high + low))
    distance = (F.col("high") - expected) ** 2 / expected
    chosen = (counts.where((F.col("texts") >= least_texts) & (distance >= least_distance))
              .orderBy(distance.desc(), "feature").limit(vocabulary_size))
    vocabulary = np.sort(np.array([r["feature"] for r in chosen.select("feature").collect()], dtype=np.int64))
    rows = graded.mapInArrow(_feature_lists(vocabulary), listed).orderBy("text_key").limit(sample_rows).collect()
    held = np.zeros((len(rows), len(vocabulary)))
    for i, row in enumerate(rows):
        held[i, np.searchsorted(vocabulary, row["features"])] = 1
    return SeverityModel(vocabulary, *fit_ordinal(held, np.array([r["grade"] for r in rows]), penalty))


def _feature_lists(vocabulary: np.ndarray | None):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, feature = text_features(part.column("text"), vocabulary)
                bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(feature, pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("grade"), part.column("text_key"), lists],
                                                 ["grade", "text_key", "features"])
    return read


def text_features(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and feature, by text: each word of the text once, and each
    beginning of ``STEM_CHARS`` letters that at least one in a hundred words has. With a
    sorted ``vocabulary`` only its features are returned."""
    words, bounds = hash_tokens(texts, NON_ALPHANUMERIC, fold_case=True)
    stems, _ = hash_tokens(texts, NON_ALPHANUMERIC, fold_case=True, first_chars=STEM_CHARS)
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    found = [_counted(text, words.view(np.int64), vocabulary), _counted(text, ~stems.view(np.int64), vocabulary)]
    frequent = found[1][2] * 100 >= sizes[found[1][0]]
    owner = np.concatenate([found[0][0], found[1][0][frequent]])
    feature = np.concatenate([found[0][1], found[1][1][frequent]])
    order = np.argsort(owner, kind="stable")
    return owner[order], feature[order]


def _counted(text: np.ndarray, features: np.ndarray, vocabulary: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Distinct pairs of text and feature with their number of occurrences."""
    if vocabulary is not None:
        at = np.minimum(np.searchsorted(vocabulary, features), len(vocabulary) - 1)
        known = vocabulary[at] == features
        text, features = text[known], features[known]
    order = np.lexsort((features, text))
    text, features = text[order], features[order]
    first = np.ones(len(text), dtype=bool)
    first[1:] = (text[1:] != text[:-1]) | (features[1:] != features[:-1])
    places = np.flatnonzero(first)
    return text[places], features[places], np.diff(places, append=len(text))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, penalty: float,
                steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of largest penalised likelihood.

    Newton steps, halved while they would not improve the fit, alternate between the
    weights and the thresholds; the likelihood is concave in both together. Grades without rows get no threshold of their own.
    """
    levels, grades = np.unique(grades, return_inverse=True)
    weights = np.zeros(features.shape[1])
    above = np.array([(grades >= k).mean() for k in range(1, len(levels))])
    inner = np.log((1 - above) / above) if len(above) else np.array([20.0])
    for _ in range(steps):
        score = features @ weights
        low, high, chance = _cell(inner, grades, score)
        slope = low + high - 1
        curve = low * (1 - low) + high * (1 - high)
        pull = penalty * weights - features.T @ slope
        bend = (features * curve[:, None]).T @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, pull)
        reached = _penalised_loss(features, weights, inner, grades, penalty)
        while _penalised_loss(features, weights - step, inner, grades, penalty) > reached + 1e-9:
            step /= 2
        weights = weights - step
        low, high, chance = _cell(inner, grades, features @ weights)
        rise, fall = high * (1 - high) / chance, low * (1 - low) / chance
        gradient = np.zeros(len(inner))
        hessian = np.zeros((len(inner), len(inner)))
        for k in range(len(inner)):
            upper, lower = grades == k, grades == k + 1
            gradient[k] = rise[upper].sum() - fall[lower].sum()
            hessian[k, k] = ((rise * (1 - 2 * high) - rise ** 2)[upper].sum()
                             - (fall * (1 - 2 * low) + fall ** 2)[lower].sum())
            if k:
                hessian[k, k - 1] = hessian[k - 1, k] = (rise * fall)[upper].sum()
        move = np.linalg.solve(hessian - 1e-6 * np.eye(len(inner)), gradient)
        reached = _penalised_loss(features, weights, inner, grades, penalty)
        while (np.any(np.diff(inner - move) <= 0)  # the thresholds stay in order
               or _penalised_loss(features, weights, inner - move, grades, penalty) > reached + 1e-9):
            move /= 2
        inner = inner - move
        if max(np.abs(step).max(initial=0), np.abs(move).max()) < 1e-6:
            break
    # A missing grade shares the threshold of the next grade that has rows.
    return weights, np.array([inner[np.searchsorted(levels[1:], k)] for k in range(1, int(levels[-1]) + 1)] or [20.0])


def _penalised_loss(features: np.ndarray, weights: np.ndarray, thresholds: np.ndarray, grades: np.ndarray,
                    penalty: float) -> float:
    return penalty / 2 * weights @ weights - np.log(_cell(thresholds, grades, features @ weights)[2]).sum()


def _cell(thresholds: np.ndarray, grades: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distribution function below and above each row's grade, and their difference."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    low, high = (_sigmoid(edges[grades + k] - score) for k in (0, 1))
    return low, high, np.maximum(high - low, 1e-12)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """All columns of ``docs`` but ``text``, and for each text ``expected_severity``
    (0 to the highest grade), ``severity`` (the highest grade that is more likely
    reached than not) and ``toxic`` (``severity > 0``). Null and empty texts contain no
    word and get the values of a text without any listed word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("text", "expected_severity", "severity", "toxic")]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, thresholds = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                total = np.zeros(part.num_rows)
                if len(vocabulary):
                    text, feature = text_features(part.column("text"), vocabulary)
                    held = weights[np.searchsorted(vocabulary, feature)]
                    total = np.bincount(text, weights=held, minlength=part.num_rows)
                reached = _sigmoid(total[:, None] - thresholds)
                severity = (reached > 0.5).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(reached.sum(axis=1)), pa.array(severity, pa.int32()),
                     pa.array(severity > 0)], [*kept, "expected_severity", "severity", "toxic"])

    schema = docs.select(*kept, F.lit(0.0).alias("expected_severity"), F.lit(0).alias("severity"),
                         F.lit(True).alias("toxic")).schema
    return docs.select(*kept, "text").mapInArrow(score, schema)
