"""Toxicity scores learned from confirmed toxic and unlabelled documents.

Unlabelled text contains toxic documents too, so treating it as clean would
teach the classifier to miss them.  The risk on unlabelled text is therefore
corrected by the share of toxic documents (the class prior), and the corrected
part is kept non-negative so that the model cannot win by overfitting it.

Every document that may be learned from takes part: the features are chosen by
counts over all of them, and each block of them trains a model of its own
beside the same toxic documents.  The mean of these models is the result, so
the work spreads over the cluster and no document is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.llm.learning import Adam, Rows, list_column, sigmoid
from paygrid.llm.texts import Chunk, chunks, mix

WIDTH = 1 << 18
THRESHOLD = 0.7
# Insults are inflected, so beginnings of words (in bytes) count beside whole words.
STEMS = (4, 5, 6, 7, 8)
# A feature counts by its share of a text's words, in percent, up to this many:
# one suspicious word in a long text says little, the same in a short one much.
MOST_PERCENT = 3.0
# Unlabelled documents that train one model.
BLOCK = 12_000

# Words here are runs of letters; bytes above 127 belong to letters.
_BREAKS = np.ones(256, dtype=bool)
_BREAKS[ord("A"):ord("Z") + 1] = False
_BREAKS[ord("a"):ord("z") + 1] = False
_BREAKS[128:] = False


@dataclass
class ToxicityModel:
    """Weights of the features that speak for or against toxicity."""

    weights: np.ndarray
    bias: float

    def scores(self, chunk: Chunk) -> np.ndarray:
        """Probability-like score of each text."""
        owners, features, shares = word_shares(chunk, self.weights != 0)
        total = np.bincount(owners, self.weights[features] * shares, minlength=len(chunk))
        return sigmoid(total + self.bias)


def word_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of every word and word beginning."""
    starts, ends = chunk.words
    words = chunk.owners(chunk.word_offsets)
    owners, features = [words], [chunk.word_hashes]
    for size in STEMS:
        long = ends - starts > size
        owners.append(words[long])
        features.append(mix(chunk.hashes(starts[long], starts[long] + size) + np.uint64(size)))
    hashed = np.concatenate(features) & np.uint64(WIDTH - 1)
    return np.concatenate(owners), hashed.astype(np.int64)


def word_shares(chunk: Chunk, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and share of words of each text's wanted features."""
    owners, features = word_features(chunk)
    kept = wanted[features]
    seen, times = np.unique(owners[kept] * WIDTH + features[kept], return_counts=True)
    owners = seen // WIDTH
    words = np.diff(chunk.word_offsets)[owners]
    return owners, seen % WIDTH, np.minimum(100.0 * times / words, MOST_PERCENT)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column,
    most_toxic: int = 4000,
) -> ToxicityModel:
    """Fit on confirmed toxic documents and all unlabelled text.

    ``usable`` says which doc_ids may be learned from.  At most ``most_toxic``
    toxic documents, picked by a hash of ``doc_id``, are read; their hashed
    features (at most 2**18 a document), not their texts, come to the driver.
    All usable documents, also those without a doc_id, are the unlabelled text.
    The class prior is the share of toxic rows among all usable labels.
    Without any toxic row every score is low.
    """
    labels = labels.where("toxic is not null and doc_id is not null").where(usable)
    prior = min(max(labels.agg(F.avg("toxic")).first()[0] or 0.0, 0.001), 0.9)
    picked = (labels.where("toxic = 1").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_toxic))
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text")
            .mapInArrow(_shares_of(np.ones(WIDTH, dtype=bool)), SHARES).toArrow())
    toxic = Rows(list_column(rows["features"]), list_column(rows["shares"]), WIDTH)
    if not len(toxic):
        return ToxicityModel(np.zeros(WIDTH), -4.0)
    texts = docs.where(usable).select("text")
    telling, count = telling_features(toxic, texts)
    positive = _restrict(toxic, telling)
    wanted = np.zeros(WIDTH, dtype=bool)
    wanted[telling] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches, _SHARES)
        if len(block):
            unlabelled = Rows(list_column(block["features"]), list_column(block["shares"]), WIDTH)
            fitted = fit(positive, _restrict(unlabelled, telling), prior)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(fitted), dtype=np.int32)),
                                              pa.array(fitted)], names=["place", "weight"])

    # Dealing the rows out evenly keeps blocks equal whatever ids or texts repeat.
    means = (texts.mapInArrow(_shares_of(wanted), SHARES).repartition(-(-count // BLOCK) or 1)
             .mapInArrow(run, "place int, weight double")
             .groupBy("place").agg(F.avg("weight").alias("weight")).orderBy("place").toArrow())
    fitted = means["weight"].to_numpy()
    if not len(fitted):
        return ToxicityModel(np.zeros(WIDTH), -4.0)
    weights = np.zeros(WIDTH)
    weights[telling] = fitted[:-1]
    return ToxicityModel(weights, float(fitted[-1]))


SHARES = "features array<int>, shares array<double>"
_SHARES = pa.schema({"features": pa.list_(pa.int32()), "shares": pa.list_(pa.float64())})


def _shares_of(wanted: np.ndarray):
    """The step that turns texts into their wanted features and shares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0), lower=True, separators=_BREAKS):
                owners, features, shares = word_shares(chunk, wanted)
                offsets = pa.array(np.searchsorted(owners, np.arange(len(chunk) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(offsets, pa.array(features, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(shares))], schema=_SHARES)
    return run


def _restrict(rows: Rows, telling: np.ndarray) -> Rows:
    """The same rows with only the telling features, numbered by their order."""
    place = np.full(WIDTH, -1)
    place[telling] = np.arange(len(telling))
    kept = place[rows.features] >= 0
    cuts = np.cumsum(np.bincount(rows.owners[kept], minlength=len(rows)))[:-1]
    return Rows(np.split(place[rows.features[kept]], cuts), np.split(rows.values[kept], cuts), len(telling))


def telling_features(toxic: Rows, texts: DataFrame) -> tuple[np.ndarray, int]:
    """Features at least twice as common in toxic documents as in all texts.

    Counts over all texts decide, less what chance may explain.  Returns the
    features in ascending order and the number of texts.
    """
    in_toxic = np.bincount(toxic.features, minlength=WIDTH)
    frequent = in_toxic >= max(3, 0.004 * len(toxic))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(WIDTH + 1, dtype=np.int64)  # the last entry counts texts
        for batch in batches:
            for chunk in chunks(batch.column(0), lower=True, separators=_BREAKS):
                found[:WIDTH] += np.bincount(word_shares(chunk, frequent)[1], minlength=WIDTH)
                found[WIDTH] += len(chunk)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(found[used])],
                                         names=["feature", "n"])

    counts = texts.mapInArrow(run, "feature int, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    everywhere = np.zeros(WIDTH + 1)
    everywhere[counts["feature"].to_numpy()] = counts["n"].to_numpy()
    common, count = everywhere[:WIDTH], int(everywhere[WIDTH])
    usual = (common + np.sqrt(common) + 1) / max(count, 1)
    return np.flatnonzero(frequent & (in_toxic / len(toxic) > 2 * usual)), count


def risk_gradient(
    positive: Rows, unlabelled: Rows, prior: float, weights: np.ndarray, bias: float
) -> tuple[np.ndarray, float]:
    """Direction in which the non-negative risk of a linear model grows.

    The loss of a score z is sigmoid(-z) towards toxic and sigmoid(z) towards
    clean; it is bounded, so no single document can dominate.  The clean risk
    is that of unlabelled text less the toxic documents' part in it.  Where it
    is negative, the model overfits, and the step leads back up instead.
    """
    on_positive = sigmoid(positive.dot(weights) + bias)
    on_unlabelled = sigmoid(unlabelled.dot(weights) + bias)
    clean_risk = on_unlabelled.mean() - prior * on_positive.mean()
    up = prior * on_positive * (1 - on_positive) / len(positive)
    down = on_unlabelled * (1 - on_unlabelled) / len(unlabelled)
    own, rest = (-2 * up, down) if clean_risk >= 0 else (up, -down)
    return positive.dot_transposed(own) + unlabelled.dot_transposed(rest), own.sum() + rest.sum()


def fit(positive: Rows, unlabelled: Rows, prior: float, steps: int = 400) -> np.ndarray:
    """Weights of one block's linear model, followed by its bias."""
    weights, bias = np.zeros(positive.width), -1.0
    for_weights, for_bias = Adam(0.05), Adam(0.05)
    for _ in range(steps):
        slope, lift = risk_gradient(positive, unlabelled, prior, weights, bias)
        weights -= for_weights.step(slope + 1e-5 * weights)
        bias -= for_bias.step(lift)
    return np.append(weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text from 0 (clean) to 1 (toxic).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text gets the score of a text without any telling word.  Returns
    doc_id, score and predicted, one row per input row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), lower=True, separators=_BREAKS):
                scores = model.scores(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)), pa.array(scores),
                     pa.array(scores >= threshold).cast(pa.int32())],
                    names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, score double, predicted int")
